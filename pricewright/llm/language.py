"""Tell the language of documents with a small convolutional network over bytes.

The network reads a window of ``WINDOW`` bytes. Filters of several widths slide over it, each keeps
its highest response, and a softmax over these gives a probability per language. It is trained in
numpy on windows of labelled documents. A text is cut into windows from start to end; the document's
probabilities are the windows' mean, weighted by their bytes of text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from pricewright.llm.common import documents, slices, text_bytes

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 12  # of each width
TRAIN_DOCS = 400  # labelled documents of each language that are used for training, at most
TRAIN_WINDOWS = 4  # windows of each of these, spread evenly over its text
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """``tables[w][o, b]`` is what byte b at offset o adds to each filter of width w."""

    languages: tuple[str, ...]
    tables: dict[int, np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    def pair_tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The same filters as sums over byte pairs, so that a position needs three lookups."""
        t = self.tables
        pairs = lambda w, o: (t[w][o][:, None] + t[w][o + 1][None]).reshape(65536, -1)
        return np.hstack([pairs(2, 0), pairs(3, 0), pairs(4, 0)]), t[3][2], pairs(4, 2)

    def probabilities(self, windows: np.ndarray, pair_tables=None) -> np.ndarray:
        """Probability of each language for each window of bytes."""
        first, third, last = pair_tables or self.pair_tables()
        pooled = np.empty((len(windows), len(WIDTHS) * FILTERS), np.float32)
        for at in range(0, len(windows), 128):
            part = windows[at:at + 128]
            pairs = part[:, :-1].astype(np.int64) * 256 + part[:, 1:]
            response = first[pairs[:, :-2]]
            response[..., FILTERS:2 * FILTERS] += third[part[:, 2:-1]]
            response[..., 2 * FILTERS:] += last[pairs[:, 2:]]
            while (n := response.shape[1]) > 1:  # halve the positions, keeping the larger response
                half = n // 2
                np.maximum(response[:, :half], response[:, n - half:], out=response[:, :half])
                response = response[:, :n - half]
            pooled[at:at + 128] = response[:, 0]
        return _softmax(pooled @ self.weights + self.bias)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def train(windows: np.ndarray, labels: np.ndarray, languages: tuple[str, ...], epochs: int = 10,
          seed: int = 1) -> LanguageModel:
    """Fit filters and softmax by Adam on the cross-entropy; languages weigh the same in total."""
    rng = np.random.default_rng(seed)
    params = [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    params += [rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32),
               np.zeros(len(languages), np.float32)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    share = np.bincount(labels, minlength=len(languages)) * len(languages) / max(len(labels), 1)
    positions, step = WINDOW - 3, 0
    for _ in range(epochs if len(labels) else 0):
        order = rng.permutation(len(labels))
        for at in range(0, len(order), 128):
            x, y = windows[order[at:at + 128]], labels[order[at:at + 128]]
            row = np.arange(len(x))
            pooled, peaks = [], []
            for table, width in zip(params, WIDTHS):
                response = sum(table[o][x[:, o:o + positions]] for o in range(width))
                peaks.append(response.argmax(1))
                pooled.append(np.take_along_axis(response, peaks[-1][:, None], 1)[:, 0])
            pooled = np.hstack(pooled)
            slope = _softmax(pooled @ params[-2] + params[-1])
            slope[row, y] -= 1
            slope /= (share[y] * len(x))[:, None]
            back = slope @ params[-2].T
            grads = []
            for k, (table, width) in enumerate(zip(params, WIDTHS)):
                grad = np.zeros_like(table)
                for o in range(width):
                    np.add.at(grad[o], (x[row[:, None], peaks[k] + o], np.arange(FILTERS)),
                              back[:, k * FILTERS:(k + 1) * FILTERS])
                grads.append(grad)
            grads += [pooled.T @ slope, slope.sum(0)]
            step += 1
            for p, g, (m, v) in zip(params, grads, moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return LanguageModel(languages, dict(zip(WIDTHS, params)), params[-2], params[-1])


def cut(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of all texts, the text each belongs to, and its bytes of text; ends are zero-padded."""
    counts = np.array([max(1, -(-len(t) // WINDOW)) for t in texts])
    joined = b"".join(t.lower().ljust(n * WINDOW, b"\0") for t, n in zip(texts, counts.tolist()))
    owner = np.repeat(np.arange(len(texts)), counts)
    filled = np.full(len(owner), WINDOW)
    filled[np.cumsum(counts) - 1] = [len(t) - (n - 1) * WINDOW for t, n in zip(texts, counts.tolist())]
    return np.frombuffer(joined, np.uint8).reshape(-1, WINDOW), owner, np.maximum(filled, 1)


SPARE = 4  # documents that are compared for each one chosen; some of them may lack a text


def held_out():
    """Whether a document is kept away from training: a quarter of all ids, by their checksum."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit(docs: DataFrame, train_docs: int = TRAIN_DOCS) -> LanguageModel:
    """Train on at most ``train_docs`` labelled documents of each language that are not held out.

    Documents without a label or text are left out. Only windows of the chosen ones reach the driver. They are
    those with the lowest hashes; as the size of each language tells how low these are, few others are compared.
    """
    last = F.greatest(F.octet_length("text") - WINDOW, F.lit(0))
    starts = [(last * i / (TRAIN_WINDOWS - 1)).cast("int") + 1 for i in range(TRAIN_WINDOWS)]
    windows = F.array_distinct(F.array(*[F.substring(text_bytes(), s, F.lit(WINDOW)) for s in starts]))
    chosen = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    labelled = docs.where(~held_out() & F.col("lang").isNotNull())
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}  # one row a language
    bounds = [F.lit(x) for lang, n in sizes.items()
              for x in (lang, min(2 ** 63 - 1, int(2 ** 64 * SPARE * train_docs / n) - 2 ** 63))]
    low = F.xxhash64("doc_id") <= F.create_map(*bounds)[F.col("lang")] if bounds else F.lit(False)
    rows = (labelled.where(low & (F.octet_length("text") > 0))
            .select("lang", "doc_id", windows.alias("windows")).withColumn("n", chosen)
            .where(F.col("n") <= train_docs).select("lang", "windows").collect())
    languages = tuple(sorted({r.lang for r in rows}))
    pieces = [(bytes(w), languages.index(r.lang)) for r in rows for w in r.windows]
    return train(cut([p for p, _ in pieces])[0] if pieces else np.zeros((0, WINDOW), np.uint8),
                 np.array([label for _, label in pieces], np.int64), languages)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Language and score of every document's whole text.

    A text that is NULL or has no letter is ``und`` with score 0, as is every text if the model has
    seen no language.
    """
    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = model.pair_tables()
        for batch in slices(batches):
            windows, owner, filled = cut([t or b"" for t in batch.column(3).to_pylist()])
            sums = np.zeros((batch.num_rows, len(model.languages)))
            np.add.at(sums, owner, model.probabilities(windows, tables) * filled[:, None])
            share = sums / np.bincount(owner, filled)[:, None]
            readable = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
            best = share.argmax(1)
            names = [model.languages[i] if ok else UNDETERMINED for i, ok in zip(best, readable)]
            score = np.where(readable, np.minimum(share.max(1), 1.0), 0.0)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(names), pa.array(score)],
                                             names=["doc_id", "held_out", "lang_pred", "score"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) & F.lit(bool(model.languages))
    rows = docs.select("doc_id", held_out().alias("held_out"), letters.alias("readable"), text_bytes())
    kind = docs.schema["doc_id"].dataType.simpleString()
    if not model.languages:
        return rows.select("doc_id", "held_out", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    return rows.mapInArrow(predicted, f"doc_id {kind}, held_out boolean, lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on the labelled documents and predict the language of all."""
    docs = documents(spark, tables_dir)
    return identify(docs, fit(docs))
