"""Remove passages that a document shares with an earlier one, to the byte.

A byte goes if it lies in a string of 50 bytes that also starts in a document with a smaller
``doc_id``. Such strings are found without comparing documents with each other:

1. Of the 27 runs of 24 bytes in a 50-byte string, the one with the smallest hash is its anchor.
   Equal strings have equal anchors, so only anchors with the same hash can stand for a match.
   A first pass over the texts finds the hashes that occur more than once, in a bitmap of fixed size
   (a bit set in vain costs time, not correctness).
2. A second pass sends the surroundings of these anchors, as far as the 50-byte strings reach whose
   anchor they are, to one place per hash. Where surroundings are equal, all but the smallest document's
   go. The different ones are joined to one string, and its suffix array brings equal 50-byte strings
   next to each other.
3. The spans found are cut out of the texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from pricewright.llm.common import documents, slices, stored, text_bytes
from pricewright.llm.suffix_array import suffix_array

MATCH = 50  # bytes that make a match
CORE = 24  # bytes of an anchor
SIDE = MATCH - CORE
ANCHOR, END = b"\xff", b"\xfe"  # stand for an anchor and the end of its surroundings; never in UTF-8
REMEMBERED = 150_000  # surroundings that a task knows; when there are more, it starts anew
DEALT = 200_000  # anchors that a task packs into blocks at a time
CROWD = 50_000  # anchors with one hash that are sorted together; more go another way
MAX_BITS = 1 << 29  # of the bitmap: 64 MB
MIX = np.uint64(0xD6E8FEB86659FD93)
BASE = 0x9E3779B97F4A7C15
SPREAD = np.random.default_rng(7).integers(0, 1 << 64, 256, dtype=np.uint64)  # a number for each byte
BLOCK = 1 << 17
PLACE = np.uint64(2 * BLOCK - 1)  # bits that hold a place within a block


def _slide(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` over each run of ``width`` values."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = pick(values[:-step], values[step:])
        span += step
    return values


def anchors(text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of all 50-byte strings in the texts that ``text`` joins.

    Texts end at ``ends``; strings never reach from one into the next. The last two arrays hold the starts
    of the first and the last string whose anchor it is. Each string has one anchor: of equal hashes the first.
    """
    found = [(np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))]
    for at in range(0, len(text) - MATCH + 1, BLOCK):
        part = text[at:at + BLOCK + MATCH - 1]
        rolling, span, factor = SPREAD[part], 1, BASE
        while span < CORE:
            step = min(span, CORE - span)
            rolling = rolling[:-step] * np.uint64(factor) + rolling[step:]
            span, factor = span + step, factor * factor % (1 << 64)
        rolling ^= rolling >> np.uint64(32)
        rolling *= MIX
        rolling ^= rolling >> np.uint64(32)
        least = _slide(rolling & ~PLACE | np.arange(len(rolling), dtype=np.uint64), SIDE + 1, np.minimum)
        whole = np.ones(len(least), bool)
        for end in ends[np.searchsorted(ends, at, "right"):np.searchsorted(ends, at + len(part), "left")] - at:
            whole[max(0, end - MATCH + 1):end] = False  # strings that would cross the end of a text
        starts = np.flatnonzero(whole)
        if len(starts):
            places = (least[starts] & PLACE).astype(np.int64)
            new = np.flatnonzero(np.diff(places, prepend=-1))
            last = np.append(new[1:], len(starts)) - 1
            # Least hashes are small numbers; times an odd number they spread evenly over all ranges.
            found.append((places[new] + at, rolling[places[new]] * MIX, starts[new] + at, starts[last] + at))
    return tuple(map(np.concatenate, zip(*found)))


def _joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one, and where each ends."""
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(t) for t in texts])


def repeated_anchors(texts: DataFrame) -> np.ndarray:
    """Bitmap of the anchor hashes that occur more than once in column ``text``.

    Each task sorts its hashes into ranges; a range is looked at in one place and owns a part of the
    bitmap. Ranges and bits follow the amount of text; beyond ``MAX_BITS`` more bits are set in vain.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(MAX_BITS, 1 << max(20, (size // 4).bit_length()))
    ranges = 1 << max(7, (size >> 25).bit_length())
    shift, each = np.uint64(64 - ranges.bit_length() + 1), bits // ranges

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in slices(batches):
            held.append(anchors(*_joined(batch.column(0).to_pylist()))[1])
            count += len(held[-1])
            if count > 4_000_000:
                yield ranged(np.concatenate(held))
                held, count = [], 0
        if held:
            yield ranged(np.concatenate(held))

    def ranged(hashes: np.ndarray) -> pa.RecordBatch:
        hashes.sort()
        cuts = np.searchsorted(hashes >> shift, np.arange(ranges + 1, dtype=np.uint64))
        low = (hashes << np.uint64(64 - int(shift)) >> np.uint64(24)).view(np.uint8).reshape(-1, 8)[:, :5]  # 40 bits tell them apart
        return pa.RecordBatch.from_arrays([pa.array(range(ranges), pa.int32()), pa.array([low[a:b].tobytes() for a, b in zip(cuts, cuts[1:])])],
                                          names=["part", "hashes"])

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[bytes]] = {}
        for batch in batches:
            for part, hashes in zip(*(batch.column(i).to_pylist() for i in range(2))):
                held.setdefault(part, []).append(hashes)
        for part, pieces in held.items():
            low = np.frombuffer(b"".join(pieces), np.uint8).reshape(-1, 5)
            low = np.sort(np.pad(low, ((0, 0), (0, 3))).view(np.uint64).ravel())
            own = np.zeros(each, bool)
            own[low[1:][low[1:] == low[:-1]] * np.uint64(each) >> np.uint64(40)] = True
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([np.packbits(own).tobytes()])], names=["part", "bits"])

    found = texts.select("text").mapInArrow(dealt, "part int, hashes binary").repartition("part").mapInArrow(marked, "part int, bits binary")
    bitmap = np.zeros((ranges, each // 8), np.uint8)
    for row in found.toLocalIterator():
        bitmap[row.part] = np.frombuffer(row.bits, np.uint8)
    return bitmap


def _is_marked(hashes: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    ranges, each = len(bitmap), bitmap.shape[1] * 8
    kept = 64 - (ranges.bit_length() - 1)
    low = hashes << np.uint64(64 - kept) >> np.uint64(24)
    bit = low * np.uint64(each) >> np.uint64(40)
    byte = bitmap[hashes >> np.uint64(kept), bit >> np.uint64(3)]
    return byte >> (np.uint8(7) - (bit & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _surroundings(texts: DataFrame, bitmap: np.ndarray) -> DataFrame:
    """The marked anchors, each with what is ``around`` it: the 50-byte strings whose anchor it is.

    Rows of one range of hashes travel in compressed blocks: ``part`` and ``block``, an Arrow stream. The rows'
    surroundings reach from byte ``first`` of the text to before ``last``. One byte stands for the anchor itself.
    Surroundings that the same task has seen in a smaller document are settled: such spans are joined as
    far as they overlap, and have no ``around``. So a passage in very many documents is sent a few times a task.
    """
    ranges = len(bitmap)
    shift = np.uint64(64 - ranges.bit_length() + 1)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in sent(batches):
            held.append(batch)
            count += batch.num_rows
            if count > DEALT:
                yield blocks(held)
                held, count = [], 0
        if count:
            yield blocks(held)

    def blocks(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(held)
        parts = rows.column(0).to_numpy().view(np.uint64) >> shift
        order = np.argsort(parts, kind="stable")
        rows, cuts = rows.take(pa.array(order)).combine_chunks(), np.searchsorted(parts[order], np.arange(ranges + 1, dtype=np.uint64))
        filled = np.flatnonzero(np.diff(cuts))
        out = []
        for part in filled.tolist():
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)) as stream:
                stream.write_table(rows.slice(cuts[part], cuts[part + 1] - cuts[part]))
            out.append(sink.getvalue().to_pybytes())
        return pa.RecordBatch.from_arrays([pa.array(filled.astype(np.int32)), pa.array(out, pa.binary())], names=["part", "block"])

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[bytes, int] = {}
        for batch in slices(batches, 64):
            text, ends = _joined(batch.column(2).to_pylist())
            places, hashes, firsts, lasts = anchors(text, ends)
            chosen = _is_marked(hashes, bitmap)
            places, hashes, firsts, lasts = places[chosen], hashes[chosen], firsts[chosen], lasts[chosen]
            row, data = np.searchsorted(ends, places, "right"), text.tobytes()
            around = [data[a:p] + ANCHOR + data[p + CORE:b]
                      for a, p, b in zip(firsts.tolist(), places.tolist(), (lasts + MATCH).tolist())]
            docs, names, known = batch.column(0).to_numpy()[row], hashes.tobytes(), np.zeros(len(row), bool)
            for i, (doc, words) in enumerate(zip(docs.tolist(), around)):
                name = names[8 * i:8 * i + 8] + words
                if seen.setdefault(name, doc) < doc:
                    known[i] = True
                else:
                    seen[name] = doc
            if len(seen) > REMEMBERED:
                seen.clear()
            lasts += MATCH
            settled, open_ones = np.flatnonzero(known), np.flatnonzero(~known)
            apart = np.ones(len(settled), bool)
            apart[1:] = (row[settled[1:]] != row[settled[:-1]]) | (firsts[settled[1:]] > lasts[settled[:-1]])
            heads, tails = settled[apart], settled[np.append(apart[1:], True)[:len(apart)]]
            first, last = np.append(open_ones, heads), np.append(open_ones, tails)
            begins = np.append(0, ends)[row[first]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(hashes[open_ones], docs[heads].astype(np.uint64) * MIX).view(np.int64)),
                 pa.array([around[i] for i in open_ones.tolist()] + [None] * len(heads), pa.binary()), pa.array(docs[first]),
                 batch.column(1).take(pa.array(row[first])), pa.array((firsts[first] - begins).astype(np.int32)),
                 pa.array((lasts[last] - begins).astype(np.int32))],
                names=["key", "around", "doc_id", "version", "first", "last"])

    return texts.mapInArrow(dealt, "part int, block binary").repartition(ranges, "part")


def shared_windows(arounds: list[bytes], first: list[int]) -> list[list[int]]:
    """For each of several surroundings of one anchor, the starts of its 50-byte strings that others hold earlier.

    ``first`` is the smallest document of each. Starts count from the first byte of the surroundings.
    """
    text = END.join(arounds) + END
    owner, start = [-1] * len(text), [0] * len(text)
    at = 0
    for i, around in enumerate(arounds):
        count = len(around) - SIDE
        owner[at:at + count] = [i] * count
        start[at:at + count] = range(count)
        at += len(around) + 1
    found: list[list[int]] = [[] for _ in arounds]
    windows = (suffix for suffix in suffix_array(text) if owner[suffix] >= 0)
    for _, equal in groupby(windows, key=lambda s: text[s:s + SIDE + 1]):
        equal = list(equal)
        if len(equal) > 1:
            least = min(first[owner[s]] for s in equal)
            for s in equal:
                if first[owner[s]] > least:
                    found[owner[s]].append(start[s])
    return found


def _spans(sent: DataFrame) -> DataFrame:
    """Spans to remove: ``doc_id``, ``version``, ``first`` byte and ``last`` byte plus one.

    Rows are looked at in the order of anchors, surroundings and documents. An anchor hash with more than ``CROWD``
    different surroundings isn't sorted in one task. Each 50-byte string around it becomes a key of its own
    there; its smallest document is an aggregate, joined back.
    """
    def rows(values: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*values) if values else [[]] * 5, types)], names=names)

    def spans_of(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*batch.columns[2:], pa.nulls(batch.num_rows, pa.binary())], names=names)

    def handled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[bytes]] = {}
        for batch in batches:
            for part, block in zip(*(batch.column(i).to_pylist() for i in range(2))):
                held.setdefault(part, []).append(block)
        while held:
            rows = []
            for block in held.popitem()[1]:
                for batch in pa.ipc.open_stream(block, options=pa.ipc.IpcReadOptions(use_threads=False)):
                    yield spans_of(batch.filter(pc.is_null(batch.column(1))))
                    rows.append(batch.filter(pc.is_valid(batch.column(1))))
            rows = pa.Table.from_batches(rows).sort_by([(c, "ascending") for c in ("key", "around", "doc_id")])
            yield from matched(rows.to_batches(10_000))

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, key, crowded, earliest, out = [], None, False, (None, None, 0), []
        for batch in batches:
            keys, arounds, docs = batch.column(0).to_numpy(), batch.column(1), batch.column(2).to_numpy()
            new = np.ones(len(keys), bool)
            new[0] = (keys[0], arounds[0].as_py()) != earliest[:2]
            new[1:] = (keys[1:] != keys[:-1]) | pc.not_equal(arounds[1:], arounds[:-1]).to_numpy(zero_copy_only=False)
            smallest = np.append(earliest[2], docs[new])[np.cumsum(new)]
            earliest = keys[-1], arounds[-1].as_py(), smallest[-1]
            yield spans_of(batch.filter(pa.array(docs > smallest)))
            others = batch.filter(pa.array(docs == smallest))
            keys = others.column(0).to_numpy()
            shared = np.ones(len(keys), bool)  # an anchor with one surroundings shares nothing; the batches next to this may hold more
            shared[1:-1] = (keys[1:-1] == keys[:-2]) | (keys[1:-1] == keys[2:])
            others = others.filter(pa.array(shared))
            for row in zip(*(others.column(i).to_pylist() for i in range(6))):
                if row[0] != key:
                    out += settle(held)
                    held, key, crowded = [], row[0], False
                held.append(row)
                if crowded or len(held) > CROWD:
                    crowded = True
                    out += [x for r in held for x in single(r)]
                    held = []
            if len(out) > 20_000:
                yield rows(out)
                out = []
        yield rows(out + settle(held))

    def settle(group: list[tuple]) -> list[tuple]:
        """Spans that different surroundings of one anchor share."""
        if len(group) < 2 or min(r[2] for r in group) == max(r[2] for r in group):
            return []
        kinds = [list(g) for _, g in groupby(group, key=lambda r: r[1])]
        # A string reaches at least half of SIDE to the left or to the right of its anchor, so one of the two must occur twice.
        halves = [(b"<" + left[-(SIDE // 2):], b">" + right[:SIDE // 2]) for left, right in (g[0][1].split(ANCHOR) for g in kinds)]
        times = Counter(half for both in halves for half in both)
        kinds = [g for g, (left, right) in zip(kinds, halves) if times[left] > 1 or times[right] > 1]
        if len(kinds) < 2:
            return []
        shared = shared_windows([g[0][1] for g in kinds], [g[0][2] for g in kinds])
        out = []
        for g, starts in zip(kinds, shared):
            if starts:  # all of them overlap in the anchor
                a, b = min(starts), max(starts) + MATCH
                out += [(doc_id, version, first + a, first + b, None) for _, _, doc_id, version, first, _ in g]
        return out

    def single(row: tuple) -> Iterator[tuple]:
        key, around, doc_id, version, first, _ = row
        for begin in range(len(around) - SIDE):
            yield doc_id, version, first + begin, first + begin + MATCH, key.to_bytes(8, "big", signed=True) + around[begin:begin + SIDE + 1]

    names, types = ["doc_id", "version", "first", "last", "window"], [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary()]
    found = stored(sent.mapInArrow(handled, "doc_id long, version int, first int, last int, window binary"), "spans")
    open_ones = found.where("window IS NOT NULL")
    earliest = open_ones.groupBy("window").agg(F.min("doc_id").alias("earliest"))
    return found.where("window IS NULL").drop("window").unionByName(
        open_ones.join(earliest, "window").where("doc_id > earliest").select("doc_id", "version", "first", "last"))


def cut_passages(docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """What is left of every document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the bytes ``kept``.

    ``row`` holds the columns named in ``carry`` as they were.
    A NULL text stays NULL. A document without an id neither loses nor claims a passage. Rows of equal
    id count as one document: they never shorten each other.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("version"), text_bytes(),
                        F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in carry]).alias("row"))
    named = texts.drop("row").where("doc_id IS NOT NULL AND octet_length(text) >= " + str(MATCH))
    spans = (_spans(_surroundings(named, repeated_anchors(named)))
             .groupBy("doc_id", "version").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("spans")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            out = []
            for text, found in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                pieces, at, runs = [], 0, 0
                if text is None:
                    out.append((0, 0, 0, None))
                    continue
                for span in found or []:
                    if span["first"] > at or not runs:
                        pieces.append(text[at:span["first"]])
                        runs += 1
                    at = max(at, span["last"])
                kept = b"".join(pieces) + text[at:]
                out.append((len(text), len(text) - len(kept), runs, kept))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*out), kinds), batch.column(3)],
                                             names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "row"])

    return (texts.join(spans, ["doc_id", "version"], "left").select("doc_id", "text", "spans", "row")
            .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, row "
                             + texts.schema["row"].dataType.simpleString()))


def passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What passage removal does to all documents, with a checksum of what is left."""
    return cut_passages(documents(spark, tables_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2(F.coalesce("kept", F.lit(b"")), 256).alias("kept_sha256"))
