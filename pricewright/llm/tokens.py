"""Token counts of whole texts with a public byte-level vocabulary.

A vocabulary is a file of ranks: one base64 token and its rank per line. Tokens of special meaning
are ordinary text here.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from pricewright.llm.common import slices

VOCABULARY = "byte_bpe_50k"
# How the vocabulary's authors split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vocabulary_path(name: str = VOCABULARY, folder: str | None = None) -> str:
    """Path of a rank file; the folder defaults to the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], f"{name}.tiktoken")


@lru_cache(maxsize=4)
def _encoding(path: str):
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def with_token_counts(df: DataFrame, path: str, text: str = "text", count: str = "n_tokens") -> DataFrame:
    """Replace column ``text`` by its number of tokens, as ``count``; a NULL text has none.

    All other columns are kept. ``path`` must be readable on every executor.
    """
    others = [c for c in df.columns if c != text]
    schema = StructType([df.schema[c] for c in others] + [StructField(count, LongType())])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoding(path).encode_ordinary
        for batch in slices(batches):
            lengths = [len(encode(t)) if t else 0 for t in batch.column(len(others)).to_pylist()]
            columns = [batch.column(i) for i in range(len(others))] + [pa.array(lengths, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*others, count])

    return df.select(*[F.col(f"`{c}`") for c in others], F.col(text)).mapInArrow(counted, schema)
