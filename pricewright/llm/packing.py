"""Pack documents into training sequences of several permitted lengths.

Pieces are placed from the longest to the shortest. Each goes to the open sequence that it leaves
fullest. If none has room, a sequence is opened in the permitted length that promises the lowest cost
per token, given the pieces still to come that could fill it. At the end every sequence shrinks to
the shortest permitted length that holds its contents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from pricewright.llm.common import documents, stored
from pricewright.llm.tokens import vocabulary_path, with_token_counts

LENGTHS = (512, 1024, 2048, 4096)
ATTENTION = 16_384  # tokens at which attention costs as much as everything else
GROUP = 50_000  # pieces that are packed together, about


def cost(length: int) -> float:
    """Cost of training on one sequence: a part per token, and attention per pair of tokens."""
    return length + length * length / ATTENTION


def _largest(mask: int, room: int) -> int:
    """The largest length up to ``room`` whose bit is set, or -1."""
    return (mask & ((2 << room) - 1)).bit_length() - 1


def best_fit(sizes: list[int], lengths: tuple[int, ...] = LENGTHS) -> tuple[list[int], list[int], list[int]]:
    """Sequence and offset of each piece, and the length of each sequence.

    ``sizes`` must fall and fit the longest length. Ties go to the sequence that was filled last.
    """
    waiting = np.bincount(sizes, minlength=1).tolist() if sizes else []
    sized = sum(1 << size for size, n in enumerate(waiting) if n)  # bit s: a piece of s tokens waits
    roomy, open_by_room = 0, {}  # bit r: an open sequence has room for r tokens
    used, sequence, offset = [], [], []
    for size in sizes:
        waiting[size] -= 1
        if not waiting[size]:
            sized &= ~(1 << size)
        fitting = roomy >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = open_by_room[room].pop()
            if not open_by_room[room]:
                roomy &= ~(1 << room)
        else:
            def promised(length: int) -> float:
                left, taken = length - size, 0
                while taken < 8 and (piece := _largest(sized, left)) > 0:
                    times = min(waiting[piece], left // piece)
                    left, taken = left - times * piece, taken + 1
                    if left >= piece:
                        left -= max(_largest(sized & ((1 << piece) - 1), left), 0)
                return cost(length) / (length - left)
            room = min((length for length in lengths if length >= size), key=promised)
            chosen = len(used)
            used.append(0)
        sequence.append(chosen)
        offset.append(used[chosen])
        used[chosen] += size
        if room > size:
            open_by_room.setdefault(room - size, []).append(chosen)
            roomy |= 1 << (room - size)
    return sequence, offset, [min(length for length in lengths if length >= u) for u in used]


def pack(counted: DataFrame, lengths: tuple[int, ...] = LENGTHS) -> DataFrame:
    """Pack documents of known token counts (``doc_id``, ``n_tokens``) into sequences.

    Every document takes one token more, which ends it. A document longer than the longest permitted
    length is cut into full pieces and a rest. One row per piece: ``doc_id``, ``piece``, ``first_token``
    in the document, ``n_tokens``, ``sequence``, ``position`` in the sequence and ``sequence_length``.
    Pieces are dealt evenly into groups of about ``GROUP``, and each group is packed in one task;
    which documents come together doesn't matter, so no key can be too frequent.
    """
    longest, names = max(lengths), ["doc_id", "piece", "first_token", "n_tokens", "sequence", "position", "sequence_length"]
    size = F.coalesce("n_tokens", F.lit(0)) + 1
    pieces = (counted.select("doc_id", size.alias("size"), F.explode(F.sequence(F.lit(0).cast("long"), F.floor((size - 1) / longest))).alias("piece"))
              .select("doc_id", "piece", F.least(F.lit(longest), F.col("size") - F.col("piece") * longest).alias("n_tokens")))
    pieces = stored(pieces, "pieces")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if not table or not table.num_rows:
            return
        table = table.sort_by([("n_tokens", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]).combine_chunks()
        sequence, offset, capacity = best_fit(table["n_tokens"].to_pylist(), lengths)
        first = TaskContext.get().partitionId() << 32
        columns = [table["doc_id"], table["piece"], pa.array(table["piece"].to_numpy() * longest), table["n_tokens"],
                   pa.array(np.array(sequence) + first), pa.array(offset, pa.int64()), pa.array([capacity[s] for s in sequence], pa.int32())]
        yield from pa.Table.from_arrays(columns, names=names).to_batches(max_chunksize=10_000)

    groups = max(1, -(-pieces.count() // GROUP))
    kind = counted.schema["doc_id"].dataType.simpleString()
    return pieces.repartition(groups).mapInArrow(
        packed, f"doc_id {kind}, " + ", ".join(f"{n} long" for n in names[1:6]) + ", sequence_length int")


def pack_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Count the tokens of every document's whole text and pack them all."""
    return pack(with_token_counts(docs.select("doc_id", "text"), path or vocabulary_path()))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 512 to 4,096 tokens."""
    return pack_documents(documents(spark, tables_dir))
