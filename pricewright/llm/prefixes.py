"""Trie of conversation prefixes, built from vertical bitmaps.

Conversations are dealt into shards of neighbouring ids. Within a shard each (position, turn) has a
bitset of the conversations that hold that turn there. Walking down from the root, a node's bitset
intersected with the postings of the next position gives its children; its set bits are its members,
and those without a next turn end there. A node is named by a hash of its turns, so the shards' nodes
are summed by name: a prefix that most conversations share adds one row a shard.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from pricewright.llm.common import stored

SHARD_BITS = 10  # 1,024 neighbouring ids a shard
ROOT = bytes(16)
LOCAL = pa.schema([("shard", pa.int64()), ("at", pa.int32()), ("node", pa.binary()), ("parent", pa.binary()),
                   ("depth", pa.int32()), ("cost", pa.int64()), ("members", pa.int64()), ("ended", pa.int64()),
                   ("least", pa.int64()), ("ends", pa.binary())])
LOCAL_DDL = ("shard long, at int, node binary, parent binary, depth int, cost long, members long, ended long, "
             "least long, ends binary")


@dataclass(frozen=True)
class PrefixTrie:
    """``nodes``: one row per distinct prefix. ``ends``: which conversations are exactly that prefix.

    ``nodes`` has ``node`` (name), ``conv_id`` (smallest member), ``depth``, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes at or below it) and ``saved``: over all nodes
    at or below it, the size of the last turn times the members that need not hold it again.
    ``ends`` has ``node``, ``shard`` and ``ends``, a bitset: bit ``i`` stands for id ``1024 * shard + i``.
    """

    nodes: DataFrame
    ends: DataFrame


def bits(bitset: int) -> list[int]:
    """Positions of the set bits, ascending."""
    out = []
    while bitset:
        low = bitset & -bitset
        out.append(low.bit_length() - 1)
        bitset ^= low
    return out


def _shard_trie(rows: pa.Table) -> pa.Table:
    """All prefixes of one shard's conversations, each node before those below it."""
    shard = rows["shard"][0].as_py()
    paths: dict[int, list] = defaultdict(list)
    everyone = 0
    for bit, turn, token, cost in zip(*(rows[c].to_pylist() for c in ("bit", "turn", "token", "cost"))):
        everyone |= 1 << bit
        if token is not None:
            paths[bit].append((turn is not None, turn or 0, token, cost))
    postings: dict[tuple[int, bytes], int] = defaultdict(int)
    ending: dict[int, int] = defaultdict(int)
    for bit in bits(everyone):
        paths[bit].sort()
        ending[len(paths[bit])] |= 1 << bit
        for position, (_, _, token, _) in enumerate(paths[bit]):
            postings[position, token] |= 1 << bit
    out: list[tuple] = []
    stack = [(ROOT, None, 0, 0, everyone)]
    while stack:
        node, parent, depth, cost, members = stack.pop()
        ends = members & ending[depth]
        least = (shard << SHARD_BITS) + (members & -members).bit_length() - 1
        out.append((shard, len(out), node, parent, depth, cost, members.bit_count(), ends.bit_count(), least,
                    ends.to_bytes((ends.bit_length() + 7) // 8, "little") if ends else None))
        rest = members ^ ends
        while rest:
            _, _, token, cost = paths[(rest & -rest).bit_length() - 1][depth]
            child = rest & postings[depth, token]
            rest ^= child
            stack.append((blake2b(node + token, digest_size=16).digest(), node, depth + 1, cost, child))
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), LOCAL)], schema=LOCAL)


def _subtree_sums(rows: pa.Table) -> pa.Table:
    """Sum ``leaf`` and ``saved`` over each node of one shard and all nodes below it."""
    rows = rows.sort_by("at")
    leaves, saved = [0] * len(rows), [0] * len(rows)
    below: dict[int, list[int]] = defaultdict(lambda: [0, 0])
    own = list(zip(*(rows[c].to_pylist() for c in ("depth", "leaf", "saved"))))
    for at in range(len(own) - 1, -1, -1):
        depth, leaf, cost = own[at]
        under = below.pop(depth + 1, (0, 0))
        leaves[at], saved[at] = leaf + under[0], cost + under[1]
        level = below[depth]
        level[0] += leaves[at]
        level[1] += saved[at]
    return pa.table({"node": rows["node"], "n_leaves": pa.array(leaves, pa.int64()), "saved": pa.array(saved, pa.int64())})


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """The trie of all conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conversations`` may name further ``conv_id``, which then count as conversations without turns.
    Turns are ordered by ``turn``, NULL first; turns with equal numbers, repeated rows included, all count
    and stand in an order that depends on their content alone. NULL roles and texts are empty; rows without
    ``conv_id`` are left out. A turn's size is its text's UTF-8 bytes. No turns and no conversations give
    no nodes. Texts stay where they are read: only their hashes and sizes travel. A task holds one shard
    at a time, so the turns of 1,024 conversations must fit in its memory, at under 1 KB a turn.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    token = F.substring(F.unhex(F.sha2(F.concat_ws(":", F.octet_length(role), role, text).cast("binary"), 256)), 1, 16)
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), token.alias("token"),
                        F.octet_length(text).cast("long").alias("cost"))
    if conversations is not None:
        none = F.lit(None)
        rows = rows.unionByName(conversations.select("conv_id", none.cast("long").alias("turn"),
                                                     none.cast("binary").alias("token"), none.cast("long").alias("cost")))
    ids = F.col("conv_id").cast("long")
    dealt = rows.where("conv_id IS NOT NULL").select(
        F.shiftright(ids, SHARD_BITS).alias("shard"), ids.bitwiseAND((1 << SHARD_BITS) - 1).cast("int").alias("bit"),
        "turn", "token", "cost")
    local = stored(dealt.groupBy("shard").applyInArrow(_shard_trie, LOCAL_DDL), "prefixes")
    nodes = stored(local.groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.first("cost").alias("cost"),
        F.sum("members").alias("n_convs"), F.sum("ended").alias("n_ends"), F.min("least").alias("conv_id")), "nodes")
    # A node's own figures count once: in the shard that holds its smallest member.
    own = nodes.select("node", F.col("conv_id").alias("least"), (F.col("n_convs") == F.col("n_ends")).cast("long").alias("leaf"),
                       ((F.col("n_convs") - 1) * F.col("cost")).alias("saved"))
    placed = (local.select("shard", "at", "depth", "node", "least").join(own, ["node", "least"], "left")
              .fillna(0, ["leaf", "saved"]))
    sums = (placed.groupBy("shard").applyInArrow(_subtree_sums, "node binary, n_leaves long, saved long")
            .groupBy("node").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved")))
    children = nodes.where("parent IS NOT NULL").groupBy("parent").agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    full = (nodes.join(parents, "parent", "left").join(sums, "node")
            .join(children.withColumnRenamed("parent", "node"), "node", "left"))
    return PrefixTrie(
        full.select("node", "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
                    F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves", "saved"),
        local.where("ends IS NOT NULL").select("node", "shard", "ends"))


def end_ids(shard: int, ends: bytes) -> list[int]:
    """The conversation ids of one row of ``PrefixTrie.ends``, ascending."""
    return [(shard << SHARD_BITS) + bit for bit in bits(int.from_bytes(ends, "little"))]
