import math
import struct
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash

from pricewright.llm.sharding import Node, balanced_tree, grown_tree, place

SCHEMA = "doc_id long, text string, shard string"


def plain_shard(key, node, path=""):
    """The shard of one key, draw by draw."""
    if node.shard is not None:
        return node.shard
    def draw(child):
        seed = xxhash.xxh64_intdigest(struct.pack("<q", key), 42)
        u = ((xxhash.xxh64_intdigest(f"{path}/{child.name}", seed) >> 11) + 0.5) / 2 ** 53
        return -math.log(u) / child.total
    best = min((c for c in node.children if c.total), key=draw)
    return plain_shard(key, best, f"{path}/{best.name}")


def test_one_more_shard_takes_rows_only_into_itself_and_slots_have_no_gaps(spark):
    rows = [(i, "é" * (i % 7), "x") for i in range(4000)] + [(5, None, None), (5, None, None), (None, "", "y")]
    tree = balanced_tree()
    out = place(spark.createDataFrame(rows, SCHEMA).repartition(7), tree, grown_tree(tree)).collect()
    assert len(out) == len(rows)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in out) == Counter(
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, _ in rows)
    assert all(r.grown_shard in (r.shard, 16) for r in out)
    slots = defaultdict(list)
    for r in out:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(16))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(180 < len(s) < 330 for s in slots.values())
    assert 150 < sum(r.grown_shard == 16 for r in out) < 330


def test_weight_change_moves_rows_only_through_its_subtree(spark):
    def tree(*weights):
        leaves = [Node(f"s{i}", shard=i, weight=w) for i, w in enumerate(weights)]
        return Node("", (Node("west", (Node("r0", tuple(leaves[:2])), Node("r1", (leaves[2],)))), Node("east", (Node("r0", (leaves[3],)),)),
                         Node("north", (Node("r0", (leaves[4],)),))))

    def moves(before, after):
        out = place(spark.range(3000).selectExpr("id AS doc_id", "'a' AS text"), before, after).collect()
        assert Counter((r.doc_id, r.shard) for r in out) == Counter((i, plain_shard(i, before)) for i in range(3000))
        return {(r.shard, r.grown_shard) for r in out if r.shard != r.grown_shard}

    even = tree(1, 1, 1, 1, 1)
    assert {to for _, to in moves(even, tree(1, 1, 1, 3, 1))} == {3}
    assert {of for of, _ in moves(even, tree(1, 1, 1, 0, 1))} == {3}  # a drained shard
    assert {of for of, _ in moves(even, Node("", even.children[1:]))} == {0, 1, 2}  # a region that goes
    drained = moves(even, tree(0, 1, 1, 1, 1))
    assert {(0, 1), (0, 2), (0, 3), (0, 4)} <= drained and all(of < 3 for of, _ in drained)
    with pytest.raises(ValueError):
        place(spark.range(1).selectExpr("id AS doc_id", "'a' AS text"), tree(0, 0, 0, 0, 0))


def test_empty_table(spark):
    assert place(spark.createDataFrame([], SCHEMA), balanced_tree()).collect() == []
