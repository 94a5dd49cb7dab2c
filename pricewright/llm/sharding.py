"""Place documents on shards by descending a weighted tree of regions, racks and shards.

At each level a document draws a number for every child: ``-ln(u) / weight``, where ``u`` in (0, 1)
is a hash of the document's id and the child's name. The smallest draw wins, so a child receives
rows in proportion to its weight. A child's draw depends on nothing but its own name and weight;
when a weight changes or a child comes or goes, rows move only into or out of that subtree.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from pricewright.llm.common import documents, stored

LAW = "key"


@dataclass(frozen=True)
class Node:
    """A shard with its number and weight, or a region or rack with its ``children``.

    ``name`` must differ among the children of one node and stay the same for as long as the node has rows.
    A weight of 0 drains a shard: its rows move to others, and no other rows move but those its region or rack loses.
    """

    name: str
    children: tuple[Node, ...] = ()
    shard: int | None = None
    weight: float = 1.0

    @property
    def total(self) -> float:
        """The weight of all shards at or below this node."""
        return self.weight if self.shard is not None else sum(child.total for child in self.children)

    def shards(self) -> list[int]:
        return [self.shard] if self.shard is not None else [s for child in self.children for s in child.shards()]


def balanced_tree(regions: int = 4, racks: int = 2, shards: int = 2) -> Node:
    """A tree of equal shards, numbered from 0 in the order of the tree."""
    def leaf(r: int, k: int, s: int) -> Node:
        return Node(f"shard{s}", shard=(r * racks + k) * shards + s)
    return Node("", tuple(Node(f"region{r}", tuple(Node(f"rack{k}", tuple(leaf(r, k, s) for s in range(shards)))
                                                   for k in range(racks))) for r in range(regions)))


def grown_tree(tree: Node, weight: float = 1.0) -> Node:
    """The tree with one more shard, in a region of its own: rows move only into that shard."""
    new = max(tree.shards()) + 1
    return replace(tree, children=(*tree.children, Node(f"added{new}", (Node("shard0", shard=new, weight=weight),))))


def _descend(key: Column, node: Node, path: str) -> Column:
    """The number of the shard that ``key`` reaches below ``node``."""
    if node.shard is not None:
        return F.lit(node.shard)
    children = [child for child in node.children if child.total > 0]
    if len(children) == 1:
        return _descend(key, children[0], f"{path}/{children[0].name}")
    draws = []
    for i, child in enumerate(children):
        u = (F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{path}/{child.name}")), 11) + F.lit(0.5)) / F.lit(2.0 ** 53)
        draws.append(F.struct((-F.ln(u) / F.lit(float(child.total))).alias("draw"), F.lit(i).alias("child")))
    winner = F.least(*draws)["child"]
    below = F.lit(None).cast("int")
    for i, child in enumerate(children):
        below = F.when(winner == i, _descend(key, child, f"{path}/{child.name}")).otherwise(below)
    return below


def shard_of(key: Column, tree: Node) -> Column:
    """The shard number of a key. Equal keys share a shard; so do all NULL keys."""
    if not tree.total > 0:
        raise ValueError("no shard has a weight above 0")
    return _descend(key, tree, "")


def place(docs: DataFrame, tree: Node, grown: Node | None = None) -> DataFrame:
    """One row per document with its shard and its slot, which counts from 0 in each shard.

    ``size`` is the text's UTF-8 bytes plus one and ``text_crc32`` its checksum; a NULL text counts
    as empty. ``grown_shard`` is the shard under ``grown``, or NULL without it. Repeated rows each
    get a slot. Slots are numbered in the order of the scan's tasks: each task's rows of a shard are
    numbered on their own and moved up by the counts of earlier tasks, so no shard is ever gathered
    in one place.
    """
    placed = stored(docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text") + 1, F.lit(1)).cast("long").alias("size"),
        F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).cast("long").alias("text_crc32"),
        shard_of(F.col("doc_id"), tree).alias("shard"),
        (shard_of(F.col("doc_id"), grown) if grown else F.lit(None)).cast("int").alias("grown_shard"),
        F.spark_partition_id().alias("task"),
        F.monotonically_increasing_id().alias("seen")), "shards")
    earlier = Window.partitionBy("shard").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = (placed.groupBy("shard", "task").agg(F.count("*").alias("n"))
              .select("shard", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    within = F.row_number().over(Window.partitionBy("task", "shard").orderBy("seen")) - 1
    return (placed.withColumn("within", within).join(before, ["shard", "task"])
            .select("doc_id", "size", "text_crc32", F.lit(LAW).alias("law"), "shard",
                    (F.col("before") + F.col("within")).cast("long").alias("slot"), "grown_shard"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents on 16 equal shards, and where they would be with one shard more."""
    tree = balanced_tree()
    return place(documents(spark, tables_dir), tree, grown_tree(tree))
