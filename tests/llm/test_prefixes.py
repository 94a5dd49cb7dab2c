"""The prefix trie against a plain dictionary of prefixes."""

import random
from collections import defaultdict

from pricewright.llm.prefixes import end_ids, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string"


def plain(conversations):
    """Nodes by prefix: smallest member, depth, parent's smallest member, counts and savings."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    kids = defaultdict(set)
    for prefix in members:
        if prefix:
            kids[prefix[:-1]].add(prefix)
    out = []
    for prefix, convs in members.items():
        below = [p for p in members if p[:len(prefix)] == prefix]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ends = sorted(c for c in convs if len(conversations[c]) == len(prefix))
        out.append((min(convs), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(convs),
                    len(kids[prefix]), sum(not kids[p] for p in below), saved, tuple(ends)))
    return sorted(out, key=str)


def built(trie):
    ends = defaultdict(list)
    for row in trie.ends.collect():
        ends[bytes(row.node)] += end_ids(row.shard, row.ends)
    return sorted(((r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved,
                    tuple(sorted(ends[bytes(r.node)]))) for r in trie.nodes.collect()), key=str)


def test_equals_a_plain_trie(spark):
    dice = random.Random(2)
    # Made-up turns; few of them, so that conversations share long prefixes across shards.
    turns = [("user", "a"), ("user", "ü"), ("bot", "a"), ("", "")]
    conversations = {dice.randrange(-3000, 9000): [dice.choice(turns) for _ in range(dice.randrange(6))]
                     for _ in range(300)}
    rows = [(c, i or None, role or None, text or None, "clash") for c, path in conversations.items()
            for i, (role, text) in enumerate(path)]
    ids = spark.createDataFrame([(c,) for c in conversations] + [(None,)], "conv_id long")
    trie = prefix_trie(spark.createDataFrame(rows + [(None, 0, "user", "x", "y")], SCHEMA).repartition(5), ids)
    assert built(trie) == plain(conversations)


def test_long_conversation_repeated_rows_and_empty_table(spark):
    rows = [(7, i, "user", "t" * 5000 if i == 3 else "t", None) for i in range(250)] + [(8, 0, "user", "t", None)] * 2
    got = built(prefix_trie(spark.createDataFrame(rows, SCHEMA)))
    assert got == plain({7: [("user", r[3]) for r in rows[:250]], 8: [("user", "t")] * 2})
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).nodes.count() == 0
