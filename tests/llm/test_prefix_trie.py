"""The trie of conversations against one that is built turn by turn."""

import random

from ledgerlake.llm import prefix_trie
from ledgerlake.llm.ordered import in_blocks, with_running
from pyspark.sql import functions as F

SCHEMA = "conv_id long, turn long, role string, text string, depth long, node string"


def brute_force(conversations):
    """Nodes by prefix: members, children, leaves and saved bytes, from {id: [(role, text), ...]}."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    expected = {}
    for prefix, convs in members.items():
        below = [other for other in members if other[:len(prefix)] == prefix]
        children = [other for other in below if len(other) == len(prefix) + 1]
        leaves = [other for other in below if not any(len(more) > len(other) and more[:len(other)] == other for more in below)]
        saved = sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in below if other)
        expected[min(convs), len(prefix)] = (min(members[prefix[:-1]]) if prefix else None, len(convs), len(children), len(leaves), saved)
    return expected


def check(spark, conversations, **options):
    rows = [(conv, i, role, text, 9, "own") for conv, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(conv,) for conv in conversations], "conv_id long")
    trie = prefix_trie.build_trie(spark.createDataFrame(rows, SCHEMA), ids, **options)
    got = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_bytes) for r in trie.nodes.collect()}
    assert got == brute_force(conversations)
    keys = {r.node: (r.conv_id, r.depth) for r in trie.nodes.collect()}
    ends = {r.conversation: keys[r.node] for r in trie.ends.collect()}
    assert ends == {conv: (min(c for c, t in conversations.items() if t[:len(turns)] == turns), len(turns)) for conv, turns in conversations.items()}


def test_trie_equals_brute_force(spark):
    rng = random.Random(7)  # made-up turns, with few different ones so that prefixes are shared
    made = {conv: [(rng.choice("ua"), rng.choice(["é", "b", "", "long text"])) for _ in range(rng.randrange(6))] for conv in range(-3, 60)}
    made |= {conv: [("u", "same"), ("a", "reply")] for conv in range(100, 140)}
    made[200] = [("u", str(i // 3)) for i in range(90)]
    made[201] = made[200][:70] + [("a", "other")]
    check(spark, made)
    check(spark, made, part_rows=10)
    check(spark, {5: []})


def test_trie_of_odd_rows(spark):
    rows = [(1, None, None, "first"), (1, 0, "", None), (1, 0, "", ""), (None, 1, "u", "x"), (2, 3, None, "first")]
    trie = prefix_trie.build_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {(r.conv_id, r.depth, r.n_convs) for r in trie.nodes.collect()} == {(1, 0, 2), (1, 1, 2), (1, 2, 1), (1, 3, 1)}
    empty = prefix_trie.build_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert empty.nodes.count() == 0 and empty.ends.count() == 0


def test_subtree_sums_of_deep_and_wide_trees():
    rng = random.Random(3)
    for parents in ([-1, *range(499)], [-1, *[0] * 300], [-1, *[rng.randrange(max(0, i - 5), i) for i in range(1, 400)]], []):
        values = [(rng.randrange(9),) for _ in parents]
        weights, expected = [1] * len(parents), [v[0] for v in values]
        for i in range(len(parents) - 1, 0, -1):
            weights[parents[i]] += weights[i]
            expected[parents[i]] += expected[i]
        assert [total for total, in prefix_trie.subtree_sums(parents, weights, values)] == expected


def test_running_totals_go_on_over_blocks(spark):
    rows = spark.createDataFrame([(1 if i < 30 or i > 170 else 2, i) for i in range(200)], "k long, i long")
    blocks = in_blocks(rows.repartition(8), "k", [F.col("i")])
    forced = blocks.withColumn("__block", F.floor(F.col("k") * 4 + F.col("i") / 50).cast("int"))
    got = with_running(forced, "k", [F.col("i")], {"n": ("sum", F.lit(1)), "x": ("bit_xor", F.col("i")), "m": ("max", F.when(F.col("i") % 7 == 0, F.col("i")))})
    seen = {}
    for row in sorted(got.collect(), key=lambda r: r.i):
        n, x, m = seen.get(row.k, (0, 0, None))
        seen[row.k] = n + 1, x ^ row.i, row.i if row.i % 7 == 0 else m
        assert (row.n, row.x, row.m) == seen[row.k]
