"""Operators against brute-force versions on generated data with a hot key."""

from __future__ import annotations

import random
from collections import defaultdict
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from drawlake.operators.components import connected_components
from drawlake.operators.joins import frequent_keys, join_lookup
from drawlake.operators.ordered import ordered_scan
from drawlake.operators.ranking import competition_rank


def hot_rows(n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "HOT" if rnd.random() < 0.6 else (None if rnd.random() < 0.05 else f"k{rnd.randrange(40)}")
        t = None if rnd.random() < 0.02 else rnd.randrange(500)
        v = None if rnd.random() < 0.05 else Decimal(rnd.randrange(-50, 50)) / 4
        rows.append((key, t, f"id{i:05d}", v))
    # exact repeats
    rows += rows[:30]
    return rows


def test_ordered_scan_matches_window_with_hot_key(spark):
    df = spark.createDataFrame(hot_rows(), "k string, t int, id string, v decimal(38,18)")
    got = ordered_scan(df, ["k"], ["t", "id", "v"], position="pos",
                       previous={"prev_v": "v", "prev_t": "t"}, following={"next_v": "v"},
                       running={"run": F.coalesce(F.col("v"), F.lit(0))}, slice_rows=200)
    w = Window.partitionBy("k").orderBy(F.col("t").asc_nulls_first(), "id", "v")
    want = df.select("*", F.row_number().over(w).alias("pos"),
                     F.lag("v").over(w).alias("prev_v"), F.lag("t").over(w).alias("prev_t"),
                     F.lead("v").over(w).alias("next_v"),
                     F.sum(F.coalesce(F.col("v"), F.lit(0))).over(
                         w.rowsBetween(Window.unboundedPreceding, 0)).alias("run"))
    cols = ["k", "t", "id", "v", "pos", "prev_v", "prev_t", "next_v", "run"]
    assert sorted(map(tuple, got.select(*cols).collect()), key=repr) == \
        sorted(map(tuple, want.select(*cols).collect()), key=repr)


def test_competition_rank_matches_rank_window(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["a", "b", None]), rnd.randrange(10)) for _ in range(500)]
    df = spark.createDataFrame(rows, "g string, s int")
    got = competition_rank(df, "s", ["g"], "r")
    want = df.withColumn("r", F.rank().over(Window.partitionBy("g").orderBy(F.desc("s"))))
    assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)


def union_find_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_via = defaultdict(list)
    for node, via in edges:
        find(node)
        by_via[via].append(node)
    for nodes in by_via.values():
        for other in nodes[1:]:
            a, b = find(nodes[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for node in parent:
        groups[find(node)].append(node)
    return {n: min(g) for g in groups.values() for n in g}


def test_connected_components_match_union_find(spark):
    rnd = random.Random(11)
    # a long chain plus random links, so several rounds are needed
    edges = [(f"r{i:03d}", f"f{i}") for i in range(60)] + \
            [(f"r{i + 1:03d}", f"f{i}") for i in range(59)] + \
            [(f"r{rnd.randrange(200, 260)}", f"g{rnd.randrange(40)}") for _ in range(80)]
    df = spark.createDataFrame(edges, "node string, via string")
    got = {r.node: r.component for r in connected_components(df, "node", "via").collect()}
    assert got == union_find_components(edges)


def test_components_of_a_hub_and_many_pairs(spark):
    edges = [(i, 0) for i in range(300)] + [(1000 + i, 1 + i // 2) for i in range(600)] + [(5000, i) for i in range(400, 700)]
    df = spark.createDataFrame(edges, "node int, via int")
    got = {r.node: r.component for r in connected_components(df, "node", "via").collect()}
    assert got == union_find_components(edges)


def test_lookup_of_frequent_keys_shuffles_only_the_others(spark):
    keys = [b"hot"] * 500 + [bytes([i]) for i in range(200)] + [None] * 300
    rows = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k binary, i int")
    lookup = spark.createDataFrame([(b"hot", 1), (b"\x05", 2), (b"unused", 3)], "k binary, x int")
    often = frequent_keys(rows, "k")
    assert often == [b"hot"] and frequent_keys(rows.limit(0), "k") == []
    for frequent in (often, []):
        got = join_lookup(rows, lookup, "k", frequent)
        assert sorted((r.i, r.x) for r in got.collect()) == [(i, 1) for i in range(500)] + [(505, 2)]
        every = join_lookup(rows, lookup, "k", frequent, "left")
        assert every.count() == 1000 and every.where("x is null").count() == 499


rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", None]), st.one_of(st.none(), st.integers(0, 5)),
              st.integers(0, 30)),
    min_size=1, max_size=40)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=rows_strategy, slice_rows=st.integers(1, 20))
def test_ordered_scan_any_slicing(spark, rows, slice_rows):
    data = [(k, t, f"id{i:03d}", v) for i, (k, t, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k string, t int, id string, v int")
    got = ordered_scan(df, ["k"], ["t", "id", "v"], position="pos",
                       previous={"p": "v"}, following={"n": "v"},
                       running={"r": F.col("v")}, slice_rows=slice_rows)
    expected = []
    for key in {r[0] for r in data}:
        group = sorted((r for r in data if r[0] == key),
                       key=lambda r: (r[1] is not None, r[1] or 0, r[2]))
        total = 0
        for i, r in enumerate(group):
            total += r[3]
            expected.append(r + (i + 1, group[i - 1][3] if i else None,
                                 group[i + 1][3] if i + 1 < len(group) else None, total))
    cols = ["k", "t", "id", "v", "pos", "p", "n", "r"]
    assert sorted(map(tuple, got.select(*cols).collect()), key=repr) == sorted(expected, key=repr)


def test_ordered_scan_keeps_rows_without_exchange_reuse(spark):
    df = spark.createDataFrame(hot_rows(), "k string, t int, id string, v decimal(38,18)").distinct()
    w = Window.partitionBy("k").orderBy(F.col("t").asc_nulls_first(), "id")
    want = df.select("k", "id", F.row_number().over(w).alias("pos"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = ordered_scan(df, ["k"], ["t", "id"], position="pos", slice_rows=100)
        assert sorted(map(tuple, got.select("k", "id", "pos").collect()), key=repr) == \
            sorted(map(tuple, want.collect()), key=repr)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
