"""Mined hard negatives against a plain search over all pairs."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from drawlake.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, score string, id string"


def expected(rows, every: int) -> set:
    kept = {}
    for key, vector, label, *_ in rows:
        if label is None or vector is None or not all(x is not None and math.isfinite(x) for x in vector):
            continue
        kept[key] = min(kept.get(key, (label, vector)), (label, vector))
    kept = {k: (label, [math.floor(256 * x) for x in v]) for k, (label, v) in kept.items()}
    found = set()
    for anchor, (label, own) in kept.items():
        if anchor % every:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(own, v)), k) for k, (_, v) in kept.items() if k != anchor)
        for score, positive in [r for r in ranked if kept[r[1]][0] == label][:5]:
            near = [(s, k) for s, k in ranked if kept[k][0] != label and 50 * -score <= 100 * -s <= 95 * -score][:3]
            found |= {(anchor, positive, n, k, -score, -s) for n, (s, k) in enumerate(near, 1)}
    return found


def vectors(seed: int, n: int, width: int = 6) -> list[tuple]:
    """Rows with many ties: few directions, repeated vectors and small whole steps."""
    rng = random.Random(seed)
    return [(i, [float(rng.randrange(-3, 4)) / 8 for _ in range(width)], rng.randrange(3), "mine", "mine")
            for i in range(n)]


@pytest.mark.parametrize("seed", range(4))
def test_matches_a_search_over_all_pairs(spark, seed):
    rows = vectors(seed, 150)
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 7 == 0).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == expected(rows, 7) != set()


def test_odd_rows(spark):
    rows = vectors(9, 60)
    rows += [(100, None, 1, "", ""), (105, [0.1, None], 1, "", ""), (112, [float("nan")] * 6, 1, "", ""),
             (119, [float("inf")] * 6, 2, "", ""), (126, [0.5] * 6, None, "", ""), (133, [], 1, "", ""),
             (140, [0.5, 0.25], 1, "", ""), (147, [3e9] * 6, 2, "", ""), (148, [2e9] * 6, 1, "", ""), rows[7], rows[8],
             (14, [0.5] * 6, 0, "", "")]
    odd = spark.createDataFrame(rows, SCHEMA)
    assert set(map(tuple, mine_hard_negatives(odd, F.col("vec_id") % 7 == 0).collect())) == expected(rows, 7)
    nothing = mine_hard_negatives(odd.where("false"), F.col("vec_id") % 7 == 0)
    assert nothing.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert nothing.collect() == []
