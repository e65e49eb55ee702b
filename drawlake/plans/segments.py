"""Farmer segments by how often, how much and how recently they buy.

Farmers are first counted on a fine grid of the three measures, so every round of the clustering
reads a small table whatever the number of farmers. All sums are over whole numbers and hence
exact, so the same entries give the same segments in any order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drawlake.functions import utc_date, valid_quantity
from drawlake.plans.merge import merge_latest
from drawlake.sources.sinks import staged

SEGMENTS = 5
GRID = 20  # cells to a standard deviation
ROUNDS = 10

_UNITS = 100_000
_AXES = ("x", "y", "z")


def farmer_measures(entries: DataFrame) -> DataFrame:
    """``entries``, ``quantity`` and ``idle_days`` of every farmer, each valid entry once."""
    current = merge_latest(None, entries, "id", "notification_sent_at").where(
        valid_quantity("quantity") & F.col("farmer_mobile").isNotNull() & F.col("created_at").isNotNull())
    farmers = staged(current.groupBy("farmer_mobile").agg(
        F.count(F.lit(1)).alias("entries"), F.sum("quantity").cast("decimal(38,18)").alias("quantity"),
        utc_date(F.max("created_at")).alias("last")), "farmer-measures")
    newest = farmers.agg(F.max("last")).scalar()
    return farmers.select("farmer_mobile", "entries", "quantity", F.datediff(newest, "last").alias("idle_days"))


def _on_grid(farmers: DataFrame) -> list[Column]:
    """Cell of a farmer on each axis: logarithms of entries and quantity, and idle days, all
    centred and scaled by their standard deviation."""
    raw = [F.round(F.ln("entries") * _UNITS), F.round(F.ln(F.col("quantity").cast("double")) * _UNITS),
           F.col("idle_days") * _UNITS]
    raw = [c.cast("decimal(20,0)") for c in raw]
    n, *sums = farmers.agg(F.count(F.lit(1)), *[F.sum(c) for c in raw], *[F.sum(c * c) for c in raw]).first()
    cells = []
    for column, total, squares in zip(raw, sums[:3], sums[3:]):
        variance = int(n * squares - total * total) / n / n if n else 0
        mean = int(total) / n if n else 0
        cells.append(F.round((column.cast("double") - mean) * (GRID / variance ** 0.5 if variance else 0)).cast("bigint"))
    return cells


def _nearest(centers: list[tuple[float, ...]]) -> Column:
    """Number of the nearest center, from 1; the lowest one of equals."""
    ranked = [F.struct(sum((F.col(a) - v) * (F.col(a) - v) for a, v in zip(_AXES, center)).alias("d"),
                       F.lit(n).alias("n")) for n, center in enumerate(centers, 1)]
    return (F.least(*ranked) if len(ranked) > 1 else ranked[0])["n"]


def _centers(cells: DataFrame, k: int, rounds: int) -> list[tuple[float, ...]]:
    """Means of ``k`` clusters: the widest one is split along its widest axis until there are
    ``k``, and then means and members follow each other until they settle or ``rounds`` are over."""
    centers = [(0.0,) * len(_AXES)]
    sums = [F.sum(F.col("farmers") * F.col(a)) for a in _AXES] + [F.sum(F.col("farmers") * F.col(a) * F.col(a)) for a in _AXES]
    settled = 0
    for _ in range(rounds):
        groups = cells.groupBy(_nearest(centers).alias("segment")).agg(F.sum("farmers"), *sums).collect()
        means = {g[0]: tuple(int(s) / g[1] for s in g[2:5]) for g in groups}
        updated = [means.get(i, c) for i, c in enumerate(centers, 1)]
        settled = settled + 1 if updated == centers else 0
        centers = updated
        if len(centers) < k:
            spread, segment, axis = max(((int(g[5 + a]) - int(g[2 + a]) ** 2 / g[1], g[0], a)
                                         for g in groups for a in range(len(_AXES))), default=(0, 1, 0))
            if spread <= 0:
                break
            size = next(g[1] for g in groups if g[0] == segment)
            for sign in (1, -1):
                moved = list(centers[segment - 1])
                moved[axis] += sign * (spread / size) ** 0.5
                centers.append(tuple(moved))
            del centers[segment - 1]
        elif settled:
            break
    return centers


def farmer_segments(entries: DataFrame, segments: int = SEGMENTS) -> DataFrame:
    """Every farmer with their measures and a segment from 1 to ``segments``.

    Farmers with equal measures share a segment; what a segment's number stands for is left to the
    data.
    """
    farmers = staged(farmer_measures(entries), "farmer-measures")
    placed = farmers.select("*", *[c.alias(a) for c, a in zip(_on_grid(farmers), _AXES)])
    cells = staged(placed.groupBy(*_AXES).agg(F.count(F.lit(1)).alias("farmers")), "farmer-grid")
    segment = _nearest(_centers(cells, segments, ROUNDS)).cast("int")
    return placed.select("farmer_mobile", "entries", "quantity", "idle_days", segment.alias("segment"))
