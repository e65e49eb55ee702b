"""Ordered per-key scans (position, previous/next value, running sums) that split hot keys.

``Window.partitionBy(key).orderBy(...)`` sorts each key in one task; a retailer holding a third
of the ledger would then sort a third of the data in one task. Where no key has more than
``slice_rows`` rows, that window is used as it is. Otherwise this operator:

1. cuts the hot keys at quantiles of the leading order column, as many as their size asks for,
   and stores these cut points, so that every row's slice is fixed by the row itself;
2. computes positions, neighbours and running sums inside each (slice, key) segment;
3. reduces every segment to one summary row (row count, sums, first, last and latest known values,
   as a partial aggregate) and runs a small window over the summaries of each key to get the
   offsets carried into each slice;
4. joins the offsets back on (slice, key) and fixes the segment edges.

The summaries number about (keys + slices), so step 3 is cheap whatever the skew.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drawlake.operators.joins import join_null_safe
from drawlake.session import new_work_dir
from drawlake.sources.layout import clustered, dealt_by_range

SLICE_ROWS = 2_000_000


def _asc(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).asc_nulls_first()


def _cut_points(df: DataFrame, keys: list[str], lead: str,
                slice_rows: int | None) -> DataFrame | None:
    """The stored ``_cuts`` of each key with more than ``slice_rows`` rows; None if there is none.

    The table has one row per hot key, so at most one for every ``slice_rows`` rows of ``df``.
    """
    most = slice_rows or SLICE_ROWS
    hot = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > most)
    largest = hot.agg(F.max("_n")).first()[0]
    if largest is None:
        return None
    slices = -(-largest // most)
    points = [i / slices for i in range(1, slices)]
    path = new_work_dir(df.sparkSession, "cut-points")
    cuts = (join_null_safe(df.select(*keys, F.col(lead).alias("_lead")), hot, keys, "inner").groupBy(*keys)
            .agg(F.percentile_approx("_lead", points, 100 * slices).alias("_cuts")))
    cuts.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def ordered_scan(df: DataFrame, keys: Sequence[str], order: Sequence[str], *,
                 position: str | None = None,
                 previous: Mapping[str, str | Column] | None = None,
                 following: Mapping[str, str | Column] | None = None,
                 running: Mapping[str, Column] | None = None,
                 latest: Mapping[str, str | Column] | None = None,
                 slice_rows: int | None = None, drop_repeats: bool = False,
                 laid_out: bool = False) -> DataFrame:
    """Add ordered-window columns per ``keys``, ordering by ``order`` ascending, NULL first.

    position:  name of a 1-based row position column.
    previous:  output name -> column; the value on the previous row of the key (NULL first).
    following: output name -> column; the value on the next row of the key (NULL last).
    running:   output name -> expression; its sum over rows up to and including this one.
    latest:    output name -> column; its last value other than NULL up to and including this row.
    slice_rows: about how many rows of one key are ordered in one task (``SLICE_ROWS``).
    drop_repeats: keep one copy of exactly repeated rows.
    laid_out: the result is clustered on ``keys`` for writing. Unless a key has to be cut, the
    shuffle that brings its rows together does this too, so the rows move once.
    The first column of ``order`` is a number, date or time; rows of a key that are equal in it
    share a slice. ``order`` should make rows unique up to exact repeats, so the result is
    deterministic.
    """
    keys, order = list(keys), list(order)
    previous, following, running = dict(previous or {}), dict(following or {}), dict(running or {})
    latest = {name: F.col(src) if isinstance(src, str) else src for name, src in (latest or {}).items()}
    base_cols = df.columns
    rows = df.dropDuplicates() if drop_repeats else df
    cuts = _cut_points(df, keys, order[0], slice_rows)
    if cuts is None:
        if laid_out:
            rows = dealt_by_range(rows, keys)
        whole = Window.partitionBy(*keys).orderBy(*[_asc(c) for c in order])
        upto = whole.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return rows.select(
            *base_cols, *([F.row_number().over(whole).alias(position)] if position else []),
            *[F.lag(src, 1).over(whole).alias(name) for name, src in previous.items()],
            *[F.lead(src, 1).over(whole).alias(name) for name, src in following.items()],
            *[F.sum(expr).over(upto).alias(name) for name, expr in running.items()],
            *[F.last(src, ignorenulls=True).over(upto).alias(name) for name, src in latest.items()])

    # The slice depends on the row and the stored cut points alone, so it is the same wherever
    # the plan computes it.
    passed = F.filter("_cuts", lambda cut: cut < F.col(order[0]))
    ranged = (join_null_safe(rows, cuts, keys)
              .withColumn("_slice", F.greatest(F.lit(0), F.size(passed))).drop("_cuts")
              .select("*", *[expr.alias(f"_val_{name}") for name, expr in running.items()]))

    seg = Window.partitionBy("_slice", *keys).orderBy(*[_asc(c) for c in order])
    upto = seg.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.select(
        "*",
        F.row_number().over(seg).alias("_rn"),
        *[F.lag(src, 1).over(seg).alias(f"_lag_{name}") for name, src in previous.items()],
        *[F.lead(src, 1).over(seg).alias(f"_lead_{name}") for name, src in following.items()],
        *[F.sum(f"_val_{name}").over(upto).alias(f"_cum_{name}") for name in running],
        *[F.last(src, ignorenulls=True).over(upto).alias(f"_known_{name}") for name, src in latest.items()])

    # Summaries come straight from the sliced rows (a partial aggregate), not from the
    # windowed rows, so the segment sort runs once. ``order`` is total up to exact repeats,
    # so the first and last rows by the order struct are the window's first and last rows.
    order_struct = F.struct(*[F.col(c) for c in order])
    summary = ranged.groupBy("_slice", *keys).agg(
        F.count(F.lit(1)).alias("_cnt"),
        *[F.sum(f"_val_{name}").alias(f"_tot_{name}") for name in running],
        *[F.max_by(src, order_struct).alias(f"_last_{name}") for name, src in previous.items()],
        *[F.min_by(src, order_struct).alias(f"_first_{name}")
          for name, src in following.items()],
        *[F.max_by(src, F.when(src.isNotNull(), order_struct)).alias(f"_latest_{name}")
          for name, src in latest.items()])

    by_key = Window.partitionBy(*keys).orderBy("_slice")
    before = by_key.rowsBetween(Window.unboundedPreceding, -1)
    offsets = summary.select(
        "_slice", *keys, "_cnt",
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off_cnt"),
        *[F.sum(f"_tot_{name}").over(before).alias(f"_off_{name}") for name in running],
        *[F.lag(f"_last_{name}", 1).over(by_key).alias(f"_pl_{name}") for name in previous],
        *[F.lead(f"_first_{name}", 1).over(by_key).alias(f"_nf_{name}") for name in following],
        *[F.last(f"_latest_{name}", ignorenulls=True).over(before).alias(f"_pk_{name}") for name in latest])

    joined = join_null_safe(local, offsets, ["_slice", *keys], "inner")
    out = [F.col(c) for c in base_cols]
    if position:
        out.append((F.col("_off_cnt") + F.col("_rn")).alias(position))
    for name in previous:
        out.append(F.when(F.col("_rn") == 1, F.col(f"_pl_{name}"))
                   .otherwise(F.col(f"_lag_{name}")).alias(name))
    for name in following:
        out.append(F.when(F.col("_rn") == F.col("_cnt"), F.col(f"_nf_{name}"))
                   .otherwise(F.col(f"_lead_{name}")).alias(name))
    for name in running:
        cum_type = local.schema[f"_cum_{name}"].dataType
        out.append((F.coalesce(F.col(f"_off_{name}"), F.lit(0)) + F.col(f"_cum_{name}"))
                   .cast(cum_type).alias(name))
    out += [F.coalesce(f"_known_{name}", f"_pk_{name}").alias(name) for name in latest]
    scanned = joined.select(*out)
    return clustered(scanned, keys) if laid_out else scanned
