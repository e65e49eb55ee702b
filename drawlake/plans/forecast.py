"""Daily entry and quantity forecast per zone for the rest of the campaign.

Per zone, the daily series of the ``history_days`` days before the cutoff (zero-filled) is
fitted with a least-squares line (``regr_slope`` / ``regr_intercept``) plus an additive
weekday effect (mean residual per weekday). Each remaining campaign day gets
``max(0, line + weekday effect)``. Everything is a grouped aggregate over one row per zone
and day, so the cost grows with zones x days, not with entries.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drawlake.operators.joins import join_null_safe


def _date(value: dt.date | str):
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def daily_entries_forecast(fact: DataFrame, as_of: dt.date | str, campaign_end: dt.date | str,
                           history_days: int = 28) -> DataFrame:
    """Forecast per zone and day from ``as_of`` to ``campaign_end`` (both inclusive)."""
    cutoff, end = _date(as_of), _date(campaign_end)
    start = F.date_sub(cutoff, history_days)
    history = fact.where((F.col("entry_date") >= start) & (F.col("entry_date") < cutoff))
    daily = history.groupBy("zone", "entry_date").agg(
        F.count(F.lit(1)).alias("entries"), F.sum("quantity").alias("quantity"))
    zones = fact.where(F.col("entry_date") < cutoff).select("zone").distinct()
    grid = zones.select("zone", F.explode(F.sequence(start, F.date_sub(cutoff, 1)))
                        .alias("entry_date"))
    series = join_null_safe(grid, daily, ["zone", "entry_date"], "left").select(
        "zone", "entry_date",
        F.coalesce("entries", F.lit(0)).cast("double").alias("entries"),
        F.coalesce("quantity", F.lit(0)).cast("double").alias("quantity"),
        F.datediff("entry_date", cutoff).cast("double").alias("x"),
        F.dayofweek("entry_date").alias("weekday"))
    lines = series.groupBy("zone").agg(
        *[F.regr_slope(m, "x").alias(f"{m}_slope") for m in ("entries", "quantity")],
        *[F.regr_intercept(m, "x").alias(f"{m}_icpt") for m in ("entries", "quantity")])
    fitted = join_null_safe(series, lines, ["zone"], "inner")
    effects = fitted.groupBy("zone", "weekday").agg(*[
        F.avg(F.col(m) - (F.col(f"{m}_icpt") + F.col(f"{m}_slope") * F.col("x")))
        .alias(f"{m}_week") for m in ("entries", "quantity")])
    future = lines.select("*", F.explode(F.sequence(cutoff, end)).alias("forecast_date"))
    future = future.withColumns({"x": F.datediff("forecast_date", cutoff).cast("double"),
                                 "weekday": F.dayofweek("forecast_date")})
    out = join_null_safe(future, effects, ["zone", "weekday"], "left")

    def predict(m: str):
        line = F.col(f"{m}_icpt") + F.col(f"{m}_slope") * F.col("x")
        return F.greatest(F.lit(0.0), line + F.coalesce(F.col(f"{m}_week"), F.lit(0.0)))

    return out.select("zone", "forecast_date", (F.col("x") + 1).cast("int").alias("days_ahead"),
                      predict("entries").alias("forecast_entries"),
                      predict("quantity").alias("forecast_quantity"))
