"""Distinct farmers over any range of days, from stored daily sketches.

Distinct counts of single days can't be added up, but their sketches can be merged. One sketch
per day, zone and state is stored; a range of days, however long, then reads only those.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SKETCH_BITS = 13  # 8192 registers to a sketch: a standard error of 1.2 %


def daily_reach(fact: DataFrame) -> DataFrame:
    """Entries and a sketch of the farmers for each day, zone and state, ordered by day."""
    return (fact.where(F.col("entry_date").isNotNull()).groupBy("entry_date", "zone", "state")
            .agg(F.count(F.lit(1)).alias("entries"), F.hll_sketch_agg("farmer_mobile", F.lit(SKETCH_BITS)).alias("farmers"))
            .repartitionByRange("entry_date").sortWithinPartitions("entry_date", "zone", "state"))


def farmer_reach(summaries: DataFrame, first_day: dt.date | str, last_day: dt.date | str) -> DataFrame:
    """Entries and estimated distinct farmers per state, per zone and overall, both days included.

    ``summaries`` is a stored result of ``daily_reach``; only the days asked for are read.
    """
    days = summaries.where(F.col("entry_date").between(F.lit(str(first_day)).cast("date"), F.lit(str(last_day)).cast("date")))

    def level(name: str, zone: Column, state: Column, *keys: str) -> DataFrame:
        merged = days.groupBy(*keys).agg(F.coalesce(F.sum("entries"), F.lit(0)).alias("entries"),
                                         F.hll_union_agg("farmers").alias("farmers"))
        estimate = F.coalesce(F.hll_sketch_estimate("farmers"), F.lit(0))
        return merged.select(F.lit(name).alias("level"), zone.alias("zone"), state.alias("state"), "entries",
                             estimate.alias("farmers_estimate"))

    none = F.lit(None).cast("string")
    return (level("state", F.col("zone"), F.col("state"), "zone", "state")
            .unionByName(level("zone", F.col("zone"), none, "zone")).unionByName(level("all", none, none)))
