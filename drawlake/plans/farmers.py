"""Farmer analytics: reach estimates, return intervals, cohorts, multi-retailer buying."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drawlake.functions import valid_quantity
from drawlake.plans.bronze import instant_literal
from drawlake.plans.gold import FACT_ENTRIES_SQL

# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.05
RETURN_DAYS = 31
PRIOR_FARMERS = 10


def retailer_unique_farmers_approx(entries: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per retailer account over valid entries: rows and an HLL++ farmer estimate."""
    return entries.where(valid_quantity("quantity")).groupBy("retailer_account_id").agg(
        F.count(F.lit(1)).alias("total_entries"),
        F.approx_count_distinct("farmer_mobile", rsd).alias("unique_farmers_estimate"))


def farmer_unique_retailers_approx(enriched: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per farmer mobile (NULL one farmer): rows and an HLL++ retailer estimate."""
    return enriched.groupBy("farmer_mobile").agg(
        F.count(F.lit(1)).alias("total_entries"),
        F.approx_count_distinct("retailer_account_id", rsd).alias("unique_retailers_estimate"))


def daily_distinct_farmers_approx(fact: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per entry date: rows and an HLL++ estimate of distinct farmers."""
    return fact.where(F.col("entry_date").isNotNull()).groupBy("entry_date").agg(
        F.count(F.lit(1)).alias("entries"),
        F.approx_count_distinct("farmer_mobile", rsd).alias("farmers_estimate"))


def quantity_quantiles_by_zone(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per zone: rows and approximate 50th, 90th and 99th percentiles of quantity."""
    pct = F.percentile_approx("quantity", [0.5, 0.9, 0.99], accuracy)
    return (fact.where(F.col("quantity").isNotNull()).groupBy("zone")
            .agg(F.count(F.lit(1)).alias("entries"), pct.alias("_p"))
            .select("zone", "entries", F.col("_p")[0].cast("int").alias("p50"),
                    F.col("_p")[1].cast("int").alias("p90"),
                    F.col("_p")[2].cast("int").alias("p99")))


def notification_latency_quantiles(entries: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per notification status: rows with both times and approximate p50/p95 delay (s)."""
    micros = F.unix_micros("notification_sent_at") - F.unix_micros("created_at")
    delay = (micros.cast("decimal(38,0)") / F.lit(1_000_000)).cast("bigint")
    pct = F.percentile_approx(delay, [0.5, 0.95], accuracy)
    return (entries.where(F.col("notification_sent_at").isNotNull()
                          & F.col("created_at").isNotNull())
            .groupBy("notification_status")
            .agg(F.count(F.lit(1)).alias("rows"), pct.alias("_p"))
            .select("notification_status", "rows", F.col("_p")[0].alias("p50"),
                    F.col("_p")[1].alias("p95")))


def farmer_entry_intervals(fact: DataFrame) -> DataFrame:
    """Per farmer: entries, active days, first and last date, mean gap between entry dates."""
    rows = fact.where(F.col("farmer_mobile").isNotNull() & F.col("entry_date").isNotNull())
    agg = rows.groupBy("farmer_mobile").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("entry_date").alias("active_days"),
        F.min("entry_date").alias("first_date"), F.max("entry_date").alias("last_date"))
    return agg.withColumn("mean_gap_days", F.when(
        F.col("active_days") > 1,
        F.datediff("last_date", "first_date") / (F.col("active_days") - 1)))


def multi_retailer_farmers(fact: DataFrame) -> DataFrame:
    """Farmers at two or more retailers, with the share of entries at their main retailer."""
    pairs = (fact.where(F.col("farmer_mobile").isNotNull() & F.col("retailer_id").isNotNull())
             .groupBy("farmer_mobile", "retailer_id").agg(F.count(F.lit(1)).alias("_n")))
    return (pairs.groupBy("farmer_mobile")
            .agg(F.count(F.lit(1)).alias("retailers"), F.sum("_n").alias("entries"),
                 F.max("_n").alias("_top"))
            .where(F.col("retailers") >= 2)
            .select("farmer_mobile", "retailers", "entries",
                    (F.col("_top") / F.col("entries")).alias("top_retailer_share")))


def farmer_monthly_cohorts(fact: DataFrame) -> DataFrame:
    """Active farmers per (first month, activity month), with whole months between them.

    A farmer's active months are bounded by the campaign calendar, so collecting them per
    farmer stays small whatever the data volume.
    """
    months = (fact.where(F.col("farmer_mobile").isNotNull() & F.col("year_month").isNotNull())
              .groupBy("farmer_mobile")
              .agg(F.array_sort(F.collect_set("year_month")).alias("_months")))
    active = months.select(F.col("_months")[0].alias("cohort_month"),
                           F.explode("_months").alias("activity_month"))
    def month_index(c: str):
        return F.substring(c, 1, 4).cast("int") * 12 + F.substring(c, 6, 2).cast("int")
    return active.groupBy("cohort_month", "activity_month").agg(
        F.count(F.lit(1)).alias("active_farmers")).select(
        "cohort_month", "activity_month",
        (month_index("activity_month") - month_index("cohort_month")).cast("int")
        .alias("months_since"), "active_farmers")


def _habits(entries: DataFrame, cutoff: Column, until: Column) -> DataFrame:
    """Each farmer's entries before ``cutoff``, coarse habits, and whether they came back before
    ``until``. Entries sent twice count once."""
    past = F.col("created_at") < cutoff
    return (entries.where(F.col("created_at") < until).groupBy("farmer_mobile").agg(
        F.count_distinct(F.when(past, F.col("id"))).alias("entries_before"),
        F.max(F.when(past, F.col("created_at"))).alias("last"),
        F.max(~past).alias("returned"))
        .where(F.col("entries_before") > 0)
        .select("farmer_mobile", "entries_before", "returned",
                F.floor(2 * F.log2("entries_before")).alias("often"),
                F.least(F.lit(3), F.floor(F.datediff(cutoff, "last") / RETURN_DAYS)).alias("ago")))


def farmer_return_scores(entries: DataFrame, cutoff: dt.datetime | str) -> DataFrame:
    """How likely each farmer is to enter again in the ``RETURN_DAYS`` days from ``cutoff`` on.

    The score is the share of farmers with the same habits (how often they entered, how long ago
    they last did) who came back in the period just before the cutoff. Few farmers with a habit pull
    its share towards the overall one. Nothing after the cutoff enters a score.
    """
    valid = entries.where(valid_quantity("quantity") & F.col("farmer_mobile").isNotNull()
                          & F.col("created_at").isNotNull())
    now, period = instant_literal(cutoff), F.make_dt_interval(F.lit(RETURN_DAYS))
    earlier = _habits(valid, now - period, now)
    came = F.sum(F.col("returned").cast("int"))
    overall = F.coalesce(earlier.agg(F.avg(F.col("returned").cast("int"))).scalar(), F.lit(0.5))
    shares = earlier.groupBy("often", "ago").agg(came.alias("came"), F.count(F.lit(1)).alias("farmers"))
    score = ((F.coalesce("came", F.lit(0)) + PRIOR_FARMERS * overall)
             / (F.coalesce("farmers", F.lit(0)) + PRIOR_FARMERS))
    return _habits(valid, now, now + period).join(shares, ["often", "ago"], "left").select(
        "farmer_mobile", "entries_before", score.cast("double").alias("score"), "returned")


# Reference SQL (DuckDB, over the source tables registered as views under their names).
FARMER_ENTRY_INTERVALS_SQL = f"""
WITH fact AS ({FACT_ENTRIES_SQL}),
a AS (SELECT farmer_mobile, CAST(count(*) AS BIGINT) AS entries,
             CAST(count(DISTINCT entry_date) AS BIGINT) AS active_days,
             min(entry_date) AS first_date, max(entry_date) AS last_date
      FROM fact WHERE farmer_mobile IS NOT NULL AND entry_date IS NOT NULL
      GROUP BY farmer_mobile)
SELECT *, CASE WHEN active_days > 1
               THEN date_diff('day', first_date, last_date) / (active_days - 1) END
           AS mean_gap_days
FROM a
"""

MULTI_RETAILER_FARMERS_SQL = f"""
WITH fact AS ({FACT_ENTRIES_SQL}),
p AS (SELECT farmer_mobile, retailer_id, count(*) AS n FROM fact
      WHERE farmer_mobile IS NOT NULL AND retailer_id IS NOT NULL GROUP BY ALL)
SELECT farmer_mobile, CAST(count(*) AS BIGINT) AS retailers, CAST(sum(n) AS BIGINT) AS entries,
       max(n) / sum(n) AS top_retailer_share
FROM p GROUP BY farmer_mobile HAVING count(*) >= 2
"""

FARMER_MONTHLY_COHORTS_SQL = f"""
WITH fact AS ({FACT_ENTRIES_SQL}),
a AS (SELECT DISTINCT farmer_mobile, year_month FROM fact
      WHERE farmer_mobile IS NOT NULL AND year_month IS NOT NULL),
c AS (SELECT farmer_mobile, min(year_month) AS cohort_month FROM a GROUP BY farmer_mobile)
SELECT c.cohort_month, a.year_month AS activity_month,
       CAST((CAST(substr(a.year_month, 1, 4) AS INTEGER) * 12
             + CAST(substr(a.year_month, 6, 2) AS INTEGER))
            - (CAST(substr(c.cohort_month, 1, 4) AS INTEGER) * 12
               + CAST(substr(c.cohort_month, 6, 2) AS INTEGER)) AS INTEGER) AS months_since,
       CAST(count(*) AS BIGINT) AS active_farmers
FROM a JOIN c USING (farmer_mobile)
GROUP BY ALL
"""
