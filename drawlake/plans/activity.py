"""Patterns over time: bursts of entries, unusual days and how long farmers stay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drawlake.functions import normalized_mobile, utc_date, valid_quantity
from drawlake.operators.ordered import ordered_scan
from drawlake.plans.gold import FACT_ENTRIES_SQL
from drawlake.plans.merge import ENTRY_LATEST_SQL, merge_latest
from drawlake.sources.sinks import staged

PAST_WEEKS = 8


def farmer_entry_bursts(entries: DataFrame, gap_seconds: int = 3600, slice_rows: int | None = None) -> DataFrame:
    """Runs of two or more entries by one farmer, each at most ``gap_seconds`` after the one before.

    All spellings of a mobile number are one farmer; an entry that was sent again counts once.
    """
    valid = merge_latest(None, entries, "id", "notification_sent_at").where(
        valid_quantity("quantity") & F.col("created_at").isNotNull())
    rows = staged(valid.select(normalized_mobile("farmer_mobile").alias("normalized_mobile"), "created_at", "id",
                               "retailer_account_id", "quantity").where(F.col("normalized_mobile") != ""),
                  "farmer-entries")
    key, order = ["normalized_mobile"], ["created_at", "id"]
    gaps = ordered_scan(rows, key, order, previous={"_before": "created_at"}, slice_rows=slice_rows)
    pause = F.unix_micros("created_at") - F.unix_micros("_before")
    begins = F.when(F.col("_before").isNull() | (pause > gap_seconds * 1_000_000), F.col("created_at"))
    bursts = ordered_scan(gaps, key, order, latest={"started_at": begins}, slice_rows=slice_rows)
    return (bursts.groupBy(*key, "started_at").agg(
        F.max("created_at").alias("ended_at"), F.count(F.lit(1)).alias("entries"),
        F.count_distinct("retailer_account_id").alias("retailers"),
        F.sum("quantity").cast("decimal(38,18)").alias("quantity")).where("entries > 1"))


def _median(values: Column) -> Column:
    """Median of an even number of values."""
    ranked = F.array_sort(values)
    return (ranked[PAST_WEEKS // 2 - 1] + ranked[PAST_WEEKS // 2]) / F.lit(2.0)


def retailer_unusual_days(fact: DataFrame, times: int = 5) -> DataFrame:
    """Days on which a retailer's entries lie far from the median of the past same weekdays.

    Far means more than ``times`` the median deviation of these ``PAST_WEEKS`` days, or than
    ``times`` entries if that is below one. Days without entries count as zero. They need no rows: each
    day with entries is handed on to itself and to the weeks that it will be compared with.
    """
    daily = (fact.where(F.col("retailer_id").isNotNull() & F.col("entry_date").isNotNull())
             .groupBy("retailer_id", "entry_date").agg(F.count_distinct("entry_id").alias("n")))
    handed_on = daily.select("retailer_id", "entry_date", "n", F.explode(F.sequence(F.lit(0), F.lit(PAST_WEEKS))).alias("later"))
    first, last = fact.agg(F.min("entry_date")).scalar(), fact.agg(F.max("entry_date")).scalar()
    days = (handed_on.select("retailer_id", F.date_add("entry_date", F.col("later") * 7).alias("entry_date"), "n", "later")
            .groupBy("retailer_id", "entry_date").agg(
                F.coalesce(F.sum(F.when(F.col("later") == 0, F.col("n"))), F.lit(0)).alias("entries"),
                F.collect_list(F.when(F.col("later") > 0, F.col("n"))).alias("past")))
    past = F.concat("past", F.array_repeat(F.lit(0).cast("long"), PAST_WEEKS - F.size("past")))
    judged = (days.where((F.col("entry_date") >= F.date_add(first, 7 * PAST_WEEKS)) & (F.col("entry_date") <= last))
              .withColumn("past", past).withColumn("usual_entries", _median(F.col("past")))
              .withColumn("spread", _median(F.transform("past", lambda n: F.abs(n - F.col("usual_entries"))))))
    off = F.abs(F.col("entries") - F.col("usual_entries"))
    return judged.where(off > times * F.greatest(F.col("spread"), F.lit(1.0))).select(
        "retailer_id", "entry_date", "entries", "usual_entries", "spread")


def farmer_activity_survival(entries: DataFrame, idle_days: int = 30) -> DataFrame:
    """Share of farmers still active after each number of days (Kaplan-Meier estimate).

    A farmer has left if the last entry is more than ``idle_days`` before the newest one of all. The
    others may go on, so they count as at risk up to their last entry and never as having left.
    """
    dated = entries.where(valid_quantity("quantity") & F.col("farmer_mobile").isNotNull()
                          & F.col("created_at").isNotNull())
    newest = dated.agg(F.max(utc_date("created_at"))).scalar()
    spans = dated.groupBy("farmer_mobile").agg(F.min("created_at").alias("first"), F.max("created_at").alias("last"))
    left = F.datediff(newest, utc_date("last")) > idle_days
    days = (spans.groupBy(F.datediff(utc_date("last"), utc_date("first")).alias("days"))
            .agg(F.count(F.lit(1)).alias("farmers"), F.count_if(left).alias("left_farmers")))
    # From here on there is one row per day of the campaign at most.
    longer = Window.orderBy("days").rowsBetween(0, Window.unboundedFollowing)
    upto = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = days.select("days", F.sum("farmers").over(longer).alias("at_risk"), "left_farmers")
    stayed = 1 - F.col("left_farmers") / F.col("at_risk")
    return at_risk.select("days", "at_risk", "left_farmers", F.product(stayed).over(upto).alias("survival"))


# Reference SQL (DuckDB, over the source tables registered as views under their names).
FARMER_ENTRY_BURSTS_SQL = f"""
WITH d AS (
    SELECT *, regexp_replace(farmer_mobile, '[^0-9]', '', 'g') AS digits FROM ({ENTRY_LATEST_SQL})
    WHERE quantity > 0 AND quantity < 10000 AND created_at IS NOT NULL
), e AS (
    SELECT CASE WHEN length(digits) = 12 AND starts_with(digits, '91') THEN substr(digits, 3) ELSE digits END AS m,
           created_at AS t, id, retailer_account_id AS r, quantity AS q FROM d WHERE digits <> ''
), f AS (
    SELECT *, coalesce(t - lag(t) OVER w > INTERVAL 1 HOUR, true) AS new FROM e WINDOW w AS (PARTITION BY m ORDER BY t, id)
), g AS (SELECT *, count(*) FILTER (new) OVER (PARTITION BY m ORDER BY t, id) AS burst FROM f)
SELECT m AS normalized_mobile, min(t) AS started_at, max(t) AS ended_at, count(*) AS entries,
       count(DISTINCT r) AS retailers, CAST(sum(q) AS DECIMAL(38, 18)) AS quantity
FROM g GROUP BY m, burst HAVING count(*) > 1
"""

RETAILER_UNUSUAL_DAYS_SQL = f"""
WITH f AS ({FACT_ENTRIES_SQL}),
d AS (SELECT CAST(unnest(generate_series(min(entry_date), max(entry_date), INTERVAL 1 DAY)) AS DATE) AS day FROM f),
n AS (SELECT retailer_id AS r, entry_date AS day, count(DISTINCT entry_id) AS n FROM f
      WHERE retailer_id IS NOT NULL AND entry_date IS NOT NULL GROUP BY ALL),
g AS (SELECT r, d.day, coalesce(n, 0) AS n FROM (SELECT DISTINCT r FROM n) CROSS JOIN d LEFT JOIN n USING (r, day)),
w AS (
    SELECT *, list(n) OVER (PARTITION BY r, dayofweek(day) ORDER BY day ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS past
    FROM g
), m AS (SELECT *, list_median(past) AS usual FROM w WHERE len(past) = 8),
s AS (SELECT *, list_median([abs(x - usual) FOR x IN past]) AS spread FROM m)
SELECT r AS retailer_id, day AS entry_date, n AS entries, usual AS usual_entries, spread
FROM s WHERE abs(n - usual) > 5 * greatest(spread, 1)
"""

FARMER_ACTIVITY_SURVIVAL_SQL = """
WITH e AS (
    SELECT farmer_mobile AS m, CAST(timezone('UTC', created_at) AS DATE) AS day FROM lucky_draw
    WHERE quantity > 0 AND quantity < 10000 AND farmer_mobile IS NOT NULL AND created_at IS NOT NULL
), f AS (
    SELECT date_diff('day', min(day), max(day)) AS days, (SELECT max(day) FROM e) - max(day) > 30 AS gone FROM e GROUP BY m
), c AS (
    SELECT d.days, (SELECT count(*) FROM f WHERE f.days >= d.days) AS at_risk,
           (SELECT count(*) FROM f WHERE f.days = d.days AND gone) AS left_farmers FROM (SELECT DISTINCT days FROM f) d
)
SELECT CAST(days AS INTEGER) AS days, at_risk, left_farmers,
       product(1 - left_farmers / at_risk) OVER (ORDER BY days) AS survival FROM c
"""
