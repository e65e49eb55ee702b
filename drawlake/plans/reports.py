"""Dashboard analytics over the entry fact, the calendar and the retailer dimension.

All inputs are reporting-layer tables; every report is a grouped aggregate, so Spark combines
partial results on the map side before shuffling on the (small) group keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drawlake.functions import month_key, utc_date, valid_quantity
from drawlake.operators.joins import join_null_safe
from drawlake.plans.gold import DIM_DATE_SQL, FACT_ENTRIES_SQL, RETAILER_LEADERBOARD_SQL
from drawlake.plans.silver import ENRICHED_ENTRIES_SQL, FARMER_PROFILES_SQL
from drawlake.operators.ranking import competition_rank, top_k_with_ties


def _kpis(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("total_entries"),
                                 F.sum("quantity").alias("total_quantity"))


def kpi_summary(fact: DataFrame) -> DataFrame:
    """Two rows: metric 'quantity' (sum of quantity, 0 if none) and 'entries' (row count)."""
    totals = fact.agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity"),
                      F.count(F.lit(1)).alias("entries"))
    return totals.select(F.explode(F.array(
        F.struct(F.lit("quantity").alias("metric"), F.col("quantity").alias("value")),
        F.struct(F.lit("entries").alias("metric"), F.col("entries").alias("value")))).alias("m")
    ).select("m.metric", "m.value")


def zone_performance(fact: DataFrame) -> DataFrame:
    """KPIs per zone (NULL a zone) and each zone's share of all entries and quantity."""
    zones = _kpis(fact, "zone")
    # Campaign totals from the zone aggregate itself: one row per zone, a small window.
    everything = Window.partitionBy()
    all_entries = F.sum("total_entries").over(everything)
    all_quantity = F.sum("total_quantity").over(everything)
    return zones.select(
        "zone", "total_entries", "total_quantity",
        (F.col("total_entries") / all_entries).alias("entries_share"),
        F.when(all_quantity != 0, F.col("total_quantity") / all_quantity).alias("quantity_share"))


def state_drilldown(fact: DataFrame) -> DataFrame:
    """KPIs per (zone, state), per zone, and overall, told apart by ``level``.

    Subtotals add up the few state rows. The overall row comes from a global aggregate, which
    has a row for an empty fact as well.
    """
    states = _kpis(fact, "zone", "state")
    add_up = [F.sum(c).alias(c) for c in ("total_entries", "total_quantity")]
    none = F.lit(None).cast("string")
    levels = (states.withColumn("level", F.lit("state"))
              .unionByName(states.groupBy("zone").agg(*add_up)
                           .withColumns({"level": F.lit("zone"), "state": none}))
              .unionByName(states.agg(*add_up)
                           .withColumns({"level": F.lit("all"), "zone": none, "state": none})))
    return levels.select("level", "zone", "state",
                         F.coalesce("total_entries", F.lit(0)).alias("total_entries"),
                         F.coalesce(F.col("total_quantity"), F.lit(0)).cast("bigint")
                         .alias("total_quantity"))


def _combined(rows: DataFrame, *columns: str) -> DataFrame:
    """Entries (``n``) and quantity (``q``) per combination of ``columns``.

    Several distinct counts multiply the rows that they start from, so they start from these.
    """
    return rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("q"))


def retailer_profile(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Per distinct dimension retailer: KPIs, farmers, active days and quantity per entry."""
    # The days of a campaign are few, so each retailer's set of them is small.
    stats = (fact.where(F.col("retailer_id").isNotNull()).groupBy("retailer_id", "farmer_mobile")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("q"), F.collect_set("entry_date").alias("days"))
             .groupBy("retailer_id").agg(
                 F.sum("n").alias("total_entries"), F.sum("q").alias("total_quantity"),
                 F.count("farmer_mobile").alias("unique_farmers"),
                 F.size(F.array_distinct(F.flatten(F.collect_set("days")))).cast("bigint").alias("active_days")))
    retailers = dim.where(F.col("retailer_id").isNotNull()).select("retailer_id").distinct()
    joined = retailers.join(stats, "retailer_id", "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "retailer_id",
        F.coalesce("total_entries", zero).alias("total_entries"),
        F.coalesce("total_quantity", zero).alias("total_quantity"),
        F.coalesce("unique_farmers", zero).alias("unique_farmers"),
        F.coalesce("active_days", zero).alias("active_days"),
        (F.col("total_quantity") / F.col("total_entries")).alias("quantity_per_entry"))


def month_spine(fact: DataFrame) -> DataFrame:
    """Every 'yyyy-MM' from the earliest to the latest month of the fact."""
    months = F.to_date(F.concat(F.col("year_month"), F.lit("-01")))
    bounds = fact.where(F.col("year_month").isNotNull()).agg(
        F.min(months).alias("first"), F.max(months).alias("last"))
    starts = bounds.select(F.explode(F.sequence(
        "first", "last", F.make_ym_interval(F.lit(0), F.lit(1)))).alias("_month"))
    return starts.select(F.date_format("_month", "yyyy-MM").alias("year_month"))


def mom_trend(fact: DataFrame) -> DataFrame:
    """Monthly KPIs, empty months as 0, with change and percent change from the last month."""
    monthly = _kpis(fact.where(F.col("year_month").isNotNull()), "year_month")
    filled = month_spine(fact).join(monthly, "year_month", "left").select(
        "year_month", F.coalesce("total_entries", F.lit(0)).cast("bigint").alias("total_entries"),
        F.coalesce("total_quantity", F.lit(0)).cast("bigint").alias("total_quantity"))
    # One row per calendar month of the campaign: a small, bounded window.
    w = Window.orderBy("year_month")
    prev_e, prev_q = F.lag("total_entries").over(w), F.lag("total_quantity").over(w)
    staged = filled.select("*", prev_e.alias("_pe"), prev_q.alias("_pq"))
    return staged.select(
        "year_month", "total_entries", "total_quantity",
        (F.col("total_entries") - F.col("_pe")).alias("entries_change"),
        (F.col("total_quantity") - F.col("_pq")).alias("quantity_change"),
        F.when(F.col("_pe") != 0, F.lit(100.0) * (F.col("total_entries") - F.col("_pe"))
               / F.col("_pe")).alias("entries_change_pct"),
        F.when(F.col("_pq") != 0, F.lit(100.0) * (F.col("total_quantity") - F.col("_pq"))
               / F.col("_pq")).alias("quantity_change_pct"))


def daily_tracking(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Daily KPIs over the calendar, zero-filled, with running totals."""
    daily = _kpis(fact.where(F.col("entry_date").isNotNull()), "entry_date") \
        .withColumnRenamed("entry_date", "date")
    filled = dates.select("date").join(daily, "date", "left").select(
        "date", F.coalesce("total_entries", F.lit(0)).cast("bigint").alias("total_entries"),
        F.coalesce("total_quantity", F.lit(0)).cast("bigint").alias("total_quantity"))
    # One row per calendar day: the running window covers the campaign span only.
    upto = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return filled.select("*", F.sum("total_entries").over(upto).alias("running_entries"),
                         F.sum("total_quantity").over(upto).alias("running_quantity"))


def top_retailers(board: DataFrame, k: int = 10) -> DataFrame:
    """Leaderboard rows ranked at most ``k`` overall, per zone and per state; ties kept.

    Each leaderboard row is expanded into its three (scope, scope value, rank) views in one
    pass, then cut at ``k``, so the leaderboard is read once.
    """
    scopes = F.array(
        F.struct(F.lit("overall").alias("scope"), F.lit(None).cast("string").alias("scope_value"),
                 F.col("rank_overall").alias("rank")),
        F.struct(F.lit("zone").alias("scope"), F.col("zone").alias("scope_value"),
                 F.col("rank_in_zone").alias("rank")),
        F.struct(F.lit("state").alias("scope"), F.col("state").alias("scope_value"),
                 F.col("rank_in_state").alias("rank")))
    cols = ["retailer_id", "legal_name", "total_entries", "total_quantity"]
    expanded = board.select(F.explode(scopes).alias("s"), *cols)
    return top_k_with_ties(expanded.select("s.scope", "s.scope_value", "s.rank", *cols), "rank", k)


def campaign_participation(fact: DataFrame) -> DataFrame:
    """Per month: active, first-time and returning farmers, and active retailers.

    Each farmer's active months are collected once (bounded by the campaign calendar), so
    the first month and the monthly activity come from one shuffle on the farmer.
    """
    rows = fact.where(F.col("year_month").isNotNull())
    months = (rows.where(F.col("farmer_mobile").isNotNull()).groupBy("farmer_mobile")
              .agg(F.array_sort(F.collect_set("year_month")).alias("_months")))
    farmers = (months.select(F.posexplode("_months").alias("_pos", "year_month"))
               .groupBy("year_month").agg(
                   F.count(F.lit(1)).alias("active_farmers"),
                   F.count(F.when(F.col("_pos") == 0, F.lit(1))).alias("new_farmers")))
    retailers = rows.groupBy("year_month").agg(
        F.count_distinct("retailer_id").alias("active_retailers"))
    zero = F.lit(0).cast("bigint")
    return retailers.join(farmers, "year_month", "left").select(
        "year_month", F.coalesce("active_farmers", zero).alias("active_farmers"),
        F.coalesce("new_farmers", zero).alias("new_farmers"),
        (F.coalesce("active_farmers", zero) - F.coalesce("new_farmers", zero))
        .alias("returning_farmers"), "active_retailers")


def geo_segmentation(fact: DataFrame) -> DataFrame:
    """KPIs per (zone, sales_region, state, district), with a quartile by entries within zone.

    Quartiles follow ``ntile(4)`` over the areas of a zone ordered by entries (descending),
    then region, state and district (NULL first). The window runs over the aggregated areas,
    one row per district, not over entries.
    """
    areas = _kpis(fact, "zone", "sales_region", "state", "district")
    w = Window.partitionBy("zone").orderBy(
        F.col("total_entries").desc(), F.col("sales_region").asc_nulls_first(),
        F.col("state").asc_nulls_first(), F.col("district").asc_nulls_first())
    return areas.select("zone", "sales_region", "state", "district", "total_entries",
                        "total_quantity", F.ntile(4).over(w).alias("entries_quartile"))


def inventory_movement_monthly(ledger: DataFrame) -> DataFrame:
    """Per retailer and UTC month of the raw ledger: units in and out, net change, counts."""
    q = F.col("quantity_change")
    zero = F.lit(0).cast("decimal(38,18)")
    return ledger.withColumn("year_month", month_key("created_at")).groupBy(
        "retailer_account_id", "year_month").agg(
        F.coalesce(F.sum(F.when(q > 0, q)), zero).alias("units_in"),
        F.coalesce(F.sum(F.when(q < 0, -q)), zero).alias("units_out"),
        F.coalesce(F.sum(q), zero).alias("net_change"),
        F.count(F.when(q > 0, F.lit(1))).alias("in_movements"),
        F.count(F.when(q < 0, F.lit(1))).alias("out_movements"),
        F.count(F.when(q.isNull() | (q == 0), F.lit(1))).alias("adjustment_movements"))


def product_performance(enriched: DataFrame) -> DataFrame:
    """Per product: entries, quantity, distinct farmers and retailers."""
    return _combined(enriched, "product_id", "farmer_mobile", "retailer_account_id").groupBy("product_id").agg(
        F.sum("n").alias("total_entries"), F.sum("q").alias("total_quantity"),
        F.count_distinct("farmer_mobile").alias("unique_farmers"),
        F.count_distinct("retailer_account_id").alias("active_retailers"))


def manufacturer_summary(enriched: DataFrame) -> DataFrame:
    """Per manufacturer: entries, quantity, distinct products, farmers and retailers."""
    combined = _combined(enriched, "manufacturer_id", "product_id", "farmer_mobile", "retailer_account_id")
    return combined.groupBy("manufacturer_id").agg(
        F.sum("n").alias("total_entries"), F.sum("q").alias("total_quantity"),
        F.count_distinct("product_id").alias("products"),
        F.count_distinct("farmer_mobile").alias("unique_farmers"),
        F.count_distinct("retailer_account_id").alias("active_retailers"))


def hourly_weekday_heatmap(fact: DataFrame) -> DataFrame:
    """Entries and quantity by weekday (Sunday 1) and UTC hour."""
    dated = fact.where(F.col("entry_date").isNotNull())
    return _kpis(dated.withColumn("day_of_week", F.dayofweek("entry_date")),
                 "day_of_week", "entry_hour")


def retailer_daily_entries(fact: DataFrame) -> DataFrame:
    """Per retailer and day: entries, quantity and distinct farmers."""
    return fact.where(F.col("entry_date").isNotNull()).groupBy("retailer_id", "entry_date").agg(
        F.count(F.lit(1)).alias("entries"), F.sum("quantity").alias("quantity"),
        F.count_distinct("farmer_mobile").alias("farmers"))


def top_farmers(profiles: DataFrame, k: int = 100) -> DataFrame:
    """Farmers with the largest total quantity, competition-ranked, ties at place k kept."""
    known = profiles.where(F.col("farmer_mobile").isNotNull())
    ranked = competition_rank(known, "total_quantity", [], "rank")
    return top_k_with_ties(ranked, "rank", k).select(
        "farmer_mobile", "farmer_name", "rank", "total_quantity", "total_entries")



def zone_product_mix(enriched: DataFrame) -> DataFrame:
    """Entries and quantity per (zone, product) with the product's share of its zone.

    Reads the cleaned entries (the fact has no product column; its rows and zones are the
    same). The zone totals are a small aggregate of the mix, joined back.
    """
    mix = _kpis(enriched, "zone", "product_id")
    zones = mix.groupBy("zone").agg(F.sum("total_entries").alias("_ze"),
                                    F.sum("total_quantity").alias("_zq"))
    return join_null_safe(mix, zones, ["zone"], "inner").select(
        "zone", "product_id", "total_entries", "total_quantity",
        (F.col("total_entries") / F.col("_ze")).alias("entries_share"),
        F.when(F.col("_zq") != 0, F.col("total_quantity") / F.col("_zq")).alias("quantity_share"))


def dormant_retailers(entries: DataFrame, retailers: DataFrame, days: int = 30) -> DataFrame:
    """Active retailer accounts without a valid entry in the campaign's last ``days`` days.

    The campaign's last day (latest UTC date of a valid entry) is a scalar subquery; entries
    are folded per account before the join with the (retailer-sized) active accounts.
    last_entry_date is the account's latest valid entry date, NULL when it has none.
    """
    valid = entries.where(valid_quantity("quantity")).withColumn("_d", utc_date("created_at"))
    last_day = valid.agg(F.max("_d")).scalar()
    per_account = valid.groupBy("retailer_account_id").agg(
        F.max("_d").alias("last_entry_date"),
        F.max(F.when((F.col("_d") >= F.date_sub(last_day, days - 1)) & (F.col("_d") <= last_day),
                     F.lit(True))).alias("_recent"))
    active = (retailers.where((F.col("status") == F.lit("ACTIVE"))
                              & F.col("buyer_account_id").isNotNull())
              .select("buyer_account_id").distinct())
    joined = active.join(per_account, active["buyer_account_id"]
                         == per_account["retailer_account_id"], "left")
    return joined.where(F.col("_recent").isNull()).select("buyer_account_id", "last_entry_date")

# Reference SQL (DuckDB, over the source tables registered as views under their names).
def _over_fact(body: str) -> str:
    return f"WITH fact AS ({FACT_ENTRIES_SQL}),\n{body}"


KPI_SUMMARY_SQL = _over_fact("""
t AS (SELECT CAST(coalesce(sum(quantity), 0) AS BIGINT) AS q, CAST(count(*) AS BIGINT) AS n
      FROM fact)
SELECT 'quantity' AS metric, q AS value FROM t
UNION ALL SELECT 'entries', n FROM t
""")

ZONE_PERFORMANCE_SQL = _over_fact("""
z AS (SELECT zone, CAST(count(*) AS BIGINT) AS total_entries,
             CAST(sum(quantity) AS BIGINT) AS total_quantity FROM fact GROUP BY zone)
SELECT zone, total_entries, total_quantity,
       total_entries / (SELECT count(*) FROM fact) AS entries_share,
       CASE WHEN (SELECT sum(quantity) FROM fact) <> 0
            THEN total_quantity / (SELECT sum(quantity) FROM fact) END AS quantity_share
FROM z
""")

STATE_DRILLDOWN_SQL = _over_fact("""
s AS (SELECT 'state' AS level, zone, state, CAST(count(*) AS BIGINT) AS total_entries,
             CAST(sum(quantity) AS BIGINT) AS total_quantity FROM fact GROUP BY zone, state)
SELECT * FROM s
UNION ALL SELECT 'zone', zone, NULL, CAST(sum(total_entries) AS BIGINT),
                 CAST(sum(total_quantity) AS BIGINT) FROM s GROUP BY zone
UNION ALL SELECT 'all', NULL, NULL, CAST(count(*) AS BIGINT),
                 CAST(coalesce(sum(quantity), 0) AS BIGINT) FROM fact
""")

RETAILER_PROFILE_SQL = _over_fact("""
dim AS (SELECT DISTINCT buyer_account_id AS retailer_id FROM retailers
        WHERE buyer_account_id IS NOT NULL),
s AS (SELECT retailer_id, count(*) AS e, sum(quantity) AS q,
             count(DISTINCT farmer_mobile) AS f, count(DISTINCT entry_date) AS d
      FROM fact GROUP BY retailer_id)
SELECT dim.retailer_id, CAST(coalesce(e, 0) AS BIGINT) AS total_entries,
       CAST(coalesce(q, 0) AS BIGINT) AS total_quantity,
       CAST(coalesce(f, 0) AS BIGINT) AS unique_farmers,
       CAST(coalesce(d, 0) AS BIGINT) AS active_days,
       CAST(q AS DOUBLE) / e AS quantity_per_entry
FROM dim LEFT JOIN s ON dim.retailer_id = s.retailer_id
""")

MOM_TREND_SQL = _over_fact("""
m AS (SELECT year_month, count(*) AS e, sum(quantity) AS q FROM fact
      WHERE year_month IS NOT NULL GROUP BY year_month),
b AS (SELECT CAST(min(year_month) || '-01' AS DATE) AS lo,
             CAST(max(year_month) || '-01' AS DATE) AS hi FROM m),
months AS (SELECT strftime(CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE),
                           '%Y-%m') AS year_month FROM b WHERE lo IS NOT NULL),
f AS (SELECT months.year_month, CAST(coalesce(e, 0) AS BIGINT) AS total_entries,
             CAST(coalesce(q, 0) AS BIGINT) AS total_quantity
      FROM months LEFT JOIN m ON months.year_month = m.year_month),
l AS (SELECT *, lag(total_entries) OVER (ORDER BY year_month) AS pe,
             lag(total_quantity) OVER (ORDER BY year_month) AS pq FROM f)
SELECT year_month, total_entries, total_quantity,
       CAST(total_entries - pe AS BIGINT) AS entries_change,
       CAST(total_quantity - pq AS BIGINT) AS quantity_change,
       CASE WHEN pe <> 0 THEN 100.0 * (total_entries - pe) / pe END AS entries_change_pct,
       CASE WHEN pq <> 0 THEN 100.0 * (total_quantity - pq) / pq END AS quantity_change_pct
FROM l
""")


def _over_fact_and_dates(body: str) -> str:
    return _over_fact(f"dates AS ({DIM_DATE_SQL}),\n{body}")


DAILY_TRACKING_SQL = _over_fact_and_dates("""
d AS (SELECT entry_date, count(*) AS e, sum(quantity) AS q FROM fact
      WHERE entry_date IS NOT NULL GROUP BY entry_date),
f AS (SELECT dates.date, CAST(coalesce(e, 0) AS BIGINT) AS total_entries,
             CAST(coalesce(q, 0) AS BIGINT) AS total_quantity
      FROM dates LEFT JOIN d ON dates.date = d.entry_date)
SELECT *, CAST(sum(total_entries) OVER (ORDER BY date) AS BIGINT) AS running_entries,
       CAST(sum(total_quantity) OVER (ORDER BY date) AS BIGINT) AS running_quantity
FROM f
""")


def _over_board(body: str) -> str:
    return f"WITH board AS ({RETAILER_LEADERBOARD_SQL}),\n{body}"


TOP_RETAILERS_SQL = _over_board("""
cols AS (SELECT * FROM board)
SELECT 'overall' AS scope, CAST(NULL AS VARCHAR) AS scope_value, rank_overall AS rank,
       retailer_id, legal_name, total_entries, total_quantity FROM cols WHERE rank_overall <= 10
UNION ALL
SELECT 'zone', zone, rank_in_zone, retailer_id, legal_name, total_entries, total_quantity
FROM cols WHERE rank_in_zone <= 10
UNION ALL
SELECT 'state', state, rank_in_state, retailer_id, legal_name, total_entries, total_quantity
FROM cols WHERE rank_in_state <= 10
""")

CAMPAIGN_PARTICIPATION_SQL = _over_fact("""
r AS (SELECT * FROM fact WHERE year_month IS NOT NULL),
firsts AS (SELECT farmer_mobile, min(year_month) AS fm FROM r
           WHERE farmer_mobile IS NOT NULL GROUP BY farmer_mobile)
SELECT r.year_month,
       CAST(count(DISTINCT r.farmer_mobile) AS BIGINT) AS active_farmers,
       CAST(count(DISTINCT CASE WHEN firsts.fm = r.year_month THEN r.farmer_mobile END)
            AS BIGINT) AS new_farmers,
       CAST(count(DISTINCT r.farmer_mobile)
            - count(DISTINCT CASE WHEN firsts.fm = r.year_month THEN r.farmer_mobile END)
            AS BIGINT) AS returning_farmers,
       CAST(count(DISTINCT r.retailer_id) AS BIGINT) AS active_retailers
FROM r LEFT JOIN firsts ON r.farmer_mobile = firsts.farmer_mobile
GROUP BY r.year_month
""")

GEO_SEGMENTATION_SQL = _over_fact("""
a AS (SELECT zone, sales_region, state, district, CAST(count(*) AS BIGINT) AS total_entries,
             CAST(sum(quantity) AS BIGINT) AS total_quantity FROM fact GROUP BY ALL)
SELECT *, CAST(ntile(4) OVER (PARTITION BY zone ORDER BY total_entries DESC,
                              sales_region NULLS FIRST, state NULLS FIRST,
                              district NULLS FIRST) AS INTEGER) AS entries_quartile
FROM a
""")

INVENTORY_MOVEMENT_MONTHLY_SQL = """
SELECT retailer_account_id, strftime(timezone('UTC', created_at), '%Y-%m') AS year_month,
       coalesce(sum(CASE WHEN quantity_change > 0 THEN quantity_change END), 0)
           ::DECIMAL(38,18) AS units_in,
       coalesce(sum(CASE WHEN quantity_change < 0 THEN -quantity_change END), 0)
           ::DECIMAL(38,18) AS units_out,
       coalesce(sum(quantity_change), 0)::DECIMAL(38,18) AS net_change,
       CAST(count(CASE WHEN quantity_change > 0 THEN 1 END) AS BIGINT) AS in_movements,
       CAST(count(CASE WHEN quantity_change < 0 THEN 1 END) AS BIGINT) AS out_movements,
       CAST(count(CASE WHEN quantity_change IS NULL OR quantity_change = 0 THEN 1 END) AS BIGINT)
           AS adjustment_movements
FROM retailer_ledger GROUP BY ALL
"""


def _over_enriched(body: str) -> str:
    return f"WITH enriched AS ({ENRICHED_ENTRIES_SQL}),\n{body}"


PRODUCT_PERFORMANCE_SQL = _over_enriched("""
e AS (SELECT * FROM enriched)
SELECT product_id, CAST(count(*) AS BIGINT) AS total_entries,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(count(DISTINCT farmer_mobile) AS BIGINT) AS unique_farmers,
       CAST(count(DISTINCT retailer_account_id) AS BIGINT) AS active_retailers
FROM e GROUP BY product_id
""")

MANUFACTURER_SUMMARY_SQL = _over_enriched("""
e AS (SELECT * FROM enriched)
SELECT manufacturer_id, CAST(count(*) AS BIGINT) AS total_entries,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(count(DISTINCT product_id) AS BIGINT) AS products,
       CAST(count(DISTINCT farmer_mobile) AS BIGINT) AS unique_farmers,
       CAST(count(DISTINCT retailer_account_id) AS BIGINT) AS active_retailers
FROM e GROUP BY manufacturer_id
""")

HOURLY_WEEKDAY_HEATMAP_SQL = _over_fact("""
f AS (SELECT * FROM fact WHERE entry_date IS NOT NULL)
SELECT CAST(dayofweek(entry_date) + 1 AS INTEGER) AS day_of_week, entry_hour,
       CAST(count(*) AS BIGINT) AS total_entries, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM f GROUP BY ALL
""")

RETAILER_DAILY_ENTRIES_SQL = _over_fact("""
f AS (SELECT * FROM fact WHERE entry_date IS NOT NULL)
SELECT retailer_id, entry_date, CAST(count(*) AS BIGINT) AS entries,
       CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(count(DISTINCT farmer_mobile) AS BIGINT) AS farmers
FROM f GROUP BY ALL
""")

TOP_FARMERS_SQL = f"""
WITH p AS ({FARMER_PROFILES_SQL}),
r AS (SELECT *, CAST(rank() OVER (ORDER BY total_quantity DESC) AS INTEGER) AS rank
      FROM p WHERE farmer_mobile IS NOT NULL)
SELECT farmer_mobile, farmer_name, rank, total_quantity, total_entries FROM r WHERE rank <= 100
"""

ZONE_PRODUCT_MIX_SQL = _over_enriched("""
m AS (SELECT zone, product_id, CAST(count(*) AS BIGINT) AS total_entries,
             CAST(sum(quantity) AS BIGINT) AS total_quantity FROM enriched GROUP BY ALL)
SELECT zone, product_id, total_entries, total_quantity,
       total_entries / sum(total_entries) OVER (PARTITION BY zone) AS entries_share,
       CASE WHEN sum(total_quantity) OVER (PARTITION BY zone) <> 0
            THEN total_quantity / sum(total_quantity) OVER (PARTITION BY zone) END
           AS quantity_share
FROM m
""")

DORMANT_RETAILERS_SQL = """
WITH v AS (SELECT retailer_account_id, CAST(timezone('UTC', created_at) AS DATE) AS d
           FROM lucky_draw WHERE quantity > 0 AND quantity < 10000),
last AS (SELECT max(d) AS last_day FROM v),
a AS (SELECT DISTINCT buyer_account_id FROM retailers
      WHERE status = 'ACTIVE' AND buyer_account_id IS NOT NULL)
SELECT a.buyer_account_id,
       (SELECT max(d) FROM v WHERE v.retailer_account_id = a.buyer_account_id) AS last_entry_date
FROM a
WHERE NOT EXISTS (SELECT 1 FROM v, last WHERE v.retailer_account_id = a.buyer_account_id
                  AND v.d >= last.last_day - 29 AND v.d <= last.last_day)
"""
