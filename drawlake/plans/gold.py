"""Reporting layer: entry fact, calendar and retailer dimensions, retailer leaderboard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drawlake.functions import utc_date, utc_hour
from drawlake.operators.joins import join_null_safe
from drawlake.operators.ranking import rank_table
from drawlake.plans.silver import ENRICHED_ENTRIES_SQL

FACT_COLUMNS = ["entry_id", "ticket_number", "farmer_mobile", "retailer_id", "entry_date",
                "entry_hour", "year_month", "campaign_day", "quantity", "state_rate", "state",
                "district", "zone", "sales_region", "inventory_ledger_id"]


def date_bounds(entries: DataFrame, ts_col: str = "created_at") -> DataFrame:
    """One row: first and last UTC date of ``ts_col`` (both NULL when there are none)."""
    d = utc_date(ts_col)
    return entries.agg(F.min(d).alias("first_date"), F.max(d).alias("last_date"))


def fact_entries(enriched: DataFrame) -> DataFrame:
    """One fact row per enriched entry, with UTC date parts and the campaign day.

    Day 1 is the earliest entry date of the input, a scalar subquery: Spark computes it once,
    and plans that do not read ``campaign_day`` drop it without scanning for it. Entries without
    state totals give a fact without ``state_rate``.
    """
    first_date = date_bounds(enriched).select("first_date").scalar()
    dated = enriched.withColumn("entry_date", utc_date("created_at"))
    return dated.select(
        F.col("id").alias("entry_id"), "ticket_number", "farmer_mobile",
        F.col("retailer_account_id").alias("retailer_id"), "entry_date",
        utc_hour("created_at").alias("entry_hour"),
        F.date_format("entry_date", "yyyy-MM").alias("year_month"),
        (F.datediff("entry_date", first_date) + F.lit(1)).cast("int").alias("campaign_day"),
        "quantity", *[c for c in ["state_rate"] if c in enriched.columns], "state", "district", "zone", "sales_region",
        "inventory_ledger_id")


def date_spine(bounds: DataFrame, start: str = "first_date", end: str = "last_date",
               name: str = "date") -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive; none when the bounds are NULL.

    The row count is the length of the calendar span, not the data volume.
    """
    return bounds.select(F.explode(F.sequence(F.col(start), F.col(end))).alias(name),
                         F.col(start).alias("_first"))


def dim_date(enriched: DataFrame) -> DataFrame:
    """Calendar from the first to the last entry date with date attributes and campaign day."""
    spine = date_spine(date_bounds(enriched))
    d = F.col("date")
    return spine.select(
        d, F.year(d).alias("year"), F.month(d).alias("month"), F.quarter(d).alias("quarter"),
        F.weekofyear(d).alias("week_of_year"), F.dayofweek(d).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"), F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        (F.datediff(d, F.col("_first")) + F.lit(1)).cast("int").alias("campaign_day"))


def dim_retailer(retailers: DataFrame) -> DataFrame:
    """One row per raw retailer row (no state filter or zone override), with a full name."""
    return retailers.select(
        F.col("buyer_account_id").alias("retailer_id"), "erp_code", "legal_name", "state",
        "district", "sub_district", "sales_region", "zone", "mdt_hq", "status",
        F.concat_ws(" ", "first_name", "last_name").alias("retailer_full_name"))


def retailer_totals(fact: DataFrame) -> DataFrame:
    """Totals per (retailer, state, zone, sales_region, district) of the fact."""
    return fact.groupBy("retailer_id", "state", "zone", "sales_region", "district").agg(
        F.count(F.lit(1)).alias("total_entries"),
        F.sum("quantity").alias("total_quantity"),
        F.count_distinct("farmer_mobile").alias("unique_farmers"),
        F.min("entry_date").alias("first_entry_date"),
        F.max("entry_date").alias("last_entry_date"))


def retailer_leaderboard(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Retailer totals with names and competition ranks within zone, state and overall.

    The three rank tables are small histograms of the same board, so Spark computes the
    board's aggregation once and reuses it for each of them.
    """
    names = dim.select("retailer_id", "legal_name", "retailer_full_name", "erp_code")
    board = retailer_totals(fact).join(names, "retailer_id", "left")
    ranked = board
    for groups, name in ((["zone"], "rank_in_zone"), (["state"], "rank_in_state"),
                         ([], "rank_overall")):
        ranked = join_null_safe(ranked, rank_table(board, "total_entries", groups, name),
                                groups + ["total_entries"], "left")
    return ranked.select(
        "retailer_id", "state", "zone", "sales_region", "district", "total_entries",
        "total_quantity", "unique_farmers", "first_entry_date", "last_entry_date",
        "legal_name", "retailer_full_name", "erp_code", "rank_in_zone", "rank_in_state",
        "rank_overall")


# Reference SQL (DuckDB, over the source tables registered as views under their names).
def _with_enriched(body: str) -> str:
    return f"WITH enriched AS ({ENRICHED_ENTRIES_SQL}),\n{body}"


FACT_ENTRIES_SQL = _with_enriched("""
dated AS (
    SELECT *, CAST(timezone('UTC', created_at) AS DATE) AS entry_date FROM enriched
)
SELECT id AS entry_id, ticket_number, farmer_mobile, retailer_account_id AS retailer_id,
       entry_date, CAST(hour(timezone('UTC', created_at)) AS INTEGER) AS entry_hour,
       strftime(entry_date, '%Y-%m') AS year_month,
       CAST(date_diff('day', (SELECT min(entry_date) FROM dated), entry_date) + 1 AS INTEGER)
           AS campaign_day,
       quantity, state_rate, state, district, zone, sales_region, inventory_ledger_id
FROM dated
""")

DIM_DATE_SQL = _with_enriched("""
bounds AS (
    SELECT min(CAST(timezone('UTC', created_at) AS DATE)) AS first_date,
           max(CAST(timezone('UTC', created_at) AS DATE)) AS last_date
    FROM enriched
), days AS (
    SELECT CAST(unnest(generate_series(first_date, last_date, INTERVAL 1 DAY)) AS DATE) AS date,
           first_date
    FROM bounds WHERE first_date IS NOT NULL
)
SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(quarter(date) AS INTEGER) AS quarter, CAST(weekofyear(date) AS INTEGER) AS week_of_year,
       CAST(dayofweek(date) + 1 AS INTEGER) AS day_of_week, dayname(date) AS day_name,
       monthname(date) AS month_name, strftime(date, '%Y-%m') AS year_month,
       dayofweek(date) IN (0, 6) AS is_weekend,
       CAST(date_diff('day', first_date, date) + 1 AS INTEGER) AS campaign_day
FROM days
""")

DIM_RETAILER_SQL = """
SELECT buyer_account_id AS retailer_id, erp_code, legal_name, state, district, sub_district,
       sales_region, zone, mdt_hq, status, concat_ws(' ', first_name, last_name)
           AS retailer_full_name
FROM retailers
"""

RETAILER_LEADERBOARD_SQL = f"""
WITH fact AS ({FACT_ENTRIES_SQL}),
dim AS ({DIM_RETAILER_SQL}),
totals AS (
    SELECT retailer_id, state, zone, sales_region, district,
           CAST(count(*) AS BIGINT) AS total_entries,
           CAST(sum(quantity) AS BIGINT) AS total_quantity,
           CAST(count(DISTINCT farmer_mobile) AS BIGINT) AS unique_farmers,
           min(entry_date) AS first_entry_date, max(entry_date) AS last_entry_date
    FROM fact GROUP BY ALL
), board AS (
    SELECT t.*, d.legal_name, d.retailer_full_name, d.erp_code
    FROM totals t LEFT JOIN dim d ON t.retailer_id = d.retailer_id
)
SELECT *,
       CAST(rank() OVER (PARTITION BY zone ORDER BY total_entries DESC) AS INTEGER) AS rank_in_zone,
       CAST(rank() OVER (PARTITION BY state ORDER BY total_entries DESC) AS INTEGER)
           AS rank_in_state,
       CAST(rank() OVER (ORDER BY total_entries DESC) AS INTEGER) AS rank_overall
FROM board
"""
