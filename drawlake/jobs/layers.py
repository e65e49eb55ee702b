"""Jobs that build and store the campaign's layer tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drawlake.functions import month_key, valid_quantity
from drawlake.jobs.run import SILVER_CLUSTERING, CampaignRun, bronze_schema
from drawlake.plans import bronze
from drawlake.plans import gold as gold_plans
from drawlake.plans import silver as silver_plans
from drawlake.sources.layout import clustered
from drawlake.sources.sinks import overwrite_table, replace_partition
from drawlake.sources.tables import read_source, require_non_null

RunTime = dt.datetime | str | None


def _run(spark, source_dir, warehouse, run_time, *tables: tuple[str, str]) -> CampaignRun:
    """A run for one job that builds ``tables`` anew and reads stored ones otherwise.

    Clustering the cleaned tables is a step of the full run (and of the clustered rewrite);
    single-table jobs store them as built."""
    return CampaignRun(spark, source_dir, warehouse, run_time, cluster_silver=False,
                       rebuild=set(tables))


def bronze_load_entries(spark: SparkSession, source_dir: str, run_time: RunTime = None,
                        warehouse: str | None = None) -> DataFrame:
    """Full-refresh load of draw entries into the raw layer, partitioned by month."""
    return _run(spark, source_dir, warehouse, run_time,
                ("bronze", "lucky_draw")).bronze("lucky_draw")


def bronze_load_ledger(spark: SparkSession, source_dir: str, run_time: RunTime = None,
                       warehouse: str | None = None) -> DataFrame:
    """Full-refresh load of the stock ledger into the raw layer, partitioned by month."""
    return _run(spark, source_dir, warehouse, run_time,
                ("bronze", "ledger")).bronze("retailer_ledger")


def bronze_load_retailers(spark: SparkSession, source_dir: str, run_time: RunTime = None,
                          warehouse: str | None = None) -> DataFrame:
    """Full-refresh snapshot of the retailer master into the raw layer."""
    return _run(spark, source_dir, warehouse, run_time,
                ("bronze", "retailers")).bronze("retailers")


def bronze_load_inventory(spark: SparkSession, source_dir: str, run_time: RunTime = None,
                          warehouse: str | None = None) -> DataFrame:
    """Full-refresh snapshot of inventory balances into the raw layer."""
    return _run(spark, source_dir, warehouse, run_time,
                ("bronze", "inventory")).bronze("retailer_inventory")


def bronze_month_scan(spark: SparkSession, source_dir: str, month: str = "2024-12",
                      run_time: RunTime = None, warehouse: str | None = None) -> DataFrame:
    """Rows of one month of the raw entries table, reading only that month's partition.

    The table is loaded first only if ``warehouse`` does not hold it yet."""
    stored = _run(spark, source_dir, warehouse, run_time).bronze("lucky_draw")
    return bronze.month_rows(stored, month)


def month_partition_rebuild(spark: SparkSession, source_dir: str, month: str = "2025-01",
                            run_time: RunTime = None, warehouse: str | None = None,
                            table_path: str | None = None) -> DataFrame:
    """Reload one month of entries into the month-partitioned raw table.

    Only the partition of ``month`` is replaced, also when the source has no rows left for it;
    every other month keeps its files. Without ``table_path`` the raw table is first loaded in full.
    Returns the rows stored in that month afterwards.
    """
    if table_path is None:
        initial = CampaignRun(spark, source_dir, warehouse)
        initial.bronze("lucky_draw")
        table_path = initial.path("bronze", "lucky_draw")
    start = dt.datetime.strptime(month + "-01", "%Y-%m-%d").replace(tzinfo=dt.timezone.utc)
    end = (start + dt.timedelta(days=32)).replace(day=1)
    source = require_non_null(read_source(spark, source_dir, "lucky_draw"), "id")
    # The time range is pushed to the scan; the month key test keeps the exact rule.
    in_month = source.where((F.col("created_at") >= bronze.instant_literal(start))
                            & (F.col("created_at") < bronze.instant_literal(end)))
    rows = bronze.bronze_events(in_month, run_time).where(F.col("year_month") == F.lit(month))
    replace_partition(rows, table_path, "year_month", month)
    stored = spark.read.schema(bronze_schema("lucky_draw")).parquet(table_path)
    return bronze.month_rows(stored, month)


def silver_entries_enriched(spark: SparkSession, source_dir: str, run_time: RunTime = None,
                            warehouse: str | None = None) -> DataFrame:
    """Stored cleaned entries, built from the stored raw entries and retailers."""
    return _run(spark, source_dir, warehouse, run_time,
                ("silver", "lucky_draw_enriched")).silver_entries()


def silver_farmer_profiles(spark: SparkSession, source_dir: str, run_time: RunTime = None,
                           warehouse: str | None = None) -> DataFrame:
    """Stored farmer profiles, built from the stored cleaned entries."""
    return _run(spark, source_dir, warehouse, run_time,
                ("silver", "farmer_profiles")).silver_profiles()


def silver_ledger_enriched(spark: SparkSession, source_dir: str, run_time: RunTime = None,
                           warehouse: str | None = None) -> DataFrame:
    """Stored enriched ledger, built from the stored raw ledger."""
    return _run(spark, source_dir, warehouse, run_time,
                ("silver", "ledger_enriched")).silver_ledger()


def gold_fact_entries(spark: SparkSession, source_dir: str, run_time: RunTime = None,
                      warehouse: str | None = None) -> DataFrame:
    """Stored entry fact, built from the stored cleaned entries."""
    return _run(spark, source_dir, warehouse, run_time,
                ("gold", "fact_lucky_draw_entries")).gold_fact()


def gold_dim_date(spark: SparkSession, source_dir: str, run_time: RunTime = None,
                  warehouse: str | None = None) -> DataFrame:
    """Stored calendar dimension."""
    return _run(spark, source_dir, warehouse, run_time,
                ("gold", "dim_date")).gold_dim_date()


def gold_dim_retailer(spark: SparkSession, source_dir: str, run_time: RunTime = None,
                      warehouse: str | None = None) -> DataFrame:
    """Stored retailer dimension, from the raw retailer rows."""
    return _run(spark, source_dir, warehouse, run_time,
                ("gold", "dim_retailer")).gold_dim_retailer()


def gold_retailer_leaderboard(spark: SparkSession, source_dir: str, run_time: RunTime = None,
                              warehouse: str | None = None) -> DataFrame:
    """Stored retailer leaderboard, from the stored fact and retailer dimension."""
    return _run(spark, source_dir, warehouse, run_time,
                ("gold", "agg_retailer_leaderboard")).gold_leaderboard()


def gold_publish(spark: SparkSession, source_dir: str, run_time: RunTime = None,
                 warehouse: str | None = None, database: str = "serving") -> DataFrame:
    """Publish the four reporting tables to the session catalog; one row per table."""
    run = _run(spark, source_dir, warehouse, run_time)
    published = run.publish(database)
    return spark.createDataFrame(published, "table_name string, row_count bigint")


def full_refresh_run(spark: SparkSession, source_dir: str, run_time: RunTime = None,
                     warehouse: str | None = None, database: str = "serving") -> DataFrame:
    """The whole batch run with a row-count audit of every table written."""
    return CampaignRun(spark, source_dir, warehouse, run_time).run_all(database)


def silver_clustered_rewrite(spark: SparkSession, source_dir: str, run_time: RunTime = None,
                             warehouse: str | None = None) -> DataFrame:
    """Rewrite the three cleaned tables clustered on their lookup columns, to new paths.

    The stored tables are read and written elsewhere (a job never overwrites the path it
    reads). Returns the rewritten profiles table.
    """
    run = _run(spark, source_dir, warehouse, run_time)
    stored = {"lucky_draw_enriched": run.silver_entries(),
              "farmer_profiles": run.silver_profiles(),
              "ledger_enriched": run.silver_ledger()}
    target = f"{run.warehouse}/silver_clustered"
    for table, df in stored.items():
        overwrite_table(clustered(df, SILVER_CLUSTERING[table]), f"{target}/{table}")
    return spark.read.parquet(f"{target}/farmer_profiles")


def entry_layer_reconciliation(spark: SparkSession, source_dir: str, run_time: RunTime = None,
                               warehouse: str | None = None) -> DataFrame:
    """Entries per month in the source and in each stored layer, to show where rows went missing,
    were rejected or multiplied. Counts what the warehouse holds; missing tables are built first."""
    run = _run(spark, source_dir, warehouse, run_time)
    one, none = F.lit(1), F.lit(0)
    counts = ["source_rows", "bronze_rows", "rejected_rows", "silver_rows", "no_geography_rows", "fact_rows"]

    def tally(rows: DataFrame, month, **tests) -> DataFrame:
        return rows.select(month.alias("year_month"), *[tests.get(c, none).alias(c) for c in counts])

    rejected = F.when(valid_quantity("quantity"), 0).otherwise(1)
    months = (tally(read_source(spark, source_dir, "lucky_draw"), month_key("created_at"), source_rows=one)
              .unionByName(tally(run.bronze("lucky_draw"), F.col("year_month"), bronze_rows=one, rejected_rows=rejected))
              .unionByName(tally(run.silver_entries(), month_key("created_at"), silver_rows=one,
                                 no_geography_rows=F.col("state").isNull().cast("int")))
              .unionByName(tally(run.gold_fact(), F.col("year_month"), fact_rows=one))
              .groupBy("year_month").agg(*[F.sum(c).alias(c) for c in counts]))
    multiplied = F.col("silver_rows") - (F.col("bronze_rows") - F.col("rejected_rows"))
    return months.withColumn("multiplied_rows", multiplied).select(
        "year_month", "source_rows", "bronze_rows", "rejected_rows", "silver_rows", "multiplied_rows",
        "no_geography_rows", "fact_rows",
        ((F.col("source_rows") == F.col("bronze_rows")) & (F.col("silver_rows") == F.col("fact_rows"))
         & (F.col("multiplied_rows") >= 0)).alias("complete"))


# Reference SQL (DuckDB, over the source tables registered as views under their names).
def _count(layer: str, table: str, source: str) -> str:
    return (f"SELECT '{layer}' AS layer, '{table}' AS table_name, "
            f"CAST(count(*) AS BIGINT) AS row_count FROM ({source})")


GOLD_TABLE_COUNTS = [
    ("fact_lucky_draw_entries", gold_plans.FACT_ENTRIES_SQL),
    ("dim_date", gold_plans.DIM_DATE_SQL),
    ("dim_retailer", gold_plans.DIM_RETAILER_SQL),
    ("agg_retailer_leaderboard", gold_plans.RETAILER_LEADERBOARD_SQL),
]

FULL_REFRESH_COUNTS_SQL = "\nUNION ALL\n".join(
    [_count("bronze", "lucky_draw", "SELECT * FROM lucky_draw"),
     _count("bronze", "ledger", "SELECT * FROM retailer_ledger"),
     _count("bronze", "retailers", "SELECT * FROM retailers"),
     _count("bronze", "inventory", "SELECT * FROM retailer_inventory"),
     _count("silver", "lucky_draw_enriched", silver_plans.ENRICHED_ENTRIES_SQL),
     _count("silver", "farmer_profiles", silver_plans.FARMER_PROFILES_SQL),
     _count("silver", "ledger_enriched", "SELECT * FROM retailer_ledger")]
    + [_count("gold", name, sql) for name, sql in GOLD_TABLE_COUNTS])

PUBLISHED_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT table_name, row_count FROM ({_count('gold', name, sql)})"
    for name, sql in GOLD_TABLE_COUNTS)

ENTRY_LAYER_RECONCILIATION_SQL = f"""
WITH s AS (
    SELECT strftime(timezone('UTC', created_at), '%Y-%m') AS m, count(*) AS n,
           count(*) FILTER (quantity IS NULL OR quantity <= 0 OR quantity >= 10000) AS rejected
    FROM lucky_draw GROUP BY m
), e AS (
    SELECT strftime(timezone('UTC', created_at), '%Y-%m') AS m, count(*) AS n,
           count(*) FILTER (state IS NULL) AS lost
    FROM ({silver_plans.ENRICHED_ENTRIES_SQL}) GROUP BY m
)
SELECT s.m AS year_month, s.n AS source_rows, s.n AS bronze_rows, rejected AS rejected_rows,
       coalesce(e.n, 0) AS silver_rows, coalesce(e.n, 0) - (s.n - rejected) AS multiplied_rows,
       coalesce(lost, 0) AS no_geography_rows, coalesce(e.n, 0) AS fact_rows, true AS complete
FROM s LEFT JOIN e ON s.m IS NOT DISTINCT FROM e.m
"""
