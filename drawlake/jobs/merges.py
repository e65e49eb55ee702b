"""Current-state and history jobs keyed by record id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drawlake.jobs import inputs
from drawlake.plans.merge import merge_latest, retailer_history
from drawlake.schemas import ENTRIES_DDL, RETAILERS_DDL
from drawlake.session import new_work_dir
from drawlake.sources.files import children
from drawlake.sources.sinks import overwrite_table, staged

BUCKETS = 64


def upsert(updates: DataFrame, table_root: str, key: str, newest_by: str, schema: str,
           buckets: int = BUCKETS) -> DataFrame:
    """Merge ``updates`` into the Parquet table at ``table_root``; returns the stored rows.

    The table is partitioned by hash buckets of ``key``. Only the buckets that ``updates`` has keys in
    are read and overwritten; the others keep their files. Large tables that get small batches want
    many ``buckets``; after a change of their number, the next merge rewrites all. Two merges into one
    table must not run at once. Failed tasks and lost executors leave the table as it was. If the
    driver itself dies while Spark moves finished buckets into place, restore the table before merging again.
    """
    spark = updates.sparkSession
    column = f"bucket_of_{buckets}"
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
    stored = [name for name in children(spark, table_root) if name.startswith("bucket_of_")]
    same_buckets = all(name.startswith(f"{column}=") for name in stored)
    current = None
    if stored:
        current = spark.read.schema(schema).parquet(table_root)
        if same_buckets:
            touched = [row[0] for row in updates.select(bucket).distinct().collect()]  # ``buckets`` at most
            current = current.where(F.col(column).isin(touched))
        current = current.select(*updates.columns)
    merged = merge_latest(current, updates, key, newest_by)
    if not same_buckets:
        merged = staged(merged, "merged-rows")  # the old files go before the new ones are written
    (merged.withColumn(column, bucket).hint("rebalance", column).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic" if same_buckets else "static")
     .partitionBy(column).parquet(table_root))
    return spark.read.schema(schema).parquet(table_root).select(*updates.columns)


def retailer_upsert_latest(spark: SparkSession, source_dir: str,
                           table_root: str | None = None) -> DataFrame:
    """Merge the retailer rows into a current-state table: newest version per record id."""
    root = table_root or new_work_dir(spark, "retailers-current")
    return upsert(inputs.retailers(spark, source_dir), root, "id", "updated_at", RETAILERS_DDL)


def entries_upsert_by_id(spark: SparkSession, source_dir: str,
                         table_root: str | None = None) -> DataFrame:
    """Merge the entry rows into a current-state table: newest delivery state per entry id."""
    root = table_root or new_work_dir(spark, "entries-current")
    return upsert(inputs.entries(spark, source_dir), root, "id", "notification_sent_at",
                  ENTRIES_DDL)


def retailer_history_scd2(spark: SparkSession, source_dir: str,
                          warehouse: str | None = None) -> DataFrame:
    """Versioned history of every retailer record; stored, then returned."""
    path = f"{(warehouse or new_work_dir(spark, 'history')).rstrip('/')}/retailer_history"
    overwrite_table(retailer_history(inputs.retailers(spark, source_dir)), path)
    return spark.read.parquet(path)
