"""Writers for layer tables, with the row count observed during the write itself.

Every write replaces the target whole (or one partition of it) so that rerunning a job after a
failure leaves the same table as an uninterrupted run.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from drawlake.session import new_work_dir

# Identifiers, which fill most of the tables, take about half the space that Spark's default leaves.
COMPRESSION = "zstd"


@dataclass
class WriteAudit:
    """Row counts of the tables a run wrote, in write order."""

    rows: list[tuple[str, str, int]] = field(default_factory=list)

    def add(self, layer: str, table: str, count: int) -> None:
        self.rows.append((layer, table, int(count)))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.rows, "layer string, table_name string, row_count bigint")


def _observed(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def overwrite_table(df: DataFrame, path: str, *, partition_by: list[str] | None = None,
                    fmt: str = "parquet") -> int:
    """Replace the table at ``path`` (rows and schema); return the rows written."""
    observed, obs = _observed(df, f"write:{path}")
    writer = observed.write.mode("overwrite").format(fmt)
    if fmt == "parquet":
        writer = writer.option("compression", COMPRESSION)
    if partition_by:
        # Static overwrite whatever the session default: partitions missing from ``df`` go.
        # No repartition before the write: each task writes one file per partition value it
        # holds, and event tables arrive roughly in time order, so that is one or two months.
        writer = writer.option("partitionOverwriteMode", "static").partitionBy(*partition_by)
    writer.save(path)
    return int(obs.get["rows"])


def replace_partition(df: DataFrame, path: str, column: str, value: str) -> int:
    """Replace the partition ``column`` = ``value`` by ``df``, which may be empty.

    Only that partition's folder is written, so the other partitions keep their files.
    """
    return overwrite_table(df.drop(column), f"{path.rstrip('/')}/{column}={value}")


def publish_table(df: DataFrame, database: str, table: str, location: str) -> int:
    """Drop and recreate ``database.table`` in the session catalog from ``df``.

    The table is external: its files live at ``location/<table>``, and dropping the old
    catalog entry leaves earlier copies' files where they are.
    """
    spark = df.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{table}`")
    observed, obs = _observed(df, f"publish:{database}.{table}")
    (observed.write.mode("overwrite").format("parquet").option("compression", COMPRESSION).option("path", f"{location}/{table}")
     .saveAsTable(f"`{database}`.`{table}`"))
    return int(obs.get["rows"])


def register_table(spark: SparkSession, database: str, table: str, path: str,
                   database_location: str) -> None:
    """Drop and recreate ``database.table`` as an external catalog table over stored files.

    Nothing is copied or deleted: the catalog entry is replaced and points at ``path``.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{database_location}'")
    spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{table}`")
    spark.catalog.createTable(f"{database}.{table}", path=path, source="parquet")


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write an intermediate result to the shared work folder and read it back.

    Later joins are then planned with the stored size; Spark estimates a fresh plan over
    aggregates and joins very loosely.
    """
    overwrite_table(df, path)
    return df.sparkSession.read.parquet(path)


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a fresh shared work folder, for a result that several steps read.

    It is computed once, and a lost executor costs only a read.
    """
    return materialize(df, new_work_dir(df.sparkSession, purpose))
