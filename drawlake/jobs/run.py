"""One batch run of the campaign: sources to raw, cleaned and reporting layers.

A ``CampaignRun`` writes each table at most once, under ``<warehouse>/<layer>/<table>``, and
later steps read the stored table back (cleaned tables from stored raw ones, reporting tables
from stored cleaned ones), as the layered design requires. Every write replaces its table
whole and every table is a deterministic function of the sources and the run time, so a run
stopped anywhere and started again from the beginning leaves the same tables. A job for a single
table reads the tables it needs as an earlier run stored them, where the warehouse has them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from drawlake.plans import bronze, gold, silver
from drawlake.schemas import SOURCE_SCHEMAS
from drawlake.session import new_work_dir
from drawlake.sources.files import path_exists
from drawlake.sources.layout import clustered
from drawlake.sources.sinks import WriteAudit, overwrite_table, publish_table, register_table
from drawlake.sources.tables import Source, read_source, require_non_null

# Clustering columns of the cleaned tables: the columns their readers filter on.
SILVER_CLUSTERING = {
    "lucky_draw_enriched": ["retailer_account_id", "state"],
    "farmer_profiles": ["farmer_mobile"],
    "ledger_enriched": ["retailer_account_id"],
}

# Reporting tables as published to the serving catalog.
GOLD_TABLES = ["fact_lucky_draw_entries", "dim_date", "dim_retailer", "agg_retailer_leaderboard"]

# Source table -> (raw table name, month-partitioned?)
BRONZE_TABLES = {
    "lucky_draw": ("lucky_draw", True),
    "retailer_ledger": ("ledger", True),
    "retailers": ("retailers", False),
    "retailer_inventory": ("inventory", False),
}


def bronze_schema(source: str) -> StructType:
    """Schema of a raw table: source columns, metadata, and the month key when partitioned."""
    fields = list(SOURCE_SCHEMAS[source].fields) + [
        StructField("_ingested_at", TimestampType(), True),
        StructField("_source", StringType(), True)]
    if BRONZE_TABLES[source][1]:
        fields.append(StructField("year_month", StringType(), True))
    return StructType(fields)


class CampaignRun:
    """Writes and reads back the layer tables of one run."""

    def __init__(self, spark: SparkSession, source: Source, warehouse: str | None = None,
                 run_time: dt.datetime | str | None = None, cluster_silver: bool = True,
                 rebuild: set[tuple[str, str]] | None = None):
        """``source`` holds the source tables: a folder, or a frame for each name. ``rebuild`` names the (layer, table) pairs to build anew even if the warehouse has
        them; other stored tables are read as they are. By default every table is built anew."""
        self.spark = spark
        self.source = source
        self.warehouse = (warehouse or new_work_dir(spark, "warehouse")).rstrip("/")
        self.run_time = bronze.instant(run_time)
        self.cluster_silver = cluster_silver
        self.rebuild = rebuild
        self.audit = WriteAudit()
        self._stored: dict[tuple[str, str], DataFrame] = {}

    def path(self, layer: str, table: str) -> str:
        return f"{self.warehouse}/{layer}/{table}"

    def _store(self, layer: str, table: str, build: Callable[[], DataFrame],
               partition_by: list[str] | None = None,
               schema: StructType | None = None) -> DataFrame:
        key = (layer, table)
        if key not in self._stored:
            path = self.path(layer, table)
            if (self.rebuild is None or key in self.rebuild
                    or not path_exists(self.spark, f"{path}/_SUCCESS")):
                self.audit.add(layer, table, overwrite_table(build(), path, partition_by=partition_by))
            reader = self.spark.read
            if schema is not None:
                reader = reader.schema(schema)
            self._stored[key] = reader.parquet(path)
        return self._stored[key]

    # Raw layer -------------------------------------------------------------------------
    def bronze(self, source: str) -> DataFrame:
        """Load a source table into the raw layer (event tables partitioned by month)."""
        table, partitioned = BRONZE_TABLES[source]

        def build() -> DataFrame:
            raw = require_non_null(read_source(self.spark, self.source, source), "id")
            if partitioned:
                return bronze.bronze_events(raw, self.run_time)
            return bronze.bronze_snapshot(raw, self.run_time)

        return self._store("bronze", table, build,
                           ["year_month"] if partitioned else None, bronze_schema(source))

    # Cleaned layer ---------------------------------------------------------------------
    def _silver(self, table: str, build: Callable[[], DataFrame]) -> DataFrame:
        def laid_out() -> DataFrame:
            df = build()
            return clustered(df, SILVER_CLUSTERING[table]) if self.cluster_silver else df
        return self._store("silver", table, laid_out)

    def silver_entries(self) -> DataFrame:
        return self._silver("lucky_draw_enriched", lambda: silver.entries_enriched(
            self.bronze("lucky_draw"), self.bronze("retailers"), self.run_time,
            work_dir=f"{self.warehouse}/work"))

    def silver_profiles(self) -> DataFrame:
        return self._silver("farmer_profiles",
                            lambda: silver.farmer_profiles(self.silver_entries()))

    def silver_ledger(self) -> DataFrame:
        return self._store("silver", "ledger_enriched", lambda: silver.ledger_enriched(
            self.bronze("retailer_ledger"), self.run_time, keys=tuple(SILVER_CLUSTERING["ledger_enriched"]),
            laid_out=self.cluster_silver))

    # Reporting layer -------------------------------------------------------------------
    def gold_fact(self) -> DataFrame:
        return self._store("gold", "fact_lucky_draw_entries",
                           lambda: gold.fact_entries(self.silver_entries()))

    def gold_dim_date(self) -> DataFrame:
        return self._store("gold", "dim_date", lambda: gold.dim_date(self.silver_entries()))

    def gold_dim_retailer(self) -> DataFrame:
        return self._store("gold", "dim_retailer",
                           lambda: gold.dim_retailer(self.bronze("retailers")))

    def gold_leaderboard(self) -> DataFrame:
        return self._store("gold", "agg_retailer_leaderboard", lambda: gold.retailer_leaderboard(
            self.gold_fact(), self.gold_dim_retailer()))

    def gold(self) -> dict[str, DataFrame]:
        return {"fact_lucky_draw_entries": self.gold_fact(), "dim_date": self.gold_dim_date(),
                "dim_retailer": self.gold_dim_retailer(),
                "agg_retailer_leaderboard": self.gold_leaderboard()}

    def publish(self, database: str = "serving", copy: bool = True) -> list[tuple[str, int]]:
        """Drop and recreate the four reporting tables in the session catalog.

        The rows are copied into the catalog's own location, so readers of the published tables
        are not disturbed while a later run rewrites the reporting tables. Without ``copy`` each
        catalog table is registered over the stored reporting table instead.
        """
        location = f"{self.warehouse}/serving"
        tables = self.gold()
        if copy:
            return [(name, publish_table(df, database, name, location))
                    for name, df in tables.items()]
        written = {table: count for layer, table, count in self.audit.rows if layer == "gold"}
        published = []
        for name, df in tables.items():
            register_table(self.spark, database, name, self.path("gold", name), location)
            published.append((name, written[name] if name in written else df.count()))
        return published

    def layers(self) -> dict[str, DataFrame]:
        """Every table of the three layers in order; returns the reporting tables."""
        for source in BRONZE_TABLES:
            self.bronze(source)
        self.silver_entries()
        self.silver_profiles()
        self.silver_ledger()
        return self.gold()

    def run_all(self, database: str = "serving") -> DataFrame:
        """Every layer in order, then publishing; returns the audit of written tables."""
        self.layers()
        self.publish(database)
        return self.audit.to_frame(self.spark)
