"""Raw layer: source rows as loaded, plus ingestion metadata and a month key."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drawlake.functions import month_key

# Value of `_source` on every raw row: the operational database the tables come from.
SOURCE_SYSTEM = "postgres"


def instant(value: dt.datetime | str | None) -> dt.datetime:
    """A timezone-aware UTC instant from a datetime, an ISO string, or None (now)."""
    if value is None:
        return dt.datetime.now(dt.timezone.utc)
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def instant_literal(value: dt.datetime | str | None) -> Column:
    """A timestamp literal for a UTC instant, independent of the session time zone."""
    moment = instant(value)
    micros = (moment - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def with_ingest_metadata(df: DataFrame, run_time: dt.datetime | str | None,
                         source: str = SOURCE_SYSTEM) -> DataFrame:
    """Add `_ingested_at` (the run time) and `_source`."""
    return df.withColumns({"_ingested_at": instant_literal(run_time),
                           "_source": F.lit(source)})


def with_month_key(df: DataFrame, ts_col: str = "created_at") -> DataFrame:
    """Add `year_month`, the UTC 'yyyy-MM' of ``ts_col`` (NULL for a NULL time)."""
    return df.withColumn("year_month", month_key(ts_col))


def bronze_events(df: DataFrame, run_time: dt.datetime | str | None,
                  ts_col: str = "created_at") -> DataFrame:
    """Raw rows of an event table (entries, ledger): metadata plus month key."""
    return with_month_key(with_ingest_metadata(df, run_time), ts_col)


def bronze_snapshot(df: DataFrame, run_time: dt.datetime | str | None) -> DataFrame:
    """Raw rows of a snapshot table (retailers, inventory): metadata only."""
    return with_ingest_metadata(df, run_time)


def month_rows(bronze: DataFrame, month: str) -> DataFrame:
    """Rows of one month partition; a filter on the partition column prunes the scan."""
    return bronze.where(F.col("year_month") == F.lit(month))


# Reference SQL (DuckDB, over the source tables registered as views under their names);
# ``{run_time}`` stands for the run's instant, e.g. '2025-04-01 00:00:00+00'.
BRONZE_ENTRIES_SQL = """
SELECT *, TIMESTAMPTZ '{run_time}' AS _ingested_at, 'postgres' AS _source,
       strftime(timezone('UTC', created_at), '%Y-%m') AS year_month
FROM lucky_draw
"""

BRONZE_LEDGER_SQL = """
SELECT *, TIMESTAMPTZ '{run_time}' AS _ingested_at, 'postgres' AS _source,
       strftime(timezone('UTC', created_at), '%Y-%m') AS year_month
FROM retailer_ledger
"""

BRONZE_RETAILERS_SQL = """
SELECT *, TIMESTAMPTZ '{run_time}' AS _ingested_at, 'postgres' AS _source FROM retailers
"""

BRONZE_INVENTORY_SQL = """
SELECT *, TIMESTAMPTZ '{run_time}' AS _ingested_at, 'postgres' AS _source
FROM retailer_inventory
"""

BRONZE_MONTH_SQL = """
SELECT * FROM ({bronze}) WHERE year_month = '{month}'
"""
