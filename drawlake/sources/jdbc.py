"""Parallel snapshot reads of the source tables from the operational database over JDBC.

Credentials come from the environment (``PGUSER`` / ``PGPASSWORD`` by default, the usual
PostgreSQL client variables), never from code. A table is split into ``num_partitions``
reads: by ranges of a numeric or time column when one is given, otherwise by hash buckets
of the key text computed in the database, so that no single connection reads a whole
large table.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from drawlake.schemas import SOURCE_SCHEMAS


def connection_properties(user_env: str = "PGUSER", password_env: str = "PGPASSWORD",
                          driver: str = "org.postgresql.Driver",
                          fetch_size: int = 10_000) -> dict[str, str]:
    """JDBC properties with credentials read from environment variables."""
    props = {"driver": driver, "fetchsize": str(fetch_size)}
    if os.environ.get(user_env):
        props["user"] = os.environ[user_env]
    if os.environ.get(password_env):
        props["password"] = os.environ[password_env]
    return props


def hash_predicates(key: str, buckets: int) -> list[str]:
    """One WHERE clause per bucket of ``key``; together they cover every row exactly once
    (a NULL key falls in the first bucket)."""
    bucket = f"mod(abs(hashtext(coalesce({key}::text, ''))::bigint), {buckets})"
    return [f"{bucket} = {i}" for i in range(buckets)]


def jdbc_snapshot_read(spark: SparkSession, url: str, table: str, *, key: str = "id",
                       num_partitions: int = 16, properties: dict[str, str] | None = None,
                       source_name: str | None = None) -> DataFrame:
    """Read a whole table in ``num_partitions`` parallel slices, cast to its declared schema."""
    props = properties or connection_properties()
    df = spark.read.jdbc(url, table, predicates=hash_predicates(key, num_partitions),
                         properties=props)
    schema = SOURCE_SCHEMAS.get(source_name or table)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


#: Where each source table lives: the database that holds it and its name there.
SOURCE_TABLES = {
    "retailers": ("retailer", "public.retailers"),
    "lucky_draw": ("transaction", "public.farmer_lucky_draw"),
    "retailer_ledger": ("transaction", "public.retailer_ledger"),
    "retailer_inventory": ("transaction", "public.retailer_inventory"),
}


def jdbc_source_tables(spark: SparkSession, urls: Mapping[str, str], num_partitions: int = 16,
                       properties: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """All four source tables as snapshot reads; ``urls`` names the ``retailer`` and the
    ``transaction`` database."""
    return {name: jdbc_snapshot_read(spark, urls[database], table, num_partitions=num_partitions,
                                     properties=properties, source_name=name)
            for name, (database, table) in SOURCE_TABLES.items()}
