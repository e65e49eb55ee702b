"""Lazily built inputs shared by the report jobs (nothing is written)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from drawlake.plans import gold, silver
from drawlake.sources.tables import read_source


def entries(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "lucky_draw")


def retailers(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "retailers")


def ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "retailer_ledger")


def inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "retailer_inventory")


def enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned valid entries with geography; reports need no per-state totals."""
    return silver.located_entries(entries(spark, source_dir), retailers(spark, source_dir))


def fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.fact_entries(enriched(spark, source_dir))


def dim_retailer(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.dim_retailer(retailers(spark, source_dir))


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.dim_date(enriched(spark, source_dir))


def leaderboard(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.retailer_leaderboard(fact(spark, source_dir), dim_retailer(spark, source_dir))


def profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.farmer_profiles(enriched(spark, source_dir))
