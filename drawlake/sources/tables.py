"""Readers for the campaign's source tables and stored layer tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drawlake.schemas import SOURCE_SCHEMAS


NULL_MARKER = "\u0000<null>\u0000"


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


#: Source tables: a folder with one Parquet dataset per table, or a frame for each table name.
Source = str | Mapping[str, DataFrame]


def read_source(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read one source table with its declared schema (no inference).

    The folder holds one Parquet dataset per table, named ``<table>.parquet``. Frames, such as the
    new rows of a table, are taken as they are.
    """
    if not isinstance(source, str):
        return source[name]
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(source_path(source, name))


def require_non_null(df: DataFrame, column: str = "id") -> DataFrame:
    """Fail the job on a NULL in ``column``; file readers do not enforce NOT NULL."""
    check = F.when(F.col(column).isNull(),
                   F.raise_error(F.lit(f"NULL {column} in a table that declares it NOT NULL")))
    return df.withColumn(column, F.coalesce(F.col(column), check.cast("string")))


def read_layer(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a stored bronze, silver or gold table by path."""
    return spark.read.format(fmt).load(path)


def read_csv_source(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read comma-separated source files with a header, by position, failing on a bad row.

    An unquoted empty field is NULL, a quoted empty field is the empty string, and a quote
    inside a quoted field is written twice.
    """
    return (spark.read.schema(SOURCE_SCHEMAS[name])
            .option("header", True)
            .option("escape", '"')
            # An unused marker as the NULL text: unquoted empty fields become NULL, while a
            # quoted empty field keeps the empty string.
            .option("nullValue", NULL_MARKER)
            .option("emptyValue", "")
            .option("mode", "FAILFAST")
            .option("timestampFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]x")
            .csv(path))
