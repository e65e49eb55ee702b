"""Ingestion jobs: retailer CSV exports held as text lines, and database snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from drawlake.session import new_work_dir
from drawlake.sources.export_lines import parse_retailer_export
from drawlake.sources.sinks import overwrite_table
from drawlake.sources.tables import read_source


def csv_ingest_retailers(spark: SparkSession, source_dir: str,
                         warehouse: str | None = None) -> DataFrame:
    """Typed retailer rows from the export files without a malformed line.

    The rejected files, each with its first malformed line, are written to
    ``<warehouse>/rejected_export_files``.
    """
    rows, rejects = parse_retailer_export(read_source(spark, source_dir, "retailer_export_lines"))
    root = (warehouse or new_work_dir(spark, "csv-ingest")).rstrip("/")
    overwrite_table(rejects, f"{root}/rejected_export_files")
    return rows


def csv_rejected_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export files rejected for a malformed line, with the first such line and problem."""
    return parse_retailer_export(read_source(spark, source_dir, "retailer_export_lines"))[1]
