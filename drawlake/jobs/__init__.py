"""Runnable jobs: each takes a Spark session and the folder holding the source tables.

The source folder holds one Parquet dataset per table (``lucky_draw.parquet``,
``retailers.parquet``, ``retailer_ledger.parquet``, ``retailer_inventory.parquet``,
``retailer_export_lines.parquet``). Jobs that store tables write them below ``warehouse`` (by
default a fresh folder under the session's shared checkpoint folder) and return the stored
table; report jobs build their inputs from the sources lazily and return the report.
"""
