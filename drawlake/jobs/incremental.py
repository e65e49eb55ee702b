"""Brings stored layer tables up to date with newly arrived rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from drawlake.jobs.layers import RunTime
from drawlake.jobs.run import BRONZE_TABLES, GOLD_TABLES, SILVER_CLUSTERING, CampaignRun
from drawlake.plans import bronze
from drawlake.sources.appends import append_once
from drawlake.sources.tables import Source, read_source, require_non_null


def incremental_refresh(spark: SparkSession, source: Source, warehouse: str, batch: str,
                        run_time: RunTime = None) -> DataFrame:
    """Add new entries and stock movements to a warehouse; returns the stored entry fact.

    ``source`` (a folder, or a frame for each table) holds only the rows that are new since the last
    run, and ``batch`` names this delivery: a batch enters the raw layer once, however often the job is stopped and started.
    Raw rows loaded earlier keep their files and load times. The cleaned and reporting tables are then
    rebuilt from the stored raw layer, because new rows change old ones throughout: state rates
    stand on every entry, a late movement shifts all later balances, and ranks and campaign days
    depend on all entries. The tables end up as a full refresh over all rows would leave them.
    """
    rebuilt = {("silver", t) for t in SILVER_CLUSTERING} | {("gold", t) for t in GOLD_TABLES}
    run = CampaignRun(spark, source, warehouse, run_time, rebuild=rebuilt)
    for name in ("lucky_draw", "retailer_ledger"):
        table = BRONZE_TABLES[name][0]
        new = require_non_null(read_source(spark, source, name), "id")
        append_once(bronze.bronze_events(new, run.run_time), run.path("bronze", table),
                    f"{run.warehouse}/arrivals/{batch}/{table}", ["year_month"])
    return run.layers()["fact_lucky_draw_entries"]
