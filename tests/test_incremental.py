"""Adding deliveries to a stored warehouse, with stops in between."""

from __future__ import annotations

import os

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from drawlake.jobs.incremental import incremental_refresh
from drawlake.jobs.run import BRONZE_TABLES, GOLD_TABLES, SILVER_CLUSTERING, CampaignRun
from drawlake.plans import silver
from drawlake.sources import appends
from drawlake.sources.appends import append_once
from drawlake.sources.layout import full_id, short_id
from drawlake.sources.tables import read_source

STAMPS = ("_ingested_at", "_silver_processed_at")


def rows_of(spark, warehouse, layer, table):
    df = spark.read.parquet(f"{warehouse}/{layer}/{table}")
    return sorted(map(str, df.select(*sorted(c for c in df.columns if c not in STAMPS)).collect()))


def test_two_deliveries_leave_what_a_full_refresh_leaves(spark, scratch):
    source = data_dir("sf0.001")
    part = F.pmod(F.xxhash64("id"), F.lit(3))  # no order in time, so that old rows change throughout
    for i in range(3):
        for table in ("lucky_draw", "retailer_ledger"):
            spark.read.parquet(f"{source}/{table}.parquet").where(part == i).write.parquet(
                f"{scratch}/{i}/{table}.parquet")
    for table in ("retailers", "retailer_inventory"):
        os.symlink(f"{source}/{table}.parquet", f"{scratch}/0/{table}.parquet")
    stored, fresh = f"{scratch}/stored", f"{scratch}/fresh"
    CampaignRun(spark, f"{scratch}/0", stored, "2025-03-01T00:00:00Z").layers()
    incremental_refresh(spark, f"{scratch}/1", stored, "first", "2025-03-02T00:00:00Z")
    for _ in range(2):  # the same delivery again adds nothing
        incremental_refresh(spark, f"{scratch}/2", stored, "second", "2025-03-03T00:00:00Z")
    CampaignRun(spark, source, fresh).layers()
    tables = ([("bronze", t) for t, _ in BRONZE_TABLES.values()] + [("silver", t) for t in SILVER_CLUSTERING]
              + [("gold", t) for t in GOLD_TABLES])
    for layer, table in tables:
        assert rows_of(spark, stored, layer, table) == rows_of(spark, fresh, layer, table), table
    loads = spark.read.parquet(f"{stored}/bronze/lucky_draw").select("_ingested_at").distinct()
    assert loads.count() == 3


def test_append_is_finished_after_a_stop(spark, scratch, monkeypatch):
    table, staging = f"{scratch}/table", f"{scratch}/arrivals/monday"
    spark.createDataFrame([(0, "a")], "x int, part string").write.partitionBy("part").parquet(table)
    new = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (3, None)], "x int, part string")
    real, seen = appends.located, []

    def stops(spark, path):
        seen.append(path)
        if len(seen) == 3:  # after the first file has been moved
            raise KeyboardInterrupt
        return real(spark, path)

    monkeypatch.setattr(appends, "located", stops)
    with pytest.raises(KeyboardInterrupt):
        append_once(new.coalesce(1), table, staging, ["part"])
    monkeypatch.setattr(appends, "located", real)
    for _ in range(2):
        append_once(new, table, staging, ["part"])
    assert sorted((r.x, str(r.part)) for r in spark.read.parquet(table).collect()) == [
        (0, "a"), (1, "a"), (1, "a"), (2, "b"), (3, "None")]


def test_ledger_rows_move_once_to_their_clustered_files(spark):
    ledger = read_source(spark, data_dir("sf0.001"), "retailer_ledger")
    laid = silver.ledger_enriched(ledger, "2025-03-01T00:00:00Z", laid_out=True)
    plan = laid._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == plan.count("Exchange rangepartitioning") == 1
    plain = silver.ledger_enriched(ledger, "2025-03-01T00:00:00Z")
    cut = silver.ledger_enriched(ledger, "2025-03-01T00:00:00Z", slice_rows=20, laid_out=True)
    assert sorted(map(str, laid.collect())) == sorted(map(str, plain.collect())) == sorted(map(str, cut.collect()))


def test_short_ids_keep_any_text(spark):
    uuid = "0a1b2c3d-0000-4fff-8abc-0123456789ab"  # made up for the test
    texts = [uuid, uuid.upper(), uuid + "\n", uuid[1:] + "\n", uuid.replace("-", ""), "x" * 16, "é\0", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "id string").select("id", short_id(F.col("id")).alias("short"))
    found = rows.select("id", "short", full_id(F.col("short")).alias("full")).collect()
    assert [r.full for r in found] == texts and len(found[0].short) == 16
    assert len({r.short and bytes(r.short) for r in found}) == len(texts)
