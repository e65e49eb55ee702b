"""Jobs against independent DuckDB SQL in plain window form, on clean and odd tables."""

from __future__ import annotations

import pytest

from compare import assert_same, duck
from conftest import data_dir
from drawlake.jobs import layers
from drawlake.plans import ( bronze, gold,
                            silver)

RUN_TIME = "2025-04-01T06:00:00+00:00"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", [
    (layers.silver_entries_enriched, silver.ENRICHED_ENTRIES_SQL),
    (layers.silver_ledger_enriched, silver.LEDGER_ENRICHED_SQL),
], ids=["entries", "ledger"])
def test_cleaned_tables_match_reference_sql(spark, job, sql, folder):
    source = data_dir(folder)
    con = duck(source)
    columns = [d[0] for d in con.execute(sql).description]
    stored = job(spark, source, run_time=RUN_TIME)
    assert_same(stored.select(*columns), con, sql)
    stamps = stored.select("_silver_processed_at").distinct().collect()
    assert [r[0].isoformat() for r in stamps] == ["2025-04-01T06:00:00"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", [
    (layers.bronze_load_entries, bronze.BRONZE_ENTRIES_SQL),
    (layers.bronze_load_ledger, bronze.BRONZE_LEDGER_SQL),
    (layers.bronze_load_retailers, bronze.BRONZE_RETAILERS_SQL),
    (layers.bronze_load_inventory, bronze.BRONZE_INVENTORY_SQL),
], ids=["entries", "ledger", "retailers", "inventory"])
def test_raw_tables_match_reference_sql(spark, job, sql, folder):
    source = data_dir(folder)
    assert_same(job(spark, source, run_time=RUN_TIME), duck(source),
                sql.format(run_time="2025-04-01 06:00:00+00"))


@pytest.mark.parametrize("month", ["2024-12", "2030-01"])
def test_month_scan_matches_reference_sql(spark, month):
    source = data_dir("odd")
    entries_sql = bronze.BRONZE_ENTRIES_SQL.format(run_time="2025-04-01 06:00:00+00")
    assert_same(layers.bronze_month_scan(spark, source, month, RUN_TIME), duck(source),
                bronze.BRONZE_MONTH_SQL.format(bronze=entries_sql, month=month))
