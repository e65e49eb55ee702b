"""Streaming jobs over input that arrives in several files, with a restart in between."""

from __future__ import annotations

import os
from collections import Counter
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from compare import assert_same, duck, spark_rows
from conftest import data_dir
from drawlake.streaming import alerts


def split_source(source: str, target: str, table: str, parts: int) -> None:
    """Copy ``table`` into ``target/<table>.parquet/`` as ``parts`` files in table order."""
    rows = pq.read_table(os.path.join(source, f"{table}.parquet"))
    folder = os.path.join(target, f"{table}.parquet")
    os.makedirs(folder)
    step = -(-rows.num_rows // parts)
    for i in range(parts):
        pq.write_table(rows.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))


@pytest.fixture
def staged(scratch):
    """Source folder whose entries and ledger come in three files; only the first is there."""
    source = data_dir("sf0.001")
    full = os.path.join(scratch, "full")
    os.makedirs(full)
    for table in ("lucky_draw", "retailer_ledger"):
        split_source(source, full, table, 3)
    os.symlink(os.path.join(source, "retailers.parquet"), os.path.join(full, "retailers.parquet"))
    return source, full, scratch


def test_alerts_are_corrected_by_late_rows_and_raised_once(spark, scratch):
    source = data_dir("sf0.01")
    partial = os.path.join(scratch, "partial")
    rows = pq.read_table(os.path.join(source, "retailer_ledger.parquet"))
    os.makedirs(os.path.join(partial, "retailer_ledger.parquet"))
    # Half of the movements that leave something in stock come very late.
    restocked = [i for i, balance in enumerate(rows["balance_after"].to_pylist()) if balance and balance > 0]
    held_back = set(restocked[::2])
    others = [i for i in range(rows.num_rows) if i not in held_back]
    for i, part in enumerate([sorted(held_back), others[::3], others[1::3], others[2::3]]):
        pq.write_table(rows.take(part), os.path.join(partial, "retailer_ledger.parquet", f"part-{i:03d}.parquet"))
    late, keep = os.path.join(partial, "retailer_ledger.parquet", "part-000.parquet"), os.path.join(scratch, "late.parquet")
    os.rename(late, keep)
    work = os.path.join(scratch, "work")
    early = spark_rows(alerts.stream_stock_out_alerts(spark, partial, work, max_files_per_trigger=2))
    os.rename(keep, late)
    final = alerts.stream_stock_out_alerts(spark, partial, work, max_files_per_trigger=2)
    assert_same(final, duck(source), alerts.STOCK_OUT_ALERTS_SQL)
    assert early - spark_rows(final), "late rows should disprove some alerts"
    again = alerts.stream_stock_out_alerts(spark, partial, work)
    assert spark_rows(again) == spark_rows(final)
    # The log alternates: no alert is raised while it stands, none is withdrawn twice.
    log = spark.read.parquet(os.path.join(work, "output", "alerts", "changes")).collect()
    states: dict = {}
    for row in sorted(log, key=lambda r: r.batch_id):
        key = tuple(row[c] for c in alerts.ALERT)
        assert row.raised != states.get(key, False)
        states[key] = row.raised
    assert not all(states.values())
