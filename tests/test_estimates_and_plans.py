"""Sketch accuracy, forecast behaviour, clustered layout and physical-plan properties."""

from __future__ import annotations

import bisect
import datetime as dt
import itertools
import os

from pyspark.sql import functions as F

from compare import spark_rows
from conftest import data_dir
from drawlake.jobs import analytics, inputs, layers
from drawlake.plans import farmers, forecast
from drawlake.sources.layout import clustered


def within(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(1, 0.15 * exact) and estimate >= 0


def test_distinct_estimates_within_tolerance(spark):
    source = data_dir("sf0.01")
    est = analytics.retailer_unique_farmers_approx(spark, source)
    exact = (inputs.entries(spark, source).where("quantity > 0 AND quantity < 10000")
             .groupBy("retailer_account_id")
             .agg(F.count_distinct("farmer_mobile").alias("exact")))
    rows = est.join(exact, est.retailer_account_id.eqNullSafe(exact.retailer_account_id)).collect()
    ok = [within(r.unique_farmers_estimate, r.exact) for r in rows]
    assert sum(ok) >= 0.99 * len(ok)
    assert all((r.unique_farmers_estimate == 0) == (r.exact == 0) for r in rows)

    daily = analytics.daily_distinct_farmers_approx(spark, source)
    exact_daily = (inputs.fact(spark, source).where("entry_date IS NOT NULL")
                   .groupBy("entry_date").agg(F.count_distinct("farmer_mobile").alias("exact")))
    rows = daily.join(exact_daily, "entry_date").collect()
    assert sum(within(r.farmers_estimate, r.exact) for r in rows) >= 0.99 * len(rows)


def test_quantiles_are_present_values_within_rank_error(spark):
    source = data_dir("sf0.01")
    got = {r.zone: r for r in analytics.quantity_quantiles_by_zone(spark, source).collect()}
    values: dict = {}
    for r in inputs.fact(spark, source).select("zone", "quantity").collect():
        values.setdefault(r.zone, []).append(r.quantity)
    for zone, qs in values.items():
        n = len(qs)
        for f, v in ((0.5, got[zone].p50), (0.9, got[zone].p90), (0.99, got[zone].p99)):
            assert v in qs
            below = sum(q < v for q in qs)
            at_or_below = sum(q <= v for q in qs)
            assert below <= (f + 0.01) * n and at_or_below >= (f - 0.01) * n


def test_forecast_recovers_a_weekly_pattern_on_a_trend(spark):
    start = dt.date(2025, 1, 1)
    rows = []
    for day in range(56):
        d = start + dt.timedelta(days=day)
        n = 10 + day + (5 if d.weekday() == 5 else 0)
        rows += [("Z", d, 2)] * n
    fact = spark.createDataFrame(rows, "zone string, entry_date date, quantity int")
    out = forecast.daily_entries_forecast(fact, start + dt.timedelta(days=56),
                                          start + dt.timedelta(days=62), history_days=56)
    got = {r.forecast_date: r.forecast_entries for r in out.collect()}
    assert len(got) == 7
    for d, value in got.items():
        day = (d - start).days
        expected = 10 + day + (5 if d.weekday() == 5 else 0)
        assert abs(value - expected) < 1.0, (d, value, expected)


def test_forecast_beats_each_zones_recent_mean(spark):
    fact = inputs.fact(spark, data_dir("sf0.1"))
    out = forecast.daily_entries_forecast(fact, "2025-03-01", "2025-03-28")
    daily = fact.groupBy("zone", "entry_date").count()
    actual = {(r.zone, r.entry_date): r["count"] for r in daily.collect()}
    recent = {}
    for (zone, day), n in actual.items():
        if day is not None and dt.date(2025, 2, 1) <= day < dt.date(2025, 3, 1):
            recent[zone] = recent.get(zone, 0) + n / 28
    rows = [(actual.get((r.zone, r.forecast_date), 0), r.forecast_entries, recent[r.zone])
            for r in out.collect()]
    assert sum(abs(y - f) for y, f, _ in rows) < sum(abs(y - mean) for y, _, mean in rows)


def test_return_scores_rank_farmers_from_history_alone(spark):
    entries = inputs.entries(spark, data_dir("sf0.1"))
    cutoff = "2025-03-01T00:00:00+00:00"
    rows = sorted(farmers.farmer_return_scores(entries, cutoff).collect(), key=lambda r: r.score)
    assert all(0 <= r.score <= 1 and r.entries_before > 0 for r in rows)
    above, lower, same = 0.0, 0, []
    for score, group in itertools.groupby(rows, key=lambda r: r.score):
        same = list(group)
        stayed = sum(not r.returned for r in same)
        above += (len(same) - stayed) * (lower + stayed / 2)
        lower += stayed
    assert above / (lower * (len(rows) - lower)) > 0.7
    history = farmers.farmer_return_scores(entries.where(F.col("created_at") < F.to_timestamp(F.lit(cutoff))), cutoff)
    assert {r.farmer_mobile: r.score for r in history.collect()} == {r.farmer_mobile: r.score for r in rows}


def test_latency_quantiles_stay_within_their_error(spark):
    entries = inputs.entries(spark, data_dir("sf0.01"))
    delays = {}
    for r in entries.where("notification_sent_at IS NOT NULL AND created_at IS NOT NULL").select(
            "notification_status", (F.unix_micros("notification_sent_at") - F.unix_micros("created_at"))
            .alias("d")).collect():
        delays.setdefault(r.notification_status, []).append(int(r.d / 1e6))
    got = farmers.notification_latency_quantiles(entries).collect()
    assert got
    for r in got:
        values = sorted(delays[r.notification_status])
        for name, q in {"p50": 0.5, "p95": 0.95}.items():
            assert bisect.bisect_left(values, r[name]) / len(values) <= q + 0.001
            assert bisect.bisect_right(values, r[name]) / len(values) >= q - 0.001


def test_clustered_layout_keeps_rows_and_narrows_files(spark, scratch):
    source = data_dir("sf0.01")
    entries = inputs.enriched(spark, source)
    plain = os.path.join(scratch, "plain")
    laid = os.path.join(scratch, "laid")
    entries.repartition(8).write.parquet(plain)
    clustered(entries, ["retailer_account_id", "state"]).write.parquet(laid)
    assert spark_rows(spark.read.parquet(laid)) == spark_rows(spark.read.parquet(plain))
    key = entries.select("retailer_account_id").where("retailer_account_id IS NOT NULL") \
        .groupBy("retailer_account_id").count().orderBy(F.desc("count")).first()[0]

    def files_touched(path: str) -> int:
        return (spark.read.parquet(path).where(F.col("retailer_account_id") == key)
                .select(F.input_file_name()).distinct().count())

    assert files_touched(laid) < files_touched(plain)


def test_many_clustered_files_keep_a_retailer_together(spark, scratch):
    settings = {"spark.sql.shuffle.partitions": "300",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        entries = inputs.enriched(spark, data_dir("sf0.01"))
        clustered(entries, ["retailer_account_id", "state"]).write.parquet(os.path.join(scratch, "many"))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    files = (spark.read.parquet(os.path.join(scratch, "many")).withColumn("file", F.input_file_name())
             .groupBy("retailer_account_id", "state").agg(F.count_distinct("file").alias("files"),
                                                         F.count(F.lit(1)).alias("n")).collect())
    assert max(r.files for r in files if r.n <= 20) <= 2
    assert max(r.files for r in files) > 5  # the largest retailer is spread


def test_single_table_jobs_read_what_the_warehouse_has(spark, scratch):
    source, warehouse = data_dir("sf0.001"), os.path.join(scratch, "wh")
    layers.bronze_load_entries(spark, source, warehouse=warehouse)
    stored = os.path.join(warehouse, "bronze", "lucky_draw", "_SUCCESS")
    written = os.stat(stored).st_mtime_ns
    assert layers.bronze_month_scan(spark, source, "2024-12", warehouse=warehouse).count() > 0
    layers.gold_dim_date(spark, source, warehouse=warehouse)
    assert os.stat(stored).st_mtime_ns == written
    layers.bronze_load_entries(spark, source, warehouse=warehouse)
    assert os.stat(stored).st_mtime_ns > written


def test_month_scan_prunes_partitions(spark):
    scan = layers.bronze_month_scan(spark, data_dir("sf0.001"), "2024-12")
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year_month" in plan
    assert "2024-12" in plan


def test_reports_stay_in_the_jvm(spark):
    source = data_dir("sf0.001")
    for job in (analytics.kpi_summary, analytics.geo_segmentation,
                analytics.ledger_balance_continuity, analytics.top_retailers):
        plan = job(spark, source)._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
        assert "BatchEvalPython" not in plan


def test_building_a_report_starts_no_job(spark):
    source = data_dir("sf0.001")
    analytics.kpi_summary(spark, source)  # file footers are read on first use
    spark.sparkContext.setJobGroup("build-report", "build only")
    try:
        analytics.kpi_summary(spark, source)
        assert not list(spark.sparkContext.statusTracker().getJobIdsForGroup("build-report"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_scans_read_only_needed_columns(spark):
    plan = analytics.kpi_summary(spark, data_dir("sf0.001"))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "ReadSchema: struct<retailer_account_id:string,quantity:decimal(38,18)" in plan
    assert "farmer_name" not in plan
