"""Upserts, history, export-file parsing and layer writes."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import re

from pyspark.sql import functions as F

from compare import assert_same, duck, norm, spark_rows
from conftest import data_dir
from drawlake.jobs import layers, merges
from drawlake.plans import merge
from drawlake.schemas import RETAILERS_DDL
from drawlake.sources.export_lines import parse_retailer_export
from drawlake.sources.files import data_files
from drawlake.sources.tables import read_source


def test_upsert_batches_in_any_order_and_rerun(spark, scratch):
    source = data_dir("odd")
    rows = read_source(spark, source, "retailers")
    first, second = rows.randomSplit([0.5, 0.5], seed=5)
    a, b = os.path.join(scratch, "a"), os.path.join(scratch, "b")
    merges.upsert(first, a, "id", "updated_at", RETAILERS_DDL)
    other = merges.upsert(second, a, "id", "updated_at", RETAILERS_DDL)
    merges.upsert(second, b, "id", "updated_at", RETAILERS_DDL)
    merges.upsert(first, b, "id", "updated_at", RETAILERS_DDL)
    again = merges.upsert(rows, b, "id", "updated_at", RETAILERS_DDL)
    assert spark_rows(other) == spark_rows(again)
    assert_same(again, duck(source), merge.RETAILER_LATEST_SQL)


def test_small_batch_rewrites_only_its_buckets(spark, scratch):
    def merge(updates, **settings):
        merged = merges.upsert(updates, scratch, "id", "updated_at", RETAILERS_DDL, **settings)
        return spark_rows(merged), set(data_files(spark, scratch))

    rows = read_source(spark, data_dir("odd"), "retailers")
    _, before = merge(rows)
    one = rows.where("updated_at IS NOT NULL").limit(1).withColumn("updated_at", F.expr("updated_at + INTERVAL 99 YEARS"))
    one = spark.createDataFrame(one.collect(), one.schema)
    merged, after = merge(one)
    assert len(before) > 20 and len(before - after) == len(after - before) == 1
    assert sum(merged.values()) == rows.select("id").distinct().count()
    assert spark_rows(one).keys() <= merged.keys()
    assert merge(one.limit(0)) == (merged, after)
    dealt_anew, files = merge(one, buckets=3)
    assert len({name.split("/")[0] for name in files}) == 3 and dealt_anew == merged


def test_first_batch_may_be_empty(spark, scratch):
    rows = read_source(spark, data_dir("odd"), "retailers")
    root = os.path.join(scratch, "table")
    assert merges.upsert(rows.limit(0), root, "id", "updated_at", RETAILERS_DDL).count() == 0
    merged = merges.upsert(rows, root, "id", "updated_at", RETAILERS_DDL)
    assert merged.count() == rows.select("id").distinct().count()


def test_history_rerun_is_identical(spark):
    source = data_dir("odd")
    one = merges.retailer_history_scd2(spark, source)
    two = merges.retailer_history_scd2(spark, source)
    assert spark_rows(one) == spark_rows(two)
    current = one.where("is_current").groupBy("id").count().where("count <> 1").count()
    assert current == 0


UUID = re.compile(r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$")
TIME = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?\+00$")
COLUMNS = [c.split()[0] for c in RETAILERS_DDL.split(", ")]


def parse_line(line: str):
    """Brute-force reading of one line with Python's csv module; None when malformed."""
    if line.count('"') % 2:
        return None
    try:
        fields = next(csv.reader(io.StringIO(line), strict=True))
    except csv.Error:
        return None
    # csv cannot tell "" from an empty field: look at the raw text of each field
    raw, pos = [], 0
    for f in fields:
        quoted = line.startswith('"', pos)
        width = len(f.replace('"', '""')) + 2 if quoted else len(f)
        raw.append(f if quoted else (f if f else None))
        pos += width + 1
    if pos - 1 != len(line) or len(raw) != 17:
        return None
    row = dict(zip(COLUMNS, raw))
    if not row["id"]:
        return None
    for c in ("id", "manufacturer_id", "buyer_account_id"):
        if row[c] is not None and not UUID.match(row[c]):
            return None
    for c in ("created_at", "updated_at"):
        if row[c] is not None:
            if not TIME.match(row[c]):
                return None
            try:
                text = row[c][:-3]
                head, _, frac = text.partition(".")
                row[c] = dt.datetime.strptime(head, "%Y-%m-%d %H:%M:%S").replace(
                    microsecond=int((frac + "000000")[:6]) if frac else 0,
                    tzinfo=dt.timezone.utc)
            except ValueError:
                return None
    return row


def test_export_parsing_matches_brute_force(spark):
    lines = read_source(spark, data_dir("sf0.01"), "retailer_export_lines")
    # made up for the test: a quoted empty field, doubled quotes and malformed lines
    extra = spark.createDataFrame([
        ("made_up_ok.csv", 1, ",".join(COLUMNS)),
        ("made_up_ok.csv", 2, ",".join([
            "11111111-2222-3333-4444-555555555555", "", "", "2024-01-01 00:00:00.5+00", "",
            '"x""y"', "ACTIVE", '"  Goa"', "", '""', "", "", "", '"A, B"', "", "", ""])),
        ("made_up_bad.csv", 1, ",".join(COLUMNS)),
        ("made_up_bad.csv", 2, '11111111-2222-3333-4444-555555555555' + "," * 16),
        ("made_up_bad.csv", 3, '"11111111-2222-3333-4444-555555555555' + "," * 16),
    ], "file_name string, line_number bigint, line string")
    lines = lines.unionByName(extra)
    rows, rejects = parse_retailer_export(lines)
    by_file: dict[str, list] = {}
    for r in lines.where("line_number <> 1").collect():
        by_file.setdefault(r.file_name, []).append((r.line_number, parse_line(r.line)))
    want = set()
    for name, parsed in by_file.items():
        if all(p is not None for _, p in parsed):
            for n, p in parsed:
                want.add(tuple(norm(v) for v in (name, n) + tuple(p[c] for c in COLUMNS)))
    got = {tuple(norm(v) for v in r) for r in rows.collect()}
    assert got == want
    bad = {name for name, parsed in by_file.items() if any(p is None for _, p in parsed)}
    assert {r.file_name for r in rejects.collect()} == bad
    ok = [r for r in rows.collect() if r.file_name == "made_up_ok.csv"][0]
    assert (ok.buyer_account_id, ok.erp_code, ok.state, ok.sub_district, ok.legal_name) == \
        (None, 'x"y', "  Goa", "", "A, B")
    assert ok.created_at == dt.datetime(2024, 1, 1, 0, 0, 0, 500000)


def test_month_rebuild_touches_one_partition(spark, scratch):
    source = data_dir("sf0.001")
    warehouse = os.path.join(scratch, "wh")
    before = layers.bronze_load_entries(spark, source, run_time="2025-01-01T00:00:00Z",
                                        warehouse=warehouse)
    others = spark_rows(before.where("year_month <> '2025-01' OR year_month IS NULL"))
    path = os.path.join(warehouse, "bronze", "lucky_draw")
    month = layers.month_partition_rebuild(spark, source, "2025-01", "2025-02-01T00:00:00Z",
                                           table_path=path)
    assert {r[0] for r in month.select("_ingested_at").distinct().collect()} == \
        {dt.datetime(2025, 2, 1)}
    after = spark.read.parquet(path)
    assert spark_rows(after.where("year_month <> '2025-01' OR year_month IS NULL")) == others
    expected = duck(source).execute(
        "SELECT count(*) FROM lucky_draw WHERE strftime(created_at, '%Y-%m') = '2025-01'"
    ).fetchone()[0]
    assert month.count() == expected


def test_bronze_load_replaces_whole_table(spark, scratch):
    source = data_dir("sf0.001")
    warehouse = os.path.join(scratch, "wh")
    layers.bronze_load_entries(spark, source, warehouse=warehouse)
    smaller = os.path.join(scratch, "src")
    os.makedirs(smaller)
    (read_source(spark, source, "lucky_draw").where("created_at >= '2025-03-01'")
     .write.parquet(os.path.join(smaller, "lucky_draw.parquet")))
    again = layers.bronze_load_entries(spark, smaller, warehouse=warehouse)
    months = {r.year_month for r in again.select("year_month").distinct().collect()}
    assert months == {"2025-03"}
    assert again.count() == read_source(spark, smaller, "lucky_draw").count()


def test_full_run_audit_and_rerun(spark, scratch):
    source = data_dir("sf0.001")
    warehouse = os.path.join(scratch, "wh")
    run_time = "2025-04-01T00:00:00Z"
    audit = layers.full_refresh_run(spark, source, run_time, warehouse)
    counts = {(r.layer, r.table_name): r.row_count for r in audit.collect()}
    assert len(counts) == 11
    con = duck(source)
    assert counts[("bronze", "lucky_draw")] == con.execute(
        "SELECT count(*) FROM lucky_draw").fetchone()[0]
    assert counts[("silver", "lucky_draw_enriched")] == \
        counts[("gold", "fact_lucky_draw_entries")]
    fact_path = os.path.join(warehouse, "gold", "fact_lucky_draw_entries")
    fact = spark_rows(spark.read.parquet(fact_path))
    assert sum(fact.values()) == counts[("gold", "fact_lucky_draw_entries")]
    rerun = layers.full_refresh_run(spark, source, run_time, warehouse)
    assert spark_rows(rerun) == spark_rows(audit)
    assert spark_rows(spark.read.parquet(fact_path)) == fact
    published = spark.table("serving.agg_retailer_leaderboard").count()
    assert published == counts[("gold", "agg_retailer_leaderboard")]


def test_full_refresh_ignores_a_dynamic_session_default(spark, scratch):
    source = data_dir("sf0.001")
    warehouse = os.path.join(scratch, "wh")
    layers.bronze_load_entries(spark, source, warehouse=warehouse)
    smaller = os.path.join(scratch, "src")
    os.makedirs(smaller)
    (read_source(spark, source, "lucky_draw").where("created_at >= '2025-03-01'")
     .write.parquet(os.path.join(smaller, "lucky_draw.parquet")))
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        again = layers.bronze_load_entries(spark, smaller, warehouse=warehouse)
        months = {r.year_month for r in again.select("year_month").distinct().collect()}
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)
    assert months == {"2025-03"}


def test_publishing_by_copy_or_registration_gives_the_same_tables(spark, scratch):
    from drawlake.jobs.run import CampaignRun
    run = CampaignRun(spark, data_dir("sf0.001"), os.path.join(scratch, "wh"),
                      "2025-04-01T00:00:00Z", cluster_silver=False)
    registered = dict(run.publish("serving_registered", copy=False))
    copied = dict(run.publish("serving_copied"))
    assert registered == copied
    for name, rows in registered.items():
        a = spark_rows(spark.sql(f"SELECT * FROM serving_registered.{name}"))
        b = spark_rows(spark.sql(f"SELECT * FROM serving_copied.{name}"))
        assert a == b and sum(a.values()) == rows


def test_upsert_on_another_file_system_keeps_old_ids(spark, scratch):
    files = spark.sparkContext._jsc.hadoopConfiguration()
    files.set("fs.viewfs.mounttable.store.link./tables", f"file://{scratch}")
    rows = read_source(spark, data_dir("sf0.001"), "retailers").dropDuplicates(["id"])
    old, new = rows.where("id < '8'"), rows.where("id >= '8'")
    default = files.get("fs.defaultFS")
    files.set("fs.defaultFS", "viewfs://store/")
    try:
        merges.upsert(old, "/tables/current", "id", "updated_at", RETAILERS_DDL)
        merged = merges.upsert(new, "/tables/current", "id", "updated_at", RETAILERS_DDL)
        assert merged.count() == rows.count()
    finally:
        files.set("fs.defaultFS", default)


def test_long_fields_parse_and_the_first_bad_line_is_named(spark):
    from drawlake.schemas import RETAILERS, column_names
    names = column_names(RETAILERS)
    uid = "00000000-0000-4000-8000-{:012d}"
    long = "a" * 100_000
    values = {"id": uid.format(1), "legal_name": f'"{long}"', "first_name": '"' + 'b""' * 50_000 + '"'}
    good = ",".join(values.get(n, "") for n in names)
    rows = [("good", 1, "header"), ("good", 2, good), ("bad", 1, "header"), ("bad", 2, good),
            ("bad", 3, good + ","), ("bad", 4, '"')]
    typed, rejected = parse_retailer_export(
        spark.createDataFrame(rows, "file_name string, line_number bigint, line string"))
    [row] = typed.collect()
    assert row.legal_name == long and row.first_name == 'b"' * 50_000
    assert [(r.file_name, r.first_bad_line) for r in rejected.collect()] == [("bad", 3)]


def test_rebuild_empties_a_month_that_the_source_lost(spark, scratch):
    source, warehouse = data_dir("sf0.001"), os.path.join(scratch, "wh")
    before = layers.bronze_load_entries(spark, source, warehouse=warehouse)
    kept = spark_rows(before.where("year_month <> '2025-01' OR year_month IS NULL"))
    smaller = os.path.join(scratch, "src")
    (read_source(spark, source, "lucky_draw").where("created_at < '2024-12-01'")
     .write.parquet(os.path.join(smaller, "lucky_draw.parquet")))
    path = os.path.join(warehouse, "bronze", "lucky_draw")
    assert layers.month_partition_rebuild(spark, smaller, "2025-01", table_path=path).count() == 0
    assert spark_rows(spark.read.schema(before.schema).parquet(path)) == kept


def test_published_rows_stay_until_the_next_publish(spark, scratch):
    from drawlake.jobs.run import CampaignRun
    warehouse = os.path.join(scratch, "wh")
    published = dict(CampaignRun(spark, data_dir("sf0.001"), warehouse).publish("serving_kept"))
    smaller = os.path.join(scratch, "src")
    for table in ("lucky_draw", "retailers"):
        read_source(spark, data_dir("sf0.001"), table).limit(5).write.parquet(
            os.path.join(smaller, f"{table}.parquet"))
    CampaignRun(spark, smaller, warehouse).gold()
    for name, rows in published.items():
        spark.catalog.refreshTable(f"serving_kept.{name}")
        assert spark.table(f"serving_kept.{name}").count() == rows


def test_drilldown_of_no_entries_has_an_overall_row(spark):
    from drawlake.plans import reports
    empty = spark.createDataFrame([], "zone string, state string, quantity int")
    assert [tuple(r) for r in reports.state_drilldown(empty).collect()] == [("all", None, None, 0, 0)]
