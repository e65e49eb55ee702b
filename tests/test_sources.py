"""Source readers: CSV quoting rules, JDBC slicing, layer writes."""

from __future__ import annotations

import os

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from drawlake.sources.jdbc import connection_properties, hash_predicates
from drawlake.sources.sinks import overwrite_table
from drawlake.sources.tables import read_csv_source


def test_csv_separates_null_from_empty_and_undoubles_quotes(spark, scratch):
    path = os.path.join(scratch, "retailers.csv")
    header = ("id,manufacturer_id,buyer_account_id,created_at,updated_at,erp_code,status,state,"
              "district,sub_district,sales_region,zone,mdt_hq,legal_name,first_name,last_name,"
              "phone_number")
    # made up for the test
    row = 'r1,,"","2024-02-05 10:43:34.641092+00",,"x""y",ACTIVE,Goa,,,,,,"A, B",,,'
    with open(path, "w") as f:
        f.write(header + "\n" + row + "\n")
    got = read_csv_source(spark, path, "retailers").collect()[0]
    assert (got.manufacturer_id, got.buyer_account_id, got.erp_code, got.legal_name) == \
        (None, "", 'x"y', "A, B")
    assert got.created_at.isoformat() == "2024-02-05T10:43:34.641092"


def test_csv_bad_row_fails_the_load(spark, scratch):
    path = os.path.join(scratch, "bad.csv")
    with open(path, "w") as f:
        f.write("id,manufacturer_id\nr1,m,extra,fields\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_csv_source(spark, path, "retailer_inventory").collect()


def test_hash_predicates_cover_every_bucket_once():
    preds = hash_predicates("id", 4)
    assert len(preds) == 4 and len(set(preds)) == 4
    assert all("coalesce(id::text, '')" in p for p in preds)


def test_credentials_come_from_the_environment(monkeypatch):
    monkeypatch.setenv("PGUSER", "reader")
    monkeypatch.setenv("PGPASSWORD", "not-a-real-secret")  # made up for the test
    props = connection_properties()
    assert props["user"] == "reader" and props["password"] == "not-a-real-secret"
    monkeypatch.delenv("PGPASSWORD")
    assert "password" not in connection_properties()


def test_overwrite_reports_rows_and_replaces_schema(spark, scratch):
    path = os.path.join(scratch, "t")
    assert overwrite_table(spark.createDataFrame([(1, "a")], "x int, y string"), path) == 1
    assert overwrite_table(spark.createDataFrame([(1.5,), (2.5,)], "z double"), path) == 2
    assert spark.read.parquet(path).columns == ["z"]


def test_command_line_writes_a_report(spark, scratch):
    from drawlake.__main__ import main
    from conftest import data_dir
    out = os.path.join(scratch, "kpis")
    main(["kpi_summary", "--source", data_dir("sf0.001"), "--output", out])
    metrics = {r.metric for r in spark.read.parquet(out).collect()}
    assert metrics == {"quantity", "entries"}
