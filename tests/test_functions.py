"""Column expressions against plain Python on made-up values."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from drawlake.functions import (ascii_trim, half_up_ratio, is_usable_state, month_key,
                                normalized_mobile, to_int, utc_date, utc_hour, valid_quantity,
                                zone_override)


def test_half_up_ratio_is_exact(spark):
    pairs = [(201, 200), (1, 3), (2, 3), (5, 8), (0, 7), (123456789, 1000), (7, 400), (1, 1)]
    df = spark.createDataFrame(pairs, "a bigint, b bigint")
    got = [r[0] for r in df.select(half_up_ratio("a", "b")).collect()]
    want = [float((Decimal(a) / Decimal(b)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
            for a, b in pairs]
    assert got == want


def test_mobile_normalisation(spark):
    # made-up phone numbers
    values = ["+91 9876543210", "98765 43210", "919876543210", "9876543210", "91987654321",
              "abc", "", "+1 555 0100"]
    df = spark.createDataFrame([(v,) for v in values], "m string")
    got = [r[0] for r in df.select(normalized_mobile("m")).collect()]
    assert got == ["9876543210", "9876543210", "9876543210", "9876543210", "91987654321",
                   "", "", "15550100"]


def test_trim_and_usable_state_use_ascii_spaces_only(spark):
    values = [" Goa ", "\tGoa", " ", "  ", "", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select(ascii_trim("s"), is_usable_state("s")).collect()
    assert [r[0] for r in rows] == ["Goa", "\tGoa", " ", "", "", None]
    assert [r[1] for r in rows] == [True, True, True, False, False, False]


def test_quantity_rule_and_int_truncation(spark):
    values = ["-1", "0", "0.000000000000000001", "0.5", "9999.999999", "10000", None, "-2.7"]
    df = spark.createDataFrame([(None if v is None else Decimal(v),) for v in values],
                               "q decimal(38,18)")
    rows = df.select(valid_quantity("q"), to_int("q")).collect()
    assert [r[0] for r in rows] == [False, False, True, True, True, False, False, False]
    assert [r[1] for r in rows] == [-1, 0, 0, 0, 9999, 10000, None, -2]


def test_zone_override_is_exact(spark):
    df = spark.createDataFrame([("West Bengal", "East 2"), ("Karnataka", "South 1"),
                                ("karnataka", "South 1"), (None, "North"), ("Goa", None)],
                               "state string, zone string")
    assert [r[0] for r in df.select(zone_override()).collect()] == \
        ["East", "South 2", "South 1", "North", None]


def test_utc_parts_ignore_session_time_zone(spark):
    t = dt.datetime(2024, 12, 31, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(t,), (None,)], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        rows = df.select(utc_date("t"), utc_hour("t"), month_key("t")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert tuple(rows[0]) == (dt.date(2024, 12, 31), 23, "2024-12")
    assert tuple(rows[1]) == (None, None, None)
    before_epoch = spark.createDataFrame([(dt.datetime(1969, 12, 31, 23, 0,
                                                       tzinfo=dt.timezone.utc),)], "t timestamp")
    assert tuple(before_epoch.select(utc_date("t"), utc_hour("t")).first()) == \
        (dt.date(1969, 12, 31), 23)
    assert df.select(F.count("t")).first()[0] == 1


def test_half_up_ratio_random_pairs(spark):
    import random
    rnd = random.Random(17)
    pairs = [(rnd.randrange(0, 10**9), rnd.randrange(1, 10**6)) for _ in range(2000)]
    pairs += [(n * 5, 1000) for n in range(1, 200)]  # exact ties at the third decimal
    df = spark.createDataFrame(pairs, "a bigint, b bigint")
    got = [r[0] for r in df.select(half_up_ratio("a", "b")).collect()]
    want = [float((Decimal(a) / Decimal(b)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
            for a, b in pairs]
    assert got == want
