"""As-of joins, stock-outs, bursts, unusual days, reach and identities on planted cases."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import duck
from conftest import data_dir
from drawlake.jobs import analytics, inputs
from drawlake.operators.asof import join_latest
from drawlake.plans import activity, availability, identity, reach, segments
from rows import entry, frames, movement, ts

# Stock less the sales of 28 days, for retailers with a known state and district.
BALANCES_SQL = """
WITH s AS (
    SELECT retailer_account_id AS r, product_id AS p, balance_after AS b FROM retailer_ledger
    WHERE created_at < TIMESTAMPTZ '2025-04-01 00:00:00+00' AND balance_after IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY r, p ORDER BY created_at DESC, id DESC, b DESC) = 1
), n AS (
    SELECT retailer_account_id AS r, product_id AS p, -sum(quantity_change) AS need FROM (SELECT DISTINCT * FROM retailer_ledger)
    WHERE ledger_type = 'SALE' AND quantity_change < 0 AND created_at < TIMESTAMPTZ '2025-04-01 00:00:00+00'
      AND created_at >= TIMESTAMPTZ '2025-03-04 00:00:00+00' GROUP BY r, p
), a AS (
    SELECT buyer_account_id AS r, state, district FROM retailers
    QUALIFY row_number() OVER (PARTITION BY r ORDER BY updated_at DESC NULLS LAST, id DESC NULLS LAST) = 1
)
SELECT r, p, greatest(b, 0) - coalesce(need, 0) AS units, state, district FROM s LEFT JOIN n USING (r, p) JOIN a USING (r)
WHERE trim(state) <> '' AND trim(district) <> '' AND units <> 0
"""
PAIR = {"retailer_account_id": "A", "product_id": "P"}


@pytest.mark.parametrize("slice_rows", [None, 40])
def test_latest_row_matches_a_lookup(spark, slice_rows):
    rnd = random.Random(4)

    def row(i):
        return (rnd.choice(["HOT"] * 6 + ["a", "b", None]), rnd.choice([None] + list(range(60))), f"{rnd.randrange(90)}", i)

    events, history = [row(i) for i in range(400)], [row(i) for i in range(300)]
    schema = "k string, t int, id string, n int"
    found = join_latest(spark.createDataFrame(events, schema), spark.createDataFrame(history, schema), ["k"], "t",
                        ["id", "n"], slice_rows=slice_rows)

    def lookup(k, t):
        known = [h for h in history if None not in (k, t, h[1]) and h[0] == k and h[1] <= t]
        return max(known, key=lambda h: h[1:], default=None)

    assert found.columns == ["k", "t", "id", "n", "latest"]
    want = {(*e, (lookup(*e[:2]) or (None,))[1:] or None) for e in events}
    assert {(*r[:4], tuple(r.latest) if r.latest else None) for r in found.collect()} == want


def test_entry_at_the_instant_of_a_movement_sees_it(spark):
    _, entries, ledger = frames(spark, entries=[
        entry(id="same", created_at=ts("2025-01-01T10:00:00"), product_id="P"),
        entry(id="early", created_at=ts("2025-01-01T09:59:59"), product_id="P"),
        entry(id="timeless", created_at=None, product_id="P"), entry(id="nothing", product_id=None)],
        ledger=[movement(id="a", balance_after=9, created_at=ts("2025-01-01T10:00:00")),
                movement(id="b", balance_after=0, created_at=ts("2025-01-01T10:00:00")),
                movement(id="c", balance_after=None, created_at=ts("2025-01-01T10:00:00"))])
    found = {r.entry_id: r.stock for r in availability.entry_stock_at_sale(entries, ledger).collect()}
    assert found == {"same": 0, "early": None, "timeless": None, "nothing": None}


def test_lost_entries_follow_the_rate_in_stock(spark):
    # Out of stock on day 2 of 4 and from day 4 on; one entry a day, two on day 1.
    days = [ts(f"2025-01-0{d}T00:00:00") for d in range(1, 6)]
    _, entries, ledger = frames(
        spark, entries=[entry(id=str(i), product_id="P", created_at=t) for i, t in enumerate([days[0], *days])],
        ledger=[movement(id=str(i), balance_after=b, created_at=t) for i, (t, b) in enumerate(zip(days, [5, 0, 5, -1]))])
    row, = availability.stock_out_lost_entries(entries, ledger, days[0], days[4]).collect()
    assert (row.hours_out, row.hours_in, row.entries_out, row.entries_in) == (48, 48, 2, 3)
    assert (row.expected_entries, row.lost_entries) == (3, 1)
    always, = availability.stock_out_lost_entries(entries, ledger, days[3], days[4]).collect()
    assert (always.hours_in, always.expected_entries, always.lost_entries) == (0, None, None)


@pytest.mark.parametrize("slice_rows", [None, 5])
@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_transfers_cover_what_the_district_can(spark, folder, slice_rows):
    source = data_dir(folder)
    plan = availability.stock_transfer_plan(inputs.ledger(spark, source), inputs.retailers(spark, source),
                                            "2025-04-01T00:00:00+00:00", slice_rows=slice_rows).collect()
    over, places = {}, {}
    for r, p, units, state, district in duck(source).execute(BALANCES_SQL).fetchall():
        over[r, p], places[r] = units, (state, district)
    given, got, moved, area = Counter(), Counter(), Counter(), Counter()
    for t in plan:
        assert t.units > 0 and places[t.from_retailer] == places[t.to_retailer] == (t.state, t.district)
        given[t.from_retailer, t.product_id] += t.units
        got[t.to_retailer, t.product_id] += t.units
        moved[t.state, t.district, t.product_id] += t.units
    assert all(v <= over[k] for k, v in given.items()) and all(v <= -over[k] for k, v in got.items())
    for (r, p), units in over.items():
        area[(*places[r], p), units > 0] += abs(units)
    assert moved == Counter({a: min(area[a, True], area[a, False]) for a, _ in area if area[a, True] and area[a, False]})
    assert len(plan) == len({(t.product_id, t.from_retailer, t.to_retailer) for t in plan}) > 0


@pytest.mark.parametrize("slice_rows", [None, 3])
def test_bursts_cross_midnight_and_split_after_the_gap(spark, slice_rows):
    times = ["2025-01-01T23:30:00", "2025-01-02T00:30:00", "2025-01-02T01:30:00",  # one burst, an hour apart each
             "2025-01-02T02:30:01", "2025-01-02T09:00:00", "2025-01-02T09:00:00"]
    _, entries, _ = frames(spark, entries=[
        entry(id=str(i), created_at=ts(t), farmer_mobile=["9000000000", "+91 90000 00000"][i % 2], quantity="0.5",
              retailer_account_id="AB"[i % 2]) for i, t in enumerate(times)])
    found = activity.farmer_entry_bursts(entries, slice_rows=slice_rows).orderBy("started_at").collect()
    assert [(r.started_at, r.ended_at, r.entries, r.retailers, float(r.quantity)) for r in found] == [
        (dt.datetime(2025, 1, 1, 23, 30), dt.datetime(2025, 1, 2, 1, 30), 3, 2, 1.5),
        (dt.datetime(2025, 1, 2, 9), dt.datetime(2025, 1, 2, 9), 2, 2, 1.0)]


def test_only_days_off_the_weekly_pattern_are_unusual(spark):
    first = dt.date(2025, 1, 6)
    days = [first + dt.timedelta(d) for d in range(84)]
    usual = {day: 40 if day.weekday() == 5 else day.weekday() for day in days}  # busy Saturdays
    spike, gap = days[70], days[82]
    counts = {**usual, spike: 30, gap: 0}
    rows = [(f"{day}-{i}", "A", day) for day, n in counts.items() for i in range(n)]
    rows += [(f"late-{i}", "B", days[80]) for i in range(6)] + rows[:50]
    fact = spark.createDataFrame(rows, "entry_id string, retailer_id string, entry_date date")
    found = {(r.retailer_id, r.entry_date): r.entries for r in activity.retailer_unusual_days(fact).collect()}
    assert found == {("A", spike): 30, ("A", gap): 0, ("B", days[80]): 6}


def test_farmers_still_active_are_censored(spark):
    spans = {"1": (0, 0), "2": (0, 10), "3": (0, 10), "4": (85, 95), "5": (0, 100)}
    start = ts("2025-01-01T12:00:00")
    _, entries, _ = frames(spark, entries=[
        entry(id=f"{m}{d}", farmer_mobile=m, created_at=start + dt.timedelta(d)) for m, s in spans.items() for d in s])
    found = activity.farmer_activity_survival(entries).orderBy("days").collect()
    # 1 leaves at once; 2 and 3 leave after 10 days while 4, still active, only stays that long.
    assert [tuple(r)[:3] for r in found] == [(0, 5, 1), (10, 4, 2), (100, 1, 0)]
    assert [r.survival for r in found] == pytest.approx([0.8, 0.4, 0.4])


@pytest.mark.parametrize("days", [("2025-01-01", "2025-03-31"), ("2024-11-05", "2024-11-05"), ("2031-01-01", "2031-02-01")])
def test_reach_of_a_range_stays_near_the_exact_count(spark, days):
    source = data_dir("sf0.01")
    fact = inputs.fact(spark, source).where(F.col("entry_date").between(*[F.lit(d).cast("date") for d in days])).toPandas()
    found = analytics.farmer_reach_by_period(spark, source, *days).collect()
    assert len(found) == len(set(r[:3] for r in found)) and sum(r.level == "all" for r in found) == 1
    keys = {"state": ["zone", "state"], "zone": ["zone"], "all": []}
    for level, columns in keys.items():
        rows = [r for r in found if r.level == level]
        exact = {k if isinstance(k, tuple) else (k,): g for k, g in fact.groupby(columns, dropna=False)} if columns else {(): fact}
        assert len(rows) == len(exact)
        exact = {tuple(v if isinstance(v, str) else None for v in k): g for k, g in exact.items()}
        for r in rows:
            group = exact[tuple(r[c] for c in columns)]
            assert r.entries == len(group)
            assert abs(r.farmers_estimate - group.farmer_mobile.nunique()) <= max(1, 0.1 * group.farmer_mobile.nunique())


def test_segments_are_tight_and_do_not_depend_on_row_order(spark):
    entries = inputs.entries(spark, data_dir("sf0.01"))
    farmers = segments.farmer_segments(entries).toPandas()
    measures = farmers.assign(entries=np.log(farmers.entries), quantity=np.log(farmers.quantity.astype(float)))
    measures = measures[["entries", "quantity", "idle_days"]]
    scaled = (measures - measures.mean()) / measures.std(ddof=0)
    inside = scaled.groupby(farmers.segment).apply(lambda g: ((g - g.mean()) ** 2).to_numpy().sum()).sum()
    assert farmers.farmer_mobile.is_unique and set(farmers.segment) == {1, 2, 3, 4, 5}
    assert inside < 0.3 * (scaled ** 2).to_numpy().sum()
    again = segments.farmer_segments(entries.repartition(13).unionByName(entries)).toPandas()
    assert dict(zip(again.farmer_mobile, again.segment)) == dict(zip(farmers.farmer_mobile, farmers.segment))


def test_few_or_equal_farmers_have_segments(spark):
    _, entries, _ = frames(spark, entries=[entry(id=str(i), farmer_mobile=str(i % 3)) for i in range(6)])
    assert {r.segment for r in segments.farmer_segments(entries).collect()} == {1}
    assert segments.farmer_segments(entries.where("false")).collect() == []


def test_a_range_reads_stored_summaries_only(spark, scratch):
    summaries = reach.daily_reach(inputs.fact(spark, data_dir("sf0.001")))
    summaries.write.parquet(f"{scratch}/daily")
    plan = reach.farmer_reach(spark.read.parquet(f"{scratch}/daily"), "2025-01-01", "2025-01-31")
    assert {f.rsplit("/", 2)[1] for f in plan.inputFiles()} == {"daily"}


def test_misspelt_names_are_found_and_other_names_are_not(spark):
    rnd = random.Random(1)
    letters = "abcdefghijklmnopqrstuvwxyzäक"
    names = ["".join(rnd.choices(letters, k=n)) for n in (1, 2, 3, 8, 20, 39, 40, 41, 42, 90, 200)]

    def misspelt(name: str) -> str:
        at = rnd.randrange(len(name) + 1)
        return name[:at] + rnd.choice(["", "X"]) + name[at + rnd.randrange(2):]

    everyone = [n for name in names for n in (name, *[misspelt(name) for _ in range(12)]) if n]
    rows = [entry(id=str(i), farmer_mobile=str(9_000_000_000 + i), farmer_name=f" {n[:1].upper()} {n[1:]}\t")
            for i, n in enumerate(everyone)]
    _, entries, _ = frames(spark, entries=rows + [entry(id="else", farmer_mobile="1", farmer_name=names[3],
                                                        retailer_account_id="far")])

    def edits(a: str, b: str) -> int:
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, last = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        return row[-1]

    folded = [n.lower() for n in everyone]
    want = {(str(9_000_000_000 + i), str(9_000_000_000 + j), edits(a, b), 1) for j, b in enumerate(folded)
            for i, a in enumerate(folded[:j]) if abs(len(a) - len(b)) < 2 and edits(a, b) < 2}
    found = identity.possible_same_farmers(entries).collect()
    assert len(found) == len(want) and set(map(tuple, found)) == want
