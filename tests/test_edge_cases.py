"""Hand-made inputs for the campaign rules that are easy to get wrong."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from drawlake.plans import gold, silver
from drawlake.plans.bronze import bronze_events
from rows import entry, frames, movement, retailer, ts

RUN = "2025-04-01T00:00:00+00:00"


def enriched(spark, retailers, entries):
    r, e, _ = frames(spark, retailers, entries)
    return silver.entries_enriched(bronze_events(e, RUN), r, RUN)


def test_zone_override_reaches_fact_not_dimension(spark):
    rs = [retailer(buyer_account_id="A", state="Karnataka", zone="South")]
    fact = gold.fact_entries(enriched(spark, rs, [entry()]))
    assert [r.zone for r in fact.collect()] == ["South 2"]
    r, _, _ = frames(spark, rs)
    assert [d.zone for d in gold.dim_retailer(r).collect()] == ["South"]


def test_override_is_exact_match(spark):
    rs = [retailer(buyer_account_id="A", state=" Karnataka", zone="South")]
    row = enriched(spark, rs, [entry()]).collect()[0]
    assert (row.state, row.zone) == (" Karnataka", "South")


def test_blank_state_and_unknown_retailer_form_the_null_state(spark):
    rs = [retailer(buyer_account_id="B", state="  ", zone="X", legal_name="Blank Agro")]
    es = [entry(id="1", retailer_account_id="B", quantity=2),
          entry(id="2", retailer_account_id="U", quantity=5)]
    rows = enriched(spark, rs, es).collect()
    assert len(rows) == 2
    assert {(r.state, r.state_total_quantity, r.state_total_entries, r.state_rate)
            for r in rows} == {(None, 7, 2, 3.5)}
    r, _, _ = frames(spark, rs)
    board = gold.retailer_leaderboard(gold.fact_entries(enriched(spark, rs, es)),
                                      gold.dim_retailer(r))
    names = {b.retailer_id: b.legal_name for b in board.collect()}
    assert names == {"B": "Blank Agro", "U": None}


def test_quantity_rule_runs_before_truncation(spark):
    rs = [retailer(buyer_account_id="A", state="Goa", zone="West")]
    es = [entry(id=str(i), quantity=q)
          for i, q in enumerate([-1, 0, "0.5", "9999.9", 10000, None])]
    assert sorted(r.quantity for r in enriched(spark, rs, es).collect()) == [0, 9999]


def test_duplicate_account_multiplies_rows(spark):
    rs = [retailer(buyer_account_id="A", state="Goa", zone="West")] * 2
    fact = gold.fact_entries(enriched(spark, rs, [entry()]))
    assert fact.count() == 2
    r, _, _ = frames(spark, rs)
    board = gold.retailer_leaderboard(fact, gold.dim_retailer(r)).collect()
    assert [b.total_entries for b in board] == [2, 2]


def test_profile_takes_latest_row_with_id_tie_break(spark):
    rs = [retailer(buyer_account_id="A", state="Goa", zone="West")]
    es = [entry(id="a", farmer_name="first", created_at=ts("2024-11-01T00:00:00")),
          entry(id="c", farmer_name="third", created_at=ts("2024-11-02T00:00:00")),
          entry(id="b", farmer_name="second", created_at=ts("2024-11-02T00:00:00"))]
    p = silver.farmer_profiles(enriched(spark, rs, es)).collect()[0]
    assert (p.farmer_name, p.entry_rank_asc, p.entry_rank_desc, p.total_entries) == \
        ("third", 3, 1, 3)


def test_null_mobile_is_one_profile_and_no_farmer(spark):
    rs = [retailer(buyer_account_id="A", state="Goa", zone="West")]
    es = [entry(id="1", farmer_mobile=None), entry(id="2", farmer_mobile=None)]
    e = enriched(spark, rs, es)
    profiles = silver.farmer_profiles(e).collect()
    assert [(p.farmer_mobile, p.total_entries, p.unique_retailers) for p in profiles] == \
        [(None, 2, 1)]
    r, _, _ = frames(spark, rs)
    board = gold.retailer_leaderboard(gold.fact_entries(e), gold.dim_retailer(r)).collect()
    assert [b.unique_farmers for b in board] == [0]


def ledger_rows(spark, moves, slice_rows=None):
    _, _, ledger = frames(spark, ledger=moves)
    out = silver.ledger_enriched(bronze_events(ledger, RUN), RUN, slice_rows=slice_rows)
    return sorted(out.collect(), key=lambda r: r.movement_number)


def test_previous_balance_spans_products(spark):
    rows = ledger_rows(spark, [
        movement(id="1", product_id="A", balance_after=10, created_at=ts("2024-11-01T00:00:00")),
        movement(id="2", product_id="B", balance_after=3, created_at=ts("2024-11-02T00:00:00"))])
    assert [r.prev_balance for r in rows] == [None, 10]
    assert [r.next_balance for r in rows] == [3, None]


def test_direction_and_running_sums_use_exact_decimals(spark):
    changes = ["0.6", "0.6", "-2.9", "0", None]
    rows = ledger_rows(spark, [
        movement(id=str(i), quantity_change=None if c is None else Decimal(c),
                 created_at=ts(f"2024-11-0{i + 1}T00:00:00"))
        for i, c in enumerate(changes)])
    assert [r.movement_direction for r in rows] == ["IN", "IN", "OUT", "ADJUSTMENT", "ADJUSTMENT"]
    assert [r.running_stock_in for r in rows] == [0, 1, 1, 1, 1]
    assert [r.running_stock_out for r in rows] == [0, 0, 2, 2, 2]
    assert [r.quantity_change for r in rows] == [0, 0, -2, 0, None]


def test_days_since_last_movement_counts_midnights(spark):
    rows = ledger_rows(spark, [movement(id="1", created_at=ts("2024-11-01T23:59:00")),
                               movement(id="2", created_at=ts("2024-11-02T00:01:00"))])
    assert [r.days_since_last_movement for r in rows] == [None, 1]


def test_int_overflow_becomes_null(spark):
    rows = ledger_rows(spark, [movement(id="1", balance_after=3_000_000_000)])
    assert rows[0].balance_after is None


def test_calendar_starts_at_first_valid_entry(spark):
    rs = [retailer(buyer_account_id="A", state="Goa", zone="West")]
    es = [entry(id="x", quantity=0, created_at=ts("2024-02-27T10:00:00")),
          entry(id="1", created_at=ts("2024-02-28T10:00:00")),
          entry(id="2", created_at=ts("2024-03-01T10:00:00"))]
    e = enriched(spark, rs, es)
    days = sorted(gold.dim_date(e).collect(), key=lambda r: r.date)
    assert [d.date for d in days] == [dt.date(2024, 2, 28), dt.date(2024, 2, 29),
                                      dt.date(2024, 3, 1)]
    assert sorted(r.campaign_day for r in gold.fact_entries(e).collect()) == [1, 3]


def test_empty_input_gives_empty_calendar(spark):
    rs = [retailer(buyer_account_id="A", state="Goa", zone="West")]
    assert gold.dim_date(enriched(spark, rs, [entry(quantity=0)])).count() == 0


def test_iso_week_beside_calendar_year(spark):
    rs = [retailer(buyer_account_id="A", state="Goa", zone="West")]
    day = gold.dim_date(enriched(spark, rs, [entry(created_at=ts("2024-12-30T12:00:00"))]))
    d = day.collect()[0]
    assert (d.year, d.week_of_year, d.day_of_week, d.day_name, d.month_name, d.is_weekend) == \
        (2024, 1, 2, "Monday", "December", False)


def test_state_rate_rounds_half_up(spark):
    rs = [retailer(buyer_account_id="A", state="Goa", zone="West")]
    es = [entry(id=str(i), quantity=2 if i == 0 else 1) for i in range(200)]
    rates = {r.state_rate for r in enriched(spark, rs, es).collect()}
    assert rates == {1.01}


def test_ranks_share_and_leave_gaps(spark):
    rs = [retailer(buyer_account_id=k, state="Goa", zone="West") for k in "ABC"]
    es = ([entry(id=f"a{i}", retailer_account_id="A") for i in range(5)]
          + [entry(id=f"b{i}", retailer_account_id="B") for i in range(5)]
          + [entry(id=f"c{i}", retailer_account_id="C") for i in range(3)])
    r, _, _ = frames(spark, rs)
    board = gold.retailer_leaderboard(gold.fact_entries(enriched(spark, rs, es)),
                                      gold.dim_retailer(r))
    ranks = {b.retailer_id: (b.rank_overall, b.rank_in_zone, b.rank_in_state)
             for b in board.collect()}
    assert ranks == {"A": (1, 1, 1), "B": (1, 1, 1), "C": (3, 3, 3)}


def test_null_id_fails_the_load(spark):
    from drawlake.sources.tables import require_non_null
    _, e, _ = frames(spark, entries=[entry(id=None)])
    with pytest.raises(PySparkException):
        require_non_null(e, "id").collect()


def test_results_do_not_depend_on_session_time_zone(spark):
    from compare import assert_same, duck
    from conftest import data_dir
    from drawlake.jobs import analytics
    from drawlake.plans import reports
    source = data_dir("odd")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert_same(analytics.hourly_weekday_heatmap(spark, source), duck(source),
                    reports.HOURLY_WEEKDAY_HEATMAP_SQL)
        assert_same(analytics.mom_trend(spark, source), duck(source), reports.MOM_TREND_SQL)
        assert_same(analytics.campaign_participation(spark, source), duck(source),
                    reports.CAMPAIGN_PARTICIPATION_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_large_geography_takes_the_stored_join(spark, scratch):
    from compare import assert_same, duck
    from conftest import data_dir
    from drawlake.jobs import inputs
    source = data_dir("odd")
    stored = silver.entries_enriched(
        bronze_events(inputs.entries(spark, source), RUN), inputs.retailers(spark, source), RUN,
        work_dir=scratch)
    plan = stored._jdf.queryExecution().executedPlan().toString()
    assert "geography_with_state_totals" in plan
    con = duck(source)
    columns = [d[0] for d in con.execute(silver.ENRICHED_ENTRIES_SQL).description]
    assert_same(stored.select(*columns), con, silver.ENRICHED_ENTRIES_SQL)


def test_one_farmer_at_a_hundred_retailers(spark):
    from drawlake.plans.farmers import farmer_unique_retailers_approx
    rs = [retailer(buyer_account_id=f"R{i:03d}", state="Goa", zone="West") for i in range(100)]
    es = [entry(id=f"e{i}", retailer_account_id=f"R{i:03d}") for i in range(100)]
    e = enriched(spark, rs, es)
    assert silver.farmer_profiles(e).first().unique_retailers == 100
    estimate = farmer_unique_retailers_approx(e).first().unique_retailers_estimate
    assert abs(estimate - 100) <= 15


def test_dormancy_window_is_thirty_days_inclusive(spark):
    from drawlake.plans.reports import dormant_retailers
    rs = [retailer(buyer_account_id=k, state="Goa", zone="West", status=s)
          for k, s in (("IN", "ACTIVE"), ("OUT", "ACTIVE"), ("NONE", "ACTIVE"),
                       ("OFF", "INACTIVE"), ("LOW", "active"))]
    es = [entry(id="last", retailer_account_id="X", created_at=ts("2025-03-31T10:00:00")),
          entry(id="in", retailer_account_id="IN", created_at=ts("2025-03-02T00:00:00")),
          entry(id="out", retailer_account_id="OUT", created_at=ts("2025-03-01T23:59:59")),
          entry(id="bad", retailer_account_id="NONE", quantity=0,
                created_at=ts("2025-03-30T00:00:00"))]
    r, e, _ = frames(spark, rs, es)
    got = {row.buyer_account_id: row.last_entry_date
           for row in dormant_retailers(e, r).collect()}
    assert got == {"OUT": dt.date(2025, 3, 1), "NONE": None}
