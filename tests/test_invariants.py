"""Invariants across tables, reruns and input partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import spark_rows
from conftest import data_dir
from drawlake.jobs import inputs
from drawlake.plans import gold, silver
from drawlake.plans.bronze import bronze_events

RUN = "2025-04-01T00:00:00+00:00"


def test_entry_counts_agree_across_tables(spark):
    source = data_dir("sf0.01")
    fact = inputs.fact(spark, source)
    n_fact = fact.count()
    profiles = inputs.profiles(spark, source)
    assert profiles.agg(F.sum("total_entries")).first()[0] == n_fact
    board = inputs.leaderboard(spark, source)
    dim = inputs.dim_retailer(spark, source)
    # duplicated accounts in the dimension repeat their leaderboard rows
    copies = dim.groupBy("retailer_id").count().withColumnRenamed("count", "_copies")
    weighted = (board.join(copies, "retailer_id", "left")
                .select((F.col("total_entries") / F.coalesce("_copies", F.lit(1))).alias("w")))
    assert round(weighted.agg(F.sum("w")).first()[0]) == n_fact


def test_calendar_has_no_gaps(spark):
    days = [r.date for r in inputs.dim_date(spark, data_dir("sf0.01")).collect()]
    first, last = min(days), max(days)
    assert len(days) == len(set(days)) == (last - first).days + 1
    fact_days = inputs.fact(spark, data_dir("sf0.01")).agg(
        F.min("entry_date"), F.max("entry_date")).first()
    assert (first, last) == (fact_days[0], fact_days[1])


def test_results_ignore_input_partitioning(spark):
    source = data_dir("odd")
    entries, retailers = inputs.entries(spark, source), inputs.retailers(spark, source)

    def board(e, r):
        enriched = silver.entries_enriched(bronze_events(e, RUN), r, RUN)
        return gold.retailer_leaderboard(gold.fact_entries(enriched), gold.dim_retailer(r))

    plain = spark_rows(board(entries, retailers))
    shuffled = spark_rows(board(entries.repartition(5, "farmer_mobile"), retailers.repartition(3)))
    assert plain == shuffled


def test_ledger_rerun_is_identical(spark):
    ledger = inputs.ledger(spark, data_dir("odd"))
    one = silver.ledger_enriched(bronze_events(ledger, RUN), RUN, slice_rows=50)
    two = silver.ledger_enriched(bronze_events(ledger.repartition(7), RUN), RUN, slice_rows=7)
    assert spark_rows(one) == spark_rows(two)


def test_entries_are_broadcast_joined_without_a_shuffle(spark):
    enriched = inputs.enriched(spark, data_dir("sf0.01"))
    plan = enriched._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin [retailer_account_id" in plan
    main = plan.split("Subquery")[0]
    assert "Exchange hashpartitioning(retailer_account_id" not in main.split("BroadcastExchange")[0]
