"""Cleaned layer: valid entries with geography, farmer profiles, enriched stock ledger."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drawlake.functions import (QUANTITY_BOUNDS, ZONE_OVERRIDES, ascii_trim, half_up_ratio,
                                is_usable_state, to_int, utc_date, valid_quantity,
                                zone_override)
from drawlake.operators.ordered import ordered_scan
from drawlake.plans.bronze import instant_literal
from drawlake.session import new_work_dir
from drawlake.sources.layout import short_id
from drawlake.sources.sinks import materialize

GEO_COLUMNS = ["state", "district", "sub_district", "sales_region", "zone", "mdt_hq", "status",
               "erp_code"]


def retailer_geography(retailers: DataFrame,
                       overrides: Mapping[str, str] = ZONE_OVERRIDES) -> DataFrame:
    """Retailer rows that can supply geography, keyed by buyer account, zones overridden."""
    return (retailers.where(is_usable_state("state"))
            .select("buyer_account_id", *[zone_override("state", "zone", overrides).alias(c)
                                          if c == "zone" else F.col(c) for c in GEO_COLUMNS]))


def valid_entries(entries: DataFrame, bounds: tuple[int, int] = QUANTITY_BOUNDS) -> DataFrame:
    """Entries whose exact quantity lies strictly inside ``bounds``; repeats kept."""
    return entries.where(valid_quantity("quantity", bounds))


def located_entries(entries: DataFrame, retailers: DataFrame) -> DataFrame:
    """Valid entries with retailer geography, without the per-state totals.

    The rows are those of ``entries_enriched``; nothing is computed before the result is read.
    Spark picks the join from the size of the retailer master.
    """
    geo = retailer_geography(retailers)
    cleaned = valid_entries(entries).withColumns({"quantity": to_int("quantity"),
                                                  "farmer_name": ascii_trim("farmer_name")})
    located = cleaned.join(geo, cleaned["retailer_account_id"] == geo["buyer_account_id"], "left")
    return located.drop("buyer_account_id")


def entries_enriched(entries: DataFrame, retailers: DataFrame,
                     run_time: dt.datetime | str | None = None, *,
                     overrides: Mapping[str, str] = ZONE_OVERRIDES,
                     bounds: tuple[int, int] = QUANTITY_BOUNDS,
                     work_dir: str | None = None) -> DataFrame:
    """Valid entries with retailer geography, per-state totals and the state rate.

    Each valid entry yields one row per usable retailer row of its account (so a duplicated
    account multiplies it), or one row with NULL geography; entries without geography form
    the NULL state.

    Plan: the entries are first folded per retailer account (a partial aggregate, so a hot
    retailer costs one row per task), joined to the geography and summed per state. The
    geography rows with their state totals, a table the size of the retailer master, are
    written to the shared work folder. Spark plans the join from the stored size in bytes: a small
    table is broadcast to the entries, which are then never shuffled; with a large one, adaptive
    execution splits a hot retailer's partition. The stored table is read, not recomputed, for the NULL
    state's totals.
    """
    spark = entries.sparkSession
    geo = retailer_geography(retailers, overrides)
    valid = valid_entries(entries, bounds)
    cleaned = valid.withColumns({"quantity": to_int("quantity"),
                                 "farmer_name": ascii_trim("farmer_name")})
    base_cols = cleaned.columns

    per_account = cleaned.groupBy("retailer_account_id").agg(
        F.sum("quantity").alias("_q"), F.count(F.lit(1)).alias("_n"))
    states = geo.select(F.col("buyer_account_id").alias("_acct"), "state")
    totals = (per_account.join(states, per_account["retailer_account_id"] == states["_acct"],
                               "left")
              .groupBy("state").agg(F.sum("_q").cast("bigint").alias("state_total_quantity"),
                                    F.sum("_n").cast("bigint").alias("state_total_entries")))
    # Usable geography rows carry a state; the one row with a NULL state and NULL account
    # holds the totals of the entries without geography.
    table = (geo.join(totals, "state", "left")
             .select("buyer_account_id", *GEO_COLUMNS, "state_total_quantity",
                     "state_total_entries")
             .unionByName(totals.where(F.col("state").isNull()).select(
                 F.lit(None).cast("string").alias("buyer_account_id"),
                 *[F.lit(None).cast("string").alias(c) for c in GEO_COLUMNS],
                 "state_total_quantity", "state_total_entries")))
    # The table has one row per usable geography row plus at most one: the size of the
    # retailer master, written once.
    folder = work_dir or new_work_dir(spark, "geography")
    stored = materialize(table, f"{folder}/geography_with_state_totals")
    geo_totals = stored.where(F.col("state").isNotNull())
    # The totals of the NULL state: at most one row, read as one scalar subquery.
    null_totals = stored.where(F.col("state").isNull()).select(
        F.struct("state_total_quantity", "state_total_entries")).scalar()
    null_quantity = null_totals.getField("state_total_quantity")
    null_entries = null_totals.getField("state_total_entries")

    enriched = cleaned.join(geo_totals, cleaned["retailer_account_id"]
                            == geo_totals["buyer_account_id"], "left")
    q = F.coalesce(F.col("state_total_quantity"), null_quantity)
    n = F.coalesce(F.col("state_total_entries"), null_entries)
    return enriched.select(
        *base_cols, *GEO_COLUMNS,
        q.alias("state_total_quantity"), n.alias("state_total_entries"),
        half_up_ratio(q, n, 2).alias("state_rate"),
        instant_literal(run_time).alias("_silver_processed_at"))


def farmer_profiles(enriched: DataFrame) -> DataFrame:
    """One row per farmer mobile (raw text; NULL is one farmer) with totals and latest attributes.

    A single partial aggregation: ``max_by`` picks the latest row by (created_at, id), ties
    broken by the attributes themselves, instead of ranking every row of a farmer in a window.
    """
    latest = F.max_by(F.struct("farmer_name", "state", "district"),
                      F.struct("created_at", "id", "farmer_name", "state", "district"))
    agg = enriched.groupBy("farmer_mobile").agg(
        F.count(F.lit(1)).alias("total_entries"),
        F.sum("quantity").alias("total_quantity"),
        F.min("created_at").alias("first_entry_date"),
        F.max("created_at").alias("last_entry_date"),
        F.count_distinct(short_id(F.col("retailer_account_id"))).alias("unique_retailers"),
        latest.alias("_latest"))
    return agg.select(
        "farmer_mobile", F.col("_latest.farmer_name").alias("farmer_name"),
        F.col("_latest.state").alias("state"), F.col("_latest.district").alias("district"),
        "total_entries", "total_quantity", "first_entry_date", "last_entry_date",
        "unique_retailers", F.col("total_entries").cast("int").alias("entry_rank_asc"),
        F.lit(1).alias("entry_rank_desc"))


LEDGER_ORDER = ["created_at", "id", "inventory_id", "product_id", "manufacturer_id",
                "quantity_change", "balance_after", "ledger_type", "actor_type", "actor_id",
                "reference_id"]


def ledger_enriched(ledger: DataFrame, run_time: dt.datetime | str | None = None, *,
                    keys: tuple[str, ...] = ("retailer_account_id",),
                    slice_rows: int | None = None, laid_out: bool = False) -> DataFrame:
    """Every stock movement with neighbours, direction, gaps, running in/out and position.

    Movements are ordered per ``keys`` (by default the retailer, all products together) by
    created_at (NULL first), id, then the other columns. Comparisons and sums use exact
    decimals; the balance and quantity columns are truncated to int at the end (NULL when out
    of the int range). The ordered scan splits a hot retailer across tasks. With ``laid_out`` the
    rows are clustered on ``keys`` for writing.
    """
    q = F.col("quantity_change")
    order = [c for c in LEDGER_ORDER if c in ledger.columns] + [
        c for c in ledger.columns if c not in LEDGER_ORDER and c not in keys]
    scanned = ordered_scan(
        ledger, list(keys), order, position="movement_number",
        previous={"_prev_balance": "balance_after", "_prev_created": "created_at"},
        following={"_next_balance": "balance_after"},
        running={"_run_in": F.when(q > 0, q).otherwise(F.lit(0)),
                 "_run_out": F.when(q < 0, -q).otherwise(F.lit(0))},
        slice_rows=slice_rows, laid_out=laid_out)
    int_cols = {"quantity_change", "balance_after"}
    return scanned.select(
        *[to_int(c).alias(c) if c in int_cols else F.col(c) for c in ledger.columns],
        to_int("_prev_balance").alias("prev_balance"),
        to_int("_next_balance").alias("next_balance"),
        F.when(q > 0, F.lit("IN")).when(q < 0, F.lit("OUT")).otherwise(F.lit("ADJUSTMENT"))
        .alias("movement_direction"),
        F.datediff(utc_date("created_at"), utc_date("_prev_created")).cast("int")
        .alias("days_since_last_movement"),
        to_int("_run_in").alias("running_stock_in"),
        to_int("_run_out").alias("running_stock_out"),
        F.col("movement_number").cast("int").alias("movement_number"),
        instant_literal(run_time).alias("_silver_processed_at"))


# Reference SQL (DuckDB, over the source tables registered as views under their names).
# The cleaned-entry columns without the run-time metadata, in table order.
ENRICHED_ENTRIES_SQL = """
WITH geo AS (
    SELECT buyer_account_id, state, district, sub_district, sales_region,
           CASE WHEN state = 'West Bengal' THEN 'East'
                WHEN state = 'Karnataka' THEN 'South 2' ELSE zone END AS zone,
           mdt_hq, status, erp_code
    FROM retailers
    WHERE state IS NOT NULL AND trim(state, ' ') <> ''
), valid AS (
    SELECT id, ticket_number, trim(farmer_name, ' ') AS farmer_name, farmer_mobile,
           retailer_account_id, product_id, manufacturer_id,
           CAST(trunc(quantity) AS INTEGER) AS quantity, inventory_ledger_id,
           notification_status, notification_sent_at, created_at
    FROM lucky_draw
    WHERE quantity > 0 AND quantity < 10000
), joined AS (
    SELECT v.*, g.state, g.district, g.sub_district, g.sales_region, g.zone, g.mdt_hq,
           g.status, g.erp_code
    FROM valid v LEFT JOIN geo g ON v.retailer_account_id = g.buyer_account_id
), totals AS (
    SELECT *, CAST(sum(quantity) OVER (PARTITION BY state) AS BIGINT) AS state_total_quantity,
           CAST(count(*) OVER (PARTITION BY state) AS BIGINT) AS state_total_entries
    FROM joined
)
SELECT *, ((200 * state_total_quantity + state_total_entries)
           // (2 * state_total_entries)) / 100.0 AS state_rate
FROM totals
"""

FARMER_PROFILES_SQL = f"""
WITH enriched AS ({ENRICHED_ENTRIES_SQL}),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY farmer_mobile
        ORDER BY created_at DESC NULLS LAST, id DESC NULLS LAST, farmer_name DESC NULLS LAST,
                 state DESC NULLS LAST, district DESC NULLS LAST) AS rn
    FROM enriched
), agg AS (
    SELECT farmer_mobile, CAST(count(*) AS BIGINT) AS total_entries,
           CAST(sum(quantity) AS BIGINT) AS total_quantity,
           min(created_at) AS first_entry_date, max(created_at) AS last_entry_date,
           CAST(count(DISTINCT retailer_account_id) AS BIGINT) AS unique_retailers
    FROM enriched GROUP BY farmer_mobile
)
SELECT a.farmer_mobile, r.farmer_name, r.state, r.district, a.total_entries, a.total_quantity,
       a.first_entry_date, a.last_entry_date, a.unique_retailers,
       CAST(a.total_entries AS INTEGER) AS entry_rank_asc, 1 AS entry_rank_desc
FROM agg a JOIN ranked r ON a.farmer_mobile IS NOT DISTINCT FROM r.farmer_mobile AND r.rn = 1
"""

# The enriched ledger without the run-time metadata; movements ordered per retailer.
LEDGER_ENRICHED_SQL = """
WITH w AS (
    SELECT *,
        lag(balance_after) OVER o AS prev_b, lead(balance_after) OVER o AS next_b,
        lag(created_at) OVER o AS prev_t,
        sum(CASE WHEN quantity_change > 0 THEN quantity_change ELSE 0 END) OVER r AS run_in,
        sum(CASE WHEN quantity_change < 0 THEN -quantity_change ELSE 0 END) OVER r AS run_out,
        row_number() OVER o AS movement_number
    FROM retailer_ledger
    WINDOW o AS (PARTITION BY retailer_account_id ORDER BY created_at NULLS FIRST,
                 id NULLS FIRST, inventory_id NULLS FIRST, product_id NULLS FIRST,
                 manufacturer_id NULLS FIRST, quantity_change NULLS FIRST,
                 balance_after NULLS FIRST, ledger_type NULLS FIRST, actor_type NULLS FIRST,
                 actor_id NULLS FIRST, reference_id NULLS FIRST),
           r AS (o ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT id, inventory_id, retailer_account_id, product_id, manufacturer_id,
       TRY_CAST(trunc(quantity_change) AS INTEGER) AS quantity_change,
       TRY_CAST(trunc(balance_after) AS INTEGER) AS balance_after,
       ledger_type, actor_type, actor_id, reference_id, created_at,
       strftime(timezone('UTC', created_at), '%Y-%m') AS year_month,
       TRY_CAST(trunc(prev_b) AS INTEGER) AS prev_balance,
       TRY_CAST(trunc(next_b) AS INTEGER) AS next_balance,
       CASE WHEN quantity_change > 0 THEN 'IN' WHEN quantity_change < 0 THEN 'OUT'
            ELSE 'ADJUSTMENT' END AS movement_direction,
       CAST(date_diff('day', CAST(timezone('UTC', prev_t) AS DATE),
                      CAST(timezone('UTC', created_at) AS DATE)) AS INTEGER)
           AS days_since_last_movement,
       TRY_CAST(trunc(run_in) AS INTEGER) AS running_stock_in,
       TRY_CAST(trunc(run_out) AS INTEGER) AS running_stock_out,
       CAST(movement_number AS INTEGER) AS movement_number
FROM w
"""
