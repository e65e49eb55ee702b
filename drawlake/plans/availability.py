"""Stock against demand: what was on the shelf when farmers bought, and what its absence cost."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drawlake.functions import is_usable_state, valid_quantity
from drawlake.operators.asof import join_latest
from drawlake.operators.latest import latest_per_key
from drawlake.operators.ordered import ordered_scan
from drawlake.plans.bronze import instant_literal
from drawlake.plans.merge import ENTRY_LATEST_SQL, merge_latest
from drawlake.plans.stock import STOCK_OUT_EPISODES_SQL, stock_on_hand_asof, stock_out_episodes
from drawlake.sources.sinks import staged

PAIR = ["retailer_account_id", "product_id"]
_MICROS_PER_HOUR = 3_600_000_000


def _valid_entries(entries: DataFrame) -> DataFrame:
    """Each valid entry once, as last updated."""
    current = merge_latest(None, entries, "id", "notification_sent_at").where(valid_quantity("quantity"))
    return staged(current.select("id", *PAIR, "quantity", "created_at"), "valid-entries")


def entry_stock_at_sale(entries: DataFrame, ledger: DataFrame, slice_rows: int | None = None) -> DataFrame:
    """Every valid entry with the stock that the ledger shows at that moment.

    ``movement_id``, ``movement_at`` and ``stock`` come from the latest movement of the entry's
    retailer and product with a balance, and are NULL if there is none yet.
    """
    movements = ledger.where(F.col("balance_after").isNotNull()).select(*PAIR, "id", "created_at", "balance_after")
    found = join_latest(_valid_entries(entries), movements, PAIR, "created_at", ["id", "balance_after"],
                        name="movement", slice_rows=slice_rows)
    return found.select(F.col("id").alias("entry_id"), *PAIR, "quantity", "created_at",
                        F.col("movement.id").alias("movement_id"), F.col("movement.created_at").alias("movement_at"),
                        F.col("movement.balance_after").alias("stock"))


def stock_out_lost_entries(entries: DataFrame, ledger: DataFrame, start: dt.datetime | str,
                           end: dt.datetime | str, slice_rows: int | None = None) -> DataFrame:
    """Entries that each retailer lost while out of a product, between ``start`` and ``end``.

    While in stock, a retailer and product have a rate of entries per hour. The lost entries are
    what that rate gives for the hours out of stock, less the entries that came all the same.
    Stock-outs of a pair never overlap, so the latest one to begin decides whether an entry fell
    into any.
    """
    first, last = instant_literal(start), instant_literal(end)
    outs = staged(stock_out_episodes(ledger, slice_rows).select(
        *PAIR, F.greatest("started_at", first).alias("created_at"),
        F.least(F.coalesce("ended_at", last), last).alias("until"))
        .where((F.col("created_at") < F.col("until")) & F.col(PAIR[0]).isNotNull() & F.col(PAIR[1]).isNotNull()),
        "stock-outs")
    period = _valid_entries(entries).where((F.col("created_at") >= first) & (F.col("created_at") < last))
    placed = join_latest(period, outs, PAIR, "created_at", name="out", slice_rows=slice_rows)
    during = F.coalesce(F.col("created_at") < F.col("out.until"), F.lit(False))
    counts = placed.groupBy(*PAIR).agg(F.count_if(during).alias("entries_out"), F.count_if(~during).alias("entries_in"))
    length = F.sum(F.unix_micros("until") - F.unix_micros("created_at"))
    whole = F.unix_micros(last) - F.unix_micros(first)
    hours = outs.groupBy(*PAIR).agg(length.alias("out")).select(
        *PAIR, (F.col("out") / _MICROS_PER_HOUR).alias("hours_out"),
        ((whole - F.col("out")) / _MICROS_PER_HOUR).alias("hours_in"))
    expected = F.when(F.col("hours_in") > 0, F.col("entries_in") / F.col("hours_in") * F.col("hours_out"))
    counted = hours.join(counts, PAIR, "left").fillna(0, ["entries_out", "entries_in"])
    return counted.withColumn("expected_entries", expected).select(
        *PAIR, "hours_out", "hours_in", "entries_out", "entries_in", "expected_entries",
        F.when(F.col("expected_entries").isNotNull(),
               F.greatest(F.col("expected_entries") - F.col("entries_out"), F.lit(0.0))).alias("lost_entries"))


def stock_transfer_plan(ledger: DataFrame, retailers: DataFrame, as_of: dt.datetime | str, days: int = 28,
                        slice_rows: int | None = None) -> DataFrame:
    """Transfers within a district that let surplus stock cover shortages.

    A retailer needs what it sold in the last ``days`` days. In each district and for each product,
    the surpluses are laid end to end on one line and the shortages on another; where a surplus
    and a shortage lie side by side, that many units go from one retailer to the other. So every unit
    of the smaller total is moved, and nobody gives or gets too much.
    """
    now = instant_literal(as_of)
    nothing = F.lit(0).cast("decimal(38,18)")
    held = stock_on_hand_asof(ledger, as_of).where(
        F.col("balance").isNotNull() & F.col(PAIR[0]).isNotNull() & F.col(PAIR[1]).isNotNull())
    sales = ledger.where((F.col("ledger_type") == "SALE") & (F.col("quantity_change") < 0) & (F.col("created_at") < now)
                         & (F.col("created_at") >= now - F.make_dt_interval(F.lit(days)))).distinct()
    sold = sales.groupBy(*PAIR).agg(F.sum(-F.col("quantity_change")).alias("need"))
    account = latest_per_key(retailers.where(F.col("buyer_account_id").isNotNull()), ["buyer_account_id"],
                             ["updated_at", *[c for c in retailers.columns if c != "updated_at"]], ["state", "district"])
    located = account.where(is_usable_state("state") & is_usable_state("district"))
    over = F.greatest("balance", nothing) - F.coalesce("need", nothing)
    area = ["state", "district", "product_id"]
    balance = staged(held.join(sold, PAIR, "left").join(located, F.col(PAIR[0]) == F.col("buyer_account_id")).select(
        *area, F.col(PAIR[0]).alias("retailer"), over.cast("decimal(38,18)").alias("over")).where("over != 0"), "stock-balance")

    def line(side: str, sign: int) -> DataFrame:
        """Where each retailer's part of a line begins, and where the line ends."""
        own = balance.where(F.col("over") * sign > 0).withColumn("units", F.abs("over"))
        laid = ordered_scan(own, area, ["units", "retailer"], running={"upto": F.col("units")}, slice_rows=slice_rows)
        ends = own.groupBy(*area).agg(F.sum("units").cast("decimal(38,18)").alias("at"), F.lit("").alias(side))
        return laid.select(*area, (F.col("upto") - F.col("units")).cast("decimal(38,18)").alias("at"),
                           F.col("retailer").alias(side)).unionByName(ends)

    marks = line("giver", 1).unionByName(line("receiver", -1), allowMissingColumns=True).groupBy(*area, "at").agg(
        F.max("giver").alias("giver"), F.max("receiver").alias("receiver"))
    parts = ordered_scan(marks, area, ["at"], latest={"from_retailer": "giver", "to_retailer": "receiver"},
                         following={"until": "at"}, slice_rows=slice_rows)
    # An empty name stands past the end of a line.
    moved = parts.where((F.col("from_retailer") != "") & (F.col("to_retailer") != ""))
    return moved.groupBy(*area, "from_retailer", "to_retailer").agg(
        F.sum(F.col("until") - F.col("at")).cast("decimal(38,18)").alias("units")).where("units > 0")


# Reference SQL (DuckDB, over the source tables registered as views under their names).
ENTRY_STOCK_AT_SALE_SQL = f"""
WITH e AS (SELECT * FROM ({ENTRY_LATEST_SQL}) WHERE quantity > 0 AND quantity < 10000),
m AS (
    SELECT retailer_account_id AS r, product_id AS p, created_at AS t, id, balance_after AS b FROM retailer_ledger
    WHERE created_at IS NOT NULL AND balance_after IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY r, p, t ORDER BY id DESC, b DESC) = 1
)
SELECT e.id AS entry_id, e.retailer_account_id, e.product_id, e.quantity, e.created_at,
       m.id AS movement_id, m.t AS movement_at, m.b AS stock
FROM e ASOF LEFT JOIN m ON m.r = e.retailer_account_id AND m.p = e.product_id AND m.t <= e.created_at
"""

STOCK_OUT_LOST_ENTRIES_SQL = f"""
WITH x AS (SELECT TIMESTAMPTZ '2024-10-01 00:00:00+00' AS a, TIMESTAMPTZ '2025-04-01 00:00:00+00' AS z),
o AS (
    SELECT retailer_account_id AS r, product_id AS p, greatest(started_at, a) AS f,
           least(coalesce(ended_at, z), z) AS t FROM ({STOCK_OUT_EPISODES_SQL}), x
    WHERE retailer_account_id IS NOT NULL AND product_id IS NOT NULL AND started_at < z AND coalesce(ended_at, z) > a
), e AS (
    SELECT retailer_account_id AS r, product_id AS p, created_at AS t FROM ({ENTRY_LATEST_SQL}), x
    WHERE quantity > 0 AND quantity < 10000 AND created_at >= a AND created_at < z
), h AS (
    SELECT r, p, sum(date_diff('microsecond', f, t)) / 3600000000.0 AS out,
           (SELECT date_diff('microsecond', a, z) FROM x) / 3600000000.0 AS whole FROM o GROUP BY r, p
), c AS (
    SELECT h.*, (SELECT count(*) FROM e JOIN o ON o.r = e.r AND o.p = e.p AND e.t >= o.f AND e.t < o.t
                 WHERE e.r = h.r AND e.p = h.p) AS n_out,
           (SELECT count(*) FROM e WHERE e.r = h.r AND e.p = h.p) AS n FROM h
), q AS (SELECT *, CASE WHEN whole > out THEN (n - n_out) / (whole - out) * out END AS expected FROM c)
SELECT r AS retailer_account_id, p AS product_id, out AS hours_out, whole - out AS hours_in,
       n_out AS entries_out, n - n_out AS entries_in, expected AS expected_entries,
       CASE WHEN expected IS NOT NULL THEN greatest(expected - n_out, 0) END AS lost_entries
FROM q
"""
