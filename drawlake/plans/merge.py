"""Current-state tables and version history keyed by record id.

Merging keeps, per id, the greatest version under a fixed total order. Taking a maximum is
associative and commutative, so merging the same rows twice, or batches in any order, gives
the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drawlake.operators.latest import latest_per_key
from drawlake.operators.ordered import ordered_scan


def version_order(columns: Sequence[str], first: str, key: str = "id") -> list[str]:
    """``first``, then every other column in table order (the key excluded)."""
    return [first] + [c for c in columns if c not in (first, key)]


def merge_latest(target: DataFrame | None, updates: DataFrame, key: str,
                 newest_by: str) -> DataFrame:
    """Upsert ``updates`` into ``target``: an id changes only for a newer version."""
    rows = updates if target is None else target.unionByName(updates)
    return latest_per_key(rows, [key], version_order(rows.columns, newest_by, key)).select(
        *updates.columns)


def retailer_history(retailers: DataFrame, slice_rows: int | None = None) -> DataFrame:
    """Slowly changing history: one row per distinct version of each retailer id.

    Versions are ordered by updated_at (NULL first), then the other columns; valid_from is
    updated_at or else created_at; valid_to is the next version's valid_from.
    """
    cols = retailers.columns
    scanned = ordered_scan(retailers, ["id"], version_order(cols, "updated_at"),
                           position="version",
                           following={"valid_to": F.coalesce("updated_at", "created_at"),
                                      "_next": F.lit(True)},
                           slice_rows=slice_rows, drop_repeats=True)
    return scanned.select(*cols, F.col("version").cast("int").alias("version"),
                          F.coalesce("updated_at", "created_at").alias("valid_from"),
                          "valid_to", F.col("_next").isNull().alias("is_current"))


# Reference SQL (DuckDB, over the source tables registered as views under their names).
RETAILER_LATEST_SQL = """
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY
        updated_at DESC NULLS LAST, manufacturer_id DESC NULLS LAST,
        buyer_account_id DESC NULLS LAST, created_at DESC NULLS LAST, erp_code DESC NULLS LAST,
        status DESC NULLS LAST, state DESC NULLS LAST, district DESC NULLS LAST,
        sub_district DESC NULLS LAST, sales_region DESC NULLS LAST, zone DESC NULLS LAST,
        mdt_hq DESC NULLS LAST, legal_name DESC NULLS LAST, first_name DESC NULLS LAST,
        last_name DESC NULLS LAST, phone_number DESC NULLS LAST) AS rn
    FROM retailers)
WHERE rn = 1
"""

ENTRY_LATEST_SQL = """
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY
        notification_sent_at DESC NULLS LAST, ticket_number DESC NULLS LAST,
        farmer_name DESC NULLS LAST, farmer_mobile DESC NULLS LAST,
        retailer_account_id DESC NULLS LAST, product_id DESC NULLS LAST,
        manufacturer_id DESC NULLS LAST, quantity DESC NULLS LAST,
        inventory_ledger_id DESC NULLS LAST, notification_status DESC NULLS LAST,
        created_at DESC NULLS LAST) AS rn
    FROM lucky_draw)
WHERE rn = 1
"""

RETAILER_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT * FROM retailers),
w AS (
    SELECT *, coalesce(updated_at, created_at) AS valid_from,
           row_number() OVER o AS version, lead(coalesce(updated_at, created_at)) OVER o AS valid_to,
           lead(1) OVER o IS NULL AS is_current
    FROM d
    WINDOW o AS (PARTITION BY id ORDER BY updated_at NULLS FIRST,
                 manufacturer_id NULLS FIRST, buyer_account_id NULLS FIRST,
                 created_at NULLS FIRST, erp_code NULLS FIRST, status NULLS FIRST,
                 state NULLS FIRST, district NULLS FIRST, sub_district NULLS FIRST,
                 sales_region NULLS FIRST, zone NULLS FIRST, mdt_hq NULLS FIRST,
                 legal_name NULLS FIRST, first_name NULLS FIRST, last_name NULLS FIRST,
                 phone_number NULLS FIRST)
)
SELECT * EXCLUDE (version, valid_from, valid_to, is_current),
       CAST(version AS INTEGER) AS version, valid_from, valid_to, is_current
FROM w
"""
