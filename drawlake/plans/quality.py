"""Data-quality checks on the source tables before refinement."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drawlake.functions import (ZONE_OVERRIDES, ascii_trim, is_usable_state, normalized_mobile,
                                seconds_between, valid_quantity)
from drawlake.schemas import ENTRIES, column_names


def _known_accounts(retailers: DataFrame) -> DataFrame:
    return (retailers.where(F.col("buyer_account_id").isNotNull())
            .select(F.col("buyer_account_id").alias("_account")).distinct()
            .withColumn("_known", F.lit(True)))


def table_checks(df: DataFrame, table_name: str, checks: Mapping[str, Column]) -> DataFrame:
    """Rows, NULL ids, repeated rows and repeated ids, plus ``checks`` (name -> failing test).

    Repeated rows share their id, so they are told apart by a 64-bit hash of the whole row within
    an id (NULLs take part by their place): the shuffle carries ids and hashes, not rows.
    """
    row_hash = F.xxhash64(*df.columns, *[F.col(c).isNull() for c in df.columns])
    per_row = df.groupBy("id", row_hash.alias("_row")).agg(
        F.count(F.lit(1)).alias("_copies"),
        *[F.count(F.when(test, F.lit(1))).alias(f"_c_{name}") for name, test in checks.items()])
    totals = per_row.agg(
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.coalesce(F.sum(F.when(F.col("id").isNull(), F.col("_copies"))), F.lit(0))
        .alias("null_id"),
        F.count_distinct("id").alias("distinct_ids"),
        *[F.sum(f"_c_{name}").alias(name) for name in checks])
    rows = F.coalesce(F.col("rows"), F.lit(0))
    values = {"rows": rows, "null_id": F.col("null_id"),
              "repeated_rows": rows - F.col("distinct_rows"),
              "repeated_ids": rows - F.col("distinct_ids")}
    values.update({name: F.coalesce(F.col(name), F.lit(0)) for name in checks})
    pairs = [F.struct(F.lit(name).alias("check_name"), v.cast("bigint").alias("failing_rows"))
             for name, v in values.items()]
    return totals.select(F.explode(F.array(*pairs)).alias("c")).select(
        F.lit(table_name).alias("table_name"), "c.check_name", "c.failing_rows")


def unknown_retailer_rows(entries: DataFrame, retailers: DataFrame) -> DataFrame:
    """One row: entries whose retailer account is NULL or carried by no retailer row.

    Entries are folded per account before the join, so the join sees one row per account.
    """
    per_account = entries.groupBy("retailer_account_id").agg(F.count(F.lit(1)).alias("_n"))
    known = _known_accounts(retailers)
    flagged = per_account.join(known, per_account["retailer_account_id"] == known["_account"],
                               "left")
    return flagged.agg(F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("_n"))),
                                  F.lit(0)).cast("bigint").alias("failing_rows")).select(
        F.lit("lucky_draw").alias("table_name"), F.lit("unknown_retailer").alias("check_name"),
        "failing_rows")


def source_quality_report(retailers: DataFrame, entries: DataFrame, ledger: DataFrame,
                          inventory: DataFrame) -> DataFrame:
    """One row per (table, check) with the number of failing rows, zeros included."""
    q = F.col("quantity")
    entry_checks = {
        "quantity_null": q.isNull(),
        "quantity_out_of_range": q.isNotNull() & ~valid_quantity("quantity"),
        "created_at_null": F.col("created_at").isNull(),
    }
    return (table_checks(retailers, "retailers", {"state_unusable": ~is_usable_state("state")})
            .unionByName(table_checks(entries, "lucky_draw", entry_checks))
            .unionByName(unknown_retailer_rows(entries, retailers))
            .unionByName(table_checks(ledger, "retailer_ledger", {
                "quantity_change_null": F.col("quantity_change").isNull(),
                "balance_after_null": F.col("balance_after").isNull(),
                "created_at_null": F.col("created_at").isNull()}))
            .unionByName(table_checks(inventory, "retailer_inventory", {})))


def quantity_rejections(entries: DataFrame) -> DataFrame:
    """Every entry with ``reject_reason`` (NULL when the entry is accepted)."""
    q = F.col("quantity")
    reason = (F.when(q.isNull(), F.lit("quantity_null"))
              .when(q <= 0, F.lit("quantity_not_positive"))
              .when(q >= 10000, F.lit("quantity_too_large")))
    return entries.withColumn("reject_reason", reason)


def orphan_entries(entries: DataFrame, retailers: DataFrame) -> DataFrame:
    """Entries grouped by a retailer account that no retailer row carries (NULL included).

    Entries are aggregated per account first, so the anti-join only sees one row per account.
    """
    per_account = entries.groupBy("retailer_account_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(valid_quantity("quantity"), F.lit(1))).alias("valid_rows"),
        F.min("created_at").alias("first_created_at"),
        F.max("created_at").alias("last_created_at"))
    known = _known_accounts(retailers)
    return per_account.join(known, per_account["retailer_account_id"] == known["_account"],
                            "left_anti")


def duplicate_retailer_accounts(retailers: DataFrame) -> DataFrame:
    """Buyer accounts carried by retailer rows with at least two distinct ids."""
    return (retailers.where(F.col("buyer_account_id").isNotNull())
            .groupBy("buyer_account_id")
            .agg(F.count(F.lit(1)).alias("retailer_rows"),
                 F.count_distinct("id").alias("distinct_ids"))
            .where(F.col("distinct_ids") >= 2))


def entry_duplicates(entries: DataFrame) -> DataFrame:
    """Entry ids on several rows: copies, and distinct versions (all columns, NULL = NULL).

    Repeated ids are found from the id column alone (a narrow shuffle); only their rows are
    then grouped by every column. Spark broadcasts the repeated ids if they turn out to be small.
    """
    cols = column_names(ENTRIES)
    repeated = (entries.groupBy("id").agg(F.count(F.lit(1)).alias("copies"))
                .where(F.col("copies") > 1))
    ids = repeated.select(F.col("id").alias("_rid"))
    rows = entries.join(ids, entries["id"].eqNullSafe(ids["_rid"]), "left_semi")
    versions = (rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
                .groupBy("id").agg(F.sum("_copies").alias("copies"),
                                   F.count(F.lit(1)).alias("versions")))
    return versions.select("id", "copies", "versions")


def ticket_number_reuse(entries: DataFrame) -> DataFrame:
    """Ticket numbers issued to at least two distinct entry ids."""
    return (entries.where(F.col("ticket_number").isNotNull())
            .groupBy("ticket_number")
            .agg(F.count_distinct("id").alias("distinct_ids"), F.count(F.lit(1)).alias("rows"))
            .where(F.col("distinct_ids") >= 2)
            .select("ticket_number", "distinct_ids", "rows"))


RECONCILIATION_STATUSES = ["ok", "mismatch", "missing", "no_link"]


def entry_ledger_reconciliation(entries: DataFrame, ledger: DataFrame) -> DataFrame:
    """Entries by how their linked ledger sale agrees: ok, mismatch, missing or no_link.

    Entries are folded per (link, retailer, product, quantity) before the joins, and the
    ledger side is reduced to distinct ids and distinct sale signatures, so neither join can
    multiply rows.
    """
    groups = entries.groupBy("inventory_ledger_id", "retailer_account_id", "product_id",
                             "quantity").agg(F.count(F.lit(1)).alias("_n"),
                                             F.sum("quantity").alias("_q"))
    linked = groups.where(F.col("inventory_ledger_id").isNotNull())
    ids = ledger.select(F.col("id").alias("_lid")).distinct().withColumn("_exists", F.lit(True))
    sales = (ledger.where((F.col("ledger_type") == "SALE") & F.col("quantity_change").isNotNull())
             .select(F.col("id").alias("_sid"), F.col("retailer_account_id").alias("_sr"),
                     F.col("product_id").alias("_sp"),
                     (-F.col("quantity_change")).alias("_sq"))
             .distinct().withColumn("_ok", F.lit(True)))
    checked = (linked.join(ids, linked["inventory_ledger_id"] == ids["_lid"], "left")
               .join(sales, (F.col("inventory_ledger_id") == F.col("_sid"))
                     & (F.col("retailer_account_id") == F.col("_sr"))
                     & (F.col("product_id") == F.col("_sp"))
                     & (F.col("quantity") == F.col("_sq")), "left"))
    status = (F.when(F.col("_exists").isNull(), F.lit("missing"))
              .when(F.col("_ok"), F.lit("ok")).otherwise(F.lit("mismatch")))
    labelled = checked.select(status.alias("status"), "_n", "_q").unionByName(
        groups.where(F.col("inventory_ledger_id").isNull())
        .select(F.lit("no_link").alias("status"), "_n", "_q"))
    zero = F.lit(0).cast("decimal(38,18)")
    totals = labelled.agg(*[
        F.struct(F.lit(s).alias("status"),
                 F.coalesce(F.sum(F.when(F.col("status") == s, F.col("_n"))), F.lit(0))
                 .cast("bigint").alias("entries"),
                 F.coalesce(F.sum(F.when(F.col("status") == s, F.col("_q"))),
                            zero).cast("decimal(38,18)").alias("quantity"))
        .alias(s) for s in RECONCILIATION_STATUSES])
    return totals.select(F.explode(F.array(*RECONCILIATION_STATUSES)).alias("r")).select("r.*")


def zone_override_audit(retailers: DataFrame,
                        overrides: Mapping[str, str] = ZONE_OVERRIDES) -> DataFrame:
    """Distinct (account, state, zone) of usable retailers whose zone the override changes."""
    target = None
    for state, zone in overrides.items():
        cond = F.col("state") == F.lit(state)
        target = F.when(cond, F.lit(zone)) if target is None else target.when(cond, F.lit(zone))
    rows = retailers.where(is_usable_state("state")).select(
        "buyer_account_id", "state", F.col("zone").alias("source_zone"),
        target.alias("fact_zone"))
    return (rows.where(F.col("fact_zone").isNotNull()
                       & (F.col("source_zone").isNull()
                          | (F.col("source_zone") != F.col("fact_zone"))))
            .distinct())


def retailer_geo_quarantine(retailers: DataFrame) -> DataFrame:
    """Retailer rows without usable state, with reason 'state_null' or 'state_blank'."""
    reason = (F.when(F.col("state").isNull(), F.lit("state_null"))
              .when(ascii_trim("state") == F.lit(""), F.lit("state_blank")))
    return retailers.withColumn("reason", reason).where(F.col("reason").isNotNull())


def farmer_identity_variants(entries: DataFrame) -> DataFrame:
    """Normalised mobiles that occur in at least two raw spellings."""
    return (entries.where(F.col("farmer_mobile").isNotNull())
            .withColumn("normalized_mobile", normalized_mobile("farmer_mobile"))
            .groupBy("normalized_mobile")
            .agg(F.count_distinct("farmer_mobile").alias("raw_variants"),
                 F.count(F.lit(1)).alias("entries"))
            .where(F.col("raw_variants") >= 2))


def notification_status_summary(entries: DataFrame) -> DataFrame:
    """Per notification status: rows, rows with a send time, sends before creation, mean delay."""
    sent, created = F.col("notification_sent_at"), F.col("created_at")
    return entries.groupBy("notification_status").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count(sent).alias("with_sent_time"),
        F.count(F.when(sent < created, F.lit(1))).alias("sent_before_created"),
        F.avg(seconds_between(sent, created)).alias("avg_delay_seconds"))


# Reference SQL (DuckDB, over the source tables registered as views under their names).
def _table_checks_sql(table: str, checks: dict[str, str]) -> str:
    extra = "".join(f",\n        CAST(count(CASE WHEN {test} THEN 1 END) AS BIGINT) AS {name}"
                    for name, test in checks.items())
    pairs = ", ".join(["('rows', n)", "('null_id', null_id)", "('repeated_rows', n - dr)",
                       "('repeated_ids', n - di)"] + [f"('{name}', {name})" for name in checks])
    return f"""
SELECT '{table}' AS table_name, c.check_name, CAST(c.v AS BIGINT) AS failing_rows
FROM (
    SELECT count(*) AS n, count(CASE WHEN id IS NULL THEN 1 END) AS null_id,
        (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS dr,
        count(DISTINCT id) AS di{extra}
    FROM {table} t
) s, (VALUES {pairs}) AS c(check_name, v)
"""


SOURCE_QUALITY_REPORT_SQL = "\nUNION ALL\n".join([
    _table_checks_sql("retailers", {
        "state_unusable": "state IS NULL OR trim(state, ' ') = ''"}),
    _table_checks_sql("lucky_draw", {
        "quantity_null": "quantity IS NULL",
        "quantity_out_of_range": "quantity IS NOT NULL AND NOT (quantity > 0 AND quantity < 10000)",
        "unknown_retailer": "retailer_account_id IS NULL OR retailer_account_id NOT IN "
                            "(SELECT buyer_account_id FROM retailers "
                            "WHERE buyer_account_id IS NOT NULL)",
        "created_at_null": "created_at IS NULL"}),
    _table_checks_sql("retailer_ledger", {
        "quantity_change_null": "quantity_change IS NULL",
        "balance_after_null": "balance_after IS NULL",
        "created_at_null": "created_at IS NULL"}),
    _table_checks_sql("retailer_inventory", {}),
])

QUANTITY_REJECTIONS_SQL = """
SELECT *, CASE WHEN quantity IS NULL THEN 'quantity_null'
               WHEN quantity <= 0 THEN 'quantity_not_positive'
               WHEN quantity >= 10000 THEN 'quantity_too_large' END AS reject_reason
FROM lucky_draw
"""

ORPHAN_ENTRIES_SQL = """
SELECT retailer_account_id, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(CASE WHEN quantity > 0 AND quantity < 10000 THEN 1 END) AS BIGINT) AS valid_rows,
       min(created_at) AS first_created_at, max(created_at) AS last_created_at
FROM lucky_draw
WHERE retailer_account_id IS NULL OR retailer_account_id NOT IN
      (SELECT buyer_account_id FROM retailers WHERE buyer_account_id IS NOT NULL)
GROUP BY retailer_account_id
"""

DUPLICATE_RETAILER_ACCOUNTS_SQL = """
SELECT buyer_account_id, CAST(count(*) AS BIGINT) AS retailer_rows,
       CAST(count(DISTINCT id) AS BIGINT) AS distinct_ids
FROM retailers WHERE buyer_account_id IS NOT NULL
GROUP BY buyer_account_id HAVING count(DISTINCT id) >= 2
"""

ENTRY_DUPLICATES_SQL = """
SELECT id, CAST(sum(c) AS BIGINT) AS copies, CAST(count(*) AS BIGINT) AS versions
FROM (SELECT *, count(*) AS c FROM lucky_draw GROUP BY ALL)
GROUP BY id HAVING sum(c) > 1
"""

TICKET_NUMBER_REUSE_SQL = """
SELECT ticket_number, CAST(count(DISTINCT id) AS BIGINT) AS distinct_ids,
       CAST(count(*) AS BIGINT) AS rows
FROM lucky_draw WHERE ticket_number IS NOT NULL
GROUP BY ticket_number HAVING count(DISTINCT id) >= 2
"""

ENTRY_LEDGER_RECONCILIATION_SQL = """
WITH labelled AS (
    SELECT e.quantity,
        CASE WHEN e.inventory_ledger_id IS NULL THEN 'no_link'
             WHEN NOT EXISTS (SELECT 1 FROM retailer_ledger l WHERE l.id = e.inventory_ledger_id)
                 THEN 'missing'
             WHEN EXISTS (SELECT 1 FROM retailer_ledger l
                          WHERE l.id = e.inventory_ledger_id AND l.ledger_type = 'SALE'
                            AND l.retailer_account_id = e.retailer_account_id
                            AND l.product_id = e.product_id
                            AND l.quantity_change = -e.quantity) THEN 'ok'
             ELSE 'mismatch' END AS status
    FROM lucky_draw e
)
SELECT s.status, CAST(count(l.status) AS BIGINT) AS entries,
       coalesce(sum(l.quantity), 0)::DECIMAL(38,18) AS quantity
FROM (VALUES ('ok'), ('mismatch'), ('missing'), ('no_link')) s(status)
LEFT JOIN labelled l ON l.status = s.status
GROUP BY s.status
"""

ZONE_OVERRIDE_AUDIT_SQL = """
SELECT DISTINCT buyer_account_id, state, zone AS source_zone,
       CASE state WHEN 'West Bengal' THEN 'East' WHEN 'Karnataka' THEN 'South 2' END AS fact_zone
FROM retailers
WHERE state IS NOT NULL AND trim(state, ' ') <> '' AND state IN ('West Bengal', 'Karnataka')
  AND (zone IS NULL OR zone <> CASE state WHEN 'West Bengal' THEN 'East' ELSE 'South 2' END)
"""

RETAILER_GEO_QUARANTINE_SQL = """
SELECT *, CASE WHEN state IS NULL THEN 'state_null' ELSE 'state_blank' END AS reason
FROM retailers WHERE state IS NULL OR trim(state, ' ') = ''
"""

FARMER_IDENTITY_VARIANTS_SQL = """
WITH n AS (
    SELECT farmer_mobile, regexp_replace(farmer_mobile, '[^0-9]', '', 'g') AS d FROM lucky_draw
    WHERE farmer_mobile IS NOT NULL
), m AS (
    SELECT farmer_mobile,
           CASE WHEN length(d) = 12 AND starts_with(d, '91') THEN substr(d, 3) ELSE d END
               AS normalized_mobile
    FROM n
)
SELECT normalized_mobile, CAST(count(DISTINCT farmer_mobile) AS BIGINT) AS raw_variants,
       CAST(count(*) AS BIGINT) AS entries
FROM m GROUP BY normalized_mobile HAVING count(DISTINCT farmer_mobile) >= 2
"""

NOTIFICATION_STATUS_SUMMARY_SQL = """
SELECT notification_status, CAST(count(*) AS BIGINT) AS entries,
       CAST(count(notification_sent_at) AS BIGINT) AS with_sent_time,
       CAST(count(CASE WHEN notification_sent_at < created_at THEN 1 END) AS BIGINT)
           AS sent_before_created,
       avg((epoch_us(notification_sent_at) - epoch_us(created_at)) / 1000000.0)
           AS avg_delay_seconds
FROM lucky_draw GROUP BY notification_status
"""
