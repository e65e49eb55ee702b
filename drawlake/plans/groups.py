"""Retailers linked through shared farmers, or through being one shop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drawlake.functions import ascii_trim, normalized_mobile, valid_quantity
from drawlake.operators.components import connected_components
from drawlake.operators.latest import latest_per_key


def shared_farmer_retailer_groups(entries: DataFrame) -> DataFrame:
    """Retailers whose group (connected through common farmers) has two or more members.

    group_id is the smallest retailer account of the group (binary text order).
    """
    pairs = (entries.where(valid_quantity("quantity") & F.col("farmer_mobile").isNotNull()
                           & F.col("retailer_account_id").isNotNull())
             .select("retailer_account_id", "farmer_mobile").distinct())
    # Only farmers seen at two or more retailers link anything; most farmers use one
    # retailer, so the graph shrinks to the pairs that matter before the iterations.
    linking = (pairs.groupBy("farmer_mobile").agg(F.count(F.lit(1)).alias("_r"))
               .where(F.col("_r") >= 2).select("farmer_mobile"))
    edges = pairs.join(linking, "farmer_mobile", "left_semi")
    comps = connected_components(edges, "retailer_account_id", "farmer_mobile")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (comps.join(sizes, "component").where(F.col("group_size") >= 2)
            .select("retailer_account_id", F.col("component").alias("group_id"), "group_size"))


def shop_of_retailer(retailers: DataFrame) -> DataFrame:
    """(``id``, ``master_id``) for every retailer id.

    Records with the same buyer account, ERP code (ASCII case and outer spaces aside) or phone
    number are one shop, also over several steps; ``master_id`` is the shop's smallest id.
    """
    erp = F.translate(ascii_trim("erp_code"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    marks = {"account": F.col("buyer_account_id"), "erp": erp, "phone": normalized_mobile("phone_number"),
             "record": F.col("id")}
    edges = retailers.select("id", F.explode(F.array(*[
        F.when(value != "", F.concat(F.lit(f"{kind}:"), value)) for kind, value in marks.items()])).alias("mark"))
    shops = connected_components(edges.where(F.col("mark").isNotNull()), "id", "mark")
    return shops.withColumnRenamed("component", "master_id")


def retailer_master_records(retailers: DataFrame, shops: DataFrame) -> DataFrame:
    """One record per shop, with the attributes of its latest row; ``shops`` maps ids to shops."""
    rows = retailers.join(shops, "id")
    order = ["updated_at"] + [c for c in retailers.columns if c != "updated_at"]
    latest = latest_per_key(rows, ["master_id"], order, ["legal_name", "status", "state", "district", "zone"])
    counts = rows.groupBy("master_id").agg(F.count_distinct("id").alias("records"),
                                           F.count_distinct("buyer_account_id").alias("buyer_accounts"))
    return counts.join(latest, "master_id")


# Reference SQL (DuckDB): the transitive closure of retailer links, by brute force.
SHARED_FARMER_RETAILER_GROUPS_SQL = """
WITH RECURSIVE e AS (
    SELECT DISTINCT retailer_account_id AS r, farmer_mobile AS f FROM lucky_draw
    WHERE quantity > 0 AND quantity < 10000 AND farmer_mobile IS NOT NULL
      AND retailer_account_id IS NOT NULL
), link AS (
    SELECT DISTINCT a.r AS a, b.r AS b FROM e a JOIN e b ON a.f = b.f
), reach(a, b) AS (
    SELECT a, b FROM link
    UNION
    SELECT reach.a, link.b FROM reach JOIN link ON reach.b = link.a
), g AS (
    SELECT a AS retailer_account_id, min(b) AS group_id, count(DISTINCT b) AS group_size
    FROM reach GROUP BY a
)
SELECT retailer_account_id, group_id, CAST(group_size AS BIGINT) AS group_size
FROM g WHERE group_size >= 2
"""

RETAILER_MASTER_RECORDS_SQL = """
WITH RECURSIVE d AS (
    SELECT *, regexp_replace(phone_number, '[^0-9]', '', 'g') AS digits FROM retailers
), marks AS (
    SELECT id, 'a' || buyer_account_id AS m FROM d WHERE buyer_account_id <> ''
    UNION SELECT id, 'e' || lower(trim(erp_code, ' ')) FROM d WHERE trim(erp_code, ' ') <> ''
    UNION SELECT id, 'p' || CASE WHEN length(digits) = 12 AND starts_with(digits, '91')
                            THEN substr(digits, 3) ELSE digits END FROM d WHERE digits <> ''
    UNION SELECT id, 'i' || id FROM d
), link AS (
    SELECT DISTINCT x.id AS a, y.id AS b FROM marks x JOIN marks y ON x.m = y.m
), reach(a, b) AS (
    SELECT a, b FROM link
    UNION
    SELECT reach.a, link.b FROM reach JOIN link ON reach.b = link.a
), shop AS (SELECT a AS id, min(b) AS master_id FROM reach GROUP BY a),
r AS (
    SELECT master_id, retailers.*, row_number() OVER (PARTITION BY master_id ORDER BY
        updated_at DESC NULLS LAST, id DESC NULLS LAST, manufacturer_id DESC NULLS LAST,
        buyer_account_id DESC NULLS LAST, created_at DESC NULLS LAST, erp_code DESC NULLS LAST,
        status DESC NULLS LAST, state DESC NULLS LAST, district DESC NULLS LAST,
        sub_district DESC NULLS LAST, sales_region DESC NULLS LAST, zone DESC NULLS LAST,
        mdt_hq DESC NULLS LAST, legal_name DESC NULLS LAST) AS rn
    FROM retailers JOIN shop USING (id)
)
SELECT master_id, count(DISTINCT id) AS records, count(DISTINCT buyer_account_id) AS buyer_accounts,
       any_value(legal_name) FILTER (rn = 1) AS legal_name, any_value(status) FILTER (rn = 1) AS status,
       any_value(state) FILTER (rn = 1) AS state, any_value(district) FILTER (rn = 1) AS district,
       any_value(zone) FILTER (rn = 1) AS zone
FROM r GROUP BY master_id
"""
