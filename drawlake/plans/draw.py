"""The prize draw itself, and what farmers buy together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drawlake.functions import normalized_mobile, valid_quantity
from drawlake.plans.merge import ENTRY_LATEST_SQL, merge_latest
from drawlake.sources.sinks import staged


def prize_draw_winners(entries: DataFrame, seed: str = "campaign", prizes: int = 100) -> DataFrame:
    """The winners of a draw that anyone can repeat from the seed and the entry ids.

    An entry's lot is the SHA-256 of ``seed:id``. Each farmer, however their number is spelled,
    takes part with their smallest lot, so nobody wins twice; the smallest lots of all win. An
    entry that was sent again counts once, as last updated. Entries without a valid quantity, a
    ticket or a mobile number take no part.
    """
    current = merge_latest(None, entries, "id", "notification_sent_at")
    eligible = (current.where(valid_quantity("quantity") & F.col("ticket_number").isNotNull())
                .withColumns({"normalized_mobile": normalized_mobile("farmer_mobile"),
                              "lot": F.sha2(F.concat(F.lit(f"{seed}:"), "id"), 256)})
                .where(F.col("normalized_mobile") != ""))
    best = F.min(F.struct("lot", F.col("id").alias("entry_id"), "ticket_number", "retailer_account_id"))
    winners = eligible.groupBy("normalized_mobile").agg(best.alias("w")).orderBy("w.lot").limit(prizes)
    place = F.row_number().over(Window.orderBy("w.lot"))  # over the winners only
    return winners.select(place.alias("place"), "w.entry_id", "w.ticket_number", "normalized_mobile",
                          "w.retailer_account_id", "w.lot")


def product_affinity(entries: DataFrame) -> DataFrame:
    """How many farmers buy both of two products, against chance (``lift`` 1).

    Farmers with the same set of products are counted together before any pair is formed, so the
    pairs grow with the different baskets, not with the farmers.
    """
    baskets = (entries.where(valid_quantity("quantity") & F.col("farmer_mobile").isNotNull()
                             & F.col("product_id").isNotNull())
               .groupBy("farmer_mobile").agg(F.array_sort(F.collect_set("product_id")).alias("basket"))
               .groupBy("basket").agg(F.count(F.lit(1)).alias("farmers")))
    single = (baskets.select(F.explode("basket").alias("product"), "farmers")
              .groupBy("product").agg(F.sum("farmers").alias("n")))
    both = (baskets.select("basket", "farmers", F.explode("basket").alias("product_a"))
            .select("product_a", "farmers", F.explode("basket").alias("product_b"))
            .where("product_a < product_b")
            .groupBy("product_a", "product_b").agg(F.sum("farmers").alias("farmers_both")))
    everyone = baskets.agg(F.sum("farmers")).scalar()
    a = single.select(F.col("product").alias("product_a"), F.col("n").alias("farmers_a"))
    b = single.select(F.col("product").alias("product_b"), F.col("n").alias("farmers_b"))
    chance = F.col("farmers_a").cast("double") * F.col("farmers_b")
    return both.join(a, "product_a").join(b, "product_b").select(
        "product_a", "product_b", "farmers_a", "farmers_b", "farmers_both",
        (F.col("farmers_both") / F.col("farmers_a")).alias("share_a_to_b"),
        (F.col("farmers_both") / F.col("farmers_b")).alias("share_b_to_a"),
        (F.col("farmers_both").cast("double") * everyone / chance).alias("lift"))


def product_bundles(entries: DataFrame, min_share: float = 0.05, sizes: tuple[int, int] = (3, 4)) -> DataFrame:
    """Sets of three or four products that at least ``min_share`` of the farmers buy.

    ``products`` are joined by commas; ``lift`` compares their share with what chance would give if
    farmers chose each product on its own. Only sets all of whose parts are common enough are ever
    counted.
    """
    baskets = staged(entries.where(valid_quantity("quantity") & F.col("farmer_mobile").isNotNull()
                                   & F.col("product_id").isNotNull())
                     .groupBy("farmer_mobile").agg(F.collect_set("product_id").alias("items")), "baskets")
    found = staged(FPGrowth(minSupport=min_share).fit(baskets).freqItemsets, "frequent-products")
    everyone = baskets.agg(F.count(F.lit(1))).scalar()
    single = found.where(F.size("items") == 1).select(F.col("items")[0].alias("product"), F.col("freq").alias("buyers"))
    bundles = found.where(F.size("items").between(*sizes)).select(F.array_sort("items").alias("products"), "freq")
    chance = F.product(F.col("buyers") / everyone)
    return (bundles.select("products", "freq", F.explode("products").alias("product")).join(single, "product")
            .groupBy("products", F.col("freq").alias("farmers")).agg(chance.alias("chance"))
            .select(F.array_join("products", ",").alias("products"), "farmers", (F.col("farmers") / everyone).alias("share"),
                    (F.col("farmers") / everyone / F.col("chance")).alias("lift")))


PRIZE_DRAW_WINNERS_SQL = f"""
WITH e AS (
    SELECT *, regexp_replace(farmer_mobile, '[^0-9]', '', 'g') AS d FROM ({ENTRY_LATEST_SQL})
    WHERE quantity > 0 AND quantity < 10000 AND ticket_number IS NOT NULL
), m AS (
    SELECT id, ticket_number, retailer_account_id, sha256('campaign:' || id) AS lot,
           CASE WHEN length(d) = 12 AND starts_with(d, '91') THEN substr(d, 3) ELSE d END AS mobile
    FROM e
), w AS (
    SELECT *, row_number() OVER (PARTITION BY mobile ORDER BY lot) AS rn FROM m WHERE mobile <> ''
)
SELECT CAST(row_number() OVER (ORDER BY lot) AS INTEGER) AS place, id AS entry_id, ticket_number,
       mobile AS normalized_mobile, retailer_account_id, lot
FROM w WHERE rn = 1 ORDER BY lot LIMIT 100
"""

PRODUCT_AFFINITY_SQL = """
WITH b AS (
    SELECT DISTINCT farmer_mobile AS f, product_id AS p FROM lucky_draw
    WHERE quantity > 0 AND quantity < 10000 AND farmer_mobile IS NOT NULL AND product_id IS NOT NULL
), s AS (SELECT p, count(*) AS n FROM b GROUP BY p)
SELECT x.p AS product_a, y.p AS product_b, any_value(sx.n) AS farmers_a, any_value(sy.n) AS farmers_b,
       count(*) AS farmers_both, count(*) / any_value(sx.n) AS share_a_to_b,
       count(*) / any_value(sy.n) AS share_b_to_a,
       CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT f) FROM b)
           / (CAST(any_value(sx.n) AS DOUBLE) * any_value(sy.n)) AS lift
FROM b x JOIN b y ON x.f = y.f AND x.p < y.p JOIN s sx ON sx.p = x.p JOIN s sy ON sy.p = y.p
GROUP BY x.p, y.p
"""

PRODUCT_BUNDLES_SQL = """
WITH b AS (
    SELECT DISTINCT farmer_mobile AS f, product_id AS p FROM lucky_draw
    WHERE quantity > 0 AND quantity < 10000 AND farmer_mobile IS NOT NULL AND product_id IS NOT NULL
), a AS (SELECT count(DISTINCT f) AS n FROM b),
s AS (SELECT p, count(*) / any_value(n) AS share FROM b, a GROUP BY p),
t AS (SELECT [x.p, y.p, z.p] AS products, count(*) AS farmers FROM b x JOIN b y ON x.f = y.f AND x.p < y.p
      JOIN b z ON z.f = x.f AND z.p > y.p GROUP BY ALL),
q AS (SELECT [x.p, y.p, z.p, w.p] AS products, count(*) AS farmers FROM b x JOIN b y ON x.f = y.f AND x.p < y.p
      JOIN b z ON z.f = x.f AND z.p > y.p JOIN b w ON w.f = x.f AND w.p > z.p GROUP BY ALL)
SELECT array_to_string(products, ',') AS products, farmers, farmers / n AS share, farmers / n /
       (SELECT product(share) FROM s WHERE list_contains(products, s.p)) AS lift
FROM (FROM t UNION ALL FROM q), a WHERE farmers >= n * 0.05
"""
