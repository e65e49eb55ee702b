"""Mobile numbers that may belong to one farmer, by nearly equal names at a common retailer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drawlake.functions import normalized_mobile, valid_quantity
from drawlake.sources.sinks import staged

LONG_NAME = 40  # characters


def folded_name(name: str = "farmer_name") -> Column:
    """A name in lower case without any white space; NULL if nothing is left."""
    return F.nullif(F.regexp_replace(F.lower(name), r"\p{IsWhite_Space}+", ""), F.lit(""))


def _marks(name: Column) -> Column:
    """Hashes of which two different names share one whenever one edit turns one into the other.

    A short name gives itself and what is left without each of its characters. A long one gives its
    halves: an edit leaves the first or the last half of the shorter name as it was.
    """
    size = F.length(name)
    without = F.transform(F.sequence(F.lit(1), size), lambda i: F.xxhash64(
        F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, size))))
    halves = F.flatten(F.transform(F.array(size, size - 1), lambda n: F.array(
        F.xxhash64(n, F.lit("start"), F.substring(name, F.lit(1), F.floor(n / 2).cast("int"))),
        F.xxhash64(n, F.lit("end"), F.right(name, n - F.floor(n / 2).cast("int"))))))
    nothing = F.array().cast("array<bigint>")
    return F.array_distinct(F.concat(F.when(size <= LONG_NAME, F.array_append(without, F.xxhash64(name))).otherwise(nothing),
                                     F.when(size >= LONG_NAME, halves).otherwise(nothing)))


def near_names(names: DataFrame) -> DataFrame:
    """Pairs (``name``, ``near``, ``edits``) of equal names and of names one edit apart, both ways.

    ``names`` holds distinct names. They are compared only where they share a mark.
    """
    marked = staged(names.select("name", F.explode(_marks(F.col("name"))).alias("mark")), "name-marks")
    other = marked.select(F.col("name").alias("near"), "mark")
    pairs = (marked.join(other, "mark").where((F.col("name") < F.col("near")) & (
        F.levenshtein("name", "near", 1) == 1)).select("name", "near").distinct())
    both = pairs.unionByName(pairs.select(F.col("near").alias("name"), F.col("name").alias("near")))
    return both.withColumn("edits", F.lit(1)).unionByName(
        names.select("name", F.col("name").alias("near"), F.lit(0).alias("edits")))


def possible_same_farmers(entries: DataFrame) -> DataFrame:
    """Pairs of farmers with rows at a common retailer and names at most one edit apart.

    ``edits`` is the smallest distance between their names; ``common_retailers`` counts the
    retailers at which both have rows. All spellings of a mobile number are one farmer.
    """
    rows = staged(entries.where(valid_quantity("quantity")).select(
        normalized_mobile("farmer_mobile").alias("mobile"), folded_name().alias("name"),
        F.col("retailer_account_id").alias("retailer")).where(F.col("mobile") != "").distinct(), "farmer-names")
    named = rows.where(F.col("name").isNotNull()).select("mobile", "name").distinct()
    seen = staged(rows.where(F.col("retailer").isNotNull()).select("mobile", "retailer").distinct()
                  .join(named, "mobile"), "farmers-at-retailers")
    near = near_names(named.select("name").distinct())
    left = seen.join(near, "name").select("retailer", "near", "edits", F.col("mobile").alias("mobile_a"))
    right = seen.select("retailer", F.col("name").alias("near"), F.col("mobile").alias("mobile_b"))
    pairs = left.join(right, ["retailer", "near"]).where("mobile_a < mobile_b")
    return (pairs.groupBy("mobile_a", "mobile_b", "retailer").agg(F.min("edits").alias("edits"))
            .groupBy("mobile_a", "mobile_b").agg(F.min("edits").alias("edits"), F.count(F.lit(1)).alias("common_retailers")))


# Reference SQL (DuckDB, over the source tables registered as views under their names).
POSSIBLE_SAME_FARMERS_SQL = r"""
WITH d AS (
    SELECT regexp_replace(farmer_mobile, '[^0-9]', '', 'g') AS digits, retailer_account_id AS r,
           regexp_replace(lower(farmer_name), '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]', '', 'g') AS n
    FROM lucky_draw WHERE quantity > 0 AND quantity < 10000 AND farmer_mobile IS NOT NULL
), e AS (
    SELECT DISTINCT CASE WHEN length(digits) = 12 AND starts_with(digits, '91') THEN substr(digits, 3) ELSE digits END AS m, r, n
    FROM d WHERE digits <> ''
), c AS (
    SELECT a.m AS x, b.m AS y, count(DISTINCT a.r) AS shops FROM e a JOIN e b ON a.r = b.r AND a.m < b.m GROUP BY x, y
), n AS (SELECT DISTINCT m, n FROM e WHERE n <> ''),
k AS (SELECT a.n AS a, b.n AS b, CASE WHEN a.n = b.n THEN 0 ELSE 1 END AS edits
      FROM (SELECT DISTINCT n FROM n) a JOIN (SELECT DISTINCT n FROM n) b ON abs(length(a.n) - length(b.n)) <= 1
      WHERE a.n = b.n OR levenshtein(a.n, b.n) = 1)
SELECT x AS mobile_a, y AS mobile_b, CAST(min(edits) AS INTEGER) AS edits, any_value(shops) AS common_retailers
FROM c JOIN n p ON p.m = x JOIN k ON k.a = p.n JOIN n q ON q.m = y AND q.n = k.b
GROUP BY x, y
"""
