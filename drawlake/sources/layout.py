"""Clustered file layout: rows close in the clustering columns share files.

One column: a range partition on it, then a sort inside each file. Several columns: the
leading bytes of each value's text are read as an order-preserving number, the bits of these
numbers are interleaved into a Z-order value, and the table is range-partitioned and sorted on
it and then on the columns themselves, so that equal values stay together however many files
there are. Min/max statistics of the Parquet files then let a filter on any clustering
column skip most files. No extra pass over the data is needed to build the key; the range
partitioner's own sample balances the file sizes.

Range partitioning without a fixed partition count lets adaptive execution size the files
(merging small ones), so the rewrite also compacts. A row hash breaks ties between equal values,
so one very common value is split over several files instead of one huge one. On the way to
their files, identifiers in UUID form take 16 bytes instead of 36 characters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bits of the Z-order value, shared by the columns.
ZORDER_BITS = 60

_UUID = r"\A[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}\z"


def order_prefix(c: str, bits: int) -> Column:
    """The top ``bits`` bits of a value's UTF-8 text, preserving binary order (NULL -> 0)."""
    digits = (bits + 3) // 4
    hexed = F.rpad(F.substring(F.hex(F.col(c).cast("string")), 1, digits), digits, "0")
    return F.coalesce(F.conv(hexed, 16, 10).cast("bigint"), F.lit(0).cast("bigint"))


def zorder_value(cols: Sequence[str]) -> Column:
    """Interleave the bits of each column's order prefix, most significant first."""
    bits = ZORDER_BITS // len(cols) // 4 * 4
    prefixes = [order_prefix(c, bits) for c in cols]
    width = len(prefixes)
    z = F.lit(0).cast("bigint")
    for bit in range(bits):
        for pos, p in enumerate(prefixes):
            one = F.shiftright(p, bit).bitwiseAND(F.lit(1)).cast("bigint")
            z = z.bitwiseOR(F.shiftleft(one, bit * width + (width - 1 - pos)))
    return z


def short_id(c: Column) -> Column:
    """The 16 bytes of a lower-case UUID; any other text as it is with 17 bytes added, so that
    the length tells them apart."""
    return F.when(c.rlike(_UUID), F.unhex(F.translate(c, "-", ""))).otherwise(
        F.concat(c.cast("binary"), F.lit(bytes(17))))


def full_id(c: Column) -> Column:
    """The text that ``short_id`` shortened."""
    digits = F.lower(F.hex(c))
    uuid = F.concat_ws("-", *[F.substring(digits, at, n) for at, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))])
    return F.when(F.octet_length(c) == 16, uuid).otherwise(
        F.substring(c, F.lit(1), F.octet_length(c) - 17).cast("string"))


def dealt_by_range(df: DataFrame, cols: Sequence[str], tie: bool = False) -> DataFrame:
    """``df`` with each task holding one range of ``cols``, NULL first; rows and schema unchanged.

    With ``tie``, a hash of the whole row lets a common value spread over several tasks.
    """
    # Without a tie the columns stay as they are, so that Spark knows that each value is in one task.
    ids = {name for name, kind in df.dtypes if kind == "string" and (tie or name not in cols)
           and (name == "id" or name.endswith("_id"))}
    short = df.select(*[short_id(F.col(c)).alias(c) if c in ids else F.col(c) for c in df.columns])
    order = [(full_id(F.col(c)) if c in ids else F.col(c)).asc_nulls_first() for c in cols]
    if tie:
        order.append(F.xxhash64(*[F.col(c) for c in short.columns]).asc())
    return short.repartitionByRange(*order).select(
        *[full_id(F.col(c)).alias(c) if c in ids else F.col(c) for c in df.columns])


def clustered(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``df`` laid out for writing clustered on ``cols``; rows and schema unchanged.

    A hash of the whole row breaks ties in the range key, so a value that holds a large
    share of the rows (one hot retailer) is spread over several files, each still holding a
    narrow range of the clustering columns.
    """
    cols = list(cols)
    if len(cols) == 1:
        return dealt_by_range(df, cols, tie=True).sortWithinPartitions(cols[0])
    keyed = df.select("*", zorder_value(cols).alias("_zorder"))
    order = ["_zorder", *cols]
    return dealt_by_range(keyed, order, tie=True).sortWithinPartitions(*order).drop("_zorder")
