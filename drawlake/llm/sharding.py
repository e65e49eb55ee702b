"""Contiguous shards of nearly equal byte size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drawlake.llm.tables import in_storage_order, packed, place_of, stored, unpacked


def stored_size(text: Column) -> Column:
    """UTF-8 bytes of a text plus one for its separator; a NULL text has no bytes."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def assign_shards(docs: DataFrame, shards: int, text: str = "text") -> DataFrame:
    """Cut a stored table into ``shards`` contiguous runs of nearly equal bytes.

    Adds ``size`` (see ``stored_size``), ``shard`` (0 to ``shards`` - 1) and ``slot`` (the row's
    place in its shard, from 0 without gaps); input columns of these names are replaced. The
    byte position of every row is a prefix sum over the whole table, built from totals per
    stored piece; a row goes to the shard in which the middle of its bytes falls, so a shard
    misses its target by one text at most. The texts themselves are never shuffled: rows find
    their shard by file and row number in a small table of runs.

    Rows with NULL or empty text count one byte. Repeated rows are placed one by one. A text
    larger than a shard's target leaves neighbouring shards small or empty. An empty table
    gives an empty result. ``docs`` must be a stored table, since it is read more than once.
    """
    sizes = docs.select(stored_size(F.col(f"`{text}`")).alias("size"))
    places = in_storage_order(sizes, F.col("size"), F.lit(0)).drop("doc")
    total = places.agg(F.max(F.col("start") + F.col("size")))
    middle = F.col("start") + F.col("size") / 2
    runs = stored(
        places.withColumn("shard", F.least(F.lit(shards - 1), F.floor(
            middle * shards / total.scalar()).cast("int")))
        .groupBy("row.file", (F.col("nth") - F.col("row.at")).alias("shift"), "shard")
        .agg(F.min("row.at").alias("first_row"), F.max("row.at").alias("last_row")), "shard-runs")
    first = runs.groupBy("shard").agg(F.min(F.col("first_row") + F.col("shift")).alias("first_nth"))
    runs = stored(runs.join(first, "shard").select(
        "file", "shard", "first_row", "last_row",
        (F.col("shift") - F.col("first_nth")).alias("shift")), "shard-slots")
    rows = packed(docs, row=place_of(docs))
    placed = rows.join(runs, (F.col("row.file") == F.col("file"))
                       & F.col("row.at").between(F.col("first_row"), F.col("last_row")))
    return unpacked(placed, docs, size=stored_size(F.col("doc").getField(text)),
                    shard=F.col("shard"), slot=F.col("row.at") + F.col("shift"))
