"""Helpers shared by the corpus operators: stored intermediates and storage-order totals.

Several operators read their input more than once and refer to rows by the place where they are
stored, so the input must be a stored Parquet table. Any other plan should be written first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from drawlake.session import new_work_dir

PIECE_ROWS = 1024  # consecutive rows of a file that are summed together
BITMAP_ROWS = 32_768  # consecutive rows of a file that one bitmap covers, the size Spark's bitmaps have
FEW_BITMAPS = 10_000  # bitmaps that are broadcast, some 4 KB each


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh folder every executor can reach and read it back.

    This cuts the lineage, so a lost executor costs a read and no recomputation, and tells the
    planner the true size, so that only a small table is ever broadcast.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def tasks_for(spark: SparkSession, amount: int, per_task: int) -> int:
    """How many tasks to deal ``amount`` rows or bytes to, so that none gets much over ``per_task``;
    the session's number of shuffle partitions at least."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-amount // per_task))


def packed(docs: DataFrame, **more: Column) -> DataFrame:
    """The whole input row as one column ``doc`` beside ``more``.

    Working columns then cannot clash with columns of the input, whatever their names.
    """
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                       *[c.alias(n) for n, c in more.items()])


def unpacked(df: DataFrame, docs: DataFrame, **more: Column) -> DataFrame:
    """The input columns again, with ``more`` added; an input column of such a name gives way."""
    kept = [F.col("doc").getField(c).alias(c) for c in docs.columns if c not in more]
    return df.select(*kept, *[c.alias(n) for n, c in more.items()])


def place_of(docs: DataFrame) -> Column:
    """Where a row of a stored table lies: (``file``, ``at``), its file and its number in the file.

    Unlike partition and row numbers of a scan, this stays the same however Spark splits the
    files, which can change between two scans as executors come and go.
    """
    stored_at = docs.metadataColumn("_metadata")
    return F.struct(stored_at["file_path"].alias("file"), stored_at["row_index"].alias("at"))


def join_places(rows: DataFrame, places: DataFrame, how: str = "inner") -> DataFrame:
    """Join ``rows`` to the stored table ``places`` on their column ``row`` (see ``place_of``).

    Places are distinct; their other columns should take few values, as a set of rules does. Places are
    packed into bitmaps, one bit for each row of a file, and broadcast, so that no text moves: a
    billion rows take some 125 MB. Beyond ``FEW_BITMAPS`` bitmaps the places themselves are joined by a hash
    table in each task, which shuffles the texts but does not sort them.
    """
    more = [c for c in places.columns if c != "row"]
    part = F.floor(F.col("row.at") / BITMAP_ROWS)
    # Places are dealt by file before they are packed, so that no half-empty bitmaps are shuffled.
    bitmaps = stored(places.select(F.col("row.file").alias("_file"), part.alias("_part"),
                                   (F.col("row.at") % BITMAP_ROWS).alias("_bit"), *more)
                     .repartition("_file", "_part").groupBy("_file", "_part", *more)
                     .agg(F.bitmap_construct_agg("_bit").alias("_bits")), "place-bitmaps")
    if bitmaps.count() > FEW_BITMAPS:
        return rows.join(places.hint("shuffle_hash"), "row", how)
    bit = F.col("row.at") % BITMAP_ROWS
    byte = F.conv(F.hex(F.substring("_bits", (bit / 8).cast("int") + 1, 1)), 16, 10).cast("int")
    named = ((F.col("row.file") == F.col("_file")) & (part == F.col("_part"))
             & (F.getbit(byte, (bit % 8).cast("int")) == 1))
    return rows.join(F.broadcast(bitmaps), named, how).drop("_file", "_part", "_bits")


def in_storage_order(docs: DataFrame, size: Column, group: Column) -> DataFrame:
    """Running size and row count of every row within its group, in storage order.

    Returns ``doc, row, grp, size, start, nth``: ``row`` is the row's place (see ``place_of``),
    ``start`` the total size and ``nth`` the number of the group's rows stored before this one.
    Storage order is file name, then place in the file. Rows are summed per piece of
    ``PIECE_ROWS`` rows; only the totals of the pieces are ordered as a whole, so no task sees
    more of a group than one piece.
    """
    rows = packed(docs, row=place_of(docs), grp=group, size=size).withColumns({
        "file": F.col("row.file"), "piece": F.floor(F.col("row.at") / PIECE_ROWS)})
    totals = stored(rows.groupBy("file", "piece", "grp").agg(
        F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")), "piece-totals")
    before = (Window.partitionBy("grp").orderBy("file", "piece")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = stored(totals.select(
        F.col("file").alias("_file"), F.col("piece").alias("_piece"), F.col("grp").alias("_grp"),
        F.coalesce(F.sum("size").over(before), F.lit(0)).alias("size_before"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n_before")), "piece-offsets")
    here = (Window.partitionBy("file", "piece", "grp").orderBy("row.at")
            .rowsBetween(Window.unboundedPreceding, 0))
    running = rows.withColumns({
        "sum_here": F.sum("size").over(here), "n_here": F.count(F.lit(1)).over(here)})
    joined = running.join(offsets, (F.col("file") == F.col("_file")) & (F.col("piece") == F.col("_piece"))
                          & F.col("grp").eqNullSafe(F.col("_grp")))
    return joined.select("doc", "row", "grp", "size",
                         (F.col("size_before") + F.col("sum_here") - F.col("size")).alias("start"),
                         (F.col("n_before") + F.col("n_here") - 1).alias("nth"))
