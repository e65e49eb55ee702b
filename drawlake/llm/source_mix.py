"""Interleaves the sources of a corpus so that every stretch keeps the target weights."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drawlake.llm.sharding import stored_size
from drawlake.llm.tables import in_storage_order, stored, tasks_for, unpacked

BLOCK_BYTES = 1 << 16
FILE_BYTES = 1 << 27  # of text in one file of a mixed corpus
CYCLE_SLOTS = 1000  # about as many, if weights follow the sizes of the sources

#: One cycle of a schedule, from ``n``, the blocks that each source has in it. With ``total``
#: slots, a source's k-th block is released at floor((k - 1) * total / n) and due at
#: ceil(k * total / n); each slot goes to the released block that is due first.
_CYCLE = """
aggregate(
  sequence(0, total - 1),
  struct(transform(n, x -> 0L) AS done, cast(array() AS array<int>) AS turns),
  (state, slot) -> element_at(transform(
    array(array_min(filter(
      transform(n, (x, i) -> IF(state.done[i] < x AND (state.done[i] * total) DIV x <= slot,
        struct(((state.done[i] + 1) * total + x - 1) DIV x AS due, i AS source), NULL)),
      block -> block IS NOT NULL))),
    next -> struct(transform(state.done, (d, i) -> IF(i = next.source, d + 1, d)) AS done,
                   concat(state.turns, array(next.source)) AS turns)), 1),
  state -> state.turns)
"""


def _schedule(blocks: DataFrame, weight: Column) -> DataFrame:
    """The slots of all blocks from (``source``, ``blocks``), one row a source.

    A cycle gives each source as many blocks as its weight. It is the same from one cycle to the
    next until a source runs out, so only the cycles in which that happens need a schedule of
    their own. Returns (``source``, ``nth``, ``weight``, ``from_cycle``, ``to_cycle``,
    ``cycle_slots``, ``slot``): in cycle c, from ``from_cycle`` up to ``to_cycle``, the source's
    ``nth`` block has slot ``slot`` + (c - ``from_cycle``) * ``cycle_slots``.
    """
    sources = blocks.withColumn("weight", weight).agg(
        F.array_sort(F.collect_list(F.struct("source", "blocks", "weight"))).alias("s"))
    cuts = F.expr("""array_sort(array_distinct(concat(array(0L), flatten(transform(s, x ->
        array(x.blocks DIV x.weight, (x.blocks + x.weight - 1) DIV x.weight))))))""")
    cycles = (sources.withColumn("cuts", cuts)
              .select("s", "cuts", F.posexplode("cuts").alias("i", "from_cycle"))
              .where(F.col("i") < F.size("cuts") - 1)
              .withColumn("to_cycle", F.expr("cuts[i + 1]"))
              .withColumn("n", F.expr("""transform(s, x ->
                  least(x.weight, greatest(0L, x.blocks - from_cycle * x.weight)))"""))
              .withColumn("total", F.expr("aggregate(n, 0L, (a, x) -> a + x)"))
              .withColumn("before", F.coalesce(F.sum(F.expr("(to_cycle - from_cycle) * total")).over(
                  Window.orderBy("from_cycle").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))
    turns = (cycles.withColumn("turns", F.expr(_CYCLE))
             .select("s", "from_cycle", "to_cycle", "total", "before", F.posexplode("turns").alias("at", "k"))
             .select(F.expr("s[k].source").alias("source"), F.expr("s[k].weight").alias("weight"),
                     "from_cycle", "to_cycle", F.col("total").alias("cycle_slots"),
                     (F.col("before") + F.col("at")).alias("slot")))
    nth = F.row_number().over(Window.partitionBy("source", "from_cycle").orderBy("slot")) - 1
    return turns.withColumn("nth", nth)


def mix_slots(docs: DataFrame, weights: Mapping[str, int] | None = None, source: str = "source",
              text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Deal every row of a stored table a ``slot`` so that the slots interleave the sources.

    Each source is cut, in storage order, into blocks of ``block_bytes``. In a cycle of as many
    slots as the weights add up to, a source gets as many blocks as its weight, earliest deadline first among the released blocks. In any run of slots
    from the start, a source is then less than one block away from its share, as long as
    no source has run out; the others then share the slots by their weights. Nothing is
    dropped or repeated.

    A source that ``weights`` doesn't name has weight one. Without ``weights``, each has its share of all
    blocks, in thousandths and one at least, so that all sources last almost to the end.

    Returns ``doc`` (the row), ``source``, ``block``, ``slot`` and ``row`` (the order within a
    slot). A NULL source counts as the source named ''; NULL and empty texts take one byte; a text
    larger than a block takes the slot in which it begins and leaves the next ones of its source
    empty. Sources are few: the schedule has a row for each block of a cycle.
    """
    named = F.coalesce(F.col(f"`{source}`").cast("string"), F.lit(""))
    placed = in_storage_order(docs, stored_size(F.col(f"`{text}`")), named).select(
        "doc", F.col("grp").alias("source"), F.col("nth").alias("row"),
        F.floor(F.col("start") / block_bytes).alias("block"))
    sizes = stored(docs.groupBy(named.alias("source")).agg(
        F.sum(stored_size(F.col(f"`{text}`"))).alias("size")), "source-sizes")
    blocks = sizes.select("source", F.ceil(F.col("size") / block_bytes).alias("blocks"))
    weight = F.lit(1) if weights else F.greatest(F.lit(1), F.round(
        CYCLE_SLOTS * F.col("blocks") / blocks.agg(F.sum("blocks")).scalar()))
    for name, share in (weights or {}).items():
        weight = F.when(F.col("source") == name, F.lit(share)).otherwise(weight)
    plan = stored(_schedule(blocks, weight.cast("long")), "mix-schedule").withColumnRenamed("source", "_source")
    cycle = F.floor(F.col("block") / F.col("weight"))
    return placed.join(plan, (F.col("source") == F.col("_source"))
                       & (F.col("block") % F.col("weight") == F.col("nth"))
                       & (cycle >= F.col("from_cycle")) & (cycle < F.col("to_cycle"))).select(
        "doc", "source", "block", "row",
        (F.col("slot") + (cycle - F.col("from_cycle")) * F.col("cycle_slots")).alias("slot"))


def mixed(docs: DataFrame, weights: Mapping[str, int] | None = None, source: str = "source",
          text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The rows of ``docs``, unchanged, stored in the order of their slots (see ``mix_slots``).

    Written out, the files hold consecutive runs of slots in the order of their names, so any
    stretch read in storage order has the target weights.
    """
    spark = docs.sparkSession
    total = docs.agg(F.sum(stored_size(F.col(f"`{text}`"))).alias("n")).first()["n"] or 0
    slots = total // block_bytes + 1 + docs.select(f"`{source}`").distinct().count()
    files = max(1, min(slots, tasks_for(spark, total, FILE_BYTES)))
    placed = mix_slots(docs, weights, source, text, block_bytes)
    part = F.least(F.lit(files - 1), F.floor(F.col("slot") * files / slots)).cast("int")
    return unpacked(placed.repartitionById(files, part).sortWithinPartitions("slot", "row"), docs)
