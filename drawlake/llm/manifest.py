"""Merkle manifest of a dataset: one digest for all of it, and a short proof for every row.

Rows are the leaves of one tree per group (such as a language), and the group roots are the leaves
of a tree above them. Every node carries the interval of leaf ranks that it covers. Eight intervals
of one level make up their parent's, so a node finds its parent by its bucket on the level above,
and its siblings are what the parent's interval holds outside its own.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drawlake.llm.tables import place_of, stored, tasks_for

FANOUT_BITS = 3  # eight children to a node
ROWS_PER_TASK = 1 << 20

STEPS = "array<struct<before:string,after:string>>"
CHILDREN = "array<struct<lo:bigint,hi:bigint,digest:string>>"


def digest_of(*columns: str | Column) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and the value; NULL as ``-``."""
    parts = []
    for column in columns:
        value = (F.col(f"`{column}`") if isinstance(column, str) else column).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def fold(leaf: Column, steps: Column) -> Column:
    """The root that follows from a leaf and the siblings on its way up."""
    return F.aggregate(steps, leaf, lambda own, s: F.sha2(F.concat(s["before"], own, s["after"]), 256))


def proof_digest(steps: Column) -> Column:
    """Digest of all siblings on a leaf's way up, level by level, left to right."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s["before"], s["after"])), ""), 256)


@dataclass(frozen=True)
class Manifest:
    """``leaves``: ``key, digest, grp, lo``, one per row. ``runs``: for each run of sibling leaves
    ``grp, lo, children``, the ``steps`` from the run's own node up to the root, and ``subroot``.
    ``root`` is that of the whole dataset, NULL for an empty one."""
    leaves: DataFrame
    runs: DataFrame
    root: str | None


def _ranked(rows: DataFrame, group: str, order: list[str], rank: str) -> DataFrame:
    """``rows`` with their place among the rows of their group, from 0, however large a group is.

    The rows are written in order; a row's place is then its number in its file, less where its
    group begins in that file, plus what earlier files hold of the group.
    """
    keys = [F.col(c).asc_nulls_first() for c in (group, *order)]
    tasks = tasks_for(rows.sparkSession, rows.count(), ROWS_PER_TASK)
    ordered = stored(rows.repartitionByRange(tasks, *keys).sortWithinPartitions(*keys), "manifest-order")
    place = place_of(ordered)
    numbered = ordered.select("*", place["file"].alias("_file"), place["at"].alias("_at"))
    earlier = Window.partitionBy("_group").orderBy("_in").rowsBetween(Window.unboundedPreceding, -1)
    begins = numbered.groupBy(F.col("_file").alias("_in"), F.col(group).alias("_group")).agg(
        F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n")).select(
        "_in", "_group", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return numbered.join(begins, (F.col("_file") == F.col("_in")) & F.col(group).eqNullSafe(F.col("_group"))
                         ).select(*rows.columns, (F.col("_at") - F.col("_first") + F.col("_before")).alias(rank))


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The inner nodes ``grp, lo, hi, children, digest`` of every level above ``leaves``.

    ``children`` are the nodes ``lo, hi, digest`` just below, from left to right. A group has
    levels until one node is left of it.
    """
    nodes = leaves.select("grp", "lo", (F.col("lo") + 1).alias("hi"), "digest", "n")
    most = leaves.agg(F.max("n")).first()[0] or 0
    found: list[DataFrame] = []
    while 1 << FANOUT_BITS * len(found) < most:
        width = FANOUT_BITS * len(found)
        above = nodes.where(F.col("n") > 1 << width).groupBy(
            "grp", F.shiftright("lo", width + FANOUT_BITS).alias("bucket")).agg(
            F.array_sort(F.collect_list(F.struct("lo", "hi", "digest"))).alias("children"), F.max("n").alias("n"))
        nodes = stored(above.select(
            "grp", F.col("children")[0]["lo"].alias("lo"), F.element_at("children", -1)["hi"].alias("hi"),
            "children", F.sha2(F.array_join("children.digest", ""), 256).alias("digest"), "n"), "manifest-level")
        found.append(nodes)
    return found


def _step(children: Column, lo: Column, hi: Column) -> Column:
    """What the parent's interval holds before and after a node's own, as digests."""
    def joined(side) -> Column:
        return F.array_join(F.transform(F.filter(children, side), lambda c: c["digest"]), "")
    return F.array(F.struct(joined(lambda c: c["hi"] <= lo).alias("before"),
                            joined(lambda c: c["lo"] >= hi).alias("after")))


def _ways_up(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """``grp, lo, children, steps, subroot`` for the lowest inner nodes, from the top level down.

    ``tops`` has the ``steps`` from each group's top node (``grp, subroot``) up to the root.
    """
    above = None
    for height in range(len(levels), 0, -1):
        width = FANOUT_BITS * (height + 1)
        nodes = levels[height - 1].withColumn("bucket", F.shiftright("lo", width))
        # The group's top node is the one that covers all its leaves.
        here = (nodes.where(F.col("hi") - F.col("lo") == F.col("n")).join(tops, "grp")
                .select("grp", "lo", "children", "steps", "subroot"))
        if above is not None:
            parents = above.select("grp", F.shiftright("lo", width).alias("bucket"), F.col("children").alias("around"),
                                   F.col("steps").alias("further"), "subroot")
            here = here.unionByName(nodes.join(parents, ["grp", "bucket"]).select(
                "grp", "lo", "children", F.concat(_step(F.col("around"), F.col("lo"), F.col("hi")), "further")
                .alias("steps"), "subroot"))
        above = stored(here, "manifest-ways")
    return above


def _sized(leaves: DataFrame) -> DataFrame:
    sizes = leaves.groupBy("grp").agg(F.count(F.lit(1)).alias("n"))
    return stored(leaves.join(sizes, "grp"), "manifest-leaves")


def build_manifest(docs: DataFrame, key: str = "doc_id", group: str = "lang",
                   columns: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text")) -> Manifest:
    """The Merkle manifest of ``docs`` over ``columns``.

    The rows of a group ascend by ``key`` and eight consecutive nodes have one parent; the last ones
    may be fewer. Groups ascend by ``group`` and are joined likewise. A NULL group is a group of its
    own and comes first, as does a NULL key; rows with the same key ascend by digest, so repeated
    rows are leaves of their own. Other columns don't count.
    """
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{group}`").alias("grp_name"),
                       digest_of(*columns).alias("digest"))
    ranked = stored(_ranked(rows, "grp_name", ["key", "digest"], "lo"), "manifest-leaves")
    names = ranked.select("grp_name").distinct().withColumn("all", F.lit(0))
    groups = stored(_ranked(names, "all", ["grp_name"], "grp").drop("all"), "manifest-groups")
    leaves = _sized(ranked.join(groups, ranked["grp_name"].eqNullSafe(groups["grp_name"]))
                    .select("key", "digest", "grp", "lo"))
    levels = _levels(leaves)
    single = leaves.where("n = 1").select("grp", "digest")
    subroots = single
    for nodes in levels:
        subroots = subroots.unionByName(nodes.where("hi - lo = n").select("grp", "digest"))

    tops = _sized(subroots.select(F.lit(0).alias("grp"), F.col("grp").alias("lo"), "digest"))
    upper = _levels(tops)
    top = (upper[-1] if upper else tops).select("digest").first()
    root = top[0] if top else None
    none = F.array().cast(STEPS)
    if upper:
        ways = _ways_up(upper, docs.sparkSession.range(1).select(
            F.col("id").cast("int").alias("grp"), none.alias("steps"), F.lit(root).alias("subroot")))
        ways = ways.select(F.explode("children").alias("c"), "children", "steps").select(
            F.col("c.lo").alias("grp"), F.col("c.digest").alias("subroot"),
            F.concat(_step(F.col("children"), F.col("c.lo"), F.col("c.hi")), "steps").alias("steps"))
    else:
        ways = tops.select(F.col("lo").alias("grp"), F.col("digest").alias("subroot"), none.alias("steps"))
    ways = stored(ways, "manifest-groups")
    # A group of a single row has no inner node, so its leaf has no siblings to hash with.
    lone = leaves.where("n = 1").join(ways, "grp").select(
        "grp", "lo", F.lit(None).cast(CHILDREN).alias("children"), "steps", "subroot")
    runs = lone if not levels else lone.unionByName(_ways_up(levels, ways))
    return Manifest(leaves.select("key", "digest", "grp", "lo"), stored(runs, "manifest-runs"), root)


def prove(manifest: Manifest, leaves: DataFrame | None = None) -> DataFrame:
    """``leaves`` (those of the manifest) with their ``subroot`` and ``steps`` up to the root."""
    leaves = manifest.leaves if leaves is None else leaves
    found = leaves.withColumn("bucket", F.shiftright("lo", FANOUT_BITS)).join(
        manifest.runs.select("grp", F.shiftright("lo", FANOUT_BITS).alias("bucket"), "children", "steps", "subroot"),
        ["grp", "bucket"])
    own = F.when(F.col("children").isNotNull(), _step(F.col("children"), F.col("lo"), F.col("lo") + 1))
    return found.select(*leaves.columns, "subroot",
                        F.concat(F.coalesce(own, F.array().cast(STEPS)), "steps").alias("steps"))


def verify(manifest: Manifest, docs: DataFrame, key: str = "doc_id",
           columns: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text")) -> DataFrame:
    """Check the rows that ``docs`` has now against the manifest; one row per leaf.

    Returns ``key, leaf, subroot, root, proof_sha256, folded_root, verified``. A leaf holds if a row
    with its key and content is still there. Otherwise ``folded_root`` follows from the smallest
    digest among the rows that have its key now, NULL if there are none. Rows with a new key don't appear.
    """
    current = docs.select(F.col(f"`{key}`").alias("_key"), digest_of(*columns).alias("now")).distinct()
    current = stored(current, "current-digests")
    leaves = manifest.leaves
    gone = leaves.join(current, F.col("key").eqNullSafe(F.col("_key")) & (F.col("digest") == F.col("now")), "left_anti")
    changed = current.groupBy("_key").agg(F.min("now").alias("now"))
    gone = stored(gone.join(changed, F.col("key").eqNullSafe(F.col("_key")), "left").select(
        F.col("grp").alias("_grp"), F.col("lo").alias("_lo"), F.lit(True).alias("_gone"), "now"), "changed-leaves")
    seen = leaves.join(gone, (F.col("grp") == F.col("_grp")) & (F.col("lo") == F.col("_lo")), "left").select(
        *leaves.columns, F.when(F.col("_gone"), F.col("now")).otherwise(F.col("digest")).alias("now"))
    folded = prove(manifest, seen).withColumn("folded_root", fold(F.col("now"), F.col("steps")))
    root = F.lit(manifest.root)
    return folded.select(
        F.col("key").alias(key), F.col("digest").alias("leaf"), "subroot", root.alias("root"),
        proof_digest(F.col("steps")).alias("proof_sha256"), "folded_root",
        F.coalesce(F.col("folded_root") == root, F.lit(False)).alias("verified"))
