"""Near-duplicate texts by SimHash fingerprints and a binary trie self-join."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drawlake.llm.tables import join_places, packed, place_of, stored, tasks_for, unpacked
from drawlake.operators.components import connected_components
from drawlake.operators.joins import frequent_keys, join_lookup

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
BITS = 64
CHUNK = 1 << 16
FRONTIER = 1 << 19
KEYS_PER_TASK = 1 << 22


def _fingerprint(text: bytes, words: int) -> bytes:
    tokens = text.lower().split()  # bytes: ASCII letters and ASCII white space only
    if not tokens:
        return bytes(8)
    if len(tokens) < words:
        return xxhash.xxh64_digest(b" ".join(tokens), SEED)
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words))))
    digests = np.frombuffer(b"".join(map(xxhash.xxh64_digest, shingles, repeat(SEED))), np.uint8)
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(digests), 8 * CHUNK):
        counts += np.unpackbits(digests[at:at + 8 * CHUNK]).reshape(-1, BITS).sum(axis=0, dtype=np.uint32)
    return np.packbits(2 * counts > len(digests) // 8).tobytes()


def fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """The 64-bit SimHash of a whole text, as a long.

    A-Z are lower-cased; words are runs of characters other than ASCII white space. Each run of
    ``words`` words, repeats included, is hashed with XXH64; a bit is set if it is set in over
    half of the hashes. A text of fewer words is hashed as one run. NULL, empty and blank texts
    have fingerprint zero.
    """
    def of(texts: pa.Array) -> pa.Array:
        values = texts.cast(pa.binary())
        found = b"".join(_fingerprint(v.as_py() or b"", words) for v in values)
        return pa.array(np.frombuffer(found, ">u8").astype(np.uint64).view(np.int64), pa.int64())

    return F.arrow_udf(of, "bigint")(text.cast("string"))


def _joined(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``labels`` with the classes of each pair united under the smaller label."""
    while True:
        left, right = labels[a], labels[b]
        apart = left != right
        if not apart.any():
            return labels
        a, b = a[apart], b[apart]
        parent = np.arange(len(labels))
        np.minimum.at(parent, np.maximum(left, right)[apart], np.minimum(left, right)[apart])
        while True:
            above = parent[parent]
            if np.array_equal(above, parent):
                break
            parent = above
        labels = parent[labels]


def linked_classes(keys: np.ndarray, max_bits: int, skip: int) -> np.ndarray:
    """Classes of sorted, distinct 64-bit keys linked within ``max_bits`` differing bits.

    Only keys that agree in their first ``skip`` bits are compared. The keys are the leaves of a
    binary trie, a node being a range of them. Pairs of nodes descend together, one bit at a time,
    and carry the number of bits in which they differ so far; a pair is dropped once that exceeds
    ``max_bits``, or once all its leaves are in one class, which keeps a dense group of near
    copies from costing the square of its size. Returns each key's class as its smallest index.
    """
    labels = np.arange(len(keys))
    if len(keys) < 2:
        return labels
    top = keys >> np.uint64(BITS - skip) if skip else np.zeros(len(keys), np.uint64)
    starts = np.flatnonzero(np.concatenate([[True], top[1:] != top[:-1]]))
    ends = np.append(starts[1:], len(keys))
    wide = ends - starts > 1
    nodes = np.stack([starts, ends, starts, ends], axis=1)[wide]
    stack = [(skip, nodes, np.zeros(len(nodes), np.int64))]
    while stack:
        depth, nodes, errors = stack.pop()
        if len(nodes) > FRONTIER:
            half = len(nodes) // 2
            stack += [(depth, nodes[half:], errors[half:]), (depth, nodes[:half], errors[:half])]
            continue
        runs = np.cumsum(np.concatenate([[0], labels[1:] != labels[:-1]]))
        a, a_end, b, b_end = nodes.T
        open_ = ~((runs[a] == runs[a_end - 1]) & (runs[b] == runs[b_end - 1]) & (labels[a] == labels[b]))
        nodes, errors = nodes[open_], errors[open_]
        a, a_end, b, b_end = nodes.T
        leaves = (a_end - a == 1) & (b_end - b == 1)
        near = leaves & (np.bitwise_count(keys[a] ^ keys[b]) <= max_bits)
        labels = _joined(labels, a[near], b[near])
        nodes, errors = nodes[~leaves], errors[~leaves]
        if not len(nodes):
            continue
        a, a_end, b, b_end = nodes.T
        bit = np.uint64(1) << np.uint64(BITS - 1 - depth)
        below = ~(bit | (bit - np.uint64(1)))
        a_mid = np.clip(np.searchsorted(keys, keys[a] & below | bit), a, a_end)
        b_mid = np.clip(np.searchsorted(keys, keys[b] & below | bit), b, b_end)
        same = a == b
        pairs = np.concatenate([
            np.stack([a, a_mid, b, b_mid], 1), np.stack([a_mid, a_end, b_mid, b_end], 1),
            np.stack([a, a_mid, b_mid, b_end], 1), np.stack([a_mid, a_end, b, b_mid], 1)[~same]])
        errors = np.concatenate([errors, errors, errors + 1, errors[~same] + 1])
        alive = ((errors <= max_bits) & (pairs[:, 0] < pairs[:, 1]) & (pairs[:, 2] < pairs[:, 3])
                 & ~((pairs[:, 0] == pairs[:, 2]) & (pairs[:, 1] - pairs[:, 0] == 1)))
        if alive.any():
            stack.append((depth + 1, pairs[alive], errors[alive]))
    return labels


def near_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (``fp``, ``via``) that connect all fingerprints within ``max_bits`` of each other.

    Fingerprints that differ in at most ``max_bits`` bits agree in one of ``max_bits`` + 1 blocks
    of bits. Each block in turn is rotated to the front and deals the distinct fingerprints to
    tasks; a task joins the trie of its fingerprints with itself below that block. A class
    found there is given as one link per member to its smallest one, so the links grow with
    the members, not with their pairs. Fingerprints without a neighbour have no row.
    """
    block = BITS // (max_bits + 1)
    turns = [i * block for i in range(max_bits + 1)]
    turned = fingerprints.select(F.explode(F.array(*[
        F.struct(F.lit(t).alias("turn"), (F.shiftleft("fp", t).bitwiseOR(
            F.shiftrightunsigned("fp", BITS - t) if t else F.lit(0).cast("long"))).alias("key"))
        for t in turns])).alias("k")).select("k.*")
    tasks = tasks_for(fingerprints.sparkSession, len(turns) * fingerprints.count(), KEYS_PER_TASK)
    dealt = turned.repartition(tasks, "turn", F.shiftrightunsigned("key", BITS - block))

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(batches)
        if not rows:
            return
        table = pa.Table.from_batches(rows)
        turn = table["turn"].to_numpy()
        keys = table["key"].to_numpy().view(np.uint64)
        for t in turns:
            own = np.unique(keys[turn == t])
            labels = linked_classes(own, max_bits, block)
            member = np.bincount(labels, minlength=len(own))[labels] > 1
            back = own >> np.uint64(t) | own << np.uint64(BITS - t) if t else own
            yield pa.RecordBatch.from_arrays(
                [pa.array(back[member].view(np.int64)), pa.array(back[labels[member]].view(np.int64))],
                names=["fp", "via"])

    return dealt.mapInArrow(links, "fp bigint, via bigint")


def near_duplicate_classes(rows: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """The class of every fingerprint: (``fp``, ``class``, ``first``), one row per ``fp``.

    ``rows`` is a stored table with columns ``fp`` and ``id``. Two fingerprints are in one class
    if a chain of links of at most ``max_bits`` differing bits joins them; ``class`` is one of
    its fingerprints and ``first`` the smallest ``id`` (NULL ids aside) in it.
    """
    distinct = stored(rows.groupBy("fp").agg(F.min("id").alias("first")), "fingerprints")
    links = stored(near_links(distinct, max_bits), "fingerprint-links")
    classes = connected_components(links, "fp", "via").withColumnRenamed("component", "class")
    linked = stored(distinct.join(classes, "fp"), "linked-fingerprints")
    firsts = linked.groupBy("class").agg(F.min("first").alias("first_in_class"))
    found = join_lookup(linked.select("fp", "class"), firsts, "class", frequent_keys(linked, "class"))
    return stored(distinct.join(found, "fp", "left").select(
        "fp", F.coalesce("class", "fp").alias("class"),
        F.when(F.col("class").isNull(), F.col("first")).otherwise(F.col("first_in_class")).alias("first")),
        "fingerprint-classes")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(``key``, ``fingerprint``, ``component_id``) for every row of ``docs``.

    ``component_id`` is the smallest key reachable over links of at most ``max_bits`` differing
    bits, the row's own included. Rows without words share fingerprint zero and are linked like
    any others. A NULL key never names a component; repeated rows stay. Other columns are ignored.
    """
    rows = stored(docs.select(F.col(f"`{key}`").alias("id"), fingerprint(F.col(f"`{text}`"), words)
                              .alias("fp")), "document-fingerprints")
    classes = near_duplicate_classes(rows, max_bits)
    return join_lookup(rows, classes, "fp", frequent_keys(rows, "fp")).select(
        F.col("id").alias(key), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("first").alias("component_id"))


def keep_one_each(docs: DataFrame, key: str = "doc_id", text: str = "text",
                  words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of every class of near duplicates, unchanged: the one with the smallest key.

    Ties, as between repeated rows, go to the row stored first; a NULL key comes last. ``docs``
    must be a stored table, since rows are found again by their place in it.
    """
    row = place_of(docs)
    rows = stored(docs.select(F.col(f"`{key}`").alias("id"), row.alias("row"),
                              fingerprint(F.col(f"`{text}`"), words).alias("fp")), "document-fingerprints")
    classes = near_duplicate_classes(rows, max_bits).select("fp", "class")
    order = F.struct(F.col("id").isNull(), "id", "row")
    kept = (join_lookup(rows, classes, "fp", frequent_keys(rows, "fp"))
            .groupBy("class").agg(F.min(order)["row"].alias("row")))
    dropped = stored(rows.select("row").join(kept, "row", "left_anti"), "dropped-rows")
    return unpacked(join_places(packed(docs, row=row), dropped, "left_anti"), docs)
