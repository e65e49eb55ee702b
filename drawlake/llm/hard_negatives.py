"""Hard negatives for contrastive training: rows of another label that score almost like a positive.

Every anchor is scored against every row, in blocks of both. A block keeps only what can appear in
the result: first each anchor's best positives, then, once these are known, the best rows of other
labels in the score window of each positive. What is left is sorted by (anchor, descending score,
id) within the partitions of a shuffle by anchor, and one pass over it opens a window at each
positive and emits negatives, holding no more than the open windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drawlake.llm.tables import tasks_for

SCALE = 256
BLOCK_ROWS = 1 << 18  # rows scored in one task, at most
LEAST_ROWS = 1 << 11  # smaller blocks would keep more candidates than they save time
BLOCK_ANCHORS = 1 << 15
TILE = 1 << 22  # scores held at once
EXACT = 1 << 53  # whole numbers up to here are exact as doubles

_PAIRS = "anchor_id bigint, id bigint, score bigint, positive boolean"
_FOUND = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"


def _block(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and scaled vectors, by label and id; shorter vectors are padded with zeros.

    A repeated id counts once, with its smallest (label, vector).
    """
    rows = dict(sorted(zip(table["id"].to_pylist(), zip(table["label"].to_pylist(), table["vector"].to_pylist())),
                       reverse=True)) if _repeats(table["id"]) else None
    if rows is not None:
        ids = np.array(list(rows), np.int64)
        labels = np.array([label for label, _ in rows.values()], np.int64)
        vectors = pa.array([v for _, v in rows.values()], pa.list_(pa.float64()))
    else:
        ids, labels = table["id"].to_numpy(), table["label"].to_numpy()
        vectors = table["vector"].combine_chunks()
    widths = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    matrix = np.zeros((len(ids), int(widths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < widths[:, None]] = np.floor(SCALE * vectors.flatten().to_numpy())
    order = np.lexsort((ids, labels))
    return ids[order], labels[order], matrix[order]


def _repeats(ids: pa.ChunkedArray) -> bool:
    return len(ids.unique()) < len(ids)


def _scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of vectors of whole numbers."""
    width = min(anchors.shape[1], rows.shape[1])
    anchors, rows = anchors[:, :width], rows[:, :width]
    largest = np.abs(anchors).max(initial=0) * np.abs(rows).max(initial=0) * width
    if largest < EXACT:
        return anchors @ rows.T
    to_int = np.vectorize(int, otypes=[object])
    exact = (to_int(anchors) if anchors.size else anchors) @ (to_int(rows) if rows.size else rows).T
    return np.clip(exact, 1 - 2**63, 2**63 - 1).astype(np.int64)


def _best(scores: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` highest scores, ties by smaller id."""
    if len(scores) > n:
        least = scores[np.argpartition(scores, len(scores) - n)[len(scores) - n]]
        near = np.flatnonzero(scores >= least)
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))[:n]]


def _pairs(found: list[tuple], positive: bool) -> pa.Table:
    anchor, ids, scores = ([np.concatenate(x) for x in zip(*found)] if found
                           else [np.empty(0, np.int64)] * 3)
    return pa.table({"anchor_id": anchor.astype(np.int64), "id": ids.astype(np.int64),
                     "score": scores.astype(np.int64), "positive": np.full(len(ids), positive)})


def _tiles(anchors: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    step = max(1, TILE // max(1, len(rows)))
    for at in range(0, len(anchors), step):
        yield from enumerate(_scores(anchors[at:at + step], rows), at)


def _best_positives(anchors: pa.Table, rows: pa.Table, n: int) -> pa.Table:
    """Each anchor's ``n`` best other rows of its own label in a block."""
    ids, labels, matrix = _block(rows)
    own_ids, own_labels, own = _block(anchors)
    found = []
    for label in np.unique(own_labels):
        low, high = np.searchsorted(labels, [label, label + 1])
        mine = np.flatnonzero(own_labels == label)
        for i, scores in _tiles(own[mine], matrix[low:high]):
            anchor = own_ids[mine[i]]
            best = _best(scores, ids[low:high], n + 1)
            best = best[ids[low:high][best] != anchor][:n]
            found.append((np.full(len(best), anchor), ids[low:high][best], scores[best]))
    return _pairs(found, True)


def _best_negatives(anchors: pa.Table, rows: pa.Table, n: int, low: int, high: int) -> pa.Table:
    """The ``n`` best rows of other labels in the window of each of an anchor's positives."""
    ids, labels, matrix = _block(rows)
    own_ids, own_labels, own = _block(anchors)
    windows = dict(zip(anchors["id"].to_pylist(), anchors["positive_scores"].to_pylist()))
    found = []
    for i, scores in _tiles(own, matrix):
        bounds = [(-(-low * p // 100), high * p // 100) for p in set(windows[int(own_ids[i])])]
        bounds = [b for b in bounds if b[0] <= b[1]]
        if not bounds:
            continue
        inside = (scores >= min(b[0] for b in bounds)) & (scores <= max(b[1] for b in bounds))
        inside[slice(*np.searchsorted(labels, [own_labels[i], own_labels[i] + 1]))] = False
        near = np.flatnonzero(inside)
        near = near[np.lexsort((ids[near], -scores[near]))]
        falling = -scores[near]
        kept = np.zeros(len(near), bool)
        for least, most in bounds:
            first, end = np.searchsorted(falling, -most), np.searchsorted(falling, -least, "right")
            kept[first:min(end, first + n)] = True
        near = near[kept]
        found.append((np.full(len(near), own_ids[i]), ids[near], scores[near]))
    return _pairs(found, False)


def _emit(batches: Iterator[pa.RecordBatch], n: int, low: int, high: int) -> Iterator[pa.RecordBatch]:
    """Negatives of every positive, from pairs in order of anchor, descending score and id."""
    anchor, windows = None, []
    for batch in batches:
        found = []
        for own, other, score, positive in zip(*(c.to_pylist() for c in batch.columns)):
            if own != anchor:
                anchor, windows = own, []
            if positive:
                windows.append([other, score, 0])
                continue
            for window in windows:
                if window[2] < n and low * window[1] <= 100 * score <= high * window[1]:
                    window[2] += 1
                    found.append((own, window[0], window[2], other, window[1], score))
        columns = list(zip(*found)) or [()] * 6
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                         names=[f.split()[0] for f in _FOUND.split(", ")])


def mine_hard_negatives(vectors: DataFrame, anchors: Column, key: str = "vec_id", vector: str = "embedding",
                        label: str = "label", positives: int = 5, negatives: int = 3, low: int = 50,
                        high: int = 95) -> DataFrame:
    """For each anchor and each of its best positives, the best negatives that score a little less.

    ``anchors`` says which rows are anchors. A score is the inner product of two vectors whose
    components x became floor(256 * x). An anchor's positives are the ``positives`` other rows of its
    label that score highest; a positive's negatives are the ``negatives`` highest rows of other
    labels within ``low`` to ``high`` percent of its score. Ties go to smaller ids. Returns
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Rows with a NULL key, label or vector, or with a NULL or infinite component or NaN, take no part.
    A repeated key counts once, shorter vectors are padded with zeros, and scores beyond the range of a
    long are cut to it. Keys and labels are whole numbers. Other columns are ignored.
    """
    value = F.col(f"`{vector}`").cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(f"`{key}`").cast("bigint").alias("id"), F.col(f"`{label}`").cast("bigint").alias("label"),
                          value.alias("vector"), F.coalesce(anchors, F.lit(False)).alias("is_anchor")).where(
        F.col("id").isNotNull() & F.col("label").isNotNull() & finite)
    spark = vectors.sparkSession
    sizes = rows.agg(F.count(F.lit(1)), F.count_if("is_anchor")).first()
    blocks = max(1, min(tasks_for(spark, sizes[0], BLOCK_ROWS), -(-sizes[0] // LEAST_ROWS)))
    groups = max(1, -(-sizes[1] // BLOCK_ANCHORS))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def dealt(df: DataFrame) -> DataFrame:
        return df.repartition(blocks * groups, "block", "grp")

    def scored(queries: DataFrame, best) -> DataFrame:
        mine = dealt(queries.withColumn("grp", F.pmod(F.hash("id"), F.lit(groups))).select("*", every(blocks).alias("block")))
        return mine.groupBy("block", "grp").cogroup(corpus.groupBy("block", "grp")).applyInArrow(best, _PAIRS)

    corpus = dealt(rows.drop("is_anchor").withColumn("block", F.pmod(F.hash("id", F.lit(1)), F.lit(blocks)))
                   .select("*", every(groups).alias("grp")))
    # New names for the columns tell both sides of the scoring apart.
    queries = rows.where("is_anchor").select(*[F.col(c).alias(c) for c in ("id", "label", "vector")])
    near = scored(queries, lambda a, r: _best_positives(a, r, positives))
    order = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("below"), "id")))
    positive = near.groupBy("anchor_id").agg(F.slice(order, 1, positives).alias("best"))
    windows = queries.join(positive, F.col("id") == F.col("anchor_id")).select(
        "id", "label", "vector", F.transform("best", lambda b: -b["below"]).alias("positive_scores"))
    far = scored(windows, lambda a, r: _best_negatives(a, r, negatives, low, high))
    found = positive.select("anchor_id", F.explode("best").alias("b")).select(
        "anchor_id", "b.id", (-F.col("b.below")).alias("score"), F.lit(True).alias("positive")).unionByName(far)
    # A positive comes before negatives of the same score, so that its window is open by then.
    packed = found.repartition(blocks, "anchor_id").sortWithinPartitions(
        "anchor_id", F.desc("score"), F.desc("positive"), "id")
    return packed.mapInArrow(lambda batches: _emit(batches, negatives, low, high), _FOUND)
