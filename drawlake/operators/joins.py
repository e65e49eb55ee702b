"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FREQUENT_PERCENT = 1


def null_safe_condition(left: DataFrame, right: DataFrame, left_cols: Sequence[str],
                        right_cols: Sequence[str] | None = None) -> Column:
    """``left.a <=> right.a AND ...``: NULL keys match each other."""
    right_cols = list(left_cols) if right_cols is None else list(right_cols)
    cond = None
    for lc, rc in zip(left_cols, right_cols):
        term = left[lc].eqNullSafe(right[rc])
        cond = term if cond is None else cond & term
    return cond


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "left") -> DataFrame:
    """Join on ``keys`` with NULL equal to NULL, keeping one copy of each key column."""
    keys = list(keys)
    tagged = right.select(*[right[k].alias(f"_rk_{k}") for k in keys],
                          *[right[c] for c in right.columns if c not in keys])
    cond = null_safe_condition(left, tagged, keys, [f"_rk_{k}" for k in keys])
    return left.join(tagged, cond, how).drop(*[f"_rk_{k}" for k in keys])


def frequent_keys(rows: DataFrame, key: str, total: int | None = None) -> list:
    """The values of ``key`` that each hold over ``FREQUENT_PERCENT`` of the rows: a hundred at most.

    ``total`` is the number of rows, if it is known.
    """
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    least = (rows.count() if total is None else total) * FREQUENT_PERCENT / 100
    return [row[0] for row in counts.where(F.col("_rows") > least).select(key).collect()]


def join_lookup(rows: DataFrame, lookup: DataFrame, key: str, frequent: Sequence, how: str = "inner") -> DataFrame:
    """Join ``rows`` to ``lookup``, which has one row per ``key``, without gathering a frequent key.

    The lookup rows of the ``frequent`` keys (see ``frequent_keys``) are broadcast, and the rows that
    have these keys stay where they are. Only the others are shuffled. Both tables are read twice if any
    key is frequent, so they should be cheap to read. ``how`` is ``inner`` or ``left``.
    """
    if not frequent:
        return rows.join(lookup, key, how)
    often = F.coalesce(F.col(key).isin(list(frequent)), F.lit(False))
    return rows.where(often).join(F.broadcast(lookup.where(often)), key, how).unionByName(
        rows.where(~often).join(lookup.where(~often), key, how))
