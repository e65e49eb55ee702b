"""Competition ranks ("1, 1, 3") without a window over the ranked rows themselves.

A plain ``rank().over(Window.orderBy(...))`` sorts every row in one task, and a rank within a
group sorts a whole group in one task. Here the rows are first reduced to a histogram of
(group, score) counts; the rank of a score is 1 + the number of rows of its group with a larger
score. The histogram holds at most one row per distinct score of a group, which for integer
counts summing to N entries is fewer than sqrt(2N) rows, so the window over it stays small. The
ranks are joined back on (group, score); Spark broadcasts the histogram only when it measures
it small enough, and otherwise shuffles both sides on the join key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drawlake.operators.joins import join_null_safe


def rank_table(df: DataFrame, score: str, group_cols: Sequence[str] = (),
               rank_col: str = "rank", descending: bool = True) -> DataFrame:
    """(group, score, rank): the competition rank of every score present in each group."""
    group_cols = list(group_cols)
    hist = (df.groupBy(*group_cols, score).agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col(score).isNotNull()))
    order = F.col(score).desc() if descending else F.col(score).asc()
    better = Window.partitionBy(*group_cols).orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1)
    return hist.select(*group_cols, score,
                       (F.coalesce(F.sum("_n").over(better), F.lit(0)) + F.lit(1))
                       .cast("int").alias(rank_col))


def competition_rank(df: DataFrame, score: str, group_cols: Sequence[str] = (),
                     rank_col: str = "rank", descending: bool = True) -> DataFrame:
    """Add ``rank_col`` = 1 + rows of the same group with a better score.

    Groups compare NULL equal to NULL. Rows with a NULL score get a NULL rank.
    """
    ranks = rank_table(df, score, group_cols, rank_col, descending)
    return join_null_safe(df, ranks, list(group_cols) + [score], "left")


def top_k_with_ties(ranked: DataFrame, rank_col: str, k: int) -> DataFrame:
    """Keep rows ranked at most ``k``; ties at place ``k`` are all kept."""
    return ranked.where(F.col(rank_col) <= F.lit(k))
