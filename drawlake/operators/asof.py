"""As-of join: for each event, the latest row of a history at or before it.

Both sides are laid on one time line per key, history first where times are equal, and every event
takes the last history row seen so far. The ordered scan splits the time line of a hot key, so that no
key has to fit one task, and each side is shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drawlake.operators.ordered import ordered_scan


def join_latest(events: DataFrame, history: DataFrame, keys: Sequence[str], time: str,
                order: Sequence[str] = (), name: str = "latest", slice_rows: int | None = None) -> DataFrame:
    """``events`` with a struct ``name`` of the latest ``history`` row of the same ``keys``.

    That is the row with the greatest ``time`` not after the event's, then the greatest by ``order``
    (NULL smallest). The struct holds the history columns other than ``keys`` and is NULL if there
    is no such row. NULL keys and times match nothing.
    """
    keys = list(keys)
    known = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in (*keys, time)])
    found = F.struct(*[c for c in history.columns if c not in keys])
    line = history.where(known).select(*keys, F.col(time).alias("_time"), F.lit(0).alias("_side"),
                                       *[F.col(c).alias(f"_order_{c}") for c in order], found.alias("_found"))
    placed = events.where(known).select(*keys, F.col(time).alias("_time"), F.lit(1).alias("_side"),
                                        F.struct(*events.columns).alias("_event"))
    scanned = ordered_scan(line.unionByName(placed, allowMissingColumns=True), keys,
                           ["_time", "_side", *[f"_order_{c}" for c in order]],
                           latest={name: "_found"}, slice_rows=slice_rows)
    matched = scanned.where("_side = 1").select("_event.*", name)
    unplaced = events.where(~known).withColumn(name, F.lit(None).cast(matched.schema[name].dataType))
    return matched.unionByName(unplaced)
