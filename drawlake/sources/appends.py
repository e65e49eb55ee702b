"""Appends that survive a stop: a named batch of rows enters a table exactly once."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame

from drawlake.sources.files import children, data_files, located, path_exists
from drawlake.sources.sinks import COMPRESSION


def append_once(df: DataFrame, path: str, staging: str, partition_by: Sequence[str] = ()) -> None:
    """Add the rows of ``df`` to the Parquet table at ``path``, once for each ``staging`` folder.

    The rows are first written in full to ``staging``, a folder of the same file system that
    belongs to this batch alone, and then moved into the table file by file. A run that stops
    while writing leaves rows that nobody reads; one that stops while moving is finished by the
    next call, which does not look at ``df`` again. After that, further calls change nothing.
    Files already in the table are not touched. Two runs must not add the same batch at once.
    """
    spark = df.sparkSession
    written = [a for a in children(spark, staging) if path_exists(spark, f"{staging}/{a}/_SUCCESS")]
    if not written:
        written = [f"rows-{uuid.uuid4().hex[:12]}"]
        df.write.partitionBy(*partition_by).parquet(f"{staging}/{written[0]}", compression=COMPRESSION)
    for name in data_files(spark, f"{staging}/{written[0]}"):
        files, source = located(spark, f"{staging}/{written[0]}/{name}")
        _, target = located(spark, f"{path}/{name}")
        if files.exists(target):  # an object store stopped between copying and removing
            continue
        files.mkdirs(target.getParent())
        if not files.rename(source, target):
            raise OSError(f"could not move {source} to {target}")
