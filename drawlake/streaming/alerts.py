"""Alerts for lasting stock-outs, raised and withdrawn while the stock ledger streams in.

Each micro-batch works out the stock-outs of the retailers and products that it touches anew, from
all their movements so far, and keeps the other ones. So a late movement, however late, corrects what was
concluded before it. Time is that of the ledger: a stock-out is reported once any movement shows that
it has lasted long enough. Every batch writes folders of its own and reads only those of
earlier batches, so one that is repeated after a failure leaves the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from drawlake.operators.joins import join_null_safe
from drawlake.plans.stock import STOCK_OUT_EPISODES_SQL, stock_out_episodes
from drawlake.session import new_work_dir
from drawlake.sources.sinks import staged
from drawlake.streaming.sinks import read_current, versioned_batch_writer
from drawlake.streaming.sources import read_stream

PAIR = ["retailer_account_id", "product_id"]
ALERT = [*PAIR, "started_at", "alert_at"]
_MOVEMENTS = f"{PAIR[0]} string, {PAIR[1]} string, created_at timestamp, id string, balance_after decimal(38,18)"
_OUTS = f"{PAIR[0]} string, {PAIR[1]} string, outs array<struct<started_at:timestamp,ended_at:timestamp>>"
_ALERTS = f"{PAIR[0]} string, {PAIR[1]} string, started_at timestamp, alert_at timestamp, raised boolean"


def _received(spark: SparkSession, folder: str, batch_id: int) -> DataFrame:
    """The movements of all batches up to ``batch_id``."""
    rows = spark.read.schema(f"{_MOVEMENTS}, batch_id bigint").parquet(folder)
    return rows.where(F.col("batch_id") <= batch_id).drop("batch_id")


def alert_writer(output: str, wait_hours: int):
    """A ``foreachBatch`` function that keeps the tables of stock-outs and alerts up to date."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        movements = batch.where(F.col("created_at").isNotNull()).select(*PAIR, "created_at", "id", "balance_after")
        movements.write.mode("overwrite").parquet(f"{output}/movements/batch_id={batch_id}")
        received = _received(spark, f"{output}/movements", batch_id)
        touched = spark.read.schema(_MOVEMENTS).parquet(f"{output}/movements/batch_id={batch_id}").select(*PAIR).distinct()
        history = join_null_safe(received, touched, PAIR, "inner")
        episodes = stock_out_episodes(history).groupBy(*PAIR).agg(
            F.collect_list(F.struct("started_at", "ended_at")).alias("outs"))
        none = F.array().cast("array<struct<started_at:timestamp,ended_at:timestamp>>")
        outs = join_null_safe(touched, episodes, PAIR).select(*PAIR, F.coalesce("outs", none).alias("outs"))
        versioned_batch_writer(f"{output}/outs", PAIR)(outs, batch_id)

        everything = read_current(spark, f"{output}/outs", PAIR, _OUTS, before=batch_id + 1)
        alert_at = F.col("o.started_at") + F.make_dt_interval(hours=F.lit(wait_hours))
        newest = received.agg(F.max("created_at")).scalar()
        due = everything.select(*PAIR, F.explode("outs").alias("o")).select(
            *PAIR, "o.started_at", "o.ended_at", alert_at.alias("alert_at")).where(
            (F.col("alert_at") <= newest) & (F.col("ended_at").isNull() | (F.col("ended_at") > F.col("alert_at"))))
        due = staged(due.select(*ALERT), "due-alerts")
        known = read_current(spark, f"{output}/alerts", ALERT, _ALERTS, before=batch_id).where("raised").select(*ALERT)
        changes = due.subtract(known).withColumn("raised", F.lit(True)).unionByName(
            known.subtract(due).withColumn("raised", F.lit(False)))
        versioned_batch_writer(f"{output}/alerts", ALERT)(changes, batch_id)
    return write


def stock_out_alerts_query(stream: DataFrame, output: str, checkpoint: str, wait_hours: int = 24,
                           available_now: bool = True) -> StreamingQuery:
    """Start raising alerts for stock-outs of ``wait_hours`` or more from the ledger stream.

    ``<output>/alerts`` logs each change once: ``raised`` is true for a new alert and false for one
    that later rows disproved.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(alert_writer(output, wait_hours))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def stream_stock_out_alerts(spark: SparkSession, source_dir: str, work_dir: str | None = None, wait_hours: int = 24,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Alert while the ledger streams in when a retailer has had none of a product for a day.

    Returns the alerts that hold after all input.
    """
    base = (work_dir or new_work_dir(spark, "stream-alerts")).rstrip("/")
    stream = read_stream(spark, source_dir, "retailer_ledger", max_files_per_trigger)
    stock_out_alerts_query(stream, f"{base}/output", f"{base}/checkpoint", wait_hours).awaitTermination()
    return read_current(spark, f"{base}/output/alerts", ALERT, _ALERTS).where("raised").select(*ALERT)


# Reference SQL (DuckDB, over the source tables registered as views under their names).
STOCK_OUT_ALERTS_SQL = f"""
SELECT retailer_account_id, product_id, started_at, started_at + INTERVAL 24 HOUR AS alert_at
FROM ({STOCK_OUT_EPISODES_SQL})
WHERE (ended_at IS NULL OR ended_at > started_at + INTERVAL 24 HOUR)
  AND started_at + INTERVAL 24 HOUR <= (SELECT max(created_at) FROM retailer_ledger)
"""
