"""Streaming ingestion of landed CSV payment lines: validate, optionally label, and append exactly once.

Each micro-batch is parsed with the same column expressions as the batch
jobs. Only the first delivery of a landing batch counts: within a
micro-batch the earliest ``landed_at`` per batch wins, and deliveries of a
batch already recorded by an earlier micro-batch with an earlier
``landed_at`` are ignored (lines of one delivery may span micro-batches). Outputs of micro-batch ``n`` go to folders
``epoch=n`` written in overwrite mode, so a batch replayed after a restart
replaces its own output instead of adding it twice. Readers resolve the
first delivery of every batch from the recorded deliveries, so the final
result does not depend on the order in which deliveries arrive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fraudlab import schemas
from fraudlab.operators import labels as L
from fraudlab.sources import landed as P

DELIVERIES_SCHEMA = "batch_id bigint, landed_at timestamp"


def start_landed_stream(
    lines: DataFrame,
    out_dir: str,
    checkpoint: str,
    terminal_schedule: DataFrame | None = None,
    customer_schedule: DataFrame | None = None,
    available_now: bool = True,
    finish: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Run the landed-lines stream into ``out_dir``/{payments,quarantine,deliveries}.

    With both schedules given, valid payments are labelled before they are
    written. ``finish`` may add columns to them after that.
    """
    spark = lines.sparkSession
    spark.createDataFrame([], DELIVERIES_SCHEMA).write.mode("ignore").parquet(f"{out_dir}/deliveries/epoch=-1")
    label = terminal_schedule is not None and customer_schedule is not None

    def process(batch: DataFrame, epoch: int) -> None:
        batch.persist()
        try:
            firsts = P.first_deliveries(batch)
            seen = (
                spark.read.parquet(f"{out_dir}/deliveries")
                .where(F.col("epoch") < epoch)
                .groupBy("batch_id")
                .agg(F.min("landed_at").alias("_seen_at"))
            )
            fresh = firsts.join(seen, "batch_id", "left").where(
                F.col("_seen_at").isNull() | (F.col("landed_at") <= F.col("_seen_at"))
            ).drop("_seen_at")
            parsed = P.parse_lines(fresh).persist()
            parsed.select("batch_id", "landed_at").distinct().write.mode("overwrite").parquet(
                f"{out_dir}/deliveries/epoch={epoch}"
            )
            valid = parsed.where(F.col("reason").isNull()).select("batch_id", "line_no", "landed_at", *schemas.PAYMENT_COLUMNS)
            if label:
                valid = L.label_transactions(valid, terminal_schedule, customer_schedule)
            if finish:
                valid = finish(valid)
            valid.write.mode("overwrite").parquet(f"{out_dir}/payments/epoch={epoch}")
            parsed.where(F.col("reason").isNotNull()).select("batch_id", "line_no", "landed_at", "line", "reason").write.mode(
                "overwrite"
            ).parquet(f"{out_dir}/quarantine/epoch={epoch}")
            parsed.unpersist()
        finally:
            batch.unpersist()

    writer = lines.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _first_only(spark: SparkSession, out_dir: str, part: str) -> DataFrame:
    deliveries = spark.read.parquet(f"{out_dir}/deliveries").groupBy("batch_id").agg(F.min("landed_at").alias("_first"))
    rows = spark.read.parquet(f"{out_dir}/{part}")
    return rows.join(deliveries, "batch_id").where(F.col("landed_at") == F.col("_first")).drop("_first", "epoch")


def read_landed_payments(spark: SparkSession, out_dir: str, labelled: bool = False, more: list[str] | None = None) -> DataFrame:
    """Valid payments of every batch's first delivery, as written by the stream, with the columns in ``more``."""
    cols = ["batch_id", "line_no", *schemas.PAYMENT_COLUMNS]
    if labelled:
        cols += ["TX_FRAUD_SCENARIO", "TX_FRAUD"]
    return _first_only(spark, out_dir, "payments").select(*cols, *(more or []))


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Invalid lines of every batch's first delivery, with their reason."""
    return _first_only(spark, out_dir, "quarantine").select("batch_id", "line_no", "line", "reason")
