"""Continuous labelling of arriving payments and continuously updated per-day scenario counts.

Schedules are fixed tables joined to the stream (stream-static joins, the
window tables broadcast when their bounded size allows). A payment's label
depends only on its own values and the schedules, so late rows are labelled
like any other and nothing is dropped for lateness. Progress is kept in a
checkpoint folder, so a restarted query neither loses nor repeats a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fraudlab import schemas
from fraudlab.operators import labels as L
from fraudlab.operators import reports as R


def start_label_stream(
    payments: DataFrame,
    terminal_schedule: DataFrame,
    customer_schedule: DataFrame,
    out_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Label a payment stream and append it to a Parquet table (exactly once through the file sink's log)."""
    labelled = L.label_transactions(payments, terminal_schedule, customer_schedule)
    writer = labelled.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(out_path)


def read_labelled(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.schema(schemas.LABELLED_PAYMENTS).parquet(out_path).select(*schemas.LABELLED_COLUMNS)


def start_daily_scenario_counts(
    payments: DataFrame,
    terminal_schedule: DataFrame,
    customer_schedule: DataFrame,
    out_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep per-day, per-scenario counts and labelled amounts current as payments arrive.

    The running aggregate (one row per day and scenario, so its state stays
    small) is checkpointed; each micro-batch writes the full current table as
    a new snapshot folder ``epoch=<n>``, replacing a snapshot of the same
    epoch if the batch is replayed after a restart.
    """
    labelled = L.label_transactions(payments, terminal_schedule, customer_schedule)
    counts = R.daily_scenario_counts(labelled)

    def write_snapshot(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path}/epoch={epoch}")

    writer = counts.writeStream.outputMode("complete").foreachBatch(write_snapshot).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_latest_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """The most recent snapshot written by :func:`start_daily_scenario_counts`."""
    snaps = spark.read.parquet(out_path)
    latest = snaps.select(F.max("epoch")).scalar()
    return snaps.where(F.col("epoch") == latest).select(
        F.col("TX_TIME_DAYS").cast("int"), F.col("TX_FRAUD_SCENARIO").cast("int"),
        F.col("n_payments").cast("long"), F.col("amount_sum").cast("double"),
    )
