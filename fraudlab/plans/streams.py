"""Streaming jobs over a data folder, run to completion and read back as tables.

Each job gets a fresh folder for its output table and checkpoint under the
cluster's shared checkpoint folder, consumes everything available and
returns the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudlab.sources import tables as T
from fraudlab.sources.workspace import new_run_dir
from fraudlab.streaming import joined as SJ
from fraudlab.streaming import labelling as SL
from fraudlab.streaming import landed as SD
from fraudlab.streaming.sources import stream_table

#: Days of delay that no row of a complete table exceeds.
ANY_DELAY = 100_000

def stream_label_payments(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Payments labelled as they arrive and appended to a labelled table."""
    run = new_run_dir(spark, "stream-label-payments")
    q = SL.start_label_stream(
        stream_table(spark, data_dir, "payments", max_files_per_trigger),
        T.terminal_schedule(spark, data_dir),
        T.customer_schedule(spark, data_dir),
        f"{run}/labelled",
        f"{run}/checkpoint",
    )
    q.awaitTermination()
    return SL.read_labelled(spark, f"{run}/labelled")


def stream_join_compromises(
    spark: SparkSession, data_dir: str, delay_days: int = ANY_DELAY, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Payments labelled while the compromise schedules arrive as streams too, each written once its label is final."""
    run = new_run_dir(spark, "stream-join-compromises")
    SJ.prepare_marks(spark, run)
    streams = [stream_table(spark, data_dir, t, max_files_per_trigger) for t in ("payments", "compromised_terminals", "compromised_customers")]
    SJ.start_joined_labelling(*streams, run, delay_days).awaitTermination()
    SJ.end_streams(spark, run)
    SJ.start_joined_labelling(*streams, run, delay_days).awaitTermination()
    return SL.read_labelled(spark, f"{run}/labelled")


def stream_daily_scenario_counts(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-day scenario counts kept current while payments stream in."""
    run = new_run_dir(spark, "stream-daily-scenario-counts")
    q = SL.start_daily_scenario_counts(
        stream_table(spark, data_dir, "payments", max_files_per_trigger),
        T.terminal_schedule(spark, data_dir),
        T.customer_schedule(spark, data_dir),
        f"{run}/counts",
        f"{run}/checkpoint",
    )
    q.awaitTermination()
    return SL.read_latest_counts(spark, f"{run}/counts")


def ingest_landed_payments(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Valid landed payments of first deliveries, ingested as a stream."""
    run = new_run_dir(spark, "ingest-landed-payments")
    q = SD.start_landed_stream(
        stream_table(spark, data_dir, "payment_csv", max_files_per_trigger), f"{run}/out", f"{run}/checkpoint"
    )
    q.awaitTermination()
    return SD.read_landed_payments(spark, f"{run}/out")


def stream_label_landed_payments(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed lines streamed through validation and labelling; bad lines quarantined."""
    run = new_run_dir(spark, "stream-label-landed-payments")
    q = SD.start_landed_stream(
        stream_table(spark, data_dir, "payment_csv", max_files_per_trigger),
        f"{run}/out",
        f"{run}/checkpoint",
        T.terminal_schedule(spark, data_dir),
        T.customer_schedule(spark, data_dir),
    )
    q.awaitTermination()
    return SD.read_landed_payments(spark, f"{run}/out", labelled=True)
