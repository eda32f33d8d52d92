"""Write jobs: run a job over a data folder and store its result with the right write semantics.

Each job reads typed tables, computes the job's DataFrame and writes it:
replacing an earlier output, refusing to replace one, or appending, as the
caller chooses. Payment histories are written partitioned by day so a rerun
of any range of days replaces exactly those days.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlab import schemas
from fraudlab.operators import synth as S
from fraudlab.plans import generation, labelling, landing, quality
from fraudlab.sources import csvtext
from fraudlab.sources.versions import current_parts, publish_parts


def write_labelled_payments(spark: SparkSession, data_dir: str, out_path: str, mode: str = "overwrite") -> None:
    """Labelled payments as CSV with a header row; by default a rerun replaces the earlier output."""
    csvtext.csv_sink_header(labelling.label_transactions(spark, data_dir), out_path, mode)


def write_payment_quarantine(spark: SparkSession, data_dir: str, out_path: str, mode: str = "errorifexists") -> None:
    """Payment rows breaking the table's rules, with their reasons, as a Parquet quarantine table."""
    quality.validate_payments(spark, data_dir).write.mode(mode).parquet(out_path)


def write_deduped_payments(spark: SparkSession, data_dir: str, out_path: str, mode: str = "errorifexists") -> None:
    """The payment history without exact repeats, as a Parquet table."""
    quality.dedupe_payments(spark, data_dir).write.mode(mode).parquet(out_path)


def write_landed_quarantine(spark: SparkSession, data_dir: str, out_path: str, mode: str = "errorifexists") -> None:
    """Invalid landed lines with their reasons, as a Parquet quarantine table."""
    landing.quarantine_landed_lines(spark, data_dir).write.mode(mode).parquet(out_path)


def write_terminal_profiles(spark: SparkSession, data_dir: str, out_path: str, seed: int = generation.DEFAULT_SEED) -> None:
    """Stand-in terminals as Parquet, replacing an earlier table."""
    generation.generate_terminal_profiles(spark, data_dir, seed).write.mode("overwrite").parquet(out_path)


def write_customer_profiles(spark: SparkSession, data_dir: str, out_path: str, seed: int = generation.DEFAULT_SEED, mode: str = "errorifexists") -> None:
    """Stand-in customers as Parquet."""
    generation.generate_customer_profiles(spark, data_dir, seed).write.mode(mode).parquet(out_path)


def write_customers_with_terminals(customers: DataFrame, out_path: str, overwrite: bool = False) -> None:
    """Customers with their neighbour lists as Parquet; an existing table is kept unless ``overwrite``."""
    customers.write.mode("overwrite" if overwrite else "errorifexists").parquet(out_path)


def write_schedule(schedule: DataFrame, out_path: str, mode: str = "overwrite") -> None:
    """A compromise schedule as CSV with a header row."""
    csvtext.csv_sink_header(schedule, out_path, mode)


def reset_payment_history(spark: SparkSession, path: str) -> None:
    """Replace ``path`` by an empty headerless CSV payment dataset (six typed columns, partitioned by day)."""
    empty = spark.createDataFrame([], schemas.PAYMENTS)
    empty.withColumn("day", F.col("TX_TIME_DAYS")).write.mode("overwrite").options(**csvtext.CSV_OPTIONS).partitionBy(
        "day"
    ).csv(path)


def append_generated_payments(
    customers: DataFrame, n_days: int, seed: int, path: str, first_day: int = 1, last_day: int | None = None
) -> None:
    """Generate days ``first_day..last_day`` of the history and write them into the day-partitioned dataset.

    Rerunning after a stop rewrites the same days with the same rows, so no
    customer's payments are lost or repeated.
    """
    payments = S.generate_transactions(customers, n_days, seed, first_day=first_day, last_day=last_day)
    generation.write_day_range(payments, path)


def read_payment_history(spark: SparkSession, path: str) -> DataFrame:
    """The typed payment table of a day-partitioned dataset."""
    return generation.read_day_ranges(spark, path)


def read_payments_table(spark: SparkSession, root: str) -> DataFrame:
    """The payments merged so far into the table at ``root``."""
    folders = list(current_parts(spark, root).values())
    if not folders:
        return spark.createDataFrame([], schemas.PAYMENTS)
    return spark.read.schema(schemas.PAYMENTS).parquet(*folders)


def merge_payments(spark: SparkSession, root: str, incoming: DataFrame) -> None:
    """Merge ``incoming`` payments into the table at ``root`` so every payment is held once.

    Only the days that ``incoming`` has are rewritten, as the distinct union
    (nulls equal) of their rows and the incoming ones; other days keep their
    files. Readers see the new days once all are written. A rerun, also after
    a stop, never adds a row twice.
    """
    day = F.coalesce(F.col("TX_TIME_DAYS").cast("string"), F.lit("none"))
    rows = incoming.select(*schemas.PAYMENT_COLUMNS)
    days = [r.day for r in rows.select(day.alias("day")).distinct().collect()]
    held = current_parts(spark, root)
    old = [held[d] for d in days if d in held]
    if old:
        rows = spark.read.schema(schemas.PAYMENTS).parquet(*old).unionByName(rows)
    folder = f"{root.rstrip('/')}/v-{uuid.uuid4().hex}"
    rows.distinct().withColumn("day", day).hint("rebalance", F.col("day")).write.partitionBy("day").parquet(folder)
    publish_parts(spark, root, {d: f"{folder}/day={d}" for d in days})


def write_profiles(spark: SparkSession, data_dir: str, out_dir: str, seed: int = generation.DEFAULT_SEED) -> None:
    """Stand-in terminals, and customers with their nearby terminals, published together under ``out_dir``."""
    terminals = generation.generate_terminal_profiles(spark, data_dir, seed)
    generation.publish_profiles(terminals, generation.generate_customer_profiles(spark, data_dir, seed), out_dir)


def merge_landed_into(spark: SparkSession, data_dir: str, root: str) -> None:
    """Merge the valid landed payments of ``data_dir`` into the payment table at ``root``."""
    merge_payments(spark, root, landing.ingest_landed_payments(spark, data_dir))
