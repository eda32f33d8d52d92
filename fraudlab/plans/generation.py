"""Generation jobs: stand-in profiles, payment histories, compromise schedules and the whole labelled dataset.

Profile jobs take only the IDs of the given tables and redraw every other
value from the seed. Payment and count jobs expand the given customer
profiles. ``build_fraud_dataset`` runs the whole chain and writes every stage
table, reading each back before the next stage so lineage stays short and a
lost executor never recomputes a stage from scratch.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from fraudlab import schemas
from fraudlab.operators import labels as L
from fraudlab.operators import spatial as SP
from fraudlab.operators import synth as S
from fraudlab.sources import csvtext
from fraudlab.sources import tables as T
from fraudlab.sources.versions import current_parts, publish_parts
from fraudlab.sources.workspace import new_run_dir

DEFAULT_SEED = 42
# Days of payment history generated by the jobs over the given tables.
HISTORY_DAYS = 182
# Day range generated by the day-range job: the first half of the history.
RANGE_FIRST_DAY = 1
RANGE_LAST_DAY = 91


def generate_terminal_profiles(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, extent: float = schemas.EXTENT) -> DataFrame:
    """Stand-in terminals for the given terminal IDs, placed uniformly on the plane."""
    return S.terminal_profiles(T.terminal_profiles(spark, data_dir), seed, extent)


def generate_customer_profiles(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, extent: float = schemas.EXTENT) -> DataFrame:
    """Stand-in card-holder profiles for the given customer IDs."""
    return S.customer_profiles(T.customer_profiles(spark, data_dir), seed, extent)


def generate_profiles(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, extent: float = schemas.EXTENT) -> DataFrame:
    """Stand-in terminals and customers with each customer's nearby-terminal list."""
    terminals = S.terminal_profiles(T.terminal_profiles(spark, data_dir), seed, extent)
    customers = S.customer_profiles(T.customer_profiles(spark, data_dir), seed, extent)
    return SP.available_terminals(customers, terminals)


def daily_counts(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, n_days: int = HISTORY_DAYS) -> DataFrame:
    """Drawn payments per customer and day from each given customer's daily rate."""
    return S.daily_counts(T.customer_profiles(spark, data_dir), n_days, seed)


def _given_customers_with_terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    return SP.available_terminals(T.customer_profiles(spark, data_dir), T.terminal_profiles(spark, data_dir))


def generate_transactions(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, n_days: int = HISTORY_DAYS) -> DataFrame:
    """Payment history of the given customers at their nearby terminals."""
    return S.generate_transactions(_given_customers_with_terminals(spark, data_dir), n_days, seed)


def generate_transactions_day_range(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    n_days: int = HISTORY_DAYS,
    first_day: int = RANGE_FIRST_DAY,
    last_day: int = RANGE_LAST_DAY,
) -> DataFrame:
    """The payments of one range of days of the full history."""
    return S.generate_transactions(
        _given_customers_with_terminals(spark, data_dir), n_days, seed, first_day=first_day, last_day=last_day
    )


def generate_terminal_schedule(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Two different compromised terminals for every day of the payment history."""
    return S.terminal_schedule(T.terminal_profiles(spark, data_dir), T.payments(spark, data_dir), seed)


def generate_customer_schedule(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Two different compromised customers for every day of the payment history."""
    return S.customer_schedule(T.customer_profiles(spark, data_dir), T.payments(spark, data_dir), seed)


def publish_profiles(terminals: DataFrame, customers: DataFrame, out_dir: str) -> str:
    """Write terminals and customers as one version and only then point readers of ``out_dir`` at it.

    Both tables are written before either is published, and they are published
    together, so readers never see terminals and customers of different runs.
    Returns the version folder.
    """
    import uuid

    version = f"{out_dir.rstrip('/')}/v-{uuid.uuid4().hex}"
    terminals.write.mode("errorifexists").parquet(f"{version}/terminals")
    customers.write.mode("errorifexists").parquet(f"{version}/customers")
    publish_parts(terminals.sparkSession, out_dir, {t: f"{version}/{t}" for t in ("terminals", "customers")})
    return version


def read_published_profiles(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """The terminals and customers of the version ``out_dir`` currently points at."""
    parts = current_parts(spark, out_dir)
    return spark.read.parquet(parts["terminals"]), spark.read.parquet(parts["customers"])


def build_fraud_dataset(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    extent: float = schemas.EXTENT,
    n_days: int = HISTORY_DAYS,
    start: _dt.date = schemas.START_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """The whole chain from the given profile IDs to labelled payments, writing every stage.

    Stages: stand-in terminals and customers with neighbour lists (Parquet),
    payment history (headerless CSV), both compromise schedules (CSV with
    header) and labelled payments (CSV with header). Each stage is read back
    from its written table, so the labels are exactly those of the written
    payments and schedules.
    """
    out = out_dir or new_run_dir(spark, "fraud-dataset")
    terminals = S.terminal_profiles(T.terminal_profiles(spark, data_dir), seed, extent)
    customers = S.customer_profiles(T.customer_profiles(spark, data_dir), seed, extent)
    customers = SP.available_terminals(customers, terminals)
    version = publish_profiles(terminals, customers, f"{out}/profiles")
    terminals = spark.read.schema(schemas.TERMINALS).parquet(f"{version}/terminals")
    customers = spark.read.schema(schemas.CUSTOMERS_WITH_TERMINALS).parquet(f"{version}/customers")

    payments = S.generate_transactions(customers, n_days, seed, start, stored=True)
    csvtext.csv_sink_reset_append(payments, f"{out}/payments", reset=True)
    payments = csvtext.csv_scan_positional(spark, f"{out}/payments")

    csvtext.csv_sink_header(S.terminal_schedule(terminals, payments, seed), f"{out}/compromised_terminals", "overwrite")
    csvtext.csv_sink_header(S.customer_schedule(customers, payments, seed), f"{out}/compromised_customers", "overwrite")
    tsched = csvtext.csv_scan_header(spark, f"{out}/compromised_terminals", schemas.TERMINAL_SCHEDULE)
    csched = csvtext.csv_scan_header(spark, f"{out}/compromised_customers", schemas.CUSTOMER_SCHEDULE)

    labelled = L.label_transactions(payments, tsched, csched)
    csvtext.csv_sink_header(labelled, f"{out}/labelled", "overwrite")
    return csvtext.csv_scan_header(spark, f"{out}/labelled", schemas.LABELLED_PAYMENTS)


def write_day_range(payments: DataFrame, path: str) -> None:
    """Write one range of generated days into a headerless CSV dataset partitioned by day.

    Only the days present in ``payments`` are replaced, so rerunning a range
    after a stop replaces its rows instead of adding them twice.
    """
    (
        payments.withColumn("day", F.col("TX_TIME_DAYS"))
        .hint("rebalance", F.col("day"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**csvtext.CSV_OPTIONS)
        .partitionBy("day")
        .csv(path)
    )


def read_day_ranges(spark: SparkSession, path: str) -> DataFrame:
    """All days written by :func:`write_day_range`, as a typed payment table."""
    schema = StructType(schemas.PAYMENTS.fields + [StructField("day", IntegerType())])
    df = spark.read.schema(schema).options(**csvtext.CSV_OPTIONS).csv(path)
    return df.select(*schemas.PAYMENT_COLUMNS)
