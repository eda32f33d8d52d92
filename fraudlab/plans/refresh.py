"""The nightly refresh: payment history and newly landed lines become one clean, labelled payment table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlab import schemas
from fraudlab.functions.rules import event_timestamp
from fraudlab.operators import labels as L
from fraudlab.operators import quality as Q
from fraudlab.plans import landing
from fraudlab.plans.labelling import LABELLED_PAYMENTS_SQL
from fraudlab.sources import tables as T
from fraudlab.sources.versions import current_parts, publish_parts
from fraudlab.sources.workspace import new_run_dir

#: The tables that one refresh publishes together.
TABLES = ["labelled", "rejected_payments", "rejected_lines"]


def refresh_tables(spark: SparkSession, data_dir: str, root: str) -> None:
    """Rebuild the tables under ``root``: labelled payments, payments that break a rule, and lines that are no payments.

    Timestamps are rebuilt from day and second, and payments that then agree in
    all columns are one. What was landed or sent again therefore changes
    nothing. Readers see the new tables once all three are written; a stop at any
    moment leaves them the earlier ones, and a rerun starts afresh.
    """
    landed = landing.ingest_landed_payments(spark, data_dir).select(*schemas.PAYMENT_COLUMNS)
    both = T.payments(spark, data_dir).unionByName(landed)
    payments = Q.dedupe(both.withColumn("TX_DATETIME", event_timestamp("TX_TIME_DAYS", "TX_TIME_SECONDS")))
    folder = f"{root.rstrip('/')}/v-{uuid.uuid4().hex}"
    checked = Q.checked_payments(payments, T.customer_profiles(spark, data_dir), T.terminal_profiles(spark, data_dir))
    checked.write.parquet(f"{folder}/checked")
    checked = spark.read.parquet(f"{folder}/checked")
    good = checked.where(F.size("reasons") == 0).select(*schemas.PAYMENT_COLUMNS)
    labelled = L.label_transactions(good, T.terminal_schedule(spark, data_dir), T.customer_schedule(spark, data_dir))
    tables = [labelled, checked.where(F.size("reasons") > 0), landing.quarantine_landed_lines(spark, data_dir)]
    for name, table in zip(TABLES, tables, strict=True):
        table.write.parquet(f"{folder}/{name}")
    publish_parts(spark, root, {name: f"{folder}/{name}" for name in TABLES})


def read_refreshed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current version of one of TABLES under ``root``."""
    return spark.read.parquet(current_parts(spark, root)[name])


def refresh_labelled_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """History and landed payments, each once, without those that break a rule, labelled."""
    root = new_run_dir(spark, "labelled-history")
    refresh_tables(spark, data_dir, root)
    return read_refreshed(spark, root, "labelled")


_START = "TIMESTAMP '2021-12-07 00:00:00'"

# Payments of both inputs, each once and with its timestamp rebuilt, and those of them that break no rule.
GOOD_PAYMENTS_SQL = landing.LANDED_LINES_SQL.rstrip() + f""",
repaired AS (
  SELECT DISTINCT {_START} + to_days(TX_TIME_DAYS) + to_seconds(TX_TIME_SECONDS) AS TX_DATETIME,
         CUSTOMER_ID, TERMINAL_ID, TX_AMOUNT, TX_TIME_SECONDS, TX_TIME_DAYS
  FROM (SELECT CUSTOMER_ID, TERMINAL_ID, TX_AMOUNT, TX_TIME_SECONDS, TX_TIME_DAYS FROM payments
        UNION ALL SELECT cust, term, amount, secs, days FROM reasons WHERE reason IS NULL)
),
good AS (
  SELECT * FROM repaired
  WHERE TX_AMOUNT > 0 AND NOT isnan(TX_AMOUNT) AND coalesce(TX_TIME_DAYS >= 1, true)
    AND coalesce(TX_TIME_SECONDS BETWEEN 1 AND 86399, true)
    AND CUSTOMER_ID IN (SELECT CUSTOMER_ID FROM customer_profiles)
    AND TERMINAL_ID IN (SELECT TERMINAL_ID FROM terminal_profiles)
)"""

REFRESH_LABELLED_HISTORY_SQL = (
    GOOD_PAYMENTS_SQL + "," + LABELLED_PAYMENTS_SQL.removeprefix("WITH").replace("FROM payments p", "FROM good p") + """
SELECT TX_DATETIME, CUSTOMER_ID, TERMINAL_ID, TX_AMOUNT, TX_TIME_SECONDS, TX_TIME_DAYS, TX_FRAUD_SCENARIO, TX_FRAUD
FROM labelled
"""
)
