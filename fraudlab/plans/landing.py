"""Jobs over the landed CSV payment feed and the CSV exports of payment tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlab import schemas
from fraudlab.functions.rules import epoch_day_utc
from fraudlab.operators import labels as L
from fraudlab.operators.quality import dedupe
from fraudlab.plans.labelling import WINDOW_DAYS_CTES
from fraudlab.sources import csvtext, landed
from fraudlab.sources import tables as T


def counted_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed lines of each batch's first delivery."""
    return landed.parse_lines(landed.first_deliveries(T.landed_lines(spark, data_dir)))


def ingest_landed_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid landed payments of each batch's first delivery, typed."""
    return landed.valid_payments(counted_lines(spark, data_dir))


def quarantine_landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines that cannot become payments, with the first reason that applies."""
    return landed.quarantined(counted_lines(spark, data_dir))


def merge_landed_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payment history merged with the valid landed payments, every payment held once."""
    incoming = ingest_landed_payments(spark, data_dir).select(*schemas.PAYMENT_COLUMNS)
    return dedupe(T.payments(spark, data_dir).unionByName(incoming))


def landing_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid landed payments per landing day and days of lateness."""
    parsed = counted_lines(spark, data_dir).where(F.col("reason").isNull())
    landing_day = (epoch_day_utc("landed_at") - F.lit(schemas.START_EPOCH_DAY)).cast("int")
    return (
        parsed.select(landing_day.alias("landing_day"), "TX_TIME_DAYS")
        .groupBy("landing_day", F.try_subtract("landing_day", "TX_TIME_DAYS").cast("int").alias("lateness_days"))
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )


def redelivered_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches that landed more than once, and whether every delivery holds the same lines.

    Sets are compared exactly: the deliveries agree when every distinct
    ``(line_no, line)`` of the batch occurs in all of them.
    """
    lines = T.landed_lines(spark, data_dir)
    per_batch = lines.groupBy("batch_id").agg(
        F.count_distinct("landed_at").alias("deliveries"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    ).where(F.col("deliveries") > 1)
    redone = lines.join(per_batch.select("batch_id", "deliveries", "first_landed_at"), "batch_id", "left_semi")
    presence = (
        redone.select("batch_id", "landed_at", "line_no", "line").distinct()
        .groupBy("batch_id", "line_no", "line").agg(F.count(F.lit(1)).alias("_in"))
        .groupBy("batch_id").agg(F.min("_in").alias("_min_in"))
    )
    firsts = redone.join(per_batch.select("batch_id", "first_landed_at"), "batch_id").where(
        F.col("landed_at") == F.col("first_landed_at")
    ).groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_lines"))
    return per_batch.join(presence, "batch_id").join(firsts, "batch_id", "left").select(
        "batch_id",
        F.col("deliveries").cast("long").alias("deliveries"),
        "first_landed_at",
        "last_landed_at",
        F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"),
        (F.col("_min_in") == F.col("deliveries")).alias("identical"),
    )


def export_payments_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payment history as headerless CSV text lines."""
    return csvtext.payment_lines(T.payments(spark, data_dir))


def export_labelled_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled payments as CSV text with one header line."""
    labelled = L.label_transactions(
        T.payments(spark, data_dir), T.terminal_schedule(spark, data_dir), T.customer_schedule(spark, data_dir)
    )
    return csvtext.labelled_lines(labelled)


# Validity and quarantine reasons of landed lines, first delivery of each batch only.
LANDED_LINES_SQL = r"""
WITH firsts AS (SELECT batch_id, min(landed_at) AS first_at FROM payment_csv GROUP BY batch_id),
counted AS (
  SELECT l.* FROM payment_csv l JOIN firsts f ON l.batch_id = f.batch_id AND l.landed_at = f.first_at
),
split AS (
  SELECT *, string_split(CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END, ',') AS fs
  FROM counted
),
fields AS (
  SELECT *, len(fs) AS nf,
         trim(fs[1], ' ') AS f1, trim(fs[2], ' ') AS f2, trim(fs[3], ' ') AS f3,
         trim(fs[4], ' ') AS f4, trim(fs[5], ' ') AS f5, trim(fs[6], ' ') AS f6
  FROM split
),
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(f1, '([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-9]{2}(\.[0-9]+)?)Z?')
              AND CAST(regexp_extract(f1, ':([0-9]{2}(\.[0-9]+)?)Z?$', 1) AS DOUBLE) < 60
         THEN TRY_CAST(replace(replace(f1, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS ts,
    CASE WHEN regexp_full_match(f2, '[+-]?[0-9]+') THEN TRY_CAST(f2 AS BIGINT) END AS cust,
    CASE WHEN regexp_full_match(f3, '[+-]?[0-9]+') THEN TRY_CAST(f3 AS BIGINT) END AS term,
    CASE WHEN regexp_full_match(f4, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(TRY_CAST(f4 AS DOUBLE)) THEN TRY_CAST(f4 AS DOUBLE) END AS amount,
    CASE WHEN regexp_full_match(f5, '[+-]?[0-9]+') THEN TRY_CAST(f5 AS INTEGER) END AS secs,
    CASE WHEN regexp_full_match(f6, '[+-]?[0-9]+') THEN TRY_CAST(f6 AS INTEGER) END AS days
  FROM fields
),
reasons AS (
  SELECT *,
    CASE WHEN regexp_full_match(line, '[ \r]*') THEN 'empty'
         WHEN lower(f1) = 'tx_datetime' THEN 'header'
         WHEN nf <> 6 THEN 'field_count'
         WHEN ts IS NULL THEN 'bad_datetime'
         WHEN cust IS NULL THEN 'bad_customer'
         WHEN term IS NULL THEN 'bad_terminal'
         WHEN amount IS NULL THEN 'bad_amount'
         WHEN secs IS NULL THEN 'bad_seconds'
         WHEN days IS NULL THEN 'bad_days' END AS reason
  FROM typed
)
"""

INGEST_LANDED_PAYMENTS_SQL = LANDED_LINES_SQL + """
SELECT batch_id, line_no, ts AS TX_DATETIME, cust AS CUSTOMER_ID, term AS TERMINAL_ID, amount AS TX_AMOUNT,
       secs AS TX_TIME_SECONDS, days AS TX_TIME_DAYS
FROM reasons WHERE reason IS NULL
"""

QUARANTINE_LANDED_LINES_SQL = LANDED_LINES_SQL + """
SELECT batch_id, line_no, line, reason FROM reasons WHERE reason IS NOT NULL
"""

MERGE_LANDED_PAYMENTS_SQL = LANDED_LINES_SQL + """
SELECT TX_DATETIME, CUSTOMER_ID, TERMINAL_ID, TX_AMOUNT, TX_TIME_SECONDS, TX_TIME_DAYS FROM payments
UNION
SELECT ts, cust, term, amount, secs, days FROM reasons WHERE reason IS NULL
"""

LANDING_LATENESS_SQL = LANDED_LINES_SQL + """
SELECT CAST(CAST(timezone('UTC', landed_at) AS DATE) - DATE '2021-12-07' AS INTEGER) AS landing_day,
       CAST(CAST(timezone('UTC', landed_at) AS DATE) - DATE '2021-12-07' - days AS INTEGER) AS lateness_days,
       CAST(count(*) AS BIGINT) AS n_lines
FROM reasons WHERE reason IS NULL GROUP BY 1, 2
"""

REDELIVERED_BATCHES_SQL = """
WITH per AS (
  SELECT batch_id, count(DISTINCT landed_at) AS deliveries, min(landed_at) AS first_at, max(landed_at) AS last_at
  FROM payment_csv GROUP BY batch_id HAVING count(DISTINCT landed_at) > 1
),
presence AS (
  SELECT batch_id, min(n_in) AS min_in FROM (
    SELECT batch_id, line_no, line, count(DISTINCT landed_at) AS n_in FROM payment_csv
    WHERE batch_id IN (SELECT batch_id FROM per) GROUP BY batch_id, line_no, line) GROUP BY batch_id
)
SELECT p.batch_id, CAST(p.deliveries AS BIGINT) AS deliveries, p.first_at AS first_landed_at,
       p.last_at AS last_landed_at,
       CAST((SELECT count(*) FROM payment_csv l WHERE l.batch_id = p.batch_id AND l.landed_at = p.first_at) AS BIGINT)
         AS n_lines,
       pr.min_in = p.deliveries AS identical
FROM per p JOIN presence pr ON p.batch_id = pr.batch_id
"""

STREAM_LABEL_LANDED_PAYMENTS_SQL = LANDED_LINES_SQL.rstrip() + "," + WINDOW_DAYS_CTES + """,
flagged AS (
  SELECT r.batch_id, r.line_no, r.ts AS TX_DATETIME, r.cust AS CUSTOMER_ID, r.term AS TERMINAL_ID,
         r.amount, r.secs AS TX_TIME_SECONDS, r.days AS TX_TIME_DAYS,
         CAST(CASE WHEN cw.entity_id IS NOT NULL THEN 3
                   WHEN tw.entity_id IS NOT NULL THEN 2
                   WHEN r.amount > 220 THEN 1 ELSE 0 END AS INTEGER) AS TX_FRAUD_SCENARIO
  FROM reasons r
  LEFT JOIN terminal_windows tw ON r.term = tw.entity_id AND r.days = tw.day
  LEFT JOIN customer_windows cw ON r.cust = cw.entity_id AND r.days = cw.day
  WHERE r.reason IS NULL
)
SELECT batch_id, line_no, TX_DATETIME, CUSTOMER_ID, TERMINAL_ID,
       CASE WHEN TX_FRAUD_SCENARIO = 3 THEN amount * 5 ELSE amount END AS TX_AMOUNT,
       TX_TIME_SECONDS, TX_TIME_DAYS, TX_FRAUD_SCENARIO,
       CAST(CASE WHEN TX_FRAUD_SCENARIO > 0 THEN 1 ELSE 0 END AS INTEGER) AS TX_FRAUD
FROM flagged
"""
