"""Labelling queries over a data folder: labelled payments and the reports built on them.

Each function takes a session and the folder holding the tables and returns
a DataFrame; nothing is collected. The ``*_SQL`` constants state the same
results in plain SQL over tables registered under their names; the test
suite runs them on DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlab import schemas
from fraudlab.operators import labels as L
from fraudlab.operators import reports as R
from fraudlab.operators import windows as W
from fraudlab.sources import tables as T


def _labelled(spark: SparkSession, data_dir: str, keep_original: bool = False, dedupe: bool = True) -> DataFrame:
    tx = T.payments(spark, data_dir)
    if keep_original:
        tx = tx.withColumn("_original_amount", F.col("TX_AMOUNT"))
    return L.label_transactions(
        tx, T.terminal_schedule(spark, data_dir), T.customer_schedule(spark, data_dir), dedupe=dedupe
    )


def label_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment row labelled with its fraud scenario and flag."""
    return _labelled(spark, data_dir)


def label_transactions_with_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled payments keeping one copy per combination of matching window entries."""
    return _labelled(spark, data_dir, dedupe=False)


def mark_terminal_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments with ``compr_term``: 1 inside one of the terminal's 28-day compromise windows."""
    return W.mark_terminal_windows(T.payments(spark, data_dir), T.terminal_schedule(spark, data_dir))


def mark_customer_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments with ``compr_cust``: 1 inside one of the customer's 14-day compromise windows."""
    return W.mark_customer_windows(T.payments(spark, data_dir), T.customer_schedule(spark, data_dir))


def compromise_window_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (kind, entity, day) rows covered by either compromise schedule."""
    return R.window_days_by_kind(
        T.terminal_schedule(spark, data_dir),
        T.customer_schedule(spark, data_dir),
        schemas.TERMINAL_DAYS,
        schemas.CUSTOMER_DAYS,
    ).select("kind", F.col("entity_id").cast("long"), F.col("day").cast("int"))


def fraud_scenario_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments per fraud scenario (all four always present) and their share."""
    return R.scenario_counts(_labelled(spark, data_dir))


def daily_scenario_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments and labelled money per day and scenario."""
    return R.daily_scenario_counts(_labelled(spark, data_dir))


def terminal_fraud_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments, fraud and terminal-compromise payments per terminal."""
    return R.terminal_fraud_summary(_labelled(spark, data_dir))


def customer_fraud_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments per scenario and labelled fraudulent money per customer."""
    return R.customer_fraud_summary(_labelled(spark, data_dir))


def top_fraud_terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 terminals with the most fraudulent payments."""
    return R.top_fraud_terminals(_labelled(spark, data_dir), 20)


def fraud_amount_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments and money per scenario before and after the customer-compromise inflation."""
    return R.fraud_amount_summary(_labelled(spark, data_dir, keep_original=True), "_original_amount")


def hourly_fraud_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments and fraud per hour of the day."""
    return R.hourly_fraud_share(_labelled(spark, data_dir))


def amount_quantiles_by_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate amount percentiles per scenario."""
    return R.amount_quantiles_by_scenario(_labelled(spark, data_dir))


def approx_distinct_customers_per_terminal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based count of distinct customers per terminal."""
    return R.approx_distinct_customers_per_terminal(T.payments(spark, data_dir))


def scenario_overlap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments per combination of the three fraud rules, before priority hides overlaps."""
    tx = T.payments(spark, data_dir)
    marked = W.mark_terminal_windows(tx, T.terminal_schedule(spark, data_dir))
    marked = W.mark_customer_windows(marked, T.customer_schedule(spark, data_dir))
    return R.scenario_overlap(marked, schemas.AMOUNT_THRESHOLD)


def active_compromises_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terminals and customers under an active window on every payment day."""
    windows = R.window_days_by_kind(
        T.terminal_schedule(spark, data_dir),
        T.customer_schedule(spark, data_dir),
        schemas.TERMINAL_DAYS,
        schemas.CUSTOMER_DAYS,
    )
    return R.active_compromises_per_day(T.payments(spark, data_dir), windows)


def compromise_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments and original money inside each compromise's window."""
    return R.compromise_impact(
        T.payments(spark, data_dir),
        T.terminal_schedule(spark, data_dir),
        T.customer_schedule(spark, data_dir),
        schemas.TERMINAL_DAYS,
        schemas.CUSTOMER_DAYS,
    )


def max_payment_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric maximum day number and the number of payment rows."""
    return T.payments(spark, data_dir).agg(
        F.max("TX_TIME_DAYS").cast("int").alias("max_day"), F.count(F.lit(1)).alias("n_rows")
    )


# Distinct (entity, day) rows covered by each schedule's windows, as SQL common table expressions.
WINDOW_DAYS_CTES = """
terminal_windows AS (
  SELECT DISTINCT s.entity_id, s.start_day + r.i AS day
  FROM (SELECT unnest([ter_1, ter_2]) AS entity_id, day AS start_day FROM compromised_terminals) s
  CROSS JOIN range(28) AS r(i)
  WHERE s.entity_id IS NOT NULL
),
customer_windows AS (
  SELECT DISTINCT s.entity_id, s.start_day + r.i AS day
  FROM (SELECT unnest([cust_1, cust_2]) AS entity_id, day AS start_day FROM compromised_customers) s
  CROSS JOIN range(14) AS r(i)
  WHERE s.entity_id IS NOT NULL
)"""

# Compromise windows and labelled payments, shared by the SQL statements below.
LABELLED_PAYMENTS_SQL = "WITH" + WINDOW_DAYS_CTES + """,
flagged AS (
  SELECT p.*,
         CAST(CASE WHEN cw.entity_id IS NOT NULL THEN 3
                   WHEN tw.entity_id IS NOT NULL THEN 2
                   WHEN p.TX_AMOUNT > 220 THEN 1 ELSE 0 END AS INTEGER) AS TX_FRAUD_SCENARIO
  FROM payments p
  LEFT JOIN terminal_windows tw ON p.TERMINAL_ID = tw.entity_id AND p.TX_TIME_DAYS = tw.day
  LEFT JOIN customer_windows cw ON p.CUSTOMER_ID = cw.entity_id AND p.TX_TIME_DAYS = cw.day
),
labelled AS (
  SELECT TX_DATETIME, CUSTOMER_ID, TERMINAL_ID,
         CASE WHEN TX_FRAUD_SCENARIO = 3 THEN TX_AMOUNT * 5 ELSE TX_AMOUNT END AS TX_AMOUNT,
         TX_TIME_SECONDS, TX_TIME_DAYS, TX_FRAUD_SCENARIO,
         CAST(CASE WHEN TX_FRAUD_SCENARIO > 0 THEN 1 ELSE 0 END AS INTEGER) AS TX_FRAUD,
         TX_AMOUNT AS original_amount
  FROM flagged
)
"""

LABEL_TRANSACTIONS_SQL = LABELLED_PAYMENTS_SQL + """
SELECT TX_DATETIME, CUSTOMER_ID, TERMINAL_ID, TX_AMOUNT, TX_TIME_SECONDS, TX_TIME_DAYS,
       TX_FRAUD_SCENARIO, TX_FRAUD
FROM labelled
"""

LABEL_TRANSACTIONS_WITH_COPIES_SQL = """
WITH terminal_entries AS (
  SELECT s.entity_id, s.start_day + r.i AS day
  FROM (SELECT unnest([ter_1, ter_2]) AS entity_id, day AS start_day FROM compromised_terminals) s
  CROSS JOIN range(28) AS r(i)
  WHERE s.entity_id IS NOT NULL
),
customer_entries AS (
  SELECT s.entity_id, s.start_day + r.i AS day
  FROM (SELECT unnest([cust_1, cust_2]) AS entity_id, day AS start_day FROM compromised_customers) s
  CROSS JOIN range(14) AS r(i)
  WHERE s.entity_id IS NOT NULL
),
flagged AS (
  SELECT p.*,
         CAST(CASE WHEN cw.entity_id IS NOT NULL THEN 3
                   WHEN tw.entity_id IS NOT NULL THEN 2
                   WHEN p.TX_AMOUNT > 220 THEN 1 ELSE 0 END AS INTEGER) AS TX_FRAUD_SCENARIO
  FROM payments p
  LEFT JOIN terminal_entries tw ON p.TERMINAL_ID = tw.entity_id AND p.TX_TIME_DAYS = tw.day
  LEFT JOIN customer_entries cw ON p.CUSTOMER_ID = cw.entity_id AND p.TX_TIME_DAYS = cw.day
)
SELECT TX_DATETIME, CUSTOMER_ID, TERMINAL_ID,
       CASE WHEN TX_FRAUD_SCENARIO = 3 THEN TX_AMOUNT * 5 ELSE TX_AMOUNT END AS TX_AMOUNT,
       TX_TIME_SECONDS, TX_TIME_DAYS, TX_FRAUD_SCENARIO,
       CAST(CASE WHEN TX_FRAUD_SCENARIO > 0 THEN 1 ELSE 0 END AS INTEGER) AS TX_FRAUD
FROM flagged
"""

FRAUD_SCENARIO_COUNTS_SQL = LABELLED_PAYMENTS_SQL + """
SELECT CAST(s.scenario AS INTEGER) AS TX_FRAUD_SCENARIO,
       CAST(count(l.TX_FRAUD_SCENARIO) AS BIGINT) AS n_payments,
       CAST(count(l.TX_FRAUD_SCENARIO) AS DOUBLE) / (SELECT count(*) FROM payments) AS share
FROM (SELECT unnest([0, 1, 2, 3]) AS scenario) s
LEFT JOIN labelled l ON l.TX_FRAUD_SCENARIO = s.scenario
GROUP BY s.scenario
"""

DAILY_SCENARIO_COUNTS_SQL = LABELLED_PAYMENTS_SQL + """
SELECT TX_TIME_DAYS, TX_FRAUD_SCENARIO, CAST(count(*) AS BIGINT) AS n_payments,
       sum(TX_AMOUNT) AS amount_sum
FROM labelled GROUP BY TX_TIME_DAYS, TX_FRAUD_SCENARIO
"""

TERMINAL_FRAUD_SUMMARY_SQL = LABELLED_PAYMENTS_SQL + """
SELECT TERMINAL_ID, CAST(count(*) AS BIGINT) AS n_payments,
       CAST(count(*) FILTER (WHERE TX_FRAUD = 1) AS BIGINT) AS n_fraud,
       CAST(count(*) FILTER (WHERE TX_FRAUD_SCENARIO = 2) AS BIGINT) AS n_scenario_2,
       CAST(count(*) FILTER (WHERE TX_FRAUD = 1) AS DOUBLE) / count(*) AS fraud_share
FROM labelled GROUP BY TERMINAL_ID
"""

CUSTOMER_FRAUD_SUMMARY_SQL = LABELLED_PAYMENTS_SQL + """
SELECT CUSTOMER_ID, CAST(count(*) AS BIGINT) AS n_payments,
       CAST(count(*) FILTER (WHERE TX_FRAUD_SCENARIO = 1) AS BIGINT) AS n_scenario_1,
       CAST(count(*) FILTER (WHERE TX_FRAUD_SCENARIO = 2) AS BIGINT) AS n_scenario_2,
       CAST(count(*) FILTER (WHERE TX_FRAUD_SCENARIO = 3) AS BIGINT) AS n_scenario_3,
       coalesce(sum(TX_AMOUNT) FILTER (WHERE TX_FRAUD = 1), 0.0) AS fraud_amount
FROM labelled GROUP BY CUSTOMER_ID
"""

TOP_FRAUD_TERMINALS_SQL = LABELLED_PAYMENTS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY n_fraud DESC, TERMINAL_ID) AS INTEGER) AS rank,
       TERMINAL_ID, n_fraud, n_payments
FROM (SELECT TERMINAL_ID, CAST(count(*) FILTER (WHERE TX_FRAUD = 1) AS BIGINT) AS n_fraud,
             CAST(count(*) AS BIGINT) AS n_payments
      FROM labelled GROUP BY TERMINAL_ID) t
WHERE n_fraud > 0
ORDER BY n_fraud DESC, TERMINAL_ID
LIMIT 20
"""

FRAUD_AMOUNT_SUMMARY_SQL = LABELLED_PAYMENTS_SQL + """
SELECT TX_FRAUD_SCENARIO, CAST(count(*) AS BIGINT) AS n_payments,
       CAST(count(*) FILTER (WHERE TX_AMOUNT IS NULL) AS BIGINT) AS n_null_amount,
       coalesce(sum(original_amount), 0.0) AS amount_before,
       coalesce(sum(TX_AMOUNT), 0.0) AS amount_after
FROM labelled GROUP BY TX_FRAUD_SCENARIO
"""

HOURLY_FRAUD_SHARE_SQL = LABELLED_PAYMENTS_SQL + """
SELECT CAST(floor(TX_TIME_SECONDS / 3600) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS n_payments,
       CAST(count(*) FILTER (WHERE TX_FRAUD = 1) AS BIGINT) AS n_fraud,
       CAST(count(*) FILTER (WHERE TX_FRAUD = 1) AS DOUBLE) / count(*) AS fraud_share
FROM labelled GROUP BY 1
"""

SCENARIO_OVERLAP_REPORT_SQL = LABELLED_PAYMENTS_SQL + """
SELECT cw_hit AS customer_hit, tw_hit AS terminal_hit, high_amount, CAST(count(*) AS BIGINT) AS n_payments
FROM (
  SELECT cw.entity_id IS NOT NULL AS cw_hit, tw.entity_id IS NOT NULL AS tw_hit,
         coalesce(p.TX_AMOUNT > 220, false) AS high_amount
  FROM payments p
  LEFT JOIN terminal_windows tw ON p.TERMINAL_ID = tw.entity_id AND p.TX_TIME_DAYS = tw.day
  LEFT JOIN customer_windows cw ON p.CUSTOMER_ID = cw.entity_id AND p.TX_TIME_DAYS = cw.day
) x GROUP BY 1, 2, 3
"""

MARK_TERMINAL_WINDOWS_SQL = LABELLED_PAYMENTS_SQL + """
SELECT p.*, CAST(CASE WHEN tw.entity_id IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS compr_term
FROM payments p
LEFT JOIN terminal_windows tw ON p.TERMINAL_ID = tw.entity_id AND p.TX_TIME_DAYS = tw.day
"""

MARK_CUSTOMER_WINDOWS_SQL = LABELLED_PAYMENTS_SQL + """
SELECT p.*, CAST(CASE WHEN cw.entity_id IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS compr_cust
FROM payments p
LEFT JOIN customer_windows cw ON p.CUSTOMER_ID = cw.entity_id AND p.TX_TIME_DAYS = cw.day
"""

COMPROMISE_WINDOW_DAYS_SQL = LABELLED_PAYMENTS_SQL + """
SELECT 'terminal' AS kind, CAST(entity_id AS BIGINT) AS entity_id, CAST(day AS INTEGER) AS day FROM terminal_windows
UNION ALL
SELECT 'customer', CAST(entity_id AS BIGINT), CAST(day AS INTEGER) FROM customer_windows
"""

ACTIVE_COMPROMISES_PER_DAY_SQL = LABELLED_PAYMENTS_SQL + """
SELECT CAST(d.day AS INTEGER) AS day,
       CAST((SELECT count(*) FROM terminal_windows w WHERE w.day = d.day) AS BIGINT) AS n_terminals,
       CAST((SELECT count(*) FROM customer_windows w WHERE w.day = d.day) AS BIGINT) AS n_customers
FROM (SELECT unnest(range(1, (SELECT max(TX_TIME_DAYS) FROM payments) + 1)) AS day) d
"""

COMPROMISE_IMPACT_SQL = """
WITH comp AS (
  SELECT DISTINCT 'terminal' AS kind, entity_id, start_day, 28 AS len
  FROM (SELECT unnest([ter_1, ter_2]) AS entity_id, day AS start_day FROM compromised_terminals)
  WHERE entity_id IS NOT NULL
  UNION
  SELECT DISTINCT 'customer', entity_id, start_day, 14
  FROM (SELECT unnest([cust_1, cust_2]) AS entity_id, day AS start_day FROM compromised_customers)
  WHERE entity_id IS NOT NULL
)
SELECT c.kind, CAST(c.entity_id AS BIGINT) AS entity_id, CAST(c.start_day AS INTEGER) AS start_day,
       CAST(count(p.TX_TIME_DAYS) AS BIGINT) AS n_payments,
       coalesce(sum(p.TX_AMOUNT), 0.0) AS amount_sum
FROM comp c
LEFT JOIN payments p
  ON (CASE WHEN c.kind = 'terminal' THEN p.TERMINAL_ID ELSE p.CUSTOMER_ID END) = c.entity_id
 AND p.TX_TIME_DAYS BETWEEN c.start_day AND c.start_day + c.len - 1
GROUP BY c.kind, c.entity_id, c.start_day
"""

MAX_PAYMENT_DAY_SQL = """
SELECT CAST(max(TX_TIME_DAYS) AS INTEGER) AS max_day, CAST(count(*) AS BIGINT) AS n_rows FROM payments
"""

APPROX_DISTINCT_CUSTOMERS_PER_TERMINAL_EXACT_SQL = """
SELECT TERMINAL_ID, CAST(count(DISTINCT CUSTOMER_ID) AS BIGINT) AS n_customers_exact,
       CAST(count(*) AS BIGINT) AS n_payments
FROM payments GROUP BY TERMINAL_ID
"""
