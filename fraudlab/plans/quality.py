"""Quality and bookkeeping jobs over the payment history and profile tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlab import schemas
from fraudlab.functions.rules import event_timestamp
from fraudlab.operators import quality as Q
from fraudlab.operators import rows as R
from fraudlab.sources import tables as T

# Columns whose ascending order (nulls first) assigns payment IDs.
PAYMENT_ID_ORDER = ["TX_DATETIME", "CUSTOMER_ID", "TERMINAL_ID", "TX_TIME_DAYS", "TX_TIME_SECONDS", "TX_AMOUNT"]


def validate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment rows breaking the table's rules, with the rules each breaks."""
    return Q.validate_payments(
        T.payments(spark, data_dir), T.customer_profiles(spark, data_dir), T.terminal_profiles(spark, data_dir)
    )


def orphan_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments whose customer or terminal is missing from the profiles."""
    return Q.orphan_payments(
        T.payments(spark, data_dir), T.customer_profiles(spark, data_dir), T.terminal_profiles(spark, data_dir)
    )


def duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments occurring more than once, with their number of copies."""
    return Q.duplicate_rows(T.payments(spark, data_dir))


def dedupe_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payment history with exact repeat rows removed."""
    return Q.dedupe(T.payments(spark, data_dir))


def validate_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile IDs with missing, repeated, conflicting or impossible values."""
    return Q.validate_profiles(T.customer_profiles(spark, data_dir), T.terminal_profiles(spark, data_dir))


def validate_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compromise schedule rows with issues, from both schedules."""
    last_day = R.max_day(T.payments(spark, data_dir))
    t = Q.validate_schedule(
        T.terminal_schedule(spark, data_dir), "terminal", "ter_1", "ter_2",
        T.terminal_profiles(spark, data_dir), "TERMINAL_ID", last_day,
    )
    c = Q.validate_schedule(
        T.customer_schedule(spark, data_dir), "customer", "cust_1", "cust_2",
        T.customer_profiles(spark, data_dir), "CUSTOMER_ID", last_day,
    )
    return t.unionByName(c)


def customer_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed payments per customer and day: rows, distinct rows and money."""
    tx = T.payments(spark, data_dir)
    return tx.groupBy("CUSTOMER_ID", "TX_TIME_DAYS").agg(
        F.count(F.lit(1)).alias("n_payments"),
        F.count_distinct(F.struct(*schemas.PAYMENT_COLUMNS)).alias("n_distinct"),
        F.sum("TX_AMOUNT").alias("amount_sum"),
    )


def terminal_day_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments and distinct customers per terminal and day, with the terminal's share of the day."""
    tx = T.payments(spark, data_dir)
    per = tx.groupBy("TERMINAL_ID", "TX_TIME_DAYS").agg(
        F.count(F.lit(1)).alias("n_payments"), F.count_distinct("CUSTOMER_ID").alias("n_customers")
    )
    days = tx.groupBy("TX_TIME_DAYS").agg(F.count(F.lit(1)).alias("_day_total"))
    return per.join(days, "TX_TIME_DAYS").select(
        "TERMINAL_ID", "TX_TIME_DAYS", "n_payments", "n_customers",
        (F.col("n_payments") / F.col("_day_total")).alias("day_share"),
    )


def customer_activity_vs_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed payment rate and mean amount next to each customer's profile values."""
    tx = T.payments(spark, data_dir)
    customers = T.customer_profiles(spark, data_dir).dropDuplicates(["CUSTOMER_ID"])
    per = tx.groupBy("CUSTOMER_ID").agg(F.count(F.lit(1)).alias("_n"), F.avg("TX_AMOUNT").alias("_mean"))
    n_days = R.max_day(tx)
    j = customers.join(per, "CUSTOMER_ID", "left")
    n = F.coalesce("_n", F.lit(0)).cast("long")
    return j.select(
        "CUSTOMER_ID",
        "mean_nb_tx_per_day",
        (n / n_days).cast("double").alias("observed_rate"),
        "mean_amount",
        F.col("_mean").alias("observed_mean_amount"),
        n.alias("n_payments"),
    )


def assign_payment_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment row with a dense, reproducible TX_ID in time order."""
    numbered = R.number_copies(T.payments(spark, data_dir), [F.asc_nulls_first(c) for c in PAYMENT_ID_ORDER], "TX_ID")
    return numbered.select("TX_ID", *schemas.PAYMENT_COLUMNS)


def repair_payment_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timestamps rebuilt from day number and second of day, flagging rows that changed."""
    tx = T.payments(spark, data_dir)
    rebuilt = event_timestamp("TX_TIME_DAYS", "TX_TIME_SECONDS")
    return tx.select(
        rebuilt.alias("TX_DATETIME"),
        "CUSTOMER_ID", "TERMINAL_ID", "TX_AMOUNT", "TX_TIME_SECONDS", "TX_TIME_DAYS",
        (~rebuilt.eqNullSafe(F.col("TX_DATETIME"))).alias("repaired"),
    )


_START = "TIMESTAMP '2021-12-07 00:00:00'"

VALIDATE_PAYMENTS_SQL = f"""
WITH kc AS (SELECT DISTINCT CUSTOMER_ID FROM customer_profiles),
     kt AS (SELECT DISTINCT TERMINAL_ID FROM terminal_profiles),
r AS (
  SELECT p.*, list_sort(list_filter([
      CASE WHEN p.TX_AMOUNT IS NOT NULL AND (isnan(p.TX_AMOUNT) OR p.TX_AMOUNT <= 0) THEN 'amount_not_positive' END,
      CASE WHEN p.TX_DATETIME IS DISTINCT FROM {_START} + to_days(p.TX_TIME_DAYS) + to_seconds(p.TX_TIME_SECONDS)
           THEN 'datetime_mismatch' END,
      CASE WHEN p.TX_TIME_DAYS < 1 THEN 'day_out_of_range' END,
      CASE WHEN p.TX_AMOUNT IS NULL THEN 'null_amount' END,
      CASE WHEN p.TX_TIME_SECONDS < 1 OR p.TX_TIME_SECONDS > 86399 THEN 'seconds_out_of_day' END,
      CASE WHEN kc.CUSTOMER_ID IS NULL THEN 'unknown_customer' END,
      CASE WHEN kt.TERMINAL_ID IS NULL THEN 'unknown_terminal' END], lambda x: x IS NOT NULL)) AS reasons
  FROM payments p
  LEFT JOIN kc ON p.CUSTOMER_ID = kc.CUSTOMER_ID
  LEFT JOIN kt ON p.TERMINAL_ID = kt.TERMINAL_ID
)
SELECT * FROM r WHERE len(reasons) > 0
"""

ORPHAN_PAYMENTS_SQL = """
WITH kc AS (SELECT DISTINCT CUSTOMER_ID FROM customer_profiles),
     kt AS (SELECT DISTINCT TERMINAL_ID FROM terminal_profiles)
SELECT p.*, kc.CUSTOMER_ID IS NULL AS missing_customer, kt.TERMINAL_ID IS NULL AS missing_terminal
FROM payments p
LEFT JOIN kc ON p.CUSTOMER_ID = kc.CUSTOMER_ID
LEFT JOIN kt ON p.TERMINAL_ID = kt.TERMINAL_ID
WHERE kc.CUSTOMER_ID IS NULL OR kt.TERMINAL_ID IS NULL
"""

DUPLICATE_PAYMENTS_SQL = """
SELECT TX_DATETIME, CUSTOMER_ID, TERMINAL_ID, TX_AMOUNT, TX_TIME_SECONDS, TX_TIME_DAYS,
       CAST(count(*) AS BIGINT) AS copies
FROM payments GROUP BY ALL HAVING count(*) > 1
"""

DEDUPE_PAYMENTS_SQL = """
SELECT DISTINCT TX_DATETIME, CUSTOMER_ID, TERMINAL_ID, TX_AMOUNT, TX_TIME_SECONDS, TX_TIME_DAYS FROM payments
"""

VALIDATE_PROFILES_SQL = """
WITH tv AS (SELECT *, count(*) AS n FROM terminal_profiles GROUP BY ALL),
     cv AS (SELECT *, count(*) AS n FROM customer_profiles GROUP BY ALL),
t AS (
  SELECT 'terminal' AS kind, TERMINAL_ID AS id, list_sort(list_filter([
      CASE WHEN bool_or(x_terminal_id IS NULL OR y_terminal_id IS NULL) THEN 'no_location' END,
      CASE WHEN max(n) > 1 THEN 'repeated' END,
      CASE WHEN count(*) > 1 THEN 'conflicting' END], lambda x: x IS NOT NULL)) AS reasons,
      CAST(sum(n) AS BIGINT) AS n_rows
  FROM tv GROUP BY TERMINAL_ID
),
c AS (
  SELECT 'customer' AS kind, CUSTOMER_ID AS id, list_sort(list_filter([
      CASE WHEN bool_or(x_customer_id IS NULL OR y_customer_id IS NULL) THEN 'no_location' END,
      CASE WHEN max(n) > 1 THEN 'repeated' END,
      CASE WHEN count(*) > 1 THEN 'conflicting' END,
      CASE WHEN bool_or(mean_nb_tx_per_day IS NULL) THEN 'no_rate' END,
      CASE WHEN bool_or(isnan(mean_nb_tx_per_day) OR mean_nb_tx_per_day < 0) THEN 'bad_rate' END,
      CASE WHEN bool_or(mean_amount IS NULL OR isnan(mean_amount) OR mean_amount <= 0 OR std_amount IS NULL
                        OR isnan(std_amount) OR std_amount < 0) THEN 'bad_amount' END], lambda x: x IS NOT NULL)) AS reasons,
      CAST(sum(n) AS BIGINT) AS n_rows
  FROM cv GROUP BY CUSTOMER_ID
)
SELECT * FROM t WHERE len(reasons) > 0
UNION ALL
SELECT * FROM c WHERE len(reasons) > 0
"""

VALIDATE_SCHEDULES_SQL = """
WITH last AS (SELECT max(TX_TIME_DAYS) AS m FROM payments),
s AS (
  SELECT 'terminal' AS kind, ter_1 AS first_id, ter_2 AS second_id, day,
         count(*) OVER (PARTITION BY ter_1, ter_2, day) AS copies,
         ter_1 IS NOT NULL AND ter_1 NOT IN (SELECT TERMINAL_ID FROM terminal_profiles) AS unknown1,
         ter_2 IS NOT NULL AND ter_2 NOT IN (SELECT TERMINAL_ID FROM terminal_profiles) AS unknown2
  FROM compromised_terminals
  UNION ALL
  SELECT 'customer', cust_1, cust_2, day, count(*) OVER (PARTITION BY cust_1, cust_2, day),
         cust_1 IS NOT NULL AND cust_1 NOT IN (SELECT CUSTOMER_ID FROM customer_profiles),
         cust_2 IS NOT NULL AND cust_2 NOT IN (SELECT CUSTOMER_ID FROM customer_profiles)
  FROM compromised_customers
),
r AS (
  SELECT kind, first_id, second_id, day, list_sort(list_filter([
      CASE WHEN second_id = first_id THEN 'same_entity' END,
      CASE WHEN second_id IS NULL THEN 'missing_entity' END,
      CASE WHEN unknown1 OR unknown2 THEN 'unknown_entity' END,
      CASE WHEN day < 1 OR day > (SELECT m FROM last) THEN 'day_out_of_range' END,
      CASE WHEN copies > 1 THEN 'repeated' END], lambda x: x IS NOT NULL)) AS reasons
  FROM s
)
SELECT * FROM r WHERE len(reasons) > 0
"""

CUSTOMER_DAY_COUNTS_SQL = """
SELECT CUSTOMER_ID, TX_TIME_DAYS, CAST(count(*) AS BIGINT) AS n_payments,
       CAST(count(DISTINCT (TX_DATETIME, CUSTOMER_ID, TERMINAL_ID, TX_AMOUNT, TX_TIME_SECONDS, TX_TIME_DAYS)) AS BIGINT)
         AS n_distinct,
       sum(TX_AMOUNT) AS amount_sum
FROM payments GROUP BY CUSTOMER_ID, TX_TIME_DAYS
"""

TERMINAL_DAY_LOAD_SQL = """
SELECT TERMINAL_ID, TX_TIME_DAYS, CAST(count(*) AS BIGINT) AS n_payments,
       CAST(count(DISTINCT CUSTOMER_ID) AS BIGINT) AS n_customers,
       count(*) / sum(count(*)) OVER (PARTITION BY TX_TIME_DAYS) AS day_share
FROM payments GROUP BY TERMINAL_ID, TX_TIME_DAYS
"""

CUSTOMER_ACTIVITY_VS_PROFILE_SQL = """
WITH c AS (SELECT DISTINCT * FROM customer_profiles),
per AS (SELECT CUSTOMER_ID, count(*) AS n, avg(TX_AMOUNT) AS m FROM payments GROUP BY CUSTOMER_ID)
SELECT c.CUSTOMER_ID, c.mean_nb_tx_per_day,
       CAST(coalesce(per.n, 0) AS DOUBLE) / (SELECT max(TX_TIME_DAYS) FROM payments) AS observed_rate,
       c.mean_amount, per.m AS observed_mean_amount, CAST(coalesce(per.n, 0) AS BIGINT) AS n_payments
FROM c LEFT JOIN per ON c.CUSTOMER_ID = per.CUSTOMER_ID
"""

ASSIGN_PAYMENT_IDS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY TX_DATETIME NULLS FIRST, CUSTOMER_ID NULLS FIRST, TERMINAL_ID NULLS FIRST,
                                TX_TIME_DAYS NULLS FIRST, TX_TIME_SECONDS NULLS FIRST, TX_AMOUNT NULLS FIRST) AS BIGINT)
         AS TX_ID,
       TX_DATETIME, CUSTOMER_ID, TERMINAL_ID, TX_AMOUNT, TX_TIME_SECONDS, TX_TIME_DAYS
FROM payments
"""

REPAIR_PAYMENT_TIMESTAMPS_SQL = f"""
SELECT {_START} + to_days(TX_TIME_DAYS) + to_seconds(TX_TIME_SECONDS) AS TX_DATETIME,
       CUSTOMER_ID, TERMINAL_ID, TX_AMOUNT, TX_TIME_SECONDS, TX_TIME_DAYS,
       ({_START} + to_days(TX_TIME_DAYS) + to_seconds(TX_TIME_SECONDS)) IS DISTINCT FROM TX_DATETIME AS repaired
FROM payments
"""
