"""Jobs that help to investigate fraud: copied and tested cards, compromise periods, rings of linked cases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudlab.operators import cards as C
from fraudlab.operators import graph as G
from fraudlab.operators import periods as P
from fraudlab.operators import sliding as S
from fraudlab.plans.labelling import LABELLED_PAYMENTS_SQL, label_transactions
from fraudlab.sources import tables as T
from fraudlab.sources.workspace import new_run_dir


def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments too far from the customer's previous one for the time between them."""
    return C.impossible_travel(T.payments(spark, data_dir), T.terminal_profiles(spark, data_dir))


def card_testing_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of small payments on one card."""
    return C.card_testing_bursts(T.payments(spark, data_dir))


def compromise_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbroken compromise periods of terminals and customers, with the payments in them."""
    return P.compromise_periods(T.payments(spark, data_dir), T.terminal_schedule(spark, data_dir), T.customer_schedule(spark, data_dir))


def compromise_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and terminals linked by fraudulent payments, ring by ring."""
    return G.compromise_rings(label_transactions(spark, data_dir), T.terminal_profiles(spark, data_dir))


def rolling_terminal_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments and estimated distinct customers of each terminal's last 28 days, day by day.

    The daily sketches are stored once as a table, to which a new day could be added.
    """
    out = new_run_dir(spark, "daily-customers")
    S.daily_customers(T.payments(spark, data_dir)).write.parquet(out)
    return S.rolling_customers(spark.read.parquet(out))


def amount_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each day's amounts depart from those of the 28 days before."""
    return S.amount_drift(S.daily_amounts(T.payments(spark, data_dir)))


_PAID_AT_SQL = "CAST(TX_TIME_DAYS AS BIGINT) * 86400 + TX_TIME_SECONDS"
_START_SQL = "TIMESTAMP '2021-12-07 00:00:00'"

IMPOSSIBLE_TRAVEL_SQL = f"""
WITH places AS (
  SELECT DISTINCT TERMINAL_ID, x_terminal_id AS x, y_terminal_id AS y FROM terminal_profiles
  WHERE NOT isnan(x_terminal_id) AND NOT isnan(y_terminal_id)
),
visits AS (SELECT DISTINCT CUSTOMER_ID, {_PAID_AT_SQL} AS t, TERMINAL_ID, x, y FROM payments JOIN places USING (TERMINAL_ID)),
moves AS (
  SELECT *, lag(t) OVER w AS t0, lag(TERMINAL_ID) OVER w AS from_id, lag(x) OVER w AS x0, lag(y) OVER w AS y0
  FROM visits WINDOW w AS (PARTITION BY CUSTOMER_ID ORDER BY t, TERMINAL_ID)
)
SELECT CUSTOMER_ID, {_START_SQL} + to_seconds(t) AS TX_DATETIME, TERMINAL_ID, {_START_SQL} + to_seconds(t0) AS previous_datetime,
       from_id AS previous_terminal_id, sqrt((x - x0) * (x - x0) + (y - y0) * (y - y0)) AS distance, t - t0 AS elapsed_seconds
FROM moves WHERE sqrt((x - x0) * (x - x0) + (y - y0) * (y - y0)) * 3600 > 100 * (t - t0)
"""

CARD_TESTING_BURSTS_SQL = f"""
WITH small AS (
  SELECT DISTINCT CUSTOMER_ID, {_PAID_AT_SQL} AS t, TERMINAL_ID, TX_AMOUNT FROM payments WHERE TX_AMOUNT < 20 AND NOT isnan(TX_AMOUNT)
),
marked AS (SELECT *, coalesce(t - lag(t) OVER (PARTITION BY CUSTOMER_ID ORDER BY t), 3600) >= 3600 AS opens FROM small),
numbered AS (
  SELECT *, sum(opens::INT) OVER (PARTITION BY CUSTOMER_ID ORDER BY t RANGE UNBOUNDED PRECEDING) AS burst FROM marked
)
SELECT CUSTOMER_ID, {_START_SQL} + to_seconds(min(t)) AS first_datetime, {_START_SQL} + to_seconds(max(t)) AS last_datetime,
       count(*) AS n_payments, count(DISTINCT TERMINAL_ID) AS n_terminals, sum(TX_AMOUNT) AS amount_sum
FROM numbered GROUP BY CUSTOMER_ID, burst HAVING count(*) >= 3
"""

# Periods by listing every covered day; a day less its rank among them is the same all through a period.
COMPROMISE_PERIODS_SQL = """
WITH starts AS (
  SELECT DISTINCT 'terminal' AS kind, unnest([ter_1, ter_2]) AS entity_id, day, 28 AS length FROM compromised_terminals
  UNION SELECT DISTINCT 'customer', unnest([cust_1, cust_2]), day, 14 FROM compromised_customers
),
covered AS (
  SELECT DISTINCT kind, entity_id, unnest(range(day, day + length)) AS d FROM starts WHERE entity_id IS NOT NULL
),
grouped AS (SELECT *, d - row_number() OVER (PARTITION BY kind, entity_id ORDER BY d) AS g FROM covered),
periods AS (SELECT kind, entity_id, min(d) AS first_day, max(d) AS last_day FROM grouped GROUP BY kind, entity_id, g),
paid AS (
  SELECT 'terminal' AS kind, TERMINAL_ID AS entity_id, TX_TIME_DAYS AS d, TX_AMOUNT FROM payments
  UNION ALL SELECT 'customer', CUSTOMER_ID, TX_TIME_DAYS, TX_AMOUNT FROM payments
)
SELECT p.kind, p.entity_id, p.first_day, p.last_day,
       (SELECT count(*) FROM starts s WHERE s.kind = p.kind AND s.entity_id = p.entity_id AND s.day BETWEEN p.first_day AND p.last_day) AS n_compromises,
       count(x.entity_id) AS n_payments, coalesce(sum(x.TX_AMOUNT), 0) AS amount_sum
FROM periods p LEFT JOIN paid x ON x.kind = p.kind AND x.entity_id = p.entity_id AND x.d BETWEEN p.first_day AND p.last_day
GROUP BY ALL
"""
