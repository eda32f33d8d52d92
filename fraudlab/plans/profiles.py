"""Neighbourhood jobs over the profile tables: radius pairs, neighbour lists and catchments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudlab.operators import nearest as N
from fraudlab.operators import spatial as S
from fraudlab.sources import tables as T


def terminal_customer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer and terminal strictly within radius 5 of each other, with their distance."""
    return S.customer_terminal_pairs(T.customer_profiles(spark, data_dir), T.terminal_profiles(spark, data_dir))


def attach_available_terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer profiles with the sorted list of terminals within radius 5."""
    return S.available_terminals(T.customer_profiles(spark, data_dir), T.terminal_profiles(spark, data_dir))


def terminal_catchment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers living within radius 5 of each terminal."""
    return S.terminal_catchment(T.customer_profiles(spark, data_dir), T.terminal_profiles(spark, data_dir))


def customers_without_nearby_terminal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with no terminal within radius 5, who therefore get no generated payments."""
    return S.customers_without_nearby_terminal(
        T.customer_profiles(spark, data_dir), T.terminal_profiles(spark, data_dir)
    )


def customer_terminal_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments per customer and terminal, and whether the terminal is near the customer's home."""
    return S.customer_terminal_usage(
        T.payments(spark, data_dir), T.customer_profiles(spark, data_dir), T.terminal_profiles(spark, data_dir)
    )


def nearest_terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest terminals of every customer with a location, however far away."""
    return N.nearest_terminals(T.customer_profiles(spark, data_dir), T.terminal_profiles(spark, data_dir))


# All strictly-within-radius pairs by brute force over distinct profiles.
TERMINAL_CUSTOMER_PAIRS_SQL = """
WITH c AS (SELECT DISTINCT * FROM customer_profiles), t AS (SELECT DISTINCT * FROM terminal_profiles)
SELECT c.CUSTOMER_ID, t.TERMINAL_ID,
       sqrt((c.x_customer_id - t.x_terminal_id) * (c.x_customer_id - t.x_terminal_id)
          + (c.y_customer_id - t.y_terminal_id) * (c.y_customer_id - t.y_terminal_id)) AS distance
FROM c, t
WHERE (c.x_customer_id - t.x_terminal_id) * (c.x_customer_id - t.x_terminal_id)
    + (c.y_customer_id - t.y_terminal_id) * (c.y_customer_id - t.y_terminal_id) < 25
"""

ATTACH_AVAILABLE_TERMINALS_SQL = """
WITH c AS (SELECT DISTINCT * FROM customer_profiles), t AS (SELECT DISTINCT * FROM terminal_profiles),
pairs AS (
  SELECT c.CUSTOMER_ID, t.TERMINAL_ID FROM c, t
  WHERE (c.x_customer_id - t.x_terminal_id) * (c.x_customer_id - t.x_terminal_id)
      + (c.y_customer_id - t.y_terminal_id) * (c.y_customer_id - t.y_terminal_id) < 25
)
SELECT c.CUSTOMER_ID, c.x_customer_id, c.y_customer_id, c.mean_amount, c.std_amount, c.mean_nb_tx_per_day,
       coalesce((SELECT list(DISTINCT p.TERMINAL_ID ORDER BY p.TERMINAL_ID) FROM pairs p
                 WHERE p.CUSTOMER_ID = c.CUSTOMER_ID), []::BIGINT[]) AS available_terminals
FROM c
"""

TERMINAL_CATCHMENT_SQL = """
WITH c AS (SELECT DISTINCT * FROM customer_profiles), t AS (SELECT DISTINCT * FROM terminal_profiles)
SELECT t.TERMINAL_ID,
       CAST((SELECT count(*) FROM c
             WHERE (c.x_customer_id - t.x_terminal_id) * (c.x_customer_id - t.x_terminal_id)
                 + (c.y_customer_id - t.y_terminal_id) * (c.y_customer_id - t.y_terminal_id) < 25) AS BIGINT)
         AS n_customers,
       t.x_terminal_id IS NOT NULL AND t.y_terminal_id IS NOT NULL AS has_location
FROM t
"""

CUSTOMERS_WITHOUT_NEARBY_TERMINAL_SQL = """
WITH c AS (SELECT DISTINCT * FROM customer_profiles), t AS (SELECT DISTINCT * FROM terminal_profiles)
SELECT c.CUSTOMER_ID, c.x_customer_id IS NOT NULL AND c.y_customer_id IS NOT NULL AS has_location
FROM c
WHERE NOT EXISTS (
  SELECT 1 FROM t
  WHERE (c.x_customer_id - t.x_terminal_id) * (c.x_customer_id - t.x_terminal_id)
      + (c.y_customer_id - t.y_terminal_id) * (c.y_customer_id - t.y_terminal_id) < 25)
"""

CUSTOMER_TERMINAL_USAGE_SQL = """
WITH c AS (SELECT DISTINCT * FROM customer_profiles), t AS (SELECT DISTINCT * FROM terminal_profiles),
u AS (SELECT CUSTOMER_ID, TERMINAL_ID, count(*) AS n_payments FROM payments GROUP BY 1, 2)
SELECT u.CUSTOMER_ID, u.TERMINAL_ID, CAST(u.n_payments AS BIGINT) AS n_payments,
       (c.x_customer_id - t.x_terminal_id) * (c.x_customer_id - t.x_terminal_id)
     + (c.y_customer_id - t.y_terminal_id) * (c.y_customer_id - t.y_terminal_id) < 25 AS within_radius
FROM u LEFT JOIN c ON u.CUSTOMER_ID = c.CUSTOMER_ID LEFT JOIN t ON u.TERMINAL_ID = t.TERMINAL_ID
"""

NEAREST_TERMINALS_SQL = """
WITH c AS (SELECT DISTINCT CUSTOMER_ID, x_customer_id AS x, y_customer_id AS y FROM customer_profiles WHERE NOT isnan(x_customer_id + y_customer_id)),
t AS (SELECT DISTINCT TERMINAL_ID, x_terminal_id AS u, y_terminal_id AS v FROM terminal_profiles WHERE NOT isnan(x_terminal_id + y_terminal_id)),
ranked AS (
  SELECT CUSTOMER_ID, TERMINAL_ID, (x - u) * (x - u) + (y - v) * (y - v) AS d2,
         CAST(row_number() OVER (PARTITION BY CUSTOMER_ID ORDER BY (x - u) * (x - u) + (y - v) * (y - v), TERMINAL_ID) AS INTEGER) AS rank
  FROM c, t
)
SELECT CUSTOMER_ID, rank, TERMINAL_ID, sqrt(d2) AS distance FROM ranked WHERE rank <= 10
"""
