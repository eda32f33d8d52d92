"""Single-operator jobs: each applies one building block of the library to the given tables.

They expose every operator as a job of its own over whole tables, so each can
be run, timed and checked in isolation: scans and sinks, keyed draws,
labelling rules, window expansion, alignment and numbering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlab import schemas
from fraudlab.functions import draws as D
from fraudlab.functions import rules as RU
from fraudlab.operators import labels as L
from fraudlab.operators import rows as R
from fraudlab.operators import spatial as SP
from fraudlab.operators import synth as S
from fraudlab.operators import windows as W
from fraudlab.plans import landing
from fraudlab.plans.labelling import WINDOW_DAYS_CTES
from fraudlab.plans.landing import LANDED_LINES_SQL
from fraudlab.plans.generation import DEFAULT_SEED, HISTORY_DAYS
from fraudlab.sources import csvtext
from fraudlab.sources import tables as T
from fraudlab.sources.workspace import new_run_dir


def customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer profile table scanned for its ID column only (the scan reads one column)."""
    return csvtext.parquet_scan(spark, T.table_path(data_dir, "customer_profiles"), ["CUSTOMER_ID"], schemas.CUSTOMERS)


def written_neighbour_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with neighbour lists written as Parquet (arrays included) and read back."""
    out = new_run_dir(spark, "neighbour-table")
    customers = SP.available_terminals(T.customer_profiles(spark, data_dir), T.terminal_profiles(spark, data_dir))
    csvtext.parquet_sink(customers, out)
    return spark.read.schema(schemas.CUSTOMERS_WITH_TERMINALS).parquet(out)


def written_payment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payment table written as a reset-then-appended headerless CSV dataset and read back typed."""
    out = new_run_dir(spark, "payment-history-csv")
    payments = T.payments(spark, data_dir)
    csvtext.csv_sink_reset_append(payments.limit(0), out, reset=True)
    csvtext.csv_sink_reset_append(payments, out)
    return csvtext.csv_scan_positional(spark, out)


def written_labelled_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled payments written as CSV with a header row and read back typed."""
    out = new_run_dir(spark, "labelled-csv")
    labelled = L.label_transactions(
        T.payments(spark, data_dir), T.terminal_schedule(spark, data_dir), T.customer_schedule(spark, data_dir)
    )
    csvtext.csv_sink_header(labelled, out)
    return csvtext.csv_scan_header(spark, out, schemas.LABELLED_PAYMENTS)


def terminal_uniform_draws(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Two independent U(0,1) draws per distinct terminal ID, keyed by the ID."""
    ids = T.terminal_profiles(spark, data_dir).select("TERMINAL_ID").distinct()
    return D.uniform_columns(ids, ["TERMINAL_ID"], ["u_1", "u_2"], seed)


def terminal_unit_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terminal coordinates rescaled from the 100 x 100 plane to the unit square."""
    t = T.terminal_profiles(spark, data_dir)
    return t.select(
        "TERMINAL_ID",
        D.rescale("x_terminal_id", 1.0 / schemas.EXTENT).alias("x_unit"),
        D.rescale("y_terminal_id", 1.0 / schemas.EXTENT).alias("y_unit"),
    )


def _given_counts(spark: SparkSession, data_dir: str, seed: int, carry=()) -> DataFrame:
    return S.daily_counts(T.customer_profiles(spark, data_dir), HISTORY_DAYS, seed, carry=carry)


def payment_slots(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """One row per drawn payment slot (customer, day, seq): daily counts repeated into rows."""
    return R.repeat_rows(_given_counts(spark, data_dir, seed), "n_tx", "seq")


def _slots_with_profiles(spark: SparkSession, data_dir: str, seed: int) -> DataFrame:
    return R.repeat_rows(_given_counts(spark, data_dir, seed, ["mean_amount", "std_amount"]), "n_tx", "seq")


SLOT_KEYS = ["CUSTOMER_ID", "TX_TIME_DAYS", "seq"]


def drawn_normals(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Per payment slot, the raw normal amount ``mean_amount + std_amount * z`` before any fallback."""
    slots = _slots_with_profiles(spark, data_dir, seed)
    return D.normal_column(slots, SLOT_KEYS, "mean_amount", "std_amount", seed, "amount").select(*SLOT_KEYS, "amount")


def drawn_amounts(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Per payment slot, the payment amount with the uniform fallback for non-positive draws."""
    slots = _slots_with_profiles(spark, data_dir, seed)
    return S.draw_amount(slots, SLOT_KEYS, "mean_amount", "std_amount", seed).select(*SLOT_KEYS, "TX_AMOUNT")


def drawn_times(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Per payment slot, the second of day rounded half to even (before the in-day filter)."""
    return S.draw_time_of_day(payment_slots(spark, data_dir, seed), SLOT_KEYS, seed).select(*SLOT_KEYS, "TX_TIME_SECONDS")


def drawn_terminals(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Per payment slot of a customer with nearby terminals, the terminal picked from the list."""
    lists = SP.available_terminals(T.customer_profiles(spark, data_dir), T.terminal_profiles(spark, data_dir)).where(
        F.size("available_terminals") > 0
    )
    slots = R.repeat_rows(S.daily_counts(lists, HISTORY_DAYS, seed, carry=["available_terminals"]), "n_tx", "seq")
    return S.pick_from_array(slots, SLOT_KEYS, "available_terminals", seed).select(*SLOT_KEYS, "TERMINAL_ID")


def payments_within_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments whose second of day lies strictly inside the day (0 < s < 86400)."""
    return RU.filter_within_day(T.payments(spark, data_dir))


def drawn_counts(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, n_days: int = HISTORY_DAYS) -> DataFrame:
    """Per distinct customer and day, a Poisson count with the customer's own rate."""
    rates = T.customer_profiles(spark, data_dir).dropDuplicates(["CUSTOMER_ID"]).select("CUSTOMER_ID", "mean_nb_tx_per_day")
    days = rates.select("*", F.explode(F.sequence(F.lit(1), F.lit(n_days))).alias("day"))
    return D.poisson_column(days, ["CUSTOMER_ID", "day"], "mean_nb_tx_per_day", seed, "n_tx").select("CUSTOMER_ID", "day", "n_tx")


def scheduled_terminals(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The drawn positions of each payment day with the terminals at those positions."""
    terminals = T.terminal_profiles(spark, data_dir)
    first = R.lookup_by_ordinal(schedule_positions(spark, data_dir, seed), "first_position", terminals, "TERMINAL_ID", "ter_1")
    return R.lookup_by_ordinal(first, "second_position", terminals, "TERMINAL_ID", "ter_2")


def landed_payments_conformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid landed payments conformed to the typed six-column payment schema."""
    return R.conform_columns(landing.ingest_landed_payments(spark, data_dir), schemas.PAYMENTS)


def payment_window_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments with both compromise-window flags, unmatched flags filled with 0."""
    tx = T.payments(spark, data_dir)
    marked = W.mark_terminal_windows(tx, T.terminal_schedule(spark, data_dir), schemas.TERMINAL_DAYS)
    marked = W.mark_customer_windows(marked, T.customer_schedule(spark, data_dir), schemas.CUSTOMER_DAYS)
    return L.fill_flags(marked, ["compr_term", "compr_cust"])


def high_amount_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments with ``high_amount``: the one-off fraud rule, amount strictly above 220."""
    tx = T.payments(spark, data_dir)
    return tx.withColumn("high_amount", RU.high_amount_rule("TX_AMOUNT"))


def payment_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments with the scenario their window flags and amount give (priority 3, 2, 1, else 0)."""
    flags = payment_window_flags(spark, data_dir)
    scenario = RU.fraud_scenario(
        F.col("compr_cust") == 1, F.col("compr_term") == 1, RU.high_amount_rule("TX_AMOUNT")
    )
    return flags.select(*schemas.PAYMENT_COLUMNS, scenario.alias("TX_FRAUD_SCENARIO"))


def payment_fraud_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments with the 0/1 fraud flag derived from their scenario."""
    s = payment_scenarios(spark, data_dir)
    return s.select(*schemas.PAYMENT_COLUMNS, RU.fraud_flag("TX_FRAUD_SCENARIO").alias("TX_FRAUD"))


def inflated_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments with the amount as labelled: five times the original for compromised customers."""
    s = payment_scenarios(spark, data_dir)
    return s.select(
        "TX_DATETIME", "CUSTOMER_ID", "TERMINAL_ID", "TX_AMOUNT",
        RU.inflate_amount("TX_AMOUNT", "TX_FRAUD_SCENARIO").alias("labelled_amount"), "TX_FRAUD_SCENARIO",
    )


def schedule_positions(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Per payment day, the two drawn terminal positions; the second moves on by one on a collision."""
    n = T.terminal_profiles(spark, data_dir).select(F.count_distinct("TERMINAL_ID")).scalar()
    days = S.schedule_days(T.payments(spark, data_dir))
    first = D.uniform_index(D.uniform(seed, "terminal_schedule", "day", F.lit(0)), n)
    second = D.uniform_index(D.uniform(seed, "terminal_schedule", "day", F.lit(1)), n)
    return days.select(
        F.col("day").cast("int").alias("day"), first.alias("first_position"),
        D.distinct_pair(first, second, n).alias("second_position"),
    )


def daily_compromise_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The terminal and customer schedules aligned row by row in (day, first, second) order."""
    t = T.terminal_schedule(spark, data_dir).withColumnRenamed("day", "terminal_day")
    c = T.customer_schedule(spark, data_dir).withColumnRenamed("day", "customer_day")
    zipped = R.zip_join(
        [t, c], [["terminal_day", "ter_1", "ter_2"], ["customer_day", "cust_1", "cust_2"]], "position"
    )
    return zipped.select(
        "position", "terminal_day", "ter_1", "ter_2", "customer_day", "cust_1", "cust_2"
    )


def compromise_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both schedules unpivoted to one (kind, entity, start day) row per named entity, repeats kept."""
    t = W.unpivot_pair(T.terminal_schedule(spark, data_dir), ["ter_1", "ter_2"], "entity_id").select(
        F.lit("terminal").alias("kind"), "entity_id", F.col("day").alias("start_day")
    )
    c = W.unpivot_pair(T.customer_schedule(spark, data_dir), ["cust_1", "cust_2"], "entity_id").select(
        F.lit("customer").alias("kind"), "entity_id", F.col("day").alias("start_day")
    )
    return t.unionByName(c)


def payments_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment rows per customer."""
    return R.row_counts(T.payments(spark, data_dir), ["CUSTOMER_ID"]).withColumnRenamed("count", "n_payments")


def terminal_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """A dense 0-based surrogate key for every distinct terminal, in ascending ID order."""
    ids = T.terminal_profiles(spark, data_dir).select("TERMINAL_ID").distinct()
    return R.surrogate_key(ids, "terminal_index", ["TERMINAL_ID"]).select("terminal_index", "TERMINAL_ID")


CUSTOMER_IDS_SQL = "SELECT CUSTOMER_ID FROM customer_profiles"

WRITTEN_PAYMENT_HISTORY_SQL = "SELECT * FROM payments"

TERMINAL_UNIT_COORDINATES_SQL = """
SELECT TERMINAL_ID, x_terminal_id * 0.01 AS x_unit, y_terminal_id * 0.01 AS y_unit FROM terminal_profiles
"""

PAYMENTS_WITHIN_DAY_SQL = "SELECT * FROM payments WHERE TX_TIME_SECONDS > 0 AND TX_TIME_SECONDS < 86400"

HIGH_AMOUNT_PAYMENTS_SQL = "SELECT *, coalesce(TX_AMOUNT > 220, false) AS high_amount FROM payments"

PAYMENTS_PER_CUSTOMER_SQL = "SELECT CUSTOMER_ID, CAST(count(*) AS BIGINT) AS n_payments FROM payments GROUP BY 1"

TERMINAL_INDEX_SQL = """
SELECT CAST(row_number() OVER (ORDER BY TERMINAL_ID) - 1 AS BIGINT) AS terminal_index, TERMINAL_ID
FROM (SELECT DISTINCT TERMINAL_ID FROM terminal_profiles)
"""

COMPROMISE_STARTS_SQL = """
SELECT 'terminal' AS kind, unnest([ter_1, ter_2]) AS entity_id, day AS start_day FROM compromised_terminals
UNION ALL
SELECT 'customer', unnest([cust_1, cust_2]), day FROM compromised_customers
"""

DAILY_COMPROMISE_PLAN_SQL = """
WITH t AS (SELECT row_number() OVER (ORDER BY day, ter_1, ter_2) AS position, day AS terminal_day, ter_1, ter_2
           FROM compromised_terminals),
     c AS (SELECT row_number() OVER (ORDER BY day, cust_1, cust_2) AS position, day AS customer_day, cust_1, cust_2
           FROM compromised_customers)
SELECT CAST(t.position AS BIGINT) AS position, terminal_day, ter_1, ter_2, customer_day, cust_1, cust_2
FROM t JOIN c ON t.position = c.position
"""

_WINDOW_FLAGS_SQL = "WITH" + WINDOW_DAYS_CTES + """,
flags AS (
  SELECT p.*,
         CAST(CASE WHEN tw.entity_id IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS compr_term,
         CAST(CASE WHEN cw.entity_id IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS compr_cust
  FROM payments p
  LEFT JOIN terminal_windows tw ON p.TERMINAL_ID = tw.entity_id AND p.TX_TIME_DAYS = tw.day
  LEFT JOIN customer_windows cw ON p.CUSTOMER_ID = cw.entity_id AND p.TX_TIME_DAYS = cw.day
),
scenarios AS (
  SELECT TX_DATETIME, CUSTOMER_ID, TERMINAL_ID, TX_AMOUNT, TX_TIME_SECONDS, TX_TIME_DAYS,
         CAST(CASE WHEN compr_cust = 1 THEN 3 WHEN compr_term = 1 THEN 2 WHEN TX_AMOUNT > 220 THEN 1 ELSE 0 END AS INTEGER)
           AS TX_FRAUD_SCENARIO
  FROM flags
)
"""

PAYMENT_WINDOW_FLAGS_SQL = _WINDOW_FLAGS_SQL + "SELECT * FROM flags"

PAYMENT_SCENARIOS_SQL = _WINDOW_FLAGS_SQL + "SELECT * FROM scenarios"

PAYMENT_FRAUD_FLAGS_SQL = _WINDOW_FLAGS_SQL + """
SELECT TX_DATETIME, CUSTOMER_ID, TERMINAL_ID, TX_AMOUNT, TX_TIME_SECONDS, TX_TIME_DAYS,
       CAST(CASE WHEN TX_FRAUD_SCENARIO > 0 THEN 1 ELSE 0 END AS INTEGER) AS TX_FRAUD
FROM scenarios
"""

INFLATED_AMOUNTS_SQL = _WINDOW_FLAGS_SQL + """
SELECT TX_DATETIME, CUSTOMER_ID, TERMINAL_ID, TX_AMOUNT,
       CASE WHEN TX_FRAUD_SCENARIO = 3 THEN TX_AMOUNT * 5 ELSE TX_AMOUNT END AS labelled_amount, TX_FRAUD_SCENARIO
FROM scenarios
"""

LANDED_PAYMENTS_CONFORMED_SQL = LANDED_LINES_SQL + """
SELECT ts AS TX_DATETIME, cust AS CUSTOMER_ID, term AS TERMINAL_ID, amount AS TX_AMOUNT,
       secs AS TX_TIME_SECONDS, days AS TX_TIME_DAYS
FROM reasons WHERE reason IS NULL
"""
