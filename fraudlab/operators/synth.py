"""Reproducible stand-in profiles, daily counts, payment histories and compromise schedules.

All draws are keyed (see :mod:`fraudlab.functions.draws`): a profile's values
depend only on the seed and its ID, a daily count on (customer, day) and a
payment on (customer, day, seq). Any partitioning, any split of the day
range and any task retry therefore give exactly the same rows.

Payment generation is one plan with a single small shuffle: customer rows
(with their Poisson CDF and terminal list) are cut into blocks of days sized
so one block yields a bounded number of payments, the blocks are spread
over partitions, and every later step (days, counts, payments, draws, the
time filter) is a narrow projection or generator inside those partitions.
A heavy customer is thus spread over many tasks instead of one.
"""

from __future__ import annotations

import datetime as _dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlab import schemas
from fraudlab.functions import draws as D
from fraudlab.functions.rules import array_lookup, event_timestamp, within_day
from fraudlab.operators import rows as R

# Expected payments generated by one (customer, block of days) unit of work.
PAYMENTS_PER_BLOCK = 100_000
# Expected payments per output partition of a generation job.
PAYMENTS_PER_PARTITION = 1_000_000
# So many times as many payments are taken in one partition where customers needn't move for it.
PARTITIONS_IN_ONE = 4

# Normal law of the second of day: mean at noon, standard deviation in seconds.
TIME_MEAN = 43200.0
TIME_STD = 20000.0


def terminal_profiles(ids: DataFrame, seed: int, extent: float = schemas.EXTENT, id_col: str = "TERMINAL_ID") -> DataFrame:
    """One terminal per distinct ID, placed uniformly on ``[0, extent)^2``; stored coordinates are ignored."""
    base = ids.select(F.col(id_col).cast("long").alias("TERMINAL_ID")).distinct()
    return base.select(
        "TERMINAL_ID",
        D.rescale(D.uniform(seed, "terminal_x", "TERMINAL_ID"), extent).alias("x_terminal_id"),
        D.rescale(D.uniform(seed, "terminal_y", "TERMINAL_ID"), extent).alias("y_terminal_id"),
    )


def customer_profiles(ids: DataFrame, seed: int, extent: float = schemas.EXTENT, id_col: str = "CUSTOMER_ID") -> DataFrame:
    """One customer per distinct ID: home ~ U[0, extent)^2, mean amount ~ U[5, 100),
    spread = half the mean amount, payments per day ~ U[0, 4)."""
    base = ids.select(F.col(id_col).cast("long").alias("CUSTOMER_ID")).distinct()
    mean_amount = D.rescale(D.uniform(seed, "customer_mean_amount", "CUSTOMER_ID"), 95.0, 5.0)
    return base.select(
        "CUSTOMER_ID",
        D.rescale(D.uniform(seed, "customer_x", "CUSTOMER_ID"), extent).alias("x_customer_id"),
        D.rescale(D.uniform(seed, "customer_y", "CUSTOMER_ID"), extent).alias("y_customer_id"),
        mean_amount.alias("mean_amount"),
        (mean_amount / F.lit(2.0)).alias("std_amount"),
        D.rescale(D.uniform(seed, "customer_rate", "CUSTOMER_ID"), 4.0).alias("mean_nb_tx_per_day"),
    )


def terminal_profiles_range(spark: SparkSession, seed: int, n: int = 10000, extent: float = schemas.EXTENT) -> DataFrame:
    """``n`` terminals with dense IDs 0..n-1."""
    return terminal_profiles(spark.range(n).withColumnRenamed("id", "TERMINAL_ID"), seed, extent)


def customer_profiles_range(spark: SparkSession, seed: int, n: int = 5000, extent: float = schemas.EXTENT) -> DataFrame:
    """``n`` customers with dense IDs 0..n-1."""
    return customer_profiles(spark.range(n).withColumnRenamed("id", "CUSTOMER_ID"), seed, extent)


def _block_days(n_days: int):
    rate = F.greatest(D.usable_rate("mean_nb_tx_per_day"), F.lit(1e-9))
    return F.least(F.greatest(F.floor(F.lit(float(PAYMENTS_PER_BLOCK)) / rate), F.lit(1)), F.lit(n_days)).cast("int")


def _day_blocks(customers: DataFrame, first_day: int, last_day: int, extra_cols, rates: DataFrame | None = None, held: int = 0) -> DataFrame:
    """Customer rows cut into blocks of days, spread over partitions sized by expected payments.

    ``rates`` (one ``mean_nb_tx_per_day`` per customer, a superset of the
    customers is fine) sizes the partitions; it defaults to ``customers``.
    Passing the bare rate column keeps the sizing query from computing
    anything else the customer rows carry. Customers that already lie in
    ``held`` partitions stay there if these are about as many as needed.
    """
    spark = customers.sparkSession
    n_days = last_day - first_day + 1
    with_len = customers.withColumn("_block_days", _block_days(n_days))
    sizing = (rates if rates is not None else customers).select("mean_nb_tx_per_day")
    stats = sizing.withColumn("_block_days", _block_days(n_days)).agg(
        F.sum(D.usable_rate("mean_nb_tx_per_day")).alias("rate_sum"),
        F.sum(F.ceil(F.lit(n_days) / F.col("_block_days"))).alias("units"),
    ).first()
    expected = float(stats["rate_sum"] or 0.0) * n_days
    units = int(stats["units"] or 0)
    parts = max(spark.sparkContext.defaultParallelism, math.ceil(expected / PAYMENTS_PER_PARTITION))
    parts = max(1, min(parts, max(units, 1)))
    starts = F.sequence(F.lit(first_day), F.lit(last_day), F.col("_block_days"))
    blocks = with_len.select("*", F.explode(starts).alias("_lo")).withColumn(
        "_hi", F.least(F.col("_lo") + F.col("_block_days") - F.lit(1), F.lit(last_day))
    )
    spread = blocks if held * PARTITIONS_IN_ONE >= parts else blocks.repartition(parts, "CUSTOMER_ID", "_lo")
    return spread.select(
        "CUSTOMER_ID", *extra_cols, F.explode(F.sequence(F.col("_lo"), F.col("_hi"))).alias("TX_TIME_DAYS")
    )


def daily_counts(customers: DataFrame, n_days: int, seed: int, first_day: int = 1, carry=()) -> DataFrame:
    """Poisson(``mean_nb_tx_per_day``) payments per distinct customer and day ``first_day..n_days``.

    Customers with a null rate are skipped; a rate of 0 always gives 0. The
    customer's columns in ``carry`` are repeated in every row.
    """
    custs = (
        customers.where(F.col("mean_nb_tx_per_day").isNotNull())
        .select("CUSTOMER_ID", "mean_nb_tx_per_day", *carry)
        .dropDuplicates(["CUSTOMER_ID"])
        .withColumn("_cdf", D.poisson_cdf("mean_nb_tx_per_day"))
        .withColumn("_parts", D.poisson_parts("mean_nb_tx_per_day"))
    )
    days = _day_blocks(custs, first_day, n_days, ["_cdf", "_parts", *carry], customers)
    return days.select(
        "CUSTOMER_ID",
        *carry,
        F.col("TX_TIME_DAYS").cast("int").alias("TX_TIME_DAYS"),
        _count_draw(seed).alias("n_tx"),
    )


def _count_draw(seed: int):
    return D.poisson_count("_cdf", "_parts", seed, "daily_count", "CUSTOMER_ID", "TX_TIME_DAYS").cast("int")


def draw_amount(df: DataFrame, keys, mean: str, std: str, seed: int, name: str = "TX_AMOUNT") -> DataFrame:
    """Normal amount ``mean + std * z``; a value <= 0 is replaced by U(0, 2 * mean)."""
    a = F.col(mean) + F.col(std) * D.standard_normal(seed, "amount", *keys)
    fallback = D.uniform(seed, "amount_fallback", *keys) * F.lit(2.0) * F.col(mean)
    return df.withColumn(name, F.when(a > 0, a).otherwise(fallback))


def draw_time_of_day(df: DataFrame, keys, seed: int, mean: float = TIME_MEAN, std: float = TIME_STD, name: str = "TX_TIME_SECONDS") -> DataFrame:
    """Whole second of day, normal around noon, rounded half to even; may fall outside the day."""
    s = F.lit(mean) + F.lit(std) * D.standard_normal(seed, "time_of_day", *keys)
    return df.withColumn(name, D.round_to_int(s, "half_even").cast("long"))


def pick_from_array(df: DataFrame, keys, array: str, seed: int, name: str = "TERMINAL_ID") -> DataFrame:
    """One element of ``array`` per row, uniformly and with replacement."""
    idx = D.uniform_index(D.uniform(seed, "terminal_pick", *keys), F.size(array))
    return df.withColumn(name, array_lookup(array, idx))


def generate_transactions(
    customers: DataFrame,
    n_days: int,
    seed: int,
    start: _dt.date = schemas.START_DATE,
    first_day: int = 1,
    last_day: int | None = None,
    stored: bool = False,
) -> DataFrame:
    """Expand customer profiles (with ``available_terminals``) into their payment history.

    Days ``first_day..last_day`` (default all of 1..n_days). A customer with a
    null or zero rate or an empty terminal list gives no rows. Each payment's
    values are keyed by (customer, day, seq), so any day range gives exactly
    the payments of those days in the full history. ``stored`` tells that
    ``customers`` is a table as written, with one row per customer; long
    terminal lists then stay where they are read.
    """
    last_day = n_days if last_day is None else last_day
    if not 1 <= first_day <= last_day <= n_days:
        raise ValueError("need 1 <= first_day <= last_day <= n_days")
    rates = customers.select("CUSTOMER_ID", "mean_nb_tx_per_day").dropDuplicates(["CUSTOMER_ID"]).where(
        F.col("mean_nb_tx_per_day") > 0
    )
    custs = (
        (customers if stored else customers.dropDuplicates(["CUSTOMER_ID"]))
        .where(
            F.col("mean_nb_tx_per_day").isNotNull()
            & (F.col("mean_nb_tx_per_day") > 0)
            & (F.size("available_terminals") > 0)
        )
        .select("CUSTOMER_ID", "mean_nb_tx_per_day", "mean_amount", "std_amount", "available_terminals")
        .withColumn("_cdf", D.poisson_cdf("mean_nb_tx_per_day"))
        .withColumn("_parts", D.poisson_parts("mean_nb_tx_per_day"))
    )
    days = _day_blocks(custs, first_day, last_day, ["mean_amount", "std_amount", "available_terminals", "_cdf", "_parts"], rates, customers.rdd.getNumPartitions() if stored else 0)
    counted = days.withColumn("_n", _count_draw(seed)).where(F.col("_n") > 0).drop("_cdf", "_parts")
    tx = R.repeat_rows(counted, "_n", "_seq")
    keys = ["CUSTOMER_ID", "TX_TIME_DAYS", "_seq"]
    tx = draw_time_of_day(tx, keys, seed)
    tx = tx.where(within_day("TX_TIME_SECONDS"))
    tx = draw_amount(tx, keys, "mean_amount", "std_amount", seed)
    tx = pick_from_array(tx, keys, "available_terminals", seed)
    return tx.select(
        event_timestamp("TX_TIME_DAYS", "TX_TIME_SECONDS", start).alias("TX_DATETIME"),
        F.col("CUSTOMER_ID").cast("long"),
        F.col("TERMINAL_ID").cast("long"),
        F.col("TX_AMOUNT").cast("double"),
        F.col("TX_TIME_SECONDS").cast("int"),
        F.col("TX_TIME_DAYS").cast("int"),
    )


def entity_schedule(ids: DataFrame, id_col: str, days: DataFrame, seed: int, stream: str, first: str, second: str) -> DataFrame:
    """Two different entities per day, drawn uniformly from the distinct IDs in ascending order.

    Positions ``i`` and ``j`` are independent uniform draws keyed by
    (day, slot); ``j`` moves to ``(i + 1) mod n`` on a collision, so the two
    always differ (needs at least two IDs). Positions become IDs through an
    equi-join with the numbered ID table.
    """
    population = ids.select(F.col(id_col).cast("long").alias("_id")).where(F.col("_id").isNotNull()).distinct()
    n = population.select(F.count(F.lit(1))).scalar()
    numbered = R.global_row_number(population, ["_id"], "_pos").select((F.col("_pos") - 1).alias("_pos"), "_id")
    picks = days.select(
        F.col("day").cast("int").alias("day"),
        D.uniform_index(D.uniform(seed, stream, "day", F.lit(0)), n).alias("_i"),
        D.uniform_index(D.uniform(seed, stream, "day", F.lit(1)), n).alias("_j0"),
    ).withColumn(
        "_j",
        F.when(n < F.lit(2), F.raise_error(F.lit("need at least two entities to draw a pair"))).otherwise(
            D.distinct_pair("_i", "_j0", n)
        ),
    )
    a = numbered.select(F.col("_pos").alias("_i"), F.col("_id").alias(first))
    b = numbered.select(F.col("_pos").alias("_j"), F.col("_id").alias(second))
    return picks.join(a, "_i").join(b, "_j").select(first, second, "day")


def schedule_days(days, spark: SparkSession | None = None) -> DataFrame:
    """Days 1..n as a one-column table: ``days`` is a day count or a payment table (n = its last day)."""
    if isinstance(days, int):
        spark = spark or SparkSession.getActiveSession()
        return spark.range(1, days + 1).select(F.col("id").cast("int").alias("day"))
    m = days.agg(F.max("TX_TIME_DAYS").alias("_m"))
    return m.where(F.col("_m") >= 1).select(F.explode(F.sequence(F.lit(1), F.col("_m"))).alias("day"))


def terminal_schedule(terminals: DataFrame, n_days, seed: int) -> DataFrame:
    """Two different compromised terminals ``(ter_1, ter_2, day)`` for every day.

    ``n_days`` is a day count or a payment table whose last day sets it.
    """
    days = schedule_days(n_days, terminals.sparkSession)
    return entity_schedule(terminals, "TERMINAL_ID", days, seed, "terminal_schedule", "ter_1", "ter_2")


def customer_schedule(customers: DataFrame, n_days, seed: int) -> DataFrame:
    """Two different compromised customers ``(cust_1, cust_2, day)`` for every day.

    ``n_days`` is a day count or a payment table whose last day sets it.
    """
    days = schedule_days(n_days, customers.sparkSession)
    return entity_schedule(customers, "CUSTOMER_ID", days, seed, "customer_schedule", "cust_1", "cust_2")
