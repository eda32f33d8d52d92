"""Figures over the last 28 days for every day, from one sketch per day.

A day's payments are read once and kept as a sketch. Sketches of several days
merge into one of all of them, so a sliding window never goes back to payments.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlab import schemas

DAY = "TX_TIME_DAYS"
#: Binary logarithm of the counters in a sketch of distinct customers: a relative standard error of about 1.2%.
CUSTOMER_SKETCH = 13
#: Terminals' days that one task follows.
DAYS_PER_TASK = 500_000
#: Size of a sketch of amounts: a share of payments is off by about 0.15%.
AMOUNT_SKETCH = 2000
#: Steps in which the shares of amounts rise when two sketches are compared.
STEPS = 1000


def daily_customers(tx: DataFrame) -> DataFrame:
    """TERMINAL_ID, TX_TIME_DAYS, number of payments and a sketch of the customers."""
    return tx.groupBy("TERMINAL_ID", DAY).agg(F.count(F.lit(1)).alias("n"), F.hll_sketch_agg("CUSTOMER_ID", CUSTOMER_SKETCH).alias("customers"))


def rolling_customers(daily: DataFrame, length: int = schemas.TERMINAL_DAYS) -> DataFrame:
    """Payments and distinct customers of the last ``length`` days, for every terminal and day that has any.

    ``daily`` comes from :func:`daily_customers`. Sketches of 2, 4, 8 and so on
    days are each put together from two of half the length. The last two may
    overlap, as a customer counts once anyway.
    """
    held = daily.agg(F.min(DAY).alias("first"), F.max(DAY).alias("last"), F.count("*").alias("n"), F.approx_count_distinct("TERMINAL_ID").alias("terminals")).first()
    if not held["n"]:
        held = {"first": 0, "last": 0, "n": 0, "terminals": 0}
    asked = min(held["n"] * length, held["terminals"] * (held["last"] - held["first"] + 1))
    parts = max(daily.sparkSession.sparkContext.defaultParallelism, math.ceil(asked / DAYS_PER_TASK))
    terminal = Window.partitionBy("TERMINAL_ID").orderBy(DAY)
    # Each day with payments answers for the days up to the next one, as far as its window reaches.
    until = F.least(F.lead(DAY).over(terminal) - 1, F.col(DAY) + (length - 1), F.lit(held["last"]))
    days = daily.repartition(parts, "TERMINAL_ID").withColumn("until", until)
    days = days.select("TERMINAL_ID", "n", "customers", F.posexplode(F.sequence(F.col(DAY), "until")).alias("later", DAY))
    own = F.col("later") == 0
    days = days.select("TERMINAL_ID", DAY, F.when(own, F.col("n")).alias("n"), F.when(own, F.col("customers")).alias("customers"))

    def with_earlier(back: int) -> Column:
        earlier = F.max("customers").over(terminal.rangeBetween(-back, -back))
        return F.coalesce(F.hll_union("customers", earlier), "customers", earlier)

    days = days.withColumn("n_payments", F.sum("n").over(terminal.rangeBetween(1 - length, 0)))
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        days, covered = days.withColumn("customers", with_earlier(step)), covered + step
    return days.select("TERMINAL_ID", F.col(DAY).alias("day"), "n_payments", F.hll_sketch_estimate("customers").alias("n_customers_est"))


def daily_amounts(tx: DataFrame) -> DataFrame:
    """TX_TIME_DAYS, number of known amounts and a sketch of them."""
    known = tx.where(F.col("TX_AMOUNT").isNotNull() & ~F.isnan("TX_AMOUNT"))
    return known.groupBy(DAY).agg(F.count(F.lit(1)).alias("n_payments"), F.kll_sketch_agg_double("TX_AMOUNT", AMOUNT_SKETCH).alias("amounts"))


def amount_drift(daily: DataFrame, length: int = 28) -> DataFrame:
    """How far the amounts of each day depart from those of the ``length`` days before.

    The distance is the largest difference between the shares of both that lie
    at or below one value (Kolmogorov-Smirnov). ``daily`` comes from
    :func:`daily_amounts` and has one row per day.
    """
    before = Window.orderBy(DAY).rangeBetween(-length, -1)
    both = daily.select("*", F.coalesce(F.sum("n_payments").over(before), F.lit(0)).alias("n_before"), F.kll_merge_agg_double("amounts").over(before).alias("earlier"))
    ranks = F.array(*(F.lit(i / STEPS) for i in range(1, STEPS + 1)))
    steps = None
    for sketch, sign in (("amounts", 1), ("earlier", -1)):
        at = both.where("n_before > 0").select(DAY, F.explode(F.kll_sketch_get_quantile_double(sketch, ranks)).alias("at"), F.lit(sign).alias("step"))
        steps = at if steps is None else steps.unionByName(at)
    rising = Window.partitionBy(DAY).orderBy("at")
    apart = steps.groupBy(DAY, "at").agg(F.sum("step").alias("step")).select(DAY, F.abs(F.sum("step").over(rising)).alias("apart"))
    distances = apart.groupBy(DAY).agg((F.max("apart") / STEPS).alias("distance"))
    return both.join(distances, DAY, "left").select(DAY, "n_payments", "n_before", "distance")
