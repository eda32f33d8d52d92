"""Aggregate reports over labelled payments and compromise windows.

Every report is one aggregation that Spark runs with a map-side partial
aggregate before its shuffle, so a hot terminal or customer is pre-counted
inside each input task and never gathers its raw rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlab.functions.rules import high_amount_rule
from fraudlab.operators import windows as W

SCENARIOS = (0, 1, 2, 3)


def _count_if(cond) -> F.Column:
    return F.count_if(cond).cast("long")


def scenario_counts(labelled: DataFrame) -> DataFrame:
    """Rows per fraud scenario, always all four scenarios, with their share of all rows."""
    counts = labelled.groupBy("TX_FRAUD_SCENARIO").agg(F.count(F.lit(1)).alias("n_payments"))
    spark = labelled.sparkSession
    all_scenarios = spark.range(len(SCENARIOS)).select(F.col("id").cast("int").alias("TX_FRAUD_SCENARIO"))
    full = all_scenarios.join(F.broadcast(counts), "TX_FRAUD_SCENARIO", "left").select(
        "TX_FRAUD_SCENARIO", F.coalesce("n_payments", F.lit(0)).cast("long").alias("n_payments")
    )
    total = F.sum("n_payments").over(Window.partitionBy(F.lit(1)))
    return full.select(
        "TX_FRAUD_SCENARIO",
        "n_payments",
        (F.col("n_payments") / F.nullif(total, F.lit(0))).cast("double").alias("share"),
    )


def daily_scenario_counts(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy("TX_TIME_DAYS", "TX_FRAUD_SCENARIO").agg(
        F.count(F.lit(1)).alias("n_payments"), F.sum("TX_AMOUNT").alias("amount_sum")
    )


def terminal_fraud_summary(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy("TERMINAL_ID").agg(
        F.count(F.lit(1)).alias("n_payments"),
        _count_if(F.col("TX_FRAUD") == 1).alias("n_fraud"),
        _count_if(F.col("TX_FRAUD_SCENARIO") == 2).alias("n_scenario_2"),
    ).withColumn("fraud_share", F.col("n_fraud") / F.col("n_payments"))


def customer_fraud_summary(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy("CUSTOMER_ID").agg(
        F.count(F.lit(1)).alias("n_payments"),
        _count_if(F.col("TX_FRAUD_SCENARIO") == 1).alias("n_scenario_1"),
        _count_if(F.col("TX_FRAUD_SCENARIO") == 2).alias("n_scenario_2"),
        _count_if(F.col("TX_FRAUD_SCENARIO") == 3).alias("n_scenario_3"),
        F.coalesce(
            F.sum(F.when(F.col("TX_FRAUD") == 1, F.col("TX_AMOUNT"))), F.lit(0.0)
        ).alias("fraud_amount"),
    )


def top_fraud_terminals(labelled: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` terminals with most fraudulent payments, ties broken by terminal ID."""
    per_terminal = labelled.groupBy("TERMINAL_ID").agg(
        _count_if(F.col("TX_FRAUD") == 1).alias("n_fraud"), F.count(F.lit(1)).alias("n_payments")
    )
    top = per_terminal.where(F.col("n_fraud") > 0).orderBy(F.desc("n_fraud"), F.asc("TERMINAL_ID")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("n_fraud"), F.asc("TERMINAL_ID")))
    return top.select(rank.cast("int").alias("rank"), "TERMINAL_ID", "n_fraud", "n_payments")


def fraud_amount_summary(labelled: DataFrame, original_amount: str) -> DataFrame:
    return labelled.groupBy("TX_FRAUD_SCENARIO").agg(
        F.count(F.lit(1)).alias("n_payments"),
        _count_if(F.col("TX_AMOUNT").isNull()).alias("n_null_amount"),
        F.coalesce(F.sum(original_amount), F.lit(0.0)).alias("amount_before"),
        F.coalesce(F.sum("TX_AMOUNT"), F.lit(0.0)).alias("amount_after"),
    )


def hourly_fraud_share(labelled: DataFrame) -> DataFrame:
    hour = F.floor(F.col("TX_TIME_SECONDS") / F.lit(3600)).cast("int")
    return (
        labelled.groupBy(hour.alias("hour"))
        .agg(F.count(F.lit(1)).alias("n_payments"), _count_if(F.col("TX_FRAUD") == 1).alias("n_fraud"))
        .withColumn("fraud_share", F.col("n_fraud") / F.col("n_payments"))
    )


def amount_quantiles_by_scenario(labelled: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentiles per scenario (rank error about 1/accuracy)."""
    q = F.percentile_approx("TX_AMOUNT", [0.5, 0.9, 0.99], accuracy)
    return (
        labelled.where(F.col("TX_AMOUNT").isNotNull())
        .groupBy("TX_FRAUD_SCENARIO")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "TX_FRAUD_SCENARIO",
            "n",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def approx_distinct_customers_per_terminal(tx: DataFrame, bits: int = 12) -> DataFrame:
    """Estimated distinct customers per terminal; sketches stay as small as their groups, up to ``2 ** bits`` bytes."""
    return tx.groupBy("TERMINAL_ID").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("CUSTOMER_ID", bits)), F.lit(0)).alias("n_customers_est"),
        F.count(F.lit(1)).alias("n_payments"),
    )


def scenario_overlap(marked: DataFrame, threshold: float) -> DataFrame:
    """Payments per combination of customer window, terminal window and high amount."""
    return marked.groupBy(
        (F.col("compr_cust") == 1).alias("customer_hit"),
        (F.col("compr_term") == 1).alias("terminal_hit"),
        high_amount_rule("TX_AMOUNT", threshold).alias("high_amount"),
    ).agg(F.count(F.lit(1)).alias("n_payments"))


def window_days_by_kind(terminal_schedule: DataFrame, customer_schedule: DataFrame, terminal_days: int, customer_days: int) -> DataFrame:
    """Distinct ``(kind, entity_id, day)`` rows covered by both schedules."""
    t = W.window_days(terminal_schedule, "ter_1", "ter_2", terminal_days).select(
        F.lit("terminal").alias("kind"), "entity_id", "day"
    )
    c = W.window_days(customer_schedule, "cust_1", "cust_2", customer_days).select(
        F.lit("customer").alias("kind"), "entity_id", "day"
    )
    return t.unionByName(c)


def payment_days(tx: DataFrame) -> DataFrame:
    """Days 1..max(TX_TIME_DAYS) as a one-column table, derived without leaving the cluster."""
    m = tx.agg(F.max("TX_TIME_DAYS").alias("_m"))
    return m.where(F.col("_m") >= 1).select(F.explode(F.sequence(F.lit(1), F.col("_m"))).alias("day"))


def active_compromises_per_day(tx: DataFrame, windows_by_kind: DataFrame) -> DataFrame:
    per_day = windows_by_kind.groupBy("day").agg(
        _count_if(F.col("kind") == "terminal").alias("n_terminals"),
        _count_if(F.col("kind") == "customer").alias("n_customers"),
    )
    days = payment_days(tx)
    return days.join(per_day, "day", "left").select(
        F.col("day").cast("int").alias("day"),
        F.coalesce("n_terminals", F.lit(0)).cast("long").alias("n_terminals"),
        F.coalesce("n_customers", F.lit(0)).cast("long").alias("n_customers"),
    )


def compromise_impact(
    tx: DataFrame,
    terminal_schedule: DataFrame,
    customer_schedule: DataFrame,
    terminal_days: int,
    customer_days: int,
    broadcast_row_limit: int = W.BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Payments and original money inside each distinct compromise window.

    A payment counts in every window it falls in. When the expanded windows
    are small they are broadcast and payments are joined where they lie;
    otherwise payments are first pre-aggregated per (entity, day), so the
    shuffle carries one row per entity-day instead of one per payment.
    """
    parts = []
    bounds = W.window_row_bounds(terminal_schedule, customer_schedule, terminal_days, customer_days)
    for kind, sched, first, second, length, entity, bound in (
        ("terminal", terminal_schedule, "ter_1", "ter_2", terminal_days, "TERMINAL_ID", bounds[0]),
        ("customer", customer_schedule, "cust_1", "cust_2", customer_days, "CUSTOMER_ID", bounds[1]),
    ):
        starts = W.compromises(sched, first, second).distinct()
        spans = W.expand_days(starts.withColumn("_d", F.col("start_day")), "_d", length, "day")
        small = bound <= broadcast_row_limit
        if small:
            hits = tx.select(F.col(entity).alias("entity_id"), F.col("TX_TIME_DAYS").alias("day"), "TX_AMOUNT").join(
                F.broadcast(spans), ["entity_id", "day"]
            )
            agg = hits.groupBy("entity_id", "start_day").agg(
                F.count(F.lit(1)).alias("n_payments"), F.sum("TX_AMOUNT").alias("amount_sum")
            )
        else:
            daily = tx.groupBy(F.col(entity).alias("entity_id"), F.col("TX_TIME_DAYS").alias("day")).agg(
                F.count(F.lit(1)).alias("n"), F.sum("TX_AMOUNT").alias("s")
            )
            agg = daily.join(spans, ["entity_id", "day"]).groupBy("entity_id", "start_day").agg(
                F.sum("n").alias("n_payments"), F.sum("s").alias("amount_sum")
            )
        full = starts.join(agg, ["entity_id", "start_day"], "left").select(
            F.lit(kind).alias("kind"),
            F.col("entity_id").cast("long").alias("entity_id"),
            F.col("start_day").cast("int").alias("start_day"),
            F.coalesce("n_payments", F.lit(0)).cast("long").alias("n_payments"),
            F.coalesce("amount_sum", F.lit(0.0)).cast("double").alias("amount_sum"),
        )
        parts.append(full)
    return parts[0].unionByName(parts[1])
