"""Recent history of customers and terminals, and terminals where compromised customers had paid.

History is added up per entity and day first, so the windows slide over at most
one row per entity and day, however many payments an entity has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlab import schemas
from fraudlab.operators.windows import compromises, expand_days

DAY = "TX_TIME_DAYS"
SIDES = {"customer": ("CUSTOMER_ID", schemas.CUSTOMER_DAYS), "terminal": ("TERMINAL_ID", schemas.TERMINAL_DAYS)}
HISTORY_COLUMNS = ["customer_n_payments", "customer_mean_amount", "customer_fraud_share", "terminal_n_payments", "terminal_fraud_share"]
#: Days before a compromise in which a payment may have given the card away.
LOOK_BACK = 28


def daily_totals(labelled: DataFrame, key: str) -> DataFrame:
    """Payments, known amounts, their sum and frauds per entity and day."""
    return labelled.groupBy(key, DAY).agg(
        F.count(F.lit(1)).alias("n"),
        F.count("TX_AMOUNT").alias("n_amounts"),
        F.coalesce(F.sum("TX_AMOUNT"), F.lit(0.0)).alias("amount"),
        F.sum("TX_FRAUD").alias("frauds"),
    )


def recent_history(totals: DataFrame, side: str) -> DataFrame:
    """For each entity and day of ``totals``, what the days before it in the side's window add up to."""
    key, length = SIDES[side]
    before = Window.partitionBy(key).orderBy(F.col(DAY).cast("long")).rangeBetween(-length, -1)
    n, amounts = F.sum("n").over(before), F.sum("n_amounts").over(before)
    return totals.select(
        key,
        DAY,
        F.coalesce(n, F.lit(0)).alias(f"{side}_n_payments"),
        F.try_divide(F.sum("amount").over(before), amounts).alias(f"{side}_mean_amount"),
        F.try_divide(F.sum("frauds").over(before), n).alias(f"{side}_fraud_share"),
    )


def totals_for(payments: DataFrame, totals: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The part of ``totals`` that the history of ``payments`` needs: their own entities and the days before them."""
    lo, hi = payments.agg(F.min(DAY), F.max(DAY)).first()
    if lo is None:
        return {side: days.limit(0) for side, days in totals.items()}
    return {
        side: totals[side].where(F.col(DAY).between(lo - length, hi)).join(payments.select(key).distinct(), key, "left_semi")
        for side, (key, length) in SIDES.items()
    }


def with_history(payments: DataFrame, totals: dict[str, DataFrame]) -> DataFrame:
    """``payments`` with the recent history of their customer and terminal, by the ``daily_totals`` of each side.

    The payments needn't be among those that the totals come from. Only earlier
    days count.
    """
    out = payments
    for side, (key, _) in SIDES.items():
        asked = payments.select(key, DAY).distinct().select(key, DAY, *(F.lit(0).alias(c) for c in ("n", "n_amounts", "amount", "frauds")))
        days = totals[side].unionByName(asked).groupBy(key, DAY).agg(*(F.sum(c).alias(c) for c in ("n", "n_amounts", "amount", "frauds")))
        out = out.join(recent_history(days, side), [key, DAY], "left")
    counts = {f"{s}_n_payments": F.coalesce(f"{s}_n_payments", F.lit(0)) for s in SIDES}
    return out.withColumns(counts).select(*payments.columns, *HISTORY_COLUMNS)


def common_purchase_points(tx: DataFrame, customer_schedule: DataFrame, look_back: int = LOOK_BACK) -> DataFrame:
    """Per terminal, its customers, those compromised within ``look_back`` days after paying there, and the lift over all terminals."""
    starts = compromises(customer_schedule, "cust_1", "cust_2").withColumn("start_day", F.col("start_day").cast("long") - look_back)
    exposed = expand_days(starts, "start_day", look_back, DAY).distinct().select(F.col("entity_id").alias("CUSTOMER_ID"), DAY, F.lit(1).alias("hit"))
    visits = tx.select("TERMINAL_ID", "CUSTOMER_ID", DAY).distinct().join(exposed, ["CUSTOMER_ID", DAY], "left")
    hit = F.coalesce(F.max("hit"), F.lit(0)).alias("hit")
    overall = visits.groupBy("CUSTOMER_ID").agg(hit).select(F.avg("hit")).scalar()
    points = visits.groupBy("TERMINAL_ID", "CUSTOMER_ID").agg(hit).groupBy("TERMINAL_ID")
    return points.agg(F.count("CUSTOMER_ID").alias("n_customers"), F.sum("hit").alias("n_compromised"), F.avg("hit").alias("share")).withColumn(
        "lift", F.try_divide("share", overall)
    )
