"""What happens on one card over time: visits too far apart, and bursts of small payments.

A card's payments are handled in blocks of time, and each block is summed up in
one row. Only these rows are ever put in order for a whole card, so a card with
a large share of all payments doesn't end up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlab.functions.rules import event_timestamp
from fraudlab.operators.lookups import BROADCAST_ROWS, look_up

#: Distance units per hour that nobody travels faster than.
MAX_SPEED = 100.0
BLOCK_SECONDS = 3600

MAX_SMALL_AMOUNT = 20.0
BURST_GAP_SECONDS = 3600
MIN_BURST = 3

DAY_SECONDS = 86400


def _paid_at() -> Column:
    """Seconds since the start of day 0, by the day number and the second of the day."""
    return F.col("TX_TIME_DAYS").cast("long") * DAY_SECONDS + F.col("TX_TIME_SECONDS")


def _time(at: Column) -> Column:
    return event_timestamp(F.floor(at / DAY_SECONDS).cast("int"), F.pmod(at, F.lit(DAY_SECONDS)))


def with_previous(rows: DataFrame, key: str, block: str, order: list[str], carry: list[str]) -> DataFrame:
    """``rows`` with the struct ``previous`` (``order`` and ``carry``) of the row before in the order of one ``key``.

    ``block`` must never fall in that order. Rows of a block look for the row
    before inside it; the first one takes the last row of the block before.
    """
    row = F.struct(*order, *carry)
    inside = Window.partitionBy(key, block).orderBy(*order)
    placed = rows.withColumn("__inside", F.lag(row).over(inside))
    lasts = rows.groupBy(key, block).agg(F.max(row).alias("__last"))
    before = lasts.select(key, block, F.lag("__last").over(Window.partitionBy(key).orderBy(block)).alias("__before"))
    return placed.join(before, [key, block]).withColumn("previous", F.coalesce("__inside", "__before")).drop("__inside", "__before")


def known_places(profiles: DataFrame, key: str = "TERMINAL_ID", x: str = "x_terminal_id", y: str = "y_terminal_id") -> DataFrame:
    """``key``, x and y of every terminal, or customer, with a location."""
    located = profiles.where(F.col(x).isNotNull() & F.col(y).isNotNull() & ~F.isnan(x) & ~F.isnan(y))
    return located.dropDuplicates([key]).select(key, F.col(x).alias("x"), F.col(y).alias("y"))


def impossible_travel(tx: DataFrame, terminals: DataFrame, max_speed: float = MAX_SPEED, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Visits that the customer can't have reached from the previous one at ``max_speed`` units of distance per hour.

    Visits at terminals without a known location don't count. Several payments
    at one terminal within a second are one visit.
    """
    visits = tx.select("CUSTOMER_ID", _paid_at().alias("at"), "TERMINAL_ID").where("CUSTOMER_ID is not null and at is not null").distinct()
    placed = look_up(visits, known_places(terminals), ["TERMINAL_ID"], limit=limit)
    blocks = placed.withColumn("block", F.floor(F.col("at") / BLOCK_SECONDS))
    moves = with_previous(blocks, "CUSTOMER_ID", "block", ["at", "TERMINAL_ID"], ["x", "y"])
    dx, dy = F.col("x") - F.col("previous.x"), F.col("y") - F.col("previous.y")
    return moves.select(
        "CUSTOMER_ID",
        _time(F.col("at")).alias("TX_DATETIME"),
        "TERMINAL_ID",
        _time(F.col("previous.at")).alias("previous_datetime"),
        F.col("previous.TERMINAL_ID").alias("previous_terminal_id"),
        F.sqrt(dx * dx + dy * dy).alias("distance"),
        (F.col("at") - F.col("previous.at")).alias("elapsed_seconds"),
    ).where(F.col("distance") * 3600 > F.lit(float(max_speed)) * F.col("elapsed_seconds"))


def card_testing_bursts(
    tx: DataFrame, max_amount: float = MAX_SMALL_AMOUNT, gap: int = BURST_GAP_SECONDS, min_payments: int = MIN_BURST
) -> DataFrame:
    """Runs of at least ``min_payments`` payments below ``max_amount``, each less than ``gap`` seconds after the one before.

    Payments sent again count once. A block lasts ``gap`` seconds, so the
    payments in it always belong together, and only blocks need to be put in order.
    """
    amount = F.col("TX_AMOUNT")
    rebuilt = tx.select("CUSTOMER_ID", _paid_at().alias("at"), "TERMINAL_ID", amount)
    small = rebuilt.where((amount < float(max_amount)) & ~F.isnan(amount)).distinct().withColumn("block", F.floor(F.col("at") / gap))
    places = small.groupBy("CUSTOMER_ID", "block", "TERMINAL_ID").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("n"), F.sum("TX_AMOUNT").alias("amount")
    )
    blocks = places.groupBy("CUSTOMER_ID", "block").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    card = Window.partitionBy("CUSTOMER_ID").orderBy("block")
    opens = F.when(F.col("first") - F.lag("last").over(card) < gap, None).otherwise(F.col("first"))
    bursts = blocks.withColumn("opens", opens).select("CUSTOMER_ID", "block", F.last("opens", ignorenulls=True).over(card).alias("burst"))
    found = places.join(bursts, ["CUSTOMER_ID", "block"]).groupBy("CUSTOMER_ID", "burst")
    return (
        found.agg(
            F.max("last").alias("last"),
            F.sum("n").alias("n_payments"),
            F.count_distinct("TERMINAL_ID").alias("n_terminals"),
            F.sum("amount").alias("amount_sum"),
        )
        .where(F.col("n_payments") >= min_payments)
        .select("CUSTOMER_ID", _time(F.col("burst")).alias("first_datetime"), _time(F.col("last")).alias("last_datetime"), "n_payments", "n_terminals", "amount_sum")
    )
