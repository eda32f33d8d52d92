"""Compromise windows merged into unbroken periods, and the payments in them.

Each window is one row, however many days it lasts. Windows of one entity are
put in order by their first day, and a window that begins after a free day
opens a new period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlab import schemas
from fraudlab.operators.lookups import BROADCAST_ROWS
from fraudlab.operators.windows import compromises

LAST_DAY = 2**31 - 1


def merged_periods(starts: DataFrame, length: int) -> DataFrame:
    """entity_id, first_day, last_day and n_compromises of every unbroken run of windows.

    ``starts`` (entity_id, start_day) may hold repeats; a window lasts ``length`` days.
    """
    entity = Window.partitionBy("entity_id").orderBy("start_day")
    distinct = starts.select("entity_id", F.col("start_day").cast("long").alias("start_day")).distinct()
    opens = F.when(F.col("start_day") - F.lag("start_day").over(entity) <= length, None).otherwise(F.col("start_day"))
    opened = distinct.withColumn("opens", opens).withColumn("first_day", F.last("opens", ignorenulls=True).over(entity))
    last = F.least(F.max("start_day") + (length - 1), F.lit(LAST_DAY))
    return opened.groupBy("entity_id", F.col("first_day").cast("int").alias("first_day")).agg(
        last.cast("int").alias("last_day"), F.count(F.lit(1)).alias("n_compromises")
    )


def compromise_periods(
    tx: DataFrame,
    terminal_schedule: DataFrame,
    customer_schedule: DataFrame,
    terminal_days: int = schemas.TERMINAL_DAYS,
    customer_days: int = schemas.CUSTOMER_DAYS,
    limit: int = BROADCAST_ROWS,
) -> DataFrame:
    """Every compromise period with the number and amount of the payments in it.

    Payments are read once for both kinds. While the periods are few enough to
    be broadcast, payments outside of them go no further than the scan;
    otherwise payments are added up by entity and day before they move.
    """
    kinds = {
        "terminal": merged_periods(compromises(terminal_schedule, "ter_1", "ter_2"), terminal_days),
        "customer": merged_periods(compromises(customer_schedule, "cust_1", "cust_2"), customer_days),
    }
    periods = None
    for kind, found in kinds.items():
        tagged = found.select(F.lit(kind).alias("kind"), *found.columns)
        periods = tagged if periods is None else periods.unionByName(tagged)

    sides = F.array(*(F.struct(F.lit(k).alias("kind"), F.col(c).alias("entity_id")) for k, c in (("terminal", "TERMINAL_ID"), ("customer", "CUSTOMER_ID"))))
    paid = tx.select(F.explode(sides).alias("of"), "TX_TIME_DAYS", "TX_AMOUNT").select("of.*", "TX_TIME_DAYS", "TX_AMOUNT")
    paid = paid.withColumn("n", F.lit(1).cast("long"))
    spans = periods.select("kind", "entity_id", "first_day", "last_day")
    few = terminal_schedule.count() + customer_schedule.count() <= limit // 2
    if not few:
        paid = paid.groupBy("kind", "entity_id", "TX_TIME_DAYS").agg(F.sum("n").alias("n"), F.sum("TX_AMOUNT").alias("TX_AMOUNT"))
    spans = F.broadcast(spans) if few else spans
    inside = paid.join(spans, ["kind", "entity_id"]).where(F.col("TX_TIME_DAYS").between(F.col("first_day"), F.col("last_day")))
    totals = inside.groupBy("kind", "entity_id", "first_day").agg(F.sum("n").alias("n_payments"), F.sum("TX_AMOUNT").alias("amount_sum"))
    return periods.join(totals, ["kind", "entity_id", "first_day"], "left").select(
        "kind", "entity_id", "first_day", "last_day", "n_compromises",
        F.coalesce("n_payments", F.lit(0)).alias("n_payments"), F.coalesce("amount_sum", F.lit(0.0)).alias("amount_sum"),
    )
