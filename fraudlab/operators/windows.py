"""Compromise windows: schedules expanded to (entity, day) rows, and the joins that flag payments.

A schedule row ``(a, b, d)`` compromises entities ``a`` and ``b`` on days
``d .. d+L-1``. Expanding each row to one row per entity and day turns the
interval test "payment day inside a window" into an equi-join on
``(entity, day)``, which Spark can run as a broadcast hash join (the window
table is bounded by ``2 * L * schedule rows``) or as a salted shuffle join
when the schedule is too large to broadcast. Payments are never shuffled in
the broadcast case, and never deduplicated: windows are deduplicated before
the join so every payment row keeps exactly one output row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest window table (in rows) that is broadcast to every executor; about
# 40 bytes a row once hashed, so the default stays well under 100 MB.
BROADCAST_ROW_LIMIT = 2_000_000
# Number of salt buckets a hot (entity, day) key is split across when the
# window table is too large to broadcast.
SALT_BUCKETS = 16


def unpivot_pair(df: DataFrame, cols, name: str) -> DataFrame:
    """Turn the entity columns of a schedule into one row per entity (``explode(array(...))``)."""
    rest = [c for c in df.columns if c not in cols]
    return df.select(*rest, F.explode(F.array(*[F.col(c) for c in cols])).alias(name))


def expand_days(df: DataFrame, day: str, length: int, name: str = "day") -> DataFrame:
    """One row for each day ``day .. day+length-1``; not clipped to any last day.

    Days are expanded in 64-bit arithmetic, so a start near the end of the
    32-bit range never overflows; days past that range, which no payment day
    can equal, are left out.
    """
    if length < 1:
        raise ValueError("a window must last at least one day")
    rest = [c for c in df.columns if c not in (day, name)]
    start = F.col(day).cast("long")
    expanded = df.select(*rest, F.explode(F.sequence(start, start + F.lit(length - 1))).alias(name))
    return expanded.where(F.col(name) <= F.lit(2**31 - 1)).withColumn(name, F.col(name).cast("int"))


def compromises(schedule: DataFrame, first: str, second: str) -> DataFrame:
    """``(entity_id, start_day)`` rows of a schedule, one per named entity; null entities are skipped."""
    return (
        unpivot_pair(schedule.select(first, second, F.col("day").alias("start_day")), [first, second], "entity_id")
        .where(F.col("entity_id").isNotNull() & F.col("start_day").isNotNull())
    )


def window_days(schedule: DataFrame, first: str, second: str, length: int, dedupe: bool = True) -> DataFrame:
    """``(entity_id, day)`` rows covered by the schedule's windows.

    With ``dedupe`` each covered pair appears once, however many schedule rows
    or overlapping windows cover it. Without it every schedule entry yields its
    own rows, reproducing one output copy per matching entry in a later join.
    """
    days = expand_days(compromises(schedule, first, second), "start_day", length, "day").select("entity_id", "day")
    return days.distinct() if dedupe else days


def window_row_bound(schedule: DataFrame, length: int) -> int:
    """Upper bound on the rows of the expanded windows: two entities times ``length`` days per row."""
    return schedule.count() * 2 * length


def window_row_bounds(terminal_schedule: DataFrame, customer_schedule: DataFrame, terminal_days: int, customer_days: int) -> tuple[int, int]:
    """:func:`window_row_bound` of both schedules, counted in a single job."""
    tagged = terminal_schedule.select(F.lit(0).alias("_k")).unionByName(customer_schedule.select(F.lit(1).alias("_k")))
    counts = tagged.agg(F.count_if(F.col("_k") == 0).alias("t"), F.count_if(F.col("_k") == 1).alias("c")).first()
    return counts["t"] * 2 * terminal_days, counts["c"] * 2 * customer_days


def flag_by_windows(
    tx: DataFrame,
    windows: DataFrame,
    entity_col: str,
    flag: str,
    day_col: str = "TX_TIME_DAYS",
    broadcast: bool = True,
    salt_buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """Left-join payments to ``(entity_id, day)`` windows and add a 0/1 ``flag`` column.

    ``broadcast`` must only be true when the window table is known to be small
    (see :func:`window_row_bound`). Otherwise the join is shuffled with each
    payment given a deterministic salt and the windows replicated over the
    salts, so a single hot ``(entity, day)`` key is spread over
    ``salt_buckets`` tasks instead of landing on one.
    """
    ek, dk, sk = f"_{flag}_entity", f"_{flag}_day", f"_{flag}_salt"
    w = windows.select(F.col("entity_id").alias(ek), F.col("day").alias(dk), F.lit(1).alias(flag))
    cond = (F.col(entity_col) == F.col(ek)) & (F.col(day_col) == F.col(dk))
    if broadcast:
        joined = tx.join(F.broadcast(w), cond, "left")
    else:
        salt = F.pmod(F.xxhash64(*[F.col(c) for c in tx.columns]), F.lit(salt_buckets))
        tx_salted = tx.withColumn(sk + "_l", salt)
        w_salted = w.withColumn(sk + "_r", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salt_buckets - 1).cast("long"))))
        joined = tx_salted.join(w_salted, cond & (F.col(sk + "_l") == F.col(sk + "_r")), "left").drop(
            sk + "_l", sk + "_r"
        )
    return joined.drop(ek, dk).withColumn(flag, F.coalesce(F.col(flag), F.lit(0)).cast("int"))


def mark_terminal_windows(
    tx: DataFrame,
    schedule: DataFrame,
    days: int = 28,
    dedupe: bool = True,
    broadcast_row_limit: int = BROADCAST_ROW_LIMIT,
    row_bound: int | None = None,
) -> DataFrame:
    """Add ``compr_term``: 1 when the payment's terminal is compromised on its day.

    ``row_bound`` is the window-size bound when the caller already counted it.
    """
    windows = window_days(schedule, "ter_1", "ter_2", days, dedupe)
    bound = window_row_bound(schedule, days) if row_bound is None else row_bound
    return flag_by_windows(tx, windows, "TERMINAL_ID", "compr_term", broadcast=bound <= broadcast_row_limit)


def mark_customer_windows(
    tx: DataFrame,
    schedule: DataFrame,
    days: int = 14,
    dedupe: bool = True,
    broadcast_row_limit: int = BROADCAST_ROW_LIMIT,
    row_bound: int | None = None,
) -> DataFrame:
    """Add ``compr_cust``: 1 when the payment's customer is compromised on its day.

    ``row_bound`` is the window-size bound when the caller already counted it.
    """
    windows = window_days(schedule, "cust_1", "cust_2", days, dedupe)
    bound = window_row_bound(schedule, days) if row_bound is None else row_bound
    return flag_by_windows(tx, windows, "CUSTOMER_ID", "compr_cust", broadcast=bound <= broadcast_row_limit)
