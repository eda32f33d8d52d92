"""Data-quality checks and clean-up for payments, profiles and schedules.

Checks are column expressions evaluated where the rows lie; membership tests
against profile tables are joins on distinct IDs; repeat detection is a
grouped count, which Spark combines map-side so a huge group of identical
rows is counted inside each input task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlab import schemas
from fraudlab.functions.rules import event_timestamp


def reasons_array(checks: dict[str, Column]) -> Column:
    """Ascending, repeat-free array of the names whose check is true.

    Names are laid out in ascending order and the unmatched (null) entries
    removed with ``array_except``, all in generated code.
    """
    named = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in sorted(checks.items())]
    return F.array_except(F.array(*named), F.array(F.lit(None).cast("string")))


def any_check(checks: dict[str, Column]) -> Column:
    """True when at least one check is true (null checks count as false)."""
    out = F.lit(False)
    for cond in checks.values():
        out = out | F.coalesce(cond, F.lit(False))
    return out


# Distinct profile IDs that may be broadcast for membership tests (8 bytes each).
BROADCAST_ID_LIMIT = 5_000_000


def _known(ids: DataFrame, id_col: str, flag: str) -> DataFrame:
    return ids.select(F.col(id_col).alias(f"_{flag}_id")).distinct().withColumn(flag, F.lit(True))


def _id_counts(customers: DataFrame, terminals: DataFrame) -> tuple[int, int]:
    """Distinct customer and terminal IDs, counted in a single job."""
    tagged = customers.select(F.lit(0).alias("_k"), F.col("CUSTOMER_ID").alias("_id")).unionByName(
        terminals.select(F.lit(1).alias("_k"), F.col("TERMINAL_ID").alias("_id"))
    ).distinct()
    r = tagged.agg(F.count_if(F.col("_k") == 0).alias("c"), F.count_if(F.col("_k") == 1).alias("t")).first()
    return r["c"], r["t"]


def _sized(ids: DataFrame, n: int) -> DataFrame:
    """Broadcast a distinct-ID table when its counted size allows; otherwise leave the join to a shuffle."""
    return F.broadcast(ids) if n <= BROADCAST_ID_LIMIT else ids


def with_membership(tx: DataFrame, customers: DataFrame, terminals: DataFrame) -> DataFrame:
    """Add ``_has_customer`` / ``_has_terminal``: whether each payment's IDs exist in the profiles.

    Profile ID sets are broadcast when their counted size is small, so the
    payments are not shuffled; above the limit the joins shuffle, and a heavy
    customer or terminal is split by adaptive execution's skew handling.
    """
    n_customers, n_terminals = _id_counts(customers, terminals)
    kc = _sized(_known(customers, "CUSTOMER_ID", "_has_customer"), n_customers)
    kt = _sized(_known(terminals, "TERMINAL_ID", "_has_terminal"), n_terminals)
    out = tx.join(kc, tx["CUSTOMER_ID"] == kc["__has_customer_id"], "left").drop("__has_customer_id")
    out = out.join(kt, out["TERMINAL_ID"] == kt["__has_terminal_id"], "left").drop("__has_terminal_id")
    return out.withColumn("_has_customer", F.coalesce("_has_customer", F.lit(False))).withColumn(
        "_has_terminal", F.coalesce("_has_terminal", F.lit(False))
    )


def payment_checks(start=schemas.START_DATE) -> dict[str, Column]:
    amount = F.col("TX_AMOUNT")
    seconds = F.col("TX_TIME_SECONDS")
    return {
        "amount_not_positive": amount.isNotNull() & (F.isnan(amount) | (amount <= 0)),
        "datetime_mismatch": ~F.col("TX_DATETIME").eqNullSafe(event_timestamp("TX_TIME_DAYS", "TX_TIME_SECONDS", start)),
        "day_out_of_range": F.col("TX_TIME_DAYS") < 1,
        "null_amount": amount.isNull(),
        "seconds_out_of_day": (seconds < 1) | (seconds > 86399),
        "unknown_customer": ~F.col("_has_customer"),
        "unknown_terminal": ~F.col("_has_terminal"),
    }


def validate_payments(tx: DataFrame, customers: DataFrame, terminals: DataFrame) -> DataFrame:
    """Payment rows breaking at least one rule, with the ascending list of broken rules."""
    marked = with_membership(tx, customers, terminals)
    checks = payment_checks()
    failing = marked.where(any_check(checks))
    return failing.select(*schemas.PAYMENT_COLUMNS, reasons_array(checks).alias("reasons"))


def checked_payments(tx: DataFrame, customers: DataFrame, terminals: DataFrame) -> DataFrame:
    """Every payment row with the ascending list of rules that it breaks, empty for a good one."""
    return with_membership(tx, customers, terminals).select(*schemas.PAYMENT_COLUMNS, reasons_array(payment_checks()).alias("reasons"))


def orphan_payments(tx: DataFrame, customers: DataFrame, terminals: DataFrame) -> DataFrame:
    """Payment rows whose customer or terminal has no profile row."""
    marked = with_membership(tx, customers, terminals)
    return marked.where(~F.col("_has_customer") | ~F.col("_has_terminal")).select(
        *schemas.PAYMENT_COLUMNS,
        (~F.col("_has_customer")).alias("missing_customer"),
        (~F.col("_has_terminal")).alias("missing_terminal"),
    )


def duplicate_rows(df: DataFrame, cols=None, name: str = "copies") -> DataFrame:
    """Distinct rows occurring more than once (nulls equal to nulls) with their number of copies."""
    cols = cols or df.columns
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name)).where(F.col(name) > 1)


def dedupe(df: DataFrame) -> DataFrame:
    """One row per distinct value of all columns, nulls equal to nulls."""
    return df.distinct()


def validate_profiles(customers: DataFrame, terminals: DataFrame) -> DataFrame:
    """Profile IDs with missing, repeated, conflicting or impossible values."""

    def per_id(df: DataFrame, kind: str, id_col: str, x: str, y: str, extra: dict[str, Column]) -> DataFrame:
        row_checks = {"no_location": F.col(x).isNull() | F.col(y).isNull(), **extra}
        variants = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        aggs = [F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("_variants"), F.max("_n").alias("_max_copies")]
        aggs += [F.max(F.coalesce(c, F.lit(False))).alias(f"_{k}") for k, c in row_checks.items()]
        per = variants.groupBy(id_col).agg(*aggs)
        checks = {k: F.col(f"_{k}") for k in row_checks}
        checks["repeated"] = F.col("_max_copies") > 1
        checks["conflicting"] = F.col("_variants") > 1
        return per.select(
            F.lit(kind).alias("kind"), F.col(id_col).cast("long").alias("id"), reasons_array(checks).alias("reasons"),
            F.col("n_rows").cast("long").alias("n_rows"),
        ).where(F.size("reasons") > 0)

    mean, std, rate = F.col("mean_amount"), F.col("std_amount"), F.col("mean_nb_tx_per_day")
    customer_checks = {
        "no_rate": rate.isNull(),
        "bad_rate": rate.isNotNull() & (F.isnan(rate) | (rate < 0)),
        "bad_amount": mean.isNull() | F.isnan(mean) | (mean <= 0) | std.isNull() | F.isnan(std) | (std < 0),
    }
    c = per_id(customers, "customer", "CUSTOMER_ID", "x_customer_id", "y_customer_id", customer_checks)
    t = per_id(terminals, "terminal", "TERMINAL_ID", "x_terminal_id", "y_terminal_id", {})
    return t.unionByName(c)


def validate_schedule(
    schedule: DataFrame, kind: str, first: str, second: str, profiles: DataFrame, id_col: str, last_day: Column
) -> DataFrame:
    """Schedule rows naming one entity twice, missing or unknown entities, out-of-range days or repeats."""
    known = _known(profiles, id_col, "_k")
    s = schedule.select(F.col(first).alias("first_id"), F.col(second).alias("second_id"), "day")
    s = s.withColumn("_copies", F.count(F.lit(1)).over(Window.partitionBy("first_id", "second_id", "day")))
    k1 = known.select(F.col("__k_id").alias("_k1"), F.col("_k").alias("_known1"))
    k2 = known.select(F.col("__k_id").alias("_k2"), F.col("_k").alias("_known2"))
    s = s.join(k1, s["first_id"] == k1["_k1"], "left").join(k2, s["second_id"] == k2["_k2"], "left")
    checks = {
        "same_entity": F.col("second_id") == F.col("first_id"),
        "missing_entity": F.col("second_id").isNull(),
        "unknown_entity": (F.col("first_id").isNotNull() & F.col("_known1").isNull())
        | (F.col("second_id").isNotNull() & F.col("_known2").isNull()),
        "day_out_of_range": (F.col("day") < 1) | (F.col("day") > last_day),
        "repeated": F.col("_copies") > 1,
    }
    s = s.withColumns({f"_chk_{k}": F.coalesce(c, F.lit(False)) for k, c in checks.items()})
    reasons = reasons_array({k: F.col(f"_chk_{k}") for k in checks})
    return s.select(F.lit(kind).alias("kind"), "first_id", "second_id", "day", reasons.alias("reasons")).where(
        F.size("reasons") > 0
    )
