"""Fraud labelling of any payment table under the three scenarios.

Scenario 3: the customer is inside a compromise window (amount multiplied by
the inflation factor); scenario 2: the terminal is; scenario 1: the original
amount is above the threshold; 0 otherwise. Labelling marks existing rows and
keeps every payment row, repeats included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlab import schemas
from fraudlab.functions.rules import fraud_flag, fraud_scenario, high_amount_rule, inflate_amount
from fraudlab.operators.windows import (
    BROADCAST_ROW_LIMIT,
    mark_customer_windows,
    mark_terminal_windows,
    window_row_bounds,
)


def fill_flags(df: DataFrame, cols) -> DataFrame:
    """Turn null 0/1 flags of unmatched rows into 0, touching no other column."""
    return df.fillna(0, subset=list(cols))


def classify(
    marked: DataFrame,
    threshold: float = schemas.AMOUNT_THRESHOLD,
    factor: float = schemas.INFLATION_FACTOR,
) -> DataFrame:
    """Turn ``compr_cust`` / ``compr_term`` flags into scenario, fraud flag and inflated amount."""
    scenario = fraud_scenario(
        F.col("compr_cust") == 1, F.col("compr_term") == 1, high_amount_rule("TX_AMOUNT", threshold)
    )
    order = [c for c in marked.columns if c not in ("compr_cust", "compr_term")]
    labelled = marked.withColumn("TX_FRAUD_SCENARIO", scenario)
    labelled = labelled.withColumn("TX_AMOUNT", inflate_amount("TX_AMOUNT", "TX_FRAUD_SCENARIO", factor))
    labelled = labelled.withColumn("TX_FRAUD", fraud_flag("TX_FRAUD_SCENARIO"))
    return labelled.select(*order, "TX_FRAUD_SCENARIO", "TX_FRAUD")


def label_transactions(
    tx: DataFrame,
    terminal_schedule: DataFrame,
    customer_schedule: DataFrame,
    terminal_days: int = schemas.TERMINAL_DAYS,
    customer_days: int = schemas.CUSTOMER_DAYS,
    threshold: float = schemas.AMOUNT_THRESHOLD,
    factor: float = schemas.INFLATION_FACTOR,
    dedupe: bool = True,
    broadcast_row_limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Label payments with ``TX_FRAUD_SCENARIO`` and ``TX_FRAUD``.

    Columns of ``tx`` pass through in order (``TX_AMOUNT`` inflated for
    scenario 3). With ``dedupe`` (the default) every input row gives one output
    row; with ``dedupe=False`` a row matching ``a`` terminal window entries and
    ``b`` customer entries appears ``max(a,1) * max(b,1)`` times.
    """
    t_bound, c_bound = window_row_bounds(terminal_schedule, customer_schedule, terminal_days, customer_days)
    marked = mark_terminal_windows(tx, terminal_schedule, terminal_days, dedupe, broadcast_row_limit, t_bound)
    marked = mark_customer_windows(marked, customer_schedule, customer_days, dedupe, broadcast_row_limit, c_bound)
    marked = fill_flags(marked, ["compr_term", "compr_cust"])
    return classify(marked, threshold, factor)
