"""Column-level building blocks: keyed random draws, labelling rules and time arithmetic."""

from fraudlab.functions.draws import (
    distinct_pair,
    normal_column,
    poisson_cdf,
    poisson_column,
    poisson_from_cdf,
    rescale,
    round_to_int,
    standard_normal,
    uniform,
    uniform_columns,
    uniform_index,
)
from fraudlab.functions.rules import (
    array_lookup,
    epoch_day_utc,
    event_timestamp,
    filter_within_day,
    fraud_flag,
    fraud_scenario,
    high_amount_rule,
    inflate_amount,
    within_day,
)

__all__ = [
    "array_lookup",
    "distinct_pair",
    "epoch_day_utc",
    "event_timestamp",
    "filter_within_day",
    "fraud_flag",
    "fraud_scenario",
    "high_amount_rule",
    "inflate_amount",
    "normal_column",
    "poisson_cdf",
    "poisson_column",
    "poisson_from_cdf",
    "rescale",
    "round_to_int",
    "standard_normal",
    "uniform",
    "uniform_columns",
    "uniform_index",
    "within_day",
]
