"""Labelling rules and time arithmetic as column expressions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from fraudlab import schemas


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def high_amount_rule(amount, threshold: float = schemas.AMOUNT_THRESHOLD) -> Column:
    """One-off fraud: the amount is strictly above the threshold; a null amount never is."""
    return F.coalesce(_col(amount) > F.lit(float(threshold)), F.lit(False))


def fraud_scenario(customer_hit, terminal_hit, high_amount) -> Column:
    """First match wins: compromised customer 3, compromised terminal 2, high amount 1, else 0."""
    return (
        F.when(_col(customer_hit), F.lit(3))
        .when(_col(terminal_hit), F.lit(2))
        .when(_col(high_amount), F.lit(1))
        .otherwise(F.lit(0))
        .cast("int")
    )


def fraud_flag(scenario) -> Column:
    """1 when the scenario is above 0, else 0."""
    return F.when(_col(scenario) > 0, F.lit(1)).otherwise(F.lit(0)).cast("int")


def inflate_amount(amount, scenario, factor: float = schemas.INFLATION_FACTOR) -> Column:
    """Multiply compromised-customer (scenario 3) amounts; null stays null."""
    return F.when(_col(scenario) == 3, _col(amount) * F.lit(float(factor))).otherwise(_col(amount))


def within_day(seconds) -> Column:
    """True for a second of day strictly inside the day: 0 < s < 86400."""
    s = _col(seconds)
    return (s > F.lit(0)) & (s < F.lit(86400))


def filter_within_day(df, col: str = "TX_TIME_SECONDS"):
    """Keep rows whose second of day lies strictly inside the day."""
    return df.filter(within_day(col))


def event_timestamp(day, seconds, start: _dt.date = schemas.START_DATE) -> Column:
    """Wall-clock time ``start + day days + seconds seconds`` as TIMESTAMP_NTZ.

    Interval arithmetic, so no 32-bit overflow for large day numbers and no
    dependence on the session time zone. A day number beyond the timestamp
    range gives null instead of failing the query.
    """
    start_ts = F.lit(_dt.datetime(start.year, start.month, start.day)).cast("timestamp_ntz")
    return F.try_add(start_ts, F.make_dt_interval(days=_col(day), secs=_col(seconds).cast("decimal(18,6)")))


def epoch_day_utc(ts) -> Column:
    """Days since 1970-01-01 of the UTC calendar date of an instant, independent of session time zone."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int")


def array_lookup(array, index) -> Column:
    """0-based element of an array; null when out of range."""
    return F.get(_col(array), _col(index).cast("int"))
