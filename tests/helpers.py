"""Comparison helpers: Spark results against DuckDB or plain-Python expectations."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def _norm(v, digits=6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of_spark(df, digits=6):
    return Counter(tuple(_norm(v, digits) for v in r) for r in df.collect())


def rows_of_duck(con, sql, digits=6):
    return Counter(tuple(_norm(v, digits) for v in r) for r in con.execute(sql).fetchall())


def assert_same_rows(spark_df, con, sql, digits=6):
    got = rows_of_spark(spark_df, digits)
    want = rows_of_duck(con, sql, digits)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"missing {sum(missing.values())} rows e.g. {list(missing)[:3]}; "
        f"extra {sum(extra.values())} rows e.g. {list(extra)[:3]}"
    )
