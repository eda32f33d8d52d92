"""Joins of a large table with a table that holds each key once, whatever the sizes and however hot a key is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest table, in rows, that is sent to every executor; at up to 50 bytes a row that stays near 100 MB.
BROADCAST_ROWS = 2_000_000
#: Parts that each key is cut into when the table is too large for that.
SALTS = 16


def look_up(rows: DataFrame, table: DataFrame, on: list[str], how: str = "inner", limit: int = BROADCAST_ROWS, size: int | None = None) -> DataFrame:
    """Join ``rows`` with ``table`` on the columns ``on``; ``how`` is inner, left, left_semi or left_anti.

    The table is broadcast once its counted ``size`` is within ``limit``, and
    ``rows`` stay where they are. A larger one is copied to every part of its
    keys, so that no key of ``rows`` ends up in a single task.
    """
    if (table.count() if size is None else size) <= limit:
        return rows.join(F.broadcast(table), on, how)
    salted = rows.withColumn("__part", F.pmod(F.xxhash64(*rows.columns), F.lit(SALTS)).cast("int"))
    copies = table.withColumn("__part", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return salted.join(copies, [*on, "__part"], how).drop("__part")
