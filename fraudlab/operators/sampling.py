"""Samples of a fixed size from each kind of row, the same under any order of the input."""

from __future__ import annotations

import functools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlab.functions.draws import uniform

SAMPLE_SIZE = 10_000


def _cut(total: int, size: int) -> float:
    """A draw below which more than ``size`` of ``total`` rows lie for certain (ten standard deviations)."""
    return 1.0 if total <= size else min(1.0, (size + 10 * math.sqrt(size) + 50) / total)


def balanced_sample(rows: DataFrame, by: str, seed: int, size: int = SAMPLE_SIZE) -> DataFrame:
    """``size`` rows of each value of ``by``, or all if there are fewer, with the ``weight`` they stand for.

    Every row has a draw of its own, also among equal rows, which are told apart
    by a number. Those with the smallest draws are taken. The rows themselves
    don't move for this: their hashes are counted, and the chosen hashes go back
    to them. ``by`` must have few values.
    """
    hashed = rows.withColumn("__hash", F.xxhash64(*rows.columns))
    totals = {r[0]: r[1] for r in rows.groupBy(by).count().collect()}
    if not totals:
        return rows.withColumn("weight", F.lit(1.0))
    case = lambda values: functools.reduce(lambda c, x: c.when(F.col(by).eqNullSafe(F.lit(x[0])), F.lit(x[1])), values.items(), F)
    copies = hashed.groupBy(by, "__hash").count().select(by, "__hash", F.explode(F.sequence(F.lit(1).cast("long"), F.col("count"))).alias("copy"))
    drawn = copies.withColumn("draw", uniform(seed, "balanced_sample", "__hash", "copy")).where(F.col("draw") < case({k: _cut(n, size) for k, n in totals.items()}))
    first = Window.partitionBy(by).orderBy("draw", "__hash", "copy")
    chosen = drawn.withColumn("place", F.row_number().over(first)).where(F.col("place") <= size)
    wanted = chosen.groupBy(by, "__hash").agg(F.count(F.lit(1)).alias("__wanted"))

    same: Column = F.col(f"r.{by}").eqNullSafe(F.col(f"w.{by}")) & (F.col("r.__hash") == F.col("w.__hash"))
    few = len(totals) * size <= 2_000_000
    found = hashed.alias("r").join((F.broadcast(wanted) if few else wanted).alias("w"), same).select("r.*", "__wanted")
    copy = Window.partitionBy(by, "__hash").orderBy(*rows.columns)
    taken = found.withColumn("__copy", F.row_number().over(copy)).where("__copy <= __wanted")
    return taken.select(*rows.columns, case({k: max(1.0, n / size) for k, n in totals.items()}).alias("weight"))
