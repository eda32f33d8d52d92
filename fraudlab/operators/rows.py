"""Row identity and row-shape operators: global numbering, surrogate keys, repetition, alignment.

Global numbering never runs an unpartitioned window. Rows are range
partitioned on the ordering key, the partitioned table is checkpointed (so
its sampled boundaries are fixed and a lost executor recomputes nothing
inconsistent), per-partition counts give each partition its offset, and a
row's number is that offset plus its position in the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def _order_cols(order_by) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def global_row_number(df: DataFrame, order_by, name: str = "id", num_partitions: int | None = None) -> DataFrame:
    """Dense 1-based numbering of a whole table in ``order_by`` order, with one shuffle of its rows.

    Ties take an arbitrary order. They are told apart by their place in the
    input, so that a key with a large share of all rows spreads over many
    partitions. Without ``num_partitions`` adaptive execution sizes the ranges
    from the measured data, merging only neighbouring ranges so the order holds.
    """
    cols = [*_order_cols(order_by), F.col("__place")]
    placed = df.withColumn("__place", F.monotonically_increasing_id())
    ranged = placed.repartitionByRange(num_partitions, *cols) if num_partitions else placed.repartitionByRange(*cols)
    # The new ID holds the partition above bit 33 and the row's position in it below.
    fixed = ranged.sortWithinPartitions(*cols).withColumn("__place", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("__place", 33)
    sizes = fixed.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select("__part", (F.sum("__n").over(Window.orderBy("__part")) - F.col("__n")).alias("__before"))
    number = F.col("__before") + F.col("__place").bitwiseAND(F.lit(2**33 - 1)) + F.lit(1)
    return fixed.join(F.broadcast(offsets), part == F.col("__part")).select(*df.columns, number.alias(name))


def surrogate_key(df: DataFrame, name: str, order_by=None) -> DataFrame:
    """Add a unique 64-bit ID: dense and reproducible (0-based) when ``order_by`` is given,
    otherwise Spark's partition-dependent ``monotonically_increasing_id``."""
    if order_by is None:
        return df.withColumn(name, F.monotonically_increasing_id())
    return global_row_number(df, order_by, name).withColumn(name, F.col(name) - F.lit(1))


def repeat_rows(df: DataFrame, count: str, index: str = "seq") -> DataFrame:
    """Emit each row ``count`` times with ``index`` 0..count-1; a count of 0 or less removes the row."""
    rest = [c for c in df.columns if c != count]
    reps = F.array_repeat(F.lit(0), F.greatest(F.col(count).cast("int"), F.lit(0)))
    return df.select(*rest, F.posexplode(reps).alias(index, "_rep")).drop("_rep")


def number_copies(df: DataFrame, order_by, name: str) -> DataFrame:
    """Dense 1..N numbering, given first, where rows equal in every column take consecutive numbers."""
    return global_row_number(df, [*order_by, *df.columns], name).select(name, *df.columns)


def zip_join(frames, order_by, name: str = "id") -> DataFrame:
    """Align tables row by row: number each by its own order and inner-join on the number.

    ``frames`` is a list of DataFrames and ``order_by`` one ordering (a list
    of columns) per frame; rows beyond the shortest table are dropped, as in
    an inner join.
    """
    if len(frames) != len(order_by) or len(frames) < 2:
        raise ValueError("need at least two frames and one ordering per frame")
    numbered = [global_row_number(f, o, name) for f, o in zip(frames, order_by)]
    out = numbered[0]
    for other in numbered[1:]:
        out = out.join(other, name, "inner")
    return out


def lookup_by_ordinal(df: DataFrame, index: str, dimension: DataFrame, id_col: str, out: str | None = None) -> DataFrame:
    """Replace a 0-based position ``index`` by the ID at that position of ``dimension`` in ascending ID order."""
    dim = global_row_number(dimension.select(id_col).distinct(), [id_col], "_ord").select(
        (F.col("_ord") - F.lit(1)).alias("_ord"), F.col(id_col).alias(out or id_col)
    )
    return df.join(dim, F.col(index) == F.col("_ord"), "left").drop("_ord")


def conform_columns(df: DataFrame, schema, sources: dict | None = None) -> DataFrame:
    """Select, rename, cast and fill columns to fit ``schema`` in its order.

    ``sources`` maps a target column to a source column name, a Column, or a
    number; text constants are given as Columns. A name that ``df`` lacks is an
    error; unmapped targets are taken from the same-named column.
    """
    sources = sources or {}
    cols = []
    for f in schema.fields:
        src = sources.get(f.name, f.name)
        if isinstance(src, Column):
            c = src
        elif isinstance(src, str):
            if src not in df.columns:
                raise ValueError(f"no column {src!r} to fill {f.name!r} from; has {df.columns}")
            c = F.col(src)
        else:
            c = F.lit(src)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def row_counts(df: DataFrame, by=()) -> DataFrame:
    """Rows per group (or of the whole table when ``by`` is empty)."""
    if not by:
        return df.agg(F.count(F.lit(1)).alias("count"))
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("count"))


def max_day(tx: DataFrame, col: str = "TX_TIME_DAYS") -> Column:
    """Numeric maximum day as a scalar subquery column, usable in any later expression."""
    return tx.select(F.max(col)).scalar()
