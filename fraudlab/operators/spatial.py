"""Radius join of customers and terminals on a flat plane, and the neighbour lists built on it.

Spark would plan a theta join on distance as a nested loop over all pairs.
Instead both sides are placed on a grid of square cells whose side is the
radius: any point within the radius of a customer lies in the customer's
cell or one of its eight neighbours, so each customer is exploded to those
nine cells and equi-joined to the terminals of each cell, then the exact
strict distance test is applied.

Terminals and customers cluster in town centres, so one cell may hold a
large share of either side. Both sides are counted per cell (cheap
map-side aggregates) and a crowded cell is split into a grid of salt
buckets, so its work spreads over many tasks while ordinary cells stay one.
The bucket numbers reach the points without a shuffle on the bare cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlab import schemas
from fraudlab.operators.lookups import look_up

# Points of one side handled by one join task for a single grid cell.
POINTS_PER_TASK = 50_000


def _cell(v, radius: float):
    return F.floor(F.col(v) / F.lit(float(radius))).cast("long")


def radius_join(
    left: DataFrame,
    right: DataFrame,
    left_xy=("x_customer_id", "y_customer_id"),
    right_xy=("x_terminal_id", "y_terminal_id"),
    radius: float = schemas.RADIUS,
    left_id: str = "CUSTOMER_ID",
    right_id: str = "TERMINAL_ID",
    per_task: int = POINTS_PER_TASK,
    only_left: bool = False,
) -> DataFrame:
    """Pairs ``(left_id, right_id, d2)`` with squared distance strictly below ``radius**2``.

    Rows with a null coordinate never pair. The distance is evaluated exactly
    as ``(xl - xr)*(xl - xr) + (yl - yr)*(yl - yr)`` in double precision.

    Every grid cell is split into ``a x b`` tasks: the left points looking
    into the cell are hashed into ``a = ceil(left count / per_task)``
    buckets and the right points of the cell into
    ``b = ceil(right count / per_task)`` buckets; each side is replicated
    over the other side's buckets. A cell crowded on either side is thus
    spread over many tasks, and an ordinary cell stays a single task.

    ``only_left`` gives the IDs of left points that have a partner, possibly
    more than once, without listing the pairs.
    """
    lx, ly = left_xy
    rx, ry = right_xy
    pts_r = right.where(F.col(rx).isNotNull() & F.col(ry).isNotNull()).select(
        F.col(right_id).alias("_rid"),
        F.col(rx).alias("_rx"),
        F.col(ry).alias("_ry"),
        _cell(rx, radius).alias("_cx"),
        _cell(ry, radius).alias("_cy"),
    )
    offsets = F.array(*[F.lit(d) for d in (-1, 0, 1)])
    pts_l = left.where(F.col(lx).isNotNull() & F.col(ly).isNotNull()).select(
        F.col(left_id).alias("_lid"),
        F.col(lx).alias("_lx"),
        F.col(ly).alias("_ly"),
        _cell(lx, radius).alias("_hx"),
        _cell(ly, radius).alias("_hy"),
    )
    l_cells = (
        pts_l.select("*", F.explode(offsets).alias("_dx"))
        .select("*", F.explode(offsets).alias("_dy"))
        .select(
            "_lid", "_lx", "_ly", (F.col("_hx") + F.col("_dx")).alias("_cx"), (F.col("_hy") + F.col("_dy")).alias("_cy")
        )
    )

    def buckets(n):
        return F.ceil(n / F.lit(per_task)).cast("int")

    sides = pts_r.select("_cx", "_cy", F.lit(True).alias("_right")).unionByName(
        l_cells.select("_cx", "_cy", F.lit(False).alias("_right"))
    )
    grid = (
        sides.groupBy("_cx", "_cy")
        .agg(F.count_if("_right").alias("_nr"), F.count_if(~F.col("_right")).alias("_nl"))
        .where((F.col("_nr") > 0) & (F.col("_nl") > 0))
        .select("_cx", "_cy", buckets(F.col("_nr")).alias("_rb"), buckets(F.col("_nl")).alias("_lb"))
    )

    cells = grid.count()

    def fan_out(n):
        return F.explode(F.sequence(F.lit(0), F.col(n) - F.lit(1)))

    r_salted = look_up(pts_r, grid, ["_cx", "_cy"], size=cells).select(
        "_rid", "_rx", "_ry", "_cx", "_cy",
        F.pmod(F.xxhash64("_rid"), F.col("_rb")).cast("int").alias("_rs"),
        fan_out("_lb").alias("_ls"),
    )
    l_salted = look_up(l_cells, grid, ["_cx", "_cy"], size=cells).select(
        "_lid", "_lx", "_ly", "_cx", "_cy",
        F.pmod(F.xxhash64("_lid"), F.col("_lb")).cast("int").alias("_ls"),
        fan_out("_rb").alias("_rs"),
    )

    d2 = (F.col("_lx") - F.col("_rx")) * (F.col("_lx") - F.col("_rx")) + (F.col("_ly") - F.col("_ry")) * (
        F.col("_ly") - F.col("_ry")
    )
    r2 = float(radius) * float(radius)
    if only_left:
        shared = [F.col(f"l.{c}") == F.col(f"r.{c}") for c in ("_cx", "_cy", "_ls", "_rs")]
        near = l_salted.alias("l").join(r_salted.alias("r"), [*shared, d2 < F.lit(r2)], "left_semi")
        return near.select(F.col("_lid").alias(left_id))
    return (
        l_salted.join(r_salted, ["_cx", "_cy", "_ls", "_rs"])
        .select(F.col("_lid").alias(left_id), F.col("_rid").alias(right_id), d2.alias("d2"))
        .where(F.col("d2") < F.lit(r2))
    )


def distinct_by(df: DataFrame, key: str) -> DataFrame:
    """One row per key, for tables whose rows equal in the key are copies."""
    return df.dropDuplicates([key])


def customer_terminal_pairs(customers: DataFrame, terminals: DataFrame, radius: float = schemas.RADIUS) -> DataFrame:
    """Distinct (CUSTOMER_ID, TERMINAL_ID, distance) pairs strictly within ``radius``."""
    pairs = radius_join(distinct_by(customers, "CUSTOMER_ID"), distinct_by(terminals, "TERMINAL_ID"), radius=radius)
    return pairs.select("CUSTOMER_ID", "TERMINAL_ID", F.sqrt("d2").alias("distance"))


def available_terminals(customers: DataFrame, terminals: DataFrame, radius: float = schemas.RADIUS) -> DataFrame:
    """Customer profiles with ``available_terminals``: ascending IDs of terminals within the radius.

    Every distinct customer keeps its row; no match (or no location) gives an
    empty list, never null.
    """
    custs = distinct_by(customers, "CUSTOMER_ID")
    pairs = radius_join(custs, distinct_by(terminals, "TERMINAL_ID"), radius=radius)
    lists = pairs.groupBy("CUSTOMER_ID").agg(F.array_sort(F.collect_set("TERMINAL_ID")).alias("_terms"))
    empty = F.array().cast("array<bigint>")
    return custs.join(lists, "CUSTOMER_ID", "left").select(
        *custs.columns, F.coalesce(F.col("_terms"), empty).alias("available_terminals")
    )


def terminal_catchment(customers: DataFrame, terminals: DataFrame, radius: float = schemas.RADIUS) -> DataFrame:
    """Customers within the radius of each distinct terminal; 0 for terminals without a location."""
    terms = distinct_by(terminals, "TERMINAL_ID")
    pairs = radius_join(distinct_by(customers, "CUSTOMER_ID"), terms, radius=radius)
    counts = pairs.groupBy("TERMINAL_ID").agg(F.count(F.lit(1)).alias("_n"))
    return terms.join(counts, "TERMINAL_ID", "left").select(
        "TERMINAL_ID",
        F.coalesce("_n", F.lit(0)).cast("long").alias("n_customers"),
        (F.col("x_terminal_id").isNotNull() & F.col("y_terminal_id").isNotNull()).alias("has_location"),
    )


def customers_without_nearby_terminal(customers: DataFrame, terminals: DataFrame, radius: float = schemas.RADIUS) -> DataFrame:
    """Distinct customers with no terminal strictly within the radius."""
    custs = distinct_by(customers, "CUSTOMER_ID")
    near = radius_join(custs, distinct_by(terminals, "TERMINAL_ID"), radius=radius, only_left=True)
    return custs.join(near, "CUSTOMER_ID", "left_anti").select(
        "CUSTOMER_ID",
        (F.col("x_customer_id").isNotNull() & F.col("y_customer_id").isNotNull()).alias("has_location"),
    )


def customer_terminal_usage(tx: DataFrame, customers: DataFrame, terminals: DataFrame, radius: float = schemas.RADIUS) -> DataFrame:
    """Payments per (customer, terminal) and whether the terminal lies within the customer's radius.

    Payments are pre-aggregated per pair before meeting the profile tables, so
    the joins see one row per pair, not one per payment. ``within_radius`` is
    null when either side is unknown or has no location.
    """
    usage = tx.groupBy("CUSTOMER_ID", "TERMINAL_ID").agg(F.count(F.lit(1)).alias("n_payments"))
    c = distinct_by(customers, "CUSTOMER_ID").select("CUSTOMER_ID", "x_customer_id", "y_customer_id")
    t = distinct_by(terminals, "TERMINAL_ID").select("TERMINAL_ID", "x_terminal_id", "y_terminal_id")
    j = usage.join(c, "CUSTOMER_ID", "left").join(t, "TERMINAL_ID", "left")
    dx = F.col("x_customer_id") - F.col("x_terminal_id")
    dy = F.col("y_customer_id") - F.col("y_terminal_id")
    r2 = float(radius) * float(radius)
    return j.select("CUSTOMER_ID", "TERMINAL_ID", "n_payments", ((dx * dx + dy * dy) < F.lit(r2)).alias("within_radius"))
