"""The k nearest terminals of every customer, however far away they are.

Terminals are counted in square cells of doubling size. A customer's level is
the smallest one at which the customer's cell and the eight around it hold k
terminals. The k nearest are then no further away than the diagonal of two
cells, and only cells within that distance are searched. Dense areas are thus
searched in small cells and empty ones in large cells, without a loop over
growing radii.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlab.operators.cards import known_places
from fraudlab.operators.lookups import BROADCAST_ROWS, look_up

NEAREST = 10
#: Cells per mean distance between terminals at the lowest level; leaves room for towns that are far denser.
FINENESS = 8
#: How many cells the diagonal of two cells reaches beyond the customer's own.
REACH = 3


def _grid(homes: DataFrame, places: DataFrame) -> tuple[int, float, int]:
    """Number of places, side of the smallest cells, and the level at which a block of nine holds everything."""
    both = homes.select("x", "y", F.lit(0).alias("n")).unionByName(places.select("x", "y", F.lit(1).alias("n")))
    span = both.agg(F.sum("n").alias("n"), F.greatest(F.max("x") - F.min("x"), F.max("y") - F.min("y")).alias("width")).first()
    width = max(span["width"] or 0.0, 1e-6)
    side = width / (FINENESS * math.sqrt(span["n"] or 1))
    return span["n"] or 0, side, math.ceil(math.log2(width / side)) + 1


def _spread(df: DataFrame, reach: int) -> DataFrame:
    """One row for each cell up to ``reach`` away from cell px, py in both directions."""
    for c in ("px", "py"):
        rest = [x for x in df.columns if x != c]
        df = df.select(*rest, F.explode(F.sequence(F.col(c) - reach, F.col(c) + reach)).alias(c))
    return df


def _raised(df: DataFrame) -> DataFrame:
    """px and py, the cell of ``level`` that holds cell cx, cy."""
    return df.withColumns({f"p{c}": F.expr(f"shiftright(c{c}, level)") for c in "xy"})


def search_levels(homes: DataFrame, places: DataFrame, k: int, top: int) -> DataFrame:
    """The lowest level, for every cell cx, cy with homes, at which its block of nine holds ``k`` places."""
    levels = F.explode(F.sequence(F.lit(0), F.lit(top))).alias("level")
    small = places.groupBy("cx", "cy").agg(F.count(F.lit(1)).alias("n"))
    held = _raised(small.select("*", levels)).groupBy("level", "px", "py").agg(F.sum("n").alias("n"))
    enough = _spread(held, 1).groupBy("level", "px", "py").agg(F.sum("n").alias("n")).where(F.col("n") >= k).drop("n")
    asked = _raised(homes.select("cx", "cy").distinct().select("*", levels))
    return asked.join(enough, ["level", "px", "py"]).groupBy("cx", "cy").agg(F.min("level").alias("level"))


def nearest_terminals(customers: DataFrame, terminals: DataFrame, k: int = NEAREST, limit: int = BROADCAST_ROWS) -> DataFrame:
    """CUSTOMER_ID, rank from 1, TERMINAL_ID and distance of each customer's ``k`` nearest terminals.

    Customers and terminals without a location don't appear. Of terminals at
    the same distance, the one with the smaller ID comes first.
    """
    homes = known_places(customers, "CUSTOMER_ID", "x_customer_id", "y_customer_id")
    places = known_places(terminals)
    total, side, top = _grid(homes, places)
    cells = {f"c{c}": F.floor(F.col(c) / side).cast("long") for c in "xy"}
    homes, places = homes.withColumns(cells), places.withColumns(cells)

    levels = search_levels(homes, places, min(k, total), top)
    used = F.array(*(F.lit(r.level) for r in levels.select("level").distinct().collect())).cast("array<int>")
    shelves = _raised(places.withColumn("level", F.explode(used))).select("level", "px", "py", "TERMINAL_ID", F.col("x").alias("tx"), F.col("y").alias("ty"))
    asking = _spread(_raised(look_up(homes, levels, ["cx", "cy"], limit=limit)), REACH)
    width = F.lit(side) * F.pow(F.lit(2.0), F.col("level"))
    gap = lambda c: F.greatest(F.col(f"p{c}") * width - F.col(c), F.col(c) - (F.col(f"p{c}") + 1) * width, F.lit(0.0))
    within = gap("x") * gap("x") + gap("y") * gap("y") <= 8.01 * width * width
    found = look_up(asking.where(within).select("CUSTOMER_ID", "x", "y", "level", "px", "py"), shelves, ["level", "px", "py"], limit=limit)

    dx, dy = F.col("x") - F.col("tx"), F.col("y") - F.col("ty")
    nearest = Window.partitionBy("CUSTOMER_ID").orderBy("d2", "TERMINAL_ID")
    ranked = found.select("CUSTOMER_ID", "TERMINAL_ID", (dx * dx + dy * dy).alias("d2")).withColumn("rank", F.row_number().over(nearest))
    return ranked.where(F.col("rank") <= k).select("CUSTOMER_ID", "rank", "TERMINAL_ID", F.sqrt("d2").alias("distance"))
