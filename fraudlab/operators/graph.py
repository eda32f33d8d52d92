"""Connected components of large graphs, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlab import schemas
from fraudlab.operators.cards import known_places


def _joined_to_least(edges: DataFrame) -> DataFrame:
    """Every larger neighbour of a node, joined to the least of the node and its neighbours."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.join(least, "a").where("b > a").select(F.col("least").alias("a"), "b").distinct()


def _smaller_joined_to_least(edges: DataFrame) -> DataFrame:
    """Every node's smaller neighbours, and the node, joined to the least of them."""
    least = edges.groupBy("b").agg(F.min("a").alias("least"))
    moved = edges.join(least, "b").where("a > least").select(F.col("least").alias("x"), F.col("a").alias("y"))
    return moved.union(least.select(F.col("least").alias("x"), F.col("b").alias("y"))).distinct().toDF("a", "b")


def connected_components(edges: DataFrame) -> DataFrame:
    """node and root, the least node of its component, for all nodes of ``edges`` (a, b).

    Nodes may be of any type that has an order. Each round first joins all
    larger neighbours of a node and then all smaller ones to the least node
    around, which at least halves the longest way to a root every few rounds.
    A node with very many neighbours needs one row per neighbour, never a list.
    Edges are checkpointed after every round.
    """
    ordered = edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
    loops = edges.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("root"))
    before = None
    while True:
        state = ordered.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        ordered = _smaller_joined_to_least(_joined_to_least(ordered)).checkpoint()
    roots = ordered.select(F.col("b").alias("node"), F.col("a").alias("root"))
    return roots.union(ordered.select("a", "a").distinct()).union(loops.join(roots, "node", "left_anti")).distinct()


def compromise_rings(labelled: DataFrame, terminals: DataFrame) -> DataFrame:
    """Customers and terminals that hang together by fraudulent payments, with the size of their ring.

    Payments at terminals without a known location link nothing: customers from
    everywhere meet there. A ring is named by its smallest customer.
    """
    frauds = labelled.where("TX_FRAUD = 1").select("CUSTOMER_ID", "TERMINAL_ID").distinct()
    links = frauds.join(known_places(terminals), "TERMINAL_ID", "left_semi")
    entity = lambda terminal, name: F.struct(F.lit(terminal).alias("terminal"), F.col(name).alias("id"))
    members = connected_components(links.select(entity(False, "CUSTOMER_ID").alias("a"), entity(True, "TERMINAL_ID").alias("b")))
    members = members.select("node.*", F.col("root.id").alias("ring_id"))
    sizes = members.groupBy("ring_id").agg(F.count_if(~F.col("terminal")).alias("n_customers"), F.count_if("terminal").alias("n_terminals"))
    kind = F.when(F.col("terminal"), "terminal").otherwise("customer")
    return members.join(sizes, "ring_id").select(kind.alias("kind"), F.col("id").alias("entity_id"), "ring_id", "n_customers", "n_terminals")
