"""Packing of documents into shards of nearly equal size by best-fit decreasing.

Documents with equal texts form a group that is never divided. Groups, largest
first, enter the shard with the least room that still holds them; the shards
hang in a balanced tree ordered by remaining room. The capacity is the smallest
found at which the wanted number of shards suffices.

Best fit looks at sizes alone, so groups of one size are placed together: the
tightest shard takes as many of them as it holds, then the next. What reaches
that step is a table of sizes with the number of groups of each. It stays small:
d different sizes add up to more than d * d / 2 bytes, so a terabyte of texts
has fewer than 1.5 million. The groups are then numbered by size and dealt out
by the quotas found.

A group larger than an even share gets a shard to itself, and the rest share
what is left. A missing text has no bytes and goes with the empty ones. An empty
table gives an empty result, and further columns are left aside.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudlab.llm.words import checkpointed, documents
from fraudlab.operators.lookups import look_up
from fraudlab.operators.rows import global_row_number

SHARDS = 16
#: A group with at least one in so many rows is looked up without moving its rows; there can't be more such groups than this.
HOT = 2048
#: Rows that one task numbers at a time.
NUMBERED = 50_000
GROUP = ["hash", "crc", "size"]


class RoomTree:
    """A treap of (room, shard): a search tree that its pseudo-random priorities keep balanced."""

    def __init__(self):
        self.root = None

    def _split(self, node, key):
        """Subtrees below ``key`` and from ``key`` on."""
        if node is None:
            return None, None
        rank, own, left, right = node
        if own < key:
            a, b = self._split(right, key)
            return (rank, own, left, a), b
        a, b = self._split(left, key)
        return a, (rank, own, b, right)

    def _join(self, a, b):
        if a is None or b is None:
            return a or b
        if a[0] > b[0]:
            return a[0], a[1], a[2], self._join(a[3], b)
        return b[0], b[1], self._join(a, b[2]), b[3]

    def add(self, room: int, shard: int) -> None:
        rank = (room * 0x9E3779B1 + shard * 0x85EBCA6B) % 0xFFFFFFFB
        a, b = self._split(self.root, (room, shard))
        self.root = self._join(self._join(a, (rank, (room, shard), None, None)), b)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the entry with the least room of at least ``size``."""
        a, b = self._split(self.root, (size, -1))
        if b is None:
            return None
        least = b
        while least[2] is not None:
            least = least[2]
        _, rest = self._split(b, (least[1][0], least[1][1] + 1))
        self.root = self._join(a, rest)
        return least[1]


def best_fit(sizes: list[tuple[int, int]], shards: int, capacity: int) -> list[tuple[int, int]] | None:
    """Shard and number of groups, in turn, for (size, groups) in falling order; None if ``shards`` of this capacity don't suffice.

    A shard that has just taken a group is still the tightest for the next one of that size, as long as it holds it.
    """
    tree = RoomTree()
    for s in range(shards):
        tree.add(capacity, s)
    out = []
    for size, groups in sizes:
        while groups:
            found = tree.take_tightest(size)
            if found is None:
                return None
            room, shard = found
            taken = min(groups, room // size)
            out.append((shard, taken))
            tree.add(room - taken * size, shard)
            groups -= taken
    return out


def pack(sizes: list[tuple[int, int]], shards: int) -> list[tuple[int, int]]:
    """Shard and number of groups, in turn, for (size, groups) in falling order, with the smallest capacity that works."""
    rest, out, left = list(sizes), [], sum(size * groups for size, groups in sizes)
    while rest and len(out) < shards - 1 and rest[0][0] * (shards - len(out)) > left:
        size, groups = rest[0]
        out.append((len(out), 1))
        left -= size
        rest[:1] = [(size, groups - 1)] if groups > 1 else []
    if not rest:
        return out
    own = len(out)
    bins = shards - own
    low = max(math.ceil(left / bins), rest[0][0])
    high, best = low + rest[0][0], best_fit(rest, bins, low)
    if best is None:
        best = best_fit(rest, bins, high)
        while high - low > low // 100_000:
            middle = (low + high) // 2
            found = best_fit(rest, bins, middle)
            if found is None:
                low = middle + 1
            else:
                best, high = found, middle
    return out + [(own + shard, groups) for shard, groups in best]


def deal(sizes: list[int], groups: list[int], shards: int) -> pa.Table:
    """For each of ``sizes``, in falling order: the shards of its groups, each up to a number that counts through all groups."""
    placed = pack(list(zip(sizes, groups, strict=True)), shards)
    upto = np.cumsum([n for _, n in placed], dtype=np.int64)
    ends = np.searchsorted(upto, np.cumsum(groups, dtype=np.int64)) + 1
    quotas = pa.StructArray.from_arrays([pa.array(upto), pa.array([s for s, _ in placed], pa.int32())], ["upto", "shard"])
    return pa.table({"bytes": pa.array(sizes, pa.int64()), "quotas": pa.ListArray.from_arrays(pa.array([0, *ends], pa.int32()), quotas)})


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """doc_id, size, crc, shard and gapless slot of every document."""
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = checkpointed(
        docs.select(
            "doc_id",
            F.xxhash64(text).alias("hash"),
            F.crc32(text).alias("crc"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    groups = rows.groupBy(*GROUP).agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    ranked = global_row_number(groups, [F.desc("bytes"), "hash", "crc"], "number")
    sizes = ranked.groupBy("bytes").agg(F.count("*").alias("groups"), F.sum("n").alias("rows")).orderBy(F.desc("bytes")).toArrow()
    n_rows = sum(sizes["rows"].to_pylist())
    quotas = spark.createDataFrame(deal(sizes["bytes"].to_pylist(), sizes["groups"].to_pylist(), shards), "bytes long, quotas array<struct<upto: long, shard: int>>")
    own = F.filter("quotas", lambda q: q["upto"] >= F.col("number"))[0]["shard"]
    placed = look_up(ranked, quotas, ["bytes"], size=sizes.num_rows).select(*GROUP, "n", own.alias("shard"))

    hot = F.broadcast(placed.where(F.col("n") * HOT >= n_rows).drop("n"))
    joined = rows.join(hot, GROUP).unionByName(rows.join(hot, GROUP, "left_anti").join(placed.drop("n"), GROUP))
    joined = joined.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(1 + n_rows // shards // NUMBERED)))
    parts = joined.groupBy("shard", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("row"))
    numbered = joined.withColumn("place", place).join(parts, ["shard", "part"])
    return numbered.select("doc_id", "size", "crc", "shard", (F.col("before") + F.col("place") - 1).alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    placed = assign_shards(documents(spark, data_dir))
    return placed.select(
        "doc_id",
        "size",
        F.col("crc").alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
