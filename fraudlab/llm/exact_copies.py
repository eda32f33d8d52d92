"""Removal of exact copies of texts, by counting quotient filters and a check of the bytes.

Each partition packs the 64-bit fingerprints of its texts into counting quotient
filters: a fingerprint's upper bits say where it belongs, only the lower bits
are stored, in order, and repeated ones have a count. As the upper bits follow
from the place, filters give their fingerprints back without loss and merge as
sorted lists do. Texts whose fingerprint has a count of one after the merge have
no copy. Only the others are compared, whole text by whole text.

A missing text is an empty one. Of equal texts the row with the largest id
stays; a missing id is smaller than any other. Rows that agree in id and text
are counted one by one, and all of them are marked as staying;
``without_copies`` keeps one. An empty table gives an empty one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlab.llm.words import checkpointed, documents
from fraudlab.operators.lookups import look_up

#: Fingerprints that one task gathers before it packs them.
FINGERPRINTS = 1 << 20
#: Groups of copies, of about 150 bytes each, that are sent to every executor.
BROADCAST_GROUPS = 500_000

FILTER = "part int, quotients binary, remainders binary, repeated binary, counts binary"


def pack(values: np.ndarray, counts: np.ndarray) -> list[bytes]:
    """A counting quotient filter of ascending distinct 64-bit ``values``.

    Its parts: for each quotient a one per remainder and then a zero; the
    remainders; which of them have a count above one; these counts.
    """
    n = len(values)
    bits = max(1, n.bit_length() - 1)
    quotient = (values >> np.uint64(64 - bits)).astype(np.int64)
    runs = np.zeros(n + (1 << bits), dtype=np.uint8)
    runs[np.arange(n) + quotient] = 1
    width = (64 - bits + 7) // 8
    remainder = (values & np.uint64((1 << (64 - bits)) - 1)).astype(">u8").view(np.uint8).reshape(n, 8)[:, 8 - width :]
    more = np.flatnonzero(counts > 1)
    return [np.packbits(runs).tobytes(), remainder.tobytes(), more.astype(np.uint32).tobytes(), counts[more].astype(np.int64).tobytes()]


def unpack(quotients: bytes, remainders: bytes, repeated: bytes, counts: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The values and counts that a filter was made of."""
    places = np.flatnonzero(np.unpackbits(np.frombuffer(quotients, dtype=np.uint8)))
    n = len(places)
    bits = max(1, n.bit_length() - 1)
    width = (64 - bits + 7) // 8
    padded = np.zeros((n, 8), dtype=np.uint8)
    padded[:, 8 - width :] = np.frombuffer(remainders, dtype=np.uint8).reshape(n, width)
    values = padded.view(">u8").ravel().astype(np.uint64) | ((places - np.arange(n)).astype(np.uint64) << np.uint64(64 - bits))
    times = np.ones(n, dtype=np.int64)
    times[np.frombuffer(repeated, dtype=np.uint32)] = np.frombuffer(counts, dtype=np.int64)
    return values, times


def merge(filters: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Values and added counts of several unpacked filters, in order."""
    values, counts = (np.concatenate(x) for x in zip(*filters, strict=True))
    order = np.argsort(values, kind="stable")
    values = values[order]
    first = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1])))
    return values[first], np.add.reduceat(counts[order], first)


def repeated_fingerprints(rows: DataFrame, fingerprint: str) -> DataFrame:
    """``fingerprint`` of ``rows`` (64-bit), for those that occur more than once."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def build(batches):
        held = []
        for batch in batches:
            held.append(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64))
            if sum(map(len, held)) >= FINGERPRINTS:
                yield packed(held)
                held = []
        if sum(map(len, held)):
            yield packed(held)

    def packed(held):
        values, counts = np.unique(np.concatenate(held), return_counts=True)
        home = values % np.uint64(parts)
        rows = [(int(p), *pack(values[home == p], counts[home == p])) for p in np.unique(home)]
        kinds = [pa.int32(), *[pa.binary()] * 4]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], ["part", "quotients", "remainders", "repeated", "counts"])

    def add_up(batches):
        held = None
        for batch in batches:
            filters = [unpack(*f) for f in zip(*(batch.column(i).to_pylist() for i in range(1, 5)), strict=True)]
            if filters:
                held = merge([*filters, *([held] if held else [])])
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(held[0][held[1] > 1].view(np.int64))], [fingerprint])

    filters = rows.select(fingerprint).mapInArrow(build, FILTER)
    return filters.repartition(parts, "part").mapInArrow(add_up, f"`{fingerprint}` long")


def copy_groups(docs: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """sha256, largest id and size of every group of two or more equal texts of ``docs``."""
    texts = docs.select(F.col(doc_id).alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    printed = texts.withColumn("fingerprint", F.xxhash64("text"))
    suspects = look_up(printed, checkpointed(repeated_fingerprints(printed, "fingerprint")), ["fingerprint"], "left_semi")
    groups = suspects.groupBy("text").agg(F.max("id").alias("__keep"), F.count(F.lit(1)).alias("__size")).where("__size > 1")
    return groups.select(F.sha2("text", 256).alias("__sha"), "__keep", "__size")


def marked_copies(docs: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with __sha (of the text), __keep (the id that stays), __size (equal texts) and __kept."""
    hashed = docs.withColumn("__sha", F.sha2(F.coalesce("text", F.lit("")), 256))
    joined = look_up(hashed, checkpointed(copy_groups(docs, doc_id)), ["__sha"], "left", BROADCAST_GROUPS)
    alone = F.col("__size").isNull()
    keep = F.when(alone, F.col(doc_id)).otherwise(F.col("__keep"))
    size = F.coalesce("__size", F.lit(1)).cast("long")
    return joined.select(*docs.columns, "__sha", keep.alias("__keep"), size.alias("__size"), F.col(doc_id).eqNullSafe(keep).alias("__kept"))


def without_copies(docs: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """One row of ``docs`` for each text, with its columns unchanged."""
    marked = marked_copies(docs, doc_id)
    last = marked.where("__size > 1 and __kept").dropDuplicates(["__sha"])
    return marked.where("__size = 1").unionByName(last).select(*docs.columns)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts that each document belongs to, and whether it stays."""
    marked = marked_copies(documents(spark, data_dir).select("doc_id", "text"))
    return marked.select("doc_id", F.col("__keep").alias("keep_id"), F.col("__size").alias("group_size"), F.col("__kept").alias("kept"), F.col("__sha").alias("text_sha256"))


DOCUMENT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size, doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
