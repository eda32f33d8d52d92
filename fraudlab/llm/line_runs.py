"""Removal of lines that recur across documents, over levelled sorted runs.

Lines are known by a hash of their key: the line without white space at its
ends and with A-Z in lower case. A run is a table of keys, bucketed and sorted
by hash, with the number of documents that hold each key and the largest of
their ids. A new batch is anti-joined with the runs, so that keys whose fate is
settled aren't stored again, and what is left becomes a run of its own. Two
runs of one level merge into one of the next; as both are bucketed and sorted
alike, neither is shuffled for that.

A missing text counts as one empty line. Rows with the same id count as one
document. A missing id is smaller than any other. Nothing here runs Python on
the executors.
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlab.llm.words import checkpointed, documents

MIN_CHARS = 20
MIN_DOCS = 3
BATCHES = 4
KEY = ["k1", "k2"]


def split_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with its text as an array of lines, and a hash that tells apart texts under one id."""
    text = F.coalesce("text", F.lit(""))
    return docs.withColumn("__lines", F.split(text, "\n", -1)).withColumn("__text", F.xxhash64(text)).drop("text")


def line_keys(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """One row for each line long enough to count: doc_id, text hash, position and the two halves of the key's hash."""
    lines = split_lines(docs.select("doc_id", "text")).select("doc_id", "__text", F.posexplode("__lines").alias("pos", "line"))
    bare = F.btrim("line", F.lit(" \t\n\x0b\x0c\r"))
    key = F.translate(bare, string.ascii_uppercase, string.ascii_lowercase)
    return lines.select("doc_id", "__text", "pos", key.alias("key")).where(F.char_length("key") >= min_chars).select(
        "doc_id", "__text", "pos", F.xxhash64("key").alias("k1"), F.hash("key").alias("k2")
    )


class LineRuns:
    """Sorted runs of line keys in levels: level ``i`` holds at most one run, of up to ``2 ** i`` batches."""

    def __init__(self, spark: SparkSession, buckets: int, min_docs: int = MIN_DOCS):
        self.spark, self.buckets, self.min_docs = spark, buckets, min_docs
        self.levels: dict[int, str] = {}

    def add(self, keys: DataFrame) -> None:
        """Take in a batch of line_keys; batches may come in any order but hold different documents."""
        new = keys.select(*KEY, "doc_id").distinct().groupBy(*KEY).agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc"))
        for table in self.levels.values():
            old = self.spark.table(table).where(F.col("n_docs") >= self.min_docs).alias("old")
            settled = (F.col("new.k1") == F.col("old.k1")) & (F.col("new.k2") == F.col("old.k2")) & (F.col("old.last_doc") >= F.col("new.last_doc"))
            new = new.alias("new").join(old, settled, "left_anti")
        run, level = self._write(new), 0
        while level in self.levels:
            run, level = self._merge(self.levels.pop(level), run), level + 1
        self.levels[level] = run

    def frequent(self) -> DataFrame:
        """Keys that at least ``min_docs`` documents hold, with the largest id; the runs are gone afterwards."""
        while len(self.levels) > 1:
            low, high = sorted(self.levels)[:2]
            self.levels[high] = self._merge(self.levels.pop(low), self.levels.pop(high))
        (table,) = self.levels.values()
        out = checkpointed(self.spark.table(table).where(F.col("n_docs") >= self.min_docs))
        self.levels.clear()
        self.spark.sql(f"DROP TABLE {table}")
        return out

    def _write(self, run: DataFrame) -> str:
        table = f"line_run_{uuid.uuid4().hex}"
        run.repartition(self.buckets, *KEY).write.bucketBy(self.buckets, *KEY).sortBy(*KEY).saveAsTable(table)
        return table

    def _merge(self, one: str, other: str) -> str:
        a, b = self.spark.table(one), self.spark.table(other).toDF("k1", "k2", "more_docs", "later_doc")
        both = a.join(b, KEY, "full_outer").select(
            *KEY,
            (F.coalesce("n_docs", F.lit(0)) + F.coalesce("more_docs", F.lit(0))).alias("n_docs"),
            F.greatest("last_doc", "later_doc").alias("last_doc"),
        )
        table = self._write(both)
        for old in (one, other):
            self.spark.sql(f"DROP TABLE {old}")
        return table


def frequent_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS, batches: int = BATCHES) -> DataFrame:
    """Feed all documents to the runs in batches by descending id and return the frequent keys."""
    spark = docs.sparkSession
    cuts = docs.agg(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)], 10_000).alias("cuts")).first()["cuts"] or []
    runs = LineRuns(spark, int(spark.conf.get("spark.sql.shuffle.partitions")), min_docs)
    upper = None
    for cut in [*sorted(set(cuts), reverse=True), None]:
        part = docs if upper is None else docs.where((F.col("doc_id") <= upper) | F.col("doc_id").isNull())
        runs.add(line_keys(part if cut is None else part.where(F.col("doc_id") > cut), min_chars))
        upper = cut
    return runs.frequent()


def drop_frequent_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """``docs`` without its recurring lines; of each, the copies in the document with the largest id stay.

    Adds __n_lines (before) and __n_dropped; other columns are unchanged.
    """
    frequent = frequent_lines(docs, min_chars, min_docs)
    doomed = line_keys(docs, min_chars).join(frequent, KEY).where(~F.col("doc_id").eqNullSafe(F.col("last_doc")))
    doomed = doomed.groupBy(F.col("doc_id").alias("__id"), F.col("__text").alias("__of")).agg(F.collect_set("pos").alias("__drop"))
    joined = split_lines(docs).join(doomed, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("__text") == F.col("__of")), "left")
    places = F.array_except(F.sequence(F.lit(0), F.size("__lines") - 1), "__drop")
    kept = F.when(F.col("__drop").isNull(), F.col("__lines")).otherwise(F.transform(places, lambda i: F.get("__lines", i)))
    return joined.select(
        *(F.array_join(kept, "\n").alias(c) if c == "text" else F.col(c) for c in docs.columns),
        F.size("__lines").cast("long").alias("__n_lines"),
        F.coalesce(F.size("__drop"), F.lit(0)).cast("long").alias("__n_dropped"),
    )


def documents_without_frequent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines before, lines dropped and a digest of what stays, for every document."""
    out = drop_frequent_lines(documents(spark, data_dir).select("doc_id", "text"))
    return out.select("doc_id", F.col("__n_lines").alias("n_lines"), F.greatest("__n_dropped", F.lit(0)).alias("n_dropped"), F.sha2("text", 256).alias("kept_sha256"))
