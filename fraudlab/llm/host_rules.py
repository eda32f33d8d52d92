"""Quality rules with host-level verdicts.

Every document is measured and held against simple rules. The failures of each
rule are added up by host and turned into a rate that an empirical beta prior,
fitted over all hosts, pulls towards the overall rate: a host with three
documents isn't condemned for two bad ones. The host verdicts then go back to
the documents.

A document is kept when it breaks no rule itself and its host isn't rejected.
A document without text fails as too short. Documents without a host have
nothing in common and are judged by their own failures alone. Repeated rows are measured and returned one by one.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlab.llm.words import SPACES, as_bytes, checkpointed, documents, hash_windows, hash_words, map_slices, mix, split_words, window_starts
from fraudlab.operators.lookups import look_up

SYMBOLS = b"#*$%&|<>"
WINDOW = 8
UPPER = bytes(range(ord("A"), ord("Z") + 1))
LOWER = UPPER.lower()
#: What isn't a letter outside of ASCII.
OTHER_LETTERS = re.compile(r"[\x00-\x7f]+|[\W\d_]+")

MEASURES = "__measures"
MEASURE_FIELDS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_upper", "n_lower", "n_other_letters")

#: A host is rejected when its shrunken share of failing documents exceeds this for any rule.
HOST_LIMIT = 0.5


def rules(m: Column) -> dict[str, Column]:
    """The rules by name, true where a document with measures ``m`` fails."""
    return {
        "short": m["n_words"] < 20,
        "repetitive": 100 * m["n_repeat_words"] > 30 * m["n_words"],
        "symbols": 10 * m["n_symbols"] > m["n_words"],
        "capitals": (m["n_upper"] > m["n_lower"]) & (m["n_upper"] + m["n_lower"] > m["n_other_letters"]),
    }


def repeated_words(values: np.ndarray, first: np.ndarray, size: int = WINDOW) -> np.ndarray:
    """Per text, the words that lie in a window of ``size`` words found twice or more in that text."""
    starts = window_starts(first, size)
    covered = np.zeros(len(values) + 1, dtype=np.int64)
    if len(starts):
        owner = np.searchsorted(first, starts, side="right").astype(np.uint64)
        keys = hash_windows(values, size)[starts] ^ mix(owner)
        order = np.argsort(keys)
        same = np.diff(keys[order]) == 0
        twice = np.zeros(len(starts), dtype=bool)
        twice[order[1:][same]] = True
        twice[order[:-1][same]] = True
        np.add.at(covered, starts[twice], 1)
        np.add.at(covered, starts[twice] + size, -1)
    total = np.concatenate(([0], np.cumsum(np.cumsum(covered[:-1]) > 0)))
    return total[first[1:]] - total[first[:-1]]


def _measure(texts: list[bytes]) -> list[np.ndarray]:
    words = split_words(texts)
    without = lambda drop: np.array([len(t) - len(t.translate(None, drop)) for t in texts], dtype=np.int64)
    lines = [[x for x in t.split(b"\n") if x.strip(SPACES)] for t in texts]
    return [
        words.counts.astype(np.int64),
        np.array([len(t.decode("utf-8", "replace")) for t in texts], dtype=np.int64) - without(SPACES),
        without(SYMBOLS),
        np.array([len(x) for x in lines], dtype=np.int64),
        np.array([len(x) - len(set(x)) for x in lines], dtype=np.int64),
        repeated_words(hash_words(words), words.first),
        without(UPPER),
        without(LOWER),
        np.array([len(OTHER_LETTERS.sub("", t.decode("utf-8", "replace"))) if not t.isascii() else 0 for t in texts], dtype=np.int64),
    ]


def measure(docs: DataFrame, carry: list[str]) -> DataFrame:
    """The columns in ``carry`` and, in the struct column ``__measures``, the counts that the rules need."""
    carried = docs.select(*carry).schema
    fields = ", ".join(f"{f}: bigint" for f in MEASURE_FIELDS)
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in carried), f"{MEASURES} struct<{fields}>"])

    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        found = pa.StructArray.from_arrays([pa.array(x) for x in _measure(as_bytes(part.column("text")))], list(MEASURE_FIELDS))
        return pa.RecordBatch.from_arrays([*(part.column(c) for c in carry), found], [*carry, MEASURES])

    return map_slices(docs.select(*dict.fromkeys([*carry, "text"])), work, schema)


def host_rates(measured: DataFrame, host: str = "source") -> DataFrame:
    """__host and __rates: the shrunken failure rate of each rule and whether the host is rejected.

    The beta prior has the overall rate as its mean. Its weight, in documents,
    follows from how much more the hosts' rates differ than chance explains;
    hosts that differ no more than that get a very heavy prior.
    """
    checks = rules(F.col(MEASURES))
    name = F.col(host).cast("string")
    by_host = measured.where(name != "").groupBy(name.alias("__host")).agg(
        F.count("*").alias("n"), *(F.sum(c.cast("long")).alias(r) for r, c in checks.items())
    )
    totals = by_host.agg(
        F.sum("n").alias("all_docs"),
        F.count("*").alias("hosts"),
        *(F.sum(r).alias(f"all_{r}") for r in checks),
        *(F.sum(F.col(r) * F.col(r) / F.col("n")).alias(f"square_{r}") for r in checks),
        F.sum(F.col("n") * F.col("n")).alias("all_squares"),
    )
    rates = {}
    for r in checks:
        mean = F.col(f"all_{r}") / F.col("all_docs")
        chance = mean * (1 - mean)
        between = (F.col(f"square_{r}") - F.col("all_docs") * mean * mean - (F.col("hosts") - 1) * chance) / F.greatest(
            F.col("all_docs") - F.col("all_squares") / F.col("all_docs"), F.lit(1.0)
        )
        weight = F.least(F.greatest(chance / F.greatest(between, F.lit(1e-9)) - 1, F.lit(1.0)), F.lit(1e6))
        rates[r] = (F.col(r) + mean * weight) / (F.col("n") + weight)
    one_row = F.broadcast(totals)
    shrunk = F.struct(*(x.alias(f"rate_{r}") for r, x in rates.items()), (F.greatest(*rates.values()) > HOST_LIMIT).alias("rejected"))
    return by_host.join(one_row, F.lit(True)).select("__host", shrunk.alias("__rates"))


def judge(docs: DataFrame, carry: list[str], host: str = "source") -> DataFrame:
    """The columns ``carry`` of every document with __measures, __failed rules, the host's __rates and the verdict __kept.

    The hosts' verdicts are sent to the documents while there are up to some
    millions of hosts, so texts stay where they are.
    """
    hosts = host_rates(measure(docs, [host]), host)
    measured = measure(docs, list(dict.fromkeys([*carry, host])))
    checks = rules(F.col(MEASURES))
    failed = F.filter(F.array(*(F.when(c, F.lit(r)) for r, c in checks.items())), lambda x: x.isNotNull())
    joined = look_up(measured.withColumn("__host", F.col(host).cast("string")), checkpointed(hosts), ["__host"], "left").drop("__host")
    rejected = F.coalesce("__rates.rejected", F.lit(False))
    return joined.withColumn("__failed", failed).withColumn("__kept", (F.size("__failed") == 0) & ~rejected)


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their columns unchanged."""
    return judge(docs, docs.columns).where("__kept").select(*docs.columns)


def document_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, failed basic rules and verdict for every document."""
    judged = judge(documents(spark, data_dir).select("doc_id", "source", "text"), ["doc_id"])
    counts = [F.col(MEASURES)[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    basic = F.array_contains("__failed", "short") | F.array_contains("__failed", "repetitive")
    rates = [F.col(f"__rates.rate_{r}").alias(f"rate_{r}") for r in rules(F.col(MEASURES))]
    return judged.select("doc_id", *counts, basic.alias("base_failed"), F.col("__kept").alias("kept"), F.col("__failed").alias("failed_rules"), *rates)
