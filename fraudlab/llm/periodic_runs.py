"""Stretches of text that repeat with a period, such as phrases said over and over.

A run is a stretch of words in which words one period apart are equal, at least
two periods long, that no neighbouring word extends. Runs are found by a
dictionary of basic factors: every stretch of 1, 2, 4, 8 and so on words has a
name, put together from the names of its halves, and equal stretches have equal
names. A run whose period lies between such a length and its double repeats a
stretch of that length one period later. The places where a stretch occurs
again within that distance form an arithmetic progression, and its ends propose
the periods. Each proposal is extended to both sides by comparing names, the long
ones first, and what comes out twice is dropped.

Names are 64-bit hashes. Missing, empty and blank texts have no runs; texts of any
length are searched whole and need about 8 bytes per word and doubling. Rows are
treated one by one, so repeated rows and ids make no difference.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlab.llm.words import as_bytes, hash_words, map_slices, mix, split_words

#: Words that a run has at least.
MIN_WORDS = 12

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"
_LEFT, _RIGHT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def factor_names(values: np.ndarray, longest: int) -> list[np.ndarray]:
    """Names of the stretches of 1, 2, 4, ... up to ``longest`` words from each place on; the last ones of a level run over the end."""
    names = [values]
    while 2 << (len(names) - 1) <= longest:
        half = 1 << (len(names) - 1)
        later = np.concatenate((names[-1][half:], np.zeros(min(half, len(values)), dtype=np.uint64)))
        names.append(mix(names[-1] * _LEFT + later * _RIGHT))
    return names


def proposals(names: list[np.ndarray], end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods that may belong to a run; ``end`` is where the text of each word ends."""
    places, periods = [], []
    again = np.arange(len(end))
    for level, named in enumerate(names):
        m = 1 << level
        if level:
            # A stretch occurs again only if both of its halves do.
            twice = np.zeros(len(end) + m, dtype=bool)
            twice[again] = True
            again = again[twice[again + m // 2]]
        again = again[again + m <= end[again]]
        if not len(again):
            break
        order = np.argsort(named[again], kind="stable")
        at, name = again[order], named[again][order]
        group = np.cumsum(np.concatenate(([0], name[1:] != name[:-1]))) * (len(end) + 2 * m)
        key = group + at
        first = np.searchsorted(key, key + m)
        last = np.searchsorted(key, group + np.minimum(at + 2 * m, end[at] - m + 1)) - 1
        found = np.flatnonzero(first <= last)
        for successor in (first[found], last[found]):
            places.append(at[found])
            periods.append(at[successor] - at[found])
        single = np.bincount(group // (len(end) + 2 * m))[group // (len(end) + 2 * m)] == 1
        again = np.sort(at[~single])
    if not sum(map(len, places)):
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    place, period = np.concatenate(places), np.concatenate(periods)
    order = np.lexsort((place, period))
    place, period = place[order], period[order]
    # Neighbours with the same period belong to the same run.
    fresh = np.concatenate(([True], (np.diff(place) > 1) | (np.diff(period) != 0)))
    return place[fresh], period[fresh]


def find_runs(values: np.ndarray, first: np.ndarray, min_words: int = MIN_WORDS) -> np.ndarray:
    """start, length and period of all runs in texts whose words have the hashes ``values``, in order of start and period.

    ``first[i]:first[i + 1]`` are the words of text ``i``; starts count from the first text's first word.
    """
    counts = np.diff(first)
    begin, end = np.repeat(first[:-1], counts), np.repeat(first[1:], counts)
    names = factor_names(values, int(counts.max(initial=0)))
    place, period = proposals(names[: max(1, len(names) - 1)], end)
    left, right = place.copy(), place + period
    for level in reversed(range(len(names))):
        m, last = 1 << level, len(values) - 1
        ahead = (right + m <= end[place]) & (names[level][np.minimum(right - period, last)] == names[level][np.minimum(right, last)])
        right = right + m * ahead
        behind = (left - m >= begin[place]) & (names[level][np.maximum(left - m, 0)] == names[level][np.clip(left - m + period, 0, last)])
        left = left - m * behind
    length = right - left
    long = length >= np.maximum(min_words, 2 * period)
    runs = np.stack((left, length, period), axis=1)[long]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # The same stretch also has every multiple of its smallest period.
    fresh = np.ones(len(runs), dtype=bool)
    fresh[1:] = (np.diff(runs[:, 0]) != 0) | (np.diff(runs[:, 1]) != 0)
    runs = runs[fresh]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def repeated_words(runs: np.ndarray, words: int) -> np.ndarray:
    """Whether each word lies in a run behind that run's first period."""
    steps = np.zeros(words + 1, dtype=np.int64)
    np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
    np.add.at(steps, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(steps[:-1]) > 0


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with __runs, their runs by word number, and __collapsed, the text with one period of each left.

    The words of the collapsed text are joined by single spaces.
    """
    given = docs.columns

    def work(part):
        texts = as_bytes(part.column("text"))
        words = split_words(texts)
        runs = find_runs(hash_words(words), words.first, min_words)
        drop = repeated_words(runs, len(words.starts))
        bounds = np.searchsorted(runs[:, 0], words.first)
        start = runs[:, 0] - np.repeat(words.first[:-1], np.diff(bounds))
        structs = pa.StructArray.from_arrays([pa.array(x) for x in (start, runs[:, 1], runs[:, 2])], ["start", "length", "period"])
        out = []
        for i, text in enumerate(texts):
            split = text.split()
            if bounds[i + 1] > bounds[i]:
                split = [w for w, d in zip(split, drop[words.first[i] : words.first[i + 1]].tolist(), strict=True) if not d]
            out.append(b" ".join(split))
        lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), structs)
        columns = [*(part.column(c) for c in given), lists, pa.array(out, pa.binary()).cast(pa.string())]
        return pa.RecordBatch.from_arrays(columns, [*given, "__runs", "__collapsed"])

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return map_slices(docs, work, f"{types}, __runs {RUNS}, __collapsed string")


def run_summaries(docs: DataFrame) -> DataFrame:
    """doc_id, number of runs, the longest one, and digests of all runs and of the collapsed text."""
    found = collapse_runs(docs.select("doc_id", "text"))
    best = F.array_max(F.transform("__runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter")))).alias("best")
    lines = F.transform("__runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("__runs") > 0, "\n").otherwise(""))
    length, start, period = F.col("best.length"), -F.col("best.before"), -F.col("best.shorter")
    summed = found.select("doc_id", F.size("__runs").cast("long").alias("n_runs"), best, F.sha2(listed, 256).alias("runs_sha256"), F.sha2("__collapsed", 256).alias("collapsed_sha256"))
    longest = [start.alias("start"), length.alias("length"), period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli")]
    return summed.select("doc_id", "n_runs", *longest, "runs_sha256", "collapsed_sha256")
