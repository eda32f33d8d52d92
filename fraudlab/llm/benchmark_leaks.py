"""Search of training texts for benchmark items, by BM25 with block-max WAND.

The items form an inverted index: for each word, the items that hold it and its
BM25 weight there, as a share of what an item scores against itself. Every
passage of 64 words, each starting 32 after the last, is a query, and all items
that score 0.5 or more are retrieved. Most passages are ruled out in one go: an
item's frequent words alone can't lift it over the threshold, so a passage
needs enough weight from its rarer ones. What is left goes through block-max
WAND. An item found must then really be there: its question (all but the last
sentence) and its answer (the last one) each have to share most of their
four-word runs with the text around the passage. Of a short answer, most words
may also stand there in order and close together.

Case and ASCII punctuation don't count. Items of over 48 words
are indexed in equal parts. The index travels to all tasks in
blocks of a fixed number of items, one block after the other, while word
statistics cover all items. An item listed several times counts once; different
texts under one id are searched for one by one and reported under that id, and
items without an id are reported without one.
Missing and empty texts match nothing; documents with equal ids are searched one
by one.
"""

from __future__ import annotations

import re
import string
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlab.llm.words import ROW_SLICE_BYTES, Words, as_bytes, documents, hash_windows, hash_words, map_slices, slices, split_words

PASSAGE, STEP = 64, 32
PART = 48
RUN = 4
THRESHOLD = 0.5
OVERLAP = 0.6
K1, B = 1.2, 0.75
#: Items whose index is held in memory at a time.
BLOCK_ITEMS = 10_000
#: Entries of a posting list that share a maximum.
BLOCK = 16
NO_MARKS = bytes(32 if chr(b) in string.punctuation else b for b in range(256))
LAST_SENTENCE = re.compile(rb"(?<=[.!?\n])\s+(?=\S)")


def plain_words(texts: list[bytes]) -> Words:
    """Words of the texts without ASCII punctuation."""
    return split_words([t.translate(NO_MARKS) for t in texts])


def item_terms(items: DataFrame) -> DataFrame:
    """item_id, version, part, term, times and the part's length, for every distinct word of every part."""

    def work(part):
        words = plain_words(as_bytes(part.column("text")))
        hashes, owner = hash_words(words, lower=True).view(np.int64), words.owner()
        parts = (words.counts + PART - 1) // PART
        place = (np.arange(len(hashes)) - words.first[owner]) * parts[owner] // words.counts[owner]
        table = pa.table({"row": owner, "part": place, "term": hashes})
        sizes = table.group_by(["row", "part"]).aggregate([([], "count_all")]).rename_columns(["row", "part", "length"])
        found = table.group_by(["row", "part", "term"]).aggregate([([], "count_all")]).join(sizes, ["row", "part"])
        ids = [part.column(c).take(found["row"].combine_chunks()) for c in ("item_id", "version")]
        counts = [found[c].combine_chunks() for c in ("part", "term", "count_all", "length")]
        return pa.RecordBatch.from_arrays([*ids, *counts], ["item_id", "version", "part", "term", "times", "length"])

    return map_slices(items.select("item_id", "version", "text"), work, "item_id long, version long, part long, term long, times long, length long")


def runs_of(hashes: np.ndarray) -> tuple[np.ndarray, int]:
    """Distinct runs of RUN words, or all words as one run if they are fewer, and the words in a run."""
    size = max(1, min(RUN, len(hashes)))
    return np.unique(hash_windows(hashes, size)), size


def in_order(answer: np.ndarray, text: np.ndarray) -> float:
    """The largest share of the words of ``answer`` found in order within a stretch of ``text`` twice as long."""
    best, wanted = 0, answer.tolist()
    for start in np.flatnonzero(np.isin(text, answer)):
        row = [0] * (len(wanted) + 1)
        for word in text[start : start + 2 * len(wanted)].tolist():
            for i in reversed(range(len(wanted))):
                if wanted[i] == word:
                    row[i + 1] = row[i] + 1
            for i in range(len(wanted)):
                row[i + 1] = max(row[i], row[i + 1])
        best = max(best, row[-1])
    return best / len(wanted)


class ItemIndex:
    """Posting lists of one block of items, ready for search.

    ``rows`` are (item, part, term, times, length, idf); ``texts`` the items' bytes by id.
    """

    def __init__(self, rows: list[tuple], texts: dict[int, bytes], mean_length: float):
        parts = sorted({(r[0], r[1]) for r in rows})
        number = {p: i for i, p in enumerate(parts)}
        unit, term = np.array([number[r[0], r[1]] for r in rows]), np.array([r[2] for r in rows])
        times, length, idf = (np.array([r[i] for r in rows], dtype=float) for i in (3, 4, 5))
        weight = idf * times * (K1 + 1) / (times + K1 * (1 - B + B * length / mean_length))
        weight /= np.bincount(unit, weight)[unit]
        order = np.lexsort((unit, term))
        self.item = np.array([p[0] for p in parts])
        self.terms, self.first = np.unique(term[order], return_index=True)
        self.first = np.append(self.first, len(order))
        self.unit, self.weight = unit[order], weight[order]
        self.rare, self.rest = self._rare(len(parts))
        self.sizes, self.question, self.answer, self.short = {}, {}, {}, {}
        for i, text in texts.items():
            cut = [m.end() for m in LAST_SENTENCE.finditer(text.strip())]
            head, tail = (text.strip()[: cut[-1]], text.strip()[cut[-1] :]) if cut else (text, text)
            a, b = (hash_words(plain_words([x]), lower=True) for x in (head, tail))
            self.sizes[i], self.question[i], self.answer[i] = len(a) + len(b), runs_of(a), runs_of(b)
            if 0 < len(b) < 2 * RUN:
                self.short[i] = b

    def _rare(self, units: int) -> tuple[np.ndarray, np.ndarray]:
        """Words that an item can't do without, and the most that the others add up to for each item.

        The most frequent words are left out as long as no item reaches half the threshold by them.
        """
        rest, rare = np.zeros(units), np.ones(len(self.terms), dtype=bool)
        for t in np.argsort(-np.diff(self.first), kind="stable"):
            at = slice(self.first[t], self.first[t + 1])
            if (rest[self.unit[at]] + self.weight[at]).max() >= THRESHOLD / 2:
                break
            rest[self.unit[at]] += self.weight[at]
            rare[t] = False
        return rare, rest

    def candidates(self, hashes: np.ndarray, step: np.ndarray, head: np.ndarray) -> np.ndarray:
        """Passages that may reach the threshold for some item.

        ``step`` numbers the passage that begins last at or before each word; ``head`` tells if it is a text's first.
        """
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        on = np.flatnonzero((self.terms[at] == hashes) & self.rare[at])
        earlier = on[~head[on]]
        pairs = np.unique(np.concatenate((step[on], step[earlier] - 1)) * len(self.terms) + np.concatenate((at[on], at[earlier])))
        passage, term = pairs // len(self.terms), pairs % len(self.terms)
        counts = self.first[term + 1] - self.first[term]
        entry = np.arange(counts.sum()) + np.repeat(self.first[term] - (np.cumsum(counts) - counts), counts)
        keys, where = np.unique(np.repeat(passage, counts) * len(self.item) + self.unit[entry], return_inverse=True)
        most = np.bincount(where, self.weight[entry], len(keys)) + self.rest[keys % len(self.item)]
        return np.unique(keys[most >= THRESHOLD - 1e-9] // len(self.item))

    def search(self, hashes: np.ndarray, threshold: float = THRESHOLD) -> list[tuple[int, float]]:
        """All item parts that score at least ``threshold`` against a passage, by block-max WAND."""
        at = np.minimum(np.searchsorted(self.terms, query := np.unique(hashes)), len(self.terms) - 1)
        lists = []
        for t in at[self.terms[at] == query]:
            units, weights = self.unit[self.first[t] : self.first[t + 1]], self.weight[self.first[t] : self.first[t + 1]]
            tops = np.maximum.reduceat(weights, np.arange(0, len(weights), BLOCK))
            lists.append([0, units, weights, tops, float(tops.max())])
        out = []
        while lists:
            lists.sort(key=lambda x: x[1][x[0]])
            bound, pivot = 0.0, None
            for k, x in enumerate(lists):
                bound += x[4]
                if bound >= threshold - 1e-9:
                    pivot = x[1][x[0]]
                    break
            if pivot is None:
                break
            while k + 1 < len(lists) and lists[k + 1][1][lists[k + 1][0]] == pivot:
                k += 1
            ahead = lists[: k + 1]
            places = [x[0] + int(np.searchsorted(x[1][x[0] :], pivot)) for x in ahead]
            blocks = [p // BLOCK for p in places]
            best = sum(float(x[3][b]) for x, b in zip(ahead, blocks, strict=True) if b < len(x[3]))
            if best >= threshold - 1e-9:
                score = sum(float(x[2][p]) for x, p in zip(ahead, places, strict=True) if p < len(x[1]) and x[1][p] == pivot)
                if score >= threshold - 1e-9:
                    out.append((int(pivot), score))
                target = pivot + 1
            else:
                ends = [int(x[1][min((b + 1) * BLOCK, len(x[1])) - 1]) for x, b in zip(ahead, blocks, strict=True) if b < len(x[3])]
                target = max(pivot + 1, min([e + 1 for e in ends] + [int(x[1][x[0]]) for x in lists[k + 1 : k + 2]]))
            for x in ahead:
                x[0] += int(np.searchsorted(x[1][x[0] :], target))
            lists = [x for x in lists if x[0] < len(x[1])]
        return out

    def overlap(self, item: int, text: np.ndarray, at: int) -> tuple[float, float]:
        """Shares of the question's and the answer's runs in the text around word ``at``."""
        near = text[max(0, at - self.sizes[item]) : at + PASSAGE + self.sizes[item]].view(np.uint64)
        share = lambda runs, size: float(np.isin(runs, hash_windows(near, size)).mean()) if len(runs) else 1.0
        question, answer = share(*self.question[item]), share(*self.answer[item])
        if question >= OVERLAP > answer and item in self.short:
            answer = max(answer, in_order(self.short[item], near))
        return question, answer


def leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """doc_id, item_id, score and the overlaps of question and answer for every benchmark item found in ``docs``."""
    spark = docs.sparkSession
    schema = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
    items = items.select("item_id", "text").distinct().withColumn("version", F.xxhash64("item_id", "text"))
    terms = item_terms(items)
    parts = terms.select("version", "part", "length").distinct()
    total, mean_length = parts.agg(F.count("*"), F.avg("length")).first()
    if not total:
        return spark.createDataFrame([], schema)
    held_by = terms.groupBy("term").agg(F.count("*").alias("df"))
    weighted = terms.join(held_by, "term").withColumn("idf", F.log(1 + (total - F.col("df") + 0.5) / (F.col("df") + 0.5)))
    blocks = 1 + items.count() // BLOCK_ITEMS
    block = F.pmod(F.xxhash64("version"), F.lit(blocks))
    out = None
    for b in range(blocks):
        rows = weighted.where(block == b).select("version", "part", "term", "times", "length", "idf").toArrow()
        if not rows.num_rows:
            continue
        held = items.where(block == b).collect()
        texts, ids = {r.version: (r.text or "").encode() for r in held}, {r.version: r.item_id for r in held}
        index = ItemIndex(list(zip(*(rows[c].to_pylist() for c in rows.column_names), strict=True)), texts, mean_length)
        found = docs.select("doc_id", "text").mapInArrow(_searcher(spark.sparkContext.broadcast((index, ids))), schema)
        out = found if out is None else out.unionByName(found)
    return out


def _searcher(shared):
    def run(batches):
        index, item_ids = shared.value
        for part in slices(batches, size=ROW_SLICE_BYTES):
            words = plain_words(as_bytes(part.column("text")))
            hashes, owner = hash_words(words, lower=True).view(np.int64), words.owner()
            steps = (words.counts + STEP - 1) // STEP
            base = np.cumsum(steps) - steps
            within = (np.arange(len(hashes)) - words.first[owner]) // STEP
            best = defaultdict(lambda: (0.0, 0.0, 0.0))
            for p in index.candidates(hashes, base[owner] + within, within == 0) if len(hashes) else []:
                row = int(np.searchsorted(base, p, side="right")) - 1
                text, at = hashes[words.first[row] : words.first[row + 1]], int(p - base[row]) * STEP
                for unit, score in index.search(text[at : at + PASSAGE]):
                    version = int(index.item[unit])
                    item = item_ids[version]
                    question, answer = index.overlap(version, text, at)
                    if min(question, answer) >= OVERLAP:
                        best[row, item] = max(best[row, item], (score, question, answer))
            ids = part.column("doc_id").to_pylist()
            columns = [[ids[r] for r, _ in best], [i for _, i in best], *([v[k] for v in best.values()] for k in range(3))]
            kinds = [pa.int64(), pa.int64(), *[pa.float64()] * 3]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

    return run


def benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet").select("item_id", "text")


def drop_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark item; other texts under the same id, or also without one, stay."""
    row = F.xxhash64("doc_id", "text")
    found = leaks(docs.select(row.alias("doc_id"), "text"), items).select(F.col("doc_id").alias("__row")).distinct()
    return docs.join(found, row == F.col("__row"), "left_anti")


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item in it."""
    return leaks(documents(spark, data_dir), benchmark_items(spark, data_dir))
