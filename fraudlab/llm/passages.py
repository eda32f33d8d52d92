"""Removal of passages that occur more than once, found with compressed FM-indexes.

A window of 35 words that also starts somewhere else is a repeat, and every
word that such a window covers goes. Each window belongs to the shard that the
least five-word hash inside it names, so equal windows meet in one shard
wherever they stand, and neighbouring windows travel as one stretch of text.
Only stretches whose least hash turns up twice are sent. Equal stretches are
counted first; a shard then holds each distinct one once, in an FM-index over
word codes: a wavelet matrix of the Burrows-Wheeler transform, whose bits are
packed. Backward search from the end of every window tells how far it matches
elsewhere; those that match over the whole length are reported as spans.

Words are compared by 32-bit codes inside a window of 35. Missing and blank
texts have no words. Repeated rows are repeats of each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlab.llm.words import as_bytes, checkpointed, documents, hash_windows, hash_words, map_slices, mix, slices, split_words, window_starts

WINDOW = 35
GRAM = 5
#: Bits of a packed value that hold a word's position in its slice.
PLACE = np.uint64((1 << 28) - 1)


class WaveletMatrix:
    """Counts of a symbol before a position, over one packed bit row for each binary digit of the symbols."""

    def __init__(self, symbols: np.ndarray, digits: int):
        self.rows = []
        for d in reversed(range(digits)):
            bits = (symbols >> d) & 1
            packed = np.packbits(np.pad(bits.astype(np.uint8), (0, 64 - len(bits) % 64)), bitorder="little").view(np.uint64)
            ones = np.concatenate(([0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)))
            self.rows.append((d, packed, ones, len(bits) - int(bits.sum())))
            symbols = np.concatenate((symbols[bits == 0], symbols[bits == 1]))

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each ``symbol`` stands before ``at``."""
        start = np.zeros_like(at)
        for d, packed, ones, zeros in self.rows:
            on = ((symbol >> d) & 1).astype(bool)
            moved = []
            for i in (start, at):
                below = packed[i >> 6] & ((np.uint64(1) << (i & 63).astype(np.uint64)) - np.uint64(1))
                set_before = ones[i >> 6] + np.bitwise_count(below)
                moved.append(np.where(on, zeros + set_before, i - set_before))
            start, at = moved
        return at - start


class FMIndex:
    """Backward search over ``codes``, small numbers from 1 on; it holds for patterns of up to ``depth`` codes."""

    def __init__(self, codes: np.ndarray, depth: int = WINDOW):
        text = np.append(codes, 0).astype(np.int64)
        rank, width = text, 1
        order = np.argsort(rank, kind="stable")
        while width < depth:
            following = np.concatenate((rank[width:] + 1, np.zeros(min(width, len(rank)), dtype=np.int64)))[: len(rank)]
            key = rank * (len(text) + int(rank.max()) + 2) + following
            order = np.argsort(key, kind="stable")
            step = np.diff(key[order], prepend=key[order[0]]) != 0
            rank = np.empty_like(rank)
            rank[order] = np.cumsum(step)
            width *= 2
        self.wavelet = WaveletMatrix(text[order - 1], int(text.max()).bit_length())
        self.before = np.concatenate(([0], np.cumsum(np.bincount(text))))

    def matches(self, codes: np.ndarray, ends: np.ndarray, length: int = WINDOW) -> np.ndarray:
        """For text of the index itself: how many codes before each end also stand somewhere else, up to ``length``."""
        found = np.zeros(len(ends), dtype=np.int64)
        active, low, high = np.arange(len(ends)), np.zeros(len(ends), dtype=np.int64), np.full(len(ends), self.before[-1])
        for step in range(1, length + 1):
            symbol = codes[ends[active] - step]
            low = self.before[symbol] + self.wavelet.rank(symbol, low)
            high = self.before[symbol] + self.wavelet.rank(symbol, high)
            twice = high - low > 1
            active, low, high = active[twice], low[twice], high[twice]
            if not len(active):
                break
            found[active] = step
        return found


def stretches(values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with the same least five-word hash: its value, the first window and the last."""
    starts = window_starts(first, WINDOW)
    if not len(starts):
        return np.empty(0, dtype=np.uint64), starts, starts
    grams = hash_windows(values, GRAM)
    packed = (grams & ~PLACE) | np.arange(len(grams), dtype=np.uint64)
    least, width = packed, 1
    span = WINDOW - GRAM + 1
    while width * 2 <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[: len(packed) - span + 1], least[span - width : len(packed) - width + 1])[starts]
    fresh = np.concatenate(([True], (np.diff(least) != 0) | (np.diff(starts) != 1)))
    begins = np.flatnonzero(fresh)
    return grams[(least[begins] & PLACE).astype(np.int64)], starts[begins], starts[np.append(begins[1:], len(starts)) - 1]


def _anchors(docs: DataFrame) -> DataFrame:
    """id, text hash and the distinct least hashes in every text, and which of them occur twice there."""

    def work(part):
        words = split_words(as_bytes(part.column("text")))
        keys, begins, _ = stretches(hash_words(words), words.first)
        owner = np.searchsorted(words.first, begins, side="right") - 1
        bounds = np.searchsorted(owner, np.arange(part.num_rows + 1)).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(keys.view(np.int64)))
        return pa.RecordBatch.from_arrays([part.column("id"), part.column("hash"), lists], ["id", "hash", "keys"])

    return map_slices(docs, work, "id long, hash long, keys array<long>")


def _send(docs: DataFrame) -> DataFrame:
    """The stretches around the keys listed with each text: shard key, hash, word codes, and where they begin."""

    def run(batches):
        for part in slices(batches):
            words = split_words(as_bytes(part.column("text")))
            values = hash_words(words)
            keys, begins, lasts = stretches(values, words.first)
            owner = np.searchsorted(words.first, begins, side="right") - 1
            listed = part.column("keys")
            counts = np.diff(listed.offsets.to_numpy())
            salt = mix(np.arange(part.num_rows, dtype=np.uint64))
            wanted = listed.flatten().to_numpy().view(np.uint64) ^ np.repeat(salt, counts)
            on = np.flatnonzero(np.isin(keys ^ salt[owner], wanted))
            codes = (values >> np.uint64(32)).astype(np.uint32)
            texts = [codes[a : b + WINDOW].tobytes() for a, b in zip(begins[on], lasts[on], strict=True)]
            columns = [pa.array(keys[on].view(np.int64)), pa.array(texts, pa.binary()), part.column("id").take(pa.array(owner[on])), part.column("hash").take(pa.array(owner[on]))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(begins[on] - words.first[owner[on]])], ["key", "codes", "id", "hash", "begin"])

    return docs.mapInArrow(run, "key long, codes binary, id long, hash long, begin long")


def repeated_spans(stretches_: DataFrame, shards: int) -> DataFrame:
    """Of distinct stretches (key, name, codes, n), the spans of windows that occur twice: name, from and to."""

    def run(batches):
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        texts, names, many = table["codes"].to_pylist(), table["name"].to_numpy(), table["n"].to_numpy() > 1
        sizes = np.array([len(t) // 4 for t in texts])
        first = np.concatenate(([0], np.cumsum(sizes + 1)))
        raw = np.frombuffer(b"".join(t + b"\0\0\0\0" for t in texts), dtype=np.uint32)
        codes = np.unique(raw, return_inverse=True)[1] + 2
        codes[first[1:] - 1] = 1
        starts = window_starts(np.concatenate(([0], np.cumsum(sizes))), WINDOW)
        owner = np.repeat(np.arange(len(texts)), sizes - WINDOW + 1)
        repeat = many[owner]
        search = np.flatnonzero(~repeat)
        if len(search):
            index = FMIndex(codes)
            for at in range(0, len(search), 500_000):
                i = search[at : at + 500_000]
                repeat[i] = index.matches(codes, starts[i] + owner[i] + WINDOW) == WINDOW
        place = starts + owner - first[owner]
        on = np.flatnonzero(repeat)
        if len(on):
            fresh = np.concatenate(([True], (np.diff(place[on]) != 1) | (np.diff(owner[on]) != 0)))
            begins = np.flatnonzero(fresh)
            ends = np.append(begins[1:], len(on)) - 1
            yield pa.RecordBatch.from_arrays([pa.array(names[owner[on[begins]]]), pa.array(place[on[begins]]), pa.array(place[on[ends]] + WINDOW)], ["name", "from", "to"])

    return stretches_.repartition(shards, "key").mapInArrow(run, "name long, from long, to long")


def cut_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed and kept, the words that stay with one space between them, for ``docs`` (doc_id, text)."""
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    text = F.coalesce("text", F.lit(""))
    own = [F.coalesce("doc_id", F.lit(-(2**63))).alias("id"), F.xxhash64(text).alias("hash")]
    texts = docs.select("doc_id", text.alias("text"), *own)

    anchors = checkpointed(_anchors(texts.select("id", "hash", "text"))).select("id", "hash", F.explode("keys").alias("key"))
    twice = anchors.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    listed = anchors.join(twice, "key").groupBy("id", "hash").agg(F.collect_set("key").alias("keys"))
    # the same columns as in the last join, so that Spark shuffles the texts once for both
    sent = _send(texts.join(listed, ["id", "hash"]).select("doc_id", "id", "hash", "text", "keys")).withColumn("name", F.xxhash64("codes"))

    distinct = sent.groupBy("name").agg(F.first("key").alias("key"), F.first("codes").alias("codes"), F.count("*").alias("n"))
    spans = repeated_spans(distinct.select("key", "name", "codes", "n"), shards)
    found = sent.select("name", "id", "hash", "begin").join(spans, "name")
    found = found.select("id", "hash", F.struct((F.col("begin") + F.col("from")).alias("from"), (F.col("begin") + F.col("to")).alias("to")).alias("span"))
    found = found.groupBy("id", "hash").agg(F.collect_set("span").alias("spans")).select("id", "hash", F.col("spans.from").alias("from"), F.col("spans.to").alias("to"))

    def cut(part):
        words = split_words(as_bytes(part.column("text")))
        cover = np.zeros(len(words.starts) + 1, dtype=np.int64)
        for name, sign in (("from", 1), ("to", -1)):
            spans = part.column(name)
            counts = np.nan_to_num(np.asarray(spans.value_lengths().to_numpy(zero_copy_only=False), dtype=float)).astype(np.int64)
            np.add.at(cover, spans.flatten().to_numpy() + np.repeat(words.first[:-1], counts), sign)
        stay = np.cumsum(cover[:-1]) == 0
        sizes = words.ends[stay] - words.starts[stay] + 1
        before = np.cumsum(sizes) - sizes
        data = words.data[np.arange(sizes.sum()) + np.repeat(words.starts[stay] - before, sizes)]
        data[before + sizes - 1] = 32
        kept = np.concatenate(([0], np.cumsum(stay)))[words.first]
        edges = np.append(before, len(data))[kept]
        flat = data.tobytes()
        out = pa.array([flat[a : max(a, b - 1)] for a, b in zip(edges[:-1], edges[1:], strict=True)], pa.binary()).cast(pa.string())
        counts = words.counts
        return pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(counts), pa.array(counts - np.diff(kept)), out], ["doc_id", "n_words", "n_removed", "kept"])

    joined = texts.join(found, ["id", "hash"], "left").select("doc_id", "text", "from", "to")
    return map_slices(joined, cut, "doc_id long, n_words long, n_removed long, kept string")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words before, words removed and a digest of what stays, for every document."""
    out = cut_repeats(documents(spark, data_dir).select("doc_id", "text"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
