"""Text likelihood summed over all segmentations into subword pieces.

A word's probability is the sum, over every way to cut it into pieces of a
given vocabulary, of the product of the pieces' probabilities; a forward
recursion in log space adds them up. The vocabulary's scores order its pieces
and give their first weights; a pass of expected counts over every distinct
training word fits them to the corpus. Words seen in training are entries as
well, each as long as the word: their counts less a discount make up most of
the probability, and what the discount sets free goes to the cut-up words.

Counts and pieces' weights are kept by language, and a text's probability is the mean over the
languages, weighted by their share of training texts: which one a text is in
isn't given to the model. The probabilities of all possible texts add up to 1.

A document's score is that of its words, A-Z in lower case, and one end.
Missing and empty texts consist of the end alone. Rows with equal ids are
scored one by one. The most frequent words travel to all tasks, a fixed number
of them; the others meet their counts in a join.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from fraudlab.llm.pieces import SPACE, model_bytes
from fraudlab.llm.words import as_bytes, checkpointed, documents, hash_words, slices, split_words

DISCOUNT = 0.7
#: Most frequent words that every task holds.
HEAD_WORDS = 100_000
#: Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 300_000
#: Languages with counts of their own, the most frequent ones; all others share one set.
LANGUAGES = 12
PASSES = 1


class PieceLattice:
    """A trie of pieces as byte strings, a space marking the start of a word.

    ``logs`` has their log probabilities, a row for each language.
    """

    def __init__(self, pieces: list[bytes], logs: np.ndarray):
        nodes = {b"": 0}
        for p in pieces:
            for n in range(1, len(p) + 1):
                nodes.setdefault(p[:n], len(nodes))
        self.logs = np.atleast_2d(logs)
        self.letters = np.zeros(256, dtype=np.int64)
        used = sorted({b for p in pieces for b in p})
        self.letters[used] = np.arange(1, len(used) + 1)
        self.next = np.zeros((len(nodes), len(used) + 1), dtype=np.int32)
        for prefix, at in nodes.items():
            if prefix:
                self.next[nodes[prefix[:-1]], self.letters[prefix[-1]]] = at
        self.piece = np.full(len(nodes), -1, dtype=np.int32)
        self.piece[[nodes[p] for p in pieces]] = np.arange(len(pieces))

    @staticmethod
    def from_model(model: bytes) -> tuple[list[bytes], np.ndarray]:
        """Pieces that can occur in a word, single bytes included, weighted by their place in the order of scores."""
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        scored = sorted((p for p in proto.pieces if p.type == 1), key=lambda p: -p.score)
        pieces = [p.piece.replace(SPACE, " ").encode() for p in scored]
        weights = {p: 1 / (10 + i) for i, p in enumerate(pieces) if b" " not in p[1:]}
        for b in range(256):
            weights[bytes([b])] = weights.get(bytes([b]), 0) + 1e-4
        total = sum(weights.values())
        return list(weights), np.log(np.array(list(weights.values())) / total)

    def _arcs(self, codes: np.ndarray):
        """For words of one length: start, end, the words with a piece there, and the pieces."""
        for start in range(codes.shape[1]):
            rows, node = np.arange(len(codes)), np.zeros(len(codes), dtype=np.int32)
            for end in range(start + 1, codes.shape[1] + 1):
                node = self.next[node, codes[rows, end - 1]]
                alive = node > 0
                rows, node = rows[alive], node[alive]
                if not len(rows):
                    break
                piece = self.piece[node]
                whole = piece >= 0
                if whole.any():
                    yield start, end, rows[whole], piece[whole]

    def forward(self, codes: np.ndarray, languages: slice = slice(None)) -> np.ndarray:
        """Log of the summed probability of each prefix by language, word and length."""
        logs = self.logs[languages]
        sums = np.full((len(logs), len(codes), codes.shape[1] + 1), -np.inf)
        sums[:, :, 0] = 0
        for start, end, rows, piece in self._arcs(codes):
            sums[:, rows, end] = np.logaddexp(sums[:, rows, end], sums[:, rows, start] + logs[:, piece])
        return sums

    def expected(self, codes: np.ndarray, language: int) -> np.ndarray:
        """How often each piece is expected in the words, given all their segmentations."""
        ahead, logs = self.forward(codes, slice(language, language + 1))[0], self.logs[language]
        behind = np.full_like(ahead, -np.inf)
        behind[:, -1] = 0
        counts = np.zeros(len(logs))
        for start, end, rows, piece in reversed(list(self._arcs(codes))):
            weight = logs[piece] + behind[rows, end]
            counts += np.bincount(piece, np.exp(ahead[rows, start] + weight - ahead[rows, -1]), len(counts))
            behind[rows, start] = np.logaddexp(behind[rows, start], weight)
        return counts

    def by_length(self, words: list[bytes]):
        """Words of equal length as a matrix of letters, each with a space before it, and their positions."""
        sizes = np.array([len(w) for w in words])
        for n in np.unique(sizes):
            where = np.flatnonzero(sizes == n)
            step = max(1, (1 << 20) // (int(n) + 1))
            for at in range(0, len(where), step):
                part = where[at : at + step]
                letters = np.frombuffer(b"".join(b" " + words[i] for i in part), dtype=np.uint8).reshape(len(part), -1)
                yield part, self.letters[letters]


def _merged(batches, rows: int = 100_000):
    """Larger batches, so that few array operations do for many words."""
    held, n = [], 0
    for b in batches:
        held.append(b)
        n += b.num_rows
        if n >= rows:
            yield pa.Table.from_batches(held)
            held, n = [], 0
    if n:
        yield pa.Table.from_batches(held)


def count_words(docs: DataFrame, languages: int) -> DataFrame:
    """word, and n0, n1, ...: its count in the texts of each language to learn from, 0 for words only found elsewhere.

    ``docs`` has text and language, a number, missing where the text isn't to be learnt from.
    """
    names = [f"n{k}" for k in range(languages)]

    def run(batches):
        seen, learnt = set(), [Counter() for _ in names]

        def flush():
            words = list(seen.union(*learnt))
            for at in range(0, len(words), 50_000):
                part = words[at : at + 50_000]
                counts = [pa.array([c[w] for w in part], pa.int64()) for c in learnt]
                yield pa.RecordBatch.from_arrays([pa.array(part, pa.binary()), *counts], ["word", *names])
            seen.clear()
            for c in learnt:
                c.clear()

        for part in slices(batches):
            for text, language in zip(as_bytes(part.column("text")), part.column("language").to_pylist(), strict=True):
                (seen if language is None else learnt[language]).update(text.lower().split())
            if len(seen) + sum(map(len, learnt)) > COUNTED_WORDS:
                yield from flush()
        yield from flush()

    found = docs.select("text", "language").mapInArrow(run, ", ".join(["word binary", *(f"{n} long" for n in names)]))
    return found.groupBy("word").agg(*(F.sum(n).alias(n) for n in names))


def fit_pieces(words: DataFrame, pieces: list[bytes], logs: np.ndarray) -> np.ndarray:
    """Log probabilities by language after a pass of expected counts over each distinct word of that language."""

    def run(batches):
        lattice, counts = PieceLattice(pieces, logs), np.zeros(logs.shape)
        for table in _merged(batches):
            for k in range(len(logs)):
                for _, codes in lattice.by_length(table.filter(pc.greater(table[f"n{k}"], 0))["word"].to_pylist()):
                    counts[k] += lattice.expected(codes, k)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts.ravel()[used])], ["piece", "n"])

    found = words.mapInArrow(run, "piece long, n double").groupBy("piece").agg(F.sum("n").alias("n")).toArrow()
    counts = np.exp(logs)
    counts.ravel()[found["piece"].to_numpy()] += found["n"].to_numpy()
    return np.log(counts / counts.sum(axis=1, keepdims=True))


def score_words(words: DataFrame, pieces: list[bytes], logs: np.ndarray, tokens: np.ndarray, distinct: np.ndarray) -> DataFrame:
    """hash, count, and p0, p1, ...: log10 of each word's probability in each language.

    ``tokens`` and ``distinct`` hold each language's training tokens and distinct words.
    """
    names = [f"p{k}" for k in range(len(logs))]

    def run(batches):
        lattice = PieceLattice(pieces, logs)
        for table in _merged(batches):
            texts = table["word"].to_pylist()
            scores = np.empty((len(names), len(texts)))
            for where, codes in lattice.by_length(texts):
                scores[:, where] = lattice.forward(codes)[:, :, -1]
            counts = np.array([table[f"n{k}"].to_numpy() for k in range(len(names))])
            for k in np.flatnonzero(distinct[: len(names)]):
                own = np.log(np.maximum(counts[k] - DISCOUNT, 1e-300) / tokens[k])
                scores[k] = np.logaddexp(own, scores[k] + np.log(DISCOUNT * distinct[k] / tokens[k]))
            hashes = hash_words(split_words(texts)).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(counts.sum(axis=0)), *map(pa.array, scores / np.log(10))], ["hash", "count", *names])

    return words.mapInArrow(run, ", ".join(["hash long, count long", *(f"{n} double" for n in names)]))


def score_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """Score all rows of ``docs`` (doc_id, text, lang, learn), learning from those where ``learn`` is true.

    Returns doc_id, learn, n_tokens, n_known, train_tokens, base_score (the
    words' smoothed frequencies alone) and score, both log10.
    """
    spark = docs.sparkSession
    lang = F.coalesce("lang", F.lit(""))
    texts = docs.where("learn").groupBy(lang.alias("lang")).agg(F.count("*").alias("n"))
    rows = texts.orderBy(F.desc("n"), "lang").limit(LANGUAGES).collect()
    others = texts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0] - sum(r.n for r in rows)
    ends = np.array([*(r.n for r in rows), others])
    number = F.coalesce(*(F.when(lang == r.lang, F.lit(k)) for k, r in enumerate(rows)), F.lit(len(rows)))
    words = checkpointed(count_words(docs.select("text", F.when(F.col("learn"), number).alias("language")), len(ends)))

    each = [f"n{k}" for k in range(len(ends))]
    anywhere = sum((F.col(n) for n in each), F.lit(0))
    sums = [f(F.coalesce(c, F.lit(0))) for f in (F.sum, lambda c: F.count_if(c > 0)) for c in (*map(F.col, each), anywhere)]
    found = np.array([v or 0 for v in words.agg(*(c.alias(f"s{i}") for i, c in enumerate(sums))).first()]).reshape(2, -1)
    tokens, distinct = found[0] + [*ends, ends.sum()], found[1]
    pieces, first = PieceLattice.from_model(model)
    logs = np.tile(first, (len(ends), 1))
    for _ in range(PASSES if distinct[-1] else 0):
        logs = fit_pieces(words.where(anywhere > 0), pieces, logs)
    scored = checkpointed(score_words(words, pieces, logs, tokens, distinct))

    n, v, scores = int(tokens[-1]), int(distinct[-1]) + bool(ends.sum()), [f"p{k}" for k in range(len(ends))]
    base = lambda c: np.log10((c + 0.1) / (n + 0.1 * (v + 1)))
    columns = ["known", "base", *scores]
    at_end = [float(ends.sum() > 0), float(base(ends.sum())), *np.log10(np.maximum(ends, 1e-9) / np.maximum(tokens[:-1], 1))]
    head = scored.orderBy(F.desc("count"), "hash").limit(HEAD_WORDS).toArrow()
    order = np.argsort(head["hash"].to_numpy())
    counts = head["count"].to_numpy()[order]
    values = [(counts > 0).astype(float), base(counts), *(head[p].to_numpy()[order] for p in scores)]
    shared = spark.sparkContext.broadcast((head["hash"].to_numpy()[order], values))

    def look_up(batches):
        keys, values = shared.value
        for part in slices(batches):
            found = split_words(as_bytes(part.column("text")))
            hashes, owner, size = hash_words(found, lower=True).view(np.int64), found.owner(), part.num_rows
            at = np.searchsorted(keys, hashes)
            held = at < len(keys)
            held[held] = keys[at[held]] == hashes[held]
            sums = [np.bincount(owner[held], x[at[held]], size) + e for x, e in zip(values, at_end, strict=True)]
            bounds = np.concatenate(([0], np.cumsum(np.bincount(owner[~held], minlength=size)))).astype(np.int32)
            rare = pa.ListArray.from_arrays(pa.array(bounds), pa.array(hashes[~held]))
            ids = [part.column("doc_id"), part.column("learn"), pa.array(found.counts + 1, pa.int64())]
            yield pa.RecordBatch.from_arrays([*ids, *map(pa.array, sums), rare], ["doc_id", "learn", "n_tokens", *columns, "rare"])

    schema = ", ".join(["doc_id long, learn boolean, n_tokens long", *(f"{c} double" for c in columns), "rare array<long>"])
    parts = checkpointed(docs.select("doc_id", "learn", "text").mapInArrow(look_up, schema).withColumn("row", F.monotonically_increasing_id()))
    smoothed = F.log10((F.col("count") + 0.1) / (n + 0.1 * (v + 1)))
    rare = parts.select("row", F.explode("rare").alias("hash")).join(scored, "hash")
    rare = rare.select("row", F.when(F.col("count") > 0, 1.0).otherwise(0.0).alias("known"), smoothed.alias("base"), *scores)
    rare = rare.groupBy("row").agg(*(F.sum(c).alias(f"rare_{c}") for c in columns))
    whole = parts.drop("rare").join(rare, "row", "left").withColumns({c: F.col(c) + F.coalesce(f"rare_{c}", F.lit(0.0)) for c in columns})
    shares = [F.col(p) + float(np.log10(e / ends.sum())) for p, e in zip(scores, ends, strict=True) if e] or [F.col(scores[0])]
    most = F.greatest(*shares, F.lit(float("-inf")))
    return whole.select(
        "doc_id",
        "learn",
        "n_tokens",
        F.col("known").cast("long").alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        F.col("base").alias("base_score"),
        (most + F.log10(sum((F.pow(F.lit(10.0), s - most) for s in shares), F.lit(0.0)))).alias("score"),
    )


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likelihood of every document; a tenth of the ids is held out from learning."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 10 == 0
    scored = score_texts(documents(spark, data_dir).select("doc_id", "text", "lang", (~held_out).alias("learn")), model_bytes())
    return scored.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
