"""Quality scores learnt from preferences between documents.

Each labelled good document is preferred to labelled poor ones. A Bradley-Terry
model gives every document a worth, linear in measures of its text, so that the
chance of the preferred one winning is the logistic function of the difference;
the weights follow from logistic loss on feature differences. The cut-off is
the quantile of the learnt scores that matches the share of poor documents, and
scores are shifted so that it comes to lie at 0.3.

Every labelled row takes part: rows are dealt by hash into groups, and within a
group each row of the larger class meets several of the other. Newton's method
adds up slopes and curvatures over the groups. Missing and empty texts have all measures 0 and get a score
like any other. Without labels of both kinds every score is 0.5.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlab.llm.words import as_bytes, checkpointed, documents, hash_words, map_slices, split_words
from fraudlab.operators.rows import global_row_number

#: Labelled rows, about, that are compared with each other.
GROUP_ROWS = 4096
#: Partners of each row of the larger class.
PARTNERS = 8
CUT = 0.3
#: Bytes that are counted as groups: marks of junk, sentence marks, shouting, digits, letters.
BYTE_GROUPS = [b"#*$%&<>@^~=+_\\/", b"|", b".,;:", b"!?", b"0123456789", bytes(range(65, 91)), bytes(range(97, 123)), b"\n"]


def text_features(texts: list[bytes]) -> np.ndarray:
    """A row of measures for each text, all between 0 and about 3."""
    words = split_words(texts)
    hashes, n = hash_words(words, lower=True), np.maximum(words.counts, 1)
    size = np.array([max(len(t), 1) for t in texts])
    per_word = [np.array([len(t) - len(t.translate(None, g)) for t in texts]) / n for g in BYTE_GROUPS]
    owner = words.owner()

    def share_repeated(lag: int) -> np.ndarray:
        same = (hashes[lag:] == hashes[:-lag]) & (owner[lag:] == owner[:-lag])
        return np.bincount(owner[lag:][same], minlength=len(texts)) / n

    order = np.lexsort((hashes, owner))
    fresh = np.ones(len(hashes), dtype=bool)
    fresh[1:] = (np.diff(hashes[order]) != 0) | (np.diff(owner[order]) != 0)
    distinct = np.bincount(owner[order][fresh], minlength=len(texts)) / n
    lines = [t.split(b"\n") for t in texts]
    twice = np.array([1 - len(set(x)) / len(x) for x in lines])
    features = [*per_word, share_repeated(1), share_repeated(2), distinct, twice, np.log10(size) / 3, size / n / 10]
    return np.minimum(np.column_stack([f for x in features for f in (x, np.sqrt(x))]), 3.0)


def measured(docs: DataFrame) -> DataFrame:
    """doc_id and features of every document."""

    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        values = text_features(as_bytes(part.column("text")))
        bounds = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
        lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(values.ravel().astype(np.float32)))
        return pa.RecordBatch.from_arrays([part.column("doc_id"), lists], ["doc_id", "features"])

    return map_slices(docs.select("doc_id", "text"), work, "doc_id long, features array<float>")


def preference_gaps(values: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Differences in measures between good documents and poor ones; every row takes part if there are both."""
    winners, losers = values[good], values[~good]
    if not len(winners) or not len(losers):
        return values[:0]
    many, few, sign = (winners, losers, 1) if len(winners) >= len(losers) else (losers, winners, -1)
    turns = np.unique(np.arange(PARTNERS) * len(few) // PARTNERS)
    return np.concatenate([sign * (many - few[(np.arange(len(many)) + t) % len(few)]) for t in turns])


def _summed(groups: DataFrame, work, size: int) -> np.ndarray:
    """The sum over ``groups`` (features, good) of the ``size`` numbers that ``work`` gives for each."""

    def run(batches):
        total = np.zeros(size)
        for batch in batches:
            for features, good in zip(batch.column("features"), batch.column("good"), strict=True):
                marks = np.frombuffer(good.as_py(), dtype=bool)
                total += work(np.frombuffer(features.as_py(), dtype=np.float32).reshape(len(marks), -1).astype(float), marks)
        yield pa.RecordBatch.from_arrays([pa.array([total.tolist()], pa.list_(pa.float64()))], ["sums"])

    return np.sum([r.sums for r in groups.mapInArrow(run, "sums array<double>").collect()] or [np.zeros(size)], axis=0)


def fit_preferences(known: DataFrame, width: int) -> np.ndarray:
    """Weights of the ``width`` measures, learnt from all rows of ``known`` (doc_id, features, quality)."""

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        values = table["features"].combine_chunks().flatten().to_numpy()
        good = table["quality"].to_numpy() == 1
        return pa.table({"features": pa.array([values.astype(np.float32).tobytes()]), "good": pa.array([good.tobytes()])})

    count = max(1, known.count() // GROUP_ROWS)
    dealt = known.withColumn("dealt", F.pmod(F.xxhash64("doc_id"), F.lit(count)))
    groups = checkpointed(dealt.groupBy("dealt").applyInArrow(pack, "features binary, good binary"))

    def spread(values, good):
        return np.concatenate(([len(values)], values.sum(axis=0), (values**2).sum(axis=0)))

    n, *sums = _summed(groups, spread, 1 + 2 * width)
    mean, square = np.array(sums).reshape(2, width) / max(n, 1)
    scale, weights = np.sqrt(np.maximum(square - mean**2, 0)) + 1e-3, np.zeros(width)
    for _ in range(25):

        def bend(values, good, weights=weights):
            gaps = preference_gaps(values, good) / scale
            chance = 1 / (1 + np.exp(-np.clip(gaps @ weights, -30, 30)))
            curve = (gaps * (chance * (1 - chance))[:, None]).T @ gaps
            return np.concatenate(([len(gaps)], gaps.T @ (1 - chance), curve.ravel()))

        pairs, *sums = _summed(groups, bend, 1 + width + width**2)
        if not pairs:
            break
        slope, curve = np.array(sums[:width]) / pairs, np.array(sums[width:]).reshape(width, width) / pairs
        step = np.linalg.solve(curve + 1e-3 * np.eye(width), slope - 1e-3 * weights)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return weights / scale


def exact_quantile(values: DataFrame, share: float) -> float:
    """The quantile of the one column of ``values``, between its two nearest rows."""
    ranked = global_row_number(values, values.columns, "place")
    at = share * (ranked.count() - 1)
    near = [r[0] for r in ranked.where(F.col("place").isin(int(at) + 1, int(at) + 2)).orderBy("place").collect()]
    return near[0] + (at - int(at)) * (near[-1] - near[0])


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id and score of every document; ``labels`` has doc_id and quality and is all that is learnt from."""
    features = checkpointed(measured(docs))
    marked = labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    known = checkpointed(features.join(marked, "doc_id"))
    weights = fit_preferences(known, text_features([b""]).shape[1])
    if not weights.any():
        return features.select("doc_id", F.lit(0.5).alias("score"))
    worth = F.aggregate(F.zip_with("features", F.lit(weights.tolist()), lambda x, w: x * w), F.lit(0.0), lambda a, x: a + x)
    good = known.agg(F.avg((F.col("quality") == 1).cast("int"))).first()[0]
    cut = exact_quantile(known.select(worth.alias("worth")), 1 - good)
    shifted = worth - F.lit(cut) + F.lit(float(np.log(CUT / (1 - CUT))))
    return features.select("doc_id", (1 / (1 + F.exp(-shifted))).alias("score"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; a fifth of the ids is held out from learning."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet").select("doc_id", "quality").where(~held_out)
    scored = score_documents(documents(spark, data_dir), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= CUT).cast("int").alias("predicted"))
