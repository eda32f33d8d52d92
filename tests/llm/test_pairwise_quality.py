import numpy as np
from pyspark.sql import functions as F

from fraudlab.llm.pairwise_quality import document_quality, exact_quantile, fit_preferences, preference_gaps, score_documents
from tests.conftest import sf_dir
from tests.llm.corpus import frame, odd_texts


def test_held_out_accuracy(spark):
    folder = sf_dir("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = document_quality(spark, folder).join(labels, "doc_id").where("held_out").collect()
    right = {q: [r.predicted == q for r in rows if r.quality == q] for q in (0, 1)}
    assert len(right[0]) > 50 and all(sum(x) >= 0.95 * len(x) for x in right.values())
    order = sorted(rows, key=lambda r: r.score)
    wins = sum(sum(o.quality == 0 for o in order[:i]) for i, r in enumerate(order) if r.quality == 1)
    assert wins > 0.98 * len(right[0]) * len(right[1])


def test_odd_texts_and_missing_labels_get_scores(spark):
    docs = frame(spark, odd_texts())
    for rows in ([], [(10, 0), (11, 1), (8, 1), (None, 1), (7, None)]):
        scores = [r.score for r in score_documents(docs, spark.createDataFrame(rows, "doc_id long, quality int")).collect()]
        assert len(scores) == 12 and all(0 <= s <= 1 for s in scores)
        assert rows or set(scores) == {0.5}


def test_no_documents(spark):
    assert score_documents(frame(spark, []), spark.createDataFrame([], "doc_id long, quality int")).count() == 0


def test_every_labelled_row_is_learnt_from(spark):
    for good in (1, 7, 50, 93):
        values = np.eye(100)
        gaps = preference_gaps(values, np.arange(100) < good)
        assert (gaps[:, :good].max(axis=0) == 1).all() and (gaps[:, good:].min(axis=0) == -1).all()
        assert len(np.unique(gaps, axis=0)) == len(gaps)
    rows = spark.range(60_000).select(F.col("id").alias("doc_id"), (F.col("id") % 2).cast("int").alias("quality"))
    # One measure tells all rows apart; the other is set in one good row alone, whichever that is.
    for one in (1, 30_001, 59_999):
        measures = F.array(F.col("quality") * 0.5, (F.col("doc_id") == one).cast("double")).cast("array<float>")
        assert fit_preferences(rows.withColumn("features", measures), 2)[1] > 0


def test_cut_off_is_the_exact_quantile(spark):
    values = np.random.default_rng(1).normal(size=5000)
    frame = spark.createDataFrame([(float(v),) for v in values], "worth double")
    for share in (0.0, 0.3, 0.77, 1.0):
        assert abs(exact_quantile(frame, share) - np.quantile(values, share)) < 1e-12
