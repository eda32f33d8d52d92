"""Jobs that find fraud: payment features, a trained detector, its thresholds, scoring on landing, purchase points."""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlab import schemas
from fraudlab.operators import detector as D
from fraudlab.operators import history as H
from fraudlab.operators.sampling import SAMPLE_SIZE, balanced_sample
from fraudlab.plans.generation import DEFAULT_SEED
from fraudlab.plans.labelling import LABELLED_PAYMENTS_SQL, label_transactions
from fraudlab.sources import tables as T
from fraudlab.sources.versions import current_parts, publish_parts
from fraudlab.sources.workspace import new_run_dir
from fraudlab.streaming import landed as SD
from fraudlab.streaming.sources import stream_table

#: The detector learns from the days before this one and is judged on the rest.
FIRST_HELD_OUT_DAY = 128
#: Length of the spans that the detector is judged on one after the other.
BACKTEST_DAYS = 28


def write_features(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the features of all payments as the current version in ``out_dir`` and read them back.

    A rerun replaces the version that readers see once it is complete.
    """
    labelled = label_transactions(spark, data_dir)
    totals = {side: H.daily_totals(labelled, key) for side, (key, _) in H.SIDES.items()}
    folder = f"{out_dir.rstrip('/')}/v-{uuid.uuid4().hex}"
    H.with_history(labelled, totals).write.parquet(folder)
    publish_parts(spark, out_dir, {"features": folder})
    return spark.read.parquet(current_parts(spark, out_dir)["features"])


def build_detector_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled payments with the recent history of their customer and terminal."""
    return write_features(spark, data_dir, new_run_dir(spark, "detector-features"))


def save_detector(features: DataFrame, path: str) -> PipelineModel:
    """Fit the detector on the days before the held-out ones, save it with its threshold and load it again."""
    D.fit_detector(features.where(F.col("TX_TIME_DAYS") < FIRST_HELD_OUT_DAY)).save(path)
    return PipelineModel.load(path)


def train_fraud_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out payments (day 128 on) with the score and alert of a detector trained on the days before."""
    features = build_detector_features(spark, data_dir)
    model = save_detector(features, f"{new_run_dir(spark, 'detector')}/model")
    scored = D.score_payments(model, features.where(F.col("TX_TIME_DAYS") >= FIRST_HELD_OUT_DAY))
    return scored.select(*schemas.LABELLED_COLUMNS, "score", "alert")


def calibrated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out payments with the detector's score and the fraud probability that it stands for.

    The calibration is fitted on the days that the detector learnt from and saved beside it.
    """
    features, run = build_detector_features(spark, data_dir), new_run_dir(spark, "calibrated-detector")
    model = save_detector(features, f"{run}/model")
    D.fit_calibration(D.score_payments(model, features.where(F.col("TX_TIME_DAYS") < FIRST_HELD_OUT_DAY))).save(f"{run}/calibration")
    scored = D.score_payments(model, features.where(F.col("TX_TIME_DAYS") >= FIRST_HELD_OUT_DAY))
    return IsotonicRegressionModel.load(f"{run}/calibration").transform(scored).select(*schemas.LABELLED_COLUMNS, "score", "probability")


def balanced_training_sample(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, size: int = SAMPLE_SIZE) -> DataFrame:
    """Equally many labelled payments per fraud scenario, weighted to stand for all, written as a table."""
    out = new_run_dir(spark, "training-sample")
    balanced_sample(label_transactions(spark, data_dir), "TX_FRAUD_SCENARIO", seed, size).write.parquet(out)
    return spark.read.parquet(out)


def compare_alert_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missed frauds and false alerts on the held-out payments for every possible threshold."""
    return D.compare_thresholds(train_fraud_detector(spark, data_dir))


def backtest_fraud_detector(spark: SparkSession, data_dir: str, days: int = BACKTEST_DAYS) -> DataFrame:
    """False alerts and missed frauds per span of ``days`` days, each judged by a detector that knows earlier days only.

    The first span only serves to learn from. One detector is grown after the
    other; what reaches the driver is a line of counts for each span.
    """
    features = build_detector_features(spark, data_dir)
    span = F.floor((F.col("TX_TIME_DAYS") - 1) / days).cast("int")
    spans = sorted(r.span for r in features.select(span.alias("span")).where("span > 0").distinct().collect())
    fraud, alert = F.col("TX_FRAUD") == 1, F.col("alert") == 1
    rows = []
    for first in (s * days + 1 for s in spans):
        model = D.fit_detector(features.where(F.col("TX_TIME_DAYS") < first))
        scored = D.score_payments(model, features.where(F.col("TX_TIME_DAYS").between(first, first + days - 1)))
        counts = scored.agg(F.count(F.lit(1)), F.count_if(fraud), F.count_if(alert & ~fraud), F.count_if(fraud & ~alert)).first()
        rows.append((first, first + days - 1, *counts))
    return spark.createDataFrame(rows, "first_day int, last_day int, n_payments long, n_frauds long, false_alerts long, missed_frauds long")


def stream_score_landed_payments(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed payments scored as they arrive by the saved detector; bad lines quarantined."""
    run = new_run_dir(spark, "stream-score-landed-payments")
    features = write_features(spark, data_dir, f"{run}/features")
    model = save_detector(features, f"{run}/model")
    totals = {}
    for side, (key, _) in H.SIDES.items():
        H.daily_totals(features, key).write.parquet(f"{run}/totals/{side}")
        totals[side] = spark.read.parquet(f"{run}/totals/{side}")

    def score(payments: DataFrame) -> DataFrame:
        return D.score_payments(model, H.with_history(payments, H.totals_for(payments, totals))).drop(*H.HISTORY_COLUMNS)

    q = SD.start_landed_stream(
        stream_table(spark, data_dir, "payment_csv", max_files_per_trigger),
        f"{run}/out",
        f"{run}/checkpoint",
        T.terminal_schedule(spark, data_dir),
        T.customer_schedule(spark, data_dir),
        finish=score,
    )
    q.awaitTermination()
    return SD.read_landed_payments(spark, f"{run}/out", labelled=True, more=["score", "alert"])


def common_purchase_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terminals by how many of their customers were compromised soon after paying there."""
    return H.common_purchase_points(T.payments(spark, data_dir), T.customer_schedule(spark, data_dir))


DETECTOR_FEATURES_SQL = LABELLED_PAYMENTS_SQL + """,
c AS (
  SELECT p.CUSTOMER_ID, p.TX_TIME_DAYS, count(h.CUSTOMER_ID) AS n, avg(h.TX_AMOUNT) AS mean, avg(h.TX_FRAUD) AS share
  FROM (SELECT DISTINCT CUSTOMER_ID, TX_TIME_DAYS FROM labelled) p
  LEFT JOIN labelled h ON h.CUSTOMER_ID = p.CUSTOMER_ID AND h.TX_TIME_DAYS BETWEEN p.TX_TIME_DAYS - 14 AND p.TX_TIME_DAYS - 1
  GROUP BY ALL
),
t AS (
  SELECT p.TERMINAL_ID, p.TX_TIME_DAYS, count(h.TERMINAL_ID) AS n, avg(h.TX_FRAUD) AS share
  FROM (SELECT DISTINCT TERMINAL_ID, TX_TIME_DAYS FROM labelled) p
  LEFT JOIN labelled h ON h.TERMINAL_ID = p.TERMINAL_ID AND h.TX_TIME_DAYS BETWEEN p.TX_TIME_DAYS - 28 AND p.TX_TIME_DAYS - 1
  GROUP BY ALL
)
SELECT l.TX_DATETIME, l.CUSTOMER_ID, l.TERMINAL_ID, l.TX_AMOUNT, l.TX_TIME_SECONDS, l.TX_TIME_DAYS, l.TX_FRAUD_SCENARIO, l.TX_FRAUD,
       c.n AS customer_n_payments, c.mean AS customer_mean_amount, c.share AS customer_fraud_share,
       t.n AS terminal_n_payments, t.share AS terminal_fraud_share
FROM labelled l
JOIN c ON l.CUSTOMER_ID = c.CUSTOMER_ID AND l.TX_TIME_DAYS = c.TX_TIME_DAYS
JOIN t ON l.TERMINAL_ID = t.TERMINAL_ID AND l.TX_TIME_DAYS = t.TX_TIME_DAYS
"""

COMMON_PURCHASE_POINTS_SQL = """
WITH compromised AS (SELECT DISTINCT unnest([cust_1, cust_2]) AS id, day FROM compromised_customers),
hits AS (
  SELECT DISTINCT p.TERMINAL_ID, p.CUSTOMER_ID FROM payments p
  JOIN compromised c ON p.CUSTOMER_ID = c.id AND p.TX_TIME_DAYS BETWEEN c.day - 28 AND c.day - 1
),
overall AS (SELECT (SELECT count(DISTINCT CUSTOMER_ID) FROM hits) / (SELECT count(DISTINCT CUSTOMER_ID) FROM payments) AS share),
points AS (
  SELECT TERMINAL_ID, count(DISTINCT CUSTOMER_ID) AS n_customers,
         (SELECT count(*) FROM hits h WHERE h.TERMINAL_ID = p.TERMINAL_ID) AS n_compromised
  FROM payments p GROUP BY TERMINAL_ID
)
SELECT TERMINAL_ID, n_customers, n_compromised, n_compromised / n_customers AS share,
       n_compromised / n_customers / nullif(overall.share, 0) AS lift
FROM points, overall
"""
