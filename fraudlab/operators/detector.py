"""A fraud detector: a decision tree over a payment's amount and the recent history of its customer and terminal.

Measures are cut into steps, and payments that agree in all of them are counted
before the tree is grown. The tree thus sees a table that stops growing with
the history, and the same payments always give the same tree.

A missed fraud costs as much as MISS_COST false alerts. Frauds weigh that much
in training, so a payment is worth an alert from a score of 0.5 on.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MISS_COST = 10
ALERT_FROM = 0.5
PARTITIONS = 32


def steps(value: Column, width: float, last: int) -> Column:
    """The step of ``width`` that a value lies in, up to ``last``; -1 if it is missing."""
    return F.coalesce(F.greatest(F.least(F.floor(value / width), F.lit(last)), F.lit(0)), F.lit(-1)).cast("double")


#: Each measure: its value in SQL, the width of a step and the last step.
MEASURES = {
    "m_amount": ("TX_AMOUNT", 10, 60),
    "m_times_usual": ("try_divide(TX_AMOUNT, customer_mean_amount)", 0.25, 40),
    "m_customer_frauds": ("customer_fraud_share", 0.05, 20),
    "m_terminal_frauds": ("terminal_fraud_share", 0.05, 20),
    "m_terminal_payments": ("terminal_n_payments", 2, 10),
}


def measured(payments: DataFrame) -> DataFrame:
    """``payments`` with their measures."""
    return payments.withColumns({name: steps(F.expr(value), width, last) for name, (value, width, last) in MEASURES.items()})


def fit_detector(known: DataFrame, miss_cost: int = MISS_COST) -> PipelineModel:
    """Grow the tree on labelled payments with their history.

    One ordinary and one fraudulent payment without any measures are added, so
    that the tree exists even if ``known`` lacks either kind.
    """
    counted = measured(known).select(F.col("TX_FRAUD").cast("double").alias("label"), *MEASURES)
    prior = known.sparkSession.range(2).select(F.col("id").cast("double").alias("label"), *(F.lit(-1.0).alias(c) for c in MEASURES))
    cost = F.when(F.col("label") == 1, F.lit(float(miss_cost))).otherwise(F.lit(1.0))
    rows = counted.unionByName(prior).groupBy("label", *MEASURES).count().withColumn("weight", F.col("count") * cost)
    settled = rows.repartition(PARTITIONS, *MEASURES).sortWithinPartitions(*MEASURES, "label")
    assembler = VectorAssembler(inputCols=list(MEASURES), outputCol="measures")
    tree = DecisionTreeClassifier(featuresCol="measures", weightCol="weight", maxDepth=8, maxBins=64, minWeightFractionPerNode=0.0005, seed=1)
    tree.setThresholds([1 - ALERT_FROM, ALERT_FROM])
    return PipelineModel([assembler, tree.fit(assembler.transform(settled))])


def score_payments(model: PipelineModel, payments: DataFrame) -> DataFrame:
    """``payments``, which carry their history, with score (0 to 1) and alert (1 from the model's threshold on)."""
    scored = model.transform(measured(payments)).withColumn("score", vector_to_array("probability")[1])
    alert = (F.col("score") >= model.stages[-1].getThresholds()[1]).cast("int")
    return scored.select(*payments.columns, "score", alert.alias("alert"))


def fit_calibration(scored: DataFrame) -> IsotonicRegressionModel:
    """The share of frauds as a function of the score that never falls, fitted on ``scored`` payments.

    Payments with equal scores are counted first, so the fit sees one row per
    distinct score. One payment that is half a fraud is added, so that the
    function exists even without any payments.
    """
    prior = scored.sparkSession.range(1).select(F.lit(0.5).alias("score"), F.lit(0.5).alias("TX_FRAUD"))
    counted = scored.select("score", F.col("TX_FRAUD").cast("double").alias("TX_FRAUD")).unionByName(prior)
    shares = counted.groupBy("score").agg(F.avg("TX_FRAUD").alias("share"), F.count(F.lit(1)).cast("double").alias("weight"))
    return IsotonicRegression(featuresCol="score", labelCol="share", weightCol="weight", predictionCol="probability").fit(shares)


def compare_thresholds(scored: DataFrame) -> DataFrame:
    """Alerts, false alerts and missed frauds for every distinct score taken as the threshold.

    The running sums go over one row per distinct score; a tree has no more of
    them than leaves.
    """
    fraud = F.col("TX_FRAUD") == 1
    by_score = scored.groupBy(F.col("score").alias("threshold")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(~fraud).alias("ordinary"), F.count_if(fraud).alias("frauds"),
        F.coalesce(F.sum(F.when(fraud, F.col("TX_AMOUNT"))), F.lit(0.0)).alias("amount"),
    )
    order = Window.orderBy(F.desc("threshold"))
    alerted, missed = order.rowsBetween(Window.unboundedPreceding, 0), order.rowsBetween(1, Window.unboundedFollowing)
    return by_score.select(
        "threshold",
        F.sum("n").over(alerted).alias("n_alerts"),
        F.sum("ordinary").over(alerted).alias("false_alerts"),
        F.coalesce(F.sum("frauds").over(missed), F.lit(0)).alias("missed_frauds"),
        F.coalesce(F.sum("amount").over(missed), F.lit(0.0)).alias("missed_amount"),
    )
