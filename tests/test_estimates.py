"""Sketches, samples and probabilities, held against exact figures within the errors they state."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from fraudlab import schemas
from fraudlab.operators import sliding
from fraudlab.operators.sampling import balanced_sample
from fraudlab.plans import detection, investigation, labelling
from fraudlab.sources import tables as T


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_customers_of_the_last_28_days(spark, folder):
    payments = T.payments(spark, sf_dir(folder)).select("TERMINAL_ID", "TX_TIME_DAYS", "CUSTOMER_ID").collect()
    last, rows, customers = max(p.TX_TIME_DAYS for p in payments), Counter(), defaultdict(set)
    for t, d, c in payments:
        for day in range(d, min(d + 27, last) + 1):
            rows[t, day] += 1
            customers[t, day].add(c)
    got = {(r.TERMINAL_ID, r.day): r for r in investigation.rolling_terminal_customers(spark, sf_dir(folder)).collect()}
    assert {k: r.n_payments for k, r in got.items()} == rows
    off = [abs(r.n_customers_est - len(customers[k])) / max(len(customers[k]), 20) for k, r in got.items()]
    assert sum(x <= 0.05 for x in off) >= 0.99 * len(off) and max(off) <= 0.1


def test_drift_against_exact_distances(spark):
    amounts = defaultdict(list)
    for r in T.payments(spark, sf_dir("sf0.1")).where("TX_AMOUNT is not null and not isnan(TX_AMOUNT)").collect():
        amounts[r.TX_TIME_DAYS].append(r.TX_AMOUNT)
    got = investigation.amount_drift(spark, sf_dir("sf0.1")).collect()
    assert {r.TX_TIME_DAYS for r in got} == set(amounts)
    for r in got[::9]:
        now, before = amounts[r.TX_TIME_DAYS], [a for d in range(r.TX_TIME_DAYS - 28, r.TX_TIME_DAYS) for a in amounts.get(d, [])]
        assert (r.n_payments, r.n_before) == (len(now), len(before))
        steps = Counter({a: n / len(now) for a, n in Counter(now).items()})
        steps.subtract({a: n / len(before) for a, n in Counter(before).items()})
        gap = most = 0.0
        for a in sorted(steps):
            gap += steps[a]
            most = max(most, abs(gap))
        assert (r.distance is None) if not before else abs(r.distance - most) <= 0.01


def test_drift_of_equal_and_separate_days(spark):
    rows = [(d, float(a)) for d, amounts in {1: (5, 5, 7), 2: (5, 7, 5), 3: (90, 90), 60: (1,)}.items() for a in amounts]
    got = sliding.amount_drift(sliding.daily_amounts(spark.createDataFrame([*rows, (3, None), (4, float("nan"))], "TX_TIME_DAYS int, TX_AMOUNT double")))
    assert sorted(map(tuple, got.collect())) == [(1, 3, 0, None), (2, 3, 3, 0.0), (3, 2, 6, 1.0), (60, 1, 0, None)]


def test_sample_has_exact_sizes_and_repeats_itself(spark):
    folder, size = sf_dir("sf0.01"), 300
    labelled = labelling.label_transactions(spark, folder)
    totals = {r[0]: r[1] for r in labelled.groupBy("TX_FRAUD_SCENARIO").count().collect()}
    sample = detection.balanced_training_sample(spark, folder, size=size).collect()
    assert Counter(r.TX_FRAUD_SCENARIO for r in sample) == {k: min(n, size) for k, n in totals.items()}
    assert abs(sum(r.weight for r in sample) - sum(totals.values())) < 1e-6
    rows = Counter(tuple(r)[:-1] for r in sample)
    assert not rows - Counter(map(tuple, labelled.collect()))
    moved = balanced_sample(labelled.repartition(7).orderBy("TX_AMOUNT"), "TX_FRAUD_SCENARIO", 42, size)
    again, other = (Counter(tuple(r)[:-1] for r in balanced_sample(labelled.repartition(7), "TX_FRAUD_SCENARIO", s, size).collect()) for s in (1, 2))
    assert again != other and moved.count() == len(sample)
    assert Counter(tuple(r)[:-1] for r in balanced_sample(labelled, "TX_FRAUD_SCENARIO", 1, size).collect()) == again


def test_sample_of_one_large_group_of_equal_rows(spark):
    rows = spark.range(6000).select(F.when(F.col("id") < 3000, -1).otherwise(F.col("id")).alias("v"), F.lit("a").alias("kind"))
    sample = balanced_sample(rows, "kind", 7, 1000).collect()
    assert len(sample) == 1000 and 400 < sum(r.v == -1 for r in sample) < 600 and {r.weight for r in sample} == {6.0}
    assert balanced_sample(rows.limit(0), "kind", 7, 10).count() == 0


def test_probabilities_follow_scores_and_beat_them(spark):
    rows = detection.calibrated_scores(spark, sf_dir("sf0.1")).collect()
    assert len(rows) == T.payments(spark, sf_dir("sf0.1")).where("TX_TIME_DAYS >= 128").count()
    by_score = sorted({(r.score, r.probability) for r in rows})
    assert len({s for s, _ in by_score}) == len(by_score)
    assert all(a[1] <= b[1] for a, b in zip(by_score, by_score[1:])) and 0 <= by_score[0][1] <= by_score[-1][1] <= 1
    earlier = labelling.label_transactions(spark, sf_dir("sf0.1")).where("TX_TIME_DAYS < 128").agg(F.avg("TX_FRAUD")).first()[0]
    error = lambda guess: sum((guess(r) - r.TX_FRAUD) ** 2 for r in rows)
    assert error(lambda r: r.probability) < min(error(lambda r: earlier), error(lambda r: r.score))
    for lo, hi in ((0, 0.05), (0.05, 0.5), (0.5, 1.01)):
        band = [r for r in rows if lo <= r.probability < hi]
        if len(band) > 1000:
            assert abs(sum(r.probability - r.TX_FRAUD for r in band)) < 0.1 * len(band)
