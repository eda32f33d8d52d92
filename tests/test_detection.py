"""Payment features, the fraud detector and purchase points."""

from conftest import duck, sf_dir
from helpers import assert_same_rows

from fraudlab import schemas
from fraudlab.operators import detector as D
from fraudlab.operators import history as H
from fraudlab.plans import detection
from fraudlab.sources import tables as T

LABELLED = "CUSTOMER_ID long, TERMINAL_ID long, TX_AMOUNT double, TX_TIME_DAYS int, TX_FRAUD int"


def test_features_match_sql(spark):
    assert_same_rows(detection.build_detector_features(spark, sf_dir("sf0.001")), duck(sf_dir("sf0.001")), detection.DETECTOR_FEATURES_SQL)


def test_purchase_points_match_sql(spark):
    assert_same_rows(detection.common_purchase_points(spark, sf_dir("sf0.001")), duck(sf_dir("sf0.001")), detection.COMMON_PURCHASE_POINTS_SQL)


def test_history_leaves_out_the_day_itself_and_counts_repeats(spark):
    rows = [(1, 7, 10.0, 1, 1), (1, 7, 10.0, 1, 1), (1, 8, None, 2, 0), (1, 7, 40.0, 15, 0), (1, 7, 5.0, 16, 0)]
    labelled = spark.createDataFrame(rows, LABELLED)
    totals = {side: H.daily_totals(labelled, key) for side, (key, _) in H.SIDES.items()}
    asked = spark.createDataFrame([(1, 7, 1.0, 1, 0), (1, 7, 1.0, 15, 0), (1, 7, 1.0, 17, 0), (2, 9, 1.0, 3, 0)], LABELLED)
    got = {(r.CUSTOMER_ID, r.TX_TIME_DAYS): tuple(r)[5:] for r in H.with_history(asked, totals).collect()}
    assert got == {
        (1, 1): (0, None, None, 0, None),
        (1, 15): (3, 10.0, 2 / 3, 2, 1.0),
        (1, 17): (2, 22.5, 0.0, 4, 0.5),
        (2, 3): (0, None, None, 0, None),
    }


def test_detector_beats_constant_guesses_and_repeats_itself(spark):
    cost = lambda rows: sum(D.MISS_COST * (r.TX_FRAUD > r.alert) + (r.alert > r.TX_FRAUD) for r in rows)
    rows = detection.train_fraud_detector(spark, sf_dir("sf0.01")).collect()
    frauds = sum(r.TX_FRAUD for r in rows)
    assert cost(rows) < 0.7 * min(D.MISS_COST * frauds, len(rows) - frauds)
    again = detection.train_fraud_detector(spark, sf_dir("sf0.01")).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))


def test_detector_without_frauds_or_rows(spark):
    history = ", customer_n_payments long, customer_mean_amount double, customer_fraud_share double, terminal_n_payments long, terminal_fraud_share double"
    row = spark.createDataFrame([(1, 1, None, 1, 0, 0, None, None, 0, None)], LABELLED + history)
    for known in (row, row.limit(0)):
        (scored,) = D.score_payments(D.fit_detector(known), row).collect()
        assert 0 <= scored.score <= 1


def test_thresholds_add_up(spark):
    rows = [(0.9, 1, 10.0), (0.9, 0, 1.0), (0.5, 1, None), (0.5, 1, 7.0), (0.1, 0, 3.0), (0.0, 1, 2.0)]
    got = D.compare_thresholds(spark.createDataFrame(rows, "score double, TX_FRAUD int, TX_AMOUNT double")).collect()
    assert sorted(map(tuple, got), reverse=True) == [(0.9, 2, 1, 3, 9.0), (0.5, 4, 1, 1, 2.0), (0.1, 5, 2, 1, 2.0), (0.0, 6, 2, 0, 0.0)]


def test_landed_payments_score_like_held_out_ones(spark):
    folder = sf_dir("sf0.001")
    known = {tuple(r)[:-2]: tuple(r)[-2:] for r in detection.train_fraud_detector(spark, folder).collect()}
    landed = detection.stream_score_landed_payments(spark, folder)
    assert landed.columns == ["batch_id", "line_no", *schemas.LABELLED_COLUMNS, "score", "alert"]
    both = [(known[tuple(r)[2:-2]], tuple(r)[-2:]) for r in landed.collect() if tuple(r)[2:-2] in known]
    assert both and all(a == b for a, b in both)


def test_backtest_knows_earlier_days_only(spark, scratch):
    """Spans before a cut keep their counts when all later payments are gone."""
    data, cut = sf_dir("sf0.01"), f"{scratch}/cut"
    for name in ("compromised_terminals", "compromised_customers"):
        T.read_table(spark, data, name).write.parquet(f"{cut}/{name}.parquet")
    T.payments(spark, data).where("TX_TIME_DAYS <= 84").write.parquet(f"{cut}/payments.parquet")
    whole = [tuple(r) for r in detection.backtest_fraud_detector(spark, data).collect()]
    assert [r[:2] for r in whole] == [(d, d + 27) for d in range(29, 183, 28)]
    assert [tuple(r) for r in detection.backtest_fraud_detector(spark, cut).collect()] == whole[:2]


def test_backtest_finds_frauds_once_enough_are_known(spark):
    """From day 85 on, hundreds of earlier frauds of each kind of compromise are there to learn from."""
    rows = [r for r in detection.backtest_fraud_detector(spark, sf_dir("sf0.1")).collect() if r.first_day >= 85]
    n, frauds, false_alerts, missed = (sum(r[i] for r in rows) for i in range(2, 6))
    assert frauds > 100 and (frauds - missed) / frauds - false_alerts / (n - frauds) >= 0.5
