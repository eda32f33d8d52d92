import datetime as dt

import pytest

from conftest import duck, sf_dir
from helpers import assert_same_rows, rows_of_spark
from fraudlab import schemas
from fraudlab.operators import labels as L
from fraudlab.operators import windows as W
from fraudlab.plans import labelling as P

CASES = [
    (P.label_transactions, P.LABEL_TRANSACTIONS_SQL),
    (P.label_transactions_with_copies, P.LABEL_TRANSACTIONS_WITH_COPIES_SQL),
    (P.fraud_scenario_counts, P.FRAUD_SCENARIO_COUNTS_SQL),
    (P.daily_scenario_counts, P.DAILY_SCENARIO_COUNTS_SQL),
    (P.terminal_fraud_summary, P.TERMINAL_FRAUD_SUMMARY_SQL),
    (P.customer_fraud_summary, P.CUSTOMER_FRAUD_SUMMARY_SQL),
    (P.top_fraud_terminals, P.TOP_FRAUD_TERMINALS_SQL),
    (P.fraud_amount_summary, P.FRAUD_AMOUNT_SUMMARY_SQL),
    (P.hourly_fraud_share, P.HOURLY_FRAUD_SHARE_SQL),
    (P.scenario_overlap_report, P.SCENARIO_OVERLAP_REPORT_SQL),
    (P.mark_terminal_windows, P.MARK_TERMINAL_WINDOWS_SQL),
    (P.mark_customer_windows, P.MARK_CUSTOMER_WINDOWS_SQL),
    (P.compromise_window_days, P.COMPROMISE_WINDOW_DAYS_SQL),
    (P.active_compromises_per_day, P.ACTIVE_COMPROMISES_PER_DAY_SQL),
    (P.compromise_impact, P.COMPROMISE_IMPACT_SQL),
    (P.max_payment_day, P.MAX_PAYMENT_DAY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, query, sql):
    d = sf_dir(folder)
    assert_same_rows(query(spark, d), duck(d), sql)


def _tx(spark, rows):
    return spark.createDataFrame(
        [
            (dt.datetime(2021, 12, 7) + dt.timedelta(days=day, hours=12), cust, term, amount, 43200, day)
            for cust, term, day, amount in rows
        ],
        schemas.PAYMENTS,
    )


# (customer, terminal, day, amount, scenario, amount out, copies without dedupe)
EDGE_CASES = [
    (9, 99, 1, 220.0, 0, 220.0, 1),
    (9, 99, 1, 220.5, 1, 220.5, 1),
    (9, 99, 1, 221.0, 1, 221.0, 1),
    (9, 11, 1, 10.0, 2, 10.0, 1),
    (9, 11, 28, 10.0, 2, 10.0, 1),
    (9, 11, 29, 10.0, 0, 10.0, 1),
    (9, 12, 4, 10.0, 0, 10.0, 1),
    (9, 11, 2, 300.0, 2, 300.0, 1),
    (2, 99, 2, 10.0, 0, 10.0, 1),
    (2, 99, 3, 50.0, 3, 250.0, 1),
    (2, 99, 16, 10.0, 3, 50.0, 1),
    (2, 99, 17, 10.0, 0, 10.0, 1),
    (2, 11, 4, 300.0, 3, 1500.0, 1),
    (9, 10, 6, 10.0, 2, 10.0, 2),
    (1, 10, 12, 10.0, 3, 50.0, 4),
    (9, 99, 1, None, 0, None, 1),
]


def _schedules(spark):
    ts = spark.createDataFrame([(10, 11, 1), (10, 12, 5)], schemas.TERMINAL_SCHEDULE)
    cs = spark.createDataFrame([(1, 2, 3), (1, 3, 10)], schemas.CUSTOMER_SCHEDULE)
    return ts, cs


@pytest.mark.parametrize("broadcast_limit", [10**6, 0])
def test_edge_cases(spark, broadcast_limit):
    ts, cs = _schedules(spark)
    for i, (cust, term, day, amount, scen, out, _) in enumerate(EDGE_CASES):
        tx = _tx(spark, [(cust, term, day, amount)])
        rows = L.label_transactions(tx, ts, cs, broadcast_row_limit=broadcast_limit).collect()
        assert len(rows) == 1, i
        r = rows[0]
        assert r.TX_FRAUD_SCENARIO == scen, (i, r)
        assert r.TX_FRAUD == (1 if scen else 0)
        assert r.TX_AMOUNT == out


def test_copies(spark):
    ts, cs = _schedules(spark)
    for i, (cust, term, day, amount, scen, out, copies) in enumerate(EDGE_CASES):
        tx = _tx(spark, [(cust, term, day, amount)])
        rows = L.label_transactions(tx, ts, cs, dedupe=False).collect()
        assert len(rows) == copies, i
        assert {(r.TX_FRAUD_SCENARIO, r.TX_AMOUNT) for r in rows} == {(scen, out)}


def test_repeated_payments_stay_repeated(spark):
    ts, cs = _schedules(spark)
    tx = _tx(spark, [(2, 11, 4, 300.0), (2, 11, 4, 300.0), (9, 99, 1, None)])
    assert L.label_transactions(tx, ts, cs).count() == 3


def test_expand_days_rejects_empty_window(spark):
    ts, _ = _schedules(spark)
    with pytest.raises(ValueError):
        W.expand_days(ts, "day", 0)


def test_broadcast_plan_does_not_shuffle_payments(spark):
    d = sf_dir("sf0.01")
    plan = P.label_transactions(spark, d)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "PushedFilters" in plan or "FileScan" in plan


def test_salted_join_matches_broadcast(spark):
    d = sf_dir("odd")
    from fraudlab.sources import tables as T

    tx = T.payments(spark, d)
    a = L.label_transactions(tx, T.terminal_schedule(spark, d), T.customer_schedule(spark, d))
    b = L.label_transactions(
        tx, T.terminal_schedule(spark, d), T.customer_schedule(spark, d), broadcast_row_limit=0
    )
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.count() == tx.count()


def test_approx_distinct_within_bounds(spark):
    d = sf_dir("sf0.1")
    est = {r.TERMINAL_ID: r.n_customers_est for r in P.approx_distinct_customers_per_terminal(spark, d).collect()}
    con = duck(d)
    exact = dict(con.execute("SELECT TERMINAL_ID, count(DISTINCT CUSTOMER_ID) FROM payments GROUP BY 1").fetchall())
    assert est.keys() == exact.keys()
    close = sum(1 for k in exact if abs(est[k] - exact[k]) <= max(1, 0.05 * exact[k]))
    assert close >= 0.99 * len(exact)
    assert all(abs(est[k] - exact[k]) <= max(2, 0.15 * exact[k]) for k in exact)


def test_quantiles_within_rank_error(spark):
    d = sf_dir("sf0.1")
    got = {r.TX_FRAUD_SCENARIO: r for r in P.amount_quantiles_by_scenario(spark, d).collect()}
    amounts = {}
    for r in P.label_transactions(spark, d).where("TX_AMOUNT is not null").select("TX_FRAUD_SCENARIO", "TX_AMOUNT").collect():
        amounts.setdefault(r.TX_FRAUD_SCENARIO, []).append(r.TX_AMOUNT)
    assert got.keys() == amounts.keys()
    for s, vals in amounts.items():
        vals.sort()
        n = len(vals)
        assert got[s].n == n
        for q, v in ((0.5, got[s].p50), (0.9, got[s].p90), (0.99, got[s].p99)):
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert positions and min(abs(p - q * n) for p in positions) <= 0.01 * n + 1


def test_labels_do_not_depend_on_session_settings(spark):
    d = sf_dir("odd")
    want = rows_of_spark(P.label_transactions(spark, d))
    old_tz = spark.conf.get("spark.sql.session.timeZone")
    old_ansi = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        spark.conf.set("spark.sql.ansi.enabled", "false")
        got = rows_of_spark(P.label_transactions(spark, d))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old_tz)
        spark.conf.set("spark.sql.ansi.enabled", old_ansi)
    assert got == want


def test_labels_do_not_depend_on_partitioning(spark):
    d = sf_dir("odd")
    from fraudlab.sources import tables as T

    tx = T.payments(spark, d)
    a = L.label_transactions(tx, T.terminal_schedule(spark, d), T.customer_schedule(spark, d))
    b = L.label_transactions(tx.repartition(13), T.terminal_schedule(spark, d), T.customer_schedule(spark, d))
    assert rows_of_spark(a) == rows_of_spark(b)


def test_compromise_impact_shuffle_path_matches(spark):
    from fraudlab.operators import reports as R
    from fraudlab.sources import tables as T

    d = sf_dir("odd")
    args = (T.payments(spark, d), T.terminal_schedule(spark, d), T.customer_schedule(spark, d), 28, 14)
    assert rows_of_spark(R.compromise_impact(*args)) == rows_of_spark(R.compromise_impact(*args, broadcast_row_limit=0))
