"""Copied and tested cards, compromise periods and rings, against SQL and plain Python."""

import datetime as dt
import random
from collections import Counter

import pytest

from conftest import duck, sf_dir
from fraudlab import schemas
from fraudlab.operators import cards, graph, periods, sliding
from fraudlab.plans import investigation, labelling
from fraudlab.sources import tables as T
from helpers import assert_same_rows

START = dt.datetime.combine(schemas.START_DATE, dt.time())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", ["impossible_travel", "card_testing_bursts", "compromise_periods"])
def test_jobs_match_sql(spark, folder, job):
    sql = getattr(investigation, f"{job.upper()}_SQL")
    assert_same_rows(getattr(investigation, job)(spark, sf_dir(folder)), duck(sf_dir(folder)), sql)


def paid(spark, rows):
    """Payments from (customer, terminal, amount, day, second)."""
    full = [(START + dt.timedelta(days=d, seconds=s), c, t, a, s, d) for c, t, a, d, s in rows]
    return spark.createDataFrame(full, schemas.PAYMENTS)


def test_travel_ties_and_block_ends(spark):
    places = spark.createDataFrame([(1, 0.0, 0.0), (2, 100.0, 0.0), (2, 100.0, 0.0), (3, None, 5.0), (4, float("nan"), 1.0)], schemas.TERMINALS)
    rows = [(7, 1, 5.0, 1, 3599), (7, 2, 5.0, 1, 3601), (7, 2, 5.0, 1, 3601), (7, 3, 1.0, 1, 3602), (7, 1, 1.0, 1, 7201), (7, 2, 1.0, 1, 7201), (7, 2, 9.0, 3, 10), (8, 1, 1.0, 1, 5)]
    for limit in (2_000_000, 0):
        got = sorted((r[0], r[2], *r[4:]) for r in cards.impossible_travel(paid(spark, rows), places, limit=limit).collect())
        # At 7201 exactly 100 units an hour were enough to come from terminal 2, but not to be in two places at once.
        assert got == [(7, 2, 1, 100.0, 0), (7, 2, 1, 100.0, 2)]


def test_one_card_with_all_payments(spark):
    """Invented payments of a single customer, in no order, against a plain scan."""
    rng = random.Random(3)
    rows = [(1, rng.randrange(1, 40), float(rng.randrange(40)), rng.randrange(1, 12), rng.randrange(1, 86400, 97)) for _ in range(3000)]
    where = {t: (rng.uniform(0, 90), rng.uniform(0, 90)) for t in range(1, 40)}
    visits = sorted({(d * 86400 + s, t) for _, t, _, d, s in rows})
    fast = Counter()
    for (a, x), (b, y) in zip(visits, visits[1:]):
        distance = ((where[x][0] - where[y][0]) ** 2 + (where[x][1] - where[y][1]) ** 2) ** 0.5
        fast[b, y, a, x] += distance * 3600 > 100 * (b - a)
    places = spark.createDataFrame([(t, *xy) for t, xy in where.items()], schemas.TERMINALS)
    got = cards.impossible_travel(paid(spark, rows), places).collect()
    seconds = lambda t: int((t - START).total_seconds())
    assert Counter((seconds(r.TX_DATETIME), r.TERMINAL_ID, seconds(r.previous_datetime), r.previous_terminal_id) for r in got) == +fast

    small = sorted({(d * 86400 + s, t, a) for _, t, a, d, s in rows if a < 20})
    runs = [[small[0]]]
    for row in small[1:]:
        runs[-1].append(row) if row[0] - runs[-1][-1][0] < 3600 else runs.append([row])
    want = sorted((r[0][0], r[-1][0], len(r), len({t for _, t, _ in r}), sum(a for *_, a in r)) for r in runs if len(r) >= 3)
    assert want == sorted((seconds(r[1]), seconds(r[2]), *r[3:]) for r in cards.card_testing_bursts(paid(spark, rows)).collect())


def test_bursts_end_at_a_full_gap(spark):
    rows = [(1, 5, 1.0, 1, 86399), (1, 5, 1.0, 2, 10), (1, 6, 19.99, 2, 3609), (1, 6, 1.0, 2, 7209), (1, 6, float("nan"), 2, 7210), (1, 6, None, 2, 7211), (1, 6, 20.0, 2, 7212)]
    (burst,) = cards.card_testing_bursts(paid(spark, rows)).collect()
    assert tuple(burst)[3:] == (3, 2, 21.99)


def test_periods_many_or_few(spark):
    folder = sf_dir("odd")
    args = T.payments(spark, folder), T.terminal_schedule(spark, folder), T.customer_schedule(spark, folder)
    assert_same_rows(periods.compromise_periods(*args, limit=0), duck(folder), investigation.COMPROMISE_PERIODS_SQL)
    flagged = labelling.mark_terminal_windows(spark, folder).where("compr_term = 1").count()
    assert flagged == investigation.compromise_periods(spark, folder).where("kind = 'terminal'").selectExpr("sum(n_payments)").first()[0]


def test_windows_that_touch_form_one_period(spark):
    starts = spark.createDataFrame([(1, 1), (1, 1), (1, 15), (1, 30), (2, 2**31 - 3)], "entity_id long, start_day int")
    got = sorted(map(tuple, periods.merged_periods(starts, 14).collect()))
    assert got == [(1, 1, 28, 2), (1, 30, 43, 1), (2, 2**31 - 3, 2**31 - 1, 1)]


def groups(edges):
    """Components by union-find: node to least node."""
    parent = {x: x for e in edges for x in e}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {x: find(x) for x in parent}


def test_components(spark):
    rng = random.Random(5)
    chain = [(i, i + 1) for i in range(200)]
    star = [(1000, 1000 + i) for i in range(300)]
    other = [(rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(180)]
    edges = [*chain, *star, *other, (5000, 5000)]
    rng.shuffle(edges)
    got = graph.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(got) == len(groups(edges)) and dict(map(tuple, got)) == groups(edges)
    assert graph.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_rings(spark):
    folder = sf_dir("sf0.01")
    known = {r.TERMINAL_ID for r in T.terminal_profiles(spark, folder).where("x_terminal_id is not null and y_terminal_id is not null").collect()}
    frauds = [r for r in labelling.label_transactions(spark, folder).where("TX_FRAUD = 1").collect() if r.TERMINAL_ID in known]
    rings = groups([((0, r.CUSTOMER_ID), (1, r.TERMINAL_ID)) for r in frauds])
    sizes = Counter((root, kind) for (kind, _), root in rings.items())
    want = {(("customer", "terminal")[k], i, root[1], sizes[root, 0], sizes[root, 1]) for (k, i), root in rings.items()}
    got = investigation.compromise_rings(spark, folder).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_rolling_customers_take_more_tasks_for_more_days(spark, monkeypatch):
    rows = [(t, c, day) for t in range(40) for c, day in ((1, 1), (2, 1), (1, 5), (3, 40))]
    daily = sliding.daily_customers(spark.createDataFrame(rows, "TERMINAL_ID long, CUSTOMER_ID long, TX_TIME_DAYS int"))
    monkeypatch.setattr(sliding, "DAYS_PER_TASK", 20)
    found = sliding.rolling_customers(daily)
    assert found.rdd.getNumPartitions() >= 40
    got = {(r.day, r.n_payments, r.n_customers_est) for r in found.where("TERMINAL_ID = 3").collect()}
    assert got == {*((d, 2, 2) for d in range(1, 5)), *((d, 3, 2) for d in range(5, 29)), *((d, 1, 1) for d in range(29, 33)), (40, 1, 1)}
