import random

import pytest

from conftest import duck, sf_dir
from helpers import assert_same_rows
from fraudlab import schemas
from fraudlab.operators import nearest
from fraudlab.operators import spatial as S
from fraudlab.plans import profiles as P

CASES = [
    (P.terminal_customer_pairs, P.TERMINAL_CUSTOMER_PAIRS_SQL),
    (P.attach_available_terminals, P.ATTACH_AVAILABLE_TERMINALS_SQL),
    (P.terminal_catchment, P.TERMINAL_CATCHMENT_SQL),
    (P.customers_without_nearby_terminal, P.CUSTOMERS_WITHOUT_NEARBY_TERMINAL_SQL),
    (P.customer_terminal_usage, P.CUSTOMER_TERMINAL_USAGE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, query, sql):
    d = sf_dir(folder)
    assert_same_rows(query(spark, d), duck(d), sql)


def _fixture(spark):
    terminals = spark.createDataFrame(
        [(0, 3.0, 4.0), (1, 3.0, 3.9), (2, 0.0, 0.0), (3, 49.0, 49.0), (4, 54.9, 50.0), (5, 55.0, 50.0),
         (8589934599, 50.0, 46.0), (6, None, None)],
        schemas.TERMINALS,
    )
    customers = spark.createDataFrame(
        [(0, 0.0, 0.0, 10.0, 5.0, 1.0), (1, 50.0, 50.0, 10.0, 5.0, 1.0), (2, 99.0, 99.0, 10.0, 5.0, 1.0),
         (3, None, None, 10.0, 5.0, 1.0), (-4, -3.0, -3.9, 10.0, 5.0, 1.0)],
        schemas.CUSTOMERS,
    )
    return customers, terminals


@pytest.mark.parametrize("per_task", [50_000, 2, 1])
def test_radius_edges(spark, per_task):
    customers, terminals = _fixture(spark)
    pairs = S.radius_join(customers, terminals, per_task=per_task)
    got = sorted((r.CUSTOMER_ID, r.TERMINAL_ID) for r in pairs.collect())
    assert got == [(-4, 2), (0, 1), (0, 2), (1, 3), (1, 4), (1, 8589934599)]


def test_available_lists(spark):
    customers, terminals = _fixture(spark)
    got = {r.CUSTOMER_ID: r.available_terminals for r in S.available_terminals(customers, terminals).collect()}
    assert got == {0: [1, 2], 1: [3, 4, 8589934599], 2: [], 3: [], -4: [2]}


def test_plan_has_no_nested_loop(spark):
    d = sf_dir("sf0.01")
    plan = P.terminal_customer_pairs(spark, d)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan


def test_crowded_cells_match_brute_force(spark):
    import random

    rnd = random.Random(5)
    # Made-up points: most of both sides crowd into one cell.
    terms = [(i, 50 + rnd.random() * 4, 50 + rnd.random() * 4) for i in range(300)]
    terms += [(1000 + i, rnd.random() * 100, rnd.random() * 100) for i in range(100)]
    custs = [(i, 50 + rnd.random() * 4, 50 + rnd.random() * 4, 10.0, 5.0, 1.0) for i in range(200)]
    custs += [(1000 + i, rnd.random() * 100, rnd.random() * 100, 10.0, 5.0, 1.0) for i in range(100)]
    t = spark.createDataFrame(terms, schemas.TERMINALS)
    c = spark.createDataFrame(custs, schemas.CUSTOMERS)
    want = sorted(
        (ci, ti) for ci, cx, cy, *_ in custs for ti, tx, ty in terms if (cx - tx) * (cx - tx) + (cy - ty) * (cy - ty) < 25
    )
    got = sorted((r.CUSTOMER_ID, r.TERMINAL_ID) for r in S.radius_join(c, t, per_task=7).collect())
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_nearest_terminals_match_all_pairs(spark, folder):
    assert_same_rows(P.nearest_terminals(spark, sf_dir(folder)), duck(sf_dir(folder)), P.NEAREST_TERMINALS_SQL)


@pytest.mark.parametrize("n, k, limit", [(400, 7, 2_000_000), (400, 7, 0), (4, 7, 2_000_000), (1, 1, 2_000_000), (0, 3, 2_000_000)])
def test_nearest_of_crowded_and_remote_places(spark, n, k, limit):
    """Half of the terminals in one spot, some customers very far from all; fewer terminals than asked for."""
    rng = random.Random(n)
    at = lambda i, spread: (round(rng.gauss(0, 0.01), 3), 5.0) if i % 2 else (rng.uniform(-spread, spread), rng.uniform(-spread, spread))
    places, homes = [(i, *at(i, 50)) for i in range(n)], [(i, *at(i, 3000)) for i in range(60)]
    customers = spark.createDataFrame([(*h, 1.0, 1.0, 1.0) for h in homes], schemas.CUSTOMERS)
    got = {(r[0], r[1]): r[2] for r in nearest.nearest_terminals(customers, spark.createDataFrame(places, schemas.TERMINALS), k, limit).collect()}
    want = {}
    for c, x, y in homes:
        order = sorted(((x - u) * (x - u) + (y - v) * (y - v), t) for t, u, v in places)[:k]
        want |= {(c, i + 1): t for i, (_, t) in enumerate(order)}
    assert got == want
