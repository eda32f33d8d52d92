import pytest

from conftest import duck, sf_dir
from helpers import assert_same_rows
from fraudlab.operators import rows as R
from fraudlab.plans import quality as P

CASES = [
    (P.validate_payments, P.VALIDATE_PAYMENTS_SQL),
    (P.orphan_payments, P.ORPHAN_PAYMENTS_SQL),
    (P.duplicate_payments, P.DUPLICATE_PAYMENTS_SQL),
    (P.dedupe_payments, P.DEDUPE_PAYMENTS_SQL),
    (P.validate_profiles, P.VALIDATE_PROFILES_SQL),
    (P.validate_schedules, P.VALIDATE_SCHEDULES_SQL),
    (P.customer_day_counts, P.CUSTOMER_DAY_COUNTS_SQL),
    (P.terminal_day_load, P.TERMINAL_DAY_LOAD_SQL),
    (P.customer_activity_vs_profile, P.CUSTOMER_ACTIVITY_VS_PROFILE_SQL),
    (P.assign_payment_ids, P.ASSIGN_PAYMENT_IDS_SQL),
    (P.repair_payment_timestamps, P.REPAIR_PAYMENT_TIMESTAMPS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, query, sql):
    d = sf_dir(folder)
    assert_same_rows(query(spark, d), duck(d), sql)


def test_repeat_rows(spark):
    df = spark.createDataFrame([(1, 2), (2, 0), (3, 1)], "day int, count int")
    got = sorted((r.day, r.seq) for r in R.repeat_rows(df, "count").collect())
    assert got == [(1, 0), (1, 1), (3, 0)]


def test_global_row_number_is_dense_and_ordered(spark):
    df = spark.range(0, 5000).selectExpr("(id * 7919) % 5000 as k")
    rows = R.global_row_number(df, ["k"], "rn", num_partitions=7).collect()
    assert sorted((r.k, r.rn) for r in rows) == [(k, k + 1) for k in range(5000)]


def test_number_copies_numbers_large_copy_groups(spark):
    df = spark.createDataFrame([(1,)] * 10 + [(0,)] * 2 + [(5,)], "v int")
    rows = sorted((r.n, r.v) for r in R.number_copies(df, ["v"], "n").collect())
    assert [n for n, _ in rows] == list(range(1, 14))
    assert [v for _, v in rows] == [0, 0] + [1] * 10 + [5]
