import datetime as dt
import math

from pyspark.sql import functions as F

from fraudlab import schemas
from fraudlab.functions import draws as D
from fraudlab.functions import rules as RU
from fraudlab.operators import rows as R
from fraudlab.operators import synth as S
from fraudlab.operators import windows as W


def test_event_timestamp_has_no_overflow(spark):
    df = spark.createDataFrame([(1, 43200), (1, 1), (2, 86399), (24856, 43200), (182000, 43200)], "d int, s int")
    got = [r.ts for r in df.select(RU.event_timestamp("d", "s").alias("ts")).collect()]
    assert got == [
        dt.datetime(2021, 12, 8, 12, 0, 0),
        dt.datetime(2021, 12, 8, 0, 0, 1),
        dt.datetime(2021, 12, 9, 23, 59, 59),
        dt.datetime(2089, 12, 26, 12, 0, 0),
        dt.datetime(2520, 3, 26, 12, 0, 0),
    ]


def test_within_day_is_strict(spark):
    df = spark.createDataFrame([(0,), (1,), (86399,), (86400,)], "s int")
    assert [r.s for r in RU.filter_within_day(df, "s").collect()] == [1, 86399]


def test_round_to_int_is_half_even(spark):
    df = spark.createDataFrame([(0.5,), (1.5,), (2.5,), (-0.5,), (2.4,)], "v double")
    got = [r.r for r in df.select(D.round_to_int("v").alias("r")).collect()]
    assert got == [0, 2, 2, 0, 2]


def test_amount_fallback_and_terminal_pick(spark):
    base = spark.range(20000).select(
        F.col("id").alias("k"), F.lit(50.0).alias("mean"), F.lit(25.0).alias("std"),
        F.array(F.lit(11), F.lit(22), F.lit(33)).cast("array<bigint>").alias("terms"),
    )
    out = S.pick_from_array(S.draw_amount(base, ["k"], "mean", "std", 9), ["k"], "terms", 9).collect()
    assert all(r.TX_AMOUNT > 0 for r in out)
    assert {r.TERMINAL_ID for r in out} == {11, 22, 33}
    share = sum(1 for r in out if r.TERMINAL_ID == 22) / len(out)
    assert abs(share - 1 / 3) < 5 * math.sqrt(2 / 9 / len(out))
    mean = sum(r.TX_AMOUNT for r in out) / len(out)
    assert abs(mean / 50 - 1.027) < 0.02


def test_normal_moments(spark):
    df = D.normal_column(spark.range(100000).withColumn("m", F.lit(3.0)).withColumn("s", F.lit(2.0)), ["id"], "m", "s", 4, "z")
    r = df.agg(F.avg("z").alias("a"), F.stddev("z").alias("sd")).first()
    assert abs(r.a - 3.0) < 5 * 2 / math.sqrt(100000)
    assert abs(r.sd - 2.0) < 0.03


def test_uniform_columns_are_independent_streams(spark):
    df = D.uniform_columns(spark.range(50000), ["id"], ["a", "b"], 1)
    r = df.agg(F.corr("a", "b").alias("c"), F.min("a").alias("lo"), F.max("a").alias("hi")).first()
    assert abs(r.c) < 5 / math.sqrt(50000) and 0 < r.lo and r.hi < 1


def test_distinct_pair_and_index(spark):
    df = spark.createDataFrame([(0.1, 0.5), (0.4, 0.5), (0.9, 0.99)], "u1 double, u2 double")
    i = D.uniform_index("u1", 3)
    j = D.distinct_pair(i, D.uniform_index("u2", 3), 3)
    got = [(r.i, r.j) for r in df.select(i.alias("i"), j.alias("j")).collect()]
    assert got == [(0, 1), (1, 2), (2, 0)]


def test_zip_join_and_lookup(spark):
    left = spark.createDataFrame([(30,), (10,), (20,)], "a int")
    right = spark.createDataFrame([("z",), ("x",), ("y",)], "b string")
    got = sorted((r.id, r.a, r.b) for r in R.zip_join([left, right], [["a"], ["b"]]).collect())
    assert got == [(1, 10, "x"), (2, 20, "y"), (3, 30, "z")]
    dim = spark.createDataFrame([(300,), (100,), (200,), (100,)], "ID long")
    pos = spark.createDataFrame([(0,), (2,), (5,)], "p long")
    looked = sorted((r.p, r.ID) for r in R.lookup_by_ordinal(pos, "p", dim, "ID").collect())
    assert looked == [(0, 100), (2, 300), (5, None)]


def test_surrogate_key_dense_from_zero(spark):
    df = spark.createDataFrame([(5,), (3,), (9,)], "v int")
    got = sorted((r.v, r.k) for r in R.surrogate_key(df, "k", ["v"]).collect())
    assert got == [(3, 0), (5, 1), (9, 2)]
    assert R.surrogate_key(df, "k").select("k").distinct().count() == 3


def test_conform_columns(spark):
    df = spark.createDataFrame([(1, "7", 2.5)], "c int, t string, a double")
    out = R.conform_columns(
        df, schemas.PAYMENTS,
        {"CUSTOMER_ID": "c", "TERMINAL_ID": "t", "TX_AMOUNT": "a", "TX_TIME_SECONDS": 43200, "TX_TIME_DAYS": 1,
         "TX_DATETIME": RU.event_timestamp(F.lit(1), F.lit(43200))},
    )
    assert [(f.name, f.dataType) for f in out.schema] == [(f.name, f.dataType) for f in schemas.PAYMENTS]
    assert out.first().TERMINAL_ID == 7


def test_row_counts(spark):
    df = spark.createDataFrame([(1,), (1,), (2,)], "k int")
    assert R.row_counts(df).first()["count"] == 3
    assert sorted((r.k, r["count"]) for r in R.row_counts(df, ["k"]).collect()) == [(1, 2), (2, 1)]


def test_unpivot_and_expand(spark):
    sched = spark.createDataFrame([(10, 11, 1), (10, None, 5)], schemas.TERMINAL_SCHEDULE)
    rows = W.unpivot_pair(sched, ["ter_1", "ter_2"], "e").collect()
    assert sorted((r.e if r.e is not None else -1, r.day) for r in rows) == [(-1, 5), (10, 1), (10, 5), (11, 1)]
    days = W.window_days(sched, "ter_1", "ter_2", 3).collect()
    assert sorted((r.entity_id, r.day) for r in days) == [(10, 1), (10, 2), (10, 3), (10, 5), (10, 6), (10, 7), (11, 1), (11, 2), (11, 3)]


def test_schedule_from_day_count(spark):
    ids = spark.createDataFrame([(1,), (2,), (3,)], "TERMINAL_ID long")
    rows = S.terminal_schedule(ids, 10, 1).collect()
    assert sorted(r.day for r in rows) == list(range(1, 11))
    assert all(r.ter_1 != r.ter_2 for r in rows)


def test_schedule_needs_two_entities(spark):
    import pytest

    ids = spark.createDataFrame([(1,)], "TERMINAL_ID long")
    with pytest.raises(Exception, match="at least two"):
        S.terminal_schedule(ids, 3, 1).collect()


def test_generate_rejects_bad_day_range(spark):
    import pytest

    df = spark.createDataFrame([], "CUSTOMER_ID long, mean_nb_tx_per_day double, mean_amount double, std_amount double, available_terminals array<long>")
    with pytest.raises(ValueError):
        S.generate_transactions(df, 10, 1, first_day=5, last_day=3)
    with pytest.raises(ValueError):
        S.generate_transactions(df, 10, 1, first_day=1, last_day=11)


def test_event_timestamp_out_of_range_is_null(spark):
    df = spark.createDataFrame([(2147483647, 5), (-2147483648, 5)], "d int, s int")
    assert [r.ts for r in df.select(RU.event_timestamp("d", "s").alias("ts")).collect()] == [None, None]


def test_windows_near_the_end_of_the_day_range(spark):
    sched = spark.createDataFrame([(10, None, 2147483646)], schemas.TERMINAL_SCHEDULE)
    days = sorted(r.day for r in W.window_days(sched, "ter_1", "ter_2", 28).collect())
    assert days == [2147483646, 2147483647]
