import math

import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from helpers import rows_of_spark
from fraudlab import schemas
from fraudlab.functions import draws as D
from fraudlab.operators import labels as L
from fraudlab.operators import spatial as SP
from fraudlab.operators import synth as S
from fraudlab.plans import generation as G
from fraudlab.sources import csvtext
from fraudlab.sources import tables as T


def _within(value, expected, se, k=5.0):
    assert abs(value - expected) <= k * se, (value, expected, se)


def _same(a, b):
    assert rows_of_spark(a) == rows_of_spark(b)


def test_terminal_profiles_laws(spark):
    d = sf_dir("sf0.1")
    src = T.terminal_profiles(spark, d)
    out = G.generate_terminal_profiles(spark, d)
    rows = out.collect()
    n = src.select("TERMINAL_ID").distinct().count()
    assert len(rows) == n == len({r.TERMINAL_ID for r in rows})
    for axis in ("x_terminal_id", "y_terminal_id"):
        vals = [r[axis] for r in rows]
        assert all(v is not None and 0 <= v < 100 for v in vals)
        _within(sum(vals) / n, 50.0, 100 / math.sqrt(12 * n))
        for strip in range(10):
            share = sum(1 for v in vals if strip * 10 <= v < (strip + 1) * 10) / n
            _within(share, 0.1, math.sqrt(0.09 / n))
    _same(out, S.terminal_profiles(src.repartition(5), 42))
    other = S.terminal_profiles(src, 43).collect()
    assert {r.TERMINAL_ID: r.x_terminal_id for r in other} != {r.TERMINAL_ID: r.x_terminal_id for r in rows}


def test_customer_profiles_laws(spark):
    d = sf_dir("sf0.1")
    rows = G.generate_customer_profiles(spark, d).collect()
    n = len(rows)
    assert n == T.customer_profiles(spark, d).select("CUSTOMER_ID").distinct().count()
    assert all(r.std_amount == r.mean_amount / 2 for r in rows)
    for col, lo, hi in (("x_customer_id", 0, 100), ("mean_amount", 5, 100), ("mean_nb_tx_per_day", 0, 4)):
        vals = [r[col] for r in rows]
        assert all(lo <= v < hi for v in vals)
        _within(sum(vals) / n, (lo + hi) / 2, (hi - lo) / math.sqrt(12 * n))


def test_generated_neighbour_lists(spark):
    d = sf_dir("sf0.1")
    customers = G.generate_profiles(spark, d)
    terminals = G.generate_terminal_profiles(spark, d)
    _same(customers, SP.available_terminals(G.generate_customer_profiles(spark, d), terminals))
    lengths = [len(r.available_terminals) for r in customers.collect()]
    n_t, r, side = terminals.count(), 5.0, 100.0
    expected = n_t / side**2 * (math.pi * r * r - 8 * r**3 / (3 * side) + r**4 / (2 * side**2))
    mean = sum(lengths) / len(lengths)
    var = sum((x - mean) ** 2 for x in lengths) / (len(lengths) - 1)
    _within(mean, expected, math.sqrt(var / len(lengths)))


def test_poisson_moments(spark):
    df = spark.range(200_000).withColumn("rate", F.lit(3.5))
    df = D.poisson_column(df, ["id"], "rate", 7, "k")
    m = df.agg(F.avg("k").alias("m"), F.var_samp("k").alias("v")).first()
    _within(m["m"], 3.5, math.sqrt(3.5 / 200_000))
    assert abs(m["v"] - 3.5) < 0.1
    heavy = D.poisson_column(spark.range(50_000).withColumn("rate", F.lit(40.0)), ["id"], "rate", 7, "k")
    _within(heavy.agg(F.avg("k")).first()[0], 40.0, math.sqrt(40 / 50_000))
    zero = D.poisson_column(spark.range(100).withColumn("rate", F.lit(0.0)), ["id"], "rate", 7, "k")
    assert zero.where("k != 0").count() == 0


def test_daily_counts(spark):
    d = sf_dir("sf0.01")
    counts = G.daily_counts(spark, d)
    prof = T.customer_profiles(spark, d).where("mean_nb_tx_per_day is not null").dropDuplicates(["CUSTOMER_ID"])
    assert counts.count() == prof.count() * 182
    assert counts.select("CUSTOMER_ID", "TX_TIME_DAYS").distinct().count() == counts.count()
    per = counts.groupBy("CUSTOMER_ID").agg(F.avg("n_tx").alias("m")).join(prof, "CUSTOMER_ID").collect()
    for r in per:
        rate = r.mean_nb_tx_per_day
        if rate == 0:
            assert r.m == 0
        else:
            _within(r.m, rate, math.sqrt(rate / 182), k=6)
    _same(counts, S.daily_counts(prof.repartition(3), 182, 42))


@pytest.fixture(scope="module")
def generated(spark):
    d = sf_dir("sf0.01")
    custs = SP.available_terminals(T.customer_profiles(spark, d), T.terminal_profiles(spark, d))
    return custs, S.generate_transactions(custs, 182, 42)


def test_transaction_laws(spark, generated):
    custs, tx = generated
    lists = custs.select("CUSTOMER_ID", "available_terminals")
    j = tx.join(lists, "CUSTOMER_ID")
    assert j.count() == tx.count() > 0
    bad = j.where(
        ~F.array_contains("available_terminals", F.col("TERMINAL_ID"))
        | (F.col("TX_TIME_DAYS") < 1) | (F.col("TX_TIME_DAYS") > 182)
        | (F.col("TX_TIME_SECONDS") <= 0) | (F.col("TX_TIME_SECONDS") >= 86400)
        | (F.col("TX_AMOUNT") <= 0) | F.col("TX_AMOUNT").isNull()
        | (F.col("TX_DATETIME") != F.timestamp_add("SECOND", F.col("TX_TIME_SECONDS"),
             F.timestamp_add("DAY", F.col("TX_TIME_DAYS"), F.lit("2021-12-07 00:00:00").cast("timestamp_ntz"))))
    )
    assert bad.count() == 0


def test_transaction_distributions(spark, generated):
    custs, tx = generated
    active = custs.where("mean_nb_tx_per_day > 0 and size(available_terminals) > 0")
    rate_sum = active.agg(F.sum("mean_nb_tx_per_day")).first()[0]
    n = tx.count()
    expected = rate_sum * 182 * 0.96923
    _within(n, expected, math.sqrt(expected))
    ratio = tx.join(active.select("CUSTOMER_ID", "mean_amount"), "CUSTOMER_ID").select(
        (F.col("TX_AMOUNT") / F.col("mean_amount")).alias("r")
    ).agg(F.avg("r").alias("m"), F.stddev("r").alias("s")).first()
    _within(ratio["m"], 1.027, ratio["s"] / math.sqrt(n))


def test_day_ranges_union_to_full_history(spark, generated):
    custs, tx = generated
    a = S.generate_transactions(custs, 182, 42, first_day=1, last_day=60)
    b = S.generate_transactions(custs.repartition(4), 182, 42, first_day=61, last_day=182)
    _same(a.unionByName(b), tx)


def test_day_range_writes_replace(spark, scratch):
    d = sf_dir("sf0.001")
    part = G.generate_transactions_day_range(spark, d, first_day=3, last_day=9)
    path = f"{scratch}/ranges"
    G.write_day_range(part, path)
    G.write_day_range(part, path)
    _same(G.read_day_ranges(spark, path), part)


def test_schedules(spark):
    d = sf_dir("sf0.1")
    sched = G.generate_terminal_schedule(spark, d).collect()
    max_day = T.payments(spark, d).agg(F.max("TX_TIME_DAYS")).first()[0]
    assert sorted(r.day for r in sched) == list(range(1, max_day + 1))
    ids = {r.TERMINAL_ID for r in T.terminal_profiles(spark, d).select("TERMINAL_ID").collect()}
    assert all(r.ter_1 != r.ter_2 and r.ter_1 in ids and r.ter_2 in ids for r in sched)
    cust = G.generate_customer_schedule(spark, d).collect()
    cids = {r.CUSTOMER_ID for r in T.customer_profiles(spark, d).select("CUSTOMER_ID").collect()}
    assert all(r.cust_1 != r.cust_2 and r.cust_1 in cids and r.cust_2 in cids for r in cust)


def test_collision_wraps_to_next_position(spark):
    ids = spark.createDataFrame([(100,), (200,), (300,)], "TERMINAL_ID long")
    days = spark.range(1, 3001).select(F.col("id").cast("int").alias("day"))
    rows = S.entity_schedule(ids, "TERMINAL_ID", days, 5, "t", "a", "b").collect()
    nxt = {100: 200, 200: 300, 300: 100}
    follow = sum(1 for r in rows if r.b == nxt[r.a]) / len(rows)
    _within(follow, 2 / 3, math.sqrt((2 / 3) * (1 / 3) / len(rows)))
    assert all(r.a != r.b for r in rows)


def test_build_fraud_dataset(spark, scratch):
    d = sf_dir("sf0.001")
    out = f"{scratch}/dataset"
    labelled = G.build_fraud_dataset(spark, d, n_days=40, out_dir=out)
    payments = csvtext.csv_scan_positional(spark, f"{out}/payments")
    tsched = csvtext.csv_scan_header(spark, f"{out}/compromised_terminals", schemas.TERMINAL_SCHEDULE)
    csched = csvtext.csv_scan_header(spark, f"{out}/compromised_customers", schemas.CUSTOMER_SCHEDULE)
    _same(labelled, L.label_transactions(payments, tsched, csched))
    assert labelled.count() == payments.count() > 0
    terminals, customers = G.read_published_profiles(spark, f"{out}/profiles")
    assert customers.count() == T.customer_profiles(spark, d).select("CUSTOMER_ID").distinct().count()


def test_unusable_rates_give_no_events(spark):
    df = spark.createDataFrame([(1, -1.0), (2, float("nan")), (3, 0.0)], "id long, rate double")
    rows = D.poisson_column(df, ["id"], "rate", 3, "k").collect()
    assert [r.k for r in rows] == [0, 0, 0]


def test_tables_use_separate_streams_under_one_seed(spark):
    ids = spark.range(200)
    t = {r.TERMINAL_ID: (r.x_terminal_id, r.y_terminal_id) for r in S.terminal_profiles(ids.withColumnRenamed("id", "TERMINAL_ID"), 42).collect()}
    c = {r.CUSTOMER_ID: (r.x_customer_id, r.y_customer_id) for r in S.customer_profiles(ids.withColumnRenamed("id", "CUSTOMER_ID"), 42).collect()}
    assert all(t[k] != c[k] for k in t)


def test_build_is_reproducible(spark, scratch):
    d = sf_dir("sf0.001")
    a = G.build_fraud_dataset(spark, d, n_days=20, out_dir=f"{scratch}/a")
    b = G.build_fraud_dataset(spark, d, n_days=20, out_dir=f"{scratch}/b")
    _same(a, b)


def test_fallback_share(spark):
    from fraudlab.plans import building_blocks as B

    raw = B.drawn_normals(spark, sf_dir("sf0.1"))
    r = raw.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("amount") <= 0).alias("k")).first()
    p = 0.02275
    _within(r.k / r.n, p, math.sqrt(p * (1 - p) / r.n))


def test_high_amount_share_with_generated_profiles(spark):
    terminals = S.terminal_profiles_range(spark, 11, 10000)
    customers = SP.available_terminals(S.customer_profiles_range(spark, 11, 5000), terminals)
    tx = S.generate_transactions(customers, 30, 11)
    r = tx.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("TX_AMOUNT") > 220).alias("k")).first()
    p = 0.00057
    _within(r.k / r.n, p, math.sqrt(p * (1 - p) / r.n))


def test_stored_customers_stay_where_they_are_read(spark, scratch, capsys):
    rows = [(c, 0.0, 0.0, 20.0, 10.0, 3.0, list(range(50))) for c in range(3)]
    spark.createDataFrame(rows, schemas.CUSTOMERS_WITH_TERMINALS).coalesce(1).write.parquet(f"{scratch}/customers")
    customers = spark.read.schema(schemas.CUSTOMERS_WITH_TERMINALS).parquet(f"{scratch}/customers")
    still = S.generate_transactions(customers, 20, 1, stored=True)
    still.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert sorted(still.collect()) == sorted(S.generate_transactions(customers, 20, 1).collect())
