"""Generated payments checked row by row against a plain-Python evaluation of the same keyed draws."""

import datetime as dt
import math
import struct

import xxhash

from fraudlab import schemas
from fraudlab.operators import synth as S

MASK = (1 << 64) - 1


def _hash(seed: int, stream: str, *keys) -> int:
    """Chained 64-bit xxHash of (seed, stream, keys), as Spark's xxhash64 computes it (seed 42)."""
    h = 42
    parts = [struct.pack("<q", seed), stream.encode("utf-8")]
    for kind, value in keys:
        parts.append(struct.pack("<q", value) if kind == "long" else struct.pack("<i", value))
    for p in parts:
        h = xxhash.xxh64_intdigest(p, h & MASK)
    return h


def uniform(seed, stream, *keys):
    return ((_hash(seed, stream, *keys) >> 11) + 0.5) / float(2**53)


def normal(seed, stream, *keys):
    u1 = uniform(seed, stream + ":r", *keys)
    u2 = uniform(seed, stream + ":a", *keys)
    return math.sqrt(-2.0 * math.log(u1)) * math.cos(2.0 * math.pi * u2)


def poisson(rate, u):
    terms = math.ceil(rate + 12.0 * math.sqrt(rate)) + 12
    p = math.exp(-rate)
    cdf = [p]
    for k in range(1, terms):
        p = p * rate / k
        cdf.append(cdf[-1] + p)
    return sum(1 for c in cdf if c < u)


def expected_payments(customers, n_days, seed):
    out = []
    for cid, rate, mean, std, terms in customers:
        if rate is None or rate <= 0 or not terms:
            continue
        for day in range(1, n_days + 1):
            n = poisson(rate, uniform(seed, "daily_count", ("long", cid), ("int", day)))
            for seq in range(n):
                keys = (("long", cid), ("int", day), ("int", seq))
                seconds = round(43200.0 + 20000.0 * normal(seed, "time_of_day", *keys))
                if not 0 < seconds < 86400:
                    continue
                amount = mean + std * normal(seed, "amount", *keys)
                if not amount > 0:
                    amount = uniform(seed, "amount_fallback", *keys) * 2.0 * mean
                term = terms[math.floor(uniform(seed, "terminal_pick", *keys) * len(terms))]
                ts = dt.datetime(2021, 12, 7) + dt.timedelta(days=day, seconds=seconds)
                out.append((ts, cid, term, round(amount, 9), seconds, day))
    return sorted(out)


def test_payments_equal_brute_force(spark):
    # Made-up profiles: an ordinary, a heavy, an idle and a terminal-less customer, and a 64-bit ID.
    customers = [
        (1, 2.5, 40.0, 20.0, [11, 22, 33]),
        (8589934599, 30.0, 10.0, 5.0, [7]),
        (3, 0.0, 50.0, 25.0, [11]),
        (4, 1.0, 50.0, 25.0, []),
        (5, 0.7, 5.0, 2.5, [44, 55]),
    ]
    schema = "CUSTOMER_ID long, mean_nb_tx_per_day double, mean_amount double, std_amount double, available_terminals array<long>"
    df = spark.createDataFrame(customers, schema)
    got = sorted(
        (r.TX_DATETIME, r.CUSTOMER_ID, r.TERMINAL_ID, round(r.TX_AMOUNT, 9), r.TX_TIME_SECONDS, r.TX_TIME_DAYS)
        for r in S.generate_transactions(df, 25, 17).collect()
    )
    want = expected_payments(customers, 25, 17)
    assert len(got) == len(want) > 100
    assert got == want


def test_daily_counts_equal_brute_force(spark):
    rows = [(1, 2.5), (2, 0.0), (3, 35.0), (4, None), (6, 100.0)]
    df = spark.createDataFrame(
        [(c, 0.0, 0.0, 10.0, 5.0, r) for c, r in rows], schemas.CUSTOMERS
    )
    got = sorted((r.CUSTOMER_ID, r.TX_TIME_DAYS, r.n_tx) for r in S.daily_counts(df, 30, 5).collect())
    want = sorted(
        (c, d, poisson(r, uniform(5, "daily_count", ("long", c), ("int", d))))
        for c, r in rows if r is not None for d in range(1, 31)
    )
    assert got == want


def test_profiles_equal_brute_force(spark):
    ids = [0, 7, 8589934599, -3]
    t = S.terminal_profiles(spark.createDataFrame([(i,) for i in ids], "TERMINAL_ID long"), 9, 100.0).collect()
    got = {r.TERMINAL_ID: (r.x_terminal_id, r.y_terminal_id) for r in t}
    assert got == {
        i: (uniform(9, "terminal_x", ("long", i)) * 100.0, uniform(9, "terminal_y", ("long", i)) * 100.0) for i in ids
    }
    c = S.customer_profiles(spark.createDataFrame([(i,) for i in ids], "CUSTOMER_ID long"), 9, 100.0).collect()
    for r in c:
        mean = uniform(9, "customer_mean_amount", ("long", r.CUSTOMER_ID)) * 95.0 + 5.0
        assert (r.mean_amount, r.std_amount) == (mean, mean / 2.0)
        assert r.mean_nb_tx_per_day == uniform(9, "customer_rate", ("long", r.CUSTOMER_ID)) * 4.0


def test_schedule_equals_brute_force(spark):
    from pyspark.sql import functions as F

    ids = [500, 100, 300, 200, 400]
    days = spark.range(1, 41).select(F.col("id").cast("int").alias("day"))
    got = sorted(
        (r.day, r.a, r.b)
        for r in S.entity_schedule(spark.createDataFrame([(i,) for i in ids], "ID long"), "ID", days, 3, "s", "a", "b").collect()
    )
    population = sorted(ids)
    n = len(population)
    want = []
    for day in range(1, 41):
        i = math.floor(uniform(3, "s", ("int", day), ("int", 0)) * n)
        j = math.floor(uniform(3, "s", ("int", day), ("int", 1)) * n)
        if j == i:
            j = (j + 1) % n
        want.append((day, population[i], population[j]))
    assert got == want


def test_single_pass_poisson_equals_cdf_search(spark):
    from pyspark.sql import functions as F

    from fraudlab.functions import draws as D

    df = spark.range(20000).select("id", (F.col("id") % 97 / 2.0).alias("rate"))
    u = D.uniform(8, "k", "id")
    out = df.select(
        D.poisson_draw("rate", u).alias("a"), D.poisson_from_cdf(D.poisson_cdf("rate"), u).alias("b")
    )
    assert out.where("a != b").count() == 0
    rows = df.select("id", "rate", D.poisson_draw("rate", u).alias("k")).limit(300).collect()
    assert all(r.k == poisson(r.rate, uniform(8, "k", ("long", r.id))) for r in rows)
