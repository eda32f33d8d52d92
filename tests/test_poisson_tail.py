from pyspark.sql import functions as F

from fraudlab.functions import draws as D


def test_draws_near_and_far_from_the_rate_equal_those_from_the_whole_distribution(spark):
    """Chances up to the far tail, which few random draws reach."""
    rates = F.explode(F.array(*map(F.lit, [0.0, 0.01, 0.5, 2.0, 4.0, 60.0]))).alias("rate")
    chances = F.explode(F.array(*(F.lit(u) for u in (1e-12, 0.3, 0.9, 0.998, 1 - 1e-6, 1 - 1e-12)))).alias("u")
    rows = spark.range(1).select(rates).select("rate", chances)
    rows = rows.select("rate", "u", D.poisson_draw("rate", F.col("u")).alias("a"), D.poisson_from_cdf(D.poisson_cdf("rate"), F.col("u")).alias("b")).collect()
    assert len(rows) == 36 and all(r.a == r.b for r in rows) and any(r.a > r.rate + 3 * r.rate**0.5 + 2 for r in rows)
