"""Reproducible random draws as Spark column expressions.

Every draw is a pure function of a seed, a named stream and the row's keys:
the 64-bit xxHash of ``(seed, stream, key1, key2, ...)`` supplies 53 random
bits. A value therefore never depends on partitioning, file order, task
retries or the number of executors, and a lost task recomputes exactly the
same rows. Each drawn column uses its own stream name, so draws of different
columns (or tables) are independent even under the same seed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2**53)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _bound(value, body) -> Column:
    """``body(value)`` with ``value`` worked out once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), 0)


def uniform(seed: int, stream: str, *keys) -> Column:
    """U(0, 1) draw, strictly between 0 and 1, keyed by ``keys``."""
    h = F.xxhash64(F.lit(int(seed)).cast("long"), F.lit(stream), *[_col(k) for k in keys])
    return (F.shiftrightunsigned(h, 11).cast("double") + F.lit(0.5)) / F.lit(_TWO_53)


def rescale(col, scale: float, offset: float = 0.0) -> Column:
    """Affine map ``col * scale + offset``: turns U(0,1) into U(offset, offset+scale)."""
    out = _col(col) * F.lit(float(scale))
    return out + F.lit(float(offset)) if offset else out


def uniform_columns(df, keys, names, seed: int, scale: float = 1.0, offset: float = 0.0):
    """Add one independent uniform column per name, keyed by ``keys``.

    Over ``spark.range(n)`` this is an n x k random table. Each column draws
    from the stream of its own name.
    """
    return df.withColumns(
        {name: rescale(uniform(seed, name, *keys), scale, offset) for name in names}
    )


def standard_normal(seed: int, stream: str, *keys) -> Column:
    """N(0, 1) draw by the Box-Muller transform of two keyed uniforms."""
    u1 = uniform(seed, stream + ":r", *keys)
    u2 = uniform(seed, stream + ":a", *keys)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def normal_column(df, keys, mean, std, seed: int, name: str):
    """Add ``mean + std * z`` with per-row parameters as column ``name``."""
    return df.withColumn(name, _col(mean) + _col(std) * standard_normal(seed, name, *keys))


# Largest Poisson rate drawn in one go.
LARGEST_PART = 700.0


def usable_rate(rate) -> Column:
    """The rate as a double, with NaN or negative rates treated as 0 (no events)."""
    r = _col(rate).cast("double")
    return F.when(F.isnan(r) | (r < 0), F.lit(0.0)).otherwise(r)


def poisson_terms(rate) -> Column:
    """Number of CDF terms that covers a Poisson(rate) draw beyond any practical doubt."""
    r = usable_rate(rate)
    return (F.ceil(r + F.lit(12.0) * F.sqrt(r)) + F.lit(12)).cast("int")


def poisson_parts(rate) -> Column:
    """Equal parts that a rate is drawn in; ``exp(-rate)`` underflows for much larger ones."""
    r = usable_rate(rate)
    return F.greatest(F.ceil(r / F.lit(LARGEST_PART)), F.lit(1)).cast("int")


def poisson_cdf(rate) -> Column:
    """Cumulative Poisson probabilities P(X <= k) for k = 0..terms-1, as an array.

    Built with a running product of ``rate / k`` (factorials overflow). Build it
    once per entity, not per draw. For a rate of several :func:`poisson_parts`
    these are the probabilities of one part.
    """

    def cdf(r):
        p0 = F.exp(-r)
        init = F.struct(F.array(p0).alias("cdf"), p0.alias("p"))

        def step(acc, k):
            p = acc["p"] * r / k.cast("double")
            return F.struct(
                F.concat(acc["cdf"], F.array(F.element_at(acc["cdf"], -1) + p)).alias("cdf"),
                p.alias("p"),
            )

        return F.aggregate(F.sequence(F.lit(1), poisson_terms(r) - F.lit(1)), init, step, lambda acc: acc["cdf"])

    return _bound(usable_rate(rate) / poisson_parts(rate), cdf)


# CDF terms searched by a generated CASE chain; longer CDFs (rates above
# about 40) fall back to a lambda filter over the whole array.
SEARCH_TERMS = 128


def poisson_from_cdf(cdf, u) -> Column:
    """Inverse-CDF Poisson draw: the number of CDF entries below ``u``.

    The CDF is increasing, so the count equals the first position whose
    entry reaches ``u``. A CASE chain finds it, stopping at the first match
    (about ``rate + 1`` comparisons) inside generated code; only CDFs longer
    than ``SEARCH_TERMS`` use the interpreted lambda filter.
    """
    cdf, u = _col(cdf), _col(u)
    chain = F.when(F.get(cdf, 0) >= u, F.lit(0))
    for k in range(1, SEARCH_TERMS):
        chain = chain.when(F.get(cdf, k) >= u, F.lit(k))
    chain = chain.otherwise(F.size(cdf))
    slow = F.size(F.filter(cdf, lambda c: c < u))
    return F.when(F.size(cdf) <= F.lit(SEARCH_TERMS), chain).otherwise(slow)


def poisson_count(cdf, parts, seed: int, stream: str, *keys) -> Column:
    """Poisson draw keyed by ``keys``: the sum of one draw from ``cdf`` for each of ``parts``."""
    cdf, parts = _col(cdf), _col(parts)
    first = poisson_from_cdf(cdf, uniform(seed, stream, *keys))
    more = F.aggregate(
        F.sequence(F.lit(2), parts),
        F.lit(0),
        lambda n, k: n + F.size(F.filter(cdf, lambda c: c < uniform(seed, stream, *keys, k))),
    )
    return first + F.when(parts > F.lit(1), more).otherwise(F.lit(0))


def poisson_draw(rate, u) -> Column:
    """Inverse-CDF Poisson draw for a per-row rate, without building the CDF array.

    One pass over the terms carries the running probability and cumulative
    sum (the same arithmetic, in the same order, as :func:`poisson_cdf`) and
    counts the terms whose cumulative probability stays below ``u``. Use it
    when every row has its own rate; when many rows share a rate (one per
    customer), build :func:`poisson_cdf` once and search it with
    :func:`poisson_from_cdf` instead.
    """
    init = F.struct(
        F.lit(0.0).alias("p"), F.lit(0.0).alias("s"), F.lit(0).alias("k"), F.lit(False).alias("done")
    )

    def count(r, u):
        def step(acc, j):
            p = F.when(j == 0, F.exp(-r)).otherwise(acc["p"] * r / j.cast("double"))
            s = acc["s"] + p
            stop = acc["done"] | (s >= u)
            return F.struct(
                p.alias("p"),
                s.alias("s"),
                F.when(stop, acc["k"]).otherwise(acc["k"] + F.lit(1)).alias("k"),
                stop.alias("done"),
            )

        # Few draws lie beyond three deviations; only these go through all terms.
        near = F.ceil(r + F.lit(3.0) * F.sqrt(r)).cast("int") + F.lit(1)
        soon = F.aggregate(F.sequence(F.lit(0), near), init, step, lambda acc: F.when(acc["done"], acc["k"]))
        return F.coalesce(soon, F.aggregate(F.sequence(F.lit(0), poisson_terms(r) - F.lit(1)), init, step, lambda acc: acc["k"]))

    def total(v):
        own = lambda k: F.when(k == 1, v["u"]).otherwise(uniform(0, "poisson part", v["u"], k))
        return F.aggregate(F.sequence(F.lit(1), v["parts"]), F.lit(0), lambda n, k: n + _bound(own(k), lambda u: count(v["r"], u)))

    parts = poisson_parts(rate)
    return _bound(F.struct((usable_rate(rate) / parts).alias("r"), parts.alias("parts"), _col(u).alias("u")), total)


def poisson_column(df, keys, rate, seed: int, name: str = "count"):
    """Add a Poisson count with a per-row rate, keyed by ``keys``."""
    return df.withColumn(name, poisson_draw(rate, uniform(seed, name, *keys)))


def uniform_index(u, n) -> Column:
    """Map a U(0,1) draw to an index 0..n-1."""
    n = F.lit(n) if isinstance(n, int) else _col(n)
    return F.floor(_col(u) * n).cast("long")


def distinct_pair(first, second, n) -> Column:
    """Second index of a pair of draws, moved to the next index (mod n) on a collision."""
    n = F.lit(n) if isinstance(n, int) else _col(n)
    return F.when(_col(first) == _col(second), F.pmod(_col(second) + F.lit(1), n)).otherwise(_col(second))


def round_to_int(col, mode: str = "half_even") -> Column:
    """Ceiling (``ceil``) for counts, or half-to-even rounding (``half_even``)."""
    if mode == "ceil":
        return F.ceil(_col(col))
    if mode == "half_even":
        return F.bround(_col(col), 0)
    raise ValueError(f"unknown rounding mode {mode!r}")
