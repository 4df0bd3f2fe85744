"""Exact quantiles against a brute-force computation on generated data."""

import random

import pytest

from salesmart.operators.quantiles import approx_quantiles, exact_quantiles


def brute(values, p):
    xs = sorted(values)
    pos = p * (len(xs) - 1)
    lo, hi = int(pos // 1), int(-(-pos // 1))
    return xs[lo] + (xs[hi] - xs[lo]) * (pos - lo)


@pytest.mark.parametrize("n,distinct,seed", [(1, 1, 0), (2, 2, 1), (7, 7, 2), (5, 5, 6),
                                             (9, 9, 7), (13, 13, 8), (1000, 10, 3),
                                             (20000, 20000, 4), (30000, 3, 5)])
def test_exact_quantiles_match_brute_force(spark, n, distinct, seed):
    rng = random.Random(seed)
    pool = [rng.uniform(-1e6, 1e7) for _ in range(distinct)]
    if distinct == n:
        values = pool
    else:
        # One value repeated in a third of the rows, as a hot key would be.
        values = [pool[0] if i % 3 == 0 else rng.choice(pool) for i in range(n)]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "amount double")
    row = exact_quantiles(df.repartition(7), "amount", (0.25, 0.5, 0.75),
                          ("a", "b", "c")).first()
    for name, p in (("a", 0.25), ("b", 0.5), ("c", 0.75)):
        assert row[name] == pytest.approx(brute(values, p), rel=1e-12, abs=1e-9)


def test_exact_quantiles_empty(spark):
    df = spark.createDataFrame([(None,)], "amount double")
    row = exact_quantiles(df, "amount").first()
    assert row["q1"] is None and row["q3"] is None


def test_approx_quantiles_rank_error(spark):
    rng = random.Random(9)
    values = [rng.random() for _ in range(50000)]
    df = spark.createDataFrame([(v,) for v in values], "amount double")
    row = approx_quantiles(df, "amount", (0.25, 0.75), 10000, ("q1", "q3")).first()
    xs = sorted(values)
    for name, p in (("q1", 0.25), ("q3", 0.75)):
        target = p * (len(xs) - 1) + 1
        positions = [i + 1 for i, v in enumerate(xs) if v == row[name]]
        assert positions and min(abs(q - target) for q in positions) <= 0.001 * len(xs)
