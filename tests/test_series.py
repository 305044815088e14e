"""Autocorrelation, the KPSS test and ARIMA fits on made-up series."""

import math
import random

import pytest
from quarterlens.plans import series as S


def kpss(x):
    n, mean = len(x), sum(x) / len(x)
    e, lags = [v - mean for v in x], int(3 * math.sqrt(len(x)) / 13)
    running, total = 0.0, 0.0
    for v in e:
        running += v
        total += running**2
    variance = sum(v * v for v in e) + 2 * sum((1 - j / (lags + 1)) * sum(e[t] * e[t - j] for t in range(j, n)) for j in range(1, lags + 1))
    return total / (n * variance)


@pytest.fixture(scope="module")
def made_up():
    rng = random.Random(4)
    noise = [[rng.gauss(0, 1) for _ in range(95)] for _ in range(3)]
    walk = [sum(noise[1][: i + 1]) for i in range(95)]
    twice = [sum(walk[: i + 1]) + i * i for i in range(95)]
    return [noise[0], walk, twice, [float(3 * i) for i in range(40)], [5.0] * 9, [1.0], [], [1.0, 2.0], [0.1 * i for i in range(30)], noise[2][:12]]


def expected_order(x):
    for d in range(3):
        stat = kpss(x) if len(x) > 1 and max(x) - min(x) > 1e-12 else None
        if stat is None or stat <= 0.463 or d == 2:
            return d, stat, stat is None or stat <= 0.463
        x = [b - a for a, b in zip(x, x[1:])]


@pytest.mark.parametrize("scale", [1.0, 1e6])
def test_kpss_orders(spark, made_up, scale):
    table = spark.createDataFrame([(i, "x", [scale * v for v in x]) for i, x in enumerate(made_up)], "entity long, item string, xs array<double>")
    for r in S.kpss_orders(table).collect():
        d, stat, found = expected_order(made_up[r["entity"]])
        assert (r["d"], r["stationary_found"]) == (d, found), r
        assert r["kpss_stat"] == (stat if stat is None else pytest.approx(stat, rel=1e-9))


def test_autocorrelation(spark, made_up):
    table = spark.createDataFrame([(i, x) for i, x in enumerate(made_up) if x], "entity long, xs array<double>")
    for r in S.acf_arrays(table, 3).collect():
        x = made_up[r["entity"]]
        mean = sum(x) / len(x)
        e = [v - mean for v in x]
        for k in range(1, 4):
            if len(set(x)) < 2:
                assert r["acf"][k - 1] is None
            elif k < len(x):
                assert r["acf"][k - 1] == pytest.approx(sum(e[t] * e[t - k] for t in range(k, len(x))) / sum(v * v for v in e), abs=1e-12)
