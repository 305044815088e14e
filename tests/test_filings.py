"""Filing panel jobs against DuckDB reference SQL, plus truth tables for the rules."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck
from quarterlens.operators import panel as P
from quarterlens.plans import filings as FP

CASES = [
    (FP.filing_panel_load, FP.FILING_PANEL_SQL),
    (FP.period_variance, FP.PERIOD_VARIANCE_SQL),
    (FP.classify_cadence, FP.CLASSIFY_CADENCE_SQL),
    (FP.zero_balance_breach, FP.ZERO_BALANCE_BREACH_SQL),
    (FP.missing_filings_report, FP.MISSING_FILINGS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, fn, sql):
    assert_same(fn(spark, odd_dir), duck(odd_dir), sql)


def _series(spark, cal, rows):
    """Series rows built by hand: (entity, item, values aligned to the calendar)."""
    df = spark.createDataFrame([(1, item, vals) for item, vals in rows], "entity bigint, item string, vals array<double>")
    return df


def _quarters(n, end=dt.date(2024, 12, 31)):
    out, y, m = [], end.year, end.month
    for _ in range(n):
        d = dt.date(y, m, 31 if m in (3, 12) else 30)
        out.append(d)
        m -= 3
        if m <= 0:
            m += 12
            y -= 1
    return P.Calendar(tuple(reversed(out)))


def test_cadence_truth_table(spark):
    cal = _quarters(12)
    months = [d.month for d in cal.dates]
    dec_only = [0.0 if m == 12 else None for m in months]
    semi_only = [0.0 if m in (6, 12) else None for m in months]
    rows = [
        ("all_zero", [0.0] * 12),
        ("annual_zero", dec_only),
        ("semi_zero", semi_only),
        ("cancel", [1.0, -1.0] * 6),                # values cancel: zero-like, nothing missing
        ("sparse_zero", [0.0] + [None] * 11),       # zero-like with gaps of no pattern
        ("latest_zero", [5.0] * 10 + [0.0, 7.0]),   # eight present, latest prior value 0
        ("annual_nz", [3.0 if m == 12 else None for m in months]),
        ("semi_nz", [3.0 if m in (6, 12) else None for m in months]),
        ("quarterly_nz", [float(i + 1) for i in range(12)]),
    ]
    got = {r["item"]: r["reporting_frequency"]
           for r in P.with_cadence(_series(spark, cal, rows), cal).collect()}
    assert got == {
        "all_zero": P.QUARTERLY_ZEROS, "annual_zero": P.ANNUAL_ZEROS, "semi_zero": P.SEMI_ZEROS,
        "cancel": P.QUARTERLY_ZEROS, "sparse_zero": P.QUARTERLY_NOT_REPORTED, "latest_zero": P.QUARTERLY_ZEROS,
        "annual_nz": P.ANNUAL_NONZEROS, "semi_nz": P.SEMI_NONZEROS, "quarterly_nz": P.QUARTERLY_NONZEROS,
    }


def test_variance_rules(spark):
    cal = _quarters(3)
    rows = [("a", [1.0, 0.0, 0.0]), ("b", [1.0, 0.0, -5.0]), ("c", [1.0, 0.0, None]),
            ("d", [1.0, 8.0, 9.0]), ("e", [1.0, None, 4.0]), ("f", [1.0, -8.0, -6.0])]
    cols = P.variance_columns(F.col("vals"), cal)
    got = {r["item"]: (r["variance_amt"], r["variance_pct"]) for r in
           _series(spark, cal, rows).select("item", *[c.alias(k) for k, c in cols.items()]).collect()}
    assert got["a"] == (0.0, 0.0)
    assert got["b"] == (-5.0, 100.0)
    assert got["c"] == (None, 100.0)
    assert got["d"] == (1.0, 12.5)
    assert got["e"] == (None, None)
    assert got["f"] == (2.0, 25.0)


def test_breach_truth_table(spark):
    cal = _quarters(4, end=dt.date(2024, 9, 30))   # current quarter is September: only quarterly items are due
    labels = [(P.QUARTERLY_ZEROS, 0.0, "No"), (P.QUARTERLY_ZEROS, 3.0, "Yes"), (P.QUARTERLY_ZEROS, None, "Yes"),
              (P.QUARTERLY_NONZEROS, 0.0, "Yes"), (P.QUARTERLY_NONZEROS, 3.0, "No"),
              (P.SEMI_ZEROS, None, "No"), (P.SEMI_ZEROS, 0.0, "Yes"), (P.ANNUAL_NONZEROS, 2.0, "Yes"),
              (P.QUARTERLY_NOT_REPORTED, 1.0, "Yes"), (P.QUARTERLY_NOT_REPORTED, None, "No"), ("Not Reported", 1.0, "No")]
    df = spark.createDataFrame([(l, x, e) for l, x, e in labels], "label string, x double, expected string")
    got = df.select(P.breach_flag(F.col("label"), F.col("x"), cal).alias("b"), "expected").collect()
    assert [r["b"] for r in got] == [r["expected"] for r in got]


def test_shapiro_weights_sum_of_squares_is_one():
    for n in (3, 4, 5, 6, 11, 12, 50, 95):
        a = P.shapiro_weights(n)
        assert math.isclose(2 * sum(v * v for v in a), 1.0, rel_tol=1e-3)


def test_shapiro_rejects_skewed_and_accepts_normal(spark):
    import random

    random.seed(1)
    normal = sorted(random.gauss(0, 1) for _ in range(40))
    skewed = sorted(random.expovariate(1.0) ** 3 for _ in range(40))
    df = spark.createDataFrame([("n", normal), ("s", skewed)], "name string, xs array<double>")
    w = F.broadcast(P.shapiro_weight_table(spark, 40))
    out = df.withColumn("n", F.size("xs")).join(w, F.col("n") == F.col("sw_n")).select(
        "name", P.shapiro_p(P.shapiro_w(F.col("xs"), F.col("sw_a")), F.col("n")).alias("p"))
    p = {r["name"]: r["p"] for r in out.collect()}
    assert p["n"] > 0.05 and p["s"] < 0.001


def test_trend_review_has_one_row_per_series(spark, sf001):
    review = FP.filing_trend_review(spark, sf001)
    panel_series = FP.classify_cadence(spark, sf001)
    assert review.count() == panel_series.count()
    assert review.select("entity", "item").distinct().count() == review.count()
    assert set(r[0] for r in review.select("outlier").distinct().collect()) <= {"Yes", "No"}


def test_pooled_and_series_centres_agree_on_normal_series(spark, sf001):
    own = {(r[0], r[1]): r[2] for r in FP.detect_outliers(spark, sf001).collect()}
    pooled = {(r[0], r[1]): r[2] for r in FP.detect_outliers_pooled_mad(spark, sf001).collect()}
    verdict = {(r[0], r[1]): r[4] for r in FP.normality_test(spark, sf001).collect()}
    for k, v in verdict.items():
        if v != "No":
            assert own[k] == pooled[k]
