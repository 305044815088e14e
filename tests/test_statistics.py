"""Statistics on small tables with known answers."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarterlens.operators import stats
from quarterlens.plans.filings import missing_filings
from quarterlens.plans.series import acf_arrays


def test_perfect_correlation_and_constant_predictor(spark):
    rows = spark.createDataFrame([(float(i), 2.0 * i, 5.0) for i in range(9)], "y double, x double, c double")
    found = {r.variable: r for r in stats.correlate_with(rows, "y", ["x"]).collect()}
    assert found["x"].r == pytest.approx(1.0) and found["x"].p_value == pytest.approx(0.0, abs=1e-9)
    lines = {r.predictor: r for r in stats.simple_regressions(rows, "y", ["x", "c"]).collect()}
    assert lines["x"].slope == pytest.approx(0.5) and lines["c"].slope is None


def test_yates_correction_is_not_clamped():
    found = {r[0]: r[1] for r in stats.chi_square_rows(5, 5, 5, 5)}
    assert found["yates"] == pytest.approx(4 * 0.25 / 5)


def test_constant_series_has_no_autocorrelation(spark):
    rows = acf_arrays(spark.createDataFrame([([7.63] * 20,)], "xs array<double>"), 3)
    assert rows.first().acf == [None, None, None]


def test_filer_that_starts_after_the_report_date(spark):
    rows = spark.createDataFrame([(1, "2023-03-31"), (1, "2023-09-30"), (2, "2024-03-31")], "entity bigint, period string")
    found = missing_filings(rows.withColumn("period", F.to_date("period")), dt.date(2023, 12, 31)).collect()
    assert sorted((r.entity, str(r.period), r.missing_count) for r in found) == [(1, "2023-06-30", 2), (1, "2023-12-31", 2)]
