"""Filing review jobs: from raw quarterly filing rows to a dense panel, an item
dimension and the trend review of the latest quarter.

Every job takes the folder holding the named tables (``filing_rows``,
``item_exclusions``) and returns a DataFrame; jobs that must leave tables behind
write them under a fresh folder of the shared work area.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarterlens.functions.columns import latest_quarter_end, parse_yyyymmdd
from quarterlens.operators import panel as P
from quarterlens.session import new_run_dir, read_table
from quarterlens.sources.sinks import AuditLog, write_report
from quarterlens.sources import filings as S


class FilingInputs:
    """Typed filing rows, the calendar and the exclusion codes of one tables folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.raw = S.as_text(read_table(spark, tables_dir, "filing_rows"))
        self.valid, self.rejected = S.validate(self.raw)
        self.typed = S.typed(self.valid)
        self.excluded = S.excluded_codes(read_table(spark, tables_dir, "item_exclusions"))
        self.calendar = P.Calendar.of(self.typed)

    def series(self, with_metadata: bool = False) -> DataFrame:
        """All (entity, item) series, excluded items flagged."""
        return P.series_from_typed(self.typed, self.calendar, self.excluded, with_metadata=with_metadata)

    def panel_series(self) -> DataFrame:
        """Series of the panel: excluded items dropped."""
        return self.series().where(~F.col("excluded")).drop("excluded")


# --------------------------------------------------------------------------------------
# Panel and item dimension
# --------------------------------------------------------------------------------------

PANEL_COLUMNS = ["entity", "item", "period", "value"]
ITEM_COLUMNS = ["entity", "item", "schedule", "line_number", "definition", "reporting_frequency"]


def item_dimension(series: DataFrame, cal: P.Calendar) -> DataFrame:
    label = F.when(F.col("excluded"), F.lit(P.NOT_REPORTED)).otherwise(P.cadence_label(F.col("vals"), cal))
    return series.select("entity", "item", "schedule", "line_number", "definition",
                         label.alias("reporting_frequency"))


def build_panel_tables(spark: SparkSession, tables_dir: str, out_dir: str) -> tuple[P.Calendar, str, str]:
    """Validates, types and densifies the filings; writes the quarantine, the panel
    (partitioned by period) and the item dimension. Returns their paths."""
    inputs = FilingInputs(spark, tables_dir)
    inputs.rejected.write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
    series = inputs.series(with_metadata=True).persist()
    panel_path = os.path.join(out_dir, "panel")
    items_path = os.path.join(out_dir, "item_dimension")
    try:
        (P.panel_from_series(series.where(~F.col("excluded")), inputs.calendar)
         .write.mode("overwrite").partitionBy("period").parquet(panel_path))
        item_dimension(series, inputs.calendar).write.mode("overwrite").parquet(items_path)
    finally:
        series.unpersist()
    return inputs.calendar, panel_path, items_path


def read_panel(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*PANEL_COLUMNS)


def filing_panel_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Dense typed panel: one value per filer, item and quarter end, listed items excluded."""
    out_dir = out_dir or new_run_dir(spark, "filing_panel_load")
    inputs = FilingInputs(spark, tables_dir)
    inputs.rejected.write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
    panel = P.panel_from_series(inputs.panel_series(), inputs.calendar)
    path = os.path.join(out_dir, "panel")
    panel.write.mode("overwrite").partitionBy("period").parquet(path)
    return read_panel(spark, path)


def item_metadata_build(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Item dimension per filer with cadence; excluded items marked Not Reported."""
    out_dir = out_dir or new_run_dir(spark, "item_metadata_build")
    inputs = FilingInputs(spark, tables_dir)
    path = os.path.join(out_dir, "item_dimension")
    item_dimension(inputs.series(with_metadata=True), inputs.calendar).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*ITEM_COLUMNS)


# --------------------------------------------------------------------------------------
# Per-series rules
# --------------------------------------------------------------------------------------

def classify_cadence(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = FilingInputs(spark, tables_dir)
    return P.with_cadence(inputs.panel_series(), inputs.calendar).select("entity", "item", "reporting_frequency")


def zero_balance_breach(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = FilingInputs(spark, tables_dir)
    s = P.with_breach_and_variance(P.with_cadence(inputs.panel_series(), inputs.calendar), inputs.calendar)
    return s.select("entity", "item", "reporting_frequency", "zero_balance_breached")


def period_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = FilingInputs(spark, tables_dir)
    cols = P.variance_columns(F.col("vals"), inputs.calendar)
    return inputs.panel_series().select(
        "entity", "item", F.lit(inputs.calendar.current).alias("report_date"),
        *[c.alias(k) for k, c in cols.items()])


def normality_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = FilingInputs(spark, tables_dir)
    return P.with_normality(inputs.panel_series(), inputs.calendar).select(
        "entity", "item", "n_values", "sw_pval", "normality")


def lookback_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = FilingInputs(spark, tables_dir)
    return P.baseline_rows(P.with_cadence(inputs.panel_series(), inputs.calendar), inputs.calendar)


def detect_outliers(spark: SparkSession, tables_dir: str, center: str = "series") -> DataFrame:
    """Outlier score of the latest value against its cadence baseline.

    ``center='pooled'`` measures the MAD of non-normal series from the median pooled
    over the entity's non-normal series of the same cadence."""
    inputs = FilingInputs(spark, tables_dir)
    s = P.with_normality(P.with_cadence(inputs.panel_series(), inputs.calendar), inputs.calendar)
    if center == "pooled":
        s = s.join(P.pooled_centers(s, inputs.calendar), ["entity", "reporting_frequency"], "left")
        s = P.with_outliers(s, inputs.calendar, F.col("pooled_center"))
    else:
        s = P.with_outliers(s, inputs.calendar)
    return s.select("entity", "item", "outlier_score", "outlier")


def detect_outliers_pooled_mad(spark: SparkSession, tables_dir: str) -> DataFrame:
    return detect_outliers(spark, tables_dir, center="pooled")


def largest_movers(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Per filer, the items with the largest absolute change this quarter, ties kept."""
    from pyspark.sql import Window

    pv = period_variance(spark, tables_dir).where(F.col("variance_amt").isNotNull())
    # The rank window is per filer but only over one row per item of that filer.
    w = Window.partitionBy("entity").orderBy(F.abs(F.col("variance_amt")).desc())
    ranked = pv.withColumn("rank", F.rank().over(w))
    return ranked.where(F.col("rank") <= n).select("entity", "item", "variance_amt", "variance_pct",
                                                   F.col("rank").cast("int"))


# --------------------------------------------------------------------------------------
# Flagship review
# --------------------------------------------------------------------------------------

REPORT_COLUMNS = [
    "entity", "item", "report_date", "value_curr", "value_prev", "variance_amt", "variance_pct",
    "outlier_score", "outlier", "zero_balance_breached", "schedule", "line_number", "definition",
    "reporting_frequency",
]

# Sheets of the written report and the columns each carries besides the keys.
REPORT_SHEETS = {
    "variance": ["report_date", "value_curr", "value_prev", "variance_amt", "variance_pct"],
    "outliers": ["n_values", "sw_pval", "normality", "outlier_score", "outlier"],
    "zero_balance": ["reporting_frequency", "zero_balance_breached"],
    "report": REPORT_COLUMNS[2:],
}


def review_from_tables(spark: SparkSession, panel_path: str, items_path: str, cal: P.Calendar,
                       center: str = "series") -> DataFrame:
    """Trend review from a written panel and item dimension.

    The panel rows and the item rows are stacked and grouped once on the series key,
    which co-locates metadata with each series without a separate join shuffle.
    """
    panel = read_panel(spark, panel_path).select(
        "entity", "item", "period", "value", *[F.lit(None).cast("string").alias(c) for c in
                                              ("schedule", "line_number", "definition", "item_frequency")])
    items = spark.read.parquet(items_path).select(
        "entity", "item", F.lit(None).cast("date").alias("period"), F.lit(None).cast("double").alias("value"),
        "schedule", "line_number", "definition", F.col("reporting_frequency").alias("item_frequency"))
    grouped = panel.unionByName(items).groupBy("entity", "item").agg(
        F.map_from_entries(F.collect_list(F.when(F.col("period").isNotNull(),
                                                 F.struct("period", "value")))).alias("m"),
        *[F.max(c).alias(c) for c in ("schedule", "line_number", "definition")],
    )
    series = grouped.where(F.size("m") > 0).select(
        "entity", "item", "schedule", "line_number", "definition",
        F.transform(cal.array(), lambda d: F.try_element_at("m", d)).alias("vals"))
    reviewed = P.review(series, cal, center=center)
    return reviewed.withColumn("report_date", F.lit(cal.current))


def filing_trend_review(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        center: str = "series", run_id: str | None = None) -> DataFrame:
    """Flagship review of the latest quarter: variance, outlier verdict, zero-balance
    breach and item metadata per filer and item, written as a stamped report."""
    out_dir = out_dir or new_run_dir(spark, "filing_trend_review")
    run_id = run_id or dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    cal, panel_path, items_path = build_panel_tables(spark, tables_dir, out_dir)
    reviewed = review_from_tables(spark, panel_path, items_path, cal, center=center)
    sheets = {name: reviewed.select("entity", "item", *cols) for name, cols in REPORT_SHEETS.items()}
    paths = write_report(sheets, os.path.join(out_dir, "report"), run_id, source=reviewed)
    return spark.read.parquet(paths["report"]).select(*REPORT_COLUMNS)


# Plain-language description of each report column, by section.
REPORT_DICTIONARY = [
    ("Identification", "entity", "Filer identifier (RSSD id) of the series"),
    ("Identification", "item", "Eight-character line item code (MDRM) as filed"),
    ("Identification", "report_date", "Latest quarter end of the calendar; the period under review"),
    ("Variance", "value_curr", "Value filed for the review quarter, in thousands of dollars or as filed"),
    ("Variance", "value_prev", "Value filed for the calendar quarter before the review quarter"),
    ("Variance", "variance_amt", "value_curr minus value_prev"),
    ("Variance", "variance_pct", "variance_amt over the absolute previous value, in percent, 2 places"),
    ("Outlier", "outlier_score", "Z-score (normal history) or robust z-score (otherwise) of value_curr"),
    ("Outlier", "outlier", "Yes when the absolute outlier score exceeds 3"),
    ("Zero balance", "zero_balance_breached", "Yes when value_curr breaks the item's zero or non-zero pattern"),
    ("Item metadata", "schedule", "Report schedule of the item, as first filed"),
    ("Item metadata", "line_number", "Line number of the item on its schedule, as first filed"),
    ("Item metadata", "definition", "Short definition of the item, as first filed"),
    ("Item metadata", "reporting_frequency", "Reporting cadence inferred from the eight prior quarters"),
]


def data_dictionary(report: DataFrame) -> DataFrame:
    """Section, field, description and one example value per report column.

    Examples come from one aggregation over the report (smallest non-null text)."""
    spark = report.sparkSession
    examples = report.agg(*[F.min(F.col(f).cast("string")).alias(f) for _, f, _ in REPORT_DICTIONARY])
    stacked = examples.unpivot([], [f for _, f, _ in REPORT_DICTIONARY], "field", "example")
    meta = spark.createDataFrame(
        [(i + 1, s, f, d) for i, (s, f, d) in enumerate(REPORT_DICTIONARY)],
        "position int, section string, field string, description string")
    return meta.join(F.broadcast(stacked), "field", "left").select(
        "position", "section", "field", "description", "example")


def report_data_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return data_dictionary(filing_trend_review(spark, tables_dir))


# --------------------------------------------------------------------------------------
# Filing completeness and audit
# --------------------------------------------------------------------------------------

def missing_filings(rows: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Quarter ends with no filing per filer, from its first filing up to ``as_of``.

    One aggregation per filer collects its distinct filing dates (bounded by the
    number of quarters, whatever the filer's row count) and subtracts them from the
    expected quarter ends."""
    filed = rows.select(F.col("entity"), F.col("period")).where(F.col("period").isNotNull())
    if as_of is None:
        latest = filed.agg(F.max("period")).collect()[0][0]
        if latest is None:
            return filed.sparkSession.createDataFrame(
                [], "entity bigint, period date, missing_count bigint, latest_received date")
        as_of = filed.sparkSession.range(1).select(latest_quarter_end(F.lit(latest))).collect()[0][0]
    per = filed.groupBy("entity").agg(F.collect_set("period").alias("filed"), F.min("period").alias("first"),
                                      F.max("period").alias("latest_received")).where(F.col("first") <= F.lit(as_of))
    starts = F.sequence(F.trunc(F.least("first", F.lit(as_of)), "quarter"), F.trunc(F.lit(as_of), "quarter"),
                        F.expr("INTERVAL 3 MONTHS"))
    expected = F.filter(F.transform(starts, lambda m: F.last_day(F.add_months(m, 2))),
                        lambda q: (q >= F.col("first")) & (q <= F.lit(as_of)))
    gaps = per.withColumn("gaps", F.array_except(expected, F.col("filed")))
    return gaps.select("entity", F.explode("gaps").alias("period"),
                       F.size("gaps").cast("bigint").alias("missing_count"), "latest_received")


def missing_filings_report(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    rows = read_table(spark, tables_dir, "filing_rows")
    filed = rows.select(F.col("bank_rssd_id").cast("bigint").alias("entity"),
                        parse_yyyymmdd(F.col("call_date").cast("string")).alias("period"))
    return missing_filings(filed.where("entity is not null and period is not null"), as_of)


def table_write_audit(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the panel and the item dimension (the panel twice, as a re-run does),
    recording every write in an append-only audit log; returns the audit summary."""
    out_dir = out_dir or new_run_dir(spark, "table_write_audit")
    audit = AuditLog(os.path.join(out_dir, "audit_log"))
    inputs = FilingInputs(spark, tables_dir)
    series = inputs.series(with_metadata=True)
    panel = P.panel_from_series(series.where(~F.col("excluded")), inputs.calendar)
    items = item_dimension(series, inputs.calendar)
    for name, frame, part in (("panel", panel, "period"), ("item_dimension", items, None), ("panel", panel, "period")):
        path = os.path.join(out_dir, name)
        writer = frame.write.mode("overwrite")
        if part:
            writer = writer.partitionBy(part)
        writer.parquet(path)
        audit.record(spark, name, path)
    return audit.summary(spark)


# --------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables, used by the tests
# --------------------------------------------------------------------------------------

_TYPED_FILINGS_SQL = r"""
WITH typed AS (
  SELECT bank_rssd_id AS entity, mdrm AS item,
         CAST(strptime(call_date, '%Y%m%d') AS DATE) AS period,
         CAST(strptime(last_update, '%Y%m%d') AS DATE) AS last_update,
         CASE WHEN regexp_full_match(regexp_replace(value, '%+$', ''), '[+-]?[0-9]+(\.[0-9]+)?')
              THEN CAST(regexp_replace(value, '%+$', '') AS DOUBLE) END AS value
  FROM filing_rows),
resolved AS (
  SELECT entity, item, period, value FROM (
    SELECT *, row_number() OVER (PARTITION BY entity, item, period
                                 ORDER BY last_update DESC, value IS NOT NULL DESC, value DESC) AS rn
    FROM typed) WHERE rn = 1),
excl AS (SELECT DISTINCT trim(field_name) AS item FROM item_exclusions WHERE field_name IS NOT NULL),
series AS (SELECT DISTINCT entity, item FROM typed WHERE item NOT IN (SELECT item FROM excl)),
cal AS (SELECT period, row_number() OVER (ORDER BY period DESC) AS rn FROM (SELECT DISTINCT period FROM typed)),
panel AS (
  SELECT s.entity, s.item, c.period, c.rn, r.value
  FROM series s CROSS JOIN cal c
  LEFT JOIN resolved r ON r.entity = s.entity AND r.item = s.item AND r.period = c.period)
"""

FILING_PANEL_SQL = _TYPED_FILINGS_SQL + "SELECT entity, item, period, value FROM panel"

PERIOD_VARIANCE_SQL = _TYPED_FILINGS_SQL + """
, cp AS (
  SELECT entity, item, max(period) FILTER (WHERE rn = 1) AS report_date,
         max(value) FILTER (WHERE rn = 1) AS value_curr, max(value) FILTER (WHERE rn = 2) AS value_prev
  FROM panel GROUP BY entity, item)
SELECT entity, item, report_date, value_curr, value_prev, value_curr - value_prev AS variance_amt,
       CASE WHEN value_prev IS NULL THEN NULL
            WHEN value_prev = 0 THEN CASE WHEN value_curr = 0 THEN 0.0 ELSE 100.0 END
            ELSE round_even((value_curr - value_prev) / abs(value_prev) * 100, 2) END AS variance_pct
FROM cp
"""

CLASSIFY_CADENCE_SQL = _TYPED_FILINGS_SQL + """
, stats AS (
  SELECT entity, item,
    coalesce(sum(value) FILTER (WHERE rn >= 2), 0) AS prior_sum,
    coalesce(sum(value) FILTER (WHERE rn BETWEEN 2 AND 9), 0) AS recent_sum,
    count(*) FILTER (WHERE rn BETWEEN 2 AND 9 AND value IS NULL) AS nulls,
    count(*) FILTER (WHERE rn BETWEEN 2 AND 9 AND value IS NOT NULL) AS present,
    count(*) FILTER (WHERE rn BETWEEN 2 AND 9 AND month(period) = 12 AND value = 0) AS dec_zeros,
    count(*) FILTER (WHERE rn BETWEEN 2 AND 9 AND month(period) IN (6, 12) AND value = 0) AS semi_zeros,
    max(value) FILTER (WHERE rn = 2) AS latest_recent
  FROM panel GROUP BY entity, item)
SELECT entity, item, CASE
  WHEN (prior_sum = 0 OR recent_sum = 0) AND nulls = 0 THEN 'Quarterly with Zeros'
  WHEN (prior_sum = 0 OR recent_sum = 0) AND nulls = 6 AND dec_zeros = 2 THEN 'Annually with Zeros'
  WHEN (prior_sum = 0 OR recent_sum = 0) AND nulls = 4 AND semi_zeros = 4 THEN 'Semi-Annually with Zeros'
  WHEN (prior_sum = 0 OR recent_sum = 0) THEN 'Quarterly - Not Reported'
  WHEN present = 8 AND latest_recent = 0 THEN 'Quarterly with Zeros'
  WHEN present = 2 THEN 'Annually with Non-zeros'
  WHEN present = 4 THEN 'Semi-Annually with Non-zeros'
  ELSE 'Quarterly with Non-zeros' END AS reporting_frequency
FROM stats
"""

ZERO_BALANCE_BREACH_SQL = """
WITH lab AS ({cadence}),
cur AS ({variance})
SELECT l.entity, l.item, l.reporting_frequency, CASE
  WHEN l.reporting_frequency LIKE 'Quarterly with%'
    OR (l.reporting_frequency LIKE 'Semi-Annually with%' AND month(c.report_date) IN (6, 12))
    OR (l.reporting_frequency LIKE 'Annually with%' AND month(c.report_date) = 12) THEN
      CASE WHEN l.reporting_frequency LIKE '%with Zeros'
           THEN CASE WHEN c.value_curr IS NULL OR c.value_curr <> 0 THEN 'Yes' ELSE 'No' END
           ELSE CASE WHEN c.value_curr IS NULL OR c.value_curr = 0 THEN 'Yes' ELSE 'No' END END
  ELSE CASE WHEN c.value_curr IS NULL THEN 'No' ELSE 'Yes' END END AS zero_balance_breached
FROM lab l JOIN cur c USING (entity, item)
""".format(cadence=CLASSIFY_CADENCE_SQL, variance=PERIOD_VARIANCE_SQL)

MISSING_FILINGS_SQL = r"""
WITH f AS (SELECT DISTINCT bank_rssd_id AS entity, CAST(strptime(call_date, '%Y%m%d') AS DATE) AS period FROM filing_rows),
bound AS (SELECT CAST(date_trunc('quarter', max(period) + INTERVAL 1 DAY) - INTERVAL 1 DAY AS DATE) AS d FROM f),
firsts AS (SELECT entity, min(period) AS first, max(period) AS latest_received FROM f GROUP BY entity),
expected AS (
  SELECT entity, CAST(last_day(m + INTERVAL 2 MONTH) AS DATE) AS period, latest_received, first
  FROM firsts, bound, generate_series(CAST(date_trunc('quarter', first) AS TIMESTAMP), CAST(date_trunc('quarter', bound.d) AS TIMESTAMP), INTERVAL 3 MONTH) g(m)),
gaps AS (
  SELECT e.entity, e.period, e.latest_received FROM expected e, bound
  WHERE e.period >= e.first AND e.period <= bound.d
    AND NOT EXISTS (SELECT 1 FROM f WHERE f.entity = e.entity AND f.period = e.period))
SELECT entity, period, count(*) OVER (PARTITION BY entity) AS missing_count, latest_received FROM gaps
"""
