"""Quarterly filing rows: reading, validation and typing.

Raw filings arrive as ``;``-delimited files, one per filer and quarter, every
field text. The jobs read them with an all-text schema, set aside rows whose dates
do not parse (the quarantine), and type the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlens.functions.columns import coerce_numeric, parse_yyyymmdd

# Column names of the raw filing rows, in file order after the source file name.
RAW_COLUMNS = [
    "source_file", "call_date", "bank_rssd_id", "mdrm", "value", "last_update",
    "short_definition", "call_schedule", "line_number",
]

# Header names used inside the filing files, mapped to the raw column names.
FILE_HEADERS = {
    "Call Date": "call_date",
    "Bank RSSD Identifier": "bank_rssd_id",
    "MDRM #": "mdrm",
    "Value": "value",
    "Last Update": "last_update",
    "Short Definition": "short_definition",
    "Call Schedule": "call_schedule",
    "Line Number": "line_number",
}


def as_text(raw: DataFrame) -> DataFrame:
    """Casts every raw column to string, the schema filings are read with."""
    return raw.select(*[F.col(c).cast("string").alias(c) for c in RAW_COLUMNS])


def parse_filing_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed facts, and rejected lines with a reason, from numbered lines of filing files.

    Line 1 of a file is its header, and empty lines are passed over. Fields are split at every ``;``, and
    quotes are ordinary characters. Each good line gives one fact, copied files and repeated lines
    included; an empty text field is null."""
    fields = F.split("line", ";", -1)
    names = RAW_COLUMNS[1:]
    cut = lines.where("line_no > 1 and line != ''").withColumn("_f", fields)
    field = {name: F.get("_f", F.lit(i)) for i, name in enumerate(names)}
    reason = (F.when(F.size("_f") != len(names), F.lit(f"line does not have {len(names)} fields"))
              .when(parse_yyyymmdd(field["call_date"]).isNull(), F.lit("call_date is not a yyyyMMdd date"))
              .when(parse_yyyymmdd(field["last_update"]).isNull(), F.lit("last_update is not a yyyyMMdd date"))
              .when(~field["bank_rssd_id"].rlike("^[0-9]+$") | field["bank_rssd_id"].try_cast("bigint").isNull(), F.lit("filer id is not an integer")))
    checked = cut.withColumn("reject_reason", reason)
    text = lambda name: F.nullif(field[name], F.lit(""))
    facts = checked.where("reject_reason is null").select(
        "path", "line_no", F.element_at(F.split("path", "/"), -1).alias("source_file"), field["bank_rssd_id"].cast("bigint").alias("entity"),
        text("mdrm").alias("item"), parse_yyyymmdd(field["call_date"]).alias("period"), coerce_numeric(field["value"]).alias("value"),
        parse_yyyymmdd(field["last_update"]).alias("last_update"), text("short_definition").alias("definition"),
        text("call_schedule").alias("schedule"), text("line_number").alias("line_number"))
    return facts, checked.where("reject_reason is not null").select("path", "line_no", "line", "reject_reason")


def write_filing_files(rows: DataFrame, folder: str) -> None:
    """Writes raw rows back out as ``;``-delimited text, one folder per source file."""
    inverse = {v: k for k, v in FILE_HEADERS.items()}
    out = as_text(rows).select("source_file", *[F.col(v).alias(k) for v, k in inverse.items()])
    (out.write.mode("overwrite").partitionBy("source_file")
        .option("sep", ";").option("header", True).option("quote", "\u0000").csv(folder))


def validate(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Splits raw text rows into valid rows and quarantined rows with a reason."""
    reason = (
        F.when(F.col("call_date").isNull() | parse_yyyymmdd(F.col("call_date")).isNull(),
               F.lit("call_date is not a yyyyMMdd date"))
        .when(F.col("last_update").isNull() | parse_yyyymmdd(F.col("last_update")).isNull(),
              F.lit("last_update is not a yyyyMMdd date"))
        .when(F.col("bank_rssd_id").try_cast("bigint").isNull(), F.lit("filer id is not an integer"))
        .when(F.col("mdrm").isNull(), F.lit("item code is missing"))
    )
    checked = raw.withColumn("reject_reason", reason)
    valid = checked.where(F.col("reject_reason").isNull()).drop("reject_reason")
    rejected = checked.where(F.col("reject_reason").isNotNull())
    return valid, rejected


def typed(valid: DataFrame) -> DataFrame:
    """Types validated text rows.

    ``period`` and ``last_update`` become dates, ``entity`` the filer id and
    ``value`` a double by :func:`coerce_numeric`. Text columns stay as filed.
    """
    return valid.select(
        "source_file",
        F.col("bank_rssd_id").try_cast("bigint").alias("entity"),
        F.col("mdrm").alias("item"),
        parse_yyyymmdd(F.col("call_date")).alias("period"),
        coerce_numeric(F.col("value")).alias("value"),
        parse_yyyymmdd(F.col("last_update")).alias("last_update"),
        F.col("call_schedule").alias("schedule"),
        "line_number",
        F.col("short_definition").alias("definition"),
    )


def typed_from_table(raw_table: DataFrame) -> DataFrame:
    """Text cast, validation and typing of a raw filing table, dropping rejected rows."""
    valid, _ = validate(as_text(raw_table))
    return typed(valid)


def excluded_codes(exclusions: DataFrame) -> DataFrame:
    """Distinct item codes of an exclusion list, white space trimmed, case kept."""
    return (
        exclusions.select(F.trim(F.col("field_name")).alias("excluded_item"))
        .where(F.col("excluded_item").isNotNull())
        .distinct()
    )
