"""Comparison of Spark results with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["filing_rows", "item_exclusions", "xml_submissions", "sql_log_lines", "loans", "loan_links",
          "placements", "policyholders", "house_blocks", "listings", "speeches", "lexicon"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    return v


def rows_of(values, digits: int = 6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in values), key=repr)


def assert_same(spark_df, con, sql: str, digits: int = 6, columns=None):
    cols = columns or spark_df.columns
    got = rows_of([tuple(r) for r in spark_df.select(*cols).collect()], digits)
    exp = rows_of(con.execute(f"SELECT {', '.join(cols)} FROM ({sql})").fetchall(), digits)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    diffs = [(g, e) for g, e in zip(got, exp) if g != e]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
