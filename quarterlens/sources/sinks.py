"""Sinks: stamped multi-sheet reports and an append-only table audit log."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_report(sheets: dict[str, DataFrame], base_dir: str, run_id: str,
                 source: DataFrame | None = None, fmt: str = "parquet") -> dict[str, str]:
    """Writes each named result sheet as its own dataset under ``run_id=<run_id>``.

    When the sheets are projections of one ``source`` frame it is persisted for the
    duration of the writes so it is computed once. Returns the path of each sheet.
    """
    root = os.path.join(base_dir, f"run_id={run_id}")
    paths = {}
    if source is not None:
        source.persist()
    try:
        for name, frame in sheets.items():
            path = os.path.join(root, name)
            frame.write.mode("overwrite").format(fmt).save(path)
            paths[name] = path
    finally:
        if source is not None:
            source.unpersist()
    return paths


class AuditLog:
    """Append-only log of table writes; one row per write with its time.

    The creation time of a table is its first logged write and the last-modified
    time its latest one.
    """

    SCHEMA = "table_name string, path string, written_at timestamp, rows_hint bigint"

    def __init__(self, path: str):
        self.path = path

    def record(self, spark: SparkSession, table_name: str, table_path: str) -> None:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        row = spark.createDataFrame([(table_name, table_path, now, None)], self.SCHEMA)
        row.write.mode("append").parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.SCHEMA).parquet(self.path)

    def summary(self, spark: SparkSession) -> DataFrame:
        return (self.read(spark).groupBy("table_name", "path")
                .agg(F.min("written_at").alias("created_at"), F.max("written_at").alias("last_modified"),
                     F.count(F.lit(1)).alias("n_writes")))
