"""Prepare a training corpus: clean, deduplicate, decontaminate, mix and shard documents.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; its result is written as Parquet
and read back as the next stage's documents, so a failed stage can start again from its input.

Null and empty texts pass all filters. Repeated rows count as near duplicates of each other, so one of them
stays. Other columns come through unchanged, whatever their names.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from quarterlens.llm import decontamination, mixing, near_duplicates, sharding, toxicity
from quarterlens.session import new_run_dir, read_table

#: Percentage of shingles that two documents share at least if only one of them is to stay.
NEAR_PERCENT = 80


def beside(docs: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Rows that `step` returns, with the columns of `docs` only.

    Columns that steps don't read get neutral names meanwhile, so none clashes with what a step adds.
    """
    names = [c if c in ("doc_id", "text") else f"_own_{i}" for i, c in enumerate(docs.columns)]
    return step(docs.toDF(*names)).select(*names).toDF(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove documents that are likelier toxic than not."""
    model = toxicity.fit(docs.where(~toxicity.held_out()), read_table(spark, tables_dir, "labels"))
    return beside(docs, lambda rows: toxicity.score(rows, model).where("score < 0.5"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return beside(docs, lambda rows: near_duplicates.drop_near_duplicates(rows, NEAR_PERCENT))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove documents that hold a benchmark item."""
    return beside(docs, lambda rows: decontamination.drop_contaminated(rows, read_table(spark, tables_dir, "benchmark")))


def mix_domains(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents so that domains reach their target weights; every document stays at least once."""
    labelled = mixing.labelled_domains(docs, read_table(spark, tables_dir, "labels"))

    def repeated(rows: DataFrame) -> DataFrame:
        mixed, _ = mixing.mix_documents(rows, labelled, mixing.TARGETS)
        return mixed.withColumn("_copy", F.explode(F.expr("sequence(1, copies)")))

    return beside(docs, repeated)


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Shuffle documents reproducibly into shards."""
    return sharding.assign_shards(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_copy),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_domains),
    ("sharding", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs, folder = read_table(spark, tables_dir, "documents"), new_run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
