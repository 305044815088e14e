"""Reproducible shuffle of a corpus into shards by a Feistel permutation of row numbers.

Every row gets a global number in doc_id order. A keyed Feistel network permutes the numbers
0..n-1; values that fall outside the range are permuted again until they fall inside (cycle
walking), which keeps the mapping one to one. Position p of the shuffled corpus lies in shard
p mod shards at slot p div shards, so any process can compute where a row went, or which row
lies at a slot, from (n, seed, shards) alone.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.functions import pandas_udf

from quarterlens.llm.tables import number_rows
from quarterlens.llm.words import mix
from quarterlens.session import read_table

SHARDS = 24
SEED = 20240901
ROUNDS = 6


def _keys(seed: int) -> np.ndarray:
    return mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed))


def permute(numbers: np.ndarray, n: int, seed: int = SEED, inverse: bool = False) -> np.ndarray:
    """Image of each number under the keyed permutation of 0..n-1, or its preimage."""
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    keys = _keys(seed)[::-1] if inverse else _keys(seed)
    out = np.asarray(numbers).astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for key in keys:
            if inverse:
                left, right = right ^ (mix(left ^ key) & mask), left
            else:
                left, right = right, left ^ (mix(right ^ key) & mask)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def assign_shards(rows: DataFrame, shards: int = SHARDS, seed: int = SEED, order: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Add shard (int) and slot (long) to every row; all columns stay.

    Shard sizes differ by one row at most and slots are gapless from 0. Nulls in `order` sort
    first; rows equal in all of `order` are interchangeable. An empty table stays empty. Columns
    named shard or slot are replaced.
    """
    rows = rows.drop("shard", "slot")
    numbered, n = number_rows(rows, *order, name="_row")

    @pandas_udf("long")
    def position(row: pd.Series) -> pd.Series:
        return pd.Series(permute(row.to_numpy(), n, seed))

    return (numbered.withColumn("_row", position("_row"))
            .withColumn("shard", (F.col("_row") % shards).cast("int"))
            .withColumn("slot", F.floor(F.col("_row") / shards).cast("long")).drop("_row"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, with its size in bytes (8 more than its text) and text checksum."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = assign_shards(rows, order=("doc_id", "text_crc32", "size"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
