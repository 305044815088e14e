"""Relational helpers: stacking tables and folding joins."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_all(frames: list[DataFrame], keys: list[str]) -> DataFrame:
    """Folds left joins over a list of frames sharing ``keys``."""
    return reduce(lambda a, b: a.join(b, keys, "left"), frames)


def stack_tables(frames: list[DataFrame], tags: list[str] | None = None, tag_col: str = "source") -> DataFrame:
    """Union by name, missing columns filled with null, optionally tagging each source."""
    if tags is not None:
        frames = [f.withColumn(tag_col, F.lit(t)) for f, t in zip(frames, tags)]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
