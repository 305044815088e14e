"""Tables written between the steps of a job, and gapless row numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from quarterlens.session import new_run_dir


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write `frame` below the shared folder and read it back.

    Later steps start from these files, so a lost executor costs only the step at hand, and
    values that depend on how rows were dealt out (partition numbers, offsets) stay fixed.
    """
    path = new_run_dir(frame.sparkSession, name)
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def number_rows(frame: DataFrame, *order: str, name: str = "row_number") -> tuple[DataFrame, int]:
    """Add gapless numbers from 0 in the order of `order`, and return the number of rows too.

    Rows are sorted by ranges in parallel; only one count per range passes through the driver.
    Rows that are equal in all of `order` get neighbouring numbers in any order.
    """
    part, at = "_number_part", "_number_at"
    placed = frame.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored(placed.select("*", F.spark_partition_id().alias(part),
                                  F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias(at)), "numbered")
    sizes = sorted(tuple(r) for r in placed.groupBy(part).count().collect())
    starts, total = [], 0
    for key, count in sizes:
        starts.append((key, total))
        total += count
    offsets = frame.sparkSession.createDataFrame(starts, f"{part} int, _number_start long")
    out = placed.join(F.broadcast(offsets), part).withColumn(name, F.col("_number_start") + F.col(at))
    return out.drop(part, at, "_number_start"), total


def free_name(columns: list[str], name: str) -> str:
    """`name`, or with underscores at its end if `columns` has it, in whatever case."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name += "_"
    return name
