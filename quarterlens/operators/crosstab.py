"""Two-way frequency tables with margins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def crosstab(df: DataFrame, a: str, b: str) -> DataFrame:
    """Counts of every (a, b) level pair, empty cells included, plus margins.

    Margin rows carry null for 'all' (both null = grand total). Percents: of the
    total, of the row (a) total and of the column (b) total."""
    spark = df.sparkSession
    cells = df.groupBy(a, b).agg(F.count(F.lit(1)).alias("n"))
    # Level lists are bounded by the categories' cardinality; they build the full grid.
    a_levels = [r[0] for r in df.select(a).distinct().collect()]
    b_levels = [r[0] for r in df.select(b).distinct().collect()]
    grid = spark.range(1).select(F.explode(F.array(*[F.lit(x) for x in a_levels])).alias(a)).select(
        a, F.explode(F.array(*[F.lit(x) for x in b_levels])).alias(b)) if a_levels and b_levels else None
    if grid is None:
        return spark.createDataFrame([], f"{a} string, {b} string, n bigint, percent double, "
                                         "row_percent double, col_percent double")
    full = grid.join(cells, [grid[a].eqNullSafe(cells[a]), grid[b].eqNullSafe(cells[b])], "left").select(
        grid[a].alias(a), grid[b].alias(b), F.coalesce(cells["n"], F.lit(0)).alias("n"))
    full = full.withColumn("_ga", F.lit(0)).withColumn("_gb", F.lit(0))
    row_m = full.groupBy(a).agg(F.sum("n").alias("n")).select(a, F.lit(None).cast("string").alias(b), "n",
                                                              F.lit(0).alias("_ga"), F.lit(1).alias("_gb"))
    col_m = full.groupBy(b).agg(F.sum("n").alias("n")).select(F.lit(None).cast("string").alias(a), b, "n",
                                                              F.lit(1).alias("_ga"), F.lit(0).alias("_gb"))
    tot = full.agg(F.sum("n").alias("n")).select(F.lit(None).cast("string").alias(a),
                                                 F.lit(None).cast("string").alias(b), "n",
                                                 F.lit(1).alias("_ga"), F.lit(1).alias("_gb"))
    allrows = full.unionByName(row_m).unionByName(col_m).unionByName(tot)
    # The table is result-sized (levels x levels), so whole-table windows are cheap.
    everything = Window.partitionBy()
    by_row = Window.partitionBy(a, "_ga")
    by_col = Window.partitionBy(b, "_gb")
    out = allrows.select(
        "*",
        F.max(F.when((F.col("_ga") == 1) & (F.col("_gb") == 1), F.col("n"))).over(everything).alias("_total"),
        F.max(F.when(F.col("_gb") == 1, F.col("n"))).over(by_row).alias("_row_total"),
        F.max(F.when(F.col("_ga") == 1, F.col("n"))).over(by_col).alias("_col_total"))
    return out.select(
        a, b, F.col("n").cast("bigint"),
        (100.0 * F.col("n") / F.col("_total")).alias("percent"),
        F.when(F.col("_ga") == 0, 100.0 * F.col("n") / F.col("_row_total"))
        .when(F.col("_gb") == 0, 100.0 * F.col("n") / F.col("_total")).alias("row_percent"),
        F.when(F.col("_gb") == 0, 100.0 * F.col("n") / F.col("_col_total"))
        .when(F.col("_ga") == 0, 100.0 * F.col("n") / F.col("_total")).alias("col_percent"),
    )
