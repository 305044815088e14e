"""Census block jobs: missing values and imputation, distributions, value regression,
trees and segments (table ``house_blocks``)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlens.functions.distributions import t_two_sided
from quarterlens.operators import profile as PR
from quarterlens.operators import tree as T
from quarterlens.operators.scan import exact_sample
from quarterlens.session import read_table

PREDICTORS = ["longitude", "latitude", "housing_median_age", "total_rooms", "total_bedrooms", "population",
              "households", "median_income"]
TARGET = "median_house_value"


def _blocks(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "house_blocks")


def missing_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A ``<column>_missing`` flag for each column holding a null, plus ``any_missing``."""
    df = _blocks(spark, tables_dir)
    nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]).collect()[0].asDict()
    cols = [c for c in df.columns if nulls[c] > 0]
    flags = [F.col(c).isNull().alias(f"{c}_missing") for c in cols]
    anyf = F.lit(False)
    for c in cols:
        anyf = anyf | F.col(c).isNull()
    return df.select("block_id", *flags, anyf.alias("any_missing"))


def mean_imputed(df: DataFrame, col: str = "total_bedrooms") -> DataFrame:
    mean = df.agg(F.avg(col)).collect()[0][0]
    return df.select("block_id", F.coalesce(F.col(col), F.lit(mean)).alias(col), F.col(col).isNull().alias("imputed"))


def regression_imputed(df: DataFrame, col: str = "total_bedrooms", xs: tuple[str, ...] = ("households", "total_rooms")):
    complete = df.where(F.col(col).isNotNull() & F.col(xs[0]).isNotNull() & F.col(xs[1]).isNotNull())
    va = VectorAssembler(inputCols=list(xs), outputCol="_f")
    model = LinearRegression(featuresCol="_f", labelCol=col, solver="normal", regParam=0.0).fit(va.transform(complete))
    fitted = F.lit(model.intercept)
    for x, b in zip(xs, model.coefficients.toArray()):
        fitted = fitted + F.lit(float(b)) * F.col(x)
    return df.select("block_id", F.coalesce(F.col(col), fitted).alias(col), F.col(col).isNull().alias("imputed"))


def impute_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mean_imputed(_blocks(spark, tables_dir))


def impute_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regression_imputed(_blocks(spark, tables_dir))


def compare_imputations(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _blocks(spark, tables_dir)
    observed = df.where(F.col("total_bedrooms").isNotNull()).select(F.lit("observed").alias("method"), "total_bedrooms")
    mean = mean_imputed(df).where("imputed").select(F.lit("mean").alias("method"), "total_bedrooms")
    reg = regression_imputed(df).where("imputed").select(F.lit("regression").alias("method"), "total_bedrooms")
    q = F.percentile("total_bedrooms", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return observed.unionByName(mean).unionByName(reg).groupBy("method").agg(
        F.count("total_bedrooms").alias("n"), F.avg("total_bedrooms").alias("mean"),
        F.min("total_bedrooms").alias("min"), q.alias("_q"), F.max("total_bedrooms").alias("max")).select(
        "method", "n", "mean", "min", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"), "max")


def box_stats(df: DataFrame, y: str, by: str) -> DataFrame:
    """Quartiles, mean, 1.5×IQR whiskers and outlier count per group."""
    q = F.percentile(y, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    stats = df.groupBy(by).agg(F.count(y).alias("n"), F.avg(y).alias("mean"), q.alias("_q")).select(
        by, "n", "mean", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    fences = stats.select(by, (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lo"),
                          (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hi"))
    # One row per group: the fences table is as small as the number of groups.
    tails = df.join(F.broadcast(fences), by).groupBy(by).agg(
        F.min(F.when(F.col(y) >= F.col("_lo"), F.col(y))).alias("lower_whisker"),
        F.max(F.when(F.col(y) <= F.col("_hi"), F.col(y))).alias("upper_whisker"),
        F.count_if((F.col(y) < F.col("_lo")) | (F.col(y) > F.col("_hi"))).alias("n_outliers"))
    return stats.join(tails, by).select(by, "n", "mean", "q1", "median", "q3", "lower_whisker", "upper_whisker",
                                        "n_outliers")


def box_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return box_stats(_blocks(spark, tables_dir), TARGET, "ocean_proximity")


def histogram(spark: SparkSession, tables_dir: str, bins: int = 20, log1p: bool = False) -> DataFrame:
    return PR.histogram(_blocks(spark, tables_dir), "median_income", bins, log1p)


def stratified_split(spark: SparkSession, tables_dir: str, rate: float = 0.7, seed: int = 42) -> DataFrame:
    """Exactly round(rate·n) 'train' blocks per ocean-proximity group, chosen by a seeded hash."""
    df = _blocks(spark, tables_dir).select("block_id", "ocean_proximity")
    flagged = exact_sample(df, ["ocean_proximity"], "block_id", rate, seed, "_train")
    return flagged.select("block_id", "ocean_proximity",
                          F.when(F.col("_train"), "train").otherwise("test").alias("part"))


def _complete(df: DataFrame) -> DataFrame:
    cond = F.col(TARGET).isNotNull()
    for c in PREDICTORS:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def fit_value_ols(df: DataFrame):
    rows = _complete(df)
    va = VectorAssembler(inputCols=PREDICTORS, outputCol="features")
    model = LinearRegression(featuresCol="features", labelCol=TARGET, solver="normal", regParam=0.0).fit(
        va.transform(rows))
    return rows, va, model


def house_value_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """OLS of house value on the numeric block features with errors, t and p values."""
    _, _, model = fit_value_ols(_blocks(spark, tables_dir))
    s = model.summary
    n = s.numInstances
    coefs = [model.intercept] + list(model.coefficients.toArray())
    ses = [s.coefficientStandardErrors[-1]] + list(s.coefficientStandardErrors[:-1])
    terms = ["intercept"] + PREDICTORS
    rows = []
    for t, b, se in zip(terms, coefs, ses):
        tv = b / se if se > 0 else float("nan")
        rows.append((t, float(b), float(se), float(tv), float(t_two_sided(tv, n - len(terms))), float(s.r2), int(n)))
    return spark.createDataFrame(rows, "term string, estimate double, std_error double, t_value double, "
                                       "p_value double, r2 double, n bigint")


def _scored(spark, tables_dir) -> DataFrame:
    rows, va, model = fit_value_ols(_blocks(spark, tables_dir))
    return model.transform(va.transform(rows)).select("block_id", "ocean_proximity", F.col(TARGET).alias("y"),
                                                      F.col("prediction").alias("yhat"))


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = _scored(spark, tables_dir)
    mean = scored.agg(F.avg("y")).collect()[0][0]
    both = scored.select("y", F.inline(F.array(
        F.struct(F.lit("ols").alias("model"), F.col("yhat").alias("pred")),
        F.struct(F.lit("mean").alias("model"), F.lit(mean).alias("pred")))))
    return both.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"), F.sum((F.col("y") - F.col("pred")) ** 2).alias("sse"),
        F.avg(F.abs(F.col("y") - F.col("pred"))).alias("mae")).select(
        "model", "n", "sse", F.sqrt(F.col("sse") / F.col("n")).alias("rmse"), "mae")


def above_median_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = _scored(spark, tables_dir)
    m = scored.agg(F.median("y")).collect()[0][0]
    return scored.groupBy("ocean_proximity", (F.col("y") >= m).alias("actual_above"),
                          (F.col("yhat") >= m).alias("predicted_above")).agg(F.count(F.lit(1)).alias("n"))


# ------------------------------------------------------------------------------------
# Trees and segments
# ------------------------------------------------------------------------------------

TREE_TEXTS = ["ocean_proximity"]
COMPLEXITY = 0.01


def _tree_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocks with missing bedroom counts filled by regression."""
    df = _blocks(spark, tables_dir)
    return df.drop("total_bedrooms").join(regression_imputed(df).select("block_id", "total_bedrooms"), "block_id")


def _fold(folds: int, seed: int = 11):
    return 1 + F.pmod(F.xxhash64(F.lit(seed), F.col("block_id")), F.lit(folds)).cast("int")


def fit_value_tree(spark: SparkSession, tables_dir: str, min_split: int = 20, max_depth: int = 30, complexity: float = COMPLEXITY) -> DataFrame:
    """Node table of a pruned regression tree for house value: rule, size, mean, error and complexity.

    Children have a third of ``min_split`` rows at least. Node 1 is the root; the children of node i are 2i,
    which has the lower mean, and 2i + 1."""
    least = round(min_split / 3)
    forest = T.grow(_tree_rows(spark, tables_dir), TARGET, PREDICTORS, TREE_TEXTS, min_split, [least], max_depth, complexity)
    rows = T.node_table(forest, T.pruning_levels(forest, leaf_size=least), complexity, least)
    return spark.createDataFrame(rows, "node_id bigint, n bigint, share double, mean double, sse double, split_column string, "
                                       "split_value double, complexity double, rule string")


def score_value_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each block's actual value and the mean of its leaf in the fitted tree."""
    rows = _tree_rows(spark, tables_dir)
    forest = T.grow(rows, TARGET, PREDICTORS, TREE_TEXTS, complexity=COMPLEXITY)
    leaf = T.predicted(forest, T.pruning_levels(forest), COMPLEXITY)
    return rows.select("block_id", F.col(TARGET).alias("actual"), leaf.alias("_leaf")).select(
        "block_id", "actual", F.col("_leaf.mean").alias("predicted"), F.col("_leaf.node_id").alias("leaf"))


def tree_cp_table(spark: SparkSession, tables_dir: str, folds: int = 10) -> DataFrame:
    """The nested subtrees of the fitted tree with their error in and out of sample, relative to the root's.

    ``chosen_min`` marks the least cross-validated error, ``chosen_one_se`` the smallest subtree within one
    standard error of it."""
    forest = T.grow(_tree_rows(spark, tables_dir), TARGET, PREDICTORS, TREE_TEXTS, complexity=COMPLEXITY, folds=folds, fold=_fold(folds))
    table = T.cross_validated(forest, folds, COMPLEXITY)
    best = min(table, key=lambda r: r["xerror"])
    near = next(r for r in table if r["xerror"] <= best["xerror"] + best["xstd"])
    return spark.createDataFrame([(*r.values(), r is best, r is near) for r in table],
                                 "complexity double, splits int, error double, xerror double, xstd double, chosen_min boolean, chosen_one_se boolean")


def tune_value_tree(spark: SparkSession, tables_dir: str, splits: range = range(5, 21), depths: range = range(8, 16), folds: int = 10,
                    best: int = 5) -> DataFrame:
    """The settings of minimum split and depth with the least cross-validated error over the whole grid.

    All settings share one growth of the trees: a setting's tree is what its limits leave of them. Each is
    judged by its best subtree; equal errors go to the smaller limits. ``leaves`` and ``error`` are those of the
    setting's tree on all rows, pruned at ``complexity``."""
    least = {m: round(m / 3) for m in splits}
    forest = T.grow(_tree_rows(spark, tables_dir), TARGET, PREDICTORS, TREE_TEXTS, min(splits), sorted(set(least.values())), max(depths), COMPLEXITY,
                    folds, _fold(folds))
    found = []
    for m in splits:
        for d in depths:
            row = min(T.cross_validated(forest, folds, COMPLEXITY, least[m], m, d), key=lambda r: r["xerror"])
            found.append((row["xerror"], m, d, row))
    top = sorted(found, key=lambda x: x[:3])[:best]
    return spark.createDataFrame([(i + 1, m, d, x, r["xstd"], r["complexity"], r["splits"] + 1, r["error"]) for i, (x, m, d, r) in enumerate(top)],
                                 "rank int, min_split int, max_depth int, xerror double, xstd double, complexity double, leaves int, error double")


SEGMENT_FEATURES = ["median_income", "housing_median_age", "total_rooms", "population", "households",
                    "median_house_value"]


def segment_kmeans(spark: SparkSession, tables_dir: str, k: int = 5, seed: int = 3) -> DataFrame:
    """k-means on standardized features; one profile row per segment."""
    df = _blocks(spark, tables_dir).na.drop(subset=SEGMENT_FEATURES)
    va = VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="_raw")
    scaled = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True).fit(
        va.transform(df))
    data = scaled.transform(va.transform(df))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment").fit(data)
    out = model.transform(data)
    return out.groupBy("segment").agg(F.count(F.lit(1)).alias("n"),
                                      *[F.avg(c).alias(f"mean_{c}") for c in SEGMENT_FEATURES])
