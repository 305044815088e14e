"""Document fingerprints by consistent weighted sampling, in DataFrame functions only.

A text is a bag of words, each weighted by its number of occurrences. For each of `SAMPLES` draws,
a word gets two gamma variates and a uniform one, all from the bits of one hash; they fix a level just
below its weight and a priority, and the word of lowest priority is the sample, together with its
level. Gamma variates are read from a table of quantiles, which takes a tenth of the time of logarithms.
Two texts give the same sample with a probability equal to the generalised Jaccard similarity of
their weights, the sum of smaller weights over the sum of larger ones. So the share of equal samples
estimates that similarity s with a standard error of sqrt(s (1 - s) / SAMPLES), at most 0.0625, and
equal texts have equal fingerprints.

Priorities are kept as one integer per draw: the scaled logarithm above, the sample's hash below.
The lowest integer is then a plain minimum, which is formed where the words of a text are, without
a shuffle of words.
"""

from __future__ import annotations

from math import exp, log

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from quarterlens.llm.tables import number_rows, stored
from quarterlens.session import read_table

SAMPLES = 64
#: Draws made side by side; each such set takes a row of its own, which keeps the generated code small.
TOGETHER = 16
LEVELS = 512


def _gamma_quantiles() -> list[float]:
    """Gamma(2, 1) quantiles in the middle of LEVELS equal parts, by bisection."""
    out = []
    for i in range(LEVELS):
        low, high = 0.0, 50.0
        for _ in range(60):
            x = (low + high) / 2
            low, high = (x, high) if 1 - exp(-x) * (1 + x) < (i + 0.5) / LEVELS else (low, x)
        out.append(low)
    return out


def _sample(term: Column, log_weight: Column, draw: Column, gamma: Column, log_gammas: Column) -> Column:
    """Priority and identity of a weighted term in one draw; null where the weight is.

    `gamma` and `log_gammas` are arrays of the gamma quantiles and their logarithms.
    """
    h = F.xxhash64(term, draw)
    bits = lambda skip, n: F.shiftrightunsigned(h, skip).bitwiseAND((1 << n) - 1)
    step = gamma[bits(0, 9).cast("int")]
    shift = (bits(9, 23) + 0.5) / F.lit(float(1 << 23))
    # The lowest part decides between many words, so there the variate follows its density, x for small x.
    rare = F.ln((bits(32, 23) + 0.5) / F.lit(float(1 << 22) * LEVELS)) / 2
    part = bits(55, 9).cast("int")
    log_gamma = F.when(part == 0, rare).otherwise(log_gammas[part])
    level = F.floor(log_weight / step + shift)
    scaled = ((log_gamma - step * (level - shift + 1) + 128) * F.lit(float(1 << 23))).cast("long")
    return F.shiftleft(scaled, 32).bitwiseOR((F.shiftrightunsigned(h, 16) + level * 0x9E3779B1).bitwiseAND(0xFFFFFFFF))


def samples(texts: DataFrame, key: str, sides: dict[str, str]) -> DataFrame:
    """Samples of several texts per row: `key`, and for each side an array of SAMPLES integers named by it.

    `sides` maps a name to its text column. A key must have one row only. Texts
    without words have null samples; keys without any word have no row.
    """
    words = [F.struct(F.lit(i).alias("side"), F.lower(c).alias("text")) for i, c in enumerate(sides.values())]
    each = texts.select(key, F.explode(F.array(*words)).alias("one")).select(key, "one.side", F.explode(F.split("one.text", "[\\x20\\x09-\\x0D]+")).alias("word"))
    each = each.where("word != ''").select(key, F.xxhash64("word").alias("term"), "side")
    times = lambda i: F.sum(F.when(F.col("side") == i, 1).otherwise(0))
    weights = each.groupBy(key, "term").agg(*(F.ln(times(i)).alias(f"w{i}") for i in range(len(sides))))  # null for a word that one side lacks
    weights = weights.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(SAMPLES // TOGETHER - 1))))
    draws = [F.col("turn") * TOGETHER + k for k in range(TOGETHER)]
    quantiles = _gamma_quantiles()
    # As one string each: every use of an array literal would put LEVELS expressions into the plan.
    table = lambda values: F.split(F.lit(",".join(map(repr, values))), ",").cast("array<double>")
    tables = table(quantiles), table([log(q) for q in quantiles])
    lowest = [F.min(_sample(F.col("term"), F.col(f"w{i}"), draw, *tables)).alias(f"s{i}_{k}") for i in range(len(sides)) for k, draw in enumerate(draws)]
    flat = weights.groupBy(key, "turn").agg(*lowest)
    identity = lambda c: F.shiftright(F.shiftleft(c, 32), 32).cast("int")  # the lower half; priorities are no longer needed
    turns = flat.select(key, F.struct("turn", *(F.array(*(identity(f"s{i}_{k}") for k in range(TOGETHER))).alias(f"s{i}") for i in range(len(sides)))).alias("part"))
    parts = turns.groupBy(key).agg(F.array_sort(F.collect_list("part")).alias("parts"))
    return parts.select(key, *(F.flatten(F.col(f"parts.s{i}")).alias(name) for i, name in enumerate(sides)))


def likeness(a: str, b: str) -> Column:
    """Share of equal samples; two texts without words are alike, one without is unlike any other."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), lambda same: same)) / F.lit(float(SAMPLES))


def as_text(column: str) -> Column:
    """Eight hexadecimal digits per sample; zeros for a text without words."""
    digits = F.transform(column, lambda x: F.lpad(F.lower(F.hex(F.coalesce(x, F.lit(0)).cast("long").bitwiseAND(0xFFFFFFFF))), 8, "0"))
    return F.array_join(digits, "")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every text and of an edited version, with the likeness of both and of the next text.

    The edited text has its last quarter replaced by the beginning of the next document's text, in
    doc_id order, the first following the last. Null texts count as empty. Rows that repeat both
    doc_id and text are one document here and get equal results; of different texts under one doc_id
    the order is that of their hashes.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("key", F.xxhash64("doc_id", "text"))
    sizes = docs.groupBy("doc_id", "key").agg(F.max(F.char_length("text")).cast("long").alias("n_chars"), F.count("*").cast("int").alias("copies"))
    order, total = number_rows(sizes, "doc_id", "key", name="row")
    after = order.select(F.col("key").alias("next"), F.pmod(F.col("row") - 1, F.lit(max(total, 1))).alias("row"))
    order = stored(order.join(after, "row").drop("row"), "document_order")

    bodies = docs.groupBy("key").agg(F.first("text").alias("text"))
    givers = order.select(F.col("next").alias("key"), F.col("key").alias("to"), "n_chars", F.floor(F.col("n_chars") / 4).cast("int").alias("cut"))
    heads = bodies.join(givers, "key").select(F.col("to").alias("key"), "n_chars", "cut", F.expr("left(text, cut)").alias("head"))
    both = bodies.join(heads, "key").select("key", "text", F.concat(F.expr("left(text, cast(n_chars - cut as int))"), "head").alias("edited"))
    digests = both.select("key", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"))
    # One job for all, so that they share one shuffle of the texts.
    found = stored(order.join(digests, "key").join(samples(both, "key", {"own": "text", "changed": "edited"}), "key", "left"), "text_samples")

    rows = found.join(found.select(F.col("key").alias("next"), F.col("own").alias("following")), "next")
    nothing = F.array_repeat(F.lit(None).cast("int"), SAMPLES)
    rows = rows.withColumns({c: F.coalesce(c, nothing) for c in ("own", "changed", "following")})
    rows = rows.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return rows.select("doc_id", "n_chars", "edited_sha256", as_text("own").alias("fingerprint"), as_text("changed").alias("edited_fingerprint"),
                       likeness("own", "changed").alias("near_edited"), likeness("own", "following").alias("near_next"))
