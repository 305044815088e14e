"""Mix a corpus to target weights by domain, with soft domain membership.

A classifier learnt from a labelled table gives every document a probability for each domain. Each
document then gets a non-negative rate, the number of times it is to be drawn, such that the
expected tokens of each domain match its target: projected gradient descent on the squared gaps,
weighted by the tokens that domains share. The gradient of a document depends only on its own
probabilities and on one gap per domain, so an iteration is one parallel pass that returns one
total per domain. The mix is as large as the domain with the greatest surplus demands, so that the
other domains are repeated and no document has to go: rates lie between 1 and `MOST`. A domain with too
few tokens to reach its target at that rate comes as close as it can.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from quarterlens.llm.tables import stored
from quarterlens.llm.words import chunks, mix, split_words, text_bytes
from quarterlens.session import read_table

#: Labelled documents that the classifier learns from, at most.
LABELLED = 20_000
BUCKETS = 1 << 14
CLOSE = 1e-3
#: Times that a document is drawn at most. More turns of the same text teach a model little.
MOST = 8
#: Share of each language in the mix, and of good text within it.
LANGUAGES = {"en": 0.58, "de": 0.14, "fr": 0.14, "es": 0.14}
GOOD = 0.9
TARGETS = {f"{lang}:{kind}": share * part for lang, share in LANGUAGES.items() for kind, part in (("good", GOOD), ("poor", 1 - GOOD))}


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of word beginnings and endings, and the position of their text."""
    words = split_words(data, offsets)
    lower = np.frombuffer(bytes(8) + data.tobytes().lower() + bytes(8), dtype=np.uint8)
    eight = np.ndarray(len(lower) - 7, dtype="<u8", buffer=lower, strides=(1,))
    size = np.minimum(words.end - words.start, 3).astype(np.uint64) * np.uint64(8)
    head = eight[words.start + 8] & ((np.uint64(1) << size) - np.uint64(1))
    tail = eight[words.end] >> (np.uint64(64) - size)
    both = np.concatenate([mix(head), mix(tail + np.uint64(1 << 40))]) % np.uint64(BUCKETS)
    return both.astype(np.int64), np.concatenate([words.doc, words.doc])


def _table(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    for begin, stop in chunks(column):
        yield begin, stop, *_features(*text_bytes(column.slice(begin, stop - begin)))


def fit_domains(docs: DataFrame, labelled: DataFrame, domains: list[str], bound: int = LABELLED) -> np.ndarray:
    """Log-weights of each feature for each domain (naive Bayes) from the labelled texts of `docs`.

    `labelled` has doc_id and domain. At most `bound` documents take part, those with the lowest hash of
    their id; they are chosen without their texts, and other texts are read past and not moved. Labels
    outside `domains` are ignored; a domain without labelled text gets even weights.
    """
    picked = labelled.where(F.col("domain").isin(domains)).select("doc_id", "domain").distinct().orderBy(F.xxhash64("doc_id", F.lit("domain")), "domain").limit(bound)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(domains), BUCKETS), np.int64)
        for batch in batches:
            label = np.array([domains.index(d) for d in batch.column("domain").to_pylist()], dtype=np.int64)
            for begin, _, feature, doc in _table(batch.column("text")):
                total += np.bincount(label[begin + doc] * BUCKETS + feature, minlength=total.size).reshape(total.shape)
        at = np.flatnonzero(total)
        yield pa.record_batch({"at": at, "n": total.ravel()[at]})

    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "domain")
    sums = rows.mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    counts = np.full(len(domains) * BUCKETS, 0.5)
    counts[sums.column("at").to_numpy()] += sums.column("n").to_numpy()
    counts = counts.reshape(len(domains), BUCKETS)
    return np.log(counts / counts.sum(axis=1, keepdims=True)).T


def domain_posteriors(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add n_tokens and posterior (one probability per domain) to every document; other columns stay.

    The evidence counts as the square root of the text's length, as neighbouring words are not
    independent. A text without words has equal probabilities.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))
    kept = [f for f in docs.schema if f.name not in ("n_tokens", "posterior")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = shared.value
        for batch in batches:
            n, p = np.zeros(batch.num_rows, np.int64), np.full((batch.num_rows, w.shape[1]), 1 / w.shape[1])
            for begin, stop, feature, doc in _table(batch.column("text")):
                size = np.bincount(doc, minlength=stop - begin)
                logs = np.stack([np.bincount(doc, weights=w[feature, d], minlength=stop - begin) for d in range(w.shape[1])], axis=1)
                logs = logs / np.sqrt(np.maximum(size, 1))[:, None]
                e = np.exp(logs - logs.max(axis=1, keepdims=True))
                n[begin:stop], p[begin:stop] = size // 2, e / e.sum(axis=1, keepdims=True)
            lists = pa.ListArray.from_arrays(np.arange(0, p.size + 1, p.shape[1], dtype=np.int32), p.ravel())
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), pa.array(n), lists], [*(f.name for f in kept), "n_tokens", "posterior"])

    fields = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "n_tokens long", "posterior array<double>"])
    return docs.mapInArrow(run, fields)


def _rates(posterior: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Rates after the gradient steps so far; a step holds one relative gap per domain."""
    rate = np.ones(len(posterior))
    for gap in steps:
        rate = np.clip(rate - posterior @ gap, 1, MOST)
    return rate


def _matrix(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return batch.column("posterior").flatten().to_numpy().reshape(-1, width)


def _totals(docs: DataFrame, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expected tokens of each domain at the rates after `steps`, and the tokens that each pair of domains shares.

    Documents whose rate lies at a bound don't count for the latter, as they hardly answer to a step.
    """
    width = steps.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width))
        for batch in batches:
            p, n = _matrix(batch, width), batch.column("n_tokens").to_numpy()
            rate = _rates(p, steps)
            free = n * ((rate > 1) & (rate < MOST)) if len(steps) else n
            total += np.vstack([(rate * n) @ p, (p * free[:, None]).T @ p])
        yield pa.record_batch({"cell": np.arange(total.size), "total": total.ravel()})

    sums = docs.select("n_tokens", "posterior").mapInArrow(run, "cell long, total double").groupBy("cell").agg(F.sum("total"))
    found = dict(tuple(r) for r in sums.collect())
    table = np.array([found.get(i, 0.0) for i in range((width + 1) * width)]).reshape(width + 1, width)
    return table[0], table[1:]


def fit_steps(docs: DataFrame, targets: np.ndarray) -> tuple[np.ndarray, float]:
    """Gradient steps that bring documents (n_tokens, posterior) to the target shares, and the gap left.

    The fit ends when every domain is within `CLOSE` of its target, or of all that `MOST` turns can give, or
    when a step no longer brings the domains closer, as happens when two domains cannot be told apart.
    The gap says how far the worst domain is from its target, relative to it.
    """
    steps = np.zeros((0, len(targets)))
    start, shared = _totals(docs, steps)
    now = start
    if not start.sum():
        return steps, 0.0
    share = targets / targets.sum()
    target = share * (start / share).max()
    goal = np.minimum(target, MOST * start)
    # With gaps weighted by the inverse of what domains share, a full step is exact where no rate meets a bound.
    left, best = [np.abs(now / goal - 1).max()], (now, steps)
    while left[-1] > CLOSE and (len(left) < 4 or min(left[-2:]) < 0.9 * min(left[:-2])):
        steps = np.vstack([steps, np.linalg.pinv(shared, rcond=1e-9, hermitian=True) @ (now - goal)])
        now, shared = _totals(docs, steps)
        left.append(np.abs(now / goal - 1).max())
        if left[-1] == min(left):
            best = now, steps
    now, steps = best
    return steps, float(np.abs(now / target - 1).max())


def add_rates(docs: DataFrame, steps: np.ndarray) -> DataFrame:
    """Add rate, and copies: the rate rounded up or down at random by doc_id, so that the rate is its mean."""
    docs = docs.drop("rate", "copies")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rate = _rates(_matrix(batch, steps.shape[1]), steps)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rate)], [*batch.schema.names, "rate"])

    fields = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), "rate double"])
    draw = F.pmod(F.xxhash64("doc_id", F.lit("draw")), F.lit(1 << 20)) / (1 << 20)
    return docs.mapInArrow(add, fields).withColumn("copies", F.floor(F.col("rate") + draw).cast("int"))


def mix_documents(docs: DataFrame, labelled: DataFrame, targets: dict[str, float]) -> tuple[DataFrame, float]:
    """Add n_tokens, posterior, rate and copies to all columns of `docs`, and return the gap left.

    `labelled` has the doc_id and domain of some documents. Null and empty texts have no tokens and equal
    probabilities. Repeated rows get equal rates. Without labelled texts all domains look alike and
    every rate is 1.
    """
    domains = sorted(targets)
    soft = domain_posteriors(docs, fit_domains(docs, labelled, domains))
    steps, gap = fit_steps(stored(soft.select("n_tokens", "posterior"), "posteriors"), np.array([targets[d] for d in domains]))
    return add_rates(soft, steps), gap


def labelled_domains(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled documents with their domain: language and text quality."""
    quality = labels.where("quality in (0, 1)").select("doc_id", F.when(F.col("quality") == 1, "good").otherwise("poor").alias("kind")).distinct()
    return docs.select("doc_id", "lang").join(quality, "doc_id").select("doc_id", F.concat_ws(":", "lang", "kind").alias("domain"))


def document_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likeliest domain, its probability, and the drawing rate of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    mixed, gap = mix_documents(docs.select("doc_id", "text"), labelled_domains(docs, read_table(spark, tables_dir, "labels")), TARGETS)
    names = F.array(*map(F.lit, sorted(TARGETS)))
    top = F.array_max("posterior")
    return mixed.select("doc_id", "n_tokens", names[F.array_position("posterior", top).cast("int") - 1].alias("domain"),
                        top.alias("probability"), "posterior", "rate", "copies", F.lit(gap).alias("largest_gap"))
