"""Score texts with a two-word language model whose counts sit in a Bloom filter.

The filter holds n-gram counts on a logarithmic scale: an n-gram with a count of `STEP`**(j-1) or more
is entered with each of the numbers 1 to j, and a count is read back by probing 1, 2, 3 and so on until
the filter says no. Errors are one-sided and rarely more than one step. Each entry sets four bits in each of
two 64-bit words, so a probe reads memory in two places only.

All words and all pairs of neighbouring words are entered. Segments are built in parallel and stored.
Those that fit into `ROUND_BYTES` go to the workers together; a larger filter takes several rounds over
the texts. Every n-gram lies in the class of its last word, so each round adds its own share of a score,
and the number of rounds does not change the result.

A word's probability given the word before is its relative frequency, drawn towards what followed that
word. The counts of a pair weigh against as many tokens of plain frequency as different words may be
expected to follow, a number that grows like a power of the first word's count. Unseen words share the mass
of words seen once. Exact counts of frequent words go along with the filter; no pair counts more often than
its first word, so a probability never exceeds 1.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from quarterlens.llm.tables import stored
from quarterlens.llm.words import chunks, mix, split_words, text_bytes
from quarterlens.session import read_table

STEP = 1.5
BITS = 16
CLASSES = 64
ROUND_BYTES = 1 << 28
#: Different words expected after a word that was seen n times: FOLLOWERS * n ** GROWTH.
FOLLOWERS, GROWTH = 2.0, 0.7
#: Exact counts go to the workers for words that make up one in this many tokens; others are joined.
FREQUENT = 1 << 22
SEGMENT_KEYS = 1 << 20
END = np.uint64(0xE0D)
_PAIR = np.uint64(0xD1B54A32D192ED03)


def count_level(counts: np.ndarray) -> np.ndarray:
    """Step of each count, from 1."""
    return 1 + np.floor(np.log(np.maximum(counts, 1)) / np.log(STEP) + 1e-9).astype(np.int64)


def level_value(levels: np.ndarray) -> np.ndarray:
    """A count in the middle of each step; 0 for step 0."""
    low = np.ceil(STEP ** (levels - 1.0) - 1e-9)
    return np.where(levels > 0, np.sqrt(low * np.maximum(np.ceil(STEP**levels) - 1, low)), 0.0)


def _entries(hashes: np.ndarray, level: int, size: np.ndarray | np.uint64) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The two words, out of `size`, where an n-gram is entered with a number, and its bits there."""
    key, half = hashes + np.uint64(level * int(_PAIR) % (1 << 64)), np.uint64(32)
    for _ in range(2):
        key = mix(key)
        bits = np.zeros(len(key), np.uint64)
        for skip in range(0, 24, 6):
            bits |= np.uint64(1) << ((key >> np.uint64(skip)) & np.uint64(63))
        yield ((key >> half) * size >> half).astype(np.int64), bits


def fill_segment(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A Bloom filter, as 64-bit words, of n-grams and their counts."""
    levels = count_level(counts)
    words = np.zeros(int(levels.sum()) * BITS // 64 + 1, np.uint64)
    for level in range(1, int(levels.max(initial=0)) + 1):
        for at, bits in _entries(hashes[levels >= level], level, np.uint64(len(words))):
            np.bitwise_or.at(words, at, bits)
    return words


class CountFilter:
    """Bloom filter over (n-gram, step). An n-gram's hash alone fixes its class and its segment there; `parts` has the segments of each class."""

    def __init__(self, segments: Sequence[np.ndarray], parts: np.ndarray | None = None) -> None:
        self.parts = np.array([len(segments)]) if parts is None else parts
        self.first = np.cumsum(self.parts) - self.parts
        width = np.array([len(s) for s in segments], np.int64)
        self.start, self.size, self.words = np.cumsum(width) - width, width.astype(np.uint64), np.concatenate(list(segments))

    def levels(self, hashes: np.ndarray) -> np.ndarray:
        """Step of each n-gram's count, 0 if it is not held."""
        out, on, level = np.zeros(len(hashes), np.int64), np.arange(len(hashes)), 1
        kind = (hashes % np.uint64(len(self.parts))).astype(np.int64)
        segment = self.first[kind] + ((hashes // np.uint64(CLASSES)) % self.parts[kind].astype(np.uint64)).astype(np.int64)
        start, size = self.start[segment], self.size[segment]
        while len(on):
            found = np.ones(len(on), bool)
            for at, bits in _entries(hashes, level, size):
                found &= self.words[start + at] & bits == bits
            on, hashes, start, size = on[found], hashes[found], start[found], size[found]
            out[on] = level
            level += 1
        return out


@dataclass
class Model:
    """`segments` (kind, part, bits) is the stored filter, `parts` the number of segments of each class."""

    segments: DataFrame
    parts: np.ndarray
    unseen: float
    n_types: int
    exact: np.ndarray
    exact_counts: np.ndarray
    n_tokens: int


@dataclass
class Round:
    """What workers need to score the n-grams of some classes, marked in `held`."""

    counts: CountFilter
    held: np.ndarray
    unseen: float
    n_types: int
    exact: np.ndarray
    exact_counts: np.ndarray
    n_tokens: int


def rounds(model: Model) -> Iterator[Round]:
    """The filter in groups of classes of about ROUND_BYTES, one class at least."""
    width, groups, filled = np.zeros(CLASSES, np.int64), [[]], 0
    for r in model.segments.groupBy("kind").agg(F.sum(F.length("bits")).alias("n")).collect():
        width[r["kind"]] = r["n"]
    for kind in range(CLASSES):
        if groups[-1] and filled + width[kind] > ROUND_BYTES:
            groups.append([])
            filled = 0
        groups[-1].append(kind)
        filled += width[kind]
    for group in groups:
        held = np.isin(np.arange(CLASSES), group)
        bits = {(k, i): np.zeros(1, np.uint64) for k in group for i in range(model.parts[k])}
        for row in model.segments.where(F.col("kind").isin(group)).toLocalIterator():
            bits[row["kind"], row["part"]] = np.frombuffer(row["bits"], np.uint64)
        yield Round(CountFilter(list(bits.values()), np.where(held, model.parts, 0)), held,
                    model.unseen, model.n_types, model.exact, model.exact_counts, model.n_tokens)


def _tokens(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Row range, token hashes with an end behind each text, and the position of each token's text."""
    for begin, stop in chunks(column):
        words = split_words(*text_bytes(column.slice(begin, stop - begin)))
        yield begin, stop, np.insert(words.hashes, words.first[1:], END), np.repeat(np.arange(stop - begin), words.counts + 1)


def _before(tokens: np.ndarray) -> np.ndarray:
    return np.concatenate([[END], tokens[:-1]]).astype(np.uint64)


def pair_hashes(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """A hash of each pair of words, in the class of the second."""
    low = np.uint64(CLASSES - 1)
    return (mix(mix(before + _PAIR) + tokens) & ~low) | (tokens & low)


def _in(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
    return at, (keys[at] == wanted) if len(keys) else np.zeros(len(wanted), bool)


def _merge(parts: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    keys, back = np.unique(np.concatenate(parts), return_inverse=True)
    return keys, np.bincount(back, weights=np.concatenate(counts), minlength=len(keys)).astype(np.int64)


def _counted(texts: DataFrame, pick) -> DataFrame:
    """Occurrences of what `pick` takes from the tokens, added up within a task before the shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, counts = [], []
        for batch in batches:
            for _, _, tokens, _ in _tokens(batch.column("text")):
                keys, n = np.unique(pick(tokens), return_counts=True)
                parts.append(keys)
                counts.append(n)
                if len(parts) > 1 and sum(map(len, parts[1:])) > max(1 << 20, len(parts[0])):
                    merged = _merge(parts, counts)
                    parts, counts = [merged[0]], [merged[1]]
                    if len(merged[0]) > 1 << 23:
                        yield pa.record_batch({"gram": merged[0].view(np.int64), "n": merged[1]})
                        parts, counts = [], []
        if parts:
            keys, n = _merge(parts, counts)
            for i in range(0, len(keys), 1 << 17):
                yield pa.record_batch({"gram": keys[i : i + (1 << 17)].view(np.int64), "n": n[i : i + (1 << 17)]})

    return texts.select("text").mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def _build_filter(grams: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Enter all n-grams (gram, n); each segment is filled by one task. Returns the segments and their number in each class."""
    kind, parts = F.col("gram").bitwiseAND(CLASSES - 1).cast("int"), np.ones(CLASSES, np.int64)
    for r in grams.groupBy(kind.alias("kind")).agg(F.sum(F.floor(F.ln("n") / F.lit(float(np.log(STEP))) + 1e-9) + 1).alias("keys")).collect():
        parts[r["kind"]] = -(-int(r["keys"]) // SEGMENT_KEYS)

    def fill(table: pa.Table) -> pa.Table:
        words = fill_segment(table.column("gram").to_numpy().view(np.uint64), table.column("n").to_numpy())
        return pa.table({"kind": table.column("kind").slice(0, 1), "part": table.column("part").slice(0, 1),
                         "bits": pa.array([words.tobytes()], pa.binary())})

    part = F.shiftrightunsigned("gram", CLASSES.bit_length() - 1) % F.lit(parts.tolist())[kind]
    placed = grams.select("gram", "n", kind.alias("kind"), part.cast("int").alias("part"))
    return stored(placed.groupBy("kind", "part").applyInArrow(fill, "kind int, part int, bits binary"), "count_filter"), parts


def fit(texts: DataFrame) -> tuple[Model, DataFrame]:
    """Learn from all `texts`; returns the model and the table of exact word counts (gram, n)."""
    words = stored(_counted(texts, lambda tokens: tokens), "word_counts")
    n_tokens, n_types, once = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count(F.when(F.col("n") == 1, 1))).first()
    pairs = stored(_counted(texts, lambda tokens: pair_hashes(_before(tokens), tokens)), "pair_counts")
    segments, parts = _build_filter(words.unionAll(pairs))
    frequent = words.where(F.col("n") * FREQUENT >= n_tokens).toArrow()
    exact = frequent.column("gram").to_numpy().view(np.uint64)
    order = np.argsort(exact)
    unseen = min(max(once, 1) / max(n_tokens, 1), 0.5)
    return Model(segments, parts, unseen, n_types, exact[order], frequent.column("n").to_numpy()[order], n_tokens), words


def weight(counts: np.ndarray, least: float) -> np.ndarray:
    """Tokens of plain frequency that the followers of a word weigh against; all words up to `least` are treated alike."""
    return FOLLOWERS * np.maximum(counts, max(least, 1.0)) ** GROWTH


def token_log10(model: Round, tokens: np.ndarray) -> np.ndarray:
    """This round's share of each token's log10 probability given the one before; texts are separated by their ends.

    The shares of all rounds add up to log10((pair + w * p) / (before + w)), where p is the token's
    probability by itself and w the weight above: the first part belongs to the token's class, the second to
    that of the word before.
    """
    kinds, now = np.unique(np.append(tokens, END), return_inverse=True)
    before, now = np.concatenate([now[-1:], now[:-2]]), now[:-1]
    held = model.held[(kinds % np.uint64(CLASSES)).astype(np.int64)]
    at, known = _in(model.exact, kinds)
    # A word without an exact count was seen less often than `most` times.
    most = model.n_tokens / FREQUENT
    counts, out = np.full(len(kinds), most), np.zeros(len(tokens))
    counts[known] = model.exact_counts[at[known]]
    w, ceiling = weight(counts, most), counts.copy()
    read = np.flatnonzero(held & ~known)
    counts[read] = level_value(model.counts.levels(kinds[read]))
    p = (1 - model.unseen) * counts / max(model.n_tokens, 1) + model.unseen / (model.n_types + 1)

    on = np.flatnonzero(held[now])
    a, b = before[on], now[on]
    pairs = np.minimum(level_value(model.counts.levels(pair_hashes(kinds[a], kinds[b]))), ceiling[a])
    out[on] = np.log10(pairs + w[a] * p[b])
    on = np.flatnonzero(held[before])
    out[on] -= np.log10(counts + w)[before[on]]
    return out


def _further_scores(keyed: DataFrame, turn: Round) -> DataFrame:
    """What a later round adds to the score of each text: key, more_score."""
    shared = keyed.sparkSession.sparkContext.broadcast(turn)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, stop, tokens, doc in _tokens(batch.column("text")):
                sums = np.bincount(doc, weights=token_log10(shared.value, tokens), minlength=stop - begin)
                yield pa.record_batch({"key": batch.column("key").slice(begin, stop - begin), "more_score": sums})

    found = stored(keyed.select("key", "text").mapInArrow(run, "key long, more_score double").dropDuplicates(["key"]), "further_scores")
    shared.unpersist()
    return found


def score(docs: DataFrame, model: Model, words: DataFrame) -> DataFrame:
    """n_tokens, n_known, base_score and score of each row of `docs` (doc_id, held_out, text).

    score is the model's log10 probability of the text. base_score comes from exact single-word counts
    with one added to each. Null and empty texts consist of their end alone.
    """
    keyed = docs.select("doc_id", "held_out", F.xxhash64("doc_id", "text").alias("key"), "text")
    turns = rounds(model)
    shared = docs.sparkSession.sparkContext.broadcast(next(turns))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            for begin, stop, tokens, doc in _tokens(batch.column("text")):
                n = stop - begin
                at, known = _in(m.exact, tokens)
                sums = lambda w, on=slice(None): np.bincount(doc[on], weights=w, minlength=n)
                rare, times = np.unique(np.stack([doc[~known].astype(np.uint64), tokens[~known]]), axis=1, return_counts=True) if (~known).any() else (np.zeros((2, 0), np.uint64), np.zeros(0, np.int64))
                starts = np.searchsorted(rare[0], np.arange(n + 1)).astype(np.int32)
                lists = lambda x: pa.ListArray.from_arrays(starts, x)
                yield pa.record_batch({
                    **{c: batch.column(c).slice(begin, n) for c in ("doc_id", "held_out", "key")},
                    "n_tokens": np.bincount(doc, minlength=n).astype(np.int64), "known": np.bincount(doc[known], minlength=n).astype(np.int64),
                    "logs": sums(np.log10(m.exact_counts[at[known]] + 1.0), known), "score": sums(token_log10(m, tokens)),
                    "rare": lists(rare[1].view(np.int64)), "times": lists(times.astype(np.int64))})

    rows = stored(keyed.mapInArrow(run, f"doc_id {id_type}, held_out boolean, key long, n_tokens long, known long, logs double, score double, "
                                        "rare array<long>, times array<long>"), "token_scores")
    more = [_further_scores(keyed, turn) for turn in turns]
    if more:
        added = reduce(DataFrame.unionAll, more).groupBy("key").agg(F.sum("more_score").alias("more_score"))
        rows = rows.join(added, "key").withColumn("score", F.col("score") + F.col("more_score")).drop("more_score")
    tail = rows.select("key", F.explode(F.arrays_zip("rare", "times")).alias("w")).select("key", F.col("w.rare").alias("gram"), F.col("w.times").alias("times"))
    tail = tail.join(words, "gram").groupBy("key").agg(F.sum("times").alias("more"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more_logs"))
    copies = rows.groupBy("key").agg(F.count("*").alias("copies"))
    tail = tail.join(copies, "key")
    each = lambda c: F.coalesce(F.col(c) / F.col("copies"), F.lit(0.0))
    share = float(np.log10(model.n_tokens + model.n_types + 1.0))
    return rows.join(tail, "key", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + each("more").cast("long")).alias("n_known"), F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + each("more_logs") - F.col("n_tokens") * share).alias("base_score"), "score")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model score of every document, learnt from those that are not held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", held_out.alias("held_out"))
    return score(docs, *fit(docs.where("not held_out").select("text")))
