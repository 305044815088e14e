"""Toxicity scores from class-conditional Kneser-Ney models of toxic and ordinary text.

Each class has an interpolated Kneser-Ney model with three levels: the word, its stem (its first
bytes), and a distribution shared by both classes. The word level uses discounted counts, the
stem level the number of different words that a stem has produced in the class, so a rare or
unseen inflection is judged by its family; what neither class has seen falls back to the shared
counts, which cancel in the comparison.

A document's evidence is the highest mean log-likelihood ratio, toxic against ordinary, over all
its passages of `PASSAGE` words: it is normalised by length, and a short insult in a long text
is not averaged away. A logistic curve fitted on labelled documents left out of the counts turns
it into a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from quarterlens.llm.tables import stored
from quarterlens.llm.words import Words, chunks, mix, split_words, text_bytes
from quarterlens.session import read_table

LABELLED_PER_CLASS = 6000
STEM_BYTES = 5
PASSAGE = 4
#: What counts of 0, 1, 2 and 3 or more give up to the level below.
DISCOUNTS = np.array([0.0, 0.9, 1.5, 2.0])


@dataclass
class Contrast:
    """Log-likelihood ratio of each known word and stem, and the logistic curve over a text's evidence."""

    word: np.ndarray
    word_ratio: np.ndarray
    stem: np.ndarray
    stem_ratio: np.ndarray
    other: float
    slope: float = 1.0
    middle: float = 0.5


def _stems(data: np.ndarray, words: Words) -> np.ndarray:
    lower = np.frombuffer(data.tobytes().lower() + bytes(8), dtype=np.uint8)
    eight = np.ndarray(len(data) + 1, dtype="<u8", buffer=lower, strides=(1,))
    size = np.minimum(words.end - words.start, STEM_BYTES).astype(np.uint64)
    return mix(eight[words.start] & ((np.uint64(1) << (size * np.uint64(8))) - np.uint64(1)))


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Values of `wanted` in sorted `keys`, and which of them are there."""
    if not len(keys):
        return np.zeros(len(wanted)), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return values[at], keys[at] == wanted


def evidence(column: pa.Array, model: Contrast) -> np.ndarray:
    """Highest passage mean of the log-likelihood ratio of each text; 0 where there is no word."""
    out = np.zeros(len(column))
    for begin, stop in chunks(column):
        data, offsets = text_bytes(column.slice(begin, stop - begin))
        words = split_words(data, offsets)
        if not len(words.hashes):
            continue
        known, back = np.unique(words.hashes, return_index=True)[1], np.unique(words.hashes, return_inverse=True)[1]
        some = Words(words.hashes[known], words.start[known], words.end[known], words.first)
        ratio, there = _look_up(model.stem, model.stem_ratio, _stems(data, some))
        ratio = np.where(there, ratio, model.other)
        exact, there = _look_up(model.word, model.word_ratio, some.hashes)
        ratio = np.where(there, exact, ratio)[back]
        total = np.concatenate([[0.0], np.cumsum(ratio)])
        doc = words.doc
        at = np.arange(len(ratio))
        last = np.minimum(at + PASSAGE, words.first[doc + 1])
        passage = (total[last] - total[at]) / PASSAGE
        has = np.flatnonzero(words.counts)
        out[begin + has] = np.maximum.reduceat(passage, words.first[has])
    return out


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of texts of each class that hold a word; repeats within a text say little about others."""
    for batch in batches:
        for begin, stop in chunks(batch.column("text")):
            data, offsets = text_bytes(batch.column("text").slice(begin, stop - begin))
            words = split_words(data, offsets)
            toxic = batch.column("toxic").slice(begin, stop - begin).to_numpy(zero_copy_only=False) == 1
            hashes, first, back = np.unique(words.hashes, return_index=True, return_inverse=True)
            stems = _stems(data, Words(hashes, words.start[first], words.end[first], words.first))
            once = np.unique(words.doc * len(hashes) + back)
            back, toxic = once % max(len(hashes), 1), toxic[once // max(len(hashes), 1)]
            yield pa.record_batch({"word": hashes.view(np.int64), "stem": stems.view(np.int64),
                                   "toxic": np.bincount(back[toxic], minlength=len(hashes)).astype(np.int64),
                                   "ordinary": np.bincount(back[~toxic], minlength=len(hashes)).astype(np.int64)})


def _level(counts: np.ndarray) -> tuple[np.ndarray, float]:
    """Discounted relative counts, and the freed mass that the level below deals out."""
    if not counts.sum():
        return np.zeros(len(counts)), 1.0
    off = np.minimum(counts, DISCOUNTS[np.minimum(counts, len(DISCOUNTS) - 1).astype(int)])
    return (counts - off) / counts.sum(), float(off.sum() / counts.sum())


def contrast(word: np.ndarray, stem: np.ndarray, toxic: np.ndarray, ordinary: np.ndarray) -> Contrast:
    """Models of both classes from word counts, reduced to log-likelihood ratios."""
    order = np.argsort(word)
    word, stem, counts = word[order], stem[order], (toxic[order], ordinary[order])
    stems, family = np.unique(stem, return_inverse=True)
    kinds = np.bincount(family, minlength=len(stems))
    unseen = 1 / (kinds.sum() + len(stems) + 1)
    by_stem, by_word, other = [], [], []
    for c in counts:
        exact, freed = _level(c)
        made, freed_stem = _level(np.bincount(family, weights=c > 0, minlength=len(stems)))
        of_stem = made + freed_stem * (kinds + 1) * unseen
        by_stem.append(np.log(freed * of_stem))
        by_word.append(np.log(exact + freed * of_stem[family] / kinds[family]))
        other.append(np.log(freed * freed_stem * unseen))
    return Contrast(word, by_word[0] - by_word[1], stems, by_stem[0] - by_stem[1], float(other[0] - other[1]))


def _fit_curve(x: np.ndarray, toxic: np.ndarray, ordinary_weight: float) -> tuple[float, float]:
    """Slope and midpoint: the cut with the fewest expected errors, and the spread around it."""
    if not toxic.any() or toxic.all():
        return 1.0, float(x.max() + 1 if len(x) and not toxic.any() else x.min() - 1 if len(x) else 0.5)
    order = np.argsort(x, kind="stable")
    x, y = x[order], toxic[order]
    wrong = np.where(y, 0.0, ordinary_weight)
    errors = np.concatenate([[0], np.cumsum(y)]) + np.concatenate([np.cumsum(wrong[::-1])[::-1], [0]])
    cut = np.concatenate([[x[0] - 0.1], (x[1:] + x[:-1]) / 2, [x[-1] + 0.1]])
    best = np.flatnonzero(errors <= errors.min() + 1e-9)
    middle = float(cut[best[len(best) // 2]])
    gap = float(np.mean(np.abs(x - middle)))
    return 4 / max(gap, 1e-6), middle


def fit(docs: DataFrame, labels: DataFrame, per_class: int = LABELLED_PER_CLASS) -> Contrast:
    """Fit both models on the texts of `docs` (doc_id, text) that `labels` (doc_id, toxic) covers.

    At most `per_class` documents of each class take part, those with the lowest hash of their id,
    which bounds the model that is sent to the workers. They are chosen by id and class alone, so that
    other texts are read past and not moved. One in five of them is kept from the counts and fits the
    logistic curve. Rows without a label are ignored. With no labelled text of one class every document
    scores below (none toxic) or above (all toxic) one half.
    """
    known = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("long").alias("toxic")).distinct()
    ranked = known.join(docs.select("doc_id"), "doc_id", "left_semi").withColumn("rank", F.xxhash64("doc_id", F.lit("fit")))
    chosen = [ranked.where(F.col("toxic") == c).orderBy("rank", "doc_id").limit(per_class) for c in (0, 1)]
    picked = chosen[0].unionAll(chosen[1]).select("doc_id", "toxic", F.pmod("rank", F.lit(5)).alias("fold"))
    texts = stored(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id"), "labelled_texts")
    table = (texts.where("fold > 0").select("text", "toxic")
             .mapInArrow(_counted, "word long, stem long, toxic long, ordinary long")
             .groupBy("word", "stem").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")).toArrow())
    n = {c: table.column(c).to_numpy() for c in table.column_names}
    model = contrast(n["word"].view(np.uint64), n["stem"].view(np.uint64), n["toxic"], n["ordinary"])
    rest = score(texts.where("fold = 0"), model).select("evidence", "toxic").toArrow()
    toxic = rest.column("toxic").to_numpy() == 1
    sizes = {r["toxic"]: r["count"] for r in ranked.groupBy("toxic").count().collect()}
    share = [min(per_class, sizes.get(c, 0)) / max(sizes.get(c, 0), 1) for c in (0, 1)]
    model.slope, model.middle = _fit_curve(rest.column("evidence").to_numpy(), toxic, share[1] / max(share[0], 1e-9))
    return model


def score(docs: DataFrame, model: Contrast) -> DataFrame:
    """Add evidence and score (0 to 1) to every document; all other columns stay as they are.

    Null and empty texts have evidence 0. Repeated rows are scored alike.
    """
    docs = docs.drop("evidence", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            x = evidence(batch.column("text"), m)
            p = 1 / (1 + np.exp(-np.clip(m.slope * (x - m.middle), -500, 500)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(x), pa.array(p)], [*batch.schema.names, "evidence", "score"])

    fields = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), "evidence double", "score double"])
    return docs.mapInArrow(run, fields)


def held_out() -> Column:
    """Documents that no label is learnt from: those whose crc32(doc_id) is a multiple of five."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and class of every document, learnt from labelled documents that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit(docs.where(~held_out()), read_table(spark, tables_dir, "labels"))
    scored = score(docs.select("doc_id", "text", held_out().alias("held_out")), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")
