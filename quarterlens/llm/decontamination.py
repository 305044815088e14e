"""Find benchmark items inside training documents with a BM25 index of the items.

Every document is read in overlapping passages, each twice as long as the longest item and one
item length apart, so each item text lies whole in some passage. A passage is a BM25 query against
the items. Scores are shares of the score an item gets for its own text, which makes one threshold
fit short and long items. The search is block-max WAND in array form: items are cut into blocks
that keep, for each word, their highest contribution; a block is opened only if the summed maxima of
the passage's words reach the threshold, so pruning never loses an item. Each item found is then
verified: its question and its answer must both occur in the passage, by five-word shingles.

The items are the smaller side and go to the workers in groups of `ITEMS_AT_ONCE`, one pass each. Word
rarity and mean length are those of all items, so the groups do not change a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from quarterlens.llm.tables import stored
from quarterlens.llm.words import Words, chunks, sets_by_text, shingle_hashes, split_words, text_bytes
from quarterlens.session import read_table

ITEMS_AT_ONCE = 20_000
BLOCK = 16
THRESHOLD = 0.6
OVERLAP = 0.8
K1, B = 1.2, 0.75
LEAKS = "array<struct<item_id:{0},score:double,question_overlap:double,answer_overlap:double>>"


@dataclass
class Index:
    """Inverted index of items: for word i of `vocabulary`, postings first[i]:first[i + 1] and block maxima."""

    ids: list
    vocabulary: np.ndarray
    first: np.ndarray
    item: np.ndarray
    impact: np.ndarray
    block_first: np.ndarray
    block: np.ndarray
    block_impact: np.ndarray
    ceiling: np.ndarray
    parts: list
    longest: int


def question_and_answer(text: str) -> tuple[str, str]:
    """Split an item at its last line break, or else before its last sentence; one part alone is both."""
    text = text.strip()
    for mark in ("\n", "? ", ". "):
        head, found, tail = text.rpartition(mark)
        if found and head.strip() and tail.strip():
            return head + found.strip(), tail
    return text, text


def _hashes(text: str) -> np.ndarray:
    return split_words(*text_bytes(pa.array([text]))).hashes


@dataclass
class Frequencies:
    """For a sorted array of word hashes, how many items hold each; the number of all items with words, and their mean length."""

    words: np.ndarray
    holders: np.ndarray
    n_items: int
    mean_length: float


def item_words(items: DataFrame) -> DataFrame:
    """Distinct words of each item (text, part): word, part, and length, the item's number of words, in one of its rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, stop in chunks(batch.column("text")):
                words = split_words(*text_bytes(batch.column("text").slice(begin, stop - begin)))
                found, owner = sets_by_text(words.hashes, words.doc)
                first = np.r_[True, owner[1:] != owner[:-1]][: len(owner)]
                yield pa.record_batch({"word": found.view(np.int64), "part": batch.column("part").slice(begin, stop - begin).take(pa.array(owner)),
                                       "length": pa.array(words.counts[owner], mask=~first)})

    return items.select("text", "part").mapInArrow(run, "word long, part long, length long")


def build_index(ids: list, texts: list[str], among: Frequencies) -> Index | None:
    """Index items with at least one word, weighed by their words' frequencies `among` all items; None if there is none."""
    kept = [(i, t, h) for i, t in zip(ids, texts) if len(h := _hashes(t or ""))]
    if not kept:
        return None
    lengths = np.array([len(h) for _, _, h in kept])
    owner = np.repeat(np.arange(len(kept)), lengths)
    vocabulary, word = np.unique(np.concatenate([h for _, _, h in kept]), return_inverse=True)
    pairs, tf = np.unique(word * len(kept) + owner, return_counts=True)
    word, item = pairs // len(kept), pairs % len(kept)
    df = among.holders[np.searchsorted(among.words, vocabulary)]
    idf = np.log(1 + (among.n_items - df + 0.5) / (df + 0.5))
    impact = idf[word] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * lengths[item] / among.mean_length))
    impact /= np.bincount(item, weights=impact)[item]
    blocks = item // BLOCK
    new = np.flatnonzero(np.r_[True, (word[1:] != word[:-1]) | (blocks[1:] != blocks[:-1])])
    top = np.maximum.reduceat(impact, new)
    bounds = np.arange(len(vocabulary) + 1)
    parts = [tuple(_hashes(p) for p in question_and_answer(t)) for _, t, _ in kept]
    return Index([i for i, _, _ in kept], vocabulary, np.searchsorted(word, bounds), item, impact,
                 np.searchsorted(word[new], bounds), blocks[new], top, np.maximum.reduceat(impact, np.searchsorted(word, bounds[:-1])),
                 parts, int(lengths.max()))


def _gather(first: np.ndarray, terms: np.ndarray) -> np.ndarray:
    size = first[terms + 1] - first[terms]
    return np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(first[terms], size)


def search(index: Index, terms: np.ndarray, threshold: float = THRESHOLD) -> tuple[np.ndarray, np.ndarray]:
    """All items scoring `threshold` or more for a passage with these distinct words, with their scores."""
    at = _gather(index.block_first, terms)
    bound = np.bincount(index.block[at], weights=index.block_impact[at], minlength=(len(index.ids) - 1) // BLOCK + 1)
    if bound.max(initial=0) < threshold - 1e-9:
        return np.zeros(0, int), np.zeros(0)
    at = _gather(index.first, terms)
    at = at[bound[index.item[at] // BLOCK] >= threshold - 1e-9]
    score = np.bincount(index.item[at], weights=index.impact[at], minlength=len(index.ids))
    found = np.flatnonzero(score >= threshold - 1e-9)
    return found, score[found]


def overlap(part: np.ndarray, passage: np.ndarray) -> float:
    """Share of the part's five-word shingles that occur in the passage; a shorter part must occur whole."""
    width = min(5, len(part))
    if not width or len(passage) < width:
        return 0.0
    runs = lambda h: shingle_hashes(_one_text(h), width)[0]
    return float(np.isin(np.unique(runs(part)), runs(passage)).mean())


def _one_text(hashes: np.ndarray) -> Words:
    none = np.zeros(0, np.int64)
    return Words(hashes, none, none, np.array([0, len(hashes)]))


def leaks_in(index: Index, column: pa.Array) -> list[dict[int, tuple[float, float, float]]]:
    """For each text the items it holds: item position to (score, question overlap, answer overlap)."""
    out: list[dict] = [{} for _ in range(len(column))]
    step = index.longest
    for begin, stop in chunks(column):
        words = split_words(*text_bytes(column.slice(begin, stop - begin)))
        if not len(words.hashes):
            continue
        term = np.minimum(np.searchsorted(index.vocabulary, words.hashes), len(index.vocabulary) - 1)
        known = index.vocabulary[term] == words.hashes
        total = np.concatenate([[0.0], np.cumsum(np.where(known, index.ceiling[term], 0.0))])
        windows = np.maximum(-(-words.counts // step) - 1, 1) * (words.counts > 0)
        doc = np.repeat(np.arange(len(windows)), windows)
        low = words.first[doc] + step * (np.arange(len(doc)) - np.repeat(np.cumsum(windows) - windows, windows))
        high = np.minimum(low + 2 * step, words.first[doc + 1])
        for i in np.flatnonzero(total[high] - total[low] >= THRESHOLD - 1e-9):
            a, b = low[i], high[i]
            items, scores = search(index, np.unique(term[a:b][known[a:b]]))
            for item, score in zip(items.tolist(), scores.tolist()):
                question, answer = (overlap(p, words.hashes[a:b]) for p in index.parts[item])
                if min(question, answer) >= OVERLAP:
                    held = out[begin + doc[i]]
                    held[item] = max(held.get(item, (0.0,)), (score, question, answer))
    return out


def mark_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Add `leaks`, the benchmark items each document holds, to all columns of `docs`.

    `items` has item_id and text. Null or empty texts on either side match nothing. Repeated items
    are all reported. A document without leaks has an empty list. A column named leaks is replaced.
    """
    docs = docs.drop("leaks")
    id_type = items.schema["item_id"].dataType.simpleString()
    leak_type = LEAKS.format(id_type)
    fields = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), f"leaks {leak_type}"])
    groups = max(1, -(-items.count() // ITEMS_AT_ONCE))
    out = docs.withColumn("leaks", F.array().cast(leak_type))
    items = items.select("item_id", "text", F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)).alias("part"))
    words = item_words(items)
    held = stored(words.groupBy("word").agg(F.count("*").alias("n"), F.collect_set("part").alias("parts"), F.count("length").alias("items"),
                                            F.sum("length").alias("length")), "item_words")
    n_items, length = held.agg(F.sum("items"), F.sum("length")).first()
    for g in range(groups if n_items else 0):
        rows = items.where(F.col("part") == g).select("item_id", "text").orderBy("item_id", "text").collect()
        known = held.where(F.array_contains("parts", F.lit(g).cast("long"))).select("word", "n").toArrow()
        hashes = known.column("word").to_numpy().view(np.uint64)
        order = np.argsort(hashes)
        index = build_index([r[0] for r in rows], [r[1] for r in rows], Frequencies(hashes[order], known.column("n").to_numpy()[order], n_items, length / n_items))
        if index is None:
            continue
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            idx = shared.value
            for batch in batches:
                at = batch.schema.get_field_index("leaks")
                found = [[*old, *({"item_id": idx.ids[k], "score": s, "question_overlap": q, "answer_overlap": a} for k, (s, q, a) in sorted(new.items()))]
                         for old, new in zip(batch.column(at).to_pylist(), leaks_in(idx, batch.column("text")))]
                yield batch.set_column(at, "leaks", pa.array(found, batch.schema.field(at).type))

        out = out.mapInArrow(run, fields)
    return out


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Documents that hold no benchmark item."""
    return mark_leaks(docs, items).where(F.size("leaks") == 0).drop("leaks")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row for each document and benchmark item found in it, with score and overlaps."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = mark_leaks(docs, read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
