"""Remove every passage of `LENGTH` bytes that occurs more than once in the corpus, exactly.

Texts are cut as in prefix-free parsing: a rolling hash of eight bytes triggers a phrase start, so
equal passages are cut alike wherever they stand. A trigger and the bytes behind it are a suffix of
the parse. Sorting all suffixes would bring equal ones together; as only equality to a fixed depth
matters, suffixes are grouped by a hash of their first bytes instead, in a few shuffles:

1. The place with the lowest rolling hash among the first `REACH` of a passage is its anchor. It depends on
   the passage alone, so a repeated passage always holds a repeated context: the `CONTEXT` bytes from its
   anchor on. Anchors are rarer than triggers. Triggers with no repeated context near by are dropped.
2. Of the rest, those whose first `LENGTH` bytes repeat are repeated passages that start at a trigger.
   Two neighbouring ones cover all passages that start between them.
3. Passages that start between triggers are compared one by one only where that does not settle it:
   at the edges of repeated stretches. One that starts k bytes before a trigger needs LENGTH - k equal
   bytes from there on. So starts are parted into `BANDS` by k, and a band is looked at only where as many
   bytes repeat as its farthest start needs. Most triggers lie close together and have no far starts.

A stretch of `REACH` bytes without trigger (a ruler of dashes, say) has each later position as a suffix
of its own. Hashes have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from quarterlens.llm.tables import stored
from quarterlens.llm.words import chunks, mix, text_bytes
from quarterlens.session import read_table

LENGTH = 400
TRIGGER = 56
REACH = 280
CONTEXT = LENGTH - REACH + 1
#: Nearest and farthest start of each band, in bytes before a trigger; the first band is the trigger itself.
BANDS = [(0, 0), (1, 55), (56, 140), (141, 210), (211, REACH - 1)]
_BASE = 0x9E3779B97F4A7C15
_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        x = np.full(size, base, np.uint64)
        x[0] = 1
        out.append(np.multiply.accumulate(x))
    return out[0], out[1]


class Rolling:
    """Hashes of any substring of a byte array in constant time."""

    def __init__(self, data: np.ndarray) -> None:
        up, self.down = _powers(1 << max(20, len(data).bit_length()))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[data] * up[: len(data)], out=self.sums[1:])

    def hash(self, start: np.ndarray, length: int) -> np.ndarray:
        return mix((self.sums[start + length] - self.sums[start]) * self.down[start]).view(np.int64)


def _eights(data: np.ndarray) -> np.ndarray:
    """A hash of the eight bytes from each position on."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return mix(np.ndarray(len(data), dtype="<u8", buffer=padded, strides=(1,)) + np.uint64(1))


def _over_windows(pick: np.ufunc, x: np.ndarray, size: int) -> np.ndarray:
    """`pick` (minimum or maximum) of each `size` neighbouring values."""
    width = 1
    while 2 * width <= size:
        x, width = pick(x[:-width], x[width:]), 2 * width
    return pick(x[: len(x) - size + width], x[size - width :])


def _anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions whose hash is the lowest of some `REACH` neighbouring ones and that a context follows, and their text."""
    low = (_eights(data) >> np.uint64(32)).astype(np.uint32)
    least = _over_windows(np.minimum, np.pad(low, REACH - 1, constant_values=2**32 - 1), REACH)
    at = np.flatnonzero(_over_windows(np.maximum, least, REACH) == low)
    doc = np.searchsorted(offsets, at, "right") - 1
    fits = at + CONTEXT <= offsets[doc + 1]
    return at[fits], doc[fits]


def _suffixes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of the suffixes to compare, their text, and the distance to the trigger before (0: no trigger)."""
    at = np.flatnonzero(_eights(data) % np.uint64(TRIGGER) == 0)
    doc = np.searchsorted(offsets, at, "right") - 1
    real = at + 8 <= offsets[doc + 1]
    at, doc = at[real], doc[real]
    before = np.where(np.r_[True, doc[1:] != doc[:-1]] if len(at) else np.zeros(0, bool), offsets[doc] - 1, np.r_[0, at[:-1]][: len(at)])
    # Stretches without trigger: from the last trigger of a text, or its start, to the next trigger or the end.
    low = np.concatenate([before, np.full(len(offsets) - 1, -1)])
    high = np.concatenate([at, offsets[1:]])
    last = offsets[:-1] - 1
    if len(at):
        np.maximum.at(last, doc, at)
    low[len(at) :] = last
    wide = np.flatnonzero(high - low > REACH)
    size = high[wide] - low[wide] - REACH
    free = np.repeat(low[wide] + REACH, size) + np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    every = np.concatenate([at, free])
    owner = np.concatenate([doc, np.searchsorted(offsets, free, "right") - 1])
    gap = np.concatenate([at - before, np.zeros(len(free), np.int64)])
    fits = every + CONTEXT <= offsets[owner + 1]
    return every[fits], owner[fits], gap[fits]


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch.column("text_key").to_numpy(zero_copy_only=False)
        for begin, stop in chunks(batch.column("text")):
            data, offsets = text_bytes(batch.column("text").slice(begin, stop - begin))
            at, doc = _anchors(data, offsets)
            yield pa.record_batch({"context": Rolling(data).hash(at, CONTEXT), "text_key": keys[begin + doc], "at": (at - offsets[doc]).astype(np.int32)})


def _listed(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple]:
    """Parts of the batches with their bytes, text offsets, and the values listed in `column` with their texts."""
    for batch in batches:
        for begin, stop in chunks(batch.column("text"), 1 << 18):
            part = batch.slice(begin, stop - begin)
            lists = part.column(column)
            doc = np.repeat(np.arange(stop - begin), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            yield part, *text_bytes(part.column("text")), lists.flatten(), doc


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each trigger near a repeated context and each band with starts before it: a hash of the bytes that all these starts share."""
    for part, data, offsets, anchors, owner in _listed(batches, "anchors"):
        near_by = np.zeros(len(data) + 2 * REACH, np.int32)
        anchors = anchors.to_numpy(zero_copy_only=False) + offsets[owner]
        np.add.at(near_by, anchors + 1, 1)
        np.add.at(near_by, anchors + 2 * REACH, -1)
        at, doc, gap = _suffixes(data, offsets)
        wanted = np.cumsum(near_by)[at + REACH] > 0
        at, doc, gap = at[wanted] - offsets[doc[wanted]], doc[wanted], np.minimum(gap[wanted], LENGTH + 1)
        rolling, room = Rolling(data), np.diff(offsets)[doc] - at
        for band, (near, far) in enumerate(BANDS):
            on = np.flatnonzero((room >= LENGTH - far) & ((gap > near) | (gap == 0) & (far in (0, REACH - 1))))
            yield pa.record_batch({"passage": rolling.hash(at[on] + offsets[doc[on]], LENGTH - far), "text_no": part.column("text_no").to_numpy()[doc[on]],
                                   "at": at[on].astype(np.int32), "copies": part.column("copies").to_numpy()[doc[on]],
                                   "gap": gap[on].astype(np.int16), "band": np.full(len(on), band, np.int8)})


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of the passages that start at the positions listed in `edges`."""
    for part, data, offsets, starts, doc in _listed(batches, "edges"):
        at = starts.to_numpy(zero_copy_only=False).astype(np.int64)
        fits = (at >= 0) & (at + LENGTH <= np.diff(offsets)[doc])
        at, doc = at[fits], doc[fits]
        yield pa.record_batch({"passage": Rolling(data).hash(at + offsets[doc], LENGTH), "text_no": part.column("text_no").to_numpy()[doc],
                               "at": at.astype(np.int32), "copies": part.column("copies").to_numpy()[doc]})


def _repeated(rows: DataFrame, key: str, places: Column) -> DataFrame:
    """Rows whose `key` has more than one place, `places` adding them up. Rows are shuffled once, not once to count and again to join."""
    return rows.withColumn("places", places.over(Window.partitionBy(key))).where("places > 1").drop("places")


def _settled(shared: DataFrame) -> DataFrame:
    """Add to each repeated band whether whole passages repeat both at its trigger and at the one before."""
    order = Window.partitionBy("text_no").orderBy("at")
    hit = F.max(F.col("band") == 0).over(order.rangeBetween(Window.currentRow, Window.currentRow))
    last = F.max(F.when((F.col("band") == 0) & (F.col("gap") > 0), F.col("at"))).over(order.rangeBetween(Window.unboundedPreceding, -1))
    near = F.coalesce(last == F.col("at") - F.col("gap"), F.lit(False)) & F.col("gap").between(1, LENGTH)
    return shared.withColumn("settled", hit & near)


def _cut(text: bytes, starts: np.ndarray) -> tuple[int, int, str]:
    """Bytes removed, number of removed runs, and the hash of what is left."""
    edge = np.zeros(len(text) + 1, np.int32)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + LENGTH, -1)
    gone = np.cumsum(edge[:-1]) > 0
    left = np.frombuffer(text, np.uint8)[~gone]
    return int(gone.sum()), int((np.diff(np.r_[0, gone.astype(np.int8)]) == 1).sum()), sha256(left.tobytes()).hexdigest()


def _results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, copies, starts in zip(*(batch.column(c) for c in ("text", "copies", "starts"))):
            raw = text.as_py().encode()
            every = copies.as_py() > 1
            at = np.arange(len(raw) - LENGTH + 1) if every else starts.values.to_numpy(zero_copy_only=False) if starts.is_valid else np.zeros(0, np.int64)
            out.append(_cut(raw, at))
        yield pa.record_batch({"text_key": batch.column("text_key"), "n_removed": pa.array([r[0] for r in out], pa.int64()),
                               "n_spans": pa.array([r[1] for r in out], pa.int64()), "kept_sha256": pa.array([r[2] for r in out], pa.string())})


def repeated_passages(docs: DataFrame) -> DataFrame:
    """For each different text that holds repeated passages: text_key, text, copies and starts.

    `starts` lists starts of repeated passages that together cover all of them. A text that occurs in
    several rows (copies > 1) is repeated throughout, and its list may be null.
    """
    rows = docs.select("text", F.xxhash64("text").alias("text_key")).where(F.octet_length("text") >= LENGTH)
    contexts = _repeated(rows.mapInArrow(_contexts, "context long, text_key long, at int"), "context", F.count("*"))
    spots = contexts.groupBy("text_key").agg(F.collect_set("at").alias("anchors"))
    texts = rows.join(spots, "text_key").groupBy("text_key").agg(F.first("text").alias("text"), F.count("*").alias("copies"), F.first("anchors").alias("anchors"))
    # Tables of places name texts by number, which takes less room than a hash.
    texts = stored(texts.withColumn("text_no", F.monotonically_increasing_id()), "texts_with_repeats")

    whole = "passage long, text_no long, at int, copies long"
    shared = _repeated(texts.mapInArrow(_bands, f"{whole}, gap short, band byte"), "passage", F.sum("copies"))
    shared = stored(_settled(shared.select("text_no", "at", "gap", "band", F.when(F.col("band") > 0, F.col("passage")).alias("passage"))), "repeated_bands")
    at_trigger = shared.where("band = 0").select("text_no", "at")
    known = shared.where("band > 0")
    unclear = known.where("not settled").select("passage").distinct()
    near, far = (F.element_at(F.array(*(F.lit(b[i]) for b in BANDS)), F.col("band") + 1) for i in (0, 1))
    between = F.when(F.col("gap") == 0, F.array(F.col("at") - REACH + 1)).otherwise(
        F.sequence(F.col("at") - F.least(far, F.col("gap") - 1), F.col("at") - near))
    edges = known.join(unclear, "passage").groupBy("text_no").agg(F.flatten(F.collect_list(between)).alias("edges"))
    at_edge = _repeated(texts.select("text_no", "text", "copies").join(edges, "text_no").mapInArrow(_passages, whole), "passage", F.sum("copies")).select("text_no", "at")
    starts = at_trigger.unionAll(at_edge).groupBy("text_no").agg(F.collect_set("at").alias("starts"))
    return texts.drop("anchors").join(starts, "text_no", "left").where("copies > 1 or starts is not null").drop("text_no")


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of each document that belong to repeated passages, and a hash of the text without them.

    Null texts count as empty. Texts shorter than a passage lose nothing.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = repeated_passages(docs).mapInArrow(_results, "text_key long, n_removed long, n_spans long, kept_sha256 string")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.octet_length(text).cast("long").alias("n_bytes"),
                       F.sha2(text.cast("binary"), 256).alias("whole_sha256"))
    return rows.join(found, "text_key", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"), F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
        F.coalesce("kept_sha256", "whole_sha256").alias("kept_sha256"))
