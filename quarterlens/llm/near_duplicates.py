"""Near-duplicate documents by bottom-k sketches of their word shingles.

A document's set holds its distinct five-word shingles. One hash function orders all shingles; a
document keeps its `SKETCH` lowest values. Inverted lists over three neighbouring retained values
give the candidates: two sets that differ little agree on most of their lowest values, so they
share such a run. Sets of up to `SHORT` shingles are also listed by two neighbouring values, since one
more shingle can part all runs of three. For sets that fit into their sketches a shared run is then
certain at a similarity of 0.8 or more, the lowest that can be asked for; for larger ones the chance to
miss a pair is below one in ten million at exactly 0.8, and one in a billion at 0.85. A common passage
alone rarely fills three neighbouring places, so it does not tie all its documents together.

Candidates are then filtered by the similarity that the sketch of the union estimates, and
confirmed on the full sets. Documents with equal sets are one node from the start. In a list, all
members are first compared with the member that shares most with others; afterwards only members
that are still in different components are compared. A large group of copies thus costs one
comparison per member, not one per pair, and no link between components is lost.

Each document also keeps the parity of its shingles in `LANES` * 64 classes. Two sets differ in at least
as many shingles as they have classes of different parity, so pairs that differ in too many are
rejected inside the join, before they become rows. This never rejects a link. There are so many classes that
shingles seldom share one, so that texts just below the limit are rejected too: in a large group of
these, pairs grow with the square of its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from quarterlens.llm.components import components
from quarterlens.llm.tables import stored
from quarterlens.llm.words import chunks, mix, sets_by_text, shingle_hashes, split_words, text_bytes
from quarterlens.session import read_table

SHINGLE = 5
SKETCH = 48
RUN = 3
SHORT = 5
LANES = 32
PARITY = [f"parity_{i}" for i in range(LANES)]
_END = np.uint64(2**64 - 1)


def least_shared(percent: int) -> int:
    """Shared values among the lowest SKETCH of a union that a link at `percent` falls short of once in ten million."""
    p, below, n = percent / 100, 0.0, -1
    while below <= 1e-7 and n < SKETCH:
        n += 1
        below += comb(SKETCH, n) * p**n * (1 - p) ** (SKETCH - n)
    return n


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin, stop in chunks(batch.column("text")):
            words = split_words(*text_bytes(batch.column("text").slice(begin, stop - begin)))
            values, owner = sets_by_text(*shingle_hashes(words, SHINGLE))
            n = stop - begin
            size = np.bincount(owner, minlength=n)
            place = np.arange(len(values)) - (np.cumsum(size) - size)[owner]
            low = np.full((n, SKETCH), _END)
            few = place < SKETCH
            low[owner[few], place[few]] = values[few]
            total = np.concatenate([[0], np.cumsum(mix(values), dtype=np.uint64)]).astype(np.uint64)
            ends = np.cumsum(size)
            node = mix(total[ends] - total[ends - size] + size.astype(np.uint64))
            odd, lane = np.zeros(LANES * n, np.uint64), (values >> np.uint64(6)) % np.uint64(LANES)
            np.bitwise_xor.at(odd, lane.astype(np.int64) * n + owner, np.uint64(1) << (values & np.uint64(63)))
            parity = dict(zip(PARITY, odd.view(np.int64).reshape(LANES, n)))
            yield pa.record_batch({"doc_id": batch.column("doc_id").slice(begin, n), "text_hash": batch.column("text_hash").slice(begin, n),
                                   "node": node.view(np.int64), "n_shingles": size.astype(np.int64),
                                   "sketch": pa.array([row.tobytes() for row in low], pa.binary()), **parity})


def _unpack(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint64).reshape(len(column), SKETCH)


def _postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each run of neighbouring sketch values; a shorter sketch is one run. Short sets add their runs of two."""
    for batch in batches:
        if not batch.num_rows:
            continue
        low, node = _unpack(batch.column("sketch")), batch.column("node").to_numpy()
        short = low[:, SHORT] == _END
        for low, node, run in ((low, node, RUN), (low[short, :SHORT], node[short], RUN - 1)):
            n = low.shape[1] - run + 1
            key = np.zeros((len(low), n), np.uint64)
            for i in range(run):
                key = mix(key + low[:, i : i + n] + np.uint64(i + 1))
            real = low[:, run - 1 :] != _END
            real[:, 0] = True
            yield pa.record_batch({"key": key[real].view(np.int64), "node": np.repeat(node, real.sum(axis=1))})


def _alike(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Pairs whose lowest SKETCH values of the union are shared often enough."""
    for batch in batches:
        if not batch.num_rows:
            continue
        both = np.sort(np.concatenate([_unpack(batch.column("sketch_a")), _unpack(batch.column("sketch_b"))], axis=1), axis=1)
        twice = np.zeros(both.shape, bool)
        twice[:, 1:] = (both[:, 1:] == both[:, :-1]) & (both[:, 1:] != _END)
        kinds = np.cumsum(~twice & (both != _END), axis=1)
        shared = (twice & (kinds <= SKETCH)).sum(axis=1)
        union = np.minimum(kinds[:, -1], SKETCH)
        keep = shared * SKETCH >= least * union
        yield pa.record_batch({"a": batch.column("a").filter(pa.array(keep)), "b": batch.column("b").filter(pa.array(keep))})


def _confirmed(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs whose full shingle sets are similar enough."""
    for batch in batches:
        for begin, stop in chunks(batch.column("text_a")):
            n, sets = stop - begin, []
            for side in ("text_a", "text_b"):
                words = split_words(*text_bytes(batch.column(side).slice(begin, n)))
                sets.append(sets_by_text(*shingle_hashes(words, SHINGLE)))
            values, owner = (np.concatenate(x) for x in zip(*sets))
            distinct = np.bincount(sets_by_text(values, owner)[1], minlength=n)
            shared = np.bincount(owner, minlength=n) - distinct
            keep = pa.array((100 * shared >= percent * distinct) & (distinct > 0))
            yield pa.record_batch({c: batch.column(c).slice(begin, n).filter(keep) for c in ("a", "b")})


def _may_link(a: str, b: str, percent: int):
    """Whether the sizes and parities of two sets allow a link; `a` and `b` name structs."""
    sizes = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    differ = sum((F.bit_count(F.col(f"{a}.{p}").bitwiseXOR(F.col(f"{b}.{p}"))) for p in PARITY), F.lit(0))
    return (100 * F.least(*sizes) >= percent * F.greatest(*sizes)) & ((100 + percent) * differ <= (100 - percent) * (sizes[0] + sizes[1]))


def _links(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Those of the candidate pairs (a, b) that are near duplicates."""
    for side in ("a", "b"):
        pairs = pairs.join(nodes.select(F.col("node").alias(side), F.col("sketch").alias(f"sketch_{side}")), side)
    least = least_shared(percent)
    likely = stored(pairs.mapInArrow(lambda batches: _alike(batches, least), "a long, b long"), "likely_pairs")
    for side in ("a", "b"):
        likely = likely.join(texts.select(F.col("node").alias(side), F.col("text").alias(f"text_{side}")), side)
    return stored(likely.mapInArrow(lambda batches: _confirmed(batches, percent), "a long, b long"), "near_duplicate_links")


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Component of every document: doc_id, text_hash, n_shingles, component_id, kept, chosen_hash.

    Two documents are linked if they share `percent` (80 to 100) or more of the shingles that either has.
    component_id is the lowest doc_id of the component and `kept` marks it. Documents without words
    have no shingle, link with nothing and are kept. Rows without doc_id take part, and are kept only
    where their whole component has no doc_id. Repeated rows get equal results. `text_hash` tells
    rows apart that share a doc_id; `chosen_hash` is that of the row to keep. Other columns of `docs`
    are ignored.
    """
    if not 80 <= percent <= 100:
        raise ValueError("percent must be from 80 to 100")
    marks = stored(docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        _sketch, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_hash long, node long, n_shingles long, sketch binary, "
        + ", ".join(f"{p} long" for p in PARITY)), "sketches")
    some = marks.where("n_shingles > 0")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash", "n_shingles", "sketch", *PARITY))
    nodes = stored(some.groupBy("node").agg(first.alias("first")).select("node", "first.*"), "shingle_sets")

    shape = nodes.select("node", F.struct("n_shingles", *PARITY).alias("shape"))
    postings = nodes.mapInArrow(_postings, "key long, node long")
    # Near copies share many lists that have the same members; one of those will do.
    same = [F.bit_xor(F.xxhash64("node", F.lit(i))).alias(f"set_{i}") for i in range(2)]
    lists = postings.groupBy("key").agg(F.count("*").alias("members"), *same).where("members > 1")
    lists = lists.groupBy("members", "set_0", "set_1").agg(F.min("key").alias("key")).select("key", "members")
    lists = stored(postings.join(lists, "key"), "shared_lists")
    wanted = lists.select("node").distinct().join(nodes, "node").select("node", "doc_id", "text_hash")
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).alias("d").join(
        wanted.alias("w"), F.expr("d.text_hash = w.text_hash and d.doc_id <=> w.doc_id")).select("w.node", "d.text")
    texts = stored(texts, "candidate_texts")

    weight = lists.groupBy("node").agg(F.sum("members").alias("weight"))
    leaders = lists.join(weight, "node").groupBy("key").agg(F.max(F.struct("weight", "node"))["node"].alias("top"))
    stars = lists.join(leaders, "key").where("node != top").select(F.least("node", "top").alias("a"), F.greatest("node", "top").alias("b")).distinct()
    for side in ("a", "b"):
        stars = stars.join(shape.select(F.col("node").alias(side), F.col("shape").alias(f"shape_{side}")), side)
    stars = stored(stars.where(_may_link("shape_a", "shape_b", percent)).select("a", "b"), "star_pairs")
    links = _links(stars, nodes, texts, percent)

    label = components(links)
    sides = lists.join(label, "node", "left").select("key", "node", F.coalesce("label", "node").alias("label"))
    by_label = sides.groupBy("key", "label").agg(F.count("*").alias("size")).groupBy("key").agg(
        F.max(F.struct("size", "label"))["label"].alias("main"), F.count("*").alias("labels")).where("labels > 1")
    sides = stored(sides.join(by_label, "key").join(shape, "node"), "open_lists")
    others = sides.where("label != main").select("key", F.col("node").alias("x"), F.col("shape").alias("shape_x"), F.col("label").alias("lx"))
    crossing = sides.join(others, "key").where((F.col("label") != F.col("lx")) & _may_link("shape", "shape_x", percent)).select(
        F.least("node", "x").alias("a"), F.greatest("node", "x").alias("b")).distinct().join(stars, ["a", "b"], "left_anti")
    label = components(links.unionAll(_links(crossing, nodes, texts, percent)))

    grouped = nodes.join(label, "node", "left").select("node", "no_id", "doc_id", "text_hash", F.coalesce("label", "node").alias("label"))
    best = grouped.groupBy("label").agg(F.min(F.struct("no_id", "doc_id", "text_hash")).alias("best"))
    owner = grouped.join(best, "label").select("node", F.col("best.doc_id").alias("component_id"), F.col("best.text_hash").alias("chosen_hash"))
    out = some.drop("sketch", *PARITY).join(owner, "node").unionByName(
        marks.where("n_shingles = 0").drop("sketch", *PARITY).withColumns({"component_id": F.col("doc_id"), "chosen_hash": F.col("text_hash")}))
    return out.select("doc_id", "text_hash", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "chosen_hash")


def drop_near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Keep one row of each near-duplicate component, with all its columns; rows without words all stay."""
    found = near_duplicates(docs, percent).where("n_shingles > 0 and kept and text_hash = chosen_hash")
    keep = found.groupBy("doc_id", "text_hash").agg(F.count("*").alias("copies"))
    rows = docs.withColumn("_hash", F.xxhash64("text"))
    words = F.coalesce(F.col("text"), F.lit("")).rlike("[^\\x20\\x09-\\x0D]")
    joined = rows.where(words).alias("d").join(keep.alias("k"), F.expr("d._hash = k.text_hash and d.doc_id <=> k.doc_id"))
    once = joined.where("k.copies = 1").select("d.*")
    again = joined.where("k.copies > 1").select("d.*").dropDuplicates(["doc_id", "_hash"])
    return once.unionByName(again).drop("_hash").unionByName(docs.where(~words))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate component of every document, and whether it is the one to keep."""
    return near_duplicates(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_shingles", "component_id", "kept")
