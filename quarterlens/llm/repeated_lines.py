"""Delete lines that an earlier document, or an earlier place in the same one, already has.

Three things count as a repeat: two neighbouring lines that were there before in the same order, a line
of `LONG` words or more, and a text that consists of one line, however short, if an earlier text
is that same line. Longer runs are made of pairs. So every repeated run goes, while a short line that
occurs everywhere stays wherever its neighbours are new. The first occurrence stays.

Lines are compared without white space at their ends, and blank lines are passed over. Documents are
ordered by doc_id, then by a hash of the text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from quarterlens.llm.tables import stored
from quarterlens.llm.words import mix
from quarterlens.session import read_table

#: Words from which a line counts by itself; headings, greetings and other stock lines are shorter.
LONG = 20
_PAIR, _LINE, _WHOLE = (np.uint64(i) for i in range(3))


def line_hashes(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lines of a text that are not blank, and which of them are long."""
    lines = [s for line in (text or "").split("\n") if (s := line.strip())]
    hashes = np.frombuffer(b"".join(hashlib.blake2b(s.encode(), digest_size=8).digest() for s in lines), dtype=np.uint64)
    return hashes, np.array([len(s.split(None, LONG - 1)) == LONG for s in lines], bool)


def fingerprints(lines: np.ndarray, long: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First line, number of lines and hash of everything in a text that may be a repeat."""
    alone = np.flatnonzero(long)
    pairs = mix(mix(lines[:-1] + _PAIR) + lines[1:])
    whole = lines[: len(lines) == 1]
    at = np.concatenate([np.arange(len(pairs)), alone, np.zeros(len(whole), np.int64)])
    size = np.repeat([2, 1], [len(pairs), len(alone) + len(whole)])
    return at, size, np.concatenate([pairs, mix(lines[alone] + _LINE), mix(whole + _WHOLE)])


def _prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [fingerprints(*line_hashes(t)) for t in batch.column("text").to_pylist()]
        owner = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))
        at, size, value = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))
        yield pa.record_batch({"doc_id": batch.column("doc_id").take(owner), "text_hash": batch.column("text_hash").take(owner),
                               "low": at, "high": at + size, "print": value.view(np.int64)})


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Runs of lines to delete: doc_id, text_hash, and runs, a list of (low, high) over lines that are not blank."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    prints = stored(docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        _prints, f"doc_id {id_type}, text_hash long, low long, high long, print long"), "line_fingerprints")
    place = F.struct("doc_id", "text_hash", "low")
    first = prints.groupBy("print").agg(F.min(place).alias("first"), F.count("*").alias("places")).where("places > 1")
    later = prints.join(first, "print").where(place > F.col("first"))
    return later.groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("low", "high")).alias("runs"))


def _without(text: str | None, runs: list | None) -> tuple[str | None, int, int]:
    lines, n, gone, out = (text or "").split("\n"), 0, 0, []
    dead = {i for r in runs or [] for i in range(r["low"], r["high"])}
    for line in lines:
        if line.strip():
            n += 1
            if n - 1 in dead:
                gone += 1
                continue
        out.append(line)
    return (text if not gone else "\n".join(out)), n, gone


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Delete later repeated runs of lines from `text`, and add n_lines and n_removed; other columns stay.

    Null and empty texts stay as they are, with no lines. Rows that repeat both doc_id and text count
    as one document and get equal results.
    """
    docs = docs.drop("n_lines", "n_removed")
    columns = docs.columns
    runs = repeated_runs(docs)
    rows = docs.withColumn("_hash", F.xxhash64("text")).alias("d").join(
        runs.alias("r"), F.expr("d._hash = r.text_hash and d.doc_id <=> r.doc_id"), "left").select("d.*", F.col("r.runs").alias("_runs")).drop("_hash")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [_without(t, r) for t, r in zip(batch.column("text").to_pylist(), batch.column("_runs").to_pylist())]
            yield pa.record_batch({c: batch.column(c) for c in columns} | {
                "text": pa.array([d[0] for d in done], batch.schema.field("text").type),
                "n_lines": pa.array([d[1] for d in done], pa.int64()), "n_removed": pa.array([d[2] for d in done], pa.int64())})

    fields = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), "n_lines long, n_removed long"])
    return rows.mapInArrow(clean, fields)


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the runs of lines that were already there before it."""
    return drop_repeated_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
