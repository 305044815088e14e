"""Find passwords, keys and tokens that were left in texts.

Strings of known form are always reported: an assignment to a sensitive name, an access key id and a long
hexadecimal number. Other strings are candidates if they mix letters and digits and follow a sensitive
word closely, and are reported if they are new to their surroundings: each candidate is compressed with a
Zstandard dictionary made of frequent identifiers and of the text around it. A version number, a
host name or a placeholder that the corpus knows shrinks to a few bytes, while a random key stays as long
as it is. `novelty` is that compressed size for each character, and known forms have it too.

The identifiers are the words that stand near sensitive words in the most different surroundings,
counted over all documents. A secret in many copies of a page has the same surroundings in each, so it does
not count as known.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F

from quarterlens.llm.tables import free_name
from quarterlens.session import read_table

#: Forms that are always reported: pattern, the group whose length counts, and the least length.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ["assign", "access", "hex", "novel"]

SENSITIVE = re.compile(r"passw(?:or)?d|passphrase|secret|token|(?:api|access|private|account|signing)[_ -]?key|credential|bearer|authorization", re.ASCII | re.IGNORECASE)
#: Each sensitive word contains one of these.
HINTS = ["passw", "passphrase", "secret", "token", "key", "credential", "bearer", "authorization"]
CANDIDATE = re.compile(r"(?<![\w@./+=-])(?=[A-Za-z+/_.=-]*[0-9])(?=[0-9+/_.=-]*[A-Za-z])[A-Za-z0-9+/_.=-]{12,}(?!@)", re.ASCII)
#: Characters between a sensitive word and a candidate, at most, and characters of surroundings on either side.
REACH = 64
AROUND = 160
#: Bytes left for each character from which a candidate counts as new.
NEW = 0.8
DICTIONARY_BYTES = 1 << 15
LEAST_SURROUNDINGS = 5


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words near sensitive words, each with the four words on either side."""
    for batch in batches:
        found = set()
        for text in batch.column("text").to_pylist():
            for m in SENSITIVE.finditer(text):
                near = text[max(0, m.start() - AROUND) : m.end() + AROUND].split()
                found.update((w, " ".join(near[max(0, i - 4) : i + 5])) for i, w in enumerate(near))
        yield pa.record_batch({"word": pa.array([f[0] for f in found], pa.string()), "around": pa.array([f[1] for f in found], pa.string())})


def identifier_dictionary(docs: DataFrame) -> bytes:
    """Words near sensitive words in the most surroundings, DICTIONARY_BYTES at most, the most frequent last."""
    low = F.lower("text")
    hinted = docs.where(F.greatest(F.lit(False), *(low.contains(h) for h in HINTS))).select("text")
    pairs = hinted.mapInArrow(_near_words, "word string, around string").where("length(word) between 3 and 64").distinct()
    counts = pairs.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_SURROUNDINGS)
    words = [r["word"] for r in counts.orderBy(F.desc("n"), "word").limit(DICTIONARY_BYTES // 4).collect()]
    return " ".join(reversed(words)).encode()[-DICTIONARY_BYTES:]


def novelty(text: str, start: int, end: int, identifiers: bytes) -> float:
    """Compressed bytes for each character of text[start:end], given the identifiers and the surroundings."""
    around = f"{text[max(0, start - AROUND) : start]} {text[end : end + AROUND]}".encode()
    known = zstandard.ZstdCompressionDict(identifiers + around, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    settings = zstandard.ZstdCompressionParameters.from_level(
        6, format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=False, write_checksum=False, write_dict_id=False, min_match=3)
    packer = zstandard.ZstdCompressor(dict_data=known, compression_params=settings)
    return (len(packer.compress(text[start:end].encode())) - len(packer.compress(b""))) / (end - start)


def text_secrets(text: str, identifiers: bytes) -> list[dict]:
    """Secrets of one text, by start and kind; positions count characters, and `end` is exclusive."""
    low = text.lower()
    hinted = any(h in low for h in HINTS)
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8] if hinted else []
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    known, words = list(spans), [m.end() for m in SENSITIVE.finditer(text)] if hinted else []
    for m in CANDIDATE.finditer(text) if words else ():
        last = bisect_right(words, m.start()) - 1
        close = last >= 0 and m.start() - words[last] <= REACH
        if close and not any(s < m.end() and m.start() < e for s, _, e in known) and novelty(text, *m.span(), identifiers) >= NEW:
            spans.append((m.start(), 3, m.end()))
    return [{"kind": KINDS[k], "start": s, "end": e, "novelty": novelty(text, s, e, identifiers)} for s, k, e in sorted(spans)]


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add `secrets`, a list of (kind, start, end, novelty), to every document.

    Kinds are assign, access, hex and novel, as described above. Null and empty texts have an empty
    list. Repeated rows get equal results. All columns of `docs` stay; if one is named `secrets`, the result
    is named `secrets_`.
    """
    name = free_name(docs.columns, "secrets")
    shared = docs.sparkSession.sparkContext.broadcast(identifier_dictionary(docs))
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("novelty", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_secrets(t or "", shared.value) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)], [*batch.schema.names, name])

    fields = [*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), f"{name} array<struct<kind:string,start:int,end:int,novelty:double>>"]
    return docs.mapInArrow(run, ", ".join(fields))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts and digest of the known forms, and all spans."""
    found = find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    known = F.filter("secrets", lambda s: s["kind"] != "novel")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"),
                        listed("secrets").alias("spans"), count("novel"))
