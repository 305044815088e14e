"""Find stretches of text that repeat the same words over and over, and collapse each to its first turn.

A run is a stretch of words in which words q apart are equal, q being the smallest such distance, with
at least `TURNS` turns and `SHORTEST` words, that no neighbouring word extends.

The suffixes of a text are sorted by doubling, which also gives the common prefix (LCP) of neighbours
in that order. Classes of suffixes are then united in order of decreasing LCP, as Kruskal's algorithm
joins trees; each class keeps its positions in text order. When two positions become neighbours in a
class and lie within the LCP of each other, the text repeats itself from one to the other: they seed a
run, whose period is their distance. Every run is seeded by its first position and the one a period later.

Texts are independent of each other, so the work is one pass without a shuffle.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quarterlens.llm.tables import free_name
from quarterlens.llm.words import Words, chunks, split_words, text_bytes

TURNS = 4
SHORTEST = 6
#: The LCP between the first two turns of the shortest run.
LEAST_LCP = min(max(SHORTEST, TURNS * q) - q for q in range(1, SHORTEST + 1))


def _groups(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order that sorts `key`, and for each sorted place the first place with an equal key."""
    order = np.argsort(key, kind="stable")
    new = np.ones(len(key), bool)
    new[1:] = key[order][1:] != key[order][:-1]
    return order, np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))


def suffix_neighbours(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring suffixes of the same text in sorted order, and their common prefix, from LEAST_LCP words on."""
    n, doc, stop = len(words.hashes), words.doc, words.first[words.doc + 1]
    order, first = _groups(words.hashes)
    again = np.argsort(doc[order], kind="stable")  # by text, then by word
    order, first = order[again], first[again]
    new = np.ones(n, bool)
    new[1:] = (first[1:] != first[:-1]) | (doc[order][1:] != doc[order][:-1])
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    levels, width = [rank.astype(np.int32)], 1
    while True:
        size = np.bincount(rank, minlength=n)
        open_at = np.flatnonzero(size[rank] > 1)
        if not len(open_at):
            break
        ahead = open_at + width
        then = np.where(ahead < stop[open_at], rank[np.minimum(ahead, n - 1)] + 1, 0)
        order, first = _groups(rank[open_at] * (n + 1) + then)
        at = open_at[order]
        begin = np.maximum.accumulate(np.where(np.concatenate([[True], rank[at][1:] != rank[at][:-1]]), np.arange(len(at)), 0))
        rank = rank.copy()
        rank[at] += first - begin
        levels.append(rank.astype(np.int32))
        width *= 2
    order = np.empty(n, np.int64)
    order[rank] = np.arange(n)
    a, b = order[:-1], order[1:]
    may = (levels[0][a] == levels[0][b]) if n else np.zeros(0, bool)
    a, b = a[may], b[may]
    lcp = np.zeros(len(a), np.int64)
    for k in reversed(range(len(levels))):
        x, y = a + lcp, b + lcp
        inside = (x < stop[a]) & (y < stop[b])
        lcp += np.where(inside & (levels[k][np.minimum(x, n - 1)] == levels[k][np.minimum(y, n - 1)]), 1 << k, 0)
    far = lcp >= LEAST_LCP
    return a[far], b[far], lcp[far]


def run_seeds(a: np.ndarray, b: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Rows (start, period, lcp) of positions that become neighbours while their classes are united."""
    order = np.argsort(-lcp, kind="stable")
    classes: dict[int, list[int]] = {}
    seeds = []
    for x, y, common in zip(a[order].tolist(), b[order].tolist(), lcp[order].tolist()):
        into, small = classes.get(x) or [x], classes.get(y) or [y]
        if len(into) < len(small):
            into, small = small, into
        close = common // (TURNS - 1)
        for p in small:
            at = bisect_left(into, p)
            if at and p - into[at - 1] <= close:
                seeds.append((into[at - 1], p - into[at - 1], common))
            if at < len(into) and into[at] - p <= close:
                seeds.append((p, into[at] - p, common))
            into.insert(at, p)
            classes[p] = into
        classes[x] = classes[y] = into
    return np.array(seeds, np.int64).reshape(-1, 3)


def runs_of(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run, ordered by start and period."""
    start, period, lcp = run_seeds(*suffix_neighbours(words)).T
    length, h = period + lcp, words.hashes
    low, high = words.first[words.doc[start]], words.first[words.doc[start] + 1]
    before, after = np.maximum(start - 1, 0), np.minimum(start + length, len(h) - 1)
    whole = ((start == low) | (h[before] != h[before + period])) & ((start + length == high) | (h[after] != h[after - period]))
    keep = whole & (length >= SHORTEST)
    start, length, period = start[keep], length[keep], period[keep]
    # A stretch may also be seeded by a multiple of its period.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, period = start[new], length[new], period[new]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _joined(data: np.ndarray, words: Words, keep: np.ndarray) -> pa.Array:
    """Each text's kept words, joined by one space."""
    start, end, doc = words.start[keep], words.end[keep], words.doc[keep]
    size = end - start + 1
    to = np.cumsum(size)
    at = np.repeat(start - (to - size), size) + np.arange(to[-1] if len(to) else 0)
    out = np.append(data, np.uint8(32))[at]
    out[to - 1] = 32
    last = np.ones(len(doc), bool)
    last[:-1] = doc[1:] != doc[:-1]
    out = np.delete(out, to[last] - 1)
    lengths = np.bincount(doc, weights=size, minlength=len(words.first) - 1).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(np.maximum(lengths - 1, 0))])
    return pa.LargeStringArray.from_buffers(len(lengths), pa.py_buffer(offsets), pa.py_buffer(out)).cast(pa.string())


def find_runs(docs: DataFrame) -> DataFrame:
    """Add `n_words`, `runs` (start, length and period in words, from 0) and `collapsed` to every document.

    `collapsed` holds the words of the text without those that a run repeats after its first turn,
    joined by single spaces. Null, empty and blank texts have no words, no runs and an empty
    `collapsed`. Repeated rows get equal results. All columns of `docs` stay; where one has the name of a
    result, the result's name ends in an underscore.
    """
    names = [free_name(docs.columns, c) for c in ("n_words", "runs", "collapsed")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, stop in chunks(batch.column("text")):
                rows = batch.slice(begin, stop - begin)
                data, offsets = text_bytes(rows.column("text"))
                words = split_words(data, offsets, fold_case=False)
                start, length, period = runs_of(words)
                turn = np.zeros(len(words.hashes) + 1, np.int64)
                np.add.at(turn, start + period, 1)
                np.add.at(turn, start + length, -1)
                doc = words.doc[start]
                found = pa.StructArray.from_arrays([pa.array(x) for x in (start - words.first[doc], length, period)], ["start", "length", "period"])
                lists = pa.ListArray.from_arrays(np.searchsorted(doc, np.arange(rows.num_rows + 1)).astype(np.int32), found)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(words.counts), lists, _joined(data, words, np.cumsum(turn)[:-1] == 0)], [*rows.schema.names, *names])

    fields = [*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), f"{names[0]} long",
              f"{names[1]} array<struct<start:long,length:long,period:long>>", f"{names[2]} string"]
    return docs.mapInArrow(run, ", ".join(fields))
