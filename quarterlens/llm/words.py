"""Array tokeniser: the words of many texts at once, as 64-bit hashes.

Words are runs of bytes other than ASCII white space (0x20, 0x09 to 0x0D), with A to Z lower-cased.
The texts of an Arrow batch lie in one byte buffer, so splitting and hashing are a few array
operations instead of a Python step per word. Null texts count as empty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 1 << 16
LONG_WORD = 256

SPACE = np.zeros(256, dtype=bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text begins in it."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    body = column.buffers()[2]
    data = np.frombuffer(body, dtype=np.uint8) if body else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about `size` bytes of text each, one text at least and CHUNK_ROWS at most."""
    total, begin = np.cumsum(pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64) + 1), 0
    while begin < len(column):
        stop = max(begin + 1, int(np.searchsorted(total, (total[begin - 1] if begin else 0) + size, "right")))
        stop = min(stop, begin + CHUNK_ROWS)
        yield begin, stop
        begin = stop


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes data[start:end] of each span, eight bytes at a step."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=(1,))
    size = end - start
    out = mix(size.astype(np.uint64) * _STEP + (eight[start] & _KEEP[np.minimum(size, 8)]))
    on = np.flatnonzero((size > 8) & (size <= LONG_WORD))
    done = 8
    while len(on):
        left = size[on] - done
        out[on] = mix(out[on] * _STEP + (eight[start[on] + done] & _KEEP[np.minimum(left, 8)]))
        done += 8
        on = on[left > 8]
    for i in np.flatnonzero(size > LONG_WORD):
        out[i] = int.from_bytes(hashlib.blake2b(data[start[i] : end[i]].tobytes(), digest_size=8).digest(), "little")
    return out


@dataclass
class Words:
    """Words of consecutive texts: hash and byte span of each; text i has the words first[i]:first[i + 1]."""

    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def doc(self) -> np.ndarray:
        """For each word, the position of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def split_words(data: np.ndarray, offsets: np.ndarray, fold_case: bool = True) -> Words:
    """Words of the texts data[offsets[i]:offsets[i + 1]]; without `fold_case`, Ab and ab differ."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(SPACE[data], out=inside[1:-1])
    edge = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edge[::2], edge[1::2]
    joins = np.unique(offsets[(offsets > 0) & (offsets < len(data))])
    joins = joins[inside[joins] & inside[joins + 1]]  # a text that follows another without white space between
    if len(joins):
        start, end = np.sort(np.concatenate([start, joins])), np.sort(np.concatenate([end, joins]))
    hashed = np.frombuffer(data.tobytes().lower(), dtype=np.uint8) if fold_case else data
    return Words(span_hashes(hashed, start, end), start, end, np.searchsorted(start, offsets))


def shingle_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of `width` words inside a text, with the position of its text.

    A text with fewer words, but at least one, gives its whole word sequence as one shingle.
    """
    h, counts = words.hashes, words.counts
    n = max(len(h) - width + 1, 0)
    out = np.zeros(n, np.uint64)
    for i in range(width):
        out = mix(out * _STEP + h[i : i + n])
    doc = words.doc
    whole = doc[:n] == doc[width - 1 :][:n]
    out, owner = out[whole], doc[:n][whole]
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        value = np.zeros(len(short), np.uint64)
        for i in range(width - 1):
            on = counts[short] > i
            value[on] = mix(value[on] * _STEP + h[words.first[short[on]] + i])
        value = mix(value + counts[short].astype(np.uint64))
        out, owner = np.concatenate([out, value]), np.concatenate([owner, short])
        order = np.argsort(owner, kind="stable")
        out, owner = out[order], owner[order]
    return out, owner


def sets_by_text(values: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of each text, ascending within a text; `owner` is a position in one chunk."""
    order = np.argsort(values)
    order = order[np.argsort(owner[order].astype(np.uint16), kind="stable")]
    values, owner = values[order], owner[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[new], owner[new]
