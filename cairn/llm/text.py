"""Words, windows and hashes of whole batches of texts, as NumPy arrays.

Tasks call these helpers on Arrow batches. Texts of any length are handled in
slices, so the temporary arrays stay small while every character is read.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters that one NumPy pass handles at most (a single longer word is kept whole).
SLICE_CHARS = 1 << 21
#: Characters that are hashed in one pass; each needs up to 60 bytes of memory.
HASHED_CHARS = 1 << 19

#: Code points from here on are unassigned or private, apart from variation selectors.
_ASSIGNED = 0x32400

#: Scripts written without spaces between words: there every character counts as a word.
_UNSPACED = ((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF),
             (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF))

_MIX = np.uint64(0x9E3779B97F4A7C15)
_MIX2 = np.uint64(0xD6E8FEB86659FD93)
_BASE = 0x5851F42D4C957F2D
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def id_and_text(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Only the key and the text, so that no other column reaches Python; a null text is empty."""
    return docs.select(F.col(f"`{key}`").cast("long").alias(key),
                       F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))


def keep_rows(docs: DataFrame, kept: Callable[[list[str]], np.ndarray]) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text passes ``kept``. A null text is passed as empty."""
    def chosen(rows):
        for part in parts(rows, SLICE_CHARS):
            yield part.filter(pa.array(kept([t or "" for t in part.column("text").to_pylist()]), pa.bool_()))

    return docs.mapInArrow(chosen, docs.schema)


def parts(batches: Iterable[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
    """Slices of batches whose texts together hold about ``limit`` characters, so that only those become Python strings."""
    for batch in batches:
        for a, b in size_groups(pc.fill_null(pc.utf8_length(batch.column("text")), 0).to_pylist(), limit):
            yield batch.slice(a, b - a)


def row_groups(texts: list[str], limit: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring rows that together hold about ``limit`` characters."""
    return size_groups(map(len, texts), limit)


def size_groups(sizes: Iterable[int], limit: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring rows whose sizes add up to about ``limit``."""
    start, total, end = 0, 0, 0
    for end, size in enumerate(sizes, 1):
        total += size
        if total >= limit:
            yield start, end
            start, total = end, 0
    if start < end:
        yield start, end


@lru_cache(maxsize=1)
def folded_words() -> tuple[np.ndarray, np.ndarray]:
    """Tables by code point: its lower-case form (0 outside words), and whether it is a word alone."""
    fold, alone = np.zeros(0x110000, np.uint32), np.zeros(0x110000, bool)
    for c in range(_ASSIGNED):
        ch = chr(c)
        if ch.isalnum() or unicodedata.category(ch)[0] == "M":
            fold[c] = ord(ch.lower()[0])
    for first, last in _UNSPACED:
        alone[first:last + 1] = fold[first:last + 1] > 0
    return fold, alone


@lru_cache(maxsize=1)
def spaced_words() -> tuple[np.ndarray, np.ndarray]:
    """The same tables for words that only ASCII white space separates, case kept."""
    same = np.arange(1, 0x110001, dtype=np.uint32)
    same[[0x20, *range(0x09, 0x0E)]] = 0
    return same, np.zeros(0x110000, bool)


def slices(texts: list[str], limit: int = SLICE_CHARS) -> Iterator[tuple[list[int], list[str], list[int]]]:
    """Groups of text parts: their rows, the parts, and where each begins in its text.

    Long texts are cut at white space, so every word is whole in one part.
    """
    rows, parts, offsets, size = [], [], [], 0
    for i, t in enumerate(texts):
        at = 0
        while at < len(t):
            end = len(t)
            if end - at > limit:
                end = max(t.rfind(" ", at, at + limit), t.rfind("\n", at, at + limit)) + 1
                if end <= at:  # one word longer than a slice
                    nexts = [p for p in (t.find(" ", at), t.find("\n", at)) if p >= 0]
                    end = min(nexts) + 1 if nexts else len(t)
            rows.append(i)
            parts.append(t[at:end])
            offsets.append(at)
            size += end - at
            at = end
            if size >= limit:
                yield rows, parts, offsets
                rows, parts, offsets, size = [], [], [], 0
    if parts:
        yield rows, parts, offsets


_POWERS: list[np.ndarray] = []


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    if not _POWERS or len(_POWERS[0]) < n:
        out = []
        for base in (_BASE, _BASE_INVERSE):
            p = np.full(max(n, 1 << 16), base, np.uint64)
            p[0] = 1
            out.append(np.multiply.accumulate(p))
        _POWERS[:] = out
    return _POWERS[0], _POWERS[1]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * _MIX2
    h ^= h >> np.uint64(29)
    h *= _MIX
    return h ^ (h >> np.uint64(32))


def hash_words(texts: list[str], tables=None, limit: int = HASHED_CHARS):
    """(hash, row, length) of every word of ``texts``, in order.

    ``tables`` is ``folded_words()`` (letters, digits and marks, lower case;
    the default) or ``spaced_words()``.
    """
    fold, alone = tables or folded_words()
    out = []
    for rows, parts, _ in slices(texts, limit):
        cps = np.frombuffer("\n".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32)
        char = fold[cps]
        word = np.zeros(len(char) + 2, bool)
        word[1:-1] = char > 0
        single = alone[cps]
        cut = np.zeros(len(char) + 1, bool)  # a word starts although one stands just before
        cut[:-1] = single
        cut[1:] |= single
        starts = np.flatnonzero(word[1:-1] & (~word[:-2] | cut[:-1]))
        ends = np.flatnonzero(word[1:-1] & (~word[2:] | cut[1:])) + 1
        power, inverse = _powers(len(char) + 1)
        total = np.zeros(len(char) + 1, np.uint64)
        value = (char.astype(np.uint64) * _MIX) ^ (char.astype(np.uint64) << np.uint64(17))
        np.cumsum(value * power[:len(char)], out=total[1:])
        h = (total[ends] - total[starts]) * inverse[starts]
        bounds = np.cumsum([len(p) + 1 for p in parts])
        row = np.asarray(rows, np.int64)[np.searchsorted(bounds, starts, side="right")]
        out.append((mixed(h), row, ends - starts))
    if not out:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*out))


def windows(words: np.ndarray, rows: np.ndarray, size: int, short: bool = False):
    """(hash, first word) of every run of ``size`` words inside one row.

    With ``short``, a row with fewer words has one window that holds them all.
    """
    n = len(words)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    padded = np.concatenate([rows, np.full(size, -1)])
    whole = padded[size - 1:size - 1 + n] == rows
    if short:
        first = np.concatenate([[True], rows[1:] != rows[:-1]])
        whole = whole | first
    at = np.flatnonzero(whole)
    h = np.zeros(len(at), np.uint64)
    tail = np.concatenate([words, np.zeros(size, np.uint64)])
    for j in range(size):
        part = mixed(tail[at + j] + np.uint64(j + 1))
        h += np.where(padded[at + j] == rows[at], part, np.uint64(0)) if short else part
    return mixed(h), at


def batch(out, schema: pa.Schema) -> pa.RecordBatch:
    """A record batch from a dict of columns in the order of ``schema``."""
    return pa.RecordBatch.from_arrays([pa.array(out[f.name], type=f.type) for f in schema], schema=schema)
