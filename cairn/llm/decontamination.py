"""Finds benchmark items inside training documents.

An item leaks if a document contains at least ``threshold`` of its distinct
five-word shingles, wherever they stand. A shorter item is one shingle of all
its words. Items are partitioned by size; each
keeps as MinHash sketch its smallest shingle hashes, one more than an item of
its partition can miss and still leak. So every leaking document has a hash of
the sketch, however long it is, and looking up each document's shingles among
the sketches misses nothing. Candidates are then verified on all shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn import session
from cairn.llm import text

#: Shingles of benchmark items that a task holds at once.
BLOCK_SHINGLES = 4_000_000

_ITEM = pa.schema([("item_id", pa.int64()), ("shingles", pa.list_(pa.int64())), ("size", pa.int64()),
                   ("words", pa.int64())])
_LEAK = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("containment", pa.float64())])
LEAKS = "doc_id long, item_id long, containment double"


def item_shingles(items: DataFrame, words: int = 5) -> DataFrame:
    """``items`` (item_id, text) with their distinct shingles, smallest hash first, and the words in each. Items without words go."""
    def shingle(rows):
        for batch in rows:
            ids, texts = batch.column("item_id").to_pylist(), batch.column("text").to_pylist()
            h, row, _ = text.hash_words(texts)
            g, first = text.windows(h, row, words, short=True)
            n_words = np.bincount(row, minlength=len(texts))
            starts = np.flatnonzero(np.diff(row[first], prepend=-1))
            sets = [np.unique(s).view(np.int64) for s in np.split(g, starts[1:])] if len(g) else []
            found = row[first[starts]]
            yield text.batch({"item_id": [ids[i] for i in found], "shingles": sets, "size": [len(s) for s in sets],
                              "words": np.minimum(n_words[found], words)}, _ITEM)

    return text.id_and_text(items, "item_id").mapInArrow(shingle, "item_id long, shingles array<long>, size long, words long")


def sketch_size(size: int, threshold: float) -> int:
    """Hashes to keep for items of the size partition that ``size`` is in (powers of two)."""
    largest = (1 << size.bit_length()) - 1
    return min(size, int((1 - threshold) * largest + 1e-9) + 1)


def _blocks(spark: SparkSession, items: DataFrame) -> Iterator[list]:
    """The items in blocks of bounded total size."""
    sizes = items.groupBy((F.xxhash64("item_id") % 4096).alias("slot")).agg(F.sum("size").alias("n")).orderBy("slot").collect()
    slots, total = [], 0
    for r in [*sizes, None]:
        if slots and (r is None or total + r["n"] > BLOCK_SHINGLES):
            yield items.where((F.xxhash64("item_id") % 4096).between(slots[0], slots[-1])).collect()
            slots, total = [], 0
        if r:
            slots.append(r["slot"])
            total += r["n"]


class _Search:
    """Looks for the items of one block in texts. Broadcast once, it serves all tasks."""

    def __init__(self, block: list, threshold: float):
        self.item_ids = [r["item_id"] for r in block]
        self._threshold, self._words = threshold, sorted({r["words"] for r in block})
        sets = [np.asarray(r["shingles"], np.int64).view(np.uint64) for r in block]
        self._sizes = np.asarray([len(s) for s in sets])
        self._sketches = np.unique(np.concatenate([np.sort(s)[:sketch_size(len(s), threshold)] for s in sets]))
        whole, item = np.concatenate(sets), np.repeat(np.arange(len(sets)), self._sizes)
        order = np.argsort(whole, kind="stable")
        self._whole, self._item = whole[order], item[order]
        self._maybe = np.zeros(1 << 22, bool)  # by the lowest bits of a hash
        self._maybe[self._sketches & np.uint64(len(self._maybe) - 1)] = True

    def leaks(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, item, containment) of every leak."""
        h, row, _ = text.hash_words(texts)
        g, first = map(np.concatenate, zip(*(text.windows(h, row, words) for words in self._words)))
        near = np.flatnonzero(self._maybe[g & np.uint64(len(self._maybe) - 1)])
        near = near[np.isin(g[near], self._sketches)]
        candidate = np.zeros(len(texts), bool)
        candidate[row[first[near]]] = True
        inside = np.flatnonzero(candidate[row[first]])
        inside = inside[np.isin(g[inside], self._whole)]
        pairs = np.unique(np.stack([row[first[inside]].astype(np.uint64), g[inside]]), axis=1)
        low, high = (np.searchsorted(self._whole, pairs[1], side) for side in ("left", "right"))
        times = high - low  # items that have the shingle
        at = np.repeat(low - (np.cumsum(times) - times), times) + np.arange(times.sum())
        n = len(self._sizes)
        both, shared = np.unique(np.repeat(pairs[0].astype(np.int64), times) * n + self._item[at], return_counts=True)
        doc, item = np.divmod(both, n)
        share = shared / self._sizes[item]
        leak = share >= self._threshold - 1e-9
        return doc[leak], item[leak], share[leak]


def _searches(spark: SparkSession, items: DataFrame, threshold: float, words: int, least_words: int = 1) -> Iterator:
    """Broadcast searches that together cover all items of ``least_words`` words or more."""
    shingled = session.materialise(item_shingles(items, words).where(F.col("words") >= least_words), "benchmark-shingles")
    for block in _blocks(spark, shingled):
        yield spark.sparkContext.broadcast(_Search(block, threshold))


def find_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.8, words: int = 5) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains: doc_id, item_id, containment.

    ``docs`` has doc_id and text, ``items`` item_id and text. Items are compared
    with all documents in blocks that a task can hold. An item of fewer than
    ``words`` words leaks where a document has them in a row. Null texts and items without words never match; documents that share an id are
    compared each; equal items are reported each; other columns are ignored.
    """
    def of(shared):
        def search(rows):
            for batch in rows:
                ids, texts = batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()
                for a, b in text.row_groups(texts):
                    doc, item, share = shared.value.leaks(texts[a:b])
                    yield text.batch({"doc_id": [ids[a + i] for i in doc], "containment": share,
                                      "item_id": [shared.value.item_ids[i] for i in item]}, _LEAK)

        return text.id_and_text(docs).mapInArrow(search, LEAKS)

    found = [of(shared) for shared in _searches(docs.sparkSession, items, threshold, words)]
    return reduce(DataFrame.unionByName, found) if found else docs.sparkSession.createDataFrame([], LEAKS)


def drop_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.8, words: int = 5) -> DataFrame:
    """``docs`` without the rows that contain an item of ``words`` words or more, see ``find_leaks``.

    Shorter items, such as "true or false", stand in many texts that have
    nothing to do with the benchmark, so they drop none. Rows with a null or
    empty text stay; an empty benchmark drops nothing.
    """
    def clean(shared):
        def kept(texts):
            out = np.ones(len(texts), bool)
            out[shared.value.leaks(texts)[0]] = False
            return out
        return kept

    for shared in _searches(docs.sparkSession, items, threshold, words, least_words=words):
        docs = text.keep_rows(docs, clean(shared))
    return docs
