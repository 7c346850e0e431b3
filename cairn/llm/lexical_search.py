"""Ranked search for the words of queries, over bit-sliced signatures of documents.

1. Documents are indexed in blocks. A block is a table of bits with a column per
   document. Each word sets its document's bit in a few slices that its hash
   names, and in further slices if it occurs twice or more often.
2. For a query's word, the slices that it names, combined by AND, tell which documents
   may have it and how often: never too few. Summed with the words' weights
   they give an upper bound of every document's score.
3. The documents with the highest bounds are scored from their texts. Their
   scores set the least score that a result can have.
4. All documents whose bound reaches it are scored from their texts; the others
   are proven to be no result.

Queries are held by every task, in blocks of bounded size; documents are never moved to each other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn import session
from cairn.llm import text

#: A word that occurs at least so often sets the slices of this level; the next level's number ends it.
LEVELS = (1, 2, 3, 5, 9)
#: Slices that a word names at each level.
HASHES = 2
#: Slices of a block per distinct word of its longest document, at least. Bits of one block at most.
SLICES_PER_WORD, MOST_SLICES, BLOCK_BITS = 16, 1 << 20, 1 << 24
#: Documents of one block, and words of queries that a task holds at once.
BLOCK_DOCS, QUERY_WORDS = 4096, 50_000

_BLOCK = pa.schema([("ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("slices", pa.binary()),
                    ("words", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64()))])
_PAIR = pa.schema([("doc_id", pa.int64()), ("query", pa.int64()), ("score", pa.int64())])
_QUERY = pa.schema([("item_id", pa.int64()), ("words", pa.list_(pa.int64()))])
PAIRS = "doc_id long, query long, score long"


@lru_cache(maxsize=1)
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """Words are runs of ASCII letters and digits and of all other non-ASCII signs; only A-Z are lower-cased."""
    fold = np.arange(0x110000, dtype=np.uint32)
    ascii_words = np.array([chr(c).isalnum() for c in range(128)])
    fold[:128] = np.where(ascii_words, [ord(chr(c).lower()) for c in range(128)], 0)
    return fold, np.zeros(0x110000, bool)


def _words(texts: list[str]) -> list[np.ndarray]:
    """The hashes of each text's words, in order."""
    h, row, _ = text.hash_words(texts, _letters())
    return np.split(h, np.searchsorted(row, np.arange(1, len(texts))))[:len(texts)]


def _slots(words: np.ndarray, level: int, slices: int) -> np.ndarray:
    """(hashes, words): the slices that each word names at a level; ``slices`` is a power of two."""
    salt = np.arange(HASHES, dtype=np.uint64)[:, None] + np.uint64(1 + level * HASHES)
    return (text.mixed(words + text.mixed(salt)) & np.uint64(slices - 1)).astype(np.int64)


def _block(found: list[tuple[np.ndarray, np.ndarray]], slices: int) -> bytes:
    """The bits of documents, given as distinct words and how often each occurs."""
    width = -(-len(found) // 8) * 8
    bits = np.zeros(slices * width, bool)
    words, times = (np.concatenate(x) for x in zip(*found))
    doc = np.repeat(np.arange(len(found)), [len(w) for w, _ in found])
    for level, least in enumerate(LEVELS):
        often = times >= least
        bits[_slots(words[often], level, slices) * width + doc[often]] = True
    return np.packbits(bits).tobytes()


def index(docs: DataFrame, terms=None) -> DataFrame:
    """Blocks of ``docs`` (doc_id, text): ids and lengths in words of the documents, and their slices.

    With ``terms``, a broadcast sorted array of word hashes, ``words`` and
    ``counts`` tell in how many documents of the block each of them occurs.
    """
    def blocks(rows):
        for batch in rows:
            ids, texts = batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()
            sized: dict[int, list] = {}
            for a, b in text.row_groups(texts):
                for i, words in enumerate(_words(texts[a:b]), a):
                    if len(words):
                        distinct, times = np.unique(words, return_counts=True)
                        slices = min(1 << (SLICES_PER_WORD * len(distinct) - 1).bit_length(), MOST_SLICES)
                        sized.setdefault(slices, []).append((ids[i], len(words), distinct, times))
            for slices, members in sized.items():
                step = min(max(8, BLOCK_BITS // slices), BLOCK_DOCS)
                for at in range(0, len(members), step):
                    doc_ids, lengths, distinct, times = zip(*members[at:at + step])
                    words = np.concatenate(distinct)
                    if terms is not None:
                        words, n = np.unique(words[np.isin(words, terms.value)], return_counts=True)
                    else:
                        words, n = words[:0], []
                    yield text.batch({"ids": [list(doc_ids)], "lengths": [list(lengths)], "words": [words.view(np.int64)],
                                      "slices": [_block(list(zip(distinct, times)), slices)], "counts": [n]}, _BLOCK)

    return text.id_and_text(docs).mapInArrow(
        blocks, "ids array<long>, lengths array<long>, slices binary, words array<long>, counts array<long>")


def _value(times, length):
    """What a word's occurrences are worth in a document of relative length ``length``, in millionths."""
    return 1_000_000_000 * times // (1000 * times + 8 * length)


class Queries:
    """The words of a block of queries with their weights. Broadcast once, it serves all tasks."""

    def __init__(self, rows: list, terms: np.ndarray, holders: np.ndarray, n_docs: int, n_words: int):
        self.ids = [r["query"] for r in rows]
        self._terms, self._docs, self._words = terms, n_docs, n_words
        weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
        self._of = {}
        for r in rows:
            at, times = np.unique(np.searchsorted(terms, np.asarray(r["words"], np.int64).view(np.uint64)), return_counts=True)
            self._of[r["query"]] = at, weight[at] * times

    def _relative(self, length):
        return 100 - 75 + 75 * length * self._docs // self._words

    def score(self, words: np.ndarray, queries: list[int]) -> list[int]:
        """The scores of one document, given by its words, for some queries."""
        at = np.searchsorted(self._terms, words)
        at = at[self._terms[np.minimum(at, len(self._terms) - 1)] == words]
        times = np.bincount(at, minlength=len(self._terms))
        length = self._relative(len(words))
        return [int((weight * _value(times[terms], length)).sum()) for terms, weight in map(self._of.__getitem__, queries)]

    def bounds(self, lengths: np.ndarray, packed: bytes) -> Iterator[tuple[int, np.ndarray]]:
        """Each query with an upper bound of its score in every document of a block."""
        width = -(-len(lengths) // 8)
        slices = np.frombuffer(packed, np.uint8).reshape(-1, width)
        length = self._relative(lengths)
        steps, below = [], 0
        for upto in [n - 1 for n in LEVELS[1:]] + [None]:
            most = 1_000_000 if upto is None else _value(upto, length)
            steps.append(most - below)
            below = most
        levels = []
        for level in range(len(LEVELS)):
            may = np.bitwise_and.reduce(slices[_slots(self._terms, level, len(slices))], axis=0)
            levels.append((may, may.any(axis=1)))
        for query in self.ids:
            terms, weight = self._of[query]
            bound = np.zeros(len(lengths), np.int64)
            for (may, used), step in zip(levels, steps):
                some = used[terms]
                if some.any():
                    bits = np.unpackbits(may[terms[some]], axis=1, count=len(lengths))
                    bound += (weight[some].astype(float) @ bits).astype(np.int64) * step
            yield query, bound


def _pairs(found: list[tuple[int, np.ndarray, np.ndarray]], ids: np.ndarray) -> pa.RecordBatch:
    """Rows of ``PAIRS`` from (query, places of documents, their scores)."""
    at = np.concatenate([np.zeros(0, np.int64), *[places for _, places, _ in found]])
    return pa.RecordBatch.from_arrays([pa.array([ids[i] for i in at.tolist()], pa.int64()),
                                       pa.array(np.repeat([q for q, _, _ in found], [len(p) for _, p, _ in found]).astype(np.int64)),
                                       pa.array(np.concatenate([np.zeros(0, np.int64), *[s for _, _, s in found]]))], schema=_PAIR)


def _possible(blocks: DataFrame, queries, top: int | None = None, least=None) -> DataFrame:
    """Documents with their bounds per query: the ``top`` ones of each block, or all whose bound reaches ``least``."""
    def choose(rows):
        for batch in rows:
            for ids, lengths, slices in zip(*(batch.column(c) for c in ("ids", "lengths", "slices"))):
                found = []
                for query, bound in queries.value.bounds(lengths.values.to_numpy(zero_copy_only=False), slices.as_py()):
                    if least is not None:
                        at = np.flatnonzero(bound >= least.value.get(query, 1))
                    else:
                        at = np.argpartition(-bound, top - 1)[:top] if len(bound) > top else np.arange(len(bound))
                        at = at[bound[at] > 0]
                    found.append((query, at, bound[at]))
                yield _pairs(found, ids.as_py())

    return blocks.select("ids", "lengths", "slices").mapInArrow(choose, PAIRS)


def _scored(docs: DataFrame, pairs: DataFrame, queries) -> DataFrame:
    """The exact scores above 0 of ``pairs`` (doc_id, query). Only the texts of these documents are read in tasks."""
    def score(rows):
        for batch in rows:
            ids, texts, asked = (batch.column(c).to_pylist() for c in ("doc_id", "text", "asked"))
            for a, b in text.row_groups(texts):
                found = [(i, q, s) for i, words, qs in zip(ids[a:b], _words(texts[a:b]), asked[a:b])
                         for q, s in zip(qs, queries.value.score(words, qs)) if s > 0]
                doc_id, query, value = zip(*found) if found else ((), (), ())
                yield text.batch({"doc_id": doc_id, "query": query, "score": value}, _PAIR)

    wanted = session.materialise(pairs.groupBy("doc_id").agg(F.collect_set("query").alias("asked")), "search-pairs")
    named = wanted.withColumnRenamed("doc_id", "of")
    rows = text.id_and_text(docs)
    return rows.join(named, rows["doc_id"].eqNullSafe(named["of"])).select("doc_id", "text", "asked").mapInArrow(score, PAIRS)


def _best(scored: DataFrame, top: int) -> DataFrame:
    """The ``top`` rows of every query with their rank. Spark keeps only that many per partition before the shuffle."""
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _query_blocks(queries: DataFrame) -> Iterator[list]:
    """The queries in blocks of about ``QUERY_WORDS`` words."""
    slot = F.pmod(F.xxhash64("query"), F.lit(4096))
    sizes = queries.groupBy(slot.alias("slot")).agg(F.sum(F.size("words")).alias("n")).orderBy("slot").collect()
    first = total = 0
    for r in sizes:
        if total and total + r["n"] > QUERY_WORDS:
            yield queries.where(slot.between(first, r["slot"] - 1)).collect()
            first, total = r["slot"], 0
        total += r["n"]
    if total:
        yield queries.where(slot >= first).collect()


def search(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` documents for every item: item_id, rank (from 1), doc_id and score.

    ``docs`` has doc_id and text, ``items`` item_id and text. All documents with a score above 0
    count, fewer are returned if there are fewer. Equal scores come in the order
    of doc_id. Null texts have no words, so such items give no rows. Items and
    documents that share an id count each. Other columns are ignored.
    """
    spark = docs.sparkSession

    def words_of(rows):
        for batch in rows:
            yield text.batch({"item_id": batch.column("item_id"),
                              "words": [w.view(np.int64) for w in _words(batch.column("text").to_pylist())]}, _QUERY)

    asked = text.id_and_text(items, "item_id").mapInArrow(words_of, "item_id long, words array<long>")
    asked = session.materialise(asked.where(F.size("words") > 0).withColumn("query", F.monotonically_increasing_id()), "search-queries")
    results = []
    for block in _query_blocks(asked):
        terms = np.unique(np.concatenate([np.asarray(r["words"], np.int64) for r in block]).view(np.uint64))
        blocks = session.materialise(index(docs, spark.sparkContext.broadcast(terms)), "search-index")
        n_docs, n_words = blocks.agg(F.sum(F.size("ids")), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b))).first()
        if not n_docs:
            break
        holders = np.zeros(len(terms), np.int64)
        for r in (blocks.select(F.explode(F.arrays_zip("words", "counts")).alias("w")).groupBy("w.words")
                  .agg(F.sum("w.counts").alias("n")).collect()):
            holders[np.searchsorted(terms, np.array([r["words"]], np.int64).view(np.uint64))] = r["n"]
        queries = spark.sparkContext.broadcast(Queries(block, terms, holders, n_docs, n_words))
        likely = _best(_possible(blocks, queries, top=top), top)
        first = _best(_scored(docs, likely, queries), top).where(F.col("rank") == top)
        least = spark.sparkContext.broadcast({r["query"]: r["score"] for r in first.collect()})
        results.append(_best(_scored(docs, _possible(blocks, queries, least=least), queries), top))
    if not results:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    found = reduce(DataFrame.unionByName, results)
    return found.join(asked.select("query", "item_id"), "query").select("item_id", "rank", "doc_id", "score")
