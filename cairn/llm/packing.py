"""Best-fit packing of documents into fixed-length training sequences.

Which pieces share a sequence depends on their lengths alone, and lengths run
from 1 to the capacity. So the plan is made on the histogram of lengths, which
is as small for a hundred terabytes as for a test: pieces above a third of the
capacity pair at most twice per sequence, the largest with the largest that
fits; smaller ones then go, longest first, into the tightest gap. The plan is a
short list of runs of equal sequences. A piece finds its place by its rank
among the pieces of its length.
"""

from __future__ import annotations

import bisect
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn import session
from cairn.llm import text
from cairn.llm.encoding import chunk_encoder

_PIECE = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                    ("ids_crc32", pa.int64()), ("part", pa.int32()), ("nth", pa.int64()), ("ids", pa.list_(pa.int32()))])
_COLUMNS = ("doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long, ids array<int>")

SLOTS = "length long, first long, last long, sequence long, per_sequence long, at long"


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go: rows of (length, first, last, sequence, per_sequence, at).

    The pieces of ``length`` ranked ``first`` to ``last`` (not included) fill
    sequences from ``sequence`` on, ``per_sequence`` in each, beginning at
    token ``at``. ``counts`` maps lengths from 1 to ``capacity`` to numbers of pieces.
    """
    left, used, slots = dict(counts), defaultdict(int), []
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens: runs of (first sequence, how many)
    sizes: list[int] = []  # the keys of gaps that have runs, ascending
    n_sequences = 0

    def place(length, n, sequence, per_sequence, at):
        slots.append((length, used[length], used[length] + n, sequence, per_sequence, at))
        used[length] += n
        left[length] -= n

    def free(gap, sequence, n):
        if gap and n:
            if not gaps[gap]:
                bisect.insort(sizes, gap)
            gaps[gap].append((sequence, n))

    third = capacity // 3
    large = sorted((s for s in left if s > third and left[s]), reverse=True)
    for length in large:
        while left[length]:
            mate = next((s for s in large if s <= min(length, capacity - length) and left[s] > (s == length)), None)
            n = left[length] if mate is None else left[length] // 2 if mate == length else min(left[length], left[mate])
            if mate == length:
                place(length, 2 * n, n_sequences, 2, 0)
            else:
                place(length, n, n_sequences, 1, 0)
                if mate:
                    place(mate, n, n_sequences, 1, length)
            free(capacity - length - (mate or 0), n_sequences, n)
            n_sequences += n
    for length in sorted((s for s in left if s <= third and left[s]), reverse=True):
        while left[length]:
            i = bisect.bisect_left(sizes, length)
            if i == len(sizes):
                each = capacity // length
                gap, sequence, n = capacity, n_sequences, -(-left[length] // each)
                n_sequences += n
            else:
                gap, each = sizes[i], sizes[i] // length
                sequence, n = gaps[gap].pop()
                if not gaps[gap]:
                    sizes.pop(i)
            whole = min(n, left[length] // each)
            if whole:
                place(length, whole * each, sequence, each, capacity - gap)
                free(gap - each * length, sequence, whole)
            if whole < n:
                rest = left[length]  # fewer than one sequence takes
                if rest:
                    place(length, rest, sequence + whole, rest, capacity - gap)
                    free(gap - rest * length, sequence + whole, 1)
                free(gap, sequence + whole + bool(rest), n - whole - bool(rest))
    return slots


def cut(docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 2, keep_ids: bool = True,
        max_chunks: int = 700_000) -> DataFrame:
    """Tokens of every document, ended by ``end_id`` and cut where they exceed ``capacity``.

    Only the first piece of a long document is shorter than the capacity.
    ``part`` and ``nth`` number the pieces of one length; the result must be
    stored before it is used twice.
    """
    def pieces(rows):
        encoder, end = chunk_encoder(tokenizer_file, max_chunks), np.asarray([end_id], "<u4").tobytes()
        part, seen = TaskContext.get().partitionId(), defaultdict(int)
        for some in text.parts(rows, text.HASHED_CHARS):
            out = {name: [] for name in _PIECE.names}
            for doc_id, data in zip(some.column("doc_id").to_pylist(), encoder.encode(some.column("text").to_pylist())):
                data += end
                n, at = len(data) // 4, 0
                stop = n % capacity or min(n, capacity)
                while at < n:
                    ids = data[4 * at:4 * stop]
                    row = (doc_id, len(range(0, at, capacity)), at, stop - at, zlib.crc32(ids), part,
                           seen[stop - at], np.frombuffer(ids, "<i4") if keep_ids else None)
                    for name, value in zip(_PIECE.names, row):
                        out[name].append(value)
                    seen[stop - at] += 1
                    at, stop = stop, stop + capacity
            yield text.batch(out, _PIECE)

    return text.id_and_text(docs).mapInArrow(pieces, _COLUMNS)


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 2, keep_ids: bool = True,
         max_chunks: int = 700_000) -> DataFrame:
    """Pack every document of ``docs`` (doc_id, text) into sequences of ``capacity`` tokens at most.

    One row per piece: doc_id, piece (from 0), start (tokens of its document
    before it), length, ids_crc32, sequence_id, offset (its place there) and,
    with ``keep_ids``, the ids. Pieces follow each other without gaps. A null
    text is empty and yields one piece with ``end_id`` alone; repeated rows are
    packed each; an empty table gives no rows; other columns are ignored.
    ``max_chunks`` bounds the memory for text chunks whose ids a task keeps.
    """
    spark = docs.sparkSession
    pieces = session.materialise(cut(docs, tokenizer_file, capacity, end_id, keep_ids, max_chunks), "pieces")
    per_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in per_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = spark.createDataFrame(plan(counts, capacity), SLOTS)
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = per_part.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    ranked = pieces.join(bases, ["length", "part"]).withColumn("rank", F.col("base") + F.col("nth"))
    # A few slots per length, whatever the number of documents: always small enough to broadcast.
    placed = ranked.join(F.broadcast(slots), "length").where("rank >= first and rank < last")
    return placed.select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        F.expr("sequence + (rank - first) div per_sequence").alias("sequence_id"),
        F.expr("at + (rank - first) % per_sequence * length").alias("offset"),
        *(["ids"] if keep_ids else []))
