"""Token-id files: documents in id order, ids stored as compressed bit planes.

``write`` range-partitions the documents by id; every task encodes its range
and writes one file. A file is a run of plane blocks, then an index:

    blocks | zstd(chunk index, document ids and lengths) | length of the index | b"CRNTOK01"

A task names its file at random and reports it as a row of the manifest, which
Spark commits once per task. Files of lost or repeated attempts are never
listed, so readers see every document exactly once.
"""

from __future__ import annotations

import io
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.llm import planes, text
from cairn.llm.encoding import chunk_encoder

_MAGIC = b"CRNTOK01"
_TAIL = struct.Struct("<Q8s")

MANIFEST = "shard int, file string, n_docs long, n_tokens long"
_MANIFEST = pa.schema([("shard", pa.int32()), ("file", pa.string()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())])

_DIGEST = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])
_TOKENS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.list_(pa.int32()))])


class FileWriter:
    """Writes one token file as documents arrive; holds less than a block of ids."""

    def __init__(self, out, bits: bool = False):
        self._out, self._bits, self._at = out, bits, 0
        self._rest, self._blocks = np.zeros(0, np.uint32), []
        self._ids, self._lengths = [], []

    def add(self, doc_ids: list[int | None], ids: list[np.ndarray]) -> None:
        self._ids += doc_ids
        self._lengths += map(len, ids)
        rest, at = np.concatenate([self._rest, *ids]), 0
        while len(rest) - at >= planes.BLOCK_IDS:
            self._block(rest[at:at + planes.BLOCK_IDS])
            at += planes.BLOCK_IDS
        self._rest = rest[at:].copy()

    def _block(self, ids: np.ndarray) -> None:
        data = planes.encode_block(ids, self._bits)
        self._out.write(data)
        self._blocks.append((self._at, len(data)))
        self._at += len(data)

    def close(self) -> tuple[int, int]:
        """Write the last block and the index; (documents, tokens)."""
        if len(self._rest):
            self._block(self._rest)
        index = pa.table({"offset": pa.array([b[0] for b in self._blocks], pa.int64()),
                          "size": pa.array([b[1] for b in self._blocks], pa.int64())})
        docs = pa.table({"doc_id": pa.array(self._ids, pa.int64()), "length": pa.array(self._lengths, pa.int64())})
        raw = io.BytesIO()
        for table in (index, docs):
            with pa.ipc.new_stream(raw, table.schema) as w:
                w.write_table(table)
        packed = zstandard.ZstdCompressor().compress(raw.getvalue())
        self._out.write(packed + _TAIL.pack(len(packed), _MAGIC))
        return len(self._ids), sum(self._lengths)


class FileReader:
    """Random access to one token file through its index."""

    def __init__(self, source):
        self._in = source
        size = source.size()
        source.seek(size - _TAIL.size)
        length, magic = _TAIL.unpack(source.read(_TAIL.size))
        if magic != _MAGIC:
            raise ValueError("not a token file, or cut short")
        source.seek(size - _TAIL.size - length)
        raw = io.BytesIO(zstandard.ZstdDecompressor().decompress(source.read(length)))
        self._blocks, docs = (pa.ipc.open_stream(raw).read_all().to_pydict() for _ in range(2))
        self.doc_ids, self.lengths = docs["doc_id"], docs["length"]

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids at positions ``start`` to ``stop`` of the file."""
        if stop <= start:
            return np.zeros(0, np.uint32)
        first, last = start // planes.BLOCK_IDS, (stop - 1) // planes.BLOCK_IDS
        parts = []
        for b in range(first, last + 1):
            self._in.seek(self._blocks["offset"][b])
            parts.append(planes.decode_block(self._in.read(self._blocks["size"][b])))
        return np.concatenate(parts)[start - first * planes.BLOCK_IDS:stop - first * planes.BLOCK_IDS]

    def documents(self, group: int = 1 << 20) -> Iterator[tuple[list[int | None], list[int], list[np.ndarray]]]:
        """(ids of documents, their starts, their token ids), about ``group`` tokens at a time."""
        first = at = 0
        while first < len(self.lengths):
            last, stop = first, at
            while last < len(self.lengths) and (last == first or stop + self.lengths[last] - at <= group):
                stop += self.lengths[last]
                last += 1
            ids, starts = self.ids(at, stop), np.cumsum([0, *self.lengths[first:last]])
            yield (self.doc_ids[first:last], (starts[:-1] + at).tolist(),
                   [ids[a:b] for a, b in zip(starts[:-1], starts[1:])])
            first, at = last, stop


def write(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0, bits: bool = False) -> DataFrame:
    """Encode every text of ``docs`` (doc_id, text) into token files under ``folder``.

    Returns the manifest, also stored as ``folder``/manifest. Files follow each
    other in ascending doc_id; null ids come first, rows that share an id are
    ordered by their text's hash. A null text is empty; ``end_id`` ends every
    document, so an empty one has one token. Other columns are ignored.
    """
    def encode(rows):
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(f"{root}/ids")
        encoder, end = chunk_encoder(tokenizer_file), np.asarray([end_id], "<u4").tobytes()
        name, writer = f"ids/{uuid.uuid4().hex}.tok", None
        out = None
        for batch in rows:
            ids, texts = batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()
            if writer is None and ids:
                out = store.open_output_stream(f"{root}/{name}")
                writer = FileWriter(out, bits)
            for a, b in text.row_groups(texts, 2 * text.SLICE_CHARS):
                writer.add(ids[a:b], [np.frombuffer(e + end, "<u4") for e in encoder.encode(texts[a:b])])
        if writer:
            n_docs, n_tokens = writer.close()
            out.close()
            yield text.batch({"shard": [TaskContext.get().partitionId()], "file": [name],
                              "n_docs": [n_docs], "n_tokens": [n_tokens]}, _MANIFEST)

    spread = F.xxhash64("text")
    ordered = (text.id_and_text(docs).repartitionByRange("doc_id", spread)
               .sortWithinPartitions("doc_id", spread))
    ordered.mapInArrow(encode, MANIFEST).write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.parquet(f"{folder}/manifest")


def _with_starts(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest, one row a file, with the number of tokens in earlier files."""
    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = manifest.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    return starts.select("file", "start").repartition(max(1, manifest.count()), "file")  # about one task a file


def _scan(spark: SparkSession, folder: str, schema: pa.Schema, columns: str, finish) -> DataFrame:
    def decode(rows):
        store, root = fs.FileSystem.from_uri(folder)
        for batch in rows:
            for file, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()):
                with store.open_input_file(f"{root}/{file}") as source:
                    for doc_ids, starts, ids in FileReader(source).documents():
                        yield text.batch({"doc_id": doc_ids, "start": [start + s for s in starts]} | finish(ids), schema)

    return _with_starts(spark, folder).mapInArrow(decode, columns)


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the files: doc_id, start (tokens before it) and its ids."""
    return _scan(spark, folder, _TOKENS, "doc_id long, start long, ids array<int>", lambda ids: {"ids": ids})


def digest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the files with its token count and the CRC-32 of its ids."""
    return _scan(spark, folder, _DIGEST, "doc_id long, start long, n_tokens long, ids_crc32 long",
                 lambda ids: {"n_tokens": [len(i) for i in ids],
                              "ids_crc32": [zlib.crc32(i.astype("<u4").tobytes()) for i in ids]})
