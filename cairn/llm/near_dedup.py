"""Near-duplicate documents: weighted MinHash over TF-IDF shingles.

1. Shingles are five words. A shingle weighs its count in the text times its
   inverse document frequency, taken over all documents from a table of fixed
   size that shingle hashes fall into.
2. Improved consistent weighted sampling draws a signature from each text; two
   texts agree in a sample with the probability of their weighted Jaccard
   similarity.
3. Samples are joined to bands. Texts that share a band are candidates.
4. Candidates whose signatures agree enough are verified: their weighted
   Jaccard similarity is computed from the whole texts.
5. Linked texts form classes.

Equal texts are one node from the start, so thousands of copies cost one
comparison. In a band all texts compare with its first one. Then every two that
are still apart are compared: a large band is split into blocks, and the texts
of each two blocks meet in one task, which verifies every likely pair.
No step holds a band, a class or the links in one task or on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn import session
from cairn.llm import text

WORDS = 5
BANDS, ROWS = 16, 5

#: Slots of the document-frequency table (4 bytes each), whatever the number of documents.
SLOTS = 1 << 20
_PART = 1 << 15

#: Texts of a band that a join pairs at most. Larger bands are compared in blocks of about ``BLOCK`` texts
#: or ``BLOCK_SHINGLES`` shingles, whichever is reached first.
SMALL, BLOCK, BLOCK_SHINGLES = 8, 2048, 500_000

#: Weight of a shingle that every document has, relative to one that a single document has. Keeps
#: copies alike that differ in rare words while their common text is found in many documents.
COMMON = 0.75

#: Steps in which weights are rounded between ``COMMON`` and 1.
LEVELS = 8


def node(value: Column) -> Column:
    """A text's identity: equal texts are one node. Null counts as empty."""
    return F.xxhash64(F.coalesce(value, F.lit("")))


def shingles(texts: list[str]):
    """(hash, row, count) of the distinct shingles of each text, by row."""
    h, rows, _ = text.hash_words(texts)
    g, first = text.windows(h, rows, WORDS, short=True)
    row = rows[first]
    order = np.argsort(g)
    order = order[np.argsort(row[order], kind="stable")]
    g, row = g[order], row[order]
    new = np.flatnonzero(np.concatenate([[True], (g[1:] != g[:-1]) | (row[1:] != row[:-1])])) if len(g) else order
    return g[new], row[new], np.diff(np.append(new, len(g)))


def document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """How many documents have a shingle of each slot, and how many documents there are."""
    def count(rows):
        found, n = np.zeros(SLOTS, np.uint32), 0
        for batch in rows:
            texts = batch.column("text").to_pylist()
            n += len(texts)
            for a, b in text.row_groups(texts):
                g, _, _ = shingles(texts[a:b])
                found += np.bincount((g % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS).astype(np.uint32)
        for part in range(0, SLOTS, _PART):
            if n:
                yield pa.RecordBatch.from_pydict({"part": [part], "counts": [found[part:part + _PART].tobytes()], "n": [n]})

    def add(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(_PART, np.uint64), 0
        for batch in batches:
            for counts, size in zip(batch.column("counts").to_pylist(), batch.column("n").to_pylist()):
                total += np.frombuffer(counts, np.uint32)
                n += size
        yield pa.RecordBatch.from_pydict({"part": [key[0].as_py()], "counts": [total.tobytes()], "n": [n]})

    parts = text.id_and_text(docs).mapInArrow(count, "part long, counts binary, n long")
    sums = parts.groupBy("part").applyInArrow(add, "part long, counts binary, n long").collect()
    total = np.zeros(SLOTS, np.uint64)
    for r in sums:
        total[r["part"]:r["part"] + _PART] = np.frombuffer(r["counts"], np.uint64)
    return total, max([r["n"] for r in sums], default=0)


def slot_levels(frequencies: np.ndarray, n_docs: int) -> np.ndarray:
    """Inverse document frequency per slot, from 0 (in every document) to ``LEVELS`` (in one).

    Rare shingles share slots; the median slot is their usual load and is taken off.
    """
    count = np.maximum(1.0, frequencies.astype(float) - float(np.median(frequencies)))
    rare = np.log(np.maximum(n_docs / count, 1.0)) / max(np.log(max(n_docs, 2)), 1e-9)
    return np.rint(LEVELS * np.minimum(rare, 1.0)).astype(np.uint8)


def _level_weight(level: np.ndarray) -> np.ndarray:
    """The weight of a shingle of each level, from ``COMMON`` to 1."""
    return COMMON + (1 - COMMON) / LEVELS * level


def _levels_of(g: np.ndarray, levels: np.ndarray) -> np.ndarray:
    return levels[(g % np.uint64(SLOTS)).astype(np.int64)]


@lru_cache(maxsize=1)
def _variates() -> tuple[np.ndarray, ...]:
    """Random numbers of the sampling scheme: r and ln c from Gamma(2, 1), beta uniform; odd multipliers."""
    random = np.random.default_rng(20_011)
    r, c = random.gamma(2, 1, (2, 1 << 16))
    return (r.astype(np.float32), random.random(1 << 16, np.float32), np.log(c).astype(np.float32),
            random.integers(1 << 63, size=BANDS * ROWS, dtype=np.uint64) << np.uint64(1) | np.uint64(1))


def _drawn(at: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """For variates ``at`` and weights w: ln a in the upper half of a 64-bit value, a hash of t in the lower.

    t = floor(ln w / r + beta) and ln a = ln c - r (t - beta + 1), kept positive so that it sorts as an integer.
    """
    r, beta, ln_c, _ = _variates()
    r, beta = r[at], beta[at]
    t = np.floor(np.log(weight).astype(np.float32) / r + beta)
    value = ln_c[at] - r * (t - beta + np.float32(1)) + np.float32(512)
    return value.view(np.uint32).astype(np.uint64) << np.uint64(32) | text.mixed(t.astype(np.int64).view(np.uint64)) >> np.uint64(32)


@lru_cache(maxsize=1)
def _drawn_once() -> np.ndarray:
    """``_drawn`` for shingles that occur once, by level of weight and variate."""
    return np.concatenate([_drawn(np.arange(1 << 16), np.full(1 << 16, w)) for w in _level_weight(np.arange(LEVELS + 1))])


def signatures(g: np.ndarray, row: np.ndarray, count: np.ndarray, level: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(rows, samples): for every row that has shingles its ``BANDS * ROWS`` weighted samples.

    A sample is the shingle with the least ln a, together with its t. One
    minimum over values with ln a in front finds both.
    """
    starts = np.flatnonzero(np.diff(row, prepend=-1))
    out = np.empty((len(starts), BANDS * ROWS), np.uint32)
    once, first = _drawn_once(), level.astype(np.uint64) << np.uint64(16)
    more = np.flatnonzero(count > 1)
    weight = count[more] * _level_weight(level[more])
    for k, odd in enumerate(_variates()[-1]):
        if not len(starts):
            break
        h = g * odd
        at = h >> np.uint64(48)
        drawn = once[(at | first).view(np.int64)]
        drawn[more] = _drawn(at[more].view(np.int64), weight)
        h <<= np.uint64(16)
        h >>= np.uint64(32)
        out[:, k] = np.minimum.reduceat(drawn ^ h, starts).astype(np.uint32)
    return row[starts], out


_SIGNED = pa.schema([("node", pa.int64()), ("bands", pa.list_(pa.int64())), ("samples", pa.binary()), ("size", pa.int64())])


def _signed(nodes: DataFrame, levels) -> DataFrame:
    """``nodes`` (doc_id as node, text) with bands, samples and number of shingles; texts without words go."""
    def sign(rows):
        for batch in rows:
            ids, texts = batch.column("node").to_pylist(), batch.column("text").to_pylist()
            for a, b in text.row_groups(texts, text.SLICE_CHARS // 2):
                g, row, count = shingles(texts[a:b])
                found, samples = signatures(g, row, count, _levels_of(g, levels.value))
                wide = samples.astype(np.uint64).reshape(-1, BANDS, ROWS)
                band = np.zeros(wide.shape[:2], np.uint64) + np.arange(BANDS, dtype=np.uint64)
                for j in range(ROWS):
                    band = text.mixed(band * np.uint64(31) + wide[:, :, j])
                yield text.batch({"node": [ids[a + i] for i in found], "bands": list(band.view(np.int64)),
                                  "samples": [s.tobytes() for s in samples], "size": np.bincount(row)[found]}, _SIGNED)

    return nodes.mapInArrow(sign, "node long, bands array<long>, samples binary, size long")


def similarity(first: list[str], second: list[str], levels: np.ndarray) -> np.ndarray:
    """Weighted Jaccard similarity of each pair of texts, from all their shingles."""
    sides = []
    for texts in (first, second):
        g, row, count = shingles(texts)
        sides.append((text.mixed(g ^ text.mixed(row.astype(np.uint64))), row,
                      count * _level_weight(_levels_of(g, levels))))
    (ka, ra, wa), (kb, rb, wb) = sides
    _, ia, ib = np.intersect1d(ka, kb, assume_unique=True, return_indices=True)
    n = len(first)
    shared = np.bincount(ra[ia], np.minimum(wa[ia], wb[ib]), n)
    total = np.bincount(ra, wa, n) + np.bincount(rb, wb, n) - shared
    return np.divide(shared, total, out=np.zeros(n), where=total > 0)


def _likely(pairs: DataFrame, signed: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b) whose signatures agree in at least the share ``least`` of the samples."""
    side = lambda name: signed.select(F.col("node").alias(name), F.col("samples").alias(f"samples_{name}"))

    def agree(rows):
        for batch in rows:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(f"samples_{c}").to_pylist()), np.uint32)
                        .reshape(batch.num_rows, -1) for c in "ab")
                yield batch.select(["a", "b"]).filter(pa.array((a == b).mean(axis=1) >= least))

    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "samples_a", "samples_b").mapInArrow(
        agree, "a long, b long")


class _Block:
    """Two blocks of a band's texts (or one block with itself) whose pairs a task compares."""

    def __init__(self, rows: pa.Table):
        own = rows.column("own").to_numpy()
        self.node, root = (rows.column(c).to_numpy() for c in ("node", "root"))
        self.label = np.unique(root, return_inverse=True)[1]
        self.left = np.flatnonzero(own == own.min())
        self.right = np.flatnonzero(own == own.max())
        self._place = rows.column("place")[0].as_py()
        self._samples = np.frombuffer(b"".join(rows.column("samples").to_pylist()), np.uint32).reshape(len(own), -1).T

    def likely(self, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Slices of the left texts, each with a matrix of its likely partners on the right.

        A pair counts only in the first band that it shares, so no other task repeats it.
        """
        left, right = (np.ascontiguousarray(self._samples[:, side]) for side in (self.left, self.right))
        for at in range(0, len(self.left), 128):
            some = left[:, at:at + 128, None]
            agree = np.zeros((some.shape[1], len(self.right)), np.uint8)
            earlier = np.zeros(agree.shape, bool)
            for band in range(BANDS):
                whole = np.ones(agree.shape, bool) if band < self._place else None
                for s in range(band * ROWS, band * ROWS + ROWS):
                    same = some[s] == right[s]
                    agree += same
                    if whole is not None:
                        whole &= same
                if whole is not None:
                    earlier |= whole
            yield self.left[at:at + 128], (agree >= least * BANDS * ROWS) & ~earlier

    def promising(self, least: float) -> np.ndarray:
        """Whether each text has a likely partner in another class."""
        found = np.zeros(len(self.node), bool)
        for rows, likely in self.likely(least):
            likely &= self.label[rows, None] != self.label[self.right]
            found[rows] |= likely.any(axis=1)
            found[self.right] |= likely.any(axis=0)
        return found

    def links(self, texts: list[str], levels: np.ndarray, threshold: float, least: float) -> tuple[list, list]:
        """Similar pairs that join classes. Pairs inside a class, also one just joined, add nothing and are left out."""
        parts = []
        for a, b in text.row_groups(texts):
            g, row, count = shingles(texts[a:b])
            parts.append((g, row + a, count * _level_weight(_levels_of(g, levels))))
        g, row, weight = (np.concatenate(p) for p in zip(*parts))
        column = np.unique(g, return_inverse=True)[1]
        size, total = np.bincount(row, minlength=len(texts)), np.bincount(row, weight, len(texts))
        start, one = np.cumsum(size) - size, np.zeros(len(g))
        first, second, label = [], [], self.label
        for rows, likely in self.likely(least):
            for i, partners in zip(rows, likely):
                others = self.right[partners]
                others = others[label[others] != label[i]]
                if not len(others):
                    continue
                mine, n = slice(start[i], start[i] + size[i]), size[others]
                ends = np.cumsum(n)
                theirs = np.repeat(start[others] - ends + n, n) + np.arange(ends[-1])
                one[column[mine]] = weight[mine]
                shared = np.add.reduceat(np.minimum(one[column[theirs]], weight[theirs]), ends - n)
                one[column[mine]] = 0
                alike = others[shared >= (threshold - 1e-9) * (total[i] + total[others] - shared)]
                joined, at = np.unique(label[alike], return_index=True)
                first += [self.node[i]] * len(at)
                second += self.node[alike[at]].tolist()
                label[np.isin(label, joined)] = label[i]
        return first, second


def _linked_in_blocks(near: DataFrame, nodes: DataFrame, levels, threshold: float, least: float) -> DataFrame:
    """Links (a, b) between texts of large bands that are in different classes.

    ``near`` has band, place, blocks, node, root and samples. First signatures
    alone meet; then the texts that have a likely partner follow, once per task.
    """
    columns = ["band", "low", "high", "own", "place", "node", "root", "samples"]
    types = "band long, low int, high int, own int, place int, node long, root long, samples binary"

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        yield from rows.filter(pa.array(_Block(rows).promising(least))).select(columns).to_batches()

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        a, b = _Block(rows).links(rows.column("text").to_pylist(), levels.value, threshold, least)
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    met = (near.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")).select(columns))
    task = ["band", "low", "high"]
    found = session.materialise(met.groupBy(task).applyInArrow(pick, types), "promising")
    return found.join(_texts(nodes, found.select("node")), "node").groupBy(task).applyInArrow(link, "a long, b long")


def _texts(nodes: DataFrame, used: DataFrame) -> DataFrame:
    """node and text of the nodes in ``used``, once each.

    The list of nodes is stored first: Spark then knows its size and, where it is small, no other text is moved.
    """
    listed = session.materialise(used.distinct(), "used")
    return nodes.join(listed, "node", "left_semi").groupBy("node").agg(F.first("text").alias("text"))


def _verified(pairs: DataFrame, texts: DataFrame, levels, threshold: float) -> DataFrame:
    """Pairs (a, b) whose texts are similar."""
    side = lambda name: texts.select(F.col("node").alias(name), F.col("text").alias(f"text_{name}"))

    def verify(rows):
        for batch in rows:
            first, second = batch.column("text_a").to_pylist(), batch.column("text_b").to_pylist()
            for a, b in text.size_groups(len(x) + len(y) for x, y in zip(first, second)):
                alike = similarity(first[a:b], second[a:b], levels.value) >= threshold - 1e-9
                yield batch.select(["a", "b"]).slice(a, b - a).filter(pa.array(alike))

    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b").mapInArrow(
        verify, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """(node, root) of every node in ``links`` (a, b): nodes that are linked, however far, share their least node as root.

    Every round moves each node to its least neighbour and merges the links of
    nodes that met, until none are left. That closes a star around its least node at once,
    but an ascending chain by one link a round. So from the fifth round on, every
    other one ranks nodes at random, which shortens any chain by a constant factor.
    """
    links = session.materialise(links.where("a <> b").distinct(), "links")
    roots, turn = None, 0
    while not links.isEmpty():
        turn += 1
        both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        rank = (lambda c: F.xxhash64(c, F.lit(turn))) if turn > 4 and turn % 2 else (lambda c: F.lit(0))
        order = lambda c: F.struct(rank(c).alias("rank"), F.col(c).alias("node"))
        moves = session.materialise(
            both.groupBy("a").agg(F.min(order("b")).alias("to"))
            .select(F.col("a").alias("node"), F.least(order("a"), "to")["node"].alias("root")), "moves")
        if roots is None:
            roots = moves
        else:
            step = moves.select(F.col("node").alias("root"), F.col("root").alias("next"))
            roots = session.materialise(roots.join(step, "root", "left")
                                        .select("node", F.coalesce("next", "root").alias("root")), "roots")
        a, b = (moves.select(F.col("node").alias(c), F.col("root").alias(f"{c}2")) for c in "ab")
        links = session.materialise(links.join(a, "a").join(b, "b").select(F.col("a2").alias("a"), F.col("b2").alias("b"))
                                    .where("a <> b").distinct(), "links")
    if roots is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    least = roots.groupBy("root").agg(F.min("node").alias("least"))
    return roots.join(least, "root").select("node", F.col("least").alias("root"))


def classes(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """(node, root) of every text that is similar to a different one; see ``node`` for the key.

    ``docs`` has doc_id and text.
    """
    spark, least = docs.sparkSession, threshold - 0.2  # four standard deviations of a signature's estimate
    levels = spark.sparkContext.broadcast(slot_levels(*document_frequencies(docs)))
    nodes = docs.select(node(F.col("text")).alias("node"), F.coalesce("text", F.lit("")).alias("text"))
    signed = session.materialise(_signed(nodes, levels).dropDuplicates(["node"]), "signatures")

    member = signed.select("node", "size", F.posexplode("bands").alias("place", "band"))
    bands = member.groupBy("band").agg(F.count("*").alias("n"), F.sum("size").alias("size"), F.min("node").alias("first"))
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK, F.col("size") / BLOCK_SHINGLES)).cast("int").alias("blocks")
    near = session.materialise(member.drop("size").join(bands.where("n > 1").select("band", "n", "first", blocks), "band"), "bands")

    def linked(likely):
        """The similar ones of ``likely`` pairs; only their texts are moved."""
        likely = session.materialise(likely, "pairs")
        texts = _texts(nodes, likely.select(F.explode(F.array("a", "b")).alias("node")))
        return session.materialise(_verified(likely, texts, levels, threshold), "links")

    firsts = near.where("node <> first").select(F.col("first").alias("a"), F.col("node").alias("b")).distinct()
    links = linked(_likely(firsts, signed, least))
    # Then what is still apart: small bands by a join, large ones in blocks.
    roots = components(links)
    apart = near.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    ends = apart.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    apart = session.materialise(apart.join(ends.select("band"), "band", "left_semi"), "apart")
    small = apart.where(F.col("n") <= SMALL)
    side = lambda name: small.select("band", F.col("node").alias(name), F.col("root").alias(f"root_{name}"))
    few = side("a").join(side("b"), "band").where("a < b and root_a <> root_b").select("a", "b").distinct()
    large = apart.where(F.col("n") > SMALL).join(signed.select("node", "samples"), "node")
    return components(links.unionByName(linked(_likely(few, signed, least)))
                      .unionByName(_linked_in_blocks(large, nodes, levels, threshold, least)))


def find_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, class_id, class_size and is_first.

    Documents of one class are copies, or linked by texts with a weighted
    Jaccard similarity of ``threshold`` at least. ``class_id`` is the least
    doc_id of the class (null if all are null) and ``is_first`` marks the rows
    that have it. Null and empty texts are equal; texts without any word are
    like equal texts only; texts of fewer than five words are one shingle.
    Repeated rows share a class. Other columns are ignored.
    """
    roots = classes(docs, threshold)
    rows = docs.select("doc_id", node(F.col("text")).alias("node"))
    per_node = rows.groupBy("node").agg(F.min("doc_id").alias("least"), F.count("*").alias("n"))
    rooted = per_node.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    per_class = rooted.groupBy("root").agg(F.min("least").alias("class_id"), F.sum("n").alias("class_size"))
    named = rooted.join(per_class, "root").select("node", "class_id", "class_size")
    return rows.join(named, "node").select("doc_id", "class_id", "class_size",
                                           F.col("doc_id").eqNullSafe(F.col("class_id")).alias("is_first"))


def keep_one(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` with one row of each class: that of the least doc_id (null ids last). See ``find_duplicates``."""
    roots = classes(docs, threshold)
    keyed = docs.withColumn("__node", node(F.col("text")))
    same = keyed.groupBy(F.col("__node").alias("node"), "doc_id").agg(F.count("*").alias("n"))
    least = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "node", "n")).alias("kept")
    kept = session.materialise(
        same.join(roots, "node", "left").groupBy(F.coalesce("root", "node").alias("root")).agg(least)
        .select(F.col("kept.node").alias("__kept"), F.col("kept.doc_id").alias("__id"), F.col("kept.n").alias("__n")), "kept")
    found = keyed.join(kept, (F.col("__node") == F.col("__kept")) & F.col("doc_id").eqNullSafe(F.col("__id")))
    once = found.where("__n = 1").select(*docs.columns)
    if kept.where("__n > 1").isEmpty():
        return once
    return once.unionByName(found.where("__n > 1").dropDuplicates(["__node"]).select(*docs.columns))
