"""Merkle manifest of a dataset: a hash per row, a root per source and one root for all.

Every row is a leaf. Leaves of a source, in the order of their ids, form runs of
16 whose hashes form runs of 16 again, up to the source's root; the roots of
the sources form such a tree too. A row's proof holds its neighbours in each run
on its way up, so the root can be recomputed from one row.

The last digits of a leaf's rank in base 16 tell its runs. Grouping by rank
without its last digit, then without its last two and so on, nests the nodes of
a run in the struct of their parent. That stops at blocks of ``16 ** DIGITS``
leaves, whose roots are the leaves of a smaller tree above. Exploding the nested
structs again gives each leaf its neighbours at every level, with no join
inside a block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn import session

FAN, DIGITS = 16, 3
BLOCK = FAN ** DIGITS

_STEP = "struct<at: int, others: array<string>>"


def digest(*values: Column) -> Column:
    """SHA-256 in lower-case hex of values, each written as its length in bytes, ``:`` and itself; null is ``-``."""
    written = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
               for v in (value.cast("string") for value in values)]
    return F.sha2(F.concat(*written), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's hash and its proof."""
    def up(node, step):
        others = step["others"]
        return F.sha2(F.concat(F.array_join(F.slice(others, F.lit(1), step["at"]), ""), node,
                               F.array_join(F.slice(others, step["at"] + 1, F.size(others)), "")), 256)

    return F.aggregate(proof, leaf, up)


def _ranked(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with ``rank``, from 0 by ``order`` inside each ``source``, and ``size``, the source's number of nodes.

    Rows are sorted across all partitions, so a source of any size is spread
    over many; only its row count per partition is added up.
    """
    ordered = (nodes.repartitionByRange("source", *order).sortWithinPartitions("source", *order)
               .withColumn("place", F.monotonically_increasing_id()))
    stored = session.materialise(ordered.withColumn("part", F.shiftright("place", 33)), "merkle-order")
    counts = stored.groupBy("source", "part").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("source")
    before = F.sum("n").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    runs = counts.select(F.col("source").alias("of"), F.col("part").alias("in_part"), F.sum("n").over(whole).alias("size"),
                         (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"))
    same = stored["source"].eqNullSafe(runs["of"]) & (stored["part"] == runs["in_part"])
    return stored.join(runs, same).withColumn("rank", F.col("place") + F.col("shift")).drop("place", "part", "shift", "of", "in_part")


def _tree(nodes: DataFrame) -> DataFrame:
    """One row per block of ``nodes`` (source, rank, size, hash, entry).

    Columns: source, block, size, nodes (nested), root of the source, and path, the proof from the block up to that root.
    """
    level = nodes.withColumn("block", F.expr(f"rank div {BLOCK}")).repartition("source", "block")
    below = "entry"
    for digit in range(DIGITS):
        run = F.array_sort(F.collect_list(F.struct((F.col("rank") % FAN).alias("digit"), "hash", below))).alias("nodes")
        level = level.groupBy("source", "size", "block", F.expr(f"rank div {FAN}").alias("rank")).agg(run)
        joined = F.sha2(F.array_join(F.col("nodes")["hash"], ""), 256)
        level = level.withColumn("hash", F.when(F.col("size") > FAN ** digit, joined).otherwise(F.col("nodes")[0]["hash"]))
        below = "nodes"
    blocks = session.materialise(level.drop("rank"), "merkle-blocks")
    if blocks.where(F.col("size") > BLOCK).isEmpty():
        return blocks.withColumn("root", F.col("hash")).withColumn("path", F.array().cast(f"array<{_STEP}>")).drop("hash")
    above = _leaves(_tree(blocks.select("source", F.col("block").alias("rank"), F.expr(f"(size - 1) div {BLOCK} + 1").alias("size"),
                                        "hash", F.struct("block").alias("entry"))))
    above = above.select(F.col("source").alias("of"), F.col("entry.block").alias("in_block"), "root", "path")
    same = blocks["source"].eqNullSafe(above["of"]) & (blocks["block"] == above["in_block"])
    return blocks.drop("hash").join(above, same).drop("of", "in_block")


def _leaves(tree: DataFrame) -> DataFrame:
    """The nodes that ``tree`` was made of: source, entry, hash, root and path, the proof from the node up."""
    rows, kept = tree, ["source", "size", "root", "path"]
    for digit in reversed(range(DIGITS)):
        rows = rows.select(*kept, F.col("nodes")["hash"].alias(f"run{digit}"), F.posexplode("nodes").alias(f"at{digit}", "node"))
        kept += [f"run{digit}", f"at{digit}"]
        if digit:
            rows = rows.select(*kept, F.col("node.nodes").alias("nodes"))

    def step(digit):
        run, at = F.col(f"run{digit}"), F.col(f"at{digit}")
        others = F.concat(F.slice(run, F.lit(1), at), F.slice(run, at + 2, F.lit(FAN)))
        return F.when(F.col("size") > FAN ** digit, F.struct(at.alias("at"), others.alias("others")))

    steps = F.array_compact(F.array(*[step(digit) for digit in range(DIGITS)]))
    return rows.select("source", F.col("node.entry").alias("entry"), F.col("node.hash").alias("hash"), "root",
                       F.concat(steps, "path").alias("path"))


def manifest(docs: DataFrame, keep: dict[str, Column] | None = None) -> DataFrame:
    """Per row of ``docs`` (doc_id, source, lang, n_chars, text) its leaf hash and its proof.

    Columns: doc_id, leaf, subroot (the root of its source), root, and proof,
    from the leaf's run upwards: ``at``, the place in the run, and ``others``,
    the hashes of the run's other nodes. ``keep`` adds small columns computed
    from ``docs``. Sources come in bytewise order, null first; rows that
    share an id follow their leaf hash, null ids come first; repeated rows are
    leaves each. A null field differs from an empty one. An empty table gives
    no rows. Further columns are not part of the hash.
    """
    keep = keep or {}
    leaf = digest(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")])
    entry = F.struct("doc_id", *[column.alias(f"kept_{name}") for name, column in keep.items()])
    leaves = session.materialise(docs.select("source", "doc_id", leaf.alias("hash"), entry.alias("entry")), "merkle-leaves")
    sources = _tree(_ranked(leaves, ["doc_id", "hash"]).drop("doc_id"))
    roots = sources.select(F.lit(0).alias("source"), F.col("source").alias("name"), F.col("root").alias("hash")).distinct()
    top = _leaves(_tree(_ranked(roots.withColumn("entry", F.struct("name")), ["name"]).drop("name")))
    top = top.select(F.col("entry.name").alias("of"), F.col("root").alias("whole"), F.col("path").alias("rest"))
    joined = sources.join(top, sources["source"].eqNullSafe(top["of"]))
    found = _leaves(joined.withColumn("path", F.concat("path", "rest")).withColumn("root", F.struct("root", "whole")))
    return found.select("entry.doc_id", F.col("hash").alias("leaf"), F.col("root.root").alias("subroot"),
                        F.col("root.whole").alias("root"), F.col("path").alias("proof"),
                        *[F.col(f"entry.kept_{name}").alias(name) for name in keep])


def verify(proofs: DataFrame, claimed: Column) -> DataFrame:
    """``proofs``, a manifest, with the root that follows from the hash ``claimed`` and whether it is the manifest's.

    ``proof_sha256`` is the hash of all neighbours in the proof, from the leaf's run upwards.
    """
    others = F.flatten(F.col("proof")["others"])
    return (proofs.withColumn("proof_sha256", F.sha2(F.array_join(others, ""), 256))
            .withColumn("folded_root", fold(claimed, F.col("proof")))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
