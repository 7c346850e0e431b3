"""Quality rules as a short-circuit cascade.

A document stays if no rule rejects it, so the rules may run in any order and
stop at the first rejection. Their cost and the share that they reject are
measured on a sample, and the rule that rejects most per second runs first. The
sample decides the order alone, never a verdict. Counts are made when a rule
first asks for them, so a rejected text is spared the dear ones.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm import text

#: Counts that every document gets; rules may use them.
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


#: Characters of a sampled text that rules are timed on.
SAMPLE_CHARS = 1 << 14


class Rule(NamedTuple):
    """``rejects`` takes (texts, counts) of some documents and returns a boolean array. ``counts`` has ``COUNTS`` as arrays."""

    name: str
    rejects: Callable[[list[str], Counts], np.ndarray]


class Counts:
    """``COUNTS`` of some texts, each made when first asked for. Words are what ASCII white space separates."""

    def __init__(self, texts: list[str], known: dict[str, np.ndarray] | None = None):
        self.texts, self._known = texts, known or {}

    def __getattr__(self, name: str) -> np.ndarray:
        if name not in _COUNT:
            raise AttributeError(name)
        if name not in self._known:
            self._known[name] = _COUNT[name](self.texts)
        return self._known[name]

    def only(self, kept: np.ndarray) -> Counts:
        """The counts of the texts that ``kept`` marks."""
        return Counts([t for t, k in zip(self.texts, kept) if k], {name: c[kept] for name, c in self._known.items()})


def _repeated_words(texts: list[str]) -> np.ndarray:
    """Words in runs of three that a text has more than once."""
    words, rows, _ = text.hash_words(texts, text.spaced_words())
    runs, first = text.windows(words, rows, 3)
    keys = text.mixed(runs ^ text.mixed(rows[first].astype(np.uint64)))  # the same words in another text differ
    order = np.argsort(keys)
    again = np.zeros(len(keys) + 1, bool)
    again[1:-1] = keys[order][1:] == keys[order][:-1]
    twice = first[order[again[1:] | again[:-1]]]
    covered = np.zeros(len(words) + 2, bool)
    for j in range(3):
        covered[twice + j] = True
    return np.bincount(rows[covered[:-2]], minlength=len(texts))


def _repeated_lines(value: str) -> int:
    lines = [line for line in value.split("\n") if line.strip(" \t\r\x0b\x0c")]
    return len(lines) - len(set(lines))


def _each(of: Callable[[str], int]) -> Callable[[list[str]], np.ndarray]:
    return lambda texts: np.fromiter(map(of, texts), np.int64, len(texts))


_COUNT = {
    "n_words": _each(lambda t: len(t.encode("utf-8", "surrogatepass").split())),  # bytes split at ASCII white space only
    "word_chars": _each(lambda t: len(t) - sum(map(t.count, " \t\n\r\x0b\x0c"))),
    "n_symbols": _each(lambda t: sum(map(t.count, "#*$%&|<>"))),
    "n_dup_lines": _each(_repeated_lines),
    "n_repeat_words": _repeated_words,
}


def _share(texts: list[str], of: Callable[[str], float]) -> np.ndarray:
    return np.fromiter((of(t) for t in texts), float, len(texts))


def _upper(value: str) -> float:
    """Words in capitals, of all words."""
    words = value.split()
    return sum(map(str.isupper, words)) / max(len(words), 1)


#: Marks of junk: symbols or bars between words, shouting, copied lines, no real words.
RULES = (
    Rule("symbols", lambda texts, c: c.n_symbols > 0.1 * c.n_words),
    Rule("word_length", lambda texts, c: (c.word_chars < 2 * c.n_words) | (c.word_chars > 25 * c.n_words)),
    Rule("shouting", lambda texts, c: _share(texts, lambda t: t.count("!")) > 0.3 * c.n_words),
    Rule("repeated_lines", lambda texts, c: c.n_dup_lines > 0.5 * (1 + _share(texts, lambda t: t.count("\n")))),
    Rule("capitals", lambda texts, c: _share(texts, _upper) > 0.5),
)


#: What every document must pass: long enough, and not mostly word runs that it repeats.
BASE_RULES = (
    Rule("short", lambda texts, c: c.n_words < 50),
    Rule("repeated_runs", lambda texts, c: 100 * c.n_repeat_words > 50 * c.n_words),
)


def order_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 1000) -> list[Rule]:
    """``rules``, those that reject most documents per second first.

    Measured on the first ``SAMPLE_CHARS`` characters of ``sample_rows`` rows at
    most; Spark reads only as many partitions as hold them. A rule's time
    includes the counts that it needs. Equal rules keep their order.
    """
    sample = docs.select(F.substring(F.coalesce("text", F.lit("")), 1, SAMPLE_CHARS).alias("text")).limit(sample_rows)
    texts = [r["text"] for r in sample.collect()]
    gain = {}
    for rule in rules:
        began = time.perf_counter()
        rejected = int(rule.rejects(texts, Counts(texts)).sum())
        gain[rule.name] = rejected / max(time.perf_counter() - began, 1e-9)
    return sorted(rules, key=lambda rule: -gain[rule.name])


def passed(counts: Counts, ordered: Sequence[Rule]) -> np.ndarray:
    """Whether no rule rejects a text. A rule sees only what earlier ones left."""
    kept = np.ones(len(counts.texts), bool)
    for rule in ordered:
        if counts.texts:
            good = ~rule.rejects(counts.texts, counts)
            kept[kept] = good
            counts = counts.only(good)
    return kept


def keep_good(docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 1000) -> DataFrame:
    """``docs`` without the rows that ``judge`` does not keep; a null text goes."""
    ordered = order_rules(docs, (*BASE_RULES, *rules), sample_rows)
    return text.keep_rows(docs, lambda texts: passed(Counts(texts), ordered))


_VERDICT = pa.schema([("doc_id", pa.int64()), *((c, pa.int64()) for c in COUNTS), ("base_failed", pa.bool_()),
                      ("kept", pa.bool_())])


def judge(docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 1000) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, ``COUNTS``, base_failed and kept.

    A null text has no words and fails; repeated rows are judged each; an empty
    table gives no rows; other columns are ignored.
    """
    ordered = order_rules(docs, rules, sample_rows)

    def judged(rows):
        for batch in rows:
            ids, texts = batch.column("doc_id"), batch.column("text").to_pylist()
            for a, b in text.row_groups(texts):
                counts = Counts(texts[a:b])
                found = {c: getattr(counts, c) for c in COUNTS}
                kept = passed(counts, BASE_RULES)
                failed = ~kept
                kept[kept] = passed(counts.only(kept), ordered)
                yield text.batch({"doc_id": ids[a:b], **found, "base_failed": failed, "kept": kept}, _VERDICT)

    return text.id_and_text(docs).mapInArrow(
        judged, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, kept boolean")
