"""Languages of texts that may mix several.

Each word is scored per language by its letter triples. The script of its
letters first narrows the languages that it can belong to. Viterbi's algorithm
then finds the best sequence of languages over the words, where every switch
costs a penalty, so that single odd words don't interrupt a passage. A
document's language is the one of most of its letters.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm import text

#: Number of slots that letter triples are hashed to.
SLOTS = 1 << 16

#: First and last code point of scripts; letters outside them are script 0.
SCRIPTS = (
    (0x0041, 0x024F), (0x1E00, 0x1EFF),  # Latin
    (0x0370, 0x03FF), (0x1F00, 0x1FFF),  # Greek
    (0x0400, 0x052F),                    # Cyrillic
    (0x0530, 0x058F),                    # Armenian
    (0x0590, 0x05FF),                    # Hebrew
    (0x0600, 0x077F),                    # Arabic
    (0x0900, 0x097F),                    # Devanagari
    (0x0980, 0x09FF),                    # Bengali
    (0x0B80, 0x0BFF),                    # Tamil
    (0x0E00, 0x0E7F),                    # Thai
    (0x10A0, 0x10FF),                    # Georgian
    (0x3040, 0x30FF),                    # Kana
    (0x4E00, 0x9FFF), (0x3400, 0x4DBF),  # Han
    (0xAC00, 0xD7AF),                    # Hangul
)
_SECOND_RANGES = {0x1E00: 0x0041, 0x1F00: 0x0370, 0x3400: 0x4E00}


class Model(NamedTuple):
    """Learned languages, their score per triple slot, and the scripts each is written in."""

    languages: list[str]
    scores: np.ndarray  # (SLOTS, languages)
    scripts: np.ndarray  # (scripts, languages), True where a word of the script can be of the language
    fits: np.ndarray  # (3, languages): mean score a letter of labelled texts, its variance between texts and within one


@lru_cache(maxsize=1)
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """By code point: the lower-case letter (0 for all else) and its script."""
    fold, _ = text.folded_words()
    letter, script = fold.copy(), np.zeros(len(fold), np.uint8)
    known = np.flatnonzero(fold)
    letter[[c for c in known.tolist() if not chr(c).isalpha()]] = 0
    firsts = [s[0] for s in SCRIPTS if s[0] not in _SECOND_RANGES]
    for first, last in SCRIPTS:
        script[first:last + 1] = firsts.index(_SECOND_RANGES.get(first, first)) + 1
    return letter, script


def _triples(texts: list[str]):
    """For each slice of the texts: word rows, starts in their text, lengths, scripts; slots; first slot of each word."""
    letter, script = _letters()
    for rows, parts, offsets in text.slices(texts, text.HASHED_CHARS):
        cps = np.frombuffer("\n".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32)
        char = np.concatenate([[0], letter[cps], [0]]).astype(np.uint64)
        inside = char > 0
        starts = np.flatnonzero(inside[1:-1] & ~inside[:-2])
        if not len(starts):
            continue
        lengths = np.flatnonzero(inside[1:-1] & ~inside[2:]) + 1 - starts
        at = np.flatnonzero(inside[1:-1])
        slots = text.mixed((char[at] << np.uint64(42)) ^ (char[at + 1] << np.uint64(21)) ^ char[at + 2]) % np.uint64(SLOTS)
        first = np.cumsum(lengths) - lengths
        bounds = np.cumsum([len(p) + 1 for p in parts])
        part = np.searchsorted(bounds, starts, side="right")
        begins = starts - np.concatenate([[0], bounds[:-1]])[part] + np.asarray(offsets)[part]
        yield np.asarray(rows)[part], begins, lengths, script[cps[starts]].astype(np.int64), slots.astype(np.int64), first


def train(labelled: DataFrame, docs_per_language: int = 2000, smoothing: float = 0.5) -> Model:
    """Learn from ``labelled`` (doc_id, text, lang); rows without text or language are left out.

    About ``docs_per_language`` documents of each language are used, chosen by a
    hash of their id and text: a bounded sample, whatever the size of the table.
    """
    usable = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not sizes:
        return Model([], np.zeros((SLOTS, 0), np.float32), np.zeros((len(SCRIPTS) + 1, 0), bool),
                     np.zeros((3, 0)))
    languages = sorted(sizes)
    share = F.create_map(*[x for k, n in sizes.items() for x in (F.lit(k), F.lit(min(1.0, docs_per_language / n)))])
    chosen = usable.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def count(rows):
        found = np.zeros((len(languages), SLOTS + 256), np.int64)
        for batch in rows:
            texts, langs = batch.column("text").to_pylist(), batch.column("lang").to_pylist()
            of = np.asarray([languages.index(v) for v in langs])
            for row, _, lengths, scripts, slots, _ in _triples(texts):
                np.add.at(found, (np.repeat(of[row], lengths), slots), 1)
                np.add.at(found, (of[row], SLOTS + scripts), lengths)
        lang, slot = np.nonzero(found)
        yield pa.RecordBatch.from_pydict({"lang": lang, "slot": slot, "n": found[lang, slot]})

    # At most SLOTS + 256 sums a language reach the driver.
    sums = (chosen.mapInArrow(count, "lang long, slot long, n long")
            .groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas())
    found = np.zeros((len(languages), SLOTS + 256))
    found[sums.lang, sums.slot] = sums.n
    triples, scripts = found[:, :SLOTS] + smoothing, found[:, SLOTS:SLOTS + len(SCRIPTS) + 1]
    scores = np.log(triples / triples.sum(axis=1, keepdims=True)).T.astype(np.float32)
    written = (scripts >= 0.01 * scripts.sum(axis=1, keepdims=True)).T & (scripts.T > 0)
    written[~written.any(axis=1)] = True  # an unknown script rules out nothing
    return Model(languages, np.ascontiguousarray(scores), written, _fits(chosen, languages, found[:, :SLOTS], smoothing))


def _fits(chosen: DataFrame, languages: list[str], counts: np.ndarray, smoothing: float) -> np.ndarray:
    """How texts of each language score, each by the counts of all texts but itself, as a new text would."""
    counts = counts.astype(np.float32)
    totals = counts.sum(axis=1, dtype=np.float64)

    def measure(rows):
        for batch in rows:
            texts, langs = batch.column("text").to_pylist(), batch.column("lang").to_pylist()
            of = np.asarray([languages.index(v) for v in langs])
            for row, _, lengths, _, slots, first in _triples(texts):
                pairs, at, own = np.unique(np.repeat(row, lengths) * SLOTS + slots, return_inverse=True, return_counts=True)
                r, letters = pairs // SLOTS, np.bincount(row, lengths, len(texts))
                value = np.log((np.maximum(counts[of[r], pairs % SLOTS] - own, 0) + smoothing)
                               / (totals[of[r]] - letters[r] + smoothing * SLOTS))
                words = np.add.reduceat(value[at], first)
                mean = np.bincount(row, words, len(texts)) / np.maximum(letters, 1)
                within = np.bincount(row, (words - mean[row] * lengths) ** 2, len(texts))
                some = letters > 0
                yield pa.RecordBatch.from_pydict({
                    "lang": of[some], "letters": letters[some], "score": (letters * mean)[some],
                    "square": (letters * mean ** 2)[some], "within": within[some]})

    sums = (chosen.mapInArrow(measure, "lang long, letters double, score double, square double, within double")
            .groupBy("lang").agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in ("letters", "score", "square", "within")])
            .toPandas())
    fits = np.zeros((3, len(languages)))
    mean, within = sums.score / sums.letters, sums.within / sums.letters
    between = (sums.square - sums.n * within) / sums.letters - mean ** 2
    fits[:, sums.lang] = mean, np.maximum(between, 0), within
    return fits


def best_path(scores: np.ndarray, rows: np.ndarray, penalty: float) -> np.ndarray:
    """The language of each word: the best sequence within every row (``rows`` ascending).

    All rows advance together, one word at a time.
    """
    n, k = scores.shape
    first = np.flatnonzero(np.diff(rows, prepend=-1))
    lengths = np.diff(np.append(first, n))
    order = np.argsort(-lengths, kind="stable")
    first, lengths = first[order], lengths[order]
    longer = np.searchsorted(-lengths, -np.arange(int(lengths.max(initial=0))), side="left")  # rows with a word t
    language = np.min_scalar_type(max(k - 1, 0))
    switched, source = np.zeros((n, k), bool), np.zeros(n, language)
    total = np.zeros((len(first), k), np.float32)
    for t, m in enumerate(longer):
        at = first[:m] + t
        now = total[:m]
        if t:
            best = now.argmax(axis=1)
            jump = now[np.arange(m), best][:, None] - penalty
            switched[at], source[at] = now < jump, best
            now = np.maximum(now, jump)
        total[:m] = now + scores[at]
    path, state = np.zeros(n, language), total.argmax(axis=1)
    for t in range(len(longer) - 1, -1, -1):
        m = longer[t]
        at = first[:m] + t
        path[at] = state[:m]
        if t:
            state[:m] = np.where(switched[at, state[:m]], source[at], state[:m])
    return path


_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())])
_RESULT = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64()),
                     ("spans", pa.list_(_SPAN))])


def _labelled_words(texts: list[str], model: Model, penalty: float):
    """Row, start, length, language and score of every word, or None without words or languages."""
    found = list(_triples(texts)) if model.languages else []
    if not found:
        return None
    scores = []
    for _, _, _, scripts, slots, first in found:
        s = np.add.reduceat(model.scores[slots], first)
        scores.append(np.where(model.scripts[scripts], s, s - np.float32(1000)))
    rows, begins, lengths = (np.concatenate([f[i] for f in found]) for i in range(3))
    scores = np.concatenate(scores)
    path = best_path(scores, rows, penalty)
    return rows, begins, lengths, path, scores[np.arange(len(path)), path]


def _span_starts(rows: np.ndarray, path: np.ndarray) -> np.ndarray:
    return np.flatnonzero((np.diff(rows, prepend=-1) != 0) | (np.diff(path.astype(int), prepend=-1) != 0))


def known_share(texts: list[str], model: Model, penalty: float = 8.0, deviations: float = 4.0) -> np.ndarray:
    """The share of each text's letters in spans that fit their language.

    A span fits when its mean score a letter is at most ``deviations`` standard
    deviations below that of labelled texts; short spans vary more. It also fits
    when most of its letters are in words at most one deviation below, so that a
    few keys, addresses or foreign names don't outweigh the words around them.
    """
    words = _labelled_words(texts, model, penalty)
    if not words:
        return np.zeros(len(texts))
    rows, _, lengths, path, scores = words
    starts = _span_starts(rows, path)
    letters = np.add.reduceat(lengths, starts)
    mean, between, within = model.fits[:, path[starts]]
    fit = np.add.reduceat(scores.astype(float), starts) / letters >= mean - deviations * np.sqrt(between + within / letters)
    usual, _, spread = model.fits[:, path]
    usual_words = scores >= usual * lengths - np.sqrt(spread * lengths)
    fit |= 2 * np.add.reduceat(lengths * usual_words, starts) >= letters
    return np.bincount(rows[starts], letters * fit, len(texts)) / np.maximum(np.bincount(rows, lengths, len(texts)), 1)


def label(texts: list[str], model: Model, penalty: float = 8.0, with_spans: bool = True):
    """(language, share of its letters, spans) of each text; ``und`` where a text has no letter."""
    out = [("und", 0.0, [])] * len(texts)
    words = _labelled_words(texts, model, penalty)
    if not words:
        return out
    rows, begins, lengths, path, _ = words
    k = len(model.languages)
    letters = np.bincount(rows * k + path, lengths, len(texts) * k).reshape(-1, k)
    totals, best = letters.sum(axis=1), letters.argmax(axis=1)
    spans: dict[int, list] = {}
    if with_spans:
        changes = _span_starts(rows, path)
        last = np.append(changes[1:], len(rows)) - 1
        for row, a, b, lang in zip(rows[changes].tolist(), begins[changes].tolist(), (begins + lengths)[last].tolist(),
                                   path[changes].tolist()):
            spans.setdefault(row, []).append({"start": a, "end": b, "lang": model.languages[lang]})
    for i in np.flatnonzero(totals).tolist():
        out[i] = (model.languages[best[i]], float(letters[i, best[i]] / totals[i]), spans.get(i, []))
    return out


def identify(docs: DataFrame, model: Model, penalty: float = 8.0, with_spans: bool = True) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, lang_pred, score and the spans of one language.

    ``score`` is the share of the text's letters that its language has. A null
    text, or one without letters, is ``und`` with score 0; so is every text
    under a model without languages. Of equal languages the first by name wins;
    repeated rows are labelled each; other columns are ignored.
    """
    def labels(rows):
        for batch in rows:
            ids, texts = batch.column("doc_id"), batch.column("text").to_pylist()
            for a, b in text.row_groups(texts, 2 * text.SLICE_CHARS):
                lang, score, spans = zip(*label(texts[a:b], model, penalty, with_spans))
                yield text.batch({"doc_id": ids[a:b], "lang_pred": lang, "score": score, "spans": spans}, _RESULT)

    return text.id_and_text(docs).mapInArrow(
        labels, "doc_id long, lang_pred string, score double, spans array<struct<start:long,end:long,lang:string>>")


def keep_identified(docs: DataFrame, model: Model, least_share: float = 0.5, penalty: float = 8.0) -> DataFrame:
    """``docs`` with at least ``least_share`` of their letters in passages of learned languages, however many these are.

    Texts without letters, and texts in a language that was not learned, are left out.
    """
    def known(texts):
        share = known_share(texts, model, penalty)
        return (share >= least_share) & (share > 0)

    return text.keep_rows(docs, known)
