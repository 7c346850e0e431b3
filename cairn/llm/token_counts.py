"""Token counts without token ids: every distinct word is encoded once.

White space always separates pieces and is dropped by the tokenizer, so a
text's count is the sum over its words of the words' piece counts. Documents
are read in blocks. A block lists its distinct words and how often each
document has them; the tokenizer counts the pieces of each word once; the two
are joined by word number and summed per document. Blocks need nothing from
each other, so no row is shuffled, whatever the number of documents.
"""

from __future__ import annotations

import itertools
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from cairn.llm import text

#: White space to Python's ``split`` but not to the tokenizer.
_NOT_SPACE = re.compile("[\x1c-\x1f]")
_SPACE = re.compile("(?:(?![\x1c-\x1f])\\s)+")

_COUNTS = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_tokens", pa.int64()),
                     ("over_limit", pa.bool_())])


def words_of(value: str) -> list[str]:
    """The pieces between the tokenizer's white space."""
    return [w for w in _SPACE.split(value) if w] if _NOT_SPACE.search(value) else value.split()


class PieceCounter:
    """How many pieces the tokenizer makes of words; remembers the words of recent blocks."""

    def __init__(self, tokenizer_file: str, max_words: int = 500_000):
        self._tokenizer, self._max_words = Tokenizer.from_file(tokenizer_file), max_words
        self._known: dict[str, int] = {}

    def count(self, words: list[str]) -> np.ndarray:
        """Pieces of each of some distinct words."""
        new = [w for w in words if w not in self._known]
        found = dict(zip(new, map(len, self._tokenizer.encode_batch_fast(new, add_special_tokens=False))))
        out = np.fromiter((found[w] if w in found else self._known[w] for w in words), np.int64, len(words))
        if len(self._known) + len(found) > self._max_words:
            self._known = dict(zip(words, out.tolist()))
        else:
            self._known |= found
        return out


@lru_cache(maxsize=2)
def piece_counter(tokenizer_file: str) -> PieceCounter:
    """One counter per Python worker, kept between tasks."""
    return PieceCounter(tokenizer_file)


def word_frequencies(texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """(distinct words, and for every text and word in it: text, word number, times)."""
    split = [words_of(t) for t in texts]
    flat = list(itertools.chain.from_iterable(split))
    words = dict(zip(dict.fromkeys(flat), itertools.count()))
    codes = np.fromiter(map(words.__getitem__, flat), np.int64, len(flat))
    doc = np.repeat(np.arange(len(texts), dtype=np.int64), [len(s) for s in split])
    pairs, times = np.unique(doc * (len(words) + 1) + codes, return_counts=True)
    return list(words), *np.divmod(pairs, len(words) + 1), times


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 2048) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_bytes, n_tokens, over_limit (more than ``limit``).

    Counts are those of the tokenizer's default, without added special tokens;
    the tokenizer must drop white space. A null text is empty; repeated rows are
    counted each; an empty table gives no rows; other columns are ignored.
    """
    def total(rows):
        counter = piece_counter(tokenizer_file)
        for batch in rows:
            ids, texts = batch.column("doc_id"), batch.column("text").to_pylist()
            for a, b in text.row_groups(texts, 2 * text.SLICE_CHARS):
                words, doc, word, times = word_frequencies(texts[a:b])
                tokens = np.bincount(doc, counter.count(words)[word] * times, b - a).astype(np.int64)
                yield text.batch({"doc_id": ids[a:b], "n_bytes": [len(t.encode()) for t in texts[a:b]],
                                  "n_tokens": tokens, "over_limit": tokens > limit}, _COUNTS)

    return text.id_and_text(docs).mapInArrow(total, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
