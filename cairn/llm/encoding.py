"""Token ids of whole texts, each distinct chunk encoded once per worker.

A byte-level BPE with GPT-2's split pattern never merges across a space that
follows a non-space: such a space starts a new pre-token. A text can thus be
cut there, and its ids are the ids of its chunks in a row. Words repeat a lot,
so most chunks come from a cache and the tokenizer sees only new ones.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

_CUT = re.compile(r"(?<=\S) (?=\S)")


class ChunkEncoder:
    """``encode`` gives the ids of texts as little-endian unsigned 32-bit integers."""

    def __init__(self, tokenizer_file: str, max_chunks: int = 700_000):
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._max_chunks = max_chunks
        self._ids: dict[str, bytes | None] = {}
        self._older: dict[str, bytes | None] = {}  # the last full cache: chunks still in use move back

    def _library(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes()
                for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _words(self, words: list[str], lead: str) -> list[bytes]:
        """The ids of ``lead`` + word for words without line feeds, many words to a call.

        A line feed between two words is a token of its own, so it marks where the next word begins.
        """
        out, size = [], 256
        feed = self._tokenizer.encode("\n", add_special_tokens=False).ids
        groups = [words[i:i + size] for i in range(0, len(words), size)]
        texts = [lead + f"\n{lead}".join(g) for g in groups]
        for group, e in zip(groups, self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            ids = array("I", e.ids)
            ends = np.flatnonzero(np.frombuffer(ids, np.uint32) == feed[0]).tolist()
            if len(feed) > 1 or len(ends) != len(group) - 1:  # a special token next to a line feed
                out += self._library([lead + w for w in group])
                continue
            data, start = ids.tobytes(), 0
            for end in ends:
                out.append(data[start:4 * end])
                start = 4 * end + 4
            out.append(data[start:])
        return out

    def _learn(self, chunks: set[str]) -> None:
        """Add chunks: text after a space, or a line feed with the text after it.

        Where more white space touches such a cut, the cut is wrong: None.
        """
        new = chunks.difference(self._ids)
        if len(self._ids) + len(new) > self._max_chunks:
            self._older, self._ids = self._ids, {}
            new = chunks
        used = [c for c in new if c in self._older]  # set.intersection would walk the whole older cache
        self._ids.update(zip(used, map(self._older.__getitem__, used)))
        new = new.difference(used)
        after_space, after_feed = [], []
        for c in new:
            led = c[:1] == "\n"
            body = c[1:] if led else c
            if body and not body[0].isspace() and not body[-1].isspace():
                (after_feed if led else after_space).append(body)
        self._ids.update(dict.fromkeys(new))
        self._ids.update(zip(after_space, self._words(after_space, " ")))
        feed, = self._library(["\n"])
        self._ids.update(("\n" + c, feed + ids) for c, ids in zip(after_feed, self._words(after_feed, "")))

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [t.replace("\n", " \n").split(" ") for t in texts]
        heads = self._library([s[0] for s in split])
        self._learn(set().union(*(s[1:] for s in split)))
        out = []
        for text, chunks, head in zip(texts, split, heads):
            odd = len(chunks) > 1 and (not chunks[0] or chunks[0][-1].isspace())
            try:
                out.append(self._careful(text) if odd
                           else head + b"".join(map(self._ids.__getitem__, chunks[1:])))
            except TypeError:
                out.append(self._careful(text))
        return out

    def _careful(self, text: str) -> bytes:
        """Cut only at single spaces between non-spaces."""
        head, *rest = _CUT.split(text)
        known = self._ids
        new = [c for c in dict.fromkeys(rest) if known.get(c) is None]
        ids = dict(zip(new, self._library([" " + c for c in new])))
        return self._library([head])[0] + b"".join([ids[c] if c in ids else known[c] for c in rest])


@lru_cache(maxsize=2)
def chunk_encoder(tokenizer_file: str, max_chunks: int = 700_000) -> ChunkEncoder:
    """One encoder per Python worker, kept between tasks. It holds twice ``max_chunks`` at most, each about 400 bytes."""
    return ChunkEncoder(tokenizer_file, max_chunks)
