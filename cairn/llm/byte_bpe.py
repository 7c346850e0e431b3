"""Byte-level BPE encoding and decoding by replaying merges over a whole block of words.

Texts are cut into pre-tokens, and each distinct pre-token of a block is encoded
once. All of them lie in one array of tokens, at first their single bytes. An
inverted index maps each merge to the places of the pairs that it joins. Merges are
applied in the order of their ranks, each at all its places at once, and only the
pairs next to a merged one are looked up anew.

Letters and digits are those that the ``regex`` package knows, a Unicode version later than
that of some other tools.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from cairn.llm import text

#: Contractions, words, numbers and other signs, each with a space before it, and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A space with white space on both sides, or between white space and the end: no pre-token needs to begin there.
_INSIDE_SPACE = re.compile(r"\s (?:\s|\Z)")

#: Characters of texts that are encoded together; each needs up to 25 bytes of memory.
_TOGETHER = 1 << 23
#: Characters of chunks whose ids a worker remembers; each needs up to 40 bytes of memory.
_REMEMBERED = 1 << 22

_IDS = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32()))])
_BYTES = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32())), ("data", pa.binary())])


def load_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file (a base64 token and its rank a line) with their ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


class MergeReplay:
    """Encodes many distinct words at once."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._end = max(ranks.values()) + 1  # stands after every word
        self._gone = self._end + 1           # stands where a token was merged into the one before
        self._bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = sorted((self._pair(ranks[token[:i]], ranks[token[i:]]), rank) for token, rank in ranks.items()
                       for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks)
        self._pairs, merged = np.array(pairs, np.int64).reshape(-1, 2).T.copy()
        self._merged = merged.astype(np.int32)

    def _pair(self, left, right):
        return left * (self._gone + 1) + right

    def _merges(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair merges into, -1 if none."""
        pair = self._pair(left.astype(np.int64), right)
        at = np.minimum(np.searchsorted(self._pairs, pair), len(self._pairs) - 1)
        return np.where(self._pairs[at] == pair, self._merged[at], np.int32(-1))

    def encode(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word as little-endian unsigned 32-bit integers."""
        whole = [self._ranks.get(w) for w in words]
        rest = iter(self._replay([w for w, rank in zip(words, whole) if rank is None]))
        return [next(rest) if rank is None else rank.to_bytes(4, "little") for rank in whole]

    def _replay(self, words: list[bytes]) -> list[bytes]:
        if not words or not len(self._pairs):
            return [self._bytes[list(w)].astype("<u4").tobytes() for w in words]
        ends = np.cumsum([len(w) + 1 for w in words]) - 1
        tokens = self._bytes[np.frombuffer(b"\0".join(words) + b"\0", np.uint8)]
        tokens[ends] = self._end
        early = self._merge(tokens)
        kept = tokens < self._end
        counts = np.cumsum(kept)[ends].tolist()
        data = tokens[kept].astype("<u4").tobytes()
        out = [data[4 * a:4 * b] for a, b in zip([0, *counts], counts)]
        for i in set(np.searchsorted(ends, early).tolist()):
            out[i] = self._alone(words[i])
        return out

    def _merge(self, tokens: np.ndarray) -> list[int]:
        """Apply every merge to ``tokens`` in place.

        Returns places in words where a merge made a pair that ranks before it, so that the order was not kept.
        """
        n, early = len(tokens), []
        after, before = np.arange(1, n + 1, dtype=np.int32), np.arange(-1, n - 1, dtype=np.int32)
        merge = np.append(self._merges(tokens[:-1], tokens[1:]), np.int32(-1))  # what each token and the next one merge into
        places: list[list[int]] = [[] for _ in range(self._end)]
        order = np.argsort(merge, kind="stable")[np.count_nonzero(merge < 0):]
        found, first = np.unique(merge[order], return_index=True)
        for rank, at in zip(found.tolist(), np.split(order, first[1:])):
            places[rank] = at.tolist()
        for rank, listed in enumerate(places):
            if not listed:
                continue
            at = np.array(listed)
            at = np.sort(at[merge[at] == rank])  # the others have merged with their other neighbour
            at = at[np.diff(at, prepend=-1) > 0]
            listed.clear()
            right = after[at]
            shared = np.flatnonzero(at[1:] == right[:-1])
            if len(shared):  # of pairs that share a token, the left one merges
                free = np.ones(len(at), bool)
                for i in shared.tolist():
                    free[i + 1] = not free[i]
                at, right = at[free], right[free]
            tokens[at], tokens[right], merge[right] = rank, self._gone, -1
            beyond = after[right]
            after[at], before[beyond] = beyond, at
            left = before[at]
            touched = np.concatenate([at, left[left >= 0]])
            new = self._merges(tokens[touched], tokens[after[touched]])
            merge[touched] = new
            some = np.flatnonzero(new >= 0)
            for to, place in zip(new[some].tolist(), touched[some].tolist()):
                if to > rank:
                    places[to].append(place)
                else:
                    early.append(place)
        return early

    def _alone(self, word: bytes) -> bytes:
        """One word, always merging its first pair of the lowest rank."""
        parts = [word[i:i + 1] for i in range(len(word))]
        while len(parts) > 1:
            rank, at = min((self._ranks.get(a + b, self._end), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == self._end:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return np.array([self._ranks[p] for p in parts], "<u4").tobytes()


class Encoder:
    """Token ids of texts. Every distinct chunk between spaces is encoded once while it is among the remembered ones."""

    def __init__(self, rank_file: str, split: str = SPLIT, max_chars: int = _REMEMBERED):
        self._replay, self._split = MergeReplay(load_ranks(rank_file)), regex.compile(split)
        self._max_chars = max_chars
        self._known: dict[str, bytes] = {}  # the ids of a space and the chunk after it
        self._chars = 0

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        whole = [_INSIDE_SPACE.search(t) is not None for t in texts]
        firsts, spaced = [], set()
        for t, uncut in zip(texts, whole):  # only distinct chunks are kept; each text is cut again below
            first, *rest = [t] if uncut else t.split(" ")
            firsts.append(first)
            spaced.update(rest)
        new = spaced.difference(self._known)
        size = sum(map(len, new))
        if self._chars + size > self._max_chars:
            self._known, self._chars, new = {}, 0, spaced
            size = sum(map(len, new))
        new, heads = list(new), list(set(firsts))
        ids = self._parts(heads + [" " + c for c in new])
        self._known.update(zip(new, ids[len(heads):]))
        self._chars += size
        head, known = dict(zip(heads, ids)), self._known.__getitem__
        return [head[first] + (b"" if uncut else b"".join(map(known, t.split(" ")[1:])))
                for t, first, uncut in zip(texts, firsts, whole)]

    def _parts(self, parts: list[str]) -> list[bytes]:
        """The ids of each part, with all their distinct pre-tokens encoded together."""
        pieces = [[p] if p[:1] == " " and p[1:].isalpha() else self._split.findall(p) for p in parts]  # letters alone are one
        words = list(set().union(*pieces))
        ids = dict(zip(words, self._replay.encode([w.encode() for w in words]))).__getitem__
        return [ids(p[0]) if len(p) == 1 else b"".join(map(ids, p)) for p in pieces]


@lru_cache(maxsize=2)
def encoder(rank_file: str, split: str = SPLIT) -> Encoder:
    """One encoder per Python worker, kept between tasks."""
    return Encoder(rank_file, split)


@lru_cache(maxsize=2)
def tokens(rank_file: str) -> pa.BinaryArray:
    """The tokens of a rank file by rank, null where a rank has none: all that decoding needs, kept between tasks."""
    by_rank = {rank: token for token, rank in load_ranks(rank_file).items()}
    return pa.array([by_rank.get(i) for i in range(max(by_rank) + 1)], pa.binary())


def encode(docs: DataFrame, rank_file: str, split: str = SPLIT) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id and the token ids of the whole text.

    Texts that look like special tokens are ordinary text. A null text is empty
    and has no ids; repeated rows are encoded each; an empty table gives no
    rows; other columns are ignored.
    """
    def ids_of(rows):
        tool = encoder(rank_file, split)
        for some in text.parts(rows, _TOGETHER):
            found = tool.encode(some.column("text").to_pylist())
            ends = np.cumsum([0, *map(len, found)]) // 4
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))
            yield pa.RecordBatch.from_arrays([some.column("doc_id"), ids], schema=_IDS)

    return text.id_and_text(docs).mapInArrow(ids_of, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with ``data``, the bytes that the ids stand for. Null ids give no bytes."""
    def bytes_of(rows):
        known = tokens(rank_file)
        for batch in rows:
            sizes = pc.fill_null(pc.list_value_length(batch.column("ids")), 0).to_pylist()
            for a, b in text.size_groups(sizes, 1 << 20):
                part = batch.slice(a, b - a)
                ends = pa.array(np.cumsum([0, *sizes[a:b]]), pa.int32())
                data = pc.binary_join(pa.ListArray.from_arrays(ends, known.take(part.column("ids").flatten())), b"")
                if data.null_count:
                    raise KeyError("an id that stands for no token")
                yield pa.RecordBatch.from_arrays([*part.select(["doc_id", "ids"]).columns, data], schema=_BYTES)

    return encoded.select("doc_id", "ids").mapInArrow(bytes_of, "doc_id long, ids array<int>, data binary")
