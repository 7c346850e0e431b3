"""Token counts, token files and packing against the tokenizer itself."""

import random
import uuid
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from cairn import session
from cairn.llm import packing, planes, token_counts, token_files
from cairn.llm.encoding import ChunkEncoder

PARTS = [" ", "  ", "\n", "\t", "a", "the", "<|endoftext|>", "'s", "é", "\xa0", "\x1c", "!", "12", "漢字", "\r\n", "🙂", " b"]


def library_ids(path, texts):
    return [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]


def test_chunks_give_the_ids_of_whole_texts(tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    pick = random.Random(3)
    texts = ["".join(pick.choices(PARTS, k=pick.randint(0, 14))) for _ in range(5000)]
    encoder = ChunkEncoder(path, max_chunks=500)  # small, so that the cache turns over
    found = [ids for i in range(0, 5000, 250) for ids in encoder.encode(texts[i:i + 250])]
    assert found == [np.asarray(ids, "<u4").tobytes() for ids in library_ids(path, texts)]


@pytest.mark.parametrize("bits", [False, True])
@pytest.mark.parametrize("n", [0, 1, 7, 8, 1001])
def test_planes_round_trip(bits, n):
    ids = np.random.default_rng(n).integers(0, 1 << 32, n, dtype=np.uint32)
    assert (planes.decode_block(planes.encode_block(ids, bits)) == ids).all()


def test_token_counts(make_docs, odd_rows, tokenizer_dir):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    texts = [t or "" for _, t in odd_rows]
    expected = Counter((i, len(t.encode()), len(ids), len(ids) > 100)
                       for (i, _), t, ids in zip(odd_rows, texts, library_ids(path, texts)))
    assert Counter(map(tuple, token_counts.count_tokens(make_docs(odd_rows), path, 100).collect())) == expected
    assert token_counts.count_tokens(make_docs([]), path).collect() == []


def test_token_counts_of_random_texts(make_docs, tokenizer_dir):
    """Made-up texts with NULs, special tokens and odd white space."""
    path, pick = f"{tokenizer_dir}/word_bpe_49k.json", random.Random(9)
    texts = ["".join(pick.choices([*PARTS, "\0", "a\0b", "<|startoftext|>", ".", "\u3000"], k=pick.randint(0, 12))) for _ in range(20_000)]
    found = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(make_docs(list(enumerate(texts))), path).collect()}
    assert found == dict(enumerate(map(len, library_ids(path, texts))))


@pytest.mark.parametrize("bits", [False, True])
def test_token_files_round_trip(spark, make_docs, odd_rows, tokenizer_dir, bits):
    path, folder = f"{tokenizer_dir}/byte_bpe_50k.json", f"{session.state_root(spark)}/{uuid.uuid4().hex}"
    manifest = token_files.write(make_docs(odd_rows), folder, path, bits=bits)
    rows = sorted(token_files.read(spark, folder).collect(), key=lambda r: r["start"])
    ids = [r["doc_id"] for r in rows]
    assert ids == sorted(ids, key=lambda i: (i is not None, i or 0))
    at = 0
    for r in rows:
        assert r["start"] == at
        at += len(r["ids"])
    assert manifest.agg({"n_tokens": "sum"}).first()[0] == at
    expected = Counter((i, tuple(t + [0])) for (i, _), t in zip(odd_rows, library_ids(path, [t or "" for _, t in odd_rows])))
    assert Counter((r["doc_id"], tuple(r["ids"])) for r in rows) == expected
    digest = {r["start"]: r for r in token_files.digest(spark, folder).collect()}
    assert all(digest[r["start"]]["ids_crc32"] == zlib.crc32(np.asarray(r["ids"], "<u4").tobytes()) for r in rows)


def test_token_files_of_an_empty_table(spark, make_docs, tokenizer_dir):
    folder = f"{session.state_root(spark)}/{uuid.uuid4().hex}"
    token_files.write(make_docs([]), folder, f"{tokenizer_dir}/byte_bpe_50k.json")
    assert token_files.read(spark, folder).collect() == []


def filled(counts, capacity):
    """The lengths in every sequence of a plan; checks ranks and gaps."""
    sequences, ranks = {}, Counter()
    for length, first, last, sequence, each, at in packing.plan(counts, capacity):
        assert first == ranks[length]
        ranks[length] = last
        for rank in range(first, last):
            sequences.setdefault(sequence + (rank - first) // each, []).append((at + (rank - first) % each * length, length))
    for pieces in sequences.values():
        end = 0
        for at, length in sorted(pieces):
            assert at == end
            end += length
        assert end <= capacity
    assert ranks == +Counter(counts) and sorted(sequences) == list(range(len(sequences)))
    return [[length for _, length in s] for s in sequences.values()]


def test_plan_places_every_piece_once():
    pick = random.Random(5)
    for _ in range(200):
        capacity = pick.choice([9, 30, 64, 1024])
        counts = {pick.randint(1, capacity): pick.randint(0, 40) for _ in range(pick.randint(0, 60))}
        filled(counts, capacity)


def test_plan_pairs_large_pieces_and_fills_gaps():
    assert sorted(map(sorted, filled({6: 2, 4: 2, 5: 2, 1: 3}, 10))) == [[1, 1, 1], [4, 6], [4, 6], [5, 5]]
    assert len(packing.plan({i: 10**9 + i for i in range(1, 1025)}, 1024)) < 5000  # does not grow with the counts


def test_packed_documents(make_docs, odd_rows, tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    rows = packing.pack(make_docs(odd_rows), path, capacity=64).collect()
    expected = Counter()
    for (i, _), ids in zip(odd_rows, library_ids(path, [t or "" for _, t in odd_rows])):
        ids = ids + [2]
        first = len(ids) % 64 or 64
        cuts = [0, *range(first, len(ids) + 1, 64)]
        expected.update((i, k, a, tuple(ids[a:b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:])))
    assert Counter((r["doc_id"], r["piece"], r["start"], tuple(r["ids"])) for r in rows) == expected
    places = sorted((r["sequence_id"], r["offset"], r["length"]) for r in rows)
    for (s, at, n), (s2, at2, _) in zip(places, places[1:]):
        assert at2 == (at + n if s == s2 else 0) and at + n <= 64
    assert packing.pack(make_docs([]), path).collect() == []
