"""Byte-level BPE against the public library and an exact round trip."""

import random
import tracemalloc
from collections import Counter

import numpy as np
import tiktoken

from cairn.llm import byte_bpe

PARTS = [" ", "  ", "   ", "\n", "\t", "a", "the", "<|endoftext|>", "'s", "é", "\xa0", "\x1c", "\0", "!", "12", "漢字", "\r\n", "🙂", " b", "\x85", " \n "]


def library(path):
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=byte_bpe.load_ranks(path), special_tokens={})


def test_ids_are_those_of_the_library(tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_multi_50k.tiktoken"
    pick = random.Random(6)
    texts = ["".join(pick.choices(PARTS, k=pick.randint(0, 14))) for _ in range(10_000)]
    texts += ["".join(chr(pick.choice([pick.randrange(32, 127), pick.randrange(0x20, 0x2000)])) for _ in range(40)) for _ in range(5000)]
    texts += ["x" * 50_000, "ab" * 20_000, "é" * 20_000]
    tool, expected = byte_bpe.Encoder(path), library(path)
    for at in range(0, len(texts), 300):
        found = tool.encode(texts[at:at + 300])
        assert [np.frombuffer(i, "<u4").tolist() for i in found] == [expected.encode_ordinary(t) for t in texts[at:at + 300]]


def test_an_encoder_that_forgets_gives_the_same_ids(tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_multi_50k.tiktoken"
    tool, expected = byte_bpe.Encoder(path, max_chars=100), library(path)
    for i in range(50):
        words = f"the word{i} the other{i} again"
        assert np.frombuffer(tool.encode([words])[0], "<u4").tolist() == expected.encode_ordinary(words)
        assert sum(map(len, tool._known)) <= 100


def test_repeated_words_take_memory_once(tokenizer_dir):
    tool = byte_bpe.Encoder(f"{tokenizer_dir}/byte_bpe_multi_50k.tiktoken")
    texts = [" ".join(f"word{i % 50}" for i in range(500))] * 1000
    tracemalloc.start()
    try:
        ids = tool.encode(texts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 1.5 * sum(map(len, ids))


def test_a_merge_that_opens_an_earlier_one():
    """In this made-up vocabulary a merge makes a pair that ranks before it."""
    ranks = {bytes([b]): b for b in range(256)} | {b"bc": 300, b"cd": 301, b"abcd": 260, b"ab": 302, b"xab": 259}
    ours = byte_bpe.MergeReplay(ranks)
    library = tiktoken.Encoding("made", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})
    pick = random.Random(2)
    words = ["".join(pick.choices("abcdx", k=pick.randint(1, 12))) for _ in range(3000)]
    found = [np.frombuffer(i, "<u4").tolist() for i in ours.encode([w.encode() for w in words])]
    assert found == [library.encode_ordinary(w) for w in words]


def test_round_trip_of_odd_rows(make_docs, odd_rows, tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_multi_50k.tiktoken"
    rows = byte_bpe.decode(byte_bpe.encode(make_docs(odd_rows), path), path).collect()
    expected = library(path)
    assert (Counter((r["doc_id"], tuple(r["ids"]), bytes(r["data"])) for r in rows)
            == Counter((i, tuple(expected.encode_ordinary(t or "")), (t or "").encode()) for i, t in odd_rows))
    assert byte_bpe.encode(make_docs([]), path).collect() == []
