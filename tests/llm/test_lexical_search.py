"""Ranked search against scores computed text by text."""

import math
import random
import re
from collections import Counter

from cairn.llm import lexical_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]


def expected(docs, items, top=10):
    counts = [(i, Counter(words(t))) for i, t in docs]
    counts = [(i, c, c.total()) for i, c in counts if c]
    total, n_docs = sum(n for _, _, n in counts), len(counts)
    holders = Counter(w for _, c, _ in counts for w in c)
    out = []
    for item, text in items:
        scores = []
        for i, c, n in counts:
            m = 100 - 75 + 75 * n * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m))
                        for w in words(text))
            scores.append((-score, i))
        ranked = sorted(s for s in scores if s[0])[:top]
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(ranked, 1)]
    return sorted(out)


def test_best_documents_of_made_up_texts(spark, make_docs, monkeypatch):
    pick = random.Random(4)
    vocabulary = [f"{a}{b}" for a in ("w", "É", "X", "漢") for b in range(150)]
    text = lambda n: " ".join(vocabulary[int(len(vocabulary) * pick.random() ** 3)] for _ in range(n)).replace("w1", "w1, ")
    docs = [(i, text(pick.choice([0, 1, 5, 40, 40, 200, 2000]))) for i in range(400)]
    docs += [(1000 + i, docs[7][1]) for i in range(15)] + [(2000, None), (2001, "... --")]  # ties and texts without words
    items = [(i, text(pick.randint(1, 40))) for i in range(30)] + [(50, None), (51, "unseen"), (52, "w3 w3 W3 rest"), (53, "word " * 3000)]
    for block_bits in (1 << 24, 1 << 12):
        monkeypatch.setattr(lexical_search, "BLOCK_BITS", block_bits)
        monkeypatch.setattr(lexical_search, "QUERY_WORDS", 50_000 if block_bits > 1 << 12 else 300)
        found = lexical_search.search(make_docs(docs).repartition(3), spark.createDataFrame(items, "item_id long, text string"))
        assert found.columns == ["item_id", "rank", "doc_id", "score"]
        assert sorted(map(tuple, found.collect())) == expected(docs, items)


def test_odd_and_empty_tables(spark, make_docs, odd_rows):
    items = spark.createDataFrame([(1, "one"), (1, "one"), (None, "word x")], "item_id long, text string")
    rows = lexical_search.search(make_docs(odd_rows), items).collect()
    assert sorted((r["item_id"] or 0, r["rank"], r["doc_id"]) for r in rows) == [(0, 1, 6), (1, 1, 3), (1, 1, 3), (1, 2, 3), (1, 2, 3)]
    assert lexical_search.search(make_docs([]), items).collect() == []
    assert lexical_search.search(make_docs(odd_rows), items.limit(0)).collect() == []
