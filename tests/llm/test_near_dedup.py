"""Near-duplicate classes against brute force on made-up texts."""

import random

from cairn.llm import near_dedup


def made_texts():
    """Families of texts whose members differ in some words, among unrelated ones."""
    pick = random.Random(8)
    word = lambda: f"w{pick.randint(0, 20000)}"
    texts = [" ".join(word() for _ in range(pick.randint(30, 120))) for _ in range(60)]
    for base in texts[:15]:
        for _ in range(6):
            words = base.split()
            for _ in range(pick.randint(0, 4)):
                words[pick.randrange(len(words))] = word()
            texts.append(" ".join(words))
    return texts


def test_classes_link_all_similar_texts(make_docs):
    texts = made_texts()
    rows = near_dedup.find_duplicates(make_docs(list(enumerate(texts)))).collect()
    of = {r["doc_id"]: r["class_id"] for r in rows}
    sets = [{tuple(t.split()[i:i + 5]) for i in range(len(t.split()) - 4)} for t in texts]
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            share = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
            if share >= 0.83:  # weights move pairs close to the threshold to either side
                assert of[a] == of[b], share
            if share >= 0.74:
                root = [root[b] if r == root[a] else r for r in root]
    assert all(root[i] == root[c] for i, c in of.items())  # nothing unrelated is joined
    assert sum(r["is_first"] for r in rows) == len(set(of.values()))


def test_copies_odd_rows_and_columns(make_docs, odd_rows):
    rows = near_dedup.find_duplicates(make_docs(odd_rows)).collect()
    assert len(rows) == len(odd_rows)
    sizes = {r["doc_id"]: (r["class_id"], r["class_size"]) for r in rows if r["doc_id"] in (1, 2, 6)}
    assert sizes == {1: (1, 2), 2: (1, 2), 6: (6, 1)}
    kept = near_dedup.keep_one(make_docs([*odd_rows, *odd_rows]))
    assert kept.columns == ["doc_id", "text", "word", "n_tokens"]
    assert kept.count() == len({t or "" for _, t in odd_rows})
    assert near_dedup.find_duplicates(make_docs([])).collect() == []
    assert near_dedup.keep_one(make_docs([])).collect() == []


def test_components_follow_long_chains(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, 101), (101, 102), (200, 200)]
    roots = {r["node"]: r["root"] for r in near_dedup.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {roots[i] for i in range(51)} == {0} and {roots[i] for i in (100, 101, 102)} == {100}


def test_large_bands_are_compared_in_full(make_docs, monkeypatch):
    """Texts that share most of their words with all others, and more with one: only those pairs are near copies."""
    monkeypatch.setattr(near_dedup, "BLOCK", 30)
    pick = random.Random(3)
    common = [f"c{i}" for i in range(150)]
    texts = []
    for i in range(60):
        own = [f"t{i}x{j}" for j in range(45)]
        texts.append(" ".join(common + own))
        own[pick.randrange(45)] = "changed"
        texts.append(" ".join(common + own))
    of = {r["doc_id"]: r["class_id"] for r in near_dedup.find_duplicates(make_docs(list(enumerate(texts)))).collect()}
    assert of == {i: i - i % 2 for i in range(len(texts))}
