"""Lexical search, compression quality and spelling variants against plain versions."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import floor, log

import numpy as np
import pytest

from roadlens.llm import compression_quality, spelling, term_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_search(docs: list[tuple], items: list[tuple], top: int) -> list[tuple]:
    bags = [(i, Counter(TERM.findall((text or "").translate(LOWER)))) for i, text in docs]
    bags = [(i, bag, sum(bag.values())) for i, bag in bags if bag]
    n_docs, all_terms = len(bags), sum(n for _, _, n in bags)
    holders = Counter(term for _, bag, _ in bags for term in bag)
    out = []
    for item, text in items:
        scored = []
        for i, bag, n in bags:
            length = 25 + 75 * n * n_docs // all_terms
            score = sum(floor(1000 * log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * length))
                        for t in TERM.findall((text or "").translate(LOWER)) if t in bag)
            if score:
                scored.append((-score, i is None, i))
        out += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scored)[:top], 1)]
    return out


@pytest.mark.parametrize("block_terms", [1000, 3])
def test_search_equals_a_plain_version(spark, odd_docs, odd_rows, block_terms):
    rng = random.Random(11)
    letters = ["a", "B", "ab", "é", "É", "1", "x-y", "a_b", "漢字", "ab\x00c", " "]  # made-up terms
    docs = [(i, " ".join(rng.choices(letters, k=rng.randrange(12)))) for i in range(300)]
    items = [(i, " ".join(rng.choices(letters, k=4))) for i in range(12)] + [(90, None), (91, ""), (92, "unseen")]
    found = term_search.search(spark.createDataFrame(docs, "doc_id bigint, text string"),
                               spark.createDataFrame([*items, items[0]], "item_id bigint, text string"), 5, block_terms)
    assert sorted(map(tuple, found.collect())) == plain_search(docs, items, 5)
    items = [(1, "word3 and4 漢字"), (2, "one c")]
    found = term_search.search(odd_docs, spark.createDataFrame([(*i, "x") for i in items], "item_id int, text string, rank string"))
    assert found.orderBy("item_id", "rank").collect() == plain_search([r[:2] for r in odd_rows], items, 10)


def test_search_takes_empty_tables_and_text_ids(spark, no_docs):
    items = spark.createDataFrame([("q", "one two")], "item_id string, text string")
    assert term_search.search(no_docs, items).count() == 0
    docs = spark.createDataFrame([("b", "two"), ("a", "two"), ("c", "three")], "doc_id string, text string")
    assert [r.doc_id for r in term_search.search(docs, items).orderBy("rank").collect()] == ["a", "b"]
    assert term_search.search(docs, items.limit(0)).count() == 0


def made_texts(rng: random.Random, good: bool) -> str:
    """Made-up prose, or the same words as menu entries."""
    words = [a + b for a in ("ri", "sto", "wal", "gre", "hil", "mo") for b in ("ver", "ne", "king", "en", "low", "re")]
    return (" " if good else " | ").join(rng.choices(words, k=rng.randrange(20, 200))) + "."


def test_compression_tells_unseen_texts_apart():
    rng = random.Random(13)
    labels = np.array([i % 3 > 0 for i in range(600)], dtype=int)
    texts = [made_texts(rng, y == 1) for y in labels]
    model = compression_quality.train(texts[:400], labels[:400])
    assert ((model.scores(texts[400:]) >= 0.7) == labels[400:]).mean() > 0.98


def test_compression_scores_odd_rows_and_few_labels(spark, odd_docs, no_docs):
    schema = "doc_id bigint, quality int, text string"
    for rows in ([], [(1, 1, "x")], [(1, 1, "x"), (6, 0, "x"), (7, None, "x"), (99, 1, "x"), (None, 0, "x"), (4, 5, "x")]):
        model = compression_quality.fit(odd_docs, spark.createDataFrame(rows, schema))
        scored = compression_quality.score(odd_docs, model)
        assert scored.count() == odd_docs.count() == scored.where("score BETWEEN 0 AND 1").count()
    assert compression_quality.score(no_docs, model).count() == 0


def plain_variants(counts: dict[str, int]) -> list[tuple]:
    def apart(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    near = {w: sorted((v for v in counts if apart(w, v)), key=lambda v: (-counts[v], v)) for w in counts}
    form = {w: v[0] if v and counts[v[0]] >= 5 * counts[w] else None for w, v in near.items()}
    out = []
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        out.append((word, form[word], root, n, len(near[word]), counts.get(form[word])))
    return sorted(out)


def test_variants_equal_a_plain_version(spark, monkeypatch):
    rng = random.Random(17)
    counts = {"".join(rng.choices("abé漢", k=rng.randrange(1, 7))): 5 ** rng.randrange(8) + rng.randrange(3) for _ in range(500)}
    words = spark.createDataFrame([(w, n, "x") for w, n in [*counts.items(), (None, 3), ("", 9)]], "word string, n bigint, form string")
    want = plain_variants(counts)
    assert sorted(map(tuple, spelling.group_variants(words).collect())) == want
    # Filters in many small shares, broadcast two at a time, give the same.
    monkeypatch.setattr(spelling, "SHARE_BLOCKS", 16)
    monkeypatch.setattr(spelling, "BROADCAST_SHARES", 2)
    assert sorted(map(tuple, spelling.group_variants(words).collect())) == want


def test_words_are_counted_over_whole_texts(spark, odd_docs, odd_rows, no_docs):
    want = Counter(w for row in odd_rows for w in re.findall("[A-Za-zÀ-ÿ]+", (row[1] or "").translate(LOWER)))
    got = {r.word: r.n for r in spelling.count_words(odd_docs, 3, 2).collect()}
    assert got == {w: n for w, n in want.items() if len(w) >= 3 and n >= 2}
    assert spelling.group_variants(spelling.count_words(odd_docs)).count() == spelling.count_words(odd_docs).count()
    assert spelling.group_variants(spelling.count_words(no_docs)).count() == 0
