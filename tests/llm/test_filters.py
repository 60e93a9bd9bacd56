"""Toxicity and quality: counts against a plain version, verdicts on made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from roadlens.llm import quality, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD.findall(text)
    lines, seen, repeated = [x for x in text.split("\n") if WORD.search(x)], set(), 0
    for line in lines:
        repeated += line in seen
        seen.add(line)
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), repeated, len(covered)


def test_counts_equal_a_plain_version(odd_rows):
    rng = random.Random(3)
    made = ["".join(rng.choice("ab é#\n ") for _ in range(rng.randrange(60))) for _ in range(300)]
    texts = [row[1] for row in odd_rows] + made
    counts = quality.text_counts(pa.array(texts, pa.string()))
    got = list(zip(*(counts[c].tolist() for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))))
    assert got == [plain_counts(t) for t in texts]


def test_junk_is_rejected_and_prose_is_kept(spark):
    rng = random.Random(5)
    words = ["river", "stone", "walks", "over", "the", "green", "hill", "and", "sings", "to", "every", "bird"]
    prose = [" ".join(rng.choices(words, k=90)).capitalize() + "." for _ in range(200)]
    junk = [re.sub(" ", "### ", t) for t in prose[:10]]  # made-up symbol noise
    rows = [(i, t, "en", "a") for i, t in enumerate(prose + junk)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    kept = {r.doc_id: r.kept for r in quality.reject_outliers(quality.count_words(docs)).collect()}
    assert sum(kept[i] for i in range(200)) >= 198
    assert not any(kept[i] for i in range(200, 210))


def test_quality_takes_odd_rows_and_empty_tables(odd_docs, no_docs):
    verdicts = quality.reject_outliers(quality.count_words(odd_docs.withColumnRenamed("score", "kept")))
    assert verdicts.count() == odd_docs.count()
    assert verdicts.where("kept IS NULL OR (base_failed AND kept)").count() == 0
    assert quality.reject_outliers(quality.count_words(no_docs)).count() == 0


def test_toxicity_catches_misspellings(spark, odd_docs, no_docs):
    rng = random.Random(7)
    words = [a + b for a in ("ri", "sto", "wal", "gre", "hil") for b in ("ver", "ne", "king", "en", "low")]

    def text(insult: str | None) -> str:
        # Made-up sentences; the insults are stand-ins.
        found = rng.choices(words, k=40)
        return " ".join(found if insult is None else [*found[:20], insult, *found[20:]])

    labels = np.array([i % 2 for i in range(400)])
    model = toxicity.train(pa.array([text(rng.choice(["blockhead", "nitwit"]) if y else None) for y in labels]), labels)
    docs = spark.createDataFrame([(1, text("blockheadd")), (2, text("blokhead")), (3, text(None)), (4, text("NITWITS"))],
                                 "doc_id bigint, text string")
    assert {r.doc_id: r.predicted for r in toxicity.score(docs, model).collect()} == {1: 1, 2: 1, 3: 0, 4: 1}
    scored = toxicity.score(odd_docs, model)
    assert scored.count() == odd_docs.count() and scored.where("score BETWEEN 0 AND 1").count() == odd_docs.count()
    assert toxicity.score(no_docs, model).count() == 0


def test_toxicity_model_without_examples_or_with_one_class():
    assert toxicity.train(pa.array([], pa.string()), np.array([])).bias == 0
    assert toxicity.train(pa.array(["a b", "c"]), np.array([1, 1])).bias > 0
