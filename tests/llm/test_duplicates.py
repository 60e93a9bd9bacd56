"""Similarity join, passage removal, fingerprints and components against plain versions."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from roadlens.llm.components import components
from roadlens.llm.jaccard import link_documents
from roadlens.llm.order_minhash import fingerprint, likeness
from roadlens.llm.passages import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_links(rows: list[tuple], width: int, percent: int) -> list[tuple]:
    sets = []
    for _, text in rows:
        words = WORD.findall((text or "").lower())
        sets.append({tuple(words[i:i + width]) for i in range(max(len(words) - width + 1, 1))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            common = len(a & sets[j])
            if common and 100 * common >= percent * (len(a) + len(sets[j]) - common) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {}
    for (doc, _), g in zip(rows, group):
        if doc is not None:
            least[g] = min(doc, least.get(g, doc))
    return sorted((str(doc), len(s), str(least.get(g))) for (doc, _), s, g in zip(rows, sets, group))


@pytest.mark.parametrize("width,percent", [(4, 85), (5, 80)])
def test_links_equal_all_pairs(spark, odd_rows, width, percent):
    rng = random.Random(width)
    words = [f"w{i}" for i in range(400)]
    rows = [row[:2] for row in odd_rows if row[1] is None or len(row[1]) < 10_000]
    for family in range(12):  # copies with more and more words replaced
        base = rng.choices(words, k=rng.choice([3, 6, 12, 60, 200]))
        for copy in range(8):
            changed = [rng.choice(words) if rng.random() < copy * 0.004 else w for w in base]
            rows.append((100 + 10 * family + copy, " ".join(changed)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in link_documents(docs, width, percent).collect())
    assert got == plain_links(rows, width, percent)


def test_links_of_an_empty_table(no_docs):
    assert link_documents(no_docs, 4, 85).count() == 0


def test_components_reach_the_smallest_node(spark):
    chain = [(i, i + 1) for i in range(0, 60)] + [(i, 100) for i in range(101, 140)] + [(7, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(chain, "a bigint, b bigint")).collect()}
    assert found == {**{i: 0 for i in range(61)}, **{i: 100 for i in range(100, 140)}}


def test_repeated_passages_go_and_offsets_fit(spark, odd_docs, no_docs):
    passage = " ".join(f"Ünique{i}" for i in range(30)) + "."
    rows = [(2, f"Start of two.\n{passage.upper()}\nEnd é of two."), (1, f"Own line one.\n{passage}"), (3, f"Short. {passage} Tail."),
            (4, "Short.\nOwn line four.")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    texts = dict(rows)
    assert got[1].text == texts[1] and got[4].text == texts[4] and not got[4].removed
    assert got[3].text == "Short.  Tail." or got[3].text == " Tail."
    for doc_id, row in got.items():
        left = texts[doc_id]
        for span in reversed(row.removed):
            left = left[:span.start] + left[span.end:]
        assert left == row.text
    assert remove_repeated_passages(odd_docs).count() == odd_docs.count()
    assert remove_repeated_passages(no_docs).count() == 0


def plain_repeats(rows: list[tuple], least: int) -> dict[int, list[bool]]:
    """For each word whether it lies in a run of ``least`` words that an earlier place holds."""
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        words = WORD.findall(text.lower())
        out[doc_id] = [False] * len(words)
        for i in range(len(words) - least + 1):
            run = tuple(words[i:i + least])
            if run in seen:
                out[doc_id][i:i + least] = [True] * least
            seen.add(run)
    return out


def test_passages_go_whole_wherever_they_begin(spark):
    rng = random.Random(5)
    fresh = lambda n: [f"w{rng.randrange(10**9)}" + rng.choice(["", "", "", "", ".", ","]) for _ in range(n)]
    rows = []
    for i in range(150):  # made-up texts; later ones quote the first of each pair from inside its sentences
        source, size = fresh(150), rng.randrange(15, 90)
        start = rng.randrange(150 - size)
        rows.append((i, " ".join(source)))
        rows.append((1000 + i, " ".join(fresh(rng.randrange(40)) + source[start:start + size] + fresh(rng.randrange(40)))))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    texts, expected = dict(rows), plain_repeats(rows, 20)
    for row in remove_repeated_passages(docs).collect():
        words = WORD.finditer(texts[row.doc_id])
        got = [any(span.start <= word.start() < span.end for span in row.removed) for word in words]
        assert got == expected[row.doc_id], row.doc_id


def test_fingerprints_follow_order_and_edits(spark, odd_docs):
    words = [f"w{i}" for i in range(300)]
    a = " ".join(words)
    rows = [(a, a), (a, " ".join(words[:290] + ["new"] * 10)), (a, " ".join(words[150:] + words[:150])),
            (a, " ".join(reversed(words))), (a, " ".join(f"x{i}" for i in range(300))), (None, "")]
    pairs = spark.createDataFrame(rows, "a string, b string")
    near = [r[0] for r in pairs.select(likeness(fingerprint(F.col("a")), fingerprint(F.col("b")))).collect()]
    same, edited, moved, reversed_, other, empty = near
    assert same == empty == 1 and same > edited > moved > reversed_ and other < 0.3
    prints = odd_docs.select("text", fingerprint(F.col("text")).alias("f"), fingerprint(F.col("text"), k=3).alias("g"))
    assert prints.where("length(f) <> 256 OR length(g) <> 256").count() == 0
    assert prints.select("text", "f").distinct().count() == prints.select("text").distinct().count()
