"""Ranked lexical search for a stated set of items, without an index of the documents.

All terms of the items form one Aho-Corasick automaton. Every pattern carries a blank on both sides,
and in the texts every separator becomes a blank, so a pattern never matches inside a longer term. One pass over the texts counts every item term in every document; each
found term then leads to the items that hold it, and every task keeps its best documents per item.

The automaton is broadcast, so items are searched in blocks of bounded size; more items mean more
passes over the documents, never a larger automaton.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import cached_property
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.llm.store import stored
from roadlens.llm.text import Texts, pieces, ragged_take

BLOCK_TERMS = 100_000  # terms of the items searched in one pass, which bounds the automaton
SCORES_AT_ONCE = 1 << 20  # documents times items scored together

_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BLANK = 0x20
# Digits, letters (lower-cased if A-Z) and all bytes of other characters; the rest separates terms.
_TERM_BYTES = np.full(256, _BLANK, dtype=np.uint8)
for _first, _last in (("0", "9"), ("a", "z")):
    _TERM_BYTES[ord(_first):ord(_last) + 1] = np.arange(ord(_first), ord(_last) + 1)
_TERM_BYTES[ord("A"):ord("Z") + 1] = _TERM_BYTES[ord("a"):ord("z") + 1]
_TERM_BYTES[0x80:] = np.arange(0x80, 0x100)


class Terms:
    """Numbered terms and the automaton that finds them; every Python worker builds its own."""

    def __init__(self, terms: list[str]):
        self._terms = terms

    @cached_property
    def _automaton(self):
        from ahocorasick import Automaton

        automaton = Automaton()
        for number, term in enumerate(self._terms):
            automaton.add_word(f" {term} ", number)
        automaton.make_automaton()
        return automaton

    def counts(self, column: pa.Array) -> tuple[np.ndarray, list[Counter]]:
        """Of every text, its number of terms with repeats, and how often it holds each numbered
        term."""
        texts = Texts.of(column)
        data = _TERM_BYTES[texts.data]
        inside = data != _BLANK
        starts = inside.copy()
        starts[1:] &= ~inside[:-1]
        find, number = (self._automaton.iter if self._terms else lambda text: ()), itemgetter(1)
        found = [Counter(map(number, find(" " + data[start:end].tobytes().decode())))
                 for start, end in zip(texts.bounds, texts.bounds[1:])]
        return texts.totals(starts), found


def item_terms(items: DataFrame) -> DataFrame:
    """item_id, term and repeats. Equal rows count once; different texts of one id are one item."""
    lowered = F.translate("text", _LETTERS, _LETTERS.lower())
    terms = F.regexp_extract_all(lowered, F.lit(r"([0-9a-z\x{80}-\x{10FFFF}]+)"), F.lit(1))
    return (items.select("item_id", "text").distinct().select("item_id", F.explode(terms).alias("term"))
            .groupBy("item_id", "term").agg(F.count("*").alias("repeats")))


def count_terms(docs: DataFrame, terms: list[str]) -> DataFrame:
    """doc_id, n_terms, and the numbers and counts of the given terms in every document that has
    any term at all."""
    shared = docs.sparkSession.sparkContext.broadcast(Terms(terms))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                totals, found = shared.value.counts(piece.column("text"))
                columns = [piece.column("doc_id"), pa.array(totals), pa.array([list(f) for f in found], pa.list_(pa.int32())),
                           pa.array([list(f.values()) for f in found], pa.list_(pa.int32()))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_terms", "terms", "counts"]).filter(pa.array(totals > 0))

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, n_terms bigint, terms array<int>, counts array<int>")


class Ranking:
    """Scores documents for all items of a block and keeps the best of each.

    ``starts``, ``items`` and ``repeats`` list the items of each term; ``weights`` are the terms'.
    """

    def __init__(self, entries: list[tuple[int, int, int]], frequencies: np.ndarray, n_docs: int, all_terms: int, top: int):
        term, self.items, self.repeats = np.array(sorted(entries), dtype=np.int64).reshape(-1, 3).T
        self.starts = np.searchsorted(term, np.arange(len(frequencies) + 1))
        self.weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * frequencies + 1))).astype(np.int64)
        self.n_items, self.n_docs, self.all_terms, self.top = int(self.items.max(initial=-1)) + 1, n_docs, all_terms, top

    def scores(self, n_terms: np.ndarray, owners: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Documents by items. ``owners`` are the documents of the found terms."""
        length = 25 + 75 * n_terms * self.n_docs // self.all_terms
        gain = self.weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * length[owners]))
        first, sizes = self.starts[terms], self.starts[terms + 1] - self.starts[terms]
        cells = np.repeat(owners * self.n_items, sizes) + ragged_take(self.items, first, sizes)
        out = np.zeros(len(n_terms) * self.n_items, dtype=np.int64)
        np.add.at(out, cells, np.repeat(gain, sizes) * ragged_take(self.repeats, first, sizes))
        return out.reshape(len(n_terms), self.n_items)

    def best(self, batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, pa.Array | None]:
        """Item, score and document of the best matches; of equal scores the earlier rows stay."""
        items, scores, ids = np.zeros(0, np.int64), np.zeros(0, np.int64), None
        bar = np.zeros(self.n_items, dtype=np.int64)  # what a later document has to exceed
        step = max(1, SCORES_AT_ONCE // max(1, self.n_items))
        for batch in (b.slice(at, step) for b in batches for at in range(0, b.num_rows, step)):
            lists = batch.column("terms")
            owners = np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy()))
            found = self.scores(batch.column("n_terms").to_numpy(), owners, lists.flatten().to_numpy(),
                                batch.column("counts").flatten().to_numpy().astype(np.int64))
            rows, columns = np.nonzero(found > bar)
            if not len(rows):
                continue
            new = batch.column("doc_id").take(pa.array(rows))
            ids = new if ids is None else pa.concat_arrays([ids, new])
            items, scores = np.concatenate([items, columns]), np.concatenate([scores, found[rows, columns]])
            order = np.lexsort((-scores, items))
            place = np.arange(len(order)) - np.searchsorted(items[order], items[order])
            last, kept = order[place == self.top - 1], order[place < self.top]
            bar[items[last]] = scores[last]
            items, scores, ids = items[kept], scores[kept], ids.take(pa.array(kept))
        return items, scores, ids


def search(docs: DataFrame, items: DataFrame, top: int = 10, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The ``top`` documents of each item: item_id, rank (from 1), doc_id, score.

    ``docs`` needs doc_id and text, ``items`` item_id and text; other columns are ignored. Only
    scores above 0 count, and equal scores rank by ascending doc_id (documents without an id last).
    Repeated rows of ``docs`` are documents of their own; see ``item_terms`` for those of ``items``.
    NULL and empty texts have no terms and match nothing.
    """
    wanted = stored(item_terms(items), "item-terms")
    blocks = -(-wanted.count() // block_terms)
    id_types = [f"{name} {df.schema[name].dataType.simpleString()}" for df, name in ((items, "item_id"), (docs, "doc_id"))]
    found = docs.sparkSession.createDataFrame([], f"{id_types[0]}, {id_types[1]}, score bigint")
    for block in range(blocks):
        chosen = wanted.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        found = found.unionAll(_search_block(docs, chosen, top))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .select("item_id", "rank", "doc_id", "score"))


def _search_block(docs: DataFrame, wanted: DataFrame, top: int) -> DataFrame:
    """The best matches of every task, for items whose terms fit the driver and the automaton."""
    spark, table = docs.sparkSession, wanted.toArrow().combine_chunks()
    item_ids = table.column("item_id").unique()
    terms = table.column("term").unique().to_pylist()
    number = {term: i for i, term in enumerate(terms)}
    item_number = {item: i for i, item in enumerate(item_ids.to_pylist())}
    entries = [(number[r["term"]], item_number[r["item_id"]], r["repeats"]) for r in table.to_pylist()]

    counted = stored(count_terms(docs, terms), "term-counts")
    n_docs, all_terms = counted.agg(F.count("*"), F.sum("n_terms")).first()
    frequencies = np.zeros(len(terms), dtype=np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        frequencies[term] = n
    ranking = spark.sparkContext.broadcast((Ranking(entries, frequencies, n_docs, all_terms or 1, top), item_ids))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranked, names = ranking.value
        items, scores, ids = ranked.best(batches)
        if ids is not None:
            yield pa.RecordBatch.from_arrays([names.take(pa.array(items)), ids, pa.array(scores)], ["item_id", "doc_id", "score"])

    types = [f"{name} {df.schema[name].dataType.simpleString()}" for df, name in ((wanted, "item_id"), (counted, "doc_id"))]
    return (counted.sortWithinPartitions(F.asc_nulls_last("doc_id"))
            .mapInArrow(run, f"{types[0]}, {types[1]}, score bigint"))
