"""Removing passages that earlier documents hold already.

A passage is a run of at least ``least_words`` words; case and white space do not matter. It may
begin and end anywhere, also inside a sentence. Every text is sampled by its content: of all short
runs of words (seeds) that start in one stretch, the one of the smallest hash is taken, so each
passage holds a seed that is taken in every text with this passage. Of all places of one seed the
earliest stays (by doc_id, then by place). The others are compared word by word with what stands
around the earliest one, which gives the exact ends of what both hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.text import Texts, pieces, range_hashes

LEAST_WORDS = 20  # of a passage
SEED_WORDS = 8


def _over_runs(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every run of ``size`` values."""
    done = 1
    while done < size:
        step = min(done, size - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def seeds(texts: Texts, words: np.ndarray, width: int, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First word (index into ``words``, the hashes of all words) and hash of every seed.

    Each run of ``least_words`` words inside one text holds a seed whole, chosen by these words only.
    """
    owner, reach = texts.word_texts, least_words - width
    if len(words) < least_words:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    first = np.arange(len(words) - width + 1)
    hashes = range_hashes(words, first, first + width)
    least = _over_runs(hashes, reach + 1, np.minimum)
    least[owner[:len(least)] != owner[least_words - 1:]] = 0
    # A seed is the smallest of some run: none of the runs it lies in has a greater least hash than its own.
    chosen = np.flatnonzero(_over_runs(np.pad(least, reach), reach + 1, np.maximum) == hashes)
    return chosen, hashes[chosen]


def _around(texts: Texts, words: np.ndarray, at: np.ndarray, width: int, reach: int) -> np.ndarray:
    """32-bit hashes of the ``reach`` words before and after each seed, nearest first; 0 outside the text."""
    steps = np.arange(reach)
    places = at[:, None] + np.concatenate([-1 - steps, width + steps])
    inside = (places >= 0) & (places < len(words))
    places[~inside] = 0
    inside &= texts.word_texts[places] == texts.word_texts[at][:, None]
    return np.where(inside, (words[places] >> np.uint64(32)).astype("<u4"), np.uint32(0))


def _find_seeds(width: int, least_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                texts = Texts.of(piece.column("text"), lower=True)
                at, hashes = seeds(texts, texts.hashes(*texts.words), width, least_words)
                owner = texts.word_texts[at]
                begin = np.cumsum(texts.word_counts) - texts.word_counts
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), *(piece.column(c).take(pa.array(owner)) for c in ("_rank", "_text")),
                     pa.array((at - begin[owner]).astype(np.int32))], ["seed", "_rank", "_text", "at"])

    return run


def _marked(piece: pa.RecordBatch, texts: Texts, column: str) -> tuple[pa.StructArray, np.ndarray]:
    """The entries of a list column, and the word (of all texts) that each one's ``at`` means."""
    lists = piece.column(column)
    entries = lists.flatten()
    counts = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    begin = np.cumsum(texts.word_counts) - texts.word_counts
    return entries, np.repeat(begin, counts) + entries.field("at").to_numpy(zero_copy_only=False)


def _describe(width: int, reach: int):
    """What stands around the earliest place of every repeated seed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = set()  # rows alike in doc_id and text are one document
        for batch in batches:
            for piece in pieces(batch):
                fresh = []
                for key in zip(piece.column("_rank").to_pylist(), piece.column("_text").to_pylist()):
                    fresh.append(key not in done)
                    done.add(key)
                piece = piece.filter(pa.array(fresh))
                texts = Texts.of(piece.column("text"), lower=True)
                entries, at = _marked(piece, texts, "_seeds")
                around = _around(texts, texts.hashes(*texts.words), at, width, reach)
                owner = pa.array(np.repeat(np.arange(len(texts)), piece.column("_seeds").value_lengths().to_numpy()))
                yield pa.RecordBatch.from_arrays(
                    [entries.field("seed"), *(piece.column(c).take(owner) for c in ("_rank", "_text")), entries.field("at"),
                     pa.array([row.tobytes() for row in around], pa.binary())],
                    ["seed", "first_rank", "first_text", "first_at", "around"])

    return run


def _cut(names: list[str], width: int, reach: int):
    """Removes what each text shares with the earliest places of its seeds, and names the places."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                texts = Texts.of(piece.column("text"), lower=True)
                starts, ends = texts.words
                entries, at = _marked(piece, texts, "_seeds")
                theirs = np.frombuffer(b"".join(entries.field("around").to_pylist()), "<u4").reshape(len(at), 2 * reach)
                mine = _around(texts, texts.hashes(starts, ends), at, width, reach)
                same = ((mine == theirs) & (mine != 0)).reshape(len(at), 2, reach)
                before, after = np.logical_and.accumulate(same, axis=2).sum(axis=2).T
                long = before + after >= reach
                edges = np.zeros(len(starts) + 1, np.int64)
                np.add.at(edges, (at - before)[long], 1)
                np.add.at(edges, (at + width + after)[long], -1)
                repeated = np.cumsum(edges[:-1]) > 0
                begin = np.concatenate([[0], np.cumsum(texts.word_counts)])
                kept, removed = [], []
                for i, text in enumerate(piece.column("text").to_pylist()):
                    flags = np.concatenate([[False], repeated[begin[i]:begin[i + 1]], [False]])
                    turns = np.flatnonzero(flags[1:] != flags[:-1]) + begin[i]
                    spans = [(starts[a], ends[b - 1]) for a, b in zip(turns[::2], turns[1::2])]
                    if spans:
                        # Offsets count characters, not bytes.
                        low = texts.bounds[i]
                        chars = np.cumsum((texts.data[low:texts.bounds[i + 1]] & 0xC0) != 0x80)
                        spans = [(int(chars[a - low]) - 1, int(chars[b - low - 1])) for a, b in spans]
                        edges_ = [0, *(x for span in spans for x in span), len(text)]
                        text = "".join(text[a:b] for a, b in zip(edges_[::2], edges_[1::2]))
                    kept.append(text)
                    removed.append([{"start": a, "end": b} for a, b in spans])
                yield pa.RecordBatch.from_arrays(
                    [*(piece.column(c) for c in names), pa.array(kept, pa.string()),
                     pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                    [*names, "text", "removed"])

    return run


def remove_repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, and ``removed``: their places in the
    original text (start and end, in characters).

    NULL and empty texts stay as they are; a text that is all repetition becomes empty or blank.
    A row without doc_id comes last in rank. Exact repeats of a row (doc_id and text) count as one
    document, so they end up alike. A column named ``removed`` is replaced.
    """
    width = min(SEED_WORDS, least_words)
    reach = least_words - width
    names = [c for c in docs.columns if c not in ("text", "removed")]
    docs = docs.select(*names, "text", F.coalesce(F.col("doc_id").cast("bigint"), F.lit(2**63 - 1)).alias("_rank"),
                       F.xxhash64("text").alias("_text"))
    found = docs.select("_rank", "_text", "text").mapInArrow(
        _find_seeds(width, least_words), "seed bigint, _rank bigint, _text bigint, at int")
    place = F.struct("_rank", "_text", "at")
    earliest = (found.groupBy("seed").agg(F.min(place).alias("_first"), F.count("*").alias("_places"))
                .filter("_places > 1").select("seed", "_first.*")
                .groupBy("_rank", "_text").agg(F.collect_list(F.struct("seed", "at")).alias("_seeds")))
    described = docs.join(earliest, ["_rank", "_text"]).mapInArrow(
        _describe(width, reach), "seed bigint, first_rank bigint, first_text bigint, first_at int, around binary")
    # Seeds are grouped by document: as many rows as the document has seeds, however common each is.
    repeated = (found.join(described, "seed").filter(place != F.struct("first_rank", "first_text", "first_at"))
                .groupBy("_rank", "_text").agg(F.collect_set(F.struct("at", "around")).alias("_seeds")))
    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in names)
    schema += ", text string, removed array<struct<start: bigint, end: bigint>>"
    return (docs.join(repeated, ["_rank", "_text"], "left").select(*names, "text", "_seeds")
            .mapInArrow(_cut(names, width, reach), schema))
