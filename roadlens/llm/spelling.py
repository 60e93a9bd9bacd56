"""Groups spelling variants: words that differ by one letter, led by their most frequent form.

Every word's edits are generated as hashes and looked up in Bloom filters of the vocabulary, one filter
for each word length. Only the few that the filters report travel as words, to an exact join with the
vocabulary that removes false reports.

Of each pair of neighbours one side suffices: the longer word finds the shorter by leaving a letter out,
and of two equally long words the one with the smaller letter finds the other. Filters are broadcast in
shares of bounded size; a larger vocabulary takes more passes over it, never larger broadcasts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.store import stored
from roadlens.llm.text import mix, pieces

RUN = re.compile("[A-Za-zÀ-ÿ]+")
COUNTED_WORDS = 300_000  # distinct words that a task counts before it hands the counts on
SHARE_BLOCKS = 1 << 17  # 64-bit blocks of a filter built by one task and broadcast as a unit: 1 MB
BROADCAST_SHARES = 32
WORDS_PER_BLOCK = 2
BITS_SET = 4
LETTERS_AT_ONCE = 1 << 19  # letters of equally long words whose edits are looked up together

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_BASE = 0x9E3779B97F4A7C13  # odd, so it has an inverse modulo 2**64


def lower_ascii(text: str) -> str:
    """A-Z in lower case; all other characters stay."""
    return text.encode().translate(_LOWER).decode()


def count_words(docs: DataFrame, least_length: int = 6, least_count: int = 5) -> DataFrame:
    """word and n: runs of Latin letters in ``text``, A-Z lower-cased, with at least so many letters
    and occurrences. NULL and empty texts have none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            kept = [(word, n) for word, n in counts.items() if len(word) >= least_length]
            counts.clear()
            return pa.RecordBatch.from_arrays([pa.array([w for w, _ in kept], pa.string()),
                                               pa.array([n for _, n in kept], pa.int64())], ["word", "n"])

        counts = Counter()
        for batch in batches:
            for piece in pieces(batch):
                for text in piece.column("text").drop_null().to_pylist():
                    counts.update(RUN.findall(lower_ascii(text)))
                if len(counts) > COUNTED_WORDS:
                    yield rows()
        yield rows()

    counted = docs.select("text").mapInArrow(run, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count)


def _powers(size: int, base: int) -> np.ndarray:
    return np.array([pow(base, i, 2**64) for i in range(size)], dtype=np.uint64)


def _letters(words: list[str], length: int) -> np.ndarray:
    """Code points of equally long words, one row each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4").reshape(len(words), length)


def _terms(letters: np.ndarray) -> np.ndarray:
    """What every letter adds to the hash of its word: a word's hash is the mixed sum of these."""
    with np.errstate(over="ignore"):
        return mix(letters.astype(np.uint64) + np.uint64(1)) * _powers(letters.shape[1], _BASE)


def _blocks(hashes: np.ndarray, n_blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Of every hash, its block of the filter and the bits it sets there."""
    with np.errstate(over="ignore"):
        block = ((hashes >> np.uint64(32)) * np.uint64(n_blocks)) >> np.uint64(32)
        bits = np.zeros(hashes.shape, dtype=np.uint64)
        for k in range(BITS_SET):
            bits |= np.uint64(1) << ((hashes >> np.uint64(6 * k)) & np.uint64(63))
    return block.astype(np.int64), bits


@dataclass(frozen=True)
class Filter:
    """A share of the Bloom filter of one word length: its blocks from ``first`` on."""

    n_blocks: int
    first: int
    bits: np.ndarray  # uint64

    def holds(self, sums: np.ndarray) -> np.ndarray:
        block, bits = _blocks(mix(sums), self.n_blocks)
        block -= self.first
        inside = (block >= 0) & (block < len(self.bits))
        return inside & (self.bits[np.where(inside, block, 0)] & bits == bits)


def _by_length(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[int, list[str]]]:
    """The words in lists of one length each."""
    for batch in batches:
        words = batch.column(column).to_pylist()
        lengths = np.array(list(map(len, words)), dtype=np.int64)
        for length in np.unique(lengths).tolist():
            same, step = np.flatnonzero(lengths == length), max(1, LETTERS_AT_ONCE // length)
            for at in range(0, len(same), step):
                yield length, [words[i] for i in same[at:at + step]]


def _filters(vocabulary: DataFrame, sizes: dict[int, int]) -> DataFrame:
    """length, share and bits (of the share's SHARE_BLOCKS blocks) of the filters of all lengths."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for length, words in _by_length(batches, "word"):
            block, bits = _blocks(mix(_terms(_letters(words, length)).sum(axis=1)), sizes[length])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(words), length)), pa.array(block // SHARE_BLOCKS), pa.array(block % SHARE_BLOCKS),
                 pa.array(bits.view(np.int64))], ["length", "share", "block", "bits"])

    def build(key: tuple, table: pa.Table) -> pa.Table:
        length, share = (k.as_py() for k in key)
        out = np.zeros(min(SHARE_BLOCKS, sizes[length] - share * SHARE_BLOCKS), dtype=np.uint64)
        np.bitwise_or.at(out, table.column("block").to_numpy(), table.column("bits").to_numpy().view(np.uint64))
        return pa.table({"length": [length], "share": [share], "bits": [out.tobytes()]})

    placed = vocabulary.select("word").mapInArrow(place, "length bigint, share bigint, block bigint, bits bigint")
    return placed.groupBy("length", "share").applyInArrow(build, "length bigint, share bigint, bits binary")


def edits(words: list[str], length: int, filters: dict[int, list[Filter]], alphabet: np.ndarray) -> Iterator[tuple[int, str]]:
    """Index of a word and one of its edits, for the edits that the filters report."""
    letters = _letters(words, length)
    terms = _terms(letters)
    with np.errstate(over="ignore"):
        whole = terms.sum(axis=1, keepdims=True)
        if shorter := filters.get(length - 1):
            before = np.cumsum(terms, axis=1) - terms
            left_out = before + (whole - before - terms) * np.uint64(pow(_BASE, -1, 2**64))
            # Leaving out either of two equal neighbours gives the same word: take the first.
            first = np.ones(letters.shape, dtype=bool)
            first[:, 1:] = letters[:, 1:] != letters[:, :-1]
            for share in shorter:
                for row, at in np.argwhere(share.holds(left_out) & first):
                    yield row, words[row][:at] + words[row][at + 1:]
        same, powers = filters.get(length, []), _powers(length, _BASE)
        values = mix(alphabet.astype(np.uint64) + np.uint64(1))
        for letter, value in zip(alphabet.tolist(), values) if same else ():
            changed = whole - terms + value * powers
            smaller = letters < letter
            for share in same:
                for row, at in np.argwhere(share.holds(changed) & smaller):
                    yield row, words[row][:at] + chr(letter) + words[row][at + 1:]


def neighbours(vocabulary: DataFrame) -> DataFrame:
    """word, n, near and near_n, in both directions, of all words one inserted, deleted or replaced
    letter apart. ``vocabulary`` needs distinct words and n, and is read several times."""
    spark = vocabulary.sparkSession
    sizes = {length: -(-n // WORDS_PER_BLOCK)
             for length, n in vocabulary.groupBy(F.char_length("word")).count().collect()}
    alphabet = np.sort([ord(r[0]) for r in vocabulary.select(F.explode(F.split("word", ""))).distinct().collect() if r[0]])
    built = stored(_filters(vocabulary, sizes), "spelling-filters")
    shares = sorted(tuple(row) for row in built.select("length", "share").collect())
    reports = spark.createDataFrame([], "word string, near string")
    for at in range(0, len(shares), BROADCAST_SHARES):
        chosen = spark.createDataFrame(shares[at:at + BROADCAST_SHARES], "length bigint, share bigint")
        reports = reports.unionAll(_reports(vocabulary, built.join(F.broadcast(chosen), ["length", "share"]), sizes, alphabet))
    first = F.struct("word", "n", "near", "near_n")
    second = F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return (reports.join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
            .join(vocabulary, "word").select(F.inline(F.array(first, second))))


def _reports(vocabulary: DataFrame, chosen: DataFrame, sizes: dict[int, int], alphabet: np.ndarray) -> DataFrame:
    """All edits of all words that a bounded number of filter shares report."""
    filters: dict[int, list[Filter]] = {}
    for length, share, bits in chosen.select("length", "share", "bits").collect():
        filters.setdefault(length, []).append(Filter(sizes[length], share * SHARE_BLOCKS, np.frombuffer(bits, np.uint64)))
    shared = vocabulary.sparkSession.sparkContext.broadcast(filters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for length, words in _by_length(batches, "word"):
            found = list(edits(words, length, shared.value, alphabet))
            yield pa.RecordBatch.from_arrays([pa.array([words[row] for row, _ in found], pa.string()),
                                              pa.array([near for _, near in found], pa.string())], ["word", "near"])

    return vocabulary.select("word").mapInArrow(run, "word string, near string")


def group_variants(words: DataFrame, factor: int = 5) -> DataFrame:
    """Every word with its form and root: word, form, root, n, n_near, form_n.

    ``words`` holds distinct words and their numbers of occurrences n; rows without a word are left
    out, as are columns of other names. A word's form is its most frequent neighbour (of equal ones the
    first in code-point order), if that is at least ``factor`` times as frequent; the root is where the
    forms lead in the end, or the word itself. n_near counts the neighbours. An empty table gives an
    empty one.
    """
    vocabulary = stored(words.filter(F.length("word") > 0).select("word", F.col("n").cast("bigint")), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    found = neighbours(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    leads = -F.col("best.rank") >= factor * F.col("n")
    formed = stored(vocabulary.join(found, "word", "left").select(
        "word", F.when(leads, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(leads, -F.col("best.rank")).alias("form_n")), "spelling-forms")

    # Each step up multiplies the frequency, so chains are short; every pass doubles the steps taken.
    most = vocabulary.agg(F.max("n")).first()[0] or 1
    roots, steps = formed.filter("form IS NOT NULL").select("word", F.col("form").alias("root")), 1
    while factor**steps <= most:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root")), "spelling-roots")
        steps *= 2
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
