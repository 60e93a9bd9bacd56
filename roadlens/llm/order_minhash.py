"""Order MinHash: document fingerprints that follow edit distance, in DataFrame functions only.

MinHash compares which k-mers two texts share; it does not see their order. Here the k-mers are
runs of ``k`` words, numbered by occurrence so that repetition counts. Their hashes fall into
``BINS`` bins. Of each bin the ``TUPLE`` smallest k-mers are taken, put back in text order, and
hashed together. Two texts agree in a bin only if these k-mers are the same and stand in the same
order, so moved and replaced passages both lower the likeness.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BINS = 64  # a power of two
TUPLE = 2
_EMPTY = "----"
_PLACE_BITS = 24  # of the 64-bit values below; longer texts reuse places


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _starts(values: Column, shift: int) -> Column:
    """Indexes in a sorted array (from 0) where the bits above ``shift`` change."""
    return F.filter(
        F.sequence(F.lit(0), F.size(values) - 1),
        lambda i: (i == 0) | (F.shiftrightunsigned(F.get(values, i), shift)
                              != F.shiftrightunsigned(F.get(values, i - 1), shift)))


def _placed(hashed: Column, place: Column) -> Column:
    """A sortable value: the hash above, the place in the text below."""
    return F.shiftleft(F.shiftrightunsigned(hashed, _PLACE_BITS), _PLACE_BITS).bitwiseOR(
        place.cast("bigint").bitwiseAND(F.lit((1 << _PLACE_BITS) - 1)))


def _numbered(words: Column) -> Column:
    """Sorted values of all occurrence-numbered k-mers, from sorted values of the k-mers."""

    def number(starts: Column) -> Column:
        def group(start: Column, j: Column) -> Column:
            end = F.coalesce(F.get(starts, j + 1), F.size(words)) - 1
            return F.transform(F.sequence(start, end), lambda i: _placed(
                F.xxhash64(F.shiftrightunsigned(F.get(words, i), _PLACE_BITS), i - start),
                F.get(words, i).bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))))

        return F.sort_array(F.flatten(F.transform(starts, group)))

    return _let(_starts(words, _PLACE_BITS), number)


def fingerprint(text: Column, k: int = 1) -> Column:
    """The fingerprint: four hexadecimal digits for each bin, or ``----`` where a bin is empty.

    Words are runs of characters other than ASCII white space. Equal texts have equal
    fingerprints. NULL, empty and blank texts have only empty bins. A text of fewer than ``k``
    words is one k-mer.
    """
    bin_shift = 64 - BINS.bit_length() + 1

    def kmers(words: Column) -> Column:
        if k == 1:
            return F.transform(words, lambda w, i: _placed(F.xxhash64(w), i))
        last = F.greatest(F.size(words) - k + 1, F.lit(1))
        return F.transform(F.sequence(F.lit(1), last),
                           lambda i: _placed(F.xxhash64(F.array_join(F.slice(words, i, k), " ")), i))

    def tuples(values: Column) -> Column:
        def one(start: Column) -> Column:
            number = F.shiftrightunsigned(F.get(values, start), bin_shift)
            chosen = F.filter(F.slice(values, start + 1, TUPLE),
                              lambda v: F.shiftrightunsigned(v, bin_shift) == number)
            # In text order: the place comes first, then the k-mer.
            ordered = F.array_sort(F.transform(chosen, lambda v: F.struct(
                v.bitwiseAND(F.lit((1 << _PLACE_BITS) - 1)).alias("place"),
                F.shiftrightunsigned(v, _PLACE_BITS).alias("kmer"))))
            digits = F.substring(F.lpad(F.hex(F.xxhash64(F.transform(ordered, lambda v: v["kmer"]))), 16, "0"), 1, 4)
            return F.struct(number.cast("int").alias("bin"), digits.alias("digits"))

        return F.map_from_entries(F.transform(_starts(values, bin_shift), one))

    def spell(found: Column) -> Column:
        return F.array_join(F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)),
                                        lambda b: F.coalesce(F.element_at(found, b), F.lit(_EMPTY))), "")

    def whole(words: Column) -> Column:
        return _let(F.sort_array(kmers(words)), lambda sorted_words: _let(
            _numbered(sorted_words), lambda values: _let(tuples(values), spell)))

    words = F.filter(F.split(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+"), lambda w: w != "")
    return _let(words, lambda found: F.when(F.size(found) > 0, whole(found)).otherwise(F.lit(_EMPTY * BINS)))


def likeness(a: Column, b: Column) -> Column:
    """0 to 1: the share of bins in which two fingerprints agree, of those that either fills,
    brought back to the scale of single k-mers. Two empty fingerprints are alike (1)."""
    pairs = F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda i: F.struct(
        F.substr(a, i * 4 + 1, F.lit(4)).alias("a"), F.substr(b, i * 4 + 1, F.lit(4)).alias("b")))
    filled = F.filter(pairs, lambda p: (p["a"] != _EMPTY) | (p["b"] != _EMPTY))
    return _let(filled, lambda f: F.when(F.size(f) == 0, F.lit(1.0)).otherwise(
        F.pow(F.size(F.filter(f, lambda p: p["a"] == p["b"])) / F.size(f), F.lit(1 / TUPLE))))
