"""Subword tokenizers applied to whole columns, each distinct word encoded once per task.

Both kinds of tokenizer split a text before they merge subwords, and none of their splits joins a
visible character with a space after it. Cutting a text before such spaces therefore leaves its ids
unchanged, and the parts repeat so often that a table of parts replaces most of the encoding.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import lru_cache
from itertools import chain, islice

import numpy as np

from roadlens.llm.text import ragged_take

# Distinct parts, and pieces of parts, remembered before a table starts anew; bounds a task's memory.
MOST_PARTS = 400_000
MOST_PIECES = 800_000

_SPACE_AFTER_SPACE = re.compile(r"\s ")
_CUTS = re.compile(r"(?<=\S)(?= )")
# Inside a part: before ASCII punctuation (but an apostrophe) that follows a letter or digit, and
# before a line feed that follows a visible character. In lower case, İ ends in a mark, which joins
# punctuation.
_INNER_CUTS = re.compile(r"(?<=[^\W_İ])(?=[!-&(-/:-@\[-`{-~])|(?<=\S)(?=\n)")

# A word with at most one blank before it. No tokenizer joins one with a line feed before or after it,
# so many are encoded as the lines of one text, which spares the cost of starting on each.
_WORD = re.compile(r" ?\S+")
WORDS_JOINED = 500


class Numbering(dict):
    """Gives each new key the next number."""

    def __missing__(self, key):
        self[key] = number = len(self)
        return number


def parts_of(text: str) -> list[str]:
    """The text cut before every space that follows a visible character; that space is left out."""
    if _SPACE_AFTER_SPACE.search(text):
        first, *rest = _CUTS.split(text)
        return [first, *(part[1:] for part in rest)]
    return text.split(" ")


class PartEncoder:
    """Encodes texts by a table of their parts, and new parts by a table of their pieces.

    ``encode_parts`` turns a list of strings into all their ids (uint32) and the number of each one's.
    """

    def __init__(self, encode_parts: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], most_parts: int = MOST_PARTS,
                 most_pieces: int = MOST_PIECES):
        self._encode_parts, self._most_parts, self._most_pieces = encode_parts, most_parts, most_pieces
        self._parts, self._pieces = _Table(), _Table()

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids (uint32) in order, and the bounds of each text among them; None has none."""
        if len(self._parts.numbers) > self._most_parts:
            self._parts = _Table()
        if len(self._pieces.numbers) > self._most_pieces:
            self._pieces = _Table()
        numbers, counts = [], []
        look = self._parts.numbers.__getitem__
        for text in texts:
            first, *rest = parts_of(text) if text else ("",)
            # A part at a text's start has no space before it, so it is an entry of its own.
            numbers.append(look((first,)))
            numbers.extend(map(look, rest))
            counts.append(1 + len(rest))
        if new := self._parts.new():
            self._add([k[0] if isinstance(k, tuple) else " " + k for k in new])
        ids, ends = self._parts.take(numbers)
        return ids, ends[np.concatenate([[0], np.cumsum(counts)])]

    def _add(self, parts: list[str]) -> None:
        numbers, counts = [], []
        look = self._pieces.numbers.__getitem__
        for part in parts:
            split = (part,) if part[1:].isalnum() else _INNER_CUTS.split(part)
            numbers.extend(map(look, split))
            counts.append(len(split))
        if new := self._pieces.new():
            self._pieces.add(*self._encode_parts(new))
        ids, ends = self._pieces.take(numbers)
        self._parts.add(ids, np.diff(ends[np.concatenate([[0], np.cumsum(counts)])]))


class _Table:
    """Numbered strings and the ids of each, one after another."""

    def __init__(self):
        self.numbers = Numbering()
        self._ids = np.zeros(0, np.uint32)
        self._starts = self._lengths = np.zeros(0, np.int64)

    def new(self) -> list:
        """The numbered strings that have no ids yet."""
        return list(islice(self.numbers, len(self._lengths), None))

    def add(self, ids: np.ndarray, lengths: np.ndarray) -> None:
        self._starts = np.concatenate([self._starts, len(self._ids) + np.cumsum(lengths) - lengths])
        self._lengths = np.concatenate([self._lengths, lengths])
        self._ids = np.concatenate([self._ids, ids])

    def take(self, numbers: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the numbered strings in this order, and where each string's ids end (from 0)."""
        used = np.array(numbers, dtype=np.int64)
        lengths = self._lengths[used]
        return ragged_take(self._ids, self._starts[used], lengths), np.concatenate([[0], np.cumsum(lengths)])


def tokenizer_file(path: str) -> bytes:
    """A vocabulary file's bytes, read where the job is defined and sent along with it."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=1)
def part_encoder(definition: bytes) -> PartEncoder:
    """An encoder for a ``tokenizers`` JSON file. Special tokens written out in a text are
    ordinary text, and none are added. Later tasks of the same Python worker find its tables
    filled."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on every core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition.decode())
    tokenizer.encode_special_tokens = True

    def one_by_one(parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [e.ids for e in tokenizer.encode_batch_fast(parts, add_special_tokens=False)]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(chain.from_iterable(ids), np.uint32, int(lengths.sum())), lengths

    def joined(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for at in range(0, len(words), WORDS_JOINED):
            some = words[at:at + WORDS_JOINED]
            found = tokenizer.encode("\n".join(some), add_special_tokens=False)
            ends = np.cumsum(np.fromiter(map(len, some), np.int64, len(some)) + 1)
            places = np.fromiter(chain.from_iterable(found.offsets), np.int64, 2 * len(found))[::2]
            owners = np.searchsorted(ends, places, side="right")
            inside = places != ends[owners] - 1  # not the line feed between two words
            ids.append(np.array(found.ids, dtype=np.uint32)[inside])
            lengths.append(np.bincount(owners[inside], minlength=len(some)))
        return np.concatenate(ids), np.concatenate(lengths)

    def encode(parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        plain = np.fromiter((_WORD.fullmatch(part) is not None for part in parts), bool, len(parts))
        order = np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])
        (ids, lengths), (other_ids, other_lengths) = (
            encode_some([parts[i] for i in np.flatnonzero(chosen)]) for encode_some, chosen in ((joined, plain), (one_by_one, ~plain)))
        ids, sizes = np.concatenate([ids, other_ids]), np.empty(len(parts), np.int64)
        starts, lengths = np.empty(len(parts), np.int64), np.concatenate([lengths, other_lengths])
        sizes[order], starts[order] = lengths, np.cumsum(lengths) - lengths
        return ragged_take(ids, starts, sizes), sizes

    return PartEncoder(encode)
