"""Byte-level BPE over a whole corpus, each distinct word encoded once per job.

Documents are taken in blocks of bounded size. A block numbers its distinct pre-tokens and keeps
its texts as sequences of these numbers, that is, by position. The distinct words of all blocks
meet by a shuffle on the word's hash, where each is merged into token ids once, whatever the number
of blocks that hold it. The ids return to the blocks, which put their documents together again.
Decoding looks every id up in the table of token bytes.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from roadlens.llm.text import pieces, ragged_take
from roadlens.llm.tokens import Numbering, parts_of

# How these vocabularies split a text before any merge.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_BYTES = 32 << 20  # of text in a block; one longer text is a block of its own
MOST_WORDS = 1_000_000  # encoded words that a task remembers


def read_ranks(file: bytes) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: a base64 token and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file.splitlines())}


@lru_cache(maxsize=1)
def _encoding(file: bytes):
    import tiktoken

    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=read_ranks(file), special_tokens={})


class Block:
    """Texts as numbers of their distinct pre-tokens, with the columns ``names`` of their rows; without
    ``names`` the distinct pre-tokens alone. The texts themselves are not kept."""

    def __init__(self, names: list[str] | None = None):
        import regex

        self._split = regex.compile(PATTERN).findall
        self.words = Numbering()
        self._parts, self._flat, self._lengths = Numbering(), [], []
        self._names, self._rows, self.bytes, self.empty = names, [], 0, True

    def add(self, piece: pa.RecordBatch) -> None:
        """One piece of the column; its texts' words and the number of words in each."""
        numbers, counts = [], []
        look, word = self._parts.__getitem__, self.words.__getitem__
        for text in piece.column("text").to_pylist():
            first, *rest = parts_of(text) if text else ("",)
            numbers.append(look((first,)))
            numbers.extend(map(look, rest))
            counts.append(1 + len(rest))
        for part in list(self._parts)[len(self._lengths):]:
            found = self._split(part[0] if isinstance(part, tuple) else " " + part)
            self._flat.extend(map(word, found))
            self._lengths.append(len(found))
        if self._names is not None:
            rows = piece.select(self._names) if self._names else None
            if rows:  # copied, as a part of the batch would keep all of it in memory
                rows = pa.ipc.read_record_batch(rows.serialize(), rows.schema)
            self._rows.append((rows, np.array(numbers, np.int32), np.array(counts, np.int64)))
        self.empty = False
        self.bytes += pc.sum(pc.binary_length(piece.column("text"))).as_py() or 0

    def texts(self) -> Iterator[tuple[pa.RecordBatch | None, np.ndarray, np.ndarray]]:
        """The kept columns of each piece (None without any), its texts' word numbers, and where each
        text's words end (from 0)."""
        flat, lengths = np.array(self._flat, np.int32), np.array(self._lengths, np.int64)
        starts = np.cumsum(lengths) - lengths
        for piece, numbers, counts in self._rows:
            sizes = lengths[numbers]
            ends = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(counts)])]
            yield piece, ragged_take(flat, starts[numbers], sizes), ends


def _blocks(batches: Iterator[pa.RecordBatch], names: list[str] | None = None) -> Iterator[tuple[int, Block]]:
    """Blocks of a partition with their ids. The same partition gives the same blocks, so both
    passes over the documents agree on them."""
    number, block = TaskContext.get().partitionId() << 32, Block(names)
    for batch in batches:
        for piece in pieces(batch):
            if not block.empty and block.bytes >= BLOCK_BYTES:
                yield number, block
                number, block = number + 1, Block(names)
            block.add(piece)
    if not block.empty:
        yield number, block


def _block_words(buckets: int):
    """The distinct words of every block, one row for each bucket of words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, block in _blocks(batches):
            bucket = np.fromiter((zlib.crc32(w.encode()) % buckets for w in block.words), np.int32, len(block.words))
            order = np.argsort(bucket, kind="stable")
            ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
            words = pa.LargeListArray.from_arrays(pa.array(ends), pa.array(block.words, pa.string()).take(pa.array(order)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(buckets, dtype=np.int32)), pa.array(np.full(buckets, number, np.int64)),
                 pa.array([_planes(order[a:b]) for a, b in zip(ends, ends[1:])], pa.binary()),
                 words.cast(pa.list_(pa.string()))], ["bucket", "block", "places", "words"])
            del block, words, bucket, order  # before the next block fills

    return run


def _planes(numbers: np.ndarray) -> bytes:
    """Numbers as compressed byte planes: the rare high bytes take next to no room."""
    return pa.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def _numbers(planes: bytes, count: int) -> np.ndarray:
    raw = pa.decompress(planes, 4 * count, "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(4, count).T).view("<u4").ravel()


def encode(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """``docs`` with ``ids`` in place of ``text``: the token ids as little-endian unsigned 32-bit
    integers, as the tiktoken library gives them without special tokens.

    NULL and empty texts have no ids. ``docs`` is read twice and must give the same partitions
    both times, as files do. A column named ``ids`` is replaced.
    """
    kept = [f for f in docs.schema.fields if f.name not in ("text", "ids")]
    names = [f.name for f in kept]
    docs = docs.select(*names, "text")
    shared = docs.sparkSession.sparkContext.broadcast(rank_file)

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # All rows of a bucket come to one task, so it encodes each of their words once.
        known: dict[str, np.ndarray] = {}
        encode_word = _encoding(shared.value).encode_ordinary
        for batch in batches:
            for row in range(batch.num_rows):
                if len(known) > MOST_WORDS:
                    known.clear()
                ids = []
                for word in batch.column("words")[row].values.to_pylist():
                    found = known.get(word)
                    if found is None:
                        found = known[word] = encode_word(word)
                    ids.append(found)
                lengths = np.fromiter(map(len, ids), np.int64, len(ids))
                flat = np.fromiter(chain.from_iterable(ids), np.int64, int(lengths.sum()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("block").slice(row, 1), batch.column("places").slice(row, 1),
                     pa.array([len(ids)], pa.int64()), pa.array([_planes(lengths)], pa.binary()),
                     pa.array([len(flat)], pa.int64()), pa.array([_planes(flat)], pa.binary())],
                    ["block", "places", "n_words", "lengths", "n_ids", "ids"])

    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Both passes take all columns: Arrow batches end by the size of all that is passed, and blocks follow them.
    words = (docs.mapInArrow(_block_words(buckets), "bucket int, block bigint, places binary, words array<string>")
             .repartition("bucket")
             .mapInArrow(encode_words, "block bigint, places binary, n_words bigint, lengths binary, n_ids bigint, ids binary"))

    def block_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, block in _blocks(batches, names):
            for piece, flat, ends in block.texts():
                sizes = np.diff(ends)
                yield pa.RecordBatch.from_arrays(
                    [*(piece.column(c) for c in names), pa.array(np.full(len(sizes), number, np.int64)),
                     pa.array(sizes), pa.array([_planes(flat[a:b]) for a, b in zip(ends, ends[1:])], pa.binary())],
                    [*names, "_block", "_size", "_words"])
            del block  # before the next one fills

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept) + ", " if kept else ""
    texts = docs.mapInArrow(block_texts, columns + "_block bigint, _size bigint, _words binary")

    def assemble(texts: pa.Table, words: pa.Table) -> pa.Table:
        rows = words.to_pylist()
        places = np.concatenate([_numbers(r["places"], r["n_words"]) for r in rows])
        lengths = np.concatenate([_numbers(r["lengths"], r["n_words"]) for r in rows]).astype(np.int64)
        flat = np.concatenate([_numbers(r["ids"], r["n_ids"]) for r in rows])
        order = np.argsort(places)
        offsets, lengths = (np.cumsum(lengths) - lengths)[order], lengths[order]
        ids = []
        for planes, size in zip(texts.column("_words").to_pylist(), texts.column("_size").to_pylist()):
            used = _numbers(planes, size)
            ids.append(ragged_take(flat, offsets[used], lengths[used]).tobytes())
        return texts.select(names).append_column("ids", pa.array(ids, pa.binary()))

    return texts.groupBy("_block").cogroup(words.groupBy("block")).applyInArrow(assemble, columns + "ids binary")


def decode(encoded: DataFrame, rank_file: bytes) -> DataFrame:
    """``encoded`` with ``decoded``: the bytes that its ``ids`` stand for."""
    fields = [f for f in encoded.schema.fields if f.name != "decoded"]
    names = [f.name for f in fields]
    shared = encoded.sparkSession.sparkContext.broadcast(rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = [token for token, _ in sorted(read_ranks(shared.value).items(), key=lambda item: item[1])]
        lengths = np.array([len(t) for t in tokens], np.int64)
        starts, flat = np.cumsum(lengths) - lengths, np.frombuffer(b"".join(tokens), np.uint8)
        for batch in batches:
            for piece in pieces(batch, "ids"):
                texts = []
                for ids in piece.column("ids").to_pylist():
                    used = np.frombuffer(ids or b"", "<u4")
                    texts.append(ragged_take(flat, starts[used], lengths[used]).tobytes())
                yield piece.select(names).append_column("decoded", pa.array(texts, pa.binary()))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields) + ", decoded binary"
    return encoded.select(*names).mapInArrow(run, schema)
