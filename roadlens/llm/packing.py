"""Packing token sequences into fixed training windows without padding.

Each partition keeps a bounded number of open windows. A document fills whole windows first; its
rest goes to the open window that it fits best. When it fits none and no more may open, the fullest
window takes the head of the rest, is complete, and leaves. What is open at the end of the
partitions is merged by the same rule in bounded groups, and the very last window of a group is
cut into lengths that are powers of two, which need no padding either.

Memory is bounded by the open windows, whatever the number or length of the documents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from roadlens.llm.store import stored
from roadlens.llm.text import pieces
from roadlens.llm.tokens import part_encoder

WINDOW = 4096
OPEN_WINDOWS = 32
MERGED_PARTITIONS = 32  # partitions whose open windows are merged together

_PIECE = [("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()), ("ids", pa.binary()),
          ("sequence_id", pa.int64()), ("offset", pa.int64())]
_PIECE_SQL = "start bigint, length bigint, doc_tokens bigint, ids binary, sequence_id bigint, offset bigint"


class Packer:
    """Places runs of tokens in windows. ``place`` and ``close`` yield complete windows as lists
    of (key, start, ids): the caller's key, the run's place in its document, and its tokens."""

    def __init__(self, size: int = WINDOW, most_open: int = OPEN_WINDOWS):
        self.size, self.most_open = size, most_open
        self._order: list[tuple[int, int]] = []  # (free room, window number), least room first
        self._windows: dict[int, list[tuple]] = {}
        self._numbers = count()

    def place(self, key, start: int, ids: np.ndarray) -> Iterator[list[tuple]]:
        while len(ids) >= self.size:
            yield [(key, start, ids[:self.size])]
            start, ids = start + self.size, ids[self.size:]
        while len(ids):
            at = bisect_left(self._order, (len(ids), -1))
            if at == len(self._order) and len(self._order) < self.most_open:
                number = next(self._numbers)
                self._windows[number], room = [], self.size
            else:
                # Best fit, or else the fullest window: it takes what it has room for.
                room, number = self._order.pop(at if at < len(self._order) else 0)
            taken = min(room, len(ids))
            self._windows[number].append((key, start, ids[:taken]))
            if taken == room:
                yield self._windows.pop(number)
            else:
                insort(self._order, (room - taken, number))
            start, ids = start + taken, ids[taken:]

    def close(self) -> Iterator[list[tuple]]:
        """The windows still open, fullest first."""
        for _, number in self._order:
            yield self._windows[number]
        self._order, self._windows = [], {}


def power_of_two_windows(window: list[tuple]) -> Iterator[list[tuple]]:
    """An incomplete window cut into windows whose lengths are falling powers of two."""
    left = sum(len(ids) for _, _, ids in window)
    runs = list(reversed(window))
    while left:
        room = 1 << (left.bit_length() - 1)
        left, part = left - room, []
        while room:
            key, start, ids = runs.pop()
            if len(ids) > room:
                runs.append((key, start + room, ids[room:]))
            part.append((key, start, ids[:room]))
            room -= len(part[-1][2])
        yield part


def pack(docs: DataFrame, tokenizer: bytes, end_id: int, size: int = WINDOW) -> DataFrame:
    """One row per run of tokens that lies in one window.

    ``docs`` needs ``text``; its other columns are repeated on every run, but for those named as
    the added ones. ``tokenizer`` holds a ``tokenizers`` JSON file. Every document is its ids and
    then ``end_id``, so NULL and empty texts are one token. Added: start and length of the run in
    its document, doc_tokens, ids (little-endian unsigned 32-bit), sequence_id (the window) and
    offset (in it, without gaps). Windows hold ``size`` tokens (a power of two), except the last
    ones of merged groups, which hold smaller powers of two.
    """
    if size & (size - 1):
        raise ValueError("size must be a power of two")
    added = {name for name, _ in _PIECE} | {"_open", "_group"}
    kept = [f for f in docs.schema.fields if f.name != "text" and f.name not in added]
    names = [f.name for f in kept]
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = part_encoder(shared.value), Packer(size)
        partition = TaskContext.get().partitionId()
        sequence = count(partition << 32)
        types = None

        def rows(windows: list[list[tuple]], unfinished: bool) -> pa.RecordBatch:
            flat = [(key, start, ids, number, offset) for window in windows
                    for number, offset, (key, start, ids) in _numbered(window, sequence)]
            columns = [pa.array([r[0][0][c] for r in flat], t) for c, t in enumerate(types)]
            return pa.RecordBatch.from_arrays([
                *columns, *_piece_columns(flat, lambda r: (r[1], len(r[2]), r[0][1], r[2].tobytes(), r[3], r[4])),
                pa.array([unfinished] * len(flat), pa.bool_()),
                pa.array([partition // MERGED_PARTITIONS] * len(flat), pa.int64()),
            ], names=[*names, *(n for n, _ in _PIECE), "_open", "_group"])

        for batch in batches:
            for piece in pieces(batch):
                types = [piece.column(c).type for c in names]
                ids, bounds = encoder.encode(piece.column("text").to_pylist())
                values = list(zip(*(piece.column(c).to_pylist() for c in names))) or [()] * piece.num_rows
                done = []
                for i, value in enumerate(values):
                    tokens = np.append(ids[bounds[i]:bounds[i + 1]], np.uint32(end_id))
                    done += packer.place((value, len(tokens)), 0, tokens)
                if done:
                    yield rows(done, False)
        if rest := list(packer.close()):
            yield rows(rest, True)

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept]
                       + [_PIECE_SQL, "_open boolean, _group bigint"])
    packed = stored(docs.select(*names, "text").mapInArrow(run, schema), "packed")
    columns = [*names, *(n for n, _ in _PIECE)]
    merged = packed.filter("_open").groupBy("_group").applyInPandas(_merge(size, columns), packed.select(columns).schema)
    return packed.filter("NOT _open").select(columns).unionAll(merged)


def _numbered(window: list[tuple], sequence: Iterator[int]) -> Iterator[tuple]:
    number, offset = next(sequence), 0
    for run in window:
        yield number, offset, run
        offset += len(run[2])


def _piece_columns(flat: list[tuple], values) -> list[pa.Array]:
    columns = list(zip(*map(values, flat))) or [()] * len(_PIECE)
    return [pa.array(column, kind) for column, (_, kind) in zip(columns, _PIECE)]


def _merge(size: int, columns: list[str]):
    """Repacks the open windows of one group of partitions, in a fixed order."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        # Numbers above any partition's own.
        sequence = count((1 << 62) + (int(group["_group"].iloc[0]) << 24))
        group = group.sort_values(["sequence_id", "offset"], ignore_index=True)
        packer, windows = Packer(size, most_open=1), []
        for key, (start, ids) in enumerate(zip(group["start"], group["ids"])):
            windows += packer.place(key, start, np.frombuffer(ids, dtype="<u4"))
        for window in packer.close():
            windows += power_of_two_windows(window)
        flat = [(key, start, len(ids), ids.tobytes(), number, offset) for window in windows
                for number, offset, (key, start, ids) in _numbered(window, sequence)]
        out = group.iloc[[row[0] for row in flat]].reset_index(drop=True)
        for name, column in zip(("start", "length", "ids", "sequence_id", "offset"), list(zip(*flat))[1:]):
            out[name] = column
        return out[columns]

    return run
