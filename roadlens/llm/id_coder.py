"""Compressing token ids: frequencies after the last ids drive an arithmetic coder.

Ids are coded in blocks that start from nothing and carry a checksum, so any block can be read (and
a damaged one noticed) by itself. An id is written in digits of 4 bits, from the highest. The chance
of each digit mixes three frequencies counted so far in the block: among all ids, among those that
followed the last id, and among those that followed the last two. Each is worth as much as the ids
behind it, so rare contexts lean on the shorter ones, and together they give every id a chance.

A digit depends on all that came before. To let numpy work on many at once, a block is cut into
lanes that advance together and learn from each other: all lanes code one digit by the same counts,
then add theirs.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np

BLOCK_IDS = 1 << 20
MOST_LANES = 2048

_LANE_IDS = 64  # least ids in a lane, except in the smallest blocks
_DIGIT = 4  # bits
_ROWS = 1 << 20  # of each table of counts; contexts that share a row predict worse, not wrongly
_PRIOR = (1.0, 4.0, 32.0)  # how many ids the shorter context is worth, by order
_PARTS = 1 << 16  # of an interval, shared out by chance
_WORD = np.uint64(16)
_LOW_BITS = np.uint64((1 << 48) - 1)
_TOP = np.uint64(1 << 32)  # below: the highest 16 of 48 bits no longer change
_LEAST = np.uint64(1 << 28)  # least width of an interval before a step


def _shape(count: int) -> tuple[int, int]:
    """Lanes of a block of ``count`` ids, and ids in each."""
    steps = -(-count // min(MOST_LANES, -(-count // _LANE_IDS)))
    return -(-count // steps), steps


class _Chances:
    """What the ids of a block so far say about the next digit of each lane."""

    def __init__(self, lanes: int):
        # A count of more than 16 bits starts again, for the reader as well.
        self._counts = [np.zeros((_ROWS, 1 << _DIGIT), np.uint16) for _ in _PRIOR]
        self._last = np.zeros(lanes, np.int64)
        self._contexts = [self._last] * 2
        self._lanes = np.arange(lanes)

    def ends(self, node: np.ndarray) -> np.ndarray:
        """Where the part of each digit after the digits ``node`` ends, for each lane.

        All sums are of whole numbers below 2**24, so every machine gets the same."""
        spread = node * 0x9E3779B1
        spread ^= spread >> 15
        self._rows = [node & (_ROWS - 1), *((spread + context) & (_ROWS - 1) for context in self._contexts)]
        chance = np.full((len(node), 1 << _DIGIT), 1 / (1 << _DIGIT), np.float32)
        for counts, rows, prior in zip(self._counts, self._rows, _PRIOR):
            seen = counts.take(rows, axis=0, mode="clip").astype(np.float32)
            weight = 1 / (seen @ _ALL + np.float32(prior))
            chance *= np.float32(prior)
            chance += seen
            chance *= weight
        # Every digit keeps at least one part.
        chance *= np.float32(_PARTS - 64)
        np.floor(chance, out=chance)
        chance += 1
        return (chance @ _UP_TO).astype(np.int64)

    def learn(self, digits: np.ndarray) -> None:
        for counts, rows in zip(self._counts, self._rows):
            np.add.at(counts.ravel(), rows * (1 << _DIGIT) + digits, np.uint16(1))

    def follow(self, ids: np.ndarray) -> None:
        """Go on to the ids after ``ids``."""
        one, two = ids * 0x2545F491 + 0x1B873593, (self._last * 0x5851F42D + ids) * 0x27D4EB2F + 0x165667B1
        self._contexts = [one ^ (one >> 15), two ^ (two >> 17)]
        self._last = ids


_ALL = np.ones((1 << _DIGIT, 1), np.float32)
_UP_TO = np.triu(np.ones((1 << _DIGIT, 1 << _DIGIT), np.float32))


def _take(low: np.ndarray, width: np.ndarray, ends: np.ndarray, digits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The part of each interval that stands for its digit."""
    places = np.arange(len(digits)) * (1 << _DIGIT) + digits
    end = ends.ravel()[places]
    start = np.where(digits > 0, ends.ravel()[places - 1], 0)
    unit = width >> _WORD
    return low + start.astype(np.uint64) * unit, (end - start).astype(np.uint64) * unit


def _settle(low: np.ndarray, width: np.ndarray) -> Iterator[np.ndarray]:
    """Lanes whose interval is to be widened by 16 bits, again and again until none is."""
    while True:
        settled = (low ^ (low + width - np.uint64(1))) < _TOP
        due = np.flatnonzero(settled | (width < _LEAST))
        if not len(due):
            return
        # An interval that got small across a border gives up the part beyond it.
        narrow = due[~settled[due]]
        width[narrow] = np.minimum(width[narrow], _TOP - (low[narrow] & (_TOP - np.uint64(1))))
        yield due
        low[due] = (low[due] << _WORD) & _LOW_BITS
        width[due] <<= _WORD


def _encode(ids: np.ndarray) -> bytes:
    lanes, steps = _shape(len(ids))
    digits = max(-(-int(ids.max()).bit_length() // _DIGIT), 1)
    table = np.zeros(lanes * steps, np.int64)
    table[:len(ids)] = ids
    chances = _Chances(lanes)
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, _LOW_BITS)
    words, used = np.zeros((lanes, steps * digits * 2 + 8), np.uint16), np.zeros(lanes, np.int64)
    for now in np.ascontiguousarray(table.reshape(lanes, steps).T):
        node = np.ones(lanes, np.int64)
        for shift in range(_DIGIT * (digits - 1), -1, -_DIGIT):
            digit = (now >> shift) & ((1 << _DIGIT) - 1)
            low, width = _take(low, width, chances.ends(node), digit)
            for due in _settle(low, width):
                words[due, used[due]] = low[due] >> np.uint64(32)
                used[due] += 1
            chances.learn(digit)
            node = (node << _DIGIT) + digit
        chances.follow(now)
    for shift in (32, 16):
        words[np.arange(lanes), used] = ((low + np.uint64(0xFFFF)) >> np.uint64(shift)) & np.uint64(0xFFFF)
        used += 1
    data = words[np.arange(words.shape[1]) < used[:, None]]
    return bytes([digits]) + used.astype("<u4").tobytes() + data.astype("<u2").tobytes()


def _decode(block: bytes, count: int) -> np.ndarray | None:
    """The ids of a block, or None if it can't be one."""
    lanes, steps = _shape(count)
    head = 1 + 4 * lanes
    if len(block) < head or not 1 <= block[0] <= 8:
        return None
    digits, sizes = block[0], np.frombuffer(block, "<u4", lanes, 1).astype(np.int64)
    if len(block) != head + 2 * sizes.sum():
        return None
    words = np.zeros((lanes, sizes.max() + 4), np.uint64)
    words[np.arange(words.shape[1]) < sizes[:, None]] = np.frombuffer(block, "<u2", offset=head)
    chances = _Chances(lanes)
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, _LOW_BITS)
    code, used = (words[:, 0] << np.uint64(32)) | (words[:, 1] << _WORD) | words[:, 2], np.full(lanes, 3)
    columns = np.zeros((steps, lanes), np.uint32)
    for step in range(steps):
        node = np.ones(lanes, np.int64)
        for _ in range(digits):
            ends = chances.ends(node)
            part = ((code - low) // np.maximum(width >> _WORD, np.uint64(1))).astype(np.int64)
            digit = np.minimum((ends <= part[:, None]).sum(axis=1), (1 << _DIGIT) - 1)
            low, width = _take(low, width, ends, digit)
            for due in _settle(low, width):
                # After its last word, a lane reads zeros.
                code[due] = ((code[due] << _WORD) & _LOW_BITS) | words[due, np.minimum(used[due], words.shape[1] - 1)]
                used[due] += 1
            chances.learn(digit)
            node = (node << _DIGIT) + digit
        now = node - (1 << _DIGIT * digits)
        chances.follow(now)
        columns[step] = now
    return columns.T.ravel()[:count]


def _cuts(count: int) -> Iterator[tuple[int, int]]:
    return ((start, min(start + BLOCK_IDS, count)) for start in range(0, count, BLOCK_IDS))


def _checksum(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


def encode_blocks(ids: np.ndarray) -> tuple[list[bytes], list[int]]:
    """The coded blocks of BLOCK_IDS ids each (the last may be shorter), and their checksums. Ids
    are whole numbers of up to 32 bits."""
    blocks = [ids[start:end] for start, end in _cuts(len(ids))]
    return [_encode(block) for block in blocks], [_checksum(block) for block in blocks]


def decode_blocks(blocks: list[bytes], sums: list[int], count: int) -> np.ndarray:
    """The ``count`` ids of ``encode_blocks``; a block that fails its checksum is an error."""
    found = [np.zeros(0, np.uint32)]
    for number, (block, wanted, (start, end)) in enumerate(zip(blocks, sums, _cuts(count), strict=True)):
        ids = _decode(block, end - start)
        if ids is None or _checksum(ids) != wanted:
            raise ValueError(f"block {number} is damaged")
        found.append(ids)
    return np.concatenate(found)
