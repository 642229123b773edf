"""Compress token ids with an adaptive range coder that mixes predictions of three orders.

An id is coded as four groups of four bits. For each group, three tables predict
the sixteen values: from the id's earlier groups alone, with the previous id, and
with the previous two. The predictions are mixed by how well each did lately, and
the mix drives an arithmetic coder. Ids are cut into blocks that start from empty
tables and carry a checksum, so each block can be read, and checked, on its own.

All blocks of a call are coded side by side, one position of every block at a time,
in whole numbers only, so any machine reads what another wrote.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK_IDS = 4_096
GROUPS = 4  # ids below 65,536
ORDERS = 3
TOTAL = 1 << 15
TABLE_ROWS = 4_096
ROW = np.dtype("V32")  # sixteen limits, moved as one item
NODE_FACTORS = np.array([[1], [40_503], [40_503]], dtype=np.uint32)
# A table row follows what it sees by 1/2 at first and by 1/32 in the end.
PACE = np.repeat(np.array([1, 2, 2, 3, 3, 3, 4, 4, 4, 4, 4, 4, 5, 5, 5, 5], dtype=np.int16)[:, None], 16, axis=1)
HEADER = struct.Struct("<III")  # ids, 16-bit words and checksum of a block

# A group's value v moves the limits above v up and the others down.
TARGETS = np.where(np.arange(16)[None, :] > np.arange(16)[:, None], TOTAL - 16, 0).astype(np.int16)


class CorruptBlock(ValueError):
    """A block's ids do not match its checksum."""


class _Model:
    """Tables of lower limits of the sixteen values, by order, block and context.

    The lowest limit is always 0; its place counts how often the row was used. How
    far an order is trusted is learned apart for each such count. Arrays hold all
    blocks of the first order, then those of the second and third.
    """

    def __init__(self, blocks: int):
        even = ((TOTAL - 16) * np.arange(16) // 16).astype(np.int16)  # and never used: 0
        self.table = np.tile(even.view(ROW), ORDERS * blocks * TABLE_ROWS)
        self.offset = (np.arange(ORDERS * blocks) * TABLE_ROWS).reshape(ORDERS, blocks)
        self.lanes = (np.arange(ORDERS * blocks) * 16).reshape(ORDERS, blocks)
        self.trust = np.full(ORDERS * blocks * 16, 1 << 8, dtype=np.int32)
        self.before = np.zeros(blocks, dtype=np.uint32)
        self.context = np.zeros((ORDERS, blocks), dtype=np.uint32)
        self.next_id(self.before)

    def look_up(self, node: np.ndarray) -> None:
        """Turn to the next group; ``node`` tells the id's earlier groups."""
        context = self.context + node * NODE_FACTORS
        self.rows = self.offset + ((context ^ (context >> 13)) & (TABLE_ROWS - 1))
        self.seen = self.table.take(self.rows).view(np.int16).reshape(*self.rows.shape, 16)
        self.used = self.seen[:, :, 0].astype(np.int64)
        self.seen[:, :, 0] = 0
        self.trusted = self.lanes + self.used
        self.trusts = self.trust.take(self.trusted)
        self.weights = (self.trusts << 12) // self.trusts.sum(axis=0, dtype=np.int32)

    def _mixed(self, limits: np.ndarray) -> np.ndarray:
        return (limits * self.weights).sum(axis=0, dtype=np.int32) >> 12

    def find(self, place: np.ndarray) -> np.ndarray:
        """The value between whose limits each block's ``place`` lies."""
        value = np.zeros(len(place), dtype=np.int64)
        for step in (8, 4, 2, 1):
            above = value + step
            value += step * (self._mixed(self.seen.take(self.lanes + above)) + above <= place)
        return value

    def limits(self, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Mixed lower and upper limit of each block's value, which keeps a share of at least 1."""
        at = self.lanes + value
        lower, upper = self.seen.take(at), self.seen.take(at + 1, mode="clip")
        last = value == 15
        upper[:, last] = TOTAL - 16
        self.share = upper.astype(np.int32) - lower
        end = self._mixed(upper) + value + 1
        end[last] = TOTAL
        return self._mixed(lower) + value, end

    def learn(self, value: np.ndarray) -> None:
        """Follow the value whose limits were asked for last."""
        self.trust[self.trusted] = self.trusts + ((self.share * self.share >> 16) + 1 - self.trusts >> 4) + 1
        change = TARGETS.take(value, axis=0) - self.seen
        change >>= PACE.take(self.used, axis=0)
        self.seen += change
        self.seen[:, :, 0] = np.minimum(self.used + 1, 15)
        self.table[self.rows] = self.seen.view(ROW)[:, :, 0]

    def next_id(self, ids: np.ndarray) -> None:
        ids = ids.astype(np.uint32)
        self.context[1] = ids * np.uint32(2_654_435_761) + np.uint32(1)
        self.context[2] = self.context[1] + self.before * np.uint32(2_246_822_519) + np.uint32(1)
        self.before = ids


def compress(ids: np.ndarray) -> bytes:
    """Blocks of the ids, one after another; no ids give no bytes. Ids must be below 65,536."""
    ids = np.asarray(ids)
    if len(ids) == 0:
        return b""
    if ids.min() < 0 or ids.max() >= 1 << 4 * GROUPS:
        raise ValueError(f"ids must be from 0 to {(1 << 4 * GROUPS) - 1}")
    blocks = -(-len(ids) // BLOCK_IDS)
    length = min(len(ids), BLOCK_IDS)
    lanes = np.zeros((blocks, length), dtype=np.int64)  # the last block is filled up with zeros, which are not read back
    lanes.reshape(-1)[:len(ids)] = ids
    model = _Model(blocks)
    low, width = np.zeros(blocks, dtype=np.int64), np.full(blocks, (1 << 47) - 1, dtype=np.int64)
    words = np.zeros((blocks, length * GROUPS + 4), dtype=np.int32)
    count, lane = np.zeros(blocks, dtype=np.int64), np.arange(blocks)
    for at in range(length):
        node = np.zeros(blocks, dtype=np.uint32)
        for group in range(GROUPS):
            value = lanes[:, at] >> 4 * (GROUPS - 1 - group) & 15
            model.look_up(node)
            start, end = model.limits(value)
            unit = width >> 15
            low += unit * start
            width = unit * (end - start)
            full = np.flatnonzero(width < 1 << 31)
            words[full, count[full]] = low[full] >> 32  # may exceed 16 bits: a carry, settled below
            count[full] += 1
            low[full] = (low[full] & 0xFFFFFFFF) << 16
            width[full] <<= 16
            model.learn(value)
            node = node * 16 + (value + 1).astype(np.uint32)
        model.next_id(lanes[:, at])
    for _ in range(3):
        words[lane, count] = low >> 32
        low = (low & 0xFFFFFFFF) << 16
        count += 1
    for k in range(words.shape[1] - 1, 0, -1):
        words[:, k - 1] += words[:, k] >> 16
    out = []
    for i in range(blocks):
        own = ids[i * BLOCK_IDS:(i + 1) * BLOCK_IDS].astype("<u4")
        coded = (words[i, :count[i]] & 0xFFFF).astype("<u2").tobytes()
        out += HEADER.pack(len(own), int(count[i]), zlib.crc32(own.tobytes())), coded
    return b"".join(out)


def decompress(data: bytes) -> np.ndarray:
    """The ids that :func:`compress` was given; raises :class:`CorruptBlock` where a checksum fails."""
    sizes, coded, at = [], [], 0
    while at < len(data):
        n, words, check = HEADER.unpack_from(data, at)
        at += HEADER.size
        sizes.append((n, check))
        coded.append(np.frombuffer(data, "<u2", words, at))
        at += 2 * words
    if not sizes:
        return np.zeros(0, dtype=np.uint32)
    blocks, length = len(sizes), max(n for n, _ in sizes)
    words = np.zeros((blocks, length * GROUPS + 8), dtype=np.int64)
    for row, own in zip(words, coded):
        row[:len(own)] = own[:words.shape[1]]
    lanes, lane = np.zeros((blocks, length), dtype=np.int64), np.arange(blocks)
    model = _Model(blocks)
    ahead = words[:, 0] << 32 | words[:, 1] << 16 | words[:, 2]
    width, count = np.full(blocks, (1 << 47) - 1, dtype=np.int64), np.full(blocks, 3, dtype=np.int64)
    for at in range(length):
        node = np.zeros(blocks, dtype=np.uint32)
        number = np.zeros(blocks, dtype=np.int64)
        for _ in range(GROUPS):
            model.look_up(node)
            unit = width >> 15
            value = model.find(ahead // unit)
            start, end = model.limits(value)
            ahead -= unit * start
            width = unit * (end - start)
            full = np.flatnonzero(width < 1 << 31)
            ahead[full] = ahead[full] << 16 | words[full, np.minimum(count[full], words.shape[1] - 1)]
            count[full] += 1
            width[full] <<= 16
            model.learn(value)
            node = node * 16 + (value + 1).astype(np.uint32)
            number = number * 16 + value
        model.next_id(number)
        lanes[:, at] = number
    out = [row[:n].astype("<u4") for row, (n, _) in zip(lanes, sizes)]
    if any(zlib.crc32(own.tobytes()) != check for own, (_, check) in zip(out, sizes)):
        raise CorruptBlock("the ids of a block do not match its checksum")
    return np.concatenate(out)
