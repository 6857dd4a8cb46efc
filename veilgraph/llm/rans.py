"""Range asymmetric numeral coding of token ids, in numpy.

One :class:`Frequencies` table serves many blocks. A block is coded in
``lanes`` interleaved streams that advance together: row ``t`` of the block
holds one token per lane, so every step is a few numpy operations on all lanes.
Every ``CHECKPOINT_ROWS`` rows the block stores the state of its lanes and its
place in the stream. Decoding can start at any of these checkpoints, and a whole
block is decoded from all of them at once.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

LOW = np.uint64(1 << 31)  # a state below this reads 32 more bits
WORD_BITS = np.uint64(32)
CHECKPOINT_ROWS = 256
MAX_LANES = 1024
HEADER = struct.Struct("<5I")  # tokens, lanes, checkpoints, stream words, checksum


class Frequencies:
    """How often each token id occurs, scaled to a power of two."""

    def __init__(self, ids: np.ndarray, shares: np.ndarray):
        self.ids = ids.astype(np.uint32)
        self.shares = shares.astype(np.uint64)
        self.starts = np.concatenate([[0], np.cumsum(self.shares)[:-1]]).astype(np.uint64)
        self.bits = int(self.shares.sum()).bit_length() - 1
        self._slots: np.ndarray | None = None

    @classmethod
    def of(cls, tokens: np.ndarray) -> Frequencies:
        """The table of some token ids, of which there must be at least one."""
        counts = np.bincount(tokens)
        ids = np.flatnonzero(counts)
        counts = counts[ids]
        total = 1 << max(12, int(len(ids)).bit_length() + 2)
        shares = np.maximum(1, counts * total // counts.sum())
        by_size = np.argsort(-shares, kind="stable")
        over = int(shares.sum()) - total
        if over < 0:
            shares[by_size[0]] -= over
        for i in by_size:  # rare ids were rounded up: the frequent ones pay for it
            if over <= 0:
                break
            paid = min(over, int(shares[i]) // 2)
            shares[i] -= paid
            over -= paid
        return cls(ids, shares)

    def places(self, tokens: np.ndarray) -> np.ndarray:
        """The row of each token id in this table."""
        rows = np.zeros(int(self.ids[-1]) + 1, np.int32)
        rows[self.ids] = np.arange(len(self.ids), dtype=np.int32)
        return rows[tokens]

    @property
    def slots(self) -> np.ndarray:
        if self._slots is None:
            self._slots = np.repeat(np.arange(len(self.ids), dtype=np.int32), self.shares.astype(np.int64))
        return self._slots

    def to_bytes(self) -> bytes:
        steps = np.diff(self.ids, prepend=np.uint32(0)).astype("<u4")
        return zlib.compress(steps.tobytes() + self.shares.astype("<u4").tobytes(), 6)

    @classmethod
    def from_bytes(cls, data: bytes) -> Frequencies:
        steps, shares = np.frombuffer(zlib.decompress(data), "<u4").reshape(2, -1)
        return cls(np.cumsum(steps), shares)


def encode_block(tokens: np.ndarray, table: Frequencies) -> bytes:
    """Code token ids (all in ``table``) as one independent block."""
    lanes = min(MAX_LANES, max(1, len(tokens) // CHECKPOINT_ROWS))
    rows = -(-len(tokens) // lanes)
    places = np.full(rows * lanes, int(np.argmax(table.shares)), np.int32)
    places[: len(tokens)] = table.places(tokens)
    places = places.reshape(rows, lanes)
    bits, room = np.uint64(table.bits), np.uint64(63 - table.bits)
    state = np.full(lanes, LOW)
    written, parts, checkpoints = 0, [], []
    for t in range(rows - 1, -1, -1):  # the decoder goes the other way
        share, start = table.shares[places[t]], table.starts[places[t]]
        full = state >= (share << room)
        if full.any():
            parts.append(state[full].astype("<u4"))
            written += len(parts[-1])
            state = np.where(full, state >> WORD_BITS, state)
        whole = state // share
        state = (whole << bits) + (state - whole * share) + start
        if t % CHECKPOINT_ROWS == 0:
            checkpoints.append((written, state))
    checkpoints.reverse()
    places_in_stream = np.array([written - w for w, _ in checkpoints], "<u4")
    header = HEADER.pack(len(tokens), lanes, len(checkpoints), written, zlib.crc32(tokens.astype("<u4").tobytes()))
    states = np.concatenate([s for _, s in checkpoints]).astype("<u8")
    return b"".join([header, places_in_stream.tobytes(), states.tobytes(), *(p.tobytes() for p in reversed(parts))])


def decode_block(block: bytes, table: Frequencies, first: int = 0, last: int | None = None) -> np.ndarray:
    """Token ids of a block, or of its checkpoints ``first`` to ``last`` only.

    A whole block is compared with its checksum.
    """
    n, lanes, count, n_words, checksum = HEADER.unpack_from(block)
    at = HEADER.size
    places_in_stream = np.frombuffer(block, "<u4", count, at).astype(np.int64)
    at += 4 * count
    states = np.frombuffer(block, "<u8", count * lanes, at).reshape(count, lanes)
    words = np.frombuffer(block, "<u4", n_words, at + 8 * count * lanes).astype(np.uint64)
    last = count if last is None else min(last, count)
    rows = np.full(last - first, CHECKPOINT_ROWS)
    if last == count:
        rows[-1] = -(-n // lanes) - CHECKPOINT_ROWS * (count - 1)
    state, place = states[first:last].copy(), places_in_stream[first:last].copy()
    out = np.zeros((last - first, CHECKPOINT_ROWS, lanes), np.int32)
    mask, bits = np.uint64((1 << table.bits) - 1), np.uint64(table.bits)
    for t in range(int(rows.max())):
        if t == rows[-1]:  # only the last stretch of a block can be shorter
            state, place = state[:-1], place[:-1]
        slot = state & mask
        symbol = table.slots[slot]
        out[: len(state), t] = symbol
        state = table.shares[symbol] * (state >> bits) + slot - table.starts[symbol]
        low = state < LOW
        if low.any():
            order = np.cumsum(low, axis=1)
            state[low] = (state[low] << WORD_BITS) | words[(place[:, None] + order - 1)[low]]
            place = place + order[:, -1]
    begin, end = first * CHECKPOINT_ROWS * lanes, min(n, last * CHECKPOINT_ROWS * lanes)
    tokens = table.ids[out.reshape(-1)[: end - begin]]
    if first == 0 and last == count and zlib.crc32(tokens.astype("<u4").tobytes()) != checksum:
        raise ValueError("a block of token ids does not match its checksum")
    return tokens
