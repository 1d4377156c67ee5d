"""Static range asymmetric numeral system over whole numbers, in numpy.

One table of frequencies serves all blocks. Within a block, number i belongs
to lane i modulo the count of lanes; every lane has a state of its own, and
one step treats all lanes at once. Lanes put their surplus 32-bit words into
one stream. Checkpoints hold all states and the place in the stream, so
decoding can begin at any of them, and parts of a block can be decoded apart.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: States stay from 2^31 up to 2^63, and words are of 32 bits.
LOWEST = np.uint64(1 << 31)
WORD = np.uint64(32)
MOST_LANES = 4096
#: Steps from one checkpoint to the next, and the least steps that a lane should take.
STEPS = 256


class FrequencyTable:
    """Whole-number frequencies with the sum 2^bits; every symbol that occurs has at least one."""

    def __init__(self, counts: np.ndarray, bits: int = 20):
        counts = np.asarray(counts, dtype=np.float64)
        used = counts > 0
        if used.sum() > 1 << bits:
            raise ValueError("more symbols than the table has room for")
        scaled = np.zeros(len(counts), dtype=np.int64)
        room = (1 << bits) - int(used.sum())
        if used.any():
            scaled[used] = 1 + np.floor(counts[used] / counts[used].sum() * room).astype(np.int64)
            scaled[int(np.argmax(counts))] += (1 << bits) - int(scaled.sum())
        self.bits = np.uint64(bits)
        self.frequency = scaled.astype(np.uint64)
        self.start = np.concatenate([[0], np.cumsum(scaled)[:-1]]).astype(np.uint64)
        self.symbol = np.repeat(np.arange(len(counts), dtype=np.uint32), scaled)


@dataclass
class Block:
    """One coded block: how many numbers, how many lanes, the stream and the checkpoints."""

    count: int
    lanes: int
    stream: bytes
    checkpoints: bytes  # per checkpoint the place in the stream, then the state of every lane


def encode(numbers: np.ndarray, table: FrequencyTable) -> Block:
    """Code the numbers; each must have a frequency in the table."""
    count = len(numbers)
    lanes = int(np.clip(count // STEPS, 1, MOST_LANES))
    steps = -(-count // lanes)
    states = np.full(lanes, LOWEST, dtype=np.uint64)
    frequency, start = table.frequency[numbers], table.start[numbers]
    if count and not frequency.all():
        raise ValueError("a number has no frequency in the table")
    most = frequency << (np.uint64(63) - table.bits)
    written: list[np.ndarray] = []
    marks: list[tuple[int, np.ndarray]] = []
    length = 0
    for step in range(steps - 1, -1, -1):  # backwards, as decoding takes last what went in first
        part = slice(step * lanes, min(count, (step + 1) * lanes))
        f = frequency[part]
        state = states[:len(f)]
        full = state >= most[part]
        if full.any():
            written.append(state[full].astype(np.uint32))
            length += len(written[-1])
            state = np.where(full, state >> WORD, state)
        whole, rest = np.divmod(state, f)
        states[:len(f)] = (whole << table.bits) + rest + start[part]
        if step % STEPS == 0:
            marks.append((length, states.copy()))
    points = [np.concatenate([np.array([length - place], dtype=np.uint64), held]) for place, held in reversed(marks)]
    return Block(count, lanes, b"".join(w.astype("<u4").tobytes() for w in reversed(written)),
                 b"".join(p.astype("<u8").tobytes() for p in points))


def decode(block: Block, table: FrequencyTable, checkpoint: int = 0, checkpoints: int | None = None) -> np.ndarray:
    """The block's numbers, or those of some checkpoints from a given one on."""
    points = np.frombuffer(block.checkpoints, dtype="<u8").reshape(-1, block.lanes + 1)
    stream = np.frombuffer(block.stream, dtype="<u4")
    first = checkpoint * STEPS * block.lanes
    last = block.count if checkpoints is None else min(block.count, first + checkpoints * STEPS * block.lanes)
    numbers = np.empty(max(0, last - first), dtype=np.uint32)
    if not len(numbers):
        return numbers
    place, states = int(points[checkpoint, 0]), points[checkpoint, 1:].astype(np.uint64)
    mask = (np.uint64(1) << table.bits) - np.uint64(1)
    for begin in range(0, len(numbers), block.lanes):
        state = states[:len(numbers) - begin]
        slot = state & mask
        symbol = table.symbol[slot]
        numbers[begin:begin + len(symbol)] = symbol
        state = table.frequency[symbol] * (state >> table.bits) + slot - table.start[symbol]
        low = np.flatnonzero(state < LOWEST)
        state[low] = (state[low] << WORD) | stream[place:place + len(low)]
        place += len(low)
        states[:len(state)] = state
    return numbers
