"""Small helpers for code that reads Arrow batches of texts inside a task."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LOWER_ASCII = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")

#: Rows turned into Python strings at a time, so that a batch never exists twice in full.
ROWS_AT_ONCE = 256
#: Bytes of text that are cut into parts at a time; a longer text is cut whole.
BYTES_AT_ONCE = 4_000_000
#: New keys whose values are computed together.
KEYS_AT_ONCE = 5_000


def strings(column: pa.Array) -> Iterator[str | None]:
    """The values of a string array, a few hundred at a time in Python's memory.

    What earlier batches took goes back to the system first: workers live long, and their batches vary in size.
    """
    pa.default_memory_pool().release_unused()
    for start in range(0, len(column), ROWS_AT_ONCE):
        yield from column.slice(start, ROWS_AT_ONCE).to_pylist()


def chunks(batch: pa.RecordBatch, text: str = "text") -> Iterator[pa.RecordBatch]:
    """Slices of a batch with some megabytes of text each, at least one row."""
    sizes = np.cumsum(pc.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(batch):
        before = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, before + BYTES_AT_ONCE, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def split_words(texts: pa.Array, replace: bytes | None = None) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, divided by ASCII white space, and where each text's words begin and end.

    `replace` first maps every byte to another, as in bytes.translate; it must
    leave those of characters beyond ASCII alone. Null texts have no words.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if replace is not None and len(texts):
        _, offsets, data = texts.buffers()
        data = np.frombuffer(replace, dtype=np.uint8)[np.frombuffer(data or b"", dtype=np.uint8)]
        texts = pa.Array.from_buffers(texts.type, len(texts), [None, offsets, pa.py_buffer(data)], offset=texts.offset)
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    full = pc.not_equal(pc.binary_length(words), 0)
    ends = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False))])
    offsets = lists.offsets.to_numpy()
    return words.filter(full), ends[offsets - offsets[0]]


class Remembered:
    """Computes values for lists of keys and keeps between one and two times `limit` of those used last."""

    def __init__(self, compute: Callable[[Sequence], list], limit: int = 200_000):
        self.compute, self.limit = compute, limit
        self.younger: dict = {}
        self.older: dict = {}

    def values(self, keys: list) -> list:
        """The value of every key; missing ones are computed some thousands at a time."""
        missing = [k for k in keys if k not in self.younger]
        new = [k for k in missing if k not in self.older]
        self.younger.update((k, self.older[k]) for k in missing if k in self.older)
        for some in batched(new, KEYS_AT_ONCE):
            self.younger.update(zip(some, self.compute(some), strict=True))
        found = [self.younger[k] for k in keys]
        if len(self.younger) > self.limit:
            self.older, self.younger = self.younger, {}
        return found


def encode_parts(texts: pa.Array, cuts: np.ndarray, known: Remembered) -> Iterator[np.ndarray]:
    """The token ids of each text, put together from those of its parts; null and empty texts have none.

    `cuts[a, b]` tells that no token spans bytes a and b when they are
    neighbours: texts are cut there. Each distinct part is looked up once for
    some megabytes of text, in `known`, which maps the bytes of a part to
    those of its 32-bit ids.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    stops = np.searchsorted(offsets, np.arange(offsets[0] + BYTES_AT_ONCE, offsets[-1], BYTES_AT_ONCE))
    for first, last in pairwise(np.unique([0, *stops, len(texts)])):
        rows = offsets[first:last + 1] - offsets[first]
        data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[offsets[first]:offsets[last]]
        begins = np.ones(len(data) + 1, dtype=bool)
        begins[1:-1] = cuts.ravel()[data[:-1].astype(np.uint16) << 8 | data[1:]]
        begins[rows] = True
        places = np.flatnonzero(begins).astype(np.int32)
        parts = pa.Array.from_buffers(pa.binary(), len(places) - 1, [None, pa.py_buffer(places), pa.py_buffer(data)])
        parts = parts.dictionary_encode()
        values = known.values(parts.dictionary.to_pylist())
        ends = np.cumsum([0, *map(len, values)]) // 4
        ids = pa.ListArray.from_arrays(ends.astype(np.int32), np.frombuffer(b"".join(values), dtype=np.int32))
        found = ids.take(parts.indices)
        tokens = found.values.to_numpy()
        for a, b in pairwise(found.offsets.to_numpy()[np.searchsorted(places, rows)].tolist()):
            yield tokens[a:b]
