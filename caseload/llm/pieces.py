"""Encoding and decoding with merge-type SentencePiece vocabularies.

A text becomes symbols, one per character, with spaces written as the space
mark. An agenda holds every adjacent pair of symbols that is a piece of the
vocabulary, best score first and leftmost first among equals; the best pair is
merged and its new neighbours join the agenda, until no pair is left. A
character that is no piece becomes its UTF-8 bytes.

No merge joins two characters that stand side by side in no piece, so a text is
cut there and the parts, which recur, are encoded once per task. Every part
that a task meets for the first time is also encoded by the sentencepiece
library, and a difference stops the job.
"""

from __future__ import annotations

import codecs
import heapq
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from caseload.llm.texts import Remembered, chunks, encode_parts

SPACE = "▁"
#: Parts of texts whose ids a Python worker keeps, which it does for as long as it lives.
REMEMBERED = 50_000


def _one_mark_per_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("piece-bytes", _one_mark_per_byte)


class PieceCodec:
    """Encodes and decodes texts with one model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.library.get_piece_size()
        self.ids: dict[str, int] = {}
        self.scores: dict[str, float] = {}
        self.byte_ids = np.zeros(256, dtype=np.int32)
        surfaces: list[bytes] = []
        for i in range(size):
            piece = self.library.id_to_piece(i)
            if self.library.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                surfaces.append(bytes([int(piece[3:5], 16)]))
            elif self.library.is_unknown(i):
                surfaces.append(" ⁇ ".encode())
            elif self.library.is_control(i):
                surfaces.append(b"")
            else:
                self.ids[piece] = i
                self.scores[piece] = self.library.get_score(i)
                surfaces.append(self._plain(piece))
        self.is_byte = np.isin(np.arange(size), self.byte_ids)
        self.surfaces = pa.array(surfaces, pa.large_binary())
        self.known = Remembered(self._encode_parts, REMEMBERED)
        self.cuts = np.ones((256, 256), dtype=bool)
        self.cuts[:, 0x80:0xC0] = False  # within a character
        for surface in map(self._plain, self.ids):
            self.cuts[list(surface[:-1]), list(surface[1:])] = False

    @staticmethod
    def _plain(piece: str) -> bytes:
        return piece.replace(SPACE, " ").encode()

    def _encode_parts(self, parts: Sequence[bytes]) -> list[bytes]:
        """The ids of each part as 32-bit integers, checked against the library."""
        texts = [part.decode().replace(" ", SPACE) for part in parts]
        line_end = self.library.encode("\n")  # in front of a part it stands for the text before
        encoded = []
        for text, theirs in zip(texts, self.library.encode(["\n" + t for t in texts]), strict=True):
            ids = self._merge(text)
            if ids != theirs[len(line_end):]:
                raise ValueError(f"encoding differs from the library for {text!r}")
            encoded.append(np.array(ids, dtype=np.int32).tobytes())
        return encoded

    def _merge(self, part: str) -> list[int]:
        symbols: list[str] = list(part)
        after = list(range(1, len(symbols) + 1))
        before = list(range(-1, len(symbols) - 1))
        agenda: list[tuple[float, int, int, str]] = []

        def propose(left: int, right: int) -> None:
            if left >= 0 and right < len(symbols):
                score = self.scores.get(pair := symbols[left] + symbols[right])
                if score is not None:
                    heapq.heappush(agenda, (-score, left, right, pair))

        for i in range(len(symbols) - 1):
            propose(i, i + 1)
        while agenda:
            _, left, right, pair = heapq.heappop(agenda)
            if not symbols[left] or not symbols[right] or symbols[left] + symbols[right] != pair:
                continue  # one of the two has been merged since
            symbols[left], symbols[right] = pair, ""
            after[left] = after[right]
            if after[left] < len(symbols):
                before[after[left]] = left
            propose(before[left], left)
            propose(left, after[left])
        ids: list[int] = []
        for symbol in symbols:
            if symbol:
                i = self.ids.get(symbol)
                ids.extend([i] if i is not None else self.byte_ids[list(symbol.encode())].tolist())
        return ids

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; null and empty texts have none."""
        texts = pc.replace_substring(texts.cast(pa.large_string()).fill_null(""), SPACE, " ")
        front = pc.if_else(pc.equal(texts, ""), "", " ").cast(pa.large_string())
        return encode_parts(pc.binary_join_element_wise(front, texts, pa.scalar("", pa.large_string())),
                            self.cuts, self.known)

    def decode(self, ids: pa.ListArray) -> Iterator[str]:
        """The text of each array of ids, without the space that encoding puts in front."""
        ids = ids.fill_null([])
        surfaces = self.surfaces.take(ids.flatten())
        raw = memoryview(surfaces.buffers()[2] or b"")
        places = np.frombuffer(surfaces.buffers()[1], dtype=np.int64)
        ends = np.cumsum([0, *pc.list_value_length(ids).to_pylist()])
        for a, b in pairwise(places[ends].tolist()):
            yield str(raw[a:b], "utf-8", "piece-bytes").removeprefix(" ")


def _ids_of(codec: PieceCodec, texts: pa.Array) -> pa.ListArray:
    encoded = list(codec.encode(texts))
    ends = np.cumsum([0, *map(len, encoded)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([*encoded, np.zeros(0, np.int32)]))


@lru_cache(maxsize=2)
def codec_for(model: bytes) -> PieceCodec:
    """The codec of a model, shared by all tasks that a Python worker runs, with what it remembers."""
    return PieceCodec(model)


def read_model(path: str) -> bytes:
    """The bytes of a vocabulary file (some hundred kilobytes), which travel to the tasks with the code."""
    with open(path, "rb") as file:
        return file.read()


def encode_pieces(text: Column, model: bytes) -> Column:
    """array<int> of piece ids per text; an empty array for null and empty texts."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = codec_for(model)
        for batch in batches:
            found = [_ids_of(codec, chunk.column("text")) for chunk in chunks(pa.record_batch([batch], ["text"]))]
            yield pa.concat_arrays(found) if found else pa.array([], pa.list_(pa.int32()))

    return encode(text)


def decode_pieces(ids: Column, model: bytes) -> Column:
    """The text of each array of piece ids; an empty string for null and empty arrays."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = codec_for(model)
        for batch in batches:
            yield pa.array(list(codec.decode(batch)), pa.string())

    return decode(ids)


def round_trip(text: Column, model: bytes) -> Column:
    """struct(ids, decoded) per text: its piece ids and the text decoded from them, as in the two functions above.

    One Python worker does both for a few megabytes of text at a time, so that
    a task holds the vocabulary once.
    """

    @F.arrow_udf("struct<ids:array<int>,decoded:string>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = codec_for(model)
        for batch in batches:
            found = []
            for chunk in chunks(pa.record_batch([batch], ["text"])):
                ids = _ids_of(codec, chunk.column("text"))
                decoded = pa.array(list(codec.decode(ids)), pa.string())
                found.append(pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"]))
            yield pa.concat_arrays(found) if found else pa.array([], pa.struct(
                [("ids", pa.list_(pa.int32())), ("decoded", pa.string())]))

    return both(text)
