"""Token files: documents as token ids, entropy-coded in blocks, in the order of their ids.

A token file is a folder with two Parquet tables. `frequencies` holds the one
table of token counts that all blocks share. `blocks` holds whole documents,
in order: their ids and lengths, the coded stream with its checkpoints, and a
checksum of the tokens. Blocks are independent, so any number of tasks can
read a file, and a task that is lost is read again alone.
"""

from __future__ import annotations

import os
import re
import string
import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from caseload.llm.range_coder import Block, FrequencyTable, decode, encode
from caseload.llm.staging import stage
from caseload.llm.texts import Remembered, encode_parts

#: A block ends with the document that takes it past this many tokens.
BLOCK_TOKENS = 1 << 20
LETTERS, DIGITS, SPACES = map(list, (string.ascii_letters.encode(), string.digits.encode(), b" \t\n\r"))
SIGNS = list(string.punctuation.encode())

PLACE = "shard int, block int, first bigint, doc_ids array<bigint>, lengths array<bigint>"
BLOCKS = f"{PLACE}, n_tokens bigint, lanes int, stream binary, checkpoints binary, checksum bigint"


class WordTokenizer:
    """A tokenizers-library vocabulary of words, single digits and runs of signs; remembers recurring parts."""

    def __init__(self, vocabulary: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.library = Tokenizer.from_buffer(vocabulary)
        self.special = [token.content for token in self.library.get_added_tokens_decoder().values()]
        self.known = Remembered(self._encode_parts)
        self.cuts = np.zeros((256, 256), dtype=bool)
        self.cuts[:, SPACES] = True
        ascii_text = LETTERS + DIGITS + SIGNS
        for before, after in ((DIGITS, ascii_text), (ascii_text, DIGITS), (LETTERS, SIGNS), (SIGNS, LETTERS)):
            self.cuts[np.ix_(before, after)] = True
        self.cuts[ord("'"), LETTERS] = False  # endings such as 's are tokens

    def _encode_parts(self, parts: Sequence[bytes]) -> list[bytes]:
        found = self.library.encode_batch_fast([part.decode() for part in parts], add_special_tokens=False)
        return [np.array(f.ids, dtype=np.int32).tobytes() for f in found]

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; those with special tokens go to the library whole."""
        texts = texts.fill_null("")
        whole = pc.match_substring_regex(texts, "|".join(map(re.escape, self.special)) or "$^")
        for k, ids in enumerate(encode_parts(pc.if_else(whole, "", texts), self.cuts, self.known)):
            if whole[k].as_py():
                ids = np.frombuffer(self._encode_parts([texts[k].as_py().encode()])[0], np.int32)
            yield ids


@lru_cache(maxsize=2)
def _tokenizer_for(vocabulary: bytes) -> WordTokenizer:
    """The tokenizer of a vocabulary, shared by all tasks that a Python worker runs, with what it remembers."""
    return WordTokenizer(vocabulary)


def _gather(docs: DataFrame, vocabulary: bytes, end_id: int) -> DataFrame:
    """The sorted (id, text) rows of each task as blocks of plain tokens."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer_for(vocabulary)
        shard, number, first, held = TaskContext.get().partitionId(), 0, 0, 0
        ids: list[int | None] = []
        tokens: list[np.ndarray] = []

        def block() -> pa.RecordBatch:
            values = [[shard], [number], [first], [ids], [[len(t) for t in tokens]],
                      [np.concatenate(tokens).astype("<u4").tobytes()]]
            types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types, strict=True)],
                                              ["shard", "block", "first", "doc_ids", "lengths", "tokens"])

        for batch in batches:
            for doc_id, encoded in zip(batch.column(0).to_pylist(), tokenizer.encode(batch.column(1)), strict=True):
                ids.append(doc_id)
                tokens.append(np.append(encoded, np.int32(end_id)))
                held += len(tokens[-1])
                if held >= BLOCK_TOKENS:
                    yield block()
                    number, first, held, ids, tokens = number + 1, first + held, 0, [], []
        if tokens:
            yield block()

    return docs.mapInArrow(gather, f"{PLACE}, tokens binary")


def _count(blocks: DataFrame) -> DataFrame:
    """(token, count) over all blocks; each task sends one row per token it met."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for tokens in batch.column(0):
                some = np.bincount(np.frombuffer(tokens.as_py(), dtype="<u4"), minlength=len(total))
                some[:len(total)] += total
                total = some
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())],
                                         ["token", "count"])

    return (blocks.select("tokens").mapInArrow(count, "token bigint, count bigint")
            .groupBy("token").agg(F.sum("count").alias("count")))


def _table(frequencies: DataFrame) -> FrequencyTable:
    """The coder's table from (token, count) rows, of which there are no more than the vocabulary has tokens."""
    rows = frequencies.toPandas()
    counts = np.zeros(int(rows["token"].max()) + 1 if len(rows) else 1, dtype=np.int64)
    counts[rows["token"]] = rows["count"]
    return FrequencyTable(counts)


def write_token_file(docs: DataFrame, path: str, vocabulary: bytes, end_id: int,
                     id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the documents' tokens to a new folder, in ascending order of ids.

    Every document ends with `end_id`; null and empty texts are that id alone.
    Null ids come first, and rows with equal ids stand side by side.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    plain = stage(_gather(ordered, vocabulary, end_id), "plain-tokens", "zstd")
    _count(plain).coalesce(1).write.parquet(f"{path}/frequencies")
    table = _table(docs.sparkSession.read.parquet(f"{path}/frequencies"))

    @F.arrow_udf("struct<n_tokens:bigint,lanes:int,stream:binary,checkpoints:binary,checksum:bigint>")
    def code(blocks: pa.Array) -> pa.Array:
        rows = []
        for raw in blocks:
            raw = raw.as_py()
            coded = encode(np.frombuffer(raw, dtype="<u4"), table)
            rows.append({"n_tokens": coded.count, "lanes": coded.lanes, "stream": coded.stream,
                         "checkpoints": coded.checkpoints, "checksum": zlib.crc32(raw)})
        return pa.array(rows, pa.struct([("n_tokens", pa.int64()), ("lanes", pa.int32()), ("stream", pa.binary()),
                                         ("checkpoints", pa.binary()), ("checksum", pa.int64())]))

    (plain.withColumn("coded", code("tokens")).select("shard", "block", "first", "doc_ids", "lengths", "coded.*")
     .write.parquet(f"{path}/blocks"))


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: doc_id, start, n_tokens and ids, as little-endian unsigned 32-bit integers.

    `start` is the number of tokens of all documents before it in the file. A
    block whose tokens do not match its checksum stops the job.
    """
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    table = _table(spark.read.parquet(f"{path}/frequencies"))
    # The shards' first tokens follow from their sizes: one row per task that wrote the file.
    begins, total = {}, 0
    for shard, size in blocks.groupBy("shard").agg(F.sum("n_tokens")).orderBy("shard").collect():
        begins[shard], total = total, total + size

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                tokens = decode(Block(row["n_tokens"], row["lanes"], row["stream"], row["checkpoints"]), table)
                raw = tokens.astype("<u4").tobytes()
                if zlib.crc32(raw) != row["checksum"]:
                    raise ValueError(f"block {row['block']} of shard {row['shard']} does not match its checksum")
                ends = np.cumsum([0, *row["lengths"]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()),
                     pa.array(begins[row["shard"]] + row["first"] + ends[:-1], pa.int64()),
                     pa.array(row["lengths"], pa.int64()),
                     pa.array([raw[4 * a:4 * b] for a, b in zip(ends, ends[1:], strict=False)], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    return blocks.mapInArrow(documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
