"""Removes passages that an earlier document already has, word for word.

Seeds come first: of the short word sequences in every window of words, the
one with the smallest hash is the window's anchor. Equal windows have equal
anchors, and neighbouring windows mostly share theirs, so that anchors are few.
Documents meet on these, grouped by anchor. Most anchors belong to a single
document, which settles all windows around them.

A shared anchor is then extended to both sides. First the whole run of windows
that have it is compared: most copies agree in all of it. What is left are the
runs that a document is the first to have, and these are compared window by
window, as far as an earlier document has the same words. Windows that match
overlap and join up to maximal repeats, none shorter than a window.

Groups only ever keep the smallest id, and what is settled travels back to
the one document that it concerns. A passage in a third of all documents so
costs no more than any other: its copies shrink before they are shuffled, and
no pairs of documents arise.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.llm.texts import chunks, split_words

SEED_WORDS = 5
#: Odd factors for the hashes of word sequences, other ones for anchors than for whole windows.
FACTORS = np.random.default_rng(11).integers(1, 2**63, (2, 1_000), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(values: np.ndarray) -> np.ndarray:
    for factor in (0xff51afd7ed558ccd, 0xc4ceb9fe1a85ec53):
        values = (values ^ (values >> np.uint64(33))) * np.uint64(factor)
    return values ^ (values >> np.uint64(33))


def _sequence_hashes(words: np.ndarray, length: int, factors: np.ndarray) -> np.ndarray:
    """A hash of every `length` consecutive words, from the words' own hashes."""
    count = max(0, len(words) - length + 1)
    total = np.zeros(count, dtype=np.uint64)
    for i in range(length):
        total += words[i:i + count] * factors[i]
    return _mix(total)


class Windows:
    """All windows of some texts: the text `row`, first word `start`, `hash` and `run` of each.

    Neighbouring windows with the same anchor form a run; runs have a row, an
    anchor and a hash of all their windows.
    """

    def __init__(self, texts: pa.Array, length: int):
        self.words, self.offsets = split_words(texts)
        coded = self.words.dictionary_encode()
        hashes = hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False)
        words = hashes[coded.indices.to_numpy()] if len(coded) else np.zeros(0, dtype=np.uint64)
        seed = min(SEED_WORDS, length)
        anchors = _sequence_hashes(words, seed, FACTORS[0])
        count = max(0, len(words) - length + 1)
        smallest = anchors[:count].copy()
        for i in range(1, length - seed + 1):
            np.minimum(smallest, anchors[i:i + count], out=smallest)
        row = np.repeat(np.arange(len(texts)), np.diff(self.offsets))
        self.start = np.flatnonzero(row[:count] == row[length - 1:])
        self.row, anchors = row[self.start], smallest[self.start]
        hashes = _sequence_hashes(words, length, FACTORS[1])[self.start]
        self.hash = hashes.view(np.int64)

        new = np.ones(len(self.row), dtype=bool)
        new[1:] = (anchors[1:] != anchors[:-1]) | (self.row[1:] != self.row[:-1])
        begins = np.flatnonzero(new)
        self.run = np.cumsum(new) - 1
        place = (np.arange(len(new)) - begins[self.run]).astype(np.uint64)
        self.run_row, self.run_anchor = self.row[begins], anchors[begins].view(np.int64)
        runs = np.add.reduceat(_mix(hashes + place * FACTORS[0, 0]), begins) if len(new) else hashes
        self.run_hash = runs.view(np.int64)

    def shared_runs(self, alone: pa.Array) -> np.ndarray:
        """Whether more than one document has each run's anchor, given the lists of the other anchors."""
        return ~np.isin(self.run_anchor, alone.flatten().to_numpy())


def _listed(rows: np.ndarray, values: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Whether each value is in the list of its row; rows ascend."""
    found = np.zeros(len(values), dtype=bool)
    for row, (a, b) in enumerate(pairwise(np.searchsorted(rows, np.arange(len(lists) + 1)).tolist())):
        own = lists[row].values if a < b else None
        if own is not None:
            found[a:b] = np.isin(values[a:b], own.to_numpy())
    return found


def _windows_of_first_runs(found: Windows, chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Whether the run of each window is shared, and whether this document is also the first to have that run."""
    shared = found.shared_runs(chunk.column("alone"))
    first = np.zeros(len(shared), dtype=bool)
    first[shared] = _listed(found.run_row[shared], found.run_hash[shared], chunk.column("runs"))
    return shared[found.run], first[found.run]


def remove_repeats(docs: DataFrame, window_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, n_words, repeats (start, end) and clean_text.

    Words are divided by ASCII white space and compared as they are. Every
    word goes that lies in `window_words` consecutive words which also occur in
    a document with a smaller id; clean_text holds the others, joined by one
    space. `repeats` lists the maximal stretches removed, as places of words
    from 0, end exclusive. All documents are judged as they came, not by what
    is left of others. Rows with equal ids never shorten each other. A row
    without an id stays whole and shortens no other; null and empty texts have
    no words.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    # All joins below read the texts from one shuffle; a column that kept its name would part their plans.
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("content"))
    named = texts.where("id is not null")

    def each_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Windows]]:
        for chunk in (c for batch in batches for c in chunks(batch, "content")):
            yield chunk, Windows(chunk.column("content"), window_words)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, found in each_chunk(batches):
            yield pa.record_batch([chunk.column("id").take(pa.array(found.run_row)), pa.array(found.run_anchor)],
                                  ["id", "anchor"])

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, found in each_chunk(batches):
            shared = found.shared_runs(chunk.column("alone"))
            yield pa.record_batch([chunk.column("id").take(pa.array(found.run_row[shared])),
                                   pa.array(found.run_anchor[shared]), pa.array(found.run_hash[shared])],
                                  ["id", "anchor", "hash"])

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, found in each_chunk(batches):
            _, first = _windows_of_first_runs(found, chunk)
            yield pa.record_batch([chunk.column("id").take(pa.array(found.row[first])),
                                   pa.array(found.run_anchor[found.run[first]]), pa.array(found.hash[first])],
                                  ["id", "anchor", "hash"])

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, found in each_chunk(batches):
            repeated, first = _windows_of_first_runs(found, chunk)
            repeated[first] = ~_listed(found.row[first], found.hash[first], chunk.column("windows"))
            repeated &= chunk.column("id").is_valid().to_numpy(zero_copy_only=False)[found.row]
            edges = np.zeros(len(found.words) + 1, dtype=np.int64)
            edges[found.start[repeated]] += 1
            edges[found.start[repeated] + window_words] -= 1
            yield _clean_rows(chunk.column("id"), found, np.cumsum(edges[:-1]) > 0)

    def first_holders(found: DataFrame, name: str) -> DataFrame:
        """For each id, the hashes that no smaller id has."""
        return (found.groupBy("anchor", "hash").agg(F.min("id").alias("id"))
                .groupBy("id").agg(F.collect_list("hash").alias(name)))

    seeds = named.mapInArrow(anchors, f"id {kind}, anchor bigint")
    alone = (seeds.groupBy("anchor").agg(F.min("id").alias("id"), F.max("id").alias("last")).where("id = last")
             .groupBy("id").agg(F.collect_list("anchor").alias("alone")))
    judged = named.join(alone, "id", "left")
    for step, name in ((runs, "runs"), (windows, "windows")):
        hashes = judged.mapInArrow(step, f"id {kind}, anchor bigint, hash bigint")
        judged = judged.join(first_holders(hashes, name), "id", "left")
    none = F.lit(None).cast("array<bigint>")
    judged = judged.unionByName(texts.where("id is null").withColumns({"alone": none, "runs": none, "windows": none}))
    return judged.mapInArrow(cleaned, f"id {kind}, n_words bigint, repeats array<struct<start:bigint,end:bigint>>, "
                                      "clean_text string").withColumnRenamed("id", id_col)


def _clean_rows(ids: pa.Array, found: Windows, gone: np.ndarray) -> pa.RecordBatch:
    """The result rows of some texts, given which of their words go."""
    kept = np.concatenate([[0], np.cumsum(~gone)])[found.offsets].astype(np.int32)
    words = found.words.cast(pa.string()).filter(pa.array(~gone))
    texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(kept), words), " ")
    begins = np.zeros(len(gone) + 1, dtype=bool)
    begins[found.offsets] = True
    edge = np.ones(len(gone), dtype=bool)
    edge[1:] = gone[1:] != gone[:-1]
    stretch = np.flatnonzero((edge | begins[:-1]) & gone)
    stops = np.flatnonzero(np.append(edge | begins[:-1], True))
    end = stops[np.searchsorted(stops, stretch, "right")]
    of_row = np.searchsorted(stretch, found.offsets).astype(np.int32)
    base = np.repeat(found.offsets[:-1], np.diff(of_row))
    repeats = pa.ListArray.from_arrays(pa.array(of_row), pa.StructArray.from_arrays(
        [pa.array(stretch - base), pa.array(end - base)], ["start", "end"]))
    return pa.record_batch([ids, pa.array(np.diff(found.offsets)), repeats, texts],
                           ["id", "n_words", "repeats", "clean_text"])
