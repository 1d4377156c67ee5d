"""Finds passages of benchmark items in training documents.

The items' word windows form a small hash set that goes to every task. Each
document's words become numbers of the benchmark's vocabulary, a rolling sum
of which is looked up in the set for every window; a hit counts only if its
words agree one by one. A benchmark too large for one such set is searched in
parts, whose hits are united for each text.
"""

from __future__ import annotations

import re
import uuid
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.llm.staging import stage
from caseload.llm.texts import LOWER_ASCII, strings

#: Bytes that no word holds become spaces: all of ASCII but digits and letters.
WORD_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in LOWER_ASCII)


def words_of(text: str | None) -> list[bytes]:
    """The words of a text: runs of digits, letters (A-Z as a-z) and characters beyond ASCII."""
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


@dataclass
class WindowsOfLength:
    """All windows of one length in the order of their sums: where each begins in the items' words, and its item."""

    sums: np.ndarray
    starts: np.ndarray
    items: np.ndarray


class WindowIndex:
    """The windows of a list of (item id, text), looked up in the words of a text."""

    def __init__(self, rows: list[tuple[str | None, str | None]], window_words: int):
        self.vocabulary: dict[bytes, int] = {}
        self.names = [item for item, _ in rows]
        self.factors = np.random.default_rng(7).integers(1, 2**63, window_words, dtype=np.uint64) | np.uint64(1)
        numbers, windows, begin = [], defaultdict(list), 0
        for k, (_, text) in enumerate(rows):
            own = np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(text)], np.int32)
            if len(own):
                length = min(window_words, len(own))
                starts = np.arange(begin, begin + len(own) - length + 1, dtype=np.int64)
                windows[length].append((starts, np.full(len(starts), k, dtype=np.int32)))
                numbers.append(own)
                begin += len(own)
        self.numbers = np.concatenate([np.zeros(0, np.int32), *numbers])
        self.lengths: dict[int, WindowsOfLength] = {}
        for length, found in windows.items():
            starts, items = (np.concatenate(part) for part in zip(*found, strict=True))
            sums = self._sums(self.numbers, starts, length)
            order = np.argsort(sums, kind="stable")
            self.lengths[length] = WindowsOfLength(sums[order], starts[order], items[order])
        self.seen: dict[tuple[int, int, bytes], set[str] | None] = {}

    def _sums(self, numbers: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
        total = np.zeros(len(starts), dtype=np.uint64)
        for i in range(length):
            total += self.factors[i] * numbers[starts + i].astype(np.uint64)
        return total

    def _items_with(self, window: np.ndarray, first: int) -> set[str] | None:
        """The ids of the items that hold a window, among those from `first` on with its sum; None if no item does."""
        key = (len(window), first, window.tobytes())
        if key not in self.seen:
            known = self.lengths[len(window)]
            last = np.searchsorted(known.sums, known.sums[first], "right")
            words = self.numbers[known.starts[first:last, None] + np.arange(len(window))]
            items = known.items[first:last][(words == window).all(axis=1)]
            self.seen[key] = {self.names[i] for i in items} - {None} if len(items) else None
        return self.seen[key]

    def search(self, words: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """Which words lie in an occurrence of a window, and the ids of the items found."""
        hit = np.zeros(len(words) + 1, dtype=np.int64)
        items: set[str] = set()
        get = self.vocabulary.get
        numbers = np.array([get(w, 0) for w in words], dtype=np.int32)
        unknown = np.concatenate([[0], np.cumsum(numbers == 0)])
        for length, known in self.lengths.items():
            if len(words) < length:
                continue
            starts = np.flatnonzero(unknown[length:] == unknown[:-length])  # every word is the benchmark's
            sums = self._sums(numbers, starts, length)
            at = np.searchsorted(known.sums, sums)
            like = known.sums[np.minimum(at, len(known.sums) - 1)] == sums
            for start, first in zip(starts[like].tolist(), at[like].tolist(), strict=True):
                found = self._items_with(numbers[start:start + length], first)
                if found is not None:
                    hit[start] += 1
                    hit[start + length] -= 1
                    items |= found
        return np.cumsum(hit[:-1]) > 0, items


#: The index that this Python worker built last, by its name; the tasks of one search share it.
BUILT: dict[str, WindowIndex] = {}

RESULT = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
                    ("clean_text", pa.string()),
                    ("hits", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])


def without_words(text: str, hits: list[dict[str, int]]) -> str:
    """The text without runs of its words, given as places in their order; all else stays as it is."""
    data = text.encode("utf-8", "surrogatepass")
    words = [m.span() for m in re.finditer(rb"[^\x00-\x20]+", data.translate(WORD_BYTES))]
    kept, at = [], 0
    for run in hits:
        kept.append(data[at:words[run["start"]][0]])
        at = words[run["end"] - 1][1]
    return b"".join([*kept, data[at:]]).decode("utf-8", "replace")


def _searcher(items: list[tuple[str | None, str | None]], window_words: int):
    name = uuid.uuid4().hex

    @F.arrow_udf("struct<n_words:bigint,n_hit:bigint,items:array<string>,clean_text:string,"
                 "hits:array<struct<start:bigint,end:bigint>>>")
    def find(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        if name not in BUILT:
            BUILT.clear()
            BUILT[name] = WindowIndex(items, window_words)
        index = BUILT[name]
        for texts, earlier_hits, earlier_items in batches:
            rows = []
            for k, text in enumerate(strings(texts)):
                words = words_of(text)
                hit, found = index.search(words)
                for run in earlier_hits[k].as_py() or ():
                    hit[run["start"]:run["end"]] = True
                found.update(earlier_items[k].as_py() or ())
                ends = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8))).tolist()
                hits = [{"start": a, "end": b} for a, b in zip(ends[::2], ends[1::2], strict=True)]
                rows.append({"n_words": len(words), "n_hit": int(hit.sum()), "items": sorted(found), "hits": hits,
                             "clean_text": without_words(text, hits) if hits else None})
            index.seen.clear()
            yield pa.array(rows, RESULT)

    return find


def find_items(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", id_col: str = "item_id",
               item_text_col: str = "text", window_words: int = 10, most_bytes: int = 16_000_000) -> DataFrame:
    """The documents with a column `found`, struct(n_words, n_hit, items, clean_text, hits).

    A window is `window_words` consecutive words of an item, or all words of a
    shorter one. n_hit counts words inside an occurrence of any window, hits are
    the runs of such words (start, end), items are the ids found, as sorted
    strings, and clean_text is the text without those runs: null where nothing
    was found, so that the whole text stands. Null texts have no words; items
    without words or without an id name nothing, though windows of the latter
    still count as hits. An older column `found` is replaced.

    Items go to every task in parts of about `most_bytes` of text, or one item.
    """
    text, rows = F.col(text_col), benchmark.select(F.col(id_col).cast("string").alias("id"),
                                                   F.col(item_text_col).alias("text")).distinct()
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-size // most_bytes))
    part = F.pmod(F.xxhash64("id", "text"), F.lit(parts))

    def search(k: int, hits, items):
        return _searcher([tuple(r) for r in rows.where(part == k).collect()], window_words)(text, hits, items)

    no_hits, no_items = F.lit(None).cast("array<struct<start:bigint,end:bigint>>"), F.lit(None).cast("array<string>")
    if parts == 1:
        return docs.withColumn("found", search(0, no_hits, no_items))
    # Equal texts have equal hits, so a digest of the text serves as key. The last part's search unites all.
    key = F.sha2(text, 256)
    found = [stage(docs.select(key.alias("key"), search(k, no_hits, no_items).alias("found"))
                   .where("found.n_hit > 0").select("key", "found.hits", "found.items").dropDuplicates(["key"]), "hits")
             for k in range(parts - 1)]
    earlier = reduce(DataFrame.union, found).groupBy("key").agg(
        F.flatten(F.collect_list("hits")).alias("hits"), F.flatten(F.collect_list("items")).alias("items"))
    row = F.struct(*(F.col(c) for c in docs.columns if c.lower() != "found"))
    joined = docs.select(row.alias("row"), text.alias("text"), key.alias("key")).join(earlier, "key", "left")
    last = _searcher([tuple(r) for r in rows.where(part == parts - 1).collect()], window_words)
    return joined.select("row.*", last("text", "hits", "items").alias("found"))
