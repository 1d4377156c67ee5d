"""Ranked lexical search: the best documents for every query, found exactly with ball trees.

A document is a sparse vector with a whole number per query term, so that the
terms of a query add up to its score. Tasks index their documents a few
thousand at a time in a ball tree: each node knows the centre of its documents
and the radius of the ball around them. No document scores more than the
centre does, plus the radius times the length of the query. As documents
differ most in terms that a query lacks, terms are divided into groups, with a
radius for each: the terms that only one query has, and shares of the others.

Searches open the node with the highest bound first and end when no bound
reaches the last of the best documents so far. Bounds are rounded up, and
leaves count in whole numbers, so that the result is exact.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseload.llm.decontaminate import WORD_BYTES
from caseload.llm.staging import stage
from caseload.llm.texts import chunks, split_words

#: Documents in a leaf of the tree, at most.
LEAF_ROWS = 32
#: Bytes of query text that are searched for together.
QUERY_BYTES = 4_000_000
#: Relative room for the rounding of sums in floating point, far above what it can reach.
ROUNDING = 1e-9


@dataclass
class Queries:
    """The terms of each query, as numbers of a common vocabulary; query i has terms[starts[i]:starts[i + 1]].

    `groups` has the group of every term; the terms of a group are neighbours.
    """

    vocabulary: pa.Array
    groups: np.ndarray
    terms: np.ndarray
    starts: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array) -> Queries:
        words, offsets = split_words(texts, WORD_BYTES)
        coded = words.dictionary_encode()
        row = np.repeat(np.arange(len(texts)), np.diff(offsets))
        width = max(1, len(coded.dictionary))
        row, term = np.divmod(np.unique(row * width + coded.indices.to_numpy()), width)
        owner = np.zeros(len(coded.dictionary), dtype=np.int64)
        owner[term] = row
        common = np.bincount(term, minlength=len(owner)) > 1
        owner[common] = len(texts) + np.arange(common.sum())
        order = np.argsort(owner, kind="stable")
        number = np.argsort(order)
        pairs = np.sort(row * width + number[term])
        return cls(coded.dictionary.take(pa.array(order)), owner[order], pairs % width,
                   np.searchsorted(pairs // width, np.arange(len(texts) + 1)))

    def __len__(self) -> int:
        return len(self.starts) - 1


@dataclass
class Node:
    """Documents start to stop of a tree, their ball's bound for each query, and the two halves of an inner node."""

    start: int
    stop: int
    bounds: np.ndarray
    halves: tuple[Node, Node] | None = None


class BallTree:
    """Sparse vectors (rows of terms and weights) in an order in which every node is a run of rows."""

    def __init__(self, starts: np.ndarray, terms: np.ndarray, weights: np.ndarray, queries: Queries):
        self.starts, self.terms, self.weights, self.queries = starts, terms, weights, queries
        self.order = np.arange(len(starts) - 1)
        # Where the terms of another query or group begin.
        new = np.ones(len(queries.terms), dtype=bool)
        new[1:] = np.diff(queries.groups[queries.terms]) != 0
        new[queries.starts[:-1][np.diff(queries.starts) > 0]] = True
        self.runs = np.flatnonzero(new)
        self.root = self._node(0, len(self.order)) if len(self.order) else None

    def _dots(self, start: int, stop: int, vector: np.ndarray) -> np.ndarray:
        """The products of rows with a dense vector; every row has a term."""
        a, b = self.starts[start], self.starts[stop]
        return np.add.reduceat(self.weights[a:b] * vector[self.terms[a:b]], self.starts[start:stop] - a)

    def _reorder(self, start: int, stop: int, order: np.ndarray) -> None:
        """Put the rows from start to stop in another order."""
        a, b = self.starts[start], self.starts[stop]
        sizes = np.diff(self.starts[start:stop + 1])[order]
        ends = np.cumsum(sizes)
        take = np.arange(b - a) + np.repeat(self.starts[start:stop][order] - a - ends + sizes, sizes)
        self.terms[a:b], self.weights[a:b] = self.terms[a:b][take], self.weights[a:b][take]
        self.starts[start + 1:stop + 1] = a + ends
        self.order[start:stop] = self.order[start:stop][order]

    def _dense(self, row: int) -> np.ndarray:
        vector = np.zeros(len(self.queries.vocabulary))
        own = slice(self.starts[row], self.starts[row + 1])
        vector[self.terms[own]] = self.weights[own]
        return vector

    def _node(self, start: int, stop: int) -> Node:
        a, b = self.starts[start], self.starts[stop]
        weights = self.weights[a:b].astype(np.float64)
        centre = np.bincount(self.terms[a:b], weights, len(self.queries.vocabulary)) / (stop - start)
        squares = np.add.reduceat(weights * weights, self.starts[start:stop] - a)
        node = Node(start, stop, self._bounds(start, stop, weights, centre))
        if stop - start > LEAF_ROWS:
            # Part the rows between the one farthest from the centre and the one farthest from that.
            one = self._dense(start + int(np.argmax(squares - 2 * self._dots(start, stop, centre))))
            other = self._dense(start + int(np.argmax(squares - 2 * self._dots(start, stop, one))))
            side = self._dots(start, stop, other - one)
            middle = (stop - start) // 2
            self._reorder(start, stop, np.argpartition(side, middle))
            node.halves = self._node(start, start + middle), self._node(start + middle, stop)
        return node

    def _bounds(self, start: int, stop: int, weights: np.ndarray, centre: np.ndarray) -> np.ndarray:
        """What no document from start to stop scores above, for every query."""
        a, b = self.starts[start], self.starts[stop]
        terms, groups = self.terms[a:b], self.queries.groups
        # How much farther from the centre a document lies in a group than one without the group's terms.
        begins = np.ones(b - a, dtype=bool)
        begins[1:] = groups[terms[1:]] != groups[terms[:-1]]
        begins[self.starts[start:stop] - a] = True
        begins = np.flatnonzero(begins)
        squares, products = (np.add.reduceat(weights * v, begins) for v in (weights, 2 * centre[terms]))
        radii = np.bincount(groups, centre * centre)
        farther = np.zeros(len(radii))
        np.maximum.at(farther, groups[terms[begins]], squares - products + ROUNDING * (squares + products))
        radii = np.sqrt((radii + farther) * (1 + ROUNDING))

        # Terms that no document of the node has add nothing, so that the query's length need not count them.
        asked = self.queries.terms
        lengths = np.sqrt(np.add.reduceat(centre[asked] > 0, self.runs, dtype=np.float64))
        sums = np.zeros(len(asked) + 1)
        sums[1:] = centre[asked]
        sums[self.runs + 1] += lengths * radii[groups[asked[self.runs]]]
        sums = np.cumsum(sums)
        bounds = sums[self.queries.starts[1:]] - sums[self.queries.starts[:-1]]
        return bounds + ROUNDING * sums[-1] + 1

    def search(self, query: int, best: Best, ids: pa.Array) -> int:
        """Add the query's best documents to `best`, under their ids, and return how many were scored for it."""
        wanted = np.zeros(len(self.queries.vocabulary), dtype=np.int64)
        wanted[self.queries.terms[self.queries.starts[query]:self.queries.starts[query + 1]]] = 1
        heap = [(-self.root.bounds[query], 0, self.root)] if self.root else []
        pushed, scored = 1, 0
        while heap and -heap[0][0] >= best.least:
            _, _, node = heapq.heappop(heap)
            for half in node.halves or ():
                heapq.heappush(heap, (-half.bounds[query], pushed, half))
                pushed += 1
            if node.halves is None:
                scores = self._dots(node.start, node.stop, wanted)
                scored += len(scores)
                good = np.flatnonzero(scores >= best.least)
                if len(good):
                    names = ids.take(pa.array(self.order[node.start + good])).to_pylist()
                    best.add(list(zip(scores[good].tolist(), names, strict=True)))
        return scored


class Best:
    """The `count` best (score, id) of one query: highest score first, then the smallest id, null last."""

    def __init__(self, count: int):
        self.count, self.found = count, []

    @property
    def least(self) -> int:
        """The score from which a document may still be among the best."""
        return self.found[-1][0] if len(self.found) == self.count else 1

    def add(self, found: list[tuple]) -> None:
        self.found += found
        self.found.sort(key=lambda f: (-f[0], f[1] is None, f[1]))
        del self.found[self.count:]


def _term_counts(texts: pa.Array, vocabulary: pa.Array) -> pa.RecordBatch:
    """The length of each text in terms, and how often it has each term of the vocabulary."""
    words, offsets = split_words(texts, WORD_BYTES)
    codes = pc.index_in(words, value_set=vocabulary)
    row = np.repeat(np.arange(len(texts)), np.diff(offsets))[codes.is_valid().to_numpy(zero_copy_only=False)]
    width = max(1, len(vocabulary))
    pairs, counts = np.unique(row * width + codes.drop_null().to_numpy(), return_counts=True)
    ends = pa.array(np.searchsorted(pairs // width, np.arange(len(texts) + 1)).astype(np.int32))
    return pa.record_batch([pa.array(np.diff(offsets)),
                            pa.ListArray.from_arrays(ends, pa.array((pairs % width).astype(np.int32))),
                            pa.ListArray.from_arrays(ends, pa.array(counts.astype(np.int32)))],
                           ["n_terms", "terms", "counts"])


@dataclass
class Weights:
    """How much a term adds to a score: rare terms more, repeats less and less, and less in long documents."""

    of_term: np.ndarray
    n_docs: int
    n_terms: int

    @classmethod
    def of_corpus(cls, n_docs: int, n_terms: int, docs_with: dict[int, int], vocabulary: int) -> Weights:
        weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * docs_with.get(t, 0) + 1))) for t in range(vocabulary)]
        return cls(np.array(weights, dtype=np.int64), n_docs, n_terms)

    def vectors(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The documents' sparse vectors: where each begins, terms and weights."""
        lists = batch.column("terms")
        starts = lists.offsets.to_numpy().astype(np.int64)
        terms, counts = lists.flatten().to_numpy(), batch.column("counts").flatten().to_numpy().astype(np.int64)
        length = 10 + 90 * batch.column("n_terms").to_numpy() * self.n_docs // self.n_terms
        part = 1_000_000_000 * counts // (1000 * counts + 8 * np.repeat(length, np.diff(starts)))
        return starts - starts[0], terms.copy(), self.of_term[terms] * part


def _search_block(texts: DataFrame, block: pa.Table, count: int, kind: str) -> DataFrame:
    """The `count` best documents (query, id, score) for each query of a block; some more, from every task."""
    queries = Queries.of_texts(block.column("text").combine_chunks())
    vocabulary = queries.vocabulary

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (c for batch in batches for c in chunks(batch)):
            found = _term_counts(chunk.column("text"), vocabulary)
            yield pa.record_batch([chunk.column("id"), *found.columns], ["id", *found.schema.names])

    index = stage(texts.mapInArrow(count_terms, f"id {kind}, n_terms bigint, terms array<int>, counts array<int>")
                  .where("n_terms > 0"), "term-counts")
    n_docs, n_terms = index.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    docs_with = dict(index.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = Weights.of_corpus(n_docs, n_terms, docs_with, len(vocabulary))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(count) for _ in range(len(queries))]
        for batch in batches:
            tree = BallTree(*weights.vectors(batch), queries)
            for query, own in enumerate(best):
                tree.search(query, own, batch.column("id"))
            del tree
        for query, own in enumerate(best):
            if own.found:
                scores, ids = zip(*own.found, strict=True)
                yield pa.record_batch([pa.array([query] * len(ids)), pa.array(ids, batch.column("id").type),
                                       pa.array(scores, pa.int64())], ["query", "id", "score"])

    return index.where("size(terms) > 0").mapInArrow(search, f"query bigint, id {kind}, score bigint")


def rank_documents(docs: DataFrame, queries: DataFrame, count: int, query_col: str,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The `count` best documents of each query: its id, rank (from 1), the document's id and score.

    Terms are runs of digits, letters (A-Z as a-z) and characters beyond ASCII.
    Only scores above zero count; equal ones rank by the document's id, null
    last, and repeated documents each take a rank. Null and empty texts have no
    terms: such documents are never found, such queries find nothing. A
    repeated query is answered once. Many queries are searched for in blocks,
    so that what a task holds of them stays small.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    asked = queries.select(F.col(query_col).alias("name"), F.col(text_col).alias("text")).where("text is not null").distinct()
    size = asked.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = 1 + size // QUERY_BYTES
    found = []
    for number in range(blocks):
        block = asked.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == number).toArrow()
        names = docs.sparkSession.createDataFrame(
            pa.table({"query": pa.array(range(len(block)), pa.int64()), "name": block.column("name")}))
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
        best = (_search_block(texts, block, count, kind).withColumn("rank", F.row_number().over(order))
                .where(F.col("rank") <= count))
        found.append(best.join(F.broadcast(names), "query"))
    return reduce(DataFrame.unionAll, found).select(
        F.col("name").alias(query_col), "rank", F.col("id").alias(id_col), "score")
