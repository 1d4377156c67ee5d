import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from caseload.llm import ball_search, queries

SCHEMA = "doc_id bigint, text string, id string, score string"


def terms_of(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def ranking(docs, items, count=10):
    """The best documents of every item, by scoring all documents."""
    counts = [(i, Counter(terms_of(text))) for i, text, *_ in docs]
    counts = [(i, c) for i, c in counts if c]
    total, df = sum(c.total() for _, c in counts), Counter(t for _, c in counts for t in c)
    for item, text in dict.fromkeys(items):
        found = []
        for i, c in counts:
            m = 100 - 90 + (90 * c.total() * len(counts)) // total
            score = sum(math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * df[t] + 1)))
                        * ((1000000000 * c[t]) // (1000 * c[t] + 8 * m)) for t in set(terms_of(text)) if t in c)
            found += [(i, score)] * (score > 0)
        found.sort(key=lambda f: (-f[1], f[0] is None, f[0]))
        yield from ((item, rank, *f) for rank, f in enumerate(found[:count], 1))


def corpus():
    draw = random.Random(8)
    words = [f"{a}{b}" for a in ("ba", "ké", "lo", "Mi", "7u") for b in range(30)]
    docs = [(i, " ".join(draw.choices(words[i % 5 * 20:], k=draw.choice([1, 5, 30, 80]))) + "!", "x", "y") for i in range(400)]
    docs += [(1000 + i, docs[i % 9][1], "x", "y") for i in range(60)]
    docs += [(2000, None, "x", "y"), (2001, "", "x", "y"), (2002, "-- ?", "x", "y"), docs[4], (None, docs[4][1], "x", "y")]
    items = [(i, " ".join(draw.choices(words, k=draw.choice([1, 3, 12, 40])))) for i in range(30)]
    items += [items[3], (3, "ba1 KÉ2"), (None, "lo4 lo4, LO4"), (50, None), (51, ""), (52, "unknown"), (53, docs[4][1])]
    draw.shuffle(docs)
    return docs, items


def write(spark, folder, docs, items):
    spark.createDataFrame(docs, SCHEMA).repartition(5).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_search_equals_scoring_all_documents(spark, tmp_path, monkeypatch):
    docs, items = corpus()
    write(spark, tmp_path, docs, items)
    want = sorted(map(repr, ranking(docs, items)))
    found = queries.benchmark_search(spark, str(tmp_path))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(repr, map(tuple, found.collect()))) == want
    # The same in several blocks of queries.
    monkeypatch.setattr(ball_search, "QUERY_BYTES", 1_000)
    assert sorted(map(repr, map(tuple, queries.benchmark_search(spark, str(tmp_path)).collect()))) == want


def test_empty_tables_and_very_long_texts(spark):
    docs = spark.createDataFrame([(1, "a b " * 400_000), (2, "a c")], "doc_id int, text string")
    items = spark.createDataFrame([("q", "b"), ("r", "c " * 300_000)], "name string, text string")
    found = ball_search.rank_documents(docs, items, 10, "name")
    assert sorted((r.name, r.rank, r.doc_id) for r in found.collect()) == [("q", 1, 1), ("r", 1, 2)]
    assert ball_search.rank_documents(docs.limit(0), items, 10, "name").count() == 0
    assert ball_search.rank_documents(docs, items.limit(0), 10, "name").count() == 0


def test_bounds_hold_and_spare_most_documents():
    draw = np.random.default_rng(5)
    queries = ball_search.Queries.of_texts(pa.array([" ".join(f"t{k}" for k in range(g * 9, g * 9 + 9)) for g in range(20)]))
    rows = [np.sort(draw.choice(np.arange(g * 9, g * 9 + 9), 6, replace=False)) for g in draw.integers(0, 20, 3_000)]
    starts, terms = np.arange(0, 6 * len(rows) + 1, 6), np.concatenate(rows)
    weights = draw.integers(10**9, 10**10, len(terms))
    tree = ball_search.BallTree(starts.copy(), terms.copy(), weights.copy(), queries)
    scored = 0
    for query in range(len(queries)):
        scores = np.add.reduceat(np.where(terms // 9 == query, weights, 0), starts[:-1])
        nodes = [tree.root]
        while nodes:
            node = nodes.pop()
            assert scores[tree.order[node.start:node.stop]].max() <= node.bounds[query]
            nodes += node.halves or ()
        best = ball_search.Best(10)
        scored += tree.search(query, best, pa.array(range(len(rows))))
        assert [s for s, _ in best.found] == np.sort(scores)[:-11:-1].tolist()
    assert scored < len(queries) * len(rows) / 4
