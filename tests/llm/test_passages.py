import hashlib
import random
import re

import pytest

from caseload.llm import passages, queries

SCHEMA = "doc_id bigint, text string, id string, alone string"


def without_repeats(rows, length=13):
    """The kept words and the number of all words of each row, by a table of all windows."""
    texts = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text, *_ in rows]
    least = {}
    for (doc_id, *_), words in zip(rows, texts, strict=True):
        for i in range(len(words) - length + 1 if doc_id is not None else 0):
            key = tuple(words[i:i + length])
            least[key] = min(least.get(key, doc_id), doc_id)
    for (doc_id, *_), words in zip(rows, texts, strict=True):
        gone = set()
        for i in range(len(words) - length + 1 if doc_id is not None else 0):
            if least[tuple(words[i:i + length])] < doc_id:
                gone.update(range(i, i + length))
        yield doc_id, [w for i, w in enumerate(words) if i not in gone], len(words)


def documents():
    """Documents that share passages, whole texts and ends, in shuffled order, beside odd ones."""
    draw = random.Random(3)
    words = [a + b for a in ("ba", "ké", "lo", "Mi", "nu,") for b in ("ta", "so", "ni", "de", "fu")]
    shared = [draw.choices(words, k=n) for n in (12, 13, 14, 20, 60, 200)]
    rows = []
    for i in range(150):
        parts = [draw.choices(words, k=draw.randrange(40)) for _ in range(3)]
        parts[1:1] = [draw.choice(shared)[draw.randrange(4):]] * (i % 4 > 0)
        rows.append((i, draw.choice([" ", "\n", " \x0b\t"]).join(w for p in parts for w in p)))
    rows += [(200 + i, rows[7][1]) for i in range(30)] + [(3, rows[90][1]), (3, rows[3][1]), (3, rows[3][1])]
    rows += [(300, None), (301, ""), (302, " \n "), (303, "same " * 40), (304, "same " * 13), (305, "same " * 12),
             (None, rows[7][1]), (None, None), (306, "a b " * 20), (307, " " + rows[90][1] + " ")]
    draw.shuffle(rows)
    return [(*row, "x", "y") for row in rows]


def test_repeats_equal_those_of_a_table_of_all_windows(spark, tmp_path):
    rows = documents()
    spark.createDataFrame(rows, SCHEMA).repartition(6).write.parquet(str(tmp_path / "documents.parquet"))
    want = [(i, n, n - len(kept), hashlib.sha256(" ".join(kept).encode()).hexdigest())
            for i, kept, n in without_repeats(rows)]
    found = queries.document_repeats(spark, str(tmp_path))
    assert found.columns == ["doc_id", "n_words", "n_removed", "kept_sha256"]
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, want))
    assert sum(r[2] > 0 for r in want) > 60


@pytest.mark.parametrize("length", [1, 3, 6])
def test_stretches_for_other_lengths(spark, length):
    rows = documents()[:60]
    found = passages.remove_repeats(spark.createDataFrame(rows, SCHEMA), length).collect()
    want = sorted(repr((i, " ".join(kept))) for i, kept, _ in without_repeats(rows, length))
    assert sorted(repr((r.doc_id, r.clean_text)) for r in found) == want
    texts = {}
    for row in found:
        assert all(r.end - r.start >= length for r in row.repeats)
        assert all(a.end < b.start for a, b in zip(row.repeats, row.repeats[1:], strict=False))
        texts[row.doc_id] = row


def test_very_long_texts_and_an_empty_table(spark):
    draw = random.Random(4)
    long = " ".join(str(draw.randrange(10**6)) for _ in range(700_000))
    docs = spark.createDataFrame([(1, long), (2, "new start " + long), (3, "short")], "doc_id int, text string")
    found = {r.doc_id: r for r in passages.remove_repeats(docs, 13).collect()}
    assert found[1].repeats == [] and found[1].clean_text == long
    assert found[2].clean_text == "new start" and [tuple(r) for r in found[2].repeats] == [(2, 700_002)]
    assert passages.remove_repeats(docs.limit(0), 13).count() == 0
