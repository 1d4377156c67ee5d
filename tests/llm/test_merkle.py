import hashlib
import random
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from caseload.llm import merkle, queries

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, leaf int, root string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(doc_id, source, lang, n_chars, text):
    values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return sha(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])


def tree_of(leaves):
    """The root and, for each leaf, its siblings per level as (left, right)."""
    below, proofs, level = [[i] for i in range(len(leaves))], [[] for _ in leaves], list(leaves)
    while len(level) > 1:
        runs = [range(i, min(i + 3, len(level))) for i in range(0, len(level), 3)]
        for run in runs:
            for i in run:
                for leaf in below[i]:
                    proofs[leaf].append((level[run.start:i], level[i + 1:run.stop]))
        below = [[leaf for i in run for leaf in below[i]] for run in runs]
        level = [sha(*[level[i] for i in run]) for run in runs]
    return level[0], proofs


def manifest(rows):
    """What the job returns, from the rows (doc_id, text, lang, source, n_chars)."""
    groups = {}
    for doc_id, text, lang, source, n_chars, *_ in rows:
        key = (source is not None, (source or "").encode())
        leaf = leaf_of(doc_id, source, lang, n_chars, text)
        groups.setdefault(key, []).append(((doc_id is not None, doc_id or 0, leaf), (doc_id, source, lang, n_chars, text)))
    trees = [[row for _, row in sorted(groups[key], key=lambda r: r[0])] for key in sorted(groups)]
    lower = [tree_of([leaf_of(*row) for row in tree]) for tree in trees]
    root, upper = tree_of([subroot for subroot, _ in lower])
    found = []
    for tree, (subroot, proofs), top in zip(trees, lower, upper, strict=True):
        for row, proof in zip(tree, proofs, strict=True):
            proof = proof + top
            doc_id, *rest, text = row
            changed = doc_id is not None and crc32(str(doc_id).encode()) % 2 == 0 and text is not None
            folded = leaf_of(doc_id, *rest, text.replace("\n", "")) if changed else leaf_of(*row)
            for left, right in proof:
                folded = sha(*left, folded, *right)
            found.append((doc_id, leaf_of(*row), subroot, root, sha(*[h for left, right in proof for h in left + right]),
                          folded, folded == root))
    return found


def documents(count, sources, seed=1):
    draw = random.Random(seed)
    rows = [(i, f"line {i}\nand é {'x' * draw.randrange(9)}" if i % 5 else f"no end {i}", "en", draw.choice(sources), i, i, "r")
            for i in range(count)]
    draw.shuffle(rows)
    return rows


@pytest.mark.parametrize("rows", [
    documents(900, ["hot"] * 8 + ["b", "é", "c", "", "a long name"]),
    documents(1, ["only"]),
    documents(40, [f"s{i}" for i in range(300)]),
    [*documents(20, ["a", None]), (None, None, None, None, None, 1, "r"), (None, "", "en", "a", 0, 1, "r"),
     (3, "again\n", "en", "a", 5, 1, "r"), (3, "again\n", "en", "a", 5, 1, "r"), (5, "y\n" * 600_000, "en", "z", 1, 1, "r")],
], ids=["hot source", "one row", "small sources", "odd rows"])
def test_proofs_equal_those_of_a_tree_built_in_memory(spark, tmp_path, rows):
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    found = queries.document_proofs(spark, str(tmp_path))
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, manifest(rows)))


def test_an_empty_table_has_no_proofs_and_columns_do_not_clash(spark):
    docs = spark.createDataFrame([(1, "x", "a")], "size int, tree string, name string")
    leaf = merkle.row_hash(*map(F.col, docs.columns))
    assert merkle.prove_rows(docs.limit(0), F.col("name"), F.col("size"), leaf).count() == 0
    row = merkle.prove_rows(docs, F.col("name"), F.col("size"), leaf).first()
    assert (row.row.size, row.row.tree, row.proof) == (1, "x", []) and row.root == row.subroot == row.leaf
