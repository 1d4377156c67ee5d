"""Near-duplicate texts by SimHash fingerprints.

Each text gets a 64-bit fingerprint from the hashes of its word shingles.
Equal fingerprints are collapsed first, so copies cost nothing. The others
are compared through a small embedding: every two neighbouring bits become
their count of ones (0, 1 or 2). Counts of two fingerprints lie at least as
close, in Manhattan distance, as the fingerprints in differing bits.

Of fingerprints with few differing bits, one half differs in at most half as
many, so its 16 counts lie within distance two. Both then share a cell of
the grid that is at most one step from each, and a join on those cells finds
all such pairs. The join keeps only those that pass the exact bit count.

A group of near copies would make a pair of any two of its members. So all
fingerprints are first compared with the smallest of each of their cells, which
ties such a group together with a few links for each member. The join then
looks only for pairs from different groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.llm.components import connected_components
from caseload.llm.staging import stage
from caseload.llm.texts import LOWER_ASCII, strings

SEED = 42
#: Two steps of the grid in each half cover this many differing bits.
MOST_BITS = 5


def fingerprint_text(text: str | None, shingle_words: int) -> int:
    """The fingerprint of one text as a signed 64-bit integer; zero without words."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER_ASCII).split()
    if not words:
        return 0
    ones = np.zeros(64, dtype=np.int64)
    count = max(1, len(words) - shingle_words + 1)
    for start in range(0, count, 65_536):
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle_words]), SEED)
                           for i in range(start, min(count, start + 65_536))], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """bigint fingerprint per text: a bit is one if it is set in over half of the shingles' hashes.

    Letters A-Z count as a-z; words are divided by ASCII white space. A text
    shorter than a shingle is one shingle; a null text or one without words
    has fingerprint zero.
    """

    @F.arrow_udf("bigint")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([fingerprint_text(t, shingle_words) for t in strings(batch)], pa.int64())

    return fingerprints(text)


def _grid_cells(prints: DataFrame) -> DataFrame:
    """Each fingerprint with the cells at most one step from it, in either half."""
    def counts(half: Column) -> Column:
        """The ones of every two bits, in their place."""
        return half - F.shiftrightunsigned(half, 1).bitwiseAND(F.lit(0x55555555))

    def step(i: Column) -> Column:
        size = F.call_function("shiftleft", F.lit(1).cast("bigint"), i)
        count = F.call_function("shiftrightunsigned", F.col("counts"), i).bitwiseAND(F.lit(3))
        return F.array(F.when(count < 2, F.col("counts") + size), F.when(count > 0, F.col("counts") - size))

    halves = F.array(F.col("print").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned("print", 32))
    around = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(30), F.lit(2)), step))
    return (prints.select("print", "group", F.posexplode(F.transform(halves, counts)).alias("half", "counts"))
            .select("print", "group", "half", F.explode(F.concat(F.array("counts"), F.array_compact(around))).alias("cell")))


def _near(a: str, b: str, most_bits: int) -> Column:
    if most_bits > MOST_BITS:
        raise ValueError(f"the grid finds all pairs of up to {MOST_BITS} differing bits, not {most_bits}")
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= most_bits


def linked_prints(prints: DataFrame, most_bits: int) -> DataFrame:
    """Pairs (a, b), a < b, of distinct fingerprints `print` that differ in at most `most_bits` bits."""
    return linked_groups(prints.withColumn("group", F.col("print")), most_bits).distinct()


def linked_groups(prints: DataFrame, most_bits: int) -> DataFrame:
    """The groups (a, b), a < b, of any two fingerprints of different `group` that differ in at most `most_bits` bits."""
    cells = _grid_cells(prints)
    # The cells are many times the fingerprints, by whose size Spark would judge them and send them to every executor.
    a, b = cells.alias("a"), cells.hint("merge").alias("b")
    return (a.join(b, (F.col("a.half") == F.col("b.half")) & (F.col("a.cell") == F.col("b.cell"))
                   & (F.col("a.group") < F.col("b.group")) & _near("a.print", "b.print", most_bits))
            .select(F.col("a.group").alias("a"), F.col("b.group").alias("b")))


def links_within_cells(prints: DataFrame, most_bits: int) -> DataFrame:
    """Pairs (a, b) of a fingerprint and the smallest one of a cell, if they differ in at most `most_bits` bits."""
    cells = _grid_cells(prints.withColumn("group", F.col("print")))
    least = cells.groupBy("half", "cell").agg(F.min("print").alias("least"), F.count("*").alias("prints")).where("prints > 1")
    return (cells.join(least.hint("merge"), ["half", "cell"]).where((F.col("print") != F.col("least")) & _near("print", "least", most_bits))
            .select(F.col("least").alias("a"), F.col("print").alias("b")))


def _roots(nodes: DataFrame, node: str, edges: DataFrame, name: str) -> DataFrame:
    """`nodes` with the smallest node that each reaches over the edges, itself included, as column `name`."""
    roots = connected_components(edges).select(F.col("node").alias(node), F.col("root").alias(name))
    return nodes.join(roots.hint("merge"), node, "left").withColumn(name, F.coalesce(name, node))


def near_duplicates(docs: DataFrame, shingle_words: int, most_bits: int,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, fingerprint (bigint) and component_id.

    Documents belong together if a chain of fingerprints that differ in at
    most `most_bits` bits links them; component_id is the smallest id among
    them. Texts without words share fingerprint zero and are linked by it like
    any other. Repeated rows stay repeated; a null id is kept and never names
    a component unless all its ids are null. An empty table gives an empty one.
    """
    # All tables here grow with the documents, but their files are small enough for Spark to build them on the driver.
    marked = stage(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("print")),
                   "fingerprints")
    first = stage(marked.groupBy("print").agg(F.min("id").alias("least")), "distinct-prints")
    grouped = stage(_roots(first, "print", links_within_cells(first.select("print"), most_bits), "group"), "print-groups")
    joined = _roots(grouped, "group", linked_groups(grouped.select("print", "group"), most_bits), "root")
    least = joined.groupBy("root").agg(F.min("least").alias("component_id"))
    named = joined.join(least.hint("merge"), "root").select("print", "component_id")
    return marked.join(named.hint("merge"), "print").select(F.col("id").alias(id_col), F.col("print").alias("fingerprint"),
                                              "component_id")
