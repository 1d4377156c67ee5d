"""Hiding cells of tables whose totals are published along both sides.

A reader who knows the totals can often work out a hidden count. Seen as a
graph, a row and a column of the table are joined by each cell between them,
and both sides by their totals to the whole. All hidden counts are at least 1,
so one and the same amount can be moved around any ring of hidden counts
without changing what is shown. A hidden count can therefore be worked out
exactly if it lies on no such ring.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.operators.disclosure import MIN_N


def all_on_rings(edges: Iterable[tuple]) -> bool:
    """Whether every edge of a graph without parallel edges lies on a ring."""
    neighbours = defaultdict(list)
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    number: dict = {}
    for root in neighbours:
        if root in number:
            continue
        number[root] = len(number)
        lowest = dict(number)
        path = [(root, None, iter(neighbours[root]))]
        while path:
            node, parent, ahead = path[-1]
            for other in ahead:
                if other not in number:
                    number[other] = lowest[other] = len(number)
                    path.append((other, node, iter(neighbours[other])))
                    break
                if other != parent:
                    lowest[node] = min(lowest[node], number[other])
            else:
                path.pop()
                if parent is not None:
                    if lowest[node] == number[node]:
                        return False  # nothing below reaches above: the edge to the parent is on no ring
                    lowest[parent] = min(lowest[parent], lowest[node])
    return True


def shown_counts(rows: pd.DataFrame, min_n: int) -> list[bool]:
    """Which counts of one table with its totals can be shown, the largest first and totals before cells.

    `rows` has level, row, column and n; a total has no row, no column, or neither.
    """
    def ends(level: str, row: object, column: object) -> tuple:
        """What the count joins: a cell its row and column, a total its row or column to the whole."""
        if level == "cell":
            return ("row", row), ("column", column)
        if level == "row total":
            return "rows", ("row", row)
        return (("column", column), "columns") if level == "column total" else ("rows", "columns")

    edges = [ends(*r) for r in zip(rows["level"], rows["row"], rows["column"], strict=True)]
    hidden = set(edges)
    for i in rows.index[rows["n"] >= min_n]:  # in the order of taking
        if all_on_rings(hidden - {edges[i]}):
            hidden.discard(edges[i])
    return [edge not in hidden for edge in edges]


def protect_two_way(cells: DataFrame, table: str, row: str, column: str, count: str = "n_people",
                    min_n: int = MIN_N) -> DataFrame:
    """Each table's cells and totals with `shown_n`, null where the count must stay hidden.

    `cells` has a row per `table`, `row` and `column` with a count of at least
    1; null names a row or column of its own. Adds a total per row and column
    and one for the whole table, told apart by `level`. A count is shown if it
    reaches `min_n` and no hidden one could then be worked out from all that is
    shown. Tables are handled side by side, each of them in one task.
    """
    names = {"row total": f"{row} total", "column total": f"{column} total", "total": f"{table} total"}
    none = F.lit(None).cast("string")
    levels = [("cell", F.col(row), F.col(column)), ("row total", F.col(row), none), ("column total", none, F.col(column)),
              ("total", none, none)]
    long = cells.select(table, count, F.explode(F.array(*[
        F.struct(F.lit(level).alias("level"), r.alias("row"), c.alias("column")) for level, r, c in levels])).alias("at"))
    counts = long.groupBy(table, "at").agg(F.sum(count).alias("n")).select(table, "at.*", "n")

    def protect(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.astype({"row": object, "column": object})
        rows["label"] = rows["level"].map({"cell": "cell", **names})
        keys = [(level == "cell", -n, label, r is None, r or "", c is None, c or "") for level, n, label, r, c in zip(
            rows["level"], rows["n"], rows["label"], rows["row"].where(rows["row"].notna(), None),
            rows["column"].where(rows["column"].notna(), None), strict=True)]
        rows = rows.iloc[sorted(range(len(rows)), key=keys.__getitem__)].reset_index(drop=True)
        rows[["row", "column"]] = rows[["row", "column"]].where(rows[["row", "column"]].notna(), None)
        rows["shown_n"] = rows["n"].where(shown_counts(rows, min_n)).astype("Int64")
        return rows[[table, "label", "row", "column", "n", "shown_n"]]

    kind = cells.schema[table].dataType.simpleString()
    found = counts.groupBy(table).applyInPandas(
        protect, f"`{table}` {kind}, label string, row string, column string, n bigint, shown_n bigint")
    return found.select(table, F.col("label").alias("level"), F.col("row").alias(row), F.col("column").alias(column),
                        F.col("n").alias(count), "shown_n")
