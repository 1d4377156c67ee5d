"""Tables with totals both ways against a search of all tables that fit, and exact percentiles of large groups."""

import itertools
import os
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from caseload.operators import disclosure as D
from caseload.operators.margins import protect_two_way, shown_counts


def with_totals(cells):
    """Rows (level, row, column, n) of a table in the order in which counts are taken."""
    rows = [("cell", r, c, n) for (r, c), n in cells.items()]
    rows += [("row total", r, None, sum(n for (x, _), n in cells.items() if x == r)) for r in {r for r, _ in cells}]
    rows += [("column total", None, c, sum(n for (_, x), n in cells.items() if x == c)) for c in {c for _, c in cells}]
    rows.append(("total", None, None, sum(cells.values())))
    return sorted(rows, key=lambda r: (r[0] == "cell", -r[3], r[0], str(r[1]), str(r[2])))


def can_be_worked_out(cells, shown, most):
    """Whether a hidden count is the same in all tables with these cells that match what is shown."""
    values = {}
    for counts in itertools.product(range(most + 1), repeat=len(cells)):
        table = {(level, r, c): n for level, r, c, n in with_totals(dict(zip(cells, counts, strict=True)))}
        if all(table[key] == n for key, n in shown.items()):
            for key, n in table.items():
                values.setdefault(key, set()).add(n)
    return any(len(found) == 1 for key, found in values.items() if key not in shown)


@pytest.mark.parametrize("seed", range(8))
def test_shown_counts_equal_those_of_a_search_of_all_tables(seed):
    draw = random.Random(seed)
    keys = draw.sample([*itertools.product("ab", "xyz")], 4 + seed % 2)
    cells = {key: draw.randint(1, 3) for key in keys}
    rows, shown = with_totals(cells), {}
    for *key, n in rows:
        if n >= 2 and not can_be_worked_out(cells, {**shown, tuple(key): n}, 4):
            shown[tuple(key)] = n
    found = shown_counts(pd.DataFrame(rows, columns=["level", "row", "column", "n"]), 2)
    assert {tuple(key) for (*key, _), is_shown in zip(rows, found, strict=True) if is_shown} == set(shown)


def test_tables_side_by_side(spark):
    cells = [(1, "n", "x", 40), (1, "n", "y", 30), (1, None, "x", 20), (1, None, "y", 3), (2, "n", None, 50), (3, "n", "x", 4)]
    found = protect_two_way(spark.createDataFrame(cells, "week int, region string, industry string, n_people bigint"),
                            "week", "region", "industry").collect()
    shown = {(r.week, r.level, r.region, r.industry): r.shown_n for r in found if r.shown_n is not None}
    # With the week's total shown, either region's total would give away the other's.
    assert shown == {(1, "week total", None, None): 93, (1, "cell", "n", "x"): 40}
    assert len(found) == 9 + 4 + 4


def test_a_failed_audit_leaves_nothing(spark, tmp_path):
    support = spark.createDataFrame([("a", 12), ("b", 9)], "g string, n int")
    with pytest.raises(ValueError, match="refusing"):
        D.export_bundle(support.select("g"), support, str(tmp_path / "export"), ["n"])
    assert not os.path.exists(tmp_path / "export")
    D.export_bundle(support.select("g"), support, str(tmp_path / "export"), ["n"], shown=F.col("g") == "a")
    assert spark.read.csv(str(tmp_path / "export" / "support"), header=True).count() == 2
