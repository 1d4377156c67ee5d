"""General relational helpers: profiles, key checks, exact means."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def mean_or_null(c: Column | str) -> Column:
    """Mean that is null when any input is null (no silent skipping of gaps)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.count(col) == F.count(F.lit(1)), F.avg(col))


def null_profile(df: DataFrame) -> DataFrame:
    """Missing count for every column in one pass: (column_name, n_null, n_rows)."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("__n")] + [
        F.count_if(F.col(f"`{c}`").isNull()).alias(f"__c{i}") for i, c in enumerate(cols)]
    wide = df.agg(*aggs)
    pairs = ", ".join(f"'{c}', __c{i}" for i, c in enumerate(cols))
    return wide.selectExpr(f"stack({len(cols)}, {pairs}) as (column_name, n_null)", "__n as n_rows") \
        .select("column_name", F.col("n_null").cast("bigint"), F.col("n_rows").cast("bigint"))


def frequency_table(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count per non-null value of each column: (column_name, value, n).

    The columns are unpivoted once and counted in a single aggregation, with
    map-side partial counts before the shuffle.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols
    ])).alias("kv")).select("kv.column_name", "kv.value")
    return (long.where(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))


def check_primary_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key values that are null in any part or occur on more than one row, with n_rows."""
    any_null = None
    for k in key:
        cond = F.col(k).isNull()
        any_null = cond if any_null is None else (any_null | cond)
    counted = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.where((F.col("n_rows") > 1) | any_null)


def assert_primary_key(df: DataFrame, key: Sequence[str], what: str = "table") -> None:
    """Raise when the key of `df` is null or repeated; used before publishing a table."""
    bad = check_primary_key(df, key).limit(5).collect()
    if bad:
        raise ValueError(f"{what}: key {list(key)} is null or repeated, e.g. {bad}")


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """UNION: stack by column name, then remove exact duplicates once."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out.distinct()


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on keys where null matches null (group totals joined back to group rows)."""
    r = right
    renamed = {k: f"__r_{k}" for k in keys}
    for k, v in renamed.items():
        r = r.withColumnRenamed(k, v)
    cond = None
    for k, v in renamed.items():
        c = left[k].eqNullSafe(r[v])
        cond = c if cond is None else (cond & c)
    return left.join(r, cond, how).drop(*renamed.values())


def not_in_subquery(df: DataFrame, other: DataFrame, col: str, other_col: str) -> DataFrame:
    """SQL `col NOT IN (SELECT other_col ...)`: a single null in `other` empties the result.

    Planned by Spark as a null-aware anti join.
    """
    spark = df.sparkSession
    left, right = f"__l_{id(df)}", f"__r_{id(other)}"
    df.createOrReplaceTempView(left)
    other.select(F.col(other_col).alias("__v")).createOrReplaceTempView(right)
    return spark.sql(f"SELECT * FROM {left} WHERE `{col}` NOT IN (SELECT __v FROM {right})")


def first_per_key(df: DataFrame, by: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first in `order` (which should end with a unique column)."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def group_stat_column(df: DataFrame, by: Sequence[str], agg: Column, name: str) -> DataFrame:
    """Put a group statistic on every row of the group.

    The statistic is aggregated once per group (map-side partial
    aggregation) and joined back, rather than computed in a window that
    sends a whole large group to one task.
    """
    stats = df.groupBy(*by).agg(agg.alias(name))
    return join_null_safe(df, stats, list(by), "left")


def pivot_wide(df: DataFrame, ids: Sequence[str], names: str, values: str, levels: Sequence) -> DataFrame:
    """Long to wide with the listed levels as columns (first value per cell)."""
    return df.groupBy(*ids).pivot(names, list(levels)).agg(F.first(values))


def ratio(num: Column, den: Column, digits: int | None = None, complement: bool = False) -> Column:
    """num / den, null for a zero or null denominator; optional 1 - x and half-even rounding."""
    r = F.try_divide(num.cast("double"), den.cast("double"))
    r = F.when(den != 0, r)
    if complement:
        r = F.lit(1.0) - r
    return F.bround(r, digits) if digits is not None else r


def format_label(c: Column, kind: str) -> Column:
    """Chart labels: 'percent' (12.5%), 'thousands' (12,345) or 'month_day' (Mar 28)."""
    if kind == "percent":
        return F.format_string("%.1f%%", F.bround(c * 100, 1))
    if kind == "thousands":
        return F.format_number(c, 0)
    if kind == "month_day":
        return F.date_format(c, "MMM d")
    raise ValueError(f"unknown label kind {kind!r}")


def rank_rows(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """1-based row number over a small, already aggregated table (no partition key).

    Only for tables whose size is bounded by construction, such as one row
    per group of a few groups; person-level rows use ranking.global_rank.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))
