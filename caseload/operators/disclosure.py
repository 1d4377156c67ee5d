"""Statistical disclosure control: every published figure must rest on enough people."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Smallest number of distinct entities a published figure may rest on.
MIN_N = 10


def suppress_small_cells(df: DataFrame, count: str = "n_people", min_n: int = MIN_N) -> DataFrame:
    """Drop cells resting on fewer than `min_n` entities."""
    return df.where(F.col(count) >= min_n)


def secondary_suppression(cells: DataFrame, total_by: Sequence[str], group: str, count: str = "n_people",
                          min_n: int = MIN_N) -> DataFrame:
    """Mark small cells 'primary'; where a published total has exactly one, hide the next smallest.

    Adds `status` ('primary', 'secondary' or 'shown') and `shown_n`.  One
    hidden cell beside a total could be worked out by subtraction, so the
    smallest remaining cell of that total (ties by group, nulls last) is
    hidden too.
    """
    w_all = Window.partitionBy(*total_by)
    primary = F.col(count) < min_n
    ranked = (cells.withColumn("__prim", primary)
              .withColumn("__nprim", F.sum(F.col("__prim").cast("int")).over(w_all))
              .withColumn("__rn", F.row_number().over(
                  Window.partitionBy(*total_by, "__prim").orderBy(F.col(count).asc(), F.col(group).asc_nulls_last()))))
    status = (F.when(F.col("__prim"), "primary")
              .when((F.col("__nprim") == 1) & (F.col("__rn") == 1), "secondary")
              .otherwise("shown"))
    return (ranked.withColumn("status", status)
            .withColumn("shown_n", F.when(F.col("status") == "shown", F.col(count)).cast("bigint"))
            .drop("__prim", "__nprim", "__rn"))


def fuzzy_percentile(rows: DataFrame, value: str, by: Sequence[str], p: float = 0.5, spread: float = 0.05,
                     entity: str = "ssn") -> DataFrame:
    """Mean of the percentiles p - spread and p + spread, with the people behind the values.

    Rows are one per entity and group, as in a week of the panel. Null values
    are skipped and support nothing. Equal values are counted before anything
    else, so that a group's rows never meet in one task.
    """
    lo, hi = round(p - spread, 10), round(p + spread, 10)
    counts = rows.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(entity).alias("__n"))
    agg = counts.groupBy(*by).agg(F.percentile(value, [lo, hi], F.col("__n")).alias("__p"), F.sum("__n").alias("n_people"))
    return (agg.withColumn("p45", F.col("__p")[0].cast("double"))
            .withColumn("p55", F.col("__p")[1].cast("double"))
            .withColumn("fuzzy_median", ((F.col("p45") + F.col("p55")) / 2).cast("double"))
            .drop("__p"))


def support_counts(rows: DataFrame, by: Sequence[str], value: str | None = None, entity: str = "ssn",
                   min_n: int = MIN_N) -> DataFrame:
    """Entities behind each figure, counting only those with a value; `passes` flag. Rows are one per entity and group."""
    ent = F.col(entity) if value is None else F.when(F.col(value).isNotNull(), F.col(entity))
    return (rows.groupBy(*by).agg(F.count(ent).alias("n_support"))
            .withColumn("passes", F.col("n_support") >= min_n))


def rate_passes(num: Column, den: Column, min_n: int = MIN_N) -> Column:
    """A rate may be shown when both parts reach `min_n` and their difference is 0 or reaches it."""
    diff = den - num
    return (num >= min_n) & (den >= min_n) & ((diff == 0) | (diff >= min_n))


def suppress_rates(df: DataFrame, num: str, den: str, min_n: int = MIN_N) -> DataFrame:
    """Keep rate rows whose numerator, denominator and difference all pass; adds total_exits."""
    return (df.withColumn("total_exits", (F.col(den) - F.col(num)).cast("bigint"))
            .where(rate_passes(F.col(num), F.col(den), min_n)))


def audit_cells(df: DataFrame, count: str = "n_people", min_n: int = MIN_N) -> DataFrame:
    """One row: cells, failing cells (nulls fail) and whether all pass."""
    failing = F.coalesce(F.col(count) < min_n, F.lit(True))
    return (df.agg(F.count(F.lit(1)).alias("n_cells"), F.count_if(failing).alias("n_failing"))
            .withColumn("all_pass", F.col("n_failing") == 0))


def mask_values(df: DataFrame, cols: Sequence[str], count: str, min_n: int = MIN_N) -> DataFrame:
    """Keep every row; blank the listed values where the count is below `min_n` (or null)."""
    ok = F.coalesce(F.col(count) >= min_n, F.lit(False))
    out = df
    for c in cols:
        out = out.withColumn(c, F.when(ok, F.col(c)))
    return out


def assert_publishable(df: DataFrame, counts: Sequence[str], min_n: int = MIN_N,
                       zero_ok: Sequence[str] = ()) -> None:
    """Raise unless every listed count reaches `min_n` (counts in `zero_ok` may also be 0)."""
    bad = None
    for c in counts:
        ok = F.col(c) >= min_n
        if c in zero_ok:
            ok = ok | (F.col(c) == 0)
        cond = ~F.coalesce(ok, F.lit(False))
        bad = cond if bad is None else (bad | cond)
    n_bad = df.where(bad).limit(1).count()
    if n_bad:
        raise ValueError(f"refusing to publish: a figure rests on fewer than {min_n} people")


def export_bundle(table: DataFrame, support: DataFrame, path: str, counts: Sequence[str],
                  min_n: int = MIN_N, zero_ok: Sequence[str] = (), shown: Column | None = None) -> None:
    """Write a table beside its supporting counts as CSV, after auditing the counts.

    `shown` tells which supporting rows stand behind a figure that is shown;
    the others, behind blanked figures, are written for the reviewer without an
    audit. Nothing is written when the audit fails.
    """
    assert_publishable(support if shown is None else support.where(shown), counts, min_n, zero_ok)
    table.write.mode("errorifexists").csv(f"{path}/table", header=True, nullValue="NA")
    support.write.mode("errorifexists").csv(f"{path}/support", header=True, nullValue="NA")


def safe_histogram(rows: DataFrame, value: str, bins: int = 10, width: float = 0.1, entity: str = "ssn",
                   min_n: int = MIN_N) -> DataFrame:
    """Histogram over [0, bins x width) with the top bin closed; every bin shown, small ones blanked.

    A value v falls in bin b when b x width <= v < (b + 1) x width, the
    bounds computed as b / (1 / width) in double precision; values at or
    above the top go to the last bin, negative values to no bin.
    """
    spark = rows.sparkSession
    per = round(1 / width)
    v = F.col(value)
    b0 = F.floor(v * per).cast("int")
    b1 = (F.when(v < b0 / F.lit(float(per)), b0 - 1)
          .when(v >= (b0 + 1) / F.lit(float(per)), b0 + 1).otherwise(b0))
    binned = (rows.withColumn("bin", F.when(v >= F.lit(bins / per), F.lit(bins - 1)).otherwise(b1))
              .where(F.col("bin") >= 0))
    counts = binned.groupBy("bin").agg(F.count_distinct(entity).alias("n_people"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (grid.join(counts, "bin", "left")
            .withColumn("bin_start", (F.col("bin") / F.lit(float(per))).cast("double"))
            .withColumn("n_people", F.coalesce(F.col("n_people"), F.lit(0)).cast("bigint"))
            .withColumn("shown_n", F.when(F.col("n_people") >= min_n, F.col("n_people")))
            .select("bin", "bin_start", "n_people", "shown_n"))


def merge_small_groups(rows: DataFrame, group: str, entity: str = "ssn", min_n: int = MIN_N,
                       other: str = "Other") -> DataFrame:
    """The rows with groups of fewer than `min_n` entities renamed to one group.

    If that group is still too small, the smallest of the others joins it
    (ties by name, nulls last). Without small groups nothing changes.
    """
    sizes = rows.groupBy(group).agg(F.count_distinct(entity).alias("n")).withColumn("small", F.col("n") < min_n)
    names = sizes.where("small").select(F.col(group).alias("__name"))
    small = rows.join(F.broadcast(names), F.col(group).eqNullSafe(F.col("__name")), "left_semi")
    together = small.agg(F.count_distinct(entity).alias("together"))
    # One row per group from here on.
    order = Window.partitionBy("small").orderBy("n", F.col(group).asc_nulls_last())
    renamed = (sizes.crossJoin(together).withColumn("place", F.row_number().over(order))
               .where(F.col("small") | (F.col("together").between(1, min_n - 1) & (F.col("place") == 1)))
               .select(F.col(group).alias("__group"), F.lit(True).alias("__merged")))
    return (rows.join(F.broadcast(renamed), F.col(group).eqNullSafe(F.col("__group")), "left")
            .withColumn(group, F.when(F.col("__merged"), F.lit(other)).otherwise(F.col(group)))
            .drop("__group", "__merged"))
