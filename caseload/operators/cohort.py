"""Entry cohorts and exit curves: how fast people who entered together leave."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseload.functions import dates
from caseload.operators.relational import join_null_safe


def new_regular_claims(df: DataFrame) -> DataFrame:
    """Rows of new claims (claim type 1) in the regular programme."""
    return df.where((F.col("program_type") == 1) & (F.col("sub_program_type") == 1) & (F.col("claim_type") == 1))


def assign_cohorts(panel: DataFrame, mapping: Mapping[str, Sequence[str]], entry: str = "byr_start_week",
                   period: str = "week_end_date") -> DataFrame:
    """Rows whose entry week belongs to a named cohort, with `cohort` and `week_number`.

    `mapping` names each cohort's entry weeks; the filter on the entry week
    is a literal IN list, which Parquet statistics can use.
    """
    weeks = [w for ws in mapping.values() for w in ws]
    label = None
    for name, ws in mapping.items():
        cond = F.col(entry).isin([F.lit(w).cast("date") for w in ws])
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    return (panel.where(F.col(entry).isin([F.lit(w).cast("date") for w in weeks]))
            .withColumn("cohort", label)
            .withColumn("week_number", dates.week_number(period, entry)))


def cohort_size(rows: DataFrame, by: Sequence[str] = ("cohort",), entity: str = "ssn") -> DataFrame:
    """Distinct people and rows per cohort, over all weeks."""
    return rows.groupBy(*by).agg(F.count_distinct(entity).alias("n_people"), F.count(F.lit(1)).alias("n_rows"))


def exit_curve(rows: DataFrame, by: Sequence[str] = (), entity: str = "ssn",
               index: str = "week_number") -> DataFrame:
    """Share of a cohort's people present at each week since entry, per group.

    One row per group and week index >= 1 that has rows; the week-1 count is
    set to the group's size (its distinct people over all rows).  Group sizes
    are joined back null-safely, so the null group keeps its denominator;
    adaptive execution broadcasts them when their measured size is small.
    Presence, not survival: people can return, so the curve may rise.
    """
    sizes = rows.groupBy(*by).agg(F.count_distinct(entity).alias("cohort_start_pop"))
    counts = (rows.where(F.col(index) >= 1).groupBy(*by, index)
              .agg(F.count_distinct(entity).alias("__n")))
    if by:
        joined = join_null_safe(counts, sizes, list(by))
    else:
        joined = counts.crossJoin(F.broadcast(sizes))
    count = F.when(F.col(index) == 1, F.col("cohort_start_pop")).otherwise(F.col("__n"))
    return (joined.withColumn("claimant_count", count.cast("bigint"))
            .withColumn("stay_pct", (F.col("claimant_count") / F.col("cohort_start_pop")).cast("double"))
            .withColumn("exit_pct", (F.lit(1.0) - F.col("stay_pct")).cast("double"))
            .select(*by, F.col(index).cast("int").alias(index), "claimant_count",
                    F.col("cohort_start_pop").cast("bigint"), "stay_pct", "exit_pct"))


def top_exit_curves(curves: DataFrame, group: str, n: int = 5, index: str = "week_number") -> DataFrame:
    """Curves of the `n` groups largest at week 1; ties by group, nulls last."""
    starts = curves.where(F.col(index) == 1).select(group, "claimant_count")
    # One row per group: bounded by the number of groups.
    w = Window.orderBy(F.col("claimant_count").desc(), F.col(group).asc_nulls_last())
    top = starts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n).select(group, "rank")
    return join_null_safe(curves, F.broadcast(top), [group])


def repair_entry(rows: DataFrame, by: Sequence[str] = ("ssn", "cohort"), entry: str = "byr_start_week",
                 period: str = "week_end_date") -> DataFrame:
    """Give each person one entry week, their earliest in the cohort, and renumber their weeks."""
    w = Window.partitionBy(*by)
    return (rows.withColumn("entry_week", F.min(entry).over(w))
            .withColumn("week_number", dates.week_number(period, "entry_week")))


def duration_label(rows: DataFrame, horizon: int = 13, min_periods: int = 13,
                   by: Sequence[str] = ("ssn", "cohort"), index: str = "week_number") -> DataFrame:
    """Rows up to the horizon per person (no lower bound) and label 1 when they reach `min_periods`."""
    return (rows.groupBy(*by).agg(F.count_if(F.col(index) <= horizon).alias("stay_weeks"))
            .withColumn("stay_weeks", F.col("stay_weeks").cast("bigint"))
            .withColumn("label", (F.col("stay_weeks") >= min_periods).cast("int")))


def label_balance(labels: DataFrame, by: str = "cohort", label: str = "label", digits: int = 3) -> DataFrame:
    """Count and share of each label per cohort, rounded half to even."""
    counts = labels.groupBy(by, label).agg(F.count(F.lit(1)).alias("n"))
    totals = labels.groupBy(by).agg(F.count(F.lit(1)).alias("__total"))
    return (counts.join(totals, by)
            .withColumn("share", F.bround(F.col("n") / F.col("__total"), digits).cast("double"))
            .drop("__total"))
