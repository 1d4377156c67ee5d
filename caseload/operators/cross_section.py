"""Cross-sections: the stock of claimants in each benefit week, by group and area."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseload.functions import codes, dates
from caseload.operators.relational import mean_or_null


def regular_program(df: DataFrame) -> DataFrame:
    """Rows of the regular programme (programme and sub-programme 1)."""
    return df.where((F.col("program_type") == 1) & (F.col("sub_program_type") == 1))


def cross_section(panel: DataFrame, since: str, period: str = "week_end_date") -> DataFrame:
    """Regular-programme rows from a given week on; the filter reaches the scan."""
    return regular_program(panel).where(F.col(period) >= F.lit(since).cast("date"))


def period_counts(rows: DataFrame, by: Sequence[str] = (), entity: str = "ssn",
                  period: str = "week_end_date", name: str = "n_people", repeated: bool = False) -> DataFrame:
    """People per period and group.

    The panel has one row per person and week, so within a week the rows are
    counted, which shrinks to a row per task and group before the shuffle.
    `repeated` says that a person may have several rows in a period; only then
    are people told apart.
    """
    people = F.count_distinct(entity) if repeated else F.count(entity)
    return rows.groupBy(period, *by).agg(people.alias(name))


def period_means(rows: DataFrame, value: str, by: Sequence[str] = (), period: str = "week_end_date") -> DataFrame:
    """Mean of `value` per period and group, null when any input is null, with n_rows."""
    return rows.groupBy(period, *by).agg(mean_or_null(value).cast("double").alias("mean_pay"),
                                         F.count(F.lit(1)).alias("n_rows"))


def check_grain(rows: DataFrame, entity: str = "ssn", period: str = "week_end_date") -> DataFrame:
    """Per period: rows, distinct people and whether they agree."""
    return (rows.groupBy(period)
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(entity).alias("n_people"))
            .withColumn("same_grain", F.col("n_rows") == F.col("n_people")))


def with_age_band(rows: DataFrame, born: str = "birth_date", at: str = "week_end_date") -> DataFrame:
    """Age band of each row at its week; rows without a plausible age (14-99) are dropped."""
    return (rows.withColumn("__age", dates.age_years(at, born))
            .where(F.col("__age").between(14, 99))
            .withColumn("age_band", codes.age_band("__age"))
            .drop("__age"))


def demographic_long(rows: DataFrame, cols: Sequence[str] = codes.DEMOGRAPHIC_COLUMNS,
                     keep: Sequence[str] = ("ssn", "week_end_date")) -> DataFrame:
    """One row per input row and attribute, with the attribute's label."""
    pairs = F.array(*[F.struct(F.lit(c).alias("attribute"), codes.demographic_label(c).alias("label"))
                      for c in cols])
    return rows.select(*keep, F.explode(pairs).alias("__kv")).select(*keep, "__kv.attribute", "__kv.label")


def peak_period(counts: DataFrame, by: Sequence[str] = (), value: str = "n_people",
                period: str = "week_end_date") -> DataFrame:
    """Period with the largest count per group; the earliest period wins ties."""
    w = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(1))
    w = w.orderBy(F.col(value).desc(), F.col(period).asc())
    return counts.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")


def top_groups_at(counts: DataFrame, group: str, at: str, n: int = 5, value: str = "n_people",
                  period: str = "week_end_date") -> DataFrame:
    """The `n` largest groups in one period with rank 1..n; ties by group, nulls last."""
    one = counts.where(F.col(period) == F.lit(at).cast("date"))
    w = Window.partitionBy(F.col(period)).orderBy(F.col(value).desc(), F.col(group).asc_nulls_last())
    return one.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def top_group_trends(counts: DataFrame, top: DataFrame, group: str) -> DataFrame:
    """All periods of the chosen groups (null matches null), with each group's rank."""
    # At most n rows by construction.
    chosen = F.broadcast(top.select(F.col(group).alias("__g"), "rank"))
    return counts.join(chosen, counts[group].eqNullSafe(chosen["__g"]), "inner").drop("__g")


def drop_latest_period(df: DataFrame, period: str = "week_end_date") -> DataFrame:
    """Remove the newest period, which is only partly reported."""
    latest = df.agg(F.max(period).alias("__max"))
    return df.crossJoin(F.broadcast(latest)).where(F.col(period) < F.col("__max")).drop("__max")


def area_rates(counts: DataFrame, population: DataFrame, area: str = "county_fips_code",
               count: str = "n_people", pop: str = "labor_force", sample_fraction: float = 1.0) -> DataFrame:
    """Count over (population x sample fraction) per area; areas without claimants get 0.

    A zero or missing population gives a null rate.
    """
    joined = population.join(counts, area, "left").withColumn(count, F.coalesce(F.col(count), F.lit(0)).cast("bigint"))
    denom = F.col(pop) * F.lit(float(sample_fraction))
    return joined.withColumn("claimant_rate",
                             F.when(denom > 0, F.col(count) / denom).cast("double"))


def two_week_period(c: Column | str, origin: str) -> Column:
    """Start of the two-week period, counted from `origin`, that contains the date."""
    col = F.col(c) if isinstance(c, str) else c
    o = F.lit(origin).cast("date")
    return F.date_add(o, (F.floor(F.datediff(col, o) / F.lit(14)) * 14).cast("int"))


def approx_period_counts(rows: DataFrame, entity: str = "ssn", period: str = "week_end_date",
                         log_size: int = 16) -> DataFrame:
    """Approximate distinct people per period from theta sketches of 2^log_size entries.

    A sketch is exact until it is full, so small periods carry no error.
    """
    sketch = F.theta_sketch_estimate(F.theta_sketch_agg(entity, log_size))
    return rows.groupBy(period).agg(sketch.cast("double").alias("n_people_approx"))


def exact_percentiles(rows: DataFrame, value: str, ps: Sequence[float], by: Sequence[str],
                      names: Sequence[str] | None = None) -> DataFrame:
    """Exact percentiles with linear interpolation between order statistics, one column each.

    Columns are named `names` or p<percent> (e.g. p50).  Spark keeps one
    count per distinct value of each group, which suits whole-dollar
    amounts; map-side partial aggregation applies.
    """
    names = list(names) if names is not None else [f"p{round(p * 100):d}" for p in ps]
    agg = rows.groupBy(*by).agg(F.percentile(value, list(ps)).alias("__p"))
    return agg.select(*by, *[F.col("__p")[i].cast("double").alias(n) for i, n in enumerate(names)])
