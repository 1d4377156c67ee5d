"""Model features: person snapshots, lagged area series, imputation and scaling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.functions import codes, dates
from caseload.operators.crosswalks import industry_or_unknown
from caseload.operators.relational import mean_or_null

SNAPSHOT_ATTRIBUTES = ["gender", "race", "ethnicity", "disability", "education", "naics_code",
                       "occupation_code", "wages_2019", "county_fips_code", "birth_date"]


def entity_snapshot(rows: DataFrame, groups: DataFrame, horizon: int = 13, age_floor: int = 14,
                    by: Sequence[str] = ("ssn", "cohort"), period: str = "week_end_date",
                    index: str = "week_number", pay: str = "total_pay") -> DataFrame:
    """One record per person and cohort from a single grouped aggregation.

    Attributes come from the person's earliest week (`min_by`), age is taken
    at the entry week and bottom-coded at `age_floor`, and mean pay covers
    the weeks up to `horizon`, null when any is null or none exist.
    """
    in_window = F.col(index) <= horizon
    first = F.min_by(F.struct(*[F.col(c) for c in SNAPSHOT_ATTRIBUTES]), F.col(period))
    snap = rows.groupBy(*by).agg(
        first.alias("__first"),
        F.min("entry_week").alias("entry_week"),
        F.count_if(in_window).alias("__n_win"),
        F.count_if(in_window & F.col(pay).isNull()).alias("__n_null"),
        F.avg(F.when(in_window, F.col(pay))).alias("__avg"),
    )
    snap = snap.select(*by, "entry_week", "__n_win", "__n_null", "__avg", "__first.*")
    age = dates.age_years("entry_week", "birth_date")
    snap = (snap
            .withColumn("age", F.when(age < age_floor, F.lit(age_floor)).otherwise(age).cast("int"))
            .withColumn("avg_total_pay", F.when((F.col("__n_win") > 0) & (F.col("__n_null") == 0),
                                                F.col("__avg")).cast("double"))
            .withColumn("occupation_code", F.coalesce(F.col("occupation_code"), F.lit(codes.UNKNOWN_LABEL))))
    for c in codes.DEMOGRAPHIC_COLUMNS:
        snap = snap.withColumn(c, codes.demographic_label(c))
    snap = industry_or_unknown(snap, groups, "naics_code", "industry")
    return snap.select(*by, "gender", "race", "ethnicity", "disability", "education", "industry",
                       "occupation_code", "county_fips_code", "age", "avg_total_pay",
                       F.col("wages_2019").cast("decimal(28,2)").alias("wages_2019"), "entry_week")


#: Numeric features known at entry; spending lies four and eight weeks before the claim began.
ENTRY_NUMBERS = ["age", "wages_2019", "weekly_benefit_amount", "first_pay", "spend_4", "spend_8"]


def entry_features(rows: DataFrame, groups: DataFrame, weekly: DataFrame, by: Sequence[str]) -> DataFrame:
    """What is known of each person when they enter: a row per `by`, from their first weekly row alone.

    Attributes are labelled as in `entity_snapshot`. Missing numbers become 0
    beside a 0/1 column `<name>_missing`, so that nobody is left out. `weekly`
    has a row per county and week. Later rows of a person change nothing.
    """
    attributes = [*SNAPSHOT_ATTRIBUTES, "weekly_benefit_amount", "total_pay", "week_end_date", "byr_start_week"]
    people = rows.groupBy(*by).agg(F.min_by(F.struct(*attributes), "week_end_date").alias("first")).select(*by, "first.*")
    for lag in (4, 8):
        before = weekly.select("county_fips_code", F.date_add("week_end_date", 7 * lag).alias("byr_start_week"),
                               F.col("avg_spend").alias(f"spend_{lag}"))
        people = people.join(before, ["county_fips_code", "byr_start_week"], "left")
    people = people.withColumns({
        "age": dates.age_years("week_end_date", "birth_date"), "first_pay": F.col("total_pay"),
        "occupation_code": F.coalesce("occupation_code", F.lit(codes.UNKNOWN_LABEL)),
        **{c: codes.demographic_label(c) for c in codes.DEMOGRAPHIC_COLUMNS}})
    people = industry_or_unknown(people, groups, "naics_code", "industry")
    numbers = [value for c in ENTRY_NUMBERS for value in (
        F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c), F.col(c).isNull().cast("int").alias(f"{c}_missing"))]
    return people.select(*by, *codes.DEMOGRAPHIC_COLUMNS, "industry", "occupation_code", *numbers)


def split_area_code(df: DataFrame, col: str, state: str, width: int = 5) -> DataFrame:
    """Zero-pad an area code to five digits, split state and county, keep one state."""
    fips = F.lpad(F.col(col).cast("string"), width, "0")
    return (df.withColumn("__fips", fips)
            .where(F.substring("__fips", 1, 2) == state)
            .withColumn("county_fips_code", F.substring("__fips", 3, 3))
            .drop("__fips"))


def resample_weekly(daily: DataFrame, state: str) -> DataFrame:
    """Daily county values to Sunday-to-Saturday weekly means named by their Saturday.

    A week's mean is null when any of its days is null; partial weeks at the
    edges are kept with their day count.
    """
    d = split_area_code(daily, "county_fips", state)
    d = d.withColumn("__date", F.make_date("year", "month", "day"))
    return (d.withColumn("week_end_date", dates.week_ending("__date"))
            .groupBy("county_fips_code", "week_end_date")
            .agg(mean_or_null("spend_all").cast("double").alias("avg_spend"),
                 F.count(F.lit(1)).alias("n_days")))


def lagged_features(people: DataFrame, weekly: DataFrame, anchors: Mapping[str, str],
                    lags: Sequence[int] = (1, 4, 8), area: str = "county_fips_code",
                    cohort: str = "cohort") -> DataFrame:
    """Area values `lag` weeks before each cohort's anchor week, as one column per lag.

    The (cohort, area) feature table is built first, one row per cohort and
    area; adaptive execution broadcasts it when its measured size is small
    and shuffles otherwise.  People whose area lacks any of the lagged weeks
    are dropped; present weeks may carry null values.
    """
    spark = weekly.sparkSession
    wanted = spark.createDataFrame(
        [(c, lag, a) for c, a in anchors.items() for lag in lags],
        f"{cohort} string, lag int, anchor string")
    wanted = wanted.withColumn("week_end_date", F.date_sub(F.col("anchor").cast("date"), F.col("lag") * 7))
    per_area = (weekly.join(F.broadcast(wanted), "week_end_date")
                .groupBy(cohort, area)
                .agg(F.count(F.lit(1)).alias("__present"),
                     *[F.max(F.when(F.col("lag") == lag, F.col("avg_spend"))).cast("double").alias(f"avg_spend_{lag}")
                       for lag in lags])
                .where(F.col("__present") == len(lags))
                .drop("__present"))
    return people.join(per_area, [cohort, area], "inner")


def group_means(df: DataFrame, col: str, by: str) -> DataFrame:
    """The mean of each group's non-null values, as rows (by, group_mean), to fill missing ones with."""
    return df.groupBy(by).agg(F.avg(col).cast("double").alias("group_mean"))


def fill_group_mean(df: DataFrame, means: DataFrame, col: str, by: str, out: str) -> DataFrame:
    """`col` as double `out`, missing values filled from `group_means`; for groups that are few, such as labels."""
    return (df.join(F.broadcast(means), by, "left")
            .withColumn(out, F.coalesce(F.col(col).cast("double"), F.col("group_mean"))).drop("group_mean"))


def impute_group_mean(df: DataFrame, col: str, by: str, out: str) -> DataFrame:
    """Fill missing values with the mean of the row's group (pooled over all rows)."""
    return fill_group_mean(df, group_means(df, col, by), col, by, out).withColumn("was_missing", F.col(col).isNull())


def _moments(cols: Sequence[str]) -> list[Column]:
    return [f(c).cast("double").alias(f"__{name}_{c}") for c in cols for name, f in (("m", F.avg), ("s", F.stddev_samp))]


def _scaled(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    for c in cols:
        sd = F.col(f"__s_{c}")
        df = df.withColumn(f"{c}_scaled", F.when(sd > 0, (F.col(c).cast("double") - F.col(f"__m_{c}")) / sd))
    return df.drop(*[f"__{name}_{c}" for c in cols for name in "ms"])


def standardize_by(df: DataFrame, cols: Sequence[str], by: str = "cohort") -> DataFrame:
    """Z-scores within each group: (x - mean) / sample sd over the group's non-null values.

    Groups are few, such as cohorts: their statistics, a row each, are
    broadcast. A zero or undefined sd gives null.
    """
    return _scaled(df.join(F.broadcast(df.groupBy(by).agg(*_moments(cols))), by, "left"), cols)


def fit_scales(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row with the mean and sample sd of each column's non-null values, to scale other rows with."""
    return df.agg(*_moments(cols))


def scale_like(df: DataFrame, scales: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Adds `<column>_scaled` by the means and deviations of `fit_scales`; a zero or undefined sd gives null."""
    return _scaled(df.crossJoin(F.broadcast(scales)), cols)


def dummy_counts(df: DataFrame, cols: Sequence[str], split: str = "split") -> DataFrame:
    """Rows per level of each categorical column and split (n_one) and the split's other rows (n_zero)."""
    long = df.select(split, F.explode(F.array(*[
        F.struct(F.lit(c).alias("variable"), F.col(c).cast("string").alias("level")) for c in cols
    ])).alias("__kv")).select(split, "__kv.variable", "__kv.level")
    counts = long.groupBy(split, "variable", "level").agg(F.count(F.lit(1)).alias("n_one"))
    totals = df.groupBy(split).agg(F.count(F.lit(1)).alias("__total"))
    return (counts.join(totals, split)
            .withColumn("n_zero", (F.col("__total") - F.col("n_one")).cast("bigint"))
            .select(split, "variable", "level", F.col("n_one").cast("bigint"), "n_zero"))
