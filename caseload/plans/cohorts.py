"""Cohort jobs: members, sizes, exit curves by group, and their publishable export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.operators import cohort as C
from caseload.operators import cross_section as X
from caseload.operators import disclosure as D
from caseload.operators.crosswalks import attach_industry, attach_region, drop_unknown_industry
from caseload.plans import inputs as I
from caseload.session import new_work_dir


def cohort_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every weekly row of new regular claims that entered in the study cohorts' weeks."""
    return I.cohort_rows(spark, data_dir).select("ssn", "week_end_date", "byr_start_week", "cohort",
                                                 "week_number", "total_pay")


def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct people and rows per cohort over all their weeks."""
    return C.cohort_size(I.cohort_rows(spark, data_dir)).select("cohort", "n_people", "n_rows")


def cohort_exit_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the first cohort still claiming at each week since entry."""
    return C.exit_curve(I.first_cohort(spark, data_dir))


def _industry_cohort(spark, d):
    rows = drop_unknown_industry(I.first_cohort(spark, d))
    return attach_industry(rows, I.table(spark, d, "industry_groups"))


def exit_curve_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-cohort exit curves per industry group, each over its own size."""
    return C.exit_curve(_industry_cohort(spark, data_dir), ["industry_group"])


def exit_curve_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-cohort exit curves per region, each over its own size."""
    rows = attach_region(I.first_cohort(spark, data_dir), I.table(spark, data_dir, "county_regions"))
    return C.exit_curve(rows, ["region"])


def exit_curve_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-cohort exit curves per age band at entry, each band over its own size.

    A person's band is taken at their entry week; people without a
    plausible age (14-99) are left out.
    """
    rows = X.with_age_band(I.first_cohort(spark, data_dir), at="byr_start_week")
    return C.exit_curve(rows, ["age_band"])


def top_exit_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exit curves of the five industry groups largest at week 1."""
    curves = exit_curve_by_industry(spark, data_dir)
    return C.top_exit_curves(curves, "industry_group", 5) \
        .select("industry_group", F.col("rank").cast("int"), "week_number", "claimant_count", "stay_pct")


def publishable_exit_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regional exit-curve rows that pass the minimum-cell rule for rates."""
    return D.suppress_rates(exit_curve_by_region(spark, data_dir), "claimant_count", "cohort_start_pop") \
        .select("region", "week_number", "claimant_count", "cohort_start_pop", "total_exits", "stay_pct",
                "exit_pct")


def exit_curve_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the publishable regional curves beside their counts as CSV; refuse on a small figure."""
    staged = new_work_dir(spark, "exit-curve")
    publishable_exit_curve(spark, data_dir).write.parquet(staged)
    rows = spark.read.parquet(staged)
    table = rows.select("region", "week_number", "stay_pct", "exit_pct")
    support = rows.select("region", "week_number", "claimant_count", "cohort_start_pop", "total_exits")
    D.export_bundle(table, support, new_work_dir(spark, "exit-curve-export"), ["claimant_count", "cohort_start_pop", "total_exits"],
                    zero_ok=["total_exits"])
    return table


def cross_section_vs_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock (people claiming in a week) against inflow (people who entered that week)."""
    rows = C.new_regular_claims(I.analysis_rows(spark, data_dir))
    week = F.lit(I.STOCK_FLOW_WEEK).cast("date")
    stock = rows.where(F.col("week_end_date") == week).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("ssn").alias("n_people"))
    flow = rows.where(F.col("byr_start_week") == week).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("ssn").alias("n_people"))
    return (stock.select(F.lit("cross_section").alias("view"), "n_rows", "n_people")
            .unionByName(flow.select(F.lit("cohort").alias("view"), "n_rows", "n_people")))


def exit_curve_by_prior_wage_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-cohort exit curves per band of prior-year wages; people without such wages form the null band."""
    wages = F.col("wages_2019")
    band = (F.when(wages < 10_000, "under 10000").when(wages < 25_000, "10000-25000")
            .when(wages < 50_000, "25000-50000").when(wages.isNotNull(), "50000 and over"))
    rows = I.cohort_rows(spark, data_dir, with_wages=True).where("cohort = 'cohort1'")
    return C.exit_curve(rows.withColumn("wage_band", band), ["wage_band"])


def two_week_exit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishable exit rates per industry and two-week period, with small industries merged.

    Coarser periods and groups hide fewer figures than single weeks would.
    """
    rows = _industry_cohort(spark, data_dir)
    merged = D.merge_small_groups(rows, "industry_group")
    periods = merged.withColumn("period", F.ceil(F.col("week_number") / 2).cast("int"))
    curves = C.exit_curve(periods, ["industry_group"], index="period")
    return D.suppress_rates(curves, "claimant_count", "cohort_start_pop").select(
        "industry_group", "period", "claimant_count", "cohort_start_pop", "total_exits",
        (F.col("total_exits") / F.col("cohort_start_pop")).alias("exit_pct"))
