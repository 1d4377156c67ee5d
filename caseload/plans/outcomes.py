"""Outcome jobs: used-up benefits, wages before and after claims, and reporting delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.functions import dates
from caseload.operators import ingest
from caseload.operators import outcomes as O
from caseload.plans import inputs as I
from caseload.plans.features import repaired_rows


def benefit_exhaustion_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each cohort that has used up its benefits by each week since entry."""
    return O.exhaustion_curve(repaired_rows(spark, data_dir))


def _earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly earnings from all wage files, those that followed the study's included."""
    files = ["wage_records", "later_wage_records"]

    def build() -> DataFrame:
        first, later = (I.table(spark, data_dir, name) for name in files)
        return O.quarterly_earnings(ingest.clean_wages(first.unionByName(later)))

    return I.published(spark, data_dir, "quarterly-earnings", files, build)


def wage_recovery_after_exit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each cohort with wages in each quarter after the one of their last claim week."""
    people = I.cohort_rows(spark, data_dir).groupBy("ssn", "cohort").agg(F.max("week_end_date").alias("last_week"))
    found = O.earnings_around(people, dates.quarter_of("last_week"), _earnings(spark, data_dir))
    return found.where("distance >= 1").select(
        "cohort", F.col("distance").alias("quarters_after"), "n_people", F.col("n_paid").alias("n_with_wages"),
        (F.col("n_paid") / F.col("n_people")).alias("wage_share"))


def earnings_around_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean quarterly earnings of each cohort before, during and after the claim, people without wages included."""
    people = repaired_rows(spark, data_dir).groupBy("ssn", "cohort").agg(F.min("entry_week").alias("entry_week"))
    found = O.earnings_around(people, dates.quarter_of("entry_week"), _earnings(spark, data_dir))
    return found.select("cohort", F.col("distance").alias("quarters_from_entry"), "n_people", "n_earning",
                        (F.col("total_earnings").cast("double") / F.col("n_people")).alias("mean_earnings"))


def weekly_count_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each week's claimants that was known by the number of weeks after its end."""
    raw = I.table(spark, data_dir, "claim_certifications").select(
        F.col("social_security_number").alias("ssn"), dates.parse_compact_date("week_end_date").alias("week_end_date"),
        dates.parse_batch_date("week").alias("batch_date"))
    return O.reporting_delay(I.stock_rows(spark, data_dir), raw)
