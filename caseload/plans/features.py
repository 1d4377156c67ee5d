"""Feature jobs: entry repair, labels, person snapshots, area lags, imputation, scaling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.operators import cohort as C
from caseload.operators import features as M
from caseload.operators.crosswalks import attach_region
from caseload.operators.relational import null_profile
from caseload.plans import inputs as I
from caseload.session import new_work_dir

NUMERIC_FEATURES = ["age", "avg_total_pay", "avg_spend_1", "avg_spend_4", "avg_spend_8", "wages_2019"]
CATEGORICAL_FEATURES = ["gender", "race", "ethnicity", "disability", "education", "industry", "occupation_code"]


def repaired_rows(spark, d, with_wages=False):
    return C.repair_entry(I.cohort_rows(spark, d, with_wages))


def repair_entry_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """One entry week per person and cohort, their earliest, with weeks renumbered."""
    return repaired_rows(spark, data_dir).select("ssn", "cohort", "week_end_date", "entry_week", "week_number")


def duration_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label 1 for people present in all of their first 13 weeks."""
    return C.duration_label(repaired_rows(spark, data_dir), I.HORIZON, I.MIN_PERIODS) \
        .select("ssn", "cohort", "stay_weeks", "label")


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each label per cohort."""
    return C.label_balance(duration_labels(spark, data_dir)).select("cohort", "label", "n", "share")


SNAPSHOT_INPUTS = ["claim_certifications", "occupation_codes", "wage_records", "industry_groups"]


def snapshot(spark, d):
    """Person snapshots of both cohorts, written once and reused by the feature and scoring jobs."""
    return I.published(spark, d, "snapshot", SNAPSHOT_INPUTS, lambda: M.entity_snapshot(
        repaired_rows(spark, d, with_wages=True), I.table(spark, d, "industry_groups"), I.HORIZON))


def claimant_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per cohort member from their first week, with age and mean pay."""
    return snapshot(spark, data_dir).select(
        "ssn", "cohort", "gender", "race", "ethnicity", "disability", "education", "industry",
        "occupation_code", "county_fips_code", "age", "avg_total_pay", "wages_2019")


def weekly_spend(spark, d):
    return M.resample_weekly(I.table(spark, d, "daily_spend"), I.HOME_STATE)


def weekly_county_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home-state daily spending averaged into Sunday-to-Saturday weeks."""
    return weekly_spend(spark, data_dir).select("county_fips_code", "week_end_date", "avg_spend", "n_days")


def lagged(spark, d, snap=None):
    snap = snap if snap is not None else snapshot(spark, d)
    return M.lagged_features(snap, weekly_spend(spark, d), I.COHORT_ANCHORS)


def lagged_spend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """County spending 1, 4 and 8 weeks before each cohort's anchor week, per member."""
    return lagged(spark, data_dir).select("ssn", "cohort", "avg_spend_1", "avg_spend_4", "avg_spend_8")


def imputed(spark, d, snap=None):
    snap = snap if snap is not None else snapshot(spark, d)
    return M.impute_group_mean(snap, "wages_2019", "education", "wages_2019_filled")


def impute_prior_wages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing prior wages filled with the education group's mean over both cohorts."""
    return imputed(spark, data_dir).select("ssn", "cohort", "wages_2019_filled", "was_missing")


def feature_rows(spark, d):
    """Snapshot with imputed wages and lags (people without area data dropped), then scaled."""
    snap = imputed(spark, d, snapshot(spark, d))
    snap = snap.withColumn("wages_2019", F.col("wages_2019_filled"))
    with_lags = lagged(spark, d, snap)
    return M.standardize_by(with_lags, NUMERIC_FEATURES, "cohort")


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric features z-scored within each cohort."""
    return feature_rows(spark, data_dir).select("ssn", "cohort", *[f"{c}_scaled" for c in NUMERIC_FEATURES])


def training_rows(spark, d):
    rows = feature_rows(spark, d)
    labels = C.duration_label(repaired_rows(spark, d), I.HORIZON, I.MIN_PERIODS).select("ssn", "cohort", "label")
    return rows.join(labels, ["ssn", "cohort"]).select(
        "ssn", "cohort", "label", "entry_week", *CATEGORICAL_FEATURES, *[f"{c}_scaled" for c in NUMERIC_FEATURES])


TRAINING_INPUTS = SNAPSHOT_INPUTS + ["daily_spend"]


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model table: label, seven categorical and six scaled numeric features per member.

    Written once to shared storage and reused by every model fit; the
    missing counts of prior wages before and after imputation are written
    beside it.
    """
    def build():
        snap = snapshot(spark, data_dir)
        before = null_profile(snap.select("wages_2019")).withColumn("stage", F.lit("before_imputation"))
        after = null_profile(imputed(spark, data_dir, snap).select(F.col("wages_2019_filled").alias("wages_2019"))) \
            .withColumn("stage", F.lit("after_imputation"))
        I.published(spark, data_dir, "missing-counts", TRAINING_INPUTS, lambda: before.unionByName(after))
        return training_rows(spark, data_dir)
    return I.published(spark, data_dir, "training-table", TRAINING_INPUTS, build)


FIRST_PAY_FEATURES = ["first_pay" if c == "avg_total_pay" else c for c in NUMERIC_FEATURES]


def leak_free_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model table with features that rest neither on later weeks nor on the test cohort.

    Pay is that of the first week, and what fills and scales the features is
    measured on the first cohort alone. These means and deviations are saved
    beside the table, to prepare later entrants with.
    """
    root = new_work_dir(spark, "leak-free")
    repaired = repaired_rows(spark, data_dir)
    pay = repaired.groupBy("ssn", "cohort").agg(F.min_by("total_pay", "week_end_date").alias("first_pay"))
    people = snapshot(spark, data_dir).join(pay, ["ssn", "cohort"])
    M.group_means(people.where("cohort = 'cohort1'"), "wages_2019", "education").write.parquet(f"{root}/wage_means")
    means = spark.read.parquet(f"{root}/wage_means")
    rows = lagged(spark, data_dir, M.fill_group_mean(people, means, "wages_2019", "education", "wages_2019"))
    M.fit_scales(rows.where("cohort = 'cohort1'"), FIRST_PAY_FEATURES).write.parquet(f"{root}/scales")
    rows = M.scale_like(rows, spark.read.parquet(f"{root}/scales"), FIRST_PAY_FEATURES)
    labels = C.duration_label(repaired, I.HORIZON, I.MIN_PERIODS)
    rows.join(labels, ["ssn", "cohort"]).select(
        "ssn", "cohort", "label", "entry_week", *CATEGORICAL_FEATURES, *[f"{c}_scaled" for c in FIRST_PAY_FEATURES]
    ).write.parquet(f"{root}/table")
    return spark.read.parquet(f"{root}/table")


def regional_training_table(spark: SparkSession, data_dir: str, region: str = "Metro Core") -> DataFrame:
    """The model table of one region, built from the weeks that people lived there and from nothing else.

    The people of every region and cohort are counted and written beside it.
    """
    root = new_work_dir(spark, "regional-training")
    rows = attach_region(I.cohort_rows(spark, data_dir, with_wages=True), I.table(spark, data_dir, "county_regions"))
    C.cohort_size(rows, ["region", "cohort"]).write.parquet(f"{root}/people")
    repaired = C.repair_entry(rows.where(F.col("region") == region))
    people = M.entity_snapshot(repaired, I.table(spark, data_dir, "industry_groups"), I.HORIZON)
    filled = M.impute_group_mean(people, "wages_2019", "education", "wages_2019")
    scaled = M.standardize_by(lagged(spark, data_dir, filled), NUMERIC_FEATURES, "cohort")
    labels = C.duration_label(repaired, I.HORIZON, I.MIN_PERIODS)
    scaled.join(labels, ["ssn", "cohort"]).select(
        "ssn", "cohort", "label", "entry_week", *CATEGORICAL_FEATURES, *[f"{c}_scaled" for c in NUMERIC_FEATURES]
    ).write.parquet(f"{root}/table")
    return spark.read.parquet(f"{root}/table")


def dummy_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """People per level of each categorical input and of the label, in training and test sets."""
    rows = training_table(spark, data_dir).withColumn(
        "split", F.when(F.col("cohort") == "cohort1", "train").otherwise("test"))
    return M.dummy_counts(rows, CATEGORICAL_FEATURES + ["label"], "split")
