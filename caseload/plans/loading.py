"""Loading jobs: raw claim and wage files into the claim store, and their checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.functions import dates
from caseload.operators import ingest, relational, sampling
from caseload.operators.store import ClaimStore
from caseload.plans import inputs as I
from caseload.session import new_work_dir
from caseload.sources import files

ANALYSIS_COLUMNS = [
    "ssn", "ssn_id", "week_end_date", "byr_start_week", "sub_program_type", "program_type", "claim_type",
    "payment_type", "birth_date", "gender", "race", "ethnicity", "disability", "education",
    "county_fips_code", "naics_code", "occupation_code", "weekly_benefit_amount", "total_pay",
    "wages_2019", "date_updated",
]


def _raw(spark, d):
    return I.table(spark, d, "claim_certifications")


def load_weekly_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly load of every claim batch into a new claim store; return the panel."""
    store = ClaimStore(spark, new_work_dir(spark, "claims"))
    return store.load_claims(_raw(spark, data_dir), I.table(spark, data_dir, "occupation_codes")) \
        .select(*ingest.PANEL_COLUMNS)


def select_new_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows of batches dated on or after the split date, as if earlier ones were loaded."""
    raw = _raw(spark, data_dir)
    loaded = (ingest.batch_date(raw).where(F.col("batch_date") < F.lit(I.SPLIT_BATCH_DATE).cast("date"))
              .select("batch_date").distinct())
    return ingest.new_batches(raw, loaded).select(
        "claimant_id_number", "social_security_number", "week_end_date", "week", "total_pay",
        "program_type", "claim_type")


def standardize_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row cast and recoded, repeats and bad weeks included."""
    std = ingest.standardize_claims(_raw(spark, data_dir))
    return std.select("ssn", "week_end_date", "certification_week", "birth_date", "date_filed", "byr_end_date",
                      "gender", "education", "veteran_status", "county_fips_code", "city", "zip_code",
                      "naics_code", "last_employer_name", "last_employer_account_number", "total_pay",
                      "weekly_benefit_amount", "last_payment_indicator")


def dedupe_claim_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per person and week, latest batch winning, with the two sequence numbers."""
    std = ingest.standardize_claims(ingest.new_batches(_raw(spark, data_dir)), fingerprint=True)
    return ingest.dedupe_claims(std).select("ssn", "week_end_date", "certification_week", "certification_order",
                                            "claim_sequence", "total_pay", "payment_type")


def assign_person_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key map of every hash in the claim and wage files, written append-only to a store."""
    store = ClaimStore(spark, new_work_dir(spark, "keys"))
    claims = ingest.new_batches(_raw(spark, data_dir)).select(F.col("social_security_number").alias("ssn"))
    wages = I.table(spark, data_dir, "wage_records").select("ssn")
    return store.extend_key_map(claims.unionByName(wages)).select("ssn", "ssn_id")


def benefit_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benefit-year start, entry week and week sequence per distinct person-week-year end."""
    raw = ingest.new_batches(_raw(spark, data_dir))
    rows = raw.select(F.col("social_security_number").alias("ssn"),
                      dates.parse_compact_date("week_end_date").alias("week_end_date"),
                      dates.parse_compact_date("benefit_year_end").alias("byr_end_date"))
    rows = rows.where(F.col("week_end_date").isNotNull() & F.col("byr_end_date").isNotNull()).distinct()
    return ingest.benefit_calendar(rows).select("ssn", "week_end_date", "byr_end_date", "byr_start_date",
                                                "byr_start_week", "byr_sequence")


def upsert_claim_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load early batches, then merge the later ones into a new panel version."""
    raw = ingest.batch_date(_raw(spark, data_dir))
    split = F.lit(I.SPLIT_BATCH_DATE).cast("date")
    occ = I.table(spark, data_dir, "occupation_codes")
    store = ClaimStore(spark, new_work_dir(spark, "upsert"))
    store.load_claims(raw.where(F.col("batch_date") < split).drop("batch_date"), occ)
    merged = store.load_claims(raw.where(~F.coalesce(F.col("batch_date") < split, F.lit(False)))
                               .drop("batch_date"), occ)
    return merged.select("ssn", "week_end_date", "certification_week", "total_pay", "payment_type",
                         "byr_start_week")


def quarantine_bad_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows failing a load check, with the reason; they are set aside and the passing rows loaded."""
    passing, failing = ingest.split_quarantine(_raw(spark, data_dir))
    out = failing.select("social_security_number", "week_end_date", "week", "reason")
    root = new_work_dir(spark, "quarantine")
    failing.write.mode("errorifexists").parquet(f"{root}/failing")
    ClaimStore(spark, f"{root}/store").load_claims(passing, I.table(spark, data_dir, "occupation_codes"))
    return spark.read.parquet(f"{root}/failing").select(*out.columns)


def check_panel_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key violations of the cast but not deduplicated panel."""
    std = ingest.standardize_claims(ingest.new_batches(_raw(spark, data_dir)))
    return relational.check_primary_key(std, ["ssn", "week_end_date"]) \
        .select("ssn", "week_end_date", F.col("n_rows").cast("bigint"))


def _loaded_store(spark, data_dir, name):
    store = ClaimStore(spark, new_work_dir(spark, name))
    store.load_claims(_raw(spark, data_dir), I.table(spark, data_dir, "occupation_codes"))
    store.load_wages(I.table(spark, data_dir, "wage_records"))
    return store


def load_quarterly_wages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full wage reload into a claim store whose key map already holds the claimants.

    The claim hashes enter the key map first, as the weekly claims load
    does, so a person in both files keeps the id the claims load uses.
    """
    store = ClaimStore(spark, new_work_dir(spark, "wages"))
    store.extend_key_map(ingest.new_batches(_raw(spark, data_dir))
                         .select(F.col("social_security_number").alias("ssn")))
    return store.load_wages(I.table(spark, data_dir, "wage_records")) \
        .select("year", "quarter", "ssn", "ssn_id", "empr_no", "wage", "date_updated")


def wage_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wage keys with two or more amounts, which a load sets aside."""
    return ingest.wage_key_conflicts(I.table(spark, data_dir, "wage_records"))


def annual_wages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's 2019 wage total."""
    return I.yearly_wages(spark, data_dir).select("ssn", "wages")


def build_analysis_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored panel from 2020 on with prior-year wages; written and key-checked."""
    store = _loaded_store(spark, data_dir, "analysis")
    yearly = ingest.annual_wages(store.wages(), I.WAGE_YEAR)
    table = (ingest.build_analysis_table(store.panel(), yearly, I.ANALYSIS_SINCE)
             .withColumnRenamed("occupation_major_code", "occupation_code")
             .select(*ANALYSIS_COLUMNS))
    path = store.path("analysis")
    table.write.mode("errorifexists").parquet(path)
    written = spark.read.parquet(path)
    relational.assert_primary_key(written, ["ssn", "week_end_date"], "analysis table")
    return written


def sample_claimants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable 1% sample of people from the analysis table, all their rows; written and checked."""
    rows = I.analysis_rows(spark, data_dir, with_wages=True)
    sample = sampling.sample_entities(rows, 0.01, I.SEED).select("ssn", "week_end_date", "total_pay", "wages_2019")
    path = new_work_dir(spark, "sample")
    sample.write.mode("errorifexists").parquet(path)
    written = spark.read.parquet(path)
    relational.assert_primary_key(written, ["ssn", "week_end_date"], "sample table")
    return written


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the raw claims file."""
    return relational.null_profile(_raw(spark, data_dir))


def code_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each demographic and programme code in the cleaned panel."""
    cols = ["gender", "race", "ethnicity", "disability", "education", "program_type", "sub_program_type",
            "claim_type", "payment_type"]
    return relational.frequency_table(I.panel(spark, data_dir), cols) \
        .select("column_name", "value", F.col("n").cast("bigint"))


def read_county_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home-state county outlines with numeric centroids."""
    return files.read_county_areas(I.table(spark, data_dir, "county_areas"), I.HOME_STATE)
