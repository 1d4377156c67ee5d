"""Lands the claims table as one folder per certification batch, then streams it into a store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseload.functions.dates import parse_batch_date
from caseload.plans import inputs as I
from caseload.session import new_work_dir
from caseload.streaming.claims import stream_until_caught_up

STREAM_COLUMNS = ["ssn", "ssn_id", "week_end_date", "certification_week", "byr_start_week", "byr_sequence",
                  "program_type", "sub_program_type", "claim_type", "total_pay", "weekly_benefit_amount",
                  "county_fips_code", "naics_code", "occupation_major_code"]


#: Certification batches merged at a time.  Every merge rewrites whole months, so their number must not grow with the files.
BATCHES_AT_ONCE = 25


def land_batches(spark: SparkSession, sf_dir: str) -> str:
    """Write the raw claims as a landing folder with one sub-folder per batch (`week=...`), in order of the batches.

    A batch is one file, or a few when it is large, however many files the claims came in.
    """
    landing = new_work_dir(spark, "landing")
    (I.table(spark, sf_dir, "claim_certifications")
     .repartitionByRange(parse_batch_date("week"), "social_security_number")
     .write.partitionBy("week").parquet(landing))
    return landing


def files_at_once(spark: SparkSession, landing: str, batches: int = BATCHES_AT_ONCE) -> int:
    """How many landed files hold about the given number of batches."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(landing)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(path)
    folders = max(1, found.getDirectoryCount() - 1)  # without the landing folder itself
    return max(1, batches * found.getFileCount() // folders)


def stream_weekly_claims(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The panel after all landed batches have been merged into a new store, batch by batch."""
    landing = land_batches(spark, sf_dir)
    root = new_work_dir(spark, "stream")
    panel = stream_until_caught_up(spark, landing, f"{root}/store", f"{root}/checkpoint",
                                   I.table(spark, sf_dir, "occupation_codes"), max_files_per_trigger=files_at_once(spark, landing))
    return panel.select(*STREAM_COLUMNS)
