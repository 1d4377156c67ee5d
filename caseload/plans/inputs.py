"""Study settings and the shared derivations every job starts from."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.operators import cohort, cross_section, ingest
from caseload.session import new_work_dir
from caseload.sources.files import read_table, table_path

# Study settings of the published analysis.
HOME_STATE = "52"
ANALYSIS_SINCE = "2020-01-01"          # first week kept in the analysis table
CROSS_SECTION_SINCE = "2020-03-07"     # first week of the weekly cross-sections
WAGE_YEAR = 2019                       # prior-year wages attached to claims
COHORTS = {"cohort1": ["2020-03-28", "2020-04-04"], "cohort2": ["2020-06-27", "2020-07-04"]}
COHORT_ANCHORS = {"cohort1": "2020-03-28", "cohort2": "2020-06-27"}
STAY_AT_HOME_WEEK = "2020-03-21"       # week of the stay-at-home order
FOCUS_WEEK = "2020-04-11"              # week of the top-industry tables
RATE_WEEK = "2020-05-09"               # week of the county rate map
RATE_YEAR = 2019                       # labour-force year of the county rates
STOCK_FLOW_WEEK = "2020-03-28"         # week of the stock-versus-inflow contrast
SPLIT_BATCH_DATE = "2020-07-01"        # first batch of the second load in upsert runs
HORIZON = 13
MIN_PERIODS = 13
SCORE_THRESHOLD = 0.8
TOP_SHARE = 0.1
SEED = 42


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# Derived tables already written in this Spark application, by input signature.
_PUBLISHED: dict[tuple, str] = {}


def _signature(spark: SparkSession, data_dir: str, tables: Sequence[str]) -> tuple:
    """Size, number of files and modification time of every input folder, so changed inputs are rebuilt."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for t in tables:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, t))
        fs = path.getFileSystem(conf)
        size = fs.getContentSummary(path)
        out.append((t, size.getLength(), size.getFileCount(), fs.getFileStatus(path).getModificationTime()))
    return tuple(out)


def published(spark: SparkSession, data_dir: str, name: str, tables: Sequence[str],
              build: Callable[[], DataFrame], sort_by: Sequence[str] = ()) -> DataFrame:
    """A derived table written once per application to the shared folder and read back.

    Later jobs of the same application over unchanged inputs read the
    written table instead of rebuilding it, as analysts query a published
    analysis table; lineage is cut at the write.
    """
    key = (spark.sparkContext.applicationId, os.path.abspath(data_dir), name,
           _signature(spark, data_dir, tables))
    path = _PUBLISHED.get(key)
    if path is None:
        path = new_work_dir(spark, f"published-{name}")
        df = build()
        if sort_by:  # a filter on the first column then skips most pages of every file, without another shuffle
            df = df.sortWithinPartitions(*sort_by)
        df.write.mode("errorifexists").parquet(path)
        _PUBLISHED[key] = path
    return spark.read.parquet(path)


def panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned panel (one row per person and week), without surrogate keys."""
    return published(spark, data_dir, "panel", ["claim_certifications", "occupation_codes"],
                     lambda: ingest.clean_claims(table(spark, data_dir, "claim_certifications"),
                                                 table(spark, data_dir, "occupation_codes")),
                     sort_by=["week_end_date", "ssn"])


def loaded_wages(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.clean_wages(table(spark, data_dir, "wage_records"))


def yearly_wages(spark: SparkSession, data_dir: str, year: int = WAGE_YEAR) -> DataFrame:
    return published(spark, data_dir, f"wages-{year}", ["wage_records"],
                     lambda: ingest.annual_wages(loaded_wages(spark, data_dir), year))


def analysis_rows(spark: SparkSession, data_dir: str, with_wages: bool = False) -> DataFrame:
    """Analysis-table rows; wages are joined only when a job uses them."""
    wages = yearly_wages(spark, data_dir) if with_wages else None
    rows = ingest.build_analysis_table(panel(spark, data_dir), wages, ANALYSIS_SINCE)
    return rows.withColumnRenamed("occupation_major_code", "occupation_code")


def stock_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly cross-section: regular programme from the first study week on."""
    return cross_section.cross_section(analysis_rows(spark, data_dir), CROSS_SECTION_SINCE)


def cohort_rows(spark: SparkSession, data_dir: str, with_wages: bool = False) -> DataFrame:
    """All weekly rows of new regular claims that entered in the study cohorts' weeks."""
    rows = cohort.new_regular_claims(analysis_rows(spark, data_dir, with_wages))
    return cohort.assign_cohorts(rows, COHORTS)


def first_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_rows(spark, data_dir).where(F.col("cohort") == "cohort1")
