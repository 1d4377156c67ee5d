"""Weekly claims and quarterly wages: from raw text rows to typed, deduplicated tables.

These are pure DataFrame transformations.  The stateful job that keeps a
ledger, a key map and versioned panels on storage is in `store.py`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseload.functions import codes, dates
from caseload.sources.files import RAW_CLAIM_COLUMNS

# Week-ending text that marks a known bad row in the claims file.
BAD_WEEK_TEXT = "19691231"

# Most exact copies of a raw row that are shuffled one by one.
MOST_COPIES = 1_000

# Maximum kept length of each cut text field of the cleaned panel.
TEXT_WIDTHS = {"city": 20, "zip_code": 10, "naics_code": 6, "last_employer_name": 50,
               "last_employer_account_number": 8}

# Column order of the cleaned claims panel.
PANEL_COLUMNS = [
    "ssn", "ssn_id", "id_number", "week_end_date", "certification_week", "certification_order",
    "birth_date", "gender", "race", "ethnicity", "disability", "education", "veteran_status",
    "county_fips_code", "state", "city", "zip_code", "naics_code", "occupation_major_code",
    "last_employer_name", "last_employer_account_number", "date_filed", "claim_sequence",
    "byr_start_date", "byr_end_date", "byr_start_week", "byr_sequence", "sub_program_type",
    "program_type", "claim_type", "payment_type", "certification_status", "weekly_benefit_amount",
    "max_benefit_amount", "earned_income", "total_pay", "mba_balance_orig", "last_payment_indicator",
    "date_updated",
]


def batch_date(raw: DataFrame) -> DataFrame:
    """Add `batch_date`, the certification batch parsed from `week` (MMddyy)."""
    return raw.withColumn("batch_date", dates.parse_batch_date("week"))


def new_batches(raw: DataFrame, loaded: DataFrame | None = None) -> DataFrame:
    """Raw rows of batches not in the `loaded` ledger, without the known bad week date.

    `loaded` has one `batch_date` column, a row per loaded batch.  Rows whose batch does not parse are kept,
    since they cannot match a loaded batch.  Nothing else is changed.
    """
    rows = raw.where(F.coalesce(F.col("week_end_date") != F.lit(BAD_WEEK_TEXT), F.lit(True)))
    if loaded is None:
        return rows
    ledger = loaded.select(F.col("batch_date").alias("__loaded")).distinct()
    tagged = rows.withColumn("__batch", dates.parse_batch_date("week"))
    return (tagged.join(ledger, tagged["__batch"] == ledger["__loaded"], "left_anti")
            .drop("__batch"))


def row_fingerprint() -> Column:
    """MD5 of the 32 raw fields joined by '|' (null as empty): a repeatable tie-breaker.

    Among differing rows of one person, week and batch, the one with the
    largest fingerprint is kept, so every run and engine keeps the same row.
    """
    return F.md5(F.concat_ws("|", *[F.coalesce(F.col(c), F.lit("")) for c in RAW_CLAIM_COLUMNS]))


def standardize_claims(raw: DataFrame, fingerprint: bool = False) -> DataFrame:
    """Cast, rename and recode raw claim rows; one output row per input row.

    Dates parse from their delivered patterns, codes and money become int,
    flags become 1/0, the county code is zero-padded to three characters and
    text fields are cut to their kept lengths.  Unparseable values are null.
    With `fingerprint` the raw row's fingerprint is kept for deduplication.
    """
    i = codes.to_int
    extra = [row_fingerprint().alias("row_fingerprint")] if fingerprint else []
    return raw.select(*extra,
        F.col("social_security_number").alias("ssn"),
        F.col("claimant_id_number").try_cast("bigint").alias("id_number"),
        dates.parse_compact_date("week_end_date").alias("week_end_date"),
        dates.parse_batch_date("week").alias("certification_week"),
        dates.parse_iso_date("claimant_birth_date").alias("birth_date"),
        i("gender").alias("gender"),
        i("race").alias("race"),
        i("ethnic").alias("ethnicity"),
        i("claimant_disability").alias("disability"),
        i("claimant_education_").alias("education"),
        codes.yes_flag("veteran_status").alias("veteran_status"),
        codes.pad_code("claimant_county_resident", 3).alias("county_fips_code"),
        codes.cut_text("claimant_state", 2).alias("state"),
        codes.cut_text("city", TEXT_WIDTHS["city"]).alias("city"),
        codes.cut_text("zip_code", TEXT_WIDTHS["zip_code"]).alias("zip_code"),
        codes.cut_text("industry", TEXT_WIDTHS["naics_code"]).alias("naics_code"),
        i("standard_occupation_code").alias("occupation_system_code"),
        codes.cut_text("last_employer_name", TEXT_WIDTHS["last_employer_name"]).alias("last_employer_name"),
        codes.cut_text("last_employer_account_number",
                       TEXT_WIDTHS["last_employer_account_number"]).alias("last_employer_account_number"),
        dates.parse_iso_date("date_filed").alias("date_filed"),
        dates.parse_compact_date("benefit_year_end").alias("byr_end_date"),
        i("sub_program_type").alias("sub_program_type"),
        i("program_type").alias("program_type"),
        i("claim_type").alias("claim_type"),
        i("payment_type").alias("payment_type"),
        i("certification_status").alias("certification_status"),
        i("weekly_benefit_amount").alias("weekly_benefit_amount"),
        i("max_benefit_amount").alias("max_benefit_amount"),
        i("earned_income").alias("earned_income"),
        i("total_pay").alias("total_pay"),
        i("mba_balance").alias("mba_balance_orig"),
        codes.yes_flag("last_payment_indicator").alias("last_payment_indicator"),
    )


def count_frequent_copies(std: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """The rows with `__copies`, how many rows each stands for.

    A row with more than `most` exact copies comes once with their number, which
    is counted where the copies lie; all other rows stay as they are.  So whole
    rows are only shuffled here when there are such copies.
    """
    rows = std.withColumn("__same", F.xxhash64(*(["row_fingerprint"] if "row_fingerprint" in std.columns else std.columns)))
    # Broadcast, as it has at most one row per `most` rows of the table.
    frequent = F.broadcast(rows.groupBy("__same").agg(F.count(F.lit(1)).alias("__n"))
                           .where(F.col("__n") > most).select("__same"))
    others = rows.join(frequent, "__same", "left_anti").select(*std.columns, F.lit(1).cast("bigint").alias("__copies"))
    counted = (rows.join(frequent, "__same", "left_semi").groupBy(*std.columns)
               .agg(F.count(F.lit(1)).alias("__copies")))
    return others.unionByName(counted)


def dedupe_claims(std: DataFrame, key: Sequence[str] = ("ssn", "week_end_date"),
                  batch: str = "certification_week") -> DataFrame:
    """One row per person and benefit week; the latest certification batch wins.

    Adds `certification_order` (newest week first among a person's rows of
    one batch) and `claim_sequence` (oldest week first among a person's rows
    of one filing), both counted before deduplication, so repeats leave gaps;
    tied rows share the lower number.  Differing rows of the winning batch
    are decided by `row_fingerprint` when present.

    Rows are shuffled once, on the person; the three windows all refine that
    partitioning.  Rows with very many exact copies are counted beforehand
    (`count_frequent_copies`), so no group of copies lands whole in one task.
    A person's distinct rows are bounded by weeks times batches, so no window
    partition grows with the table.  Positions count copies: a row's position
    is one plus the copies of all rows strictly before it in the window's order.
    """
    entity = key[0]
    period = key[1]
    by_person = count_frequent_copies(std).repartition(entity)
    upto = (Window.unboundedPreceding, Window.currentRow)

    def position(part, order):
        w = Window.partitionBy(*part).orderBy(order)
        # Same partitioning and order for both frames, so Spark sorts once.
        before_and_peers = F.sum("__copies").over(w.rangeBetween(*upto))
        peers = F.sum("__copies").over(w.rangeBetween(Window.currentRow, Window.currentRow))
        return (before_and_peers - peers + 1).cast("int")

    tie = [F.col("row_fingerprint").desc()] if "row_fingerprint" in std.columns else []
    pick_w = Window.partitionBy(*key).orderBy(F.col(batch).desc_nulls_last(), *tie)
    return (by_person
            .withColumn("certification_order", position([entity, batch], F.col(period).desc_nulls_last()))
            .withColumn("claim_sequence", position([entity, "date_filed"], F.col(period).asc_nulls_last()))
            .withColumn("__pick", F.row_number().over(pick_w))
            .where(F.col("__pick") == 1)
            .drop("__pick", "__copies", "row_fingerprint"))


def benefit_calendar(df: DataFrame, year_end: str = "byr_end_date", period: str = "week_end_date") -> DataFrame:
    """Benefit-year start, entry week (first Saturday after the start) and week sequence."""
    return (df.withColumn("byr_start_date", dates.year_start(year_end))
            .withColumn("byr_start_week", dates.next_saturday("byr_start_date"))
            .withColumn("byr_sequence", dates.week_number(period, "byr_start_week")))


def attach_occupation(df: DataFrame, occupations: DataFrame) -> DataFrame:
    """Occupation major group from the system occupation code; null without a match."""
    occ = occupations.select(F.col("system_occ_code").alias("occupation_system_code"), "occupation_major_code")
    return df.join(occ, "occupation_system_code", "left")


def clean_claims(raw: DataFrame, occupations: DataFrame, as_of: str | None = None,
                 loaded: DataFrame | None = None) -> DataFrame:
    """Raw claim rows to the cleaned panel, without surrogate keys.

    Drops the bad week date and already loaded batches, casts, deduplicates
    (latest batch wins), adds the benefit calendar and occupation group and
    stamps the load date.
    """
    std = standardize_claims(new_batches(raw, loaded), fingerprint=True)
    panel = dedupe_claims(std)
    panel = benefit_calendar(panel)
    panel = attach_occupation(panel, occupations)
    return panel.withColumn("date_updated", dates.load_stamp(as_of)).drop("occupation_system_code")


def quarantine_claims(raw: DataFrame) -> DataFrame:
    """Raw rows that fail a load check, with the first failing check as `reason`.

    Checks in order: bad_week_date, not_saturday, bad_batch, bad_year_end,
    bad_amount.  Text is tested as delivered.
    """
    week = dates.parse_compact_date("week_end_date")
    reason = (F.when((F.col("week_end_date") == BAD_WEEK_TEXT) | week.isNull(), "bad_week_date")
              .when(F.dayofweek(week) != 7, "not_saturday")
              .when(dates.parse_batch_date("week").isNull(), "bad_batch")
              .when(dates.parse_compact_date("benefit_year_end").isNull(), "bad_year_end")
              .when(~codes.is_integer_text("total_pay") | ~codes.is_integer_text("weekly_benefit_amount"),
                    "bad_amount"))
    return raw.withColumn("reason", reason)


def split_quarantine(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(passing rows, failing rows with reason) of quarantine_claims."""
    checked = quarantine_claims(raw)
    return (checked.where(F.col("reason").isNull()).drop("reason"),
            checked.where(F.col("reason").isNotNull()))


def wage_rows_in_period(raw_wages: DataFrame) -> DataFrame:
    """Wage rows whose year and quarter match their file, with a person and a 10-character employer."""
    fy = F.substring("file_period", 1, 4).try_cast("int")
    fq = F.substring("file_period", 6, 1).try_cast("int")
    return (raw_wages.where((F.col("year") == fy) & (F.col("quarter") == fq) & F.col("ssn").isNotNull())
            .withColumn("empr_no", F.substring("empr_no", 1, 10)))


WAGE_KEY = ["year", "quarter", "ssn", "empr_no"]


def wage_key_values(rows: DataFrame) -> DataFrame:
    """Per wage key: distinct amounts (null counts as one), rows, and the amount when single."""
    return rows.groupBy(*WAGE_KEY).agg(
        (F.count_distinct("wage") + F.max(F.col("wage").isNull().cast("int"))).alias("n_values"),
        F.count(F.lit(1)).alias("n_rows"),
        F.max("wage").alias("wage"))


def wage_key_conflicts(raw_wages: DataFrame) -> DataFrame:
    """Wage keys with two or more different amounts after the in-file period check."""
    return (wage_key_values(wage_rows_in_period(raw_wages))
            .where(F.col("n_values") >= 2)
            .select(*WAGE_KEY, F.col("n_values").cast("bigint"), F.col("n_rows").cast("bigint")))


def clean_wages(raw_wages: DataFrame, as_of: str | None = None) -> DataFrame:
    """One typed row per wage key; conflicting keys are left out, never summed."""
    values = wage_key_values(wage_rows_in_period(raw_wages))
    return (values.where(F.col("n_values") == 1)
            .select(*WAGE_KEY, F.col("wage").cast("decimal(18,2)").alias("wage"))
            .withColumn("date_updated", dates.load_stamp(as_of)))


def annual_wages(wages: DataFrame, year: int) -> DataFrame:
    """Each person's total wage over one calendar year; exact decimals, nulls skipped."""
    return (wages.where(F.col("year") == year)
            .groupBy("ssn").agg(F.sum("wage").cast("decimal(28,2)").alias("wages")))


def build_analysis_table(panel: DataFrame, yearly_wages: DataFrame | None, since: str) -> DataFrame:
    """Panel rows from `since` on with the person's prior-year wage total attached.

    Wages are aggregated per person before the join, so the join is one row
    per person on the wage side and the panel's grain is unchanged.
    """
    rows = panel.where(F.col("week_end_date") >= F.lit(since).cast("date"))
    if yearly_wages is None:
        return rows
    w = yearly_wages.select("ssn", F.col("wages").alias("wages_2019"))
    return rows.join(w, "ssn", "left")
