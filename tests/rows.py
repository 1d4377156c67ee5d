"""Builders of small raw claim rows for tests (identifiers are made up for the tests)."""

from __future__ import annotations

from caseload.sources.files import RAW_CLAIM_COLUMNS, RAW_CLAIM_SCHEMA

BASE = {
    "claimant_id_number": "1000001", "social_security_number": "a" * 64, "week_end_date": "20200404",
    "claimant_birth_date": "1980-05-01", "gender": "1", "race": "1", "ethnic": "2", "claimant_disability": "2",
    "claimant_education_": "14", "veteran_status": "N", "claimant_county_resident": "43", "claimant_state": "NQ",
    "city": "Valwood", "zip_code": "52900", "industry": "722511", "standard_occupation_code": "35",
    "last_employer_name": "Made Up Diner", "last_employer_account_number": "10000001",
    "date_filed": "2020-03-22", "benefit_year_end": "20210320", "sub_program_type": "1", "program_type": "1",
    "claim_type": "1", "payment_type": "1", "certification_status": "1", "total_pay": "300",
    "weekly_benefit_amount": "300", "earned_income": "0", "max_benefit_amount": "7800", "mba_balance": "7800",
    "week": "040620", "last_payment_indicator": "N",
}


def raw_rows(spark, rows: list[dict]):
    data = [tuple({**BASE, **r}[c] for c in RAW_CLAIM_COLUMNS) for r in rows]
    return spark.createDataFrame(data, RAW_CLAIM_SCHEMA)


def person(i: int) -> str:
    return f"{i:064x}"
