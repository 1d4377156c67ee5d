"""The weekly load: batch selection, deduplication, key map, versioned store and quarantine."""

import datetime as dt

from pyspark.sql import functions as F

from caseload.operators import ingest
from caseload.sources import files
from tests.rows import person, raw_rows


def occupations(spark):
    return spark.createDataFrame([(35, "35")], "system_occ_code int, occupation_major_code string")


def test_latest_batch_wins_across_new_year(spark):
    raw = raw_rows(spark, [
        {"week_end_date": "20201219", "week": "122620", "total_pay": "100"},
        {"week_end_date": "20201219", "week": "010221", "total_pay": "200"},
    ])
    panel = ingest.clean_claims(raw, occupations(spark)).collect()
    assert len(panel) == 1
    assert panel[0]["total_pay"] == 200
    assert panel[0]["certification_week"] == dt.date(2021, 1, 2)


def test_bad_week_rows_drop_and_sequences_leave_gaps(spark):
    raw = raw_rows(spark, [
        {"week_end_date": "19691231"},
        {"week_end_date": "20200404"},
        {"week_end_date": "20200404"},  # exact repeat
        {"week_end_date": "20200328"},
    ])
    std = ingest.standardize_claims(ingest.new_batches(raw), fingerprint=True)
    rows = {r["week_end_date"]: r for r in ingest.dedupe_claims(std).collect()}
    assert set(rows) == {dt.date(2020, 4, 4), dt.date(2020, 3, 28)}
    assert rows[dt.date(2020, 4, 4)]["certification_order"] == 1
    assert rows[dt.date(2020, 3, 28)]["certification_order"] == 3
    assert rows[dt.date(2020, 3, 28)]["claim_sequence"] == 1
    assert rows[dt.date(2020, 4, 4)]["claim_sequence"] == 2


def test_only_frequent_copies_are_counted_before_the_shuffle(spark):
    raw = raw_rows(spark, [{}] * 5 + [{"total_pay": "1"}] * 2 + [{"total_pay": "2"}])
    std = ingest.standardize_claims(raw, fingerprint=True)
    found = ingest.count_frequent_copies(std, most=2).select("total_pay", "__copies").collect()
    assert sorted(map(tuple, found)) == [(1, 1), (1, 1), (2, 1), (300, 5)]


def test_whole_claims_are_shuffled_once(spark):
    people = [{"social_security_number": person(i)} for i in range(20)]
    rows = ingest.dedupe_claims(ingest.standardize_claims(raw_rows(spark, people), fingerprint=True))
    assert len(rows.collect()) == 20
    ran = rows._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert [ln for ln in ran.splitlines() if "Exchange hashpartitioning" in ln and "__same" not in ln and "ssn" not in ln] == []
    assert sum("Exchange hashpartitioning(ssn" in ln for ln in ran.splitlines()) == 1


def test_standardize_keeps_every_row_and_parses(spark):
    raw = raw_rows(spark, [{"week_end_date": "19691231", "veteran_status": None, "claimant_county_resident": "7",
                            "city": "A" * 25, "total_pay": "x"}])
    r = ingest.standardize_claims(raw).collect()[0]
    assert r["week_end_date"] == dt.date(1969, 12, 31)
    assert r["veteran_status"] is None and r["county_fips_code"] == "007"
    assert r["city"] == "A" * 20 and r["total_pay"] is None


def test_new_batches_skips_the_ledger(spark):
    raw = raw_rows(spark, [{"week": "040620"}, {"week": "041320"}, {"week": "041320", "week_end_date": "19691231"}])
    ledger = spark.createDataFrame([(dt.date(2020, 4, 6),)], "batch_date date")
    assert [r["week"] for r in ingest.new_batches(raw, ledger).collect()] == ["041320"]


def test_quarantine_reasons_in_order(spark):
    raw = raw_rows(spark, [
        {"week_end_date": "19691231"}, {"week_end_date": "2020040"}, {"week_end_date": "20200405"},
        {"week": "13xx20"}, {"benefit_year_end": None}, {"total_pay": " 12"}, {"weekly_benefit_amount": None},
        {},
    ])
    passing, failing = ingest.split_quarantine(raw)
    assert [r["reason"] for r in failing.collect()] == [
        "bad_week_date", "bad_week_date", "not_saturday", "bad_batch", "bad_year_end", "bad_amount", "bad_amount"]
    assert passing.count() == 1


def test_wage_conflicts_are_left_out(spark):
    raw = spark.createDataFrame([
        ("2019Q1", 2019, 1, "p1", "20000001XY", 100.0), ("2019Q1", 2019, 1, "p1", "20000001XY", 100.0),
        ("2019Q1", 2019, 1, "p2", "20000001", 10.0), ("2019Q1", 2019, 1, "p2", "20000001", None),
        ("2019Q2", 2019, 1, "p3", "1", 5.0), ("2019Q3", 2019, 3, None, "1", 5.0),
    ], "file_period string, year int, quarter int, ssn string, empr_no string, wage double") \
        .withColumn("wage", F.col("wage").cast("decimal(18,2)"))
    clean = ingest.clean_wages(raw).collect()
    assert [(r["ssn"], float(r["wage"])) for r in clean] == [("p1", 100.0)]
    conflicts = ingest.wage_key_conflicts(raw).collect()
    assert [(r["ssn"], r["n_values"], r["n_rows"]) for r in conflicts] == [("p2", 2, 2)]


def test_typed_and_inferred_csv_round_trips(spark, tmp_path):
    rows = spark.createDataFrame([("007", 1, 2.5), (None, None, None), ("a,b", 3, -1.0)], "code string, n int, x double")
    files.write_csv(rows, str(tmp_path / "typed"))
    typed = files.read_csv_typed(spark, str(tmp_path / "typed"), rows.schema)
    assert sorted(map(str, typed.collect())) == sorted(map(str, rows.collect()))
    inferred = files.read_csv_inferred(spark, str(tmp_path / "typed"))
    assert dict(inferred.dtypes) == {"code": "string", "n": "int", "x": "double"}
    assert sorted(map(str, inferred.collect())) == sorted(map(str, rows.collect()))
