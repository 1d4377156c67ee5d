"""Calendar and code helpers on hand-checked dates and codes."""

import datetime as dt

from pyspark.sql import functions as F

from caseload.functions import codes, dates


def _one(spark, expr, value, typ="date"):
    df = spark.createDataFrame([(value,)], f"v {typ}")
    return df.select(expr(F.col("v")).alias("r")).collect()[0]["r"]


def test_next_saturday_moves_a_full_week_from_saturday(spark):
    f = dates.next_saturday
    assert _one(spark, f, dt.date(2020, 3, 27)) == dt.date(2020, 3, 28)
    assert _one(spark, f, dt.date(2020, 3, 28)) == dt.date(2020, 4, 4)
    assert _one(spark, f, dt.date(2020, 3, 29)) == dt.date(2020, 4, 4)


def test_epi_week_numbers(spark):
    f = dates.epi_week
    assert _one(spark, f, dt.date(2019, 12, 29)) == 1
    assert _one(spark, f, dt.date(2020, 1, 4)) == 1
    assert _one(spark, f, dt.date(2020, 3, 28)) == 13
    assert _one(spark, f, dt.date(2020, 6, 27)) == 26
    assert _one(spark, f, dt.date(2021, 1, 2)) == 53
    assert _one(spark, f, dt.date(2021, 1, 3)) == 1


def test_week_number_truncates_toward_zero(spark):
    df = spark.createDataFrame([(dt.date(2020, 3, 27), dt.date(2020, 3, 28)),
                                (dt.date(2020, 3, 20), dt.date(2020, 3, 28)),
                                (dt.date(2020, 6, 20), dt.date(2020, 3, 28))], "e date, s date")
    got = [r[0] for r in df.select(dates.week_number("e", "s")).collect()]
    assert got == [1, 0, 13]


def test_week_ending_is_saturday_on_or_after(spark):
    assert _one(spark, dates.week_ending, dt.date(2020, 1, 5)) == dt.date(2020, 1, 11)
    assert _one(spark, dates.week_ending, dt.date(2020, 1, 11)) == dt.date(2020, 1, 11)


def test_benefit_year_start_and_entry_week(spark):
    df = spark.createDataFrame([(dt.date(2021, 3, 21), dt.date(2020, 4, 11))], "byr_end_date date, week_end_date date")
    from caseload.operators.ingest import benefit_calendar
    r = benefit_calendar(df).collect()[0]
    assert r["byr_start_date"] == dt.date(2020, 3, 22)
    assert r["byr_start_week"] == dt.date(2020, 3, 28)
    assert r["byr_sequence"] == 3


def test_recode_labels_and_nulls(spark):
    df = spark.createDataFrame([(1, 3, 23), (2, 6, 13), (9, None, None)], "gender int, race int, education int")
    rows = df.select(codes.demographic_label("gender"), codes.demographic_label("race"),
                     codes.demographic_label("education")).collect()
    assert [tuple(r) for r in rows] == [("Male", "Other_race", "Master_or_higher"),
                                        ("Female", "Other_race", "Less_than_HS"),
                                        ("Unknown", "Unknown", "Other")]


def test_pad_code_pads_then_cuts(spark):
    df = spark.createDataFrame([("7",), ("43",), ("043",), ("1234",), (None,)], "c string")
    got = [r[0] for r in df.select(codes.pad_code("c", 3)).collect()]
    assert got == ["007", "043", "043", "123", None]


def test_not_in_keeps_nulls(spark):
    df = spark.createDataFrame([("00",), ("11",), (None,)], "c string")
    assert df.where(codes.not_in("c", ["0", "00", "99"])).count() == 2


def test_integer_text_is_tested_as_delivered(spark):
    df = spark.createDataFrame([("12",), (" 12",), ("12.5",), ("-3",), ("99999999999",), (None,)], "c string")
    got = [r[0] for r in df.select(codes.is_integer_text("c")).collect()]
    assert got == [True, False, False, True, False, False]
