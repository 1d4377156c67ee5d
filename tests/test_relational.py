"""Table helpers and relational primitives on small tables."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseload.functions import dates
from caseload.operators import relational as R
from caseload.session import new_work_dir
from caseload.sources import tables


def test_not_in_subquery_is_emptied_by_a_null(spark):
    a = spark.createDataFrame([(1,), (2,), (None,)], "x int")
    b = spark.createDataFrame([(2,)], "y int")
    assert sorted(r["x"] for r in R.not_in_subquery(a, b, "x", "y").collect()) == [1]
    b_null = spark.createDataFrame([(2,), (None,)], "y int")
    assert R.not_in_subquery(a, b_null, "x", "y").count() == 0


def test_group_stat_column_and_first_per_key(spark):
    df = spark.createDataFrame([("a", 1), ("a", 3), (None, 5), (None, 7)], "g string, v int")
    got = sorted((r["g"], r["v"], r["m"]) for r in R.group_stat_column(df, ["g"], F.min("v"), "m").collect()
                 if r["g"] is not None)
    assert got == [("a", 1, 1), ("a", 3, 1)]
    nulls = [r["m"] for r in R.group_stat_column(df, ["g"], F.min("v"), "m").collect() if r["g"] is None]
    assert nulls == [5, 5]
    first = {r["g"]: r["v"] for r in R.first_per_key(df, ["g"], [F.col("v").desc()]).collect()}
    assert first == {"a": 3, None: 7}


def test_pivot_ratio_and_labels(spark):
    df = spark.createDataFrame([("p", 1, 0.5), ("p", 4, 0.7), ("q", 1, None)], "id string, lag int, v double")
    wide = {r["id"]: (r["1"], r["4"], r["8"]) for r in R.pivot_wide(df, ["id"], "lag", "v", [1, 4, 8]).collect()}
    assert wide == {"p": (0.5, 0.7, None), "q": (None, None, None)}
    r = spark.createDataFrame([(1, 3), (1, 0)], "a int, b int").select(
        R.ratio(F.col("a"), F.col("b"), 3).alias("r"), R.format_label(F.lit(0.125), "percent").alias("l")).collect()
    assert r[0]["r"] == 0.333 and r[1]["r"] is None and r[0]["l"] == "12.5%"


def test_union_distinct_and_null_profile(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x")], "k int, v string")
    b = spark.createDataFrame([(1, "x"), (2, None)], "k int, v string")
    assert R.union_distinct(a, b).count() == 2
    prof = {r["column_name"]: (r["n_null"], r["n_rows"]) for r in R.null_profile(a.unionByName(b)).collect()}
    assert prof == {"k": (0, 4), "v": (1, 4)}


def test_shift_date_clamps_leap_day(spark):
    df = spark.createDataFrame([(dt.date(2020, 2, 29),)], "d date")
    assert df.select(dates.shift_date("d", years=-1, days=1)).collect()[0][0] == dt.date(2019, 3, 1)


def test_table_helpers_append_by_name_and_replace(spark):
    root = new_work_dir(spark, "test-tables")
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])
    t = tables.ensure_table(spark, f"{root}/t", schema)
    assert t.count() == 0
    tables.append_rows(spark.createDataFrame([("a", 1)], "v string, k int"), f"{root}/t")
    got = spark.read.parquet(f"{root}/t").collect()
    assert [(r["k"], r["v"]) for r in got] == [(1, "a")]
    new = tables.reload_table(spark.createDataFrame([(2, "b", 0)], "k int, v string, extra int"), f"{root}/t2", schema)
    assert new.columns == ["k", "v"] and new.schema["k"].dataType == T.LongType()
    tables.define_view(new, "reloaded")
    assert spark.sql("SELECT count(*) FROM reloaded").collect()[0][0] == 1


def test_table_is_replaced_again_and_again(spark, tmp_path):
    path = str(tmp_path / "table")
    tables.replace_table(spark.range(3), path)
    doubled = tables.replace_table(tables.current_table(spark, path).selectExpr("id * 2 AS id"), path)
    assert sorted(r.id for r in doubled.collect()) == [0, 2, 4]
