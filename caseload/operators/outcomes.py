"""What becomes of claimants: exhausted benefits, later wages and how late claims are reported."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseload.functions import dates


def exhaustion_curve(rows: DataFrame, final: str = "last_payment_indicator", by: str = "cohort",
                     entity: str = "ssn", index: str = "week_number") -> DataFrame:
    """Share of each cohort that has had a final payment by each week since entry.

    People enter this state with their first final payment and never leave
    it, even if they claim again. One row per cohort and week from 1 in which
    the cohort has any row; earlier final payments count from the start.
    """
    people = rows.groupBy(entity, by).agg(F.min(F.when(F.col(final) == 1, F.col(index))).alias(index))
    ends = people.groupBy(by, index).agg(F.count("*").alias("people"), F.lit(False).alias("shown"))
    weeks = rows.groupBy(by, index).agg(F.lit(0).cast("bigint").alias("people"), F.lit(True).alias("shown"))
    # From here on there is a row or two per cohort and week.
    events = ends.unionByName(weeks).groupBy(by, index).agg(F.sum("people").alias("people"), F.max("shown").alias("shown"))
    cohort = Window.partitionBy(by)
    exhausted = F.sum(F.when(F.col(index).isNotNull(), F.col("people")).otherwise(0))
    return (events.withColumn("cohort_size", F.sum("people").over(cohort))
            .withColumn("n_exhausted", exhausted.over(cohort.orderBy(index)))
            .where(F.col("shown") & (F.col(index) >= 1))
            .select(by, F.col(index).cast("int").alias(index), "cohort_size", "n_exhausted",
                    (F.col("n_exhausted") / F.col("cohort_size")).alias("exhausted_share")))


def quarterly_earnings(wages: DataFrame) -> DataFrame:
    """Per person and quarter: all employers' wages together, and whether any of them is above zero."""
    return wages.groupBy("ssn", dates.quarter_number("year", "quarter").alias("quarter")).agg(
        F.coalesce(F.sum("wage"), F.lit(0)).alias("earnings"), F.max(F.coalesce(F.col("wage") > 0, F.lit(False))).alias("paid"))


def earnings_around(people: DataFrame, event: Column, earnings: DataFrame, by: str = "cohort") -> DataFrame:
    """Earnings by the number of quarters from an event in each person's life, such as entry or exit.

    `people` has a row per person and cohort, `event` is the quarter number of
    the event and `earnings` comes from `quarterly_earnings`. A quarter that
    the wage files do not cover at all says nothing, so each distance counts
    the people whose quarter is covered: n_people. Of these, n_paid have a
    wage above zero and n_earning earn more than zero in all; total_earnings is
    their sum. People without wages take part without a row of their own.
    """
    people = people.withColumn("event", event)
    covered = earnings.select(F.col("quarter")).distinct()  # as many as the calendar has
    base = (people.groupBy(by, "event").count().crossJoin(F.broadcast(covered))
            .groupBy(by, (F.col("quarter") - F.col("event")).alias("distance")).agg(F.sum("count").alias("n_people")))
    found = (people.join(earnings, "ssn").groupBy(by, (F.col("quarter") - F.col("event")).alias("distance"))
             .agg(F.count_if("paid").alias("n_paid"), F.count_if(F.col("earnings") > 0).alias("n_earning"),
                  F.sum("earnings").alias("total_earnings")))
    return base.join(found, [by, "distance"], "left").na.fill(0, ["n_paid", "n_earning"]).withColumn(
        "total_earnings", F.coalesce("total_earnings", F.lit(0)))


def reporting_delay(people: DataFrame, raw: DataFrame, period: str = "week_end_date",
                    key: Sequence[str] = ("ssn",)) -> DataFrame:
    """How complete each week's count was by the number of weeks after its end.

    `people` has a row per person and week to count, `raw` the claim rows as
    delivered, with the date `batch_date` of their batch. A person's week is
    known from its earliest batch on; corrections and repeats do not move it.
    People without a readable batch date count in the total alone.
    """
    first = raw.groupBy(*key, period).agg(F.min("batch_date").alias("known_from"))
    late = dates.weeks_between("known_from", period)
    counts = (people.select(*key, period).join(first, [*key, period], "left")
              .groupBy(period, late.alias("weeks_late")).agg(F.count("*").alias("n_new")))
    week = Window.partitionBy(period)  # a row per delay
    return (counts.withColumn("n_total", F.sum("n_new").over(week)).where("weeks_late is not null")
            .withColumn("n_known", F.sum("n_new").over(week.orderBy("weeks_late")))
            .select(period, "weeks_late", "n_new", "n_known", "n_total",
                    (F.col("n_known") / F.col("n_total")).alias("known_share")))
