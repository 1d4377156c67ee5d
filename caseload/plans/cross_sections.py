"""Weekly cross-section jobs: claimant counts, mean pay, peaks, top groups and county rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseload.functions import codes
from caseload.operators import cross_section as X
from caseload.operators import disclosure as D
from caseload.operators.crosswalks import attach_industry, attach_region, drop_unknown_industry, industry_major
from caseload.operators.margins import protect_two_way
from caseload.operators.ranking import percentiles_by_rank
from caseload.operators.relational import join_null_safe, mean_or_null
from caseload.plans import inputs as I
from caseload.session import new_work_dir
from caseload.sources import files


def _industry_rows(spark, d):
    rows = drop_unknown_industry(I.stock_rows(spark, d))
    return attach_industry(rows, I.table(spark, d, "industry_groups"))


def _region_rows(spark, d):
    return attach_region(I.stock_rows(spark, d), I.table(spark, d, "county_regions"))


def weekly_claimants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct regular-programme claimants per benefit week from March 2020 on."""
    return X.period_counts(I.stock_rows(spark, data_dir)).select("week_end_date", "n_people")


def weekly_claimants_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct claimants per week and industry group; unknown industries dropped."""
    return X.period_counts(_industry_rows(spark, data_dir), ["industry_group", "industry_desc"]) \
        .select("week_end_date", "industry_group", "industry_desc", "n_people")


def weekly_claimants_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct claimants per week and region of residence (null region for unmatched counties)."""
    return X.period_counts(_region_rows(spark, data_dir), ["region"]).select("week_end_date", "region", "n_people")


def weekly_claimants_by_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct claimants per week and occupation major group (null group for unmapped codes)."""
    return X.period_counts(I.stock_rows(spark, data_dir), ["occupation_code"]) \
        .select("week_end_date", "occupation_code", "n_people")


def weekly_claimants_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct claimants per week and age band; implausible or missing ages left out."""
    rows = X.with_age_band(I.stock_rows(spark, data_dir))
    return X.period_counts(rows, ["age_band"]).select("week_end_date", "age_band", "n_people")


def weekly_claimants_by_demographic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct claimants per week for every label of the five demographic attributes."""
    long = X.demographic_long(I.stock_rows(spark, data_dir))
    return X.period_counts(long, ["attribute", "label"]).select("week_end_date", "attribute", "label", "n_people")


def check_weekly_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week of the cross-section: rows, distinct people and whether they agree."""
    return X.check_grain(I.stock_rows(spark, data_dir)).select("week_end_date", "n_rows", "n_people", "same_grain")


def weekly_mean_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean benefit paid per week (null when any payment is missing) and row count."""
    return X.period_means(I.stock_rows(spark, data_dir), "total_pay").select("week_end_date", "mean_pay", "n_rows")


def weekly_mean_pay_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean benefit paid and distinct people per week and industry group."""
    rows = _industry_rows(spark, data_dir)
    return (rows.groupBy("week_end_date", "industry_group")
            .agg(mean_or_null("total_pay").cast("double").alias("mean_pay"),
                 F.count_distinct("ssn").alias("n_people"))
            .select("week_end_date", "industry_group", "mean_pay", "n_people"))


def peak_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week with the most claimants overall ('ALL') and in each region; earliest on ties."""
    overall = weekly_claimants(spark, data_dir).withColumn("region", F.lit("ALL"))
    by_region = weekly_claimants_by_region(spark, data_dir).withColumn("__all", F.lit(False))
    counts = overall.withColumn("__all", F.lit(True)).unionByName(by_region)
    return X.peak_period(counts, ["__all", "region"]).select("region", "week_end_date", "n_people")


def top_industries_at_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest industry groups in the focus week, ranked."""
    counts = weekly_claimants_by_industry(spark, data_dir)
    return X.top_groups_at(counts, "industry_group", I.FOCUS_WEEK, 5) \
        .select(F.col("rank").cast("int"), "industry_group", "industry_desc", "n_people")


def top_industry_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """All weeks of the industry groups largest in the focus week, with their rank."""
    counts = weekly_claimants_by_industry(spark, data_dir)
    top = X.top_groups_at(counts, "industry_group", I.FOCUS_WEEK, 5)
    return X.top_group_trends(counts, top, "industry_group") \
        .select("week_end_date", "industry_group", F.col("rank").cast("int"), "n_people")


def county_claimant_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claimants per county in the rate week over the county labour force; 0 without claimants."""
    week = I.stock_rows(spark, data_dir).where(F.col("week_end_date") == F.lit(I.RATE_WEEK).cast("date"))
    counts = week.groupBy("county_fips_code").agg(F.count_distinct("ssn").alias("n_people"))
    lf = (I.table(spark, data_dir, "labor_force")
          .where((F.col("YEAR") == I.RATE_YEAR) & F.col("FIPS").startswith(I.HOME_STATE))
          .select(F.substring("FIPS", -3, 3).alias("county_fips_code"),
                  F.col("LABOR_FORCE").alias("labor_force"))
          .distinct())
    return X.area_rates(counts, lf).select("county_fips_code", "n_people", F.col("labor_force").cast("int"),
                                           "claimant_rate")


def county_rate_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per home-state county: publishable rate, name, centroid, outline and colour position."""
    areas = files.read_county_areas(I.table(spark, data_dir, "county_areas"), I.HOME_STATE)
    rates = county_claimant_rates(spark, data_dir)
    rates = rates.select("county_fips_code",
                         F.when(F.col("n_people") >= D.MIN_N, F.col("claimant_rate")).alias("rate"))
    joined = areas.join(rates, "county_fips_code", "left")
    span = joined.agg(F.min("rate").alias("__lo"), F.max("rate").alias("__hi"))
    pos = F.when(F.col("rate").isNull(), F.lit(None)).when(F.col("__hi") == F.col("__lo"), F.lit(0.0)) \
        .otherwise((F.col("rate") - F.col("__lo")) / (F.col("__hi") - F.col("__lo")))
    return (joined.crossJoin(F.broadcast(span)).withColumn("color_pos", pos.cast("double"))
            .select("county_fips_code", "name", "lat", "lon", F.col("rate").cast("double"), "color_pos",
                    "geometry"))


def weekly_claimants_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly counts without the partial latest week, with peak marker and two-week ticks."""
    kept = X.drop_latest_period(weekly_claimants(spark, data_dir))
    # One row per week: a bounded table.
    w = Window.orderBy(F.col("n_people").desc(), F.col("week_end_date").asc())
    first = kept.agg(F.min("week_end_date").alias("__first"))
    return (kept.withColumn("__rn", F.row_number().over(w)).crossJoin(F.broadcast(first))
            .select("week_end_date", "n_people", (F.col("__rn") == 1).alias("is_peak"),
                    (F.datediff("week_end_date", "__first") % 14 == 0).alias("tick")))


def industry_bar_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars of the focus week's industry groups, largest first, with share labels."""
    counts = weekly_claimants_by_industry(spark, data_dir).where(
        F.col("week_end_date") == F.lit(I.FOCUS_WEEK).cast("date"))
    w = Window.orderBy(F.col("n_people").desc(), F.col("industry_group").asc_nulls_last())
    total = counts.agg(F.sum("n_people").alias("__total"))
    out = (counts.withColumn("bar_order", F.row_number().over(w)).crossJoin(F.broadcast(total))
           .withColumn("share", (F.col("n_people") / F.col("__total")).cast("double")))
    return out.select(F.col("bar_order").cast("int"), "industry_group", "industry_desc", "n_people", "share",
                      F.format_string("%.1f%%", F.bround(F.col("share") * 100, 1)).alias("label"))


def approx_weekly_claimants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct claimants per week for monitoring; exact for small weeks."""
    return X.approx_period_counts(I.stock_rows(spark, data_dir))


def approx_weekly_pay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of benefit paid per week."""
    rows = I.stock_rows(spark, data_dir).where(F.col("total_pay").isNotNull())
    q = rows.groupBy("week_end_date").agg(F.percentile_approx("total_pay", [0.1, 0.5, 0.9], 10000).alias("__q"))
    return q.select("week_end_date", *[F.col("__q")[i].cast("double").alias(n)
                                       for i, n in enumerate(["p10", "p50", "p90"])])


def weekly_claimants_two_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct claimants per two-week period and region, recounted from the rows."""
    rows = _region_rows(spark, data_dir).withColumn(
        "period_start", X.two_week_period("week_end_date", I.CROSS_SECTION_SINCE))
    return X.period_counts(rows, ["region"], period="period_start", repeated=True).select("period_start", "region", "n_people")


def weekly_counts_secondary_suppressed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly regional counts with small cells hidden and a second cell hidden beside a lone one."""
    cells = weekly_claimants_by_region(spark, data_dir)
    return D.secondary_suppression(cells, ["week_end_date"], "region") \
        .select("week_end_date", "region", "shown_n", "status")


def fuzzy_median_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the 45th and 55th percentiles of benefit paid per week, with its support."""
    return D.fuzzy_percentile(I.stock_rows(spark, data_dir), "total_pay", ["week_end_date"]) \
        .select("week_end_date", "p45", "p55", "fuzzy_median", "n_people")


def pay_support_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """People with a payment behind each weekly industry mean, and whether they reach ten."""
    return D.support_counts(_industry_rows(spark, data_dir), ["week_end_date", "industry_group"], "total_pay") \
        .select("week_end_date", "industry_group", "n_support", "passes")


def suppress_small_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly industry cells resting on at least ten people."""
    return D.suppress_small_cells(weekly_claimants_by_industry(spark, data_dir))


def audit_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every weekly regional cell passes the ten-person minimum."""
    return D.audit_cells(weekly_claimants_by_region(spark, data_dir))


def mask_county_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """County rates with count and rate blanked under ten people; every county kept."""
    rates = county_claimant_rates(spark, data_dir)
    ok = F.col("n_people") >= D.MIN_N
    return rates.select("county_fips_code", F.when(ok, F.col("n_people")).alias("n_people"), "labor_force",
                        F.when(ok, F.col("claimant_rate")).alias("claimant_rate"))


def publishable_mean_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly industry means shown only with ten or more supporting people; exported with support."""
    means = weekly_mean_pay_by_industry(spark, data_dir).select("week_end_date", "industry_group", "mean_pay")
    support = pay_support_counts(spark, data_dir).select("week_end_date", "industry_group", "n_support")
    joined = join_null_safe(means, support, ["week_end_date", "industry_group"], "left")
    table = joined.withColumn("mean_pay", F.when(F.col("n_support") >= D.MIN_N, F.col("mean_pay")))
    shown = F.col("n_support") >= D.MIN_N
    D.export_bundle(table.select("week_end_date", "industry_group", "mean_pay"),
                    table.select("week_end_date", "industry_group", "n_support"),
                    new_work_dir(spark, "mean-pay-export"), ["n_support"], shown=shown)
    return table.select("week_end_date", "industry_group", "mean_pay", "n_support")


def weekly_median_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """True median of benefit paid per week, null where a payment is missing, to check the fuzzy median against."""
    rows = I.stock_rows(spark, data_dir)
    median = X.exact_percentiles(rows, "total_pay", [0.5], ["week_end_date"], ["median_pay"])
    people = rows.groupBy("week_end_date").agg(F.count("ssn").alias("n_people"),
                                               F.count_if(F.col("total_pay").isNull()).alias("missing"))
    return people.join(median, "week_end_date").select(
        "week_end_date", F.when(F.col("missing") == 0, F.col("median_pay")).alias("median_pay"), "n_people")


def publishable_weekly_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly demographic counts with small cells, and cells that would reveal them, hidden; exported with true counts."""
    staged = new_work_dir(spark, "demographics")
    (D.secondary_suppression(weekly_claimants_by_demographic(spark, data_dir), ["week_end_date", "attribute"], "label")
     .write.parquet(staged))
    cells = spark.read.parquet(staged)
    table = cells.select("week_end_date", "attribute", "label", "shown_n", "status")
    D.export_bundle(table, cells.select("week_end_date", "attribute", "label", "n_people", "status"),
                    new_work_dir(spark, "demographics-export"), ["n_people"], shown=F.col("status") == "shown")
    return table


def publishable_region_industry_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly claimants by region and industry with totals both ways, as far as no hidden count can be worked out.

    The table is written with hidden counts blank, and the true counts apart
    from it for the reviewer.
    """
    rows = attach_industry(_region_rows(spark, data_dir), I.table(spark, data_dir, "industry_groups"))
    known = codes.not_in(industry_major("naics_code"), codes.UNKNOWN_INDUSTRY_CODES)
    cells = X.period_counts(rows.withColumn("industry_group", F.when(known, F.col("industry_group"))),
                            ["region", "industry_group"])
    staged = new_work_dir(spark, "region-industry")
    protect_two_way(cells.withColumnsRenamed({"week_end_date": "week", "industry_group": "industry"}), "week", "region",
                    "industry").write.parquet(staged)
    counts = spark.read.parquet(staged).withColumnsRenamed({"week": "week_end_date", "industry": "industry_group"})
    table = counts.drop("n_people")
    D.export_bundle(table, counts, new_work_dir(spark, "region-industry-export"), ["n_people"],
                    shown=F.col("shown_n").isNotNull())
    return table


def benefit_replacement_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of people's former weekly pay benefits replace per week: fuzzy quartiles, written with their support.

    Every figure is the mean of the percentiles 5 points below and above it,
    and is shown only where ten people or more stand behind it.
    """
    rows = X.cross_section(I.analysis_rows(spark, data_dir, with_wages=True), I.CROSS_SECTION_SINCE)
    rates = rows.where("total_pay is not null and wages_2019 > 0").select(
        "week_end_date", (F.col("total_pay") * 52 / F.col("wages_2019").cast("double")).alias("rate"))
    found = percentiles_by_rank(rates, "rate", [0.2, 0.3, 0.45, 0.55, 0.7, 0.8], "week_end_date")
    names, shown = ("fuzzy_q25", "fuzzy_median", "fuzzy_q75"), F.col("n_people") >= D.MIN_N
    figures = [F.when(shown, (F.col("percentiles")[2 * i] + F.col("percentiles")[2 * i + 1]) / 2).alias(name)
               for i, name in enumerate(names)]
    weeks = rows.select("week_end_date").distinct().join(found, "week_end_date", "left")
    table = weeks.withColumn("n_people", F.coalesce("n", F.lit(0).cast("bigint"))).select("week_end_date", *figures, "n_people")
    D.export_bundle(table.drop("n_people"), table.select("week_end_date", "n_people"),
                    new_work_dir(spark, "replacement-rates-export"), ["n_people"], shown=shown)
    return table


def weekly_claimant_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week, who carried on from the week before, came back after a break, appeared first, or left."""
    history = X.regular_program(I.analysis_rows(spark, data_dir)).select("ssn", "week_end_date")
    own = Window.partitionBy("ssn").orderBy("week_end_date")
    week, last, following = F.col("week_end_date"), F.col("last"), F.col("following")
    steps = history.withColumn("last", F.lag("week_end_date").over(own)).withColumn(
        "following", F.lead("week_end_date").over(own))
    present = steps.groupBy("week_end_date").agg(
        F.count("*").alias("n_people"), F.count_if(last == F.date_sub(week, 7)).alias("n_continued"),
        F.count_if(last < F.date_sub(week, 7)).alias("n_returned"), F.count_if(last.isNull()).alias("n_first"))
    left = (steps.where(following.isNull() | (following > F.date_add(week, 7)))
            .groupBy(F.date_add(week, 7).alias("week_end_date")).agg(F.count("*").alias("n_left")))
    return (present.where(week >= F.lit(I.CROSS_SECTION_SINCE).cast("date")).join(left, "week_end_date", "left")
            .withColumn("n_left", F.coalesce("n_left", F.lit(0).cast("bigint"))))


def industry_trend_chart(spark: SparkSession, data_dir: str, first_week: str | None = None,
                         last_week: str | None = None) -> DataFrame:
    """Weekly lines of the five industries largest at the overall peak, with the stay-at-home order and peaks marked.

    The two weeks cut the chart to a date range, both included, after the peaks are found.
    """
    weeks = weekly_claimants_line(spark, data_dir).select("week_end_date", "is_peak")
    counts = weekly_claimants_by_industry(spark, data_dir).join(weeks, "week_end_date")
    by_size = Window.orderBy(F.desc("n_people"), F.col("industry_group").asc_nulls_last())
    largest = (counts.where("is_peak").withColumn("rank", F.row_number().over(by_size)).where("rank <= 5")
               .select("industry_group", "rank"))
    own_peak = Window.partitionBy("industry_group").orderBy(F.desc("n_people"), "week_end_date")
    chart = (join_null_safe(counts, largest, ["industry_group"])
             .withColumn("is_own_peak", F.row_number().over(own_peak) == 1)
             .withColumn("is_order", F.col("week_end_date") == F.lit(I.STAY_AT_HOME_WEEK).cast("date")))
    if first_week:
        chart = chart.where(F.col("week_end_date") >= F.lit(first_week).cast("date"))
    if last_week:
        chart = chart.where(F.col("week_end_date") <= F.lit(last_week).cast("date"))
    return chart.select("week_end_date", "industry_group", "industry_desc", "rank", "n_people", "is_order", "is_peak",
                        "is_own_peak")
