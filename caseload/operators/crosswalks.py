"""Lookups from codes to reporting groups: regions, industry groups, occupations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.functions import codes


def region_by_county(regions: DataFrame) -> DataFrame:
    """County code (last three digits of the five-digit fips) to region."""
    return (regions.select(F.substring(F.lpad(F.col("fips").cast("string"), 5, "0"), 3, 3)
                           .alias("__county"), "region")
            .groupBy("__county").agg(F.min("region").alias("region")))


def attach_region(df: DataFrame, regions: DataFrame, county: str = "county_fips_code") -> DataFrame:
    """Region of each row's three-character county code; null when none matches."""
    xw = (region_by_county(regions))
    return df.join(xw, df[county] == xw["__county"], "left").drop("__county")


def industry_major(naics: Column | str) -> Column:
    """Two-digit industry prefix (a one-character code stays one character)."""
    return F.substring(F.col(naics) if isinstance(naics, str) else naics, 1, 2)


def drop_unknown_industry(df: DataFrame, naics: str = "naics_code") -> DataFrame:
    """Drop rows whose prefix marks an unknown industry; rows without a code are kept."""
    return df.where(codes.not_in(industry_major(naics), codes.UNKNOWN_INDUSTRY_CODES))


def attach_industry(df: DataFrame, groups: DataFrame, naics: str = "naics_code") -> DataFrame:
    """Reporting group and description of each row's industry prefix; null without a match."""
    xw = (groups.select(F.col("naics_maj_code").alias("__maj"),
                                       F.col("naics_maj_code_rv").alias("industry_group"),
                                       F.col("naics_maj_desc_rv").alias("industry_desc")))
    return (df.withColumn("__naics_maj", industry_major(naics))
            .join(xw, F.col("__naics_maj") == xw["__maj"], "left")
            .drop("__maj", "__naics_maj"))


def industry_or_unknown(df: DataFrame, groups: DataFrame, naics: str = "naics_code",
                        out: str = "industry") -> DataFrame:
    """Reporting group, with 'Unknown' for missing, unknown or unmatched codes."""
    with_group = attach_industry(df, groups, naics)
    unknown = F.coalesce(industry_major(naics).isin(codes.UNKNOWN_INDUSTRY_CODES), F.lit(False))
    return (with_group.withColumn(out, F.when(unknown | F.col("industry_group").isNull(), F.lit("Unknown"))
                                  .otherwise(F.col("industry_group")))
            .drop("industry_group", "industry_desc"))
