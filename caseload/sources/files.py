"""Declared schemas and readers for the claims, wage and lookup tables.

Raw claim files arrive as text: every column is read as a string and the load
casts them, so a malformed value becomes null instead of failing the read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 32 fields of the weekly certified-claims file, in file order.
RAW_CLAIM_COLUMNS = [
    "claimant_id_number", "social_security_number", "week_end_date", "claimant_birth_date",
    "gender", "race", "ethnic", "claimant_disability", "claimant_education_", "veteran_status",
    "claimant_county_resident", "claimant_state", "city", "zip_code", "industry",
    "standard_occupation_code", "last_employer_name", "last_employer_account_number",
    "date_filed", "benefit_year_end", "sub_program_type", "program_type", "claim_type",
    "payment_type", "certification_status", "total_pay", "weekly_benefit_amount",
    "earned_income", "max_benefit_amount", "mba_balance", "week", "last_payment_indicator",
]
RAW_CLAIM_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_CLAIM_COLUMNS])

RAW_WAGE_SCHEMA = T.StructType([
    T.StructField("file_period", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("quarter", T.IntegerType()),
    T.StructField("ssn", T.StringType()),
    T.StructField("empr_no", T.StringType()),
    T.StructField("wage", T.DecimalType(18, 2)),
])

OCCUPATION_SCHEMA = T.StructType([
    T.StructField("system_occ_code", T.IntegerType()),
    T.StructField("occupation_major_code", T.StringType()),
])
REGION_SCHEMA = T.StructType([T.StructField("fips", T.IntegerType()), T.StructField("region", T.StringType())])
INDUSTRY_SCHEMA = T.StructType([
    T.StructField("naics_maj_code", T.StringType()),
    T.StructField("naics_maj_code_rv", T.StringType()),
    T.StructField("naics_maj_desc_rv", T.StringType()),
])
LABOR_FORCE_SCHEMA = T.StructType([
    T.StructField("FIPS", T.StringType()),
    T.StructField("AREA_TITLE", T.StringType()),
    T.StructField("YEAR", T.IntegerType()),
    T.StructField("LABOR_FORCE", T.IntegerType()),
    T.StructField("EMPLOYED", T.IntegerType()),
    T.StructField("UNEMPLOYED", T.IntegerType()),
    T.StructField("UNEMP_RATE", T.DoubleType()),
])
DAILY_SPEND_SCHEMA = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("county_fips", T.IntegerType()),
    T.StructField("spend_all", T.DoubleType()),
])
AREA_SCHEMA = T.StructType([
    T.StructField("STATEFP", T.StringType()),
    T.StructField("COUNTYFP", T.StringType()),
    T.StructField("NAME", T.StringType()),
    T.StructField("INTPTLAT", T.StringType()),
    T.StructField("INTPTLON", T.StringType()),
    T.StructField("geometry", T.BinaryType()),
])

TABLE_SCHEMAS = {
    "claim_certifications": RAW_CLAIM_SCHEMA,
    "wage_records": RAW_WAGE_SCHEMA,
    "later_wage_records": RAW_WAGE_SCHEMA,
    "occupation_codes": OCCUPATION_SCHEMA,
    "county_regions": REGION_SCHEMA,
    "industry_groups": INDUSTRY_SCHEMA,
    "labor_force": LABOR_FORCE_SCHEMA,
    "daily_spend": DAILY_SPEND_SCHEMA,
    "county_areas": AREA_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named Parquet table of a data folder with its declared schema.

    The declared schema is applied by name, so the scan reads only the
    columns a plan uses and the types are checked at the boundary.
    """
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_raw_claims(spark: SparkSession, path: str) -> DataFrame:
    """Raw claim rows from Parquet files, all 32 columns as text."""
    return spark.read.schema(RAW_CLAIM_SCHEMA).parquet(path)


def read_raw_claims_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw claim rows from delimited text files with a header, all columns as text."""
    return spark.read.schema(RAW_CLAIM_SCHEMA).option("header", True).csv(path)


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """CSV with a header and declared types; 'NA' reads as null."""
    return spark.read.schema(schema).csv(path, header=True, nullValue="NA")


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header and guessed types, for small hand-made result files."""
    return spark.read.csv(path, header=True, inferSchema=True, nullValue="NA")


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a result with a header; nulls are written as 'NA'."""
    df.write.mode(mode).csv(path, header=True, nullValue="NA")


def read_sql(spark: SparkSession, url: str, query: str, partition_column: str | None = None,
             lower_bound: int | None = None, upper_bound: int | None = None,
             num_partitions: int | None = None, properties: dict | None = None) -> DataFrame:
    """Read a table or query from a relational database over JDBC.

    With a numeric `partition_column` and bounds, Spark issues
    `num_partitions` range queries in parallel instead of one serial fetch;
    filters and column choices on the result are pushed into the SQL.
    """
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or num_partitions is None:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        # Spark only accepts partition bounds with `dbtable`, so wrap the query as a subquery.
        reader = (spark.read.format("jdbc").option("url", url)
                  .option("dbtable", f"({query}) extract_q")
                  .option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def read_county_areas(areas: DataFrame, state: str) -> DataFrame:
    """County outlines of one state with numeric centroids; geometry bytes pass through.

    Exact copies of a county row collapse to one row.
    """
    return (areas.where(F.col("STATEFP") == F.lit(state))
            .select(F.col("COUNTYFP").alias("county_fips_code"),
                    F.col("NAME").alias("name"),
                    F.col("INTPTLAT").try_cast("double").alias("lat"),
                    F.col("INTPTLON").try_cast("double").alias("lon"),
                    F.col("geometry"))
            .dropDuplicates(["county_fips_code", "name", "lat", "lon", "geometry"]))
