"""Path-based tables: replace, append, reload, ensure and name as a view.

Tables are Parquet folders on shared storage.  Replacing writes a new
folder first and only then swaps the name a caller reads, so a table is
never overwritten while it is being read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return fs.exists(p)


def ensure_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at `path`, created empty with `schema` when absent."""
    if not exists(spark, path):
        spark.createDataFrame([], schema).write.parquet(path)
    return spark.read.schema(schema).parquet(path)


def append_rows(df: DataFrame, path: str, schema: T.StructType | None = None) -> None:
    """INSERT ... SELECT by column name: columns are matched by name and cast to the table's types."""
    spark = df.sparkSession
    if schema is None and exists(spark, path):
        schema = spark.read.parquet(path).schema
    if schema is not None:
        missing = [f.name for f in schema.fields if f.name not in df.columns]
        if missing:
            raise ValueError(f"rows lack table columns {missing}")
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    df.write.mode("append").parquet(path)


def current_table(spark: SparkSession, path: str) -> DataFrame:
    """The newest finished version of a table that `replace_table` writes."""
    p, fs = _fs(spark, path)
    done = sorted(v.getPath().getName() for v in fs.listStatus(p)
                  if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(v.getPath(), "_SUCCESS")))
    if not done:
        raise FileNotFoundError(f"no finished version under {path}")
    return spark.read.parquet(f"{path}/{done[-1]}")


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as the newest version of the table at `path` and return it read back.

    Versions lie side by side, so a reader of the older one, which may be `df`
    itself, is not disturbed, and a stopped write changes nothing.
    """
    spark = df.sparkSession
    p, fs = _fs(spark, path)
    number = 1 + max((int(v.getPath().getName()[1:9]) for v in fs.listStatus(p)), default=0) if fs.exists(p) else 1
    df.write.parquet(f"{path}/v{number:08d}-{uuid.uuid4().hex}")
    return current_table(spark, path)


def reload_table(df: DataFrame, path: str, schema: T.StructType) -> DataFrame:
    """Full refresh that keeps the declared schema: rows are cast to it and written as a new table."""
    out = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return replace_table(out, path)


def define_view(df: DataFrame, name: str) -> DataFrame:
    """Name a query for SQL, replacing any older view of that name."""
    df.createOrReplaceTempView(name)
    return df
