"""Tables kept between the passes of one job, in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from caseload.session import new_work_dir


def stage(table: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write a table once and return a reader of the written files.

    Later passes read the files instead of computing the table again, and a
    lost executor costs only the tasks it was running. The folder is new for
    every call and goes when the application ends.
    """
    spark = table.sparkSession
    path = new_work_dir(spark, name)
    table.write.option("compression", compression).parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(table.schema).parquet(path)
