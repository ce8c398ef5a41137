"""Stored data that readers see only once it is complete.

Writers put files into a folder of their own and then add one line to the list
``published``. Readers follow the list, so a writer that stops half-way changes
nothing for them, and no folder is ever written twice. Folders that the list has
left behind may be removed by whoever looks after the storage.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

_LINE = "number long, folder string, whole boolean"


def new_folder(root: str) -> str:
    return f"{root}/parts/{uuid.uuid4().hex}"


def published(spark: SparkSession, root: str) -> DataFrame:
    """Everything ever published under ``root``: number, folder, whole."""
    try:
        return spark.read.schema(_LINE).parquet(f"{root}/published")
    except AnalysisException:
        return spark.createDataFrame([], _LINE)


def publish(spark: SparkSession, root: str, number: int, folder: str, whole: bool = True) -> None:
    """Make a finished folder visible. A ``whole`` one replaces all up to its number, any other adds to them."""
    line = spark.range(0, 1, 1, 1).select(F.lit(number).cast("long").alias("number"), F.lit(folder).alias("folder"), F.lit(whole).alias("whole"))
    line.write.mode("append").parquet(f"{root}/published")


def write_version(df: DataFrame, root: str) -> DataFrame:
    """Replace the table ``root`` with ``df`` and return it read back; readers keep the old version until the new one is complete."""
    spark, folder = df.sparkSession, new_folder(root)
    df.write.parquet(folder)
    publish(spark, root, next_number(spark, root), folder)
    return spark.read.schema(df.schema).parquet(folder)


def next_number(spark: SparkSession, root: str) -> int:
    return (published(spark, root).agg(F.max("number")).first()[0] or 0) + 1


def drop_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the same run has written and no longer needs."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def current(spark: SparkSession, root: str) -> list[Row]:
    """The lines that make up the present state, oldest first: the last whole folder and what was added since."""
    lines = published(spark, root)
    last = lines.where("whole").agg(F.max(F.struct("number", "folder", "whole"))).first()[0]
    later = lines.where(~F.col("whole") & (F.col("number") > (last.number if last else -1))).collect()
    return [last] * bool(last) + sorted(later, key=lambda line: line.number)
