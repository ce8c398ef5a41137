"""Folders in which streams over landed tables find their progress again."""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from navpulse.plans.warehouse_load import input_files
from navpulse.sources.tables import table_path, work_dir

_SEEN = "path string, length long, modified string, attempt int"


def stream_home(spark: SparkSession, raw_dir: str, table: str, name: str) -> str:
    """Store and progress folder of the stream ``name`` over one landed table.

    It is the same in each run, so a stream goes on where it stopped. A file
    stream does not notice when a file that it has read is replaced by another of
    the same name; if that has happened, or a file is gone, the stream starts anew in another folder.
    """
    base = work_dir(spark, "streams", name, hashlib.sha256(table_path(raw_dir, table).encode()).hexdigest()[:16])
    files = input_files(spark, [table_path(raw_dir, table)])
    try:
        seen = spark.read.schema(_SEEN).parquet(f"{base}/seen")
    except AnalysisException:
        seen = spark.createDataFrame([], _SEEN)
    attempt = seen.agg(F.max("attempt")).first()[0] or 0
    mine, same = seen.where(F.col("attempt") == attempt), ["path", "length", "modified"]
    if not mine.join(files, same, "left_anti").isEmpty():
        attempt, mine = attempt + 1, seen.limit(0)
    unseen = files.join(mine, same, "left_anti").withColumn("attempt", F.lit(attempt))
    if not unseen.isEmpty():
        unseen.write.mode("append").parquet(f"{base}/seen")
    return f"{base}/{attempt}"
