"""Intermediate tables of the text jobs, written where every executor can read them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from navpulse.sources.tables import work_dir


class Workspace:
    """A new folder under the session's shared checkpoint location for one run.

    ``keep`` writes a table there and returns it read back, which cuts its
    lineage: a lost executor costs a re-read instead of a recomputation, and
    Spark knows the table's size when it plans joins. ``drop`` removes a table
    of this run once nothing reads it any more; tables behind a returned
    DataFrame stay, like any checkpoint.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = work_dir(spark, f"{name}-{uuid.uuid4().hex}")
        self._written: dict[str, str] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        path = self._written[name] = self.path(name)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def fix(self, df: DataFrame) -> DataFrame:
        """A reliable checkpoint, for jobs that need the same partitions in the same order again."""
        context = self.spark.sparkContext
        if not context.getCheckpointDir():
            context.setCheckpointDir(self.root)
        return df.checkpoint()

    def drop(self, *names: str) -> None:
        jvm = self.spark._jvm
        for name in names:
            path = jvm.org.apache.hadoop.fs.Path(self._written.pop(name))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
