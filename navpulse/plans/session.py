"""A SparkSession configured the way the jobs expect."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC dates and times, adaptive execution (coalescing
# small shuffle partitions, splitting skewed join partitions, switching to
# broadcast joins when a side turns out small at run time).
SESSION_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
}


def build_session(
    app_name: str = "navpulse",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra: Mapping[str, str] | None = None,
) -> SparkSession:
    """Create or get a session with :data:`SESSION_CONF`.

    ``shuffle_partitions`` should give partitions of roughly 100-200 MB at the
    data volume; ``checkpoint_dir`` must be a folder every executor can reach
    (jobs write their tables and stream progress there).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
