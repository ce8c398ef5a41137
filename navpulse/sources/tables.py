"""Reading the landed fund datasets and the working folder for written tables."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

# The eleven raw datasets of the fund workload, as landed.
RAW_TABLES: tuple[str, ...] = (
    "fund_master",
    "nav_history",
    "investor_transactions",
    "scheme_performance",
    "portfolio_holdings",
    "nav_payloads",
    "aum_by_fund_house",
    "monthly_sip_inflows",
    "category_inflows",
    "folio_counts",
    "benchmark_indices",
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One landed dataset as a DataFrame (columnar scan; filters and projections push down)."""
    return spark.read.parquet(table_path(base, name))


def read_tables(spark: SparkSession, base: str, names=RAW_TABLES) -> dict[str, DataFrame]:
    return {n: read_table(spark, base, n) for n in names}


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the session's shared checkpoint location.

    Jobs write their tables, stream checkpoints and lineage cuts there, so every
    executor sees them, and a later application finds them again. In a local session without a checkpoint location one is
    created once per session; on a cluster it must be configured.
    """
    # The context's own checkpoint folder is a new one in each application, inside the folder that was named.
    own = spark.sparkContext.getCheckpointDir()
    base = spark.conf.get("spark.checkpoint.dir", None) or (own and os.path.dirname(own.rstrip("/")))
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        base = tempfile.mkdtemp(prefix="navpulse-")
        spark.sparkContext.setCheckpointDir(base)
    path = os.path.join(base, *parts) if parts else base
    return path
