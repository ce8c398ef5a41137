"""Funds beside the other funds of their sub-category."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from navpulse.operators.timeseries import rolling_returns


def _categories(fund_master: DataFrame) -> DataFrame:
    """Sub-category of each fund; repeated master rows count once."""
    return fund_master.select("amfi_code", "sub_category").distinct()


def december_returns(nav: DataFrame) -> DataFrame:
    """Return of each fund from its last price in one December to its last in the next, per year."""
    closing = nav.where(F.month("date") == 12).groupBy("amfi_code", F.year("date").alias("year")).agg(F.max_by("nav", "date").alias("close"))
    by_fund = Window.partitionBy("amfi_code").orderBy("year")
    before = F.when(F.lag("year").over(by_fund) == F.col("year") - 1, F.lag("close").over(by_fund))
    returns = closing.select("amfi_code", "year", F.round(F.col("close") / before - 1, 6).alias("annual_return"))
    return returns.where("annual_return is not null")


def category_peer_returns(nav: DataFrame, fund_master: DataFrame) -> DataFrame:
    """Calendar-year return of each fund with the median, rank and number of its peers.

    Peers are all funds of the same sub-category with a return for that year, the
    fund itself included. Rank 1 has the highest return; equal returns share a rank.
    Funds that the master lacks are left out.
    """
    peers = Window.partitionBy("sub_category", "year")
    return december_returns(nav).join(_categories(fund_master), "amfi_code").select(
        "amfi_code",
        "year",
        "sub_category",
        "annual_return",
        F.percentile("annual_return", F.lit(0.5)).over(peers).alias("category_median"),
        F.rank().over(peers.orderBy(F.desc("annual_return"))).cast("long").alias("category_rank"),
        F.count("*").over(peers).alias("peers"),
    )


def category_rolling_returns(nav_daily: DataFrame, fund_master: DataFrame, fund_aum_history: DataFrame) -> DataFrame:
    """Mean trailing one-year return per sub-category and day, weighted by the funds' AUM.

    A fund's weight is its latest reported AUM on or before the day. Prices and
    snapshots meet in one window over the fund, so no range join is needed. A fund
    without such a snapshot is left out on that day, one without a master row always.
    """
    snapshots = fund_aum_history.where("aum_crore > 0 and not isnan(aum_crore)").select("amfi_code", F.col("as_of_date").alias("date"), "aum_crore")
    timeline = rolling_returns(nav_daily).unionByName(snapshots, allowMissingColumns=True)
    so_far = Window.partitionBy("amfi_code").orderBy("date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    weighted = timeline.withColumn("weight", F.last("aum_crore", ignorenulls=True).over(so_far))
    weighted = weighted.where("rolling_return is not null and weight is not null").join(_categories(fund_master), "amfi_code")
    return weighted.groupBy("sub_category", "date").agg(
        F.count("*").alias("funds"), (F.sum(F.col("weight") * F.col("rolling_return")) / F.sum("weight")).alias("rolling_return")
    )
