"""Plan shape: no Python UDFs, filters and projections reach the scan, lookups are broadcast."""

import os

import pytest

from navpulse.operators import cleaning
from navpulse.plans import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def raw(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize(
    "name",
    ["dedupe_nav", "aligned_returns", "return_risk_stats", "sip_yoy_growth", "kpi_by_fund_house", "investor_cohorts",
     "sip_box_stats", "var_cvar", "label_mapping_audit", "reconcile_codes"],
)
def test_no_python_udf(spark, raw, name):
    plan = _plan(getattr(jobs, name)(spark, raw))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_projection_is_pruned_at_the_scan(spark, raw):
    plan = _plan(jobs.house_aum_latest(spark, raw))
    assert "equity_share_pct" not in plan.split("FileScan")[1].split("ReadSchema")[1].split("\n")[0]


def test_filters_are_pushed_to_the_scan(spark, raw):
    from pyspark.sql import functions as F

    df = jobs.validate_nav(spark, raw).filter(F.col("amfi_code") == "100001")
    assert "PushedFilters: [IsNotNull(amfi_code), EqualTo(amfi_code,100001)]" in _plan(df)


def test_fund_lookup_is_broadcast(spark, raw):
    from navpulse.operators.warehouse import star_from_raw

    plan = _plan(star_from_raw(spark, raw).fact_transactions)
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_price_cleaning_shuffles_once_by_fund(spark, raw):
    from navpulse.operators import cleaning

    df = cleaning.clean_nav(spark.read.parquet(f"{raw}/nav_history.parquet"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(amfi_code") == 1


def test_sized_broadcast_falls_back_beyond_the_limit(spark):
    from navpulse.functions.joins import sized_broadcast

    big = spark.range(100).withColumnRenamed("id", "k")
    small = spark.range(5).withColumnRenamed("id", "k")
    assert "BroadcastHashJoin" in _plan(big.join(sized_broadcast(small, max_rows=10), "k"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert "BroadcastHashJoin" not in _plan(big.join(sized_broadcast(big.select("k"), max_rows=10), "k"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_ledger_cleaning_is_compiled_by_the_jvm(spark):
    """HotSpot interprets methods of more than 8,000 bytes, which takes several times as long."""
    texts = "investor_id amfi_code transaction_date transaction_type amount_inr kyc_status state city city_tier age_group gender payment_mode".split()
    ledger = spark.range(10).selectExpr(*[f"CAST(id AS string) AS {c}" for c in texts], "1.0D AS annual_income_lakh")
    stages = cleaning.clean_transactions(ledger)._jdf.queryExecution().debug().codegenToSeq()
    sizes = [stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())]
    assert sizes and max(sizes) <= 8000


def test_cohorts_shuffle_the_ledger_by_investor_twice_at_most(spark, raw):
    """Once to get one row per investor and fund, once to bring an investor's rows together."""
    assert _plan(jobs.investor_cohorts(spark, raw)).count("hashpartitioning(investor_id") <= 2
