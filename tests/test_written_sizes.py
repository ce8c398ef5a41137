"""Written files and intermediate copies stay small however many rows one task holds."""

import glob

from navpulse.operators.warehouse import fact_transactions
from navpulse.sources import files


def test_csv_exports_are_split_into_short_files(spark, tmp_path):
    path = str(tmp_path / "csv")
    files.write_csv(spark.range(0, 100, 1, 1).selectExpr("id", "'a\nb' AS t"), path, rows_per_file=30)
    assert len(glob.glob(f"{path}/*.csv")) == 4
    assert sorted(r.id for r in files.read_dataset(spark, path, "id long, t string").where("t = 'a\nb'").collect()) == list(range(100))


def test_transactions_are_shuffled_once_for_their_numbers(spark):
    texts = "investor_id amfi_code transaction_type kyc_status state city city_tier age_group gender payment_mode".split()
    ledger = spark.range(0, 1000, 1, 4).selectExpr(
        *[f"CAST(id % 7 AS string) AS {c}" for c in texts], "DATE'2024-01-01' + CAST(id % 5 AS int) AS transaction_date", "1.0D AS amount_inr", "CAST(NULL AS double) AS annual_income_lakh"
    )
    funds = spark.range(7).selectExpr("id AS fund_id", "CAST(id AS string) AS amfi_code")
    dates = spark.range(5).selectExpr("id AS date_id", "DATE'2024-01-01' + CAST(id AS int) AS date")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fact = fact_transactions(ledger, funds, dates)
        plan = fact._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
        assert sorted(r.tx_id for r in fact.collect()) == list(range(1, 1001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
