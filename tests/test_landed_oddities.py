"""Odd landed values, repeated runs and conflicting rows; all rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from navpulse.functions.parsing import normalize_fund_code
from navpulse.operators import charts
from navpulse.sources import payloads
from navpulse.plans import jobs
from navpulse.sources import files, payloads


def test_long_fund_codes_keep_their_digits(spark):
    cases = {
        "100001.0": "100001", "12345678901234567": "12345678901234567", "12345678901234567890": "12345678901234567890",
        "1e19": "1" + "0" * 19, "1.25e1": "12", " 007 ": "7", "-5.9": "-5", "-0.5": "0", ".5": "0", "15e-1": "1", "abc": None, "": None, None: None,
    }
    df = spark.createDataFrame([(code,) for code in cases], "code string")
    assert {r.code: r.out for r in df.select("code", normalize_fund_code("code").alias("out")).collect()} == cases


def test_only_whole_json_values_count(spark):
    good = '{"data": [{"date": "01-02-2024", "nav": "10.5"}]}'
    bodies = {1: good, 2: good + " trailing", 3: "[1,2]", 4: '{"meta": {}}', 5: '{"data": []}', 6: '{"data": [', 7: None}
    df = spark.createDataFrame([(i, str(i), None, b) for i, b in bodies.items()], "fetch_id long, amfi_code string, fetched_at timestamp, body string")
    status = {r.fetch_id: r.status for r in payloads.payload_status(df).collect()}
    assert status == {1: "saved", 2: "error", 3: "no_data", 4: "no_data", 5: "saved", 6: "error", 7: "error"}
    assert [r.fetch_id for r in payloads.parse_nav_payloads(df).collect()] == [1]
    pending = payloads.pending_schemes(df.select("amfi_code"), df, lead="0").collect()
    assert {r.amfi_code for r in pending} == {"0", "2", "3", "4", "5", "6", "7"}


def test_month_category_grid(spark):
    rows = [("Large Cap", "2024-01-01", 1.0), ("large cap", "2024-02-01", 2.0), ("a.b", "2024-01-01", None)]
    flows = spark.createDataFrame(rows, "category string, month string, net_inflow double").withColumn("month", F.to_date("month"))
    got = {(str(r.month), r.category): r.net_inflow for r in charts.month_category_matrix(flows).collect()}
    assert len(got) == 6 and got["2024-01-01", "Large Cap"] == 1.0 and got["2024-01-01", "large cap"] is None
    with pytest.raises(Exception, match="more than one row"):
        charts.month_category_matrix(flows.union(flows)).collect()


def test_partitioned_export_replaces_old_folders(spark, tmp_path):
    df = spark.createDataFrame([("1", 1.0), ("2", 2.0)], "amfi_code string, nav double")
    files.write_csv(df, str(tmp_path / "out"), ["amfi_code"])
    files.write_csv(df.where("amfi_code = '2'"), str(tmp_path / "out"), ["amfi_code"])
    assert spark.read.option("header", True).csv(str(tmp_path / "out")).count() == 1


def test_ledger_jobs_do_not_need_the_master(spark, tmp_path, data_root):
    """With two different master rows for one code, ledger reports run and the conflict is reported."""
    small = f"{data_root}/sf0.001"
    for name in ("investor_transactions", "nav_history", "scheme_performance"):
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    master = spark.read.parquet(f"{small}/fund_master.parquet")
    master.union(master.where("amfi_code = '100001'").withColumn("fund_house", F.lit("Another House"))).write.parquet(str(tmp_path / "fund_master.parquet"))
    assert jobs.gender_split(spark, str(tmp_path)).count() > 0
    found = jobs.key_violations(spark, str(tmp_path)).collect()
    assert ("conflicting_master", "100001") in {(row.violation, row.amfi_code) for row in found}


def test_download_lists_with_odd_entries(spark):
    # Download bodies made up for the test.
    rows = [
        (1, "A", '{"data": [{"date": "02-01-2024", "nav": "10.5"}, 5, null, {"nav": 7}, [1]]}'),
        (2, "B", '{"data": "[1,2]"}'),
        (3, "C", '{"data": {"date": "02-01-2024"}}'),
        (4, "D", '{"data": []}'),
    ]
    bodies = spark.createDataFrame(rows, "fetch_id long, amfi_code string, body string").withColumn("fetched_at", F.lit("2024-01-03").cast("timestamp"))
    entries = [(r.fetch_id, str(r.nav_date), r.nav) for r in payloads.parse_nav_payloads(bodies).collect()]
    assert entries == [(1, "2024-01-02", 10.5), (1, "None", None), (1, "None", None), (1, "None", 7.0), (1, "None", None)]
    assert {r.amfi_code: (r.status, r.rows) for r in payloads.payload_status(bodies).collect()} == {"A": ("saved", 5), "B": ("no_data", None), "C": ("no_data", None), "D": ("saved", 0)}
    master = bodies.select("amfi_code")
    assert {r.amfi_code for r in payloads.pending_schemes(master, bodies).where("reason = 'missing'").collect()} == {"B", "C", "D"}
