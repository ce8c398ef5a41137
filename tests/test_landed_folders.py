"""Stream jobs read a table that has landed as a folder of files."""

import datetime as dt

from navpulse.plans import jobs

PAYLOAD = '{"status": "SUCCESS", "data": [{"date": "02-01-2024", "nav": "10.5"}]}'


def _land(spark, folder, table, schema, rows):
    """Each row in a file of its own."""
    spark.createDataFrame(rows, schema).repartition(len(rows)).write.parquet(f"{folder}/{table}.parquet")
    return str(folder)


def _prices(spark, folder):
    rows = [("1", "2024-01-01", "10", 1), ("1", "2024-01-03", "12", 2)]
    return _land(spark, folder, "nav_history", "amfi_code string, date string, nav string, line_no long", rows)


DAILY = [("1", dt.date(2024, 1, 1), 10.0), ("1", dt.date(2024, 1, 2), 10.0), ("1", dt.date(2024, 1, 3), 12.0)]


def _ledger(spark, folder):
    columns = "investor_id amfi_code transaction_date transaction_type amount_inr kyc_status state city city_tier age_group gender".split()
    schema = ", ".join(f"{c} string" for c in columns) + ", annual_income_lakh double, payment_mode string, landed_at timestamp"
    landed = dt.datetime(2024, 1, 3)
    rows = [(f"I{n}", "1", "2024-01-02", "SIP", f"{n}00", "Verified", "Goa", "Panaji", "B30", "26-35", "Male", 5.0, "UPI", landed) for n in (1, 2)]
    return _land(spark, folder, "investor_transactions", schema, rows)


def test_downloaded_prices(spark, tmp_path):
    schema = "amfi_code string, fetch_id long, fetched_at timestamp, body string"
    folder = _land(spark, tmp_path, "nav_payloads", schema, [(c, n, dt.datetime(2024, 1, 3), PAYLOAD) for n, c in enumerate("12")])
    found = sorted(map(tuple, jobs.nav_payload_stream_upsert(spark, folder).collect()))
    assert found == [("1", dt.date(2024, 1, 2), 10.5, 0), ("2", dt.date(2024, 1, 2), 10.5, 1)]


def test_price_store_by_appending(spark, tmp_path):
    assert sorted(map(tuple, jobs.nav_store_incremental_append(spark, _prices(spark, tmp_path)).collect())) == DAILY


def test_price_store_by_merging(spark, tmp_path):
    assert sorted(map(tuple, jobs.nav_stream_clean(spark, _prices(spark, tmp_path)).collect())) == DAILY


def test_daily_totals(spark, tmp_path):
    assert [tuple(r) for r in jobs.transaction_daily_totals_stream(spark, _ledger(spark, tmp_path)).collect()] == [(dt.date(2024, 1, 2), "SIP", 2, 300.0)]


def test_transaction_store(spark, tmp_path):
    found = jobs.transaction_stream_load(spark, _ledger(spark, tmp_path)).select("investor_id", "amount_inr").collect()
    assert sorted(map(tuple, found)) == [("I1", 100.0), ("I2", 200.0)]
