"""Streams equal their batch counterparts across batches and restarts; the warehouse load is repeatable."""

import os

import pytest
from pyspark.sql import functions as F

from navpulse.operators import cleaning
from navpulse.plans import warehouse_load as load
from navpulse.sources import payloads
from navpulse.streaming import stores


def _raw(data_root, scale="sf0.001"):
    path = os.path.join(data_root, scale)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), scale)
    return path


def _land_in_parts(spark, src, dst, parts, order=None):
    """Split one landed table into ``parts`` files, landed one per folder write, in ``order``."""
    df = spark.read.parquet(src)
    if order:
        df = df.orderBy(order)
    bucket = F.floor(F.percent_rank().over(__import__("pyspark.sql").sql.Window.orderBy(F.monotonically_increasing_id())) * parts)
    tagged = df.withColumn("_part", F.least(bucket, F.lit(parts - 1)))
    for i in range(parts):
        tagged.filter(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(dst)


def _sorted(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_nav_stream_matches_batch_after_restart(spark, data_root, tmp_path, scale):
    raw = _raw(data_root, scale)
    landing = str(tmp_path / "landing")
    _land_in_parts(spark, f"{raw}/nav_history.parquet", landing, 3)
    store, cp = str(tmp_path / "store"), str(tmp_path / "cp")
    stores.nav_stream_clean(spark, landing, "*.parquet", store, cp, max_files_per_trigger=1)
    again = stores.nav_stream_clean(spark, landing, "*.parquet", store, cp, max_files_per_trigger=1)
    batch = cleaning.clean_nav(spark.read.parquet(f"{raw}/nav_history.parquet"))
    assert _sorted(again, "amfi_code", "date", "nav") == _sorted(batch, "amfi_code", "date", "nav")


def test_nav_stream_resumes_with_new_files_and_replays_batches(spark, tmp_path):
    def land(*rows):
        spark.createDataFrame(rows, "amfi_code string, date string, nav string, line_no long").coalesce(1).write.mode("append").parquet(landing)

    def prices(df):
        return sorted((r.amfi_code, r.date.day, r.nav) for r in df.collect())

    landing, store, cp = (str(tmp_path / name) for name in ("landing", "store", "cp"))
    land(("1", "2024-01-01", "10", 5), ("2", "2024-01-01", "7", 6))
    assert prices(stores.nav_stream_clean(spark, landing, "*.parquet", store, cp)) == [("1", 1, 10.0), ("2", 1, 7.0)]
    late = [("1", "2024-01-03", "12", 7), ("1", "2024-01-01", "9", 2)]
    land(*late)
    want = [("1", 1, 9.0), ("1", 2, 9.0), ("1", 3, 12.0), ("2", 1, 7.0)]
    assert prices(stores.nav_stream_clean(spark, landing, "*.parquet", store, cp)) == want
    replayed = spark.createDataFrame(late, "amfi_code string, date string, nav string, line_no long")
    stores.nav_batch_merger(store)(replayed, 1)
    assert prices(stores.nav_stream_clean(spark, landing, "*.parquet", store, cp)) == want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_transaction_stream_is_exactly_once(spark, data_root, tmp_path, scale):
    raw = _raw(data_root, scale)
    landing = str(tmp_path / "landing")
    _land_in_parts(spark, f"{raw}/investor_transactions.parquet", landing, 3, order="landed_at")
    args = (landing, "*.parquet", str(tmp_path / "store"), str(tmp_path / "quarantine"), str(tmp_path / "cp"))
    stores.transaction_stream_load(spark, *args, max_files_per_trigger=1)
    out = stores.transaction_stream_load(spark, *args, max_files_per_trigger=1)
    tx = spark.read.parquet(f"{raw}/investor_transactions.parquet")
    cols = ("investor_id", "amfi_code", "transaction_date", "transaction_type", "amount_inr", "kyc_status")
    assert _sorted(out, *cols) == _sorted(cleaning.clean_transactions(tx), *cols)
    quarantine = spark.read.parquet(str(tmp_path / "quarantine"))
    assert quarantine.count() == cleaning.transaction_quarantine(tx).count()


def test_daily_totals_stream_counts_late_rows(spark, data_root, tmp_path):
    raw = _raw(data_root)
    landing = str(tmp_path / "landing")
    _land_in_parts(spark, f"{raw}/investor_transactions.parquet", landing, 2, order="landed_at")
    out = stores.transaction_daily_totals_stream(
        spark, landing, "*.parquet", str(tmp_path / "store"), str(tmp_path / "cp"), max_files_per_trigger=1
    )
    clean = cleaning.clean_transactions(spark.read.parquet(f"{raw}/investor_transactions.parquet"))
    want = clean.groupBy("transaction_date", "transaction_type").agg(F.count("*").alias("n"))
    assert _sorted(out, "transaction_date", "transaction_type", "tx_count") == _sorted(
        want, "transaction_date", "transaction_type", "n"
    )


def test_payload_upsert_keeps_latest_fetch(spark, data_root, tmp_path):
    raw = _raw(data_root)
    landing = str(tmp_path / "landing")
    _land_in_parts(spark, f"{raw}/nav_payloads.parquet", landing, 2, order="fetch_id")
    out = stores.nav_payload_stream_upsert(
        spark, landing, "*.parquet", str(tmp_path / "store"), str(tmp_path / "cp"), max_files_per_trigger=1
    )
    entries = payloads.parse_nav_payloads(spark.read.parquet(f"{raw}/nav_payloads.parquet")).collect()
    best = {}
    for e in entries:
        if e.nav_date is None or e.nav is None:
            continue
        key = (e.amfi_code, e.nav_date)
        if key not in best or (e.fetched_at, e.fetch_id) > best[key][0]:
            best[key] = ((e.fetched_at, e.fetch_id), e.nav, e.fetch_id)
    want = sorted((k[0], k[1], v[1], v[2]) for k, v in best.items())
    assert _sorted(out, "amfi_code", "nav_date", "nav", "fetch_id") == want


def _rows(star):
    return {name: sorted(map(str, table.collect())) for name, table in star.tables().items()}


def test_warehouse_load_reconciles_and_repeats(spark, data_root, tmp_path):
    raw, landing, out = _raw(data_root), tmp_path / "landing", str(tmp_path / "wh")
    first = {r.table_name: (r.input_rows, r.loaded_rows) for r in load.warehouse_load(spark, raw, out).collect()}
    tables = _rows(load.read_star(spark, out))
    assert set(first) == {"fact_nav", "fact_transactions", "fact_performance", "fact_aum"}
    assert all(loaded <= inp for inp, loaded in first.values())
    assert spark.table("fact_nav").count() == first["fact_nav"][1]
    # The same rows in other files and another order get the same ids.
    for name in load.WAREHOUSE_INPUTS:
        spark.read.parquet(f"{raw}/{name}.parquet").repartition(3).write.parquet(str(landing / f"{name}.parquet"))
    second = {r.table_name: (r.input_rows, r.loaded_rows) for r in load.warehouse_load(spark, str(landing), out).collect()}
    assert first == second
    assert _rows(load.read_star(spark, out)) == tables


def test_stopped_reload_keeps_the_old_warehouse(spark, data_root, tmp_path, monkeypatch):
    raw, out = _raw(data_root), str(tmp_path / "wh")
    assert load.read_star(spark, out) is None
    load.warehouse_load(spark, raw, out)
    tables = _rows(load.read_star(spark, out))

    def stopped(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr("navpulse.operators.warehouse.fact_performance", stopped)
    with pytest.raises(RuntimeError):
        load.warehouse_load(spark, raw, out)
    assert _rows(load.read_star(spark, out)) == tables
    assert spark.table("fact_transactions").count() == len(tables["fact_transactions"])


def test_warehouse_load_refuses_conflicting_master_rows(spark, data_root, tmp_path):
    raw = _raw(data_root)
    landing = tmp_path / "landing"
    for name in ("nav_history", "investor_transactions", "scheme_performance", "aum_by_fund_house"):
        spark.read.parquet(f"{raw}/{name}.parquet").write.parquet(str(landing / f"{name}.parquet"))
    fm = spark.read.parquet(f"{raw}/fund_master.parquet")
    conflicting = fm.limit(1).withColumn("scheme_name", F.lit("Another name"))
    fm.unionByName(conflicting).write.parquet(str(landing / "fund_master.parquet"))
    with pytest.raises(ValueError):
        load.warehouse_load(spark, str(landing), str(tmp_path / "wh"))
    assert not (tmp_path / "wh").exists()
