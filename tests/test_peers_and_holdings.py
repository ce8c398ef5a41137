"""Calendar growth, peers, holdings and metric checks against hand-computed values."""

import datetime as dt

import pytest

from navpulse.operators import cleaning, holdings, peers
from navpulse.operators import timeseries as ts
from navpulse.operators.warehouse import Star
from navpulse.plans import jobs
from navpulse.sources import versions
from navpulse.sources import files

D = dt.date
NAV = "amfi_code string, date date, nav double"


def by_key(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_calendar_growth_starts_on_or_before_the_anniversary(spark):
    nav = spark.createDataFrame(
        [("1", D(2023, 2, 27), 100.0), ("1", D(2023, 3, 1), 105.0), ("1", D(2024, 2, 29), 110.0), ("2", D(2024, 1, 1), 5.0)], NAV
    )
    got = by_key(ts.cagr_calendar(nav), "amfi_code")
    assert got["1",].cagr_1y == pytest.approx(0.1)
    assert (got["1",].cagr_3y, got["2",].cagr_1y) == (None, None)


def test_pairwise_regression_uses_shared_dates_only(spark):
    days = [D(2024, 1, i) for i in range(1, 6)]
    x = [0.01, -0.02, 0.03, 0.0, 0.02]
    bench = spark.createDataFrame(list(zip(days, x)), "date date, bench_return double")
    young = [("young", d, 2 * v + 0.001) for d, v in zip(days[2:], x[2:])]
    rows = [("same", d, v) for d, v in zip(days, x)] + young + [("one", days[0], 0.5), ("one", D(2025, 1, 1), 0.7), ("none", days[0], None)]
    got = by_key(ts.alpha_beta_pairwise(spark.createDataFrame(rows, "amfi_code string, date date, daily_return double"), bench), "amfi_code")
    assert (got["same",].beta, got["same",].alpha, got["same",].days) == (pytest.approx(1), pytest.approx(0), 5)
    assert (got["young",].beta, got["young",].alpha, got["young",].days) == (pytest.approx(2), pytest.approx(0.252), 3)
    assert [(got[k,].alpha, got[k,].beta, got[k,].days) for k in ("one", "none")] == [(None, None, 1), (None, None, 0)]


def test_peers_share_category_and_year(spark):
    ends = {"a": (100, 110), "b": (100, 120), "c": (50, 60), "d": (10, 9), "other": (10, 20), "unlisted": (1, 2)}
    rows = [(f, D(y, 12, 29), float(v)) for f, pair in ends.items() for y, v in zip((2022, 2023), pair)]
    rows += [("a", D(2023, 12, 1), 500.0), ("gap", D(2020, 12, 30), 1.0), ("gap", D(2023, 12, 30), 2.0)]
    master = [(f, "Index") for f in ("a", "a", "b", "c", "d", "gap")] + [("other", "Liquid")]
    got = by_key(peers.category_peer_returns(spark.createDataFrame(rows, NAV), spark.createDataFrame(master, "amfi_code string, sub_category string")), "amfi_code", "year")
    assert {k[0]: (r.annual_return, r.category_rank, r.peers) for k, r in got.items()} == {
        "a": (0.1, 3, 4), "b": (0.2, 1, 4), "c": (0.2, 1, 4), "d": (-0.1, 4, 4), "other": (1.0, 1, 1)
    }
    assert got["a", 2023].category_median == pytest.approx(0.15)


def test_rolling_category_return_weighs_by_latest_aum(spark):
    last = D(2024, 6, 30)
    nav = [(f, last - dt.timedelta(back), 1.0 if back else end) for f, end in (("a", 1.1), ("b", 1.5), ("late", 9.0)) for back in range(366)]
    aum = [("a", D(2024, 5, 31), 300.0), ("a", last, None), ("b", D(2024, 4, 30), 900.0), ("b", last, 100.0), ("b", last, 100.0), ("late", D(2024, 7, 31), 5.0)]
    master = spark.createDataFrame([("a", "Index"), ("b", "Index"), ("b", "Index"), ("late", "Index")], "amfi_code string, sub_category string")
    history = spark.createDataFrame(aum, "amfi_code string, as_of_date date, aum_crore double")
    (row,) = peers.category_rolling_returns(spark.createDataFrame(nav, NAV), master, history).collect()
    assert (row.date, row.funds, row.rolling_return) == (last, 2, pytest.approx(0.2))


def test_portfolio_value(spark):
    nav = spark.createDataFrame([("1", D(2024, 1, 2), 10.0), ("1", D(2024, 1, 10), 20.0)], NAV)
    ledger = [
        ("x", "1", D(2024, 1, 5), "SIP", 1000.0), ("x", "1", D(2024, 3, 1), "SIP", 1000.0), ("x", "1", D(2024, 1, 1), "Lumpsum", 7.0),
        ("y", "1", D(2024, 1, 10), "Redemption", 40.0), ("y", "1", D(2024, 1, 10), None, 40.0), ("z", "2", D(2024, 1, 10), "SIP", 5.0),
    ]
    ledger = spark.createDataFrame(ledger, "investor_id string, amfi_code string, transaction_date date, transaction_type string, amount_inr double")
    got = {r[0]: tuple(r[2:]) for r in holdings.investor_portfolio_value(ledger, nav).collect()}
    assert got == {"x": (3, 1, 150.0, 2000.0, 3000.0, 1000.0), "y": (1, 0, -2.0, -40.0, -40.0, 0.0), "z": (1, 1, None, None, None, None)}


def test_prepared_prices_are_sorted_and_strictly_dated(spark):
    text = "amfi_code string, date string, nav double"
    nav = spark.createDataFrame([("9", "2024-01-02", 1.0), ("10", "2024-01-03", 2.0), ("10", "2024-01-02", 3.0)], text)
    assert [r.nav for r in cleaning.prepare_nav(nav).collect()] == [3.0, 2.0, 1.0]
    for bad in ("2024-02-30", "2024-1-2", " 2024-01-02", None):
        with pytest.raises(Exception, match="not a yyyy-MM-dd date"):
            cleaning.prepare_nav(spark.createDataFrame([("1", bad, 1.0)], text)).collect()


def test_csv_round_trip_keeps_every_text(spark, tmp_path):
    # Made-up cells with quotes, line breaks and missing-value texts.
    texts = [" a ", 'say "hi", then\nleave', "back\\slash", '\\"', "x\r\ny", "na", "é", "'", "NA", "", "n/a", None]
    rows = [(i, t) for i, t in enumerate(texts)]
    files.write_csv(spark.createDataFrame(rows, "i int, t string"), str(tmp_path / "csv"))
    got = [r.t for r in files.read_dataset(spark, str(tmp_path / "csv"), "i int, t string").orderBy("i").collect()]
    assert got == [*texts[:8], None, None, None, None]


def test_failing_report_does_not_stop_the_others(spark, tmp_path):
    def broken(star):
        raise ValueError("no such column")

    def empty(star):
        return star.fund_master.limit(0)

    def full(star):
        return star.fund_master

    master = spark.createDataFrame([("1",), ("2",)], "amfi_code string")
    star = Star(master, master, master, master, master)
    got = [tuple(r) for r in jobs.run_reports(star, str(tmp_path), (broken, empty, full)).collect()]
    assert got == [("broken", "error", None), ("empty", "ok", 0), ("full", "ok", 2)]
    assert spark.read.parquet(versions.current(spark, str(tmp_path / "full"))[0].folder).count() == 2
