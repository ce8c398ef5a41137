"""Hand-computed cases for cleaning rules, formulas and edge cases."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from navpulse.operators import charts, cleaning, reports
from navpulse.operators import timeseries as ts
from navpulse.operators.correlation import return_correlation
from navpulse.operators.warehouse import Star
from navpulse.sources import payloads

D = dt.date


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_nav_cleaning_keeps_first_line_and_fills_calendar(spark):
    raw = spark.createDataFrame(
        [
            ("1", "2024-01-05", "10", 1),
            ("1", "2024-01-05", "11", 2),
            ("1", "2024-01-05", "10", 1),
            ("1", "2024-01-08", "12", 4),
            ("1", "2024-01-09", "0", 5),
            ("1", "2024-01-10", " 13 ", 6),
            ("1", "junk", "14", 7),
            ("1", "2024-02-30", "14", 8),
            ("1", "10-01-2024", "14", 9),
            ("2", "2024-01-06", "NaN", 10),
            ("2", "2024-01-07", "20", 11),
            (None, "2024-01-07", "20", 12),
            ("2", "2024-01-08", "1,000", 13),
        ],
        "amfi_code string, date string, nav string, line_no long",
    )
    out = rows(cleaning.clean_nav(raw), "amfi_code", "date", "nav")
    assert out == [
        ("1", D(2024, 1, 5), 10.0),
        ("1", D(2024, 1, 6), 10.0),
        ("1", D(2024, 1, 7), 10.0),
        ("1", D(2024, 1, 8), 12.0),
        ("1", D(2024, 1, 9), 12.0),
        ("1", D(2024, 1, 10), 13.0),
        ("2", D(2024, 1, 7), 20.0),
    ]
    deduped = cleaning.dedupe_nav(cleaning.validate_nav(raw))
    again = cleaning.dedupe_nav(deduped)
    assert rows(deduped, "amfi_code", "date", "nav") == rows(again, "amfi_code", "date", "nav")


def test_nav_cleaning_is_idempotent_and_gap_free(spark):
    raw = spark.createDataFrame(
        [("7", "2024-03-01", "5", 1), ("7", "2024-03-09", "6", 2), ("7", "2024-03-04", "7", 3)],
        "amfi_code string, date string, nav string, line_no long",
    )
    filled = cleaning.clean_nav(raw)
    dates = [r.date for r in filled.orderBy("date").collect()]
    assert dates == [D(2024, 3, 1) + dt.timedelta(days=i) for i in range(9)]
    refill = cleaning.fill_calendar(filled.withColumn("line_no", F.lit(1)))
    assert rows(refill, "date", "nav") == rows(filled, "date", "nav")


# Raw spellings below are made up for the test.
TYPE_CASES = [
    (" Sip ", "SIP"),
    ("SIP redemption", "SIP"),
    ("LUMP SUM", "Lumpsum"),
    ("one time", "Lumpsum"),
    ("onetime", "Lumpsum"),
    ("redeem", "Redemption"),
    ("transferred", "Redemption"),
    ("one-time", "Unknown"),
    ("switch", "Unknown"),
    (None, None),
]
KYC_CASES = [
    ("VERIFIED", "Verified"),
    ("unverified", "Verified"),
    ("verification pending", "Pending"),
    ("suspended", "Pending"),
    ("failed", "Rejected"),
    ("REJ", "Rejected"),
    ("ok", "Unknown"),
    (None, "Unknown"),
]


def test_type_and_kyc_labels(spark):
    from navpulse.functions.parsing import kyc_label, transaction_type_label

    df = spark.createDataFrame([(t,) for t, _ in TYPE_CASES], "t string")
    got = [r[0] for r in df.select(transaction_type_label("t")).collect()]
    assert got == [label for _, label in TYPE_CASES]
    df = spark.createDataFrame([(k,) for k, _ in KYC_CASES], "k string")
    got = [r[0] for r in df.select(kyc_label("k")).collect()]
    assert got == [label for _, label in KYC_CASES]


def _ledger(spark, rows_):
    cols = (
        "investor_id string, amfi_code string, transaction_date string, transaction_type string, amount_inr string, "
        "kyc_status string, state string, city string, city_tier string, age_group string, gender string, "
        "annual_income_lakh double, payment_mode string, landed_at timestamp"
    )
    ts_ = dt.datetime(2024, 1, 1)
    full = [r + (None, None, None, None, None, 1.0, None, ts_) for r in rows_]
    return spark.createDataFrame(full, cols)


def test_ledger_cleaning_and_quarantine_split_every_row(spark):
    # Ledger rows made up for the test, one per rule.
    raw = _ledger(
        spark,
        [
            ("a", "100001.0", "2024-01-02", "SIP", "500", "verified"),
            ("b", "100001", "02/01/2024", "SIP", "500", "ok"),
            ("c", "100001", "2024-01-02", "Switch", "500", None),
            ("d", "100001", "2024-01-02", "RED", "1,25,000", None),
            ("e", "N/A", "2024-01-02", "Lumpsum", "500", None),
            ("f", "100002", "2024-01-02", None, "7e2", "pending"),
            ("f", "100002", "2024-01-02", None, "7e2", "pending"),
            ("g", None, "2024-01-02", "SIP", "-5", None),
        ],
    )
    clean = cleaning.clean_transactions(raw)
    got = rows(clean, "investor_id", "amfi_code", "transaction_type", "amount_inr", "kyc_status")
    assert got == [
        ("a", "100001", "SIP", 500.0, "Verified"),
        ("f", "100002", None, 700.0, "Pending"),
        ("f", "100002", None, 700.0, "Pending"),
    ]
    quarantine = rows(cleaning.transaction_quarantine(raw), "investor_id", "reason")
    assert quarantine == [("b", "bad_date"), ("c", "unknown_type"), ("d", "bad_amount"), ("e", "bad_code"), ("g", "bad_amount")]
    assert clean.count() + len(quarantine) == raw.count()


def test_performance_flags(spark):
    perf = spark.createDataFrame(
        [
            ("1", "100", "-100", "5", "0.1"),
            ("2", "100.01", "1", "1", "2.5"),
            ("3", "-101", "1", "1", "0.09"),
            ("4", None, "1", "1", "2.51"),
            ("5", "abc", "1", "1", None),
            ("6", "1.2%", "1", "1", "NA"),
        ],
        "amfi_code string, return_1yr_pct string, return_3yr_pct string, return_5yr_pct string, expense_ratio_pct string",
    )
    out = rows(cleaning.clean_scheme_performance(perf), "amfi_code", "anomaly_flag", "expense_flag", "return_1yr_pct")
    assert out == [("1", 0, 0, 100.0), ("2", 1, 0, 100.01), ("3", 1, 1, -101.0), ("4", 1, 1, None), ("5", 1, 1, None), ("6", 1, 1, None)]
    no_expense = cleaning.flag_expense_ratio(perf.drop("expense_ratio_pct"))
    assert {r.expense_flag for r in no_expense.collect()} == {0}


def _series(spark, values, code="F", start=D(2024, 1, 1)):
    return spark.createDataFrame(
        [(code, start + dt.timedelta(days=i), float(v)) for i, v in enumerate(values)], "amfi_code string, date date, nav double"
    )


def test_risk_metrics_on_a_known_series(spark):
    nav = _series(spark, [100, 110, 99, 99, 108.9])
    returns = ts.daily_returns(nav)
    assert [r.daily_return for r in returns.orderBy("date").collect()][0] is None
    stats = ts.return_risk_stats(returns.filter("daily_return is not null")).first()
    assert stats.annual_mean == pytest.approx(6.3)
    assert stats.annual_vol == pytest.approx(1.519868, rel=1e-6)
    assert stats.sharpe == pytest.approx(4.102329, rel=1e-6)
    assert stats.sortino == pytest.approx(7.855362, rel=1e-6)
    assert ts.max_drawdown(nav).first().max_drawdown == pytest.approx(-0.1)

    bench_nav = _series(spark, [1000, 1050, 997.5, 997.5, 1047.375], code="B")
    bench = ts.daily_returns(bench_nav).select("date", F.col("daily_return").alias("bench_return")).dropna()
    ab = ts.alpha_beta(returns.dropna(), bench).first()
    assert ab.beta == pytest.approx(2.0)
    assert ab.alpha == pytest.approx(0.0, abs=1e-9)
    te = returns.join(bench, "date").agg(F.stddev_samp(F.col("daily_return") - F.col("bench_return")) * math.sqrt(252))
    assert te.first()[0] == pytest.approx(0.759934, rel=1e-6)


def test_benchmark_against_itself_has_beta_one(spark):
    nav = _series(spark, [100, 103, 101, 104, 99, 100.5])
    r = ts.daily_returns(nav).dropna()
    bench = r.select("date", F.col("daily_return").alias("bench_return"))
    ab = ts.alpha_beta(r, bench).first()
    assert ab.beta == pytest.approx(1.0)
    assert ab.alpha == pytest.approx(0.0, abs=1e-12)


def test_var_cvar_example(spark):
    nav = _series(spark, [100, 110, 99, 99, 108.9])
    out = ts.var_cvar(nav).first()
    assert out.VaR_95 == pytest.approx(-0.085)
    assert out.CVaR_95 == pytest.approx(-0.1)
    approx = ts.approx_var_cvar(nav).first()
    assert approx.CVaR_95 <= approx.VaR_95


def test_aligned_returns_fill_missing_dates_with_zero(spark):
    nav = spark.createDataFrame(
        [("A", D(2024, 1, 1), 1.0), ("A", D(2024, 1, 3), 2.0), ("B", D(2024, 1, 1), 5.0), ("B", D(2024, 1, 2), 5.0),
         ("B", D(2024, 1, 4), 5.0)],
        "amfi_code string, date date, nav double",
    )
    out = rows(ts.aligned_returns(nav).filter("amfi_code = 'A'"), "date", "daily_return")
    assert out == [(D(2024, 1, 2), 0.0), (D(2024, 1, 3), 1.0), (D(2024, 1, 4), 0.0)]


def test_cagr_row_windows_and_span(spark):
    values = [50] + [100] * 364 + [110]
    nav = _series(spark, values)
    assert ts.cagr(nav).first().cagr_1y is None
    nav2 = _series(spark, [40] + values, start=D(2023, 12, 31))
    assert ts.cagr(nav2).first().cagr_1y == pytest.approx(0.1)


def test_return_histogram_counts(spark):
    nav = _series(spark, [100, 101, 99, 102, 100, 100, 103])
    r = ts.daily_returns(nav).dropna()
    hist = ts.return_histogram(r)
    assert sum(x.returns for x in hist.collect()) == r.count()
    assert max(x.bin for x in hist.collect()) == 100
    const = ts.return_histogram(ts.daily_returns(_series(spark, [1, 1, 1])).dropna())
    assert [(x.bin, x.returns) for x in const.collect()] == [(1, 2)]


def test_box_stats_example(spark):
    tx = spark.createDataFrame(
        [("SIP", "18-25", float(v)) for v in (1, 2, 3, 4, 100)], "transaction_type string, age_group string, amount_inr double"
    )
    out = charts.sip_box_stats(tx).first()
    assert (out.q1, out.median, out.q3, out.lower_whisker, out.upper_whisker, out.outliers) == (2.0, 3.0, 4.0, 1.0, 4.0, 1)


def _star_from(spark, tx_rows):
    fm = spark.createDataFrame(
        [("100001", "Fund", "House", "Equity", "Index", "Direct", None, "B", 1.0, 0.0, 1.0, 1.0, None, "High", "X")],
        "amfi_code string, scheme_name string, fund_house string, category string, sub_category string, plan string, "
        "launch_date date, benchmark string, expense_ratio_pct double, exit_load_pct double, min_sip_amount double, "
        "min_lumpsum_amount double, fund_manager string, risk_category string, sebi_category_code string",
    )
    tx = spark.createDataFrame(
        [("I1", "100001", d, t, a, "Verified", None, None, None, None, None, None, None) for d, t, a in tx_rows],
        "investor_id string, amfi_code string, transaction_date date, transaction_type string, amount_inr double, "
        "kyc_status string, state string, city string, city_tier string, age_group string, gender string, "
        "annual_income_lakh double, payment_mode string",
    )
    empty_nav = spark.createDataFrame([], "amfi_code string, date date, nav double")
    empty_perf = cleaning.clean_scheme_performance(spark.createDataFrame([], "amfi_code string, return_1yr_pct string"))
    aum = spark.createDataFrame([], "fund_house string, date date, aum_crore double, num_schemes int")
    return Star(fm, empty_nav, tx, empty_perf, aum)


def test_sip_growth_needs_the_year_just_before(spark):
    star = _star_from(spark, [(D(2021, 5, 1), "SIP", 100.0), (D(2022, 5, 1), "SIP", 150.0), (D(2024, 5, 1), "SIP", 300.0)])
    out = rows(reports.sip_yoy_growth(star), "year", "yoy_growth_pct")
    assert out == [(2021, None), (2022, 50.0), (2024, None)]


def test_sip_continuity_threshold(spark):
    def sips(inv, gap, n):
        return [(inv, D(2024, 1, 1) + dt.timedelta(days=gap * i)) for i in range(n)]

    star = _star_from(spark, [])
    tx = spark.createDataFrame(
        [(i, "100001", d, "SIP", 1.0, "Verified", None, None, None, None, None, None, None)
         for i, d in sips("A", 35, 6) + sips("B", 36, 6) + sips("C", 10, 5)],
        star.cleaned_transactions.schema,
    )
    star = Star(star.fund_master, star.cleaned_nav, tx, star.cleaned_performance, star.aum_by_fund_house)
    out = rows(reports.sip_continuity(star), "investor_id", "avg_gap_days", "status")
    assert out == [("A", 35.0, "ACTIVE"), ("B", 36.0, "AT_RISK")]


def test_payload_statuses(spark):
    # Download bodies made up for the test: one entry, empty list, no list, cut off.
    bodies = spark.createDataFrame(
        [
            (1, "1", dt.datetime(2024, 1, 1), '{"data": [{"date": "05-01-2024", "nav": "10.5"}]}'),
            (2, "2", dt.datetime(2024, 1, 1), '{"data": []}'),
            (3, "3", dt.datetime(2024, 1, 1), '{"status": "x"}'),
            (4, "4", dt.datetime(2024, 1, 1), '{oops'),
            (5, "5", dt.datetime(2024, 1, 1), None),
        ],
        "fetch_id long, amfi_code string, fetched_at timestamp, body string",
    )
    st = rows(payloads.payload_status(bodies), "amfi_code", "status", "rows")
    assert st == [("1", "saved", 1), ("2", "saved", 0), ("3", "no_data", None), ("4", "error", None), ("5", "error", None)]
    parsed = payloads.parse_nav_payloads(bodies).collect()
    assert [(r.amfi_code, r.nav_date, r.nav) for r in parsed] == [("1", D(2024, 1, 5), 10.5)]


def test_correlation_reports_pairs_without_common_dates(spark):
    rets = spark.createDataFrame(
        [("A", D(2024, 1, 1), 0.1), ("A", D(2024, 1, 2), -0.1), ("A", D(2024, 1, 3), 0.2),
         ("B", D(2024, 2, 1), 0.1), ("B", D(2024, 2, 2), 0.3)],
        "amfi_code string, date date, daily_return double",
    )
    chosen = spark.createDataFrame([("A",), ("B",), ("C",)], "amfi_code string")
    out = {(r.fund_a, r.fund_b): (r.correlation, r.common_days) for r in return_correlation(rets, chosen).collect()}
    assert set(out) == {("A", "A"), ("A", "B"), ("B", "A"), ("B", "B")}
    assert out[("A", "B")] == (None, 0)
    assert out[("A", "A")][0] == pytest.approx(1.0) and out[("A", "A")][1] == 3


def test_csv_dataset_reader_and_manifest(spark, tmp_path):
    from navpulse.sources import files

    landing = tmp_path / "landing"
    landing.mkdir()
    # A small landed CSV made up for the test, with missing-value tokens.
    (landing / "prices.csv").write_text("amfi_code,date,nav\n100001,2024-01-02,10.5\n100002,NA,null\n100003,,abc\n")
    df = files.read_dataset(spark, str(landing / "prices.csv"), "amfi_code string, date date, nav double, extra int")
    got = sorted((r.amfi_code, r.date, r.nav, r.extra) for r in df.collect())
    assert got == [("100001", D(2024, 1, 2), 10.5, None), ("100002", None, None, None), ("100003", None, None, None)]

    spark.range(3).write.parquet(str(landing / "good.parquet"))
    (landing / "broken.parquet").mkdir()
    (landing / "broken.parquet" / "part-0.parquet").write_text("not parquet")
    manifest = {r.dataset: r.status for r in files.dataset_manifest(spark, str(landing), ["good", "broken", "absent"]).collect()}
    assert manifest == {"good": "available", "broken": "unreadable", "absent": "missing"}


def test_cagr_calendar_lookback(spark):
    nav = spark.createDataFrame(
        [("F", D(2022, 1, 3), 100.0), ("F", D(2022, 12, 30), 105.0), ("F", D(2023, 1, 2), 110.0), ("F", D(2024, 1, 2), 121.0)],
        "amfi_code string, date date, nav double",
    )
    out = ts.cagr(nav, years=(1, 2, 5), lookback="calendar").first()
    assert out.cagr_1y == pytest.approx(0.1)
    assert out.cagr_2y is None
    assert out.cagr_5y is None


def test_benchmark_asof_uses_closes_off_the_calendar(spark):
    nav = spark.createDataFrame([("F", D(2024, 1, 1), 1.0), ("F", D(2024, 1, 3), 1.0)], "amfi_code string, date date, nav double")
    idx = spark.createDataFrame(
        [(D(2024, 1, 1), "NIFTY100", 100.0), (D(2024, 1, 2), "NIFTY100", 110.0)], "date date, index string, close double"
    )
    source = {r.date: r.level for r in ts.benchmark_levels(nav, idx).collect()}
    asof = {r.date: r.level for r in ts.benchmark_levels(nav, idx, asof=True).collect()}
    assert source == {D(2024, 1, 1): 100.0, D(2024, 1, 3): 100.0}
    assert asof == {D(2024, 1, 1): 100.0, D(2024, 1, 3): 110.0}


def test_measure_filters_flow_from_the_fund_dimension(spark):
    from navpulse.operators import measures

    star = _star_from(spark, [(D(2024, 1, 1), "SIP", 100.0), (D(2024, 1, 2), "Lumpsum", 50.0)])
    out = measures.measures(star, ["total_investment", "sip_amount"], filters={"transaction_type": "Lumpsum", "fund_house": "House"}).first()
    assert (out.total_investment, out.sip_amount) == (50.0, 100.0)
    none = measures.measures(star, ["total_transactions"], filters={"fund_house": "Other"}).first()
    assert none.total_transactions is None


def test_exact_quantiles_match_interpolated_percentiles(spark):
    import random

    from navpulse.operators.quantiles import exact_quantiles

    rng = random.Random(7)
    rows_ = [("a", float(rng.randint(0, 50))) for _ in range(400)] + [("b", float(v)) for v in (1, 2, 3, 4, 100)]
    rows_ += [("c", 5.0), ("a", None)]
    df = spark.createDataFrame(rows_, "g string, v double")
    probs = [0.0, 0.05, 0.25, 0.5, 0.75, 1.0]
    got = {r.g: [r[f"q{i}"] for i in range(len(probs))] for r in exact_quantiles(df, "g", "v", probs, partitions=7).collect()}
    for g in ("a", "b", "c"):
        vals = sorted(v for k, v in rows_ if k == g and v is not None)
        for p, q in zip(probs, got[g]):
            pos = (len(vals) - 1) * p
            lo, hi = math.floor(pos), math.ceil(pos)
            assert q == pytest.approx(vals[lo] + (vals[hi] - vals[lo]) * (pos - lo))
