"""Queries without reference SQL, checked against plain-Python computations on the same rows."""

import datetime as dt
import json
import math
import os
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from navpulse.operators import cleaning
from navpulse.operators.correlation import return_correlation
from navpulse.plans import jobs
from navpulse.sources import payloads


@pytest.fixture(scope="module")
def raw(data_root):
    return os.path.join(data_root, "sf0.001")


def _exact_quantile(values, p):
    v = sorted(values)
    pos = (len(v) - 1) * p
    lo, hi = math.floor(pos), math.ceil(pos)
    return v[lo] + (v[hi] - v[lo]) * (pos - lo)


def test_approx_investors_is_exact_for_small_funds(spark, raw):
    out = {r.amfi_code: (r.investors, r.rows) for r in jobs.approx_investors_per_fund(spark, raw).collect()}
    clean = jobs._cleaned_tx(spark, raw).select("amfi_code", "investor_id").collect()
    investors, counts = defaultdict(set), Counter()
    for r in clean:
        counts[r.amfi_code] += 1
        if r.investor_id is not None:
            investors[r.amfi_code].add(r.investor_id)
    assert set(out) == set(counts)
    for code, (est, n) in out.items():
        exact = len(investors[code])
        assert n == counts[code]
        assert est == exact if exact <= 1000 else abs(est - exact) <= 0.05 * exact


def test_approx_var_is_a_return_near_the_exact_rank(spark, raw):
    approx = {r.amfi_code: r for r in jobs.approx_var_cvar(spark, raw).collect()}
    nav = cleaning.clean_nav(spark.read.parquet(f"{raw}/nav_history.parquet")).orderBy("amfi_code", "date").collect()
    series = defaultdict(list)
    for r in nav:
        series[r.amfi_code].append(r.nav)
    for code, prices in series.items():
        rets = sorted(b / a - 1 for a, b in zip(prices, prices[1:]))
        if not rets:
            continue
        var = approx[code].VaR_95
        rank = min(range(len(rets)), key=lambda i: abs(rets[i] - var))
        assert abs(rets[rank] - var) < 1e-6
        assert abs(rank - (len(rets) - 1) * 0.05) <= 0.01 * len(rets) + 1
        assert approx[code].CVaR_95 <= approx[code].VaR_95


def test_approx_box_stats_quartiles_near_exact(spark, raw):
    approx = {r.age_group: r for r in jobs.approx_sip_box_stats(spark, raw).collect()}
    exact = {r.age_group: r for r in jobs.sip_box_stats(spark, raw).collect()}
    assert set(approx) == set(exact)
    groups = defaultdict(list)
    for r in jobs._cleaned_tx(spark, raw).filter("transaction_type = 'SIP' and age_group is not null").collect():
        groups[r.age_group].append(r.amount_inr)
    for g, vals in groups.items():
        vals.sort()
        for field, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            v = getattr(approx[g], field)
            assert v in vals
            lo, hi = vals.index(v), len(vals) - 1 - vals[::-1].index(v)
            target = (len(vals) - 1) * p
            distance = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
            assert distance <= 0.01 * len(vals) + 1


def test_correlation_is_symmetric_and_matches_pairwise_pearson(spark, raw):
    codes = [r.amfi_code for r in spark.read.parquet(f"{raw}/nav_history.parquet").select("amfi_code").distinct().dropna().limit(3).collect()]
    from navpulse.operators import timeseries as ts

    returns = ts.daily_returns(jobs._deduped(spark, raw))
    chosen = spark.createDataFrame([(c,) for c in codes], "amfi_code string")
    out = {(r.fund_a, r.fund_b): (r.correlation, r.common_days) for r in return_correlation(returns, chosen).collect()}
    by = defaultdict(dict)
    for r in returns.filter(F.col("amfi_code").isin(codes)).collect():
        if r.daily_return is not None:
            by[r.amfi_code][r.date] = r.daily_return
    for a in codes:
        for b in codes:
            if not by[a] or not by[b]:
                continue
            common = sorted(set(by[a]) & set(by[b]))
            x, y = [by[a][d] for d in common], [by[b][d] for d in common]
            corr, n = out[(a, b)]
            assert n == len(common)
            assert out[(b, a)] == (corr, n)
            if len(common) >= 2 and statistics.pstdev(x) > 0 and statistics.pstdev(y) > 0:
                assert corr == pytest.approx(statistics.correlation(x, y), rel=1e-9)


def test_fund_risk_metrics_ranks_and_score(spark, raw):
    rows_ = jobs.fund_risk_metrics(spark, raw).collect()

    def mean_ranks(key, descending):
        vals = [(getattr(r, key), r.amfi_code) for r in rows_ if getattr(r, key) is not None]
        ordered = sorted(v for v, _ in vals)
        if descending:
            ordered = ordered[::-1]
        out = {}
        for v, code in vals:
            first = ordered.index(v) + 1
            ties = ordered.count(v)
            out[code] = first + (ties - 1) / 2
        return out

    expected = {
        "rank_3y": mean_ranks("cagr_3y", True),
        "rank_sharpe": mean_ranks("sharpe", True),
        "rank_alpha": mean_ranks("alpha", True),
        "rank_expense": mean_ranks("expense_ratio_pct", False),
        "rank_drawdown": mean_ranks("max_drawdown", False),
    }
    for r in rows_:
        for k, ranks in expected.items():
            assert getattr(r, k) == ranks.get(r.amfi_code)
        parts = [getattr(r, k) for k in expected]
        if any(p is None for p in parts):
            assert r.score is None
        else:
            assert r.score == pytest.approx(0.30 * parts[0] + 0.25 * parts[1] + 0.20 * parts[2] + 0.15 * parts[3] + 0.10 * parts[4])
    top = [r.amfi_code for r in jobs.fund_scorecard(spark, raw).collect()]
    scored = sorted((r for r in rows_ if r.score is not None), key=lambda r: (-r.score, r.amfi_code))
    assert top == [r.amfi_code for r in scored[:5]]


def test_tracking_error_and_comparison_series(spark, raw):
    top = {r.amfi_code for r in jobs.fund_scorecard(spark, raw).collect()}
    prices, calendar = defaultdict(dict), set()
    for r in jobs._deduped(spark, raw).collect():
        prices[r.amfi_code][r.date] = r.nav
        calendar.add(r.date)
    days = sorted(calendar)
    closes = defaultdict(dict)
    for r in spark.read.parquet(f"{raw}/benchmark_indices.parquet").collect():
        if r.date in calendar:
            closes[r["index"]][r.date] = r.close

    def carried(known):
        """The latest known level on each calendar day, from the first known one on."""
        levels, last = {}, None
        for day in days:
            last = known.get(day, last)
            if last is not None:
                levels[day] = last
        return levels

    def returns(levels):
        return {b: levels[b] / levels[a] - 1 for a, b in zip(days, days[1:]) if a in levels and b in levels}

    bench = returns(carried(closes["NIFTY100"]))
    errors = {r.amfi_code: r.tracking_error for r in jobs.tracking_error(spark, raw).collect()}
    assert set(errors) == top
    for code in top:
        own = returns(carried(prices[code]))
        assert errors[code] == pytest.approx(statistics.stdev(own[d] - bench[d] for d in own if d in bench) * math.sqrt(252))

    start = days[-1].replace(year=days[-1].year - 3)
    want = {(code, day): nav for code in top for day, nav in prices[code].items() if day >= start}
    for name in ("NIFTY50", "NIFTY100"):
        want |= {(name, day): level for day, level in carried(closes[name]).items() if day >= start}
    assert {(r.series, r.date): r.level for r in jobs.top_funds_vs_benchmarks(spark, raw).collect()} == want


def test_risk_grade_classifier_accuracy(spark, data_root):
    raw = os.path.join(data_root, "sf0.1")
    out = jobs.risk_grade_classifier(spark, raw).collect()
    codes = {r.amfi_code for r in spark.read.parquet(f"{raw}/fund_master.parquet").select("amfi_code").collect()}
    assert {r.amfi_code for r in out} == codes
    labels = {"Low", "Moderate", "Moderately High", "High", "Very High"}
    assert all(r.predicted_grade in labels for r in out)
    known = [r for r in out if r.known_grade is not None]
    assert sum(r.known_grade == r.predicted_grade for r in known) >= 0.8 * len(known)


def test_payload_jobs_against_python_json(spark, raw, tmp_path):
    bodies = spark.read.parquet(f"{raw}/nav_payloads.parquet").collect()
    parsed_count = 0
    landed = set()
    for b in bodies:
        try:
            doc = json.loads(b.body) if b.body is not None else None
        except ValueError:
            doc = None
        if isinstance(doc, dict) and isinstance(doc.get("data"), list):
            parsed_count += len(doc["data"])
            if doc["data"]:
                landed.add(b.amfi_code)
    assert jobs.parse_nav_payloads(spark, raw).count() == parsed_count
    pending = {(r.amfi_code, r.reason) for r in jobs.pending_schemes(spark, raw).collect()}
    master = {r.amfi_code for r in spark.read.parquet(f"{raw}/fund_master.parquet").select("amfi_code").collect()}
    assert pending == {(c, "missing") for c in master - landed - {"100001"}} | {("100001", "refresh")}

    out_dir = str(tmp_path / "downloads")
    payload_df = spark.read.parquet(f"{raw}/nav_payloads.parquet")
    first = {r.amfi_code: r.status for r in payloads.nav_payload_ingest(spark, payload_df, out_dir).collect()}
    assert set(first.values()) <= {"saved", "no_data", "error"}
    second = {r.amfi_code: (r.status, r.rows) for r in payloads.nav_payload_ingest(spark, payload_df, out_dir).collect()}
    for code, status in first.items():
        if status == "saved" and code != "100001":
            assert second[code] == ("exists", None)
        else:
            assert second[code][0] == status


def test_download_resumes_and_refreshes_the_lead_fund(spark, tmp_path):
    # Made-up download bodies.
    def batch(*fetches):
        rows = [(i, code, dt.datetime(2024, 1, day), body) for i, (code, day, body) in enumerate(fetches)]
        return spark.createDataFrame(rows, "fetch_id long, amfi_code string, fetched_at timestamp, body string")

    def landed():
        return sorted((r.amfi_code, r.nav) for r in payloads.landed_prices(spark, out_dir).collect())

    def run(*fetches):
        return {r.amfi_code: (r.status, r.rows) for r in payloads.nav_payload_ingest(spark, batch(*fetches), out_dir).collect()}

    out_dir = str(tmp_path / "resumed")
    price = '{"data": [{"date": "02-01-2024", "nav": "%s"}]}'
    assert run(("100001", 1, price % 10), ("2", 1, '{"data": []}'), ("3", 1, "{"), ("4", 1, price % 40)) == {
        "100001": ("saved", 1), "2": ("saved", 0), "3": ("error", None), "4": ("saved", 1)
    }
    assert run(("100001", 2, "{"), ("2", 2, price % 20), ("3", 2, price % 30), ("4", 2, price % 41)) == {
        "100001": ("error", None), "2": ("exists", None), "3": ("saved", 1), "4": ("exists", None)
    }
    assert landed() == [("100001", 10.0), ("3", 30.0), ("4", 40.0)]
    assert run(("100001", 3, '{"data": []}')) == {"100001": ("saved", 0)}
    assert landed() == [("3", 30.0), ("4", 40.0)]


def test_profiles_against_python(spark, raw):
    import pandas as pd

    prof = {r.table_name: r for r in jobs.table_profile(spark, raw).collect()}
    cols = {(r.table_name, r.column_name): r for r in jobs.column_profile(spark, raw).collect()}
    for name in ("fund_master", "nav_history", "portfolio_holdings"):
        pdf = pd.read_parquet(f"{raw}/{name}.parquet")
        r = prof[name]
        assert (r.row_count, r.column_count) == pdf.shape
        assert r.null_cells == int(pdf.isna().sum().sum())
        assert r.duplicate_rows == int(pdf.astype(object).where(pdf.notna(), None).duplicated().sum())
        for c in pdf.columns:
            assert cols[(name, c)].null_count == int(pdf[c].isna().sum())
            if pd.api.types.is_numeric_dtype(pdf[c]) and pdf[c].notna().any():
                assert cols[(name, c)].min_value == pytest.approx(float(pdf[c].min()))
                assert cols[(name, c)].max_value == pytest.approx(float(pdf[c].max()))


def test_payload_price_mismatches_against_python(spark, raw):
    out = {(r.amfi_code, r.date): (r.history_nav, r.payload_nav) for r in jobs.payload_price_mismatches(spark, raw).collect()}
    for (code, date), (h, p) in out.items():
        assert abs(h - p) > 1e-4
    history = {(r.amfi_code, r.date): r.nav for r in jobs._deduped(spark, raw).collect()}
    store = jobs.nav_payload_stream_upsert(spark, raw).collect()
    expected = {
        (r.amfi_code, r.nav_date): (history[(r.amfi_code, r.nav_date)], r.nav)
        for r in store
        if (r.amfi_code, r.nav_date) in history and abs(history[(r.amfi_code, r.nav_date)] - r.nav) > 1e-4
    }
    assert out == expected


def test_exports_and_quality_report_round_trip(spark, raw):
    exports = {r.export: r.rows for r in jobs.write_cleaned_exports(spark, raw).collect()}
    assert exports["clean_transactions"] == jobs._cleaned_tx(spark, raw).count()
    report = jobs.quality_report(spark, raw).first()
    doc = json.loads(report.report)
    assert {d["dataset"] for d in doc["datasets"]} >= {"fund_master", "nav_history"}
    assert all(d["status"] == "available" for d in doc["datasets"])
    assert doc["fund_master"]["row_count"] == spark.read.parquet(f"{raw}/fund_master.parquet").count()


def test_nav_wide_and_parse_date_columns(spark, raw):
    wide = jobs.nav_wide(spark, raw)
    clean = cleaning.clean_nav(spark.read.parquet(f"{raw}/nav_history.parquet"))
    assert wide.count() == clean.select("date").distinct().count()
    assert len(wide.columns) - 1 == clean.select("amfi_code").distinct().count()
    parsed = jobs.parse_date_columns(spark, raw)
    assert dict(parsed.dtypes)["transaction_date"] == "string"
    holdings = cleaning.parse_date_columns(spark.read.parquet(f"{raw}/portfolio_holdings.parquet"))
    assert dict(holdings.dtypes)["as_of_date"] == "date"


def test_histogram_counts_add_up(spark, raw):
    hist = jobs.return_histogram(spark, raw).groupBy("amfi_code").agg(F.sum("returns").alias("n"))
    aligned = jobs.aligned_returns(spark, raw).groupBy("amfi_code").agg(F.count("daily_return").alias("n"))
    assert sorted(hist.collect()) == sorted(aligned.collect())


def test_risk_grade_classifier_beats_the_majority_grade_on_held_out_funds(spark, data_root):
    from navpulse.operators import classifier

    raw = os.path.join(data_root, "sf0.1")
    features = classifier.fund_features(
        spark.read.parquet(f"{raw}/fund_master.parquet"),
        cleaning.clean_scheme_performance(spark.read.parquet(f"{raw}/scheme_performance.parquet")),
    ).cache()
    right = total = 0
    held_labels = Counter()
    for fold in range(4):
        held = F.pmod(F.xxhash64("amfi_code"), F.lit(4)) == fold
        model, labels = classifier.fit_risk_grade_model(features.filter(~held))
        rows_ = classifier.predict_risk_grade(model, labels, features.filter(held & F.col("known_grade").isNotNull())).collect()
        right += sum(r.known_grade == r.predicted_grade for r in rows_)
        total += len(rows_)
        held_labels.update(r.known_grade for r in rows_)
    assert total > 0
    assert right / total > max(held_labels.values()) / total
