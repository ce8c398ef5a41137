"""Runnable jobs: each takes a SparkSession and the folder of landed tables.

These are the entry points a scheduler or notebook calls. Each reads the landed
Parquet tables it needs, composes the operators, and returns a DataFrame. Jobs
that must leave data behind (cleaned tables, the warehouse, per-fund downloads,
stream stores) write under the session's shared checkpoint location
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navpulse.operators import charts, cleaning, holdings, measures, overlap, peers, quality, reports, scorecard
from navpulse.operators import timeseries as ts
from navpulse.operators.classifier import risk_grade_classifier as _classify
from navpulse.operators.correlation import return_correlation as return_correlation_of
from navpulse.operators.warehouse import DIM_DATE_SQL, DIM_FUND_SQL, Star
from navpulse.operators.warehouse import dim_fund as dim_fund_of
from navpulse.plans import warehouse_load as _load
from navpulse.plans.resume import stream_home
from navpulse.sources import files, payloads, versions
from navpulse.sources.tables import RAW_TABLES, read_table, read_tables, work_dir
from navpulse.streaming import stores
from navpulse.streaming.price_log import nav_store_append

LEAD_FUND = payloads.LEAD_FUND
log = logging.getLogger(__name__)


def _t(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    return read_table(spark, raw_dir, name)


def _deduped(spark: SparkSession, raw_dir: str) -> DataFrame:
    return cleaning.dedupe_nav(cleaning.validate_nav(_t(spark, raw_dir, "nav_history")))


def _cleaned_tx(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The cleaned ledger, written once per snapshot of the landed ledger.

    Reading the written table lets Parquet prune to the columns a job uses instead
    of parsing every landed text column again.
    """
    return _load.loaded_ledger(spark, raw_dir, work_dir(spark, "ledgers"))


def _star(spark: SparkSession, raw_dir: str) -> Star:
    """The warehouse of ``raw_dir``: loaded once per input snapshot, then read."""
    return _load.loaded_star(spark, raw_dir, work_dir(spark, "warehouses"), work_dir(spark, "ledgers"))


def _run_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh folder for one run of a job under the shared checkpoint location."""
    return work_dir(spark, *parts, uuid.uuid4().hex)


# ---------------------------------------------------------------- cleaning


def validate_nav(spark: SparkSession, raw_dir: str) -> DataFrame:
    return cleaning.validate_nav(_t(spark, raw_dir, "nav_history"))


def dedupe_nav(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _deduped(spark, raw_dir)


def clean_nav(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Clean the price history and replace the cleaned NAV table with it."""
    out = cleaning.clean_nav(_t(spark, raw_dir, "nav_history"))
    return versions.write_version(out, work_dir(spark, "cleaned", "clean_nav"))


def label_mapping_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    return cleaning.label_mapping_audit(_t(spark, raw_dir, "investor_transactions"))


def clean_transactions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Clean the ledger and replace the cleaned transactions table with it."""
    out = cleaning.clean_transactions(_t(spark, raw_dir, "investor_transactions"))
    return versions.write_version(out, work_dir(spark, "cleaned", "clean_transactions"))


def transaction_quarantine(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the rejected ledger rows, with their reason, to the quarantine table."""
    out = cleaning.transaction_quarantine(_t(spark, raw_dir, "investor_transactions"))
    return versions.write_version(out, work_dir(spark, "cleaned", "transaction_quarantine"))


def clean_scheme_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Type the stored metrics and replace the cleaned performance table with them."""
    out = cleaning.clean_scheme_performance(_t(spark, raw_dir, "scheme_performance"))
    return versions.write_version(out, work_dir(spark, "cleaned", "clean_scheme_performance"))


def parse_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return cleaning.parse_month(_t(spark, raw_dir, "monthly_sip_inflows"))


def parse_date_columns(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Date-like columns of the raw ledger, converted where every value parses."""
    return cleaning.parse_date_columns(_t(spark, raw_dir, "investor_transactions"))


def parse_nav_payloads(spark: SparkSession, raw_dir: str) -> DataFrame:
    return payloads.parse_nav_payloads(_t(spark, raw_dir, "nav_payloads"))


# ---------------------------------------------------------------- warehouse


def warehouse_load(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load the warehouse of this input snapshot (the one later reports read)."""
    out = f"{work_dir(spark, 'warehouses')}/{_load.input_snapshot(spark, raw_dir)}"
    return _load.warehouse_load(spark, raw_dir, out, _cleaned_tx(spark, raw_dir))


def dim_fund(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _star(spark, raw_dir).dim_fund


def dim_date(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _star(spark, raw_dir).dim_date


def fact_nav(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _star(spark, raw_dir).fact_nav


def fact_transactions(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _star(spark, raw_dir).fact_transactions


def fact_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _star(spark, raw_dir).fact_performance


def fact_aum(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _star(spark, raw_dir).fact_aum


# ---------------------------------------------------------------- reports


def top_funds_by_aum(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.top_funds_by_aum(_star(spark, raw_dir))


def monthly_avg_nav(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.monthly_avg_nav(_star(spark, raw_dir))


def sip_yoy_growth(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.sip_yoy_growth(_star(spark, raw_dir))


def transactions_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.transactions_by_state(_star(spark, raw_dir))


def low_expense_funds(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.low_expense_funds(_star(spark, raw_dir))


def top_funds_by_3y_return(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.top_funds_by_3y_return(_star(spark, raw_dir))


def transactions_by_gender(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.transactions_by_gender(_star(spark, raw_dir))


def expense_by_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.expense_by_category(_star(spark, raw_dir))


def kyc_by_city_tier(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.kyc_by_city_tier(_star(spark, raw_dir))


def top_transaction_dates(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.top_transaction_dates(_star(spark, raw_dir))


def industry_aum_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.industry_aum_trend(_star(spark, raw_dir))


def risk_return_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.risk_return_profile(_star(spark, raw_dir))


def top_states_by_amount(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.top_states_by_amount(_star(spark, raw_dir))


def monthly_sip_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.monthly_sip_trend(_star(spark, raw_dir))


def net_flows_by_category_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.net_flows_by_category_month(_star(spark, raw_dir))


def risk_profile_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.risk_profile_summary(_star(spark, raw_dir))


STANDARD_REPORTS = (
    reports.top_funds_by_aum,
    reports.monthly_avg_nav,
    reports.sip_yoy_growth,
    reports.transactions_by_state,
    reports.low_expense_funds,
    reports.top_funds_by_3y_return,
    reports.transactions_by_gender,
    reports.expense_by_category,
    reports.kyc_by_city_tier,
    reports.top_transaction_dates,
)


def run_reports(star: Star, out_dir: str, standard=STANDARD_REPORTS) -> DataFrame:
    """Write each report to its own folder and list how it went: report, status, rows.

    A report that fails is logged and listed as an error; the others still run.
    """
    outcome = []
    for report in standard:
        name = report.__name__
        try:
            outcome.append((name, "ok", versions.write_version(report(star), f"{out_dir}/{name}").count()))
        except Exception:
            log.exception("report %s failed", name)
            outcome.append((name, "error", None))
    return SparkSession.active().createDataFrame(outcome, "report string, status string, rows long")


def warehouse_report_run(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Run the ten standard reports over the stored warehouse, replacing those of the run before."""
    return run_reports(_star(spark, raw_dir), work_dir(spark, "reports"))


def house_aum_latest(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.house_aum_latest(_t(spark, raw_dir, "aum_by_fund_house"))


def investor_cohorts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.investor_cohorts(_star(spark, raw_dir))


def sip_continuity(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.sip_continuity(_star(spark, raw_dir))


def kpi_overview(spark: SparkSession, raw_dir: str) -> DataFrame:
    return measures.kpi_overview(_star(spark, raw_dir))


def kpi_by_fund_house(spark: SparkSession, raw_dir: str) -> DataFrame:
    return measures.kpi_by_fund_house(_star(spark, raw_dir))


def kpi_by_transaction_type(spark: SparkSession, raw_dir: str) -> DataFrame:
    return measures.kpi_by_transaction_type(_star(spark, raw_dir))


# ---------------------------------------------------------------- time series and risk


def nav_wide(spark: SparkSession, raw_dir: str) -> DataFrame:
    return ts.nav_wide(cleaning.clean_nav(_t(spark, raw_dir, "nav_history")))


def nav_blocks(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleaned prices side by side, in blocks of funds, for any number of funds."""
    return ts.nav_blocks(cleaning.clean_nav(_t(spark, raw_dir, "nav_history")))


def daily_returns(spark: SparkSession, raw_dir: str) -> DataFrame:
    return ts.daily_returns(_deduped(spark, raw_dir))


def aligned_returns(spark: SparkSession, raw_dir: str) -> DataFrame:
    return ts.aligned_returns(_deduped(spark, raw_dir))


def return_histogram(spark: SparkSession, raw_dir: str) -> DataFrame:
    return ts.return_histogram(ts.aligned_returns(_deduped(spark, raw_dir)))


def cagr(spark: SparkSession, raw_dir: str) -> DataFrame:
    return ts.cagr(_deduped(spark, raw_dir))


def return_risk_stats(spark: SparkSession, raw_dir: str) -> DataFrame:
    return ts.return_risk_stats(ts.aligned_returns(_deduped(spark, raw_dir)))


def benchmark_returns(spark: SparkSession, raw_dir: str) -> DataFrame:
    return ts.benchmark_returns(_deduped(spark, raw_dir), _t(spark, raw_dir, "benchmark_indices"))


def alpha_beta(spark: SparkSession, raw_dir: str) -> DataFrame:
    nav = _deduped(spark, raw_dir)
    bench = ts.benchmark_returns(nav, _t(spark, raw_dir, "benchmark_indices"))
    return ts.alpha_beta(ts.aligned_returns(nav), bench)


def max_drawdown(spark: SparkSession, raw_dir: str) -> DataFrame:
    return ts.max_drawdown(_deduped(spark, raw_dir))


def return_correlation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Correlation matrix of the index funds (master sub-category 'Index')."""
    chosen = _t(spark, raw_dir, "fund_master").filter(F.col("sub_category") == "Index").select("amfi_code")
    return return_correlation_of(ts.daily_returns(_deduped(spark, raw_dir)), chosen)


def var_cvar(spark: SparkSession, raw_dir: str) -> DataFrame:
    return ts.var_cvar(cleaning.clean_nav(_t(spark, raw_dir, "nav_history")))


def approx_var_cvar(spark: SparkSession, raw_dir: str) -> DataFrame:
    return ts.approx_var_cvar(cleaning.clean_nav(_t(spark, raw_dir, "nav_history")))


def rolling_returns(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One-year trailing return of each fund on every calendar day that has a full year behind it."""
    return ts.rolling_returns(cleaning.clean_nav(_t(spark, raw_dir, "nav_history")))


def _risk_inputs(spark: SparkSession, raw_dir: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """De-duplicated prices, aligned returns and benchmark returns, each materialised
    once in the checkpoint location, plus the benchmark closes."""
    indices = _t(spark, raw_dir, "benchmark_indices")
    nav = _deduped(spark, raw_dir).checkpoint()
    returns = ts.aligned_returns(nav).checkpoint()
    bench = ts.benchmark_returns(nav, indices).checkpoint()
    return nav, indices, returns, bench


def _scorecard_parts(spark: SparkSession, raw_dir: str, best_first: bool = False):
    nav, indices, returns, bench = _risk_inputs(spark, raw_dir)
    metrics = scorecard.fund_risk_metrics(nav, indices, dim_fund_of(_t(spark, raw_dir, "fund_master")), best_first=best_first, returns=returns, bench=bench)
    return nav, indices, returns, bench, metrics


def fund_risk_metrics(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _scorecard_parts(spark, raw_dir)[-1]


def fund_scorecard(spark: SparkSession, raw_dir: str) -> DataFrame:
    return scorecard.fund_scorecard(fund_risk_metrics(spark, raw_dir))


def fund_scorecard_best_first(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every fund's position on the scorecard, the best first."""
    return scorecard.scorecard_best_first(_scorecard_parts(spark, raw_dir, best_first=True)[-1])


def cagr_calendar(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Annual growth of each fund over the 1, 3 and 5 calendar years up to its last price."""
    return ts.cagr_calendar(_deduped(spark, raw_dir))


def alpha_beta_pairwise(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Alpha and beta over the dates each fund shares with the benchmark, young funds included."""
    _, _, returns, bench = _risk_inputs(spark, raw_dir)
    return ts.alpha_beta_pairwise(returns, bench)


def stored_metric_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How far the stored performance metrics are from those the prices give."""
    nav, _, returns, bench = _risk_inputs(spark, raw_dir)
    stored = cleaning.clean_scheme_performance(_t(spark, raw_dir, "scheme_performance"))
    return quality.stored_metric_check(stored, nav, returns, bench)


def category_peer_returns(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each fund's calendar-year returns beside those of its sub-category."""
    return peers.category_peer_returns(_deduped(spark, raw_dir), _t(spark, raw_dir, "fund_master"))


def category_rolling_returns(spark: SparkSession, raw_dir: str) -> DataFrame:
    """AUM-weighted trailing one-year return per sub-category and day."""
    nav = cleaning.clean_nav(_t(spark, raw_dir, "nav_history"))
    return peers.category_rolling_returns(nav, _t(spark, raw_dir, "fund_master"), _t(spark, raw_dir, "fund_aum_history"))


def investor_portfolio_value(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Present value and gain of every investor's fund holdings."""
    return holdings.investor_portfolio_value(_cleaned_tx(spark, raw_dir), _deduped(spark, raw_dir))


def top_funds_vs_benchmarks(spark: SparkSession, raw_dir: str) -> DataFrame:
    nav, indices, _, _, metrics = _scorecard_parts(spark, raw_dir)
    return scorecard.top_funds_vs_benchmarks(nav, indices, scorecard.fund_scorecard(metrics))


def tracking_error(spark: SparkSession, raw_dir: str) -> DataFrame:
    nav, indices, returns, bench, metrics = _scorecard_parts(spark, raw_dir)
    return scorecard.tracking_error(nav, indices, scorecard.fund_scorecard(metrics), returns=returns, bench=bench)


def risk_grade_classifier(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _classify(
        _t(spark, raw_dir, "fund_master"), cleaning.clean_scheme_performance(_t(spark, raw_dir, "scheme_performance"))
    )


# ---------------------------------------------------------------- charts


def nav_regimes(spark: SparkSession, raw_dir: str) -> DataFrame:
    return charts.nav_regimes(_deduped(spark, raw_dir))


def aum_by_house_year(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Mean AUM per house and year, highlighting the lead fund's house."""
    lead = (
        _t(spark, raw_dir, "fund_master")
        .filter(F.col("amfi_code") == LEAD_FUND)
        .select("fund_house")
        .limit(1)
        .collect()
    )
    return charts.aum_by_house_year(_t(spark, raw_dir, "aum_by_fund_house"), lead[0][0] if lead else None)


def sip_inflow_peak(spark: SparkSession, raw_dir: str) -> DataFrame:
    return charts.sip_inflow_peak(_t(spark, raw_dir, "monthly_sip_inflows"))


def category_inflow_matrix(spark: SparkSession, raw_dir: str) -> DataFrame:
    return charts.category_inflow_matrix(_t(spark, raw_dir, "category_inflows"))


def month_category_matrix(spark: SparkSession, raw_dir: str) -> DataFrame:
    return charts.month_category_matrix(_t(spark, raw_dir, "category_inflows"))


def age_distribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    return charts.age_distribution(_cleaned_tx(spark, raw_dir))


def gender_split(spark: SparkSession, raw_dir: str) -> DataFrame:
    return charts.gender_split(_cleaned_tx(spark, raw_dir))


def city_tier_split(spark: SparkSession, raw_dir: str) -> DataFrame:
    return charts.city_tier_split(_cleaned_tx(spark, raw_dir))


def sip_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    return charts.sip_by_state(_cleaned_tx(spark, raw_dir))


def folio_milestones(spark: SparkSession, raw_dir: str) -> DataFrame:
    return charts.folio_milestones(spark, _t(spark, raw_dir, "folio_counts"))


def sector_allocation(spark: SparkSession, raw_dir: str) -> DataFrame:
    return charts.sector_allocation(_t(spark, raw_dir, "portfolio_holdings"), _t(spark, raw_dir, "fund_master"))


def sip_box_stats(spark: SparkSession, raw_dir: str) -> DataFrame:
    return charts.sip_box_stats(_cleaned_tx(spark, raw_dir))


def approx_sip_box_stats(spark: SparkSession, raw_dir: str) -> DataFrame:
    return charts.approx_sip_box_stats(_cleaned_tx(spark, raw_dir))


def approx_investors_per_fund(spark: SparkSession, raw_dir: str) -> DataFrame:
    return charts.approx_investors_per_fund(_cleaned_tx(spark, raw_dir))


# ---------------------------------------------------------------- quality


def table_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.table_profile(read_tables(spark, raw_dir))


def column_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.column_profile(read_tables(spark, raw_dir))


def rule_violations(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.rule_violations(_t(spark, raw_dir, "nav_history"), _t(spark, raw_dir, "investor_transactions"))


def value_domains(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.value_domains(_t(spark, raw_dir, "investor_transactions"))


def fund_master_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.fund_master_profile(_t(spark, raw_dir, "fund_master"))


def reconcile_codes(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.reconcile_codes(_t(spark, raw_dir, "fund_master"), _t(spark, raw_dir, "nav_history"))


def fill_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    deduped = _deduped(spark, raw_dir)
    return quality.fill_audit(deduped, cleaning.fill_calendar(deduped))


def key_violations(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.key_violations(
        _t(spark, raw_dir, "fund_master"),
        cleaning.clean_nav(_t(spark, raw_dir, "nav_history")),
        _cleaned_tx(spark, raw_dir),
        cleaning.clean_scheme_performance(_t(spark, raw_dir, "scheme_performance")),
    )


def dataset_manifest(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Which of the expected landed datasets are available, missing or unreadable."""
    return files.dataset_manifest(spark, raw_dir, RAW_TABLES)


def quality_report(spark: SparkSession, raw_dir: str, generated_at: dt.datetime | None = None) -> DataFrame:
    """One dated JSON document profiling every landed dataset.

    It holds the manifest, table profiles, the fund master profile, the code
    reconciliation and the download status counts; it is written as JSON under the
    shared location and returned as one row (generated_at, report).
    """
    stamp = generated_at or dt.datetime.now(dt.timezone.utc)
    tables = read_tables(spark, raw_dir)
    manifest = files.dataset_manifest(spark, raw_dir, RAW_TABLES)
    profile = quality.table_profile(tables)
    master = quality.fund_master_profile(tables["fund_master"])
    recon = quality.reconcile_codes(tables["fund_master"], tables["nav_history"])
    statuses = (
        payloads.payload_status(payloads.latest_fetches(tables["nav_payloads"]))
        .groupBy("status")
        .agg(F.count("*").alias("funds"))
    )

    def as_list(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.collect_list(F.struct(*df.columns)).alias(name))

    def as_one(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.struct(*df.columns).alias(name))

    parts = [
        as_list(manifest, "datasets"),
        as_list(profile, "tables"),
        as_one(master, "fund_master"),
        as_one(recon, "code_reconciliation"),
        as_list(statuses, "download_status"),
    ]
    doc = parts[0]
    for p in parts[1:]:
        doc = doc.join(F.broadcast(p), how="inner")
    doc = doc.select(
        F.lit(stamp).cast("timestamp").alias("generated_at"),
        F.to_json(F.struct(F.lit(stamp.isoformat()).alias("generated_at"), *[F.col(c) for c in doc.columns])).alias("report"),
    )
    path = work_dir(spark, "quality_report")
    doc.coalesce(1).write.mode("overwrite").json(path)
    return spark.read.schema("generated_at timestamp, report string").json(path)


# ---------------------------------------------------------------- downloads and exports


def nav_payload_ingest(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Land the downloaded prices per fund into a fresh location and report statuses."""
    return payloads.nav_payload_ingest(spark, _t(spark, raw_dir, "nav_payloads"), _run_dir(spark, "nav_downloads"))


def pending_schemes(spark: SparkSession, raw_dir: str) -> DataFrame:
    return payloads.pending_schemes(_t(spark, raw_dir, "fund_master"), _t(spark, raw_dir, "nav_payloads"))


def payload_price_mismatches(spark: SparkSession, raw_dir: str, tolerance: float = 1e-4) -> DataFrame:
    """Dates where the latest downloaded price differs from the landed history."""
    store = stores.latest_payload_prices(payloads.parse_nav_payloads(_t(spark, raw_dir, "nav_payloads")))
    history = _deduped(spark, raw_dir).select("amfi_code", F.col("date").alias("nav_date"), F.col("nav").alias("history_nav"))
    joined = store.join(history, ["amfi_code", "nav_date"])
    return joined.filter(F.abs(F.col("history_nav") - F.col("nav")) > tolerance).select(
        "amfi_code", F.col("nav_date").alias("date"), "history_nav", F.col("nav").alias("payload_nav"), "fetch_id"
    )


def write_cleaned_exports(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Export the cleaned tables and the downloaded prices per fund as header CSV."""
    tables = {
        "clean_nav": cleaning.clean_nav(_t(spark, raw_dir, "nav_history")),
        "clean_transactions": _cleaned_tx(spark, raw_dir),
        "clean_scheme_performance": cleaning.clean_scheme_performance(_t(spark, raw_dir, "scheme_performance")),
    }
    latest = payloads.latest_fetches(_t(spark, raw_dir, "nav_payloads"))
    per_fund = payloads.parse_nav_payloads(latest).select("amfi_code", F.col("nav_date").alias("date"), "nav")
    return files.write_cleaned_exports(spark, tables, work_dir(spark, "exports"), per_fund)


def read_dataset(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Export the cleaned ledger as CSV and read it back as a typed table."""
    ledger, path = _cleaned_tx(spark, raw_dir), work_dir(spark, "exports", "ledger")
    files.write_csv(ledger, path)
    types = {name: "double" if kind == "double" else "string" for name, kind in ledger.dtypes}
    return cleaning.parse_date_columns(files.read_dataset(spark, path, ", ".join(f"{c} {t}" for c, t in types.items())))


# ---------------------------------------------------------------- portfolios


def portfolio_overlap(spark: SparkSession, raw_dir: str) -> DataFrame:
    return overlap.portfolio_overlap(_t(spark, raw_dir, "portfolio_holdings"))


def sip_money_weighted_returns(spark: SparkSession, raw_dir: str) -> DataFrame:
    return holdings.sip_money_weighted_returns(_cleaned_tx(spark, raw_dir), _deduped(spark, raw_dir))


# ---------------------------------------------------------------- streams


# Each stream goes on where its last run over the same landed table stopped.


def nav_stream_clean(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The cleaned daily price store, kept current by merging whole funds."""
    home = stream_home(spark, raw_dir, "nav_history", "nav_stream_clean")
    return stores.nav_stream_clean(spark, raw_dir, "nav_history.parquet", f"{home}/store", f"{home}/checkpoint")


def nav_store_incremental_append(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The cleaned daily price store, kept current by adding new days and correcting late ones."""
    return nav_store_append(spark, raw_dir, "nav_history.parquet", stream_home(spark, raw_dir, "nav_history", "nav_store"))


def transaction_stream_load(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The store of clean ledger rows, fed as rows land."""
    home = stream_home(spark, raw_dir, "investor_transactions", "transaction_stream_load")
    return stores.transaction_stream_load(
        spark, raw_dir, "investor_transactions.parquet", f"{home}/store", f"{home}/quarantine", f"{home}/checkpoint"
    )


def transaction_daily_totals_stream(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Running totals per transaction date and type."""
    home = stream_home(spark, raw_dir, "investor_transactions", "transaction_daily_totals")
    return stores.transaction_daily_totals_stream(spark, raw_dir, "investor_transactions.parquet", f"{home}/store", f"{home}/checkpoint")


def nav_payload_stream_upsert(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Downloaded prices by fund and date, the latest fetch first in line."""
    home = stream_home(spark, raw_dir, "nav_payloads", "nav_payload_upsert")
    return stores.nav_payload_stream_upsert(spark, raw_dir, "nav_payloads.parquet", f"{home}/store", f"{home}/checkpoint")


# ---------------------------------------------------------------- reference SQL per job

REFERENCE_SQL: dict[str, str] = {
    "portfolio_overlap": overlap.PORTFOLIO_OVERLAP_SQL,
    "validate_nav": cleaning.VALIDATE_NAV_SQL,
    "dedupe_nav": cleaning.DEDUPE_NAV_SQL,
    "clean_nav": cleaning.CLEAN_NAV_SQL,
    "label_mapping_audit": cleaning.LABEL_MAPPING_AUDIT_SQL,
    "clean_transactions": cleaning.CLEAN_TRANSACTIONS_SQL,
    "transaction_quarantine": cleaning.TRANSACTION_QUARANTINE_SQL,
    "clean_scheme_performance": cleaning.CLEAN_SCHEME_PERFORMANCE_SQL,
    "parse_month": cleaning.PARSE_MONTH_SQL,
    "dim_fund": DIM_FUND_SQL,
    "dim_date": DIM_DATE_SQL,
    "top_funds_by_aum": reports.TOP_FUNDS_BY_AUM_SQL,
    "monthly_avg_nav": reports.MONTHLY_AVG_NAV_SQL,
    "sip_yoy_growth": reports.SIP_YOY_GROWTH_SQL,
    "transactions_by_state": reports.TRANSACTIONS_BY_STATE_SQL,
    "low_expense_funds": reports.LOW_EXPENSE_FUNDS_SQL,
    "top_funds_by_3y_return": reports.TOP_FUNDS_BY_3Y_RETURN_SQL,
    "transactions_by_gender": reports.TRANSACTIONS_BY_GENDER_SQL,
    "expense_by_category": reports.EXPENSE_BY_CATEGORY_SQL,
    "kyc_by_city_tier": reports.KYC_BY_CITY_TIER_SQL,
    "top_transaction_dates": reports.TOP_TRANSACTION_DATES_SQL,
    "industry_aum_trend": reports.INDUSTRY_AUM_TREND_SQL,
    "risk_return_profile": reports.RISK_RETURN_PROFILE_SQL,
    "top_states_by_amount": reports.TOP_STATES_BY_AMOUNT_SQL,
    "monthly_sip_trend": reports.MONTHLY_SIP_TREND_SQL,
    "net_flows_by_category_month": reports.NET_FLOWS_BY_CATEGORY_MONTH_SQL,
    "risk_profile_summary": reports.RISK_PROFILE_SUMMARY_SQL,
    "house_aum_latest": reports.HOUSE_AUM_LATEST_SQL,
    "investor_cohorts": reports.INVESTOR_COHORTS_SQL,
    "sip_continuity": reports.SIP_CONTINUITY_SQL,
    "kpi_overview": measures.KPI_OVERVIEW_SQL,
    "kpi_by_fund_house": measures.KPI_BY_FUND_HOUSE_SQL,
    "kpi_by_transaction_type": measures.KPI_BY_TRANSACTION_TYPE_SQL,
    "daily_returns": ts.DAILY_RETURNS_SQL,
    "aligned_returns": ts.ALIGNED_RETURNS_SQL,
    "benchmark_returns": ts.BENCHMARK_RETURNS_SQL,
    "return_risk_stats": ts.RETURN_RISK_STATS_SQL,
    "alpha_beta": ts.ALPHA_BETA_SQL,
    "max_drawdown": ts.MAX_DRAWDOWN_SQL,
    "cagr": ts.CAGR_SQL,
    "var_cvar": ts.VAR_CVAR_SQL,
    "rolling_returns": ts.ROLLING_RETURNS_SQL,
    "nav_regimes": charts.NAV_REGIMES_SQL,
    "aum_by_house_year": charts.AUM_BY_HOUSE_YEAR_SQL,
    "sip_inflow_peak": charts.SIP_INFLOW_PEAK_SQL,
    "category_inflow_matrix": charts.CATEGORY_INFLOW_MATRIX_SQL,
    "month_category_matrix": charts.MONTH_CATEGORY_MATRIX_SQL,
    "age_distribution": charts.AGE_DISTRIBUTION_SQL,
    "gender_split": charts.GENDER_SPLIT_SQL,
    "city_tier_split": charts.CITY_TIER_SPLIT_SQL,
    "sip_by_state": charts.SIP_BY_STATE_SQL,
    "folio_milestones": charts.FOLIO_MILESTONES_SQL,
    "sector_allocation": charts.SECTOR_ALLOCATION_SQL,
    "sip_box_stats": charts.SIP_BOX_STATS_SQL,
    "rule_violations": quality.RULE_VIOLATIONS_SQL,
    "value_domains": quality.VALUE_DOMAINS_SQL,
    "fund_master_profile": quality.FUND_MASTER_PROFILE_SQL,
    "reconcile_codes": quality.RECONCILE_CODES_SQL,
    "fill_audit": quality.FILL_AUDIT_SQL,
    "key_violations": quality.KEY_VIOLATIONS_SQL,
}
