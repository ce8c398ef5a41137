"""Fixed warehouse reports and dashboard datasets.

Each report takes a :class:`~navpulse.operators.warehouse.Star` and returns a
DataFrame. Aggregations run as partial (map-side) plus final aggregates, so a
state, gender or date holding a large share of the rows costs one row per task
before the shuffle. Every top-k ends in its key, so ties resolve the same way
on every run, and Spark plans it as a single take-ordered step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from navpulse.functions.parsing import round_half_even, round_half_up
from navpulse.operators.warehouse import STAR_CTES, Star


def money_sum(c: Column | str) -> Column:
    """Sum of amounts done in exact decimal arithmetic, so totals do not depend on partitioning."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col.cast("decimal(28,6)")).cast("double")


def _tx_with_dates(star: Star) -> DataFrame:
    return star.fact_transactions.join(star.date_lookup("date", "year", "month"), "date_id")


def _perf_with_funds(star: Star) -> DataFrame:
    return star.fact_performance.join(star.fund_lookup("amfi_code", "scheme_name", "category"), "fund_id")


def top_funds_by_aum(star: Star, n: int = 5) -> DataFrame:
    """The ``n`` performance rows with the largest AUM, with scheme names."""
    rows = _perf_with_funds(star).filter(F.col("aum_crore").isNotNull())
    return rows.orderBy(F.desc("aum_crore"), F.asc("amfi_code")).limit(n).select("amfi_code", "scheme_name", "aum_crore")


def monthly_avg_nav(star: Star) -> DataFrame:
    """Mean calendar-filled NAV per scheme name, year and month, to 4 decimals."""
    joined = star.fact_nav.join(star.fund_lookup("scheme_name"), "fund_id").join(star.date_lookup("year", "month"), "date_id")
    return joined.groupBy("scheme_name", "year", "month").agg(round_half_up(F.avg("nav"), 4).alias("avg_nav"))


def sip_yoy_growth(star: Star) -> DataFrame:
    """Yearly SIP totals and growth over the calendar year just before (null when absent)."""
    yearly = (
        _tx_with_dates(star)
        .filter(F.col("transaction_type") == "SIP")
        .groupBy("year")
        .agg(money_sum("amount_inr").alias("current_year_sip"))
    )
    previous = yearly.select((F.col("year") + 1).alias("year"), F.col("current_year_sip").alias("previous_year_sip"))
    joined = yearly.join(previous, "year", "left")
    growth = F.try_divide((F.col("current_year_sip") - F.col("previous_year_sip")) * 100, F.col("previous_year_sip"))
    return joined.select(
        "year", "current_year_sip", "previous_year_sip", round_half_up(growth, 2).alias("yoy_growth_pct")
    ).orderBy("year")


def transactions_by_state(star: Star, n: int = 10) -> DataFrame:
    """The ``n`` states with the most transactions, with amount totals; null is its own state."""
    grouped = star.fact_transactions.groupBy("state").agg(
        F.count("*").alias("tx_count"), money_sum("amount_inr").alias("total_amount")
    )
    return grouped.orderBy(F.desc("tx_count"), F.asc_nulls_last("state")).limit(n)


def low_expense_funds(star: Star, threshold: float = 1.0) -> DataFrame:
    """Performance rows with expense ratio strictly below ``threshold``, cheapest first."""
    rows = _perf_with_funds(star).filter(F.col("expense_ratio_pct") < threshold)
    return rows.orderBy("expense_ratio_pct", "amfi_code").select("amfi_code", "scheme_name", "expense_ratio_pct")


def top_funds_by_3y_return(star: Star, n: int = 5) -> DataFrame:
    """The ``n`` highest stored 3-year returns, anomalous rows included."""
    rows = _perf_with_funds(star).filter(F.col("return_3yr_pct").isNotNull())
    return rows.orderBy(F.desc("return_3yr_pct"), F.asc("amfi_code")).limit(n).select(
        "amfi_code", "scheme_name", "return_3yr_pct"
    )


def transactions_by_gender(star: Star) -> DataFrame:
    """Count, total and mean amount (2 decimals) per gender; null is its own group."""
    return star.fact_transactions.groupBy("gender").agg(
        F.count("*").alias("tx_count"),
        money_sum("amount_inr").alias("total_amount"),
        round_half_up(F.avg("amount_inr"), 2).alias("avg_amount"),
    )


def expense_by_category(star: Star) -> DataFrame:
    """Performance-row count and mean expense ratio per master category, highest first."""
    grouped = _perf_with_funds(star).groupBy("category").agg(
        F.count("*").alias("fund_count"), round_half_up(F.avg("expense_ratio_pct"), 2).alias("avg_expense_ratio")
    )
    return grouped.orderBy(F.desc_nulls_last("avg_expense_ratio"), F.asc_nulls_last("category"))


def kyc_by_city_tier(star: Star) -> DataFrame:
    """Transaction counts per raw city tier and standard KYC status."""
    grouped = star.fact_transactions.groupBy("city_tier", "kyc_status").agg(F.count("*").alias("tx_count"))
    return grouped.orderBy(F.asc_nulls_last("city_tier"), F.desc("tx_count"), F.asc("kyc_status"))


def top_transaction_dates(star: Star, n: int = 5) -> DataFrame:
    """The ``n`` transaction dates with the largest total amount."""
    grouped = _tx_with_dates(star).groupBy("date").agg(
        F.count("*").alias("tx_count"), money_sum("amount_inr").alias("total_amount")
    )
    return grouped.orderBy(F.desc("total_amount"), F.asc("date")).limit(n)


def industry_aum_trend(star: Star) -> DataFrame:
    """Total AUM over all fund houses per snapshot date, in date order."""
    joined = star.fact_aum.join(star.date_lookup("date"), "date_id")
    return joined.groupBy("date").agg(money_sum("aum_crore").alias("total_aum")).orderBy("date")


def risk_return_profile(star: Star, bubble_divisor: float = 100.0) -> DataFrame:
    """Return, risk and size per performance row; bubble size is AUM / ``bubble_divisor``."""
    return _perf_with_funds(star).select(
        "amfi_code",
        "scheme_name",
        "return_3yr_pct",
        "std_dev_ann_pct",
        "aum_crore",
        (F.col("aum_crore") / bubble_divisor).alias("bubble_size"),
    )


def top_states_by_amount(star: Star, n: int = 15) -> DataFrame:
    """The ``n`` states with the largest total amount, all types together."""
    grouped = star.fact_transactions.groupBy("state").agg(money_sum("amount_inr").alias("total_amount"))
    return grouped.orderBy(F.desc("total_amount"), F.asc_nulls_last("state")).limit(n)


def monthly_sip_trend(star: Star) -> DataFrame:
    """SIP amount per calendar month with a ``yyyy-MM`` label."""
    grouped = (
        _tx_with_dates(star)
        .filter(F.col("transaction_type") == "SIP")
        .groupBy("year", "month")
        .agg(money_sum("amount_inr").alias("sip_amount"))
    )
    return grouped.withColumn("period", F.format_string("%d-%02d", "year", "month")).orderBy("year", "month")


def net_flows_by_category_month(star: Star) -> DataFrame:
    """Purchases (SIP and Lumpsum), redemptions and net flow per fund sub-category and month."""
    rows = (
        _tx_with_dates(star)
        .filter(F.col("transaction_type").isNotNull())
        .join(star.fund_lookup("sub_category"), "fund_id")
        .withColumn("month", F.trunc("date", "month"))
    )
    purchase = F.col("transaction_type").isin("SIP", "Lumpsum")
    redemption = F.col("transaction_type") == "Redemption"
    grouped = rows.groupBy("sub_category", "month").agg(
        F.coalesce(money_sum(F.when(purchase, F.col("amount_inr"))), F.lit(0.0)).alias("purchases"),
        F.coalesce(money_sum(F.when(redemption, F.col("amount_inr"))), F.lit(0.0)).alias("redemptions"),
    )
    return grouped.withColumn("net_flow", F.col("purchases") - F.col("redemptions"))


def risk_profile_summary(star: Star) -> DataFrame:
    """Fund count and mean stored 3-year return and volatility per master category and risk grade.

    Performance rows are first reduced to per-fund sums and counts, so the means
    stay exact over rows while the join to the fund dimension is one row per fund.
    """
    per_fund = star.fact_performance.groupBy("fund_id").agg(
        F.sum("return_3yr_pct").alias("_ret_sum"),
        F.count("return_3yr_pct").alias("_ret_n"),
        F.sum("std_dev_ann_pct").alias("_std_sum"),
        F.count("std_dev_ann_pct").alias("_std_n"),
    )
    joined = star.dim_fund.select("fund_id", "amfi_code", "category", "risk_grade").join(per_fund, "fund_id", "left")
    return joined.groupBy("category", "risk_grade").agg(
        F.count_distinct("amfi_code").alias("funds"),
        F.try_divide(F.sum("_ret_sum"), F.sum("_ret_n")).alias("avg_return_3yr"),
        F.try_divide(F.sum("_std_sum"), F.sum("_std_n")).alias("avg_std_dev"),
    )


def house_aum_latest(aum_by_fund_house: DataFrame) -> DataFrame:
    """Latest AUM snapshot per fund house (instead of adding snapshots of different dates)."""
    latest = aum_by_fund_house.groupBy("fund_house").agg(
        F.max("date").alias("latest_date"),
        F.max_by(F.struct("aum_crore", "num_schemes"), "date").alias("_snap"),
    )
    return latest.select("fund_house", "latest_date", "_snap.aum_crore", "_snap.num_schemes")


def investor_cohorts(star: Star) -> DataFrame:
    """Investors grouped by the year of their first transaction.

    Per cohort: mean amount per transaction, total amount and the fund with the
    most transaction rows (smallest code on ties). The ledger is first reduced to
    one row per (investor, fund), so an investor or fund holding a large share of
    the rows never lands in one task. Those rows are shuffled once more, by
    investor; all figures come from one small table per cohort and fund.
    """
    per_pair = _tx_with_dates(star).where("investor_id IS NOT NULL").groupBy("investor_id", "fund_id").agg(
        F.count("*").alias("_n"),
        F.sum(F.col("amount_inr").cast("decimal(28,6)")).alias("_amount"),
        F.min("date").alias("_first"),
    )
    first_year = F.year(F.min("_first").over(Window.partitionBy("investor_id")))
    per_fund = per_pair.select(first_year.alias("cohort_year"), "fund_id", "_n", "_amount").groupBy("cohort_year", "fund_id").agg(
        F.sum("_n").alias("_rows"), F.sum("_amount").alias("_amount")
    )
    return per_fund.join(star.fund_lookup("amfi_code"), "fund_id").groupBy("cohort_year").agg(
        (F.sum("_amount").cast("double") / F.sum("_rows")).alias("avg_investment"),
        F.sum("_amount").cast("double").alias("total_invested"),
        F.min_by("amfi_code", F.struct((-F.col("_rows")).alias("r"), F.col("amfi_code").alias("c"))).alias("amfi_code"),
    )


def sip_continuity(star: Star, min_instalments: int = 6, at_risk_days: float = 35.0) -> DataFrame:
    """Mean days between SIP instalments for investors with at least ``min_instalments``.

    The mean gap of sorted dates equals (last - first) / (count - 1), so this is a
    plain aggregate per investor with no sort or window.
    """
    sips = _tx_with_dates(star).filter(F.col("transaction_type") == "SIP")
    per_investor = sips.groupBy("investor_id").agg(
        F.count("*").alias("_n"), F.min("date").alias("_first"), F.max("date").alias("_last")
    )
    gap = F.datediff("_last", "_first").cast("decimal(20,0)") / (F.col("_n") - 1).cast("decimal(20,0)")
    return (
        per_investor.filter(F.col("_n") >= min_instalments)
        .withColumn("avg_gap_days", round_half_even(gap, 2))
        .select(
            "investor_id",
            "avg_gap_days",
            F.when(F.col("avg_gap_days") > at_risk_days, "AT_RISK").otherwise("ACTIVE").alias("status"),
        )
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)


def _money(expr: str) -> str:
    return f"CAST(sum(CAST({expr} AS DECIMAL(28,6))) AS DOUBLE)"


def _round_half_up(expr: str, scale: int) -> str:
    return f"CAST(round(CAST({expr} AS DECIMAL(38,12)), {scale}) AS DOUBLE)"


TOP_FUNDS_BY_AUM_SQL = f"""WITH {STAR_CTES}
SELECT amfi_code, fund_name AS scheme_name, aum_crore FROM fact_perf WHERE aum_crore IS NOT NULL
ORDER BY aum_crore DESC, amfi_code LIMIT 5"""

MONTHLY_AVG_NAV_SQL = f"""WITH {STAR_CTES}
SELECT f.scheme_name, CAST(year(n.date) AS INTEGER) AS year, CAST(month(n.date) AS INTEGER) AS month,
       {_round_half_up('avg(n.nav)', 4)} AS avg_nav
FROM fact_nav n JOIN dim_fund f USING (fund_id) GROUP BY 1, 2, 3"""

SIP_YOY_GROWTH_SQL = f"""WITH {STAR_CTES},
y AS (SELECT CAST(year(transaction_date) AS INTEGER) AS year, {_money('amount_inr')} AS total
      FROM fact_tx WHERE transaction_type = 'SIP' GROUP BY 1)
SELECT c.year, c.total AS current_year_sip, p.total AS previous_year_sip,
       {_round_half_up('(c.total - p.total) * 100 / p.total', 2)} AS yoy_growth_pct
FROM y c LEFT JOIN y p ON c.year = p.year + 1 ORDER BY c.year"""

TRANSACTIONS_BY_STATE_SQL = f"""WITH {STAR_CTES}
SELECT state, count(*) AS tx_count, {_money('amount_inr')} AS total_amount FROM fact_tx
GROUP BY state ORDER BY tx_count DESC, state ASC NULLS LAST LIMIT 10"""

LOW_EXPENSE_FUNDS_SQL = f"""WITH {STAR_CTES}
SELECT amfi_code, fund_name AS scheme_name, expense_ratio_pct FROM fact_perf WHERE expense_ratio_pct < 1.0
ORDER BY expense_ratio_pct, amfi_code"""

TOP_FUNDS_BY_3Y_RETURN_SQL = f"""WITH {STAR_CTES}
SELECT amfi_code, fund_name AS scheme_name, return_3yr_pct FROM fact_perf WHERE return_3yr_pct IS NOT NULL
ORDER BY return_3yr_pct DESC, amfi_code LIMIT 5"""

TRANSACTIONS_BY_GENDER_SQL = f"""WITH {STAR_CTES}
SELECT gender, count(*) AS tx_count, {_money('amount_inr')} AS total_amount,
       {_round_half_up('avg(amount_inr)', 2)} AS avg_amount
FROM fact_tx GROUP BY gender"""

EXPENSE_BY_CATEGORY_SQL = f"""WITH {STAR_CTES}
SELECT fund_category AS category, count(*) AS fund_count, {_round_half_up('avg(expense_ratio_pct)', 2)} AS avg_expense_ratio
FROM fact_perf GROUP BY 1 ORDER BY avg_expense_ratio DESC NULLS LAST"""

KYC_BY_CITY_TIER_SQL = f"""WITH {STAR_CTES}
SELECT city_tier, kyc_status, count(*) AS tx_count FROM fact_tx GROUP BY 1, 2
ORDER BY city_tier NULLS LAST, tx_count DESC"""

TOP_TRANSACTION_DATES_SQL = f"""WITH {STAR_CTES}
SELECT transaction_date AS date, count(*) AS tx_count, {_money('amount_inr')} AS total_amount
FROM fact_tx GROUP BY 1 ORDER BY total_amount DESC, date LIMIT 5"""

INDUSTRY_AUM_TREND_SQL = f"""WITH {STAR_CTES}
SELECT date, {_money('aum_crore')} AS total_aum FROM fact_aum GROUP BY date ORDER BY date"""

RISK_RETURN_PROFILE_SQL = f"""WITH {STAR_CTES}
SELECT amfi_code, fund_name AS scheme_name, return_3yr_pct, std_dev_ann_pct, aum_crore, aum_crore / 100 AS bubble_size
FROM fact_perf"""

TOP_STATES_BY_AMOUNT_SQL = f"""WITH {STAR_CTES}
SELECT state, {_money('amount_inr')} AS total_amount FROM fact_tx GROUP BY state
ORDER BY total_amount DESC, state ASC NULLS LAST LIMIT 15"""

MONTHLY_SIP_TREND_SQL = f"""WITH {STAR_CTES}
SELECT CAST(year(transaction_date) AS INTEGER) AS year, CAST(month(transaction_date) AS INTEGER) AS month,
       {_money('amount_inr')} AS sip_amount,
       printf('%d-%02d', year(transaction_date), month(transaction_date)) AS period
FROM fact_tx WHERE transaction_type = 'SIP' GROUP BY 1, 2, 4 ORDER BY 1, 2"""

NET_FLOWS_BY_CATEGORY_MONTH_SQL = f"""WITH {STAR_CTES},
g AS (
  SELECT f.sub_category, CAST(date_trunc('month', t.transaction_date) AS DATE) AS month,
         COALESCE({_money("CASE WHEN t.transaction_type IN ('SIP', 'Lumpsum') THEN t.amount_inr END")}, 0.0) AS purchases,
         COALESCE({_money("CASE WHEN t.transaction_type = 'Redemption' THEN t.amount_inr END")}, 0.0) AS redemptions
  FROM fact_tx t JOIN dim_fund f USING (fund_id) WHERE t.transaction_type IS NOT NULL GROUP BY 1, 2)
SELECT sub_category, month, purchases, redemptions, purchases - redemptions AS net_flow FROM g"""

RISK_PROFILE_SUMMARY_SQL = f"""WITH {STAR_CTES}
SELECT d.category, d.risk_grade, count(DISTINCT d.amfi_code) AS funds,
       avg(p.return_3yr_pct) AS avg_return_3yr, avg(p.std_dev_ann_pct) AS avg_std_dev
FROM dim_fund d LEFT JOIN fact_perf p USING (fund_id) GROUP BY 1, 2"""

HOUSE_AUM_LATEST_SQL = """
SELECT fund_house, max(date) AS latest_date, arg_max(aum_crore, date) AS aum_crore, arg_max(num_schemes, date) AS num_schemes
FROM aum_by_fund_house GROUP BY fund_house"""

INVESTOR_COHORTS_SQL = f"""WITH {STAR_CTES},
c AS (SELECT investor_id, CAST(year(min(transaction_date)) AS INTEGER) AS cohort_year FROM fact_tx GROUP BY 1),
t AS (SELECT f.*, c.cohort_year FROM fact_tx f JOIN c USING (investor_id)),
tot AS (SELECT cohort_year, CAST(sum(CAST(amount_inr AS DECIMAL(28,6))) AS DOUBLE) / count(*) AS avg_investment,
               {_money('amount_inr')} AS total_invested FROM t GROUP BY 1),
fav AS (SELECT cohort_year, amfi_code FROM (
          SELECT cohort_year, amfi_code, row_number() OVER (PARTITION BY cohort_year ORDER BY count(*) DESC, amfi_code) AS rn
          FROM t GROUP BY 1, 2) WHERE rn = 1)
SELECT cohort_year, avg_investment, total_invested, amfi_code FROM tot JOIN fav USING (cohort_year)"""

SIP_CONTINUITY_SQL = f"""WITH {STAR_CTES},
g AS (SELECT investor_id, count(*) AS n, datediff('day', min(transaction_date), max(transaction_date)) AS span
      FROM fact_tx WHERE transaction_type = 'SIP' GROUP BY 1 HAVING count(*) >= 6),
q AS (SELECT investor_id, (span * 100) // (n - 1) AS q, (span * 100) % (n - 1) AS r, n - 1 AS d FROM g),
h AS (SELECT investor_id,
        (q + CASE WHEN 2 * r > d THEN 1 WHEN 2 * r = d THEN q % 2 ELSE 0 END) / 100.0 AS avg_gap_days FROM q)
SELECT investor_id, CAST(avg_gap_days AS DOUBLE) AS avg_gap_days,
       CASE WHEN avg_gap_days > 35 THEN 'AT_RISK' ELSE 'ACTIVE' END AS status FROM h"""
