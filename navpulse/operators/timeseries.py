"""Returns and risk metrics over long (fund, date, value) price series.

Everything is keyed by fund and windowed with ``Window.partitionBy(fund)``, so
one hash shuffle by fund serves the windows and the per-fund aggregates that
follow (a hash partitioning on the fund satisfies both). A fund's history is
bounded by its trading days, so no window partition grows with the number of
funds. The shared calendar (one row per date) is the only table joined across
funds; it is bounded by the number of days in the history and is broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from navpulse.functions.numbering import number_rows

TRADING_DAYS = 252
RISK_FREE_RATE = 0.065


def _w(code: str = "amfi_code", order: str | Column = "date"):
    return Window.partitionBy(code).orderBy(order)


def daily_returns(nav: DataFrame, code: str = "amfi_code") -> DataFrame:
    """nav / previous row's nav - 1 over each fund's own rows; the first row is null.

    A null price is carried forward from the fund's last known one first.
    """
    w = _w(code)
    price = F.last("nav", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    with_price = nav.withColumn("_price", price)
    prev = F.lag("_price").over(w)
    return with_price.select(code, "date", (F.try_divide(F.col("_price"), prev) - 1).alias("daily_return"))


def price_calendar(nav: DataFrame) -> DataFrame:
    """The set of dates on which any fund has a price (one row per date)."""
    return nav.select("date").distinct()


def aligned_prices(nav: DataFrame, code: str = "amfi_code") -> DataFrame:
    """Each fund's price on every calendar date from its first date on, carried forward.

    The calendar is a per-date table, broadcast into a range join against one row
    per fund (its first date); the output is exactly the (fund, date) grid.
    """
    firsts = nav.groupBy(code).agg(F.min("date").alias("_first"))
    calendar = F.broadcast(price_calendar(nav).withColumnRenamed("date", "_cal"))
    grid = firsts.join(calendar, F.col("_cal") >= F.col("_first")).select(code, F.col("_cal").alias("date"))
    filled = grid.join(nav.select(code, "date", "nav"), [code, "date"], "left")
    w = _w(code).rowsBetween(Window.unboundedPreceding, 0)
    return filled.select(code, "date", F.last("nav", ignorenulls=True).over(w).alias("price"))


def aligned_returns(nav: DataFrame, code: str = "amfi_code") -> DataFrame:
    """Returns on the shared calendar of all funds' dates, prices carried forward.

    One row per fund and calendar date strictly after the fund's first date; a
    calendar date on which the fund has no price gives a return of 0.
    """
    prices = aligned_prices(nav, code)
    prev = F.lag("price").over(_w(code))
    out = prices.select(code, "date", (F.try_divide(F.col("price"), prev) - 1).alias("daily_return"), prev.alias("_prev"))
    return out.filter(F.col("_prev").isNotNull()).drop("_prev")


def return_histogram(returns: DataFrame, bins: int = 100, code: str = "amfi_code", value: str = "daily_return") -> DataFrame:
    """Per fund, counts of returns in ``bins`` equal-width bins between its min and max.

    Bin b holds lo + (b-1)w <= r < lo + bw; the maximum goes to the last bin, and a
    constant series lands in bin 1.
    """
    w = Window.partitionBy(code)
    r = F.col(value)
    df = returns.filter(r.isNotNull()).withColumns({"_lo": F.min(value).over(w), "_hi": F.max(value).over(w)})
    width = (F.col("_hi") - F.col("_lo")) / bins
    guess = F.floor((r - F.col("_lo")) / width).cast("int") + 1

    def edge(b: Column) -> Column:
        return F.col("_lo") + (b - 1) * width

    fixed = (
        F.when(F.col("_hi") == F.col("_lo"), F.lit(1))
        .when(r < edge(guess), guess - 1)
        .when(r >= edge(guess + 1), guess + 1)
        .otherwise(guess)
    )
    binned = df.withColumn("bin", F.greatest(F.lit(1), F.least(F.lit(bins), fixed)))
    grouped = binned.groupBy(code, "bin").agg(
        F.count("*").alias("returns"), F.first("_lo").alias("_lo"), F.first("_hi").alias("_hi")
    )
    width = (F.col("_hi") - F.col("_lo")) / bins
    return grouped.select(
        code,
        F.col("bin").cast("int"),
        (F.col("_lo") + (F.col("bin") - 1) * width).alias("bin_start"),
        (F.col("_lo") + F.col("bin") * width).alias("bin_end"),
        "returns",
    )


def cagr(
    nav: DataFrame,
    years: Sequence[int] = (1, 3, 5),
    rows_per_year: float = 365.25,
    days_per_year: float = 365.25,
    code: str = "amfi_code",
    lookback: str = "rows",
) -> DataFrame:
    """Compound annual growth per fund for each look-back of Y years.

    With ``lookback="rows"`` (the default, as the scorecard defines it) the window is the last
    ``int(Y * 365.25)`` rows (365, 1095, 1826), or all rows if fewer:
    (last / first)^(1/Y) - 1, null when the fund's whole history spans fewer than
    Y * 365.25 days. Rows, not calendar days, are counted, so on business-day
    prices "one year" reaches back about seventeen months. With
    ``lookback="calendar"`` the start is the last price on or before the date Y
    years before the last price, null when there is none.
    """
    if lookback == "calendar":
        w_all = Window.partitionBy(code)
        df = nav.withColumns({"_last_date": F.max("date").over(w_all)})
        aggs = [F.max_by("nav", "date").alias("_last")]
        for y in years:
            anniversary = F.add_months(F.col("_last_date"), -12 * y)
            before = F.when(F.col("date") <= anniversary, F.col("date"))
            aggs.append(F.max_by("nav", before).alias(f"_start{y}"))
        per_fund = df.groupBy(code).agg(*aggs)
        cols = [code]
        for y in years:
            growth = F.pow(F.try_divide(F.col("_last"), F.col(f"_start{y}")), F.lit(1.0 / y)) - 1
            cols.append(growth.alias(f"cagr_{y}y"))
        return per_fund.select(*cols)
    w_desc = Window.partitionBy(code).orderBy(F.desc("date"))
    w_all = Window.partitionBy(code)
    df = nav.withColumns({"_rn": F.row_number().over(w_desc), "_n": F.count("*").over(w_all)})
    aggs = [
        F.max(F.when(F.col("_rn") == 1, F.col("nav"))).alias("_last"),
        (F.datediff(F.max("date"), F.min("date")) / days_per_year).alias("_span"),
    ]
    for y in years:
        n = int(y * rows_per_year)
        aggs.append(F.max(F.when(F.col("_rn") == F.least(F.lit(n), F.col("_n")), F.col("nav"))).alias(f"_start{y}"))
    per_fund = df.groupBy(code).agg(*aggs)
    cols = [code]
    for y in years:
        growth = F.pow(F.try_divide(F.col("_last"), F.col(f"_start{y}")), F.lit(1.0 / y)) - 1
        cols.append(F.when(F.col("_span") >= y, growth).alias(f"cagr_{y}y"))
    return per_fund.select(*cols)


def return_risk_stats(
    returns: DataFrame,
    risk_free: float = RISK_FREE_RATE,
    periods: int = TRADING_DAYS,
    code: str = "amfi_code",
    value: str = "daily_return",
) -> DataFrame:
    """Annualised mean and volatility, Sharpe and Sortino ratio per fund, in one aggregate.

    The Sortino downside deviation averages min(r, 0)^2 over all returns.
    """
    r = F.col(value)
    per_fund = returns.filter(r.isNotNull()).groupBy(code).agg(
        (F.avg(r) * periods).alias("annual_mean"),
        (F.stddev_samp(r) * math.sqrt(periods)).alias("annual_vol"),
        (F.sqrt(F.avg(F.when(r < 0, r * r).otherwise(F.lit(0.0)))) * math.sqrt(periods)).alias("_downside"),
    )
    excess = F.col("annual_mean") - risk_free
    return per_fund.select(
        code,
        "annual_mean",
        "annual_vol",
        F.try_divide(excess, F.col("annual_vol")).alias("sharpe"),
        F.try_divide(excess, F.col("_downside")).alias("sortino"),
    )


def benchmark_levels(
    nav: DataFrame, benchmark_indices: DataFrame, index: str = "NIFTY100", asof: bool = False
) -> DataFrame:
    """An index's level on every price-calendar date, carried forward.

    By default (as the scorecard defines it) closes on dates outside the price calendar are
    discarded before filling; with ``asof`` every close counts, so a calendar date
    takes the latest close on or before it. The calendar has one row per date.
    """
    closes = (
        benchmark_indices.filter(F.col("index") == index)
        .select("date", "close")
        .groupBy("date")
        .agg(F.first("close").alias("close"))
    )
    calendar = price_calendar(nav).withColumn("_on_calendar", F.lit(True))
    how = "full_outer" if asof else "left"
    joined = calendar.join(closes, "date", how).withColumn("_index", F.lit(index))
    w = Window.partitionBy("_index").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    filled = joined.select("date", "_on_calendar", F.last("close", ignorenulls=True).over(w).alias("level"))
    return filled.filter(F.col("_on_calendar").isNotNull()).select("date", "level")


def benchmark_returns(
    nav: DataFrame, benchmark_indices: DataFrame, index: str = "NIFTY100", asof: bool = False
) -> DataFrame:
    """Daily returns of one index on the funds' shared calendar; null returns are dropped."""
    levels = benchmark_levels(nav, benchmark_indices, index, asof).withColumn("_index", F.lit(index))
    prev = F.lag("level").over(Window.partitionBy("_index").orderBy("date"))
    out = levels.select("date", (F.try_divide(F.col("level"), prev) - 1).alias("bench_return"))
    return out.filter(F.col("bench_return").isNotNull())


def alpha_beta(
    returns: DataFrame,
    bench: DataFrame,
    periods: int = TRADING_DAYS,
    code: str = "amfi_code",
) -> DataFrame:
    """Least-squares beta and annualised alpha of each fund's returns on the benchmark's.

    A fund missing a return on any benchmark date gets null. The benchmark table is
    one row per date and is broadcast.
    """
    bench_days = bench.agg(F.count("*").alias("_bench_days"))
    pairs = returns.join(F.broadcast(bench), "date", "left")
    y, x = F.col("daily_return"), F.col("bench_return")
    per_fund = pairs.groupBy(code).agg(
        F.regr_count(y, x).alias("_pairs"),
        F.regr_slope(y, x).alias("_slope"),
        F.regr_intercept(y, x).alias("_intercept"),
        F.regr_sxx(y, x).alias("_sxx"),
    )
    joined = per_fund.join(F.broadcast(bench_days), how="inner")
    ok = (F.col("_pairs") == F.col("_bench_days")) & (F.col("_pairs") > 0) & (F.col("_sxx") > 0)
    return joined.select(
        code,
        F.when(ok, F.col("_intercept") * periods).alias("alpha"),
        F.when(ok, F.col("_slope")).alias("beta"),
    )


def alpha_beta_pairwise(returns: DataFrame, bench: DataFrame, periods: int = TRADING_DAYS, code: str = "amfi_code") -> DataFrame:
    """As ``alpha_beta``, over the dates that both a fund and the benchmark have, with their number.

    Funds younger than the benchmark get values too. Both are null where the
    benchmark's returns on those dates are all the same.
    """
    y, x = F.col("daily_return"), F.col("bench_return")
    paired = F.when(y.isNotNull(), x)
    per_fund = returns.join(F.broadcast(bench), "date", "left").groupBy(code).agg(
        F.regr_intercept(y, x).alias("_intercept"),
        F.regr_slope(y, x).alias("_slope"),
        F.count(paired).alias("days"),
        (F.min(paired) < F.max(paired)).alias("_varies"),
    )
    return per_fund.select(
        code,
        F.when(F.col("_varies"), F.col("_intercept") * periods).alias("alpha"),
        F.when(F.col("_varies"), F.col("_slope")).alias("beta"),
        "days",
    )


def cagr_calendar(nav: DataFrame, years: Sequence[int] = (1, 3, 5), code: str = "amfi_code") -> DataFrame:
    """Compound annual growth per fund up to its last price, from the same day ``years`` earlier.

    The starting price is the fund's latest on or before that day; without one the
    growth is null.
    """
    dated = nav.withColumn("_last", F.max("date").over(Window.partitionBy(code)))
    starts = {n: F.when(F.col("date") <= F.add_months("_last", -12 * n), F.struct("date", "nav")) for n in years}
    ends = dated.groupBy(code).agg(F.max_by("nav", "date").alias("_end"), *[F.max(start).alias(f"_{n}") for n, start in starts.items()])
    return ends.select(code, *[(F.pow(F.col("_end") / F.col(f"_{n}.nav"), F.lit(1 / n)) - 1).alias(f"cagr_{n}y") for n in years])


def max_drawdown(nav: DataFrame, code: str = "amfi_code") -> DataFrame:
    """Smallest nav / running peak - 1 per fund, a fraction in (-1, 0]."""
    peak = F.max("nav").over(_w(code).rowsBetween(Window.unboundedPreceding, 0))
    dd = nav.select(code, (F.col("nav") / peak - 1).alias("_dd"))
    return dd.groupBy(code).agg(F.min("_dd").alias("max_drawdown"))


def var_cvar(
    nav_daily: DataFrame,
    level: float = 0.05,
    decimals: int = 6,
    code: str = "amfi_code",
) -> DataFrame:
    """Historical value at risk (the ``level`` percentile of daily returns, linear
    interpolation) and conditional value at risk (mean of returns at or below it).

    The exact percentile buffers one fund's returns, bounded by its days; the window
    and the final aggregate share the fund partitioning.
    """
    from navpulse.functions.parsing import round_half_up

    prev = F.lag("nav").over(_w(code))
    rets = nav_daily.select(code, (F.col("nav") / prev - 1).alias("r")).filter(F.col("r").isNotNull())
    with_var = rets.withColumn("_var", F.percentile("r", level).over(Window.partitionBy(code)))
    per_fund = with_var.groupBy(code).agg(
        F.first("_var").alias("_v"), F.avg(F.when(F.col("r") <= F.col("_var"), F.col("r"))).alias("_cv")
    )
    return per_fund.select(code, round_half_up("_v", decimals).alias("VaR_95"), round_half_up("_cv", decimals).alias("CVaR_95"))


def approx_var_cvar(
    nav_daily: DataFrame,
    level: float = 0.05,
    accuracy: int = 10_000,
    decimals: int = 6,
    code: str = "amfi_code",
) -> DataFrame:
    """As :func:`var_cvar`, with VaR from a mergeable quantile sketch.

    VaR is one of the fund's returns, unrounded.

    The sketch aggregates map-side per fund, so no fund's returns are buffered in
    one place; the VaR (one row per fund) then joins back for the exact CVaR mean.
    """
    from navpulse.functions.parsing import round_half_up

    prev = F.lag("nav").over(_w(code))
    rets = nav_daily.select(code, (F.col("nav") / prev - 1).alias("r")).filter(F.col("r").isNotNull())
    var = rets.groupBy(code).agg(F.percentile_approx("r", level, accuracy).alias("_v"))
    per_fund = rets.join(var, code).groupBy(code).agg(
        F.first("_v").alias("_v"), F.avg(F.when(F.col("r") <= F.col("_v"), F.col("r"))).alias("_cv")
    )
    return per_fund.select(code, F.col("_v").alias("VaR_95"), round_half_up("_cv", decimals).alias("CVaR_95"))


def guarded_pivot(df: DataFrame, row: str, column: str, value: str, values: Sequence | None = None) -> DataFrame:
    """Pivot without aggregation: a (row, column) pair occurring twice fails the job.

    ``values`` bounds the output columns; when omitted they are discovered with one
    distinct query.
    """
    counted = df.groupBy(row, column).agg(F.count("*").alias("_n"), F.first(value).alias(value))
    from navpulse.operators.warehouse import fail_when

    guarded = counted.filter(fail_when(F.col("_n") > 1, F.concat(F.lit("repeated pair in pivot: "), F.col(column).cast("string"))))
    if values is None:
        values = [r[0] for r in df.select(column).filter(F.col(column).isNotNull()).distinct().orderBy(column).collect()]
    return guarded.groupBy(row).pivot(column, list(values)).agg(F.first(value))


def nav_wide(nav: DataFrame, codes: Sequence[str] | None = None, code: str = "amfi_code") -> DataFrame:
    """One row per date and one column per fund, in date order (chart/export shape)."""
    return guarded_pivot(nav, "date", code, "nav", codes).orderBy("date")


def nav_blocks(nav: DataFrame, code: str = "amfi_code", block_funds: int = 256) -> DataFrame:
    """Prices side by side for any number of funds: one row per date and block of funds.

    Funds are numbered in order of their codes and dealt out to blocks of
    ``block_funds``; ``prices`` maps the codes of a block to their prices of the day. A
    (date, fund) pair occurring twice fails the job.
    """
    funds = number_rows(nav.select(code).distinct(), [F.col(code)], "_number").select(code, F.floor((F.col("_number") - 1) / block_funds).alias("block"))
    return nav.join(funds, code).groupBy("date", "block").agg(F.map_from_entries(F.collect_list(F.struct(code, "nav"))).alias("prices"))


# ---------------------------------------------------------------- reference SQL (DuckDB)


def _ref_ctes() -> tuple[str, str]:
    from navpulse.operators.cleaning import CLEAN_NAV_CTE, DEDUPED_NAV_CTE

    aligned = f"""{DEDUPED_NAV_CTE},
calendar AS (SELECT DISTINCT date FROM deduped_nav),
firsts AS (SELECT amfi_code, min(date) AS first FROM deduped_nav GROUP BY 1),
grid AS (SELECT f.amfi_code, c.date FROM firsts f JOIN calendar c ON c.date >= f.first),
prices AS (
  SELECT g.amfi_code, g.date,
         last_value(n.nav IGNORE NULLS) OVER (PARTITION BY g.amfi_code ORDER BY g.date
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS price
  FROM grid g LEFT JOIN deduped_nav n USING (amfi_code, date)),
aligned AS (
  SELECT amfi_code, date, price / prev - 1 AS daily_return FROM (
    SELECT *, lag(price) OVER (PARTITION BY amfi_code ORDER BY date) AS prev FROM prices) WHERE prev IS NOT NULL),
bench_closes AS (SELECT date, any_value(close) AS close FROM benchmark_indices WHERE index = 'NIFTY100' GROUP BY 1),
bench_levels AS (
  SELECT c.date, last_value(b.close IGNORE NULLS) OVER (ORDER BY c.date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS level
  FROM calendar c LEFT JOIN bench_closes b USING (date)),
bench AS (
  SELECT date, bench_return FROM (
    SELECT date, level / lag(level) OVER (ORDER BY date) - 1 AS bench_return FROM bench_levels)
  WHERE bench_return IS NOT NULL)"""
    return aligned, CLEAN_NAV_CTE


_ALIGNED_CTES, _CLEAN_NAV_CTES = _ref_ctes()

DAILY_RETURNS_SQL = f"""WITH {_ALIGNED_CTES}
SELECT amfi_code, date, nav / lag(nav) OVER (PARTITION BY amfi_code ORDER BY date) - 1 AS daily_return FROM deduped_nav"""

ALIGNED_RETURNS_SQL = f"WITH {_ALIGNED_CTES} SELECT amfi_code, date, daily_return FROM aligned"

BENCHMARK_RETURNS_SQL = f"WITH {_ALIGNED_CTES} SELECT date, bench_return FROM bench"

RETURN_RISK_STATS_SQL = f"""WITH {_ALIGNED_CTES},
s AS (SELECT amfi_code, avg(daily_return) * 252 AS annual_mean, stddev_samp(daily_return) * sqrt(252) AS annual_vol,
             sqrt(avg(CASE WHEN daily_return < 0 THEN daily_return * daily_return ELSE 0.0 END)) * sqrt(252) AS downside
      FROM aligned WHERE daily_return IS NOT NULL GROUP BY 1)
SELECT amfi_code, annual_mean, annual_vol,
       CASE WHEN annual_vol <> 0 THEN (annual_mean - 0.065) / annual_vol END AS sharpe,
       CASE WHEN downside <> 0 THEN (annual_mean - 0.065) / downside END AS sortino
FROM s"""

ALPHA_BETA_SQL = f"""WITH {_ALIGNED_CTES},
n AS (SELECT count(*) AS days FROM bench),
p AS (SELECT a.amfi_code, regr_count(a.daily_return, b.bench_return) AS pairs,
             regr_slope(a.daily_return, b.bench_return) AS slope, regr_intercept(a.daily_return, b.bench_return) AS icpt,
             regr_sxx(a.daily_return, b.bench_return) AS sxx
      FROM aligned a LEFT JOIN bench b USING (date) GROUP BY 1)
SELECT amfi_code,
       CASE WHEN pairs = days AND pairs > 0 AND sxx > 0 THEN icpt * 252 END AS alpha,
       CASE WHEN pairs = days AND pairs > 0 AND sxx > 0 THEN slope END AS beta
FROM p, n"""

MAX_DRAWDOWN_SQL = f"""WITH {_ALIGNED_CTES}
SELECT amfi_code, min(nav / peak - 1) AS max_drawdown FROM (
  SELECT amfi_code, nav, max(nav) OVER (PARTITION BY amfi_code ORDER BY date
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
  FROM deduped_nav) GROUP BY 1"""

CAGR_SQL = f"""WITH {_ALIGNED_CTES},
r AS (SELECT *, row_number() OVER (PARTITION BY amfi_code ORDER BY date DESC) AS rn,
             count(*) OVER (PARTITION BY amfi_code) AS n FROM deduped_nav),
g AS (SELECT amfi_code, max(CASE WHEN rn = 1 THEN nav END) AS last,
             datediff('day', min(date), max(date)) / 365.25 AS span,
             max(CASE WHEN rn = least(365, n) THEN nav END) AS s1,
             max(CASE WHEN rn = least(1095, n) THEN nav END) AS s3,
             max(CASE WHEN rn = least(1826, n) THEN nav END) AS s5
      FROM r GROUP BY 1)
SELECT amfi_code,
       CASE WHEN span >= 1 THEN pow(last / s1, 1.0) - 1 END AS cagr_1y,
       CASE WHEN span >= 3 THEN pow(last / s3, 1.0 / 3) - 1 END AS cagr_3y,
       CASE WHEN span >= 5 THEN pow(last / s5, 1.0 / 5) - 1 END AS cagr_5y
FROM g"""

VAR_CVAR_SQL = f"""WITH {_CLEAN_NAV_CTES},
r AS (SELECT amfi_code, nav / lag(nav) OVER (PARTITION BY amfi_code ORDER BY date) - 1 AS r FROM clean_nav),
v AS (SELECT amfi_code, quantile_cont(r, 0.05) AS var FROM r WHERE r IS NOT NULL GROUP BY 1)
SELECT amfi_code, CAST(round(CAST(any_value(var) AS DECIMAL(38,12)), 6) AS DOUBLE) AS VaR_95,
       CAST(round(CAST(avg(r) AS DECIMAL(38,12)), 6) AS DOUBLE) AS CVaR_95
FROM r JOIN v USING (amfi_code) WHERE r <= var GROUP BY 1"""

ROLLING_RETURNS_SQL = f"""WITH {_CLEAN_NAV_CTES}
SELECT amfi_code, date, rolling_return FROM (
  SELECT amfi_code, date, nav / lag(nav, 365) OVER (PARTITION BY amfi_code ORDER BY date) - 1 AS rolling_return
  FROM clean_nav) WHERE rolling_return IS NOT NULL"""


def rolling_returns(nav_daily: DataFrame, days: int = 365, code: str = "amfi_code") -> DataFrame:
    """Trailing ``days``-day return per fund and date over calendar-filled prices.

    nav / nav ``days`` calendar days earlier - 1; with one row per calendar day the
    earlier price is a fixed row offset, so this is a lag over the fund window. Dates
    without a full look-back are left out.
    """
    prev = F.lag("nav", days).over(_w(code))
    out = nav_daily.select(code, "date", (F.col("nav") / prev - 1).alias("rolling_return"))
    return out.filter(F.col("rolling_return").isNotNull())
