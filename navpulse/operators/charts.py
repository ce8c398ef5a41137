"""Tables behind the dashboard and notebook charts.

Each function returns the long-form table a chart draws. Group counts and
shares aggregate first and compute the share on the small grouped result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from navpulse.operators.cleaning import CLEAN_TX_CTE, DEDUPED_NAV_CTE, parse_month

# Market phases shaded on the price trend chart (inclusive ranges).
DEFAULT_REGIMES: tuple[tuple[str, str, str], ...] = (
    ("bull", "2020-04-01", "2021-10-31"),
    ("correction", "2022-01-01", "2022-06-30"),
)

# Months labelled on the folio growth chart.
DEFAULT_MILESTONES: dict[str, str] = {"Start": "2019-01", "Pandemic low": "2020-03", "Recent": "2025-06"}


def nav_regimes(nav: DataFrame, regimes: Sequence[tuple[str, str, str]] = DEFAULT_REGIMES) -> DataFrame:
    """Tag prices whose date falls in a named period; earlier periods win on overlap."""
    expr = None
    for name, start, end in regimes:
        cond = F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return nav.select("amfi_code", "date", "nav", expr.alias("regime"))


def aum_by_house_year(aum: DataFrame, highlight: str | None) -> DataFrame:
    """Mean AUM per fund house and calendar year, flagging one house."""
    grouped = aum.groupBy("fund_house", F.year("date").alias("year")).agg(F.avg("aum_crore").alias("avg_aum"))
    return grouped.withColumn("highlighted", F.coalesce(F.col("fund_house") == F.lit(highlight), F.lit(False)))


def sip_inflow_peak(monthly_sip: DataFrame) -> DataFrame:
    """Monthly SIP inflows with the all-time high marked (every month equal to it)."""
    parsed = parse_month(monthly_sip)
    peak = parsed.agg(F.max("sip_inflow").alias("_peak"))
    joined = parsed.join(F.broadcast(peak), how="inner")
    return joined.select(
        "month", "sip_inflow", F.coalesce(F.col("sip_inflow") == F.col("_peak"), F.lit(False)).alias("is_peak")
    )


def _distinct_values(df: DataFrame, column: str) -> list:
    return [r[0] for r in df.select(column).filter(F.col(column).isNotNull()).distinct().orderBy(column).collect()]


def category_inflow_matrix(inflows: DataFrame) -> DataFrame:
    """Net inflow summed per category and month over the full grid, 0 where absent.

    Months become pivot columns (one per month, discovered once), the gaps are
    filled with 0 and the grid is unpivoted back to long form.
    """
    months = _distinct_values(inflows, "month")
    rows = inflows.filter(F.col("category").isNotNull() & F.col("month").isNotNull())
    wide = rows.groupBy("category").pivot("month", months).agg(F.sum("net_inflow"))
    names = [c for c in wide.columns if c != "category"]
    wide = wide.fillna(0.0, subset=names)
    long = wide.unpivot("category", names, "month", "net_inflow")
    return long.select("category", F.col("month").cast("date").alias("month"), F.col("net_inflow").cast("double"))


def month_category_matrix(inflows: DataFrame) -> DataFrame:
    """Month x category net inflows as given over the full grid; null where absent.

    A (month, category) pair occurring twice fails the job.
    """
    rows = inflows.filter(F.col("category").isNotNull() & F.col("month").isNotNull())
    cells = rows.groupBy("month", "category").agg(F.count("*").alias("n"), F.first("net_inflow").alias("value"))
    repeated = F.raise_error(F.concat(F.lit("more than one row for "), F.col("month").cast("string"), F.lit(" and "), "category"))
    cells = cells.select("month", "category", F.when(F.col("n") > 1, repeated.cast("double")).otherwise(F.col("value")).alias("net_inflow"))
    grid = rows.select("month").distinct().crossJoin(rows.select("category").distinct())
    return grid.join(cells, ["month", "category"], "left").select("month", "category", F.col("net_inflow").cast("double"))


def share_by(df: DataFrame, column: str) -> DataFrame:
    """Row count and share per non-null value of ``column``; shares add up to 1."""
    counted = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return counted.select(column, "rows", (F.col("rows") / total).alias("share"))


def age_distribution(cleaned_tx: DataFrame) -> DataFrame:
    return share_by(cleaned_tx, "age_group")


def gender_split(cleaned_tx: DataFrame) -> DataFrame:
    return share_by(cleaned_tx, "gender")


def city_tier_split(cleaned_tx: DataFrame) -> DataFrame:
    return share_by(cleaned_tx, "city_tier")


def sip_by_state(cleaned_tx: DataFrame) -> DataFrame:
    """SIP amount per non-null state, smallest first, no limit."""
    from navpulse.operators.reports import money_sum

    sips = cleaned_tx.filter((F.col("transaction_type") == "SIP") & F.col("state").isNotNull())
    grouped = sips.groupBy("state").agg(money_sum("amount_inr").alias("sip_amount"))
    return grouped.orderBy("sip_amount", "state")


def folio_milestones(spark: SparkSession, folios: DataFrame, milestones: Mapping[str, str] = DEFAULT_MILESTONES) -> DataFrame:
    """Folio counts over time, labelling rows in the given ``yyyy-MM`` months.

    The milestone list is caller-given and small, so it is broadcast.
    """
    marks = spark.createDataFrame([(label, month) for label, month in milestones.items()], "milestone string, _m string")
    marks = marks.select("milestone", F.to_date(F.concat("_m", F.lit("-01"))).alias("_month"))
    joined = folios.join(F.broadcast(marks), F.trunc("date", "month") == F.col("_month"), "left")
    return joined.select("date", "folio_count", "milestone")


def sector_allocation(holdings: DataFrame, fund_master: DataFrame, category: str = "Equity") -> DataFrame:
    """Sum and share of holding weights per sector over funds of one master category."""
    funds = fund_master.filter(F.col("category") == category).select(F.col("amfi_code").alias("fund_id")).distinct()
    rows = holdings.filter(F.col("sector").isNotNull()).join(funds, "fund_id", "left_semi")
    grouped = rows.groupBy("sector").agg(F.sum("weight").alias("total_weight"))
    total = F.sum("total_weight").over(Window.partitionBy())
    return grouped.select("sector", "total_weight", (F.col("total_weight") / total).alias("share"))


def _box_from_quartiles(values: DataFrame, quartiles: DataFrame, group: str, value: str, weight: str | None) -> DataFrame:
    """Whiskers and outliers from (group, value[, weight]) rows and per-group quartiles."""
    q = quartiles.withColumn("_iqr", F.col("q3") - F.col("q1"))
    lo = F.col("q1") - 1.5 * F.col("_iqr")
    hi = F.col("q3") + 1.5 * F.col("_iqr")
    v = F.col(value)
    w = F.col(weight) if weight else F.lit(1)
    joined = values.join(F.broadcast(q), group)
    stats = joined.groupBy(group).agg(
        F.min(F.when(v >= lo, v)).alias("lower_whisker"),
        F.max(F.when(v <= hi, v)).alias("upper_whisker"),
        F.sum(F.when((v < lo) | (v > hi), w).otherwise(F.lit(0))).cast("long").alias("outliers"),
    )
    return quartiles.join(stats, group).select(group, "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


def _sip_amounts(cleaned_tx: DataFrame, group: str) -> DataFrame:
    return cleaned_tx.filter((F.col("transaction_type") == "SIP") & F.col(group).isNotNull()).select(group, "amount_inr")


def sip_box_stats(cleaned_tx: DataFrame, group: str = "age_group") -> DataFrame:
    """Exact box-plot statistics of SIP amounts per group (linearly interpolated quartiles).

    Quartiles come from :func:`~navpulse.operators.quantiles.exact_quantiles`, which
    ranks values across range partitions, so an age group holding most of the
    ledger never has to fit in one task. Whiskers and outliers are then partial
    aggregates over (group, amount) counts.
    """
    from navpulse.operators.quantiles import exact_quantiles

    amounts = _sip_amounts(cleaned_tx, group)
    quartiles = exact_quantiles(amounts, group, "amount_inr", [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    counts = amounts.groupBy(group, "amount_inr").agg(F.count("*").alias("_n"))
    return _box_from_quartiles(counts, quartiles, group, "amount_inr", "_n")


def approx_sip_box_stats(cleaned_tx: DataFrame, group: str = "age_group", accuracy: int = 10_000) -> DataFrame:
    """As :func:`sip_box_stats`, with quartiles from a mergeable quantile sketch for very large groups."""
    amounts = _sip_amounts(cleaned_tx, group)
    quartiles = amounts.groupBy(group).agg(
        F.percentile_approx("amount_inr", [0.25, 0.5, 0.75], accuracy).alias("_q")
    ).select(group, F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    counts = amounts.groupBy(group, "amount_inr").agg(F.count("*").alias("_n"))
    return _box_from_quartiles(counts, quartiles, group, "amount_inr", "_n")


def approx_investors_per_fund(cleaned_tx: DataFrame, exact_below: int = 2_000, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct investors per fund, exact for small funds.

    A HyperLogLog++ sketch (relative error ``rsd``) estimates every fund; funds
    whose estimate is below ``exact_below`` are recounted exactly from their
    (fund, investor) pairs, so small funds are exact and large ones never hold
    their investor set in one place.
    """
    per_fund = cleaned_tx.groupBy("amfi_code").agg(
        F.approx_count_distinct("investor_id", rsd).alias("_est"), F.count("*").alias("rows")
    )
    small = per_fund.filter(F.col("_est") < exact_below).select("amfi_code")
    exact = (
        cleaned_tx.filter(F.col("investor_id").isNotNull())
        .join(small, "amfi_code", "left_semi")
        .select("amfi_code", "investor_id")
        .distinct()
        .groupBy("amfi_code")
        .agg(F.count("*").alias("_exact"))
    )
    joined = per_fund.join(exact, "amfi_code", "left")
    small_fund = F.col("_est") < exact_below
    investors = F.when(small_fund, F.coalesce(F.col("_exact"), F.lit(0))).otherwise(F.col("_est"))
    return joined.select("amfi_code", investors.cast("long").alias("investors"), "rows")


# ---------------------------------------------------------------- reference SQL (DuckDB)


def _share_sql(column: str) -> str:
    return f"""WITH {CLEAN_TX_CTE}
SELECT {column}, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share
FROM clean_tx WHERE {column} IS NOT NULL GROUP BY {column}"""


AGE_DISTRIBUTION_SQL = _share_sql("age_group")
GENDER_SPLIT_SQL = _share_sql("gender")
CITY_TIER_SPLIT_SQL = _share_sql("city_tier")

SIP_BY_STATE_SQL = f"""WITH {CLEAN_TX_CTE}
SELECT state, CAST(sum(CAST(amount_inr AS DECIMAL(28,6))) AS DOUBLE) AS sip_amount
FROM clean_tx WHERE transaction_type = 'SIP' AND state IS NOT NULL GROUP BY state ORDER BY sip_amount, state"""

SECTOR_ALLOCATION_SQL = """
WITH g AS (
  SELECT sector, sum(weight) AS total_weight FROM portfolio_holdings
  WHERE sector IS NOT NULL AND fund_id IN (SELECT amfi_code FROM fund_master WHERE category = 'Equity')
  GROUP BY sector)
SELECT sector, total_weight, total_weight / sum(total_weight) OVER () AS share FROM g"""

_MILESTONE_CASES = " ".join(
    f"WHEN strftime(date, '%Y-%m') = '{month}' THEN '{label}'" for label, month in DEFAULT_MILESTONES.items()
)
FOLIO_MILESTONES_SQL = f"SELECT date, folio_count, CASE {_MILESTONE_CASES} END AS milestone FROM folio_counts"

AUM_BY_HOUSE_YEAR_SQL = """
SELECT fund_house, CAST(year(date) AS INTEGER) AS year, avg(aum_crore) AS avg_aum,
       COALESCE(fund_house = (SELECT any_value(fund_house) FROM fund_master WHERE amfi_code = '100001'), false) AS highlighted
FROM aum_by_fund_house GROUP BY 1, 2"""

SIP_INFLOW_PEAK_SQL = """
SELECT CAST(strptime(month || '-01', '%Y-%m-%d') AS DATE) AS month, sip_inflow,
       COALESCE(sip_inflow = max(sip_inflow) OVER (), false) AS is_peak
FROM monthly_sip_inflows"""

CATEGORY_INFLOW_MATRIX_SQL = """
WITH c AS (SELECT DISTINCT category FROM category_inflows WHERE category IS NOT NULL),
     m AS (SELECT DISTINCT month FROM category_inflows WHERE month IS NOT NULL),
     s AS (SELECT category, month, sum(net_inflow) AS v FROM category_inflows GROUP BY 1, 2)
SELECT c.category, m.month, COALESCE(s.v, 0.0) AS net_inflow
FROM c CROSS JOIN m LEFT JOIN s ON s.category = c.category AND s.month = m.month"""

MONTH_CATEGORY_MATRIX_SQL = """
WITH c AS (SELECT DISTINCT category FROM category_inflows WHERE category IS NOT NULL),
     m AS (SELECT DISTINCT month FROM category_inflows WHERE month IS NOT NULL)
SELECT m.month, c.category, i.net_inflow
FROM m CROSS JOIN c LEFT JOIN category_inflows i ON i.category = c.category AND i.month = m.month"""

NAV_REGIMES_SQL = f"""WITH {DEDUPED_NAV_CTE}
SELECT amfi_code, date, nav,
       CASE WHEN date BETWEEN DATE '2020-04-01' AND DATE '2021-10-31' THEN 'bull'
            WHEN date BETWEEN DATE '2022-01-01' AND DATE '2022-06-30' THEN 'correction' END AS regime
FROM deduped_nav"""

SIP_BOX_STATS_SQL = f"""WITH {CLEAN_TX_CTE},
s AS (SELECT age_group, amount_inr AS v FROM clean_tx WHERE transaction_type = 'SIP' AND age_group IS NOT NULL),
q AS (SELECT age_group, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
      FROM s GROUP BY 1)
SELECT q.age_group, q1, median, q3,
       min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers
FROM s JOIN q USING (age_group) GROUP BY q.age_group, q1, median, q3"""
