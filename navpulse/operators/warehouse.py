"""The fund star schema: two dimensions and four facts.

Dimensions are one row per fund or per date, and Spark broadcasts them (by its own
size estimate, or at run time through adaptive execution) into the fact lookups.
Facts never join each other. Surrogate keys follow from the rows' content, so a
rerun on the same input rebuilds the same tables.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from navpulse.functions.joins import sized_broadcast
from navpulse.functions.numbering import number_rows, stored_copy
from navpulse.operators.cleaning import clean_nav, clean_scheme_performance, clean_transactions
from navpulse.sources.tables import read_table

DIM_FUND_COLUMNS: tuple[str, ...] = (
    "amfi_code",
    "scheme_name",
    "fund_house",
    "category",
    "sub_category",
    "plan",
    "launch_date",
    "benchmark",
    "expense_ratio_pct",
    "exit_load_pct",
    "min_sip_amount",
    "min_lumpsum_amount",
    "fund_manager",
    "risk_category",
    "sebi_category_code",
)

FACT_PERFORMANCE_METRICS: tuple[str, ...] = (
    "return_1yr_pct",
    "return_3yr_pct",
    "return_5yr_pct",
    "benchmark_3yr_pct",
    "alpha",
    "beta",
    "sharpe_ratio",
    "sortino_ratio",
    "std_dev_ann_pct",
    "max_drawdown_pct",
    "aum_crore",
    "expense_ratio_pct",
    "morningstar_rating",
)

# nav_id = fund_id * NAV_ID_STRIDE + date_id keeps ids distinct and stable.
NAV_ID_STRIDE = 100_000_000


def fail_when(condition: Column, message: str | Column) -> Column:
    """A filter predicate that is true, or fails the job where ``condition`` holds."""
    msg = F.lit(message) if isinstance(message, str) else message
    return F.when(condition, F.raise_error(msg)).otherwise(F.lit(True))


def conflicting_codes(fund_master: DataFrame) -> DataFrame:
    """Codes with two or more different master rows (exact copies count once), with that row count."""
    distinct = fund_master.select(*DIM_FUND_COLUMNS).distinct()
    return distinct.groupBy("amfi_code").agg(F.count("*").alias("rows")).filter(F.col("rows") > 1)


def dim_fund(fund_master: DataFrame) -> DataFrame:
    """One row per fund code with fund_id 1..n in code order; fails on conflicting master rows."""
    distinct = fund_master.select(*DIM_FUND_COLUMNS).distinct()
    per_code = F.count("*").over(Window.partitionBy("amfi_code"))
    guarded = distinct.withColumn("_copies", per_code).filter(
        fail_when(F.col("_copies") > 1, F.concat(F.lit("two different fund_master rows for code "), F.col("amfi_code")))
    )
    numbered = number_rows(guarded, [F.col("amfi_code")], "fund_id")
    return numbered.select(
        "fund_id", *[F.col(c).alias("risk_grade") if c == "risk_category" else F.col(c) for c in DIM_FUND_COLUMNS]
    )


def dim_date(*date_columns: DataFrame) -> DataFrame:
    """Every date seen in the given one-column frames, numbered from 1 in date order."""
    dates = None
    for df in date_columns:
        one = df.select(F.col(df.columns[0]).cast("date").alias("date"))
        dates = one if dates is None else dates.unionByName(one)
    distinct = dates.filter(F.col("date").isNotNull()).distinct()
    return distinct.select(
        F.row_number().over(Window.orderBy("date")).cast("long").alias("date_id"),
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
        F.quarter("date").alias("quarter"),
    )


def _fund_key(dim: DataFrame) -> DataFrame:
    """The fund lookup, broadcast when its checked size allows."""
    return sized_broadcast(dim.select("fund_id", "amfi_code"))


def _date_key(dim: DataFrame) -> DataFrame:
    """The date lookup: one row per calendar day seen, so small at any data volume."""
    return F.broadcast(dim.select("date_id", "date"))


def _numbered(df: DataFrame, name: str, *order: str) -> DataFrame:
    """Rows numbered by their content alone; only rows equal in all columns may swap numbers."""
    return number_rows(df, [*[F.col(c).asc_nulls_first() for c in order], F.xxhash64(*df.columns)], name, keep=stored_copy)


def fact_nav(cleaned_nav: DataFrame, dim_fund_df: DataFrame, dim_date_df: DataFrame) -> DataFrame:
    """Cleaned daily prices keyed by fund and date ids; unknown funds are dropped."""
    joined = cleaned_nav.join(_fund_key(dim_fund_df), "amfi_code", "inner").join(_date_key(dim_date_df), "date", "inner")
    return joined.select(
        (F.col("fund_id") * NAV_ID_STRIDE + F.col("date_id")).alias("nav_id"), "fund_id", "date_id", "nav"
    )


def fact_transactions(cleaned_tx: DataFrame, dim_fund_df: DataFrame, dim_date_df: DataFrame) -> DataFrame:
    """Cleaned ledger rows keyed by fund and date ids; unknown funds are dropped.

    tx_id numbers the ledger in order of date, fund and investor, so it repeats on a
    rerun however the files are split, and the written fact can be read by date.
    """
    with_id = _numbered(cleaned_tx, "tx_id", "transaction_date", "amfi_code", "investor_id")
    dates = _date_key(dim_date_df).withColumnRenamed("date", "transaction_date")
    joined = with_id.join(_fund_key(dim_fund_df), "amfi_code", "inner").join(dates, "transaction_date", "inner")
    return joined.select(
        "tx_id",
        "investor_id",
        "fund_id",
        "date_id",
        "transaction_type",
        "amount_inr",
        "kyc_status",
        "state",
        "city",
        "city_tier",
        "age_group",
        "gender",
        "annual_income_lakh",
        "payment_mode",
    )


def fact_performance(cleaned_perf: DataFrame, dim_fund_df: DataFrame) -> DataFrame:
    """Typed metrics and flags per performance row of a known fund."""
    with_id = _numbered(cleaned_perf, "perf_id", "amfi_code")
    joined = with_id.join(_fund_key(dim_fund_df), "amfi_code", "inner")
    metrics = [
        F.col(m).cast("int" if m == "morningstar_rating" else "double").alias(m)
        if m in joined.columns
        else F.lit(None).cast("int" if m == "morningstar_rating" else "double").alias(m)
        for m in FACT_PERFORMANCE_METRICS
    ]
    flags = [
        F.coalesce(F.col(f), F.lit(0)).cast("int").alias(f) if f in joined.columns else F.lit(0).alias(f)
        for f in ("anomaly_flag", "expense_flag")
    ]
    return joined.select("perf_id", "fund_id", *metrics, *flags)


def fact_aum(aum_by_fund_house: DataFrame, dim_date_df: DataFrame) -> DataFrame:
    """Fund-house snapshots keyed by date id; a null date or scheme count fails the job."""
    guarded = _numbered(aum_by_fund_house, "aum_id", "date", "fund_house").filter(
        fail_when(F.col("date").isNull() | F.col("num_schemes").isNull(), "aum snapshot without date or num_schemes")
    )
    joined = guarded.join(_date_key(dim_date_df), "date", "inner")
    return joined.select(
        "aum_id", "fund_house", "date_id", F.col("aum_crore").cast("double"), F.col("num_schemes").cast("int")
    )


@dataclass
class Star:
    """The star schema over cleaned inputs; each table is built lazily on first use.

    A stored star has its tables ready and no inputs.
    """

    fund_master: DataFrame | None = None
    cleaned_nav: DataFrame | None = None
    cleaned_transactions: DataFrame | None = None
    cleaned_performance: DataFrame | None = None
    aum_by_fund_house: DataFrame | None = None

    @classmethod
    def stored(cls, tables: dict[str, DataFrame]) -> Star:
        star = cls()
        star.__dict__.update(tables)
        return star

    @cached_property
    def dim_fund(self) -> DataFrame:
        return dim_fund(self.fund_master)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dim_date(
            self.cleaned_nav.select("date"),
            self.cleaned_transactions.select("transaction_date"),
            self.aum_by_fund_house.select("date"),
        )

    @cached_property
    def fact_nav(self) -> DataFrame:
        return fact_nav(self.cleaned_nav, self.dim_fund, self.dim_date)

    @cached_property
    def fact_transactions(self) -> DataFrame:
        return fact_transactions(self.cleaned_transactions, self.dim_fund, self.dim_date)

    @cached_property
    def fact_performance(self) -> DataFrame:
        return fact_performance(self.cleaned_performance, self.dim_fund)

    @cached_property
    def fact_aum(self) -> DataFrame:
        return fact_aum(self.aum_by_fund_house, self.dim_date)

    def fund_lookup(self, *columns: str) -> DataFrame:
        """fund_id with the given fund attributes, broadcast when its checked size allows."""
        return sized_broadcast(self.dim_fund.select("fund_id", *columns))

    def date_lookup(self, *columns: str) -> DataFrame:
        """date_id with the given calendar parts; one row per calendar day, so broadcast."""
        return F.broadcast(self.dim_date.select("date_id", *columns))

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_fund": self.dim_fund,
            "dim_date": self.dim_date,
            "fact_nav": self.fact_nav,
            "fact_transactions": self.fact_transactions,
            "fact_performance": self.fact_performance,
            "fact_aum": self.fact_aum,
        }


def star_from_raw(spark: SparkSession, raw_dir: str) -> Star:
    """A lazily evaluated star schema computed straight from the landed tables."""
    return Star(
        fund_master=read_table(spark, raw_dir, "fund_master"),
        cleaned_nav=clean_nav(read_table(spark, raw_dir, "nav_history")),
        cleaned_transactions=clean_transactions(read_table(spark, raw_dir, "investor_transactions")),
        cleaned_performance=clean_scheme_performance(read_table(spark, raw_dir, "scheme_performance")),
        aum_by_fund_house=read_table(spark, raw_dir, "aum_by_fund_house"),
    )


STAR_TABLES: tuple[str, ...] = ("dim_fund", "dim_date", "fact_nav", "fact_transactions", "fact_performance", "fact_aum")

CLEANED_TABLES: tuple[str, ...] = ("clean_nav", "clean_transactions", "clean_scheme_performance")

__all__ = [
    "Star",
    "conflicting_codes",
    "dim_date",
    "dim_fund",
    "fact_aum",
    "fact_nav",
    "fact_performance",
    "fact_transactions",
    "star_from_raw",
]


# ---------------------------------------------------------------- reference SQL (DuckDB)
# The star schema stated over the landed tables (registered as views by name).
# Fact rows keep their natural keys next to the surrogate ids, so reports can
# state their grouping without re-joining the dimensions.


def _star_ctes() -> str:
    from navpulse.operators.cleaning import CLEAN_NAV_CTE, CLEAN_PERF_CTE, CLEAN_TX_CTE

    cols = ", ".join(DIM_FUND_COLUMNS).replace("risk_category", "risk_category AS risk_grade")
    return f"""{CLEAN_NAV_CTE},
{CLEAN_TX_CTE},
{CLEAN_PERF_CTE},
dim_fund AS (
  SELECT row_number() OVER (ORDER BY amfi_code) AS fund_id, {cols}
  FROM (SELECT DISTINCT {", ".join(DIM_FUND_COLUMNS)} FROM fund_master)),
dim_date AS (
  SELECT row_number() OVER (ORDER BY date) AS date_id, date, CAST(year(date) AS INTEGER) AS year,
         CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day, CAST(quarter(date) AS INTEGER) AS quarter
  FROM (SELECT DISTINCT date FROM (
          SELECT date FROM clean_nav UNION ALL SELECT transaction_date FROM clean_tx
          UNION ALL SELECT date FROM aum_by_fund_house) WHERE date IS NOT NULL)),
fact_nav AS (
  SELECT f.fund_id, d.date_id, n.amfi_code, n.date, n.nav
  FROM clean_nav n JOIN dim_fund f USING (amfi_code) JOIN dim_date d USING (date)),
fact_tx AS (
  SELECT f.fund_id, d.date_id, t.*
  FROM clean_tx t JOIN dim_fund f USING (amfi_code) JOIN dim_date d ON d.date = t.transaction_date),
fact_perf AS (
  SELECT f.fund_id, f.scheme_name AS fund_name, f.category AS fund_category, p.*
  FROM clean_perf p JOIN dim_fund f USING (amfi_code)),
fact_aum AS (
  SELECT d.date_id, a.* FROM aum_by_fund_house a JOIN dim_date d USING (date))"""


STAR_CTES = _star_ctes()

DIM_FUND_SQL = f"WITH {STAR_CTES} SELECT * FROM dim_fund"
DIM_DATE_SQL = f"WITH {STAR_CTES} SELECT * FROM dim_date"
