"""Dashboard KPI measures as named aggregates over the star schema.

A measure belongs to one fact table. :func:`measures` aggregates each fact on
its own (grouped by dimension attributes reached through the fact's foreign
keys) and joins the small per-group results on the grouping keys; facts are
never joined to each other. A measure over no rows is null. Type-specific
amount measures carry their own type filter, which replaces any outer filter
or grouping on the transaction type.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from navpulse.operators.reports import money_sum
from navpulse.operators.warehouse import STAR_CTES as _STAR
from navpulse.operators.warehouse import Star


@dataclass(frozen=True)
class Measure:
    """A named aggregate over one fact table.

    ``build`` returns the aggregate expression (built when evaluated, so the
    registry needs no Spark session at import). ``transaction_type`` is a type
    filter that overrides the outer one.
    """

    name: str
    fact: str
    build: Callable[[], Column]
    transaction_type: str | None = None


def _null_if_zero(c: Column) -> Column:
    return F.when(c > 0, c)


def _distinct_codes() -> Column:
    # Blank codes count as one more value, as in the dashboard's distinct count.
    return _null_if_zero(F.count_distinct("amfi_code") + F.coalesce(F.max(F.col("amfi_code").isNull().cast("int")), F.lit(0)))


def _amount_of(transaction_type: str) -> Column:
    return money_sum(F.when(F.col("transaction_type") == transaction_type, F.col("amount_inr")))


MEASURES: dict[str, Measure] = {
    m.name: m
    for m in (
        Measure("total_aum", "fact_aum", lambda: money_sum("aum_crore")),
        Measure("total_schemes", "dim_fund", _distinct_codes),
        Measure("total_transactions", "fact_transactions", lambda: _null_if_zero(F.count("*"))),
        Measure("total_investment", "fact_transactions", lambda: money_sum("amount_inr")),
        Measure("sip_amount", "fact_transactions", lambda: _amount_of("SIP"), "SIP"),
        Measure("lumpsum_amount", "fact_transactions", lambda: _amount_of("Lumpsum"), "Lumpsum"),
        Measure("redemption_amount", "fact_transactions", lambda: _amount_of("Redemption"), "Redemption"),
        Measure("average_return", "fact_performance", lambda: F.avg("return_3yr_pct")),
        Measure("average_risk", "fact_performance", lambda: F.avg("std_dev_ann_pct")),
        Measure("average_sharpe", "fact_performance", lambda: F.avg("sharpe_ratio")),
        Measure("average_alpha", "fact_performance", lambda: F.avg("alpha")),
        Measure("average_beta", "fact_performance", lambda: F.avg("beta")),
    )
}

KPI_NAMES: tuple[str, ...] = tuple(MEASURES)

FUND_ATTRIBUTES: tuple[str, ...] = ("fund_house", "category", "sub_category", "plan", "risk_grade", "amfi_code", "scheme_name")


def _fact_rows(star: Star, fact: str, by: Sequence[str]) -> DataFrame:
    """A fact table with the requested fund attributes attached through fund_id."""
    if fact == "dim_fund":
        return star.dim_fund
    df = getattr(star, fact)
    fund_cols = [c for c in by if c in FUND_ATTRIBUTES]
    if fund_cols and fact != "fact_aum":
        df = df.join(star.fund_lookup(*fund_cols), "fund_id")
    return df


def _apply_filters(df: DataFrame, filters: Mapping[str, object], skip: Sequence[str] = ()) -> DataFrame:
    for column, value in filters.items():
        if column in skip or column not in df.columns:
            continue
        values = list(value) if isinstance(value, (list, tuple, set, frozenset)) else [value]
        df = df.filter(F.col(column).isin(values))
    return df


def measures(
    star: Star,
    names: Sequence[str] = KPI_NAMES,
    by: Sequence[str] = (),
    filters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Evaluate measures grouped by ``by`` (fund attributes or ``transaction_type``).

    ``filters`` maps a fund attribute or ``transaction_type`` to a value or list of
    values; filters flow from the fund dimension to each fact through fund_id. A
    type-specific measure replaces any outer filter or grouping on the type.
    Measures of one fact share a single scan and aggregate. With no
    grouping every aggregate is one row; otherwise each is one row per group, and
    groups are taken from the first fact that has them.
    """
    by = list(by)
    filters = dict(filters or {})
    # Measures that replace an outer filter on the type need rows of their own; all others of a fact share one scan.
    groups: dict[tuple[str, bool], list[Measure]] = {}
    for n in names:
        m = MEASURES[n]
        groups.setdefault((m.fact, m.transaction_type is not None and "transaction_type" in filters), []).append(m)

    parts: list[tuple[DataFrame, list[str]]] = []
    for (fact, own_rows), ms in groups.items():
        df = _fact_rows(star, fact, [*by, *filters])
        df = _apply_filters(df, filters, skip=("transaction_type",) if own_rows else ())
        keys = [k for k in by if k in df.columns and not (own_rows and k == "transaction_type")]
        agg = df.groupBy(*keys).agg(*[m.build().alias(m.name) for m in ms])
        typed = [m.name for m in ms if m.transaction_type]
        if typed and "transaction_type" in keys:
            # Each total stands in the row of its own type; show it in every row of the same group.
            groups_of_types = Window.partitionBy(*[k for k in keys if k != "transaction_type"])
            agg = agg.withColumns({name: F.max(name).over(groups_of_types) for name in typed})
        parts.append((agg, keys))

    base_df, base_keys = max(parts, key=lambda p: len(p[1]))
    result = base_df
    for df, keys in parts:
        if df is base_df:
            continue
        if keys:
            # Null is a group like any other.
            other = df.withColumnsRenamed({k: f"_{k}" for k in keys})
            same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
            result = result.join(other, same, "left").drop(*[f"_{k}" for k in keys])
        else:
            result = result.join(F.broadcast(df), how="left")
    return result.select(*by, *names)


def kpi_overview(star: Star) -> DataFrame:
    """The twelve KPIs over the whole warehouse, as one row."""
    return measures(star, KPI_NAMES)


HOUSE_KPIS: tuple[str, ...] = tuple(n for n in KPI_NAMES if n != "total_aum")


def kpi_by_fund_house(star: Star) -> DataFrame:
    """KPIs per fund house of the fund dimension (AUM is keyed by house name, not by fund)."""
    return measures(star, HOUSE_KPIS, by=("fund_house",))


TYPE_KPIS: tuple[str, ...] = ("total_transactions", "total_investment", "sip_amount", "lumpsum_amount", "redemption_amount")


def kpi_by_transaction_type(star: Star) -> DataFrame:
    """Amount KPIs per transaction type; the type-specific ones ignore the outer type."""
    return measures(star, TYPE_KPIS, by=("transaction_type",))


# ---------------------------------------------------------------- reference SQL (DuckDB)



def _money_sql(expr: str) -> str:
    return f"CAST(sum(CAST({expr} AS DECIMAL(28,6))) AS DOUBLE)"


_TX_MEASURES = f"""NULLIF(count(*), 0) AS total_transactions, {_money_sql('amount_inr')} AS total_investment"""
_TYPE_MEASURES = ", ".join(
    f"{_money_sql(f'CASE WHEN transaction_type = {chr(39)}{t}{chr(39)} THEN amount_inr END')} AS {n}"
    for n, t in (("sip_amount", "SIP"), ("lumpsum_amount", "Lumpsum"), ("redemption_amount", "Redemption"))
)
_PERF_MEASURES = """avg(return_3yr_pct) AS average_return, avg(std_dev_ann_pct) AS average_risk,
  avg(sharpe_ratio) AS average_sharpe, avg(alpha) AS average_alpha, avg(beta) AS average_beta"""

KPI_OVERVIEW_SQL = f"""WITH {_STAR}
SELECT (SELECT {_money_sql('aum_crore')} FROM fact_aum) AS total_aum,
       (SELECT NULLIF(count(DISTINCT amfi_code), 0) FROM dim_fund) AS total_schemes,
       t.*, p.*
FROM (SELECT {_TX_MEASURES}, {_TYPE_MEASURES} FROM fact_tx) t, (SELECT {_PERF_MEASURES} FROM fact_perf) p"""

KPI_BY_FUND_HOUSE_SQL = f"""WITH {_STAR},
h AS (SELECT fund_house, count(DISTINCT amfi_code) AS total_schemes FROM dim_fund GROUP BY 1),
t AS (SELECT f.fund_house, {_TX_MEASURES}, {_TYPE_MEASURES} FROM fact_tx x JOIN dim_fund f USING (fund_id) GROUP BY 1),
p AS (SELECT f.fund_house, {_PERF_MEASURES} FROM fact_perf x JOIN dim_fund f USING (fund_id) GROUP BY 1)
SELECT h.fund_house, h.total_schemes, t.total_transactions, t.total_investment, t.sip_amount, t.lumpsum_amount,
       t.redemption_amount, p.average_return, p.average_risk, p.average_sharpe, p.average_alpha, p.average_beta
FROM h LEFT JOIN t USING (fund_house) LEFT JOIN p USING (fund_house)"""

KPI_BY_TRANSACTION_TYPE_SQL = f"""WITH {_STAR},
w AS (SELECT {_TYPE_MEASURES} FROM fact_tx)
SELECT transaction_type, count(*) AS total_transactions, {_money_sql('amount_inr')} AS total_investment,
       any_value(w.sip_amount) AS sip_amount, any_value(w.lumpsum_amount) AS lumpsum_amount,
       any_value(w.redemption_amount) AS redemption_amount
FROM fact_tx, w GROUP BY transaction_type"""
