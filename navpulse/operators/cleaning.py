"""Cleaning of landed prices, ledger rows and stored fund metrics.

All operators are DataFrame -> DataFrame and stay lazy. The price operators
partition by fund only, so validation, de-duplication and calendar filling
share one shuffle; the ledger and metric operators are narrow (no shuffle).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from navpulse.functions.parsing import (
    ISO_DATE_PATTERN,
    KYC_RULES,
    TRANSACTION_TYPE_RULES,
    UNKNOWN_LABEL,
    kyc_label,
    parse_iso_date,
    normalize_fund_code,
    parse_number,
    sql_fund_code,
    sql_iso_date,
    sql_label,
    sql_number,
    transaction_type_label,
)

# ---------------------------------------------------------------- prices


def validate_nav(nav_history: DataFrame, code: str = "amfi_code") -> DataFrame:
    """Keep rows with a fund code, an ISO date naming a real day and a price above 0.

    Repeated rows stay. Output: amfi_code, date (DATE), nav (DOUBLE), line_no.
    """
    typed = evaluate_once(
        nav_history.select(F.col(code).alias("amfi_code"), "line_no", F.col("date").alias("_date_text"), F.col("nav").alias("_nav_text")),
        {"date": parse_iso_date("_date_text"), "nav": parse_number("_nav_text")},
    )
    kept = typed.filter(F.col("amfi_code").isNotNull() & F.col("date").isNotNull() & (F.col("nav") > 0))
    return kept.select("amfi_code", "date", "nav", "line_no")


def _fund_window(*order: str | Column):
    return Window.partitionBy("amfi_code").orderBy(*order)


def dedupe_nav(valid_nav: DataFrame) -> DataFrame:
    """One price per (fund, date): the row with the smallest source line wins.

    Rows sharing a line number are copies of one landed row, so any of them may win.
    Runs as a window over each fund ordered by (date, line_no), which the calendar
    fill that usually follows reuses without another shuffle.
    """
    w = _fund_window("date", "line_no")
    return (
        valid_nav.withColumn("_prev_date", F.lag("date").over(w))
        .filter(F.col("_prev_date").isNull() | (F.col("_prev_date") != F.col("date")))
        .select("amfi_code", "date", "nav", "line_no")
    )


def fill_calendar(nav: DataFrame, max_gap_days: int | None = None) -> DataFrame:
    """Emit every calendar day from a fund's first to its last date, carrying the price forward.

    Each row expands to the days up to (not including) the fund's next date, so the
    work is per row and never collects a fund in one place. ``max_gap_days`` caps
    how far one price is carried (off by default).
    """
    w = _fund_window("date")
    with_next = nav.withColumn("_next", F.lead("date").over(w))
    until = F.coalesce(F.date_sub("_next", 1), F.col("date"))
    if max_gap_days is not None:
        until = F.least(until, F.date_add("date", max_gap_days))
    return with_next.select(
        "amfi_code",
        F.explode(F.sequence(F.col("date"), until)).alias("date"),
        "nav",
    )


def clean_nav(nav_history: DataFrame, max_gap_days: int | None = None) -> DataFrame:
    """Validated, de-duplicated, calendar-filled NAV: amfi_code, date, nav."""
    return fill_calendar(dedupe_nav(validate_nav(nav_history)), max_gap_days)


def prepare_nav(nav: DataFrame, code: str = "amfi_code") -> DataFrame:
    """Prices in order of fund and date, their yyyy-MM-dd texts turned into dates.

    Fails if any date is missing, written in another way or no real day.
    """
    text = F.col("date")
    day = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}\z"), F.try_to_date(text, "yyyy-MM-dd"))
    wrong = F.raise_error(F.concat(F.lit("not a yyyy-MM-dd date: "), F.coalesce(text, F.lit("null")))).cast("date")
    return nav.withColumn("date", F.coalesce(day, wrong)).orderBy(code, "date")


# ---------------------------------------------------------------- ledger

LEDGER_COLUMNS: tuple[str, ...] = (
    "investor_id",
    "amfi_code",
    "transaction_date",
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

# Rejection rules of the ledger, in the order they are checked.
REJECTION_REASONS: tuple[str, ...] = ("bad_date", "unknown_type", "bad_amount", "bad_code")


def evaluate_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add ``columns`` computed exactly once per row.

    The values are produced by a one-row generator, which later filters cannot be
    pushed beneath; without it Catalyst substitutes each parse into every predicate
    that uses it and the text parsing runs several times per row. Each column has a
    generator of its own: the code of all parses together would be too long a method for the JVM to compile.
    """
    for name, expr in columns.items():
        df = df.select("*", F.inline(F.array(F.struct(expr.alias(name)))))
    return df


def _ledger_parsed(tx: DataFrame, type_rules, kyc_rules) -> DataFrame:
    return evaluate_once(
        tx,
        {
            "_date": parse_iso_date("transaction_date"),
            "_type": transaction_type_label("transaction_type", type_rules),
            "_kyc": kyc_label("kyc_status", kyc_rules),
            "_amount": parse_number("amount_inr"),
            "_code": normalize_fund_code("amfi_code"),
        },
    )


def _rejection_reason() -> Column:
    return (
        F.when(F.col("_date").isNull(), F.lit("bad_date"))
        .when(F.col("_type").eqNullSafe(UNKNOWN_LABEL), F.lit("unknown_type"))
        .when(F.col("_amount").isNull() | (F.col("_amount") <= 0), F.lit("bad_amount"))
        .when(F.col("_code").isNull(), F.lit("bad_code"))
    )


def classify_transactions(
    investor_transactions: DataFrame,
    type_rules: Sequence[tuple[str, str]] = TRANSACTION_TYPE_RULES,
    kyc_rules: Sequence[tuple[str, str]] = KYC_RULES,
) -> DataFrame:
    """The ledger with its parsed values (``_date``, ``_type``, ``_kyc``, ``_amount``,
    ``_code``) and ``reason``, the first rule a row breaks (null when it is kept).

    Both the cleaned ledger and the quarantine come from this one narrow pass.
    """
    return _ledger_parsed(investor_transactions, type_rules, kyc_rules).withColumn("reason", _rejection_reason())


def cleaned_from_classified(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNull()).select(
        "investor_id",
        F.col("_code").alias("amfi_code"),
        F.col("_date").alias("transaction_date"),
        F.col("_type").alias("transaction_type"),
        F.col("_amount").alias("amount_inr"),
        F.col("_kyc").alias("kyc_status"),
        "state",
        "city",
        "city_tier",
        "age_group",
        "gender",
        "annual_income_lakh",
        "payment_mode",
    )


def quarantine_from_classified(classified: DataFrame, raw_columns: Sequence[str]) -> DataFrame:
    return classified.filter(F.col("reason").isNotNull()).select(*raw_columns, "reason")


def clean_transactions(
    investor_transactions: DataFrame,
    type_rules: Sequence[tuple[str, str]] = TRANSACTION_TYPE_RULES,
    kyc_rules: Sequence[tuple[str, str]] = KYC_RULES,
) -> DataFrame:
    """Standardised ledger: ISO dates, labelled types and KYC, numeric amounts above 0,
    integer fund codes as digits. Null types are kept; repeated rows all stay."""
    return cleaned_from_classified(classify_transactions(investor_transactions, type_rules, kyc_rules))


def transaction_quarantine(
    investor_transactions: DataFrame,
    type_rules: Sequence[tuple[str, str]] = TRANSACTION_TYPE_RULES,
    kyc_rules: Sequence[tuple[str, str]] = KYC_RULES,
) -> DataFrame:
    """Rejected ledger rows, unchanged, with the first rule each one breaks."""
    classified = classify_transactions(investor_transactions, type_rules, kyc_rules)
    return quarantine_from_classified(classified, investor_transactions.columns)


def label_mapping_audit(
    investor_transactions: DataFrame,
    type_rules: Sequence[tuple[str, str]] = TRANSACTION_TYPE_RULES,
    kyc_rules: Sequence[tuple[str, str]] = KYC_RULES,
) -> DataFrame:
    """How each raw type and KYC spelling maps to its label, with row counts.

    The raw values are first counted per column (a partial aggregation, so a
    dominant spelling costs one row per task), then labelled on the small result.
    """
    long = investor_transactions.select(
        F.inline(
            F.array(
                F.struct(F.lit("transaction_type").alias("column_name"), F.col("transaction_type").alias("raw_value")),
                F.struct(F.lit("kyc_status").alias("column_name"), F.col("kyc_status").alias("raw_value")),
            )
        )
    )
    counted = long.groupBy("column_name", "raw_value").agg(F.count("*").alias("rows"))
    label = F.when(
        F.col("column_name") == "transaction_type", transaction_type_label("raw_value", type_rules)
    ).otherwise(kyc_label("raw_value", kyc_rules))
    return counted.select("column_name", "raw_value", label.alias("label"), "rows")


# ---------------------------------------------------------------- stored metrics

PERFORMANCE_METRICS: tuple[str, ...] = (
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
    "expense_ratio_pct",
)

RETURN_COLUMNS: tuple[str, ...] = ("return_1yr_pct", "return_3yr_pct", "return_5yr_pct")


def coerce_metrics(perf: DataFrame, metrics: Sequence[str] = PERFORMANCE_METRICS) -> DataFrame:
    """Make the metric text columns numeric where present; bad values become null."""
    present = [m for m in metrics if m in perf.columns]
    return perf.withColumns({m: parse_number(m) for m in present})


def flag_return_anomalies(perf: DataFrame, limit: float = 100.0, returns: Sequence[str] = RETURN_COLUMNS) -> DataFrame:
    """anomaly_flag = 1 when any present return is null or beyond ``limit`` in absolute value."""
    present = [c for c in returns if c in perf.columns]
    cond = F.lit(False)
    for c in present:
        cond = cond | F.col(c).isNull() | (F.abs(F.col(c)) > limit)
    return perf.withColumn("anomaly_flag", cond.cast("int"))


def flag_expense_ratio(perf: DataFrame, low: float = 0.1, high: float = 2.5, column: str = "expense_ratio_pct") -> DataFrame:
    """expense_flag = 0 inside [low, high], 1 otherwise (null included); 0 if the column is absent."""
    if column not in perf.columns:
        return perf.withColumn("expense_flag", F.lit(0))
    flag = F.when(F.col(column).between(low, high), 0).otherwise(1)
    return perf.withColumn("expense_flag", flag.cast("int"))


def clean_scheme_performance(scheme_performance: DataFrame) -> DataFrame:
    """Typed stored metrics plus anomaly and expense flags; every input row kept."""
    return flag_expense_ratio(flag_return_anomalies(coerce_metrics(scheme_performance)))


# ---------------------------------------------------------------- generic parsing


def parse_month(df: DataFrame, column: str = "month") -> DataFrame:
    """Turn exact ``yyyy-MM`` text into the first day of that month.

    Any non-null value that is not a real month fails the job, so no partial
    output is ever produced.
    """
    if column not in df.columns:
        return df
    raw = F.col(column)
    parsed = F.when(raw.rlike(r"^\d{4}-\d{2}$"), F.try_to_date(F.concat(raw, F.lit("-01")), "yyyy-MM-dd"))
    bad = raw.isNotNull() & parsed.isNull()
    guard = F.when(bad, F.raise_error(F.concat(F.lit("month is not yyyy-MM: "), raw))).otherwise(F.lit(True))
    return df.filter(guard).withColumn(column, parsed)


def date_like_columns(df: DataFrame, fragments: Sequence[str] = ("date", "dt")) -> list[str]:
    return [c for c in df.columns if any(f in c.lower() for f in fragments)]


def parse_date_columns(
    df: DataFrame,
    formats: Sequence[str] = ("yyyy-MM-dd",),
    fragments: Sequence[str] = ("date", "dt"),
) -> DataFrame:
    """Convert each column whose name contains a fragment into a date, all or nothing.

    One aggregate counts, per candidate column, the non-null values that parse in
    none of ``formats``; only columns with no failure are converted. This is the
    one eager step: the decision changes the output schema.
    """
    candidates = [c for c in date_like_columns(df, fragments) if dict(df.dtypes)[c] in ("string", "timestamp", "timestamp_ntz", "date")]
    if not candidates:
        return df

    def parsed(c: str) -> Column:
        if dict(df.dtypes)[c] != "string":
            return F.to_date(F.col(c))
        t = F.trim(F.col(c))
        pattern = ISO_DATE_PATTERN if tuple(formats) == ("yyyy-MM-dd",) else None
        options = [F.try_to_date(t, f) for f in formats]
        value = F.coalesce(*options) if len(options) > 1 else options[0]
        return F.when(t.rlike(pattern), value) if pattern else value

    failures = df.agg(*[F.count_if(F.col(c).isNotNull() & parsed(c).isNull()).alias(c) for c in candidates]).first()
    convert = {c: parsed(c) for c in candidates if failures[c] == 0}
    return df.withColumns(convert) if convert else df


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Independent statements of what the cleaning queries return, over the landed
# tables registered as views under their own names. Tests compare them with the
# Spark jobs.

VALID_NAV_CTE = f"""valid_nav AS (
  SELECT * FROM (
    SELECT amfi_code, {sql_iso_date('date')} AS date, {sql_number('nav')} AS nav, line_no FROM nav_history)
  WHERE amfi_code IS NOT NULL AND date IS NOT NULL AND nav > 0)"""

DEDUPED_NAV_CTE = f"""{VALID_NAV_CTE},
deduped_nav AS (
  SELECT amfi_code, date, nav, line_no FROM (
    SELECT *, row_number() OVER (PARTITION BY amfi_code, date ORDER BY line_no) AS _rn FROM valid_nav)
  WHERE _rn = 1)"""

CLEAN_NAV_CTE = f"""{DEDUPED_NAV_CTE},
clean_nav AS (
  SELECT amfi_code, CAST(unnest(generate_series(date, COALESCE(_next - 1, date), INTERVAL 1 DAY)) AS DATE) AS date, nav
  FROM (SELECT *, lead(date) OVER (PARTITION BY amfi_code ORDER BY date) AS _next FROM deduped_nav))"""

VALIDATE_NAV_SQL = f"WITH {VALID_NAV_CTE} SELECT * FROM valid_nav"
DEDUPE_NAV_SQL = f"WITH {DEDUPED_NAV_CTE} SELECT * FROM deduped_nav"
CLEAN_NAV_SQL = f"WITH {CLEAN_NAV_CTE} SELECT * FROM clean_nav"

CLASSIFIED_TX_CTE = f"""classified_tx AS (
  SELECT *,
    CASE WHEN _date IS NULL THEN 'bad_date'
         WHEN _type IS NOT DISTINCT FROM 'Unknown' THEN 'unknown_type'
         WHEN _amount IS NULL OR _amount <= 0 THEN 'bad_amount'
         WHEN _code IS NULL THEN 'bad_code' END AS reason
  FROM (
    SELECT *,
      {sql_iso_date('transaction_date')} AS _date,
      {sql_label('transaction_type', TRANSACTION_TYPE_RULES, UNKNOWN_LABEL, None)} AS _type,
      {sql_label('kyc_status', KYC_RULES, UNKNOWN_LABEL, UNKNOWN_LABEL)} AS _kyc,
      {sql_number('amount_inr')} AS _amount,
      {sql_fund_code('amfi_code')} AS _code
    FROM investor_transactions))"""

CLEAN_TX_CTE = f"""{CLASSIFIED_TX_CTE},
clean_tx AS (
  SELECT investor_id, _code AS amfi_code, _date AS transaction_date, _type AS transaction_type,
         _amount AS amount_inr, _kyc AS kyc_status, state, city, city_tier, age_group, gender,
         annual_income_lakh, payment_mode
  FROM classified_tx WHERE reason IS NULL)"""

CLEAN_TRANSACTIONS_SQL = f"WITH {CLEAN_TX_CTE} SELECT * FROM clean_tx"

TRANSACTION_QUARANTINE_SQL = f"""WITH {CLASSIFIED_TX_CTE}
SELECT investor_id, amfi_code, transaction_date, transaction_type, amount_inr, kyc_status, state, city,
       city_tier, age_group, gender, annual_income_lakh, payment_mode,
       CAST(landed_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS landed_at, reason
FROM classified_tx WHERE reason IS NOT NULL"""

LABEL_MAPPING_AUDIT_SQL = f"""
SELECT 'transaction_type' AS column_name, transaction_type AS raw_value,
       {sql_label('transaction_type', TRANSACTION_TYPE_RULES, UNKNOWN_LABEL, None)} AS label, count(*) AS rows
FROM investor_transactions GROUP BY transaction_type
UNION ALL
SELECT 'kyc_status', kyc_status, {sql_label('kyc_status', KYC_RULES, UNKNOWN_LABEL, UNKNOWN_LABEL)}, count(*)
FROM investor_transactions GROUP BY kyc_status"""

_METRICS_SQL = ",\n    ".join(f"{sql_number(m)} AS {m}" for m in PERFORMANCE_METRICS)

CLEAN_PERF_CTE = f"""clean_perf AS (
  SELECT amfi_code, scheme_name, fund_house, category, plan,
    return_1yr_pct, return_3yr_pct, return_5yr_pct, benchmark_3yr_pct, alpha, beta, sharpe_ratio,
    sortino_ratio, std_dev_ann_pct, max_drawdown_pct, expense_ratio_pct, aum_crore, morningstar_rating, risk_grade,
    CAST(return_1yr_pct IS NULL OR abs(return_1yr_pct) > 100 OR return_3yr_pct IS NULL OR abs(return_3yr_pct) > 100
         OR return_5yr_pct IS NULL OR abs(return_5yr_pct) > 100 AS INTEGER) AS anomaly_flag,
    CASE WHEN expense_ratio_pct BETWEEN 0.1 AND 2.5 THEN 0 ELSE 1 END AS expense_flag
  FROM (SELECT * REPLACE ({_METRICS_SQL}) FROM scheme_performance))"""

CLEAN_SCHEME_PERFORMANCE_SQL = f"WITH {CLEAN_PERF_CTE} SELECT * FROM clean_perf"

PARSE_MONTH_SQL = """
SELECT CAST(strptime(month || '-01', '%Y-%m-%d') AS DATE) AS month, sip_inflow, sip_accounts_crore,
       new_registrations_lakh, discontinued_lakh, sip_aum_crore
FROM monthly_sip_inflows"""
