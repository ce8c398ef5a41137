"""Column expressions that turn landed text into typed values.

Every rule here is a pure ``Column -> Column`` function built from Spark's
built-in expressions, so it runs inside whole-stage codegen and can be used in
``select``, ``filter`` or ``withColumns`` on any DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal: optional sign, digits with an optional point (or a leading
# point), optional exponent. NaN, Infinity, thousands separators and percent
# signs do not match.
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"

# Texts without these characters that cast to a double are just those of NUMBER_PATTERN, and are found sooner.
NOT_IN_NUMBERS = r"[^0-9eE+.-]"

# ISO calendar date text.
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"

# Ordered substring rules for transaction types: the first match wins.
TRANSACTION_TYPE_RULES: tuple[tuple[str, str], ...] = (
    ("sip", "SIP"),
    ("lump", "Lumpsum"),
    ("one time", "Lumpsum"),
    ("onet", "Lumpsum"),
    ("red", "Redemption"),
)

# Ordered substring rules for KYC statuses: the first match wins.
KYC_RULES: tuple[tuple[str, str], ...] = (
    ("verify", "Verified"),
    ("verified", "Verified"),
    ("pend", "Pending"),
    ("rej", "Rejected"),
    ("failed", "Rejected"),
)

UNKNOWN_LABEL = "Unknown"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Characters removed from both ends of landed text.
WHITESPACE = " \t\n\r\f\v"


def strip(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def parse_number(c: Column | str) -> Column:
    """The finite decimal written in ``c`` (after trimming), else null."""
    t = strip(c)
    value = F.when(~t.rlike(NOT_IN_NUMBERS), t.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def parse_iso_date(c: Column | str) -> Column:
    """The date written as ``yyyy-MM-dd`` (after trimming), null if it names no real day."""
    t = strip(c)
    return F.when(t.rlike(ISO_DATE_PATTERN), t.try_cast("date"))


def parse_date(c: Column | str, fmt: str) -> Column:
    """Date in a fixed pattern, null when the text does not parse."""
    return F.try_to_date(strip(c), fmt)


def label_by_rules(
    c: Column | str,
    rules: Sequence[tuple[str, str]],
    default: str = UNKNOWN_LABEL,
    null_label: str | None = None,
) -> Column:
    """Map raw text to a label by the first rule whose fragment occurs in it.

    The text is trimmed and lower-cased first. Null input gives ``null_label``.
    """
    t = F.lower(strip(c))
    expr = None
    for fragment, label in rules:
        cond = t.contains(fragment)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    expr = expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)
    return F.when(_col(c).isNull(), F.lit(null_label).cast("string")).otherwise(expr)


def transaction_type_label(c: Column | str, rules=TRANSACTION_TYPE_RULES) -> Column:
    """SIP, Lumpsum, Redemption or Unknown; a null type stays null."""
    return label_by_rules(c, rules, UNKNOWN_LABEL, None)


def kyc_label(c: Column | str, rules=KYC_RULES) -> Column:
    """Verified, Pending, Rejected or Unknown; null is Unknown."""
    return label_by_rules(c, rules, UNKNOWN_LABEL, UNKNOWN_LABEL)


def normalize_fund_code(c: Column | str) -> Column:
    """The integer part of a numeric fund code as digits ('100001.0' -> '100001').

    The digits come from the text, so codes of any length stay exact. Null when
    the code is missing or not a number.
    """
    t = strip(c)
    whole = F.regexp_extract(t, r"^[+-]?(\d*)", 1)
    exponent = F.coalesce(F.regexp_extract(t, r"[eE]([+-]?\d+)$", 1).try_cast("int"), F.lit(0))
    length = F.greatest(F.length(whole) + exponent, F.lit(0))
    # Padding also cuts what is longer. Each part is used once, as every use would be worked out again.
    shifted = F.rpad(F.concat(whole, F.regexp_extract(t, r"\.(\d*)", 1)), length, F.lit("0"))
    sign = F.when(t.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    signed = F.regexp_replace(F.regexp_replace(F.concat(sign, F.lit("0"), shifted), r"^(-?)0+(?=\d)", "$1"), "^-0$", "0")
    return F.when(t.rlike(r"^[1-9]\d*$"), t).when(parse_number(c).isNotNull(), signed)


def round_half_up(c: Column | str, scale: int) -> Column:
    """Round half away from zero, done on a decimal so printed ties round as written."""
    return F.round(_col(c).cast("decimal(38,12)"), scale).cast("double")


def round_half_even(c: Column | str, scale: int) -> Column:
    """Banker's rounding on a decimal."""
    return F.bround(_col(c).cast("decimal(38,12)"), scale).cast("double")


# ---------------------------------------------------------------- the same rules in DuckDB SQL
# Used by reference SQL that states what a query returns, so tests can compare
# the Spark jobs with an independent engine over the same landed tables.


def sql_strip(expr: str) -> str:
    return f"trim({expr}, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))"


def sql_number(expr: str) -> str:
    t = sql_strip(expr)
    pattern = NUMBER_PATTERN[1:-1]
    return f"(CASE WHEN regexp_full_match({t}, '{pattern}') AND isfinite(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END)"


def sql_iso_date(expr: str) -> str:
    t = sql_strip(expr)
    return f"(CASE WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) END)"


def sql_label(expr: str, rules: Sequence[tuple[str, str]], default: str, null_label: str | None) -> str:
    t = f"lower({sql_strip(expr)})"
    whens = " ".join(f"WHEN contains({t}, '{frag}') THEN '{label}'" for frag, label in rules)
    null_sql = f"'{null_label}'" if null_label is not None else "NULL"
    return f"(CASE WHEN {expr} IS NULL THEN {null_sql} ELSE (CASE {whens} ELSE '{default}' END) END)"


def sql_fund_code(expr: str) -> str:
    t = sql_strip(expr)
    whole, part = f"regexp_extract({t}, '^[+-]?(\\d*)', 1)", f"regexp_extract({t}, '\\.(\\d*)', 1)"
    length = f"CAST(greatest(length({whole}) + coalesce(TRY_CAST(regexp_extract({t}, '[eE]([+-]?\\d+)$', 1) AS INT), 0), 0) AS INT)"
    digits = f"coalesce(nullif(ltrim(rpad({whole} || {part}, {length}, '0'), '0'), ''), '0')"
    sign = f"CASE WHEN starts_with({t}, '-') AND {digits} <> '0' THEN '-' ELSE '' END"
    return f"(CASE WHEN {sql_number(expr)} IS NOT NULL THEN {sign} || {digits} END)"
