"""Column helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Space and the control characters from tab to carriage return separate words.
BLANKS = " \t\n\x0b\f\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"


def with_values(df: DataFrame, **values: Column) -> DataFrame:
    """Add columns that are computed once per row, however often later steps use them.

    A one-row generator keeps the optimiser from copying an expensive expression
    into each place, or each array element, that refers to it.
    """
    packed = F.explode(F.array(F.struct(*[value.alias(name) for name, value in values.items()])))
    return df.select("*", packed.alias("__once")).select(*[f"`{c}`" for c in df.columns], "__once.*")


def words_of(text: Column) -> Column:
    """The text's words in order; no words for null and blank text."""
    trimmed = F.btrim(text, F.lit(BLANKS))
    return F.when(F.coalesce(trimmed, F.lit("")) != "", F.split(trimmed, BLANK_RUN)).otherwise(F.array().cast("array<string>"))
