"""Landed texts become numbers and dates by cheap casts that accept just the written forms."""

import datetime as dt

from navpulse.functions.parsing import parse_iso_date, parse_number


def test_only_plain_decimals_are_numbers(spark):
    # Texts made up for the test.
    right = {"12": 12.0, " +1.5\t": 1.5, "-.5": -0.5, "3.": 3.0, "1e3": 1000.0, "2E-2": 0.02}
    wrong = ["", ".", "e5", "1e", "--1", "1,000", "5%", "NaN", "Infinity", "1d", "2f", "0x1p3", "1 2", "1e999", "١", "1\u0085", None]
    texts = spark.createDataFrame([(t,) for t in [*right, *wrong]], "text string")
    assert {r.text: r.value for r in texts.select("text", parse_number("text").alias("value")).collect()} == right | dict.fromkeys(wrong)


def test_only_full_iso_days_are_dates(spark):
    # Texts made up for the test.
    right = {"2024-02-29": dt.date(2024, 2, 29), " 1999-12-31\n": dt.date(1999, 12, 31)}
    wrong = ["", "2023-02-29", "2024-13-01", "2024-00-10", "2024-1-1", "2024-01", "2024", "2024-01-01T", "2024-01-01 10:00", "01-01-2024", "2024-01-01\u0085", "TBD", None]
    texts = spark.createDataFrame([(t,) for t in [*right, *wrong]], "text string")
    dates = texts.select("text", parse_iso_date("text").alias("day"))
    assert {r.text: r.day for r in dates.collect()} == right | dict.fromkeys(wrong)
    # A formatter per row takes three times as long as the cast.
    assert "timestamp" not in dates._jdf.queryExecution().optimizedPlan().toString()
