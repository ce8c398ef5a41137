"""The appended price store equals a clean run over all rows, whatever the batches."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from navpulse.operators import cleaning
from navpulse.sources import versions
from navpulse.streaming.price_log import PriceLog, merge_parts, nav_store_append, price_appender

LANDED = "amfi_code string, date string, nav string, line_no long"


def rows_of(df):
    return sorted(tuple(r) for r in df.select("amfi_code", "date", "nav").collect())


def made_up_prices(seed, funds=4, days=60):
    """Invented prices with gaps, corrections on other lines, repeated and unusable rows."""
    draw, rows = random.Random(seed), []
    for fund in range(funds):
        for day in range(days):
            for _ in range(draw.choice([0, 0, 1, 1, 1, 2])):
                date = dt.date(2024, 1, 1) + dt.timedelta(day + 40 * (fund == 2))
                rows.append((f"F{fund}", str(date), str(draw.choice([10, 11.5, 0, "n/a", 12, 13]))))
    numbered = [(*row, line) for line, row in enumerate(draw.sample(rows, len(rows)))]
    return numbered + draw.sample(numbered, 20) + [(None, "2024-01-01", "5", 9999), ("F1", "2024-02-30", "5", 9998)]


@pytest.mark.parametrize("seed", [1, 2])
def test_any_batching_gives_the_clean_history(spark, tmp_path, seed):
    rows, store = made_up_prices(seed), str(tmp_path / "store")
    draw = random.Random(seed)
    if seed == 1:  # as a daily feed would bring them
        rows.sort(key=lambda r: r[1])
    else:
        draw.shuffle(rows)
    handle, at = price_appender(store, merge_after=3), 0
    for batch in range(4):
        size = len(rows) - at if batch == 3 else draw.choice([3, 60, 100])
        frame = spark.createDataFrame(rows[at : at + size], LANDED)
        for _ in range(1 + (batch == 1)):  # the second one is replayed after a stop
            handle(frame, batch)
        at += size
        assert rows_of(PriceLog(spark, store).days()) == rows_of(cleaning.clean_nav(spark.createDataFrame(rows[:at], LANDED)))


def test_new_days_leave_history_alone(spark, tmp_path):
    store = str(tmp_path / "store")
    handle = price_appender(store)
    handle(spark.createDataFrame([("A", "2024-01-01", "10", 1), ("A", "2024-01-05", "11", 2), ("B", "2024-01-01", "7", 3)], LANDED), 0)
    handle(spark.createDataFrame([("A", "2024-01-08", "12", 4)], LANDED), 1)
    part = versions.current(spark, store)[-1].folder
    assert rows_of(spark.read.parquet(f"{part}/days")) == [("A", dt.date(2024, 1, 6), 11.0), ("A", dt.date(2024, 1, 7), 11.0), ("A", dt.date(2024, 1, 8), 12.0)]
    assert spark.read.parquet(f"{part}/corrections").isEmpty()
    # An earlier line for a stored day changes that day and those filled from it.
    handle(spark.createDataFrame([("A", "2024-01-05", "99", 0)], LANDED), 2)
    part = versions.current(spark, store)[-1].folder
    assert [r[2] for r in rows_of(spark.read.parquet(f"{part}/corrections"))] == [99.0] * 3
    before = rows_of(PriceLog(spark, store).days())
    assert merge_parts(spark, store) and len(versions.current(spark, store)) == 1
    assert rows_of(PriceLog(spark, store).days()) == before


def test_stream_goes_on_with_new_files(spark, tmp_path):
    landing, store = str(tmp_path / "landing"), str(tmp_path / "store")
    rows = made_up_prices(5)
    for part in (rows[:50], rows[50:]):
        spark.createDataFrame(part, LANDED).repartition(2, F.col("line_no")).write.mode("append").parquet(landing)
        days = nav_store_append(spark, landing, "*.parquet", store, max_files_per_trigger=1)
    assert rows_of(days) == rows_of(cleaning.clean_nav(spark.createDataFrame(rows, LANDED)))
    batches = versions.published(spark, store).count()
    assert rows_of(nav_store_append(spark, landing, "*.parquet", store)) == rows_of(days)
    assert versions.published(spark, store).count() == batches
