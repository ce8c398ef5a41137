"""Operators that deal funds out to blocks give the same for one block and for many."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from navpulse.operators import timeseries as ts
from navpulse.operators.correlation import return_correlation


def test_correlation_in_one_block_and_in_many(spark):
    draw = random.Random(3)
    rows = [(f"F{fund}", dt.date(2024, 1, 1) + dt.timedelta(days=day), 0.1 if fund == 4 else draw.gauss(0, 0.01)) for fund in range(9) for day in range(40) if draw.random() < 0.8]
    returns = spark.createDataFrame(rows, "amfi_code string, date date, daily_return double")
    funds = returns.select("amfi_code")
    whole, blocked = ({(r.fund_a, r.fund_b): (r.correlation, r.common_days) for r in return_correlation(returns, funds, block_funds=n).collect()} for n in (100, 2))
    assert len(whole) == 81 and set(whole) == set(blocked)
    for (a, b), (correlation, days) in whole.items():
        assert blocked[a, b] == (pytest.approx(correlation), days) and blocked[b, a] == (pytest.approx(correlation), days)
        assert (correlation is None) == ("F4" in (a, b))
    assert return_correlation(returns, funds.limit(0)).count() == 0


def test_price_blocks_hold_every_price(spark):
    rows = [(f"F{fund:02}", dt.date(2024, 1, day), float(fund * day)) for fund in range(10) for day in range(1, 5) if fund != day]
    blocks = ts.nav_blocks(spark.createDataFrame(rows, "amfi_code string, date date, nav double"), block_funds=3)
    assert blocks.select("block").distinct().count() == 4
    assert sorted((code, r.date, nav) for r in blocks.collect() for code, nav in r.prices.items()) == sorted(rows)
    twice = spark.createDataFrame(rows + rows[:1], "amfi_code string, date date, nav double")
    with pytest.raises(Exception, match="DUPLICATED_MAP_KEY"):
        ts.nav_blocks(twice).collect()
