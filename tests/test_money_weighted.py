"""Money-weighted returns equal a plain bisection."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from navpulse.operators import cleaning, holdings
from navpulse.plans import jobs


def bisected(flows, value):
    """Rate at which (days before the end, amount) grow to ``value``."""
    low, high = -1.0, 1.0
    while sum(a * (1 + high) ** (d / 365) for d, a in flows) < value:
        high = 2 * high + 1
    for _ in range(300):
        middle = (low + high) / 2
        low, high = (middle, high) if sum(a * (1 + middle) ** (d / 365) for d, a in flows) < value else (low, middle)
    return high


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_returns_equal_bisection(spark, data_root, scale):
    raw = os.path.join(data_root, scale)
    prices = defaultdict(dict)
    deduped = cleaning.dedupe_nav(cleaning.validate_nav(spark.read.parquet(f"{raw}/nav_history.parquet")))
    for r in deduped.collect():
        prices[r.amfi_code][r.date] = r.nav
    days = {code: sorted(p) for code, p in prices.items()}
    flows, units = defaultdict(list), defaultdict(float)
    for r in cleaning.clean_transactions(spark.read.parquet(f"{raw}/investor_transactions.parquet")).where("transaction_type = 'SIP'").collect():
        known = days.get(r.amfi_code)
        if known and known[0] <= r.transaction_date <= known[-1]:
            key = (r.investor_id, r.amfi_code)
            flows[key].append(((known[-1] - r.transaction_date).days, r.amount_inr))
            units[key] += r.amount_inr / prices[r.amfi_code][max(d for d in known if d <= r.transaction_date)]
    got = {(r.investor_id, r.amfi_code): r for r in jobs.sip_money_weighted_returns(spark, raw).collect()}
    assert set(got) == set(flows) and len(flows) > 50
    for key, paid in flows.items():
        value = units[key] * prices[key[1]][days[key[1]][-1]]
        assert got[key].instalments == len(paid)
        assert got[key].invested == pytest.approx(sum(a for _, a in paid)) and got[key].value == pytest.approx(value)
        if max(paid)[0] < 365:
            assert got[key].annual_return is None
        else:
            assert got[key].annual_return == pytest.approx(bisected(paid, value), abs=1.1e-6)


@pytest.mark.parametrize(
    "flows, value",
    [
        ([(730, 1000.0)], 1210.0),
        ([(3650, 1.0), (1, 1e6)], 1e6 + 5),
        ([(3650, 1e6), (0, 1.0)], 1.5),
        ([(365, 100.0), (0, 100.0)], 100.001),
        ([(400, 10.0), (300, 10.0)], 5e6),
    ],
)
def test_extreme_cash_flows(spark, flows, value):
    frame = spark.createDataFrame([([(d / 365, a) for d, a in flows], value)], "flows array<struct<years double, amount double>>, value double")
    rate = frame.select(holdings.yearly_return(F.col("flows"), F.col("value"))).first()[0]
    assert rate == pytest.approx(bisected(flows, value), rel=1e-9, abs=1e-9)
