"""Portfolio overlap equals a comparison of all pairs, which it does not make."""

import random

import duckdb
import pandas as pd
import pytest

from navpulse.operators import overlap

COLUMNS = "fund_id string, holding_name string, weight double, asset_type string"


def compare(spark, rows):
    frame = pd.DataFrame(rows, columns=["fund_id", "holding_name", "weight", "asset_type"])
    con = duckdb.connect()
    con.register("portfolio_holdings", frame)
    want = sorted(con.execute(overlap.PORTFOLIO_OVERLAP_SQL).fetchall())
    got = sorted(tuple(r) for r in overlap.portfolio_overlap(spark.createDataFrame(rows, COLUMNS)).collect())
    assert [(*r[:3], round(r[3], 4), r[4]) for r in got] == [(*r[:3], round(r[3], 4), r[4]) for r in want]


@pytest.mark.parametrize("seed", range(4))
def test_equals_all_pairs(spark, seed):
    draw, rows = random.Random(seed), []
    for fund in range(150):
        names = draw.sample(range(30 if seed % 2 else 400), 8) + ([] if seed < 2 else ["everywhere"])
        rows += [(f"{fund:04}", f"c{name}", round(draw.choice([1.0, 2.5, draw.uniform(0.01, 9)]), 4), "Equity") for name in names]
    rows += rows[:9] + [("0001", "cash", 50.0, "Cash"), ("0002", "cash", 50.0, "Cash"), ("0003", "c1", 0.0, "Equity"), ("9999", "only here", 5.0, "Equity")]
    compare(spark, rows)


@pytest.mark.parametrize("same_weight", [True, False])
def test_a_holding_of_all_funds_does_not_pair_them_all(spark, same_weight):
    draw, n = random.Random(1), 1500
    rows = [(f"{fund:05}", "everywhere", 7.0 if same_weight else round(draw.uniform(1, 9), 4), "Equity") for fund in range(n)]
    rows += [(f"{fund:05}", f"c{fund // 2 if fund % 3 else -fund}", 3.0, "Equity") for fund in range(n)]
    compare(spark, rows)
    held = overlap.reliable_checkpoint(overlap._holdings(spark.createDataFrame(rows, COLUMNS)))
    assert overlap._candidates(held, 5).count() < 40 * n


def test_funds_that_share_many_holdings_keep_only_their_best_partners(spark, monkeypatch):
    monkeypatch.setattr(overlap, "BLOCK_FUNDS", 90)
    draw, n = random.Random(5), 400
    rows = [(f"{fund:05}", f"c{name}", draw.choice([1.0, 2.00005, draw.uniform(0.5, 9)]), "Equity") for fund in range(n) for name in draw.sample(range(25), 8)]
    compare(spark, rows)
    held = overlap.reliable_checkpoint(overlap._holdings(spark.createDataFrame(rows, COLUMNS)))
    assert overlap._candidates(held, 5).count() <= 10 * n
