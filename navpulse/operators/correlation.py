"""Correlation of daily returns between any number of funds."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

BLOCK_FUNDS = 128


def return_correlation(returns: DataFrame, funds: DataFrame, code: str = "amfi_code", block_funds: int = BLOCK_FUNDS) -> DataFrame:
    """Pearson correlation of daily returns for every ordered pair of the chosen funds.

    ``funds`` is a one-column table of chosen codes. Funds are dealt out to blocks, every block
    meets every other, and a pair's moments come from products of the two blocks'
    matrices of returns by day. So a task holds two blocks, however many funds there
    are, and single returns are never joined. Each pair uses the dates where both have a return.
    """

    def moments(left: pa.Table, right: pa.Table) -> pa.Table:
        """Correlation and common days of every fund of one block with every fund of another."""
        days = np.unique(np.concatenate([t.column("date").to_numpy() for t in (left, right)])) if len(left) and len(right) else np.zeros(0)
        codes, known, values = [], [], []
        for table in (left, right):
            names, fund = np.unique(table.column("code").to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
            matrix, there = np.zeros((len(names), len(days))), np.zeros((len(names), len(days)))
            if len(days):
                day, returns = np.searchsorted(days, table.column("date").to_numpy()), table.column("daily_return").to_numpy()
                there[fund, day] = 1
                # Less a return of the same fund: correlation stays the same, and constant returns become exact zeros.
                first = returns[np.unique(fund, return_index=True)[1]]
                matrix[fund, day] = returns - first[fund]
            codes.append(names)
            known.append(there)
            values.append(matrix)
        (a, b), (in_a, in_b) = values, known
        n = in_a @ in_b.T
        with np.errstate(divide="ignore", invalid="ignore"):
            sum_a, sum_b = a @ in_b.T, in_a @ b.T
            spread_a, spread_b = (a * a) @ in_b.T - sum_a**2 / n, in_a @ (b * b).T - sum_b**2 / n
            correlation = (a @ b.T - sum_a * sum_b / n) / np.sqrt(spread_a * spread_b)
        # What rounding leaves of a constant series' spread is far below that of its squares.
        varies = (n >= 2) & (spread_a > 1e-12 * ((a * a) @ in_b.T)) & (spread_b > 1e-12 * (in_a @ (b * b).T))
        one, other = np.meshgrid(np.arange(len(codes[0])), np.arange(len(codes[1])), indexing="ij")
        return pa.table(
            {
                "fund_a": pa.array(codes[0][one.ravel()].tolist(), pa.string()),
                "fund_b": pa.array(codes[1][other.ravel()].tolist(), pa.string()),
                "correlation": pa.array(np.clip(correlation, -1, 1).ravel(), mask=~varies.ravel()),
                "common_days": pa.array(n.ravel().astype(np.int64)),
            }
        )

    chosen = returns.join(funds.select(F.col(funds.columns[0]).alias(code)).distinct(), code, "left_semi").filter(F.col("daily_return").isNotNull())
    blocks = max(1, math.ceil(chosen.select(code).distinct().count() / block_funds))
    own, others = F.pmod(F.xxhash64(code), F.lit(blocks)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    def side(mine: str, theirs: str) -> GroupedData:
        values = [F.col(c).alias(name) for c, name in ((code, "code"), ("date", "date"), ("daily_return", "daily_return"))]
        return chosen.select(*values, own.alias(mine), others.alias(theirs)).groupBy("a", "b")

    left, right = side("a", "b"), side("b", "a")
    return left.cogroup(right).applyInArrow(moments, "fund_a string, fund_b string, correlation double, common_days bigint")
