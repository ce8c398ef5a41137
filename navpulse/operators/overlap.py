"""Funds whose holdings overlap most, found without comparing every pair.

The overlap of two funds is the sum, over holdings that both have, of the smaller
weight. A few neighbours per holding first show how much overlap a fund's best
partners have at least. Any better partner must then share something beyond
what the fund's most common holdings could add up to, so those are not looked up.
Lookups are made between blocks of funds, which keep only each fund's best partners.
"""

from __future__ import annotations

import decimal
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from navpulse.functions.numbering import reliable_checkpoint

DECIMALS = 4
_STEP = 10.0**-DECIMALS
_GROUP = 1000  # funds of one holding that are lined up together
_FRONT = 256  # funds of a holding, by code, that are tried where many partners tie
BLOCK_FUNDS = 2000  # funds on each side of a task's comparison


def _holdings(portfolio_holdings: DataFrame) -> DataFrame:
    """Weight of each equity holding of each fund, with the number of funds that have it."""
    equity = portfolio_holdings.where("asset_type = 'Equity' AND weight > 0 AND NOT isnan(weight)")
    single = equity.groupBy(F.col("fund_id").alias("fund"), F.col("holding_name").alias("holding")).agg(F.max("weight").alias("weight"))
    return single.join(single.groupBy("holding").agg(F.count("*").alias("funds")), "holding")


def _least_overlap(held: DataFrame, k: int) -> DataFrame:
    """For each fund an overlap that ``k`` partners reach at least; none if fewer partners were met.

    Funds are lined up by weight within each holding, in groups of bounded size, and
    meet the next few on both sides. What such a pair is seen to share is only part of its overlap.
    """
    line = Window.partitionBy("holding", F.pmod(F.xxhash64("fund"), F.ceil(F.col("funds") / _GROUP))).orderBy("weight", "fund")
    near = [F.struct(move("fund", n).over(line).alias("other"), move("weight", n).over(line).alias("theirs")) for n in range(1, k + 1) for move in (F.lag, F.lead)]
    met = held.select("fund", "weight", F.array(*near).alias("near")).select("fund", "weight", F.inline("near")).where("other IS NOT NULL")
    pairs = met.groupBy("fund", "other").agg(F.sum(F.least("weight", "theirs")).alias("seen"))
    best = Window.partitionBy("fund").orderBy(F.desc("seen"))
    return pairs.withColumn("place", F.row_number().over(best)).where(F.col("place") == k).select("fund", F.col("seen").alias("reached"))


def _lookups(held: DataFrame, k: int) -> DataFrame:
    """Holdings through which each fund looks for partners, and the weight these must have there.

    Partners that miss all lookups share less than ``reached``: the fund's most common
    holdings are left out as long as they add up to less, and the next one is looked up only for weights that could make up the rest.
    """
    common_first = Window.partitionBy("fund").orderBy(F.desc("funds"), "holding").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spending = held.withColumn("before", F.sum("weight").over(common_first) - F.col("weight"))
    known = spending.join(_least_overlap(held, k), "fund", "left").withColumn("left", F.coalesce("reached", F.lit(0.0)) - _STEP - F.col("before"))
    wanted = known.where("left <= weight").withColumn("least", F.greatest("left", F.lit(0.0)))
    # Partners of such a fund that share only its most common holding may tie in great number.
    return wanted.withColumn("alone", (F.col("before") == 0) & (F.col("least") > 0))


def _tied_partners(held: DataFrame, alone: DataFrame, k: int) -> DataFrame:
    """The first ``k`` partners, by code, of funds for which a single common holding decides.

    Partners with at least the fund's own weight tie there, so if the holding's first funds by
    code include ``k`` of them, no other partner that shares this holding alone can come before them.
    """
    by_code = Window.partitionBy("holding").orderBy("fund")
    front = held.withColumn("place", F.row_number().over(by_code)).where(F.col("place") <= _FRONT)
    front = front.select("holding", F.col("fund").alias("other"), F.round("weight", DECIMALS).alias("theirs"))
    tied = alone.join(front, "holding").where((F.col("theirs") >= F.round("weight", DECIMALS)) & (F.col("other") != F.col("fund")))
    place = F.row_number().over(Window.partitionBy("fund").orderBy("other"))
    first = tied.select("fund", "other", place.alias("place")).where(F.col("place") <= k)
    return first.withColumn("n", F.count("*").over(Window.partitionBy("fund"))).where(F.col("n") == k).select("fund", "other")


def _coded(names: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The different names in order, and for each row the place of its name among them."""
    found = pa.concat_arrays(names.chunks).dictionary_encode()
    distinct = np.array(found.dictionary.to_pylist(), dtype=object)
    order = np.argsort(distinct)
    return distinct[order], np.argsort(order)[found.indices.to_numpy()]


def _rounded(total: np.ndarray) -> np.ndarray:
    """``total`` rounded half up as it is printed, like Spark's ``round``."""
    scaled = total / _STEP
    out = np.floor(scaled + 0.5) / 10**DECIMALS
    unsure = np.abs(scaled - np.floor(scaled) - 0.5) < 0.01
    values, at = np.unique(total[unsure], return_inverse=True)
    places = decimal.Decimal(1).scaleb(-DECIMALS)
    out[unsure] = np.array([float(decimal.Decimal(repr(v)).quantize(places, decimal.ROUND_HALF_UP)) for v in values.tolist()])[at]
    return out


def _best_of_block(k: int):
    """For two blocks of funds: the ``k`` best partners in the second that each fund of the first finds by its lookups."""

    def best(left: pa.Table, right: pa.Table) -> pa.Table:
        none = pa.table({"fund": pa.array([], pa.string()), "other": pa.array([], pa.string()), "overlap": pa.array([], pa.float64())})
        if not len(left) or not len(right):
            return none
        (funds, fund), (others, other) = _coded(left["fund"]), _coded(right["fund"])
        least, own, theirs = (c.to_numpy() for c in (left["least"], left["weight"], right["weight"]))
        # In order of names, so that both sides of a pair add up the same weights in the same order.
        names, holding = _coded(pa.chunked_array(left["holding"].chunks + right["holding"].chunks))
        rows = [np.split(np.argsort(h, kind="stable"), np.cumsum(np.bincount(h, minlength=len(names)))[:-1]) for h in (holding[: len(left)], holding[len(left) :])]
        common = [(a, b) for a, b in zip(*rows, strict=True) if len(a) and len(b)]

        met = np.zeros((len(funds), len(others)), bool)
        for a, b in common:
            a = a[~np.isnan(least[a])]
            met[np.ix_(fund[a], other[b])] |= theirs[b] >= least[a][:, None]
        _, same, self_ = np.intersect1d(funds, others, return_indices=True)
        met[same, self_] = False
        asks, answers = met.any(axis=1), met.any(axis=0)
        if not asks.any():
            return none
        met = met[asks][:, answers]
        total, row, column = np.zeros(met.shape), np.cumsum(asks) - 1, np.cumsum(answers) - 1
        for a, b in common:
            a, b = a[asks[fund[a]]], b[answers[other[b]]]
            total[np.ix_(row[fund[a]], column[other[b]])] += np.minimum(own[a][:, None], theirs[b])

        overlap = np.where(met, _rounded(total), -1.0)
        last = np.partition(overlap, -min(k, overlap.shape[1]), axis=1)[:, [-min(k, overlap.shape[1])]]
        above, level = overlap > last, overlap == last
        taken = met & (above | (level & (np.cumsum(level, axis=1) <= k - above.sum(axis=1, keepdims=True))))
        i, j = np.nonzero(taken)
        return pa.table({"fund": pa.array(funds[asks][i], pa.string()), "other": pa.array(others[answers][j], pa.string()), "overlap": overlap[i, j]})

    return best


def _candidates(held: DataFrame, k: int) -> DataFrame:
    """Pairs of funds among which every fund's ``k`` best partners are.

    Funds are dealt out to blocks and every block meets every other, so a task holds two
    blocks, however many funds share a holding. Pairs that a task rejects never leave it.
    """
    wanted = reliable_checkpoint(_lookups(held, k))
    tied = reliable_checkpoint(_tied_partners(held, wanted.where("alone"), k))
    settled = tied.select("fund").distinct().withColumn("settled", F.lit(True))
    open_lookups = wanted.join(settled, "fund", "left").where("settled IS NULL OR NOT alone").select("fund", "holding", "least")
    asking = held.join(open_lookups, ["fund", "holding"], "left")
    blocks = max(1, math.ceil(held.select("fund").distinct().count() / BLOCK_FUNDS))
    own, all_blocks = F.pmod(F.xxhash64("fund"), F.lit(blocks)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    def side(rows: DataFrame, columns: tuple[str, ...], mine: str, theirs: str) -> GroupedData:
        dealt = rows.select(*[F.col(c).alias(c) for c in columns], own.alias(mine), all_blocks.alias(theirs))
        # A task for each pair of blocks: by their size alone many pairs would be put into one.
        return dealt.repartition(blocks * blocks, "a", "b").groupBy("a", "b")

    left = side(asking, ("fund", "holding", "weight", "least"), "a", "b")
    right = side(held, ("fund", "holding", "weight"), "b", "a")
    found = left.cogroup(right).applyInArrow(_best_of_block(k), "fund string, other string, overlap double")
    place = F.row_number().over(Window.partitionBy("fund").orderBy(F.desc("overlap"), "other"))
    best = found.withColumn("place", place).where(F.col("place") <= k)
    return best.select("fund", "other").unionByName(tied).distinct()


def portfolio_overlap(portfolio_holdings: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` other funds whose equity holdings overlap most with each fund's own.

    Holdings are the same if their names are; copies of a row count once, and rows without a
    positive weight not at all. Overlaps are rounded to four decimals; equal ones are
    ranked by fund code. Funds that share nothing are never paired. Columns: fund_id,
    rank, other_fund, overlap, common_holdings.
    """
    held = reliable_checkpoint(_holdings(portfolio_holdings))
    # In order of names, so that both sides of a pair add up the same weights in the same order.
    lists = held.groupBy("fund").agg(F.sort_array(F.collect_list(F.struct("holding", "weight"))).alias("held"))
    theirs = lists.select(F.col("fund").alias("other"), F.map_from_entries("held").alias("theirs"))
    pairs = _candidates(held, k).join(lists, "fund").join(theirs, "other")
    shared = F.filter("held", lambda own: F.map_contains_key("theirs", own.holding))
    total = F.aggregate(shared, F.lit(0.0), lambda so_far, own: so_far + F.least(own.weight, F.try_element_at("theirs", own.holding)))
    overlaps = pairs.select("fund", "other", F.round(total, DECIMALS).alias("overlap"), F.size(shared).cast("long").alias("common_holdings"))
    best = Window.partitionBy("fund").orderBy(F.desc("overlap"), "other")
    ranked = overlaps.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select(F.col("fund").alias("fund_id"), "rank", F.col("other").alias("other_fund"), "overlap", "common_holdings")


PORTFOLIO_OVERLAP_SQL = """
WITH held AS (
    SELECT fund_id, holding_name, max(weight) AS weight FROM portfolio_holdings
    WHERE asset_type = 'Equity' AND weight > 0 AND NOT isnan(weight) GROUP BY ALL
), pairs AS (
    SELECT a.fund_id, b.fund_id AS other_fund, round(sum(least(a.weight, b.weight)), 4) AS overlap, count(*) AS common_holdings
    FROM held a JOIN held b ON a.holding_name = b.holding_name AND a.fund_id <> b.fund_id GROUP BY ALL
)
SELECT fund_id, CAST(row_number() OVER (PARTITION BY fund_id ORDER BY overlap DESC, other_fund) AS INT) AS rank, other_fund, overlap, common_holdings
FROM pairs QUALIFY rank <= 5
"""
