"""What investors hold, worked out from the ledger and the price history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navpulse.operators.cleaning import fill_calendar
from navpulse.operators.reports import money_sum


def investor_portfolio_value(transactions: DataFrame, nav: DataFrame) -> DataFrame:
    """Units, money put in, present value and gain of each investor's holding of each fund.

    ``transactions`` is the cleaned ledger and ``nav`` has one price per fund and
    date. A transaction is priced at the fund's latest price on or before its date;
    purchases add units and redemptions take them away, other types move none.
    Transactions before the fund's first price, or of a fund without prices, count
    as unpriced; where all are, the amounts are null.

    Prices are filled to every calendar day, so the ledger meets them by equality
    of fund and day, which also spreads a dominant fund over many tasks.
    """
    latest = nav.groupBy("amfi_code").agg(F.max("date").alias("last_date"), F.max_by("nav", "date").alias("last_nav"))
    daily = fill_calendar(nav).select("amfi_code", F.col("date").alias("price_date"), F.col("nav").alias("price"))
    kind = F.col("transaction_type")
    direction = F.when(kind.isin("SIP", "Lumpsum"), 1).when(kind == "Redemption", -1).otherwise(0)
    moves = (
        transactions.where(kind.isNotNull())
        .select("investor_id", "amfi_code", "transaction_date", (F.col("amount_inr") * direction).alias("amount"))
        .join(latest, "amfi_code", "left")
        .withColumn("price_date", F.least("transaction_date", "last_date"))
        .join(daily, ["amfi_code", "price_date"], "left")
    )
    held = moves.groupBy("investor_id", "amfi_code").agg(
        F.count("*").alias("transactions"),
        F.count_if(F.col("price").isNull()).alias("unpriced"),
        F.sum(F.col("amount") / F.col("price")).alias("units"),
        F.sum(F.when(F.col("price").isNotNull(), F.col("amount"))).alias("invested"),
        F.max("last_nav").alias("last_nav"),
    )
    value = F.col("units") * F.col("last_nav")
    return held.select(
        "investor_id",
        "amfi_code",
        "transactions",
        "unpriced",
        "units",
        F.round("invested", 2).alias("net_invested"),
        F.round(value, 2).alias("value"),
        F.round(value - F.col("invested"), 2).alias("gain"),
    )


DAYS_PER_YEAR = 365
_NEWTON_STEPS = 100


def yearly_return(flows: Column, value: Column) -> Column:
    """The one rate at which payments, held to the end, would be worth ``value``.

    ``flows`` is an array of structs ``years`` (before the end) and ``amount``; the earliest payment
    comes first and lies before the end. With y the logarithm of the yearly growth, the
    logarithm of the payments' worth is a convex, rising function of y. The growth that the
    earliest payment alone would need is too high, and from there Newton's steps fall steadily to the solution.
    """
    goal, first = F.log(value), flows[0]

    def step(y: Column, _: Column) -> Column:
        grown = F.transform(flows, lambda flow: F.struct(flow.years.alias("years"), (flow.amount * F.exp(flow.years * y.at)).alias("worth")))
        sums = F.aggregate(
            grown,
            F.struct(F.lit(0.0).alias("worth"), F.lit(0.0).alias("slope")),
            lambda total, flow: F.struct((total.worth + flow.worth).alias("worth"), (total.slope + flow.worth * flow.years).alias("slope")),
            lambda total: (F.log(total.worth) - goal) * total.worth / total.slope,
        )
        moved = F.transform(F.array(sums), lambda down: F.struct((y.at - down).alias("at"), (F.abs(down) < 1e-13).alias("done")))[0]
        return F.when(y.done, y).otherwise(moved)

    start = F.struct(((goal - F.log(first.amount)) / first.years).alias("at"), F.lit(False).alias("done"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(_NEWTON_STEPS)), start, step, lambda y: F.expm1(y.at))


def sip_money_weighted_returns(transactions: DataFrame, nav: DataFrame) -> DataFrame:
    """Yearly return of each investor's SIP instalments in a fund, each counted from the day it was paid.

    ``transactions`` is the cleaned ledger and ``nav`` has one price per fund and
    date. Instalments buy units at the latest price on or before their date, and all units
    are held to the fund's last price date. Instalments outside the fund's price history are left out.
    Investors whose first instalment is less than a year old get no rate. Instalments of
    one day are added up first, so an investor's list is no longer than the fund's history.
    """
    last = nav.groupBy("amfi_code").agg(F.max("date").alias("end"), F.max_by("nav", "date").alias("last_nav"))
    prices = fill_calendar(nav).select("amfi_code", F.col("date").alias("transaction_date"), F.col("nav").alias("price"))
    paid = transactions.where("transaction_type = 'SIP'").groupBy("investor_id", "amfi_code", "transaction_date").agg(F.count("*").alias("n"), money_sum("amount_inr").alias("amount"))
    priced = paid.join(prices, ["amfi_code", "transaction_date"]).join(last, "amfi_code")
    flow = F.struct((F.datediff("end", "transaction_date") / DAYS_PER_YEAR).alias("years"), "amount")
    held = priced.groupBy("investor_id", "amfi_code").agg(
        F.sum("n").alias("instalments"),
        money_sum("amount").alias("invested"),
        F.sum(F.col("amount") / F.col("price")).alias("units"),
        F.max("last_nav").alias("last_nav"),
        F.sort_array(F.collect_list(flow), asc=False).alias("flows"),
    )
    value = held.withColumn("value", F.col("units") * F.col("last_nav"))
    rate = F.when(F.col("flows")[0].years >= 1, F.round(yearly_return(F.col("flows"), F.col("value")), 6))
    return value.select("investor_id", "amfi_code", "instalments", "invested", "value", rate.alias("annual_return"))
