"""What trading has earned: the gain of each sale and the yearly return of each investor."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kabuledger.config import CloseLookup, Period
from kabuledger.functions.timecols import day, local_date
from kabuledger.operators.income import traded_pairs
from kabuledger.operators.splits import split_events, valid_ratio
from kabuledger.operators.valuation import positions
from kabuledger.plans.joins import lookup_join

#: A sale that leaves or exceeds no more than this many shares is a sale of all of them.
WHOLE_POSITION = 0.001

#: Yearly growth or decline (logarithms) between which a change of sign is looked for; fine where returns usually lie.
GROWTH = np.concatenate([np.arange(1, 100) * 0.02, np.geomspace(2, 700, 60)])


def _after_trade(state: Column, trade: Column) -> Column:
    """Shares (on the basis of the start), their cost and the sales so far, after one more trade."""
    shares, cost = state["shares"] * trade["factor"], state["cost"]
    over = trade["quantity"] - shares
    sold = F.when(over > WHOLE_POSITION + 1e-9, None).when(over >= -WHOLE_POSITION - 1e-9, cost).otherwise(cost * trade["quantity"] / shares)
    rest = F.when(over >= -WHOLE_POSITION - 1e-9, 0.0)
    sale = F.struct(trade["trade_id"].alias("trade_id"), trade["date"].alias("sold_on"), trade["amount"].alias("proceeds"), sold.alias("cost"))
    bought = F.struct((state["shares"] + trade["quantity"] / trade["factor"]).alias("shares"), (cost + trade["amount"]).alias("cost"), state["sales"].alias("sales"))
    return F.when(trade["buys"], bought).otherwise(F.struct(
        F.coalesce(rest, state["shares"] - trade["quantity"] / trade["factor"]).alias("shares"),
        F.coalesce(rest, cost - sold).alias("cost"), F.array_append(state["sales"], sale).alias("sales")))


def realized_gains(trades: DataFrame, holdings: DataFrame, splits: DataFrame, since: str) -> DataFrame:
    """Every sale after the date ``since`` with its gain over the average cost of the shares sold.

    A portfolio's accounts count together. Its position in ``holdings`` is what it had on ``since``; splits from that
    day on change the number of shares and leave their cost. A sale of more than there is has no cost or gain and
    empties the position, as does a sale of all. Without a usable starting position no sale of the
    security has a cost. The order of trades matters, so those of one investor in one security are
    gathered in an array and folded.
    """
    valid = split_events(splits).where(valid_ratio("ratio") & (F.to_date("ex_local") >= day(since)))
    events = valid.groupBy("code").agg(F.collect_list(F.struct(F.to_date("ex_local").alias("date"), "ratio")).alias("events"))
    later = trades.withColumn("date", local_date("traded_at")).where(F.col("date") > day(since)).select(
        "portfolio_id", "code", "traded_at", "trade_id", "date", (F.col("side") == "buy").alias("buys"), "quantity", "price", "fee")
    priced = lookup_join(later, events, ["code"], "left", salt_by=["portfolio_id"])
    so_far = F.aggregate(F.filter("events", lambda e: e["date"] <= F.col("date")), F.lit(1.0), lambda product, e: product * e["ratio"])
    fee = F.coalesce("fee", F.lit(0))
    trade = F.struct(
        "traded_at", "trade_id", "date", "buys", F.col("quantity").cast("double").alias("quantity"), F.coalesce(so_far, F.lit(1.0)).alias("factor"),
        (F.col("quantity") * F.col("price") + F.when(F.col("buys"), fee).otherwise(-fee)).cast("double").alias("amount"))
    pairs = priced.groupBy("portfolio_id", "code").agg(F.array_sort(F.collect_list(trade)).alias("trades"), F.bool_or(~F.col("buys")).alias("sells"))
    start = positions(holdings).select("portfolio_id", "code", "quantity", "base_value", F.lit(True).alias("held"))
    begun = pairs.where("sells").join(start, ["portfolio_id", "code"], "left")
    first = lambda column: F.when(F.col("held"), F.col(column).cast("double")).otherwise(0.0)
    sales = F.array().cast("array<struct<trade_id: bigint, sold_on: date, proceeds: double, cost: double>>")
    state = F.struct(first("quantity").alias("shares"), first("base_value").alias("cost"), sales.alias("sales"))
    folded = begun.select("portfolio_id", "code", (F.col("held").isNull() | (F.col("quantity") >= 0) & (F.col("base_value") >= 0)).alias("known"),
                          F.aggregate("trades", state, _after_trade)["sales"].alias("sales"))
    cost = F.when(F.col("known"), F.col("cost"))
    return folded.select("portfolio_id", "code", "known", F.inline("sales")).select(
        "trade_id", "portfolio_id", "code", "sold_on", "proceeds", cost.alias("cost"), (F.col("proceeds") - cost).alias("gain"))


def yearly_rates(days: Sequence[np.ndarray], flows: Sequence[np.ndarray]) -> np.ndarray:
    """Of each row, the yearly return in percent at which its flows are worth nothing together.

    Of several such returns the one nearest zero counts; without any the result is NaN. All rows are searched
    side by side: for the first change of sign on either side of zero, then by halving.
    """
    found = np.full(len(days), np.nan)
    owner, flat = np.repeat(np.arange(len(days)), [len(d) for d in days]), np.concatenate([*flows, []])
    owner, years, flat = owner[flat != 0], np.concatenate([*days, []])[flat != 0] / 365, flat[flat != 0]
    rows, starts, place = np.unique(owner, return_index=True, return_inverse=True)
    if not len(rows):
        return found

    def signs(growth: np.ndarray) -> np.ndarray:
        powers = -growth[place] * years
        powers -= np.maximum.reduceat(powers, starts)[place]  # the sign stays, and nothing overflows
        return np.sign(np.add.reduceat(np.exp(powers) * flat, starts))

    for side in (-1, 1):
        low, high, at_low = np.zeros(len(rows)), np.full(len(rows), np.nan), signs(np.zeros(len(rows)))
        for growth in GROWTH:
            at_growth, searched = signs(np.full(len(rows), side * growth)), np.isnan(high)
            crossed = searched & (at_low * at_growth <= 0)
            high[crossed] = growth
            low[searched & ~crossed], at_low[searched & ~crossed] = growth, at_growth[searched & ~crossed]
        for _ in range(60):
            middle = (low + high) / 2
            beyond = at_low * signs(side * np.nan_to_num(middle)) <= 0
            low, high = np.where(beyond, low, middle), np.where(beyond, middle, high)
        rate = 100 * np.expm1(side * high)
        found[rows] = np.where(np.abs(rate) < np.nan_to_num(np.abs(found[rows]), nan=np.inf), rate, found[rows])
    return found


@F.pandas_udf(T.DoubleType())
def _rate(days: pd.Series, flows: pd.Series) -> pd.Series:
    return pd.Series(yearly_rates(days, flows))


def money_weighted_return(valuation: DataFrame, trades: DataFrame, splits: DataFrame, marks: DataFrame,
                          period: Period = Period(), lookup: CloseLookup = CloseLookup()) -> DataFrame:
    """The yearly return of each portfolio on the money its owner put in, weighted by when it was.

    ``marks`` are those of the valuation. Covers what can be valued and, if held at the start, has a base value then. Flows are summed by day, so a
    portfolio has no more of them than the period has days. ``rate_pct`` is null if no rate fits.
    """
    since = lambda date: F.date_diff(date, day(period.start[:10]))
    flow = lambda at, amount: F.struct(at.cast("int").alias("day"), amount.cast("double").alias("amount"))
    bought = F.coalesce(F.sum(F.when(F.col("bought") > 0, -F.col("paid"))).cast("double"), F.lit(0.0)).alias("purchases")
    pairs = traded_pairs(valuation, trades, splits, marks, period, lookup, bought,
                         F.collect_list(flow(since(F.col("date")), F.col("paid"))).alias("flows"))
    pairs = pairs.where(F.col("fit") & (F.col("status").isNull() | F.col("base_value").isNotNull()))
    base = F.coalesce(F.col("base_value").cast("double"), F.lit(0.0))
    ends = F.array(flow(F.lit(0), -base), flow(since(day(lookup.target[:10])), F.col("left_value")))
    flows = pairs.select("portfolio_id", (base + F.coalesce("purchases", F.lit(0.0))).alias("put_in"), F.concat(F.coalesce("flows", F.array()), ends).alias("flows"))
    daily = flows.select("portfolio_id", "put_in", F.posexplode("flows").alias("n", "flow")).groupBy("portfolio_id", "flow.day").agg(
        F.sum("flow.amount").alias("amount"), F.sum(F.when(F.col("n") == 0, F.col("put_in"))).alias("put_in"))
    gathered = daily.groupBy("portfolio_id").agg(F.sum("put_in").alias("invested"), F.array_sort(F.collect_list(F.struct("day", "amount"))).alias("flows"))
    return gathered.select("portfolio_id", "invested", _rate("flows.day", "flows.amount").alias("rate_pct"))
