"""Dividends and trades of small made-up portfolios, with hand-written expected values."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from builders import bar, holding, security, split, table, tokyo

from kabuledger.operators import gains as G
from kabuledger.operators import valuation as V

SINCE, TODAY = "2014-12-31", "2026-06-19"


def dividend(code, record_on, pay_on, amount, announced="2026-01-01 00:00:00"):
    day = lambda text: None if text is None else date.fromisoformat(text)
    return {"code": code, "record_on": day(record_on), "pay_on": day(pay_on), "amount": None if amount is None else Decimal(str(amount)), "announced_at": tokyo(announced)}


def trade(n, pid, code, side, when, quantity, price, fee=0, tax=None):
    number = lambda x: None if x is None else Decimal(str(x))
    return {"trade_id": n, "portfolio_id": pid, "account": None, "code": code, "side": side, "traded_at": tokyo(when),
            "quantity": number(quantity), "price": number(price), "fee": number(fee), "tax": number(tax)}


@pytest.fixture
def market(spark):
    holdings = [holding(1, "A", 10, 1000), holding(1, "B", 5, 500), holding(2, "B", None, 500), holding(3, "Z", 1, 1)]
    splits = [split("A", "2020-01-01 00:00:00", 2.0), split("A", "2020-01-01 00:00:00", 2.0), split("B", "2021-01-01 00:00:00", 1e-7)]
    prices = [bar("A", "2026-06-19", 100), bar("B", "2026-06-19", 10), bar("C", "2026-06-19", 7)]
    return {"holdings": table(spark, "holdings", holdings), "splits": table(spark, "splits", splits), "prices": table(spark, "prices", prices),
            "securities": table(spark, "securities", [security(c) for c in "ABC"])}


def test_gain_of_each_sale_over_average_cost(spark, market):
    at = lambda n, code, side, when, quantity, price, **more: trade(n, 1, code, side, f"{when} 10:00:00", quantity, price, **more)
    trades = [
        at(1, "A", "buy", "2019-06-03", 10, 199, fee=10), at(2, "A", "sell", "2019-06-04", 5, 200, fee=1, tax=50),  # 20 shares cost 3000
        at(3, "A", "sell", "2020-01-01", 15, 100, fee=None),  # after the split: 30 shares cost 2250
        at(4, "A", "sell", "2021-01-04", 14.9995, 100), at(5, "A", "sell", "2021-01-05", 1, 100),
        at(6, "A", "buy", "2021-01-06", 1, 70), at(7, "A", "sell", "2021-01-07", 1, 80),
        trade(8, 2, "B", "sell", "2021-01-04 10:00:00", 1, 10), trade(9, 4, "C", "sell", "2021-01-04 10:00:00", 1, 10), at(10, "A", "sell", "2014-12-31", 1, 1)]
    got = {r.trade_id: (r.portfolio_id, r.code, r.sold_on, r.proceeds, r.cost, r.gain) for r in G.realized_gains(
        table(spark, "trades", trades), market["holdings"], market["splits"], SINCE).collect()}
    assert got == {
        2: (1, "A", date(2019, 6, 4), 999.0, 750.0, 249.0), 3: (1, "A", date(2020, 1, 1), 1500.0, 1125.0, 375.0),
        4: (1, "A", date(2021, 1, 4), 1499.95, 1125.0, pytest.approx(374.95)), 5: (1, "A", date(2021, 1, 5), 100.0, None, None),
        7: (1, "A", date(2021, 1, 7), 80.0, 70.0, 10.0), 8: (2, "B", date(2021, 1, 4), 10.0, None, None), 9: (4, "C", date(2021, 1, 4), 10.0, None, None)}


@pytest.mark.parametrize("flows, rate", [
    ([(0, -100), (730, 121)], 10), ([(0, -100), (365, 50)], -50), ([(0, -100), (365, 100)], 0), ([(4186, -100), (4187, 110)], 100 * (1.1**365 - 1)),
    ([(0, -100), (365, 230), (730, -132)], 10),  # 10 and 20 fit
    ([(0, -100), (365, 100), (730, -66)], None), ([(0, 100), (365, 5)], None), ([(0, -5), (10, 0)], None), ([], None)])
def test_yearly_rate(flows, rate):
    days, amounts = np.array(flows, float).reshape(-1, 2).T
    beside = (np.array([0.0, 365.0]), np.array([-4.0, 5.0]))
    got = G.yearly_rates([beside[0], days, beside[0]], [beside[1], amounts, beside[1]])
    assert got == pytest.approx([25, np.nan if rate is None else rate, 25], abs=1e-9, rel=1e-9, nan_ok=True)


def test_return_on_the_money_put_in(spark, market):
    trades = [trade(1, 1, "A", "buy", "2019-06-03 10:00:00", 5, 150, fee=1), trade(2, 4, "C", "buy", "2025-06-19 10:00:00", 10, 3, fee=4, tax=1),
              trade(3, 5, "B", "buy", "2025-06-19 10:00:00", 10, 3), trade(5, 6, "A", "sell", "2026-06-18 10:00:00", 0, 3), trade(4, 4, "C", "sell", "2025-06-19 12:00:00", 0.5, 10, fee=None)]
    valuation = V.hold_valuation(market["holdings"], market["splits"], market["prices"])
    got = {r.portfolio_id: r for r in G.money_weighted_return(
        valuation, table(spark, "trades", trades), market["splits"], V.code_marks(market["splits"], market["prices"])).collect()}
    assert got.keys() == {1, 4, 6} and got[6].rate_pct is None and got[1].invested == 1751.0 and got[4].invested == 35.0
    assert got[4].rate_pct == pytest.approx(100 * (66.5 / 30 - 1))  # -35 and +5 on one day, 9.5 shares at 7 a year later
    years = lambda d: (d - date(2014, 12, 31)).days / 365
    worth = -1000 - 751 * (1 + got[1].rate_pct / 100) ** -years(date(2019, 6, 3)) + 3000 * (1 + got[1].rate_pct / 100) ** -years(date(2026, 6, 19))
    assert worth == pytest.approx(0, abs=1e-6)
