"""Small tables built in the tests, with the declared schemas of the landed tables."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from decimal import Decimal

from kabuledger.sources.tables import SCHEMAS

JST = timezone(timedelta(hours=9))


def tokyo(text: str) -> datetime:
    """An instant given as Tokyo wall-clock text."""
    return datetime.fromisoformat(text).replace(tzinfo=JST)


def table(spark, name: str, rows: list[dict]):
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def security(code: str, long_name=None, short_name=None, sector="銀行業"):
    return {"code": code, "long_name": long_name, "short_name": short_name, "sector": sector,
            "market": "Prime", "listed_on": datetime(2000, 1, 1).date()}


def bar(code: str, day: str, close, received="2026-07-01 00:00:00", volume=100):
    c = None if close is None else Decimal(str(close))
    return {"code": code, "ts": tokyo(day + " 00:00:00"), "open": c, "high": c, "low": c, "close": c,
            "volume": volume, "received_at": tokyo(received)}


def split(code: str, when: str, ratio, received="2026-07-01 00:00:00"):
    return {"code": code, "ex_ts": tokyo(when), "ratio": ratio, "received_at": tokyo(received)}


def holding(pid: int, code: str, quantity, base_value, name="n", account="特定"):
    q = None if quantity is None else Decimal(str(quantity))
    b = None if base_value is None else Decimal(str(base_value))
    return {"portfolio_id": pid, "account": account, "code": code, "name": name, "quantity": q, "base_value": b}
