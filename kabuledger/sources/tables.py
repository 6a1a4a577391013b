"""Declared schemas of the landed tables and readers for them.

Tables are read with an explicit schema rather than inferred, so a file
with a drifted column type fails loudly instead of changing results.
All ``*_ts`` / ``*_at`` columns are instants (``TimestampType``); market
wall-clock times are derived from them with ``functions.timecols``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)
SHARES = T.DecimalType(18, 6)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "securities": _schema(
        ("code", T.StringType()), ("long_name", T.StringType()),
        ("short_name", T.StringType()), ("sector", T.StringType()),
        ("market", T.StringType()), ("listed_on", T.DateType()),
        ("delisted_on", T.DateType()),
    ),
    "splits": _schema(
        ("code", T.StringType()), ("ex_ts", T.TimestampType()),
        ("ratio", T.DoubleType()), ("received_at", T.TimestampType()),
    ),
    "prices": _schema(
        ("code", T.StringType()), ("ts", T.TimestampType()),
        ("open", MONEY), ("high", MONEY), ("low", MONEY), ("close", MONEY),
        ("volume", T.LongType()), ("received_at", T.TimestampType()),
    ),
    "holdings": _schema(
        ("portfolio_id", T.LongType()), ("account", T.StringType()),
        ("code", T.StringType()), ("name", T.StringType()),
        ("quantity", SHARES), ("base_value", MONEY),
    ),
    "fundamentals": _schema(
        ("code", T.StringType()), ("fetched_at", T.TimestampType()),
        ("price", MONEY), ("dps", MONEY), ("market_cap", T.DecimalType(20, 0)),
        ("per", T.DoubleType()), ("pbr", T.DoubleType()), ("roe", T.DoubleType()),
        ("yield_pct", T.DoubleType()), ("equity_ratio", T.DoubleType()),
        ("operating_margin", T.DoubleType()), ("received_at", T.TimestampType()),
    ),
    "benefit_pages": _schema(
        ("page_id", T.LongType()), ("code", T.StringType()),
        ("fetched_at", T.TimestampType()), ("status", T.IntegerType()),
        ("html", T.StringType()),
    ),
    "sector_moves": _schema(
        ("sector", T.StringType()), ("week", T.DateType()),
        ("change_pct", T.DoubleType()),
    ),
    "watchlist": _schema(
        ("list_id", T.LongType()), ("ord", T.LongType()), ("code", T.StringType()),
    ),
    "fetch_errors": _schema(
        ("code", T.StringType()), ("stage", T.StringType()),
        ("message", T.StringType()), ("logged_at", T.TimestampType()),
    ),
    "remarks": _schema(
        ("code", T.StringType()), ("note", T.StringType()),
        ("noted_at", T.TimestampType()),
    ),
    "dividends": _schema(
        ("code", T.StringType()), ("record_on", T.DateType()), ("pay_on", T.DateType()),
        ("amount", T.DecimalType(18, 4)), ("announced_at", T.TimestampType()),
    ),
    "trades": _schema(
        ("trade_id", T.LongType()), ("portfolio_id", T.LongType()), ("account", T.StringType()),
        ("code", T.StringType()), ("side", T.StringType()), ("traded_at", T.TimestampType()),
        ("quantity", T.DecimalType(18, 6)), ("price", T.DecimalType(18, 4)),
        ("fee", T.DecimalType(18, 4)), ("tax", T.DecimalType(18, 4)),
    ),
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed Parquet table ``<root>/<name>.parquet`` with its schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy access to the landed tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
