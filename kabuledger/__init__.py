"""kabuledger: equity portfolio analytics on Spark DataFrames.

The library answers the questions a buy-and-hold investor in Japanese
equities asks of market data, for whole markets and many portfolios at
once: which stock splits happened, what a security closed at on or near a
date, what a held portfolio is worth today had nothing been sold, how the
fundamentals grade, which dividend and shareholder-benefit names qualify,
and how sector exposure and weekly value move.

Every operator is a function from DataFrames to a DataFrame built from
built-in Spark SQL expressions, so Catalyst prunes columns, pushes filters
into the Parquet scans and plans the shuffles.
"""

__all__ = ["config"]
