"""Default parameters of the reports.

Every operator takes these as arguments; the values here are the defaults
the reports were specified with.
"""

from __future__ import annotations

from dataclasses import dataclass

# The exchange's wall clock. Daily bars and split ex-dates are dated by it.
MARKET_ZONE = "Asia/Tokyo"

# Split-history period of the buy-and-hold study, both ends inclusive,
# midnight wall-clock times in MARKET_ZONE.
PERIOD_START = "2014-12-31 00:00:00"
PERIOD_END = "2026-06-19 00:00:00"

# Target date of the closing price, and the range of bar dates the price
# lookup reads (start inclusive, end exclusive), and the tolerance in days.
TARGET = "2026-06-19 00:00:00"
PRICE_SCAN_START = "2026-06-15"
PRICE_SCAN_END = "2026-06-21"
WINDOW_DAYS = 5

# Split ratios outside [RATIO_LO, RATIO_HI] (or NaN) are treated as vendor
# glitches and flagged for review instead of being applied.
RATIO_LO = 0.001
RATIO_HI = 1000.0

# Vendor symbol suffix of the exchange.
SYMBOL_SUFFIX = ".T"

# Dividend-yield outlier bands in percent: check, suspect, exclude.
YIELD_BANDS = (8.0, 15.0, 30.0)

# Report sentinels: no splits, fetch failed, unknown name prefix, missing value.
NO_SPLITS = "なし"
FETCH_FAILED = "取得失敗"
UNKNOWN_NAME = "不明"
MISSING = "N/A"

# Report headers of the split report, the valuation sheet and the holdings list.
SPLIT_REPORT_HEADERS = ("証券コード", "銘柄名", "株式分割履歴", "2026年6月19日終値")
VALUATION_HEADERS = (
    "証券コード", "銘柄名", "2014年数量", "2014年評価額", "株式分割履歴",
    "2026年数量", "2026年評価額", "損益", "損益率(%)", "備考",
)

# Weekly report: first and last Friday of the trend, the report week, and the
# earlier Friday that sector drift is measured from.
TREND_FIRST_WEEK = "2026-01-02"
TREND_LAST_WEEK = "2026-06-19"
REPORT_WEEK = "2026-06-19"
DRAWDOWN_FIRST_WEEK = "2024-06-07"
DRIFT_FROM_WEEK = "2026-06-12"


@dataclass(frozen=True)
class Period:
    """A closed interval of market wall-clock times."""

    start: str = PERIOD_START
    end: str = PERIOD_END


@dataclass(frozen=True)
class CloseLookup:
    """Where and how far the nearest-close lookup searches."""

    target: str = TARGET
    scan_start: str = PRICE_SCAN_START
    scan_end: str = PRICE_SCAN_END
    window_days: int = WINDOW_DAYS
