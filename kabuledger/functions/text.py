"""Report text rendering as column expressions.

The reports are read by people in a spreadsheet, so numbers are rendered
exactly: decimals round half-even once, at output, and ratios print in the
C ``%g`` style (six significant digits, no trailing zeros).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kabuledger.config import MISSING, UNKNOWN_NAME

# Strips trailing zeros of a %g mantissa, and the point when nothing is left.
_TRAILING_ZEROS = r"(\.\d*?[1-9])0+(?=e|$)|\.0+(?=e|$)"


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def _below_ties(x: Column) -> Column:
    """``x``, moved slightly down where its seventh digit is a last 5 that C rounds down and Java up.

    C looks at the binary value, which is seldom exactly half-way: it is compared with the
    seven-digit decimal in whole numbers. True ties go to the even digit. Only ratios from 1/1024 to
    9999 can be told apart this way; they include all valid ones.
    """
    shown = F.format_string("%.6e", x)
    shift = 52 - F.floor(F.log2(x))
    power = F.when(x.between(1 / 1024, 9999), F.pow(F.lit(2.0), shift)).otherwise(1.0)
    binary = F.when(x.between(1 / 1024, 9999), x * power).cast("bigint").cast("decimal(19,0)")
    written = shown.cast("double").try_cast("decimal(16,12)") * power.cast("bigint").cast("decimal(19,0)")
    even = F.regexp_extract(shown, r"(\d)5e", 1).isin("0", "2", "4", "6", "8")
    tie = shown.rlike("5e") & (shown.cast("double") == x)
    return F.when(tie & ((binary < written) | ((binary == written) & even)), x * (1 - 1e-10)).otherwise(x)


def g_format(x: Column | str) -> Column:
    """A double in C ``%g`` form: ``2.0`` gives ``2``, ``1.60382e-07`` stays in exponent form."""
    x = _c(x)
    body = F.regexp_replace(F.format_string("%g", _below_ties(x)), _TRAILING_ZEROS, "$1")
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(x), F.lit("nan"))
        .when(x == float("inf"), F.lit("inf"))
        .when(x == float("-inf"), F.lit("-inf"))
        .otherwise(body)
    )


def split_label(ex_local: Column | str, ratio: Column | str) -> Column:
    """``yyyy/MM 1:R`` label of one split event; the day is dropped."""
    return F.concat(F.date_format(_c(ex_local), "yyyy/MM"), F.lit(" 1:"), g_format(ratio))


def fixed(x: Column | str, places: int) -> Column:
    """Decimal ``x`` rounded half-even to ``places`` and written with exactly that many digits."""
    return F.bround(_c(x), places).cast(f"decimal(38,{places})").cast("string")


def close_text(close: Column | str) -> Column:
    """One decimal place, or ``N/A`` when the close is missing or zero."""
    close = _c(close)
    return F.when(close.isNull() | (close == 0), F.lit(MISSING)).otherwise(fixed(close, 1))


def quantity_text(q: Column | str) -> Column:
    """A share count: bare when whole (``7``), else two decimals (``3.50``)."""
    q = _c(q)
    return (
        F.when(q.isNull(), F.lit(MISSING))
        .when(q == F.floor(q), F.floor(q).cast("decimal(38,0)").cast("string"))
        .otherwise(fixed(q, 2))
    )


def or_missing(text: Column) -> Column:
    return F.coalesce(text, F.lit(MISSING))


def resolve_name(code: Column | str, long_name: Column | str, short_name: Column | str) -> Column:
    """Long name, else short name (null or empty falls through), else ``不明(code)``."""
    ln, sn = _c(long_name), _c(short_name)
    return F.coalesce(
        F.nullif(ln, F.lit("")), F.nullif(sn, F.lit("")),
        F.concat(F.lit(UNKNOWN_NAME + "("), _c(code), F.lit(")")),
    )


def clean_code(code: Column | str) -> Column:
    """A hand-typed code with surrounding white space removed and letters upper-cased."""
    return F.upper(strip_all_space(code))


def strip_all_space(x: Column | str) -> Column:
    """Trim ASCII and Unicode white space, full-width spaces included."""
    return F.regexp_replace(_c(x), r"^[\s　]+|[\s　]+$", "")
