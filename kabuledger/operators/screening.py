"""Dividend and shareholder-benefit screening.

Benefit fields are parsed from stored benefit pages with JVM-side regular
expressions; each security's current fundamentals give price, dividend and
yield. The screen flags outlier yields, decides ranking eligibility and a
publication category, and ranks the eligible securities.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kabuledger.config import YIELD_BANDS
from kabuledger.operators.fundamentals import dividend_yield, latest_fundamentals, yield_flag
from kabuledger.operators.reports import watchlist_universe

# One row of a page's table: its heading and its cell.
_ROW = r"(?s)<th[^>]*>\s*([^<]*?)\s*</th>\s*<td[^>]*>(.*?)</td>"
_SECTION = r"""id\s*=\s*["']yutai["']"""

#: Which cells of a benefit page are read: the field, the heading of its row, and how the cell is read.
BENEFIT_RULES = [("benefit_text", "優待内容", "text"), ("min_shares", "必要株数", "count")]

# Named HTML entities decoded in benefit text; the ampersand comes last, so that no text is decoded twice.
_ENTITIES = {
    "lt": "<", "gt": ">", "quot": '"', "apos": "'", "nbsp": " ", "yen": "¥", "copy": "©", "reg": "®", "trade": "™", "deg": "°",
    "times": "×", "middot": "·", "bull": "•", "hellip": "…", "ndash": "–", "mdash": "—", "lsquo": "‘", "rsquo": "’", "ldquo": "“",
    "rdquo": "”", "laquo": "«", "raquo": "»", "ensp": " ", "emsp": " ", "thinsp": " ", "amp": "&",
}


def _numbered(text: Column, pattern: str, base: int) -> Column:
    """Decode numeric entities; ``pattern`` captures the number. Numbers beyond Unicode stay as they are."""
    def decoded(done: Column, entity: Column) -> Column:
        number = F.conv(F.regexp_extract(entity, pattern, 1), base, 10).try_cast("bigint")
        letter = F.decode(F.unhex(F.lpad(F.hex(number), 8, "0")), "UTF-32")
        return F.when(number.between(1, 0xD7FF) | number.between(0xE000, 0x10FFFF), F.replace(done, entity, letter)).otherwise(done)

    return F.aggregate(F.array_distinct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0))), text, decoded)


def html_text(cell: Column) -> Column:
    """Visible text of an HTML fragment: ``<br>`` as a space, tags dropped, entities decoded, spaces collapsed."""
    t = F.regexp_replace(cell, r"(?i)<br\s*/?>", " ")
    t = F.regexp_replace(t, r"<[^>]*>", "")
    t = _numbered(_numbered(t, r"&#([0-9]{1,7});", 10), r"&#[xX]([0-9a-fA-F]{1,6});", 16)
    for name, ch in _ENTITIES.items():
        t = F.replace(t, F.lit(f"&{name};"), F.lit(ch))
    t = F.regexp_replace(t, r"[\s　]+", " ")
    return F.regexp_replace(t, r"^ | $", "")


def share_count(cell: Column) -> Column:
    """Integer in a minimum-holding cell such as ``1,000株以上`` or ``１００株以上``; null without digits."""
    t = F.translate(F.regexp_replace(cell, r"<[^>]*>", ""), "０１２３４５６７８９，", "0123456789,")
    t = F.regexp_replace(t, ",", "")
    digits = F.regexp_extract(t, r"(\d+)", 1)
    return F.when(digits != "", digits.try_cast("int"))


#: How a cell can be read.
READERS = {"text": html_text, "count": share_count, "present": lambda cell: cell.isNotNull()}


def extract_fields(pages: DataFrame, rules: Sequence[tuple[str, str, str]] | DataFrame = BENEFIT_RULES, keep: Sequence[str] = ("code", "fetched_at", "page_id")) -> DataFrame:
    """The columns ``keep`` of each page, ``has_section`` and one column per rule.

    ``rules`` are ``(field, heading, reader)`` as a list or a table, with a reader of ``READERS``. A page's table is parsed once into
    headings and cells, and every rule looks its heading up there; the first such row counts. Fields are null where the page lacks the
    benefit section or the row.
    """
    if isinstance(rules, DataFrame):
        rules = [(r["field"], r["heading"], r["reader"]) for r in rules.select("field", "heading", "reader").collect()]  # one row per output column
    if unknown := {reader for _, _, reader in rules} - READERS.keys():
        raise ValueError(f"unknown readers: {sorted(unknown)}")
    has_section = F.col("html").rlike(_SECTION)
    part = lambda group: F.when(has_section, F.regexp_extract_all("html", F.lit(_ROW), F.lit(group)))
    parsed = pages.select(*keep, has_section.alias("has_section"), F.arrays_zip(part(1).alias("heading"), part(2).alias("cell")).alias("_rows"))
    cell = lambda heading: F.try_element_at(F.filter("_rows", lambda row: row["heading"] == heading), F.lit(1))["cell"]
    return parsed.select(*keep, "has_section", *[READERS[reader](cell(heading)).alias(field) for field, heading, reader in rules])


def benefit_fields(pages: DataFrame, rules: Sequence[tuple[str, str, str]] | DataFrame = BENEFIT_RULES) -> DataFrame:
    """Fields of every page with status 200; ``has_benefit`` is null without a benefit section. Without a benefit the others are null."""
    found = extract_fields(pages.where(F.col("status") == 200), rules)
    has_benefit = F.when(F.col("has_section"), F.col("benefit_text").isNotNull())
    return found.select("code", "fetched_at", "page_id", has_benefit.alias("has_benefit"),
                        *[F.when(has_benefit, F.col(c)).alias(c) for c in found.columns[4:]])


def extract_benefits(benefit_pages: DataFrame, rules: Sequence[tuple[str, str, str]] | DataFrame = BENEFIT_RULES) -> DataFrame:
    """Benefit fields from each code's latest status-200 page.

    Pages are parsed where they are read, so only the few fields of a page are shuffled, not its HTML.
    """
    parsed = benefit_fields(benefit_pages, rules)
    latest = parsed.groupBy("code").agg(F.max(F.struct(*parsed.columns[1:])).alias("p"))
    return latest.select("code", *[F.col(f"p.{c}").alias(c) for c in parsed.columns[2:]])


def benefit_changes(benefit_pages: DataFrame, holdings: DataFrame, rules: Sequence[tuple[str, str, str]] | DataFrame = BENEFIT_RULES) -> DataFrame:
    """Each usable page beside the one before it of the same code: what became of the benefit, and how many portfolios hold the code.

    ``change`` is ``first``, ``same``, ``introduced``, ``abolished``, ``raised`` or ``lowered`` (the shares needed) or ``changed``. Pages
    without the benefit section say nothing and are passed over. Fields that ``rules`` add are returned and compared too.
    """
    usable = benefit_fields(benefit_pages, rules).where(F.col("has_benefit").isNotNull())
    fields = usable.columns[3:]
    before = F.lag(F.struct(*fields)).over(Window.partitionBy("code").orderBy("fetched_at", "page_id"))
    seen = usable.withColumn("before", before)
    now, then = F.col("min_shares"), F.col("before.min_shares")
    change = (
        F.when(F.col("before").isNull(), "first").when(F.struct(*fields).eqNullSafe(F.col("before")), "same")
        .when(F.col("has_benefit") & ~F.col("before.has_benefit"), "introduced").when(~F.col("has_benefit") & F.col("before.has_benefit"), "abolished")
        .when(now > then, "raised").when(now < then, "lowered").otherwise("changed"))
    holders = holdings.groupBy("code").agg(F.countDistinct("portfolio_id").alias("n_portfolios"))
    return seen.join(holders, "code", "left").select(
        "page_id", "code", "fetched_at", *fields, F.col("before.benefit_text").alias("prev_text"), then.alias("prev_min_shares"), change.alias("change"),
        F.coalesce("n_portfolios", F.lit(0)).alias("n_portfolios"))


def screen_rows(codes: DataFrame, fundamentals: DataFrame, benefit_pages: DataFrame,
                bands: tuple[float, float, float] = YIELD_BANDS) -> DataFrame:
    """Fundamentals, benefit fields, yield flag, eligibility and publication class per code."""
    cur = latest_fundamentals(fundamentals).select("code", "price", "dps", "per", "pbr", "market_cap")
    ben = extract_benefits(benefit_pages).select("code", "has_benefit", "benefit_text", "min_shares")
    j = codes.join(cur, "code", "left").join(ben, "code", "left")
    y = dividend_yield("dps", "price")
    j = j.withColumn("yield_pct", y).withColumn("yield_flag", yield_flag("yield_pct", bands))
    return with_eligibility(j)


def with_eligibility(df: DataFrame) -> DataFrame:
    """Adds ``dividend_ok``, ``benefit_ok``, ``overall_ok`` and ``publication``."""
    div_ok = F.coalesce((F.col("yield_pct") > 0) & (F.col("yield_pct") < 15), F.lit(False))
    ben_ok = F.coalesce(F.col("has_benefit") & F.col("min_shares").isNotNull(), F.lit(False))
    df = df.withColumn("dividend_ok", div_ok).withColumn("benefit_ok", ben_ok).withColumn("overall_ok", div_ok & ben_ok)
    pub = (
        F.when(F.col("yield_flag") == "exclude", "exclude")
        .when(F.col("yield_flag").isin("check", "suspect"), "review")
        .when(F.col("dividend_ok") | F.col("benefit_ok") | F.col("overall_ok"), "publish")
        .otherwise("omit")
    )
    return df.withColumn("publication", pub)


def dividend_report(securities: DataFrame, fundamentals: DataFrame, benefit_pages: DataFrame) -> DataFrame:
    """Market-wide dividend and benefit table, one row per security, with flags."""
    return screen_rows(securities.select("code"), fundamentals, benefit_pages)


def rankings(report: DataFrame, k: int = 50) -> DataFrame:
    """Top-``k`` of the dividend, benefit and overall rankings; code breaks ties.

    Each report row is read once and emits one candidate per ranking it is
    eligible for. ``row_number() <= k`` lets Spark keep only ``k`` rows per
    ranking in each partition before the shuffle, so the final window sees
    at most ``k`` rows per partition.
    """
    cost = F.col("price").cast("double") * F.col("min_shares").cast("double")
    y = F.col("yield_pct")
    entries = F.array(
        F.when(F.col("dividend_ok"), F.struct(F.lit("dividend").alias("ranking"), y.alias("metric"), (-y).alias("_key"))),
        F.when(F.col("overall_ok"), F.struct(F.lit("overall").alias("ranking"), y.alias("metric"), (-y).alias("_key"))),
        F.when(F.col("benefit_ok"), F.struct(F.lit("benefit").alias("ranking"), cost.alias("metric"), cost.alias("_key"))),
    )
    cand = report.select("code", F.explode(entries).alias("e")).where(F.col("e").isNotNull()).select(
        "code", "e.ranking", "e.metric", "e._key")
    w = Window.partitionBy("ranking").orderBy(F.col("_key").asc_nulls_last(), F.col("code"))
    return (
        cand.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
        .select("ranking", "rank", "code", "metric")
    )


def dividend_screen(watchlist: DataFrame, fundamentals: DataFrame, benefit_pages: DataFrame) -> DataFrame:
    """The dividend and benefit screen of each watch-list entry."""
    uni = watchlist_universe(watchlist)
    rows = screen_rows(uni.select("code").distinct(), fundamentals, benefit_pages)
    return uni.join(rows, "code", "left").select(
        "list_id", "ord", "code", "price", "dps", "yield_pct", "per", "pbr", "market_cap",
        "has_benefit", "benefit_text", "min_shares", "yield_flag", "dividend_ok", "benefit_ok", "overall_ok",
        "publication",
    )
