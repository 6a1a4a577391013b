"""File outputs: spreadsheet TSV per list or portfolio, chart tables, quarantine, current-table merges."""

from __future__ import annotations

from pathlib import Path

from kabuledger.config import SPLIT_REPORT_HEADERS, VALUATION_HEADERS
from kabuledger.jobs import exports, market
from kabuledger.operators import fundamentals as FU
from kabuledger.sources.tables import Tables

BOM = "﻿"


def _files(folder: Path, suffix: str = ".csv") -> list[Path]:
    return sorted(p for p in folder.rglob(f"*{suffix}") if not p.name.startswith("."))


def test_split_reports_one_folder_per_list_in_list_order(spark, small_root, tmp_path):
    out = tmp_path / "reports"
    summary = {r.list_id: r for r in exports.write_split_reports(spark, small_root, str(out)).collect()}
    universe = market.security_universe(spark, small_root).collect()
    lists = {r.list_id for r in universe}
    assert set(summary) == lists
    for list_id in lists:
        rows = []
        for part in _files(out / f"list_id={list_id}"):
            lines = part.read_text(encoding="utf-8").split("\n")
            assert lines[0] == BOM + "\t".join(SPLIT_REPORT_HEADERS)
            rows += [ln.split("\t") for ln in lines[1:] if ln]
        expected = sorted((r.ord, r.code) for r in universe if r.list_id == list_id)
        assert [r[0] for r in rows] == [code for _, code in expected]
        assert summary[list_id].total == len(rows)


def test_valuation_sheet_has_the_ten_headers(spark, tmp_path):
    from table_sets import data_dir

    out = tmp_path / "sheets"
    exports.write_valuation_sheets(spark, str(data_dir() / "sf0.001"), str(out))
    files = _files(out)
    assert files
    first = files[0].read_text(encoding="utf-8").split("\n")[0]
    assert first == BOM + "\t".join(VALUATION_HEADERS)


def test_chart_tables_and_quarantine_are_written(spark, small_root, tmp_path):
    exports.write_weekly_charts(spark, small_root, str(tmp_path / "charts"))
    exports.write_quarantine(spark, small_root, str(tmp_path / "quarantine"))
    for name in ["charts/sector_allocation", "charts/sector_returns", "charts/weekly_trend",
                 "quarantine/holdings_rejected", "quarantine/holdings_accepted", "quarantine/bars_flagged"]:
        assert spark.read.parquet(str(tmp_path / name)).count() > 0


def test_current_table_merge_is_idempotent_and_keeps_latest(spark, small_root, tmp_path):
    table = str(tmp_path / "current")
    first = exports.merge_current_fundamentals(spark, small_root, table).select("code", "fetched_at", "price").collect()
    again = exports.merge_current_fundamentals(spark, small_root, table).select("code", "fetched_at", "price").collect()
    want = FU.latest_fundamentals(Tables(spark, small_root).fundamentals).select("code", "fetched_at", "price").collect()
    assert sorted(first) == sorted(again) == sorted(want)


def test_upsert_keeps_latest_across_batches(spark, tmp_path):
    from datetime import datetime

    from kabuledger.streaming.upsert import FUNDAMENTALS

    schema = "code string, fetched_at timestamp, received_at timestamp, price double"
    # Made-up deliveries: a newer snapshot, then a late older one, then an exact re-delivery.
    t1, t2, t3 = datetime(2026, 6, 1, 9), datetime(2026, 6, 2, 9), datetime(2026, 6, 3, 9)
    batches = [
        [("1000", t2, t2, 10.0), ("2000", t1, t1, 5.0), ("2000", t1, t2, 6.0)],
        [("1000", t1, t3, 99.0), ("3000", None, t1, 7.0)],
        [("1000", t2, t2, 10.0)],
    ]
    table = str(tmp_path / "current")
    for rows in batches:
        FUNDAMENTALS.append(spark.createDataFrame(rows, schema), table)
    got = sorted((r.code, r.price) for r in FUNDAMENTALS.read(spark, table).collect())
    assert got == [("1000", 10.0), ("2000", 6.0), ("3000", 7.0)]


def test_report_files_hold_the_lists_exactly(spark, odd_root, tmp_path):
    rows = market.split_report(spark, odd_root).collect()
    quoted = lambda v: '"' + v.replace('"', '""') + '"' if set(v) & set('\t"\r\n') else v
    exports.write_split_report_files(spark, odd_root, str(tmp_path))
    exports.write_split_report_files(spark, odd_root, str(tmp_path))  # the later run is the one that counts
    files = {r.list_id: r for r in exports.read_report_files(spark, str(tmp_path)).collect()}
    assert set(files) == {r.list_id for r in rows}
    for list_id, found in files.items():
        own = sorted((r for r in rows if r.list_id == list_id), key=lambda r: r.ord)
        lines = [BOM + "\t".join(SPLIT_REPORT_HEADERS)] + ["\t".join(map(quoted, (r.code, r.name, r.history, r.close))) for r in own]
        assert found.content == "\n".join(lines) + "\n" and found.n_rows == len(own)
