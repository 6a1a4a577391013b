"""Names of the runnable reports, for the command line and the test suite.

``JOBS`` maps a report name to its function of ``(spark, root)``;
``CHECKED_SQL`` maps a report name to a plain-SQL statement of the same
result, used to cross-check the DataFrame code on an embedded engine.
"""

from __future__ import annotations

from kabuledger.jobs import analytics, exports, market, portfolio, screening, weekly_values
from kabuledger.operators import analytics_sql, market_sql, screening_sql, valuation_sql

JOBS = {
    "hold_valuation": portfolio.hold_valuation,
    "portfolio_totals": portfolio.portfolio_totals,
    "adjusted_quantity": portfolio.adjusted_quantity,
    "market_value": portfolio.market_value,
    "position_pnl": portfolio.position_pnl,
    "unvalued_positions": portfolio.unvalued_positions,
    "position_notes": portfolio.position_notes,
    "valuation_text": portfolio.valuation_text,
    "dividend_income_by_month": portfolio.dividend_income_by_month,
    "hold_total_return": portfolio.hold_total_return,
    "dca_simulation": portfolio.dca_simulation,
    "hold_vs_actual": portfolio.hold_vs_actual,
    "realized_gains": portfolio.realized_gains,
    "money_weighted_return": portfolio.money_weighted_return,
    "security_universe": market.security_universe,
    "security_master": market.security_master,
    "resolve_name": market.resolve_name,
    "split_events": market.split_events,
    "splits_in_range": market.splits_in_range,
    "split_label": market.split_label,
    "split_history": market.split_history,
    "split_factor": market.split_factor,
    "split_anomalies": market.split_anomalies,
    "split_conflicts": market.split_conflicts,
    "split_calendar": market.split_calendar,
    "local_time": market.local_time,
    "nearest_close": market.nearest_close,
    "close_text": market.close_text,
    "price_history": market.price_history,
    "price_bar_merge": market.price_bar_merge,
    "price_quality_flags": market.price_quality_flags,
    "missing_bars": market.missing_bars,
    "stale_prices": market.stale_prices,
    "unrecorded_split_check": market.unrecorded_split_check,
    "split_price_check": market.split_price_check,
    "adjusted_close": market.adjusted_close,
    "split_report": market.split_report,
    "market_split_report": market.market_split_report,
    "failure_rows": market.failure_rows,
    "securities_with_splits": market.securities_with_splits,
    "error_report": market.error_report,
    "run_summary": market.run_summary,
    "input_order": market.input_order,
    "exchange_symbol": market.exchange_symbol,
    "latest_fundamentals": screening.latest_fundamentals,
    "dividend_yield": screening.dividend_yield,
    "yield_flags": screening.yield_flags,
    "metric_grades": screening.metric_grades,
    "overall_grade": screening.overall_grade,
    "grade_changes": screening.grade_changes,
    "holdings_grades": screening.holdings_grades,
    "extract_benefits": screening.extract_benefits,
    "dividend_report": screening.dividend_report,
    "ranking_eligibility": screening.ranking_eligibility,
    "publication_class": screening.publication_class,
    "rankings": screening.rankings,
    "dividend_screen": screening.dividend_screen,
    "benefit_qualification": screening.benefit_qualification,
    "sector_allocation": analytics.sector_allocation,
    "sector_returns": analytics.sector_returns,
    "sector_concentration": analytics.sector_concentration,
    "portfolio_top_movers": analytics.portfolio_top_movers,
    "portfolio_dividend_income": analytics.portfolio_dividend_income,
    "portfolio_grade_score": analytics.portfolio_grade_score,
    "holder_counts": analytics.holder_counts,
    "approx_holder_counts": analytics.approx_holder_counts,
    "return_percentiles": analytics.return_percentiles,
    "weekly_trend": analytics.weekly_trend,
    "weekly_report": analytics.weekly_report,
    "holdings_validation": analytics.holdings_validation,
    "name_mismatch": analytics.name_mismatch,
    "watchlist_cleanup": analytics.watchlist_cleanup,
    "split_report_export": exports.split_report_export,
    "split_report_files": exports.split_report_files,
    "parse_split_history": exports.parse_split_history,
    "valuation_from_saved_report": exports.valuation_from_saved_report,
    "position_weights": analytics.position_weights,
    "security_weekly_returns": analytics.security_weekly_returns,
    "data_coverage": analytics.data_coverage,
    "sector_drift": analytics.sector_drift,
    "dividend_reinvestment": portfolio.dividend_reinvestment,
    "sector_peer_grades": screening.sector_peer_grades,
    "benefit_changes": screening.benefit_changes,
    "portfolio_drawdown": weekly_values.portfolio_drawdown,
}

CHECKED_SQL = {
    "hold_valuation": valuation_sql.HOLD_VALUATION_SQL,
    "portfolio_totals": valuation_sql.PORTFOLIO_TOTALS_SQL,
    "adjusted_quantity": valuation_sql.ADJUSTED_QUANTITY_SQL,
    "market_value": valuation_sql.MARKET_VALUE_SQL,
    "position_pnl": valuation_sql.POSITION_PNL_SQL,
    "unvalued_positions": valuation_sql.UNVALUED_POSITIONS_SQL,
    "position_notes": valuation_sql.POSITION_NOTES_SQL,
    "split_factor": valuation_sql.SPLIT_FACTOR_SQL,
    "security_universe": market_sql.SECURITY_UNIVERSE_SQL,
    "security_master": market_sql.SECURITY_MASTER_SQL,
    "resolve_name": market_sql.RESOLVE_NAME_SQL,
    "split_events": market_sql.SPLIT_EVENTS_SQL,
    "splits_in_range": market_sql.SPLITS_IN_RANGE_SQL,
    "split_label": market_sql.SPLIT_LABEL_SQL,
    "split_history": market_sql.SPLIT_HISTORY_SQL,
    "split_anomalies": market_sql.SPLIT_ANOMALIES_SQL,
    "split_conflicts": market_sql.SPLIT_CONFLICTS_SQL,
    "split_calendar": market_sql.SPLIT_CALENDAR_SQL,
    "local_time": market_sql.LOCAL_TIME_SQL,
    "nearest_close": market_sql.NEAREST_CLOSE_SQL,
    "close_text": market_sql.CLOSE_TEXT_SQL,
    "price_history": market_sql.PRICE_HISTORY_SQL,
    "price_bar_merge": market_sql.PRICE_BAR_MERGE_SQL,
    "price_quality_flags": market_sql.PRICE_QUALITY_FLAGS_SQL,
    "missing_bars": market_sql.MISSING_BARS_SQL,
    "stale_prices": market_sql.STALE_PRICES_SQL,
    "unrecorded_split_check": market_sql.UNRECORDED_SPLIT_CHECK_SQL,
    "split_price_check": market_sql.SPLIT_PRICE_CHECK_SQL,
    "adjusted_close": market_sql.ADJUSTED_CLOSE_SQL,
    "split_report": market_sql.SPLIT_REPORT_SQL,
    "market_split_report": market_sql.MARKET_SPLIT_REPORT_SQL,
    "failure_rows": market_sql.FAILURE_ROWS_SQL,
    "securities_with_splits": market_sql.SECURITIES_WITH_SPLITS_SQL,
    "error_report": market_sql.ERROR_REPORT_SQL,
    "run_summary": market_sql.RUN_SUMMARY_SQL,
    "input_order": market_sql.INPUT_ORDER_SQL,
    "exchange_symbol": market_sql.EXCHANGE_SYMBOL_SQL,
    "latest_fundamentals": screening_sql.LATEST_FUNDAMENTALS_SQL,
    "dividend_yield": screening_sql.DIVIDEND_YIELD_SQL,
    "yield_flags": screening_sql.YIELD_FLAGS_SQL,
    "metric_grades": screening_sql.METRIC_GRADES_SQL,
    "overall_grade": screening_sql.OVERALL_GRADE_SQL,
    "grade_changes": screening_sql.GRADE_CHANGES_SQL,
    "holdings_grades": screening_sql.HOLDINGS_GRADES_SQL,
    "extract_benefits": screening_sql.EXTRACT_BENEFITS_SQL,
    "dividend_report": screening_sql.DIVIDEND_REPORT_SQL,
    "ranking_eligibility": screening_sql.RANKING_ELIGIBILITY_SQL,
    "publication_class": screening_sql.PUBLICATION_CLASS_SQL,
    "rankings": screening_sql.RANKINGS_SQL,
    "dividend_screen": screening_sql.DIVIDEND_SCREEN_SQL,
    "sector_allocation": analytics_sql.SECTOR_ALLOCATION_SQL,
    "sector_returns": analytics_sql.SECTOR_RETURNS_SQL,
    "sector_concentration": analytics_sql.SECTOR_CONCENTRATION_SQL,
    "portfolio_top_movers": analytics_sql.PORTFOLIO_TOP_MOVERS_SQL,
    "portfolio_dividend_income": analytics_sql.PORTFOLIO_DIVIDEND_INCOME_SQL,
    "portfolio_grade_score": analytics_sql.PORTFOLIO_GRADE_SCORE_SQL,
    "holder_counts": analytics_sql.HOLDER_COUNTS_SQL,
    "weekly_trend": analytics_sql.WEEKLY_TREND_SQL,
    "weekly_report": analytics_sql.WEEKLY_REPORT_SQL,
    "holdings_validation": analytics_sql.HOLDINGS_VALIDATION_SQL,
    "name_mismatch": analytics_sql.NAME_MISMATCH_SQL,
    "watchlist_cleanup": analytics_sql.WATCHLIST_CLEANUP_SQL,
    "split_report_export": market_sql.SPLIT_REPORT_EXPORT_SQL,
    "parse_split_history": market_sql.PARSE_SPLIT_HISTORY_SQL,
    "valuation_from_saved_report": market_sql.VALUATION_FROM_SAVED_REPORT_SQL,
    "position_weights": analytics_sql.POSITION_WEIGHTS_SQL,
    "security_weekly_returns": analytics_sql.SECURITY_WEEKLY_RETURNS_SQL,
    "data_coverage": analytics_sql.DATA_COVERAGE_SQL,
    "sector_drift": analytics_sql.SECTOR_DRIFT_SQL,
    "benefit_qualification": screening_sql.BENEFIT_QUALIFICATION_SQL,
}
