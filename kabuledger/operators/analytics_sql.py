"""Plain SQL statements of the portfolio analytics and input checks, for cross-checking.

Written for an embedded SQL engine (DuckDB) over the landed tables
registered as views under their own names.
"""

from kabuledger.operators.screening_sql import _GRADES, _LATEST
from kabuledger.operators.valuation_sql import HOLD_VALUATION_SQL

_ALLOC = f"""
hv AS ({HOLD_VALUATION_SQL}),
alloc0 AS (
  SELECT v.portfolio_id, s.sector, sum(v.value) AS value, count(*) AS n_positions
  FROM hv v LEFT JOIN securities s ON s.code = v.code
  WHERE v.status = 'valued' GROUP BY v.portfolio_id, s.sector
),
alloc AS (
  SELECT *, CASE WHEN sum(value) OVER (PARTITION BY portfolio_id) <> 0
                 THEN value / sum(value) OVER (PARTITION BY portfolio_id) END AS weight
  FROM alloc0
)"""

SECTOR_ALLOCATION_SQL = f"WITH {_ALLOC} SELECT portfolio_id, sector, value, n_positions, weight FROM alloc"

_RETURNS = """
ch AS (
  SELECT sector, avg(change_pct) AS change_pct
  FROM (SELECT DISTINCT sector, week, change_pct FROM sector_moves WHERE week = DATE '2026-06-19') GROUP BY sector
),
ret AS (
  SELECT a.portfolio_id, a.sector, a.weight, c.change_pct, a.weight * c.change_pct AS contribution
  FROM alloc a LEFT JOIN ch c ON c.sector = a.sector
)"""

SECTOR_RETURNS_SQL = f"WITH {_ALLOC}, {_RETURNS} SELECT * FROM ret"

_CONC = """
conc AS (
  SELECT portfolio_id, n_sectors, hhi, top_sector, top_weight FROM (
    SELECT portfolio_id, count(*) OVER w AS n_sectors, sum(weight * weight) OVER w AS hhi,
           sector AS top_sector, weight AS top_weight,
           row_number() OVER (PARTITION BY portfolio_id ORDER BY weight DESC, sector ASC NULLS LAST) AS rn
    FROM (SELECT portfolio_id, sector, value / sum(value) OVER (PARTITION BY portfolio_id) AS weight FROM alloc WHERE value > 0)
    WINDOW w AS (PARTITION BY portfolio_id)
  ) WHERE rn = 1
)"""

SECTOR_CONCENTRATION_SQL = f"WITH {_ALLOC}, {_CONC} SELECT * FROM conc"

PORTFOLIO_TOP_MOVERS_SQL = f"""
WITH hv AS ({HOLD_VALUATION_SQL}),
b AS (SELECT portfolio_id, 'best' AS side,
             row_number() OVER (PARTITION BY portfolio_id ORDER BY pnl_pct DESC, code)::INTEGER AS rank, code, pnl_pct
      FROM hv WHERE pnl_pct IS NOT NULL),
w AS (SELECT portfolio_id, 'worst' AS side,
             row_number() OVER (PARTITION BY portfolio_id ORDER BY pnl_pct ASC, code)::INTEGER AS rank, code, pnl_pct
      FROM hv WHERE pnl_pct IS NOT NULL)
SELECT * FROM b WHERE rank <= 3 UNION ALL SELECT * FROM w WHERE rank <= 3
"""

PORTFOLIO_DIVIDEND_INCOME_SQL = f"""
WITH hv AS ({HOLD_VALUATION_SQL}), {_LATEST},
j AS (SELECT v.*, c.dps FROM hv v LEFT JOIN cur c ON c.code = v.code WHERE v.status = 'valued'),
a AS (
  SELECT portfolio_id,
         coalesce(sum(adj_quantity * dps::DOUBLE) FILTER (WHERE dps IS NOT NULL), 0)::DOUBLE AS income,
         count(*) FILTER (WHERE dps IS NOT NULL) AS n_with_dps,
         count(*) FILTER (WHERE dps IS NULL) AS n_without_dps,
         sum(value) FILTER (WHERE dps IS NOT NULL) AS v,
         sum(base_value::DOUBLE) FILTER (WHERE dps IS NOT NULL) AS b
  FROM j GROUP BY portfolio_id
)
SELECT portfolio_id, income, n_with_dps, n_without_dps,
       CASE WHEN v <> 0 THEN 100.0 * income / v END AS yield_pct,
       CASE WHEN b <> 0 THEN 100.0 * income / b END AS yield_on_base_pct
FROM a
"""

PORTFOLIO_GRADE_SCORE_SQL = f"""
WITH hv AS ({HOLD_VALUATION_SQL}), {_LATEST}, src AS (SELECT *, 0 AS k FROM cur), {_GRADES.format(keys="k")},
j AS (SELECT v.portfolio_id, v.value, g.score FROM hv v LEFT JOIN og g ON g.code = v.code
      WHERE v.status = 'valued' AND v.value > 0),
a AS (
  SELECT portfolio_id, sum(value * score) FILTER (WHERE score IS NOT NULL) / sum(value) FILTER (WHERE score IS NOT NULL) AS score,
         coalesce(sum(value) FILTER (WHERE score IS NOT NULL), 0) / sum(value) AS coverage
  FROM j GROUP BY portfolio_id
)
SELECT portfolio_id, score,
       CASE WHEN score IS NULL THEN NULL WHEN round(score, 9) >= 4.5 THEN 'S' WHEN round(score, 9) >= 3.5 THEN 'A'
            WHEN round(score, 9) >= 2.5 THEN 'B' WHEN round(score, 9) >= 1.5 THEN 'C' ELSE 'D' END AS grade,
       coverage
FROM a
"""

HOLDER_COUNTS_SQL = """
SELECT code, count(DISTINCT portfolio_id) AS n_portfolios, count(*) AS n_rows, sum(quantity)::DECIMAL(28,6) AS total_quantity
FROM (SELECT DISTINCT portfolio_id, account, code, name, quantity, base_value FROM holdings)
GROUP BY code
"""

HOLDINGS_VALIDATION_SQL = """
WITH r AS (
  SELECT portfolio_id, account, code, name, quantity, base_value, count(*) AS copies
  FROM holdings GROUP BY ALL
),
f AS (
  SELECT r.*, list_sort(list_filter([
           CASE WHEN s.code IS NULL THEN 'unknown_code' END,
           CASE WHEN r.quantity IS NULL THEN 'null_quantity' END,
           CASE WHEN r.quantity <= 0 THEN 'nonpositive_quantity' END,
           CASE WHEN r.base_value IS NULL THEN 'null_base_value' END,
           CASE WHEN r.base_value = 0 THEN 'zero_base_value' END,
           CASE WHEN r.copies > 1 THEN 'repeated' END], lambda x: x IS NOT NULL)) AS issues
  FROM r LEFT JOIN securities s ON s.code = r.code
)
SELECT * FROM f WHERE len(issues) > 0
"""

NAME_MISMATCH_SQL = """
WITH n AS (
  SELECT code, regexp_replace(name, '^[\\s　]+|[\\s　]+$', '', 'g') AS holding_name FROM holdings WHERE name IS NOT NULL
),
c AS (SELECT code, holding_name, count(*) AS n_rows FROM n GROUP BY 1, 2)
SELECT c.code, c.holding_name, s.short_name, s.long_name, c.n_rows
FROM c JOIN securities s ON s.code = c.code
WHERE NOT coalesce(c.holding_name = s.short_name, false) AND NOT coalesce(c.holding_name = s.long_name, false)
"""

WATCHLIST_CLEANUP_SQL = """
WITH r AS (SELECT list_id, ord, code, upper(trim(code)) AS clean_code FROM watchlist),
f AS (SELECT list_id, clean_code, min(ord) AS first_ord FROM r GROUP BY 1, 2),
i AS (
  SELECT r.*, CASE WHEN s.code IS NULL THEN 'unknown' WHEN r.ord > f.first_ord THEN 'repeated'
                   WHEN r.clean_code <> r.code THEN 'reformatted' END AS issue
  FROM r JOIN f ON f.list_id = r.list_id AND f.clean_code = r.clean_code
       LEFT JOIN securities s ON s.code = r.clean_code
)
SELECT list_id, ord, code, clean_code, issue FROM i WHERE issue IS NOT NULL
"""

_WEEKLY = """
weeks AS (
  SELECT k, (DATE '2026-01-02' + INTERVAL (7 * k) DAY)::TIMESTAMP AS target FROM range(0, 25) t(k)
),
wbars AS (
  SELECT code, bar_ts, close FROM (
    SELECT code, timezone('Asia/Tokyo', ts) AS bar_ts, close,
           row_number() OVER (PARTITION BY code, ts ORDER BY received_at DESC, close DESC NULLS LAST) AS rn
    FROM prices
  ) WHERE rn = 1
),
wbest AS (
  SELECT code, k, target, bar_ts AS price_ts, close FROM (
    SELECT b.*, w.k, w.target,
           row_number() OVER (PARTITION BY b.code, w.k
                              ORDER BY abs(epoch_us(b.bar_ts) - epoch_us(w.target)), b.bar_ts) AS rn
    FROM wbars b JOIN weeks w ON abs(epoch_us(b.bar_ts) - epoch_us(w.target)) <= 432000000000
  ) WHERE rn = 1
),
wev AS (SELECT DISTINCT code, timezone('Asia/Tokyo', ex_ts) AS ex_local, ratio FROM splits WHERE ratio IS NOT NULL),
wrest AS (
  SELECT b.code, b.k,
         b.close::DOUBLE
         / coalesce(product(e.ratio) FILTER (WHERE e.ex_local > b.price_ts AND e.ex_local <= b.target), 1.0)
         * coalesce(product(e.ratio) FILTER (WHERE e.ex_local > b.target AND e.ex_local <= b.price_ts), 1.0) AS adj_close
  FROM wbest b LEFT JOIN (SELECT * FROM wev WHERE NOT isnan(ratio) AND ratio >= 0.001 AND ratio <= 1000) e
       ON e.code = b.code
  GROUP BY b.code, b.k, b.target, b.price_ts, b.close
),
wfac AS (
  SELECT e.code, w.k,
         coalesce(product(e.ratio) FILTER (WHERE NOT isnan(e.ratio) AND e.ratio >= 0.001 AND e.ratio <= 1000), 1.0) AS factor,
         bool_or(isnan(e.ratio) OR e.ratio < 0.001 OR e.ratio > 1000) AS has_anomaly
  FROM wev e JOIN weeks w ON e.ex_local >= TIMESTAMP '2014-12-31 00:00:00' AND e.ex_local <= w.target
  GROUP BY e.code, w.k
),
wmarks AS (
  SELECT s.code, w.k, coalesce(f.factor, 1.0) AS factor, coalesce(f.has_anomaly, false) AS has_anomaly,
         r.adj_close::DECIMAL(18,4)::DOUBLE AS adj_close
  FROM securities s CROSS JOIN weeks w
       LEFT JOIN wfac f ON f.code = s.code AND f.k = w.k LEFT JOIN wrest r ON r.code = s.code AND r.k = w.k
),
wpos AS (
  SELECT portfolio_id, code, sum(quantity) AS quantity, sum(base_value) AS base_value
  FROM (SELECT DISTINCT portfolio_id, account, code, name, quantity, base_value FROM holdings)
  GROUP BY portfolio_id, code
),
wst AS (
  SELECT p.portfolio_id, w.k, p.quantity, p.base_value, m.factor, m.adj_close,
         CASE WHEN coalesce(m.has_anomaly, false) THEN 'split_anomaly' WHEN p.quantity IS NULL THEN 'no_quantity'
              WHEN m.adj_close IS NULL OR m.adj_close = 0 THEN 'no_price' ELSE 'valued' END AS status
  FROM wpos p CROSS JOIN weeks w LEFT JOIN wmarks m ON m.code = p.code AND m.k = w.k
),
wagg AS (
  SELECT portfolio_id, k,
         sum(quantity::DOUBLE * coalesce(factor, 1.0) * adj_close) FILTER (WHERE status = 'valued') AS value,
         sum(base_value::DOUBLE) FILTER (WHERE status = 'valued') AS base_value,
         count(*) FILTER (WHERE status <> 'valued') AS n_unvalued
  FROM wst GROUP BY portfolio_id, k
),
trend AS (
  SELECT portfolio_id, CAST(DATE '2026-01-02' + INTERVAL (7 * k) DAY AS DATE) AS week, value, base_value,
         value - base_value AS pnl,
         value - lag(value) OVER (PARTITION BY portfolio_id ORDER BY k) AS change,
         avg(value) OVER (PARTITION BY portfolio_id ORDER BY k ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS ma4,
         n_unvalued
  FROM wagg
)"""

WEEKLY_TREND_SQL = f"WITH {_WEEKLY} SELECT * FROM trend"

WEEKLY_REPORT_SQL = f"""
WITH {_WEEKLY}, {_ALLOC}, {_RETURNS}, {_CONC},
mc AS (SELECT portfolio_id, sum(contribution) AS market_contribution FROM ret GROUP BY portfolio_id)
SELECT t.portfolio_id, t.value, t.pnl, CASE WHEN t.base_value <> 0 THEN 100.0 * t.pnl / t.base_value END AS pnl_pct,
       t.change, t.ma4, c.top_sector, c.hhi, m.market_contribution
FROM trend t LEFT JOIN conc c ON c.portfolio_id = t.portfolio_id LEFT JOIN mc m ON m.portfolio_id = t.portfolio_id
WHERE t.week = DATE '2026-06-19'
"""

POSITION_WEIGHTS_SQL = f"""
WITH hv AS ({HOLD_VALUATION_SQL})
SELECT portfolio_id, code, value,
       CASE WHEN sum(value) OVER (PARTITION BY portfolio_id) <> 0
            THEN value / sum(value) OVER (PARTITION BY portfolio_id) END AS weight
FROM hv WHERE status = 'valued'
"""

SECURITY_WEEKLY_RETURNS_SQL = f"""
WITH {_WEEKLY},
r AS (
  SELECT code, k, adj_close,
         CASE WHEN NOT has_anomaly AND adj_close <> 0 THEN factor * adj_close END AS share_value
  FROM wmarks WHERE adj_close IS NOT NULL
),
l AS (
  SELECT *, lag(k) OVER (PARTITION BY code ORDER BY k) AS pk, lag(share_value) OVER (PARTITION BY code ORDER BY k) AS pv
  FROM r
)
SELECT code, CAST(DATE '2026-01-02' + INTERVAL (7 * k) DAY AS DATE) AS week, adj_close AS close, share_value,
       CASE WHEN pk = k - 1 AND pv <> 0 THEN share_value / pv - 1 END AS weekly_return
FROM l
"""

# Weeks 23 and 24 of the trend weeks are the Fridays 2026-06-12 and 2026-06-19.
SECTOR_DRIFT_SQL = f"""
WITH {_WEEKLY},
pv AS (
  SELECT p.portfolio_id, s.sector, m.k, p.quantity::DOUBLE * coalesce(m.factor, 1.0) * m.adj_close AS v
  FROM wpos p JOIN wmarks m ON m.code = p.code AND m.k IN (23, 24)
       LEFT JOIN securities s ON s.code = p.code
  WHERE NOT coalesce(m.has_anomaly, false) AND p.quantity IS NOT NULL
    AND m.adj_close IS NOT NULL AND m.adj_close <> 0
),
sv AS (
  SELECT portfolio_id, sector, sum(v) FILTER (WHERE k = 23) AS value_from, sum(v) FILTER (WHERE k = 24) AS value_to
  FROM pv GROUP BY portfolio_id, sector
),
w AS (
  SELECT portfolio_id, sector, value_from, value_to,
         CASE WHEN sum(value_from) OVER (PARTITION BY portfolio_id) <> 0
              THEN coalesce(value_from, 0) / sum(value_from) OVER (PARTITION BY portfolio_id) END AS weight_from,
         CASE WHEN sum(value_to) OVER (PARTITION BY portfolio_id) <> 0
              THEN coalesce(value_to, 0) / sum(value_to) OVER (PARTITION BY portfolio_id) END AS weight_to
  FROM sv
)
SELECT *, weight_to - weight_from AS drift FROM w
"""

DATA_COVERAGE_SQL = """
WITH bars AS (
  SELECT DISTINCT code FROM prices
  WHERE timezone('Asia/Tokyo', ts) >= TIMESTAMP '2026-06-15 00:00:00'
    AND timezone('Asia/Tokyo', ts) < TIMESTAMP '2026-06-21 00:00:00'
    AND abs(epoch_us(timezone('Asia/Tokyo', ts)) - epoch_us(TIMESTAMP '2026-06-19 00:00:00')) <= 432000000000
),
sp AS (SELECT code, count(*) AS n FROM (SELECT DISTINCT code, ex_ts, ratio FROM splits) GROUP BY code),
fu AS (SELECT code, max(fetched_at) AS latest_snapshot FROM fundamentals GROUP BY code),
pg AS (SELECT code, count(*) AS n FROM benefit_pages WHERE status = 200 GROUP BY code),
er AS (SELECT code, count(*) AS n FROM fetch_errors GROUP BY code)
SELECT s.code, b.code IS NOT NULL AS has_target_bar, coalesce(sp.n, 0) AS n_split_events, fu.latest_snapshot,
       coalesce(pg.n, 0) AS n_good_pages, coalesce(er.n, 0) AS n_fetch_errors
FROM securities s LEFT JOIN bars b ON b.code = s.code LEFT JOIN sp ON sp.code = s.code
     LEFT JOIN fu ON fu.code = s.code LEFT JOIN pg ON pg.code = s.code LEFT JOIN er ON er.code = s.code
"""
