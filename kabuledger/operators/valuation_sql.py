"""Plain SQL statements of the valuation reports, for cross-checking.

Each constant states what one valuation report returns, written
independently of the DataFrame code for an embedded SQL engine (DuckDB)
over the landed tables registered as views under their own names. The
test suite runs both and compares the results.
"""

# Distinct split events on the Tokyo wall clock; valid ratios; the period.
_EVENTS = """
ev AS (
  SELECT DISTINCT code, ex_ts, ratio, timezone('Asia/Tokyo', ex_ts) AS ex_local FROM splits
),
valid_ev AS (
  SELECT * FROM ev WHERE NOT isnan(ratio) AND ratio >= 0.001 AND ratio <= 1000
),
fac AS (
  SELECT code,
         coalesce(product(ratio) FILTER (WHERE NOT isnan(ratio) AND ratio >= 0.001 AND ratio <= 1000), 1.0) AS factor,
         count(*) AS n_events,
         bool_or(isnan(ratio) OR ratio < 0.001 OR ratio > 1000) AS has_anomaly
  FROM ev
  WHERE ratio IS NOT NULL
    AND ex_local BETWEEN TIMESTAMP '2014-12-31 00:00:00' AND TIMESTAMP '2026-06-19 00:00:00'
  GROUP BY code
)"""

# Nearest bar to the target, restated to the target's share basis.
_MARKS = """
bars AS (
  SELECT code, bar_ts, close FROM (
    SELECT code, timezone('Asia/Tokyo', ts) AS bar_ts, close,
           row_number() OVER (PARTITION BY code, ts ORDER BY received_at DESC, close DESC NULLS LAST) AS rn
    FROM prices
    WHERE timezone('Asia/Tokyo', ts) >= TIMESTAMP '2026-06-15 00:00:00'
      AND timezone('Asia/Tokyo', ts) < TIMESTAMP '2026-06-21 00:00:00'
  ) WHERE rn = 1
),
best AS (
  SELECT code, bar_ts AS price_ts, close FROM (
    SELECT *, row_number() OVER (
             PARTITION BY code
             ORDER BY abs(epoch_us(bar_ts) - epoch_us(TIMESTAMP '2026-06-19 00:00:00')), bar_ts) AS rn
    FROM bars
    WHERE abs(epoch_us(bar_ts) - epoch_us(TIMESTAMP '2026-06-19 00:00:00')) <= 432000000000
  ) WHERE rn = 1
),
restated AS (
  SELECT b.code, b.price_ts,
         b.close::DOUBLE
         / coalesce(product(e.ratio) FILTER (WHERE e.ex_local > b.price_ts AND e.ex_local <= TIMESTAMP '2026-06-19 00:00:00'), 1.0)
         * coalesce(product(e.ratio) FILTER (WHERE e.ex_local > TIMESTAMP '2026-06-19 00:00:00' AND e.ex_local <= b.price_ts), 1.0)
           AS adj_close
  FROM best b LEFT JOIN valid_ev e ON e.code = b.code
  GROUP BY b.code, b.price_ts, b.close
),
marks AS (
  SELECT s.code, coalesce(f.factor, 1.0) AS factor, coalesce(f.has_anomaly, false) AS has_anomaly, r.adj_close
  FROM securities s LEFT JOIN fac f ON f.code = s.code LEFT JOIN restated r ON r.code = s.code
),
pos AS (
  SELECT portfolio_id, code, min(name) AS name,
         sum(quantity)::DECIMAL(28,6) AS quantity, sum(base_value)::DECIMAL(28,4) AS base_value
  FROM (SELECT DISTINCT portfolio_id, account, code, name, quantity, base_value FROM holdings)
  GROUP BY portfolio_id, code
),
st AS (
  SELECT p.*, coalesce(m.factor, 1.0) AS factor, m.adj_close,
         CASE WHEN coalesce(m.has_anomaly, false) THEN 'split_anomaly'
              WHEN p.quantity IS NULL THEN 'no_quantity'
              WHEN m.adj_close IS NULL OR m.adj_close = 0 THEN 'no_price'
              ELSE 'valued' END AS status
  FROM pos p LEFT JOIN marks m ON m.code = p.code
)"""

HOLD_VALUATION_SQL = f"""
WITH {_EVENTS}, {_MARKS},
hv AS (
  SELECT portfolio_id, code, name, quantity, base_value, factor,
         adj_close::DECIMAL(18,4) AS close, status,
         CASE WHEN status = 'valued' THEN quantity::DOUBLE * factor END AS adj_quantity,
         CASE WHEN status = 'valued' THEN quantity::DOUBLE * factor * adj_close::DECIMAL(18,4)::DOUBLE END AS value,
         adj_close AS adj_close_d
  FROM st
)
SELECT portfolio_id, code, name, quantity, base_value, factor, close, status, adj_quantity, value,
       value - base_value::DOUBLE AS pnl,
       CASE WHEN base_value <> 0 THEN 100.0 * (value - base_value::DOUBLE) / base_value::DOUBLE END AS pnl_pct
FROM hv
"""

PORTFOLIO_TOTALS_SQL = f"""
WITH v AS ({HOLD_VALUATION_SQL}),
t AS (
  SELECT portfolio_id,
         count(*) AS n_positions,
         count(*) FILTER (WHERE status = 'valued') AS n_valued,
         coalesce(sum(base_value) FILTER (WHERE status = 'valued'), 0)::DOUBLE AS base_value,
         coalesce(sum(value) FILTER (WHERE status = 'valued'), 0)::DOUBLE AS value,
         coalesce(sum(pnl) FILTER (WHERE status = 'valued'), 0)::DOUBLE AS pnl,
         count(*) FILTER (WHERE status <> 'valued') AS n_unvalued,
         coalesce(sum(base_value) FILTER (WHERE status <> 'valued'), 0)::DOUBLE AS base_unvalued
  FROM v GROUP BY portfolio_id
)
SELECT portfolio_id, n_positions, n_valued, base_value, value, pnl,
       CASE WHEN base_value <> 0 THEN 100.0 * pnl / base_value END AS pnl_pct,
       n_unvalued, base_unvalued
FROM t
"""

ADJUSTED_QUANTITY_SQL = f"""
WITH {_EVENTS},
pos AS (
  SELECT portfolio_id, code, sum(quantity)::DECIMAL(28,6) AS quantity
  FROM (SELECT DISTINCT portfolio_id, account, code, name, quantity, base_value FROM holdings)
  GROUP BY portfolio_id, code
)
SELECT p.portfolio_id, p.code, p.quantity, coalesce(f.factor, 1.0) AS factor,
       p.quantity::DOUBLE * coalesce(f.factor, 1.0) AS adj_quantity
FROM pos p LEFT JOIN fac f ON f.code = p.code
"""

MARKET_VALUE_SQL = f"SELECT portfolio_id, code, value FROM ({HOLD_VALUATION_SQL})"

POSITION_PNL_SQL = f"SELECT portfolio_id, code, base_value, value, pnl, pnl_pct FROM ({HOLD_VALUATION_SQL})"

UNVALUED_POSITIONS_SQL = f"""
SELECT portfolio_id, code, status, base_value FROM ({HOLD_VALUATION_SQL}) WHERE status <> 'valued'
"""

POSITION_NOTES_SQL = f"""
WITH v AS ({HOLD_VALUATION_SQL}),
n AS (
  SELECT code, note FROM (
    SELECT code, note, row_number() OVER (PARTITION BY code ORDER BY noted_at DESC, note) AS rn FROM remarks
  ) WHERE rn = 1
)
SELECT v.portfolio_id, v.code, v.status,
       coalesce(regexp_replace(n.note, '^[\\s　]+|[\\s　]+$', '', 'g'), '') AS note
FROM v LEFT JOIN n ON n.code = v.code
"""

SPLIT_FACTOR_SQL = f"""
WITH {_EVENTS}
SELECT s.code, coalesce(f.factor, 1.0) AS factor, coalesce(f.n_events, 0)::INTEGER AS n_events,
       coalesce(f.has_anomaly, false) AS has_anomaly
FROM securities s LEFT JOIN fac f ON f.code = s.code
"""
