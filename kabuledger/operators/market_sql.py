"""Plain SQL statements of the split, price and split-report queries, for cross-checking.

Written for an embedded SQL engine (DuckDB) over the landed tables
registered as views under their own names; ``timezone('Asia/Tokyo', ts)``
gives the exchange wall clock of an instant.
"""

_CLEAN_LIST = "SELECT list_id, ord, upper(trim(code)) AS code FROM watchlist"

SECURITY_UNIVERSE_SQL = f"""
SELECT list_id, code, min(ord) AS ord FROM ({_CLEAN_LIST}) WHERE code <> '' GROUP BY list_id, code
"""

SECURITY_MASTER_SQL = f"""
SELECT code, long_name, short_name, sector FROM securities
WHERE code IN (SELECT code FROM ({_CLEAN_LIST}))
"""

RESOLVE_NAME_SQL = """
SELECT code, coalesce(nullif(long_name, ''), nullif(short_name, ''), '不明(' || code || ')') AS name FROM securities
"""

SPLIT_EVENTS_SQL = f"""
SELECT DISTINCT code, timezone('Asia/Tokyo', ex_ts) AS ex_local, ratio FROM splits
WHERE code IN (SELECT code FROM ({_CLEAN_LIST}))
"""

SPLITS_IN_RANGE_SQL = """
SELECT DISTINCT code, timezone('Asia/Tokyo', ex_ts) AS ex_local, ratio FROM splits
WHERE timezone('Asia/Tokyo', ex_ts) BETWEEN TIMESTAMP '2014-12-31 00:00:00' AND TIMESTAMP '2026-06-19 00:00:00'
"""

_LABEL = """strftime(ex_local, '%Y/%m') || ' 1:' || CASE WHEN isnan(ratio) THEN 'nan' ELSE printf('%g', ratio) END"""

SPLIT_LABEL_SQL = f"""
SELECT code, ex_local, ratio, {_LABEL} AS label
FROM (SELECT DISTINCT code, timezone('Asia/Tokyo', ex_ts) AS ex_local, ratio FROM splits WHERE ratio IS NOT NULL)
"""

_HIST = f"""
hist AS (
  SELECT code, string_agg({_LABEL}, ' ' ORDER BY ex_local, ratio) AS history, count(*) AS n_events
  FROM (SELECT DISTINCT code, timezone('Asia/Tokyo', ex_ts) AS ex_local, ratio FROM splits WHERE ratio IS NOT NULL)
  WHERE ex_local BETWEEN TIMESTAMP '2014-12-31 00:00:00' AND TIMESTAMP '2026-06-19 00:00:00'
  GROUP BY code
),
errs AS (
  SELECT code, bool_or(stage = 'name') AS name_failed, bool_or(stage = 'splits') AS splits_failed,
         bool_or(stage = 'prices') AS prices_failed
  FROM fetch_errors GROUP BY code
)"""

SPLIT_HISTORY_SQL = f"""
WITH {_HIST}
SELECT s.code,
       CASE WHEN coalesce(e.splits_failed, false) THEN '取得失敗' ELSE coalesce(h.history, 'なし') END AS history,
       CASE WHEN coalesce(e.splits_failed, false) THEN 'failed' WHEN h.history IS NULL THEN 'none' ELSE 'found' END AS split_status,
       CASE WHEN coalesce(e.splits_failed, false) THEN 0 ELSE coalesce(h.n_events, 0) END::INTEGER AS n_events
FROM securities s LEFT JOIN hist h ON h.code = s.code LEFT JOIN errs e ON e.code = s.code
"""

_BEST = """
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
)"""

_CLOSE_TEXT = "CASE WHEN {c} IS NULL OR {c} = 0 THEN 'N/A' ELSE round_even({c}, 1)::DECIMAL(38,1)::VARCHAR END"

NEAREST_CLOSE_SQL = f"""
WITH {_BEST}
SELECT s.code, TIMESTAMP '2026-06-19 00:00:00' AS target_ts, b.price_ts, b.close
FROM securities s LEFT JOIN best b ON b.code = s.code
"""

CLOSE_TEXT_SQL = f"""
WITH {_BEST}
SELECT s.code, b.close, {_CLOSE_TEXT.format(c="b.close")} AS close_text
FROM securities s LEFT JOIN best b ON b.code = s.code
"""

_ROW = f"""
row AS (
  SELECT c.code,
         CASE WHEN coalesce(e.prices_failed, false) THEN '取得失敗(' || c.code || ')'
              WHEN coalesce(e.name_failed, false) OR s.code IS NULL THEN '不明(' || c.code || ')'
              ELSE coalesce(nullif(s.long_name, ''), nullif(s.short_name, ''), '不明(' || c.code || ')') END AS name,
         CASE WHEN coalesce(e.prices_failed, false) OR coalesce(e.splits_failed, false) THEN '取得失敗'
              ELSE coalesce(h.history, 'なし') END AS history,
         CASE WHEN coalesce(e.prices_failed, false) THEN 'N/A' ELSE {_CLOSE_TEXT.format(c="b.close")} END AS close,
         coalesce(e.prices_failed, false) AS failed
  FROM codes c LEFT JOIN securities s ON s.code = c.code LEFT JOIN hist h ON h.code = c.code
       LEFT JOIN best b ON b.code = c.code LEFT JOIN errs e ON e.code = c.code
)"""

MARKET_SPLIT_REPORT_SQL = f"""
WITH {_HIST}, {_BEST}, codes AS (SELECT code FROM securities), {_ROW}
SELECT code, name, history, close FROM row
"""

_LIST_ROWS = f"""
WITH {_HIST}, {_BEST},
uni AS (SELECT list_id, code, min(ord) AS ord FROM ({_CLEAN_LIST}) WHERE code <> '' GROUP BY list_id, code),
codes AS (SELECT DISTINCT code FROM uni), {_ROW},
rep AS (SELECT u.list_id, u.ord, r.* FROM uni u JOIN row r ON r.code = u.code)
"""

SPLIT_REPORT_SQL = _LIST_ROWS + "SELECT list_id, ord, code, name, history, close FROM rep"

SECURITIES_WITH_SPLITS_SQL = _LIST_ROWS + """
SELECT list_id, ord, code, name, history, close FROM rep WHERE history NOT IN ('なし', '取得失敗')
"""

RUN_SUMMARY_SQL = _LIST_ROWS + """
SELECT list_id, count(*) AS total, count(*) FILTER (WHERE NOT failed) AS succeeded,
       count(*) FILTER (WHERE failed) AS failed,
       count(*) FILTER (WHERE history NOT IN ('なし', '取得失敗')) AS with_splits
FROM rep GROUP BY list_id
"""

FAILURE_ROWS_SQL = """
SELECT code, '取得失敗(' || code || ')' AS name, '取得失敗' AS history, 'N/A' AS close, count(*) AS n_errors
FROM fetch_errors WHERE stage = 'prices' GROUP BY code
"""

ERROR_REPORT_SQL = f"""
WITH uni AS (SELECT DISTINCT list_id, code FROM ({_CLEAN_LIST}) WHERE code <> '')
SELECT u.list_id, u.code, f.message, count(*) AS n
FROM uni u JOIN fetch_errors f ON f.code = u.code AND f.stage = 'prices'
GROUP BY u.list_id, u.code, f.message
"""

INPUT_ORDER_SQL = f"""
WITH uni AS (SELECT list_id, code, min(ord) AS ord FROM ({_CLEAN_LIST}) WHERE code <> '' GROUP BY list_id, code)
SELECT list_id, code, ord, row_number() OVER (PARTITION BY list_id ORDER BY ord, code)::INTEGER AS position FROM uni
"""

EXCHANGE_SYMBOL_SQL = "SELECT code, code || '.T' AS symbol FROM securities"

LOCAL_TIME_SQL = """
SELECT code, ex_ts, timezone('Asia/Tokyo', ex_ts) AS ex_local, CAST(timezone('Asia/Tokyo', ex_ts) AS DATE) AS ex_date
FROM (SELECT DISTINCT code, ex_ts FROM splits)
"""

PRICE_HISTORY_SQL = """
SELECT code, bar_ts, open, high, low, close, volume FROM (
  SELECT code, timezone('Asia/Tokyo', ts) AS bar_ts, open, high, low, close, volume,
         row_number() OVER (PARTITION BY code, ts ORDER BY received_at DESC, close DESC NULLS LAST,
                            open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, volume DESC NULLS LAST) AS rn
  FROM prices
  WHERE timezone('Asia/Tokyo', ts) >= TIMESTAMP '2026-06-15 00:00:00'
    AND timezone('Asia/Tokyo', ts) < TIMESTAMP '2026-06-21 00:00:00'
) WHERE rn = 1
"""

_MERGED = """
merged AS (
  SELECT * FROM (
    SELECT code, CAST(timezone('Asia/Tokyo', ts) AS DATE) AS bar_date, open, high, low, close, volume, received_at,
           row_number() OVER (PARTITION BY code, CAST(timezone('Asia/Tokyo', ts) AS DATE)
                              ORDER BY received_at DESC, close DESC NULLS LAST, open DESC NULLS LAST,
                                       high DESC NULLS LAST, low DESC NULLS LAST, volume DESC NULLS LAST) AS rn
    FROM prices
  ) WHERE rn = 1
)"""

PRICE_BAR_MERGE_SQL = f"""
WITH {_MERGED},
stats AS (
  SELECT code, CAST(timezone('Asia/Tokyo', ts) AS DATE) AS bar_date, count(*) AS n_rows,
         count(DISTINCT close) + max(CASE WHEN close IS NULL THEN 1 ELSE 0 END) > 1 AS corrected
  FROM prices GROUP BY 1, 2
)
SELECT m.code, m.bar_date, m.open, m.high, m.low, m.close, m.volume, m.received_at, s.n_rows, s.corrected
FROM merged m JOIN stats s ON s.code = m.code AND s.bar_date = m.bar_date
"""

PRICE_QUALITY_FLAGS_SQL = f"""
WITH {_MERGED}
SELECT code, bar_date, 'null_close' AS issue FROM merged WHERE close IS NULL
UNION ALL SELECT code, bar_date, 'zero_close' FROM merged WHERE close = 0
UNION ALL SELECT code, bar_date, 'bad_range' FROM merged WHERE low > high
UNION ALL SELECT code, bar_date, 'close_outside' FROM merged WHERE close IS NOT NULL AND close <> 0 AND (close < low OR close > high)
UNION ALL SELECT code, bar_date, 'null_volume' FROM merged WHERE volume IS NULL
"""

MISSING_BARS_SQL = """
WITH dated AS (SELECT DISTINCT code, CAST(timezone('Asia/Tokyo', ts) AS DATE) AS d FROM prices),
cal AS (SELECT DISTINCT d FROM dated),
span AS (SELECT code, min(d) AS lo, max(d) AS hi FROM dated GROUP BY code)
SELECT s.code, c.d AS missing_date
FROM span s JOIN cal c ON c.d BETWEEN s.lo AND s.hi
WHERE NOT EXISTS (SELECT 1 FROM dated x WHERE x.code = s.code AND x.d = c.d)
"""

STALE_PRICES_SQL = """
WITH last AS (
  SELECT code, max(CAST(timezone('Asia/Tokyo', ts) AS DATE)) AS last_bar_date FROM prices
  WHERE CAST(timezone('Asia/Tokyo', ts) AS DATE) <= DATE '2026-06-19' GROUP BY code
)
SELECT s.code, l.last_bar_date, (DATE '2026-06-19' - l.last_bar_date)::INTEGER AS days_stale,
       CASE WHEN l.last_bar_date IS NULL THEN 'no_bars'
            WHEN s.delisted_on <= DATE '2026-06-19' THEN 'delisted'
            WHEN DATE '2026-06-19' - l.last_bar_date > 5 THEN 'stale'
            ELSE 'fresh' END AS state
FROM securities s LEFT JOIN last l ON l.code = s.code
"""

SPLIT_ANOMALIES_SQL = """
SELECT code, ex_local, ratio,
       ratio IS NULL OR isnan(ratio) OR ratio < 0.001 OR ratio > 1000 AS is_anomalous
FROM (SELECT DISTINCT code, timezone('Asia/Tokyo', ex_ts) AS ex_local, ratio FROM splits)
"""

SPLIT_CONFLICTS_SQL = """
SELECT code, ex_date, list_sort(list(ratio)) AS ratios FROM (
  SELECT DISTINCT code, CAST(timezone('Asia/Tokyo', ex_ts) AS DATE) AS ex_date, ratio FROM splits WHERE ratio IS NOT NULL
) GROUP BY code, ex_date HAVING count(*) >= 2
"""

SPLIT_CALENDAR_SQL = """
SELECT CAST(date_trunc('month', ex_local) AS DATE) AS month, count(*) AS n_events,
       count(*) FILTER (WHERE ratio > 1) AS n_forward, count(*) FILTER (WHERE ratio < 1) AS n_reverse,
       count(DISTINCT code) AS n_codes
FROM (SELECT DISTINCT code, timezone('Asia/Tokyo', ex_ts) AS ex_local, ratio FROM splits)
WHERE NOT isnan(ratio) AND ratio >= 0.001 AND ratio <= 1000
GROUP BY 1
"""

ADJUSTED_CLOSE_SQL = """
WITH bars AS (
  SELECT code, bar_ts, close FROM (
    SELECT code, timezone('Asia/Tokyo', ts) AS bar_ts, close,
           row_number() OVER (PARTITION BY code, ts ORDER BY received_at DESC, close DESC NULLS LAST) AS rn
    FROM prices
  ) WHERE rn = 1
),
ev AS (
  SELECT DISTINCT code, timezone('Asia/Tokyo', ex_ts) AS ex_local, ratio FROM splits
  WHERE NOT isnan(ratio) AND ratio >= 0.001 AND ratio <= 1000
    AND timezone('Asia/Tokyo', ex_ts) <= TIMESTAMP '2026-06-19 00:00:00'
)
SELECT b.code, b.bar_ts, b.close, b.close::DOUBLE / coalesce(product(e.ratio), 1.0) AS adj_close
FROM bars b LEFT JOIN ev e ON e.code = b.code AND e.ex_local > b.bar_ts
GROUP BY b.code, b.bar_ts, b.close
"""

_USABLE = f"""
WITH {_MERGED},
ok AS (SELECT code, bar_date, close FROM merged WHERE close IS NOT NULL AND close <> 0)"""

UNRECORDED_SPLIT_CHECK_SQL = _USABLE + """,
steps AS (
  SELECT code, lag(bar_date) OVER w AS prev_date, bar_date, lag(close) OVER w AS prev_close, close
  FROM ok WINDOW w AS (PARTITION BY code ORDER BY bar_date)
),
ev AS (SELECT DISTINCT code, CAST(timezone('Asia/Tokyo', ex_ts) AS DATE) AS ex_date FROM splits WHERE ratio IS NOT NULL)
SELECT code, prev_date, bar_date, prev_close, close, prev_close::DOUBLE / close::DOUBLE AS implied_ratio
FROM steps s
WHERE prev_date IS NOT NULL
  AND (prev_close::DOUBLE / close::DOUBLE >= 1.5 OR prev_close::DOUBLE / close::DOUBLE <= 1.0 / 1.5)
  AND NOT EXISTS (SELECT 1 FROM ev WHERE ev.code = s.code AND ev.ex_date > s.prev_date AND ev.ex_date <= s.bar_date)
"""

SPLIT_PRICE_CHECK_SQL = _USABLE + """,
ev AS (
  SELECT DISTINCT code, CAST(timezone('Asia/Tokyo', ex_ts) AS DATE) AS ex_date, ratio FROM splits
  WHERE ratio IS NOT NULL AND NOT isnan(ratio) AND NOT isinf(ratio)
),
pairs AS (
  SELECT e.code, e.ex_date, e.ratio,
         (SELECT close FROM ok WHERE ok.code = e.code AND ok.bar_date < e.ex_date ORDER BY bar_date DESC LIMIT 1) AS before_close,
         (SELECT close FROM ok WHERE ok.code = e.code AND ok.bar_date >= e.ex_date ORDER BY bar_date LIMIT 1) AS after_close
  FROM ev e
)
SELECT code, ex_date, ratio, before_close, after_close,
       before_close::DOUBLE / after_close::DOUBLE AS implied_ratio,
       before_close::DOUBLE / after_close::DOUBLE / ratio - 1 AS rel_error,
       abs(before_close::DOUBLE / after_close::DOUBLE / ratio - 1) <= 0.25 AS consistent
FROM pairs WHERE before_close IS NOT NULL AND after_close IS NOT NULL
"""

SPLIT_REPORT_EXPORT_SQL = MARKET_SPLIT_REPORT_SQL

_SAVED = f"""
WITH {_HIST}, {_BEST}, codes AS (SELECT code FROM securities), {_ROW},
found AS (SELECT code, history FROM row WHERE history NOT IN ('なし', '取得失敗')),
labels AS (
  SELECT code, unnest(regexp_extract_all(history, '\\d{{4}}/\\d{{2}} 1:\\S+')) AS label,
         generate_subscripts(regexp_extract_all(history, '\\d{{4}}/\\d{{2}} 1:\\S+'), 1) AS seq
  FROM found
),
parsed AS (
  SELECT code, seq::INTEGER AS seq,
         make_date(substr(label, 1, 4)::INTEGER, substr(label, 6, 2)::INTEGER, 1) AS month,
         TRY_CAST(substr(label, 11) AS DOUBLE) AS ratio
  FROM labels
)"""

PARSE_SPLIT_HISTORY_SQL = _SAVED.replace(
    "codes AS (SELECT code FROM securities), " + _ROW + ",",
    "codes AS (SELECT code FROM securities), " + _ROW.replace(
        "CASE WHEN coalesce(e.prices_failed, false) OR coalesce(e.splits_failed, false) THEN '取得失敗'",
        "CASE WHEN coalesce(e.splits_failed, false) THEN '取得失敗'") + ",",
) + "SELECT code, seq, month, ratio FROM parsed"

VALUATION_FROM_SAVED_REPORT_SQL = _SAVED + """,
fac AS (
  SELECT code, product(ratio) AS factor,
         bool_or(isnan(ratio) OR ratio < 0.001 OR ratio > 1000 OR ratio IS NULL) AS has_anomaly
  FROM parsed GROUP BY code
),
marks AS (
  SELECT r.code, coalesce(f.factor, 1.0) AS factor, coalesce(f.has_anomaly, false) AS has_anomaly,
         CASE WHEN r.close <> 'N/A' THEN TRY_CAST(r.close AS DECIMAL(18,1)) END AS close_num,
         r.history = '取得失敗' AS no_history
  FROM row r LEFT JOIN fac f ON f.code = r.code
),
pos AS (
  SELECT portfolio_id, code, sum(quantity) AS quantity, sum(base_value) AS base_value
  FROM (SELECT DISTINCT portfolio_id, account, code, name, quantity, base_value FROM holdings)
  GROUP BY portfolio_id, code
),
st AS (
  SELECT p.*, m.factor, m.close_num,
         CASE WHEN m.code IS NULL OR m.no_history THEN 'no_history'
              WHEN m.has_anomaly THEN 'split_anomaly'
              WHEN p.quantity IS NULL THEN 'no_quantity'
              WHEN m.close_num IS NULL THEN 'no_price' ELSE 'valued' END AS status
  FROM pos p LEFT JOIN marks m ON m.code = p.code
),
v AS (
  SELECT portfolio_id, code, status,
         CASE WHEN status = 'valued' THEN quantity::DOUBLE * factor END AS adj_quantity,
         CASE WHEN status = 'valued' THEN quantity::DOUBLE * factor * close_num::DOUBLE END AS value,
         base_value
  FROM st
)
SELECT portfolio_id, code, status, adj_quantity, value, value - base_value::DOUBLE AS pnl,
       CASE WHEN base_value <> 0 THEN 100.0 * (value - base_value::DOUBLE) / base_value::DOUBLE END AS pnl_pct
FROM v
"""
