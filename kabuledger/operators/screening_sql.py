"""Plain SQL statements of the fundamentals and dividend-screen queries, for cross-checking.

Written for an embedded SQL engine (DuckDB) over the landed tables
registered as views under their own names.
"""

_LATEST = """
cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY code ORDER BY fetched_at DESC, received_at DESC, price DESC NULLS LAST,
                                 dps DESC NULLS LAST, market_cap DESC NULLS LAST) AS rn,
           count(DISTINCT fetched_at) OVER (PARTITION BY code) AS n_snapshots
    FROM fundamentals
  ) WHERE rn = 1
)"""

LATEST_FUNDAMENTALS_SQL = f"""
WITH {_LATEST}
SELECT code, fetched_at, price, dps, market_cap, per, pbr, roe, yield_pct, equity_ratio, operating_margin, n_snapshots
FROM cur
"""

_YIELD = "CASE WHEN {p} > 0 AND {d} IS NOT NULL THEN {d}::DOUBLE * 100.0 / {p}::DOUBLE END"
_FLAG = """CASE WHEN {y} IS NULL THEN 'unknown' WHEN {y} >= 30 THEN 'exclude' WHEN {y} >= 15 THEN 'suspect'
               WHEN {y} >= 8 THEN 'check' ELSE 'ok' END"""

DIVIDEND_YIELD_SQL = f"""
SELECT code, fetched_at, {_YIELD.format(p="price", d="dps")} AS yield_pct, yield_pct AS provider_yield FROM (
  SELECT *, row_number() OVER (PARTITION BY code, fetched_at ORDER BY received_at DESC, price DESC NULLS LAST,
                               dps DESC NULLS LAST) AS rn
  FROM fundamentals
) WHERE rn = 1
"""

YIELD_FLAGS_SQL = f"""
WITH {_LATEST}
SELECT code, {_YIELD.format(p="price", d="dps")} AS yield_pct,
       {_FLAG.format(y=_YIELD.format(p="price", d="dps"))} AS yield_flag
FROM cur
"""

_GRADES = """
m AS (
  SELECT code, 'per' AS metric, per AS value,
         CASE WHEN per IS NULL OR isnan(per) OR per <= 0 THEN NULL WHEN per < 10 THEN 'S' WHEN per < 15 THEN 'A'
              WHEN per < 20 THEN 'B' WHEN per < 30 THEN 'C' ELSE 'D' END AS grade, {keys} FROM src
  UNION ALL
  SELECT code, 'pbr', pbr,
         CASE WHEN pbr IS NULL OR isnan(pbr) OR pbr <= 0 THEN NULL WHEN pbr < 0.8 THEN 'S' WHEN pbr < 1.2 THEN 'A'
              WHEN pbr < 2 THEN 'B' WHEN pbr < 4 THEN 'C' ELSE 'D' END, {keys} FROM src
  UNION ALL
  SELECT code, 'roe', roe,
         CASE WHEN roe IS NULL OR isnan(roe) THEN NULL WHEN roe >= 15 THEN 'S' WHEN roe >= 10 THEN 'A'
              WHEN roe >= 8 THEN 'B' WHEN roe >= 5 THEN 'C' ELSE 'D' END, {keys} FROM src
  UNION ALL
  SELECT code, 'yield', yield_pct,
         CASE WHEN yield_pct IS NULL OR isnan(yield_pct) THEN NULL WHEN yield_pct >= 4 THEN 'S' WHEN yield_pct >= 3 THEN 'A'
              WHEN yield_pct >= 2 THEN 'B' WHEN yield_pct >= 1 THEN 'C' ELSE 'D' END, {keys} FROM src
  UNION ALL
  SELECT code, 'equity_ratio', equity_ratio,
         CASE WHEN equity_ratio IS NULL OR isnan(equity_ratio) THEN NULL WHEN equity_ratio >= 70 THEN 'S'
              WHEN equity_ratio >= 50 THEN 'A' WHEN equity_ratio >= 35 THEN 'B' WHEN equity_ratio >= 20 THEN 'C'
              ELSE 'D' END, {keys} FROM src
  UNION ALL
  SELECT code, 'operating_margin', operating_margin,
         CASE WHEN operating_margin IS NULL OR isnan(operating_margin) THEN NULL WHEN operating_margin >= 20 THEN 'S'
              WHEN operating_margin >= 10 THEN 'A' WHEN operating_margin >= 5 THEN 'B' WHEN operating_margin >= 2 THEN 'C'
              ELSE 'D' END, {keys} FROM src
),
o AS (
  SELECT code, {keys}, avg(CASE grade WHEN 'S' THEN 5 WHEN 'A' THEN 4 WHEN 'B' THEN 3 WHEN 'C' THEN 2 WHEN 'D' THEN 1 END)::DOUBLE AS score,
         count(grade)::INTEGER AS n_metrics
  FROM m GROUP BY code, {keys}
),
og AS (
  SELECT *, CASE WHEN score IS NULL THEN NULL WHEN score >= 4.5 THEN 'S' WHEN score >= 3.5 THEN 'A'
                 WHEN score >= 2.5 THEN 'B' WHEN score >= 1.5 THEN 'C' ELSE 'D' END AS grade
  FROM o
)"""

METRIC_GRADES_SQL = f"""
WITH {_LATEST}, src AS (SELECT *, 0 AS k FROM cur), {_GRADES.format(keys="k")}
SELECT code, metric, value, grade FROM m
"""

OVERALL_GRADE_SQL = f"""
WITH {_LATEST}, src AS (SELECT *, 0 AS k FROM cur), {_GRADES.format(keys="k")}
SELECT code, score, grade, n_metrics FROM og
"""

GRADE_CHANGES_SQL = f"""
WITH src AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY code, fetched_at ORDER BY received_at DESC, price DESC NULLS LAST,
                                 dps DESC NULLS LAST) AS rn
    FROM fundamentals
  ) WHERE rn = 1
), {_GRADES.format(keys="fetched_at")},
seq AS (
  SELECT code, fetched_at, score, grade, lag(grade) OVER w AS prev_grade, row_number() OVER w AS n
  FROM og WINDOW w AS (PARTITION BY code ORDER BY fetched_at)
)
SELECT code, fetched_at, prev_grade, grade, score FROM seq WHERE n > 1 AND grade IS DISTINCT FROM prev_grade
"""

HOLDINGS_GRADES_SQL = f"""
WITH {_LATEST}, src AS (SELECT *, 0 AS k FROM cur), {_GRADES.format(keys="k")},
pos AS (
  SELECT portfolio_id, code, sum(base_value)::DECIMAL(28,4) AS base_value
  FROM (SELECT DISTINCT portfolio_id, account, code, name, quantity, base_value FROM holdings)
  GROUP BY portfolio_id, code
)
SELECT p.portfolio_id, p.code, p.base_value, g.score, g.grade, coalesce(g.n_metrics, 0)::INTEGER AS n_metrics
FROM pos p LEFT JOIN og g ON g.code = p.code
"""

_BEN = """
pages AS (
  SELECT code, page_id, html FROM (
    SELECT *, row_number() OVER (PARTITION BY code ORDER BY fetched_at DESC, page_id DESC) AS rn
    FROM benefit_pages WHERE status = 200
  ) WHERE rn = 1
),
parsed AS (
  SELECT code, page_id,
         regexp_matches(html, 'id\\s*=\\s*["'']yutai["'']') AS has_section,
         regexp_matches(html, '(?s)<th[^>]*>\\s*優待内容\\s*</th>\\s*<td[^>]*>(.*?)</td>') AS has_row,
         regexp_extract(html, '(?s)<th[^>]*>\\s*優待内容\\s*</th>\\s*<td[^>]*>(.*?)</td>', 1) AS cell,
         regexp_extract(html, '(?s)<th[^>]*>\\s*必要株数\\s*</th>\\s*<td[^>]*>(.*?)</td>', 1) AS shares
  FROM pages
),
ben AS (
  SELECT code, page_id,
         CASE WHEN has_section AND has_row THEN true WHEN has_section THEN false END AS has_benefit,
         CASE WHEN has_section AND has_row THEN
           trim(regexp_replace(
             replace(replace(replace(replace(replace(replace(
               regexp_replace(regexp_replace(cell, '(?i)<br\\s*/?>', ' ', 'g'), '<[^>]*>', '', 'g'),
               '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&nbsp;', ' '), '&amp;', '&'),
             '[\\s　]+', ' ', 'g'))
         END AS benefit_text,
         CASE WHEN has_section AND has_row THEN
           TRY_CAST(nullif(regexp_extract(replace(translate(shares, '０１２３４５６７８９，', '0123456789,'), ',', ''), '(\\d+)', 1), '') AS INTEGER)
         END AS min_shares
  FROM parsed
)"""

EXTRACT_BENEFITS_SQL = f"""
WITH {_BEN}
SELECT code, page_id, has_benefit, benefit_text, min_shares FROM ben
"""

_REPORT = f"""
WITH {_LATEST}, {_BEN},
r0 AS (
  SELECT s.code, c.price, c.dps, c.per, c.pbr, c.market_cap, b.has_benefit, b.benefit_text, b.min_shares,
         {_YIELD.format(p="c.price", d="c.dps")} AS yield_pct
  FROM {{codes}} s LEFT JOIN cur c ON c.code = s.code LEFT JOIN ben b ON b.code = s.code
),
r1 AS (
  SELECT *, {_FLAG.format(y="yield_pct")} AS yield_flag,
         coalesce(yield_pct > 0 AND yield_pct < 15, false) AS dividend_ok,
         coalesce(has_benefit AND min_shares IS NOT NULL, false) AS benefit_ok
  FROM r0
),
rep AS (
  SELECT *, dividend_ok AND benefit_ok AS overall_ok,
         CASE WHEN yield_flag = 'exclude' THEN 'exclude' WHEN yield_flag IN ('check', 'suspect') THEN 'review'
              WHEN dividend_ok OR benefit_ok THEN 'publish' ELSE 'omit' END AS publication
  FROM r1
)"""

DIVIDEND_REPORT_SQL = _REPORT.format(codes="securities") + """
SELECT code, price, yield_pct, dps, per, pbr, market_cap, has_benefit, benefit_text, min_shares, yield_flag FROM rep
"""

RANKING_ELIGIBILITY_SQL = _REPORT.format(codes="securities") + """
SELECT code, dividend_ok, benefit_ok, overall_ok FROM rep
"""

PUBLICATION_CLASS_SQL = _REPORT.format(codes="securities") + """
SELECT code, yield_flag, publication FROM rep
"""

RANKINGS_SQL = _REPORT.format(codes="securities") + """,
c AS (
  SELECT 'dividend' AS ranking, code, yield_pct AS metric, -yield_pct AS k FROM rep WHERE dividend_ok
  UNION ALL SELECT 'overall', code, yield_pct, -yield_pct FROM rep WHERE overall_ok
  UNION ALL SELECT 'benefit', code, price::DOUBLE * min_shares::DOUBLE, price::DOUBLE * min_shares::DOUBLE FROM rep WHERE benefit_ok
),
r AS (SELECT *, row_number() OVER (PARTITION BY ranking ORDER BY k ASC NULLS LAST, code)::INTEGER AS rank FROM c)
SELECT ranking, rank, code, metric FROM r WHERE rank <= 50
"""

DIVIDEND_SCREEN_SQL = _REPORT.format(
    codes="(SELECT DISTINCT upper(trim(code)) AS code FROM watchlist WHERE upper(trim(code)) <> '')"
) + """,
uni AS (SELECT list_id, upper(trim(code)) AS code, min(ord) AS ord FROM watchlist
        WHERE upper(trim(code)) <> '' GROUP BY 1, 2)
SELECT u.list_id, u.ord, u.code, r.price, r.dps, r.yield_pct, r.per, r.pbr, r.market_cap, r.has_benefit,
       r.benefit_text, r.min_shares, r.yield_flag, r.dividend_ok, r.benefit_ok, r.overall_ok, r.publication
FROM uni u JOIN rep r ON r.code = u.code
"""

BENEFIT_QUALIFICATION_SQL = f"""
WITH {_BEN},
ev AS (
  SELECT DISTINCT code, timezone('Asia/Tokyo', ex_ts) AS ex_local, ratio FROM splits WHERE ratio IS NOT NULL
),
fac AS (
  SELECT code, product(ratio) FILTER (WHERE NOT isnan(ratio) AND ratio >= 0.001 AND ratio <= 1000) AS factor
  FROM ev WHERE ex_local BETWEEN TIMESTAMP '2014-12-31 00:00:00' AND TIMESTAMP '2026-06-19 00:00:00'
  GROUP BY code
),
pos AS (
  SELECT portfolio_id, code, sum(quantity) AS quantity
  FROM (SELECT DISTINCT portfolio_id, account, code, name, quantity, base_value FROM holdings)
  GROUP BY portfolio_id, code
),
adj AS (
  SELECT p.portfolio_id, p.code, p.quantity::DOUBLE * coalesce(f.factor, 1.0) AS adj_quantity
  FROM pos p LEFT JOIN fac f ON f.code = p.code WHERE p.quantity IS NOT NULL
)
SELECT a.portfolio_id, a.code, a.adj_quantity, b.min_shares,
       CASE WHEN b.min_shares IS NOT NULL THEN a.adj_quantity >= b.min_shares END AS qualifies,
       CASE WHEN b.min_shares IS NOT NULL THEN greatest(b.min_shares - a.adj_quantity, 0.0) END AS shares_short
FROM adj a JOIN ben b ON b.code = a.code AND b.has_benefit
"""
