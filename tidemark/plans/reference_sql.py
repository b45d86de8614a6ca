"""Reference SQL (DuckDB dialect) stating what several jobs return, over the raw tables
registered as views under their own names.  The test suite runs each statement and
compares it with the Spark job.  The run date is fixed at 2026-05-11."""

# Shared steps: the run-date context and the hedge job's input slices.
_CONTEXT = """
dates AS (
  SELECT * FROM dim_members WHERE dimension = 'date' AND ingestion_ts =
    (SELECT max(ingestion_ts) FROM dim_members WHERE dimension = 'date')),
ctx AS (
  SELECT previous_quarter_end_date AS q,
         CAST(last_day(previous_quarter_end_date) + INTERVAL 1 DAY AS DATE) AS f
  FROM dates WHERE member_key = 20260511)
"""

_HEDGE = _CONTEXT + """,
feed_slice AS (
  SELECT e.* FROM dv01_exposures e, ctx WHERE e.inception_date = ctx.f AND e.ingestion_ts =
    (SELECT max(x.ingestion_ts) FROM dv01_exposures x WHERE x.feed = e.feed AND x.inception_date = ctx.f)),
long AS (
  SELECT upper(trim(program_code)) AS program_code,
         CASE WHEN regexp_full_match(trim(legal_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(legal_id) AS INTEGER) END AS legal_id,
         upper(trim(security_currency)) AS security_currency,
         CAST(regexp_extract(col, 'dv01_([0-9]+)m', 1) AS INTEGER) / 12.0 AS tenor, dv01
  FROM feed_slice UNPIVOT INCLUDE NULLS (dv01 FOR col IN (dv01_1m, dv01_3m, dv01_6m, dv01_12m,
        dv01_24m, dv01_36m, dv01_60m, dv01_84m, dv01_120m, dv01_180m, dv01_240m, dv01_300m, dv01_360m))),
positions AS (
  SELECT program_code, legal_id, security_currency, tenor, sum(coalesce(dv01, 0)) AS total_dv01
  FROM long GROUP BY ALL),
pmap AS (
  SELECT upper(trim(program_code)) AS program_code,
         CASE WHEN regexp_full_match(trim(legal_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(legal_id) AS INTEGER) END AS legal_id,
         upper(trim(security_currency)) AS security_currency, max(lowest_level_portfolio_name) AS lowest_level_portfolio_name
  FROM portfolio_map WHERE ingestion_ts = (SELECT max(ingestion_ts) FROM portfolio_map) GROUP BY 1, 2, 3),
hier_rows AS (
  SELECT *, trim(regexp_replace(upper(lowest_level_portfolio_name), '[ \\-]+', ' ', 'g')) AS portfolio_key
  FROM portfolio_hierarchy WHERE ingestion_ts = (SELECT max(ingestion_ts) FROM portfolio_hierarchy)),
hier AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY portfolio_key
      ORDER BY reporting_date_key DESC, tax_rate DESC NULLS LAST) AS rn FROM hier_rows) WHERE rn = 1),
fx_slice AS (
  SELECT f.* FROM fx_rates f, ctx WHERE f.date = ctx.q AND f.ingestion_ts =
    (SELECT max(x.ingestion_ts) FROM fx_rates x WHERE x.date = ctx.q)),
fx0 AS (SELECT upper(trim(code)) AS code, max(bs_rate) AS fx_rate FROM fx_slice GROUP BY 1),
fx AS (SELECT * FROM fx0 UNION ALL SELECT 'CAD', 1.0 WHERE NOT EXISTS (SELECT 1 FROM fx0 WHERE code = 'CAD')),
partial AS (
  SELECT p.program_code, p.legal_id, p.security_currency, p.tenor,
         CASE WHEN p.program_code IN ('FI_21', 'FI_22', 'FI_23') THEN 'bond'
              WHEN p.program_code = 'LB_10' THEN 'liability'
              WHEN p.program_code = 'BK_30' THEN 'bank' END AS asset_holding,
         m.lowest_level_portfolio_name, p.total_dv01, fx.fx_rate, h.tax_rate,
         coalesce(p.total_dv01 * fx.fx_rate * (1 - h.tax_rate), 0) AS partial_dv01
  FROM positions p
  LEFT JOIN pmap m ON m.program_code = p.program_code AND m.legal_id = p.legal_id
                  AND m.security_currency = p.security_currency
  LEFT JOIN hier h ON h.portfolio_key = trim(regexp_replace(upper(m.lowest_level_portfolio_name), '[ \\-]+', ' ', 'g'))
  LEFT JOIN fx ON fx.code = p.security_currency),
shock_slice AS (
  SELECT s.* FROM ear_shocks s, ctx WHERE s.effective_date = ctx.q AND s.ingestion_ts =
    (SELECT max(x.ingestion_ts) FROM ear_shocks x WHERE x.effective_date = ctx.q)),
shocks AS (
  SELECT upper(trim(currency)) AS currency, round(tenor, 6) AS tenor, scenario, max(shocks) AS shock
  FROM shock_slice GROUP BY 1, 2, 3),
avg_slice AS (
  SELECT a.* FROM avg_shocks a, ctx WHERE a.reporting_date = ctx.q AND a.ingestion_ts =
    (SELECT max(x.ingestion_ts) FROM avg_shocks x WHERE x.reporting_date = ctx.q)),
avgs AS (
  SELECT upper(trim(currency)) AS currency, CAST(trim(scenario) AS BIGINT) AS scenario, max(avg_shocks) AS avg_shock
  FROM avg_slice GROUP BY 1, 2),
gamma_slice AS (
  SELECT g.* FROM ir_gamma g, ctx WHERE g.reporting_date = ctx.q AND g.ingestion_ts =
    (SELECT max(x.ingestion_ts) FROM ir_gamma x WHERE x.reporting_date = ctx.q)),
gammas AS (
  SELECT trim(regexp_replace(upper(gtd_tam_segment), '[ \\-]+', ' ', 'g')) AS seg,
         upper(trim(currency_code)) AS currency, max(ir_gamma) AS gamma FROM gamma_slice GROUP BY 1, 2),
groups AS (
  SELECT security_currency, asset_holding, lowest_level_portfolio_name, legal_id, round(tenor, 6) AS tenor,
         sum(partial_dv01) AS amount FROM partial GROUP BY ALL),
resolved AS (
  SELECT g.*,
         CASE WHEN g.security_currency IN (SELECT currency FROM shocks) THEN g.security_currency ELSE 'USD' END AS shock_ccy,
         CASE WHEN g.security_currency IN (SELECT currency FROM avgs) THEN g.security_currency ELSE 'USD' END AS avg_ccy
  FROM groups g),
pairs AS (
  SELECT r.security_currency, r.asset_holding, r.lowest_level_portfolio_name, r.legal_id, r.avg_ccy,
         s.scenario, 100 * sum(r.amount * s.shock) AS linear, count(*) AS tenors_used
  FROM resolved r JOIN shocks s ON s.currency = r.shock_ccy AND s.tenor = r.tenor AND s.shock IS NOT NULL
  GROUP BY ALL),
group_gamma AS (
  SELECT DISTINCT p.security_currency, p.lowest_level_portfolio_name, coalesce(g.gamma, 0) AS gamma
  FROM (SELECT DISTINCT security_currency, lowest_level_portfolio_name FROM partial) p
  LEFT JOIN hier h ON h.portfolio_key = trim(regexp_replace(upper(p.lowest_level_portfolio_name), '[ \\-]+', ' ', 'g'))
  LEFT JOIN gammas g ON g.seg = trim(regexp_replace(upper(h.tam_segment_name), '[ \\-]+', ' ', 'g'))
                    AND g.currency = p.security_currency),
legs AS (
  SELECT p.security_currency, p.asset_holding, p.lowest_level_portfolio_name, p.legal_id, p.scenario,
         CASE WHEN p.asset_holding = 'liability' THEN p.linear END AS liab_linear,
         CASE WHEN p.asset_holding = 'liability' THEN 0.5 * a.avg_shock * a.avg_shock * gg.gamma END AS liab_gamma,
         CASE WHEN p.asset_holding = 'bond' THEN p.linear END AS bond,
         CASE WHEN p.asset_holding = 'bank' THEN p.linear END AS bank
  FROM pairs p
  LEFT JOIN avgs a ON a.currency = p.avg_ccy AND a.scenario = p.scenario
  LEFT JOIN group_gamma gg ON gg.security_currency IS NOT DISTINCT FROM p.security_currency
                          AND gg.lowest_level_portfolio_name IS NOT DISTINCT FROM p.lowest_level_portfolio_name),
portfolio_losses AS (
  SELECT security_currency, asset_holding, lowest_level_portfolio_name, legal_id, scenario,
         coalesce(liab_linear, 0) AS liab_linear, coalesce(liab_gamma, 0) AS liab_gamma,
         coalesce(liab_linear + liab_gamma, 0) AS liab_total, coalesce(bond, 0) AS bond, coalesce(bank, 0) AS bank,
         coalesce(liab_linear + liab_gamma, 0) + coalesce(bond, 0) + coalesce(bank, 0) AS total
  FROM legs),
reporting AS (
  SELECT security_currency, scenario, sum(liab_linear) AS liab_linear, sum(liab_gamma) AS liab_gamma,
         sum(liab_linear) + sum(liab_gamma) AS liab_total, sum(bond) AS bond, sum(bank) AS bank,
         sum(liab_linear) + sum(liab_gamma) + sum(bond) + sum(bank) AS total
  FROM portfolio_losses GROUP BY ALL)
"""

PARTIAL_DV01_SQL = "WITH " + _HEDGE + "SELECT * FROM partial"

PORTFOLIO_LOSSES_SQL = "WITH " + _HEDGE + "SELECT * FROM portfolio_losses"

REPORTING_LOSSES_SQL = "WITH " + _HEDGE + "SELECT * FROM reporting"

# Nearest rank k = ceil(0.95 n) in integer arithmetic: (95 n + 99) // 100.
HEDGE_INEFFECTIVENESS_SQL = "WITH " + _HEDGE + """,
n AS (SELECT security_currency, count(DISTINCT scenario) AS n FROM reporting GROUP BY ALL),
measures_long AS (
  SELECT r.security_currency, m.measure, m.value, (95 * n.n + 99) // 100 AS k
  FROM reporting r JOIN n ON n.security_currency IS NOT DISTINCT FROM r.security_currency,
  LATERAL (VALUES ('liab_linear', r.liab_linear), ('liab_gamma', r.liab_gamma), ('liab_total', r.liab_total),
                  ('bond', r.bond), ('bank', r.bank), ('total', r.total)) m(measure, value)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY security_currency, measure ORDER BY value) AS rn FROM measures_long),
picked AS (SELECT security_currency, measure, value FROM ranked WHERE rn = k)
SELECT n.security_currency,
  coalesce(max(value) FILTER (WHERE measure = 'liab_linear'), 0) AS liab_linear,
  coalesce(max(value) FILTER (WHERE measure = 'liab_gamma'), 0) AS liab_gamma,
  coalesce(max(value) FILTER (WHERE measure = 'liab_total'), 0) AS liab_total,
  coalesce(max(value) FILTER (WHERE measure = 'bond'), 0) AS bond,
  coalesce(max(value) FILTER (WHERE measure = 'bank'), 0) AS bank,
  coalesce(max(value) FILTER (WHERE measure = 'total'), 0) AS total
FROM n LEFT JOIN picked p ON p.security_currency IS NOT DISTINCT FROM n.security_currency
GROUP BY n.security_currency
"""

PERCENTILE_SCENARIO_SQL = "WITH " + _HEDGE + """,
n AS (SELECT security_currency, count(DISTINCT scenario) AS n FROM reporting GROUP BY ALL),
ranked AS (
  SELECT r.security_currency, r.scenario, r.total, (95 * n.n + 99) // 100 AS k,
         row_number() OVER (PARTITION BY r.security_currency ORDER BY r.total, r.scenario) AS rn
  FROM reporting r JOIN n ON n.security_currency IS NOT DISTINCT FROM r.security_currency)
SELECT security_currency, scenario, total FROM ranked WHERE rn = k
"""

CURVE_MOVES_SQL = _CONTEXT.replace("dates AS", "WITH dates AS", 1) + """,
fd AS (SELECT max(reporting_date) AS f FROM par_curves),
today AS (SELECT c.* FROM par_curves c, fd WHERE c.reporting_date = fd.f AND c.ingestion_ts =
  (SELECT max(x.ingestion_ts) FROM par_curves x WHERE x.reporting_date = fd.f)),
base AS (SELECT c.* FROM par_curves c, ctx WHERE c.reporting_date = ctx.q AND c.ingestion_ts =
  (SELECT max(x.ingestion_ts) FROM par_curves x WHERE x.reporting_date = ctx.q))
SELECT t.currency_code, t.curve_name, t.tenor,
       round((max(t.parcurvevalue) - max(b.parcurvevalue)) * 100, 4) AS rate_change
FROM today t JOIN base b USING (currency_code, curve_name, tenor)
GROUP BY ALL
"""

AVERAGE_STRESS_BY_CURRENCY_SQL = """
SELECT currency, avg(shocks_bps) AS avg_shocks_bps, abs(avg(shocks_bps)) AS abs_avg_shocks_bps,
       count(*) AS rows
FROM stress_sizes
WHERE ingestion_ts = (SELECT max(ingestion_ts) FROM stress_sizes)
  AND is_urr = false AND scenario = 'FC'
GROUP BY currency
"""

LATEST_LOAD_PER_DATE_SQL = """
SELECT * FROM dv01_exposures e WHERE ingestion_ts =
  (SELECT max(x.ingestion_ts) FROM dv01_exposures x WHERE x.feed = e.feed AND x.inception_date = e.inception_date)
"""

LOAD_INVENTORY_SQL = """
WITH loads AS (
  SELECT 'dv01_exposures' AS table_name, inception_date AS business_date, ingestion_ts, count(*) AS rows FROM dv01_exposures GROUP BY ALL
  UNION ALL SELECT 'portfolio_map', NULL, ingestion_ts, count(*) FROM portfolio_map GROUP BY ALL
  UNION ALL SELECT 'portfolio_hierarchy', NULL, ingestion_ts, count(*) FROM portfolio_hierarchy GROUP BY ALL
  UNION ALL SELECT 'ear_shocks', effective_date, ingestion_ts, count(*) FROM ear_shocks GROUP BY ALL
  UNION ALL SELECT 'avg_shocks', reporting_date, ingestion_ts, count(*) FROM avg_shocks GROUP BY ALL
  UNION ALL SELECT 'ir_gamma', reporting_date, ingestion_ts, count(*) FROM ir_gamma GROUP BY ALL
  UNION ALL SELECT 'fx_rates', NULL, ingestion_ts, count(*) FROM fx_rates GROUP BY ALL
  UNION ALL SELECT 'par_curves', reporting_date, ingestion_ts, count(*) FROM par_curves GROUP BY ALL
  UNION ALL SELECT 'ref_weights', reporting_date, ingestion_ts, count(*) FROM ref_weights GROUP BY ALL
  UNION ALL SELECT 'gam_sensitivities', reporting_date, ingestion_ts, count(*) FROM gam_sensitivities GROUP BY ALL
  UNION ALL SELECT 'stress_sizes', NULL, ingestion_ts, count(*) FROM stress_sizes GROUP BY ALL
  UNION ALL SELECT 'dim_members', NULL, ingestion_ts, count(*) FROM dim_members GROUP BY ALL)
SELECT *, ingestion_ts = max(ingestion_ts) OVER (PARTITION BY table_name, business_date) AS is_current
FROM loads
"""

SCENARIO_LABELS_SQL = """
SELECT scenario_name,
       TRY_CAST(nullif(regexp_extract(scenario_name, 'RF\\s*([+-]?[0-9]+)', 1), '') AS INTEGER) AS sensitivity,
       TRY_CAST(nullif(regexp_extract(scenario_name, 'up to ([0-9]+)yr', 1), '') AS INTEGER) AS max_tenor,
       CASE WHEN starts_with(scenario_name, 'Partial') THEN 'PARTIAL' ELSE 'RF' END AS scenario_type,
       (regexp_full_match(scenario_name, 'Partial RF[+-](50|100), all tenors up to (2|5|7|10|20)yr')
        OR scenario_name IN ('RF +50bps', 'RF +100bps', 'RF +200bps', 'RF -50bps', 'RF -100bps', 'RF -200bps')) AS accepted,
       count(*) AS rows
FROM gam_sensitivities WHERE scenario_name IS NOT NULL GROUP BY scenario_name
"""

EXPOSURE_BY_CURRENCY_TENOR_SQL = "WITH " + _HEDGE + """
SELECT security_currency, asset_holding, tenor, sum(partial_dv01) AS partial_dv01,
       sum(total_dv01) AS total_dv01, count(*) AS positions
FROM partial GROUP BY ALL
"""

FX_SNAPSHOT_SQL = "WITH " + _HEDGE + "SELECT code, fx_rate FROM fx"

SHOCK_CUBE_COVERAGE_SQL = "WITH " + _HEDGE + """,
per AS (
  SELECT upper(trim(currency)) AS currency, round(tenor, 6) AS tenor, scenario,
         count(*) AS n, count(*) FILTER (WHERE shocks IS NULL) AS nulls
  FROM shock_slice GROUP BY ALL)
SELECT currency, tenor, count(*) AS scenarios, sum(n) AS rows, sum(nulls) AS null_shocks,
       count(*) FILTER (WHERE n > 1) AS repeated_keys
FROM per GROUP BY ALL
"""

INCREMENTAL_SCAN_SQL = """
SELECT * FROM dv01_exposures WHERE ingestion_ts > TIMESTAMP '2026-04-06 07:55:19.880102'
"""

LATEST_FEED_SNAPSHOT_SQL = """
SELECT * FROM dv01_exposures e WHERE inception_date = DATE '2026-04-01' AND ingestion_ts =
  (SELECT max(x.ingestion_ts) FROM dv01_exposures x WHERE x.feed = e.feed AND x.inception_date = DATE '2026-04-01')
"""

EXPOSURE_BY_PORTFOLIO_SQL = "WITH " + _HEDGE + """
SELECT lowest_level_portfolio_name, security_currency, tenor, sum(partial_dv01) AS partial_dv01,
       count(DISTINCT legal_id) AS legal_entities
FROM partial GROUP BY ALL
"""

CURRENT_DIMENSIONS_SQL = """
SELECT * FROM dim_members d WHERE ingestion_ts =
  (SELECT max(x.ingestion_ts) FROM dim_members x WHERE x.dimension = d.dimension)
"""

LATEST_PERIOD_CURVES_SQL = """
SELECT * FROM par_curves WHERE reporting_date = (SELECT max(reporting_date) FROM par_curves)
  AND ingestion_ts = (SELECT max(ingestion_ts) FROM par_curves
                      WHERE reporting_date = (SELECT max(reporting_date) FROM par_curves))
"""

CURVE_MOVES_HISTORY_SQL = _CONTEXT.replace("dates AS", "WITH dates AS", 1) + """,
later AS (SELECT c.* FROM par_curves c, ctx WHERE c.reporting_date > ctx.q AND c.ingestion_ts =
  (SELECT max(x.ingestion_ts) FROM par_curves x WHERE x.reporting_date = c.reporting_date)),
base AS (SELECT c.* FROM par_curves c, ctx WHERE c.reporting_date = ctx.q AND c.ingestion_ts =
  (SELECT max(x.ingestion_ts) FROM par_curves x WHERE x.reporting_date = ctx.q))
SELECT l.reporting_date, l.currency_code, l.curve_name, l.tenor,
       round((max(l.parcurvevalue) - max(b.parcurvevalue)) * 100, 4) AS rate_change
FROM later l JOIN base b USING (currency_code, curve_name, tenor)
GROUP BY ALL
"""

ALL: dict[str, str] = {
    "exposure_by_portfolio": EXPOSURE_BY_PORTFOLIO_SQL,
    "latest_period_curves": LATEST_PERIOD_CURVES_SQL,
    "curve_moves_history": CURVE_MOVES_HISTORY_SQL,
    "exposure_by_currency_tenor": EXPOSURE_BY_CURRENCY_TENOR_SQL,
    "fx_snapshot": FX_SNAPSHOT_SQL,
    "shock_cube_coverage": SHOCK_CUBE_COVERAGE_SQL,
    "incremental_scan": INCREMENTAL_SCAN_SQL,
    "latest_feed_snapshot": LATEST_FEED_SNAPSHOT_SQL,
    "partial_dv01": PARTIAL_DV01_SQL,
    "portfolio_losses": PORTFOLIO_LOSSES_SQL,
    "reporting_losses": REPORTING_LOSSES_SQL,
    "hedge_ineffectiveness": HEDGE_INEFFECTIVENESS_SQL,
    "percentile_scenario": PERCENTILE_SCENARIO_SQL,
    "curve_moves": CURVE_MOVES_SQL,
    "average_stress_by_currency": AVERAGE_STRESS_BY_CURRENCY_SQL,
    "latest_load_per_date": LATEST_LOAD_PER_DATE_SQL,
    "load_inventory": LOAD_INVENTORY_SQL,
    "scenario_labels": SCENARIO_LABELS_SQL,
}
