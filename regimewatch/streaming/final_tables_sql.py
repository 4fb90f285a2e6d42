"""DuckDB reference queries for the expected contents of the streaming jobs' tables once all input is processed."""

from regimewatch.plans.shared_sql import (
    ARCHIVED_ALERTS,
    DATED_SCORES,
    PANEL_READINGS,
    READINGS,
    build_risk_band_sql,
    build_feed_panel_sql,
    render_per_indicator,
    build_scoring_sql,
    build_latest_releases_sql,
)

LIVE_PANEL = (
    f"SELECT * EXCLUDE (last_received_at) FROM ({build_feed_panel_sql(PANEL_READINGS)})"
)

MONTHLY_ROLLUP = f"""
    SELECT country, indicator_name, date_trunc('month', obs_date)::DATE AS month_start, count(*) AS n_releases,
        avg(reading) AS mean_reading, min(reading) AS min_reading, max(reading) AS max_reading,
        last(reading ORDER BY obs_date, received_at, release_id) AS closing_reading
    FROM (SELECT DISTINCT * FROM ({READINGS})) GROUP BY ALL"""

FEED_OUTAGES = f"""
    SELECT country, indicator_name, obs_date AS silent_from,
        lead(obs_date) OVER (PARTITION BY country, indicator_name ORDER BY obs_date) AS silent_until
    FROM (SELECT DISTINCT country, indicator_name, obs_date FROM ({READINGS}))
    WHERE indicator_name IN ('bond_yield_change', 'cds_change')
    QUALIFY coalesce(silent_until, max(obs_date) OVER ()) - silent_from > 62"""

_READING_SHOCKS = f"""
    SELECT *, CASE WHEN count(*) OVER frame = 12 AND stddev_samp(reading) OVER frame >= 1e-12
        THEN (reading - avg(reading) OVER frame) / stddev_samp(reading) OVER frame END AS shock
    FROM ({build_latest_releases_sql(READINGS)})
    WINDOW frame AS (PARTITION BY country, indicator_name ORDER BY obs_date ROWS 11 PRECEDING)"""

SHOCK_ALERTS = f"""
    SELECT country, indicator_name, obs_date, release_id, reading, shock
    FROM ({_READING_SHOCKS}) WHERE round(abs(shock), 9) >= 2.5"""

_LATEST_SHOCKS = f"""
    SELECT country, max(obs_date) AS obs_date,
        {render_per_indicator(lambda role, column: f"max(shock) FILTER (indicator_name = '{column}') AS {role}_dev")}
    FROM (FROM ({_READING_SHOCKS}) QUALIFY obs_date = max(obs_date) OVER (PARTITION BY country, indicator_name))
    WHERE indicator_name IN ({render_per_indicator(lambda _, column: repr(column))})
    GROUP BY country HAVING count(shock) = 3"""
LIVE_RISK = f"SELECT *, {build_risk_band_sql('crisis_prob')} AS risk_level FROM ({build_scoring_sql(_LATEST_SHOCKS)})"

BAND_CHANGES = f"""
    SELECT score_id, country, obs_date, crisis_prob, lag(risk_level) OVER series AS from_level, risk_level AS to_level,
        crisis_prob > lag(crisis_prob) OVER series AS is_escalation
    FROM ({ARCHIVED_ALERTS}) WINDOW series AS (PARTITION BY country ORDER BY obs_date, score_id)
    QUALIFY from_level <> to_level"""

YEARLY_RISK = f"""
    SELECT country, year(obs_date)::INT AS obs_year, count(*) AS n_rows, avg(crisis_prob) AS mean_prob,
        {build_risk_band_sql("max(crisis_prob)")} AS worst_level,
        {build_risk_band_sql("last(crisis_prob ORDER BY obs_date, score_id)")} AS closing_level
    FROM ({DATED_SCORES}) GROUP BY country, obs_year"""
