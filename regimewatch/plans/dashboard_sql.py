"""DuckDB SQL reference queries for the dashboard jobs."""

from regimewatch.plans.scoring_sql import PANEL_ALERTS
from regimewatch.plans.shared_sql import ARCHIVED_ALERTS

_DISPLAY_COLUMNS = "score_id, country, obs_date, crisis_prob, regime, risk_level"
_ALERT_COLUMNS = (
    "crisis_prob, crisis_prob_smooth, regime, regime_next, crisis_alert, risk_level"
)
_PREVIEW_ORDER = "country, obs_date DESC, score_id DESC"

_LATEST_PER_COUNTRY = f"""
    FROM ({ARCHIVED_ALERTS})
    QUALIFY row_number() OVER (PARTITION BY country ORDER BY obs_date DESC, score_id DESC) = 1"""

_WATCHLIST_MATCHES = f"""
    FROM (SELECT DISTINCT watchlist_id, risk_filter, unnest(countries) AS country FROM watchlists)
    JOIN ({ARCHIVED_ALERTS}) USING (country)
    WHERE risk_filter IS NULL OR risk_filter = 'ALL' OR risk_filter = risk_level"""

ALERT_TABLE = (
    f"SELECT score_id, country, obs_date, {_ALERT_COLUMNS} FROM ({ARCHIVED_ALERTS})"
)

OPENING_VIEWS = f"""
    WITH by_name AS (SELECT *, dense_rank() OVER (ORDER BY country) AS country_no FROM ({ARCHIVED_ALERTS}))
    SELECT 'top_risk' AS view_name, row_number() OVER (ORDER BY crisis_prob DESC, country) AS view_row, {_DISPLAY_COLUMNS}
    FROM ({_LATEST_PER_COUNTRY}) QUALIFY view_row <= 10
    UNION ALL
    SELECT 'preview', row_number() OVER (ORDER BY {_PREVIEW_ORDER}) AS view_row, {_DISPLAY_COLUMNS}
    FROM by_name WHERE country_no <= 4 QUALIFY view_row <= 25
    UNION ALL
    SELECT 'trend', row_number() OVER (ORDER BY obs_date, score_id), {_DISPLAY_COLUMNS} FROM by_name WHERE country_no = 1"""

COUNTRY_LIST = "SELECT DISTINCT country FROM score_history WHERE obs_date IS NOT NULL"

LATEST_RISKS = f"""
    SELECT country, score_id, obs_date, crisis_prob, regime, risk_level,
        (max(obs_date) OVER () - obs_date)::INT AS days_behind,
        row_number() OVER (ORDER BY crisis_prob DESC, country) AS risk_rank
    FROM ({_LATEST_PER_COUNTRY})"""

SMOOTHED_TREND = f"""
    SELECT score_id, obs_date, crisis_prob_smooth AS trend_prob FROM ({ARCHIVED_ALERTS}) WHERE country = 'Velmora'"""

WATCHLIST_EXPORT = f"""
    SELECT watchlist_id, score_id, country, obs_date, bond_dev, cds_dev, deficit_dev, {_ALERT_COLUMNS} FROM ({_WATCHLIST_MATCHES})"""

FULL_WATCHLIST_EXPORT = f"""
    SELECT watchlist_id, row_number() OVER (PARTITION BY watchlist_id ORDER BY country, obs_date, row_id) AS line_rank,
        alerts.*
    FROM watchlists JOIN ({PANEL_ALERTS}) alerts ON list_contains(countries, country)
    WHERE risk_filter IS NULL OR risk_filter = 'ALL' OR risk_filter = risk_level"""

WATCHLIST_PREVIEWS = f"""
    SELECT watchlist_id, (row_number() OVER (PARTITION BY watchlist_id ORDER BY {_PREVIEW_ORDER}))::INT AS preview_row,
        {_DISPLAY_COLUMNS}
    FROM ({_WATCHLIST_MATCHES}) QUALIFY preview_row <= 25"""

WATCHLIST_TRENDS = f"""
    SELECT watchlist_id, score_id, country, obs_date, if(smoothed, crisis_prob_smooth, crisis_prob) AS trend_prob
    FROM watchlists JOIN ({ARCHIVED_ALERTS}) ON country = trend_country"""
