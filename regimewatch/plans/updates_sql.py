"""DuckDB SQL for the update jobs, each written as a full recomputation."""

from regimewatch.plans.ingest_sql import CHECKED_SHEETS, SHEET_PANEL
from regimewatch.plans.shared_sql import (
    DATED_PANEL,
    PANEL_READINGS,
    build_risk_band_sql,
    build_feed_panel_sql,
    render_per_indicator,
    build_scoring_sql,
    build_shocks_sql,
)

PANEL_AS_OF = build_feed_panel_sql(
    f"{PANEL_READINGS} AND received_at < TIMESTAMP '2024-01-01'"
)

LATEST_SHEET_PANEL = f"""
    SELECT * FROM ({SHEET_PANEL}) WHERE sheet_id IN (
        SELECT sheet_id FROM ({CHECKED_SHEETS}) WHERE len(missing) = 0
        QUALIFY row_number() OVER (PARTITION BY sheet_name ORDER BY uploaded_at DESC, sheet_id DESC) = 1)"""

_STORED_PANEL = f"{DATED_PANEL} QUALIFY row_number() OVER (PARTITION BY country, obs_date ORDER BY row_id DESC) = 1"

MERGED_PANEL = f"""
    SELECT country, obs_date, {render_per_indicator(lambda _, c: f"coalesce(fed.{c}, held.{c}) AS {c}")},
        CASE WHEN row_id IS NULL THEN 'inserted' WHEN last_received_at IS NULL THEN 'kept' ELSE 'updated' END
            AS merge_action
    FROM ({_STORED_PANEL}) AS held FULL JOIN ({build_feed_panel_sql(PANEL_READINGS)}) AS fed USING (country, obs_date)"""


def _build_panel_bands_sql(panel_sql: str) -> str:
    return f"SELECT *, {build_risk_band_sql('crisis_prob')} AS level FROM ({build_scoring_sql(build_shocks_sql(panel_sql, order='obs_date'))})"


CHANGED_BANDS = f"""
    SELECT country, obs_date, was.crisis_prob AS old_prob, now.crisis_prob AS new_prob,
        was.level AS old_level, now.level AS new_level
    FROM ({_build_panel_bands_sql(_STORED_PANEL)}) AS was FULL JOIN ({_build_panel_bands_sql(MERGED_PANEL)}) AS now USING (country, obs_date)
    WHERE old_level IS DISTINCT FROM new_level"""
