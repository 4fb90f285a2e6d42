"""DuckDB SQL reference queries for the crisis episode jobs, computed directly from the unmerged episodes."""

from regimewatch.plans.shared_sql import (
    DATED_PANEL,
    DATED_SCORES,
    build_risk_band_sql,
    build_posteriors_sql,
    build_shocks_sql,
)

_EPISODES = """
    SELECT country, start_date, coalesce(end_date, DATE '9999-12-31') AS last_day
    FROM crisis_episodes WHERE start_date <= last_day"""


def _overlaps_episode_sql(first_day: str, last_day: str) -> str:
    overlaps = f"e.start_date <= {last_day} AND e.last_day >= {first_day}"
    return f"EXISTS (FROM episodes e WHERE e.country = own.country AND {overlaps})"


MODEL_WARNING_RECORDS = f"""
    WITH episodes AS ({_EPISODES}), onsets AS (
        SELECT DISTINCT country, start_date FROM episodes own
        WHERE NOT {_overlaps_episode_sql("own.start_date", "own.start_date - 1")}
    ), scores AS MATERIALIZED (
        SELECT model_name, country, obs_date, probs[3] >= 0.5 AS warns FROM ({build_posteriors_sql(build_shocks_sql(DATED_PANEL), "true")})
    ), calm AS (
        SELECT *, (
            SELECT min(start_date) FROM onsets
            WHERE onsets.country = own.country AND start_date BETWEEN obs_date AND obs_date + 365) AS onset
        FROM scores own WHERE NOT {_overlaps_episode_sql("obs_date", "obs_date")}
    ), leads AS (
        SELECT model_name, country, avg(days) AS mean_lead_days
        FROM (SELECT model_name, country, onset, max(onset - obs_date) AS days FROM calm WHERE warns GROUP BY ALL)
        GROUP BY ALL
    )
    SELECT model_name, country, count(*) AS n_calm, count(*) FILTER (warns) AS n_warnings,
        count(*) FILTER (warns AND onset IS NULL) AS n_false_alarms, count(DISTINCT onset) AS n_crises,
        count(DISTINCT onset) FILTER (warns) AS n_warned, mean_lead_days
    FROM calm LEFT JOIN leads USING (model_name, country) GROUP BY ALL"""

PROBABILITY_CALIBRATION = f"""
    WITH episodes AS ({_EPISODES}), judged AS (
        SELECT crisis_prob, {_overlaps_episode_sql("last_day(obs_date) + 1", "last_day(last_day(obs_date) + 1)")} AS followed,
            NOT {_overlaps_episode_sql("obs_date", "obs_date")} AS calm,
            list_max([edge FOR edge IN range(0, 100, 10) IF crisis_prob >= edge / 100]) AS edge
        FROM ({DATED_SCORES}) own
    )
    SELECT edge::INT AS band_percent, {build_risk_band_sql("edge / 100")} AS risk_level, count(crisis_prob) AS n_rows,
        count(*) FILTER (followed) AS n_followed, count(*) FILTER (calm) AS n_calm,
        count(*) FILTER (followed AND calm) AS n_onsets, avg(crisis_prob) AS mean_prob,
        avg(followed::INT) AS followed_share, avg(pow(crisis_prob - followed::INT, 2)) AS brier_score
    FROM range(0, 100, 10) AS bands(edge) LEFT JOIN judged USING (edge) GROUP BY edge"""
