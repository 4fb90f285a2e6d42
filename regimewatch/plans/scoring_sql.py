"""DuckDB SQL equivalents of the scoring jobs."""

from regimewatch.plans.shared_sql import (
    DATED_PANEL,
    DATED_SCORES,
    alerts,
    build_risk_band_sql,
    build_posteriors_sql,
    build_scoring_sql,
    build_shocks_sql,
)

SHOCK_SCORES = build_shocks_sql(DATED_PANEL)

PANEL_ALERTS = alerts(build_scoring_sql(SHOCK_SCORES), "obs_date, row_id")

_LATEST_SHOCKS = f"""
    SELECT * FROM ({SHOCK_SCORES})
    QUALIFY row_number() OVER (PARTITION BY country ORDER BY obs_date DESC, row_id DESC) = 1"""
TOP_RISKS = f"""
    SELECT (row_number() OVER (ORDER BY round(crisis_prob, 9) DESC, country))::INT AS risk_rank,
        country, obs_date, crisis_prob, {build_risk_band_sql("crisis_prob")} AS risk_level
    FROM ({build_scoring_sql(_LATEST_SHOCKS)}) QUALIFY risk_rank <= 10"""

REGIME_POSTERIORS = f"""
    SELECT score_id, probs[1] AS prob_0, probs[2] AS prob_1, probs[3] AS prob_2, probs[4] AS prob_3,
        log_density, model_regime
    FROM ({build_posteriors_sql("FROM score_history")})"""

MODEL_COMPARISON = f"""
    WITH verdicts AS (
        SELECT score_id, model_name, model_regime, {build_risk_band_sql("probs[3]")} AS level
        FROM ({build_posteriors_sql("FROM score_history", models="true")})
    )
    SELECT other.model_name, own.level AS current_level, other.level AS other_level, count(*) AS n_rows,
        count(*) FILTER (own.model_regime = other.model_regime) AS n_same_regime
    FROM verdicts AS own JOIN verdicts AS other USING (score_id)
    WHERE own.model_name = 'current' AND other.model_name <> 'current' GROUP BY ALL"""

_ABLATED_SHOCKS = f"""
    SELECT country, obs_date, calmed, if(calmed = 1, scaler_mean[1], bond_dev) AS bond_dev,
        if(calmed = 2, scaler_mean[2], cds_dev) AS cds_dev, if(calmed = 3, scaler_mean[3], deficit_dev) AS deficit_dev
    FROM ({DATED_SCORES} QUALIFY row_number() OVER (PARTITION BY country ORDER BY obs_date DESC, score_id DESC) = 1),
        saved_models, range(4) AS variants(calmed)
    WHERE model_name = 'current'"""
SHOCK_EFFECTS = f"""
    SELECT country, obs_date, p[1] AS crisis_prob, p[1] - p[2] AS bond_dev_effect, p[1] - p[3] AS cds_dev_effect,
        p[1] - p[4] AS deficit_dev_effect,
        ['bond_dev', 'cds_dev', 'deficit_dev'][list_position(effects, list_max(effects))] AS leading_shock
    FROM (
        SELECT *, [round(p[1] - other, 9) FOR other IN p[2:]] AS effects
        FROM (
            SELECT country, obs_date, list(crisis_prob ORDER BY calmed) AS p
            FROM ({build_scoring_sql(_ABLATED_SHOCKS)}) GROUP BY ALL))"""

YEARLY_MODEL_FIT = f"""
    SELECT year(obs_date)::INT AS obs_year, count(*) AS n_rows, avg(log_density) AS mean_log_density,
        avg((model_regime = 2)::INT) AS crisis_share, avg((model_regime = regime)::INT) AS agreement
    FROM ({build_posteriors_sql(DATED_SCORES)}) GROUP BY ALL"""
