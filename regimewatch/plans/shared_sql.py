"""DuckDB SQL for steps shared by several jobs, kept simple with per-country windows and self-joins."""

from collections.abc import Callable

from regimewatch.schema import INDICATOR_BY_ROLE


def render_per_indicator(
    template: Callable[[str, str], str], separator: str = ", "
) -> str:
    """Render ``template`` for each indicator's ``(role, column)`` and join the results with ``separator``."""
    return separator.join(
        template(role, column) for role, column in INDICATOR_BY_ROLE.items()
    )


def build_risk_band_sql(prob_col: str) -> str:
    return f"CASE WHEN {prob_col} < 0.2e0 THEN 'GREEN' WHEN {prob_col} < 0.5e0 THEN 'YELLOW' ELSE 'RED' END"


def build_interpolation_sql(source_sql: str, order: str, axis_expr: str) -> str:
    """Build a query that fills null indicators by linear interpolation along ``axis_expr``."""
    neighbour_exprs = render_per_indicator(
        lambda r, c: f"""
            last_value({c} IGNORE NULLS) OVER earlier AS _{r}_a,
            last_value(CASE WHEN {c} IS NOT NULL THEN _x END IGNORE NULLS) OVER earlier AS _{r}_xa,
            first_value({c} IGNORE NULLS) OVER later AS _{r}_b,
            first_value(CASE WHEN {c} IS NOT NULL THEN _x END IGNORE NULLS) OVER later AS _{r}_xb"""
    )
    interpolated_exprs = render_per_indicator(lambda r, c: f"""
            coalesce({c}, _{r}_a + (_{r}_b - _{r}_a) * (_x - _{r}_xa) / nullif(_{r}_xb - _{r}_xa, 0), _{r}_a, _{r}_b)
                AS {c}""")
    return f"""
        SELECT * EXCLUDE (_x, {render_per_indicator(lambda r, _: f"_{r}_a, _{r}_xa, _{r}_b, _{r}_xb")}) REPLACE ({interpolated_exprs})
        FROM (
            SELECT *, {neighbour_exprs}
            FROM (SELECT *, {axis_expr} AS _x FROM ({source_sql}))
            WINDOW earlier AS (PARTITION BY country ORDER BY {order} ROWS UNBOUNDED PRECEDING),
                later AS (PARTITION BY country ORDER BY {order} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))"""


def build_repair_sql(source_sql: str, order: str = "obs_date, row_id") -> str:
    interpolated_sql = build_interpolation_sql(
        source_sql, order, f"row_number() OVER (PARTITION BY country ORDER BY {order})"
    )
    return f"SELECT * FROM ({interpolated_sql}) WHERE coalesce({INDICATOR_LIST}) IS NOT NULL"


def build_shocks_sql(source_sql: str, order: str = "obs_date, row_id") -> str:
    return f"""
        SELECT * EXCLUDE (place), {render_per_indicator(lambda r, c: f"({c} - {r}_roll) / {r}_std AS {r}_dev")}
        FROM (
            SELECT *, count(*) OVER frame AS place,
                {render_per_indicator(lambda r, c: f"avg({c}) OVER frame AS {r}_roll")},
                {render_per_indicator(lambda r, c: f"stddev_samp({c}) OVER frame AS {r}_std")}
            FROM ({build_repair_sql(source_sql, order)})
            WINDOW frame AS (PARTITION BY country ORDER BY {order} ROWS 11 PRECEDING))
        WHERE place = 12 AND {render_per_indicator(lambda r, _: f"{r}_std >= 1e-12", " AND ")}"""


def build_posteriors_sql(
    source_sql: str, models: str = "model_name = 'current'"
) -> str:
    """Build a query that scores each row with every model matching the ``models`` predicate.

    Adds ``model_name``, ``probs``, ``log_density`` and ``model_regime``.
    The 3x3 covariance matrix ``c`` is inverted using its cofactors.
    """
    return f"""
        WITH components AS (
            SELECT model_name, scaler_mean, scaler_scale, j, weights[j] AS weight, means[j] AS m, covariances[j] AS c
            FROM saved_models, range(1, 5) AS numbers(j) WHERE {models}
        ), inverses AS (
            SELECT *, c[5] * c[9] - c[6] * c[6] AS xx, c[1] * c[9] - c[3] * c[3] AS yy, c[1] * c[5] - c[2] * c[2] AS zz,
                c[3] * c[6] - c[2] * c[9] AS xy, c[2] * c[6] - c[3] * c[5] AS xz, c[2] * c[3] - c[1] * c[6] AS yz,
                c[1] * xx + c[2] * xy + c[3] * xz AS det
            FROM components
        ), observations AS MATERIALIZED (
            SELECT *, row_number() OVER () AS serial FROM ({source_sql})
        ), terms AS (
            SELECT serial, model_name, j,
                (bond_dev - scaler_mean[1]) / scaler_scale[1] - m[1] AS x,
                (cds_dev - scaler_mean[2]) / scaler_scale[2] - m[2] AS y,
                (deficit_dev - scaler_mean[3]) / scaler_scale[3] - m[3] AS z,
                (xx * x * x + yy * y * y + zz * z * z + 2 * (xy * x * y + xz * x * z + yz * y * z)) / det AS distance,
                ln(weight) - (distance + ln(det) + 3 * ln(2 * pi())) / 2 AS term
            FROM observations, inverses
        ), mixed AS (
            SELECT serial, model_name, list(term ORDER BY j) AS terms, max(term) AS top FROM terms GROUP BY ALL
        ), densities AS (
            SELECT *, top + ln(list_sum([exp(t - top) FOR t IN terms])) AS log_density FROM mixed
        )
        SELECT observations.* EXCLUDE (serial), model_name, [exp(t - log_density) FOR t IN terms] AS probs,
            log_density, list_position(terms, top) - 1 AS model_regime
        FROM observations JOIN densities USING (serial)"""


def build_scoring_sql(source_sql: str) -> str:
    return f"""
        SELECT * EXCLUDE (model_name, probs, log_density, model_regime), probs[3] AS crisis_prob, model_regime AS regime
        FROM ({build_posteriors_sql(source_sql)})"""


def alerts(source_sql: str, order: str) -> str:
    return f"""
        SELECT * EXCLUDE (crisis_prob, regime), crisis_prob,
            avg(crisis_prob) OVER (series ROWS 5 PRECEDING) AS crisis_prob_smooth,
            regime, lead(regime) OVER series AS regime_next,
            (lead(regime) OVER series IS NOT DISTINCT FROM 2)::INT AS crisis_alert,
            {build_risk_band_sql("crisis_prob")} AS risk_level
        FROM ({source_sql}) WINDOW series AS (PARTITION BY country ORDER BY {order})"""


def build_latest_releases_sql(readings_sql: str) -> str:
    return f"""
        SELECT * FROM ({readings_sql}) QUALIFY 1 = row_number() OVER (
            PARTITION BY country, indicator_name, obs_date ORDER BY received_at DESC, release_id DESC)"""


def build_feed_panel_sql(readings_sql: str) -> str:
    return f"""
        SELECT country, obs_date, {render_per_indicator(lambda _, c: f"max(reading) FILTER (indicator_name = '{c}') AS {c}")},
            max(received_at) AS last_received_at
        FROM ({build_latest_releases_sql(readings_sql)}) GROUP BY ALL"""


INDICATOR_LIST = render_per_indicator(lambda _, column: column)

PANEL = f"""
    SELECT row_id, obs_date, {render_per_indicator(lambda _, c: f"CASE WHEN NOT isnan({c}) THEN {c} END AS {c}")}, country
    FROM indicator_panel"""
DATED_PANEL = f"{PANEL} WHERE obs_date IS NOT NULL"

READINGS = (
    "SELECT * FROM indicator_feed WHERE obs_date IS NOT NULL AND NOT isnan(reading)"
)
PANEL_READINGS = f"{READINGS} AND indicator_name IN ({render_per_indicator(lambda _, column: repr(column))})"

DATED_SCORES = "SELECT * FROM score_history WHERE obs_date IS NOT NULL"
ARCHIVED_ALERTS = alerts(DATED_SCORES, "obs_date, score_id")
YEARLY_MEANS = f"""
    SELECT country, year(obs_date)::INT AS obs_year, count(*) AS n_rows, avg(crisis_prob) AS mean_prob
    FROM ({DATED_SCORES}) GROUP BY ALL"""
