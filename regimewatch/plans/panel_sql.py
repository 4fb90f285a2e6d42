"""DuckDB SQL equivalents of the panel jobs."""

from regimewatch.plans.shared_sql import (
    DATED_PANEL,
    INDICATOR_LIST,
    PANEL,
    build_interpolation_sql,
    render_per_indicator,
    build_repair_sql,
)

REPAIRED_PANEL = build_repair_sql(DATED_PANEL)

PANEL_FILLED_BY_DATE = build_interpolation_sql(
    DATED_PANEL, "obs_date, row_id", "obs_date - DATE '1970-01-01'"
)

PANEL_FILLED_BY_MEDIAN = f"""
    SELECT * REPLACE ({render_per_indicator(lambda _, c: f"coalesce({c}, median({c}) OVER (PARTITION BY country)) AS {c}")})
    FROM ({PANEL})"""

PANEL_FORWARD_FILLED = f"""
    SELECT * REPLACE ({render_per_indicator(lambda _, c: f"last_value(p.{c} IGNORE NULLS) OVER past AS {c}")}),
        (obs_date - least({render_per_indicator(lambda _, c: f"max(obs_date) FILTER (p.{c} IS NOT NULL) OVER past")}))::INT
            AS stalest_days
    FROM ({DATED_PANEL}) AS p WINDOW past AS (PARTITION BY country ORDER BY obs_date, row_id)"""

_MONTHLY_MEANS = f"""
    WITH means AS (
        SELECT country, date_trunc('month', obs_date)::DATE AS month_start, count(*) AS n,
            {render_per_indicator(lambda _, c: f"avg({c}) AS {c}")}
        FROM ({DATED_PANEL}) GROUP BY ALL
    ), months AS (
        SELECT country,
            unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
        FROM means GROUP BY country
    )
    SELECT country, month_start, coalesce(n, 0) AS n_rows, {INDICATOR_LIST}
    FROM months LEFT JOIN means USING (country, month_start)"""
MONTHLY_PANEL = build_interpolation_sql(
    _MONTHLY_MEANS, "month_start", "year(month_start) * 12 + month(month_start)"
)

BENCHMARK_SPREADS = f"""
    WITH moves AS (SELECT * FROM ({DATED_PANEL}) WHERE bond_yield_change IS NOT NULL),
    benchmark_moves AS (
        SELECT obs_date AS benchmark_date, avg(bond_yield_change) AS benchmark_change
        FROM moves WHERE country = 'Velmora' GROUP BY ALL
    )
    SELECT row_id, country, obs_date, benchmark_date, benchmark_change,
        bond_yield_change - benchmark_change AS spread_change
    FROM moves ASOF LEFT JOIN benchmark_moves ON obs_date >= benchmark_date WHERE country <> 'Velmora'"""

SORTED_EXPORT = f"""
    SELECT row_id, row_number() OVER (ORDER BY country, obs_date DESC NULLS LAST, row_id) AS line_rank,
        obs_date, {INDICATOR_LIST}, country
    FROM ({PANEL}) WHERE coalesce({INDICATOR_LIST}) IS NOT NULL"""
