"""DuckDB SQL equivalents of the profiling jobs."""

from regimewatch.plans.shared_sql import (
    DATED_PANEL,
    PANEL,
    render_per_indicator,
    build_repair_sql,
    build_shocks_sql,
)
from regimewatch.schema import INDICATORS, PANEL_COLUMNS

MISSING_VALUES = " UNION ALL ".join(f"""
    SELECT '{column}' AS column_name, count(*) AS n_rows, count(*) - count({column}) AS n_missing,
        count(DISTINCT country) - count(DISTINCT country) FILTER ({column} IS NOT NULL) AS n_empty_countries
    FROM ({PANEL})""" for column in PANEL_COLUMNS)

INDICATOR_STATISTICS = " UNION ALL ".join(f"""
    SELECT '{c}' AS indicator_name, count({c}) AS n_values, avg({c}) AS mean_value, stddev_samp({c}) AS std_value,
        min({c}) AS min_value, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50,
        quantile_cont({c}, 0.75) AS q75, max({c}) AS max_value
    FROM ({PANEL})""" for c in INDICATORS)

CALENDAR_AUDIT = """
    WITH dates AS (
        SELECT *, obs_date - lag(obs_date) OVER (PARTITION BY country ORDER BY obs_date) AS gap,
            count(*) OVER (PARTITION BY country, month) AS dates_in_month
        FROM (SELECT DISTINCT country, obs_date, date_trunc('month', obs_date) AS month FROM indicator_panel)
    ), calendars AS (
        SELECT country, min(obs_date) AS first_date, max(obs_date) AS last_date,
            coalesce(datediff('month', min(month), max(month)) + 1 - count(DISTINCT month), 0)::INT AS n_missing_months,
            (count(DISTINCT month) FILTER (dates_in_month > 1))::INT AS n_crowded_months,
            max(gap)::INT AS longest_gap_days
        FROM dates GROUP BY country
    ), counts AS (
        SELECT country, count(*) AS n_rows, count(*) - count(obs_date) AS n_undated,
            count(obs_date) - count(DISTINCT obs_date) AS n_repeats
        FROM indicator_panel GROUP BY country
    )
    SELECT *, greatest(n_undated, n_repeats, n_missing_months, n_crowded_months) = 0 AS is_monthly
    FROM counts JOIN calendars USING (country)"""

ATTRITION = f"""
    SELECT country, n_raw, n_dated, coalesce(r.n, 0) AS n_repaired, coalesce(s.n, 0) AS n_scored,
        CASE WHEN n_scored > 0 THEN 'scored' WHEN n_dated = 0 THEN 'undated' WHEN fewest = 0 THEN 'missing_indicator'
            WHEN n_dated < 12 THEN 'too_short' ELSE 'flat' END AS outcome
    FROM (
        SELECT country, count(*) AS n_raw, count(obs_date) AS n_dated,
            least({render_per_indicator(lambda _, c: f"count({c}) FILTER (obs_date IS NOT NULL)")}) AS fewest
        FROM ({PANEL}) GROUP BY country)
    LEFT JOIN (SELECT country, count(*) AS n FROM ({build_repair_sql(DATED_PANEL)}) GROUP BY country) AS r USING (country)
    LEFT JOIN (SELECT country, count(*) AS n FROM ({build_shocks_sql(DATED_PANEL)}) GROUP BY country) AS s USING (country)"""

REVISION_PROFILE = """
    SELECT indicator_name, sum(len(readings))::BIGINT AS n_releases, count(*) AS n_observations,
        count(revision) AS n_revised, avg(delay) AS mean_delay_days, quantile_cont(delay, 0.5) AS median_delay_days,
        quantile_cont(delay, 0.9) AS p90_delay_days, max(delay) AS max_delay_days, avg(revision) AS mean_revision,
        avg(abs(revision)) AS mean_abs_revision, max(abs(revision)) AS max_abs_revision
    FROM (
        SELECT indicator_name, list(reading ORDER BY received_at, release_id) AS readings,
            if(len(readings) > 1, readings[-1] - readings[1], NULL) AS revision,
            (epoch_us(min(received_at)) - epoch_us(obs_date::TIMESTAMP)) / 86400e6 AS delay
        FROM (SELECT DISTINCT * FROM indicator_feed WHERE obs_date IS NOT NULL AND NOT isnan(reading))
        GROUP BY country, indicator_name, obs_date)
    GROUP BY indicator_name"""
