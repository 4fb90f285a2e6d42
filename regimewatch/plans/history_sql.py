"""DuckDB SQL equivalents of the score history aggregations."""

from regimewatch.plans.shared_sql import ARCHIVED_ALERTS, DATED_SCORES, YEARLY_MEANS

YEARLY_TREND = f"SELECT obs_year, n_rows, mean_prob FROM ({YEARLY_MEANS}) WHERE country = 'Velmora'"

_COUNTRY_YEAR_GRID = f"FROM (SELECT DISTINCT country FROM ({YEARLY_MEANS})), (SELECT DISTINCT obs_year FROM ({YEARLY_MEANS}))"

COUNTRY_YEAR_MATRIX = f"""
    SELECT country, obs_year, coalesce(n_rows, 0) AS n_rows, mean_prob
    FROM ({_COUNTRY_YEAR_GRID}) LEFT JOIN ({YEARLY_MEANS}) USING (country, obs_year)"""

WORST_RISK_GRID = f"""
    SELECT country, obs_year, coalesce(worst, 0) AS severity, ['GREEN', 'YELLOW', 'RED'][severity + 1] AS risk_level,
        worst IS NOT NULL AS has_data
    FROM ({_COUNTRY_YEAR_GRID}) LEFT JOIN (
        SELECT country, year(obs_date)::INT AS obs_year,
            max(list_position(['GREEN', 'YELLOW', 'RED'], risk_level) - 1) AS worst
        FROM ({ARCHIVED_ALERTS}) GROUP BY ALL
    ) USING (country, obs_year)"""

STRESS_BREADTH = f"""
    SELECT month_start, count(*) AS n_countries, count(*) FILTER (risk_level = 'GREEN') AS n_green,
        count(*) FILTER (risk_level = 'YELLOW') AS n_yellow, count(*) FILTER (risk_level = 'RED') AS n_red,
        avg((regime = 2)::INT) AS crisis_share, avg(crisis_prob) AS mean_prob
    FROM (
        SELECT *, date_trunc('month', obs_date)::DATE AS month_start FROM ({ARCHIVED_ALERTS})
        QUALIFY row_number() OVER (PARTITION BY country, month_start ORDER BY obs_date DESC, score_id DESC) = 1)
    GROUP BY month_start"""

REGIME_COUNTS = """
    SELECT regime, (row_number() OVER (ORDER BY count(*) DESC, regime))::INT AS frequency_rank, count(*) AS n_rows,
        count(*) / (SELECT count(*) FROM score_history) AS row_share, avg(bond_dev) AS mean_bond_dev,
        avg(cds_dev) AS mean_cds_dev, avg(deficit_dev) AS mean_deficit_dev, avg(crisis_prob) AS mean_prob
    FROM score_history GROUP BY regime"""

REGIME_POINTS = "SELECT score_id, country, bond_dev, cds_dev, regime FROM score_history"

REGIME_TIMELINE = f"SELECT score_id, country, obs_date, regime FROM ({DATED_SCORES})"

REGIME_SPELLS = f"""
    WITH runs AS (
        SELECT *, row_number() OVER (PARTITION BY country ORDER BY obs_date, score_id) AS place,
            row_number() OVER (PARTITION BY country, regime ORDER BY obs_date, score_id) AS place_in_regime
        FROM ({DATED_SCORES})
    )
    SELECT country, row_number() OVER in_turn AS spell_no, regime, min(obs_date) AS start_date,
        max(obs_date) AS end_date, count(*) AS n_rows, max(crisis_prob) AS peak_prob,
        lead(regime) OVER in_turn AS next_regime
    FROM runs GROUP BY country, regime, place - place_in_regime
    WINDOW in_turn AS (PARTITION BY country ORDER BY min(place))"""

REGIME_TRANSITIONS = f"""
    SELECT regime::INT AS regime, regime_next::INT AS regime_next, count(score_id) AS n_moves,
        count(score_id) / nullif(sum(count(score_id)) OVER (PARTITION BY regime), 0) AS move_prob
    FROM (FROM range(4) AS origins(regime), range(4) AS targets(regime_next))
    LEFT JOIN ({ARCHIVED_ALERTS}) USING (regime, regime_next) GROUP BY regime, regime_next"""

REGIME_PERSISTENCE = f"""
    SELECT *, n_same / n_rows AS persistence, n_same / nullif(n_rows - 1, 0) AS persistence_known,
        row_number() OVER (ORDER BY n_same / n_rows DESC, country) AS persistence_rank
    FROM (
        SELECT country, count(*) AS n_rows, count(*) FILTER (regime = regime_next) AS n_same
        FROM ({ARCHIVED_ALERTS}) GROUP BY country)"""

WARNING_LEAD_TIMES = f"""
    WITH placed AS (
        SELECT *, row_number() OVER series AS place, lag(regime) OVER series AS previous
        FROM ({DATED_SCORES}) WINDOW series AS (PARTITION BY country ORDER BY obs_date, score_id)
    ), marked AS (
        SELECT *, coalesce(max(place) FILTER (regime = 2 OR crisis_prob < 0.2e0) OVER earlier, 0) AS last_break
        FROM placed
        WINDOW earlier AS (PARTITION BY country ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    )
    SELECT onset.score_id, onset.country, onset.obs_date, onset.place - last_break - 1 AS n_warning_rows,
        if(n_warning_rows > 0, opening.obs_date, NULL) AS warned_from, (onset.obs_date - warned_from)::INT AS lead_days
    FROM marked AS onset JOIN placed AS opening ON opening.country = onset.country AND opening.place = last_break + 1
    WHERE onset.regime = 2 AND onset.previous <> 2"""

SCATTER_GRID = """
    SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY bond_cell, cds_cell) AS cell_share
    FROM (
        SELECT regime, floor(bond_dev * 4)::BIGINT AS bond_cell, floor(cds_dev * 4)::BIGINT AS cds_cell,
            count(*) AS n_rows
        FROM score_history GROUP BY ALL)"""
