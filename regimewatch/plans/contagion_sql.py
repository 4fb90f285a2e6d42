"""DuckDB SQL reference queries for the contagion jobs, computed by brute force over all pairs."""

from regimewatch.plans.shared_sql import DATED_SCORES, YEARLY_MEANS


def _correlation_sql(x: str, y: str) -> str:
    return f"CASE WHEN least(max({x}) - min({x}), max({y}) - min({y})) >= 1e-9 THEN corr({x}, {y}) END"


CORRELATION_MATRIX = f"""
    WITH yearly AS ({YEARLY_MEANS}), countries AS (SELECT DISTINCT country FROM yearly)
    SELECT country_a, country_b, coalesce(n, 0)::INT AS n_years, correlation
    FROM (FROM countries AS a(country_a), countries AS b(country_b)) LEFT JOIN (
        SELECT a.country AS country_a, b.country AS country_b, count(*) AS n,
            {_correlation_sql("a.mean_prob", "b.mean_prob")} AS correlation
        FROM yearly AS a JOIN yearly AS b USING (obs_year) GROUP BY ALL
    ) USING (country_a, country_b)"""

_COMPARABLE_PAIRS = f"FROM ({CORRELATION_MATRIX}) WHERE country_a <> country_b AND n_years >= 10 AND correlation IS NOT NULL"

WATCHLIST_CORRELATIONS = f"""
    WITH members AS (SELECT DISTINCT watchlist_id, unnest(countries) AS country FROM watchlists)
    SELECT watchlist_id, pairs.*
    FROM members AS a JOIN members AS b USING (watchlist_id)
    JOIN ({CORRELATION_MATRIX}) AS pairs ON country_a = a.country AND country_b = b.country
    WHERE country_a < country_b"""

TOP_PEERS = f"""
    SELECT country_a AS country,
        (row_number() OVER (PARTITION BY country_a ORDER BY round(correlation, 9) DESC, country_b))::INT AS peer_rank,
        country_b AS peer, n_years, correlation
    FROM ({_COMPARABLE_PAIRS}) QUALIFY peer_rank <= 5"""

CLUSTERS = f"""
    WITH RECURSIVE links AS (FROM ({_COMPARABLE_PAIRS}) WHERE round(correlation, 9) >= 0.9e0),
    reach(country, other) AS (
        SELECT DISTINCT country, country FROM ({DATED_SCORES})
        UNION
        SELECT country, country_b FROM reach JOIN links ON other = country_a
    )
    SELECT country, min(other) AS cluster_name, count(*) AS cluster_size, count(country_a) AS n_links
    FROM reach LEFT JOIN links ON country = country_a AND other = country_b GROUP BY country"""

LEAD_LAG = f"""
    WITH monthly AS (
        SELECT country, date_trunc('month', obs_date) AS month, avg(crisis_prob) AS p FROM ({DATED_SCORES}) GROUP BY ALL
    )
    SELECT country, lag_months::INT AS lag_months, coalesce(n, 0)::INT AS n_months, correlation
    FROM (FROM (SELECT DISTINCT country FROM monthly WHERE country <> 'Velmora'), range(-6, 7) AS lags(lag_months))
    LEFT JOIN (
        SELECT own.country, datediff('month', focus.month, own.month) AS lag_months, count(*) AS n,
            {_correlation_sql("own.p", "focus.p")} AS correlation
        FROM monthly AS own, monthly AS focus
        WHERE focus.country = 'Velmora' AND abs(lag_months) <= 6 GROUP BY ALL
    ) USING (country, lag_months)"""
