"""DuckDB SQL equivalent of the summary of published reports."""

from regimewatch.plans.contagion_sql import CORRELATION_MATRIX
from regimewatch.plans.shared_sql import DATED_SCORES, YEARLY_MEANS

REPORT_SUMMARY = f"""
    SELECT report, country, count(*) AS n_rows, count(value) AS n_values, avg(value) AS mean_value
    FROM (
        SELECT 'yearly_trend' AS report, country, mean_prob AS value FROM ({YEARLY_MEANS}) WHERE country = 'Velmora'
        UNION ALL SELECT 'contagion', country_a, correlation FROM ({CORRELATION_MATRIX})
        UNION ALL SELECT 'regime_points', country, bond_dev FROM ({DATED_SCORES})
        UNION ALL SELECT 'regime_timeline', country, regime FROM ({DATED_SCORES}))
    GROUP BY ALL"""
