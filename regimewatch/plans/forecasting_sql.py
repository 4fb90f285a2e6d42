"""DuckDB SQL equivalents of the forecast evaluations that do not require a random forest."""

from regimewatch.plans.shared_sql import ARCHIVED_ALERTS

_LABELLED = f"SELECT * FROM ({ARCHIVED_ALERTS}) WHERE regime_next IS NOT NULL"

_FOLDS = f"""
    SELECT *, greatest(5 - (n - 1 - row_position) // (n // 6), 0)::INT AS test_fold
    FROM (
        SELECT *, row_number() OVER (ORDER BY country, obs_date, score_id) - 1 AS row_position, count(*) OVER () AS n
        FROM ({_LABELLED}))"""

EXPANDING_FOLDS = f"SELECT score_id, country, obs_date, regime_next, row_position, test_fold FROM ({_FOLDS})"

NO_CHANGE_METRICS = f"""
    WITH counts AS (
        SELECT test_fold AS fold, class, count(*) FILTER (regime_next = class) AS support,
            count(*) FILTER (regime = class) AS predicted,
            count(*) FILTER (regime = class AND regime_next = class) AS hits
        FROM ({_FOLDS}), range(4) AS classes(class) WHERE test_fold > 0 GROUP BY ALL
    ), scores AS (
        SELECT *, coalesce(hits / nullif(predicted, 0), 0) AS p, coalesce(hits / nullif(support, 0), 0) AS r,
            coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
        FROM counts WHERE support + predicted > 0
    )
    SELECT fold, class::VARCHAR AS report_line, p AS precision_score, r AS recall_score, f AS f1_score, support
    FROM scores
    UNION ALL
    SELECT fold, 'macro', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM scores GROUP BY fold
    UNION ALL
    SELECT fold, 'weighted', sum(p * support) / sum(support), sum(r * support) / sum(support),
        sum(f * support) / sum(support), sum(support)::BIGINT
    FROM scores GROUP BY fold
    UNION ALL
    SELECT fold, 'accuracy', sum(hits) / sum(support), sum(hits) / sum(support), sum(hits) / sum(support),
        sum(support)::BIGINT
    FROM scores GROUP BY fold"""

THRESHOLD_SWEEP = f"""
    SELECT cut::INT AS cut_percent,
        count(*) FILTER (crisis_prob >= cut / 100 AND regime_next = 2) AS n_hits,
        count(*) FILTER (crisis_prob >= cut / 100 AND regime_next <> 2) AS n_false_alarms,
        count(*) FILTER (crisis_prob < cut / 100 AND regime_next = 2) AS n_misses,
        count(*) FILTER (crisis_prob < cut / 100 AND regime_next <> 2) AS n_quiet,
        coalesce(n_hits / nullif(n_hits + n_false_alarms, 0), 0) AS precision_score,
        coalesce(n_hits / nullif(n_hits + n_misses, 0), 0) AS recall_score
    FROM range(5, 100, 5) AS cuts(cut) LEFT JOIN ({_LABELLED}) ON true GROUP BY cut"""
