"""DuckDB SQL equivalents of the variance and correlation reports."""

from scopecast.plans.shared_sql import FEATURES_LONG

VARIANCE_SELECTION = (
    f"WITH {FEATURES_LONG} SELECT * EXCLUDE feature_mean FROM variances"
)

CORRELATION_SELECTION = f"""WITH {FEATURES_LONG},
pairs AS (FROM cells JOIN labels USING (company_set, entity_id) WHERE value IS NOT NULL AND target IS NOT NULL)
SELECT target_name, feature_name, count(value) AS n_pairs,
       CASE WHEN min(value) < max(value) AND min(target) < max(target) THEN corr(value, target) END AS correlation,
       coalesce(abs(correlation) >= 0.1, false) AS selected
FROM (SELECT unnest(['target_scope_1', 'target_scope_2']) AS target_name, feature_name FROM candidates)
LEFT JOIN pairs USING (target_name, feature_name)
GROUP BY target_name, feature_name
"""

FEATURE_CORRELATION_MATRIX = f"""WITH {FEATURES_LONG},
complete AS (
    FROM cells WHERE company_set = 'train' QUALIFY bool_and(value IS NOT NULL) OVER (PARTITION BY entity_id)
),
correlations AS (
    SELECT a.feature_name AS feature_a, b.feature_name AS feature_b, count(*) AS n,
           CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value) THEN corr(a.value, b.value) END AS r
    FROM complete AS a JOIN complete AS b ON a.entity_id = b.entity_id AND a.feature_no < b.feature_no
    GROUP BY ALL
)
SELECT a.feature_name AS feature_a, b.feature_name AS feature_b, coalesce(n, 0) AS n_companies, r AS correlation
FROM candidates AS a JOIN candidates AS b ON a.feature_no < b.feature_no
LEFT JOIN correlations ON correlations.feature_a = a.feature_name AND correlations.feature_b = b.feature_name
"""
