"""DuckDB SQL equivalents of the ``peer_features`` jobs."""

from scopecast.plans.company_features_sql import BENEFIT_PENALTY_SPLIT, CHILD_COUNTS
from scopecast.plans.shared_sql import CLEAN_INPUTS, SECTOR_WEIGHTS

SHARE_WEIGHTED_PEER_SCORE = f"""WITH {CLEAN_INPUTS},
shares AS (FROM sectors WHERE code_2 IS NOT NULL AND revenue_pct > 0),
scores AS (
    SELECT code_2, sum(revenue_pct * environmental_score) / sum(revenue_pct) AS score
    FROM shares JOIN train USING (entity_id) WHERE environmental_score IS NOT NULL GROUP BY ALL
)
SELECT company_set, entity_id, sum(revenue_pct * score) / sum(revenue_pct) AS peer_score,
       coalesce(sum(revenue_pct), 0) AS weight_total
FROM companies LEFT JOIN (FROM shares JOIN scores USING (code_2)) USING (entity_id)
GROUP BY ALL
"""

OUT_OF_FOLD_INTENSITY_FEATURES = f"""WITH {SECTOR_WEIGHTS},
fine AS (FROM weights WHERE nace_level = 2),
intensities AS (
    SELECT left_out, target_name, sector_code, sum(weight * target) / sum(weight * revenue) AS intensity
    FROM labels JOIN folds USING (entity_id) JOIN fine USING (entity_id)
    JOIN range(6) AS choices(left_out) ON left_out != fold
    WHERE revenue > 0 AND target >= 0
    GROUP BY ALL
),
expected AS (
    SELECT company_set, entity_id, target_name, sum(weight * intensity) / sum(weight) AS intensity
    FROM companies LEFT JOIN folds USING (entity_id) JOIN fine USING (entity_id) JOIN intensities USING (sector_code)
    WHERE left_out = CASE company_set WHEN 'train' THEN fold ELSE 5 END
    GROUP BY ALL
)
SELECT company_set, entity_id, max(intensity) FILTER (target_name = 'target_scope_1') AS s1_intensity,
       max(intensity) FILTER (target_name = 'target_scope_2') AS s2_intensity
FROM companies LEFT JOIN expected USING (company_set, entity_id)
GROUP BY ALL
"""

COUNTRY_INTENSITY_FEATURES = f"""WITH {CLEAN_INPUTS},
donors AS (
    SELECT left_out, target_name, country_code, ln(target / revenue) AS value
    FROM labels JOIN folds USING (entity_id) JOIN range(6) AS choices(left_out) ON left_out != fold
    WHERE revenue > 0 AND target > 0
),
encodings AS (
    SELECT company_set, entity_id, target_name, (coalesce(s, 0) + 20 * m) / (coalesce(n, 0) + 20) AS value
    FROM (
        SELECT *, CASE company_set WHEN 'train' THEN fold ELSE 5 END AS left_out
        FROM labels LEFT JOIN folds USING (entity_id)
    )
    LEFT JOIN (SELECT left_out, target_name, avg(value) AS m FROM donors GROUP BY ALL) USING (left_out, target_name)
    LEFT JOIN (SELECT left_out, target_name, country_code, sum(value) AS s, count(*) AS n FROM donors GROUP BY ALL)
        USING (left_out, target_name, country_code)
)
SELECT company_set, entity_id, max(value) FILTER (target_name = 'target_scope_1') AS s1_encoding,
       max(value) FILTER (target_name = 'target_scope_2') AS s2_encoding
FROM encodings GROUP BY ALL
"""

EXTENDED_COMPANY_FEATURES = f"""WITH {SECTOR_WEIGHTS}
SELECT company_set, entity_id, CASE WHEN revenue > 0 THEN ln(1 + revenue) END AS log_revenue, main_sector, herfindahl,
       peer_score, n_activity_codes, n_goals, has_activities, benefit_total, penalty_total, s1_intensity, s2_intensity
FROM companies
JOIN ({SHARE_WEIGHTED_PEER_SCORE}) USING (company_set, entity_id)
JOIN ({CHILD_COUNTS}) USING (company_set, entity_id)
JOIN ({BENEFIT_PENALTY_SPLIT}) USING (company_set, entity_id)
JOIN ({OUT_OF_FOLD_INTENSITY_FEATURES}) USING (company_set, entity_id)
LEFT JOIN (SELECT entity_id, sector_code AS main_sector FROM dominant WHERE nace_level = 1) USING (entity_id)
LEFT JOIN (SELECT entity_id, sum(weight * weight) AS herfindahl FROM weights WHERE nace_level = 2 GROUP BY ALL)
    USING (entity_id)
"""
