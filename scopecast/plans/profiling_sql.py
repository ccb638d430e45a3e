"""DuckDB SQL equivalents of the ``profiling`` jobs that produce exact results."""

from scopecast.plans.shared_sql import CLEAN_INPUTS, FEATURES_LONG

FEATURE_FAMILY_PROFILE = f"""WITH {FEATURES_LONG},
families AS (
    SELECT name_pattern, feature_name
    FROM candidates JOIN unnest(['^region_code', '^sect_', '^sdg_']) AS patterns(name_pattern)
        ON regexp_matches(feature_name, name_pattern)
)
SELECT name_pattern, feature_name, company_set, count(*) AS n_companies,
       count(*) FILTER (round(value, 9) != 0) AS n_nonzero,
       avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
FROM cells JOIN families USING (feature_name)
GROUP BY ALL
"""

STANDARDIZED_FEATURES = f"""WITH {FEATURES_LONG}
SELECT company_set, entity_id, feature_name, (value - feature_mean) / sqrt(feature_variance) AS scaled_value
FROM cells JOIN chosen USING (feature_name)
"""

LOG_SKEW_REPORT = f"""WITH {CLEAN_INPUTS},
sizes AS (
    SELECT unnest(['revenue', 'target_scope_1', 'target_scope_2']) AS column_name,
           unnest([revenue, target_scope_1, target_scope_2]) AS size
    FROM train
),
forms AS (
    SELECT column_name, unnest(['raw', 'log']) AS value_form,
           unnest([CASE WHEN size >= 0 THEN size END, CASE WHEN size >= 0 THEN ln(1 + size) END]) AS x
    FROM sizes
)
SELECT column_name, value_form, count(x) AS n_values, count(*) - count(x) AS n_skipped,
       avg(x) AS mean_value, stddev_pop(x) AS std_value,
       CASE WHEN min(x) < max(x) THEN avg(pow(deviation, 3)) / pow(stddev_pop(x), 3) END AS skew
FROM (SELECT *, x - avg(x) OVER (PARTITION BY column_name, value_form) AS deviation FROM forms)
GROUP BY ALL
"""
