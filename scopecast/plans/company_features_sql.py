"""DuckDB SQL equivalents of the ``company_features`` jobs."""

from scopecast.plans.shared_sql import CLEAN_INPUTS, FEATURES_LONG

REGION_INDICATORS = f"""WITH {FEATURES_LONG}
SELECT company_set, entity_id, feature_name, (dense_rank() OVER (ORDER BY feature_no) - 1)::INT AS feature_no,
       value = 1 AS is_set
FROM all_cells WHERE starts_with(feature_name, 'region_code_')
"""

COUNTRY_INDICATORS = f"""WITH {CLEAN_INPUTS},
countries AS (
    SELECT country_code, 'country_code_' || country_code AS feature_name,
           (row_number() OVER (ORDER BY country_code) - 1)::INT AS feature_no
    FROM (SELECT DISTINCT country_code FROM train WHERE country_code IS NOT NULL)
)
SELECT company_set, entity_id, feature_name, feature_no, (SELECT count(*) FROM countries)::INT AS n_features
FROM companies LEFT JOIN countries USING (country_code)
"""

SECTOR_FEATURES = f"""WITH {FEATURES_LONG}
SELECT company_set, entity_id, feature_name, value AS revenue_share FROM cells WHERE starts_with(feature_name, 'sect_')
"""

ACTIVITY_FEATURES = f"""WITH {CLEAN_INPUTS}
SELECT company_set, companies.entity_id, coalesce(sum(adjustment), 0) AS env_score_adjustment,
       count(activities.entity_id) > 0 AS has_activity
FROM companies LEFT JOIN activities ON activities.entity_id = companies.entity_id
GROUP BY ALL
"""

GOAL_FEATURES = f"""WITH {FEATURES_LONG}
SELECT company_set, entity_id, feature_name, (dense_rank() OVER (ORDER BY feature_no) - 1)::INT AS feature_no,
       value::BIGINT AS n_commitments
FROM all_cells WHERE starts_with(feature_name, 'sdg_id_')
"""

CHILD_COUNTS = f"""WITH {CLEAN_INPUTS}
SELECT company_set, entity_id, in_sectors.*, in_activities.*, in_goals.*,
       n_sector_rows > 0 AS has_sectors, n_activity_rows > 0 AS has_activities, n_goal_rows > 0 AS has_goals
FROM companies AS company,
     (SELECT count(*) AS n_sector_rows, count(DISTINCT code_1) AS n_level_1, count(DISTINCT code_2) AS n_level_2
      FROM sectors WHERE entity_id = company.entity_id) AS in_sectors,
     (SELECT count(*) AS n_activity_rows, count(DISTINCT activity_code) AS n_activity_codes
      FROM activities WHERE entity_id = company.entity_id) AS in_activities,
     (SELECT count(*) AS n_goal_rows, count(DISTINCT sdg_id) AS n_goals
      FROM goal_commitments WHERE entity_id = company.entity_id) AS in_goals
"""

ACTIVITY_TYPE_TOTALS = f"""WITH {CLEAN_INPUTS},
spelled AS (
    SELECT entity_id, adjustment,
           translate(trim(activity_type, ' ' || chr(9) || chr(10) || chr(13) || chr(160)),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS spelling
    FROM activities WHERE entity_id IS NOT NULL
)
SELECT entity_id, coalesce(nullif(spelling, ''), 'unknown') AS activity_type, count(*) AS n_rows,
       coalesce(sum(adjustment), 0) AS adjustment_total
FROM spelled GROUP BY ALL
"""

BENEFIT_PENALTY_SPLIT = f"""WITH {CLEAN_INPUTS}
SELECT company_set, entity_id,
       count(*) FILTER (adjustment < 0) AS n_benefits, count(*) FILTER (adjustment > 0) AS n_penalties,
       coalesce(sum(adjustment) FILTER (adjustment < 0), 0) AS benefit_total,
       coalesce(sum(adjustment) FILTER (adjustment > 0), 0) AS penalty_total
FROM companies LEFT JOIN activities USING (entity_id)
GROUP BY ALL
"""

DERIVED_MEASURES = f"""WITH {CLEAN_INPUTS}
SELECT company_set, entity_id,
       0.45 * environmental_score + 0.30 * social_score + 0.25 * governance_score AS weighted_score,
       target_scope_1 + target_scope_2 AS operational_emissions
FROM companies
"""
