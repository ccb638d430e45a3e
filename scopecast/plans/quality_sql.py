"""DuckDB reference queries for the ``quality`` jobs."""

from scopecast.plans.shared_sql import CLEAN_INPUTS, FEATURES_LONG

RULE_VIOLATIONS = f"""WITH {CLEAN_INPUTS},
company_breaches AS (
    SELECT company_set || '_companies' AS input_name,
           count(entity_id) FILTER (
               region_code || region_name || country_code || country_name IS NULL
               OR revenue + overall_score + environmental_score + social_score + governance_score IS NULL
               OR (company_set = 'train' AND target_scope_1 + target_scope_2 IS NULL)
           ) AS null_value,
           count(*) FILTER (n_with_id > 1) AS repeated_id,
           count(*) FILTER (
               overall_score NOT BETWEEN 1 AND 5 OR environmental_score NOT BETWEEN 1 AND 5
               OR social_score NOT BETWEEN 1 AND 5 OR governance_score NOT BETWEEN 1 AND 5
           ) AS score_range,
           count(*) FILTER (
               round(abs(overall_score - 0.45 * environmental_score - 0.30 * social_score - 0.25 * governance_score), 9)
               > 0.001
           ) AS overall_mismatch
    FROM unnest(['train', 'holdout']) AS sets(company_set)
    LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY entity_id) AS n_with_id FROM companies) USING (company_set)
    GROUP BY ALL
),
child_rows AS (
    SELECT 'sector_shares' AS input_name, entity_id, revenue_pct AS amount,
           [nace_level_1_code, nace_level_1_name, nace_level_2_code, nace_level_2_name] AS texts
    FROM sector_shares
    UNION ALL
    SELECT 'env_activities', entity_id, env_score_adjustment, [activity_type, activity_code] FROM env_activities
    UNION ALL
    SELECT 'goal_commitments', entity_id, sdg_id, [sdg_name] FROM goal_commitments
),
child_breaches AS (
    SELECT input_name,
           count(texts) FILTER (entity_id IS NULL OR entity_id NOT IN (SELECT entity_id FROM companies))
               AS unknown_company,
           count(texts) - count(DISTINCT row(
               entity_id, CASE WHEN isfinite(amount) THEN amount END, [nullif(text, '') FOR text IN texts]
           )) FILTER (texts IS NOT NULL) AS repeated_row
    FROM unnest(['sector_shares', 'env_activities', 'goal_commitments']) AS tables(input_name)
    LEFT JOIN child_rows USING (input_name)
    GROUP BY ALL
)
FROM (UNPIVOT company_breaches ON COLUMNS(* EXCLUDE input_name) INTO NAME rule_name VALUE n_breaches)
UNION ALL
FROM (UNPIVOT child_breaches ON COLUMNS(* EXCLUDE input_name) INTO NAME rule_name VALUE n_breaches)
UNION ALL
SELECT 'sector_shares', 'share_total', count(entity_id)
FROM (SELECT entity_id FROM sectors GROUP BY ALL HAVING round(abs(coalesce(sum(revenue_pct), 0) - 1), 9) > 0.01)
UNION ALL
SELECT 'goal_commitments', 'goal_range', count(*) FILTER (sdg_id IS NULL OR sdg_id NOT BETWEEN 1 AND 17)
FROM goal_commitments
"""

HOLDOUT_COVERAGE_AUDIT = f"""WITH {FEATURES_LONG}
SELECT entity_id,
       CASE WHEN entity_id NOT IN (SELECT entity_id FROM cells) THEN 'no_sector'
            WHEN entity_id IN (
                SELECT entity_id FROM cells JOIN chosen USING (feature_name)
                WHERE company_set = 'holdout' AND value IS NULL
            ) THEN 'null_feature'
            ELSE 'scored' END AS outcome,
       region_code IS NOT NULL
           AND NOT EXISTS (FROM train WHERE train.region_code = holdout.region_code) AS unseen_region,
       country_code IS NOT NULL
           AND NOT EXISTS (FROM train WHERE train.country_code = holdout.country_code) AS unseen_country,
       coalesce(revenue < (SELECT min(revenue) FROM train) OR revenue > (SELECT max(revenue) FROM train), false)
           AS revenue_outside
FROM holdout
"""

TRAIN_HOLDOUT_DRIFT = f"""WITH {FEATURES_LONG},
rounded AS (
    SELECT feature_name, company_set = 'train' AS in_train,
           CASE WHEN family IN (2, 3) THEN round(value, 9) ELSE value END AS x
    FROM cells JOIN candidates USING (feature_name) WHERE value IS NOT NULL
),
steps AS (
    SELECT *, sum(in_train::INT) OVER up_to / nullif(sum(in_train::INT) OVER whole, 0)
              - sum(1 - in_train::INT) OVER up_to / nullif(sum(1 - in_train::INT) OVER whole, 0) AS gap
    FROM rounded
    WINDOW whole AS (PARTITION BY feature_name), up_to AS (PARTITION BY feature_name ORDER BY x)
)
SELECT feature_name, count(*) FILTER (in_train) AS n_train, count(*) FILTER (NOT in_train) AS n_holdout,
       avg(x) FILTER (in_train) AS mean_train, avg(x) FILTER (NOT in_train) AS mean_holdout,
       max(abs(gap)) AS ks_distance
FROM candidates LEFT JOIN steps USING (feature_name)
GROUP BY ALL
"""
