"""DuckDB common table expressions shared by the reference queries in the ``*_sql`` modules.

The queries favour readability over speed and share no code with the jobs, so the tests can compare the two.
They expect each input table to be registered as a view of the same name.
"""

CLEAN_INPUTS = r"""
stored_companies AS (
    SELECT 'train' AS company_set, * FROM train_companies
    UNION ALL BY NAME
    SELECT 'holdout' AS company_set, * FROM holdout_companies
),
companies AS (
    SELECT company_set, entity_id,
           nullif(COLUMNS('.*_(code|name)'), '') AS '\0',
           CASE WHEN isfinite(COLUMNS('revenue|.*_score|target.*')) THEN COLUMNS('revenue|.*_score|target.*') END
               AS '\0'
    FROM stored_companies
),
train AS (SELECT * EXCLUDE company_set FROM companies WHERE company_set = 'train'),
holdout AS (
    SELECT * EXCLUDE (company_set, target_scope_1, target_scope_2) FROM companies WHERE company_set = 'holdout'
),
sectors AS (
    SELECT entity_id, nullif(nace_level_1_code, '') AS code_1, nullif(nace_level_2_code, '') AS code_2,
           CASE WHEN isfinite(revenue_pct) THEN revenue_pct END AS revenue_pct
    FROM sector_shares
),
activities AS (
    SELECT entity_id, activity_type, nullif(activity_code, '') AS activity_code,
           CASE WHEN isfinite(env_score_adjustment) THEN env_score_adjustment END AS adjustment
    FROM env_activities
),
folds AS (
    SELECT entity_id, (('0x' || left(md5(entity_id || ':42'), 8))::BIGINT % 5)::INT AS fold FROM train
),
labels AS (
    SELECT *, unnest(['target_scope_1', 'target_scope_2']) AS target_name,
           unnest([target_scope_1, target_scope_2]) AS target
    FROM companies
)"""

SECTOR_WEIGHTS = f"""{CLEAN_INPUTS},
sector_sums AS (
    SELECT entity_id, nace_level, sector_code, sum(revenue_pct) AS revenue_share
    FROM (SELECT *, unnest([1, 2]) AS nace_level, unnest([code_1, code_2]) AS sector_code FROM sectors)
    WHERE entity_id IS NOT NULL AND sector_code IS NOT NULL AND revenue_pct > 0
    GROUP BY ALL
),
weights AS (
    SELECT *, revenue_share / sum(revenue_share) OVER (PARTITION BY entity_id, nace_level) AS weight
    FROM sector_sums
),
dominant AS (
    SELECT entity_id, nace_level, min(sector_code) AS sector_code, rounded AS revenue_share, count(*) > 1 AS is_tied
    FROM (
        SELECT entity_id, nace_level, sector_code, round(revenue_share, 9) AS rounded FROM sector_sums
        QUALIFY rounded = max(rounded) OVER (PARTITION BY entity_id, nace_level)
    )
    GROUP BY ALL
)"""

FEATURES_LONG = f"""{CLEAN_INPUTS},
entries AS (
    SELECT entity_id, 2 AS family, code_1 AS code, 0 AS place, 'sect_' || code_1 || '_pct' AS feature_name,
           revenue_pct AS amount
    FROM sectors WHERE code_1 IS NOT NULL
    UNION ALL SELECT entity_id, 3, '', 0, 'env_score_adjustment', adjustment FROM activities
    UNION ALL SELECT entity_id, 4, '', sdg_id, 'sdg_id_' || sdg_id, 1 FROM goal_commitments WHERE sdg_id IS NOT NULL
),
candidates AS (
    SELECT family, code, place, feature_name, (row_number() OVER (ORDER BY family, code, place) - 1)::INT AS feature_no
    FROM (
        SELECT family, code, place, feature_name FROM entries
        UNION SELECT 0, '', unnest([1, 2, 3, 4, 5]),
                     unnest(['revenue', 'overall_score', 'environmental_score', 'social_score', 'governance_score'])
        UNION SELECT 1, region_code, 0, 'region_code_' || region_code FROM train WHERE region_code IS NOT NULL
        UNION SELECT 3, '', 0, 'env_score_adjustment'
    )
),
all_cells AS (
    SELECT company_set, company.entity_id, candidate.feature_name, feature_no,
           EXISTS (FROM sectors WHERE sectors.entity_id = company.entity_id AND code_1 IS NOT NULL) AS has_sectors,
           CASE family
               WHEN 0 THEN [revenue, overall_score, environmental_score, social_score, governance_score][place]
               WHEN 1 THEN (region_code IS NOT DISTINCT FROM code)::DOUBLE
               ELSE coalesce(amount, 0)
           END AS value
    FROM (companies AS company JOIN candidates AS candidate ON true)
    LEFT JOIN (SELECT entity_id, feature_name, sum(amount) AS amount FROM entries GROUP BY ALL) AS sums
        USING (entity_id, feature_name)
),
cells AS (SELECT * EXCLUDE has_sectors FROM all_cells WHERE has_sectors),
variances AS (
    SELECT feature_name, candidates.feature_no, count(value) AS n_values, avg(value) AS feature_mean,
           var_pop(value) AS feature_variance, coalesce(var_pop(value) > 0.05, false) AS selected
    FROM candidates LEFT JOIN (FROM cells WHERE company_set = 'train') USING (feature_name)
    GROUP BY ALL
),
chosen AS (
    SELECT * REPLACE ((row_number() OVER (ORDER BY feature_no) - 1)::INT AS feature_no) FROM variances WHERE selected
)"""

DEDUPLICATED_FILINGS = """
accepted_filings AS (
    SELECT DISTINCT ON (filing_id) * FROM company_filings WHERE entity_id IS NOT NULL AND filed_at IS NOT NULL
),
winners AS (
    SELECT * REPLACE (coalesce(withdrawn, false) AS withdrawn), count(*) OVER (PARTITION BY entity_id) AS n_filings
    FROM accepted_filings
    QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY filed_at DESC, filing_id DESC) = 1
)"""

FACT_COLUMNS = """region_code, region_name, country_code, country_name,
       revenue, overall_score, environmental_score, social_score, governance_score"""
