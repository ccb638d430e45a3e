"""DuckDB reference queries for the ``table_steps`` jobs that have a fixed output schema."""

from scopecast.plans.shared_sql import CLEAN_INPUTS

REPORTED_LABELS = (
    f"WITH {CLEAN_INPUTS} SELECT entity_id, target_scope_1, target_scope_2 FROM train"
)

GOAL_COMMITMENT_IDS = "SELECT entity_id, sdg_id FROM goal_commitments"

NET_ADJUSTMENTS = f"""WITH {CLEAN_INPUTS}
SELECT entity_id, coalesce(sum(adjustment), 0) AS env_score_adjustment
FROM activities WHERE entity_id IS NOT NULL GROUP BY ALL
"""

COMPANIES_WITH_ADJUSTMENT = (
    f"WITH {CLEAN_INPUTS} FROM train LEFT JOIN ({NET_ADJUSTMENTS}) USING (entity_id)"
)

COMPANIES_WITH_FILLED_ADJUSTMENT = f"""
SELECT * REPLACE (coalesce(env_score_adjustment, 0) AS env_score_adjustment) FROM ({COMPANIES_WITH_ADJUSTMENT})
"""

COMPANIES_WITH_PRESENCE_FLAGS = f"""WITH {CLEAN_INPUTS}
SELECT company_set, entity_id,
       EXISTS (FROM activities WHERE entity_id = companies.entity_id) AS has_activities,
       EXISTS (FROM goal_commitments WHERE entity_id = companies.entity_id) AS has_goals
FROM companies
"""

SECTOR_MEAN_SCORES = f"""WITH {CLEAN_INPUTS}
SELECT code_2 AS sector_code,
       sum(revenue_pct * environmental_score) / sum(revenue_pct) FILTER (environmental_score IS NOT NULL)
           AS environmental_score
FROM sectors JOIN train USING (entity_id)
WHERE code_2 IS NOT NULL AND revenue_pct > 0 GROUP BY ALL
"""

LOG_REVENUE_AND_EMISSIONS = rf"""WITH {CLEAN_INPUTS}
SELECT entity_id, CASE WHEN COLUMNS('revenue|target.*') >= 0 THEN ln(1 + COLUMNS('revenue|target.*')) END AS '\0'
FROM train
"""
