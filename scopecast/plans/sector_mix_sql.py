"""DuckDB reference queries for the ``sector_mix`` jobs."""

from scopecast.plans.shared_sql import CLEAN_INPUTS, SECTOR_WEIGHTS

SECTOR_LEVEL2_FEATURES = f"""WITH {CLEAN_INPUTS},
numbered AS (
    SELECT *, (dense_rank() OVER (ORDER BY code_2) - 1)::INT AS feature_no FROM sectors WHERE code_2 IS NOT NULL
)
SELECT company_set, entity_id, 'sect_' || code_2 || '_pct' AS feature_name, feature_no,
       coalesce(sum(revenue_pct), 0) AS revenue_share
FROM companies JOIN numbered USING (entity_id)
GROUP BY ALL
"""

DOMINANT_SECTOR = f"WITH {SECTOR_WEIGHTS} SELECT * FROM dominant"

SECTOR_DIVERSIFICATION = f"""WITH {SECTOR_WEIGHTS}
SELECT entity_id, nace_level, count(*) AS n_sectors, sum(weight * weight) AS herfindahl,
       -sum(weight * ln(weight)) AS entropy
FROM weights GROUP BY ALL
"""
