"""DuckDB SQL equivalents of the ``emitters`` jobs."""

from scopecast.plans.shared_sql import CLEAN_INPUTS, SECTOR_WEIGHTS

SECTOR_CARBON_INTENSITY = f"""WITH {SECTOR_WEIGHTS}
SELECT target_name, nace_level, sector_code, count(*) AS n_companies, sum(weight * revenue) AS allocated_revenue,
       sum(weight * target) AS allocated_emissions, allocated_emissions / allocated_revenue AS intensity
FROM labels JOIN weights USING (entity_id)
WHERE revenue > 0 AND target >= 0
GROUP BY target_name, nace_level, sector_code
"""

TOP_EMITTERS_PER_SECTOR = f"""WITH {SECTOR_WEIGHTS},
allocated AS (
    SELECT sector_code, entity_id, weight * (target_scope_1 + target_scope_2) AS emissions
    FROM train JOIN weights USING (entity_id)
    WHERE nace_level = 1 AND target_scope_1 >= 0 AND target_scope_2 >= 0
)
SELECT sector_code AS nace_level_1_code,
       row_number() OVER (PARTITION BY sector_code ORDER BY round(emissions, 6) DESC, entity_id)::INT AS emitter_no,
       entity_id, emissions AS allocated_emissions,
       emissions / nullif(sum(emissions) OVER (PARTITION BY sector_code), 0) AS sector_fraction
FROM allocated QUALIFY emitter_no <= 10
"""

SECTOR_INTENSITY_RANKING = f"""WITH {SECTOR_WEIGHTS},
reporters AS (
    SELECT entity_id, sector_code, (target_scope_1 + target_scope_2) / revenue AS intensity
    FROM train JOIN dominant USING (entity_id)
    WHERE nace_level = 1 AND revenue > 0 AND target_scope_1 >= 0 AND target_scope_2 >= 0
)
SELECT entity_id, sector_code, intensity, n_peers,
       rank() OVER (PARTITION BY sector_code ORDER BY intensity) AS intensity_rank, sector_median,
       intensity > 100 * sector_median OR intensity < sector_median / 100 AS is_suspect
FROM reporters
JOIN (SELECT sector_code, count(*) AS n_peers, median(intensity) AS sector_median FROM reporters GROUP BY ALL)
    USING (sector_code)
"""

ACTIVITY_GOAL_EMISSION_SIGNAL = f"""WITH {CLEAN_INPUTS},
used AS (SELECT target_name, entity_id, ln(target / revenue) AS value FROM labels WHERE revenue > 0 AND target > 0),
tags AS (
    SELECT entity_id, 'activity' AS tag_kind, activity_code AS tag_code FROM activities WHERE activity_code IS NOT NULL
    UNION SELECT entity_id, 'goal', sdg_id::VARCHAR FROM goal_commitments WHERE sdg_id IS NOT NULL
    UNION SELECT entity_id, 'absent', 'activities' FROM train ANTI JOIN activities USING (entity_id)
    UNION SELECT entity_id, 'absent', 'goals' FROM train ANTI JOIN goal_commitments USING (entity_id)
)
SELECT target_name, tag_kind, tag_code, count(*) AS n_with, avg(value) AS mean_with, n - count(*) AS n_without,
       (total - fsum(value)) / nullif(n - count(*), 0) AS mean_without
FROM used JOIN tags USING (entity_id)
JOIN (SELECT target_name, count(*) AS n, fsum(value) AS total FROM used GROUP BY ALL) USING (target_name)
GROUP BY target_name, tag_kind, tag_code, n, total
"""
