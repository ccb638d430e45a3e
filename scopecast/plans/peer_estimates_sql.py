"""DuckDB SQL equivalent of the ``peer_median_estimates`` job."""

from scopecast.plans.shared_sql import SECTOR_WEIGHTS

PEER_MEDIAN_ESTIMATES = f"""WITH {SECTOR_WEIGHTS},
placed AS (
    FROM labels
    LEFT JOIN (SELECT entity_id, sector_code AS broad FROM dominant WHERE nace_level = 1) USING (entity_id)
    LEFT JOIN (SELECT entity_id, sector_code AS fine FROM dominant WHERE nace_level = 2) USING (entity_id)
),
donors AS (SELECT *, target / revenue AS intensity FROM placed WHERE revenue > 0 AND target >= 0)
SELECT target_name, entity_id,
       CASE WHEN n_1 > 0 THEN 'sector_2_country' WHEN n_2 > 0 THEN 'sector_2' WHEN n_3 > 0 THEN 'sector_1'
            ELSE 'all' END AS peer_level,
       coalesce(n_1, n_2, n_3, n_4, 0) AS n_peers, coalesce(m_1, m_2, m_3, m_4) AS median_intensity,
       CASE WHEN revenue > 0 THEN revenue * median_intensity END AS estimate
FROM placed
LEFT JOIN (
    SELECT target_name, fine, country_code, count(*) AS n_1, median(intensity) AS m_1
    FROM donors GROUP BY ALL HAVING n_1 >= 10
) USING (target_name, fine, country_code)
LEFT JOIN (
    SELECT target_name, fine, count(*) AS n_2, median(intensity) AS m_2 FROM donors GROUP BY ALL HAVING n_2 >= 10
) USING (target_name, fine)
LEFT JOIN (
    SELECT target_name, broad, count(*) AS n_3, median(intensity) AS m_3 FROM donors GROUP BY ALL HAVING n_3 >= 10
) USING (target_name, broad)
LEFT JOIN (SELECT target_name, count(*) AS n_4, median(intensity) AS m_4 FROM donors GROUP BY ALL) USING (target_name)
WHERE company_set = 'holdout'
"""
