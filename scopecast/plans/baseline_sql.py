"""DuckDB SQL equivalent of the baseline feature tables."""

from scopecast.plans.shared_sql import FEATURES_LONG

FEATURE_TABLE_LONG = f"""WITH {FEATURES_LONG}
SELECT company_set, entity_id, feature_name AS column_name, chosen.feature_no AS column_no, value AS cell_value
FROM cells JOIN chosen USING (feature_name)
UNION ALL
SELECT company_set, entity_id, target_name, ((SELECT count(*) FROM chosen) + right(target_name, 1)::INT)::INT, target
FROM labels SEMI JOIN cells USING (company_set, entity_id)
WHERE company_set = 'train'
"""
