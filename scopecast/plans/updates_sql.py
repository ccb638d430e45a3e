"""DuckDB reference query for the merged company table."""

from scopecast.plans.shared_sql import FACT_COLUMNS, DEDUPLICATED_FILINGS

MERGED_COMPANIES = f"""WITH {DEDUPLICATED_FILINGS}
SELECT entity_id, {FACT_COLUMNS}, filing_id FROM winners WHERE NOT withdrawn
UNION ALL
SELECT entity_id, {FACT_COLUMNS}, NULL FROM holdout_companies ANTI JOIN winners USING (entity_id)
"""
