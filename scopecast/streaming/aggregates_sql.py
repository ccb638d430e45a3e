"""DuckDB SQL equivalents of the ``aggregates`` streams' results once all input has been processed."""

from scopecast.plans.shared_sql import CLEAN_INPUTS, FACT_COLUMNS, DEDUPLICATED_FILINGS

ACTIVITY_TOTALS = f"""WITH {CLEAN_INPUTS}
SELECT entity_id, count(*) AS n_rows, coalesce(sum(adjustment), 0) AS env_score_adjustment,
       coalesce(sum(adjustment) FILTER (adjustment < 0), 0) AS benefit_total,
       coalesce(sum(adjustment) FILTER (adjustment > 0), 0) AS penalty_total
FROM activities WHERE entity_id IS NOT NULL GROUP BY ALL
"""

LATEST_FILINGS = f"""WITH {DEDUPLICATED_FILINGS}
SELECT entity_id, filing_id, filed_at, withdrawn, n_filings, {FACT_COLUMNS} FROM winners
"""

DAILY_FILING_COUNTS = f"""WITH {DEDUPLICATED_FILINGS}
SELECT make_timestamp(epoch_us(filed_at))::DATE AS filed_day,
       coalesce(nullif(region_code, ''), 'unknown') AS region_code,
       count(*) AS n_filings,
       count(*) FILTER (epoch_us(received_at) - epoch_us(filed_at) > 86400000000) AS n_late,
       count(*) FILTER (withdrawn) AS n_withdrawn,
       count(*) FILTER (
           withdrawn IS NOT TRUE
           AND isfinite(revenue + overall_score + environmental_score + social_score + governance_score) IS NOT TRUE
       ) AS n_incomplete
FROM accepted_filings GROUP BY 1, 2
"""
