"""DuckDB SQL equivalents of the ``model_steps`` jobs that do not fit a regression."""

from scopecast.plans.shared_sql import CLEAN_INPUTS, FEATURES_LONG

FACT_VARIANCES = f"""WITH {CLEAN_INPUTS}
SELECT feature_name, feature_no, count(value) AS n_values, avg(value) AS mean, var_pop(value) AS variance
FROM (
    SELECT unnest(['revenue', 'overall_score', 'environmental_score', 'social_score', 'governance_score',
                   'target_scope_1', 'target_scope_2']) AS feature_name,
           unnest(range(7))::INT AS feature_no,
           unnest([*COLUMNS('revenue|.*_score|target.*')]) AS value
    FROM train
)
GROUP BY ALL
"""

SELECTED_FEATURE_NAMES = (
    f"WITH {FEATURES_LONG} SELECT feature_no, feature_name FROM chosen"
)

SCALED_HOLDOUT_FACTS = rf"""WITH {CLEAN_INPUTS}
SELECT entity_id,
       (COLUMNS('revenue|.*_score') - avg(COLUMNS('revenue|.*_score')) FILTER (company_set = 'train') OVER ())
       / coalesce(nullif(stddev_pop(COLUMNS('revenue|.*_score')) FILTER (company_set = 'train') OVER (), 0), 1) AS '\0'
FROM companies QUALIFY company_set = 'holdout'
"""

HASHED_FOLDS = f"WITH {CLEAN_INPUTS} FROM folds"
