"""Test feature contributions by replacing one feature group at a time with its training means."""

import numpy as np

from scopecast.plans.log_model import explain_company_estimates
from tests.brute_force import ReferenceRegression, iter_training_rows, to_log_scale
from tests.support import assert_same_rows

FEATURE_GROUP_PATTERNS = {
    "revenue": "^revenue$",
    "scores": "_score$",
    "region": "^region_code_",
    "sectors": "^sect_",
    "activities": "^env_score_adjustment$",
    "goals": "^sdg_id_",
}


def test_feature_group_contributions_match_mean_ablation(data):
    result = data.run(explain_company_estimates)
    expected = []
    holdout_df = to_log_scale(data.holdout).dropna(subset=data.selected)
    for target, train_df in iter_training_rows(to_log_scale(data.train), data.selected):
        model = ReferenceRegression(train_df, data.selected, target)
        predictions = model.predict(holdout_df)
        for group, pattern in FEATURE_GROUP_PATTERNS.items():
            ablated_predictions = model.predict(
                holdout_df.assign(
                    **train_df[data.selected].filter(regex=pattern).mean()
                )
            )
            for entity_id, predicted, ablated in zip(
                holdout_df.entity_id, predictions, ablated_predictions, strict=True
            ):
                expected.append(
                    (
                        target,
                        entity_id,
                        group,
                        predicted - ablated,
                        train_df[target].mean(),
                        np.expm1(predicted),
                    )
                )
    assert_same_rows(result, expected, atol=1e-7)
    total_contributions = result.groupby(
        ["target_name", "entity_id"]
    ).contribution.transform("sum")
    assert np.allclose(
        result.base_value + total_contributions, np.log1p(result.predicted)
    )
