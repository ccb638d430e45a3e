"""Test that labels do not leak into their own company's features and holdout data does not leak into the models."""

import pytest

from scopecast.plans.baseline import baseline_coefficients
from scopecast.plans.peer_features import (
    country_intensity_features,
    out_of_fold_intensity_features,
)
from scopecast.schema import HOLDOUT, TRAIN
from tests import made_up
from tests.support import DataSet, assert_same_rows


@pytest.mark.parametrize(
    "job", [out_of_fold_intensity_features, country_intensity_features]
)
def test_fold_labels_only_affect_features_outside_that_fold(
    job, spark, awkward, tmp_path
):
    fold_entity_ids = set(
        awkward.companies.query("company_set == 'train' and fold == 2").entity_id
    )
    tables = made_up.awkward_tables()
    tables[TRAIN] = [
        [*row[:-2], 1e12, 1e12] if row[0] in fold_entity_ids else row
        for row in tables[TRAIN]
    ]
    before = awkward.run(job)
    after = DataSet(spark, made_up.write_tables(tables, tmp_path)).run(job)

    def filter_to_fold(df):
        return df[(df.company_set == "train") & df.entity_id.isin(fold_entity_ids)]

    assert_same_rows(filter_to_fold(after), filter_to_fold(before), rtol=1e-12, atol=0)
    assert after.iloc[:, -1].mean() > before.iloc[:, -1].mean() + 1


def test_holdout_data_does_not_affect_model_coefficients(spark, awkward, tmp_path):
    tables = made_up.awkward_tables()
    tables[HOLDOUT] = [
        [row[0], "MOON", "", "ZZ", "", 1e15 * row[0], 9.0, 9.0, 9.0, 9.0]
        for row in tables[HOLDOUT]
    ]
    modified_data = DataSet(spark, made_up.write_tables(tables, tmp_path))
    assert_same_rows(
        modified_data.run(baseline_coefficients),
        awkward.run(baseline_coefficients),
        atol=1e-6,
    )
