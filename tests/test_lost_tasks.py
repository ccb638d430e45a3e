"""Test that results are unchanged when every task reading the input fails midway through its first attempt."""

import pytest
from pyspark import TaskContext

from scopecast.features.baseline import build_features
from scopecast.models.emissions import EmissionsModel
from scopecast.models.linear import fit_models
from scopecast.operators.ranking import add_row_numbers
from scopecast.sources.inputs import Inputs, read_table
from scopecast.sources.versions import save_table
from tests.brute_force import predict_targets
from tests.support import assert_same_rows, collect_sorted_rows, to_pandas


def inject_task_failures(df):
    def fail_first_attempt(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch.slice(0, batch.num_rows // 2)
                raise OSError("executor lost")
            yield batch

    return df.mapInArrow(fail_first_attempt, df.schema)


@pytest.mark.usefixtures("many_partitions")
def test_task_retries_do_not_duplicate_or_drop_rows(spark, tmp_path):
    df = inject_task_failures(
        spark.range(300, numPartitions=3).selectExpr("id", "id % 2 AS odd")
    )
    assert collect_sorted_rows(add_row_numbers(df, ["id"], ["odd"])) == [
        (n, n % 2, 150, n // 2) for n in range(300)
    ]
    assert fit_models(df, ["odd"], ["id"])["id"].n_fit == 300
    assert collect_sorted_rows(save_table(df, str(tmp_path))) == [
        (n, n % 2) for n in range(300)
    ]


def test_task_retries_do_not_change_baseline_estimates(spark, awkward):
    tables = build_features(
        Inputs(
            lambda name: inject_task_failures(read_table(spark, awkward.folder, name))
        )
    )
    predictions = EmissionsModel.fit(tables.train, tables.spec).predict(
        tables.holdout, "entity_id"
    )
    assert_same_rows(
        to_pandas(predictions),
        predict_targets(awkward.train, awkward.holdout, awkward.selected),
        atol=1e-5,
    )
