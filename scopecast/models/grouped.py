"""Fit one linear model per group, for any number of groups of any size.

Rows are pre-aggregated within each partition, so even a skewed group holding a third of the table reaches the
fitting task as a few small summary rows. Models are fitted on the executors and are not collected to the driver.
"""

from collections import defaultdict
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scopecast.functions.sql_text import column, quote
from scopecast.models.linear import LinearModel
from scopecast.models.moments import (
    SUMMARY,
    TARGET,
    Moments,
    collect_summaries,
    leave_one_out,
    merge_summaries,
    summarize,
)
from scopecast.operators.small import rows_to_arrow
from scopecast.session import materialize

_BUCKET = "_bucket"
_BUCKETS = 32
_MODEL_SCHEMA = (
    "n_fit bigint, intercept double, means array<double>, slopes array<double>"
)
_ERROR_SCHEMA = "n_fit bigint, n_scored bigint, rmse double, mean_error double"


def fit_groups(
    summaries: DataFrame, group_col: str, features: Sequence[str], min_rows: int = 1
) -> DataFrame:
    """Fit one model per target and non-null group with at least ``min_rows`` rows.

    ``summaries`` is the output of ``summarize(..., by=[group_col])``. The result has the group column,
    ``target_name``, ``n_fit``, ``intercept``, ``means`` and ``slopes``.
    """
    features = list(features)
    schema = _keyed_schema(summaries, group_col, _MODEL_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def fit_group(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        model = LinearModel.fit(
            Moments.merge(map(Moments.from_bytes, table[SUMMARY].to_pylist())), features
        )
        row = (
            *(scalar.as_py() for scalar in key),
            model.n_fit,
            model.intercept,
            model.mean,
            model.slopes,
        )
        return rows_to_arrow([row], arrow_schema)

    models = (
        summaries.where(column(group_col).isNotNull())
        .groupBy(group_col, TARGET)
        .applyInArrow(fit_group, schema)
    )
    return models.where(col("n_fit") >= min_rows)


def group_prediction(features: Sequence[str]) -> Column:
    """Build the prediction expression for rows already joined to their model from ``fit_groups``."""
    terms = [
        f"slopes[{i}] * (CAST({quote(name)} AS DOUBLE) - means[{i}])"
        for i, name in enumerate(features)
    ]
    return expr(" + ".join(["intercept", *terms]))


def leave_one_group_out(
    df: DataFrame, group_col: str, features: Sequence[str], targets: Sequence[str]
) -> DataFrame:
    """Return error metrics per target and non-null group, using a model fitted on all rows outside that group.

    The data is scanned once regardless of the number of groups. Groups are hashed into a few buckets; each group's
    training set combines the other buckets, which are summarized once, with the other groups in its own bucket.
    """
    features = list(features)
    bucket = pmod(F.hash(column(group_col)), lit(_BUCKETS))
    summaries = materialize(
        summarize(df, features, targets, by=[group_col]).withColumn(_BUCKET, bucket)
    )
    bucket_moments = collect_summaries(
        merge_summaries(merge_summaries(summaries, [_BUCKET]), [_BUCKET], lanes=1)
    )
    other_buckets = {}
    for target in targets:
        keys = [key for key in bucket_moments if key[-1] == target]
        other_buckets.update(
            zip(keys, leave_one_out([bucket_moments[key] for key in keys]), strict=True)
        )
    schema = _keyed_schema(summaries, group_col, _ERROR_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def score_bucket(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        bucket_id, target = (scalar.as_py() for scalar in key)
        partials_by_group = defaultdict(list)
        for group, payload in zip(
            table[group_col].to_pylist(), table[SUMMARY].to_pylist(), strict=True
        ):
            partials_by_group[group].append(Moments.from_bytes(payload))
        held_out = [Moments.merge(partials) for partials in partials_by_group.values()]
        training = leave_one_out(held_out, other_buckets[bucket_id, target])
        rows = [
            (group, target, *_held_out_errors(train_moments, test_moments, features))
            for group, test_moments, train_moments in zip(
                partials_by_group, held_out, training, strict=True
            )
            if group is not None
        ]
        return rows_to_arrow(rows, arrow_schema)

    return summaries.groupBy(_BUCKET, TARGET).applyInArrow(score_bucket, schema)


def _held_out_errors(
    train_moments: Moments | None, test_moments: Moments, features: Sequence[str]
) -> tuple:
    if train_moments is None:
        return 0, test_moments.n_rows, None, None
    metrics = LinearModel.fit(train_moments, features).errors_on(test_moments)
    return train_moments.n_rows, test_moments.n_rows, metrics.rmse, metrics.mean_error


def _keyed_schema(summaries: DataFrame, group_col: str, values_ddl: str) -> StructType:
    return StructType(
        [
            summaries.schema[group_col],
            summaries.schema[TARGET],
            *StructType.fromDDL(values_ddl),
        ]
    )
