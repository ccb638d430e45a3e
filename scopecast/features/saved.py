"""Save feature tables and child sums, and reuse them until their inputs change."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from scopecast.features.baseline import FeatureTables, build_features, child_sums
from scopecast.features.extended import EXTENDED_FEATURES, extended_features
from scopecast.features.spec import FeatureSpec
from scopecast.operators.columns import select_columns
from scopecast.operators.selection import VARIANCE_THRESHOLD
from scopecast.schema import CHILD_TABLES, COMPANY_SET, ENTITY_ID, INPUT_TABLES, TARGETS
from scopecast.session import materialize, run_concurrently
from scopecast.sources import storage
from scopecast.sources.inputs import Inputs, fingerprint_tables
from scopecast.sources.versions import (
    VersionedTable,
    get_latest_metadata,
    get_latest_version,
    new_version,
)

logger = logging.getLogger(__name__)

# Subdirectories of the output directory.
FEATURES = "features"
EXTENDED = "extended_features"
CHILD_SUMS = "child_sums"


class SavedFeatures(NamedTuple):
    """Saved training and holdout tables with the selected features, ``entity_id`` and targets (training only)."""

    spec: FeatureSpec
    n_train: int
    train: DataFrame
    holdout: DataFrame


def save_features(
    tables: FeatureTables | SavedFeatures,
    path: str,
    carry: Sequence[str] = (),
    **metadata,
) -> None:
    """Publish both feature tables and their spec as a single version, with any ``carry`` columns last."""
    spark = tables.train.sparkSession
    spec = tables.spec
    splits = {
        "train": select_columns(
            tables.train, [*spec.selected, ENTITY_ID, *TARGETS, *carry]
        ),
        "holdout": select_columns(tables.holdout, [*spec.selected, ENTITY_ID, *carry]),
    }
    schemas = {name: df.schema.jsonValue() for name, df in splits.items()}
    with new_version(
        spark,
        path,
        spec=spec.to_json(),
        n_train=tables.n_train,
        schemas=schemas,
        **metadata,
    ) as version_dir:
        run_concurrently(
            spark,
            lambda name: splits[name].write.parquet(f"{version_dir}/{name}"),
            splits,
        )


def load_features(spark: SparkSession, path: str) -> SavedFeatures:
    """Load the latest complete version of the training and holdout tables."""
    _, version_dir, metadata = get_latest_version(spark, path)
    splits = {
        name: spark.read.schema(StructType.fromJson(schema)).parquet(
            f"{version_dir}/{name}"
        )
        for name, schema in metadata["schemas"].items()
    }
    return SavedFeatures(
        FeatureSpec.from_json(metadata["spec"]), metadata["n_train"], **splits
    )


def load_table_pair(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Load ``train.parquet`` and ``holdout.parquet`` from ``path``, falling back to the latest saved version."""
    if storage.exists(spark, f"{path}/train.parquet"):
        return spark.read.parquet(f"{path}/train.parquet"), spark.read.parquet(
            f"{path}/holdout.parquet"
        )
    saved = load_features(spark, path)
    return saved.train, saved.holdout


def publish_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    threshold: float = VARIANCE_THRESHOLD,
    multiline: bool = False,
) -> SavedFeatures:
    """Build the feature tables and save them under ``output_dir`` with their input fingerprint and build options."""
    metadata = {
        "inputs": fingerprint_tables(spark, data_dir, INPUT_TABLES),
        "threshold": threshold,
        "multiline": multiline,
    }
    tables = build_features(
        Inputs.from_folder(spark, data_dir, multiline), threshold=threshold
    )
    save_features(tables, f"{output_dir}/{FEATURES}", **metadata)
    return load_features(spark, f"{output_dir}/{FEATURES}")


def load_or_build_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    threshold: float | None = None,
    multiline: bool | None = None,
) -> SavedFeatures:
    """Load the feature tables from ``output_dir``, building them if they are missing or stale.

    Tables are stale if the input fingerprint has changed or different options are requested. Omitted options keep
    their saved values. Saved tables can be reused even if the input files no longer exist.
    """
    metadata = get_latest_metadata(spark, f"{output_dir}/{FEATURES}")
    saved_options = {
        "threshold": metadata.get("threshold", VARIANCE_THRESHOLD),
        "multiline": metadata.get("multiline", False),
    }
    overrides = {
        name: value
        for name, value in zip(saved_options, [threshold, multiline], strict=True)
        if value is not None
    }
    if (
        metadata
        and overrides.items() <= metadata.items()
        and not _inputs_changed(spark, data_dir, metadata.get("inputs"))
    ):
        return load_features(spark, f"{output_dir}/{FEATURES}")
    return publish_features(spark, data_dir, output_dir, **saved_options | overrides)


def get_modelling_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> SavedFeatures | FeatureTables:
    """Use ``load_or_build_features`` if ``output_dir`` is set; otherwise build the tables without saving them."""
    if output_dir:
        return load_or_build_features(spark, data_dir, output_dir.rstrip("/"))
    return build_features(Inputs.from_folder(spark, data_dir))


def publish_extended_features(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Build the ``extended_features`` and save them under ``output_dir`` with their input fingerprint."""
    fingerprint = fingerprint_tables(spark, data_dir, INPUT_TABLES)
    df = materialize(extended_features(Inputs.from_folder(spark, data_dir)))
    train, holdout = (
        df.filter(col(COMPANY_SET) == name) for name in ("train", "holdout")
    )
    string_cols = [
        name for name in EXTENDED_FEATURES if dict(df.dtypes)[name] == "string"
    ]
    spec = FeatureSpec(
        (),
        (),
        (),
        selected=tuple(name for name in EXTENDED_FEATURES if name not in string_cols),
    )
    save_features(
        SavedFeatures(spec, train.count(), train, holdout),
        f"{output_dir}/{EXTENDED}",
        string_cols,
        inputs=fingerprint,
    )
    return df


def ensure_extended_features(
    spark: SparkSession, data_dir: str, output_dir: str
) -> str:
    """Return the path to the extended features, building them if they are missing or their inputs have changed."""
    metadata = get_latest_metadata(spark, f"{output_dir}/{EXTENDED}")
    if not metadata or _inputs_changed(spark, data_dir, metadata.get("inputs")):
        publish_extended_features(spark, data_dir, output_dir)
    return f"{output_dir}/{EXTENDED}"


def load_or_build_child_sums(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Load the ``child_sums``, building them if they are missing or a child table has changed.

    Each file is sorted by entity ID, so ID range filters can skip most Parquet pages.
    """
    table = VersionedTable(spark, f"{output_dir}/{CHILD_SUMS}")
    fingerprint = fingerprint_tables(spark, data_dir, CHILD_TABLES)
    if table.notes.get("inputs") != fingerprint:
        table.replace(
            child_sums(Inputs.from_folder(spark, data_dir)).sortWithinPartitions(
                ENTITY_ID
            ),
            inputs=fingerprint,
        )
    return table.read()


def _inputs_changed(
    spark: SparkSession, data_dir: str, saved_fingerprint: str | None
) -> bool:
    try:
        return (
            saved_fingerprint is not None
            and saved_fingerprint != fingerprint_tables(spark, data_dir, INPUT_TABLES)
        )
    except FileNotFoundError as exc:
        logger.warning("Using the saved feature tables as they are: %s", exc)
        return False
