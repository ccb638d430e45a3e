"""Encode model inputs from a pair of feature tables whose schema is not known in advance."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, NumericType, StringType

from scopecast.functions.sql_text import literal, quote
from scopecast.operators.columns import normalize_missing_values, require_columns
from scopecast.operators.encoding import collect_distinct_values
from scopecast.schema import COMPANY_KEY, ENTITY_ID, TARGETS, SchemaError

NUMBER = "number"
TEXT = "text"


@dataclass(frozen=True)
class TableEncoding:
    """Numeric feature encoding. ``kinds`` holds each column's type and ``values`` each string column's categories.

    Booleans become 1 or 0, and non-finite numbers become null. Strings are one-hot encoded by exact match; null,
    empty and unseen strings encode as all zeros. Model inputs are named by position to avoid name collisions.
    """

    kinds: Mapping[str, str]
    values: Mapping[str, Sequence[str]]

    @classmethod
    def fit(cls, train_df: DataFrame) -> "TableEncoding":
        """Learn feature types and string categories from all columns except the company key and targets."""
        require_columns(train_df, [ENTITY_ID, *TARGETS])
        feature_types = _infer_feature_types(train_df)
        string_cols = [
            name for name, feature_type in feature_types.items() if feature_type == TEXT
        ]
        categories = (
            collect_distinct_values([(train_df, name) for name in string_cols])
            if string_cols
            else []
        )
        return cls(
            feature_types, dict(zip(string_cols, map(sorted, categories), strict=True))
        )

    @property
    def inputs(self) -> dict[str, str]:
        """Mapping from model input column to SQL expression."""
        exprs = []
        for name, feature_type in self.kinds.items():
            if feature_type == TEXT:
                exprs += [
                    f"{quote(name)} <=> {literal(value)}" for value in self.values[name]
                ]
            else:
                exprs.append(f"CAST({quote(name)} AS DOUBLE)")
        return {f"input_{index}": expr for index, expr in enumerate(exprs)}

    def apply(self, df: DataFrame) -> DataFrame:
        """Select ``entity_id``, any targets and the encoded ``inputs``. Raise ``SchemaError`` on a feature mismatch."""
        expected = self.kinds.items()
        actual = _infer_feature_types(df).items()
        if expected != actual:
            raise SchemaError(
                f"The tables' feature columns differ: only the train table has {sorted(expected - actual)}, "
                f"and only the other one has {sorted(actual - expected)}."
            )
        targets = [
            f"CAST({name} AS DOUBLE) AS {name}"
            for name in TARGETS
            if name in df.columns
        ]
        inputs = [f"{expr} AS {name}" for name, expr in self.inputs.items()]
        return normalize_missing_values(
            df.selectExpr(
                f"CAST({ENTITY_ID} AS BIGINT) AS {ENTITY_ID}", *targets, *inputs
            )
        )


def _infer_feature_types(df: DataFrame) -> dict[str, str]:
    dtypes = {
        field.name: field.dataType
        for field in df.schema
        if field.name not in (*COMPANY_KEY, *TARGETS)
    }
    unsupported = [
        name
        for name, dtype in dtypes.items()
        if not isinstance(dtype, NumericType | BooleanType | StringType)
    ]
    if unsupported:
        raise SchemaError(
            f"Features must be numbers, booleans or text, which {unsupported} are not."
        )
    return {
        name: TEXT if isinstance(dtype, StringType) else NUMBER
        for name, dtype in dtypes.items()
    }
