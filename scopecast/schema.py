"""Names and declared schemas of the input tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TRAIN = "train_companies"
HOLDOUT = "holdout_companies"
SECTORS = "sector_shares"
ACTIVITIES = "env_activities"
GOALS = "goal_commitments"
FILINGS = "company_filings"
CSV_LINES = "csv_lines"

COMPANY_TABLES = (TRAIN, HOLDOUT)
CHILD_TABLES = (SECTORS, ACTIVITIES, GOALS)
INPUT_TABLES = COMPANY_TABLES + CHILD_TABLES

ENTITY_ID = "entity_id"
COMPANY_SET = "company_set"
# The same id can appear in both company tables, so the company set is part of the composite key.
COMPANY_KEY = (COMPANY_SET, ENTITY_ID)

LOCATION_COLUMNS = ("region_code", "region_name", "country_code", "country_name")
SCORES = ("overall_score", "environmental_score", "social_score", "governance_score")
MEASURES = ("revenue", *SCORES)
FACTS = LOCATION_COLUMNS + MEASURES
ADJUSTMENT = "env_score_adjustment"

TARGETS = ("target_scope_1", "target_scope_2")
# Name prefix for the columns derived from each target.
SCOPE_PREFIX = {"target_scope_1": "s1", "target_scope_2": "s2"}
PREDICTIONS = {
    target: f"{prefix}_predictions" for target, prefix in SCOPE_PREFIX.items()
}


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


_FACT_TYPES = dict.fromkeys(LOCATION_COLUMNS, StringType()) | dict.fromkeys(
    MEASURES, DoubleType()
)

SCHEMAS = {
    TRAIN: _build_schema(
        entity_id=LongType(), **_FACT_TYPES, **dict.fromkeys(TARGETS, DoubleType())
    ),
    HOLDOUT: _build_schema(entity_id=LongType(), **_FACT_TYPES),
    SECTORS: _build_schema(
        entity_id=LongType(),
        nace_level_1_code=StringType(),
        nace_level_1_name=StringType(),
        nace_level_2_code=StringType(),
        nace_level_2_name=StringType(),
        revenue_pct=DoubleType(),
    ),
    ACTIVITIES: _build_schema(
        entity_id=LongType(),
        activity_type=StringType(),
        activity_code=StringType(),
        env_score_adjustment=DoubleType(),
    ),
    GOALS: _build_schema(
        entity_id=LongType(), sdg_id=IntegerType(), sdg_name=StringType()
    ),
    FILINGS: _build_schema(
        filing_id=LongType(),
        entity_id=LongType(),
        filed_at=TimestampType(),
        received_at=TimestampType(),
        withdrawn=BooleanType(),
        **_FACT_TYPES,
    ),
    CSV_LINES: _build_schema(
        file_id=LongType(),
        input_name=StringType(),
        line_no=LongType(),
        line_text=StringType(),
    ),
}


class SchemaError(ValueError):
    """Raised when a table does not match its declared schema."""


def validate_schema(table_name: str, schema: StructType) -> None:
    """Raise ``SchemaError`` unless ``schema`` has exactly the columns and types declared for ``table_name``."""
    expected = {
        field.name: field.dataType.simpleString() for field in SCHEMAS[table_name]
    }
    actual = {field.name: field.dataType.simpleString() for field in schema}
    mismatches = [
        f"{column}: expected {expected.get(column, 'no such column')}, found {actual.get(column, 'none')}"
        for column in expected | actual
        if expected.get(column) != actual.get(column)
    ]
    if mismatches:
        raise SchemaError(
            f"{table_name} does not match its schema ({'; '.join(mismatches)})"
        )
