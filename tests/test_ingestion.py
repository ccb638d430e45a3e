"""Test ingestion of malformed CSV files against a character-by-character reference parser."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from scopecast.functions.csv_text import split_fields
from scopecast.operators.small import create_small_df
from scopecast.plans import ingestion
from scopecast.schema import CHILD_TABLES, COMPANY_TABLES, INPUT_TABLES
from scopecast.sources.deliveries import read_deliveries
from scopecast.streaming.deliveries import stream_csv_deliveries
from tests.csv_by_hand import (
    assert_matches_lines,
    assert_saved,
    expected_validated_lines,
    iter_files,
    expected_status_counts,
    read_value,
    split,
)
from tests.support import assert_same_rows, to_pandas


@pytest.mark.parametrize(
    ("job", "tables", "quarantine"),
    [
        pytest.param(
            ingestion.ingest_company_csv,
            COMPANY_TABLES,
            "company_quarantine",
            id="companies",
        ),
        pytest.param(
            ingestion.ingest_child_csv, CHILD_TABLES, "child_quarantine", id="children"
        ),
    ],
)
def test_lines_are_validated_and_saved_or_quarantined(
    job, tables, quarantine, data, tmp_path
):
    expected_lines = expected_validated_lines(data, tables)
    assert_matches_lines(data.run(job, tmp_path), expected_lines)
    assert_saved(data.spark, str(tmp_path), quarantine, tables, expected_lines)


def test_streaming_status_counts_match_reference(data):
    assert_same_rows(
        data.run(stream_csv_deliveries),
        expected_status_counts(expected_validated_lines(data, INPUT_TABLES)),
    )


def test_reading_csv_files_matches_csv_lines_table(
    spark, configure, generated, tmp_path
):
    configure("spark.sql.files.maxPartitionBytes", 4096)
    lines_df = generated.sql("FROM csv_lines ORDER BY line_no")
    for (file_id, name), lines in lines_df.groupby(["file_id", "input_name"]):
        (tmp_path / "deliveries" / name).mkdir(parents=True, exist_ok=True)
        (tmp_path / "deliveries" / name / f"{file_id}.csv").write_bytes(
            "".join(lines.line_text + "\n").encode()
        )
    actual_df = to_pandas(read_deliveries(spark, str(tmp_path)))
    # Spark's text source strips the byte-order mark (BOM) automatically.
    expected_df = lines_df.assign(
        line_text=lines_df.line_text.str.removeprefix("\ufeff")
    )
    assert_same_rows(
        actual_df.drop(columns="file_id"), expected_df.drop(columns="file_id")
    )
    status_counts = to_pandas(stream_csv_deliveries(spark, str(tmp_path))).drop(
        columns="file_id"
    )
    assert_same_rows(
        status_counts,
        [
            row[1:]
            for row in expected_status_counts(
                expected_validated_lines(generated, INPUT_TABLES)
            )
        ],
    )


def test_schema_inference_matches_reference(data):
    def infer_type(text: str) -> str:
        matching_types = [
            dtype
            for dtype in ("bigint", "double", "string")
            if read_value(text, dtype) is not None
        ]
        return matching_types[0] if matching_types else "empty"

    expected = []
    for file_id, header, lines in iter_files(data):
        rows = [
            row
            for row in map(split, lines.text)
            if header and row and len(row) == len(header) and row != header
        ]
        for index, name in enumerate(header or []):
            dtypes = [infer_type(row[index]) for row in rows]
            widest_type = next(
                (dtype for dtype in ("string", "double", "bigint") if dtype in dtypes),
                "string",
            )
            expected.append(
                (
                    file_id,
                    index,
                    name,
                    *map(dtypes.count, ("empty", "bigint", "double", "string")),
                    widest_type,
                )
            )
    assert_same_rows(data.run(ingestion.infer_csv_schemas), expected)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text('",a \r\né', max_size=9), min_size=150, max_size=150))
def test_split_fields_follows_rfc_4180(spark, lines):
    df = create_small_df(spark, zip(lines), "line string")
    assert [row[0] for row in df.select(split_fields(col("line"))).collect()] == list(
        map(split, lines)
    )
