"""A character-by-character reference CSV parser, used to verify the library's regex-based parsing."""

import math
import re

import pandas as pd

from scopecast.schema import SCHEMAS
from scopecast.sources.inputs import read_table
from scopecast.sources.versions import VersionedTable
from tests.support import assert_same_rows, to_pandas

STATUSES = ["ok", "bad_header", "bad_shape", "bad_value", "no_id"]
INTEGER_BITS = {"int": 32, "bigint": 64}


def split(line: str) -> list[str] | None:
    fields, state = [""], "start"
    for character in line:
        if state == "quoted":
            state = "closed" if character == '"' else state
            fields[-1] += "" if character == '"' else character
        elif character == ",":
            fields, state = [*fields, ""], "start"
        elif character == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif character == '"' or state == "closed":
            return None
        else:
            fields[-1] += character
            state = "plain"
    return None if state == "quoted" else fields


def read_value(text: str, kind: str):
    """Parse a field as type ``kind``, returning ``None`` if it is empty or invalid for that type."""
    if kind in INTEGER_BITS:
        limit = 2 ** (INTEGER_BITS[kind] - 1)
        return (
            int(text)
            if re.fullmatch("[+-]?[0-9]+", text) and -limit <= int(text) < limit
            else None
        )
    if kind == "double":
        is_number = re.fullmatch(
            r"[+-]?([0-9]+|[0-9]+\.[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text
        )
        return float(text) if is_number and math.isfinite(float(text)) else None
    return text or None


def iter_files(data):
    """Yield each file's id, header fields and non-empty data lines."""
    for file_id, lines in data.sql("FROM csv_lines").groupby("file_id"):
        content = lines.assign(text=lines.line_text.str.removesuffix("\r"))
        header_line = "".join(content.query("line_no == 1").text).removeprefix("\ufeff")
        yield file_id, split(header_line) if header_line else None, content.query(
            "line_no > 1 and text != ''"
        )


def check(header: list[str] | None, text: str, table: str) -> dict:
    fields = split(text)
    dtypes = {field.name: field.dataType.simpleString() for field in SCHEMAS[table]}
    if header != list(dtypes):
        return {"status": "bad_header"}
    if fields is None or len(fields) != len(dtypes):
        return {"status": "bad_shape"}
    values = list(map(read_value, fields, dtypes.values()))
    if any(
        field and value is None for field, value in zip(fields, values, strict=True)
    ):
        return {"status": "bad_value"}
    return (
        {"status": "no_id"}
        if values[0] is None
        else {"status": "ok", **dict(zip(dtypes, values, strict=True))}
    )


def expected_validated_lines(data, tables) -> list[dict]:
    return [
        {**line, **check(header, line["text"], line["input_name"])}
        for _, header, lines in iter_files(data)
        for line in lines.to_dict("records")
        if line["input_name"] in tables
    ]


def assert_matches_lines(actual: pd.DataFrame, lines: list[dict]) -> None:
    assert_same_rows(
        actual, [tuple(map(line.get, actual.columns)) for line in lines], rtol=0, atol=0
    )


def assert_saved(
    spark, output_dir: str, quarantine_table: str, tables, lines: list[dict]
) -> None:
    for table in tables:
        accepted = [
            line
            for line in lines
            if line["status"] == "ok" and line["input_name"] == table
        ]
        assert_matches_lines(to_pandas(read_table(spark, output_dir, table)), accepted)
    rejected = [line for line in lines if line["status"] != "ok"]
    assert_matches_lines(
        to_pandas(VersionedTable(spark, f"{output_dir}/{quarantine_table}").read()),
        rejected,
    )


def expected_status_counts(lines: list[dict]) -> list[tuple]:
    df = pd.DataFrame(lines, columns=["file_id", "input_name", "status"])
    return [
        (*file_key, *[(group.status == status).sum() for status in STATUSES])
        for file_key, group in df.groupby(["file_id", "input_name"])
    ]
