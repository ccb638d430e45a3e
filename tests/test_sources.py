"""Tests for strict CSV parsing and crash-safe versioned table writes."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from scopecast.operators.small import create_small_df
from scopecast.schema import GOALS, SCHEMAS, SECTORS, SchemaError
from scopecast.session import materialize, get_checkpoint_dir
from scopecast.sources import versions
from scopecast.sources.csv_files import read_csv, write_csv
from scopecast.sources.inputs import Inputs, validate_stored_schema, read_table
from scopecast.sources.storage import resolve_output_dir
from scopecast.sources.versions import VersionedTable
from tests.support import collect_sorted_rows, count_shuffled_rows

SECTOR_HEADER = ",".join(SCHEMAS[SECTORS].names)


def test_csv_round_trip_preserves_strings(spark, tmp_path):
    lines = [
        "\ufeff" + SECTOR_HEADER,
        '12000000000,NA,"a, ""b""",01,Disposal ,2.5E+09',
        "2,,,, ,",
    ]
    (tmp_path / f"{SECTORS}.csv").write_bytes("\r\n".join(lines).encode())
    expected = [
        (2, None, None, None, " ", None),
        (12000000000, "NA", 'a, "b"', "01", "Disposal ", 2.5e9),
    ]
    df = read_table(spark, str(tmp_path), SECTORS)
    assert collect_sorted_rows(df) == expected

    write_csv(df, str(tmp_path / "again"))
    assert (
        collect_sorted_rows(read_csv(spark, str(tmp_path / "again"), df.schema))
        == expected
    )


def test_nan_infinity_and_empty_values_are_read_as_null(spark, tmp_path):
    lines = [
        f"1,C,x,10,y,{text}" for text in ("nan", "NaN", "inf", "-inf", "Infinity", "")
    ]
    (tmp_path / f"{SECTORS}.csv").write_text("\n".join([SECTOR_HEADER, *lines]))
    assert (
        collect_sorted_rows(
            Inputs.from_folder(spark, str(tmp_path)).sectors.select("revenue_pct")
        )
        == [(None,)] * 6
    )


def test_read_csv_infers_schema(spark, tmp_path):
    (tmp_path / "free.csv").write_text(
        "id,revenue,code\n1,1.67E+09,NA\n2,1218100000,EU\n"
    )
    assert [
        data_type for _, data_type in read_csv(spark, str(tmp_path / "free.csv")).dtypes
    ] == ["int", "double", "string"]


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("entity_id,sdg_name,sdg_id\n1,2,3\n", "header"),
        ("entity_id,sdg_id,sdg_name\n1,2\n", "MALFORMED"),
        ("entity_id,sdg_id,sdg_name\none,2,x\n", "MALFORMED"),
    ],
)
def test_malformed_csv_raises_even_when_selecting_one_column(
    spark, tmp_path, text, complaint
):
    # The malformed files are synthetic test data.
    (tmp_path / f"{GOALS}.csv").write_text(text)
    with pytest.raises(Exception, match=complaint):
        read_table(spark, str(tmp_path), GOALS).select("entity_id").collect()


def test_read_table_supports_file_name_overrides(spark, tmp_path):
    (tmp_path / "pledges 2025.csv").write_text(
        "entity_id,sdg_id,sdg_name\n1,13,Climate\n"
    )
    (tmp_path / "file_names.json").write_text(f'{{"{GOALS}": "pledges 2025.csv"}}')
    assert collect_sorted_rows(read_table(spark, str(tmp_path), GOALS)) == [
        (1, 13, "Climate")
    ]


def test_errors_identify_missing_tables_and_schema_mismatches(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match=GOALS):
        read_table(spark, str(tmp_path), GOALS)
    create_small_df(spark, [(1, "7")], "entity_id bigint, sdg_id string").write.parquet(
        f"{tmp_path}/{GOALS}.parquet"
    )
    with pytest.raises(
        SchemaError, match="sdg_id: expected int, found string; sdg_name"
    ):
        validate_stored_schema(spark, str(tmp_path), GOALS)


def test_failed_write_leaves_previous_version_readable(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            spark.range(9).selectExpr("IF(id = 8, raise_error('disk full'), id) AS id")
        )
    assert table.read().count() == 3
    table.replace(spark.range(0))
    assert table.read().columns == ["id"] and table.read().isEmpty()


def test_upserts_are_consistent_before_and_after_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versions, "MAX_PARTS", 2)
    table = VersionedTable(spark, str(tmp_path), key=["id"], newest_by=["stamp"])
    steps = [
        ([(1, None, "first"), (2, 5, "first")], [(1, None, "first"), (2, 5, "first")]),
        ([(1, 1, "newer"), (2, 4, "older")], [(1, 1, "newer"), (2, 5, "first")]),
        ([(2, 5, "as new")], [(1, 1, "newer"), (2, 5, "as new")]),
        ([(1, 0, "older")], [(1, 1, "newer"), (2, 5, "as new")]),
    ]
    compaction_flags = []
    for changes, expected in steps:
        table.upsert(create_small_df(spark, changes, "id int, stamp int, text string"))
        compaction_flags.append(table.notes["whole"])
        assert collect_sorted_rows(table.read()) == expected
    assert compaction_flags == [False, False, True, False]


def test_read_after_small_upsert_does_not_shuffle_full_table(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), key=["id"])
    table.replace(spark.range(10_000).selectExpr("id", "0 AS value"))
    table.upsert(spark.range(9_998, 10_001).selectExpr("id", "1 AS value"))
    df = table.read()
    assert collect_sorted_rows(df) == [
        (row_id, int(row_id >= 9_998)) for row_id in range(10_001)
    ]
    assert count_shuffled_rows(df) == 5


def test_appends_are_compacted_without_rewriting_large_part(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versions, "MAX_PARTS", 3)
    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(-100_000, 0))
    for batch_id in range(7):
        table.append(
            spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id=batch_id
        )
    active_parts = {
        Path(file_path).parent.name for file_path in table.read().inputFiles()
    }
    assert (
        len(active_parts) <= 3
        and "v00000001" in active_parts
        and table.notes["batch_id"] == 6
    )
    assert collect_sorted_rows(table.read().filter("id >= -1")) == [
        (row_id,) for row_id in range(-1, 7)
    ]
    assert {Path(part_dir).name for part_dir in table.superseded()} == {
        path.name for path in tmp_path.iterdir()
    } - active_parts


def test_default_output_dir_is_under_checkpoint_dir(spark):
    assert resolve_output_dir(spark, None).startswith(
        spark.conf.get("spark.checkpoint.dir") + "/"
    )


def test_configured_checkpoint_dir_overrides_spark_context_dir(spark, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    assert materialize(spark.range(3)).count() == 3
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    assert (
        get_checkpoint_dir(spark) in checkpoint_dir
        and spark.sparkContext.getCheckpointDir() == checkpoint_dir
    )
    assert not list(tmp_path.glob("*/rdd-*"))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)
