"""Small synthetic input tables covering many edge cases. All companies, names and malformed lines are fictitious."""

import math
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from scopecast.operators.small import rows_to_arrow
from scopecast.schema import (
    ACTIVITIES,
    CSV_LINES,
    FILINGS,
    GOALS,
    HOLDOUT,
    SCHEMAS,
    SECTORS,
    TRAIN,
)

Tables = Mapping[str, Sequence[Sequence]]

NAN, INF = math.nan, math.inf
# Codes that differ only by case, or that would break a column name or an SQL string.
REGIONS = ["WSB", "wsb", "NA ", "a`b.c'${d}\\"]
# These two characters sort one way by code point and the other way in UTF-16.
FACTORY = "\N{FACTORY}"
TILDE = "\N{FULLWIDTH TILDE}"
SECTORS_BY_LEVEL = [
    ("C", "10"),
    ("C", "01"),
    ("c", "1"),
    ("É", "35"),
    (FACTORY, TILDE),
    (TILDE, FACTORY),
]
COUNTRIES = ["XA", "XA", "XA", "XB", "xb", "XC ", "all", "", None]
TRAIN_HOLDOUT_OVERLAP_ID = 17
HOT_KEY_ID = 24
HUGE_ID = 2**62 + 5


def write_tables(tables: Tables, folder: Path, part: int = 0) -> Path:
    """Write one Parquet part file to each table's directory."""
    for name, rows in tables.items():
        (folder / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        table = rows_to_arrow(rows, to_arrow_schema(SCHEMAS[name]))
        pq.write_table(table, folder / f"{name}.parquet" / f"part-{part}.parquet")
    return folder


def awkward_tables() -> dict[str, list]:
    """Build edge-case tables for a few hundred companies. Regions and scores are exactly collinear on complete rows."""
    rng = np.random.default_rng(7)
    train_ids = [HUGE_ID, -3, *range(10, 1830, 7)]
    holdout_ids = [TRAIN_HOLDOUT_OVERLAP_ID, *range(5000, 5060)]
    all_ids = [*train_ids, *holdout_ids[1:], 9001, 9002]
    sectors = _generate_sector_rows(rng, all_ids)
    sector_effects = {
        row[0]: SECTORS_BY_LEVEL.index((row[1], row[3])) for row in sectors
    }
    train = [
        _generate_reporting_company(rng, entity_id, sector_effects.get(entity_id, 0))
        for entity_id in train_ids
    ]
    holdout = [
        [entity_id, *_generate_company_attributes(rng)] for entity_id in holdout_ids
    ]
    for table in (train, holdout):
        _inject_edge_cases(table)
    holdout[20][1], holdout[21][3], holdout[22][5] = "NEW", "ZZ", 9e13
    for index, targets in enumerate(
        [(None, 5.0), (NAN, INF), (0.0, 0.0), (-999.0, 7.0), (4e9, -1.0)], start=20
    ):
        train[index][-2:] = targets
    for index in range(40, 55):
        train[index][1:] = train[39][1:]
    return {
        TRAIN: train,
        HOLDOUT: holdout,
        SECTORS: sectors + _generate_edge_case_sector_rows(train_ids) + sectors[:3],
        ACTIVITIES: _generate_activity_rows(rng, all_ids),
        GOALS: _generate_goal_rows(rng, all_ids),
        FILINGS: _generate_filing_rows(rng, [*holdout_ids[:30], 9001, 9002, 9003]),
        CSV_LINES: make_csv_line_rows(),
    }


def bare_tables() -> dict[str, list]:
    """Build minimal inputs: two training companies in the same fold, a single label, and mostly empty tables."""
    geography = [None, None, "XA", None]
    return {
        TRAIN: [
            [1, *geography, 1e9, 2.0, 2.0, 2.0, 2.0, 50.0, None],
            [2, *geography, 3e9, 2.0, 2.0, 2.0, 2.0, None, None],
        ],
        HOLDOUT: [[3, "NA", None, None, None, 2e9, None, 2.0, 2.0, 2.0]],
        SECTORS: [[entity_id, "C", None, "10", None, 1.0] for entity_id in (1, 2, 3)],
        ACTIVITIES: [[None, None, None, None]],
        GOALS: [[None, None, None]],
        FILINGS: [],
        CSV_LINES: [],
    }


def make_csv_line_rows() -> list[tuple]:
    """Build raw CSV lines covering every kind of malformed input that ingestion distinguishes."""
    header = {name: ",".join(schema.names) for name, schema in SCHEMAS.items()}
    company = 'NA,"North, and more",XA,"The ""First"" Land"'
    files = [
        (
            TRAIN,
            "\ufeff" + header[TRAIN] + "\r",
            f"1,{company},6.02E+08,3,3.,.5,+3,1e3,\r",
            f"2,{company},1e999,,,,,,",
        ),
        (
            TRAIN,
            header[TRAIN],
            f"3,{company},NaN,,,,,,",
            f"4,{company},1d,,,,,,",
            f"5,{company},,,,,,",
        ),
        (TRAIN, header[TRAIN], "\r", ",,,,,,,,,,,"),
        (
            HOLDOUT,
            header[HOLDOUT].replace("revenue", '"revenue"'),
            f'"6",{company},"",1,2,3,4',
            f"7,{company}, 1,,,,",
        ),
        (HOLDOUT, header[TRAIN], f"8,{company},1,1,1,1,1"),
        (SECTORS, header[SECTORS], f'9,C,"{'very ""long"", ' * 5000}",01, padded ,0.5'),
        (SECTORS, header[SECTORS], '9,C,a"b,01,x,1', '9,C,"a"b,1,x,1'),
        (
            ACTIVITIES,
            header[ACTIVITIES],
            "1,Disposal ,A.1,-0.0",
            "1,Disposal ,A.1,-0.0",
        ),
        (ACTIVITIES, header[ACTIVITIES], '1,"open,A.1,1', "1,a,b,1\r\r"),
        (
            GOALS,
            header[GOALS],
            header[GOALS],
            "9223372036854775807,2147483647,x",
            "9223372036854775808,1,x",
        ),
        (GOALS, header[GOALS], "", "1,1.0,x"),
        (
            GOALS,
            header[GOALS],
            "1,2147483648,x",
            "-0007,+07,",
            "\ufeff1,1,x",
            "1,\u0663,x",
        ),
        (GOALS, header[GOALS], ",x,y", "1,1,x,", '1,1,""""'),
        (GOALS, None, "1,1,headless"),
        (GOALS, "", "1,1,empty header"),
        (GOALS, '"entity_id,sdg_id,sdg_name', "1,1,broken header"),
        (GOALS, header[GOALS]),
        ("unheard_of", "a,, b,a", "1,,2.5,NA", "01,,3,4"),
    ]
    return [
        (file_id, name, line_no, text)
        for file_id, (name, *lines) in enumerate(files)
        for line_no, text in enumerate(lines, start=1)
        if text is not None
    ]


def _random_choice(rng: np.random.Generator, options: Sequence):
    return options[rng.integers(len(options))]


def _generate_company_attributes(rng: np.random.Generator) -> list:
    region = _random_choice(rng, REGIONS)
    esg_scores = rng.uniform(1, 5, 3).round(2).tolist()
    country = "LONE" if region == "NA " else _random_choice(rng, COUNTRIES)
    overall_score = 0.45 * esg_scores[0] + 0.30 * esg_scores[1] + 0.25 * esg_scores[2]
    revenue = float(round(rng.lognormal(21, 1.3), -7) + 1e7)
    return [
        region,
        "Somewhere",
        country,
        "Some, Land",
        revenue,
        overall_score,
        *esg_scores,
    ]


def _generate_reporting_company(
    rng: np.random.Generator, entity_id: int, sector_effect: int
) -> list:
    attributes = _generate_company_attributes(rng)
    emissions = attributes[4] * np.exp(
        rng.normal(-14 + 0.5 * attributes[6] + 0.4 * sector_effect, 0.5, 2)
    )
    return [entity_id, *attributes, *emissions.round(2).tolist()]


def _inject_edge_cases(companies: list[list]) -> None:
    overrides = [
        {5: NAN},
        {5: INF},
        {5: 0.0},
        {5: -5e8},
        {6: None},
        {7: -INF},
        {1: None, 5: None},
        {1: "", 8: NAN},
    ]
    overrides += [{2: ""}, {9: 5.5, 5: None}, {6: 0.5, 5: NAN}]
    for company, override in zip(companies[4:], overrides, strict=False):
        for column_index, value in override.items():
            company[column_index] = value


def _generate_sector_rows(
    rng: np.random.Generator, entity_ids: Sequence[int]
) -> list[tuple]:
    revenue_splits = (
        [[1.0]] * 10
        + [[0.5, 0.5], [0.1, 0.2, 0.3, 0.4], [0.7, 0.31], [0.25, 0.75]] * 2
        + [[]]
    )
    rows = []
    for entity_id in entity_ids:
        for share in _random_choice(rng, revenue_splits):
            nace_1, nace_2 = _random_choice(rng, SECTORS_BY_LEVEL)
            rows.append(
                (entity_id, nace_1, 'Broad, "quoted"\nname', nace_2, " fine ", share)
            )
    return rows


def _generate_edge_case_sector_rows(entity_ids: Sequence[int]) -> list[tuple]:
    cases = [
        ("C", "10", NAN),
        ("C", "10", INF),
        ("c", "1", -0.25),
        ("Z", "99", 0.0),
        (None, "10", 0.5),
        ("", "", 0.5),
    ]
    rows = [
        (entity_ids[60 + i], nace_1, "", nace_2, None, share)
        for i, (nace_1, nace_2, share) in enumerate(cases)
    ]
    duplicates_after_cleaning = [
        (7777, "C", None, "10", None, None),
        (7777, "C", "", "10", "", NAN),
    ]
    return [*rows, (None, "Q", None, "86", None, 1.0), *duplicates_after_cleaning]


def _generate_activity_rows(
    rng: np.random.Generator, entity_ids: Sequence[int]
) -> list[tuple]:
    types = [
        "Disposal ",
        "disposal",
        " DISPOSAL\t",
        "Énergie",
        "énergie",
        "",
        " ",
        None,
    ]
    codes = ["A.1", "a.1", "B.2", "", None]
    values = [-1.5, -0.25, 0.25, 0.1, 0.2, -0.3, 0.0, NAN, -INF, None]
    sampled_ids = [_random_choice(rng, [*entity_ids[::2], None]) for _ in range(600)]
    rows = [
        (
            entity_id,
            _random_choice(rng, types),
            _random_choice(rng, codes),
            _random_choice(rng, values),
        )
        for entity_id in sampled_ids
    ]
    return rows + [
        (HOT_KEY_ID, "Sites", f"S.{site % 40}", (-1) ** site * 0.125)
        for site in range(400)
    ]


def _generate_goal_rows(
    rng: np.random.Generator, entity_ids: Sequence[int]
) -> list[tuple]:
    goal_ids = [13, 13, 13, 7, 7, 9, 11, 0, 99, -1, None]
    return [
        (
            _random_choice(rng, [*entity_ids[::3], None]),
            _random_choice(rng, goal_ids),
            _random_choice(rng, ["Goal", "", None]),
        )
        for _ in range(200)
    ]


def _generate_filing_rows(
    rng: np.random.Generator, entity_ids: Sequence[int]
) -> list[tuple]:
    start, rows = datetime(2025, 1, 1, tzinfo=UTC), []
    delays = [
        timedelta(0),
        timedelta(hours=24),
        timedelta(hours=24, microseconds=1),
        timedelta(days=60),
    ]
    for filing_id in rng.permutation(120).tolist():
        event_time = start + timedelta(
            hours=12 * int(rng.integers(8)), microseconds=-int(rng.integers(2))
        )
        withdrawn = _random_choice(rng, [True, False, False, None])
        attributes = [None] * 9 if withdrawn else _generate_company_attributes(rng)
        if not withdrawn and rng.random() < 0.4:
            attributes[0], attributes[4] = _random_choice(
                rng, ["", "unknown", "NEW"]
            ), _random_choice(rng, [NAN, INF, None, -0.0])
        entity_id = _random_choice(rng, [*entity_ids, None])
        filed_at = _random_choice(rng, [event_time] * 20 + [None])
        rows.append(
            (
                filing_id,
                entity_id,
                filed_at,
                event_time + _random_choice(rng, delays),
                withdrawn,
                *attributes,
            )
        )
    return rows + rows[:15]
