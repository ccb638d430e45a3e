"""Tests for fuse filter membership and exact deduplication within and across batches."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import md5, unhex

from scopecast.llm import exact_dedup, queries, queries_sql
from scopecast.llm.exact_dedup import (
    Snapshot,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from scopecast.llm.fuse_filter import FuseFilter
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    inject_task_failures,
)
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows


@pytest.mark.parametrize("n_keys", [0, 1, 2, 3, 10, 100, 5_000, 200_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(n_keys):
    keys, absent_keys = np.split(
        np.random.default_rng(n_keys).integers(0, 2**64, n_keys + 50_000, np.uint64),
        [n_keys],
    )
    fuse_filter = FuseFilter.build(np.tile(keys, 2))
    assert fuse_filter.may_contain(keys).all()
    assert fuse_filter.may_contain(absent_keys).mean() < 1.5 / 256
    assert n_keys < 100_000 or len(fuse_filter.table) < 1.2 * n_keys


def test_exact_duplicates_match_sql_on_generated_corpus(corpus):
    assert_same_rows(
        corpus.run(queries.exact_copies), corpus.sql(queries_sql.EXACT_DUPLICATES_SQL)
    )


@pytest.mark.usefixtures("as_if_large")
def test_duplicate_groups_match_brute_force_across_batches(spark):
    long_text = generate_prose(0, 20_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text.replace(" ", "\n\t"),
        long_text + "!",
        "twowords",
        "Two words",
        "two words",
    ]
    rows = [
        *enumerate(texts + ["hot text", "hot  text"] * 30),
        (3, "x"),
        (3, "y"),
        (None, "x"),
        (None, "z"),
    ]
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[b"".join((text or "").encode().split())].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    expected = [
        (
            member[2],
            min(members)[2],
            len(members),
            rank == 0,
            hashlib.sha256(normalised).hexdigest(),
        )
        for normalised, members in groups.items()
        for rank, member in enumerate(sorted(members))
    ]
    first_df, second_df, third_df = (
        documents(spark, rows[start::3], 2) for start in range(3)
    )
    result_df = find_exact_duplicates(
        [first_df, inject_task_failures(second_df), third_df]
    ).drop("row_key")
    assert Counter(map(tuple, result_df.collect())) == Counter(expected)


def test_snapshot_resolves_hash_collisions_without_shuffling_stored_text(
    spark, tmp_path, monkeypatch
):
    def digest_by_length(docs_df, original_digested=exact_dedup._digested):
        return original_digested(docs_df).withColumn(
            "digest", unhex(md5(F.length("normalised").cast("string")))
        )

    monkeypatch.setattr(exact_dedup, "_digested", digest_by_length)
    monkeypatch.setattr(exact_dedup, "DIGESTS_PER_LANE", 10)
    Snapshot.write(documents(spark, [(1, "a"), (2, "bb")]), f"{tmp_path}/old")
    new_rows = [
        (3, "a "),
        (4, "cc"),
        *((length, "d" * length) for length in range(5, 300)),
    ]
    new_snapshot = Snapshot.write(documents(spark, new_rows), f"{tmp_path}/new")
    old_snapshot = Snapshot(spark, f"{tmp_path}/old")
    assert 2 <= old_snapshot.screen(new_snapshot).count() < 10
    assert collect_sorted_rows(
        new_snapshot.seen_in([old_snapshot]).select("doc_id", "snapshot", "earlier_id")
    ) == [(3, 0, 1)]
    assert (
        get_physical_plan(new_snapshot.seen_in([old_snapshot])).count("Bucketed: true")
        == 2
    )


@pytest.mark.parametrize(
    ("rows", "staying"),
    [
        (
            [(1, "a"), (2, "a "), (2, "a "), (2, "b"), (None, None)],
            [(2, "a "), (2, "b"), (None, None)],
        ),
        ([], []),
    ],
)
def test_drop_exact_duplicates_keeps_one_full_row_per_group(spark, rows, staying):
    assert collect_sorted_rows(
        drop_exact_duplicates(documents(spark, rows))
    ) == collect_sorted_rows(documents(spark, staying))
