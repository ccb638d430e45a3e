"""Tests that shards preserve sort order and stay bounded in size, even when many rows share a sort key."""

from collections import Counter

import pytest

from scopecast.llm.batches import ROW_BYTES
from scopecast.llm.shards import sort_into_shards
from tests.llm.corpus import documents

TEXT_BYTES = 36


@pytest.mark.parametrize(
    "ids", [range(300), [5] * 300, [None] * 300], ids=["distinct", "shared", "null"]
)
def test_rows_with_same_sort_key_are_split_into_equal_shards(spark, ids):
    rows = [(doc_id, str(i).zfill(TEXT_BYTES)) for i, doc_id in enumerate(ids)]
    docs_df = documents(spark, rows).selectExpr("*", "1 AS level")
    sharded_rows = sort_into_shards(
        docs_df, "level", min_bytes=10 * (TEXT_BYTES + ROW_BYTES)
    ).rows.collect()
    assert [row.shard for row in sharded_rows] == [i // 10 for i in range(300)]
    assert [row.doc_id for row in sharded_rows] == list(ids)
    assert Counter((row.doc_id, row.text) for row in sharded_rows) == Counter(rows)
