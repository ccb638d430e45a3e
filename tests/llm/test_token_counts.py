"""Tests that incrementally updated token counts match a full recount."""

import random

import pyarrow as pa
import pytest

from scopecast.llm import token_counts
from scopecast.llm.token_counts import EDITS_SCHEMA, apply_edits, count_tokens
from scopecast.operators.small import create_small_df
from scopecast.sources.storage import materialize_as_parquet
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    inject_task_failures,
)
from tests.support import collect_sorted_rows

# Synthetic insertions designed to merge, split and blank out pre-tokens.
INSERTIONS = (
    "",
    "",
    " ",
    "  ",
    "\n",
    "s",
    "'",
    "'ll",
    "é🙂",
    " ",
    "7",
    "<|endof",
    "text|>",
    generate_prose(1, 120),
)


def generate_random_edits(seed, text, n_edits):
    """Return random edits, some out of bounds, and the text that results from applying them."""
    rng, edits = random.Random(seed), []
    for _ in range(n_edits):
        position = rng.randint(-2, len(text) + 2)
        n_deleted = rng.choice([0, 0, 1, 1, 3, 300])
        edits.append((position, n_deleted, rng.choice(INSERTIONS)))
        text = (
            text[: max(position, 0)]
            + edits[-1][2]
            + text[max(position, 0) + n_deleted :]
        )
    return edits, text


@pytest.mark.parametrize("words_per_leaf", [1, 2, 16])
def test_segment_trees_match_full_recount_after_random_edits(
    encoder, plain_ids, monkeypatch, words_per_leaf
):
    monkeypatch.setattr(token_counts, "WORDS_PER_LEAF", words_per_leaf)
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *(generate_prose(seed, seed) for seed in range(40)),
    ] * 5
    edit_logs, expected = zip(
        *(
            generate_random_edits(seed, text, seed % 23)
            for seed, text in enumerate(texts)
        ),
        strict=True,
    )
    trees = list(
        map(
            token_counts.SegmentTree.over,
            token_counts._build_leaves(pa.array(texts), encoder),
        )
    )
    token_counts._edit_in_place(texts, trees, edit_logs, encoder)
    assert texts == list(expected)
    assert [(tree.chars[1], tree.n_tokens) for tree in trees] == [
        (len(text), len(plain_ids(text))) for text in texts
    ]


def test_persisted_trees_update_incrementally_over_multiple_passes(
    spark, encoder, plain_ids, monkeypatch
):
    monkeypatch.setattr(token_counts, "EDITS_PER_PASS", 4)
    texts = [generate_prose(0, 20_000), *EDGE_CASE_TEXTS]
    trees_df = materialize_as_parquet(
        count_tokens(inject_task_failures(documents(spark, enumerate(texts))), encoder)
    )
    assert collect_sorted_rows(trees_df.select("doc_id", "n_tokens")) == [
        (doc_id, len(plain_ids(text))) for doc_id, text in enumerate(texts)
    ]

    edit_logs, edited_texts = zip(
        *(
            generate_random_edits(seed, text or "", 6)
            for seed, text in enumerate(texts)
        ),
        strict=True,
    )
    edits = [
        (doc_id, seq, *edit)
        for doc_id, edit_log in enumerate(edit_logs)
        for seq, edit in enumerate(edit_log)
    ]
    result = sorted(
        apply_edits(
            trees_df, create_small_df(spark, edits[::-1], EDITS_SCHEMA), encoder
        ).collect()
    )
    for row, original_text, edited_text in zip(
        result, texts, edited_texts, strict=True
    ):
        assert (row.text, row.n_tokens, row.n_edits) == (
            edited_text,
            len(plain_ids(edited_text)),
            6,
        )
        assert row.token_change == row.n_tokens - len(plain_ids(original_text))
    assert result[0].reencoded_chars < len(texts[0]) / 20


def test_handles_duplicate_null_unmatched_and_tied_edits(spark, encoder):
    docs_df = documents(
        spark, [(1, "a b"), (1, "a b"), (2, "left alone"), (None, "no id")]
    )
    edits = [(1, 0, 3, None, " c")] * 2 + [
        (1, 1, 0, 2, None),
        (1, None, 0, 9, ""),
        (1, 2, None, 9, ""),
    ]
    edits += [
        (None, 0, 0, 9, ""),
        (99, 0, 0, 0, "unknown"),
        (1, 5, 0, 0, "y"),
        (1, 5, 0, 0, "x"),
    ]
    result_df = count_tokens(
        docs_df, encoder, create_small_df(spark, edits, EDITS_SCHEMA)
    ).select("doc_id", "text", "n_edits")
    assert collect_sorted_rows(result_df) == [
        (None, "no id", 0),
        (1, "yxb c", 4),
        (1, "yxb c", 4),
        (2, "left alone", 0),
    ]


def test_handles_empty_document_and_edit_tables(spark, encoder):
    empty_edits_df = create_small_df(spark, [], EDITS_SCHEMA)
    assert count_tokens(documents(spark, []), encoder).isEmpty()
    assert (
        count_tokens(documents(spark, [(1, "a b")]), encoder, empty_edits_df)
        .first()
        .n_tokens
        == 2
    )
