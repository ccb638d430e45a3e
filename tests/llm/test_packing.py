"""Tests that sequence packing preserves all token IDs in order and chooses minimum-cost cuts."""

import zlib
from itertools import accumulate, combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scopecast.llm.packing import PackingRules, find_optimal_cuts, pack, explode_pieces
from scopecast.llm.queries import packed_pieces
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    inject_task_failures,
)

PACKING_RULES = PackingRules(window=128, long_sentence=64)
TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_prose(0, 20_000),
    "unbroken" * 500,
    *(generate_prose(seed, 3 * seed) for seed in range(60)),
]


def unpack_token_ids(row):
    return np.frombuffer(row.token_ids, "<u4").tolist()


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 25)), min_size=1, max_size=9)
)
def test_optimal_cuts_match_brute_force_minimum_cost(steps):
    positions = list(accumulate([gap for gap, _ in steps], initial=0))
    penalties = dict(
        zip(positions, [0, *(penalty for _, penalty in steps)], strict=True)
    )

    def compute_cost(cuts):
        return sum(
            10 - (stop - start) + penalties[stop] if stop - start <= 10 else np.inf
            for start, stop in pairwise(cuts)
        )

    candidates = (
        inner_cuts
        for size in range(len(steps))
        for inner_cuts in combinations(positions[1:-1], size)
    )
    cuts = find_optimal_cuts(positions, list(penalties.values()), 10)
    assert (cuts[0], cuts[-1]) == (0, positions[-1])
    assert compute_cost(cuts) == min(
        compute_cost([0, *inner_cuts, positions[-1]]) for inner_cuts in candidates
    )


def test_pack_preserves_token_order_regardless_of_partitioning_or_task_failures(
    spark, encoder, plain_ids
):
    def pack_and_collect(docs_df):
        return sorted(
            pack(docs_df, encoder, PACKING_RULES, min_shard_bytes=8000).collect()
        )

    sequences = pack_and_collect(documents(spark, enumerate(TEXTS)))
    assert (
        pack_and_collect(inject_task_failures(documents(spark, enumerate(TEXTS), 1)))
        == sequences
    )
    token_stream = [
        token for row in sequences for token in unpack_token_ids(row)[: row.n_tokens]
    ]
    assert token_stream == [token for text in TEXTS for token in [*plain_ids(text), 1]]
    for row in sequences:
        assert unpack_token_ids(row)[row.n_tokens :] == [0] * (
            0 if row.n_tokens.bit_count() == 1 else 128 - row.n_tokens
        )
        offsets = list(accumulate([piece.length for piece in row.pieces], initial=0))
        assert (
            offsets == [*(piece.offset for piece in row.pieces), row.n_tokens]
            and row.n_tokens <= 128
        )


def test_cuts_prefer_document_then_sentence_then_word_boundaries(spark, encoder):
    # Each word and each full stop is one token.
    texts = ["a b. c d", "a b. c d", "a b c d e. f g h i j. k"]
    pieces_df = explode_pieces(
        pack(
            documents(spark, enumerate(texts)),
            encoder,
            PackingRules(window=9, break_every=1),
        )
    )
    assert sorted(pieces_df.select("doc_id", "start", "length").collect()) == [
        (0, 0, 6),
        (1, 0, 6),
        (2, 0, 6),
        (2, 6, 8),
    ]


def test_pack_keeps_duplicate_rows_and_null_ids(spark, encoder):
    rows = [(7, "same")] * 200 + [
        (7, "other"),
        (None, "nameless"),
        (None, None),
        (-(2**62), "first"),
    ]
    pieces = explode_pieces(
        pack(documents(spark, rows), encoder, PACKING_RULES, min_shard_bytes=1000)
    ).collect()
    assert sorted(str(piece.doc_id) for piece in pieces) == sorted(
        str(doc_id) for doc_id, _ in rows
    )
    assert len({(piece.sequence_id, piece.offset) for piece in pieces}) == len(rows)


def test_pack_respects_order_by_and_puts_duplicates_last(spark, encoder):
    docs_df = documents(
        spark, [(doc_id, "a") for doc_id in [1, 2, 2, 2, 3, 3]]
    ).selectExpr("*", "-doc_id AS backwards")
    (sequence,) = pack(docs_df, encoder, order_by="backwards").collect()
    assert [piece.doc_id for piece in sequence.pieces] == [3, 2, 1, 3, 2, 2]


def test_empty_input_returns_no_sequences(spark, encoder):
    assert pack(documents(spark, []), encoder).isEmpty()


def test_rejects_invalid_packing_rules():
    with pytest.raises(ValueError, match="break_every"):
        PackingRules(window=8)


def test_generated_corpus_is_fully_packed_with_little_padding(corpus, plain_ids):
    pieces = corpus.run(packed_pieces).sort_values(["sequence_id", "offset"])
    texts = corpus.sql("FROM documents").set_index("doc_id").text
    assert (
        set(pieces.doc_id) == set(texts.index) and pieces.doc_id.is_monotonic_increasing
    )
    for doc_id, doc_pieces in pieces.groupby("doc_id"):
        ids = np.array([*plain_ids(texts[doc_id]), 1], "<u4")
        offsets = list(accumulate(doc_pieces.length, initial=0))
        assert offsets == [*doc_pieces.start, len(ids)] and set(
            doc_pieces.doc_tokens
        ) == {len(ids)}
        assert list(doc_pieces.ids_crc32) == [
            zlib.crc32(ids[start:stop]) for start, stop in pairwise(offsets)
        ]
    lengths = pieces.groupby("sequence_id").length.sum()
    assert lengths.max() <= 2048 and lengths.mean() > 0.97 * 2048
