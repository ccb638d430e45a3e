"""Tests that token IDs round-trip losslessly through token files."""

import zlib
from itertools import accumulate

import numpy as np
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from scopecast.llm.queries import stored_tokens
from scopecast.llm.token_files import (
    PlaneCodec,
    read_token_range,
    read_tokens,
    write_tokens,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    inject_task_failures,
)
from tests.support import assert_same_rows


def concat_token_ids(rows):
    return np.frombuffer(
        b"".join(row.token_ids for row in sorted(rows, key=lambda row: row.start)),
        "<u4",
    ).tolist()


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2**32 - 1), min_size=1),
    st.integers(1, 4),
    st.sampled_from([1, 8]),
)
def test_plane_codec_round_trips(values, id_bytes, plane_bits):
    ids = np.array([value % 256**id_bytes for value in values], "<u4")
    codec = PlaneCodec(id_bytes, plane_bits)
    frames = codec.compress(ids)
    assert len(frames) == 8 * id_bytes // plane_bits
    assert (
        codec.restore(b"".join(frames), list(map(len, frames)), len(ids)).tolist()
        == ids.tolist()
    )


def test_plane_codec_groups_bytes_by_position():
    frames = PlaneCodec(2).compress(np.array([0x0102, 0x0304], "<u4"))
    assert list(map(zstandard.decompress, frames)) == [b"\x02\x04", b"\x01\x03"]


def test_restore_raises_on_corrupted_frame():
    (frame,) = PlaneCodec(1).compress(np.arange(200, dtype="<u4"))
    # Deliberately corrupt one byte.
    corrupted_frame = frame[:100] + b"\xff" + frame[101:]
    with pytest.raises(zstandard.ZstdError):
        PlaneCodec(1).restore(corrupted_frame, [len(frame)], 200)


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_documents_and_ranges_round_trip_after_task_failures(
    spark, encoder, plain_ids, tmp_path, plane_bits
):
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_prose(0, 20_000),
                *(generate_prose(seed, seed) for seed in range(50)),
            ],
            -5,
        )
    )
    rows += [rows[-1]] * 2
    docs_df = inject_task_failures(documents(spark, rows, 1))
    write_tokens(
        docs_df,
        str(tmp_path),
        encoder,
        2,
        block_ids=100,
        plane_bits=plane_bits,
        min_shard_bytes=3000,
    )

    ids_per_doc = [[*plain_ids(text), 2] for _, text in rows]
    offsets = accumulate(map(len, ids_per_doc), initial=0)
    token_stream = [token for ids in ids_per_doc for token in ids]
    result = read_tokens(spark, str(tmp_path)).collect()
    assert sorted(row[:3] for row in result) == [
        (row[0], next(offsets), len(ids)) for row, ids in zip(rows, ids_per_doc)
    ]
    assert concat_token_ids(result) == token_stream
    for start, stop in [
        (150, len(token_stream) - 777),
        (len(token_stream), len(token_stream) + 5),
    ]:
        assert (
            concat_token_ids(
                read_token_range(spark, str(tmp_path), start, stop).collect()
            )
            == token_stream[start:stop]
        )


def test_empty_write_replaces_previous_version(spark, encoder, tmp_path):
    write_tokens(documents(spark, [(None, None)]), str(tmp_path), encoder, 70_000)
    assert read_tokens(spark, str(tmp_path)).collect() == [
        (None, 0, 1, (70_000).to_bytes(4, "little"))
    ]
    write_tokens(documents(spark, []), str(tmp_path), encoder, 2)
    assert read_tokens(spark, str(tmp_path)).isEmpty()


def test_generated_corpus_round_trips(corpus, plain_ids):
    expected, start = [], 0
    for doc_id, text in corpus.sql(
        "SELECT doc_id, text FROM documents ORDER BY doc_id"
    ).itertuples(index=False):
        ids = np.array([*plain_ids(text), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_same_rows(corpus.run(stored_tokens), expected)
