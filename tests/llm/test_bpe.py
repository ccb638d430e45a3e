"""Tests that word-level BPE encoding produces the same token IDs as encoding the full text."""

import os
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scopecast.llm import bpe
from scopecast.llm.batches import rechunk
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose

WHITESPACE_CHARS = [char for char in map(chr, range(0x3001)) if char.isspace()] + [
    chr(0x180E),
    chr(0x200B),
]
FRAGMENTS = st.sampled_from(
    [*WHITESPACE_CHARS, *"   \n\nab1.'é à日", "'s", "'ll", "<|endoftext|>"]
)
EDGE_CASE_TEXT_STRATEGY = st.lists(FRAGMENTS | st.text(max_size=2), max_size=30).map(
    "".join
)


def encode_to_id_lists(encoder, texts):
    encoded = encoder.encode(pa.array(texts, pa.string()))
    return [
        encoded.ids[start:stop].tolist()
        for start, stop in pairwise(encoded.word_offsets[encoded.first_words])
    ]


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=4))
def test_token_ids_match_reference_tokenizer(encoder, plain_ids, texts):
    assert encode_to_id_lists(encoder, texts) == list(map(plain_ids, texts))


def test_full_word_cache_does_not_affect_token_ids(plain_ids, monkeypatch):
    monkeypatch.setattr(bpe, "MAX_KNOWN_WORDS", 10)
    small_cache_encoder = bpe.Encoder()
    for text in [generate_prose(1, 300), generate_prose(2, 300), *EDGE_CASE_TEXTS[1:]]:
        assert encode_to_id_lists(small_cache_encoder, [text]) == [plain_ids(text)]


def test_special_tokens_can_be_encoded_as_plain_text(encoder):
    assert encode_to_id_lists(encoder, ["<|endoftext|>"]) == [[50256]]
    assert (
        50256
        not in encode_to_id_lists(
            bpe.Encoder(specials_as_text=True), ["a <|endoftext|>"]
        )[0]
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_rechunk_is_independent_of_input_batch_size():
    table = pa.table({"text": [generate_prose(seed, seed % 40) for seed in range(200)]})
    chunk_sizes = [
        [len(chunk) for chunk in rechunk(table.to_batches(size), 1000)]
        for size in (1, 7, 200)
    ]
    assert (
        chunk_sizes[0] == chunk_sizes[1] == chunk_sizes[2]
        and sum(chunk_sizes[0]) == 200
        and max(chunk_sizes[0]) < 20
    )
