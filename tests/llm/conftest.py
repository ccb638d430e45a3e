"""Fixtures for the library's encoder, the reference tokenizer and the generated corpus."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from scopecast.llm.bpe import DEFAULT_VOCABULARY, Encoder
from scopecast.session import BROADCAST_SETTING
from tests.support import DataSet


@pytest.fixture(scope="session")
def encoder():
    return Encoder()


@pytest.fixture(scope="session")
def plain_ids():
    """Return a function that encodes a whole text in a single call to the tokenizers library."""
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def corpus(spark):
    data_dir = Path(os.environ["TEST_DATA_DIR"], "sf0.01")
    dataset = DataSet(spark, data_dir)
    for name in ("documents", "labels"):
        dataset.database.read_parquet(str(data_dir / f"{name}.parquet")).create_view(
            name
        )
    return dataset


@pytest.fixture
def as_if_large(configure, many_partitions, monkeypatch):
    """Force the large-corpus code paths: disable broadcasts and partition coalescing, and salt hot keys."""
    configure(BROADCAST_SETTING, -1)
    monkeypatch.setattr("scopecast.operators.joins.MIN_ROWS_PER_SALT", 10)
