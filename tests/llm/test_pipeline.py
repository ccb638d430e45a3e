"""End-to-end tests that each pipeline stage processes the full output of the previous stage."""

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from scopecast.llm.documents import DOCUMENTS_SCHEMA, LABELS_SCHEMA
from scopecast.operators.small import create_small_df
from scopecast.sources.versions import VersionedTable
from tests.llm.corpus import documents, generate_prose


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Return each stage's saved output for a synthetic corpus with low-quality text and exact and near duplicates."""
    clean = {i: generate_prose(i, 100 + i) for i in range(120)}
    low_quality = {
        200 + i: text.replace(" ", "$$$ ") for i, text in clean.items() if i < 40
    }
    low_quality |= {250 + i: ["", None, " "][i % 3] for i in range(9)}
    exact_duplicates = {300 + i: clean[i % 3].replace(" ", "\t", 1) for i in range(30)}
    near_duplicates = {400 + i: f"{clean[10 + i % 4]} extra{i}" for i in range(12)}
    texts = clean | low_quality | exact_duplicates | near_duplicates
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs_df = documents(
        spark,
        [(doc_id, text, "xx", "aaab"[doc_id % 4]) for doc_id, text in texts.items()],
    )
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")
    labels_df = create_small_df(
        spark,
        [(doc_id, int(doc_id not in low_quality), 0) for doc_id in texts],
        LABELS_SCHEMA,
    )
    labels_df.write.parquet(f"{corpus_dir}/labels.parquet")
    corpus_pipeline.run(spark, str(corpus_dir), f"{corpus_dir}/out")
    outputs = {
        name: VersionedTable(spark, f"{corpus_dir}/out/{name}").read()
        for name, _ in corpus_pipeline.STAGES
    }
    return {"input": docs_df, **outputs}


def collect_doc_ids(df):
    return sorted(row.doc_id for row in df.collect())


def test_filters_drop_only_low_quality_and_duplicate_documents(stages):
    assert collect_doc_ids(stages["quality_classifier"]) == [
        *range(120),
        *range(300, 330),
        *range(400, 412),
    ]
    assert collect_doc_ids(stages["exact_dedup"]) == [*range(120), *range(400, 412)]
    assert collect_doc_ids(stages["near_dedup"]) == list(range(120))
    assert all(
        df.dtypes == stages["input"].dtypes
        for name, df in stages.items()
        if name != "packing"
    )


def test_mix_matches_source_weights_and_is_fully_packed(stages, plain_ids):
    mixed_rows = stages["source_mixing"].collect()
    word_counts = Counter()
    for row in mixed_rows:
        word_counts[row.source] += len(row.text.split())
    assert word_counts["b"] / word_counts["a"] == pytest.approx(2, rel=0.05)
    pieces = stages["packing"].collect()
    packed_tokens = Counter(
        (row.doc_id, token)
        for row in pieces
        for token in np.frombuffer(row.token_ids, "<u4").tolist()
    )
    assert packed_tokens == Counter(
        (row.doc_id, token) for row in mixed_rows for token in [*plain_ids(row.text), 1]
    )


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    for name, schema in {
        "documents": DOCUMENTS_SCHEMA,
        "labels": LABELS_SCHEMA,
    }.items():
        create_small_df(spark, [], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
