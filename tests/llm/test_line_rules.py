"""Tests for removing per-host boilerplate lines and dropping documents left with too little content."""

import pytest

from scopecast.llm import queries, queries_sql
from scopecast.llm.line_rules import COUNTS, evaluate_documents, remove_boilerplate
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose
from tests.support import assert_same_rows, collect_sorted_rows


def body(seed, n_words=60):
    return generate_prose(seed, n_words).replace("\n", " ")


def test_boilerplate_results_match_sql_on_generated_corpus(corpus):
    assert_same_rows(
        corpus.run(queries.boilerplate_verdicts),
        corpus.sql(queries_sql.BOILERPLATE_RESULTS_SQL),
    )


def test_counts_for_edge_case_texts(spark):
    expected = {
        None: (0, 0, 0, 0, 0),
        " \t\r\n\x0b\x0c": (0, 0, 0, 0, 0),
        "é 🙂 <#>\n\n\n \n ": (2, 6, 3, 0, 0),
        "a\na\na \nA\na": (5, 5, 0, 2, 0),
        "a b c x a b c y A b c": (11, 11, 0, 0, 6),
        "ha " * 100_000: (100_000, 200_000, 0, 0, 100_000),
    }
    result_df = evaluate_documents(documents(spark, enumerate(expected)))
    assert collect_sorted_rows(
        result_df.select("doc_id", *COUNTS, "base_failed", "kept")
    ) == [
        (doc_id, *counts, True, False)
        for doc_id, counts in enumerate(expected.values())
    ]


@pytest.mark.usefixtures("as_if_large")
def test_removes_boilerplate_per_host(spark):
    # Synthetic footers that differ only in case, digits and whitespace.
    footers = ["Copyright 2024 Example", "  copyright  1999 EXAMPLE\r"]
    menu = body(999, 70)
    cleaned = [(doc_id, f"{body(doc_id)}\n", None, "hot") for doc_id in range(60)]
    rows = [
        (doc_id, f"{footers[doc_id % 2]}\n{text}\n{footers[0]}", None, host)
        for doc_id, text, _, host in cleaned
    ]
    mostly_boilerplate = [
        (doc_id, f"{menu}\n{body(doc_id, 30)}", None, "hot")
        for doc_id in range(100, 111)
    ]
    at_threshold = [
        (doc_id, body(doc_id) + "\nRead more" * (doc_id < 210), None, None)
        for doc_id in range(200, 230)
    ]
    other_host = [(300, f"{body(300)}\n{footers[0]}", None, "other")]
    duplicates = [
        (doc_id, body(400), None, "hot") for doc_id in [*range(400, 420), 400, None]
    ]
    small_host = [(doc_id, body(doc_id), None, "small") for doc_id in range(500, 503)]
    edge_cases = [
        (600 + i, text, None, "hot") for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (doc_id, f"{text}\nBack to top", None, host)
        for doc_id, text, _, host in small_host
    ]

    docs_df = documents(
        spark,
        rows + mostly_boilerplate + at_threshold + other_host + duplicates + edge_cases,
    )
    result_df = remove_boilerplate(docs_df)
    assert result_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        documents(spark, cleaned + at_threshold + other_host + duplicates + small_host)
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate(documents(spark, [])).isEmpty()
