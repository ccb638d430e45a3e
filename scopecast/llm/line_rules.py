"""Boilerplate removal: drop lines repeated across a host's documents, and documents with little other content.

A single pass reduces each text to a few counts and one hash per line. Aggregation, thresholds and filtering decisions
use only these profiles; the texts are read again only to write the cleaned corpus.
"""

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from scopecast.llm.documents import WHITESPACE_BYTES, row_key, sanitized_text
from scopecast.operators.joins import join_lookup
from scopecast.session import materialize
from scopecast.sources.storage import materialize_as_parquet

# Characters that indicate markup or spam rather than prose.
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_PROFILE_SCHEMA = (
    ", ".join(f"{name} bigint" for name in COUNTS)
    + ", lines array<struct<no: int, line: bigint, words: int>>"
)
_DIGITS_TO_ZERO = bytes.maketrans(b"123456789", b"000000000")
_ROWS_PER_STEP = 256


@dataclass(frozen=True)
class LineRules:
    """Thresholds for detecting boilerplate lines and rejecting documents.

    A line is removed if it appears in more than ``max_documents`` of its host's documents. To cover small hosts, it
    is also removed if it appears in more than ``max_host_share`` of them and in at least ``min_documents``. A document
    is flagged ``depleted`` if removing those lines leaves fewer than ``min_words_left`` words, or less than
    ``min_percent_left`` of its words.

    Regardless of line removal, a document fails the base rules if it has fewer than ``min_words`` words, or if more
    than ``max_repeat_percent`` of them belong to repeated word trigrams.
    """

    max_documents: int = 10
    max_host_share: float = 0.5
    min_documents: int = 3
    min_words_left: int = 25
    min_percent_left: int = 50
    min_words: int = 50
    max_repeat_percent: int = 50


def evaluate_documents(
    docs: DataFrame, rules: LineRules = LineRules(), host_col: str = "source"
) -> DataFrame:
    """Return ``doc_id``, ``COUNTS``, ``base_failed``, ``kept``, line removal details and ``row_key`` for each row.

    ``removed_lines`` holds zero-based line numbers, ``n_removed_words`` counts their words, and ``depleted`` flags
    documents with too little text remaining. Lines are compared after lowercasing, normalizing digits and collapsing
    whitespace; blank lines are always kept. Identical texts, including duplicate rows, count as one document, so
    duplication alone does not make a text boilerplate. A null host is treated as a regular host. Null or empty texts
    have no words and fail the base rules.
    """
    profiles = docs.select(
        row_key(host_col),
        xxhash64(host_col).alias("host"),
        _profile_column(sanitized_text()).alias("profile"),
    )
    profiles = materialize_as_parquet(profiles.select("row_key", "host", "profile.*"))
    lines = profiles.select("row_key", "host", inline("lines"))
    removed_lines = (
        join_lookup(
            lines,
            _find_boilerplate_lines(profiles, lines, rules),
            ["host", "line"],
            "inner",
            uses="n_uses",
        )
        .groupBy("row_key")
        .agg(sort_array(collect_set(struct("no", "words"))).alias("lost"))
    )
    n_words = col("n_words")
    n_removed = col("n_removed_words")
    n_remaining = n_words - n_removed
    removed_word_sum = aggregate(
        "lost.words", lit(0).cast("bigint"), lambda acc, word_count: acc + word_count
    )
    is_too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    below_min_remaining = (n_remaining < rules.min_words_left) | (
        100 * n_remaining < rules.min_percent_left * n_words
    )
    return (
        profiles.join(removed_lines.hint("merge"), "row_key", "left")
        .withColumn("removed_lines", coalesce("lost.no", array().cast("array<int>")))
        .withColumn("n_removed_words", coalesce(removed_word_sum, lit(0)))
        .withColumn("base_failed", (n_words < rules.min_words) | is_too_repetitive)
        .withColumn("depleted", (n_removed > 0) & below_min_remaining)
        .withColumn("kept", ~col("base_failed") & ~col("depleted"))
        .select(
            "row_key.doc_id",
            *COUNTS,
            "base_failed",
            "kept",
            "removed_lines",
            n_removed,
            "depleted",
            "row_key",
        )
    )


def remove_boilerplate(
    docs: DataFrame, rules: LineRules = LineRules(), host_col: str = "source"
) -> DataFrame:
    """Return the rows that pass ``evaluate_documents`` with all columns, stripping boilerplate lines from ``text``."""
    accepted = (
        evaluate_documents(docs, rules, host_col)
        .where("kept")
        .select("row_key", "removed_lines")
        .distinct()
    )
    rows = docs.select(row_key(host_col), struct("*").alias("row")).join(
        accepted.hint("merge"), "row_key"
    )
    with_lines = rows.withColumn("lines", split("row.text", "\n"))
    retained_line_numbers = array_except(
        sequence(lit(0), size("lines") - 1), "removed_lines"
    )
    cleaned_text = array_join(
        transform(retained_line_numbers, lambda line_number: col("lines")[line_number]),
        "\n",
    )
    return with_lines.select(
        col("row").withField("text", cleaned_text).alias("row")
    ).select("row.*")


def _find_boilerplate_lines(
    profiles: DataFrame, lines: DataFrame, rules: LineRules
) -> DataFrame:
    """Return each host's lines above a frequency threshold. Distinct counts also shuffle by document, avoiding hot keys."""
    n_texts = count_distinct("row_key.content")
    line_counts = lines.groupBy("host", "line").agg(
        n_texts.alias("n_documents"), count("*").alias("n_uses")
    )
    n_documents = col("n_documents")
    candidate_lines = materialize(
        line_counts.where(
            n_documents >= min(rules.min_documents, rules.max_documents + 1)
        )
    )
    host_counts = (
        profiles.where(col("n_words") > 0).groupBy("host").agg(n_texts.alias("on_host"))
    )
    exceeds_threshold = (n_documents > rules.max_documents) | (
        n_documents > rules.max_host_share * col("on_host")
    )
    return (
        join_lookup(candidate_lines, host_counts, ["host"], "inner")
        .where(exceeds_threshold)
        .select("host", "line", "n_uses")
    )


def _profile_column(text: Column) -> Column:
    schema = StructType.fromDDL(_PROFILE_SCHEMA)
    arrow_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def profile_texts(texts: pa.Array) -> pa.Array:
        chunks = (
            texts.slice(start, _ROWS_PER_STEP).to_pylist()
            for start in range(0, len(texts), _ROWS_PER_STEP)
        )
        return pa.concat_arrays(
            [pa.array(list(map(_profile_text, chunk)), arrow_type) for chunk in chunks]
        )

    return profile_texts(text)


def _profile_text(text: str) -> tuple:
    raw = text.encode()
    words = raw.split()
    n_spaces, n_symbols = (
        len(raw) - len(raw.translate(None, chars))
        for chars in (WHITESPACE_BYTES, SYMBOLS)
    )
    nonblank_lines = [line for line in raw.split(b"\n") if line.strip()]
    normalized_lines = map(
        bytes.split, text.lower().encode().translate(_DIGITS_TO_ZERO).split(b"\n")
    )
    lines = [
        (line_number, xxh3_64_intdigest(b" ".join(line)) - 2**63, len(line))
        for line_number, line in enumerate(normalized_lines)
        if line
    ]
    return (
        len(words),
        len(text) - n_spaces,
        n_symbols,
        len(nonblank_lines) - len(set(nonblank_lines)),
        _count_repeated_words(words),
        lines,
    )


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[shift:] for shift in range(REPEAT_WINDOW)), strict=False))
    counts = Counter(ngrams)
    if len(counts) == len(ngrams):
        return 0
    is_repeated = np.fromiter(map(counts.get, ngrams), np.int64, len(ngrams)) > 1
    return np.count_nonzero(np.convolve(is_repeated, np.ones(REPEAT_WINDOW, bool)))
