"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable, Sequence

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from scopecast.llm.documents import DOCUMENTS_SCHEMA
from scopecast.operators.small import create_small_df

SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "sa", "vé", "dor", "in", "po")
# Column names the operators use internally. Every test corpus includes them as extra columns with dummy values.
CONFLICTING_COLUMNS = (
    *(
        "row_key",
        "row",
        "size",
        "shard",
        "place",
        "digest",
        "rank",
        "batch",
        "node",
        "block",
        "lines",
        "host",
    ),
    *(
        "copies",
        "weight",
        "score",
        "draw",
        "label",
        "statistics",
        "edits",
        "char_sums",
        "n_edits",
        "kept",
        "a.b",
    ),
)
# Edge cases: null, empty and blank text, Unicode whitespace, non-Latin scripts, a special token, control characters.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "two words",
    "no\u00a0break\u2003 wide \u3000\n spaces\u0085 ",
    "日本語のテキスト。Привет, мир! 🙂🙂 İstanbul",
    "it's <|endoftext|> they'll  \n\n  12,345.6",
    "\x00\x1c \x1f\n",
)


def generate_prose(
    seed: int, n_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    """Generate sentences and lines of random pseudo-words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "".join(
        word + rng.choices([" ", ". ", ".\n"], [30, 3, 1])[0] for word in words
    ).strip()


def documents(
    spark: SparkSession, rows: Iterable[Sequence], n_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from tuples of id, text and optional language and source, adding ``CONFLICTING_COLUMNS``."""
    df = create_small_df(
        spark, [(*row, *[None] * (5 - len(row))) for row in rows], DOCUMENTS_SCHEMA
    )
    return df.repartition(n_partitions).select(
        "*", *[lit("clash").alias(name) for name in CONFLICTING_COLUMNS]
    )


def inject_task_failures(df: DataFrame) -> DataFrame:
    """Return ``df`` without ``CONFLICTING_COLUMNS``, failing each task partway through its first attempt."""

    def fail_first_attempt(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch.slice(0, batch.num_rows // 2)
                raise OSError("executor lost")
            yield batch

    base_df = df.drop(*CONFLICTING_COLUMNS)
    return base_df.mapInArrow(fail_first_attempt, base_df.schema)
