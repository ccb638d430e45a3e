"""Deterministic, hash-based randomization.

A distributed table has no inherent row order, and ``rand()`` depends on the partitioning. Hashing the key with a
seed gives each row a pseudo-random value that is stable across clusters and retries.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, conv, lit, md5, substring, xxhash64

from scopecast.functions.sql_text import column

# Cross-validation defaults: five folds, shuffled with seed 42.
N_FOLDS = 5
SEED = 42


def hash_fold(key: str | Column, n_folds: int = N_FOLDS, seed: int = SEED) -> Column:
    """Assign the key to a zero-based fold. Uses the MD5 of ``<key>:<seed>`` so other tools can reproduce it."""
    digest = md5(concat(column(key).cast("string"), lit(f":{seed}")))
    return (conv(substring(digest, 1, 8), 16, 10).cast("bigint") % n_folds).cast("int")


def random_sort_key(key: str | Column, seed: int = SEED) -> Column:
    """Return a seeded hash for sorting keys in pseudo-random order."""
    return xxhash64(lit(seed), column(key))
