"""Quality classifier based on kernel ridge regression over text statistics, with calibrated probabilities.

Quality is not linearly separable in these statistics: for example, both too few and too many short words suggest poor
text. Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so a linear model can learn a
nonlinear boundary. The normal equations are accumulated per partition and summed before solving. Isotonic regression
on out-of-fold scores then maps each score to the fraction of similarly scored documents labelled high quality.
"""

import math
import string
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, fields
from itertools import pairwise
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    count,
    lit,
    pmod,
    stddev_pop,
    xxhash64,
)

from scopecast.functions.hashing import SEED
from scopecast.llm.batches import to_binary_array, flatten_column
from scopecast.llm.model_files import load_arrays, save_arrays
from scopecast.operators.joins import LookupTable
from scopecast.session import materialize

THRESHOLD = 0.7
N_FOLDS = 4
# Character classes, each measured as a fraction of the non-whitespace bytes.
CHARACTER_KINDS = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,;:",
    "exclamations": "!?",
    "symbols": "#$%&*+=@^_~",
    "markup": "/<>[\\]{|}",
}
STATISTICS = (
    *("words", "word_length", "words_per_line"),
    *(
        "short_words",
        "repeated_words",
        "top_word",
        "stutters",
        "repeated_pairs",
        "repeated_lines",
    ),
    *CHARACTER_KINDS,
)
# Clip z-scores so that outliers far outside the training data are treated like the most extreme examples.
MAX_DEVIATIONS = 5.0
CALIBRATION_BINS = 1024

_IS_KIND = np.array(
    [
        np.isin(np.arange(256), list(chars.encode()))
        for chars in CHARACTER_KINDS.values()
    ],
    np.float64,
)
_SHORT_WORD_BYTES = 3
_ROWS_PER_STEP = 2048
_EXAMPLES_PER_TASK = 50_000
_MAX_TASKS = 4096
_ROWS_PER_BAND = 8


def text_statistics() -> Column:
    """Compute ``STATISTICS`` over the full ``text``: log sizes and square roots of ratios. Null is treated as empty."""

    @arrow_udf("array<double>")
    def compute_statistics(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_text_statistics(text.as_py() or b"") for text in texts],
            pa.list_(pa.float64()),
        )

    return compute_statistics(col("text").cast("binary")).alias("statistics")


@dataclass(frozen=True)
class FourierMap:
    """Standardizes statistics and maps them to features whose inner products approximate a Gaussian kernel."""

    means: np.ndarray
    deviations: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls,
        means: np.ndarray,
        stddevs: np.ndarray,
        n_features: int,
        width: float,
        seed: int,
    ) -> "FourierMap":
        """Sample a random feature map for the kernel ``exp(-distance**2 / (2 * width**2))``."""
        rng = np.random.default_rng(seed)
        frequencies = rng.normal(0, 1 / width, (len(means), n_features))
        return cls(means, stddevs, frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Return a feature vector for each row of statistics, with a trailing 1 for the intercept."""
        z_scores = ((statistics - self.means) / self.deviations).clip(
            -MAX_DEVIATIONS, MAX_DEVIATIONS
        )
        fourier_features = np.sqrt(2 / len(self.phases)) * np.cos(
            z_scores @ self.frequencies + self.phases
        )
        return np.column_stack([fourier_features, np.ones(len(fourier_features))])


@dataclass(frozen=True)
class QualityModel:
    """A feature map, ridge weights, and a calibration curve defined by ``knots`` and ``probabilities``."""

    fourier: FourierMap
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def fit(
        cls,
        stats_df: DataFrame,
        labels: DataFrame,
        n_features: int = 256,
        width: float = 4.0,
        penalty: float = 0.1,
        seed: int = SEED,
    ) -> "QualityModel":
        """Train on every row of ``stats_df`` (``doc_id``, ``statistics``) that has a ``quality`` in ``labels``.

        Labels with a null id or a value other than 0 or 1 are ignored. Multiple labels for a document are averaged.
        If there are no training examples, every text scores 1.
        """
        valid_labels = labels.filter(
            col("doc_id").isNotNull() & col("quality").isin(0, 1)
        )
        label_lookup = LookupTable(
            valid_labels.groupBy("doc_id").agg(avg("quality").alias("label")),
            ["doc_id"],
        )
        candidates = materialize(
            label_lookup.prune(stats_df.select("doc_id", "statistics"))
        )
        # Duplicates have identical statistics and hash to the same fold, which prevents leakage between folds.
        fold = pmod(xxhash64(lit(seed), "statistics"), N_FOLDS).alias("fold")
        examples = materialize(
            label_lookup.join(candidates, "inner").select("statistics", "label", fold)
        )

        n_examples, means, stddevs = _compute_moments(examples)
        fourier = FourierMap.draw(means, stddevs, n_features, width, seed)
        fold_equations = _normal_equations(examples, n_examples, fourier)
        total = fold_equations.sum(axis=0)
        curve = _calibrate(
            examples,
            fourier,
            np.stack(
                [_solve_ridge(total - held_out, penalty) for held_out in fold_equations]
            ),
        )
        return cls(fourier, _solve_ridge(total, penalty), *curve)

    def score(self, statistics: Column) -> Column:
        """Return the probability that a text with these statistics is labelled high quality."""

        @arrow_udf("double")
        def score_statistics(rows: pa.Array) -> pa.Array:
            scores = [
                self.fourier.features(_to_feature_matrix(chunk)) @ self.weights
                for chunk in _slice_batches([rows])
            ]
            return pa.array(
                np.interp(np.concatenate(scores), self.knots, self.probabilities).clip(
                    0, 1
                )
            )

        return score_statistics(statistics)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a new version at ``path``."""
        arrays = dict(vars(self))
        save_arrays(spark, path, vars(arrays.pop("fourier")) | arrays)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load the latest model version from ``path``."""
        arrays = load_arrays(spark, path)
        fourier = FourierMap(*[arrays.pop(field.name) for field in fields(FourierMap)])
        return cls(fourier, **arrays)


def filter_by_quality(
    docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Train on the labelled documents and keep rows scoring at least ``threshold``, without shuffling the text."""
    model = QualityModel.fit(docs.select("doc_id", text_statistics()), labels)
    return docs.filter(model.score(text_statistics()) >= threshold)


def isotonic_regression(sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit a non-decreasing sequence to ``sums / counts``, weighted by ``counts``, by pooling adjacent violators."""
    pools = []
    for pool in np.column_stack([sums, counts, np.ones(len(sums))]):
        while pools and pools[-1][0] * pool[1] >= pool[0] * pools[-1][1]:
            pool = pool + pools.pop()
        pools.append(pool)
    sums, counts, lengths = np.transpose(pools)
    return np.repeat(sums / counts, lengths.astype(np.int64))


def _compute_text_statistics(text: bytes) -> list[float]:
    words = text.split()
    if not words:
        return [0.0] * len(STATISTICS)
    n_words, counts = len(words), Counter(words)
    lengths = np.fromiter(map(len, words), np.int64, n_words)
    n_bytes = lengths.sum()
    lines = [line for line in text.split(b"\n") if line.strip()]
    ratios = [
        np.count_nonzero(lengths <= _SHORT_WORD_BYTES) / n_words,
        1 - len(counts) / n_words,
        (max(counts.values()) - 1) / n_words,
        sum(map(eq, words, words[1:])) / n_words,
        (n_words - 1 - len(set(pairwise(words)))) / n_words,
        1 - len(set(lines)) / len(lines),
        *_IS_KIND @ np.bincount(np.frombuffer(text, np.uint8), minlength=256) / n_bytes,
    ]
    return [
        *map(math.log1p, [n_words, n_bytes / n_words, n_words / len(lines)]),
        *map(math.sqrt, ratios),
    ]


def _slice_batches(
    batches: Iterable[pa.RecordBatch | pa.Array],
) -> Iterator[pa.RecordBatch | pa.Array]:
    return (
        batch.slice(start, _ROWS_PER_STEP)
        for batch in batches
        for start in range(0, len(batch), _ROWS_PER_STEP)
    )


def _to_feature_matrix(rows: pa.Array) -> np.ndarray:
    return rows.flatten().to_numpy().reshape(-1, len(STATISTICS))


def _compute_moments(examples: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the example count and each statistic's mean and standard deviation (set to 1 for constant statistics)."""
    stat_columns = [col("statistics")[i] for i in range(len(STATISTICS))]
    n_examples, *moments = examples.agg(
        count("*"), *map(avg, stat_columns), *map(stddev_pop, stat_columns)
    ).first()
    means, stddevs = np.nan_to_num(np.array(moments, np.float64)).reshape(2, -1)
    return n_examples, means, np.where(stddevs > 1e-9, stddevs, 1.0)


def _normal_equations(
    examples: DataFrame, n_examples: int, fourier: FourierMap
) -> np.ndarray:
    """Return the augmented matrix ``[Z.T @ Z | Z.T @ y]`` per fold. Partition sums are aggregated in row bands."""
    n_weights = len(fourier.phases) + 1
    shape = (N_FOLDS, n_weights, n_weights + 1)

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for chunk in _slice_batches(batches):
            rows = np.column_stack(
                [
                    fourier.features(_to_feature_matrix(chunk["statistics"])),
                    chunk["label"].to_numpy(),
                ]
            )
            for fold in range(N_FOLDS):
                fold_rows = rows[chunk["fold"].to_numpy() == fold]
                sums[fold] += fold_rows[:, :-1].T @ fold_rows
        band_offsets = np.append(
            np.arange(0, sums.size, _ROWS_PER_BAND * (n_weights + 1)), sums.size
        )
        yield pa.record_batch(
            {
                "band": band_offsets[:-1],
                "sums": to_binary_array(sums.ravel(), band_offsets),
            }
        )

    def sum_band(partials: pa.Table) -> pa.Table:
        total = (
            flatten_column(partials["sums"], np.float64)[0]
            .reshape(len(partials), -1)
            .sum(axis=0)
        )
        return pa.table({"band": partials["band"][:1], "sums": [total.tobytes()]})

    schema = "band bigint, sums binary"
    partial_sums = examples.coalesce(
        min(1 + n_examples // _EXAMPLES_PER_TASK, _MAX_TASKS)
    ).mapInArrow(sum_partition, schema)
    bands = (
        partial_sums.groupBy("band")
        .applyInArrow(sum_band, schema)
        .toArrow()
        .sort_by("band")
    )
    return (
        flatten_column(bands["sums"], np.float64)[0].reshape(shape)
        if len(bands)
        else np.zeros(shape)
    )


def _solve_ridge(equations: np.ndarray, penalty: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + penalty * np.eye(len(equations)), equations[:, -1]
    )


def _calibrate(
    examples: DataFrame, fourier: FourierMap, fold_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic calibration curve to out-of-fold scores, after aggregating them into narrow bins in Spark."""

    @arrow_udf("double")
    def score_out_of_fold(rows: pa.Array, folds: pa.Array) -> pa.Array:
        scores = np.concatenate(
            [
                fourier.features(_to_feature_matrix(chunk)) @ fold_weights.T
                for chunk in _slice_batches([rows])
            ]
        )
        return pa.array(scores[np.arange(len(rows)), folds.to_numpy()].clip(0, 1))

    knot = (
        F.round(score_out_of_fold("statistics", "fold") * CALIBRATION_BINS)
        / CALIBRATION_BINS
    )
    bins = (
        examples.select(knot.alias("knot"), "label")
        .groupBy("knot")
        .agg(F.sum("label"), count("*"))
        .collect()
    )
    knots, sums, counts = np.array(sorted(bins) or [(0, 1, 1)], np.float64).T
    return knots, isotonic_regression(sums, counts)
