"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed letter bigrams and trigrams. To cover different
writing styles, each language's training vectors are clustered with spherical k-means, and a text is assigned the
language of the centroid with the highest cosine similarity. A text much farther from that centroid than the cluster's
own members is rejected as an outlier: it is probably in an unseen language, or not prose.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, row_number, xxhash64

from scopecast.functions.hashing import SEED
from scopecast.llm.batches import (
    to_binary_array,
    flatten_column,
    lengths_to_offsets,
    rechunk,
    run_boundaries,
)
from scopecast.llm.documents import sanitized_text
from scopecast.llm.model_files import load_arrays, save_arrays
from scopecast.llm.sharing import share
from scopecast.operators.joins import LookupTable
from scopecast.operators.small import ResultTooLargeError

UNDETERMINED = "und"
FEATURE_BITS = 16
N_FEATURES = 1 << FEATURE_BITS
K_MEANS_STEPS = 10
# Smaller clusters consist of a few outliers, often mislabelled, and would match texts from other languages.
MIN_CLUSTER_SHARE = 0.05
# Reject a text if its cosine similarity is below this fraction of the 5th percentile among the cluster's members.
REJECTION_MARGIN = 0.5

_SPACE = ord(" ")
_ODD_MULTIPLIER = 0x9E3779B1


class _Vectors(NamedTuple):
    """Sparse vectors in CSR format: consecutive ``offsets`` delimit each row's ``features`` and ``values``."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def weighted(self, idf: np.ndarray) -> "_Vectors":
        """Convert counts to L2-normalized TF-IDF vectors. Square-root scaling keeps repeated words from dominating."""
        values = np.sqrt(self.values, dtype=np.float32) * idf[self.features]
        sizes = np.diff(self.offsets)
        squared_norms = np.bincount(
            np.repeat(np.arange(len(sizes)), sizes), values**2, len(sizes)
        )
        return self._replace(
            values=values / np.repeat(np.sqrt(squared_norms, dtype=np.float32), sizes)
        )

    def cosines(self, centroids: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with each column of ``centroids``."""
        spans = (slice(*span) for span in pairwise(self.offsets.tolist()))
        return np.stack(
            [
                self.values[span] @ centroids.take(self.features[span], axis=0)
                for span in spans
            ]
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier: IDF weights, plus a language and rejection distance for each column of ``centroids``."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    max_distances: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        n_centroids: int = 4,
        sample_size: int = 2000,
        max_languages: int = 256,
        seed: int = SEED,
    ) -> "LanguageModel":
        """Fit a model on ``text`` and ``lang``, ignoring rows with a null language or no letters.

        Document frequencies are computed over all remaining rows. Centroids are fitted on a hash-based sample of at
        most ``sample_size`` distinct, untruncated texts per language. Each centroid takes 256 KB, so exceeding
        ``max_languages`` raises ``ResultTooLargeError``.
        """
        labelled = docs.filter(
            col("lang").isNotNull() & col("text").rlike(r"\p{L}")
        ).select("lang", sanitized_text())
        hashed = labelled.withColumn(
            "draw", xxhash64(lit(seed), "text") / 2.0**64 + 0.5
        )
        counts = [count("*").alias("n_rows"), count_distinct("draw").alias("n_texts")]
        languages = LookupTable(
            hashed.groupBy("lang").agg(*counts), ["lang"], uses="n_rows"
        )
        if languages.n_rows > max_languages:
            raise ResultTooLargeError(
                f"Expected at most {max_languages} languages, but there are {languages.n_rows}."
            )
        idf = _compute_idf(
            labelled, languages.table.agg(F.sum("n_rows")).first()[0] or 0
        )
        sample = (
            languages.join(hashed, "inner")
            .filter(col("draw") * col("n_texts") <= sample_size)
            .dropDuplicates(["lang", "draw"])
            .withColumn(
                "place", row_number().over(Window.partitionBy("lang").orderBy("draw"))
            )
            .filter(col("place") <= sample_size)
        )

        def fit_centroids(texts: pa.Table) -> pa.Table:
            return _cluster_language(texts.sort_by("place"), idf, n_centroids)

        clustered = sample.groupBy("lang").applyInArrow(
            fit_centroids, "lang string, centroid binary, max_distance double"
        )
        centroid_table = clustered.toArrow().sort_by(
            [("lang", "ascending"), ("centroid", "ascending")]
        )
        centroids = (
            flatten_column(centroid_table["centroid"], np.float32)[0]
            .reshape(-1, N_FEATURES)
            .T.copy()
        )
        return cls(
            idf,
            centroids,
            centroid_table["lang"].to_pylist(),
            centroid_table["max_distance"].to_numpy(),
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Classify each row by its text alone, returning ``doc_id``, ``lang_pred``, cosine ``score`` and ``rejected``.

        Ties go to the first language in code point order. Texts that are null or have no letters are labelled ``und``,
        scored 0 and rejected. The same applies to every text if the model has no centroids.
        """
        shared_model = share(docs.sparkSession, self)

        def classify_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in rechunk(batches):
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        **shared_model.value._classify(chunk["text"]),
                    }
                )

        texts = docs.select(col("doc_id").cast("bigint"), sanitized_text())
        return texts.mapInArrow(
            classify_batches,
            "doc_id bigint, lang_pred string, score double, rejected boolean",
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a new version at ``path``."""
        save_arrays(spark, path, vars(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load the latest model version from ``path``."""
        arrays = load_arrays(spark, path)
        return cls(**arrays | {"languages": arrays["languages"].tolist()})

    def _classify(self, texts: pa.Array) -> dict[str, pa.Array | np.ndarray]:
        vectors = _count_ngrams(texts).weighted(self.idf)
        # Append a zero column for "undetermined". It comes last, so argmax never selects it on a tie.
        cosines = np.pad(vectors.cosines(self.centroids), ((0, 0), (0, 1)))
        nearest = np.where(
            np.diff(vectors.offsets) > 0, cosines.argmax(axis=1), len(self.languages)
        )
        scores = cosines.max(axis=1).clip(0, 1).astype(np.float64)
        return {
            "lang_pred": pa.array([*self.languages, UNDETERMINED]).take(nearest),
            "score": scores,
            "rejected": 1 - scores > np.append(self.max_distances, 0)[nearest],
        }


def _count_ngrams(texts: pa.Array) -> _Vectors:
    """Count the lowercased n-grams of each text in one chunk, treating non-letters as word boundaries."""
    code_points = np.frombuffer(
        " ".join(["", *texts.to_pylist(), ""]).encode("utf-32-le"), "<u4"
    )
    translation_table = np.bincount(code_points).astype(np.uint32)
    unique_code_points = np.flatnonzero(translation_table)
    translation_table[unique_code_points] = [
        ord(char.lower()[0]) if char.isalpha() else _SPACE
        for char in map(chr, unique_code_points)
    ]
    code_points = translation_table[code_points]

    bigrams = (code_points[:-2] * _ODD_MULTIPLIER + code_points[1:-1]) * _ODD_MULTIPLIER
    trigrams = ((bigrams ^ bigrams >> 15) + code_points[2:]) * _ODD_MULTIPLIER
    row_starts = np.arange(len(texts) + 1, dtype=np.uint32) << FEATURE_BITS
    row_bits = np.repeat(row_starts[:-1], pc.utf8_length(texts).to_numpy() + 1)[:-1]
    is_letter = code_points[1:-1] != _SPACE
    flat_indices = np.concatenate(
        [
            (row_bits | hashes >> 32 - FEATURE_BITS)[is_letter]
            for hashes in (bigrams, trigrams)
        ]
    )
    flat_indices.sort()
    boundaries = run_boundaries(flat_indices)
    flat_indices = flat_indices[boundaries[:-1]]
    return _Vectors(
        (flat_indices % N_FEATURES).astype(np.intp),
        np.diff(boundaries),
        np.searchsorted(flat_indices, row_starts),
    )


def _compute_idf(labelled: DataFrame, n_rows: int) -> np.ndarray:
    def count_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(N_FEATURES, np.int64)
        for chunk in rechunk(batches):
            counts += np.bincount(
                _count_ngrams(chunk["text"]).features, minlength=N_FEATURES
            )
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "n_documents": counts[counts > 0]}
        )

    partial_counts = labelled.select("text").mapInArrow(
        count_documents, "feature bigint, n_documents bigint"
    )
    features, counts = (
        partial_counts.groupBy("feature").sum("n_documents").toArrow().columns
    )
    n_documents = np.bincount(features.to_numpy(), counts.to_numpy(), N_FEATURES)
    return (1 + np.log((1 + n_rows) / (1 + n_documents))).astype(np.float32)


def _cluster_language(texts: pa.Table, idf: np.ndarray, n_centroids: int) -> pa.Table:
    """Run spherical k-means on one language's sample, starting from a round-robin cluster assignment."""
    chunk_vectors = [
        _count_ngrams(chunk["text"]).weighted(idf)
        for chunk in rechunk(texts.to_batches())
    ]
    features, values, offsets = zip(*chunk_vectors, strict=True)
    sizes = np.concatenate(list(map(np.diff, offsets)))
    vectors = _Vectors(
        np.concatenate(features), np.concatenate(values), lengths_to_offsets(sizes)
    )
    assignments = np.arange(len(texts)) % n_centroids
    for _ in range(K_MEANS_STEPS):
        cluster_sizes = np.bincount(assignments, minlength=n_centroids)
        flat_indices = np.repeat(assignments, sizes) * N_FEATURES + vectors.features
        sums = np.bincount(
            flat_indices, vectors.values, n_centroids * N_FEATURES
        ).reshape(n_centroids, N_FEATURES)
        sums = sums[
            cluster_sizes >= min(MIN_CLUSTER_SHARE * len(texts), cluster_sizes.max())
        ]
        centroids = (
            sums / np.linalg.norm(sums, axis=1, keepdims=True).clip(min=1e-12)
        ).astype(np.float32)
        cosines = vectors.cosines(centroids.T.copy())
        assignments = cosines.argmax(axis=1)
    nonempty_clusters = np.unique(assignments)
    p5_cosines = np.array(
        [
            np.quantile(cosines[assignments == cluster_id, cluster_id], 0.05)
            for cluster_id in nonempty_clusters
        ],
        np.float64,
    )
    return pa.table(
        {
            "lang": [texts["lang"][0].as_py()] * len(nonempty_clusters),
            "centroid": to_binary_array(
                centroids[nonempty_clusters].ravel(),
                N_FEATURES * np.arange(len(nonempty_clusters) + 1),
            ),
            "max_distance": 1 - REJECTION_MARGIN * p5_cosines,
        }
    )
