"""Jobs that run one operator over all documents in a data directory and return per-document or per-piece results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, size

from scopecast.llm.bpe import Encoder
from scopecast.llm.documents import read_corpus_table
from scopecast.llm.exact_dedup import split_into_batches, find_exact_duplicates
from scopecast.llm.jaccard import find_near_duplicates
from scopecast.llm.language import LanguageModel
from scopecast.llm.line_rules import evaluate_documents
from scopecast.llm.mixing import cyclic_weights, plan_mix
from scopecast.llm.packing import pack, explode_pieces
from scopecast.llm.quality import THRESHOLD, QualityModel, text_statistics
from scopecast.llm.shingles import SimilarityConfig
from scopecast.llm.token_files import read_tokens, write_tokens
from scopecast.session import materialize
from scopecast.sources.storage import resolve_output_dir

# Mixing weights, assigned to sources round-robin.
SOURCE_WEIGHTS = (1, 2, 3)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the location of each document piece."""
    return piece_report(pack(_read_documents(spark, data_dir), Encoder()))


def boilerplate_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect boilerplate lines repeated across a source's documents and evaluate each document's remaining text."""
    results = evaluate_documents(_read_documents(spark, data_dir)).withColumn(
        "removed_lines", size("removed_lines")
    )
    return results.withColumnRenamed("removed_lines", "n_removed_lines").drop("row_key")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and identify the document to keep from each group."""
    return find_exact_duplicates(
        split_into_batches(_read_documents(spark, data_dir))
    ).drop("row_key")


def stored_tokens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, end_id: int = 2
) -> DataFrame:
    """Write all documents as compressed token ids, read them back, and return their offsets and checksums."""
    path = f"{resolve_output_dir(spark, output_dir)}/tokens"
    write_tokens(_read_documents(spark, data_dir), path, Encoder(), end_id)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", _checksum())


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate a corpus-sized word budget across sources by weight and return each document's contribution."""
    return plan_mix(
        _read_documents(spark, data_dir), cyclic_weights(SOURCE_WEIGHTS)
    ).drop("row_key")


def similar_documents(
    spark: SparkSession, data_dir: str, n_words: int = 3, min_percent: int = 90
) -> DataFrame:
    """Group near-duplicates into connected components, by default at 90% Jaccard similarity of word trigrams."""
    return find_near_duplicates(
        _read_documents(spark, data_dir), SimilarityConfig(n_words, min_percent)
    ).drop("row_key")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a language classifier on the training split and predict the language of every document."""
    docs = _read_documents(spark, data_dir)
    predictions = LanguageModel.fit(docs.filter(~held_out())).predict(docs)
    return predictions.select("doc_id", held_out(), "lang_pred", "score", "rejected")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quality classifier on the training split and score every document."""
    stats_df = materialize(
        _read_documents(spark, data_dir).select("doc_id", text_statistics())
    )
    model = QualityModel.fit(stats_df, training_labels(spark, data_dir))
    scored_df = stats_df.select(
        "doc_id", held_out(), model.score(col("statistics")).alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def held_out() -> Column:
    """Flag documents in the 25% holdout split, which is excluded from training and reserved for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for the training split."""
    return read_corpus_table(spark, data_dir, "labels").filter(~held_out())


def piece_report(sequences: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the location and token id checksum of each piece in the packed sequences, plus any ``extra_columns``."""
    pieces = explode_pieces(sequences)
    return pieces.select(
        "doc_id",
        "start",
        "length",
        _checksum(),
        "doc_tokens",
        "sequence_id",
        "offset",
        *extra_columns,
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _checksum() -> Column:
    return crc32("token_ids").alias("ids_crc32")
