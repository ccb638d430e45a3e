"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function ``stage(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. Every stage except the
last returns documents with the same columns as its input.
"""

from pyspark.sql import DataFrame, SparkSession

from scopecast.llm.bpe import Encoder
from scopecast.llm.documents import read_corpus_table
from scopecast.llm.exact_dedup import drop_exact_duplicates
from scopecast.llm.jaccard import drop_near_duplicates
from scopecast.llm.mixing import apply_mix, cyclic_weights, plan_mix
from scopecast.llm.packing import pack
from scopecast.llm.quality import filter_by_quality
from scopecast.llm.queries import SOURCE_WEIGHTS, piece_report, training_labels
from scopecast.llm.shingles import SimilarityConfig
from scopecast.sources.storage import resolve_output_dir
from scopecast.sources.versions import save_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labels in ``sf_dir``."""
    return filter_by_quality(docs, training_labels(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, linking pairs with at least 80% word 5-gram similarity."""
    return drop_near_duplicates(docs, SimilarityConfig(n_words=5, min_percent=80))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count. Repeated documents keep their ID."""
    return apply_mix(docs, plan_mix(docs, cyclic_weights(SOURCE_WEIGHTS)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences and return each segment with its token IDs."""
    return piece_report(pack(docs, Encoder()), "token_ids")


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``. Each stage's output is saved as Parquet and read by the next."""
    output_root = resolve_output_dir(spark, output_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save_table(stage(spark, docs, sf_dir), f"{output_root}/{name}")
    return docs
