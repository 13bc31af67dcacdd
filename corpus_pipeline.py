"""Corpus pipeline from raw documents to token IDs: filter, deduplicate, redact, mix and tokenize.

Each stage takes the Spark session, the previous stage's output and the input table directory.
Every stage except the last returns the same columns as its input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm import jaccard, mixing, pieces, pii, quality
from landfall.llm.queries import piece_vocabulary, read_table, fit_quality_rules
from landfall.operators.partitions import repartition_small_input
from landfall.session import materialize


def _recompute_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive, null, empty or dissimilar to those labelled good."""
    docs = repartition_small_input(docs)
    return quality.filter_by_quality(
        docs, fit_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID row in each near-duplicate cluster, plus all documents with no words."""
    return jaccard.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder for its type and recompute `n_chars`. No rows are dropped."""
    docs = repartition_small_input(docs)
    return _recompute_char_count(pii.redact(docs, pii.fit_pii(docs)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source reaches its target share of words.

    Repeated documents keep their ID. At most one document per source is truncated, and documents
    with no words are dropped.
    """
    return _recompute_char_count(mixing.apply_mix(docs, mixing.plan_cycled_mix(docs)))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, replacing `text` with `piece_ids` and `n_pieces` (both null for null text)."""
    encoded = pieces.encode(repartition_small_input(docs), piece_vocabulary())
    return encoded.withColumn("n_pieces", F.array_size("piece_ids").cast("long")).drop(
        "text"
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("jaccard_join", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_sources),
    ("sentence_pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
