"""Predefined corpus jobs. Each takes a SparkSession and a folder with `documents`, `labels` and `pages`."""

import os
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm import jaccard, language, mixing, pieces, pii, quality, toxicity, warc
from landfall.llm.grouped import sample_labelled_docs
from landfall.llm.pii_labelers import FINDERS
from landfall.operators.partitions import repartition_small_input
from landfall.session import new_scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
TOXICITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table at `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_small_input(read_table(spark, folder, "documents"))


def _in_fold(fold: int, num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


@cache
def piece_vocabulary(folder: str | None = None) -> pieces.Vocabulary:
    """Load the `PIECE_MODEL` vocabulary from `folder`, which defaults to `$TOKENIZER_DIR`."""
    return pieces.Vocabulary.load(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )


def fit_quality_rules(
    docs: DataFrame, labels: DataFrame, max_trusted: int = 20_000
) -> quality.QualityRules:
    """Fit quality rules comparing all `docs` to a trusted sample from at most `max_trusted` positive labels."""
    trusted = sample_labelled_docs(
        docs, labels.where("quality = 1").select("doc_id"), max_trusted
    )
    return quality.QualityRules(quality.fit_log_ratios(docs, trusted))


def sentence_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document as piece ids and check that decoding reproduces its text."""
    vocabulary = piece_vocabulary()
    encoded = pieces.encode(_read_documents(spark, folder), vocabulary)
    return pieces.decode(encoded, vocabulary, target="decoded").select(
        "doc_id",
        "piece_ids",
        F.array_size("piece_ids").cast("long").alias("n_pieces"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.equal_null("decoded", "text").alias("round_trip"),
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text metrics, similarity to documents labelled high quality, and filter result."""
    docs = _read_documents(spark, folder)
    return quality.evaluate_quality(
        docs, fit_quality_rules(docs, read_table(spark, folder, "labels"))
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise PII per document: base span counts by kind, a base span digest, and a list of all spans."""
    docs = _read_documents(spark, folder)
    base_spans = F.filter("spans", lambda span: span["is_base"])

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return pii.find_pii(docs, pii.fit_pii(docs)).select(
        "doc_id",
        *(count_base_spans(finder.kind) for finder in FINDERS if finder.is_base),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and flagged sentences. A third of the labels is held out."""
    docs = read_table(spark, folder, "documents")
    is_held_out = _in_fold(1, 3)
    model = toxicity.fit_toxicity(
        docs, read_table(spark, folder, "labels").where(~is_held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return toxicity.score_toxicity(repartition_small_input(docs), model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "sentences",
    )


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return jaccard.jaccard_join(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Plan the words sampled per document, with round-robin source weights 5, 2, 1 and a 1.5x word budget."""
    plan = mixing.plan_cycled_mix(_read_documents(spark, folder))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC, read them back through the index, and return each payload's size and digest."""
    index = warc.write_archives(
        read_table(spark, folder, "pages"), new_scratch_path(spark, "archives")
    )
    payload_stats = F.struct(
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
    )
    return warc.read_pages(index, index, payload_stats).select(
        "page_id", "payload.*", "record_type", "refers_to", "url"
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents is held out from training."""
    docs = read_table(spark, folder, "documents")
    is_held_out = _in_fold(2, 4)
    predictions = language.identify_languages(
        repartition_small_input(docs), language.fit_languages(docs.where(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )
