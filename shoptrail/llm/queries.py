"""Queries that run each corpus operator on a full table in a data directory, using production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.corpus import is_holdout, read_corpus_table, to_utf8_bytes
from shoptrail.llm.decontamination import find_benchmark_items
from shoptrail.llm.language import fit_language_model, identify_language
from shoptrail.llm.near_duplicates import find_near_duplicate_groups
from shoptrail.llm.pii import replace_pii
from shoptrail.llm.quality import MIN_QUALITY_SCORE, score_quality
from shoptrail.llm.repeats import remove_repeated_spans
from shoptrail.llm.resources import (
    get_tokenizer_model_path,
    train_quality_model,
    get_surrogate_secret,
)
from shoptrail.llm.search import quantize, top_inner_products
from shoptrail.llm.tokenizer import encode_texts
from shoptrail.llm.warc import read_archive, write_archive
from shoptrail.sources.workspace import create_temp_folder


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the non-holdout documents."""
    model = fit_language_model(
        read_corpus_table(spark, data_dir, "documents").filter(~is_holdout())
    )
    return identify_language(_read_texts(spark, data_dir), model).select(
        "doc_id",
        is_holdout().alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it meets the acceptance threshold."""
    score = F.col("quality_score")
    return score_quality(
        _read_texts(spark, data_dir), train_quality_model(spark, data_dir)
    ).select(
        "doc_id",
        is_holdout().alias("held_out"),
        score.alias("score"),
        (score >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def anonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with PII replaced by surrogates, along with the surrogate spans."""
    pseudonymized = replace_pii(
        _read_texts(spark, data_dir), get_surrogate_secret(spark)
    )
    return pseudonymized.select(
        "doc_id",
        "text",
        F.size("entities").cast("long").alias("n_entities"),
        "entities",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to a WARC archive in a temporary directory and read them back."""
    archive_dir = create_temp_folder(spark, "archive")
    write_archive(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return read_archive(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the group's representative."""
    return find_near_duplicate_groups(_read_texts(spark, data_dir))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours by inner product for each embedding whose id is divisible by 100."""
    vectors = quantize(
        read_corpus_table(spark, data_dir, "embeddings"), "vec_id", "embedding"
    )
    return top_inner_products(
        vectors.filter(F.col("id") % 100 == 0), vectors
    ).withColumnRenamed("id", "vec_id")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and SHA-256 digests of its token ids and decoded text."""
    return encode_texts(
        _read_texts(spark, data_dir), get_tokenizer_model_path()
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and count of reparameterised matches."""
    matches = F.col("benchmark_matches")
    return find_benchmark_items(
        _read_texts(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        (F.size(matches) > 0).alias("contaminated"),
        F.size(matches).cast("long").alias("n_items"),
        F.size(F.filter(matches, lambda match: match["reparameterised"]))
        .cast("long")
        .alias("n_reparameterised"),
        F.array_join(matches["item_id"].cast("array<string>"), ",").alias("items"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte count in repeated spans of 200 bytes or more, and a digest of the remaining text."""
    n_bytes = F.length(to_utf8_bytes()).cast("long")
    return remove_repeated_spans(_read_texts(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
