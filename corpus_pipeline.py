"""Convert raw documents to token ids for training: filter, deduplicate, decontaminate, anonymise, tokenize.

Each stage takes a session, the output of the previous stage, and the data directory, from which it reads
the labels or the benchmark. All stages except the last preserve the input columns, regardless of their
names. Every stage processes texts without truncation, evaluates rows with a null or duplicate id
independently by their own text, and returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.cli import main
from shoptrail.llm.corpus import read_corpus_table
from shoptrail.llm.decontamination import drop_contaminated
from shoptrail.llm.near_duplicates import drop_near_duplicates
from shoptrail.llm.pii import replace_pii
from shoptrail.llm.quality import drop_low_quality
from shoptrail.llm.resources import (
    get_tokenizer_model_path,
    train_quality_model,
    get_surrogate_secret,
)
from shoptrail.llm.tokenizer import encode_texts
from shoptrail.llm.working_tables import stored_alone


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the compression classifier scores below 0.5. Null is scored as an empty string."""
    return drop_low_quality(docs, train_quality_model(spark, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Identical rows are deduplicated to one. Null and blank texts are not clustered and are all kept.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or re-parameterised. Null texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def anonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogates and recompute ``n_chars`` for modified texts. Null texts stay null."""
    input_df = docs.select("doc_id", "text", F.struct("*").alias("original"))
    anonymised_df = replace_pii(input_df, get_surrogate_secret(spark))
    updated_row = F.col("original").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    output_row = F.when(F.size("entities") > 0, updated_row).otherwise(
        F.col("original")
    )
    return anonymised_df.select(output_row.alias("row")).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to its text. Null is treated as empty."""
    return encode_texts(
        docs.select("doc_id", "text"), get_tokenizer_model_path()
    ).select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trips"),
    )


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("pii", anonymise),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the documents in ``sf_dir``, materializing each result as Parquet in shared storage.

    Once a result is written, the previous result and the stage's intermediate tables are deleted, so
    shared storage never holds more than two versions of the corpus.
    """
    return _run_stages(spark, sf_dir, len(STAGES))


def _run_stages(spark: SparkSession, sf_dir: str, count: int) -> DataFrame:
    if not count:
        return read_corpus_table(spark, sf_dir, "documents")
    name, stage = STAGES[count - 1]
    return stored_alone(
        spark, lambda: stage(spark, _run_stages(spark, sf_dir, count - 1), sf_dir), name
    )


if __name__ == "__main__":
    main(query=run)
