"""Resources shared by the queries and the pipeline: tokenizer model, quality classifier and surrogate secret."""

from __future__ import annotations

import logging
import os
from pathlib import Path

from pyspark.sql import SparkSession

from shoptrail.llm.corpus import is_holdout, read_corpus_table
from shoptrail.llm.quality import QualityModel, fit_quality_model

# Spark redacts config values from its logs when the key contains "secret".
SURROGATE_SECRET_CONF = "spark.shoptrail.surrogate.secret"

_DEFAULT_PUBLIC_SECRET = "a public key for trial runs"
_log = logging.getLogger(__name__)


def get_tokenizer_model_path() -> Path:
    """Return the path of the SentencePiece model under the ``TOKENIZER_DIR`` directory."""
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labels in ``data_dir``, excluding holdout documents."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_holdout())
    return fit_quality_model(read_corpus_table(spark, data_dir, "documents"), labels)


def get_surrogate_secret(spark: SparkSession) -> bytes:
    """Return the surrogate secret from the session config, falling back to an insecure public default."""
    secret = spark.conf.get(SURROGATE_SECRET_CONF, None)
    if not secret:
        _log.warning(
            "%s is not set, so anyone can test guesses against the surrogates",
            SURROGATE_SECRET_CONF,
        )
    return (secret or _DEFAULT_PUBLIC_SECRET).encode()
