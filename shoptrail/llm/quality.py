"""Compression-based quality classifier: good text compresses better with a dictionary trained on good text.

Each text is compressed with one Zstandard dictionary per class. The difference of the two sizes divided
by their sum is converted to a probability by logistic calibration on out-of-fold texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.batches import map_batches
from shoptrail.llm.corpus import to_utf8_bytes
from shoptrail.llm.sampling import collect_balanced_sample

MIN_QUALITY_SCORE = 0.5
MAX_DICTIONARY_BYTES = 256 << 10

# Compress in independent blocks. Otherwise back-references within a long text would outweigh the dictionary.
_BLOCK_BYTES = 512
_COMPRESSION_LEVEL = 3
_NUM_FOLDS = 5
_L2_PENALTY = 0.1
_NEWTON_STEPS = 60
# Minimum input for Zstandard's dictionary trainer. Smaller samples are used as raw content dictionaries.
_MIN_TRAINING_BYTES = 16 * _BLOCK_BYTES
# Additive smoothing for raw and compressed sizes, so a single byte cannot dominate a short text's score.
_PRIOR_BYTES, _PRIOR_COMPRESSED_BYTES = 100, 60


@dataclass(frozen=True)
class CompressionDictionaries:
    """Zstandard dictionaries for the bad and good quality classes."""

    bad: bytes
    good: bytes

    def evidence(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return features per text: normalised size difference, inverse length and compression ratio.

        Short texts and highly repetitive ones both have a difference near zero, for opposite reasons,
        so calibration needs the last two features to tell them apart.
        """
        bad_sizes, good_sizes = (
            _compressed_sizes(texts, dictionary) for dictionary in (self.bad, self.good)
        )
        total_sizes = bad_sizes + good_sizes + _PRIOR_COMPRESSED_BYTES
        raw_sizes = np.array([len(text) for text in texts]) + _PRIOR_BYTES
        return np.column_stack(
            [
                (bad_sizes - good_sizes) / total_sizes,
                _PRIOR_BYTES / raw_sizes,
                total_sizes / raw_sizes,
            ]
        )


@dataclass(frozen=True)
class QualityModel:
    """Compression dictionaries and the logistic regression that maps their features to a probability."""

    dictionaries: CompressionDictionaries
    slopes: np.ndarray
    intercept: float

    def score(self, texts: Sequence[bytes]) -> list[float]:
        """Return the probability that each text is good, based on its full content."""
        return _sigmoid(
            self.dictionaries.evidence(texts) @ self.slopes + self.intercept
        ).tolist()


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 4000,
    max_bytes: int = 32 << 20,
) -> QualityModel:
    """Fit a classifier for ``labels.quality`` (1 good, 0 bad) on at most ``max_rows`` texts and ``max_bytes`` bytes.

    The sample is class-balanced, and calibration reweights it to the true class priors. Other label values
    and null ids are ignored; a document with both labels counts for both classes. If either class has fewer
    than two examples, every text scores the smoothed fraction of good labels, or 0.5 if there are no labels.
    """
    valid_labels = labels.select(
        "doc_id", F.col("quality").cast("int").alias("label")
    ).filter(F.col("label").isin(0, 1))
    sample = collect_balanced_sample(
        documents.select("doc_id", "text"), valid_labels, max_rows, max_bytes
    )
    texts = np.array(sample.texts, object)
    is_good = np.array(sample.labels, bool)
    class_sizes = np.array([sample.class_sizes.get(label, 0) for label in (0, 1)])
    sample_counts = np.bincount(is_good, minlength=2)
    if sample_counts.min() < 2:
        return QualityModel(
            CompressionDictionaries(b"", b""),
            np.zeros(3),
            np.log((class_sizes[1] + 1) / (class_sizes[0] + 1)),
        )

    # Duplicate texts are adjacent in the sample, so use contiguous folds within each class to limit leakage.
    index_in_class = np.where(is_good, np.cumsum(is_good), np.cumsum(~is_good)) - 1
    folds = index_in_class * _NUM_FOLDS // sample_counts[is_good.astype(int)]
    features = np.empty((len(texts), 3))
    for fold in np.unique(folds):
        in_fold = folds == fold
        features[in_fold] = _build_dictionaries(
            texts[~in_fold], is_good[~in_fold]
        ).evidence(texts[in_fold])
    weights = (class_sizes / class_sizes.sum() / (sample_counts / sample_counts.sum()))[
        is_good.astype(int)
    ]
    return QualityModel(
        _build_dictionaries(texts, is_good), *_calibrate(features, is_good, weights)
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``quality_score``, the probability that the full text is good, to ``documents``.

    A null text is scored as empty, which compresses equally with both dictionaries. Identical texts get
    identical scores. Every row is returned once, and an existing ``quality_score`` column is overwritten.
    No shuffle is required.
    """
    score = map_batches(
        lambda texts: model.score(texts.to_pylist()), "double", to_utf8_bytes()
    )
    return documents.withColumn("quality_score", score)


def drop_low_quality(
    documents: DataFrame, model: QualityModel, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return the rows of ``documents`` that score at least ``min_score``, unchanged."""
    scored = score_quality(
        documents.select("text", F.struct("*").alias("document")), model
    )
    return scored.filter(F.col("quality_score") >= min_score).select("document.*")


def _split_blocks(text: bytes) -> list[bytes]:
    return [
        text[start : start + _BLOCK_BYTES]
        for start in range(0, len(text), _BLOCK_BYTES)
    ]


def _compressed_sizes(texts: Sequence[bytes], dictionary: bytes) -> np.ndarray:
    compress = zstandard.ZstdCompressor(
        level=_COMPRESSION_LEVEL,
        dict_data=zstandard.ZstdCompressionDict(dictionary),
        write_content_size=False,
        write_dict_id=False,
    ).compress
    return np.array(
        [sum(len(compress(block)) for block in _split_blocks(text)) for text in texts]
    )


def _build_dictionaries(
    texts: np.ndarray, is_good: np.ndarray
) -> CompressionDictionaries:
    """Build one dictionary per class, equal in size because a larger one would compress any text better."""
    blocks_by_class = [
        [block for text in texts[mask] for block in _split_blocks(text)]
        for mask in (~is_good, is_good)
    ]
    min_class_bytes = min(sum(map(len, blocks)) for blocks in blocks_by_class)
    if min_class_bytes < _MIN_TRAINING_BYTES:
        return CompressionDictionaries(
            *(b" " + b"".join(blocks)[:min_class_bytes] for blocks in blocks_by_class)
        )
    dict_size = min(MAX_DICTIONARY_BYTES, min_class_bytes // 2)
    return CompressionDictionaries(
        *(
            zstandard.train_dictionary(
                dict_size, blocks, k=128, d=6, f=18, level=_COMPRESSION_LEVEL
            ).as_bytes()
            for blocks in blocks_by_class
        )
    )


def _calibrate(
    features: np.ndarray, is_good: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a weighted logistic regression with damped Newton steps and return its slopes and intercept."""
    scale = np.maximum(features.std(axis=0), 1e-3)
    design_matrix = np.column_stack([features / scale, np.ones(len(features))])
    l2_penalty = np.diag([*[_L2_PENALTY] * len(scale), 1e-3])
    coefficients = np.zeros(design_matrix.shape[1])
    for _ in range(_NEWTON_STEPS):
        probabilities = _sigmoid(design_matrix @ coefficients)
        hessian = (
            design_matrix.T * (weights * probabilities * (1 - probabilities))
        ) @ design_matrix + l2_penalty
        coefficients += (
            np.linalg.solve(
                hessian,
                design_matrix.T @ (weights * (is_good - probabilities))
                - l2_penalty @ coefficients,
            )
            / 2
        )
    return coefficients[:-1] / scale, float(coefficients[-1])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
