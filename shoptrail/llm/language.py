"""Two-stage language identification: predict the language family, then the language within it.

Both stages use one-vs-one linear SVMs on hashed character n-grams. Each second-stage classifier
is trained only on the two related languages that it distinguishes.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.batches import broadcast_model, map_rows
from shoptrail.llm.corpus import pack_documents, unpack_documents, to_utf8_bytes
from shoptrail.llm.sampling import collect_balanced_sample

UNDETERMINED = "und"

# ISO 639-1 codes by language family. An unlisted language is treated as its own family.
LANGUAGE_FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "tr", "uz"),
    "indo-aryan": ("bn", "hi", "mr", "ne", "ur"),
    "malayic": ("id", "ms"),
}

MAX_NGRAM_LENGTH = 4
NUM_FEATURES = 1 << 16
MAX_CLASSIFIERS = 512

# Each training text is augmented with excerpts of these word counts so the model learns short texts.
_EXCERPT_WORDS = (2, 8)
_EPOCHS = 6
_SVM_C = 1.0
# Scaled so that an SVM margin of 1 maps to a pairwise probability of 98%.
_MARGIN_TO_LOG_ODDS = 4.0

_SEPARATORS_TO_SPACE = bytes(
    code if code > 127 or chr(code).isalpha() else 32 for code in range(256)
)

SparseFeatures = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One linear classifier per pair of ``classes``, stored as the rows of ``weights``."""

    classes: tuple[str, ...]
    weights: np.ndarray

    def predict(self, features: SparseFeatures) -> tuple[str, float]:
        """Return the class with the most votes and its lowest pairwise probability. Total margin breaks ties."""
        if len(self.classes) == 1:
            return self.classes[0], 1.0
        indices, values = features
        margins: dict[str, list[float]] = {label: [] for label in self.classes}
        for (first, second), margin in zip(
            combinations(self.classes, 2), self.weights.take(indices, axis=1) @ values
        ):
            margins[first].append(float(margin))
            margins[second].append(-float(margin))
        best_label = max(
            self.classes,
            key=lambda label: (sum(m > 0 for m in margins[label]), sum(margins[label])),
        )
        return (
            best_label,
            (1 + math.tanh(_MARGIN_TO_LOG_ODDS * min(margins[best_label]) / 2)) / 2,
        )


@dataclass(frozen=True)
class LanguageModel:
    """A family classifier plus one language classifier per family."""

    families: OneVsOneClassifier
    languages: Mapping[str, OneVsOneClassifier]

    def predict(self, text: bytes) -> tuple[str, float]:
        """Return the language of the full text and the product of both stages' confidence scores."""
        words = _tokenize(text)
        if not words or not self.languages:
            return UNDETERMINED, 0.0
        features = _extract_features(words)
        family, family_score = self.families.predict(features)
        language, language_score = self.languages[family].predict(features)
        return language, family_score * language_score


def fit_language_model(
    documents: DataFrame,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
    max_rows: int = 3000,
    max_bytes: int = 32 << 20,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``.

    The training sample is balanced by language and capped at ``max_rows`` rows and ``max_bytes`` bytes.
    Rows with no id, no language or no letters are ignored. Raises ``ValueError`` if the languages need
    more than ``MAX_CLASSIFIERS`` pairwise classifiers, which limits the model size to 128 MB.
    """
    examples = documents.select(
        "doc_id", F.col("lang").cast("string").alias("label"), "text"
    )
    sample = collect_balanced_sample(
        examples, examples.drop("text"), max_rows, max_bytes
    )
    rng = np.random.default_rng(0)
    by_language: dict[str, list[SparseFeatures]] = {}
    for text, language in zip(sample.texts, sample.labels):
        if words := _tokenize(text):
            excerpt_starts = {
                n: rng.integers(len(words) - n)
                for n in _EXCERPT_WORDS
                if n < len(words)
            }
            segments = [
                words,
                *(words[start : start + n] for n, start in excerpt_starts.items()),
            ]
            by_language.setdefault(language, []).extend(
                map(_extract_features, segments)
            )

    language_to_family = {
        language: family for family, members in families.items() for language in members
    }
    hierarchy: dict[str, dict[str, list[SparseFeatures]]] = {}
    for language, rows in sorted(by_language.items()):
        hierarchy.setdefault(language_to_family.get(language, language), {})[
            language
        ] = rows
    if (
        sum(math.comb(len(classes), 2) for classes in (hierarchy, *hierarchy.values()))
        > MAX_CLASSIFIERS
    ):
        raise ValueError(
            f"{len(by_language)} languages in {len(hierarchy)} families need too many machines; regroup them"
        )
    by_family = {
        family: [row for rows in members.values() for row in rows]
        for family, members in hierarchy.items()
    }
    return LanguageModel(
        _fit_one_vs_one(by_family),
        {family: _fit_one_vs_one(members) for family, members in hierarchy.items()},
    )


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (0 to 1) to ``documents``, based only on each row's full text.

    Texts that are null, empty or have no letters get ``und`` with score 0, as do all texts if the model had
    no training examples. Exact ties are broken alphabetically. Every input row is preserved, including
    duplicates, and existing columns with either name are replaced. Does not shuffle.
    """
    model_bc = broadcast_model(documents.sparkSession, model)
    prediction = map_rows(
        lambda text: model_bc.value.predict(text),
        "lang string, score double",
        to_utf8_bytes("document.text"),
    )
    predicted = pack_documents(documents).withColumn("guess", prediction)
    return unpack_documents(
        predicted,
        {"lang_pred": F.col("guess.lang"), "lang_score": F.col("guess.score")},
    )


def _tokenize(text: bytes) -> list[str]:
    """Split a text into lower-case words, or return an empty list if it has no letters."""
    cleaned = text.translate(_SEPARATORS_TO_SPACE).decode(errors="replace").lower()
    return cleaned.split() if any(map(str.isalpha, cleaned)) else []


def _extract_features(words: Sequence[str]) -> SparseFeatures:
    """Hash character n-grams into a sparse unit vector of square-rooted relative frequencies."""
    code_points = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le"), np.uint32)
    hashes = np.ones(len(code_points) + 1, np.uint32)
    ngram_buckets = []
    for offset in range(min(MAX_NGRAM_LENGTH, len(code_points))):
        hashes = (hashes[:-1] + code_points[offset:]) * np.uint32(0x9E3779B1)
        ngram_buckets.append((hashes >> 16).astype(np.uint16))
    indices, counts = np.unique(
        np.concatenate(ngram_buckets).astype(np.int32), return_counts=True
    )
    return indices, np.sqrt(counts / counts.sum(), dtype=np.float32)


def _fit_one_vs_one(examples: Mapping[str, list[SparseFeatures]]) -> OneVsOneClassifier:
    classes = tuple(sorted(examples))
    weights = [
        _fit_linear_svm(examples[first], examples[second])
        for first, second in combinations(classes, 2)
    ]
    return OneVsOneClassifier(
        classes, np.array(weights, np.float32).reshape(-1, NUM_FEATURES)
    )


def _fit_linear_svm(
    positive: list[SparseFeatures], negative: list[SparseFeatures]
) -> np.ndarray:
    """Fit a hinge-loss linear SVM by dual coordinate descent (Hsieh et al., ICML 2008). Assumes unit vectors."""
    rows = [(1.0, *row) for row in positive] + [(-1.0, *row) for row in negative]
    weights = np.zeros(NUM_FEATURES, np.float32)
    duals = [0.0] * len(rows)
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for i in rng.permutation(len(rows)):
            label, indices, values = rows[i]
            dual = min(
                max(duals[i] + 1 - label * float(weights.take(indices) @ values), 0.0),
                _SVM_C,
            )
            if dual != duals[i]:
                weights[indices] += (dual - duals[i]) * label * values
                duals[i] = dual
    return weights
