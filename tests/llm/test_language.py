"""Tests for language identification, using synthetic languages and held-out sample documents."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from shoptrail.llm import queries
from shoptrail.llm.language import (
    NUM_FEATURES,
    OneVsOneClassifier,
    fit_language_model,
    identify_language,
)
from shoptrail.llm.sampling import collect_balanced_sample
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    assert_keeps_extra_columns,
    make_documents_df,
    prose,
    read_sample_rows,
)
from tests.support import frame

# Synthetic languages: two related pairs that differ in two syllables, and one unrelated language.
SYLLABLES = {
    "da": ("sk", "ov", "hus", "en", "øj", "æg"),
    "sv": ("sk", "ov", "hus", "en", "öj", "äg"),
    "es": ("la", "do", "ri", "ca", "ción", "ña"),
    "pt": ("la", "do", "ri", "ca", "ção", "nha"),
    "ko": ("가", "나", "다", "한", "글"),
}
LABELLED_SCHEMA = "doc_id long, text string, lang string"


def test_distinguishes_related_languages_within_a_family(spark):
    examples = [
        (prose(seed, 40, syllables), lang)
        for seed in range(20)
        for lang, syllables in SYLLABLES.items()
    ]
    training_rows = [
        (i, *example)
        for i, example in enumerate(
            [*examples, (None, "da"), ("42", "xx"), ("hus", None)]
        )
    ]
    model = fit_language_model(frame(spark, LABELLED_SCHEMA, training_rows * 2))
    assert {
        family: classifier.classes for family, classifier in model.languages.items()
    } == {
        "germanic": ("da", "sv"),
        "romance": ("es", "pt"),
        "ko": ("ko",),
    }
    expected = {
        prose(99, 12, syllables).upper(): lang for lang, syllables in SYLLABLES.items()
    }
    expected[
        f"{prose(1, 500, SYLLABLES['da'])} {prose(2, 20_000, SYLLABLES['pt'])}"
    ] = "pt"
    expected |= dict.fromkeys([None, "", " \t\n", "12 € 😀 ½"], "und")
    rows = identify_language(
        make_documents_df(spark, [*enumerate(expected), *EDGE_CASE_ROWS]), model
    ).collect()
    assert len(rows) == len(expected) + len(EDGE_CASE_ROWS)
    assert {row.text: row.lang_pred for row in rows if row.text in expected} == expected
    assert all(0 <= row.lang_score <= 1 for row in rows)
    assert_keeps_extra_columns(rows)


def test_predicts_first_class_on_tie():
    zero_weight_classifier = OneVsOneClassifier(
        ("da", "sv"), np.zeros((1, NUM_FEATURES), np.float32)
    )
    assert zero_weight_classifier.predict((np.array([1]), np.array([1.0]))) == (
        "da",
        0.5,
    )


def test_empty_tables(spark):
    model = fit_language_model(frame(spark, LABELLED_SCHEMA, []))
    assert model.predict(b"anything") == ("und", 0.0)
    assert identify_language(make_documents_df(spark, []), model).collect() == []


def test_balanced_sample_respects_size_limits_and_keeps_rare_labels(spark):
    label = F.when(F.col("id") < 5, "rare").otherwise("common").alias("label")
    df = spark.range(5000).select(
        F.col("id").alias("doc_id"), label, F.lpad("id", 100, "x").alias("text")
    )
    sample = collect_balanced_sample(
        df, df.drop("text"), max_rows=50, max_bytes=1 << 20
    )
    assert (len(sample.texts), sample.labels.count("rare")) == (50, 5)
    assert sample.class_sizes == {"common": 4995, "rare": 5}
    assert (
        len(
            collect_balanced_sample(
                df, df.drop("text"), max_rows=50, max_bytes=2050
            ).texts
        )
        == 20
    )


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    true_labels = dict(read_sample_rows(sample_dir, "documents", "doc_id", "lang"))
    rows = queries.document_languages(spark, sample_dir).collect()
    assert len(rows) == len(true_labels)
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )
