"""Predict an item's integrated top-level category with multinomial naive Bayes.

The model is a table of token counts per label, trained with one aggregation and applied with a join,
so neither the vocabulary nor the label set has to fit on a single machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.nulls import all_not_null
from shoptrail.functions.words import name_words
from shoptrail.operators.joins import SUMMARY_SALT_BUCKETS, lookup_join, skew_join
from shoptrail.operators.ranking import first_per_group
from shoptrail.schemas import ITEM_KEY, SHOP_CATEGORY_PATH
from shoptrail.sources.workspace import materialize

TEST_PERCENT = 20

# Weight of the global token frequencies when interpolated with each label's frequencies. A token
# never seen with a label then adds nothing to that label's score, which keeps the model sparse.
SMOOTHING = 0.5


def predict_top_categories(categories: DataFrame) -> DataFrame:
    """Return the known and predicted integrated top-level category for each item.

    An item is labelled if its category rows agree on the category. A hash of the item key holds out
    20% of the labelled items as 'test'; the model is fitted on the 'train' items only. Items that
    share no token with the training set fall back to its most frequent label.
    """
    category_rows = categories.filter(all_not_null(*ITEM_KEY))
    items = materialize(_build_labelled_items(category_rows), "items")
    tokens = materialize(_extract_tokens(category_rows), "tokens")
    training = items.filter(F.col("item_role") == "train").select(
        *ITEM_KEY, F.col("known_cat1").alias("label")
    )
    most_frequent_label = training.select(F.mode("label", deterministic=True)).scalar()
    predicted_category = F.coalesce("label", most_frequent_label).alias(
        "predicted_cat1"
    )
    predictions = items.join(
        predict_labels(tokens, fit_naive_bayes(training, tokens)),
        list(ITEM_KEY),
        "left",
    )
    return predictions.select(*ITEM_KEY, "known_cat1", "item_role", predicted_category)


def fit_naive_bayes(training: DataFrame, tokens: DataFrame) -> DataFrame:
    """Fit on labelled items and return the log-score ``gain`` per ``(token, label)`` with the label's ``log_prior``."""
    counts = materialize(
        skew_join(tokens, training, ITEM_KEY).groupBy("token", "label").count(),
        "counts",
    )
    priors = training.groupBy("label").agg(F.log(F.count("*")).alias("log_prior"))
    label_stats = (
        counts.groupBy("label")
        .agg(F.sum("count").alias("label_tokens"))
        .join(priors, "label")
    )
    freq_in_label = F.col("count") / F.col("label_tokens")
    global_freq = (
        F.sum("count").over(Window.partitionBy("token"))
        / counts.select(F.sum("count")).scalar()
    )
    gain = F.log1p((1 - SMOOTHING) * freq_in_label / (SMOOTHING * global_freq))
    counts_with_stats = skew_join(
        counts, label_stats, ["label"], ways=SUMMARY_SALT_BUCKETS
    )
    return materialize(
        counts_with_stats.select("token", "label", "log_prior", gain.alias("gain")),
        "model",
    )


def predict_labels(tokens: DataFrame, model: DataFrame) -> DataFrame:
    """Return each item's highest-scoring ``label`` among the labels seen with any of its ``tokens``."""
    # Round so that floating-point summation order cannot affect tie-breaking.
    score = F.round(F.col("log_prior") + F.sum("gain"), 9)
    scores = (
        lookup_join(tokens, model, ["token"])
        .groupBy(*ITEM_KEY, "label", "log_prior")
        .agg(score.alias("score"))
    )
    return first_per_group(scores, ITEM_KEY, [F.desc("score"), "label"]).select(
        *ITEM_KEY, "label"
    )


def _build_labelled_items(category_rows: DataFrame) -> DataFrame:
    """Return one row per item with its label and its split (train, test or unlabelled)."""
    known_category = F.when(
        F.min("intg_cat1") == F.max("intg_cat1"), F.min("intg_cat1")
    )
    item_role = (
        F.when(F.col("known_cat1").isNull(), "unlabelled")
        .when(F.pmod(F.xxhash64(*ITEM_KEY), F.lit(100)) < TEST_PERCENT, "test")
        .otherwise("train")
    )
    return (
        category_rows.groupBy(*ITEM_KEY)
        .agg(known_category.alias("known_cat1"))
        .withColumn("item_role", item_role)
    )


def _extract_tokens(category_rows: DataFrame) -> DataFrame:
    """Return each item's distinct hashed tokens across its rows: name words, shop and category path prefixes."""
    path_tokens = (
        F.xxhash64("shopping_id", *SHOP_CATEGORY_PATH[:depth])
        for depth in range(len(SHOP_CATEGORY_PATH) + 1)
    )
    word_tokens = F.transform(
        name_words(F.col("item_name")), lambda word: F.xxhash64(F.lit("word"), word)
    )
    token = F.explode(
        F.concat(F.array(*path_tokens), F.coalesce(word_tokens, F.array()))
    )
    return category_rows.select(*ITEM_KEY, token.alias("token")).distinct()
