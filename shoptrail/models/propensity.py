"""Predict each user's purchase propensity with logistic regression on recent behaviour."""

from __future__ import annotations

import logging
import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.nulls import all_not_null
from shoptrail.models.holdout import HOLDOUT_DAYS, with_age_in_days
from shoptrail.operators.history import count_log_type
from shoptrail.schemas import EVENT_TYPES, PURCHASE, USER_KEY
from shoptrail.sources.workspace import materialize

# The features are strongly correlated; this stabilizes the coefficients when there are few buyers.
REGULARISATION = 0.1

log = logging.getLogger(__name__)


def predict_purchase_propensity(
    activity: DataFrame, horizon: int = HOLDOUT_DAYS
) -> DataFrame:
    """Predict the ``probability`` of a purchase in the last ``horizon`` days for each user seen before them.

    ``bought`` is the actual outcome, for evaluation. The holdout days are never used for training:
    the model is fitted on a snapshot one horizon earlier, labelled with the purchases that followed it.
    A history shorter than two horizons is split in half instead. If the training set does not contain
    both a buyer and a non-buyer, all users get the same probability and a warning is logged.
    """
    daily_counts = (
        with_age_in_days(activity.filter(all_not_null("user_id")), horizon)
        .select(*USER_KEY, "age", "transaction_time", "log_type")
        .distinct()
        .groupBy(*USER_KEY, "age")
        .agg(*(count_log_type(log_type).alias(log_type) for log_type in EVENT_TYPES))
    )
    daily_counts = materialize(daily_counts, "days")
    age = F.col("age")
    label_days = _training_horizon(daily_counts, horizon)
    snapshots = daily_counts.groupBy(*USER_KEY).agg(
        _aggregate_user_features(age - label_days, horizon, label_days).alias(
            "earlier"
        ),
        _aggregate_user_features(age, horizon, horizon).alias("current"),
    )
    snapshots = materialize(snapshots.filter("current.is_known"), "snapshots")
    log_odds = _fit_log_odds(
        snapshots.filter("earlier.is_known").select("earlier.*"),
        F.col("current.features"),
    )
    return snapshots.select(
        *USER_KEY, "current.bought", (1 / (1 + F.exp(-log_odds))).alias("probability")
    )


def _training_horizon(daily_counts: DataFrame, horizon: int) -> int:
    """Return the length in days of the training label window, covering at most half of the active pre-holdout days."""
    ages = (
        daily_counts.filter(F.col("age") > 0)
        .select("age")
        .distinct()
        .orderBy("age")
        .limit(2 * horizon)
        .collect()
    )
    return ages[len(ages) // 2 - 1].age if ages else horizon


def _aggregate_user_features(age: Column, half_life: int, horizon: int) -> Column:
    """Aggregate a user's features over days with positive ``age``, and flag a purchase in the next ``horizon`` days."""

    def sum_before_cutoff(value: Column) -> Column:
        return F.sum(F.when(age > 0, value).otherwise(0))

    decayed_activity = sum_before_cutoff(F.pow(0.5, age / half_life))
    days_since_last_visit = F.min(F.when(age > 0, age))
    features = (
        decayed_activity,
        days_since_last_visit,
        sum_before_cutoff(F.lit(1)),
        *map(sum_before_cutoff, map(F.col, EVENT_TYPES)),
    )
    return F.struct(
        F.bool_or(age > 0).alias("is_known"),
        F.array(*map(F.log1p, features)).alias("features"),
        F.bool_or(age.between(1 - horizon, 0) & (F.col(PURCHASE) > 0)).alias("bought"),
    )


def _fit_log_odds(examples: DataFrame, features: Column) -> Column:
    """Fit a logistic regression to ``examples`` and return the log-odds as an expression over ``features``."""
    num_buyers, num_non_buyers = examples.select(
        F.count_if("bought"), F.count_if(~F.col("bought"))
    ).first()
    if not num_buyers or not num_non_buyers:
        log.warning(
            "%d buyers and %d other users are nothing to learn from; all get one probability",
            num_buyers,
            num_non_buyers,
        )
        return F.lit(math.log((num_buyers + 1) / (num_non_buyers + 1)))
    label = F.col("bought").cast("double").alias("label")
    training = examples.select(array_to_vector("features").alias("features"), label)
    model = LogisticRegression(regParam=REGULARISATION).fit(training)
    terms = (
        features[index] * float(weight)
        for index, weight in enumerate(model.coefficients)
    )
    return sum(terms, F.lit(model.intercept))
