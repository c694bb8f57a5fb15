"""Tests for the models: output structure, accuracy on holdout data, and absence of data leakage."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from shoptrail.definitions import load_sql_definition
from shoptrail.models import queries
from shoptrail.models.categories import predict_top_categories
from shoptrail.models.neighbours import DIMENSIONS, item_directions, find_similar_items
from shoptrail.models.propensity import predict_purchase_propensity
from shoptrail.models.recommend import (
    rank_unseen_items,
    fit_preference_model,
    recommend_unseen,
)
from shoptrail.models.segments import segment_users
from shoptrail.schemas import EVENT_COLUMNS, ITEM_KEY, USER_ITEM_KEY
from shoptrail.sources.tables import read_table
from tests.records import make_event, make_category_row
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    frame,
    run_sql,
    sorted_rows,
    stages_run,
    table,
)

# The sample activity history ends on 30 April.
LAST_TRAINING_DAY = "2019-04-16"


def get_validated_rankings(df):
    """Return the ``(code, score)`` list per shop and user or item.

    Asserts that ranks are consecutive and ordered by descending score, then by code.
    """
    rankings = defaultdict(list)
    for shop, entity_id, rank, code, score in sorted_rows(df):
        rankings[shop, entity_id].append((code, score))
        assert rank == len(rankings[shop, entity_id])
        assert np.isfinite(score)
    for entries in rankings.values():
        assert entries == sorted(entries, key=lambda entry: (-entry[1], entry[0]))
    return rankings


def test_recommendations_are_unseen_items_and_beat_popularity_baseline(spark, data_dir):
    seen = defaultdict(set)
    holdout = defaultdict(set)
    popularity = defaultdict(Counter)
    for shop, user, code, is_training in run_sql(
        load_sql_definition("user_item_pairs"), data_dir
    )[1]:
        (seen if is_training else holdout)[shop, user].add(code)
        popularity[shop].update([code] * is_training)
    rankings = get_validated_rankings(queries.recommend_items(spark, data_dir))
    assert rankings.keys() <= seen.keys()

    targets = hits = baseline_hits = 0
    for (shop, user), codes in seen.items():
        candidates = sorted(
            popularity[shop].keys() - codes,
            key=lambda code: (-popularity[shop][code], code),
        )
        recommended = {code for code, _ in rankings[shop, user]}
        assert recommended <= set(candidates)
        assert len(recommended) == len(rankings[shop, user]) == min(10, len(candidates))
        targets += len(holdout[shop, user] & set(candidates))
        hits += len(holdout[shop, user] & recommended)
        baseline_hits += len(holdout[shop, user] & set(candidates[:10]))
    assert targets < 100 or hits > baseline_hits


def test_rank_unseen_items_matches_brute_force_scoring(spark, sample_dir):
    model = fit_preference_model(
        read_table(spark, sample_dir, "activity_history").dropna(subset=USER_ITEM_KEY)
    )
    seen = set(sorted_rows(model.seen))
    seen_counts = Counter(
        {
            (row.shopping_id, row.user_id, row.shelf): row.seen_here
            for row in model.tastes.collect()
        }
    )
    items_by_shop = defaultdict(list)
    for item in model.shelves.filter("shelf != 'shop'").collect():
        items_by_shop[item.shopping_id].append(item)

    for (shop, user), ranking in get_validated_rankings(
        rank_unseen_items(model, 4)
    ).items():
        scores = [
            (
                seen_counts[shop, user, item.shelf] * item.shelf_share
                + item.prior * item.shop_share
            )
            / (seen_counts[shop, user, "shop"] + item.prior)
            for item in items_by_shop[shop]
            if (shop, user, item.item_code) not in seen
        ]
        assert [score for _, score in ranking] == pytest.approx(
            sorted(scores, reverse=True)[:4]
        )


def test_holdout_period_does_not_leak_into_scores_or_probabilities(spark, sample_dir):
    activity_df = read_table(spark, sample_dir, "activity_history")
    is_holdout = F.col("transaction_date") > LAST_TRAINING_DAY
    overrides = {"log_type": "purchase", "item_code": "10001", "intg_cat1": "Changed"}
    modified_df = activity_df.withColumns(
        {
            name: F.when(is_holdout, value).otherwise(F.col(name))
            for name, value in overrides.items()
        }
    )
    assert_same_rows(recommend_unseen(modified_df), recommend_unseen(activity_df))
    assert_same_rows(
        predict_purchase_propensity(modified_df).drop("bought"),
        predict_purchase_propensity(activity_df).drop("bought"),
    )


def test_buyers_have_higher_propensity_than_non_buyers(spark, data_dir):
    result = queries.purchase_propensity(spark, data_dir)
    assert_matches_sql(
        result.drop("probability"), load_sql_definition("held_out_buyers"), data_dir
    )
    rows = result.collect()
    assert all(0 <= row.probability <= 1 for row in rows)
    positives, negatives = (
        [row.probability for row in rows if row.bought == bought]
        for bought in (True, False)
    )
    if min(len(positives), len(negatives)) >= 20:
        assert np.mean([pos > neg for pos, neg in product(positives, negatives)]) > 0.7


def test_propensity_model_trains_on_25_days_of_history(spark):
    # The more active users never buy, so a fixed activity-based heuristic would not rank them lower.
    rows = [
        make_event("buyer", "purchase", "a", f"2019-02-{day:02} 10:00:00")
        for day in (2, 5, 8, 11, 25)
    ]
    rows += [
        make_event(user, "view", "a", f"2019-02-{day:02} 10:00:00")
        for day in range(1, 12)
        for user in ("bo", "cy")
    ]
    result = predict_purchase_propensity(table(spark, "activity_history", rows))
    probabilities = dict(result.select("user_id", "probability").collect())
    assert probabilities["bo"] == probabilities["cy"] < 0.5 < probabilities["buyer"]


def test_history_without_buyers_returns_constant_probability_and_warns(spark, caplog):
    rows = [
        make_event("busy", "view", "a", f"2019-02-0{day} 10:00:00") for day in (1, 2, 3)
    ]
    rows += [
        make_event("idle", "view", "a", "2019-02-01 10:00:00"),
        make_event("new", "view", "a", "2019-02-17 10:00:00"),
    ]
    result = predict_purchase_propensity(table(spark, "activity_history", rows))
    assert_same_rows(
        result.select("user_id", "probability"), [("busy", 0.25), ("idle", 0.25)]
    )
    assert "nothing to learn from" in caplog.text


def compute_squared_error(rows):
    """Return the within-cluster sum of squares.

    Asserts that at least 99% of users are assigned to their nearest centroid.
    """
    points = np.log1p([row[2:6] for row in rows])
    segments = np.array([row.segment for row in rows])
    centroids = np.array(
        [
            points[segments == segment].mean(axis=0)
            for segment in range(segments.max() + 1)
        ]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == segments) >= 0.99
    return distances[np.arange(len(rows)), segments].sum()


def test_segmentation_cost_is_comparable_to_spark_ml_kmeans(spark, data_dir):
    result = queries.user_segments(spark, data_dir)
    assert_matches_sql(
        result.drop("segment"), load_sql_definition("user_action_counts"), data_dir
    )
    assert result.dtypes[-1] == ("segment", "int")
    rows = result.collect()
    if rows:
        assert {row.segment for row in rows} == set(range(5))
        features_df = result.select(
            array_to_vector(F.array(*map(F.log1p, result.columns[2:6]))).alias(
                "features"
            )
        )
        baseline_cost = min(
            KMeans(k=5, seed=seed).fit(features_df).summary.trainingCost
            for seed in range(2)
        )
        assert compute_squared_error(rows) <= 1.05 * baseline_cost


@pytest.mark.parametrize(
    ("views", "segments"),
    [([1, 1, 9], [0, 0, 1]), ([20, 21, 22, 23, 24, 24], [0, 1, 2, 3, 4, 4])],
)
def test_at_most_k_distinct_points_get_separate_segments(spark, views, segments):
    rows = [
        make_event(f"user{i}", "view", "a", f"2019-02-01 10:00:{second:02d}")
        for i, count in enumerate(views)
        for second in range(count)
    ]
    result = segment_users(table(spark, "activity_history", rows))
    assert_same_rows(
        result.select("views", "segment"), zip(views, segments, strict=True)
    )


def test_neighbours_are_eligible_and_match_category_above_chance(spark, data_dir):
    items_by_shop = defaultdict(dict)
    for shop, code, category in run_sql(
        load_sql_definition("well_known_items"), data_dir
    )[1]:
        items_by_shop[shop][code] = category
    # Drop the name and category columns so that the model cannot use them.
    rankings = get_validated_rankings(
        find_similar_items(
            read_table(spark, data_dir, "activity_history").select(*EVENT_COLUMNS)
        )
    )

    matches = chance_matches = 0
    for shop, items in items_by_shop.items():
        for code, category in items.items():
            candidates, neighbours = items.keys() - {code}, {
                other for other, _ in rankings.pop((shop, code), [])
            }
            assert neighbours <= candidates
            assert len(neighbours) == min(5, len(candidates))
            same_category = {
                other
                for other in candidates
                if category is not None and items[other] == category
            }
            matches += len(neighbours & same_category)
            chance_matches += (
                len(neighbours) * len(same_category) / max(len(candidates), 1)
            )
    assert not rankings
    assert sum(map(len, items_by_shop.values())) < 200 or matches > 2 * chance_matches


def test_neighbour_search_recall_is_at_least_90_percent(spark, monkeypatch):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(40, DIMENSIONS)).repeat(25, axis=0) + 0.4 * rng.normal(
        size=(1000, DIMENSIONS)
    )
    points = (
        1_000_000 * points / np.linalg.norm(points, axis=1, keepdims=True)
    ).astype(int)
    rows = [("1", str(code), 3, point) for code, point in enumerate(points.tolist())]
    embeddings_df = frame(
        spark,
        "shopping_id string, item_code string, links long, direction array<long>",
        rows,
    )
    monkeypatch.setattr("shoptrail.models.neighbours.item_directions", lambda df: df)
    actual = {
        (int(row.item_code), int(row.other_code))
        for row in find_similar_items(embeddings_df).collect()
    }
    expected = {
        (code, other)
        for code, row in enumerate(np.argsort(-points @ points.T))
        for other in row[1:6]
    }
    assert len(actual & expected) >= 0.9 * len(expected)


def test_neighbours_match_brute_force_for_any_shop_size(spark, monkeypatch):
    rng = np.random.default_rng(1)
    points_by_shop = {
        str(size): rng.normal(size=(size, DIMENSIONS)) for size in (1, 2, 6, 20_000)
    }
    points_by_shop["copies"] = rng.normal(size=(3, DIMENSIONS)).repeat(200, axis=0)
    points_by_shop["near copies"] = points_by_shop["copies"] + 0.005 * rng.normal(
        size=(600, DIMENSIONS)
    )
    rows, expected = [], set()
    for shop, points in points_by_shop.items():
        points = np.trunc(
            1_000_000 * points / np.linalg.norm(points, axis=1, keepdims=True)
        )
        for code, point in enumerate(points):
            rows.append((shop, f"{code:05}", 3, point.astype(int).tolist()))
            dot_products = (points @ point).astype(int)
            scores = np.sign(dot_products) * ((abs(dot_products) + 10**8 // 2) // 10**8)
            candidates = np.flatnonzero(scores >= np.sort(scores)[-6:][0])
            nearest = sorted(
                set(candidates.tolist()) - {code},
                key=lambda other: (-scores[other], other),
            )[:5]
            for rank, other in enumerate(nearest, 1):
                expected.add(
                    (
                        shop,
                        f"{code:05}",
                        rank,
                        f"{other:05}",
                        int(scores[other]) / 10_000,
                    )
                )
    embeddings_df = frame(
        spark,
        "shopping_id string, item_code string, links long, direction array<long>",
        rows,
    )
    monkeypatch.setattr("shoptrail.models.neighbours.item_directions", lambda df: df)
    actual = [tuple(row) for row in find_similar_items(embeddings_df).collect()]
    num_correct = len(expected.intersection(actual))
    num_actual = len(actual)
    num_expected = len(expected)
    assert num_correct == num_actual == num_expected


def test_neighbours_are_independent_of_tile_size(spark, monkeypatch):
    # Produce few distinct dot products, many of them negative or halfway between two rounded similarities.
    points = np.zeros((60, DIMENSIONS), int)
    points[:, :3] = np.random.default_rng(2).integers(-2, 3, size=(60, 3)) * 5_000
    rows = [("1", f"{code:02}", 3, point) for code, point in enumerate(points.tolist())]
    embeddings_df = frame(
        spark,
        "shopping_id string, item_code string, links long, direction array<long>",
        rows,
    )
    dot_products = points @ points.T
    scores = (
        np.sign(dot_products) * ((abs(dot_products) + 10**8 // 2) // 10**8)
    ).tolist()
    expected = [
        ("1", f"{code:02}", rank, f"{other:02}", row[other] / 10_000)
        for code, row in enumerate(scores)
        for rank, other in enumerate(
            sorted(set(range(60)) - {code}, key=lambda other: (-row[other], other))[
                :50
            ],
            1,
        )
    ]
    monkeypatch.setattr("shoptrail.models.neighbours.item_directions", lambda df: df)
    monkeypatch.setattr("shoptrail.models.neighbours._CANDIDATES", 3)
    for tile_size in (3, 60):
        monkeypatch.setattr("shoptrail.models.neighbours._TILE_ITEMS", tile_size)
        assert_same_rows(find_similar_items(embeddings_df, count=50), expected)


def test_neighbour_search_shuffles_few_rows_per_item(spark, monkeypatch):
    embedding_expr = f"transform(sequence(1, {DIMENSIONS}), axis -> xxhash64(axis, id) % 100000) AS direction"
    embeddings_df = spark.range(2_000).selectExpr(
        "'1' AS shopping_id", "string(id) AS item_code", "3 AS links", embedding_expr
    )
    monkeypatch.setattr("shoptrail.models.neighbours.item_directions", lambda df: df)
    with stages_run(spark) as stages:
        assert len(find_similar_items(embeddings_df).collect()) == 5 * 2_000
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 10 * 2_000


def test_items_always_bought_together_have_similarity_one(spark):
    baskets = {"one": "abc", "other": "def"}
    rows = [
        make_event(user, "purchase", f"{i:02}-{basket}", "2019-02-01 10:00:00")
        for basket, users in baskets.items()
        for user, i in product(users, range(20))
    ]
    result = find_similar_items(
        table(spark, "activity_history", rows), count=19
    ).collect()
    assert len(result) == 40 * 19
    assert all(
        row.similarity == 1 and row.item_code[2:] == row.other_code[2:]
        for row in result
    )


def test_embeddings_are_invariant_to_renaming_item_codes(spark, sample_dir):
    activity_df = read_table(spark, sample_dir, "activity_history")
    renamed_df = item_directions(
        activity_df.withColumn("item_code", F.reverse("item_code"))
    )
    assert_same_rows(
        renamed_df.withColumn("item_code", F.reverse("item_code")),
        item_directions(activity_df),
    )


def test_category_prediction_uses_words_from_all_rows_of_an_item(spark):
    names_by_label = {"Home": ["mug"] * 20, "Pets": ["leash"] * 15}
    labelled_rows = [
        make_category_row("1", f"{name}{i}", item_name=name, intg_cat1=label)
        for label in names_by_label
        for i, name in enumerate(names_by_label[label])
    ]
    unlabelled_rows = [
        make_category_row("2", "new", item_name=name) for name in ("zzz", "leash")
    ]
    result = predict_top_categories(
        table(spark, "item_categories", labelled_rows + unlabelled_rows)
    )
    assert result.filter("item_code = 'new'").first().predicted_cat1 == "Pets"


def test_category_model_beats_majority_class_baseline(spark, data_dir):
    result = queries.predict_integrated_category(spark, data_dir)
    assert_matches_sql(
        result.drop("item_role", "predicted_cat1"),
        load_sql_definition("known_top_categories"),
        data_dir,
    )
    rows = result.collect()
    label_counts = Counter(row.known_cat1 for row in rows if row.item_role == "train")
    test_rows = [row for row in rows if row.item_role == "test"]
    assert all(
        (row.item_role == "unlabelled") == (row.known_cat1 is None) for row in rows
    )
    assert all(row.predicted_cat1 in label_counts for row in rows)
    if label_counts.total() + len(test_rows) >= 500:
        assert 0.15 <= len(test_rows) / (label_counts.total() + len(test_rows)) <= 0.25
        errors = sum(row.predicted_cat1 != row.known_cat1 for row in test_rows)
        assert (
            errors
            <= sum(
                row.known_cat1 != label_counts.most_common(1)[0][0] for row in test_rows
            )
            / 2
        )


def test_holdout_labels_do_not_leak_into_training(spark, sample_dir):
    categories_df = read_table(spark, sample_dir, "item_categories")
    result = predict_top_categories(categories_df)
    relabelled_df = categories_df.join(
        result.select(*ITEM_KEY, "item_role"), list(ITEM_KEY)
    ).withColumn("intg_cat1", F.expr("if(item_role = 'test', 'Changed', intg_cat1)"))
    assert_same_rows(
        predict_top_categories(relabelled_df).drop("known_cat1"),
        result.drop("known_cat1"),
    )


def test_prediction_is_null_without_labels(spark):
    result = predict_top_categories(
        table(spark, "item_categories", [make_category_row("1", "a", item_name="mug")])
    )
    assert_same_rows(result, [("1", "a", None, "unlabelled", None)])
