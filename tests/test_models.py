"""Tests that validate models against reference solutions and held-out data."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from shiftbite.models import bootstrap, dishes, fixed_effects, similar_menus
from shiftbite.plans import food, models
from shiftbite.plans.inputs import read_items
from shiftbite.sources import raw
from shiftbite.sources.tables import Warehouse
from tests.comparison import assert_same_rows, get_expected_rows, values
from tests.inputs import item, order, make_shift_row, write_inputs

HOLDOUT_DATE = "2024-11-01"


@pytest.fixture(scope="module")
def sample_dir(data_dir) -> str:
    return str(data_dir / "sf0.01")


def get_expected_pdf(name: str, input_dir: str) -> pd.DataFrame:
    return get_expected_rows(name, input_dir).to_pandas(date_as_object=False)


def test_fixed_effects_converge_when_identified_by_only_two_orders(spark):
    orders_df = spark.range(40_002).selectExpr(
        "id % 2 AS subject",
        "10d + 20 * (id % 2) AS paid",
        "if((id % 2 = 0) = (id >= 2), 'morning', 'evening') AS shift",
    )
    adjusted_df = fixed_effects.adjusted_means(orders_df, "paid", "shift", ["subject"])
    assert values(adjusted_df, "adjusted_mean") == pytest.approx([20, 20], rel=1e-3)


def test_median_intervals_match_reference_bootstrap(spark, sample_dir):
    orders = get_expected_pdf("dated_orders", sample_dir).dropna(subset="total_paid")
    subject_codes, subjects = pd.factorize(orders.subject_id)
    paid = orders.total_paid.to_numpy()
    rng = np.random.default_rng(0)
    intervals = {
        row.effect: row
        for row in models.cashflow_median_intervals(spark, sample_dir).collect()
    }

    for effect, flag in {
        "payday": orders.is_payday,
        "near_rent": orders.is_near_rent_due,
    }.items():
        is_flagged, median_diffs = flag.to_numpy() == 1, []
        for _ in range(2000):
            weights = np.bincount(
                rng.integers(len(subjects), size=len(subjects)), minlength=len(subjects)
            )[subject_codes]
            median_diffs.append(
                np.subtract(
                    *(
                        np.median(paid[mask].repeat(weights[mask]))
                        for mask in (is_flagged, ~is_flagged)
                    )
                )
            )
        low, high = np.quantile(median_diffs, [0.025, 0.975])
        row = intervals[effect]
        assert (row.median_in, row.median_out) == pytest.approx(
            (np.median(paid[is_flagged]), np.median(paid[~is_flagged]))
        )
        assert (row.gap_low, row.gap_high) == pytest.approx(
            (low, high), abs=(high - low) / 4
        )


def test_binning_tail_amounts_does_not_change_intervals(
    spark, awkward_dir, monkeypatch
):
    def compute_intervals(margin: float):
        monkeypatch.setattr(bootstrap, "_likely_margin", lambda amounts: margin)
        return models.cashflow_median_intervals(spark, awkward_dir).toArrow()

    assert_same_rows(compute_intervals(0.1), compute_intervals(0.5))


def test_effect_without_orders_still_has_a_row(spark, tmp_path):
    intervals_df = models.cashflow_median_intervals(
        spark, write_inputs(tmp_path, otter=[order("1/3/2024 9:00")])
    )
    assert values(intervals_df, *intervals_df.columns) == [
        ("near_rent", None, 10.0, None, None),
        ("payday", 10.0, None, None, None),
    ]


@pytest.mark.parametrize(
    ("sample", "block_size", "share_of_best"),
    [
        ("sf0.01", 32, 0.9),
        ("sf0.01", 1024, 0.999),
        ("sf0.01", 1, 0.0),
        ("sf0.1", 16, 0.9),
    ],
)
def test_similar_menus_have_exact_scores_and_near_optimal_neighbors(
    spark, data_dir, sample, block_size, share_of_best
):
    input_dir = str(data_dir / sample)
    weights = get_expected_pdf("menu_term_weights", input_dir).pivot(
        index="restaurant", columns="term", values="weight"
    )
    unit_vectors = weights.fillna(0).div(np.sqrt((weights**2).sum(axis=1)), axis=0)
    cosines = unit_vectors @ unit_vectors.T - np.eye(len(unit_vectors))

    term_weights_df = food.menu_term_weights(spark, input_dir)
    actual = similar_menus.find_similar_menus(term_weights_df, block_size=block_size)
    actual = actual.toPandas().sort_values(["restaurant", "place"])
    expected_scores = [
        cosines.at[pair] for pair in zip(actual.restaurant, actual.other_restaurant)
    ]
    assert list(actual.similarity) == pytest.approx(expected_scores)
    assert (
        actual.similarity.sum() > share_of_best * np.sort(cosines, axis=1)[:, -5:].sum()
    )
    assert set(actual.restaurant) == set(cosines.index[cosines.max(axis=1) > 1e-9])
    for _, neighbors in actual.groupby("restaurant"):
        assert list(neighbors.place) == [1, 2, 3, 4, 5][: len(neighbors)]
        assert neighbors.similarity.is_monotonic_decreasing


def test_cuisine_classifier_beats_majority_class_baseline(spark, sample_dir, tmp_path):
    predictions = models.cuisine_classifier(spark, sample_dir, str(tmp_path)).toPandas()
    train = predictions[predictions.split == "train"]
    test = predictions[predictions.split == "test"]
    accuracy = (test.predicted_category == test.category).mean()
    assert set(predictions.restaurant) == set(
        get_expected_pdf("menu_values", sample_dir).restaurant.dropna()
    )
    assert set(predictions.predicted_category) <= set(train.category)
    assert accuracy > (test.category == train.category.mode()[0]).mean() + 0.4
    metrics = Warehouse(spark, tmp_path).read("restaurant_cuisines_quality").first()
    assert metrics.accuracy == pytest.approx(accuracy)


def test_cuisine_classifier_does_not_leak_test_labels(spark, tmp_path):
    cuisine_labels = {"One": "thai", "Two": "thai", "Three": "greek", "Four": "polish"}
    menus = {
        "One": "larb",
        "Two": "larb",
        "Three": "gyros",
        "Four": "gyros",
        "No Words": None,
        None: "x",
    }
    input_dir = write_inputs(
        tmp_path,
        otter=[
            order(None, restaurant_name=name, restaurant_category=cuisine)
            for name, cuisine in cuisine_labels.items()
        ],
        menu=[item(name, dish) for name, dish in menus.items()] * 3,
    )
    assert values(
        models.cuisine_classifier(spark, input_dir),
        "restaurant",
        "split",
        "predicted_category",
    ) == [
        ("Four", "test", "greek"),
        ("No Words", "unlabelled", "thai"),
        ("One", "train", "thai"),
        ("Three", "train", "greek"),
        ("Two", "train", "thai"),
    ]


def test_five_distinct_tastes_give_five_deterministic_segments(
    spark, spark_at_scale, tmp_path
):
    meals = ["soup"] * 60 + ["rice", "udon", "tofu", "tea"]
    input_dir = write_inputs(
        tmp_path,
        otter=[
            order("1/3/2024 9:00", restaurant_name=dish, subject_id=n)
            for n, dish in enumerate(meals)
        ],
        menu=[item(dish, dish) for dish in meals],
    )
    first_run, second_run = (
        values(models.taste_segments(session, input_dir), "segment", by="subject_id")
        for session in (spark, spark_at_scale)
    )
    assert first_run == second_run
    assert set(first_run[-5:]) == set(range(5))


def test_order_value_model_beats_median_baseline(spark, sample_dir, tmp_path):
    paid_orders = get_expected_pdf("dated_orders", sample_dir).query("total_paid > 0")
    predictions = models.order_value_model(spark, sample_dir, str(tmp_path)).toPandas()
    baseline_mae = (
        (
            predictions.total_paid
            - paid_orders[paid_orders.ordered_time < HOLDOUT_DATE].total_paid.median()
        )
        .abs()
        .mean()
    )
    model_mae = (
        (predictions.total_paid - predictions.predicted_paid).abs().mean(skipna=False)
    )
    assert len(predictions) == (paid_orders.ordered_time >= HOLDOUT_DATE).sum()
    assert model_mae <= 0.85 * baseline_mae
    assert Warehouse(spark, tmp_path).read(
        "order_values_quality"
    ).first() == pytest.approx((len(predictions), model_mae, baseline_mae))


def test_delivery_time_imputation_beats_median_baseline(spark, sample_dir):
    estimates = models.delivery_time_imputation(spark, sample_dir).toPandas()
    train = estimates[estimates.split == "train"]
    test = estimates[estimates.split == "test"]
    baseline_mae = (
        (test.delivery_minutes - train.delivery_minutes.median()).abs().mean()
    )
    assert len(estimates) == len(get_expected_pdf("dated_orders", sample_dir))
    assert estimates.estimated_minutes.between(0, train.delivery_minutes.max()).all()
    assert (
        test.delivery_minutes - test.estimated_minutes
    ).abs().mean() <= 0.85 * baseline_mae


@pytest.mark.parametrize(
    ("job", "column", "key"),
    [
        (models.order_value_model, "predicted_paid", "source_seq"),
        (models.order_propensity_model, "probability", ["subject_id", "shift_date"]),
    ],
)
def test_held_out_orders_do_not_affect_predictions(spark, tmp_path, job, column, key):
    def get_predictions(
        dir_name: str, holdout_amount: float, holdout_count: int
    ) -> list[float]:
        train_orders = [
            order(f"{day}/10/2024 12:00", day, subject_id=day % 2)
            for day in range(1, 20, 3)
        ]
        holdout_orders = [
            order(f"{day}/11/2024 12:00", holdout_amount, subject_id=day)
            for day in range(1, holdout_count + 1)
        ]
        days = [f"{day}/{month}/2024" for month in (10, 11) for day in range(1, 20)]
        roster = [
            make_shift_row(day, "9am", "5pm", "day shift", subject_id=n)
            for day in days
            for n in range(3)
        ]
        input_dir = write_inputs(
            tmp_path / dir_name, otter=train_orders + holdout_orders, roster=roster
        )
        return values(job(spark, input_dir), column, by=key)

    baseline = get_predictions("few", 5, 1)
    perturbed = get_predictions("many", 1e300, 3)
    assert baseline == pytest.approx(perturbed[: len(baseline)], rel=1e-6)
    assert np.isfinite(perturbed).all()


def test_recommendations_are_limited_to_available_candidates(spark, tmp_path):
    interactions = [(1, "A"), (1, "B"), (1, "C"), (2, "B"), (3, "No Menu")]
    input_dir = write_inputs(
        tmp_path,
        otter=[
            order("1/3/2024 9:00", subject_id=subject_id, restaurant_name=name)
            for subject_id, name in interactions
        ],
        forkwing=[order("1/12/2024 9:00", subject_id=2, restaurant_name="Only Later")],
        menu=[item(name, "soup") for name in ("A", "B", "C", "Only Later", None)],
    )
    recommendations_df = models.restaurant_recommendations(spark, input_dir)
    assert values(recommendations_df, "subject_id", "place", "restaurant") == [
        (2, 1, "A"),
        (2, 2, "C"),
    ]


def test_labels_propagate_to_semantically_similar_dishes(spark, tmp_path):
    rng = np.random.default_rng(0)
    cuisines = [
        [
            "chow mein",
            "chow mein",
            "lo mein",
            "congee",
            "wonton",
            "buns",
            "crispy rolls",
            "crispy rolls",
            "summer rolls",
        ],
        ["hot dog", "hot dog", "burger", "sliders", "fries", "nuggets", "chowder"],
        ["hot cocoa", "scone", "muffin", "crumpet", "brownie", "sorbet"],
    ]
    modifiers = ["Smoky", "golden", "little", "double", "tangy", "rustic"]
    menu = [
        item(
            f"Shop {shop}",
            f"{rng.choice(modifiers)} {dish}{rng.choice(['', ', for two', ' 10 inch'])}",
        )
        for shop in range(150)
        for dish in rng.choice(cuisines[shop % 3], size=6)
    ]
    noisy_names = [
        "Salt, Pepper Chow Mein",
        "Large (12 inch) Chow Mein",
        "Chicken 65 Lo Mein",
    ]
    term_labels = {"chow mein": "noodles", "crispy": "fried", "hot dog": "sausage"}
    input_dir = write_inputs(
        tmp_path,
        menu=[*menu, *(item("Shop 0", name) for name in [*noisy_names, "123", None])],
        food_terms=[
            {"term": term, "food_label": label} for term, label in term_labels.items()
        ],
    )
    matches = models.dish_meaning_match(spark, input_dir).toPandas()
    assert set(matches.dish.dropna()) == {
        dish for cuisine in cuisines for dish in cuisine
    }
    assert dict(
        matches[matches.inferred_labels != ""][["dish", "inferred_labels"]].to_numpy()
    ) == {
        "chow mein": "noodles",
        "lo mein": "noodles",
        "hot dog": "sausage",
    }
    assert (
        list(matches[matches.item_name.isin(noisy_names)].inferred_labels)
        == ["noodles"] * 3
    )


def test_label_propagates_from_any_dish_containing_the_term(spark):
    dish_rows = [("chow mein", 9, 0), ("beef chow mein", 1, 1), ("lo mein", 1, 1)]
    dishes_df = spark.createDataFrame(
        dish_rows, "dish string, wordings long, dimension long"
    )
    context_vectors_df = dishes_df.selectExpr(
        "dish AS phrase", "dimension", "1D AS weight"
    )
    terms_df = spark.createDataFrame(
        [("chow mein", "noodles")], "term string, food_label string"
    )
    labeled_df = dishes._with_labels(
        dishes_df.drop("dimension"), context_vectors_df, terms_df
    )
    row = labeled_df.where("dish = 'lo mein'").first()
    assert (row.related_dish, row.passed_on) == ("beef chow mein", ["noodles"])


def test_recovers_term_held_out_of_synonym_list(spark, data_dir):
    input_dir = str(data_dir / "sf0.1")
    terms_df = raw.FOOD_TERMS.read(spark, input_dir).where(
        "lower(term) NOT LIKE 'lo %'"
    )
    matches = dishes.match_dishes(read_items(spark, input_dir), terms_df).toPandas()
    held_out = matches[matches.item_name.str.lower().str.contains("lo mein")]
    assert held_out.inferred_labels.str.contains("noodles").mean() >= 0.9

    labeled = matches.dropna(subset=["listed_labels", "likely_label"]).drop_duplicates(
        "dish"
    )
    is_correct = [row.likely_label in row.listed_labels for row in labeled.itertuples()]
    assert len(labeled) >= 30 and np.mean(is_correct) >= 0.2
