"""Model training jobs. Prediction jobs also write evaluation metrics for the holdout set."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shiftbite.models import (
    bootstrap,
    cuisine,
    dishes,
    fixed_effects,
    predictions,
    recommendations,
    segments,
    similar_menus,
)
from shiftbite.models.predictions import HOLDOUT_START
from shiftbite.operators import cleaning, menus, restaurants
from shiftbite.operators.schema import ORDER_KEY, PERSON_KEY
from shiftbite.parallel import run_concurrently
from shiftbite.plans.inputs import read_enriched, read_items, read_orders, read_profile
from shiftbite.plans.work import person_day_context
from shiftbite.scratch import stage_as_parquet
from shiftbite.sources import raw
from shiftbite.sources.tables import Warehouse


def adjusted_shift_effects(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the effect of shift type on order value with person and restaurant fixed effects."""
    orders = read_enriched(spark, input_dir).dropna(subset=["shift_type", "total_paid"])
    return fixed_effects.adjusted_means(
        orders, "total_paid", "shift_type", [*PERSON_KEY, "restaurant"]
    )


def cashflow_median_intervals(
    spark: SparkSession, input_dir: str, resamples: int = 300
) -> DataFrame:
    """Bootstrap confidence intervals for the payday and rent deadline effects on median spend."""
    return bootstrap.bootstrap_median_differences(
        read_orders(spark, input_dir), resamples
    )


def similar_restaurants(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find each restaurant's five nearest neighbors by menu similarity."""
    return similar_menus.find_similar_menus(
        menus.compute_tf_idf(read_items(spark, input_dir))
    )


def dish_meaning_match(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match item names that refer to the same dish, and infer food signals that keywords miss.

    Writes ``dish_meanings`` and ``dish_meanings_quality``.
    """
    warehouse = Warehouse(spark, output_dir)
    items = read_items(spark, input_dir)
    terms = raw.FOOD_TERMS.read(spark, input_dir)
    matched_df = warehouse.replace("dish_meanings", dishes.match_dishes(items, terms))
    warehouse.replace(
        "dish_meanings_quality", dishes.likely_label_precision(matched_df)
    )
    return matched_df


def cuisine_classifier(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify each restaurant's cuisine from its menu, to impute the many missing categories.

    Writes ``restaurant_cuisines`` and ``restaurant_cuisines_quality``.
    """
    warehouse = Warehouse(spark, output_dir)
    directory = restaurants.build_directory(read_orders(spark, input_dir))
    classified_df = warehouse.replace(
        "restaurant_cuisines",
        cuisine.classify_cuisines(read_items(spark, input_dir), directory),
    )
    warehouse.replace("restaurant_cuisines_quality", cuisine.accuracy(classified_df))
    return classified_df


def taste_segments(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster people into five segments by the food signals of their orders.

    Writes ``taste_segments`` and ``taste_segment_centres``.
    """
    warehouse = Warehouse(spark, output_dir)
    features = segments.build_taste_features(
        read_orders(spark, input_dir), read_profile(spark, input_dir)
    )
    segmented_df = warehouse.replace("taste_segments", segments.with_segments(features))
    warehouse.replace("taste_segment_centres", segments.segment_centres(segmented_df))
    return segmented_df


def order_propensity_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    holdout_start: date = HOLDOUT_START,
) -> DataFrame:
    """Predict whether a person orders on a rostered day from roster, calendar and order history.

    Writes ``order_propensities`` for the holdout days, and ``order_propensities_quality``.
    """
    scored_df = predictions.predict_order_propensities(
        person_day_context(spark, input_dir), holdout_start
    )
    return _publish_with_metrics(
        Warehouse(spark, output_dir),
        "order_propensities",
        scored_df.filter("held_out").select(
            *PERSON_KEY, "shift_date", "day_type", "did_order", "probability"
        ),
        lambda: predictions.evaluate_propensity(scored_df),
    )


def order_value_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    holdout_start: date = HOLDOUT_START,
) -> DataFrame:
    """Predict an order's total from person, restaurant, menu, shift and cash-flow features.

    Writes ``order_values`` for the holdout orders, and ``order_values_quality``.
    """
    enriched = read_enriched(spark, input_dir)
    profile = read_profile(spark, input_dir)
    scored_df = predictions.predict_order_values(enriched, profile, holdout_start)
    return _publish_with_metrics(
        Warehouse(spark, output_dir),
        "order_values",
        scored_df.filter("held_out").select(
            *ORDER_KEY, *PERSON_KEY, "total_paid", "predicted_paid"
        ),
        lambda: predictions.evaluate_mae(scored_df, "total_paid", "predicted_paid"),
    )


def delivery_time_imputation(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute delivery minutes for orders where the value is missing, invalid or an outlier.

    Writes ``delivery_estimates`` and ``delivery_estimates_quality``.
    """
    scored_df = predictions.predict_delivery_times(
        cleaning.flag_outliers(read_orders(spark, input_dir))
    )
    return _publish_with_metrics(
        Warehouse(spark, output_dir),
        "delivery_estimates",
        scored_df.select(*ORDER_KEY, "split", "delivery_minutes", "estimated_minutes"),
        lambda: predictions.evaluate_mae(
            scored_df, "delivery_minutes", "estimated_minutes"
        ),
    )


def restaurant_recommendations(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    holdout_start: date = HOLDOUT_START,
) -> DataFrame:
    """Recommend five untried restaurants per person, limited to restaurants with a menu.

    Writes ``recommendations`` and ``recommendations_quality``.
    """
    orders = read_orders(spark, input_dir)
    profile = read_profile(spark, input_dir)
    history = stage_as_parquet(
        recommendations.build_visit_history(orders, profile, holdout_start)
    )
    recommendations_df = recommendations.recommend(history)
    return _publish_with_metrics(
        Warehouse(spark, output_dir),
        "recommendations",
        recommendations_df,
        lambda: recommendations.hit_rate(recommendations_df, history),
    )


def _publish_with_metrics(
    warehouse: Warehouse,
    name: str,
    result: DataFrame,
    compute_metrics: Callable[[], DataFrame],
) -> DataFrame:
    stored_df, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(name, result),
        lambda: warehouse.replace(f"{name}_quality", compute_metrics()),
    )
    return stored_df
