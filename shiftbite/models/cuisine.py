"""Classify a restaurant's cuisine from its menu terms using multinomial naive Bayes.

The model is stored as a DataFrame of terms and categories, so neither the vocabulary nor the set
of free-text categories has to fit on one machine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    length,
    log,
    log1p,
    struct,
    when,
)

from shiftbite.operators.joins import lookup_join
from shiftbite.operators.menus import count_terms
from shiftbite.scratch import stage_as_parquet

# Restaurants whose name length is divisible by this value are held out for testing.
TEST_EVERY = 4

_SMOOTHING = 0.5


def classify_cuisines(items: DataFrame, directory: DataFrame) -> DataFrame:
    """Return each menu's restaurant with its ``category``, ``split`` and ``predicted_category``.

    Only categories that share a term with the menu are scored. If there are none, the prediction
    falls back to the most common training category.
    """
    split = (
        when(col("category").isNull(), "unlabelled")
        .when(length("restaurant") % TEST_EVERY == 0, "test")
        .otherwise("train")
    )
    restaurant_names = items.select("restaurant").distinct().dropna()
    restaurants = stage_as_parquet(
        restaurant_names.join(directory, "restaurant", "left").select(
            "restaurant", "category", split.alias("split")
        )
    )
    train_df = restaurants.filter(col("split") == "train").drop("split")
    # Log-scale the term counts so that one long description does not outweigh the dish names.
    menu_terms = stage_as_parquet(
        count_terms(items).select(
            "restaurant", "term", log1p("term_count").alias("uses")
        )
    )

    category_terms = stage_as_parquet(
        lookup_join(
            menu_terms, train_df, ["restaurant"], spread_by=["term"], how="inner"
        )
        .groupBy("category", "term")
        .agg(F.sum("uses").alias("seen"))
    )
    smoothing_mass = _SMOOTHING * category_terms.agg(count_distinct("term")).scalar()
    category_stats = stage_as_parquet(
        category_terms.groupBy("category")
        .agg(F.sum("seen").alias("mass"))
        .join(train_df.groupBy("category").count(), "category")
        .select(
            "category",
            log("count").alias("log_prior"),
            log(_SMOOTHING / (col("mass") + smoothing_mass)).alias("log_unseen"),
        )
    )

    # Score every term as unseen, then add a correction for terms observed in the category.
    corrections = (
        lookup_join(
            menu_terms, category_terms, ["term"], spread_by=["restaurant"], how="inner"
        )
        .groupBy("restaurant", "category")
        .agg(F.sum(col("uses") * log1p(col("seen") / _SMOOTHING)).alias("correction"))
    )
    vocabulary = category_terms.select("term").distinct()
    menu_lengths = (
        lookup_join(
            menu_terms, vocabulary, ["term"], spread_by=["restaurant"], how="inner"
        )
        .groupBy("restaurant")
        .agg(F.sum("uses").alias("length"))
    )
    log_posterior = (
        col("log_prior") + col("length") * col("log_unseen") + col("correction")
    )
    predictions = (
        lookup_join(
            corrections.join(menu_lengths, "restaurant"),
            category_stats,
            ["category"],
            ["restaurant"],
        )
        .groupBy("restaurant")
        .agg(_best_category(log_posterior).alias("predicted_category"))
    )
    predicted_category = coalesce(
        "predicted_category", _most_common_category(restaurants)
    )
    return restaurants.join(predictions, "restaurant", "left").withColumn(
        "predicted_category", predicted_category
    )


def accuracy(predictions: DataFrame) -> DataFrame:
    """Compute the test accuracy of the classifier and of a majority-class baseline."""
    test_df = predictions.filter(col("split") == "test").withColumn(
        "commonest", _most_common_category(predictions)
    )
    return test_df.selectExpr(
        "count(*) AS test_restaurants",
        "avg(int(category = predicted_category)) AS accuracy",
        "avg(int(category = commonest)) AS baseline_accuracy",
    )


def _most_common_category(restaurants: DataFrame) -> Column:
    category_counts = (
        restaurants.filter(col("split") == "train").groupBy("category").count()
    )
    return category_counts.agg(_best_category(col("count"))).scalar()


def _best_category(score: Column) -> Column:
    """Return the top-scoring category, rounding off floating-point noise. Ties break by name."""
    return F.min(struct(-F.round(score, 6), "category"))["category"]
