"""Restaurant master data: categories, fuzzy name matching and ranking by customer switches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    lower,
    struct,
    when,
)

from shiftbite.functions.cells import normalize_name
from shiftbite.functions.names import UNKNOWN
from shiftbite.operators.behavior import CHRONOLOGICAL, at_named_restaurants
from shiftbite.operators.graphs import Graph, connected_components, page_rank
from shiftbite.operators.joins import lookup_join
from shiftbite.operators.schema import PERSON_KEY, explode_cases
from shiftbite.operators.sequences import with_lag
from shiftbite.operators.spelling import find_nearest_targets, find_one_edit_links
from shiftbite.scratch import stage_as_parquet


def build_directory(orders: DataFrame) -> DataFrame:
    """Return each restaurant's most frequent category and shop type, breaking ties alphabetically.

    A row mentions up to two restaurants: the order's own, and one from the restaurant list pasted
    beside the orders (the ``_1`` columns).
    """
    columns_by_suffix = {
        suffix: {
            "restaurant": col(f"restaurant_name{suffix}"),
            "category": lower(f"restaurant_category{suffix}"),
            "shop_type": lower(f"restaurant_type{suffix}"),
        }
        for suffix in ("", "_1")
    }
    value_counts = (
        orders.select(explode_cases("suffix", columns_by_suffix))
        .dropna(subset="restaurant")
        .unpivot("restaurant", ["category", "shop_type"], "field", "answer")
        .groupBy("restaurant", "field", "answer")
        .agg(count("*").alias("votes"))
    )

    def most_frequent(field: str) -> Column:
        has_value = (col("field") == field) & col("answer").isNotNull()
        return F.min(when(has_value, struct(-col("votes"), "answer", "votes")))

    return value_counts.groupBy("restaurant").agg(
        F.sum(when(col("field") == "category", col("votes"))).alias("mentions"),
        most_frequent("category")["answer"].alias("category"),
        most_frequent("shop_type")["answer"].alias("shop_type"),
        coalesce(most_frequent("category")["votes"], lit(0)).alias("category_votes"),
    )


def count_name_usage(orders: DataFrame, items: DataFrame) -> DataFrame:
    """List each restaurant name in orders or menus with its order count and normalized ``text``."""
    order_names = orders.select(
        col("restaurant_name").alias("restaurant"), lit(False).alias("listed")
    )
    occurrences = order_names.union(items.select("restaurant", lit(True)))
    names = occurrences.groupBy("restaurant").agg(
        count_if(~col("listed")).alias("orders"), F.max("listed").alias("has_menu")
    )
    return names.dropna(subset="restaurant").withColumn(
        "text", normalize_name("restaurant")
    )


def fuzzy_match_menus(
    orders: DataFrame, items: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Match restaurants without a menu to the closest menu name within ``max_distance`` edits."""
    names = stage_as_parquet(count_name_usage(orders, items))
    unmatched = names.filter(~col("has_menu") & (col("restaurant") != UNKNOWN))
    menu_names = names.filter("has_menu").select(
        col("restaurant").alias("name"), col("text").alias("target")
    )
    nearest = find_nearest_targets(
        unmatched.select("text").distinct(), menu_names, max_distance
    )
    return lookup_join(unmatched, nearest, ["text"], spread_by=["restaurant"]).select(
        "restaurant", "orders", col("name").alias("menu_restaurant"), "distance"
    )


def cluster_names(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Cluster names transitively by single edits and standardize each on its most ordered name."""
    names = stage_as_parquet(count_name_usage(orders, items))
    components = connected_components(
        find_one_edit_links(names.select("text").distinct())
    )
    clustered = lookup_join(
        names,
        components.withColumnRenamed("node", "text"),
        ["text"],
        spread_by=["restaurant"],
    ).withColumn("component", coalesce("component", "text"))
    clusters = clustered.groupBy("component").agg(
        F.min(struct(-col("orders"), "restaurant"))["restaurant"].alias(
            "restaurant_name_std"
        ),
        count("*").alias("cluster_size"),
    )
    return lookup_join(
        clustered, stage_as_parquet(clusters), ["component"], spread_by=["restaurant"]
    ).select("restaurant", "orders", "restaurant_name_std", "cluster_size")


def rank_by_switches(orders: DataFrame) -> DataFrame:
    """Run PageRank over the restaurant switches between each person's consecutive orders."""
    visits = at_named_restaurants(orders).select(
        *PERSON_KEY, *CHRONOLOGICAL, col("restaurant").alias("target")
    )
    transitions = stage_as_parquet(
        with_lag(visits, PERSON_KEY, CHRONOLOGICAL, "target", "source")
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )
    switches = transitions.filter(col("source") != col("target"))
    with Graph(transitions.select(col("target").alias("node")), switches) as graph:
        return page_rank(graph).toDF(
            "restaurant", "switches_in", "switches_out", "score"
        )
