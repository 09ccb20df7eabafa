"""Recommend unvisited restaurants using community-based collaborative filtering."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    explode,
    expr,
    lit,
    row_number,
    sequence,
)

from shiftbite.operators.cleaning import filter_dated
from shiftbite.operators.graphs import detect_communities
from shiftbite.operators.joins import lookup_join
from shiftbite.operators.schema import PERSON_KEY, union_all
from shiftbite.operators.sequences import with_row_number
from shiftbite.scratch import stage_as_parquet


def build_visit_history(
    orders: DataFrame, profile: DataFrame, holdout_start: date
) -> DataFrame:
    """Count training orders and flag holdout orders per subject and profiled restaurant."""
    is_training = col("order_date") < holdout_start
    visits = (
        filter_dated(orders)
        .groupBy(*PERSON_KEY, "restaurant")
        .agg(
            count_if(is_training).alias("orders"),
            F.min("ordered_time").alias("first_time"),
            F.max(~is_training).alias("ordered_later"),
        )
    )
    return lookup_join(
        visits, profile.select("restaurant"), ["restaurant"], PERSON_KEY, "inner"
    )


def recommend(history: DataFrame, top_k: int = 5) -> DataFrame:
    """Return the ``top_k`` unvisited restaurants for each subject with a training order.

    Restaurants are ranked by their number of customers in the subject's community. Global
    popularity breaks ties and backfills short lists. All visits are used, without sampling or a
    pairwise self-join.
    """
    visits = history.filter(col("orders") > 0).select(*PERSON_KEY, "restaurant")
    customer_counts = visits.groupBy("restaurant").count()
    global_ranks = stage_as_parquet(
        with_row_number(
            customer_counts, [], [desc("count"), "restaurant"], "rank"
        ).drop("count")
    )
    visits = stage_as_parquet(
        lookup_join(visits, global_ranks, ["restaurant"], spread_by=PERSON_KEY).drop(
            "restaurant"
        )
    )
    visits = stage_as_parquet(
        lookup_join(
            visits,
            detect_communities(visits, *PERSON_KEY, "rank"),
            PERSON_KEY,
            spread_by=["rank"],
        )
    )

    community_counts = visits.groupBy("community", "rank").count()
    community_ranks = stage_as_parquet(
        with_row_number(
            community_counts, ["community"], [desc("count"), "rank"], "local_rank"
        )
    )
    ranked_visits = lookup_join(
        visits, community_ranks, ["community", "rank"], spread_by=PERSON_KEY
    )
    candidate_ranks = _untried_candidate_ranks(
        ranked_visits, [*PERSON_KEY, "community"], "local_rank", top_k
    )
    community_candidates = lookup_join(
        candidate_ranks, community_ranks, ["community", "local_rank"], how="inner"
    )
    global_candidates = _untried_candidate_ranks(
        visits, PERSON_KEY, "rank", top_k
    ).filter(col("rank") <= global_ranks.count())

    ranking_window = Window.partitionBy(*PERSON_KEY).orderBy(desc("fans"), "rank")
    recommendations = (
        union_all([community_candidates, global_candidates])
        .groupBy(*PERSON_KEY, "rank")
        .agg(F.max("count").alias("fans"))
        .join(visits, [*PERSON_KEY, "rank"], "left_anti")
        .withColumn("place", row_number().over(ranking_window))
        .filter(col("place") <= top_k)
    )
    result = lookup_join(
        stage_as_parquet(recommendations), global_ranks, ["rank"], spread_by=PERSON_KEY
    )
    return result.select(*PERSON_KEY, "place", "restaurant")


def hit_rate(recommendations: DataFrame, history: DataFrame) -> DataFrame:
    """Compute the share of subjects active in both periods who later tried a recommendation."""
    return (
        history.join(recommendations, [*PERSON_KEY, "restaurant"], "left")
        .groupBy(*PERSON_KEY)
        .agg(
            expr("max(orders) > 0 AND max(ordered_later) AS in_both"),
            expr("count(place) > 0 AS hit"),
        )
        .filter("in_both")
        .selectExpr("count(*) AS subjects", "avg(int(hit)) AS hit_share")
    )


def _untried_candidate_ranks(
    visits: DataFrame, keys: Sequence[str], rank_col: str, top_k: int
) -> DataFrame:
    """Generate candidate ranks: the first ``top_k``, plus the ``top_k`` after each visited rank.

    The result is a superset of the ``top_k`` best unvisited ranks.
    """
    start_ranks = visits.select(*keys, rank_col).union(
        visits.select(*keys, lit(0)).distinct()
    )
    return start_ranks.withColumn(
        rank_col, explode(sequence(col(rank_col) + 1, col(rank_col) + top_k))
    )
