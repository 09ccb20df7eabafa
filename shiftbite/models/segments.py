"""Segment subjects by taste, using k-means clustering on the food signals of their orders."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, expr, lit

from shiftbite.operators.cleaning import filter_dated
from shiftbite.operators.joins import lookup_join
from shiftbite.operators.menus import RATIO_COLUMNS
from shiftbite.operators.schema import PERSON_KEY
from shiftbite.parallel import map_concurrently
from shiftbite.scratch import checkpoint_df

_POINTS_PER_TASK = 250_000
# Each k-means iteration lowers the cost, so it converges without an iteration limit.
_UNBOUNDED_ITERATIONS = 2**31 - 1


def build_taste_features(orders: DataFrame, profile: DataFrame) -> DataFrame:
    """Average each subject's food signals over their dated orders at profiled restaurants."""
    visits = filter_dated(orders).groupBy(*PERSON_KEY, "restaurant").count()
    return (
        lookup_join(visits, profile, ["restaurant"], spread_by=PERSON_KEY, how="inner")
        .groupBy(*PERSON_KEY)
        .agg(
            F.sum("count").alias("profiled_orders"),
            *(
                expr(f"sum({ratio} * count) / sum(count) AS {ratio}")
                for ratio in RATIO_COLUMNS
            ),
        )
    )


def with_segments(
    points: DataFrame, num_segments: int = 5, num_runs: int = 4
) -> DataFrame:
    """Assign each point a ``segment`` using the best of ``num_runs`` k-means runs."""
    # Initialization samples by position, so reproducibility requires identical values,
    # partitioning and row order.
    coordinates = array(*(F.round(ratio, 10) for ratio in RATIO_COLUMNS))
    points = checkpoint_df(points)
    num_points, has_variance = points.agg(
        count("*"), F.min(coordinates) != F.max(coordinates)
    ).first()
    if not has_variance:
        return points.withColumn("segment", lit(0))
    features_df = checkpoint_df(
        points.repartition(num_points // _POINTS_PER_TASK + 1, *PERSON_KEY)
        .sortWithinPartitions(*PERSON_KEY)
        .withColumn("features", array_to_vector(coordinates))
    )

    def fit(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=num_segments, seed=seed, initSteps=num_segments, predictionCol="segment"
        )
        return kmeans.setMaxIter(_UNBOUNDED_ITERATIONS).fit(features_df)

    def score_model(model: KMeansModel) -> tuple[int, float]:
        non_empty_clusters = sum(size > 0 for size in model.summary.clusterSizes)
        return non_empty_clusters, -round(model.summary.trainingCost, 6)

    best_model = max(
        map_concurrently(points.sparkSession, fit, range(num_runs)), key=score_model
    )
    return best_model.transform(features_df).drop("features")


def segment_centres(segmented_df: DataFrame) -> DataFrame:
    """Return the size and centroid of each segment."""
    return segmented_df.groupBy("segment").agg(
        count("*").alias("subjects"),
        *(avg(ratio).alias(ratio) for ratio in RATIO_COLUMNS),
    )
