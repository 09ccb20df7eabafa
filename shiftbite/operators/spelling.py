"""Fuzzy string matching by exact edit distance, without an all-pairs comparison.

Each string is expanded into blocking keys such that any two similar strings share at least one.
Each key is reduced to its best candidate before joining, so hot keys cost no more than others.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    least,
    left,
    levenshtein,
    lit,
    overlay,
    sequence,
    struct,
    substr,
    when,
    xxhash64,
)

from shiftbite.operators.joins import lookup_join
from shiftbite.operators.schema import union_all
from shiftbite.operators.sequences import with_row_number
from shiftbite.operators.sizes import estimate_task_count
from shiftbite.scratch import stage_as_parquet

# Strings up to this length get per-character keys. Longer ones first have segments removed.
_SHORT_TEXT_LENGTH = 64
# Maximum number of targets sharing a segment for which strings are compared directly.
_SMALL_GROUP_SIZE = 8


def find_one_edit_links(texts: DataFrame) -> DataFrame:
    """Return edges (``source``, ``target``) that connect all ``text`` values one edit apart.

    Strings with the same prefix and suffix around a gap of at most one character are all one edit
    apart, so linking each to the smallest gives the same connected components as linking all pairs.
    """
    text, length = col("text"), F.length("text")
    gaps = (
        texts.filter(length <= _SHORT_TEXT_LENGTH)
        .repartition(estimate_task_count(texts, growth=_SHORT_TEXT_LENGTH), "text")
        .withColumn("before", explode(sequence(lit(0), length)))
        .withColumn(
            "resume", explode(sequence("before", least(col("before") + 1, length)))
        )
    )
    prefix_suffix_window = Window.partitionBy(
        left(text, "before"), substr(text, col("resume") + 1)
    )
    short_links = gaps.select(
        text.alias("source"), F.min(text).over(prefix_suffix_window).alias("target")
    )
    long_targets = texts.filter(length > _SHORT_TEXT_LENGTH).select(
        text.alias("rank"), text.alias("target")
    )
    long_candidates = candidates(
        texts.filter(length >= _SHORT_TEXT_LENGTH), long_targets, 1
    )
    links = short_links.union(
        long_candidates.filter(levenshtein("text", "rank", 1) == 1)
    )
    return links.filter(col("source") != col("target")).distinct()


def find_nearest_targets(
    texts: DataFrame, targets: DataFrame, max_distance: int
) -> DataFrame:
    """Return the ``name`` and ``distance`` of each text's nearest target within ``max_distance``.

    ``texts`` has distinct ``text`` values and ``targets`` has ``name`` and ``target``. Ties go to
    the smallest name. The distance threshold increases one edit at a time, because a wider search
    is far more expensive and most strings match at a small distance.
    """
    targets = stage_as_parquet(with_row_number(targets, [], ["name"], "rank"))
    matches = []
    for reach in range(min(1, max_distance), max_distance + 1):
        nearest = (
            lookup_join(
                candidates(texts, targets, reach), targets, ["rank"], how="inner"
            )
            .withColumn("distance", levenshtein("text", "target", reach))
            .filter(col("distance") >= 0)
            .groupBy("text")
            .agg(F.min(struct("distance", "name")).alias("closest"))
        )
        matches.append(stage_as_parquet(nearest.select("text", "closest.*")))
        texts = texts.join(matches[-1], "text", "left_anti")
    return union_all(matches)


def candidates(texts: DataFrame, targets: DataFrame, reach: int) -> DataFrame:
    """Return a bounded set of candidate target ``rank`` values for each ``text``.

    The candidates include the best match within ``reach`` edits. Similar long strings share a
    segment, and removing it preserves their distance. Where many targets share a segment, they form
    a block (``scope``) in which the search repeats on the ``rest`` until that is short enough.
    """
    root_scope = lit(0).cast("long").alias("scope")
    query_df = texts.select("text", root_scope, col("text").alias("rest"))
    target_df = targets.select("rank", root_scope, col("target").alias("rest"))
    candidate_dfs = []
    while True:
        candidate_dfs.append(_match_by_symmetric_delete(query_df, target_df, reach))
        target_df = stage_as_parquet(_split_on_segments(target_df, reach, slack=0))
        if target_df.isEmpty():
            return union_all(candidate_dfs).distinct()
        query_df = stage_as_parquet(_split_on_segments(query_df, reach, slack=reach))
        hot_scopes = stage_as_parquet(
            target_df.groupBy("scope").count().filter(col("count") > _SMALL_GROUP_SIZE)
        )
        small_scope_targets = stage_as_parquet(
            target_df.join(hot_scopes, "scope", "left_anti")
        )
        candidate_dfs.append(
            query_df.join(small_scope_targets, "scope").select("text", "rank")
        )
        query_df, target_df = (
            stage_as_parquet(df.join(hot_scopes, "scope", "left_semi"))
            for df in (query_df, target_df)
        )


def _match_by_symmetric_delete(
    query_df: DataFrame, target_df: DataFrame, reach: int
) -> DataFrame:
    """Pair texts and targets whose short ``rest`` values match after up to ``reach`` deletions each.

    Targets that yield the same variant by deleting the same positions align equally well with any
    text that joins on that variant, so only the top-ranked one can be the best match.
    """
    target_df = (
        _generate_deletion_variants(
            target_df.filter(F.length("rest") <= _SHORT_TEXT_LENGTH), reach
        )
        .groupBy("remainder", "places")
        .agg(F.min("rank").alias("rank"))
    )
    query_df = _generate_deletion_variants(
        query_df.filter(F.length("rest") <= _SHORT_TEXT_LENGTH + reach), reach
    )
    # Force a sort-merge join: the optimizer greatly underestimates both sides and might broadcast one.
    return query_df.join(target_df.hint("merge"), "remainder").select("text", "rank")


def _generate_deletion_variants(df: DataFrame, max_deletions: int) -> DataFrame:
    """Explode each row into hashed variants with up to ``max_deletions`` characters deleted."""
    num_partitions = estimate_task_count(
        df, growth=math.comb(_SHORT_TEXT_LENGTH // 2, max_deletions)
    )
    df = df.repartition(num_partitions, "rest").withColumns(
        {"remainder": col("rest"), "place": lit(1), "places": lit(0).cast("long")}
    )
    for _ in range(max_deletions):
        # Positions are non-decreasing, and the position past the end means no further deletion.
        next_position = explode(sequence("place", F.length("remainder") + 1))
        deleted_position = when(
            col("place") <= F.length("remainder"), col("place")
        ).otherwise(0)
        df = df.withColumn("place", next_position).withColumns(
            {
                "remainder": overlay("remainder", lit(""), "place", 1),
                "places": col("places") * (2 * _SHORT_TEXT_LENGTH) + deleted_position,
            }
        )
    return df.withColumn("remainder", xxhash64("scope", "remainder"))


def _split_on_segments(df: DataFrame, reach: int, slack: int) -> DataFrame:
    """Explode each long ``rest`` by segment, removing the segment and hashing it into ``scope``.

    By the pigeonhole principle, ``reach`` edits leave one of a target's ``reach + 1`` segments
    intact, and cannot move it far. A text therefore tries every target length and segment offset
    within ``slack``.
    """
    offsets = explode(sequence(lit(-slack), lit(slack)))
    target_length = F.length("rest") + col("growth")
    segment_length = floor(target_length / (reach + 1)).cast("int")
    segment_start = col("piece_no") * segment_length + col("shift") + 1
    return (
        df.filter(F.length("rest") > _SHORT_TEXT_LENGTH - slack)
        .withColumn("growth", offsets)
        .withColumn("shift", offsets)
        .withColumn("piece_no", explode(sequence(lit(0), lit(reach))))
        .filter((target_length > _SHORT_TEXT_LENGTH) & (segment_start > 0))
        .withColumns(
            {
                "scope": xxhash64(
                    "scope",
                    target_length,
                    "piece_no",
                    substr("rest", segment_start, segment_length),
                ),
                "rest": overlay("rest", lit(""), segment_start, segment_length),
            }
        )
        .select(df.columns)
        .distinct()
    )
