"""Graph algorithms on an edge list with ``source`` and ``target`` columns."""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from shiftbite.operators.joins import lookup_join
from shiftbite.operators.schema import union_all
from shiftbite.operators.sizes import estimate_task_count
from shiftbite.operators.summaries import sum_or_zero
from shiftbite.scratch import checkpoint_df, stage_as_parquet

# Nodes whose out-degree reaches this value have their edges salted across several tasks.
_LINKS_PER_PART = 50_000
_STEPS_PER_CHECKPOINT = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list with its connected ``component``.

    Uses randomized contraction: each iteration rehashes the nodes and merges every node into its
    lowest-hashed neighbour. This shrinks any graph by a constant factor, so even a long chain
    needs few iterations.
    """
    mappings = []
    for iteration in itertools.count():
        edges = checkpoint_df(edges)
        if edges.isEmpty():
            break
        endpoints = array("source", "target")
        neighbours = edges.withColumn("node", explode(endpoints)).withColumn(
            "near", explode(endpoints)
        )
        representative = F.min(struct(xxhash64(lit(iteration), "near"), "near"))["near"]
        mappings.append(
            stage_as_parquet(
                neighbours.groupBy("node").agg(representative.alias("component"))
            )
        )
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "source", mappings[-1]), "target", mappings[-1]
        )
        edges = (
            contracted.filter(col("source") != col("target"))
            .select(
                array_min(endpoints).alias("source"),
                array_max(endpoints).alias("target"),
            )
            .distinct()
        )
    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        labels = stage_as_parquet(_relabel_nodes(mapping, "component", labels))
    return labels


class Graph:
    """A weighted directed graph, prepared once for iterative message passing.

    ``edges`` has one row per ``source`` and ``target``, with a ``weight``. :attr:`nodes` has each
    ``node`` with a numeric ``id``, its ``weight_in`` and ``weight_out``, and ``parts``, the number
    of salt buckets for its outgoing edges. Any other input node columns are summed per node.

    Inside a ``with`` block the edges stay partitioned and cached, so each iteration shuffles only
    node values. If an executor is lost, its edges are reloaded from shared storage.
    """

    def __init__(self, nodes: DataFrame, edges: DataFrame):
        outgoing = edges.select(
            col("source").alias("node"), col("weight").alias("weight_out")
        )
        incoming = edges.select(
            col("target").alias("node"), col("weight").alias("weight_in")
        )
        node_rows = union_all([nodes, incoming, outgoing])
        degrees = node_rows.groupBy("node").agg(
            *(
                sum_or_zero(name).alias(name)
                for name in node_rows.columns
                if name != "node"
            ),
            (floor(count("weight_out") / _LINKS_PER_PART) + 1).alias("parts"),
        )
        self.nodes = stage_as_parquet(
            degrees.withColumn("id", monotonically_increasing_id())
        )

        sources = self.nodes.select(col("node").alias("source"), "id", "parts")
        targets = self.nodes.select(col("node").alias("target"), col("id").alias("to"))
        with_source_ids = lookup_join(edges, sources, ["source"], spread_by=["target"])
        indexed_edges = lookup_join(
            with_source_ids, targets, ["target"], spread_by=["source"]
        )
        self._links = stage_as_parquet(
            indexed_edges.selectExpr(
                "id", "pmod(xxhash64(to), parts) AS part", "to", "weight"
            )
        )

    def __enter__(self) -> Graph:
        num_partitions = estimate_task_count(self._links)
        partitioned = self._links.repartition(
            num_partitions, "id", "part"
        ).sortWithinPartitions("id", "part")
        self._links = partitioned.persist()
        self._links.count()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._links.unpersist()

    def with_inflow(
        self, receivers: DataFrame, senders: DataFrame, message_expr: str
    ) -> DataFrame:
        """Add ``inflow`` to ``receivers``: the weighted sum of messages over incoming edges.

        ``message_expr`` is a SQL expression evaluated on ``senders``. Both DataFrames have one row
        per node, with its ``id`` and ``parts``.
        """
        messages = senders.selectExpr(
            "id", "explode(sequence(0, parts - 1)) AS part", f"{message_expr} AS sent"
        )
        contributions = self._links.join(messages, ["id", "part"]).selectExpr(
            "to AS id", "weight * sent AS inflow"
        )
        passthrough_aggs = (
            expr(f"max({name}) AS {name}") for name in receivers.columns if name != "id"
        )
        inflow = expr("coalesce(sum(inflow), 0) AS inflow")
        return (
            union_all([receivers, contributions])
            .groupBy("id")
            .agg(*passthrough_aggs, inflow)
        )


def page_rank(
    graph: Graph, damping: float = 0.85, tolerance: float = 5e-4
) -> DataFrame:
    """Return each ``node`` with its ``weight_in``, ``weight_out`` and PageRank ``score``.

    Scores sum to 1. Iteration stops once the largest relative change between two checkpoints is
    at most ``tolerance``.

    Teleportation and dangling nodes both redistribute mass uniformly, so they only scale the
    solution. It is enough to solve ``mass = 1 + damping * inflow`` and normalize at the end.
    """
    nodes = graph.nodes.select("id", "parts", "weight_out")
    lost_mass = col("mass") * when(col("weight_out") > 0, 1 - damping).otherwise(1.0)
    ranks = nodes.withColumn("mass", lit(1.0))
    max_change = math.inf
    while max_change > tolerance:
        # At the fixed point, mass lost equals mass added. Rescaling to enforce this removes the
        # slowest-decaying error component.
        scale = ranks.agg(try_divide(count("*"), F.sum(lost_mass))).first()[0] or 1.0
        prev_ranks = ranks = ranks.withColumn("mass", col("mass") * scale)
        for _ in range(_STEPS_PER_CHECKPOINT):
            ranks = graph.with_inflow(
                nodes, ranks, "try_divide(mass, weight_out)"
            ).selectExpr(*nodes.columns, f"1 + {damping} * inflow AS mass")
        ranks = checkpoint_df(ranks)
        joined = ranks.join(prev_ranks.select("id", col("mass").alias("start")), "id")
        max_change = (
            joined.agg(F.max(F.abs(1 - col("start") / col("mass")))).first()[0] or 0.0
        )

    scores = ranks.select(
        "id", (col("mass") / ranks.agg(F.sum("mass")).scalar()).alias("score")
    )
    return graph.nodes.join(scores, "id").select(
        "node", "weight_in", "weight_out", "score"
    )


def detect_communities(
    edges: DataFrame, left: str, right: str, tolerance: float = 0.02
) -> DataFrame:
    """Assign a ``community`` to each ``left`` node by bipartite label propagation.

    ``edges`` must hold distinct, materialized edges from ``left`` to ``right`` nodes. The two sides
    update alternately: each node joins the community where its edge count most exceeds the count
    expected from that community's size. No update lowers the bipartite modularity (Barber and
    Clark, 2009), and hubs cannot merge everything into one community. Iteration stops when the
    fraction of ``left`` nodes that change community is at most ``tolerance``.
    """
    num_edges = edges.count()

    def propagate_labels(
        labels: DataFrame, from_column: str, to_column: str
    ) -> DataFrame:
        labelled = lookup_join(
            edges, labels.select(from_column, "community"), [from_column]
        )
        edge_counts = stage_as_parquet(labelled.groupBy(to_column, "community").count())
        volumes = edge_counts.groupBy("community").agg(F.sum("count").alias("volume"))
        degrees = edge_counts.groupBy(to_column).agg(F.sum("count").alias("degree"))
        modularity_gain = col("count") - col("degree") * (col("volume") / num_edges)
        best_community = F.max(struct(modularity_gain, "community"))["community"]
        candidates = lookup_join(
            lookup_join(edge_counts, volumes, ["community"]), degrees, [to_column]
        )
        return stage_as_parquet(
            candidates.groupBy(to_column).agg(best_community.alias("community"))
        )

    labels = stage_as_parquet(
        edges.select(left, xxhash64(left).alias("community")).distinct()
    )
    num_changed = math.inf
    max_changed = tolerance * labels.count()
    while num_changed > max_changed:
        prev_labels, labels = labels, propagate_labels(
            propagate_labels(labels, left, right), right, left
        )
        num_changed = labels.join(prev_labels, [left, "community"], "left_anti").count()
    return labels


def _relabel_nodes(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component label, if it has one."""
    renamed = labels.select(col("node").alias(column), col("component").alias("_label"))
    joined = lookup_join(rows, renamed, [column])
    return joined.withColumn(column, coalesce("_label", column)).select(rows.columns)
