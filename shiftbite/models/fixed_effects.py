"""Multi-way fixed effects least squares for factors of any cardinality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    concat_ws,
    count,
    explode,
    lit,
    try_divide,
)

from shiftbite.operators.graphs import Graph
from shiftbite.scratch import checkpoint_df, stage_as_parquet

_MAX_ITERATIONS = 1000


def adjusted_means(
    df: DataFrame,
    value_col: str,
    factor: str,
    controls: Sequence[str],
    tolerance: float = 1e-10,
) -> DataFrame:
    """Return the raw mean and the mean adjusted for ``controls`` for each level of ``factor``.

    Input columns must not contain nulls. The fit converges when the levels' mean residuals,
    weighted by row count, are within ``tolerance`` relative to the mean absolute value. The
    tolerance must be very small: when subjects rarely switch levels, the effects are identified
    by a few rows that barely affect any mean.
    """
    cells = stage_as_parquet(
        df.groupBy(factor, *controls).agg(
            count("*").alias("orders"), F.sum(value_col).alias("total")
        )
    )
    grand_mean, scale = cells.agg(
        *(
            try_divide(F.sum(total), F.sum("orders"))
            for total in ("total", F.abs("total"))
        )
    ).first()
    centred = cells.withColumn(
        "residual", col("total") - col("orders") * (grand_mean or 0.0)
    )
    with _build_normal_equations(centred, [factor, *controls]) as equations:
        effects = _solve_conjugate_gradient(equations, tolerance * (scale or 0.0))

    levels = checkpoint_df(
        cells.groupBy(factor)
        .agg(
            F.sum("orders").alias("orders"),
            (F.sum("total") / F.sum("orders")).alias("raw_mean"),
        )
        .join(effects, _level_key(factor) == col("node"))
    )
    mean_effect = levels.agg(
        F.sum(col("effect") * col("orders")) / F.sum("orders")
    ).scalar()
    adjusted_mean = col("effect") - mean_effect + (grand_mean or 0.0)
    return levels.select(
        factor, "orders", "raw_mean", adjusted_mean.alias("adjusted_mean")
    )


def _level_key(factor: str) -> Column:
    return concat_ws("=", lit(factor), factor)


def _build_normal_equations(cells: DataFrame, factors: Sequence[str]) -> Graph:
    """Build X'X as a graph with one node per level and edges weighted by shared order counts."""
    levels = array(*map(_level_key, factors))
    cell_levels = cells.withColumn("source", explode(levels))
    edges = (
        cell_levels.withColumn("target", explode(array_remove(levels, col("source"))))
        .groupBy("source", "target")
        .agg(F.sum("orders").alias("weight"))
    )
    return Graph(
        cell_levels.select(col("source").alias("node"), "orders", "residual"), edges
    )


def _solve_conjugate_gradient(equations: Graph, abs_tolerance: float) -> DataFrame:
    """Solve by conjugate gradient, preconditioned by order counts. All vectors stay distributed."""
    static_cols = ["id", "parts", "orders"]
    state = equations.nodes.selectExpr(
        *static_cols, "0d AS effect", "residual", "residual / orders AS direction"
    )
    for _ in range(_MAX_ITERATIONS):
        state = checkpoint_df(
            equations.with_inflow(state, state, "direction").selectExpr(
                *state.columns, "orders * direction + inflow AS response"
            )
        )
        total_orders, curvature, residual_norm_sq, cross_term, response_norm_sq = (
            state.selectExpr(
                "sum(orders)",
                "sum(direction * response)",
                "sum(residual * residual / orders)",
                "sum(residual * response / orders)",
                "sum(response * response / orders)",
            ).collect()[0]
        )
        if not total_orders or residual_norm_sq / total_orders <= abs_tolerance**2:
            return equations.nodes.join(state, "id").select("node", "effect")
        alpha = residual_norm_sq / curvature
        beta = (
            residual_norm_sq - 2 * alpha * cross_term + alpha**2 * response_norm_sq
        ) / residual_norm_sq
        residual_expr = f"(residual - {alpha!r}d * response)"
        state = state.selectExpr(
            *static_cols,
            f"effect + {alpha!r}d * direction AS effect",
            f"{residual_expr} AS residual",
            f"{residual_expr} / orders + {beta!r}d * direction AS direction",
        )
    raise ArithmeticError(f"The fit did not converge in {_MAX_ITERATIONS} iterations")
