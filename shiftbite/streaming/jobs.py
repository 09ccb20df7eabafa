"""Streaming jobs. Each takes ``(spark, input_dir)``, processes all input and returns its output table.

When rerun with the same ``output_dir``, a job resumes from its checkpoint and reads only new
files. ``files_per_batch`` limits the micro-batch size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    lit,
    struct,
    when,
)

from shiftbite.functions.calendar import is_late_night, pay_week_start
from shiftbite.operators import revisions, roster, shift_matching
from shiftbite.operators.cleaning import COLUMN_PARSERS, filter_dated
from shiftbite.operators.schema import ORDER_KEY, PERSON_KEY, union_all
from shiftbite.operators.star import as_orders
from shiftbite.operators.summaries import sum_or_zero
from shiftbite.parallel import map_concurrently, run_concurrently
from shiftbite.sources import raw
from shiftbite.sources.maintained import MaterializedView
from shiftbite.sources.tables import Warehouse
from shiftbite.streaming.runner import run_foreach_batch, start, stream_exports

LATE_AFTER_DAYS = 30
MEAL_GAP_MINUTES = 30
WEEKLY_BUDGET = 150.0

_BOUNDARY_PARTITION_EXPR = "'boundary'"


def stream_order_intake(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Clean incoming export rows and quarantine those with a missing or future order time.

    Appends to the Parquet directories ``intake_orders`` and ``intake_quarantine``. The quarantine
    keeps the raw values so that rows can be corrected and resubmitted. Returns the union of both.
    """
    warehouse = Warehouse(spark, output_dir)
    exports = stream_exports(spark, input_dir, files_per_batch)
    outcome = (
        when(col("ordered_time").isNull(), "undated")
        .when(col("ordered_time") > col("exported_at"), "future")
        .otherwise("accepted")
    )
    validated_orders = as_orders(
        exports.withColumn("raw_cells", struct(*COLUMN_PARSERS))
    ).select(
        *ORDER_KEY,
        *PERSON_KEY,
        "platform",
        "restaurant",
        "ordered_time",
        "delivery_time_bad",
        "delivery_minutes",
        "total_paid",
        outcome.alias("outcome"),
        "raw_cells",
    )
    is_accepted = col("outcome") == "accepted"
    outputs = {
        "intake_orders": validated_orders.filter(is_accepted).drop("raw_cells"),
        "intake_quarantine": validated_orders.filter(~is_accepted),
    }

    def write_output(name: str) -> DataFrame:
        path = f"{warehouse.root}/{name}"
        writer = outputs[name].writeStream.format("parquet").option("path", path)
        start(writer, warehouse, name).awaitTermination()
        return spark.read.schema(outputs["intake_orders"].schema).parquet(path)

    return union_all(map_concurrently(spark, write_output, outputs))


def stream_daily_kpis(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update daily KPIs per platform, including arbitrarily late orders.

    Upserts the changed days into ``kpi_platform_daily``. The state is one row per platform and day.
    """
    warehouse = Warehouse(spark, output_dir)
    table = warehouse.table("kpi_platform_daily", "year(order_date)")
    key_columns = ["platform", "order_date"]
    is_late = datediff(col("exported_at").cast("date"), "order_date") > LATE_AFTER_DAYS
    daily_kpis = (
        filter_dated(as_orders(stream_exports(spark, input_dir, files_per_batch)))
        .groupBy(key_columns)
        .agg(
            count("*").alias("orders_cnt"),
            sum_or_zero("total_paid").alias("total_spend"),
            avg("total_paid").alias("aov"),
            avg("fees_ratio").alias("avg_fees_ratio"),
            avg(is_late_night("order_hour")).alias("late_night_share"),
            count_if(is_late).alias("late_arrivals"),
        )
    )

    def upsert_kpis(batch_df: DataFrame, load_id: str) -> None:
        table.upsert(batch_df, key_columns, load_id)

    return run_foreach_batch(
        table, warehouse, daily_kpis, upsert_kpis, output_mode="update"
    )


def stream_dedup_orders(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Deduplicate dated orders across exports, no matter how late a duplicate arrives.

    Appends to ``orders_distinct``, which also serves as the deduplication state.
    """
    warehouse = Warehouse(spark, output_dir)
    partition_expr = warehouse.in_buckets(
        warehouse.period_of("ordered_time"), *PERSON_KEY, "ordered_time"
    )
    table = warehouse.table("orders_distinct", partition_expr)
    orders = filter_dated(
        as_orders(stream_exports(spark, input_dir, files_per_batch))
    ).select(
        "source_no",
        *PERSON_KEY,
        "order_number",
        "restaurant",
        "ordered_time",
        "total_paid",
    )

    def append_new_orders(batch_df: DataFrame, load_id: str) -> None:
        table.append_unseen(
            batch_df.distinct(),
            batch_df.columns,
            table.partitions_of(batch_df),
            load_id,
        )

    return run_foreach_batch(table, warehouse, orders, append_new_orders)


def stream_shift_context(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Join each order to every same-date shift that contains it, regardless of arrival order.

    Appends to ``order_shift_pairs``. ``paired_orders`` and ``paired_shifts`` store the join state
    for each side, with every row tagged by its load ID.
    """
    warehouse = Warehouse(spark, output_dir)
    partition_expr = warehouse.in_buckets(
        warehouse.period_of("order_date"), *PERSON_KEY, "order_date"
    )
    pairs_table = warehouse.table("order_shift_pairs")
    order_state = warehouse.table("paired_orders", partition_expr)
    shift_state = warehouse.table("paired_shifts", partition_expr)

    orders = filter_dated(
        as_orders(stream_exports(spark, input_dir, files_per_batch))
    ).select(*ORDER_KEY, *PERSON_KEY, "ordered_time", "total_paid", "order_date")
    roster_intervals = roster.build_line_intervals(
        raw.ROSTER_ROWS.stream(spark, input_dir, files_per_batch)
    )
    shifts = roster.filter_bounded_shifts(roster_intervals).select(
        *PERSON_KEY,
        col("shift_date").alias("order_date"),
        "shift_type",
        *roster.SHIFT_BOUND_COLUMNS,
    )

    def append_pairs(batch_df: DataFrame, load_id: str) -> None:
        partitions = order_state.partitions_of(batch_df)
        new_orders = batch_df.dropna(subset="source_no").select(orders.columns)
        new_shifts = (
            batch_df.dropna(subset="shift_type").select(shifts.columns).distinct()
        )
        run_concurrently(
            spark,
            lambda: order_state.append(
                new_orders.withColumn("load", lit(load_id)), load_id
            ),
            lambda: shift_state.append_unseen(
                new_shifts.withColumn("load", lit(load_id)),
                shifts.columns,
                partitions,
                load_id,
            ),
        )
        all_orders = order_state.read(partitions)
        all_shifts = shift_state.read(partitions)
        is_new = col("load") == load_id
        # Emit each pair exactly once, in the batch where its later side arrives.
        join_inputs = [
            (all_orders.filter(is_new), all_shifts),
            (all_orders.filter(~is_new), all_shifts.filter(is_new)),
        ]
        new_pairs = union_all(
            shift_matching.join_orders_to_shifts(left.drop("load"), right.drop("load"))
            for left, right in join_inputs
        )
        pairs_table.append(new_pairs.drop("order_date"), load_id)

    return run_foreach_batch(
        pairs_table, warehouse, union_all([orders, shifts]), append_pairs
    )


def stream_meal_sessions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    gap_minutes: int = MEAL_GAP_MINUTES,
) -> DataFrame:
    """Incrementally sessionize each person's orders into meals, using a gap of ``gap_minutes``.

    Maintains ``meals``. A late order may bridge two stored meals, which are then merged into one.
    """
    warehouse = Warehouse(spark, output_dir)
    start_period = warehouse.period_of(f"meal_start - INTERVAL {gap_minutes:d} MINUTES")
    end_period = warehouse.period_of(f"meal_end + INTERVAL {gap_minutes:d} MINUTES")
    # Meals within the gap of a period boundary are stored separately, so batches skip adjacent periods.
    period_expr = f"if({start_period} = {end_period}, string({start_period}), {_BOUNDARY_PARTITION_EXPR})"
    table = warehouse.table("meals", warehouse.in_buckets(period_expr, *PERSON_KEY))
    candidate_partitions = [
        expr(warehouse.in_buckets(period, *PERSON_KEY))
        for period in (warehouse.period_of("ordered_time"), _BOUNDARY_PARTITION_EXPR)
    ]
    orders = filter_dated(as_orders(stream_exports(spark, input_dir, files_per_batch)))

    def merge_batch(batch_df: DataFrame, load_id: str) -> None:
        affected_partitions_df = batch_df.select(
            explode(array(candidate_partitions))
        ).distinct()
        partitions = [row[0] for row in affected_partitions_df.collect()]
        partial_meals = revisions.build_partial_meals(batch_df, gap_minutes)
        stored_meals = table.read(partitions, or_empty=partial_meals.schema)
        table.restate(
            partitions,
            revisions.merge_meals(stored_meals.union(partial_meals), gap_minutes),
            load_id,
        )

    return run_foreach_batch(
        table,
        warehouse,
        orders.select(*PERSON_KEY, "ordered_time", "total_paid"),
        merge_batch,
    )


def stream_pay_week_alerts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    budget: float = WEEKLY_BUDGET,
) -> DataFrame:
    """Alert when a person's spending since payday reaches the budget; late orders update the alerts.

    Maintains ``pay_week_alerts``, recomputing affected weeks from the ``pay_week_payments`` history.
    """
    warehouse = Warehouse(spark, output_dir)
    partition_expr = warehouse.in_buckets(
        warehouse.period_of("pay_week_start"), *revisions.PAY_WEEK_KEY
    )
    alerts_view = MaterializedView(
        history=warehouse.table("pay_week_payments", partition_expr),
        result=warehouse.table("pay_week_alerts", partition_expr),
        identity=ORDER_KEY,
        group=revisions.PAY_WEEK_KEY,
        compute=lambda payments: revisions.compute_budget_alerts(payments, budget),
    )
    orders = as_orders(stream_exports(spark, input_dir, files_per_batch))
    paid_orders = filter_dated(orders).filter(col("total_paid") > 0)
    payments = paid_orders.withColumn(
        "pay_week_start", pay_week_start("order_date")
    ).select(*ORDER_KEY, *revisions.PAY_WEEK_KEY, "ordered_time", "total_paid")
    return run_foreach_batch(alerts_view.result, warehouse, payments, alerts_view.apply)
