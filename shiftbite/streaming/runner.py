"""Helpers for streaming the raw tables and running queries over all available input.

Rows can arrive months late and must not be dropped, so no job can use a watermark. State that
grows with the number of orders is therefore kept in partitioned tables instead of the state store.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shiftbite.operators import cleaning
from shiftbite.scratch import briefly_staged
from shiftbite.sources import raw
from shiftbite.sources.tables import Table, Warehouse, create_empty_df


def stream_exports(
    spark: SparkSession, input_dir: str, files_per_batch: int | None
) -> DataFrame:
    """Return the union of all order export streams, with values as unparsed strings."""
    return cleaning.union_exports(
        table.stream(spark, input_dir, files_per_batch)
        for table in raw.get_export_tables(spark)
    )


def start(
    writer: DataStreamWriter, warehouse: Warehouse, query_name: str
) -> StreamingQuery:
    """Start a query that processes all new data since its last checkpoint and then stops."""
    checkpoint_dir = f"{warehouse.root}/_checkpoints/{query_name}"
    return (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def run_foreach_batch(
    table: Table,
    warehouse: Warehouse,
    stream_df: DataFrame,
    batch_fn: Callable[[DataFrame, str], None],
    output_mode: str = "append",
) -> DataFrame:
    """Call ``batch_fn`` with each available micro-batch and its load ID, then read ``table``.

    ``batch_fn`` must commit to ``table`` last. Spark may replay a batch after a restart; the load
    ID stays the same, so every table commits the batch exactly once.
    """
    spark = warehouse.spark

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A stateful query requires every batch to be fully evaluated, even if it is then skipped.
        with briefly_staged(spark, batch_df) as staged_df:
            load_id = f"batch {batch_id}"
            if not table.has_load(load_id):
                batch_fn(staged_df, load_id)

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    start(writer, warehouse, table.path.rsplit("/", 1)[-1]).awaitTermination()
    if not table.exists():
        batch_fn(create_empty_df(spark, stream_df.schema), "no rows")
    return table.read()
