"""Validation and ingestion of user-uploaded CSV files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shiftbite.operators.joins import lookup_join
from shiftbite.operators.schema import union_all
from shiftbite.parallel import run_concurrently
from shiftbite.scratch import stage_as_parquet
from shiftbite.sources import raw, uploads
from shiftbite.sources.tables import Warehouse


def upload_validation(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the encoding, structure and required columns of every uploaded file.

    Writes rejected files, with the rejection reason, to ``quarantine_uploads``.
    """
    raw_uploads = raw.UPLOADS.read(spark, input_dir)
    inspected_files = stage_as_parquet(
        uploads.inspect_files(
            raw_uploads, uploads.parse_record_chunks(raw_uploads)
        ).drop("columns")
    )
    rejected_files = uploads.get_rejected_files(raw_uploads, inspected_files)
    Warehouse(spark, output_dir).replace("quarantine_uploads", rejected_files)
    return inspected_files.select(
        "upload_id", "file_kind", "status", "missing_names", "record_count"
    )


def upload_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Normalize the headers of every uploaded file and flag duplicate or empty columns."""
    raw_uploads = raw.UPLOADS.read(spark, input_dir)
    return uploads.explode_header_columns(
        uploads.inspect_files(raw_uploads, uploads.parse_record_chunks(raw_uploads))
    )


def ingest_order_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load new order files into one typed table, mapping columns by each file's own header.

    Appends to ``uploaded_orders`` and ``quarantine_orders_files``.
    """
    return _ingest(
        Warehouse(spark, output_dir), input_dir, "orders", uploads.order_records
    )


def ingest_roster_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load new roster files as shifts, handling padded, blank and duplicate headers.

    Appends to ``uploaded_roster`` and ``quarantine_roster_files``.
    """
    return _ingest(
        Warehouse(spark, output_dir), input_dir, "roster", uploads.roster_records
    )


def ingest_menu_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load new Latin-1 menu files into one typed table.

    Appends to ``uploaded_menu`` and ``quarantine_menu_files``.
    """
    return _ingest(
        Warehouse(spark, output_dir), input_dir, "menu", uploads.menu_records
    )


def _ingest(
    warehouse: Warehouse,
    input_dir: str,
    kind: str,
    to_records: Callable[..., DataFrame],
) -> DataFrame:
    """Incrementally load files not yet ingested or quarantined, and return the target table."""
    spark = warehouse.spark
    target_table = warehouse.table(f"uploaded_{kind}")
    quarantine_table = warehouse.table(f"quarantine_{kind}_files")
    raw_uploads = raw.UPLOADS.read(spark, input_dir).filter(col("file_kind") == kind)
    processed_id_dfs = [
        table.read().select("upload_id")
        for table in (target_table, quarantine_table)
        if table.exists()
    ]
    if processed_id_dfs:
        # Materialize the new ids first to avoid shuffling the contents of already processed files.
        new_ids = stage_as_parquet(
            raw_uploads.select("upload_id").subtract(
                union_all(processed_id_dfs).distinct()
            )
        )
        raw_uploads = lookup_join(
            raw_uploads, new_ids, ["upload_id"], spread_by=["upload_id"], how="inner"
        )
    chunks = stage_as_parquet(uploads.parse_record_chunks(raw_uploads))
    inspected_files = stage_as_parquet(uploads.inspect_files(raw_uploads, chunks))
    run_concurrently(
        spark,
        lambda: target_table.append(to_records(inspected_files, chunks)),
        lambda: quarantine_table.append(
            uploads.get_rejected_files(raw_uploads, inspected_files)
        ),
    )
    return target_table.read()
