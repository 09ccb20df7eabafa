"""Pseudonymization of orders for sharing: removes subject IDs, addresses and card digits."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    lower,
    nullif,
    sha2,
    translate,
    unhex,
)

from shiftbite.functions.cells import trim_whitespace
from shiftbite.operators.joins import lookup_join
from shiftbite.operators.schema import ORDER_KEY
from shiftbite.operators.sequences import with_row_number
from shiftbite.operators.star import get_first_occurrences
from shiftbite.scratch import stage_as_parquet

# The block size and the inner and outer padding bytes of HMAC-SHA256 (RFC 2104).
_HMAC_BLOCK_BYTES = 64
_HMAC_PAD_BYTES = (0x36, 0x5C)


def hmac_sha256(spark: SparkSession, message: Column, secret: str) -> Column:
    """Return the hex-encoded HMAC-SHA256 of ``message`` cast to a string."""
    if not secret:
        raise ValueError("The secret must not be empty")
    key = secret.encode()
    key = hashlib.sha256(key).digest() if len(key) > _HMAC_BLOCK_BYTES else key
    padded_keys = [
        bytes(byte ^ pad for byte in key.ljust(_HMAC_BLOCK_BYTES, b"\0"))
        for pad in _HMAC_PAD_BYTES
    ]
    # Pass the key in a DataFrame: a literal would leak it into query plans and event logs.
    keys_df = spark.createDataFrame(
        pa.table([[value] for value in padded_keys], names=["inner", "outer"])
    )
    message_bytes = message.cast("string").cast("binary")
    inner_hash = unhex(
        sha2(concat(keys_df.select("inner").scalar(), message_bytes), 256)
    )
    return sha2(concat(keys_df.select("outer").scalar(), inner_hash), 256)


def pseudonymize(orders: DataFrame, secret: str) -> DataFrame:
    """Replace the subject ID with an HMAC and the address with a per-person sequence number."""
    orders = orders.withColumn("address", unhex(sha2(lower("deliver_address"), 256)))
    address_key = ["subject_id", "address"]
    addresses = get_first_occurrences(
        orders.dropna(subset="deliver_address"), address_key
    )
    numbered = with_row_number(addresses, ["subject_id"], ORDER_KEY, "address_no").drop(
        *ORDER_KEY
    )
    redacted_payment_type = trim_whitespace(
        translate(lower("payment_type"), "0123456789", "")
    )
    return lookup_join(orders, stage_as_parquet(numbered), address_key).select(
        *ORDER_KEY,
        hmac_sha256(orders.sparkSession, col("subject_id"), secret).alias("person_key"),
        "platform",
        "restaurant",
        "order_date",
        "total_paid",
        nullif(redacted_payment_type, lit("")).alias("payment_method"),
        "address_no",
    )
