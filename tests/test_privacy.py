"""Tests for order pseudonymization. All secrets, card numbers and addresses are fake."""

from __future__ import annotations

import hmac

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from shiftbite.operators.privacy import hmac_sha256
from shiftbite.plans.cleaning import publish_pseudonymous_orders
from tests.comparison import values
from tests.inputs import order, write_inputs


@pytest.mark.parametrize("secret", ["made-up secret", "longer than one block " * 4])
def test_person_keys_match_standard_hmac(spark, secret):
    keys_df = spark.range(2).select(
        "id", hmac_sha256(spark, col("id"), secret).alias("key")
    )
    assert values(keys_df, "key", by="id") == [
        hmac.new(secret.encode(), message, "sha256").hexdigest()
        for message in (b"0", b"1")
    ]


def test_hmac_key_is_not_exposed_in_query_plan(spark, capsys):
    spark.range(1).select(hmac_sha256(spark, col("id"), "made-up secret")).explain(
        extended=True
    )
    inner_pad_hex = "36" * 16
    assert inner_pad_hex not in capsys.readouterr().out


def test_published_orders_contain_no_pii(spark, tmp_path):
    pii_fields = {
        "subject_id": 987654321,
        "payment_type": "Card 4242",
        "deliver_address": "1 Made-up Row",
    }
    input_dir = write_inputs(
        tmp_path / "in", otter=[order("1/3/2024 9:00", **pii_fields)]
    )
    publish_pseudonymous_orders(
        spark, input_dir, str(tmp_path / "out"), secret="made-up secret"
    )
    [first_row] = pq.read_table(tmp_path / "out" / "orders_shareable").to_pylist()
    output_text = str(first_row).lower()
    assert not any(
        text in output_text for text in ("987654321", "4242", "made-up", "subject_id")
    )

    publish_pseudonymous_orders(
        spark, input_dir, str(tmp_path / "out"), secret="another one"
    )
    [second_row] = pq.read_table(tmp_path / "out").to_pylist()
    assert second_row["person_key"] != first_row["person_key"]


def test_person_keys_are_session_scoped_without_a_secret(spark, tmp_path):
    input_dir = write_inputs(tmp_path, otter=[order(None)])
    session_a = spark.newSession()
    session_b = spark.newSession()
    keys_a, keys_a_rerun, keys_b = (
        values(publish_pseudonymous_orders(s, input_dir), "person_key")
        for s in (session_a, session_a, session_b)
    )
    assert keys_a == keys_a_rerun != keys_b
