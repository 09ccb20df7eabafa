"""Tests for features that depend only on a key and are added after the model's shuffles."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import expr, sqrt

from shiftbite.models.regression import KeyedFeatures, EffectsModel
from tests.comparison import values


def test_deferred_keyed_features_give_the_same_predictions(spark_at_scale):
    model = EffectsModel(
        [("person",), ("kitchen",)], categories=["hour"], numbers=["price"]
    )
    input_df = spark_at_scale.range(300).selectExpr(
        "id",
        "id % 7 AS person",
        "id % 3 AS hour",
        "if(id < 280, nullif(id % 11, 4), id) AS name",
        "if(id < 250, sin(id) + id % 11, NULL) AS label",
    )

    def add_features(df):
        return df.withColumns({"kitchen": expr("name DIV 2"), "price": sqrt("name")})

    eager_df = model.predict(add_features(input_df), ["id"])
    deferred_df = model.predict(input_df, ["id"], KeyedFeatures("name", add_features))
    assert deferred_df.columns == eager_df.columns
    expected = values(eager_df, "prediction", by="id")
    assert values(deferred_df, "prediction", by="id") == pytest.approx(expected)
