"""Predictions by date range, and nulls counted while stages are written."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pitchlens.plans import features, inputs, quality
from pitchlens.sources.tables import PITCH_EVENTS_SCHEMA


def test_null_increase_counts_each_stage(spark, sf01):
    got = {r.column_name: tuple(r)[1:] for r in quality.null_increase_by_stage(spark, sf01).collect()}
    columns = [f.name for f in PITCH_EVENTS_SCHEMA.fields]
    before = inputs.labeled_season(spark, sf01).select(*columns).toPandas()
    gated = inputs.geometry_gate(inputs.labeled_season(spark, sf01))
    after = gated.select("game_pk", "at_bat_number", "pitch_number", *[c for c in columns if c not in ("game_pk", "at_bat_number", "pitch_number")])
    for part in (features.location_features, features.game_state_features, features.flight_features):
        after = after.join(part(spark, sf01), ["game_pk", "at_bat_number", "pitch_number"])
    after = after.toPandas()
    want = {}
    for column, n in after.isna().sum().items():
        old = int(before[column].isna().sum()) if column in before else 0
        if n > old:
            want[column] = (old, n, n - old, (n - old) / len(after))
    assert got == want and want


def test_null_increase_without_any(spark):
    frame = spark.createDataFrame([(1, None), (2, 3.0)], "a int, b double")
    assert quality.null_increase(frame, lambda df: df.withColumn("c", F.lit(1))).count() == 0
