"""Boundary cases of the operators on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pitchlens.config import KNOWN_OUTCOMES
from pitchlens.functions import features as X
from pitchlens.functions import labels as L
from pitchlens.operators import dims, metrics, skill
from pitchlens.plans import playoffs, season
from pitchlens.sources import fetches, history
from pitchlens.sources.tables import PITCH_EVENTS_SCHEMA

BASE = {
    "game_pk": 1, "game_date": dt.date(2024, 5, 1), "game_type": "R", "home_team": "AAA", "away_team": "BBB",
    "inning": 1, "inning_topbot": "Top", "at_bat_number": 1, "pitch_number": 1, "batter": 10, "pitcher": 20,
    "player_name": "Doe, Sam", "stand": "R", "p_throws": "R", "balls": 0, "strikes": 0, "outs_when_up": 0,
    "home_score": 0, "away_score": 0, "description": "ball", "pitch_type": "FF", "release_speed": 95.0,
    "effective_speed": 95.0, "release_spin_rate": 2300.0, "spin_axis": 200.0, "pfx_x": -0.5, "pfx_z": 1.2,
    "plate_x": 0.0, "plate_z": 2.5, "sz_bot": 1.5, "sz_top": 3.5, "release_pos_x": -2.0, "release_pos_y": 54.0,
    "release_pos_z": 6.0, "release_extension": 6.5, "vx0": 5.0, "vy0": -135.0, "vz0": -5.0, "ax": -10.0,
    "ay": 28.0, "az": -15.0, "extract_id": "x1", "loaded_at": dt.datetime(2024, 5, 2),
}


def pitches(spark, rows):
    full = []
    for i, r in enumerate(rows):
        row = dict(BASE, pitch_number=i + 1)
        row.update(r)
        full.append(tuple(row.get(f.name) for f in PITCH_EVENTS_SCHEMA.fields))
    return spark.createDataFrame(full, PITCH_EVENTS_SCHEMA)


def test_outcome_labels_and_drops(spark):
    rows = [{"description": d} for d in KNOWN_OUTCOMES] + [{"description": "intent_ball"}, {"description": None}]
    out = L.label_outcomes(L.drop_non_decisions(pitches(spark, rows))).collect()
    assert len(out) == 14
    assert sum(r.y_whiff == 1 for r in out) == 3
    assert sum(r.y_whiff == 0 for r in out) == 5
    assert sum(r.y_swing == 0 for r in out) == 4
    assert sum(r.y_swing is None for r in out) == 2


def test_split_boundaries(spark):
    dates = [dt.date(2023, 8, 31), dt.date(2023, 9, 1), dt.date(2023, 12, 31), dt.date(2024, 1, 1)]
    df = L.temporal_split(pitches(spark, [{"game_date": d} for d in dates]))
    assert [r.split for r in df.orderBy("game_date").collect()] == ["train", "val", "val", "test"]


def test_split_date_checks():
    with pytest.raises(ValueError):
        L.check_split_dates(dt.date(2023, 8, 15))
    L.check_split_dates(dt.date(2023, 4, 1), end=dt.date(2024, 11, 5))


def test_zone_and_distance(spark):
    df = pitches(spark, [{"plate_x": 0.83, "plate_z": 3.5}, {"plate_x": 1.13, "plate_z": 3.9}])
    out = X.zone_distance(X.in_zone(X.handedness_features(df))).orderBy("pitch_number").collect()
    assert out[0].in_zone and out[0].zone_out_dist == 0.0
    assert not out[1].in_zone and out[1].zone_out_dist == pytest.approx(0.5)


def test_zero_denominators_give_null(spark):
    df = pitches(spark, [{"sz_top": 1.5, "sz_bot": 1.5, "vy0": 0.0}])
    out = X.flight_features(X.handedness_features(X.zone_relative_height(df))).first()
    assert out.plate_z_rel is None and out.time_to_plate is None and out.late_break_z is None


def test_score_buckets_right_closed(spark):
    diffs = [-5, -3, -1, 0, 2, 4, 5]
    df = pitches(spark, [{"away_score": d, "home_score": 0} for d in diffs] + [{"away_score": None}])
    out = X.score_features(df).orderBy("pitch_number").collect()
    assert [r.score_bucket for r in out] == ["trail_5plus", "trail_4-3", "trail_2-1", "tied", "lead_1-2",
                                             "lead_3-4", "lead_5plus", None]


def test_zone_grid_cells(spark):
    df = pitches(spark, [{"plate_x": 0.27, "plate_z": 2.0, "stand": "R"}, {"plate_x": -0.27, "plate_z": 3.0, "stand": "R"},
                         {"plate_x": 5.0, "plate_z": 0.0, "stand": "R"}])
    out = X.zone_grid(X.handedness_features(df)).orderBy("pitch_number").collect()
    assert [r.zone_id for r in out] == ["middle_middle", "high_away", "low_inside"]


def test_name_reordering(spark):
    df = spark.createDataFrame([("Doe, Sam",), ("Doe, Jr., Sam",), ("   ",)], "n string")
    out = df.select(dims.listed_to_display(dims.blank_to_null(F.col("n"))).alias("d")).collect()
    assert [r.d for r in out] == ["Sam Doe", "Doe, Jr., Sam", None]


def test_tiers_and_categories(spark):
    df = spark.createDataFrame([(99, 0.05), (100, 0.02), (199, -0.02), (200, -0.05)], "n int, d double")
    out = df.select(playoffs.confidence_tier(F.col("n")).alias("c"),
                    playoffs.delta_category(F.col("d")).alias("k")).collect()
    assert [r.c for r in out] == ["low", "medium", "medium", "high"]
    assert [r.k for r in out] == ["riser", "neutral", "neutral", "faller"]


def test_average_rank_percentile(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([1, 2, 2, 3, 4, 5, 6, 7])], "id int, s double")
    out = skill.average_rank_percentile(df, "s").orderBy("id").collect()
    assert [r.percentile for r in out] == [12, 31, 31, 50, 62, 75, 88, 100]


def test_latest_attribute_skips_nulls(spark):
    df = spark.createDataFrame([(1, "A", dt.date(2024, 5, 1)), (1, None, dt.date(2024, 6, 1))],
                               "pitcher long, team string, game_date date")
    assert dims.latest_attribute(df, "pitcher", "team", "t").first().t == "A"


def test_first_and_last_copy(spark):
    old = {"extract_id": "a", "loaded_at": dt.datetime(2024, 5, 2), "description": "ball"}
    new = {"extract_id": "b", "loaded_at": dt.datetime(2024, 6, 2), "description": "called_strike"}
    df = pitches(spark, [old, new]).withColumn("pitch_number", F.lit(1))
    assert history.dedupe_pitches(df, history.FIRST).first().description == "ball"
    assert history.dedupe_pitches(df, history.LAST).first().description == "called_strike"
    again = history.dedupe_pitches(history.union_batches(history.dedupe_pitches(df), df))
    assert again.count() == 1 and again.first().extract_id == "a"


def test_chunks(spark):
    out = fetches.chunk_frame(spark, dt.date(2024, 4, 1), dt.date(2024, 4, 7)).orderBy("chunk_index").collect()
    assert [(r.chunk_start.day, r.chunk_end.day) for r in out] == [(1, 5), (6, 7)]


def test_qualification_counts_pitches_and_needs_a_swing(spark):
    rows = ([(1, 0, None, 0.3)] * 249 + [(2, 0, None, 0.3)] * 249 + [(2, 1, 1, 0.3)]
            + [(3, 0, None, 0.3)] * 250)
    df = spark.createDataFrame(rows, "pitcher long, y_swing tinyint, y_whiff tinyint, whiff_prob_cal double")
    q = skill.qualify(skill.whiff_skill_aggregate(df, ["pitcher"]), 250, 1)
    assert [r.pitcher for r in q.collect()] == [2]


def test_ranking_metrics_on_fixed_scores(spark):
    df = spark.createDataFrame([(0.1, 0), (0.4, 0), (0.35, 1), (0.8, 1)], "s double, y int")
    assert metrics.roc_auc(df, "y", "s").first().roc_auc == pytest.approx(0.75)
    assert metrics.average_precision(df, "y", "s").first().average_precision == pytest.approx(5 / 6)
    assert metrics.probability_loss(df, "y", "s").first().brier == pytest.approx(0.158125)


def test_ranking_metrics_with_ties_and_tiny_buckets(spark):
    rows = [(0.5, 1), (0.5, 0), (0.5, 1), (0.2, 0), (0.9, 1), (0.2, 1), (0.7, 0)]
    df = spark.createDataFrame(rows, "s double, y int")
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    exact = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    for buckets in (1, 2, 3, 1 << 16):
        assert metrics.roc_auc(df, "y", "s", buckets=buckets).first().roc_auc == pytest.approx(exact)


def test_calibration_bins_right_closed(spark):
    df = spark.createDataFrame([(0.0,), (0.1,), (0.1000001,), (1.0,)], "s double")
    out = [r.b for r in df.select(metrics.calibration_bin(F.col("s")).alias("b")).collect()]
    assert out == [0, 0, 1, 9]


def test_zone_cells_dense_for_qualified_pitchers(spark, sf01):
    board = season.compute_season_leaderboard(spark, sf01)
    dense = season.zone_breakdown(spark, sf01, board)
    counts = dense.groupBy("pitcher").count().collect()
    assert counts and all(r["count"] == 9 for r in counts)
    masked = dense.filter((F.col("n_pitches") < 10) & F.col("whiff_rate").isNotNull()).count()
    assert masked == 0
