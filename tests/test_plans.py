"""The physical plans the jobs produce: pushdown, pruning and no row-at-a-time Python."""

from __future__ import annotations

from pitchlens.plans import features, inputs, playoffs, season


def plan(df) -> str:
    """The physical plan with scan metadata (pushed filters, read schema) in full."""
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def season_board_plans(spark, tables_dir) -> str:
    """The plan up to the ranking, which is written, and the one that names the ranked pitchers."""
    qualified = season.qualified_pitchers(inputs.season_scored(spark, tables_dir), 250)
    return plan(qualified) + plan(season.compute_season_leaderboard(spark, tables_dir))


def test_season_leaderboard_stays_in_the_jvm(spark, sf01):
    text = season_board_plans(spark, sf01)
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "EqualTo(model_version,whiff-2024.03)" in text
    assert sum(_scans_of(text, table) for table in ("pitch_events", "pitch_scores", "player_names")) <= 5


def test_season_filters_reach_the_scan(spark, sf01):
    text = plan(inputs.season_scored(spark, sf01))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line and "/pitch_events.parquet" in line][0]
    pushed = scan.split("PushedFilters:")[1]
    assert "EqualTo(game_type,R)" in pushed and "GreaterThanOrEqual(game_date,2024-01-01)" in pushed


def test_feature_scan_reads_only_needed_columns(spark, sf01):
    text = plan(features.game_state_features(spark, sf01))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line and "ReadSchema" in line][0]
    read_schema = scan.split("ReadSchema:")[1]
    assert "vx0" not in read_schema and "release_spin_rate" not in read_schema


def _scans_of(text: str, table: str) -> int:
    return sum(1 for line in text.splitlines() if "FileScan parquet" in line and f"/{table}.parquet" in line)


def test_boards_scan_the_pitch_rows_once_per_need(spark, sf01):
    # Season board: one scan for the scored rows, one for the latest listed names.
    season_plan = season_board_plans(spark, sf01)
    assert _scans_of(season_plan, "pitch_events") == 2
    assert _scans_of(season_plan, "pitch_scores") == 1
    # Playoff board: playoff rows, listed names and one season aggregate.
    playoff_plan = plan(playoffs.build_playoff_leaderboard(spark, sf01))
    assert _scans_of(playoff_plan, "pitch_events") <= 3
    assert _scans_of(playoff_plan, "pitch_scores") <= 2
