"""Shared inputs of the jobs: deduplicated, labeled, gated and scored pitches.

Each builder is a lazy DataFrame; the jobs compose them, and Catalyst prunes the
columns a job does not use all the way down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlens.config import (
    GEOMETRY_COLUMNS, MODEL_GATE_COLUMNS, PITCH_KEY, PLAYOFF_MODEL, REGULAR_SEASON,
    SEASON_MODEL, SEASON_START,
)
from pitchlens.functions import labels as L
from pitchlens.sources import history, tables


def pitches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """pitch_events reduced to the first arrival of each pitch."""
    return history.first_copies(tables.pitch_events(spark, tables_dir))


def label_season_rows(deduped: DataFrame) -> DataFrame:
    """Regular-season decisions with labels and modelling period."""
    rs = L.filter_game_types(deduped, REGULAR_SEASON)
    return L.temporal_split(L.label_outcomes(L.drop_non_decisions(rs)))


def labeled_season(spark: SparkSession, tables_dir: str, since=None, until=None) -> DataFrame:
    """Labelled regular-season decisions, optionally from a date on and up to one, both included.

    All copies of a pitch agree on game type and date, so both are filtered before the reduction, in the scan.
    """
    season = L.filter_game_types(tables.pitch_events(spark, tables_dir), REGULAR_SEASON, since)
    if until is not None:
        season = season.filter(F.col("game_date") <= F.lit(until))
    return label_season_rows(history.first_copies(season))


def geometry_gate(df: DataFrame) -> DataFrame:
    """NaN becomes null, then rows lacking any geometry column are dropped."""
    return L.nan_to_null(df).filter(L.has_all(GEOMETRY_COLUMNS))


def model_gate(df: DataFrame) -> DataFrame:
    """Second gate for modelling: complete core features, L/R hands, a real zone."""
    df = L.nan_to_null(df)
    cond = (L.has_all(MODEL_GATE_COLUMNS)
            & F.col("stand").isin("L", "R") & F.col("p_throws").isin("L", "R")
            & (F.col("sz_top") > F.col("sz_bot")))
    return df.filter(cond)


def model_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labeled regular-season pitches that pass the modelling gate, with dataset flags."""
    gated = model_gate(labeled_season(spark, tables_dir))
    return gated.withColumns({
        "in_step1": F.col("y_swing").isNotNull(),
        "in_step2": F.col("y_whiff").isNotNull(),
    })


def scores(spark: SparkSession, tables_dir: str, version: str = SEASON_MODEL) -> DataFrame:
    """One score row per pitch for one model version (exact repeats counted once).

    Grouping on the pitch key leaves the result hash-partitioned on it, so the join
    with the deduplicated pitches (partitioned the same way) needs no new exchange.
    """
    s = tables.pitch_scores(spark, tables_dir).filter(F.col("model_version") == version)
    return s.groupBy(*PITCH_KEY).agg(
        F.max("swing_prob").alias("swing_prob"),
        F.max("whiff_prob_raw").alias("whiff_prob_raw"),
        F.max("whiff_prob_cal").alias("whiff_prob_cal"),
    )


def season_scored(spark: SparkSession, tables_dir: str, since=SEASON_START,
                  version: str = SEASON_MODEL) -> DataFrame:
    """2024 regular-season decisions that pass the geometry gate, with their scores."""
    rows = geometry_gate(labeled_season(spark, tables_dir, since)).filter(F.col("y_swing").isNotNull())
    return rows.join(scores(spark, tables_dir, version), list(PITCH_KEY), "inner")


def playoff_labeled(spark: SparkSession, tables_dir: str, since=SEASON_START) -> DataFrame:
    """Playoff pitches (latest copy), labeled like the season."""
    refreshed = history.refresh_window(tables.pitch_events(spark, tables_dir), since)
    return L.temporal_split(L.label_outcomes(L.drop_non_decisions(refreshed)))


def playoff_scored(spark: SparkSession, tables_dir: str, since=SEASON_START,
                   version: str = PLAYOFF_MODEL) -> DataFrame:
    rows = geometry_gate(playoff_labeled(spark, tables_dir, since)).filter(F.col("y_swing").isNotNull())
    return rows.join(scores(spark, tables_dir, version), list(PITCH_KEY), "inner")


def cascade_rows(spark: SparkSession, tables_dir: str, version: str = SEASON_MODEL) -> DataFrame:
    """Scored pitches of one model version joined to their labeled first copy.

    Every game type takes part: a score row joins the first copy of its pitch, and
    only non-decision outcomes are dropped.
    """
    p = L.drop_non_decisions(pitches(spark, tables_dir))
    p = L.temporal_split(L.label_outcomes(p))
    return scores(spark, tables_dir, version).join(p, list(PITCH_KEY), "inner")


def _sql_list(values) -> str:
    return ", ".join("'" + v + "'" for v in values)


def _sql_complete(columns) -> str:
    from pitchlens.sources.tables import DOUBLE_PITCH_COLUMNS
    parts = []
    for c in columns:
        parts.append(f"{c} IS NOT NULL" + (f" AND NOT isnan({c})" if c in DOUBLE_PITCH_COLUMNS else ""))
    return " AND ".join(parts)


# DuckDB statement of the shared inputs, used as common table expressions by the
# reference SQL of the jobs (tests run it over the same Parquet tables).
FIRST_COPIES_SQL = """pitches AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_pk, at_bat_number, pitch_number
                                 ORDER BY loaded_at, extract_id) AS _rn
    FROM pitch_events) WHERE _rn = 1)"""

LABELS_SQL = f"""description AS target_raw,
    CAST(CASE WHEN description IN ({_sql_list(("swinging_strike", "swinging_strike_blocked", "missed_bunt", "hit_into_play", "foul", "foul_tip", "bunt_foul_tip", "foul_bunt"))}) THEN 1
              WHEN description IN ({_sql_list(("ball", "called_strike", "blocked_ball", "pitchout"))}) THEN 0 END AS TINYINT) AS y_swing,
    CAST(CASE WHEN description IN ({_sql_list(("swinging_strike", "swinging_strike_blocked", "missed_bunt"))}) THEN 1
              WHEN description IN ({_sql_list(("hit_into_play", "foul", "foul_tip", "bunt_foul_tip", "foul_bunt"))}) THEN 0 END AS TINYINT) AS y_whiff,
    CASE WHEN game_date < DATE '2023-09-01' THEN 'train' WHEN game_date < DATE '2024-01-01' THEN 'val'
         ELSE 'test' END AS split"""

DECISION_SQL = "NOT coalesce(description IN ('hit_by_pitch', 'automatic_ball', 'automatic_strike'), false)"

LABELED_SQL = FIRST_COPIES_SQL + f""",
labeled AS (
  SELECT *, {LABELS_SQL}
  FROM pitches WHERE game_type = 'R' AND {DECISION_SQL})"""

GEOMETRY_SQL = _sql_complete(GEOMETRY_COLUMNS)

MODEL_GATE_SQL = (_sql_complete(MODEL_GATE_COLUMNS)
                  + " AND stand IN ('L', 'R') AND p_throws IN ('L', 'R') AND sz_top > sz_bot")


def scores_sql(version: str = SEASON_MODEL, name: str = "scores") -> str:
    return f"""{name} AS (
  SELECT game_pk, at_bat_number, pitch_number, max(swing_prob) AS swing_prob,
         max(whiff_prob_raw) AS whiff_prob_raw, max(whiff_prob_cal) AS whiff_prob_cal
  FROM pitch_scores WHERE model_version = '{version}' GROUP BY ALL)"""


SEASON_SCORED_SQL = LABELED_SQL + ",\n" + scores_sql() + f""",
season AS (
  SELECT l.*, s.swing_prob, s.whiff_prob_raw, s.whiff_prob_cal
  FROM labeled l JOIN scores s USING (game_pk, at_bat_number, pitch_number)
  WHERE l.game_date >= DATE '2024-01-01' AND l.y_swing IS NOT NULL AND {GEOMETRY_SQL})"""

def names_sql(ids: str = "ids", out: str = "names") -> str:
    """CTEs resolving display names for the pitcher_id column of CTE `ids`."""
    return f"""{out}_cached AS (
  SELECT player_id AS pitcher_id, nullif(trim(full_name), '') AS cached FROM player_names),
{out}_listed AS (
  SELECT pitcher AS pitcher_id,
         arg_max(nullif(trim(player_name), ''),
                 (game_date, game_pk, at_bat_number, pitch_number, loaded_at, extract_id)) AS latest
  FROM pitch_events WHERE nullif(trim(player_name), '') IS NOT NULL GROUP BY 1),
{out} AS (
  SELECT i.pitcher_id,
         coalesce(c.cached,
                  CASE WHEN len(string_split(l.latest, ', ')) = 2
                       THEN string_split(l.latest, ', ')[2] || ' ' || string_split(l.latest, ', ')[1]
                       ELSE l.latest END,
                  'Pitcher ' || CAST(i.pitcher_id AS VARCHAR)) AS name,
         CASE WHEN c.cached IS NOT NULL THEN 'cache' WHEN l.latest IS NOT NULL THEN 'listed'
              ELSE 'fallback' END AS source
  FROM {ids} i LEFT JOIN {out}_cached c USING (pitcher_id) LEFT JOIN {out}_listed l USING (pitcher_id))"""


def nn_sql(c: str) -> str:
    """A double column with NaN read as null."""
    return f"(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)"


def sign_sql(hand: str) -> str:
    return f"(CASE {hand} WHEN 'R' THEN -1.0 WHEN 'L' THEN 1.0 END)"


FEATURE_ROWS_SQL = LABELED_SQL + f""",
frows AS (SELECT * FROM labeled WHERE {GEOMETRY_SQL})"""
