"""Playoff jobs: the playoff leaderboard and its comparison with the season.

Playoff pitches are rebuilt from every pull of the playoff window with the latest
copy of each pitch winning, so corrections in later refreshes replace earlier
values. They are scored by the playoff rescoring model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchlens.config import DELTA_EDGES, PLAYOFF_MIN_PITCHES, RS_QUALIFIED_PITCHES, SEASON_MIN_PITCHES
from pitchlens.operators import dims, documents, skill
from pitchlens.plans import inputs, season
from pitchlens.sources import history, tables
from pitchlens.sources.stages import write_stage

PLAYOFF_COLUMNS = season.BOARD_COLUMNS + ("rs_pitches", "rs_qualified", "confidence")


def confidence_tier(n: Column) -> Column:
    return F.when(n < 100, F.lit("low")).when(n < 200, F.lit("medium")).otherwise(F.lit("high"))


def delta_category(delta: Column) -> Column:
    expr = None
    for i, (edge, label) in enumerate(DELTA_EDGES):
        cond = (delta > edge) if i < 2 else (delta >= edge)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit("big_faller"))


def season_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pitcher of the season's scored rows: the leaderboard's pitch count and latest team.

    `_rs_n` is the pitch count when the pitcher qualifies for the season leaderboard
    (else null) and `_rs_team` the pitching team on the latest pitch: one grouped pass.
    """
    rows = inputs.season_scored(spark, tables_dir)
    agg = rows.groupBy("pitcher").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("y_swing") == 1, F.lit(1))).alias("s"),
        dims.latest_team_agg("_rs_team"))
    qualified = (F.col("n") >= SEASON_MIN_PITCHES) & (F.col("s") >= 1)
    return agg.select(F.col("pitcher").alias("pitcher_id"), F.when(qualified, F.col("n")).alias("_rs_n"),
                      "_rs_team")


def build_playoff_leaderboard(spark: SparkSession, tables_dir: str,
                              min_pitches: int = PLAYOFF_MIN_PITCHES) -> DataFrame:
    rows = inputs.playoff_scored(spark, tables_dir)
    board = season.build_leaderboard(spark, tables_dir, rows, min_pitches).withColumnRenamed("team", "_po_team")
    board = board.join(season_workload(spark, tables_dir), "pitcher_id", "left")
    rs_pitches = F.coalesce(F.col("_rs_n"), F.lit(0)).cast("long")
    return board.select(
        "position", "pitcher_id", "name",
        F.coalesce(F.col("_po_team"), F.col("_rs_team"), F.lit("UNK")).alias("team"),
        "n_pitches", "n_swings", "actual_whiff_rate", "expected_whiff_rate", "whiff_skill", "percentile",
        rs_pitches.alias("rs_pitches"), (rs_pitches >= RS_QUALIFIED_PITCHES).alias("rs_qualified"),
        confidence_tier(F.col("n_pitches")).alias("confidence"))


def playoff_leaderboard(spark: SparkSession, tables_dir: str,
                        min_pitches: int = PLAYOFF_MIN_PITCHES) -> DataFrame:
    """Playoff pitchers ranked by whiff skill, with season workload; table written."""
    board = write_stage(build_playoff_leaderboard(spark, tables_dir, min_pitches), "playoff_leaderboard")
    documents.publish(spark, [playoff_document(board, min_pitches)])
    return board


def playoff_document(board: DataFrame, min_pitches: int = PLAYOFF_MIN_PITCHES) -> documents.Document:
    header = {"season": 2024, "period": "playoffs", "min_pitches": min_pitches}
    return documents.leaderboard("pitchers_playoffs", board, header, season.RATE_COLUMNS)


def comparison_document(comparison: DataFrame) -> documents.Document:
    header = {"rs_min_pitches": SEASON_MIN_PITCHES, "po_min_pitches": PLAYOFF_MIN_PITCHES}
    return documents.leaderboard("playoff_comparison", comparison, header, ("rs_skill", "po_skill", "skill_delta"), order="rank")


def compare(rs: DataFrame, po: DataFrame) -> DataFrame:
    """Pitchers on both boards: rounded skills, delta, category and mover rank."""
    r = rs.select("pitcher_id", F.col("n_pitches").alias("rs_pitches"),
                  F.bround("whiff_skill", 4).alias("rs_skill"))
    p = po.select("pitcher_id", "name", "team", "confidence", F.col("n_pitches").alias("po_pitches"),
                  F.col("whiff_skill").alias("_po_raw"))
    both = r.join(p, "pitcher_id", "inner")
    delta = F.col("_po_raw") - F.col("rs_skill")
    both = both.withColumns({"_delta": delta, "po_skill": F.bround("_po_raw", 4)})
    both = both.withColumns({"skill_delta": F.bround("_delta", 4), "category": delta_category(F.col("_delta"))})
    order = [F.abs(F.col("skill_delta")).desc(), F.col("_po_raw").desc(), F.col("po_pitches").desc(),
             F.col("pitcher_id").asc()]
    both = skill.number_rows(both, order, "rank")
    return both.select("rank", "pitcher_id", "name", "team", "rs_pitches", "po_pitches", "rs_skill",
                       "po_skill", "skill_delta", "category", "confidence")


def boards(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The season and the playoff leaderboard, written, so that several readers share one run."""
    return (write_stage(season.compute_season_leaderboard(spark, tables_dir), "season_leaderboard"),
            write_stage(build_playoff_leaderboard(spark, tables_dir), "playoff_leaderboard"))


def playoff_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Playoff against season whiff skill for pitchers qualified in both; document written."""
    rs, po = boards(spark, tables_dir)
    out = write_stage(compare(rs, po), "playoff_comparison")
    documents.publish(spark, [comparison_document(out)])
    return out


def movers(comparison: DataFrame, k: int = 5) -> DataFrame:
    up = comparison.filter(F.col("skill_delta") > 0).withColumn("direction", F.lit("up"))
    down = comparison.filter(F.col("skill_delta") < 0).withColumn("direction", F.lit("down"))
    w = Window.partitionBy("direction").orderBy("rank")
    both = up.unionByName(down).withColumn("place", F.row_number().over(w).cast("int"))
    return both.filter(F.col("place") <= k).select("direction", "place", "pitcher_id", "name",
                                                   "skill_delta", "rank")


def top_movers(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Biggest playoff risers and fallers by mover rank."""
    rs, po = boards(spark, tables_dir)
    return movers(compare(rs, po), k)


def publication_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline totals of the published pages; metadata document published."""
    rs, po = boards(spark, tables_dir)
    out = headline_totals(spark, tables_dir, rs, po, compare(rs, po))
    documents.publish(spark, [documents.summary("metadata", out)])
    return out


def headline_totals(spark: SparkSession, tables_dir: str, rs: DataFrame, po: DataFrame, comparison: DataFrame) -> DataFrame:
    """One written row: players, pitches and swings of the boards, and the thresholds that apply."""
    po_rows = inputs.playoff_scored(spark, tables_dir)
    po_all = skill.whiff_skill_aggregate(po_rows, ["pitcher"]).filter(F.col("n_swings") >= 1)
    key = "_one"
    parts = [
        rs.agg(F.count(F.lit(1)).alias("rs_pitchers"), F.sum("n_pitches").alias("rs_pitches"),
               F.sum("n_swings").alias("rs_swings")),
        po.agg(F.count(F.lit(1)).alias("po_pitchers")),
        po_all.agg(F.sum("n_pitches").alias("po_pitches"), F.sum("n_swings").alias("po_swings")),
        comparison.agg(F.count(F.lit(1)).alias("compared")),
    ]
    out = parts[0].withColumn(key, F.lit(1))
    for p in parts[1:]:
        out = out.join(p.withColumn(key, F.lit(1)), key, "inner")
    out = out.select(
        F.col("rs_pitchers").cast("long"), F.coalesce(F.col("rs_pitches"), F.lit(0)).cast("long").alias("rs_pitches"),
        F.coalesce(F.col("rs_swings"), F.lit(0)).cast("long").alias("rs_swings"),
        F.col("po_pitchers").cast("long"), F.coalesce(F.col("po_pitches"), F.lit(0)).cast("long").alias("po_pitches"),
        F.coalesce(F.col("po_swings"), F.lit(0)).cast("long").alias("po_swings"),
        F.col("compared").cast("long"),
        F.lit(SEASON_MIN_PITCHES).alias("rs_min_pitches"), F.lit(PLAYOFF_MIN_PITCHES).alias("po_min_pitches"))
    return write_stage(out, "publication_totals")


def refresh_playoff_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The playoff pitch set rebuilt from all pulls, latest copy winning; overwritten whole."""
    return write_stage(history.refresh_window(tables.pitch_events(spark, tables_dir)), "playoff_pitches")


# Reference SQL (DuckDB): playoff rows (latest copy), the playoff leaderboard, the
# season leaderboard and their comparison.
PLAYOFF_BOARD_SQL = season.SEASON_BOARD_SQL + f""",
po_pitches AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_pk, at_bat_number, pitch_number
                                 ORDER BY loaded_at DESC, extract_id DESC) AS _rn
    FROM pitch_events WHERE game_type IN ('F', 'D', 'L', 'W') AND game_date >= DATE '2024-01-01')
  WHERE _rn = 1),
po_labeled AS (SELECT *, {inputs.LABELS_SQL} FROM po_pitches WHERE {inputs.DECISION_SQL}),
{inputs.scores_sql("whiff-2024.10", "po_scores")},
po_rows AS (
  SELECT l.*, s.swing_prob, s.whiff_prob_raw, s.whiff_prob_cal
  FROM po_labeled l JOIN po_scores s USING (game_pk, at_bat_number, pitch_number)
  WHERE l.y_swing IS NOT NULL AND {inputs.GEOMETRY_SQL}),
{season.board_sql("po_rows", 50, "po_board0")},
rs_teams AS (
  SELECT pitcher AS pitcher_id,
         arg_max(CASE WHEN inning_topbot = 'Top' THEN home_team ELSE away_team END,
                 (game_date, game_pk, at_bat_number, pitch_number, loaded_at, extract_id)) AS team
  FROM season GROUP BY 1),
po_board AS (
  SELECT b.position, b.pitcher_id, b.name, coalesce(b.team, t.team, 'UNK') AS team, b.n_pitches,
         b.n_swings, b.actual_whiff_rate, b.expected_whiff_rate, b.whiff_skill, b.percentile,
         coalesce(r.n_pitches, 0) AS rs_pitches, coalesce(r.n_pitches, 0) >= 250 AS rs_qualified,
         CASE WHEN b.n_pitches < 100 THEN 'low' WHEN b.n_pitches < 200 THEN 'medium' ELSE 'high' END
           AS confidence
  FROM po_board0 b LEFT JOIN rs_teams t USING (pitcher_id) LEFT JOIN season_board r USING (pitcher_id)),
cmp0 AS (
  SELECT p.pitcher_id, p.name, p.team, r.n_pitches AS rs_pitches, p.n_pitches AS po_pitches,
         round_even(r.whiff_skill, 4) AS rs_skill, round_even(p.whiff_skill, 4) AS po_skill,
         p.whiff_skill - round_even(r.whiff_skill, 4) AS delta, p.whiff_skill AS po_raw, p.confidence
  FROM po_board p JOIN season_board r USING (pitcher_id)),
comparison AS (
  SELECT CAST(row_number() OVER (ORDER BY abs(round_even(delta, 4)) DESC, po_raw DESC, po_pitches DESC,
                                 pitcher_id) AS INTEGER) AS rank,
         pitcher_id, name, team, rs_pitches, po_pitches, rs_skill, po_skill,
         round_even(delta, 4) AS skill_delta,
         CASE WHEN delta > 0.05 THEN 'big_riser' WHEN delta > 0.02 THEN 'riser'
              WHEN delta >= -0.02 THEN 'neutral' WHEN delta >= -0.05 THEN 'faller' ELSE 'big_faller' END
           AS category, confidence
  FROM cmp0)"""

PLAYOFF_LEADERBOARD_SQL = "WITH " + PLAYOFF_BOARD_SQL + "\nSELECT * FROM po_board"

PLAYOFF_COMPARISON_SQL = "WITH " + PLAYOFF_BOARD_SQL + "\nSELECT * FROM comparison"

TOP_MOVERS_SQL = "WITH " + PLAYOFF_BOARD_SQL + """,
m AS (
  SELECT CASE WHEN skill_delta > 0 THEN 'up' ELSE 'down' END AS direction, *
  FROM comparison WHERE skill_delta <> 0),
p AS (SELECT *, CAST(row_number() OVER (PARTITION BY direction ORDER BY rank) AS INTEGER) AS place FROM m)
SELECT direction, place, pitcher_id, name, skill_delta, rank FROM p WHERE place <= 5"""

PUBLICATION_TOTALS_SQL = "WITH " + PLAYOFF_BOARD_SQL + """,
po_all AS (
  SELECT pitcher, count(*) AS n, count(*) FILTER (WHERE y_swing = 1) AS s FROM po_rows GROUP BY 1
  HAVING count(*) FILTER (WHERE y_swing = 1) >= 1)
SELECT (SELECT count(*) FROM season_board) AS rs_pitchers,
       (SELECT coalesce(sum(n_pitches), 0) FROM season_board)::BIGINT AS rs_pitches,
       (SELECT coalesce(sum(n_swings), 0) FROM season_board)::BIGINT AS rs_swings,
       (SELECT count(*) FROM po_board) AS po_pitchers,
       (SELECT coalesce(sum(n), 0) FROM po_all)::BIGINT AS po_pitches,
       (SELECT coalesce(sum(s), 0) FROM po_all)::BIGINT AS po_swings,
       (SELECT count(*) FROM comparison) AS compared, 250 AS rs_min_pitches, 50 AS po_min_pitches"""

REFRESH_PLAYOFF_WINDOW_SQL = """
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY game_pk, at_bat_number, pitch_number
                               ORDER BY loaded_at DESC, extract_id DESC) AS _rn
  FROM pitch_events WHERE game_type IN ('F', 'D', 'L', 'W') AND game_date >= DATE '2024-01-01')
WHERE _rn = 1"""
