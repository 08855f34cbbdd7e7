"""Season jobs: the whiff-skill leaderboard and everything derived from it.

The leaderboard answers: which pitchers get batters to swing and miss more often
than the pitches alone predict? Expected whiff rate is the mean calibrated model
score over a pitcher's swings; skill is actual minus expected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchlens.config import (
    BATTER_MIN_SWINGS, BREAKDOWN_MIN_PITCHES, PITCHER_MIN_SWINGS, SEASON_MIN_PITCHES,
    SKILL_BAND_EDGE, ZONE_MIN_PITCHES, ZONE_ORDER,
)
from pitchlens.functions.features import handedness_features, zone_grid
from pitchlens.operators import dims, documents, skill
from pitchlens.plans import inputs
from pitchlens.sources import tables
from pitchlens.sources.stages import write_stage

BOARD_COLUMNS = ("position", "pitcher_id", "name", "team", "n_pitches", "n_swings",
                 "actual_whiff_rate", "expected_whiff_rate", "whiff_skill", "percentile")
RATE_COLUMNS = ("actual_whiff_rate", "expected_whiff_rate", "whiff_skill")


def qualified_pitchers(rows: DataFrame, min_pitches: int) -> DataFrame:
    """Counts, rates and latest pitching team (null if none) per qualified pitcher, in one grouped pass."""
    agg = skill.whiff_skill_aggregate(rows, ["pitcher"], extra=[dims.latest_team_agg("team")])
    return skill.qualify(agg, min_pitches=min_pitches, min_swings=1).select(
        F.col("pitcher").alias("pitcher_id"), "n_pitches", "n_swings",
        F.col("actual").alias("actual_whiff_rate"), F.col("expected").alias("expected_whiff_rate"),
        F.col("skill").alias("whiff_skill"), "team")


def build_leaderboard(spark: SparkSession, tables_dir: str, rows: DataFrame, min_pitches: int) -> DataFrame:
    """Qualified pitchers of scored rows, with percentile, position, name and team.

    The ranking is written, and names are joined onto the written rows.
    """
    board = skill.rank_players(qualified_pitchers(rows, min_pitches), skill.leaderboard_order(), "whiff_skill")
    return dims.attach_names(board, tables.player_names(spark, tables_dir), tables.pitch_events(spark, tables_dir))


def compute_season_leaderboard(spark: SparkSession, tables_dir: str,
                               min_pitches: int = SEASON_MIN_PITCHES) -> DataFrame:
    rows = inputs.season_scored(spark, tables_dir)
    board = build_leaderboard(spark, tables_dir, rows, min_pitches)
    return board.withColumn("team", F.coalesce(F.col("team"), F.lit("UNK"))).select(*BOARD_COLUMNS)


def season_leaderboard(spark: SparkSession, tables_dir: str,
                       min_pitches: int = SEASON_MIN_PITCHES) -> DataFrame:
    """Regular-season pitchers ranked by whiff skill; table written, document published."""
    board = write_stage(compute_season_leaderboard(spark, tables_dir, min_pitches), "season_leaderboard")
    documents.publish(spark, [season_document(board, min_pitches)])
    return board


def season_document(board: DataFrame, min_pitches: int = SEASON_MIN_PITCHES) -> documents.Document:
    header = {"season": 2024, "period": "regular_season", "min_pitches": min_pitches}
    return documents.leaderboard("pitchers_2024", board, header, RATE_COLUMNS)


def sort_leaderboard(spark: SparkSession, tables_dir: str, column: str = "team", ascending: bool = True) -> DataFrame:
    """The season leaderboard numbered (`place`) by any of its columns, as a browsing user would sort it."""
    board = compute_season_leaderboard(spark, tables_dir)
    return skill.sort_leaderboard(board, column, ascending).select("place", *BOARD_COLUMNS)


def _board_pitchers(board: DataFrame) -> DataFrame:
    return board.select(F.col("pitcher_id").alias("pitcher"))


def pitch_type_breakdown(spark: SparkSession, tables_dir: str, board: DataFrame | None = None,
                         min_pitches: int = BREAKDOWN_MIN_PITCHES) -> DataFrame:
    """Whiff skill of each qualified pitcher per recorded pitch type."""
    board = board if board is not None else compute_season_leaderboard(spark, tables_dir)
    rows = inputs.season_scored(spark, tables_dir).filter(F.col("pitch_type").isNotNull())
    rows = rows.join(_board_pitchers(board), "pitcher", "left_semi")
    agg = skill.whiff_skill_aggregate(rows, ["pitcher", "pitch_type"])
    agg = skill.qualify(agg, min_pitches=min_pitches, min_swings=1)
    return agg.select("pitcher", "pitch_type", "n_pitches", "n_swings",
                      F.col("actual").alias("whiff_rate"), "expected", "skill")


def zone_breakdown(spark: SparkSession, tables_dir: str, board: DataFrame | None = None,
                   min_pitches: int = ZONE_MIN_PITCHES) -> DataFrame:
    """Nine batter-relative zone cells per qualified pitcher, empty cells included."""
    board = board if board is not None else compute_season_leaderboard(spark, tables_dir)
    rows = zone_grid(handedness_features(inputs.season_scored(spark, tables_dir)))
    rows = rows.join(_board_pitchers(board), "pitcher", "left_semi")
    stats = skill.whiff_skill_aggregate(rows, ["pitcher", "zone_id"])
    cells = _board_pitchers(board).select(
        "pitcher", F.explode(F.array(*[F.lit(z) for z in ZONE_ORDER])).alias("zone_id"))
    dense = cells.join(stats, ["pitcher", "zone_id"], "left")
    n_p = F.coalesce(F.col("n_pitches"), F.lit(0)).cast("long")
    n_s = F.coalesce(F.col("n_swings"), F.lit(0)).cast("long")
    shown = (n_p >= min_pitches) & (n_s > 0)
    return dense.select(
        "pitcher", "zone_id", n_p.alias("n_pitches"), n_s.alias("n_swings"),
        F.when(shown, F.col("actual")).alias("whiff_rate"),
        F.when(shown, F.col("expected")).alias("expected"),
        F.when(shown, F.col("skill")).alias("skill"))


def _player_skill(rows: DataFrame, key: str, min_swings: int, sign: int, skill_col: str) -> DataFrame:
    swings = rows.filter(F.col("y_swing") == 1)
    agg = skill.whiff_skill_aggregate(swings, [key], raw="whiff_prob_raw", sign=sign)
    agg = agg.filter(F.col("n_swings") >= min_swings)
    out = agg.select(
        key, "n_swings", F.col("actual").alias("actual_whiff_rate"),
        F.col("expected").alias("expected_whiff_rate"), F.col("expected_raw").alias("expected_whiff_raw"),
        F.col("skill").alias(skill_col),
        skill.std_error(F.col("actual"), F.col("n_swings")).alias("std_error"))
    return skill.average_rank_percentile(out, skill_col)


def batter_contact_skill(spark: SparkSession, tables_dir: str,
                         min_swings: int = BATTER_MIN_SWINGS) -> DataFrame:
    """Per batter, how much less often they whiff than the model expects."""
    out = _player_skill(inputs.season_scored(spark, tables_dir), "batter", min_swings, -1, "contact_skill")
    return write_stage(out, "batter_skill")


def pitcher_whiff_skill(spark: SparkSession, tables_dir: str,
                        min_swings: int = PITCHER_MIN_SWINGS) -> DataFrame:
    """Per pitcher, how much more often batters whiff than expected, with standard error."""
    out = _player_skill(inputs.season_scored(spark, tables_dir), "pitcher", min_swings, 1, "whiff_skill")
    return write_stage(out, "pitcher_skill")


def player_skill_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per role (batter, pitcher): how widely qualified players' skill spreads.

    One row per role: qualified players, mean, sample spread, minimum and maximum
    skill, and the correlation of expected with actual whiff rates (null below two
    players or when either rate is constant). Each role is a grouped aggregate of
    the scored swings (partial aggregation before the shuffle), then a one-row summary.
    """
    swings = inputs.season_scored(spark, tables_dir).filter(F.col("y_swing") == 1)
    roles = (("batter", BATTER_MIN_SWINGS, -1), ("pitcher", PITCHER_MIN_SWINGS, 1))
    out = None
    for role, min_swings, sign in roles:
        players = skill.whiff_skill_aggregate(swings, [role], sign=sign).filter(F.col("n_swings") >= min_swings)
        n = F.count(F.lit(1))
        sd_e, sd_a = F.stddev_samp("expected"), F.stddev_samp("actual")
        corr = F.try_divide(F.covar_samp("expected", "actual"), sd_e * sd_a)
        row = players.agg(
            n.alias("n_players"), F.avg("skill").alias("mean_skill"),
            F.when(n >= 2, F.stddev_samp("skill")).alias("sd_skill"),
            F.min("skill").alias("min_skill"), F.max("skill").alias("max_skill"),
            F.when(n >= 2, corr).alias("corr_expected_actual"))
        row = row.select(F.lit(role).alias("role"), F.lit(min_swings).alias("min_swings"), *row.columns)
        out = row if out is None else out.unionByName(row)
    return out


def population_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and score distribution of the season's scored swings."""
    swings = inputs.season_scored(spark, tables_dir).filter(F.col("y_swing") == 1)
    return swings.agg(
        F.count(F.lit(1)).alias("rows"), F.min("game_date").alias("min_date"),
        F.max("game_date").alias("max_date"), F.count_distinct("batter").alias("n_batters"),
        F.count_distinct("pitcher").alias("n_pitchers"),
        F.avg(F.col("y_whiff").cast("double")).alias("actual_whiff_rate"),
        F.avg("whiff_prob_raw").alias("mean_raw"), F.stddev_pop("whiff_prob_raw").alias("sd_raw"),
        F.avg("whiff_prob_cal").alias("mean_cal"), F.stddev_pop("whiff_prob_cal").alias("sd_cal"))


def summarize_skill(board: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))
    sd_e, sd_a = F.stddev_samp("expected_whiff_rate"), F.stddev_samp("actual_whiff_rate")
    corr = F.try_divide(F.covar_samp("expected_whiff_rate", "actual_whiff_rate"), sd_e * sd_a)
    return board.agg(
        n.alias("n"), F.avg("whiff_skill").alias("mean_skill"),
        F.when(n >= 2, F.stddev_samp("whiff_skill")).alias("sd_skill"),
        F.min("whiff_skill").alias("min_skill"), F.max("whiff_skill").alias("max_skill"),
        F.when(n >= 2, corr).alias("corr_expected_actual"))


def skill_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary statistics of season whiff skill; summary document published."""
    out = write_stage(summarize_skill(compute_season_leaderboard(spark, tables_dir)), "skill_summary")
    documents.publish(spark, [documents.summary("skill_summary", out)])
    return out


def bands(board: DataFrame) -> DataFrame:
    s, p = F.col("whiff_skill"), F.col("percentile")
    skill_band = (F.when(s > SKILL_BAND_EDGE, F.lit("positive"))
                  .when(s < -SKILL_BAND_EDGE, F.lit("negative")).otherwise(F.lit("neutral")))
    pct_band = (F.when(p >= 75, F.lit("top")).when(p >= 50, F.lit("upper"))
                .when(p >= 25, F.lit("lower")).otherwise(F.lit("bottom")))
    return board.select("pitcher_id", "whiff_skill", "percentile",
                        skill_band.alias("skill_band"), pct_band.alias("percentile_band"))


def skill_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skill sign band and percentile quartile band of each season pitcher."""
    return bands(compute_season_leaderboard(spark, tables_dir))


def search(board: DataFrame, text: str | None = None, team: str | None = None,
           min_pitches: int | None = None) -> DataFrame:
    """Literal, case-insensitive name substring; exact team; minimum pitches."""
    cond = F.lit(True)
    if text is not None and text.strip() != "":
        cond = cond & (F.instr(F.lower(F.col("name")), F.lit(text.lower())) > 0)
    if team is not None and team.strip() != "":
        cond = cond & (F.col("team") == F.lit(team))
    if min_pitches is not None:
        cond = cond & (F.col("n_pitches") >= F.lit(min_pitches))
    return board.filter(cond)


def search_leaderboard(spark: SparkSession, tables_dir: str, text: str | None = None,
                       team: str | None = None, min_pitches: int | None = None) -> DataFrame:
    """The season leaderboard filtered as a browsing user would filter it."""
    return search(compute_season_leaderboard(spark, tables_dir), text, team, min_pitches)


def top_bottom(board: DataFrame, k: int = 5, order=None) -> DataFrame:
    order = order or skill.leaderboard_order()
    ranked = board.withColumn("_pos", F.row_number().over(Window.orderBy(*order))).withColumn(
        "_n", F.count(F.lit(1)).over(Window.partitionBy(F.lit(1))))
    top = ranked.filter(F.col("_pos") <= k).withColumn("list", F.lit("top")).withColumn(
        "place", F.col("_pos"))
    offset = F.greatest(F.col("_n") - F.lit(k), F.lit(0))
    bottom = ranked.filter(F.col("_pos") > offset).withColumn("list", F.lit("bottom")).withColumn(
        "place", (F.col("_pos") - offset).cast("int"))
    return top.unionByName(bottom)


def top_bottom_pitchers(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k best and k worst pitchers by season whiff skill."""
    out = top_bottom(compute_season_leaderboard(spark, tables_dir), k)
    return out.select("list", F.col("place").cast("int"), "pitcher_id", "name", "whiff_skill", "n_pitches")


def top_bottom_players(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k best and k worst qualified batters (contact skill) and pitchers (whiff skill).

    Players are ranked by skill, then more swings, then the smaller id; places of the
    bottom list count from its first row, so place k is the last player.
    """
    swings = inputs.season_scored(spark, tables_dir).filter(F.col("y_swing") == 1)
    out = None
    for role, min_swings, sign in (("batter", BATTER_MIN_SWINGS, -1), ("pitcher", PITCHER_MIN_SWINGS, 1)):
        players = skill.whiff_skill_aggregate(swings, [role], sign=sign).filter(F.col("n_swings") >= min_swings)
        order = [F.col("skill").desc(), F.col("n_swings").desc(), F.col(role).asc()]
        rows = top_bottom(players, k, order).select(
            F.lit(role).alias("role"), "list", F.col("place").cast("int").alias("place"),
            F.col(role).alias("player_id"), "n_swings", "skill")
        out = rows if out is None else out.unionByName(rows)
    return out


def pitcher_latest_team(spark: SparkSession, tables_dir: str, game_types=("R",),
                        since=None, until=None) -> DataFrame:
    """Each pitcher's latest pitching team in a period (default the 2024 regular season)."""
    import datetime as dt
    since = since or dt.date(2024, 1, 1)
    until = until or dt.date(2024, 12, 31)
    ev = tables.pitch_events(spark, tables_dir).filter(
        F.col("game_type").isin(*game_types) & F.col("game_date").between(F.lit(since), F.lit(until)))
    return dims.latest_team(ev, date_out="last_date")


def resolve_pitcher_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display name of every pitcher; the extended name cache is written."""
    ev = tables.pitch_events(spark, tables_dir)
    cache = tables.player_names(spark, tables_dir)
    ids = ev.select(F.col("pitcher").alias("pitcher_id")).distinct()
    resolved = write_stage(dims.resolve_names(ids, cache, ev), "pitcher_names")
    write_stage(dims.extend_name_cache(cache, resolved), "name_cache")
    return resolved


def board_sql(rows: str, min_pitches: int, out: str) -> str:
    """CTEs of a whiff-skill leaderboard named `out` over scored rows in CTE `rows`."""
    return f"""{out}_agg AS (
  SELECT pitcher AS pitcher_id, count(*) AS n_pitches,
         count(*) FILTER (WHERE y_swing = 1) AS n_swings,
         avg(CASE WHEN y_swing = 1 THEN y_whiff END) AS actual_whiff_rate,
         avg(CASE WHEN y_swing = 1 THEN whiff_prob_cal END) AS expected_whiff_rate
  FROM {rows} GROUP BY 1),
{out}_q AS (
  SELECT *, actual_whiff_rate - expected_whiff_rate AS whiff_skill FROM {out}_agg
  WHERE n_pitches >= {min_pitches} AND n_swings >= 1),
{out}_ranked AS (
  SELECT *,
    CAST(round_even((rank() OVER (ORDER BY whiff_skill)
                     + (count(*) OVER (PARTITION BY whiff_skill) - 1) / 2.0)
                    / count(*) OVER () * 100, 0) AS INTEGER) AS percentile,
    CAST(row_number() OVER (ORDER BY whiff_skill DESC, n_pitches DESC, pitcher_id) AS INTEGER) AS position
  FROM {out}_q),
{out}_ids AS (SELECT pitcher_id FROM {out}_q),
{inputs.names_sql(out + "_ids", out + "_names")},
{out}_teams AS (
  SELECT pitcher AS pitcher_id,
         arg_max(CASE WHEN inning_topbot = 'Top' THEN home_team ELSE away_team END,
                 (game_date, game_pk, at_bat_number, pitch_number, loaded_at, extract_id)) AS team
  FROM {rows} GROUP BY 1),
{out} AS (
  SELECT r.position, r.pitcher_id, n.name, t.team, r.n_pitches, r.n_swings,
         r.actual_whiff_rate, r.expected_whiff_rate, r.whiff_skill, r.percentile
  FROM {out}_ranked r LEFT JOIN {out}_names n USING (pitcher_id) LEFT JOIN {out}_teams t USING (pitcher_id))"""


# Reference SQL (DuckDB) of the season leaderboard over the input tables.
SEASON_BOARD_SQL = inputs.SEASON_SCORED_SQL + ",\n" + board_sql("season", 250, "season_board")

SEASON_LEADERBOARD_SQL = "WITH " + SEASON_BOARD_SQL + """
SELECT position, pitcher_id, name, coalesce(team, 'UNK') AS team, n_pitches, n_swings,
       actual_whiff_rate, expected_whiff_rate, whiff_skill, percentile FROM season_board"""

_SEASON = "WITH " + SEASON_BOARD_SQL

PITCH_TYPE_BREAKDOWN_SQL = _SEASON + """
SELECT pitcher, pitch_type, count(*) AS n_pitches, count(*) FILTER (WHERE y_swing = 1) AS n_swings,
       avg(CASE WHEN y_swing = 1 THEN y_whiff END) AS whiff_rate,
       avg(CASE WHEN y_swing = 1 THEN whiff_prob_cal END) AS expected,
       avg(CASE WHEN y_swing = 1 THEN y_whiff END) - avg(CASE WHEN y_swing = 1 THEN whiff_prob_cal END) AS skill
FROM season WHERE pitch_type IS NOT NULL AND pitcher IN (SELECT pitcher_id FROM season_board)
GROUP BY 1, 2 HAVING count(*) >= 20 AND count(*) FILTER (WHERE y_swing = 1) >= 1"""

ZONE_BREAKDOWN_SQL = _SEASON + f""",
z AS (
  SELECT *, (CASE WHEN plate_z < 2 THEN 'low' WHEN plate_z >= 3 THEN 'high' ELSE 'middle' END) || '_' ||
            (CASE WHEN plate_x * {inputs.sign_sql('stand')} < -0.27 THEN 'inside'
                  WHEN plate_x * {inputs.sign_sql('stand')} >= 0.27 THEN 'away' ELSE 'middle' END) AS zone_id
  FROM season),
st AS (
  SELECT pitcher, zone_id, count(*) AS n, count(*) FILTER (WHERE y_swing = 1) AS s,
         avg(CASE WHEN y_swing = 1 THEN y_whiff END) AS w, avg(CASE WHEN y_swing = 1 THEN whiff_prob_cal END) AS e
  FROM z GROUP BY 1, 2),
cells AS (
  SELECT b.pitcher_id AS pitcher, c.zone_id
  FROM season_board b, (VALUES {", ".join(f"('{z}')" for z in ZONE_ORDER)}) c(zone_id))
SELECT c.pitcher, c.zone_id, coalesce(st.n, 0) AS n_pitches, coalesce(st.s, 0) AS n_swings,
       CASE WHEN coalesce(st.n, 0) >= 10 AND coalesce(st.s, 0) > 0 THEN st.w END AS whiff_rate,
       CASE WHEN coalesce(st.n, 0) >= 10 AND coalesce(st.s, 0) > 0 THEN st.e END AS expected,
       CASE WHEN coalesce(st.n, 0) >= 10 AND coalesce(st.s, 0) > 0 THEN st.w - st.e END AS skill
FROM cells c LEFT JOIN st USING (pitcher, zone_id)"""


def _player_skill_sql(key: str, min_swings: int, skill_col: str, sign: str) -> str:
    return _SEASON + f""",
p AS (
  SELECT {key}, count(*) AS n_swings, avg(y_whiff) AS actual_whiff_rate,
         avg(whiff_prob_cal) AS expected_whiff_rate, avg(whiff_prob_raw) AS expected_whiff_raw
  FROM season WHERE y_swing = 1 GROUP BY 1 HAVING count(*) >= {min_swings}),
q AS (SELECT *, {sign} AS {skill_col},
             sqrt(actual_whiff_rate * (1 - actual_whiff_rate) / n_swings) AS std_error FROM p)
SELECT *, CAST(round_even((rank() OVER (ORDER BY {skill_col})
                           + (count(*) OVER (PARTITION BY {skill_col}) - 1) / 2.0)
                          / count(*) OVER () * 100, 0) AS INTEGER) AS percentile
FROM q"""


BATTER_CONTACT_SKILL_SQL = _player_skill_sql("batter", 50, "contact_skill",
                                             "expected_whiff_rate - actual_whiff_rate")
PITCHER_WHIFF_SKILL_SQL = _player_skill_sql("pitcher", 100, "whiff_skill",
                                            "actual_whiff_rate - expected_whiff_rate")

PLAYER_SKILL_REPORT_SQL = _SEASON + """,
sw AS (SELECT * FROM season WHERE y_swing = 1),
b AS (SELECT batter, avg(whiff_prob_cal) AS e, avg(y_whiff) AS a, avg(whiff_prob_cal) - avg(y_whiff) AS s
      FROM sw GROUP BY 1 HAVING count(*) >= 50),
p AS (SELECT pitcher, avg(whiff_prob_cal) AS e, avg(y_whiff) AS a, avg(y_whiff) - avg(whiff_prob_cal) AS s
      FROM sw GROUP BY 1 HAVING count(*) >= 100),
r AS (SELECT 'batter' AS role, 50 AS min_swings, * EXCLUDE (batter) FROM b
      UNION ALL SELECT 'pitcher', 100, * EXCLUDE (pitcher) FROM p)
SELECT role, min_swings, count(s) AS n_players, avg(s) AS mean_skill,
       CASE WHEN count(s) >= 2 THEN stddev_samp(s) END AS sd_skill, min(s) AS min_skill, max(s) AS max_skill,
       CASE WHEN count(s) >= 2 AND stddev_samp(e) > 0 AND stddev_samp(a) > 0
            THEN covar_samp(e, a) / (stddev_samp(e) * stddev_samp(a)) END AS corr_expected_actual
FROM (SELECT 'batter' AS role, 50 AS min_swings UNION ALL SELECT 'pitcher', 100) roles
LEFT JOIN r USING (role, min_swings)
GROUP BY 1, 2"""

TOP_BOTTOM_PLAYERS_SQL = _SEASON + """,
sw AS (SELECT * FROM season WHERE y_swing = 1),
p AS (
  SELECT 'batter' AS role, batter AS player_id, count(*) AS n_swings,
         avg(whiff_prob_cal) - avg(y_whiff) AS skill
  FROM sw GROUP BY batter HAVING count(*) >= 50
  UNION ALL
  SELECT 'pitcher', pitcher, count(*), avg(y_whiff) - avg(whiff_prob_cal)
  FROM sw GROUP BY pitcher HAVING count(*) >= 100),
r AS (SELECT *, row_number() OVER (PARTITION BY role ORDER BY skill DESC, n_swings DESC, player_id) AS pos,
             count(*) OVER (PARTITION BY role) AS n FROM p)
SELECT role, 'top' AS list, CAST(pos AS INTEGER) AS place, player_id, n_swings, skill FROM r WHERE pos <= 5
UNION ALL
SELECT role, 'bottom', CAST(pos - greatest(n - 5, 0) AS INTEGER), player_id, n_swings, skill
FROM r WHERE pos > greatest(n - 5, 0)"""

POPULATION_SUMMARY_SQL = _SEASON + """
SELECT count(*) AS rows, min(game_date) AS min_date, max(game_date) AS max_date,
       count(DISTINCT batter) AS n_batters, count(DISTINCT pitcher) AS n_pitchers,
       avg(y_whiff) AS actual_whiff_rate, avg(whiff_prob_raw) AS mean_raw, stddev_pop(whiff_prob_raw) AS sd_raw,
       avg(whiff_prob_cal) AS mean_cal, stddev_pop(whiff_prob_cal) AS sd_cal
FROM season WHERE y_swing = 1"""

SKILL_SUMMARY_SQL = _SEASON + """
SELECT count(*) AS n, avg(whiff_skill) AS mean_skill,
       CASE WHEN count(*) >= 2 THEN stddev_samp(whiff_skill) END AS sd_skill,
       min(whiff_skill) AS min_skill, max(whiff_skill) AS max_skill,
       CASE WHEN count(*) >= 2 AND stddev_samp(expected_whiff_rate) > 0 AND stddev_samp(actual_whiff_rate) > 0
            THEN covar_samp(expected_whiff_rate, actual_whiff_rate)
                 / (stddev_samp(expected_whiff_rate) * stddev_samp(actual_whiff_rate)) END AS corr_expected_actual
FROM season_board"""

SKILL_BANDS_SQL = _SEASON + """
SELECT pitcher_id, whiff_skill, percentile,
       CASE WHEN whiff_skill > 0.005 THEN 'positive' WHEN whiff_skill < -0.005 THEN 'negative' ELSE 'neutral' END
         AS skill_band,
       CASE WHEN percentile >= 75 THEN 'top' WHEN percentile >= 50 THEN 'upper' WHEN percentile >= 25 THEN 'lower'
            ELSE 'bottom' END AS percentile_band
FROM season_board"""

SEARCH_LEADERBOARD_SQL = SEASON_LEADERBOARD_SQL

TOP_BOTTOM_PITCHERS_SQL = _SEASON + """,
r AS (SELECT *, count(*) OVER () AS n FROM season_board)
SELECT 'top' AS list, position AS place, pitcher_id, name, whiff_skill, n_pitches FROM r WHERE position <= 5
UNION ALL
SELECT 'bottom', CAST(position - greatest(n - 5, 0) AS INTEGER), pitcher_id, name, whiff_skill, n_pitches
FROM r WHERE position > greatest(n - 5, 0)"""

PITCHER_LATEST_TEAM_SQL = """
SELECT pitcher,
       arg_max(CASE WHEN inning_topbot = 'Top' THEN home_team ELSE away_team END,
               (game_date, game_pk, at_bat_number, pitch_number, loaded_at, extract_id)) AS team,
       max(game_date) AS last_date
FROM pitch_events WHERE game_type = 'R' AND game_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
GROUP BY 1"""

RESOLVE_PITCHER_NAMES_SQL = "WITH ids AS (SELECT DISTINCT pitcher AS pitcher_id FROM pitch_events),\n" + \
    inputs.names_sql("ids", "names") + "\nSELECT pitcher_id, name, source FROM names"
