"""Labeling and feature jobs over regular-season pitches.

Feature jobs share one input: regular-season first copies, labeled, decisions
only, with complete geometry. Every feature is a native column expression, so
each job is one scan, one dedupe exchange on the pitch key, and one projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlens.config import CLUSTER_COLUMNS, MEDIAN_FILL_COLUMNS, PITCH_KEY, REGULAR_SEASON, TRAIN_END, VAL_END
from pitchlens.functions import features as X
from pitchlens.functions import labels as L
from pitchlens.operators import ranks
from pitchlens.plans import inputs
from pitchlens.sources import history, tables
from pitchlens.sources.stages import write_stage

LABEL_COLUMNS = (*PITCH_KEY, "game_date", "pitcher", "batter", "target_raw", "y_swing", "y_whiff", "split")


def label_regular_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Swing/take and whiff/contact labels and modelling period; split dates checked."""
    labeled = inputs.labeled_season(spark, tables_dir)
    span = labeled.agg(F.min("game_date").alias("lo"), F.max("game_date").alias("hi")).first()
    if span["lo"] is not None:
        L.check_split_dates(span["lo"], TRAIN_END, VAL_END, span["hi"])
    return write_stage(labeled.select(*LABEL_COLUMNS), "labeled_pitches")


def feature_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labeled regular-season decisions with complete geometry (NaN counts as null)."""
    return inputs.geometry_gate(inputs.labeled_season(spark, tables_dir))


LOCATION_STEPS = (X.handedness_features, X.in_zone, X.zone_distance, X.zone_relative_height, X.zone_grid)
LOCATION_COLUMNS = ("plate_x_batter", "in_zone", "x_out_mag", "z_out_signed", "zone_out_dist", "zone_height",
                    "plate_z_rel", "zone_id")
GAME_STATE_STEPS = (X.count_features, X.runner_features, X.score_features, X.handedness_features)
GAME_STATE_COLUMNS = ("count_state", "two_strikes", "runner_on_1b", "runner_on_2b", "runner_on_3b", "any_runner_on",
                      "risp", "bases_loaded", "batting_score_diff", "score_bucket", "same_side")
FLIGHT_STEPS = (X.handedness_features, X.spin_axis_features, X.flight_features, X.approach_features, X.accel_magnitude)
FLIGHT_COLUMNS = ("pfx_x_norm", "spin_axis_sin", "spin_axis_cos", "time_to_plate", "late_break_z", "late_break_x",
                  "approach_angle_z", "approach_angle_x", "accel_magnitude")
FEATURE_COLUMNS = LOCATION_COLUMNS + GAME_STATE_COLUMNS + FLIGHT_COLUMNS


def derive_features(df: DataFrame, steps=tuple(dict.fromkeys(LOCATION_STEPS + GAME_STATE_STEPS + FLIGHT_STEPS))) -> DataFrame:
    """`df` with the columns that each of the steps adds."""
    for step in steps:
        df = step(df)
    return df


def location_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mirrored position, zone membership and distance, relative height and zone cell."""
    return derive_features(feature_rows(spark, tables_dir), LOCATION_STEPS).select(*PITCH_KEY, *LOCATION_COLUMNS)


def game_state_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, two strikes, runners, batting-side score difference and bucket, same side."""
    df = derive_features(feature_rows(spark, tables_dir), GAME_STATE_STEPS).select(*PITCH_KEY, *GAME_STATE_COLUMNS)
    return df.withColumn("batting_score_diff", F.col("batting_score_diff").cast("int"))


def flight_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised movement, spin-axis components, time to plate, late break, slopes, accel."""
    return derive_features(feature_rows(spark, tables_dir), FLIGHT_STEPS).select(*PITCH_KEY, *FLIGHT_COLUMNS)


def model_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gated modelling rows with swing-dataset and whiff-dataset flags.

    Writes the base table and the two datasets, and checks label alignment: whiff
    labels exist exactly on swings, so the whiff dataset is as large as the swing
    count of the decision dataset.
    """
    rows = inputs.model_rows(spark, tables_dir)
    base = write_stage(rows, "model_base")
    write_stage(base.filter("in_step1"), "model_step1")
    write_stage(base.filter("in_step2"), "model_step2")
    from pitchlens.plans.quality import alignment
    check = alignment(base).first()
    if not check["aligned"]:
        raise ValueError(f"labels are not aligned: {check.asDict()}")
    return base.select(*PITCH_KEY, "split", "y_swing", "y_whiff", "in_step1", "in_step2")


def impute_medians(df: DataFrame, medians: DataFrame, columns=MEDIAN_FILL_COLUMNS) -> DataFrame:
    """Fill nulls with stored medians; the one-row medians table is broadcast by a key join."""
    m = medians.select(*[F.col(c).alias(f"_med_{c}") for c in columns]).withColumn("_k", F.lit(1))
    joined = df.withColumn("_k", F.lit(1)).join(F.broadcast(m), "_k", "inner")
    return joined.withColumns({c: F.coalesce(F.col(c), F.col(f"_med_{c}")) for c in columns}).drop(
        "_k", *[f"_med_{c}" for c in columns])


def impute_feature_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Optional measurements filled with exact medians over the gated modelling rows."""
    rows = inputs.model_rows(spark, tables_dir)
    medians = write_stage(ranks.medians(rows, MEDIAN_FILL_COLUMNS), "feature_medians")
    return impute_medians(rows, medians).select(*PITCH_KEY, *MEDIAN_FILL_COLUMNS)


def approx_feature_medians(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate medians (rank error well within 1% of n) for very large inputs."""
    rows = inputs.model_rows(spark, tables_dir)
    aggs = []
    for c in MEDIAN_FILL_COLUMNS:
        aggs += [F.count(c).alias(f"n_{c}"), F.percentile_approx(c, 0.5, accuracy).alias(f"m_{c}")]
    wide = rows.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("n_values"),
                 F.col(f"m_{c}").cast("double").alias("approx_median")) for c in MEDIAN_FILL_COLUMNS]))
    return wide.select(stacked.alias("_s")).select("_s.*")


def standardize_by_group(df: DataFrame, key: str, columns=CLUSTER_COLUMNS, learn_from: Column | None = None) -> DataFrame:
    """Z-scores within each group with the population deviation; constant columns give 0.

    With `learn_from`, only rows that meet it shape means and deviations; groups without any are left out.

    Group means and deviations come from one grouped aggregate (partial, map-side),
    joined back on the key, so a group holding a third of all rows is never gathered
    into one task.
    """
    learnt = df if learn_from is None else df.filter(learn_from)
    stats = learnt.groupBy(key).agg(*[F.avg(c).alias(f"_mu_{c}") for c in columns],
                                *[F.stddev_pop(c).alias(f"_sd_{c}") for c in columns])
    joined = df.join(stats, key, "inner")
    z = {}
    for c in columns:
        sd = F.col(f"_sd_{c}")
        z[f"z_{c}"] = F.when(sd > 0, (F.col(c) - F.col(f"_mu_{c}")) / sd).otherwise(F.lit(0.0))
    return joined.withColumns(z).drop(*[f"_mu_{c}" for c in columns], *[f"_sd_{c}" for c in columns])


def complete_cluster_rows(df: DataFrame, columns=CLUSTER_COLUMNS) -> DataFrame:
    return L.nan_to_null(df).filter(L.has_all(columns))


def standardize_by_pitcher(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sixteen clustering measurements z-scored within each pitcher."""
    season = history.first_copies(L.filter_game_types(tables.pitch_events(spark, tables_dir), REGULAR_SEASON))
    z = standardize_by_group(complete_cluster_rows(season), "pitcher")
    return z.select(*PITCH_KEY, "pitcher", *[f"z_{c}" for c in CLUSTER_COLUMNS])



_nn, _sg = inputs.nn_sql, inputs.sign_sql

# Reference SQL (DuckDB) of the label and feature jobs.
LABEL_REGULAR_SEASON_SQL = "WITH " + inputs.LABELED_SQL + """
SELECT game_pk, at_bat_number, pitch_number, game_date, pitcher, batter, target_raw, y_swing, y_whiff, split
FROM labeled"""

LOCATION_FEATURES_SQL = "WITH " + inputs.FEATURE_ROWS_SQL + f""",
f AS (
  SELECT *, plate_x * {_sg('stand')} AS plate_x_batter, greatest(abs(plate_x) - 0.83, 0) AS x_out_mag,
         greatest(plate_z - sz_top, 0) AS above, greatest(sz_bot - plate_z, 0) AS below FROM frows)
SELECT game_pk, at_bat_number, pitch_number, plate_x_batter,
       abs(plate_x) <= 0.83 AND plate_z >= sz_bot AND plate_z <= sz_top AS in_zone, x_out_mag,
       above - below AS z_out_signed, sqrt(x_out_mag * x_out_mag + greatest(above, below) ^ 2) AS zone_out_dist,
       sz_top - sz_bot AS zone_height,
       CASE WHEN sz_top - sz_bot <> 0 THEN (plate_z - sz_bot) / (sz_top - sz_bot) END AS plate_z_rel,
       (CASE WHEN plate_z < 2 THEN 'low' WHEN plate_z >= 3 THEN 'high' ELSE 'middle' END) || '_' ||
       (CASE WHEN plate_x_batter < -0.27 THEN 'inside' WHEN plate_x_batter >= 0.27 THEN 'away' ELSE 'middle' END)
         AS zone_id
FROM f"""

GAME_STATE_FEATURES_SQL = "WITH " + inputs.FEATURE_ROWS_SQL + """,
f AS (
  SELECT *, CASE WHEN inning_topbot = 'Top' THEN away_score - home_score ELSE home_score - away_score END AS d
  FROM frows)
SELECT game_pk, at_bat_number, pitch_number,
       CAST(balls AS VARCHAR) || '-' || CAST(strikes AS VARCHAR) AS count_state, strikes = 2 AS two_strikes,
       on_1b IS NOT NULL AS runner_on_1b, on_2b IS NOT NULL AS runner_on_2b, on_3b IS NOT NULL AS runner_on_3b,
       on_1b IS NOT NULL OR on_2b IS NOT NULL OR on_3b IS NOT NULL AS any_runner_on,
       on_2b IS NOT NULL OR on_3b IS NOT NULL AS risp,
       on_1b IS NOT NULL AND on_2b IS NOT NULL AND on_3b IS NOT NULL AS bases_loaded,
       CAST(d AS INTEGER) AS batting_score_diff,
       CASE WHEN d IS NULL THEN NULL WHEN d <= -5 THEN 'trail_5plus' WHEN d <= -3 THEN 'trail_4-3'
            WHEN d <= -1 THEN 'trail_2-1' WHEN d <= 0 THEN 'tied' WHEN d <= 2 THEN 'lead_1-2'
            WHEN d <= 4 THEN 'lead_3-4' ELSE 'lead_5plus' END AS score_bucket,
       stand = p_throws AS same_side
FROM f"""

FLIGHT_FEATURES_SQL = "WITH " + inputs.FEATURE_ROWS_SQL + f""",
f AS (
  SELECT *, pfx_x * {_sg('p_throws')} AS pfx_x_norm,
         radians((({_nn('spin_axis')} % 360) + 360) % 360) AS rad,
         CASE WHEN {_nn('vy0')} <> 0 THEN {_nn('release_pos_y')} / abs({_nn('vy0')}) END AS ttp,
         plate_x * {_sg('stand')} AS pxb, release_pos_x * {_sg('stand')} AS rxb
  FROM frows)
SELECT game_pk, at_bat_number, pitch_number, pfx_x_norm, sin(rad) AS spin_axis_sin, cos(rad) AS spin_axis_cos,
       ttp AS time_to_plate, CASE WHEN ttp <> 0 THEN pfx_z / ttp END AS late_break_z,
       CASE WHEN ttp <> 0 THEN pfx_x_norm / ttp END AS late_break_x,
       CASE WHEN {_nn('release_pos_y')} <> 0 THEN (plate_z - release_pos_z) / {_nn('release_pos_y')} END
         AS approach_angle_z,
       CASE WHEN {_nn('release_pos_y')} <> 0 THEN (pxb - rxb) / {_nn('release_pos_y')} END AS approach_angle_x,
       sqrt({_nn('ax')} ^ 2 + {_nn('ay')} ^ 2 + {_nn('az')} ^ 2) AS accel_magnitude
FROM f"""

MODEL_ROWS_SQL = inputs.LABELED_SQL + f""",
base AS (SELECT * FROM labeled WHERE {inputs.MODEL_GATE_SQL})"""

MODEL_DATASETS_SQL = "WITH " + MODEL_ROWS_SQL + """
SELECT game_pk, at_bat_number, pitch_number, split, y_swing, y_whiff, y_swing IS NOT NULL AS in_step1,
       y_whiff IS NOT NULL AS in_step2
FROM base"""

IMPUTE_FEATURE_MEDIANS_SQL = "WITH " + MODEL_ROWS_SQL + ",\nmed AS (SELECT " + ", ".join(
    f"median({_nn(c)}) AS m_{c}" for c in MEDIAN_FILL_COLUMNS) + " FROM base)\nSELECT game_pk, at_bat_number, pitch_number, " + ", ".join(
    f"coalesce({_nn(c)}, m_{c}) AS {c}" for c in MEDIAN_FILL_COLUMNS) + " FROM base, med"

STANDARDIZE_BY_PITCHER_SQL = "WITH " + inputs.FIRST_COPIES_SQL + ",\nrows AS (SELECT * FROM pitches WHERE game_type = 'R' AND " + inputs._sql_complete(
    CLUSTER_COLUMNS) + "),\nst AS (SELECT pitcher, " + ", ".join(
    f"avg({c}) AS mu_{c}, stddev_pop({c}) AS sd_{c}" for c in CLUSTER_COLUMNS) + " FROM rows GROUP BY 1)\nSELECT game_pk, at_bat_number, pitch_number, pitcher, " + ", ".join(
    f"CASE WHEN sd_{c} > 0 THEN ({c} - mu_{c}) / sd_{c} ELSE 0.0 END AS z_{c}" for c in CLUSTER_COLUMNS) + " FROM rows JOIN st USING (pitcher)"
