"""Per-pitch feature expressions: location, game state and flight.

Every expression is a native column expression, so the whole feature projection
runs inside one whole-stage-codegen span. Divisions use `try_divide`, so a zero
denominator gives null instead of an error; maxima are null-guarded, because
`greatest` would skip a null argument.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlens.config import (
    GRID_X_EDGE, GRID_Z_HIGH, GRID_Z_LOW, SCORE_BUCKET_TOP, SCORE_BUCKETS, ZONE_HALF_WIDTH,
)


def hand_sign(hand: str) -> Column:
    """-1 for a right-hander, +1 for a left-hander, null otherwise."""
    h = F.col(hand)
    return F.when(h == "R", F.lit(-1.0)).when(h == "L", F.lit(1.0))


def _max0(x: Column) -> Column:
    return F.when(x.isNull(), F.lit(None)).otherwise(F.greatest(x, F.lit(0.0)))


def _max2(a: Column, b: Column) -> Column:
    return F.when(a.isNull() | b.isNull(), F.lit(None)).otherwise(F.greatest(a, b))


def handedness_features(df: DataFrame) -> DataFrame:
    stand, throws = hand_sign("stand"), hand_sign("p_throws")
    return df.withColumns({
        "plate_x_batter": F.col("plate_x") * stand,
        "release_pos_x_batter": F.col("release_pos_x") * stand,
        "release_pos_z_batter": F.col("release_pos_z"),
        "pfx_x_norm": F.col("pfx_x") * throws,
        "same_side": F.col("stand") == F.col("p_throws"),
    })


def in_zone_expr(half_width: float = ZONE_HALF_WIDTH) -> Column:
    return ((F.abs(F.col("plate_x")) <= F.lit(half_width))
            & (F.col("plate_z") >= F.col("sz_bot")) & (F.col("plate_z") <= F.col("sz_top")))


def in_zone(df: DataFrame, half_width: float = ZONE_HALF_WIDTH) -> DataFrame:
    return df.withColumn("in_zone", in_zone_expr(half_width))


def zone_distance(df: DataFrame, half_width: float = ZONE_HALF_WIDTH) -> DataFrame:
    """Distance outside the zone; needs `plate_x_batter` from handedness_features."""
    x_out = _max0(F.abs(F.col("plate_x")) - F.lit(half_width))
    above = _max0(F.col("plate_z") - F.col("sz_top"))
    below = _max0(F.col("sz_bot") - F.col("plate_z"))
    return df.withColumns({
        "x_out_mag": x_out,
        "x_out_signed_batter": F.signum(F.col("plate_x_batter")) * x_out,
        "z_out_signed": above - below,
        "zone_out_dist": F.sqrt(x_out * x_out + _max2(above, below) * _max2(above, below)),
    })


def zone_relative_height(df: DataFrame) -> DataFrame:
    height = F.col("sz_top") - F.col("sz_bot")
    return df.withColumns({
        "zone_height": height,
        "plate_z_rel": F.try_divide(F.col("plate_z") - F.col("sz_bot"), height),
    })


def zone_id_expr() -> Column:
    """Nine-cell grid id `<vertical>_<horizontal>`; unknown positions count as middle."""
    z, x = F.col("plate_z"), F.col("plate_x_batter")
    vertical = (F.when(z < F.lit(GRID_Z_LOW), F.lit("low"))
                .when(z >= F.lit(GRID_Z_HIGH), F.lit("high")).otherwise(F.lit("middle")))
    horizontal = (F.when(x < F.lit(-GRID_X_EDGE), F.lit("inside"))
                  .when(x >= F.lit(GRID_X_EDGE), F.lit("away")).otherwise(F.lit("middle")))
    return F.concat(vertical, F.lit("_"), horizontal)


def zone_grid(df: DataFrame) -> DataFrame:
    return df.withColumn("zone_id", zone_id_expr())


def count_features(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "count_state": F.concat(F.col("balls").cast("int").cast("string"), F.lit("-"),
                                F.col("strikes").cast("int").cast("string")),
        "two_strikes": F.col("strikes") == 2,
    })


def runner_features(df: DataFrame) -> DataFrame:
    on1, on2, on3 = (F.col(c).isNotNull() for c in ("on_1b", "on_2b", "on_3b"))
    return df.withColumns({
        "runner_on_1b": on1, "runner_on_2b": on2, "runner_on_3b": on3,
        "any_runner_on": on1 | on2 | on3,
        "risp": on2 | on3,
        "bases_loaded": on1 & on2 & on3,
    })


def batting_score_diff_expr() -> Column:
    top = F.col("inning_topbot") == "Top"
    return (F.when(top, F.col("away_score") - F.col("home_score"))
            .otherwise(F.col("home_score") - F.col("away_score")))


def score_bucket_expr(diff: Column) -> Column:
    """Right-closed buckets of a score difference; null stays null."""
    expr = None
    for upper, label in SCORE_BUCKETS:
        expr = F.when(diff <= upper, F.lit(label)) if expr is None else expr.when(diff <= upper, F.lit(label))
    return expr.when(diff.isNotNull(), F.lit(SCORE_BUCKET_TOP))


def score_features(df: DataFrame) -> DataFrame:
    df = df.withColumn("batting_score_diff", batting_score_diff_expr())
    return df.withColumn("score_bucket", score_bucket_expr(F.col("batting_score_diff")))


def spin_axis_features(df: DataFrame) -> DataFrame:
    rad = F.radians(F.pmod(F.col("spin_axis"), F.lit(360.0)))
    return df.withColumns({"spin_axis_sin": F.sin(rad), "spin_axis_cos": F.cos(rad)})


def flight_features(df: DataFrame) -> DataFrame:
    """Time to plate and late break; needs `pfx_x_norm` from handedness_features."""
    ttp = F.try_divide(F.col("release_pos_y"), F.abs(F.col("vy0")))
    return df.withColumns({
        "time_to_plate": ttp,
        "late_break_z": F.try_divide(F.col("pfx_z"), ttp),
        "late_break_x": F.try_divide(F.col("pfx_x_norm"), ttp),
    })


def approach_features(df: DataFrame) -> DataFrame:
    """Slopes from release to plate (named angles, but not converted to degrees)."""
    y = F.col("release_pos_y")
    return df.withColumns({
        "approach_angle_z": F.try_divide(F.col("plate_z") - F.col("release_pos_z"), y),
        "approach_angle_x": F.try_divide(F.col("plate_x_batter") - F.col("release_pos_x_batter"), y),
    })


def accel_magnitude(df: DataFrame) -> DataFrame:
    a = [F.col(c) for c in ("ax", "ay", "az")]
    return df.withColumn("accel_magnitude", F.sqrt(a[0] * a[0] + a[1] * a[1] + a[2] * a[2]))


def pitching_team_expr() -> Column:
    """The fielding side: home team in the top of an inning, else away team."""
    return F.when(F.col("inning_topbot") == "Top", F.col("home_team")).otherwise(F.col("away_team"))


def all_pitch_features(df: DataFrame) -> DataFrame:
    """Every per-pitch feature, in one projection."""
    for step in (handedness_features, in_zone, zone_distance, zone_relative_height, count_features,
                 runner_features, score_features, spin_axis_features, flight_features,
                 approach_features, accel_magnitude, zone_grid):
        df = step(df)
    return df
