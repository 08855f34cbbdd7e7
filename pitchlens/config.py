"""Fixed vocabularies, thresholds and dates shared by every job.

Values that define what a result means (outcome labels, split dates, zone edges,
qualification thresholds, model versions) live here so that every job reads the
same ones.
"""

from __future__ import annotations

import datetime as _dt

# Natural key of one pitch.
PITCH_KEY = ("game_pk", "at_bat_number", "pitch_number")

# Pitch outcomes (the `description` column) and the labels they give.
# Swings that miss: y_swing = 1, y_whiff = 1.
WHIFF_OUTCOMES = ("swinging_strike", "swinging_strike_blocked", "missed_bunt")
# Swings with contact: y_swing = 1, y_whiff = 0.
CONTACT_OUTCOMES = ("hit_into_play", "foul", "foul_tip", "bunt_foul_tip", "foul_bunt")
# Takes: y_swing = 0, y_whiff = null.
TAKE_OUTCOMES = ("ball", "called_strike", "blocked_ball", "pitchout")
# Not a batter decision: the row is dropped.
NON_DECISION_OUTCOMES = ("hit_by_pitch", "automatic_ball", "automatic_strike")
KNOWN_OUTCOMES = WHIFF_OUTCOMES + CONTACT_OUTCOMES + TAKE_OUTCOMES + NON_DECISION_OUTCOMES

# Game types.
REGULAR_SEASON = ("R",)
PLAYOFF_ROUNDS = ("F", "D", "L", "W")

# Modelling periods by game date: train < TRAIN_END <= val < VAL_END <= test.
TRAIN_END = _dt.date(2023, 9, 1)
VAL_END = _dt.date(2024, 1, 1)
SPLITS = ("train", "val", "test")
MIN_SPLIT_DAYS = {"train": 30, "val": 14, "test": 30}

# The published season and playoffs start on this date.
SEASON_START = _dt.date(2024, 1, 1)

# Model versions in pitch_scores: the season model and the playoff rescoring.
SEASON_MODEL = "whiff-2024.03"
PLAYOFF_MODEL = "whiff-2024.10"

# Qualification thresholds.
SEASON_MIN_PITCHES = 250
PLAYOFF_MIN_PITCHES = 50
BREAKDOWN_MIN_PITCHES = 20
ZONE_MIN_PITCHES = 10
BATTER_MIN_SWINGS = 50
PITCHER_MIN_SWINGS = 100
RS_QUALIFIED_PITCHES = 250

# Strike-zone half width in feet, and the nine-cell grid edges.
ZONE_HALF_WIDTH = 0.83
GRID_X_EDGE = 0.27
GRID_Z_LOW = 2.0
GRID_Z_HIGH = 3.0
# Display bounds of the grid: x edges and z edges in feet.
GRID_X_BOUNDS = (-0.83, -0.27, 0.27, 0.83)
GRID_Z_BOUNDS = (1.5, 2.0, 3.0, 4.0)
# Zone cells from high to low and inside to away.
ZONE_ORDER = (
    "high_inside", "high_middle", "high_away",
    "middle_inside", "middle_middle", "middle_away",
    "low_inside", "low_middle", "low_away",
)

# Score buckets by batting-side score difference, right-closed upper bounds.
SCORE_BUCKETS = (
    (-5, "trail_5plus"), (-3, "trail_4-3"), (-1, "trail_2-1"), (0, "tied"),
    (2, "lead_1-2"), (4, "lead_3-4"),
)
SCORE_BUCKET_TOP = "lead_5plus"

# Breaking pitch types for the segment report.
BREAKING_TYPES = ("SL", "CU", "ST", "KC", "SV", "CB")

# Display names of pitch-type codes for the pitcher page.
PITCH_TYPE_NAMES = {
    "FF": "4-Seam FB", "SI": "Sinker", "FC": "Cutter", "CH": "Changeup",
    "SL": "Slider", "CU": "Curveball", "KC": "Knuckle Curve", "ST": "Sweeper",
    "SV": "Slurve", "FS": "Splitter", "KN": "Knuckleball", "FO": "Forkball",
    "SC": "Screwball",
}

# Geometry columns a pitch needs before location features can be computed.
GEOMETRY_COLUMNS = (
    "plate_x", "plate_z", "p_throws", "stand", "balls", "strikes",
    "release_pos_x", "release_pos_z", "pfx_x", "pfx_z", "sz_bot", "sz_top",
)

# Columns a labeled pitch needs to enter the modelling datasets.
MODEL_GATE_COLUMNS = (
    "effective_speed", "release_spin_rate", "pfx_z", "plate_z", "sz_bot", "sz_top",
    "balls", "strikes", "outs_when_up", "release_pos_x", "release_pos_z", "pfx_x",
    "plate_x", "home_score", "away_score",
)

# Optional measurements filled with medians before modelling.
MEDIAN_FILL_COLUMNS = (
    "release_extension", "release_pos_y", "spin_axis", "vx0", "vy0", "vz0", "ax", "ay", "az",
)

# The sixteen measurements used to cluster each pitcher's pitch types.
CLUSTER_COLUMNS = (
    "release_speed", "effective_speed", "release_spin_rate", "spin_axis",
    "pfx_x", "pfx_z", "release_pos_x", "release_pos_y", "release_pos_z",
    "release_extension", "vx0", "vy0", "vz0", "ax", "ay", "az",
)

# Columns compared when a second download is reconciled with history.
RECONCILE_COLUMNS = ("batter", "pitcher", "description", "release_speed", "plate_x", "plate_z")
# Columns a second download must carry to pass reconciliation.
CRITICAL_COLUMNS = (
    "game_pk", "game_date", "batter", "pitcher", "description", "release_speed",
    "plate_x", "plate_z", "pfx_x", "pfx_z", "release_spin_rate", "pitch_type",
    "at_bat_number", "pitch_number", "balls", "strikes", "p_throws", "stand",
)

# Thresholds for predicted classes and change categories.
DECISION_THRESHOLD = 0.5
SKILL_BAND_EDGE = 0.005
DELTA_EDGES = ((0.05, "big_riser"), (0.02, "riser"), (-0.02, "neutral"), (-0.05, "faller"))
