"""Declared schemas and readers for the input tables.

Every table is read with its declared schema, so no job depends on schema
inference and a scan only reads the columns a job selects (Parquet column
pruning) and the rows its filters keep (Parquet predicate pushdown).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _D, _S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()

# The 44 pitch columns, in the order of a downloaded extract.
PITCH_FIELDS = (
    ("game_pk", _L), ("game_date", T.DateType()), ("game_type", _S),
    ("home_team", _S), ("away_team", _S), ("inning", _I), ("inning_topbot", _S),
    ("at_bat_number", _I), ("pitch_number", _I), ("batter", _L), ("pitcher", _L),
    ("player_name", _S), ("stand", _S), ("p_throws", _S), ("balls", _I), ("strikes", _I),
    ("outs_when_up", _I), ("on_1b", _L), ("on_2b", _L), ("on_3b", _L),
    ("home_score", _I), ("away_score", _I), ("description", _S), ("pitch_type", _S),
    ("release_speed", _D), ("effective_speed", _D), ("release_spin_rate", _D),
    ("spin_axis", _D), ("pfx_x", _D), ("pfx_z", _D), ("plate_x", _D), ("plate_z", _D),
    ("sz_bot", _D), ("sz_top", _D), ("release_pos_x", _D), ("release_pos_y", _D),
    ("release_pos_z", _D), ("release_extension", _D), ("vx0", _D), ("vy0", _D),
    ("vz0", _D), ("ax", _D), ("ay", _D), ("az", _D),
)
PITCH_COLUMNS = tuple(name for name, _ in PITCH_FIELDS)
DOUBLE_PITCH_COLUMNS = tuple(name for name, t in PITCH_FIELDS if t == _D)

# Columns added when an extract is appended to the raw table.
LOAD_FIELDS = (("extract_id", _S), ("loaded_at", T.TimestampType()))


def _struct(fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PITCH_SCHEMA = _struct(PITCH_FIELDS)
PITCH_EVENTS_SCHEMA = _struct(PITCH_FIELDS + LOAD_FIELDS)
PITCH_SCORES_SCHEMA = _struct((
    ("game_pk", _L), ("at_bat_number", _I), ("pitch_number", _I), ("model_version", _S),
    ("scored_at", T.TimestampType()), ("swing_prob", _D), ("whiff_prob_raw", _D),
    ("whiff_prob_cal", _D),
))
EXTRACT_LINES_SCHEMA = _struct((("extract_id", _S), ("line_no", _I), ("line", _S)))
PLAYER_NAMES_SCHEMA = _struct((
    ("player_id", _L), ("full_name", _S), ("throws", _S), ("cached_at", T.TimestampType()),
))
FETCH_LOG_SCHEMA = _struct((
    ("extract_id", _S), ("range_start", T.DateType()), ("range_end", T.DateType()),
    ("requested_at", T.TimestampType()), ("status", _S), ("http_status", _I),
    ("bytes_received", _L),
))

SCHEMAS = {
    "pitch_events": PITCH_EVENTS_SCHEMA,
    "pitch_scores": PITCH_SCORES_SCHEMA,
    "extract_lines": EXTRACT_LINES_SCHEMA,
    "player_names": PLAYER_NAMES_SCHEMA,
    "fetch_log": FETCH_LOG_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Path of one input table inside a tables folder."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def pitch_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pitch_events")


def pitch_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pitch_scores")


def extract_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "extract_lines")


def player_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "player_names")


def fetch_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fetch_log")
