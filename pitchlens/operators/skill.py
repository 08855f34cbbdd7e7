"""Actual-versus-expected whiff aggregates and the rankings built on them.

All player tables (season and playoff leaderboards, pitch-type and zone
breakdowns, batter and pitcher skill) come from one grouped aggregate: pitch
counts over all decisions and swing statistics over swings, computed in a single
`groupBy` so the two sides never need a join. The aggregate is partial (map-side)
first, so a pitcher who throws a third of all pitches costs one row per input
partition in the shuffle, not a third of the data.

Rankings never gather all rows in one task: rows are written in ranges of the wanted order, and a
row's place is its place within the range plus the rows of the ranges before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlens.sources.stages import write_stage

#: Ranges that a ranking is cut into; each is sorted in a task of its own.
RANGES = 16


def _swing() -> Column:
    return F.col("y_swing") == 1


def whiff_skill_aggregate(rows: DataFrame, keys, expected: str = "whiff_prob_cal",
                          raw: str | None = None, sign: int = 1, extra=()) -> DataFrame:
    """Per group: n_pitches, n_swings, actual and expected whiff rate over swings, skill.

    `sign` = 1 gives actual - expected (a pitcher's whiff skill), -1 gives
    expected - actual (a batter's contact skill). `raw` adds the mean of an
    uncalibrated score as `expected_raw`; `extra` are more aggregates of the same
    groups (such as the latest team), computed in the same pass.
    """
    swing = _swing()
    aggs = [
        F.count(F.lit(1)).alias("n_pitches"),
        F.count(F.when(swing, F.lit(1))).alias("n_swings"),
        F.avg(F.when(swing, F.col("y_whiff").cast("double"))).alias("actual"),
        F.avg(F.when(swing, F.col(expected))).alias("expected"),
    ]
    if raw is not None:
        aggs.append(F.avg(F.when(swing, F.col(raw))).alias("expected_raw"))
    out = rows.groupBy(*keys).agg(*aggs, *extra)
    skill = (F.col("actual") - F.col("expected")) if sign > 0 else (F.col("expected") - F.col("actual"))
    return out.withColumn("skill", skill)


def qualify(df: DataFrame, min_pitches: int | None = None, min_swings: int | None = None) -> DataFrame:
    cond = F.lit(True)
    if min_pitches is not None:
        cond = cond & (F.col("n_pitches") >= min_pitches)
    if min_swings is not None:
        cond = cond & (F.col("n_swings") >= min_swings)
    return df.filter(cond)


def _numbered(df: DataFrame, order: list[Column], out: str) -> tuple[DataFrame, int]:
    """`df` with places 1..n in a total order, and n."""
    ranges = write_stage(df.repartitionByRange(RANGES, *order).withColumn("_range", F.spark_partition_id()), "ranked_rows")
    before, n = {}, 0
    for row in sorted(ranges.groupBy("_range").count().collect()):
        before[row["_range"]], n = n, n + row["count"]
    offset = F.create_map(*[F.lit(x) for pair in before.items() for x in pair]) if before else F.create_map(F.lit(0), F.lit(0))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return ranges.withColumn(out, (within + offset[F.col("_range")]).cast("int")).drop("_range"), n


def number_rows(df: DataFrame, order: list[Column], out: str = "position") -> DataFrame:
    """Row numbers 1..n in a total order (the caller ends `order` with a unique key)."""
    return _numbered(df, order, out)[0]


def _percentile(position: Column, n: int, col: str) -> Column:
    """From positions by falling `col`: the ascending rank, which ties share, over n, half to even."""
    shared = F.avg(position).over(Window.partitionBy(col))
    return F.bround((F.lit(n + 1) - shared) / F.lit(max(1, n)) * 100.0, 0).cast("int")


def average_rank_percentile(df: DataFrame, col: str, out: str = "percentile") -> DataFrame:
    """Ascending average rank / n * 100, rounded half to even, as an int. Ties share the mean of their ranks."""
    ranked, n = _numbered(df, [F.col(col).desc()], "_place")
    return ranked.withColumn(out, _percentile(F.col("_place"), n, col)).drop("_place")


def rank_players(df: DataFrame, order: list[Column], col: str) -> DataFrame:
    """`df` with `position` in `order`, which starts with falling `col`, and the `percentile` of `col`."""
    ranked, n = _numbered(df, order, "position")
    return ranked.withColumn("percentile", _percentile(F.col("position"), n, col))


def leaderboard_order(skill: str = "whiff_skill", id_col: str = "pitcher_id") -> list[Column]:
    return [F.col(skill).desc(), F.col("n_pitches").desc(), F.col(id_col).asc()]


def sort_leaderboard(df: DataFrame, column: str, ascending: bool, id_col: str = "pitcher_id") -> DataFrame:
    """`df` with `place` 1..n by any of its columns; text in lower case, ties by n_pitches desc, then id."""
    if column not in df.columns:
        raise ValueError(f"no column {column!r}; the leaderboard has {', '.join(df.columns)}")
    key = F.lower(F.col(column)) if dict(df.dtypes)[column] == "string" else F.col(column)
    order = [key.asc() if ascending else key.desc(), F.col("n_pitches").desc(), F.col(id_col).asc()]
    return number_rows(df, order, "place")


def std_error(p: Column, n: Column) -> Column:
    return F.sqrt(p * (F.lit(1.0) - p) / n)
