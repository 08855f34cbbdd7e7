"""Deduplicating appended extracts into one pitch history.

A pitch can arrive several times: an extract appended twice, a window downloaded
again, a late row in a later extract. The history keeps one row per pitch key.
Regular history keeps the first arrival (earliest `loaded_at`, then smallest
`extract_id`); a playoff refresh keeps the last (latest `loaded_at`, then largest
`extract_id`). Both orders are total, so the result does not depend on input order,
batching or partitioning, and merging a batch twice changes nothing.

The reduction is a `row_number() = 1` filter over the pitch key. Spark plans it
with a partial per-key limit before the shuffle, so exact repeats are dropped
map-side, and the exchange is hash-partitioned on the pitch key: a hot pitcher or
batter does not skew it, because each key has at most a few copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchlens.config import PITCH_KEY, PLAYOFF_ROUNDS, SEASON_START

FIRST, LAST = "first", "last"


def arrival_order(keep: str = FIRST) -> list[Column]:
    """Rows without a load time, which come from files outside the downloads, count as the last arrivals."""
    if keep == FIRST:
        return [F.col("loaded_at").asc_nulls_last(), F.col("extract_id").asc()]
    if keep == LAST:
        return [F.col("loaded_at").desc(), F.col("extract_id").desc()]
    raise ValueError(f"keep must be {FIRST!r} or {LAST!r}, not {keep!r}")


def arrival_key() -> Column:
    """A value that is smaller the earlier a row arrived."""
    return F.struct(F.col("loaded_at").isNull().alias("outside"), "loaded_at", "extract_id")


def dedupe_pitches(df: DataFrame, keep: str = FIRST, key=PITCH_KEY, then: tuple[str, ...] = ()) -> DataFrame:
    """One row per pitch key: the first or last arrival, every column unchanged.

    Of rows that arrived together, the first by the columns `then` stays.
    """
    w = Window.partitionBy(*key).orderBy(*arrival_order(keep), *then)
    return df.withColumn("_arrival", F.row_number().over(w)).filter("_arrival = 1").drop("_arrival")


def first_copies(df: DataFrame) -> DataFrame:
    return dedupe_pitches(df, FIRST)


#: Numeric types from narrow to wide; a column takes the widest that any batch has.
NUMERIC_WIDTHS = (T.ByteType(), T.ShortType(), T.IntegerType(), T.LongType(), T.DoubleType())


def common_type(a: T.DataType, b: T.DataType) -> T.DataType:
    """A type that holds the values of both: the wider of two numbers, else text."""
    if a == b:
        return a
    if a in NUMERIC_WIDTHS and b in NUMERIC_WIDTHS:
        return max(a, b, key=NUMERIC_WIDTHS.index)
    return T.StringType()


def union_batches(*dfs: DataFrame) -> DataFrame:
    """Union-all by column name of batches whose columns may differ.

    Columns stand in the order in which batches bring them. A batch that lacks a column has nulls
    there. Types that differ become their `common_type`.
    """
    if not dfs:
        raise ValueError("union_batches needs at least one DataFrame")
    target: dict[str, T.DataType] = {}
    for df in dfs:
        for f in df.schema.fields:
            target[f.name] = common_type(target.get(f.name, f.dataType), f.dataType)
    aligned = [df.select(*[(F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in target.items()])
               for df in dfs]
    out = aligned[0]
    for df in aligned[1:]:
        out = out.unionByName(df)
    return out


def playoff_rows(df: DataFrame, since=SEASON_START) -> DataFrame:
    """Rows of playoff rounds on or after `since`; a null game type is not a playoff."""
    return df.filter(F.col("game_type").isin(*PLAYOFF_ROUNDS) & (F.col("game_date") >= F.lit(since)))


def refresh_window(df: DataFrame, since=SEASON_START) -> DataFrame:
    """The playoff pitch set rebuilt from every pull of the window; latest copy wins.

    The playoff condition is applied before the reduction, so only copies that are
    themselves playoff rows compete.
    """
    return dedupe_pitches(playoff_rows(df, since), LAST)
