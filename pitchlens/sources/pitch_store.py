"""The stored pitch history: an append-only table whose columns may grow.

Rows lie in one folder per game date. A merge asks the small table of stored games which dates hold
the batch's games, and reads the arrivals of those dates only. It then appends the pitches that
are new, or that arrived earlier than the stored copy. No file is ever replaced or deleted: a merge
that stops leaves the history as it was, a repeated one appends only what is missing, and results
already returned stay readable. Readers reduce the few superseded copies.

Batches may differ in their columns. Files with the same columns and types form one generation, and
each generation is read with its own schema and then matched by name, so a new column or a changed
type never touches files already written. One job at a time may merge into a store.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchlens.config import PITCH_KEY
from pitchlens.sources import history
from pitchlens.sources.stages import path_exists

GENERATION = "generation long, columns string"


def _generations(spark: SparkSession, path: str) -> list[tuple[str, T.StructType]]:
    """Folder and schema of each generation, oldest first."""
    listed = os.path.join(path, "generations")
    if not path_exists(spark, listed):
        return []
    rows = sorted(spark.read.schema(GENERATION).parquet(listed).distinct().collect())
    return [(os.path.join(path, f"rows-{r.generation}"), T.StructType.fromJson(json.loads(r.columns))) for r in rows]


def _folder_for(spark: SparkSession, path: str, schema: T.StructType) -> str:
    """The folder of the generation with these columns and types, registered if new."""
    found = _generations(spark, path)
    for folder, known in found:
        if {(f.name, f.dataType) for f in known} == {(f.name, f.dataType) for f in schema}:
            return folder
    row = [(len(found), schema.json())]
    spark.createDataFrame(row, GENERATION).coalesce(1).write.mode("append").parquet(os.path.join(path, "generations"))
    return os.path.join(path, f"rows-{len(found)}")


def stored_rows(spark: SparkSession, path: str, dates=None) -> DataFrame | None:
    """All stored copies, of every date or of some; None before the first merge."""
    parts = [spark.read.schema(schema).parquet(folder).select(*schema.names) for folder, schema in _generations(spark, path)
             if path_exists(spark, folder)]
    if dates is not None:
        on_dates = F.col("game_date").isin([d for d in dates if d is not None])
        on_dates = on_dates | F.col("game_date").isNull() if None in dates else on_dates
        parts = [part.filter(on_dates) for part in parts]
    return history.union_batches(*parts) if parts else None


def _new_games(batch: DataFrame, path: str) -> tuple[DataFrame, list]:
    """Games of the batch that the store doesn't list on their date, and the dates that hold any of its games."""
    games = batch.select("game_pk", "game_date").distinct()
    listed = os.path.join(path, "games")
    if not path_exists(batch.sparkSession, listed):
        return games, []
    stored = batch.sparkSession.read.schema("game_pk long, game_date date").parquet(listed)
    wanted = games.select(F.col("game_pk").alias("_game")).distinct()
    touched = stored.join(wanted, F.col("game_pk").eqNullSafe(F.col("_game")), "left_semi").select("game_date").distinct()
    return games.subtract(stored), [row.game_date for row in touched.collect()]


def merge(batch: DataFrame, path: str, within_extract: tuple[str, ...] = ()) -> None:
    """Append the rows of `batch` that the store lacks, or has only a later copy of.

    Of copies within one extract, the first by the columns `within_extract` counts; those columns
    are not stored.
    """
    spark = batch.sparkSession
    rows = history.dedupe_pitches(batch, history.FIRST, then=within_extract).drop(*within_extract)
    games, dates = _new_games(batch, path)
    stored = stored_rows(spark, path, dates) if dates else None
    if stored is not None:
        arrivals = (stored.groupBy(*PITCH_KEY).agg(F.min(history.arrival_key()).alias("_arrival"))
                    .select(*[F.col(c).alias(f"_stored_{c}") for c in PITCH_KEY], "_arrival"))
        same = [F.col(c).eqNullSafe(F.col(f"_stored_{c}")) for c in PITCH_KEY]
        earlier = F.col("_arrival").isNull() | (history.arrival_key() < F.col("_arrival"))
        rows = rows.join(arrivals, same, "left").filter(earlier).select(*rows.columns)
    folder = _folder_for(spark, path, rows.schema)
    games.write.mode("append").parquet(os.path.join(path, "games"))
    rows.hint("rebalance", "game_date").write.mode("append").partitionBy("game_date").parquet(folder)


def read(spark: SparkSession, path: str) -> DataFrame:
    """The history: one row per pitch, its first arrival."""
    stored = stored_rows(spark, path)
    if stored is None:
        raise FileNotFoundError(f"no pitch history under {path}")
    return history.dedupe_pitches(stored, history.FIRST)
