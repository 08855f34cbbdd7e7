"""Streaming ingestion of appended pitch rows into a deduplicated history.

New extract files are read as a Structured Streaming file source. Each
micro-batch is merged into the history with the first-arrival rule (earliest
`loaded_at`, then smallest `extract_id`). Because that rule is a total order,
the merge is commutative and idempotent: the final history does not depend on
the order files arrive in, on batching, or on a batch being replayed after a
failure. Late rows (a game date far before the load time) are merged like any
other; nothing is dropped by a watermark.

The history only grows (see `pitchlens.sources.pitch_store`), so a merge that stops at any point
leaves it as it was, and a replay appends only what is missing.
The stream's progress lives in its checkpoint folder, so a restart resumes with the next
unprocessed file.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pitchlens.sources import pitch_store
from pitchlens.sources.stages import checkpoint_root, source_tag, stage_path
from pitchlens.sources.tables import PITCH_EVENTS_SCHEMA

#: Size of the files that one merge takes when many wait.
BATCH_BYTES = 4 << 30


def stream_history(spark: SparkSession, source_glob: str, name: str | None = None,
                   max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start (or resume) the stream from `source_glob` into the history; returns the query.

    Waiting files are merged together, up to BATCH_BYTES or a given number of them: every merge reads the
    stored arrivals of its dates and adds files to their folders, so one merge per file would cost the more the longer the history.
    """
    tag = name or source_tag(source_glob)
    history_path = stage_path(spark, os.path.join("stream_history", tag, "table"))
    checkpoint = os.path.join(checkpoint_root(spark), "pitchlens-streams", tag)
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if max_files_per_trigger is None else ("maxFilesPerTrigger", max_files_per_trigger)
    events = spark.readStream.schema(PITCH_EVENTS_SCHEMA).option(*limit).parquet(source_glob)
    writer = (events.writeStream.foreachBatch(
        lambda df, bid: pitch_store.merge(df, history_path))
        .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(), history_path


def stream_pitch_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream pitch_events into the deduplicated history and return the history."""
    source = os.path.join(tables_dir, "pitch_events*.parquet")
    query, path = stream_history(spark, source)
    query.awaitTermination()
    return pitch_store.read(spark, path)
