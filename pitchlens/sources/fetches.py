"""Download bookkeeping: date chunks and fetch attempts.

The downloader pulls five-day chunks. These jobs report which chunks are loaded
and how each download window fared, from the pitch table and the fetch log.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def chunk_frame(spark: SparkSession, start: dt.date, end: dt.date, chunk_days: int = 5) -> DataFrame:
    """Chunks [start, start+chunk_days-1], ... with the last clipped to `end`."""
    if end < start:
        raise ValueError(f"empty range {start} to {end}")
    if chunk_days < 1:
        raise ValueError("chunk_days must be positive")
    n = (end - start).days // chunk_days + 1
    idx = spark.range(n).select(F.col("id").cast("int").alias("chunk_index"))
    begin = F.date_add(F.lit(start), F.col("chunk_index") * chunk_days)
    return idx.select("chunk_index", begin.alias("chunk_start"),
                      F.least(F.date_add(begin, chunk_days - 1), F.lit(end)).alias("chunk_end"))


def chunk_coverage(events: DataFrame, start: dt.date, end: dt.date, chunk_days: int = 5) -> DataFrame:
    """Rows, latest game date and missing flag per chunk, also for empty chunks."""
    spark = events.sparkSession
    chunks = chunk_frame(spark, start, end, chunk_days)
    in_range = events.filter(F.col("game_date").between(F.lit(start), F.lit(end)))
    idx = F.floor(F.datediff(F.col("game_date"), F.lit(start)) / chunk_days).cast("int")
    counts = in_range.groupBy(idx.alias("chunk_index")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.max("game_date").alias("latest_date"))
    out = chunks.join(counts, "chunk_index", "left")
    n = F.coalesce(F.col("n_rows"), F.lit(0)).cast("long")
    return out.select("chunk_index", "chunk_start", "chunk_end", n.alias("n_rows"), "latest_date",
                      (n == 0).alias("missing"))


def fetch_attempt_summary(log: DataFrame) -> DataFrame:
    """Per download window: attempts, failures, success and the latest good extract."""
    ok = F.col("status") == "ok"
    out = log.groupBy("range_start", "range_end").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.count_if(F.col("status").isin("error", "timeout")).alias("n_failed"),
        F.max(F.col("status").isin("ok", "empty")).alias("succeeded"),
        F.max_by(F.when(ok, F.col("extract_id")),
                 F.when(ok, F.struct("requested_at", "extract_id"))).alias("last_ok_extract"),
        F.coalesce(F.sum(F.when(ok, F.col("bytes_received"))), F.lit(0)).cast("long").alias("bytes_ok"))
    return out
