"""Where jobs persist their stage tables, and how they write them.

Stage tables (history, labeled pitches, leaderboards, model bundles) go under one
root on shared storage. The root is taken from the session: `pitchlens.stage.dir`
if set, else a `pitchlens` folder under `spark.checkpoint.dir`, else under the
session's warehouse folder. Nothing is written to a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

STAGE_DIR_CONF = "pitchlens.stage.dir"


def _conf(spark: SparkSession, key: str):
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints, else its warehouse."""
    root = _conf(spark, "spark.checkpoint.dir")
    if root is None:
        root = spark.sparkContext.getCheckpointDir()
    if root is None:
        root = _conf(spark, "spark.sql.warehouse.dir")
    return root


def stage_root(spark: SparkSession) -> str:
    root = _conf(spark, STAGE_DIR_CONF)
    if root is None:
        root = os.path.join(checkpoint_root(spark), "pitchlens")
    return root


def stage_path(spark: SparkSession, name: str) -> str:
    return os.path.join(stage_root(spark), name)


def absolute(location: str) -> str:
    """A location that doesn't depend on the working directory; URIs stay as they are."""
    return location if "://" in location else os.path.abspath(location)


def source_tag(source: str) -> str:
    """A short stable name for an input location, so each source keeps its own tables."""
    return hashlib.sha1(absolute(source).encode()).hexdigest()[:12]


def write_stage(df: DataFrame, name: str, partition_by=None, mode: str = "overwrite") -> DataFrame:
    """Persist a stage table as Parquet and return a DataFrame reading it back.

    Reading back cuts the lineage: later jobs start from the written files, and a
    lost executor only recomputes from them, not from the raw extracts. Each run writes
    a folder of its own, so results of earlier runs stay readable.
    """
    spark = df.sparkSession
    path = os.path.join(stage_path(spark, name), uuid.uuid4().hex)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)


def write_observed(df: DataFrame, name: str, metrics: dict[str, Column]) -> tuple[DataFrame, dict]:
    """As `write_stage`, with aggregates of the rows that are computed while they are written."""
    observation = Observation(name)
    stored = write_stage(df.observe(observation, *[c.alias(k) for k, c in metrics.items()]), name)
    return stored, observation.get


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the storage the session writes to."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def checkpointed(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the session's checkpoint folder (never a local one)."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(checkpoint_root(df.sparkSession), "pitchlens-checkpoints"))
    return df.checkpoint(eager=True)
