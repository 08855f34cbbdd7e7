"""Published documents: leaderboards, pitch-type maps and zone arrays as JSON.

A document is a folder of text parts that, joined in the order of their names, are one JSON object:
a line with the header fields, one line per entry in leaderboard order, and a closing line. No
task or value ever holds all entries. Each publication writes new folders and then adds them to a
catalog in one step, so readers see either all of its documents or none, and earlier ones stay readable.

Rates are rounded half to even to four places; null fields are written as JSON null.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlens.config import GRID_X_BOUNDS, GRID_Z_BOUNDS, ZONE_ORDER
from pitchlens.sources.stages import path_exists, stage_path

JSON_OPTIONS = {"ignoreNullFields": "false"}
CATALOG = "name string, folder string, entries long, published_at timestamp"


@dataclass(frozen=True)
class Document:
    """What to publish: header fields, then `entries` (place, value as JSON) as the list or map `field`."""

    name: str
    header: dict
    entries: DataFrame
    field: str = "pitchers"
    brackets: str = "[]"


def round4(c: Column | str) -> Column:
    return F.bround(F.col(c) if isinstance(c, str) else c, 4)


def as_json(c: Column | str) -> Column:
    return F.to_json(c, JSON_OPTIONS)


def leaderboard(name: str, board: DataFrame, header: dict, rates: Sequence[str], order: str = "position") -> Document:
    """The rows of a written board, in its order, as a list."""
    row = F.struct(*[round4(c).alias(c) if c in rates else F.col(c) for c in board.columns])
    return Document(name, header, board.select(F.col(order).alias("place"), as_json(row).alias("value")))


def _keyed(pitcher: Column, value: Column) -> Column:
    return F.concat(F.lit('"'), pitcher.cast("string"), F.lit('": '), as_json(value))


def by_pitch_type(name: str, header: dict, stats: DataFrame, places: DataFrame) -> Document:
    """pitcher -> pitch type -> {n_pitches, n_swings, whiff_rate, expected, skill}; `places` (pitcher, place) orders them."""
    measures = F.struct("n_pitches", "n_swings", *[round4(c).alias(c) for c in ("whiff_rate", "expected", "skill")])
    types = F.map_from_entries(F.sort_array(F.collect_list(F.struct("pitch_type", measures))))
    entries = stats.groupBy("pitcher").agg(types.alias("types")).join(places, "pitcher")
    return Document(name, header, entries.select("place", _keyed(F.col("pitcher"), F.col("types")).alias("value")), brackets="{}")


def zone_bounds() -> dict:
    """Limits of each zone cell, in feet."""
    xs, zs = GRID_X_BOUNDS, GRID_Z_BOUNDS
    across = {"inside": xs[0:2], "middle": xs[1:3], "away": xs[2:4]}
    up = {"low": zs[0:2], "middle": zs[1:3], "high": zs[2:4]}
    out = {}
    for zone in ZONE_ORDER:
        v, h = zone.split("_")
        out[zone] = {"x_min": across[h][0], "x_max": across[h][1], "z_min": up[v][0], "z_max": up[v][1]}
    return out


def by_zone(name: str, header: dict, cells: DataFrame, places: DataFrame) -> Document:
    """pitcher -> nine [n_pitches, n_swings, whiff_rate, expected, skill], in the order that the header gives."""
    number = F.array_position(F.array(*[F.lit(z) for z in ZONE_ORDER]), F.col("zone_id"))
    cell = F.struct(number.alias("number"), F.array(F.col("n_pitches").cast("double"), F.col("n_swings").cast("double"),
                                                    round4("whiff_rate"), round4("expected"), round4("skill")).alias("measures"))
    entries = cells.groupBy("pitcher").agg(F.sort_array(F.collect_list(cell)).alias("cells")).join(places, "pitcher")
    value = _keyed(F.col("pitcher"), F.col("cells.measures"))
    head = {**header, "zone_order": list(ZONE_ORDER), "zone_bounds": zone_bounds()}
    return Document(name, head, entries.select("place", value.alias("value")), brackets="{}")


def summary(name: str, row: DataFrame) -> Document:
    """A written one-row summary as the document's header fields, with an empty list."""
    return Document(name, row.first().asDict(), row.sparkSession.createDataFrame([], "place int, value string"))


def _write(document: Document, folder: str) -> int:
    """Write the parts and return the number of entries. Entry lines start with a comma, the first with a blank."""
    spark = document.entries.sparkSession
    n, first, last = document.entries.agg(F.count(F.lit(1)), F.min("place"), F.max("place")).first()
    head = json.dumps({**document.header, document.field: None}, default=str).removesuffix("null}") + document.brackets[0]
    ends = spark.createDataFrame([((first or 0) - 1, head), ((last or 0) + 1, document.brackets[1] + "}")], "place int, line string")
    mark = F.when(F.col("place") == first, F.lit(" ")).otherwise(F.lit(","))
    lines = ends.unionByName(document.entries.select(F.col("place").cast("int"), F.concat(mark, F.col("value")).alias("line")))
    lines.orderBy("place").select("line").write.text(folder)
    return n


def publish(spark: SparkSession, documents: Sequence[Document]) -> None:
    """Write the documents, then make all of them current at once."""
    run = stage_path(spark, os.path.join("documents", uuid.uuid4().hex))
    rows = [(d.name, os.path.join(run, d.name), _write(d, os.path.join(run, d.name))) for d in documents]
    catalog = spark.createDataFrame(rows, "name string, folder string, entries long").withColumn("published_at", F.current_timestamp())
    catalog.coalesce(1).write.mode("append").parquet(stage_path(spark, "documents/catalog"))


def _current(spark: SparkSession, name: str) -> tuple[str, int]:
    catalog = stage_path(spark, "documents/catalog")
    found = path_exists(spark, catalog) and (spark.read.schema(CATALOG).parquet(catalog).filter(F.col("name") == name)
                                             .orderBy(F.desc("published_at")).first())
    if not found:
        raise FileNotFoundError(f"document {name!r} has not been published")
    return found.folder, found.entries


def read_header(spark: SparkSession, name: str) -> dict:
    """The header fields of the current version of a document."""
    folder, _ = _current(spark, name)
    heads = [r.value for r in spark.read.text(folder).filter(F.col("value").startswith("{")).collect()]
    if len(heads) != 1:
        raise ValueError(f"document {name!r} under {folder} is damaged: {len(heads)} header lines")
    return json.loads(heads[0] + {"[": "]}", "{": "}}"}[heads[0][-1]])


def entry_texts(spark: SparkSession, name: str) -> DataFrame:
    """The JSON text of each entry of the current version of a document.

    A missing document, or one that lost or gained lines, is an error.
    """
    folder, entries = _current(spark, name)
    lines = spark.read.text(folder)
    mark = F.substring("value", 1, 1)
    found, opened, closed = lines.agg(F.count_if(mark.isin(",", " ")), F.count_if(mark == "{"), F.count_if(mark.isin("]", "}"))).first()
    if (found, opened, closed) != (entries, 1, 1):
        raise ValueError(f"document {name!r} under {folder} is damaged: {found} of {entries} entries, {opened} and {closed} end lines")
    return lines.filter(mark.isin(",", " ")).select(F.expr("substring(value, 2)").alias("entry"))


def read_list(spark: SparkSession, name: str, schema: str) -> DataFrame:
    """The entries of a published list, as columns of `schema`; text that doesn't parse is an error."""
    return entry_texts(spark, name).select(F.from_json("entry", schema, {"mode": "FAILFAST"}).alias("entry")).select("entry.*")


def read_map(spark: SparkSession, name: str, value: str) -> DataFrame:
    """(pitcher, value) of the entries of a published map; text that doesn't parse is an error."""
    whole = F.from_json(F.concat(F.lit("{"), F.col("entry"), F.lit("}")), f"map<string, {value}>", {"mode": "FAILFAST"})
    return (entry_texts(spark, name).select(F.explode(whole).alias("pitcher", "value"))
            .withColumn("pitcher", F.col("pitcher").cast("long")))
