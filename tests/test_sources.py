"""CSV extract parsing, reconciliation rules and the streaming history."""

from __future__ import annotations

import csv
import datetime as dt
import os
import re
import tempfile
import time

import pandas as pd
from pyspark.sql import functions as F
from pitchlens.sources import history, pitch_store, tables
from pitchlens.sources.tables import PITCH_EVENTS_SCHEMA, PITCH_FIELDS
from pitchlens.streaming import history_stream


def python_parse(lines: pd.DataFrame):
    """A plain Python reading of the same files, used as the expected rows."""
    want = []
    for eid, g in lines.sort_values(["extract_id", "line_no"]).groupby("extract_id"):
        ls = list(g["line"])
        if not ls or ls[0] == "":
            continue
        head = next(csv.reader([ls[0]]))
        for line in ls[1:]:
            if line == "":
                continue
            vals = dict(zip(head, next(csv.reader([line]))))
            row = []
            for name, t in PITCH_FIELDS:
                v = vals.get(name)
                v = None if v in ("", "null") else v
                kind = t.typeName()
                if v is not None and kind in ("long", "integer"):
                    v = int(v) if re.fullmatch(r"-?\d+", v) else None
                elif v is not None and kind == "double":
                    try:
                        v = float(v)
                    except ValueError:
                        v = None
                elif v is not None and kind == "date":
                    v = dt.date.fromisoformat(v) if re.fullmatch(r"\d{4}-\d{2}-\d{2}", v) else None
                row.append(v)
            row.append(eid)
            if row[1] is not None:
                want.append(tuple(row))
    return want


def _key(r):
    return tuple(str(x) for x in r)


def _split_by_extract(spark, src_dir: str, out_dir: str) -> int:
    ev = tables.pitch_events(spark, src_dir)
    ids = sorted(r[0] for r in ev.select("extract_id").distinct().collect())
    for i, eid in enumerate(ids):
        ev.filter(F.col("extract_id") == eid).coalesce(1).write.parquet(os.path.join(out_dir, f"part{i:04d}"))
    return len(ids)


def test_stream_survives_restart(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(scratch, "landing")
    n = _split_by_extract(spark, sf001, landing)
    assert n > 3
    glob = os.path.join(landing, "part*", "*.parquet")
    q, path = history_stream.stream_history(spark, glob, name=f"restart-{os.path.basename(scratch)}",
                                            max_files_per_trigger=2, available_now=False)
    while q.lastProgress is None or q.lastProgress.get("batchId", -1) < 1:
        time.sleep(0.5)
    q.stop()
    q2, path2 = history_stream.stream_history(spark, glob, name=f"restart-{os.path.basename(scratch)}",
                                              max_files_per_trigger=2)
    q2.awaitTermination()
    got = pitch_store.read(spark, path2)
    want = history.first_copies(tables.pitch_events(spark, sf001))
    assert got.count() == want.count()
    assert got.select(*PITCH_EVENTS_SCHEMA.fieldNames()).exceptAll(want).count() == 0
    assert got.groupBy("game_pk", "at_bat_number", "pitch_number").count().filter("count > 1").count() == 0


def test_waiting_files_are_merged_together(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="stream-")
    tables.pitch_events(spark, sf001).repartition(4).write.parquet(os.path.join(scratch, "landing"))
    query, path = history_stream.stream_history(spark, os.path.join(scratch, "landing", "*.parquet"))
    query.awaitTermination()
    assert query.lastProgress["batchId"] == 0 and query.lastProgress["numInputRows"] >= tables.pitch_events(spark, sf001).count()
    assert pitch_store.read(spark, path).count() == history.first_copies(tables.pitch_events(spark, sf001)).count()


def test_history_prefers_an_earlier_copy_that_arrives_late(spark, sf001):
    path = os.path.join(tempfile.mkdtemp(prefix="history-late-"), "pitches")
    ev = history.first_copies(tables.pitch_events(spark, sf001)).orderBy("game_pk", "at_bat_number", "pitch_number").limit(50)
    later = ev.withColumn("loaded_at", F.expr("loaded_at + interval 1 day")).withColumn("description", F.lit("made up"))
    for batch in (later, ev, later):
        pitch_store.merge(batch, path)
    got = pitch_store.read(spark, path)
    assert got.count() == 50 and got.exceptAll(ev).count() == 0


KEY = ("game_pk", "at_bat_number", "pitch_number")


def made_up_pitches(spark, rows, columns="game_pk long, game_date date, at_bat_number int, pitch_number int, extract_id string, loaded_at timestamp"):
    day = lambda n: dt.date(2024, 5, 1) + dt.timedelta(days=n)
    return spark.createDataFrame([(game, day(n), 1, *rest) for game, n, *rest in rows], columns)


def test_merge_reads_only_the_dates_that_hold_its_games(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="history-dates-"), "pitches")
    rows = [(n, n, 1, "a", dt.datetime(2024, 6, 1)) for n in range(20)]
    pitch_store.merge(made_up_pitches(spark, rows), folder)
    damaged = [f for f in pitch_store.stored_rows(spark, folder).inputFiles() if "2024-05-01" in f]
    with open(damaged[0].removeprefix("file://"), "wb") as file:
        file.write(b"made unreadable for this test")
    week = [(n, n, p, "b", dt.datetime(2024, 6, 2)) for n in range(5, 10) for p in (1, 2)]
    pitch_store.merge(made_up_pitches(spark, week), folder)
    got = pitch_store.stored_rows(spark, folder, [dt.date(2024, 5, 1) + dt.timedelta(days=n) for n in range(1, 20)])
    assert sorted((r.game_pk, r.pitch_number, r.extract_id) for r in got.collect()) == sorted(
        [(n, 1, "a") for n in range(1, 20)] + [(n, 2, "b") for n in range(5, 10)])


def test_history_takes_new_columns_and_wider_types(spark):
    base = "game_pk {}, game_date date, at_bat_number int, pitch_number int, {} extract_id string, loaded_at timestamp"
    batches = [made_up_pitches(spark, [(1, 0, 1, 95, "a", dt.datetime(2024, 6, 1)), (2, 0, 1, 96, "a", None)], base.format("long", "speed int,")),
               made_up_pitches(spark, [(2, 0, 1, 90.5, "x", "b", None), (3, 1, 1, 90.5, "y", "b", None)], base.format("long", "speed double, note string,")),
               made_up_pitches(spark, [(4, 1, 1, "c", None), (None, 1, 1, "c", None), (None, 1, 1, "d", None)], base.format("long", ""))]
    results = []
    for order in ((0, 1, 2), (2, 1, 0), (1, 0, 2, 1, 0)):
        folder = os.path.join(tempfile.mkdtemp(prefix="history-columns-"), "pitches")
        for i in order:
            pitch_store.merge(batches[i], folder)
        results.append({(r.game_pk, r.speed, r.note, r.extract_id) for r in pitch_store.read(spark, folder).collect()})
    assert results == [{(1, 95.0, None, "a"), (2, 96.0, None, "a"), (3, 90.5, "y", "b"), (4, None, None, "c"), (None, None, None, "c")}] * 3
    mixed = history.union_batches(spark.createDataFrame([(1,)], "a int"), spark.createDataFrame([("x",)], "a string"))
    assert sorted(r.a for r in mixed.collect()) == ["1", "x"]
