"""Published documents: valid JSON in order, strict reading, earlier versions; rankings across ranges."""

from __future__ import annotations

import json
import random
from pathlib import Path

import pytest

from pitchlens.operators import documents, skill
from pitchlens.plans import playoffs, publishing, season


def parts(spark, name: str) -> list[Path]:
    folder, _ = documents._current(spark, name)
    return sorted(Path(folder.removeprefix("file://")).glob("part-*"))


def whole_document(spark, name: str) -> dict:
    return json.loads("".join(part.read_text() for part in parts(spark, name)))


@pytest.fixture(scope="module")
def entries(spark, sf01):
    return publishing.publish_site_documents(spark, sf01)


def test_site_documents_hold_the_tables(spark, sf01, entries):
    got = {(r.document, r.pitcher_id, r.item): tuple(r)[3:] for r in entries.collect()}
    assert len(got) == entries.count()
    want = {}
    for name, board in (("overall", season.season_leaderboard(spark, sf01)), ("playoffs", playoffs.playoff_leaderboard(spark, sf01))):
        for r in board.collect():
            want[name, r.pitcher_id, "all"] = (r.position, r.n_pitches, r.n_swings, r.actual_whiff_rate, r.expected_whiff_rate, r.whiff_skill)
    for r in playoffs.playoff_comparison(spark, sf01).collect():
        want["comparison", r.pitcher_id, "all"] = (r["rank"], r.po_pitches, None, None, None, r.skill_delta)
    for name, table, item in (("pitch_type", season.pitch_type_breakdown(spark, sf01), "pitch_type"), ("zone", season.zone_breakdown(spark, sf01), "zone_id")):
        for r in table.collect():
            want[name, r.pitcher, r[item]] = (None, r.n_pitches, r.n_swings, r.whiff_rate, r.expected, r.skill)
    assert set(got) == set(want)
    for key, values in want.items():
        for a, b in zip(got[key], values):
            assert a == b or abs(a - b) <= 0.5e-4 + 1e-12, key


def test_joined_parts_are_json_in_leaderboard_order(spark, entries):
    board = whole_document(spark, "pitchers_2024")
    assert (board["period"], board["min_pitches"]) == ("regular_season", 250)
    assert [p["position"] for p in board["pitchers"]] == list(range(1, len(board["pitchers"]) + 1))
    order = [str(p["pitcher_id"]) for p in board["pitchers"]]
    zones = whole_document(spark, "pitchers_by_zone")
    assert list(zones["pitchers"]) == order and len(zones["zone_bounds"]) == len(zones["zone_order"]) == 9
    types = list(whole_document(spark, "pitchers_by_type")["pitchers"])
    assert types == [p for p in order if p in set(types)]
    assert whole_document(spark, "metadata")["rs_pitchers"] == len(order) == documents.read_header(spark, "metadata")["rs_pitchers"]


def test_earlier_entries_stay_readable(spark, sf001, entries):
    before = entries.count()
    season.season_leaderboard(spark, sf001)
    assert entries.count() == before


def test_damaged_and_missing_documents_are_errors(spark):
    rows = spark.createDataFrame([(i, json.dumps({"a": i})) for i in range(1, 6)], "place int, value string")
    documents.publish(spark, [documents.Document("numbers", {"made": "up"}, rows)])
    assert sorted(r.a for r in documents.read_list(spark, "numbers", "a int").collect()) == [1, 2, 3, 4, 5]
    with pytest.raises(FileNotFoundError):
        documents.read_list(spark, "letters", "a int")
    part = next(p for p in parts(spark, "numbers") if '{"a": 3}' in p.read_text())
    text = part.read_text()
    (part.parent / f".{part.name}.crc").unlink()
    part.write_text(text.replace('{"a": 3}', '{"a": 3'))
    with pytest.raises(Exception, match="(?i)malformed"):
        documents.read_list(spark, "numbers", "a int").collect()
    part.write_text("".join(line for line in text.splitlines(True) if '{"a": 3}' not in line))
    with pytest.raises(ValueError, match="4 of 5 entries"):
        documents.read_list(spark, "numbers", "a int")


def test_an_empty_document_is_valid(spark):
    documents.publish(spark, [documents.Document("nobody", {"season": 1}, spark.createDataFrame([], "place int, value string"))])
    assert whole_document(spark, "nobody") == {"season": 1, "pitchers": []}
    assert documents.read_list(spark, "nobody", "a int").count() == 0


def test_ranks_across_ranges_equal_a_sort(spark):
    rng = random.Random(6)
    rows = [(i, rng.choice([0.1, 0.2, 0.25, 0.3, -0.5]), rng.randint(1, 4)) for i in range(997)]
    frame = spark.createDataFrame(rows, "pitcher_id long, whiff_skill double, n_pitches long")
    ranked = skill.rank_players(frame, skill.leaderboard_order(), "whiff_skill")
    assert "SinglePartition" not in ranked._jdf.queryExecution().toString()
    got = {r.pitcher_id: (r.position, r.percentile) for r in ranked.collect()}
    order = sorted(rows, key=lambda r: (-r[1], -r[2], r[0]))
    values = sorted(r[1] for r in rows)
    for position, (i, value, _) in enumerate(order, 1):
        first, ties = values.index(value), values.count(value)
        assert got[i] == (position, round((first + (ties + 1) / 2) / len(rows) * 100))
    assert skill.rank_players(frame.limit(0), skill.leaderboard_order(), "whiff_skill").count() == 0


def test_sort_leaderboard_by_any_column(spark, sf01):
    board = season.season_leaderboard(spark, sf01).collect()
    for column, ascending in (("team", True), ("name", False), ("whiff_skill", False), ("n_swings", True)):
        got = season.sort_leaderboard(spark, sf01, column, ascending).orderBy("place").collect()
        key = lambda r: r[column].lower() if isinstance(r[column], str) else r[column]
        ties = sorted(board, key=lambda r: (-r.n_pitches, r.pitcher_id))
        assert [r.pitcher_id for r in got] == [r.pitcher_id for r in sorted(ties, key=key, reverse=not ascending)]
        assert column != "whiff_skill" or all(r.place == r.position for r in got)
    with pytest.raises(ValueError, match="no column"):
        season.sort_leaderboard(spark, sf01, "shoe_size")
