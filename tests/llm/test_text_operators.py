"""Text operators on small rows made up here, against brute force, round trips and held-out rows."""

from __future__ import annotations

import hashlib
import io
import os
import random
import re
import zipfile

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from pitchlens.llm import (byte_pairs, components, decontamination, exact_dedup, language, licences, quality,
                           shard_table, shingle_join, storage, web_archive, words)

DOCS = "doc_id long, text string, label string, n_tokens string"


def invented(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: nulls, blanks, repeated rows, a very long word, copies in other case, near copies."""
    base = invented(1, 120)
    near = base.split()
    near[60] = "changed"
    texts = [(1, base), (2, base.upper()), (2, base.upper()), (3, " ".join(near)), (4, None), (5, ""), (6, " \t\n"), (7, "Two words"),
             (8, "two WORDS"), (9, "x" * 3_000_000), (10, invented(2, 300)), (11, invented(3, 80) + " " + base + " " + invented(4, 90)), (None, "no id"), (12, "É é É")]
    return spark.createDataFrame([(i, t, "clash", "clash") for i, t in texts], DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def brute_components(rows):
    sets = []
    for _, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets.append({tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set())
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    least = {k: min((r[0] for r, x in zip(rows, label) if x == k and r[0] is not None), default=None) for k in label}
    return sorted(((r[0], len(s), least[x]) for r, s, x in zip(rows, sets, label)), key=str)


def test_word_hashes_ignore_case_and_block_bounds():
    long = "y" * (words.BLOCK_BYTES + 5)
    a, _ = words.word_hashes(f"Ab {long} é end".encode())
    b, _ = words.word_hashes(f"  aB\t{long.upper()}\né END ".encode())
    assert len(a) == 4 and (a == b).all() and len(set(a.tolist())) == 4


def test_exact_duplicates(docs, no_docs):
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_duplicates(docs).collect()}
    assert {(1, 2, 3, False), (2, 2, 3, True), (4, 5, 2, False), (5, 5, 2, True), (7, 8, 2, False), (None, None, 1, True)} <= got
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == 10
    assert exact_dedup.exact_duplicates(no_docs).count() == 0


def test_trie_splits_and_outgrown_tries_hand_over(monkeypatch):
    trie = exact_dedup.Trie()
    keys = [b"", b"abc", b"abd", b"ab", b"abcde", b"x"]
    for i, key in enumerate(keys * 2):
        trie.terminal(key)[1] += 1
    assert sorted((k, n) for k, (_, n) in trie.items()) == sorted((k, 2) for k in keys)
    monkeypatch.setattr(exact_dedup, "TRIE_BYTES", 1)
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2, 3], "text": ["a", "b", "a"]})
    rows = pa.Table.from_batches(exact_dedup.own_texts(iter([batch]))).to_pydict()
    assert sum(rows["copies"]) == 3 and set(rows["body"]) == {b"a", b"b"}


@pytest.mark.parametrize("trie_bytes", [1 << 20, 1200, 1])
def test_texts_that_share_a_trie_keep_their_own_owners(monkeypatch, trie_bytes):
    """With one hash value, all texts of a length meet in one trie; compared with grouping in Python."""
    monkeypatch.setattr(exact_dedup, "HASH_VALUES", 1)
    monkeypatch.setattr(exact_dedup, "TRIE_BYTES", trie_bytes)
    rng = random.Random(8)
    rows = [(i, "".join(rng.choices("abAB", k=rng.randint(0, 4)))) for i in range(400)] + [(400, None), (7, "aaa")]
    groups = {}
    for i, text in rows:
        groups.setdefault((text or "").lower(), []).append(i)
    tasks = [pa.RecordBatch.from_pydict({"doc_id": [r[0] for r in part], "text": pa.array([r[1] for r in part], pa.string())}) for part in (rows[:150], rows[150:])]
    own = pa.Table.from_batches([batch for task in tasks for batch in exact_dedup.own_texts(iter([task]))])
    merged = exact_dedup.merge_owners(iter(own.sort_by([(c, "ascending") for c in ("length", "content_hash", "body")]).to_batches(max_chunksize=50)))
    got = [(r["text_sha256"], r["owner"], r["copies"]) for batch in merged for r in batch.to_pylist()]
    assert sorted(got) == sorted((hashlib.sha256(text.encode()).hexdigest(), max(ids), len(ids)) for text, ids in groups.items())


def test_shingle_components_match_brute_force(spark, docs, no_docs):
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    near = invented(9, 60).split()
    for i in range(40):
        changed = list(near)
        for k in random.Random(i).sample(range(60), i % 4):
            changed[k] = f"new{i}"
        rows.append((100 + i, " ".join(changed)))
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((tuple(r) for r in shingle_join.similar_components(frame).collect()), key=str)
    assert got == brute_components(rows)
    assert shingle_join.similar_components(no_docs).count() == 0


def test_large_groups_of_like_texts_match_brute_force(spark, monkeypatch):
    """Families of invented texts that share a passage: one candidate group, many blocks, several components."""
    monkeypatch.setattr(shingle_join, "BLOCK_SETS", 4)
    rows, passage = [], invented(20, 60)
    for family in range(5):
        words_ = (passage + " " + invented(30 + family, 40)).split()
        for i in range(14 if family == 0 else 6):
            changed = list(words_)
            for k in random.Random(100 * family + i).sample(range(60, 100), i % 4):
                changed[k] = f"new{i}"
            rows.append((len(rows), " ".join(changed)))
    rows.append((None, rows[0][1]))
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((tuple(r) for r in shingle_join.similar_components(frame).collect()), key=str)
    assert got == brute_components(rows)


def test_blocks_of_a_group_link_the_same_sets():
    rng = np.random.default_rng(5)
    base = rng.choice(1 << 40, 100, replace=False).astype(np.uint64)
    sets = [np.unique(np.concatenate([base[rng.random(100) > 0.08], rng.integers(1 << 41, 1 << 42, rng.integers(0, 12)).astype(np.uint64)])) for _ in range(80)]

    def classes(links):
        label = list(range(len(sets)))
        for i, j in links:
            label = [label[j] if x == label[i] else x for x in label]
        return [label.index(x) for x in label]

    every = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
             if 100 * len(o := np.intersect1d(a, b)) >= 80 * (len(a) + len(b) - len(o))]
    assert classes(shingle_join.link_forest(sets)) == classes(every)


def test_components(spark):
    edges = [(i, i + 1) for i in range(1, 30)] + [(50, 40), (60, 50), (7, 7)]
    got = dict(map(tuple, components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {**{i: 1 for i in range(1, 31)}, 40: 40, 50: 40, 60: 40}


def test_byte_pairs_match_tiktoken_and_decode(docs, no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANKS_FILE)
    ranks = byte_pairs.load_ranks(path)
    ours = tiktoken.Encoding("own", pat_str=byte_pairs.PIECE.pattern, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(3)
    for _ in range(300):
        piece = bytes(rng.choice(b"abcdeth ing\xc3\xa9") for _ in range(rng.randint(1, 60)))
        assert byte_pairs.merge_piece(piece, ranks) == ours._encode_single_piece(piece)
    texts = docs.where("doc_id is null or doc_id <> 9")
    known = {r.doc_id: r.text or "" for r in texts.collect()}
    for r in byte_pairs.decode_texts(byte_pairs.encode_texts(texts, path), path).collect():
        assert bytes(r.decoded).decode() == known[r.doc_id]
        assert np.frombuffer(r.token_ids, "<u4").tolist() == ours.encode_ordinary(known[r.doc_id])
    assert byte_pairs.encode_texts(no_docs, path).count() == 0


def test_shards_balance_and_few_rows_move(docs, no_docs):
    shards = tuple(f"s{i}" for i in range(10))
    full, less = shard_table.fill_slots(shards, 1009), shard_table.fill_slots(shards[:-1], 1009)
    assert max(map(full.count, shards)) - min(map(full.count, shards)) <= 1
    assert sum(a != b for a, b in zip(full, less) if a != "s9") < 0.25 * 1009
    placed = shard_table.assign_shards(docs.withColumnRenamed("label", "shard"), "doc_id", shards, 1009)
    assert placed.count() == docs.count() and placed.where("doc_id = 2").select("shard").distinct().count() == 1
    assert shard_table.assign_shards(no_docs, "doc_id").count() == 0


def test_benchmark_passages_are_found(spark, no_docs):
    item, other = invented(20, 40), invented(21, 25)
    near = item.split()
    near[20] = "changed"
    rows = [(1, invented(22, 50) + " " + item.upper() + " " + invented(23, 30)), (2, invented(24, 200)), (3, " ".join(near)), (4, None), (5, ""), (6, other)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(1, item), (2, other), (3, "too short"), (4, None), (1, item)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): round(r.similarity, 2) for r in decontamination.contaminated(frame, bench).collect()}
    shared = 36 - 5
    expected = {(1, 1): 1.0, (6, 2): 1.0} | ({(3, 1): round(shared / 41, 2)} if shared / 41 >= 0.8 else {})
    assert got == expected
    assert {r.doc_id for r in decontamination.drop_contaminated(frame, bench).collect()} == {2, 3, 4, 5} - {i for i, _ in got}
    assert decontamination.contaminated(no_docs, bench).count() == 0


def test_changed_benchmark_passages_are_found_if_items_share_text(spark):
    twice, instruction = invented(70, 60), invented(71, 20)
    tasks = [f"{instruction} {invented(72 + i, 40)}" for i in range(3)]
    changed = lambda text, at: " ".join("changed" if i == at else word for i, word in enumerate(text.split()))
    own_task = f"{instruction} {invented(80, 40)}"
    frame = spark.createDataFrame([(1, changed(twice, 30)), (2, changed(tasks[0], 40)), (3, changed(tasks[1], 10)), (4, own_task)], "doc_id long, text string")
    bench = spark.createDataFrame([(1, twice), (2, twice), *((3 + i, task) for i, task in enumerate(tasks))], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.similarity for r in decontamination.contaminated(frame, bench).collect()}
    assert set(got) == {(1, 1), (1, 2), (2, 3), (3, 4)}
    assert got[1, 1] == pytest.approx(51 / 61)


def test_licence_phrases_match_brute_force(docs, no_docs, spark):
    texts = ["CC-BY and cc by cc by", "the GNU General Public License, version 3, general public", "All Rights Reserved.", "This work is licensed under the GNU General Public License, version 3", None, ""]
    rows = {r.doc_id: r for r in licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [rows[i].phrase_starts for i in range(6)] == [[0, 3, 5], [2], [0], [7], [], []]
    assert rows[3].template_labels == ["gpl-3.0"] and rows[3].score == 1.0 and rows[2].template_labels == []
    assert (rows[3].template_starts, rows[3].template_ends) == ([3], [12])
    assert licences.scan_licences(docs).count() == docs.count() and licences.scan_licences(no_docs).count() == 0


def test_languages_of_held_out_texts(spark, no_docs):
    alphabets = {"aa": "abcde ", "bb": "vwxyzß "}
    rng = random.Random(1)
    rows = [(i, "".join(rng.choices(alphabets[lang], k=150)), lang) for i in range(120) for lang in alphabets]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(frame.where("doc_id < 80"))
    odd = spark.createDataFrame([(500, None, None), (501, "12 34", None)], frame.schema)
    got = language.identify(frame.where("doc_id >= 80").union(odd), model).join(frame.select("text", "lang", "doc_id").distinct(), "doc_id", "left").collect()
    predicted = language.identify(frame.where("doc_id >= 80 and lang = 'bb'"), model).collect()
    assert sum(r.lang_pred == "bb" for r in predicted) >= 39
    assert [(r.lang_pred, r.score) for r in got if r.doc_id >= 500] == [("und", 0.0)] * 2
    assert {r.lang_pred for r in language.identify(odd, language.train(no_docs.withColumnRenamed("label", "lang"))).collect()} == {"und"}


def test_quality_grades_of_held_out_texts(spark, no_docs):
    marks = {0: "awful", 1: "!!!", 2: "fine"}
    frame = spark.createDataFrame([(i * 3 + g, invented(i * 3 + g, 30) + " " + mark, g) for i in range(80) for g, mark in marks.items()], "doc_id long, text string, grade int")
    model = quality.train(frame.where("doc_id < 180"))
    assert (np.diff(model.thresholds) >= 0).all()
    got = quality.graded(frame.where("doc_id >= 180"), model).collect()
    right = sum((r.top_probability >= 0.5) == (r.doc_id % 3 == 2) for r in got)
    assert right >= 0.9 * len(got), right
    assert quality.select_good(no_docs, model).columns == no_docs.columns
    unrated = quality.train(frame.where("doc_id < 0"))
    assert quality.select_good(frame, unrated).count() == frame.count()


def test_archives_round_trip(spark):
    page = "<p>" + "é" * 600
    rows = [(1, "http://a.example/1", page), (2, None, page), (3, "http://a.example/3", page), (4, "u", None), (5, "u", ""), (6, "u", "short"), (7, "u", "short"), (None, "u", page)]
    folder = storage.shared_folder(spark, "archives")
    packages = web_archive.write_packages(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    got = {r.page_id: r for r in web_archive.read_packages(packages, folder).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("revisit", 3), 2: ("revisit", 3), 3: ("response", None), None: ("revisit", 3), **{i: ("response", None) for i in (4, 5, 6, 7)}}
    assert bytes(got[3].payload).decode() == page and got[1].payload_bytes == len(page.encode())
    assert got[1].payload_digest == hashlib.sha1(page.encode()).hexdigest()


def test_zip_directory_with_wide_fields():
    raw = io.BytesIO()
    with zipfile.ZipFile(raw, "w") as package:
        with package.open("a", "w", force_zip64=True) as member:
            member.write(b"stored")
        package.writestr("b", b"packed", zipfile.ZIP_DEFLATED)
    found = web_archive.ZipPackage(pa.BufferReader(raw.getvalue()))
    assert list(found.members) == ["a"] and found.read(*found.member("a")) == b"stored"
