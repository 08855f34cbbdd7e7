"""Text operators against plain Python on small rows made up here, odd rows included."""

from __future__ import annotations

import hashlib
import random
import re
import zipfile
from collections import Counter

import pytest

from pitchlens.llm import decontamination, licences, quality, shard_table, storage, web_archive

LOWER = {c: c + 32 for c in range(65, 91)}


def invented(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("klmnopqrst", k=rng.randint(2, 7))) for _ in range(n))


def pages_of(rng: random.Random) -> list[tuple]:
    bodies = ["", None, "short", "<p>" + "é" * 600, "a" * 999, "a" * 1000, "<b>" + "long page " * 200_000]
    return [(rng.choice([None, *range(40)]), f"http://a.example/{i}", rng.choice(bodies)) for i in range(80)]


@pytest.mark.parametrize("broadcast_digests", [500_000, 0])
def test_archived_pages_match_plain_python(spark, monkeypatch, broadcast_digests):
    """With repeated page ids, null ids and a page of 2 MB; originals joined by broadcast, then in parts."""
    monkeypatch.setattr(web_archive, "BROADCAST_DIGESTS", broadcast_digests)
    rows = pages_of(random.Random(4))
    largest, copies, want = {}, Counter(), []
    for page_id, _, html in rows:
        copies[html or ""] += 1
        largest[html or ""] = max(largest.get(html or "", -1), -1 if page_id is None else page_id)
    for page_id, url, html in rows:
        body = (html or "").encode()
        original = largest[html or ""]
        revisit = len(body) >= 1000 and original >= 0 and copies[html or ""] > 1 and page_id != original
        want.append((page_id, url, len(body), hashlib.sha1(body).hexdigest(), "revisit" if revisit else "response", original if revisit else None))
    folder = storage.shared_folder(spark, "archives")
    packages = web_archive.write_packages(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    got = [(r.page_id, r.url, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in web_archive.read_packages(packages, folder).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_no_pages_give_no_package(spark):
    folder = storage.shared_folder(spark, "archives")
    packages = web_archive.write_packages(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert packages.count() == 0 and web_archive.read_packages(packages, folder).count() == 0


def test_revisits_name_the_record_of_their_original():
    digest = hashlib.sha1(b"body").hexdigest()
    original, _, _ = web_archive.parse_record(web_archive.warc_record(9, "u", b"body", digest, None, False))
    revisit, http, payload = web_archive.parse_record(web_archive.warc_record(3, "u", b"body", digest, 9, True))
    assert revisit["WARC-Refers-To"] == original["WARC-Record-ID"] != revisit["WARC-Record-ID"]
    assert payload == b"" and http["Content-Length"] == "4"


def test_object_storage_under_the_name_that_spark_uses():
    store, path = web_archive.open_store("s3a://bucket/folder?region=us-east-1")
    assert (store.type_name, path) == ("s3", "bucket/folder")


def test_packages_with_a_wide_directory(tmp_path, monkeypatch):
    """With its limits lowered, the ZIP writer adds 64-bit fields and a 64-bit end of directory."""
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    with zipfile.ZipFile(tmp_path / "wide.zip", "w") as package:
        for name in ("first", "second"):
            package.writestr(name, f"{name} member, stored")
    raw = (tmp_path / "wide.zip").read_bytes()
    assert b"PK\x06\x06" in raw
    with web_archive.open_store(tmp_path.as_uri())[0].open_input_file(str(tmp_path / "wide.zip")) as source:
        found = web_archive.ZipPackage(source)
        assert [found.read(*found.member(n)) for n in found.members] == [b"first member, stored", b"second member, stored"]


def test_licence_phrases_match_a_plain_search(spark):
    rng = random.Random(6)
    vocabulary = ["CC", "by", "cc", "general", "Public", "license", "all", "rights", "RESERVED", "é", "x1", "the", "under", "-", "\n"]
    texts = [" ".join(rng.choices(vocabulary, k=rng.choice([3, 40, 400]))) for _ in range(150)] + [None, "", "cc by " * 300_000]
    rows = {r.doc_id: r for r in licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        want = sorted((at, label) for phrase, label in licences.PHRASES.items() for at in range(len(words))
                      if words[at:at + len(phrase.split())] == phrase.split())
        assert rows[i].n_words == len(words) and list(zip(rows[i].phrase_starts, rows[i].phrase_labels)) == want


def test_each_licence_notice_gets_its_own_label_only():
    """Every notice inside made-up text, also with a word left out of its middle."""
    scanner = licences.Scanner()
    for label, notice in licences.TEMPLATES:
        words = notice.split()
        for text in (words, words[:len(words) // 2] + words[len(words) // 2 + 1:]) if len(words) > 14 else (words,):
            hashes, _ = licences.text_words([" ".join([invented(1, 7), *text, invented(2, 7)]).encode()], licences.PUNCTUATION)
            _, spans = scanner.scan(hashes)
            assert {s.label for s in spans} == {label}, notice
            assert spans[0].first_word == 7 and spans[-1].end_word == len(hashes) - 7


def test_own_licence_templates(spark):
    terms = invented(3, 30)
    docs = spark.createDataFrame([(1, f"{invented(4, 5)} {terms.upper()}"), (2, terms[:60])], "doc_id long, text string")
    rows = {r.doc_id: r for r in licences.scan_licences(docs, [("house-terms", terms)]).collect()}
    assert rows[1].template_labels == ["house-terms"] and rows[1].template_starts == [5] and rows[2].template_labels == []


def test_benchmark_items_match_comparing_all_windows(spark):
    """Items of different lengths, copied whole or with changed words into made-up texts."""
    rng = random.Random(7)
    items = {i: invented(100 + i, n) for i, n in enumerate([5, 6, 12, 30, 45, 60, 80])}
    rows = []
    for i in range(60):
        copy = items[i % 7].split()
        for at in rng.sample(range(len(copy)), i % 3 if len(copy) > 40 else 0):
            copy[at] = "changed"
        rows.append((i, " ".join([invented(200 + i, rng.randint(0, 50)), *copy, invented(300 + i, rng.randint(0, 50))])))
    rows += [(60, invented(400, 50_000) + " " + items[3]), (61, None), (62, "")]
    shingles = lambda words: [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    want = {}
    for doc_id, text in rows:
        all_ = shingles((text or "").split())
        for item_id, item in items.items():
            own = shingles(item.split())
            if set(own) & set(all_):
                windows = [set(all_[at:at + len(own)]) for at in range(len(all_))]
                best = max(len(w & set(own)) / len(w | set(own)) for w in windows)
                if best >= 0.8:
                    want[doc_id, item_id] = best
    got = decontamination.contaminated(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(list(items.items()), "item_id long, text string"))
    assert {(r.doc_id, r.item_id): pytest.approx(r.similarity) for r in got.collect()} == want and len(want) >= 50


def test_short_benchmark_items_match_whole_texts(spark):
    docs = spark.createDataFrame([(1, "What is 2+2?"), (2, "what is 2 2"), (3, "so what is 2 2 then my friend"), (4, "What"), (5, "?"), (6, None)], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "What is 2 + 2"), (2, "!"), (3, "is")], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.similarity) for r in decontamination.contaminated(docs, bench).collect()} == {(1, 1, 1.0), (2, 1, 1.0)}


def plain_slots(shards: tuple[str, ...], slots: int) -> list[str]:
    """The table from whole written-out orders of preference."""
    orders = []
    for shard in shards:
        digest = hashlib.sha256(shard.encode()).digest()
        first, step = int.from_bytes(digest[:8], "big") % slots, int.from_bytes(digest[8:16], "big") % (slots - 1) + 1
        orders.append([(first + i * step) % slots for i in range(slots)])
        assert sorted(orders[-1]) == list(range(slots))
    owner = {}
    while len(owner) < slots:
        for shard, order in zip(shards, orders):
            if len(owner) < slots:
                owner[next(s for s in order if s not in owner)] = shard
    return [owner[s] for s in range(slots)]


def test_slots_match_written_out_preferences():
    shards = tuple(f"s{i}" for i in range(7))
    assert shard_table.fill_slots(shards, 211) == plain_slots(shards, 211)


@pytest.mark.parametrize("key", ["slot", "shard"])
def test_key_columns_with_the_names_of_the_result_stay(spark, key):
    rows = spark.createDataFrame([(i, "x", "y") for i in range(50)], f"{key} long, key_{key} string, other string")
    placed = shard_table.assign_shards(rows, key, ("a", "b"), 101)
    assert len(set(placed.columns)) == len(placed.columns) == 4
    assert {r[key] for r in placed.collect()} == set(range(50)) and {r[f"key_{key}"] for r in placed.collect()} != {"x"}


def test_texts_without_words_get_the_base_rate_everywhere(spark):
    frame = spark.createDataFrame([(i, invented(i, 20) + (" fine" if i % 2 else " awful"), i % 2 * 2) for i in range(60)], "doc_id long, text string, grade int")
    model = quality.train(frame)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, " \n"), (4, "fine " * 400_000)], "doc_id long, text string")
    got = {r.doc_id: r.top_probability for r in quality.graded(odd, model).collect()}
    base = model.at_least([0.0])[0, -1]
    assert got[1] == got[2] == got[3] == base and got[4] > base
    assert {r.doc_id for r in quality.select_good(odd, model).collect()} == {i for i, p in got.items() if p >= 0.5}
