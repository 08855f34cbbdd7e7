"""Ranked search, against scoring every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from pitchlens.llm import lexical_search


def terms(text: str | None) -> list[str]:
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def brute_force(docs, items, top):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_documents, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    held_by = Counter(term for _, c in counts for term in c)
    weight = lambda term: math.floor(1000 * math.log((2 * n_documents + 2) / (2 * held_by[term] + 1)))
    out = []
    for item_id in {i for i, _ in items}:
        wanted, scores = {term for i, text in items if i == item_id for term in terms(text)}, []
        for doc_id, c in counts:
            m = 10 + 90 * c.total() * n_documents // max(1, n_terms)
            score = sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in wanted if t in c)
            if score and doc_id is not None:
                scores.append((-score, doc_id))
        out += [(item_id, rank + 1, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top])]
    return sorted(out)


@pytest.mark.parametrize("item_bytes, cells", [(1 << 20, 1 << 20), (40, 64)])
def test_ranking_matches_brute_force(spark, monkeypatch, item_bytes, cells):
    monkeypatch.setattr(lexical_search, "ITEM_BYTES", item_bytes)
    monkeypatch.setattr(lexical_search, "CELLS_AT_ONCE", cells)
    rng = random.Random(2)
    phrase = lambda n: " ".join(rng.choices(["Apple", "pear", "fig,", "Éclair", "x1", "nut", "oat", "rye.", "tea"], k=n))
    docs = [(i, phrase(rng.randint(1, 12))) for i in range(300)] + [(1000 - i, "rye pear PEAR") for i in range(60)]
    docs += [(2000, None), (2001, ""), (2002, "... !"), (None, "apple pear"), (5, docs[5][1]), (2003, "pear " * 200_000)]
    items = [(1, "Pear, apple pear"), (2, "rye"), (3, None), (4, "unknown"), (5, "éclair Éclair"), (1, "tea"), (6, phrase(8))]
    got = lexical_search.search(spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, rank int"),
                                spark.createDataFrame(items, "item_id long, text string"), top=7)
    assert sorted(map(tuple, got.collect())) == brute_force(docs, items, 7)


def test_empty_tables(spark):
    docs, items = (spark.createDataFrame([(1, "word")], f"{c} long, text string") for c in ("doc_id", "item_id"))
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0
