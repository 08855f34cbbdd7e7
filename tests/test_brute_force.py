"""Jobs without reference SQL, checked against plain pandas and numpy versions.

Each test recomputes a job's result from the test tables (or from the job's own
input rows) the slow, obvious way and compares.
"""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd

from pitchlens.config import MEDIAN_FILL_COLUMNS, ZONE_ORDER
from pitchlens.functions.labels import nan_to_null
from pitchlens.plans import  features, inputs, publishing, season
from pitchlens.sources.tables import PITCH_COLUMNS
from tests.test_sources import python_parse


def _second_download(sf: str) -> pd.DataFrame:
    lines = pd.read_parquet(os.path.join(sf, "extract_lines.parquet"))
    return pd.DataFrame(python_parse(lines), columns=[*PITCH_COLUMNS, "extract_id"])


def _events(sf: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(sf, "pitch_events.parquet"))


def _auc(y: np.ndarray, s: np.ndarray) -> float:
    pos, neg = s[y == 1], s[y == 0]
    if len(pos) == 0 or len(neg) == 0:
        return float("nan")
    gt = (pos[:, None] > neg[None, :]).sum()
    eq = (pos[:, None] == neg[None, :]).sum()
    return (gt + 0.5 * eq) / (len(pos) * len(neg))


def _ap(y: np.ndarray, s: np.ndarray) -> float:
    n_pos = (y == 1).sum()
    total, prev_recall = 0.0, 0.0
    for t in np.unique(s)[::-1]:
        kept = s >= t
        tp = (y[kept] == 1).sum()
        recall = tp / n_pos
        total += (recall - prev_recall) * tp / kept.sum()
        prev_recall = recall
    return total


def test_approx_medians_rank_within_one_percent(spark, sf01):
    vals = nan_to_null(inputs.model_rows(spark, sf01)).select(*MEDIAN_FILL_COLUMNS).toPandas()
    got = {r.column_name: r for r in features.approx_feature_medians(spark, sf01).collect()}
    assert set(got) == set(MEDIAN_FILL_COLUMNS)
    for c in MEDIAN_FILL_COLUMNS:
        v = np.sort(vals[c].dropna().to_numpy(float))
        n = len(v)
        assert got[c].n_values == n
        if n == 0:
            assert got[c].approx_median is None
            continue
        m = got[c].approx_median
        lo, hi = np.searchsorted(v, m, "left") + 1, np.searchsorted(v, m, "right")
        middle = (n + 1) / 2
        nearest = min(max(middle, lo), hi)
        assert lo <= hi and abs(nearest - middle) <= 0.01 * n, (c, m, lo, hi, middle)


def _mode_lowest(values: pd.Series):
    counts = values.dropna().value_counts()
    if counts.empty:
        return None
    return min(counts[counts == counts.max()].index)


def _ari(c: np.ndarray, t: np.ndarray) -> float:
    iu = np.triu_indices(len(c), 1)
    same_c = (c[:, None] == c[None, :])[iu]
    same_t = (t[:, None] == t[None, :])[iu]
    if len(set(c)) == 1 and len(set(t)) == 1:
        return 1.0
    index, a, b, total = (same_c & same_t).sum(), same_c.sum(), same_t.sum(), len(same_c)
    expected = a * b / total
    return (index - expected) / ((a + b) / 2 - expected)


def _nmi(c: np.ndarray, t: np.ndarray) -> float:
    n = len(c)

    def entropy(x):
        p = np.unique(x, return_counts=True)[1] / n
        return -(p * np.log(p)).sum()

    hc, ht = entropy(c), entropy(t)
    if hc == 0 and ht == 0:
        return 1.0
    mi = 0.0
    for ci in np.unique(c):
        for tj in np.unique(t):
            nij = ((c == ci) & (t == tj)).sum()
            if nij:
                mi += nij / n * math.log(nij * n / ((c == ci).sum() * (t == tj).sum()))
    return mi / ((hc + ht) / 2)


def test_zone_document_holds_the_zone_breakdown(spark, sf01):
    doc = publishing.publish_zone_document(spark, sf01)
    per_pitcher = {r.pitcher: r.zones for r in doc.collect()}
    dense = season.zone_breakdown(spark, sf01).toPandas()
    order = list(ZONE_ORDER)
    assert set(per_pitcher) == set(dense["pitcher"])
    for pitcher, g in dense.groupby("pitcher"):
        cells = per_pitcher[pitcher]
        assert len(cells) == 9
        g = g.set_index("zone_id")
        for zone, cell in zip(order, cells):
            row = g.loc[zone]
            assert cell[0] == row["n_pitches"] and cell[1] == row["n_swings"]
            for got, want in zip(cell[2:], (row["whiff_rate"], row["expected"], row["skill"])):
                assert (got is None and pd.isna(want)) or abs(got - want) <= 0.5e-4 + 1e-12
