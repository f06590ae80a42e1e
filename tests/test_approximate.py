"""Approximate jobs stay within their stated error bounds against exact
answers computed with pandas from the same tables."""

import os

import numpy as np
import pandas as pd

from wardflow.jobs import reports as jr
from wardflow.jobs.study import study_for


def _rank_ok(sorted_vals, value, target, slack):
    lo = np.searchsorted(sorted_vals, value, side="left") + 1
    hi = np.searchsorted(sorted_vals, value, side="right")
    if hi < lo:
        return False
    # some 1-based position r in [lo, hi] holding the value is close enough
    r = min(max(target, lo), hi)
    return abs(r - target) <= slack


def test_lab_quantiles_within_bound(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    labs = pd.read_parquet(f"{root}/labevents.parquet", columns=["labevent_id", "itemid", "valuenum"])
    labs = labs.dropna(subset=["valuenum"]).drop_duplicates("labevent_id")
    got = jr.approx_lab_quantiles(spark, root).toPandas()
    assert len(got) == labs["itemid"].nunique()
    for r in got.itertuples():
        vals = np.sort(labs.loc[labs.itemid == r.itemid, "valuenum"].to_numpy())
        n = len(vals)
        assert r.n_values == n
        qs = [r.p05, r.p25, r.p50, r.p75, r.p95]
        assert qs == sorted(qs)
        for q, v in zip((5, 25, 50, 75, 95), qs):
            assert _rank_ok(vals, v, q / 100 * n, 0.01 * n + 1), (r.itemid, q)


def test_patients_per_code_within_five_percent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    dx = pd.read_parquet(f"{root}/diagnoses_icd.parquet")
    dx["code"] = dx["icd_code"].str.upper()
    exact = dx.groupby(["icd_version", "code"]).agg(n=("subject_id", "size"),
                                                    p=("subject_id", "nunique"))
    got = jr.approx_patients_per_code(spark, root).toPandas().set_index(["icd_version", "icd_code"])
    assert len(got) == len(exact)
    for key, row in exact.iterrows():
        g = got.loc[key]
        assert g["n_rows"] == row["n"]
        assert abs(g["patients_estimate"] - row["p"]) <= 0.05 * row["p"]


def test_feature_quantile_bins_within_bound(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    table = study_for(spark, root).features.toPandas()
    got = jr.feature_quantile_bins(spark, root).toPandas()
    for feat, grp in got.groupby("feature"):
        vals = np.sort(table[feat].dropna().to_numpy(dtype=float))
        n = len(vals)
        cuts = grp.sort_values("k")["cut"].to_numpy()
        assert len(cuts) == 255 and np.all(np.diff(cuts) >= 0)
        for k, c in zip(grp.sort_values("k")["k"], cuts):
            assert _rank_ok(vals, c, k * n / 256, 0.005 * n + 1), (feat, k)
