import numpy as np
import pandas as pd

from ridewatch.operators import quantiles
from ridewatch.operators.quantiles import (
    group_quantiles,
    interpolated_quantile,
    interpolated_quantiles,
    order_statistic,
)


def test_order_statistics_match_sorting_with_ties(spark):
    rng = np.random.default_rng(5)
    values = np.concatenate([rng.normal(size=3000), np.full(400, 0.25), rng.integers(0, 5, 600).astype(float)])
    df = spark.createDataFrame(pd.DataFrame({"v": values}))
    ordered = np.sort(values)
    for k in [0, 1, 17, 999, 2500, 3999]:
        # Small buckets and a small final read force several refinement rounds.
        assert order_statistic(df, "v", k, buckets=8, final_rows=50) == ordered[k]


def test_interpolated_quantile_matches_numpy(spark):
    rng = np.random.default_rng(7)
    values = rng.normal(size=5251)
    df = spark.createDataFrame(pd.DataFrame({"v": values}))
    for q in [0.0, 0.01, 0.05, 0.5, 1.0]:
        got = interpolated_quantile(df, "v", q)
        assert got["rows"] == 5251
        assert abs(got["value"] - np.quantile(values, q)) < 1e-12


def test_empty_column(spark):
    df = spark.createDataFrame([(None,)], "v double")
    assert interpolated_quantile(df, "v", 0.05) == {"rows": 0, "value": None}


def test_many_quantiles_share_their_passes(spark, monkeypatch):
    rng = np.random.default_rng(3)
    data = {c: rng.normal(size=4000) * 10**i for i, c in enumerate("abc")}
    data["c"][:100] = None
    df = spark.createDataFrame(pd.DataFrame(data | {"g": [f"g{i % 5}" for i in range(4000)]})).replace(float("nan"), None)
    passes, opened = [], quantiles._open
    monkeypatch.setattr(quantiles, "_open", lambda *a: passes.append(1) or opened(*a))
    monkeypatch.setattr(quantiles, "FINAL_ROWS", 500)
    interpolated_quantile(df, "a", 0.3)
    one, shares = len(passes), [0.01, 0.3, 0.31, 1.0]
    got = interpolated_quantiles(df, {c: shares for c in "abc"})
    assert len(passes) == 2 * one
    for c in "abc":
        values = data[c][~np.isnan(data[c])]
        assert got[c]["rows"] == len(values)
        assert np.allclose(got[c]["values"], np.quantile(values, shares), rtol=1e-12)
    groups = group_quantiles(df, "g", "a", 0.05)
    for i in range(5):
        assert groups[f"g{i}"]["rows"] == 800 and np.isclose(groups[f"g{i}"]["value"], np.quantile(data["a"][i::5], 0.05))
