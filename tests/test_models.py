"""The recurrent forecaster, the linear yardstick, ranking and quantiles, against brute force."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hourcast.models import gru
from hourcast.operators import quality
from hourcast.operators.ranking import rank_within
from hourcast.plans.training import fit_linear


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    p = gru.init_params(10, units=4, dense_units=3, seed=3)
    x, codes, y = rng.normal(size=(5, 6, 11)), rng.integers(0, 11, size=(5, 6)), rng.normal(size=5)

    def loss(params):
        return np.mean((gru.forward(params, x, codes)[0] - y) ** 2)

    pred, cache = gru.forward(p, x, codes, train=True)
    grads = gru.backward(p, cache, gru.mse_loss_grad(pred, y)[1])
    for name, v in p.items():
        for idx in list(np.ndindex(v.shape))[:40]:
            old = v[idx]
            v[idx] = old + 1e-6
            up = loss(p)
            v[idx] = old - 1e-6
            down = loss(p)
            v[idx] = old
            num = (up - down) / 2e-6
            assert abs(num - grads[name][idx]) <= 1e-5 * (abs(num) + 1e-3), name


def test_prediction_does_not_depend_on_batch():
    rng = np.random.default_rng(2)
    p = gru.init_params(20, seed=1)
    x, codes = rng.normal(size=(37, 24, 11)), rng.integers(0, 21, size=(37, 24))
    a, b = gru.predict(p, x, codes, 512), gru.predict(p, x, codes, 5)
    assert np.array_equal(a, b)
    assert np.array_equal(gru.predict(p, x[3:4], codes[3:4]), a[3:4])


def test_local_training_reduces_loss():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(512, 24, 11))
    y = x[:, -1, 10] * 0.8
    codes = np.zeros((512, 24), dtype=int)
    p = gru.init_params(3, seed=0)
    first = None
    for epoch in range(5):
        p, loss_sum, _ = gru.train_pass(p, x, codes, y, 64, 5e-3, 0.0, seed=epoch)
        first = first if first is not None else loss_sum
    assert loss_sum < first


def test_linear_yardstick_matches_numpy(spark):
    rng = np.random.default_rng(4)
    lags = rng.normal(size=(300, 4))
    target = lags @ np.array([0.5, -0.2, 0.1, 0.3]) + 0.7 + rng.normal(scale=0.01, size=300)
    rows = [([float(v) for v in r], float(t)) for r, t in zip(lags, target)]
    df = spark.createDataFrame(rows, "n_trips array<double>, target double")
    got = {r.term: r.coefficient for r in fit_linear(df, 4).collect()}
    design = np.column_stack([np.ones(300), lags[:, ::-1]])
    want = np.linalg.lstsq(design, target, rcond=None)[0]
    assert got["intercept"] == pytest.approx(want[0], abs=1e-8)
    for i in range(4):
        assert got[f"lag_{i + 1}"] == pytest.approx(want[i + 1], abs=1e-8)


def test_rank_within_hot_group(spark):
    rng = np.random.default_rng(5)
    n = 3000
    pdf = pd.DataFrame({"g": np.where(rng.random(n) < 0.7, "hot", rng.choice(["a", "b", "c"], n)),
                        "t": rng.integers(0, 500, n), "i": np.arange(n)})
    df = spark.createDataFrame(pdf).repartition(7)
    got = rank_within(df, ["g"], ["t", "i"], "r").toPandas().sort_values("i")
    want = pdf.sort_values(["g", "t", "i"]).assign(r=lambda d: d.groupby("g").cumcount() + 1).sort_values("i")
    assert got["r"].tolist() == want["r"].tolist()


def test_quantiles_within_error(spark):
    rng = np.random.default_rng(6)
    vals = rng.integers(0, 1000, size=(200, 24)).astype(float)
    rows = [(i, [float(v) for v in r]) for i, r in enumerate(vals)]
    df = spark.createDataFrame(rows, "community_area_code bigint, n_trips array<float>")
    q = {r.feature: r for r in quality.quantiles(df, ("n_trips", "community_area_code")).collect()}
    flat = np.sort(vals.ravel())
    n = len(flat)
    for i, v in enumerate(q["n_trips"].deciles):
        qq = 0.1 * (i + 1)
        assert np.sum(flat < v) <= qq * n + 0.01 * n and np.sum(flat <= v) >= qq * n - 0.01 * n
    assert q["n_trips"].median == q["n_trips"].deciles[4]
    assert q["n_trips"].n == n


def test_histogram_counts_sum_and_constant_feature(spark):
    rows = [(5, [float(v) for v in range(24)]) for _ in range(3)]
    df = spark.createDataFrame(rows, "community_area_code bigint, n_trips array<float>")
    h = quality.histograms(df, ("n_trips", "community_area_code")).toPandas()
    assert h[h.feature == "n_trips"].n.sum() == 72 and len(h[h.feature == "n_trips"]) == 10
    const = h[h.feature == "community_area_code"]
    assert len(const) == 1 and const.n.iloc[0] == 3 and const.low.iloc[0] == const.high.iloc[0] == 5


def test_histograms_never_broadcast_the_values(spark, tmp_path):
    rows = [(number, [float(number)] * 24) for number in range(100)]
    spark.createDataFrame(rows, "community_area_code bigint, n_trips array<float>").write.parquet(str(tmp_path / "windows"))
    windows = spark.read.parquet(str(tmp_path / "windows"))
    plan = quality.histograms(windows, ("n_trips", "community_area_code"))._jdf.queryExecution().executedPlan().toString()
    assert "Inner, BuildRight" in plan and "Inner, BuildLeft" not in plan  # the values are on the left, the bounds on the right
