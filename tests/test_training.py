"""Distributed training on tiny windows: falling loss, resume from checkpoint, exact reload."""

from dataclasses import replace

import numpy as np
from pyspark.sql import functions as F

from hourcast.config import TrainParams
from hourcast.models.forecaster import ForecasterModel, RecurrentForecaster, save_version
from hourcast.models.transform import WindowScaler
from hourcast.plans.windows import SEQUENCE_CHANNELS
from hourcast.session import finished_folders


def _windows(spark, n=600, w=6, seed=0):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        counts = rng.poisson(3, size=w + 1).astype(float)
        rows.append([[float(v) for v in np.sin(np.arange(w) + i)] for _ in range(10)]
                    + [[float(v) for v in counts[:w]], [i % 3] * w, float(counts[w]), i % 3, i, i % 24])
    cols = list(SEQUENCE_CHANNELS) + ["community_area", "target", "community_area_code", "day", "target_hour"]
    df = spark.createDataFrame(rows, cols)
    return df.withColumn("target_date", F.date_add(F.lit("2019-04-01").cast("date"), F.col("day").cast("int")))


def test_train_resume_and_reload(spark, scratch_dir):
    windows = _windows(spark)
    counts = spark.createDataFrame([(0, 0, 2), (1, 0, 3), (2, 0, 4)],
                                   "pickup_community_area bigint, slot bigint, n_trips bigint")
    scaler = WindowScaler(window=6).fit(counts)
    tp = TrainParams(batch_size=32, epochs=3, learning_rate=5e-3, checkpoint_every=10)
    model_dir = f"{scratch_dir}/model"
    model, history = RecurrentForecaster(5, tp, n_shards=3).fit(windows, windows, scaler, model_dir)
    hist = history.orderBy("epoch").collect()
    assert [r.steps for r in hist] == [19] * 3
    assert all(np.isfinite(r.train_loss) and np.isfinite(r.eval_loss) for r in hist)
    assert hist[-1].train_loss < hist[0].train_loss

    # a longer run in the same folder resumes after the stored last epoch
    tp5 = TrainParams(batch_size=32, epochs=5, learning_rate=5e-3, checkpoint_every=10)
    _, resumed = RecurrentForecaster(5, tp5, n_shards=3).fit(windows, windows, scaler, model_dir)
    got = resumed.orderBy("epoch").collect()
    assert [r.epoch for r in got] == [1, 2, 3, 4, 5]
    assert [r.train_loss for r in got[:3]] == [r.train_loss for r in hist]

    assert len(finished_folders(spark, f"{model_dir}/checkpoints", "step-", "progress")) == 1

    # a limit cuts an epoch short, and a later run without it finishes that epoch
    cut_dir = f"{scratch_dir}/cut"
    _, cut = RecurrentForecaster(5, replace(tp, max_steps=25), n_shards=3).fit(windows, windows, scaler, cut_dir)
    assert [(r.epoch, r.steps) for r in cut.orderBy("epoch").collect()] == [(1, 19), (2, 6)]
    _, whole = RecurrentForecaster(5, tp, n_shards=3).fit(windows, windows, scaler, cut_dir)
    assert [(r.epoch, r.steps) for r in whole.orderBy("epoch").collect()] == [(1, 19), (2, 19), (3, 19)]

    keep = ["community_area_code", "target_hour", "day"]
    before = model.predict_transformed(windows, keep).orderBy(*keep).collect()
    first = save_version(model, model_dir)
    second = save_version(model, model_dir)
    assert first != second
    after = ForecasterModel.load(spark, first).predict_transformed(windows, keep).orderBy(*keep).collect()
    assert [r.prediction_norm for r in before] == [r.prediction_norm for r in after]
    small = model.predict_transformed(windows, keep, batch_size=7).orderBy(*keep).collect()
    assert [r.prediction_norm for r in small] == [r.prediction_norm for r in before]
