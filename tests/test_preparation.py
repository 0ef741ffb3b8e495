"""Preparation and training jobs on stored sets: layout, batches, checks, resumed runs."""

import math

import pytest
from pyspark.sql import functions as F

from hourcast.config import DEFAULT_RANGE, TrainParams
from hourcast.plans import training
from hourcast.session import finished_folders
from tests.compare import data_dir


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


def test_layout_is_whole_and_repeatable(spark, folder):
    laid = training.shuffle_examples(spark, folder, n_shards=7)
    rows = {tuple(r) for r in laid.collect()}
    assert len(rows) == laid.select(*training.WINDOW_ID).distinct().count() > 7
    windows = training.raw_windows(training.read_trips(spark, folder), DEFAULT_RANGE)
    again = training.shuffle_layout(windows.repartition(5, "target_hour"), 7).select(*laid.columns)
    assert {tuple(r) for r in again.collect()} == rows
    assert {r[4] for r in rows} == set(range(7))


def test_every_epoch_deals_each_window_once(spark, folder):
    dealt = training.minibatches(spark, folder, epochs=2).persist()
    sizes = dealt.groupBy("epoch", "batch").count().collect()
    n = dealt.where("epoch = 1").count()
    assert dealt.distinct().count() == dealt.count() == 2 * n
    assert dealt.where("epoch = 1").drop("epoch", "batch").distinct().count() == n
    assert sorted(r["count"] for r in sizes)[2:] == [128] * (2 * math.ceil(n / 128) - 2)


def test_check_reports_a_planted_nan(spark, folder, scratch_dir):
    sets = training.stored_sets(spark, folder)
    clean = training.check_sets(spark, sets, f"{scratch_dir}/clean")
    assert clean.count() == 26 and clean.where("n_with_nan > 0").count() == 0
    planted = spark.read.parquet(sets["eval"]).withColumn("target", F.when(
        (F.col("shard") == 0) & (F.col("pos") == 0), float("nan")).otherwise(F.col("target")).cast("float"))
    planted.write.parquet(f"{scratch_dir}/planted")
    found = training.check_sets(spark, sets | {"eval": f"{scratch_dir}/planted"}, f"{scratch_dir}/faulty")
    assert [tuple(r)[:2] + (r["n_with_nan"],) for r in found.where("n_with_nan > 0").collect()] == [("eval", "target", 1)]
    targets = spark.read.parquet(f"{scratch_dir}/faulty/eval_targets")
    assert targets.agg(F.sum("n")).first()[0] == planted.count()


def test_stopped_job_resumes_and_finished_job_is_reused(spark, folder, scratch_dir, monkeypatch):
    monkeypatch.setattr(training, "checkpoint_root", lambda _: scratch_dir)
    tp = TrainParams(epochs=2, batch_size=512, checkpoint_every=50)
    out = training.run_folder(spark, folder, DEFAULT_RANGE, tp)
    whole, parts = training.RecurrentForecaster._round, []

    def stop_in_second_epoch(self, sharded, params, epoch, done, upto, steps):
        if epoch == 2 and not parts:
            parts.append("stopped")
            raise KeyboardInterrupt
        parts.append((epoch, done, upto)) if parts else None
        return whole(self, sharded, params, epoch, done, upto, steps)

    monkeypatch.setattr(training.RecurrentForecaster, "_round", stop_in_second_epoch)
    with pytest.raises(KeyboardInterrupt):
        training.trained(spark, folder, tp=tp)
    assert len(finished_folders(spark, f"{out}/run-1/checkpoints", "step-", "progress")) == 1
    _, history, version, _ = training.trained(spark, folder, tp=tp)
    assert parts[1][:2] == (1, 50)
    assert [r["epoch"] for r in history.orderBy("epoch").collect()] == [1, 2]
    assert training.trained(spark, folder, tp=tp)[2].endswith(version.rsplit("/", 1)[1])
    scored = training.forecast_rows(training.ForecasterModel.load(spark, version), training.eval_windows(
        training.read_trips(spark, folder), DEFAULT_RANGE), training.ForecasterModel.load(spark, version).scaler.stats
        .withColumnRenamed("community_area_code", training.KEY), strict=False)
    assert scored.where("prediction_norm is null or target < 0").count() == 0
