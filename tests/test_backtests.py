"""Day-ahead forecasts, backtests and error slices, with small or untrained models on made-up trips."""

import datetime as dt
import itertools
import os
import subprocess
import sys

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourcast.config import KEY, JobRange, TrainParams
from hourcast.models import gru
from hourcast.models.forecaster import ForecasterModel
from hourcast.operators import series, stats
from hourcast.operators.windows import sliding_windows
from hourcast.plans import backtests, day_ahead, training, windows
from hourcast.plans.windows import eval_windows, fit_scaler, sparse_eval_windows
from hourcast.sources.tables import TRIPS_SCHEMA, read_trips

DAY = dt.datetime(2019, 4, 1)
RANGE = JobRange(dt.date(2019, 4, 1), dt.date(2019, 4, 4), dt.date(2019, 4, 6), 6)


def made_up_trips(spark, extra=()):
    """Three areas over six days; area 3 has trips on the first day only."""
    draw = np.random.default_rng(0)
    starts = [(area, DAY + dt.timedelta(hours=hour, minutes=15 * quarter))
              for hour in range(24 * 6) for area in (1, 2, 3) if area < 3 or hour < 24
              for quarter in range(draw.poisson(1 + area + 2 * np.sin(hour / 4) ** 2) % 8)]
    rows = [(area, start, start + dt.timedelta(hours=int(draw.choice([0, 1, 2, 9, 100])))) for area, start in [*starts, *extra]]
    named = {KEY: F.col("area"), "trip_start_timestamp": F.col("start"), "loaded_at": F.col("loaded")}
    return spark.createDataFrame(rows, "area long, start timestamp_ntz, loaded timestamp_ntz").select(
        *[named.get(field.name, F.lit(None)).cast(field.dataType).alias(field.name) for field in TRIPS_SCHEMA])


@pytest.fixture(scope="module")
def trips(spark):
    return made_up_trips(spark).persist()


@pytest.fixture(scope="module")
def model(trips):
    return ForecasterModel(gru.init_params(5, seed=2), 5, fit_scaler(trips, RANGE))


def by_hour(df):
    return {(row.community_area, row.hour): row.prediction_norm for row in df.collect()}


def test_day_ahead_starts_with_the_one_step_forecast_and_feeds_itself(spark, trips, model):
    day = dt.date(2019, 4, 5)
    found = by_hour(day_ahead.forecast_hours(model, trips, day, steps=3))
    assert set(found) == set(itertools.product((1, 2, 3), range(3)))
    held = eval_windows(trips, RANGE).where((F.col("target_date") == str(day)) & (F.col("target_hour") < 3))
    keep = ["community_area_code", "target_hour"]
    one_step = {tuple(row[:2]): row[2] for row in model.score_raw(held, keep).collect()}
    for area in (1, 2, 3):
        assert found[area, 0] == one_step[area, 0]
    # Put the unrounded first forecast in place of the newest count of the second window.
    first = spark.createDataFrame([(area, found[area, 0]) for area in (1, 2, 3)], "community_area_code long, first double")
    second = model.scaler.with_stats(held.where("target_hour = 1").join(first, "community_area_code"))
    second = second.withColumn("n_trips", F.concat(F.slice("n_trips", 1, 5), F.array(F.col("std") * F.col("first") + F.col("mean")))).drop("mean", "std")
    for row in model.score_raw(second, keep).collect():
        assert found[row.community_area_code, 1] == pytest.approx(row.prediction_norm, abs=1e-6)
        assert found[row.community_area_code, 1] != one_step[row.community_area_code, 1]


def test_day_ahead_ignores_later_trips(spark, trips, model):
    day = dt.date(2019, 4, 5)
    more = trips.unionByName(made_up_trips(spark, [(1, dt.datetime(2019, 4, 5))] * 30).where(F.col("trip_start_timestamp") >= "2019-04-05"))
    assert by_hour(day_ahead.forecast_hours(model, more, day)) == by_hour(day_ahead.forecast_hours(model, trips, day))


def test_slices_add_up_to_all(trips, model):
    errors = backtests.scored_errors(model, eval_windows(trips, RANGE), ["target_date", "target_hour"])
    rows = backtests.error_by_slice(errors, backtests.SLICES).collect()
    (whole,) = [row for row in rows if row.slice == "all"]
    assert whole.slice_value == 0 and whole.n_windows == errors.count() == 3 * 42
    for name, count in (("community_area", 3), ("hour", 24), ("day_of_week", 2)):
        part = [row for row in rows if row.slice == name]
        assert len(part) == count and sum(row.n_windows for row in part) == whole.n_windows
        assert sum(row.n_windows * row.mse_norm for row in part) / whole.n_windows == pytest.approx(whole.mse_norm)
    assert backtests.error_by_slice(errors.limit(0), backtests.SLICES).count() == 0


def test_delivered_counts_equal_a_plain_count(trips):
    complete = eval_windows(trips, RANGE)
    left = backtests.without_late_trips(complete, trips, RANGE, RANGE.window)
    rows = [(row[KEY], row.trip_start_timestamp, row.loaded_at) for row in trips.collect()]
    found = left.collect()
    assert len(found) == complete.count()
    for row in found[::5]:
        target = dt.datetime.combine(row.target_date, dt.time(row.target_hour))
        for place, count in enumerate(row.n_trips):
            hour = target - dt.timedelta(hours=RANGE.window - place)
            assert count == sum(area == row.community_area_code and hour <= start < hour + dt.timedelta(hours=1) and loaded < target
                                for area, start, loaded in rows)


def test_strict_forecasts_drop_the_last_window_and_need_statistics(spark, trips, model):
    known = model.scaler.stats.withColumnRenamed("community_area_code", KEY)
    rows = training.forecast_rows(model, sparse_eval_windows(trips, RANGE), known, strict=True).collect()
    counts = series.slot_counts(trips, RANGE.split, RANGE.end).collect()
    expected = {}
    for area in {row[KEY] for row in counts}:
        held = sorted((row.slot, row.n_trips) for row in counts if row[KEY] == area)
        expected |= {(area, slot): count for slot, count in held[RANGE.window:-1]}
    days = dt.date(1970, 1, 1)
    assert {(row.community_area, (row.date - days).days * 24 + row.hour): row.target for row in rows} == expected
    with pytest.raises(stats.MissingStatisticsError, match=" 2$"):
        training.forecast_rows(model, sparse_eval_windows(trips, RANGE), known.where(f"{KEY} != 2"), strict=True)


def test_sequences_hold_the_channels_of_each_step(trips, model):
    transformed = model.scaler.transform(eval_windows(trips, RANGE)).withColumn("split", F.lit("eval")).limit(20).persist()
    key = ["community_area_code", "target_date", "target_hour"]
    rows = {tuple(row[name] for name in key): row for row in transformed.collect()}
    for row in windows.assemble(transformed).collect():
        held = rows[tuple(row[name] for name in key)]
        assert row.sequence == [list(step) for step in zip(*[held[name] for name in windows.SEQUENCE_CHANNELS])]


def test_small_areas_do_not_stop_the_strict_lookup(spark):
    counts = spark.createDataFrame([(1, hour, 1) for hour in range(25)] + [(2, hour, 1) for hour in range(26)], f"{KEY} long, slot long, n_trips long")
    known = spark.createDataFrame([(2, 1.5, 2.0)], f"{KEY} long, mean double, std double")
    rows = stats.lookup_stats_strict(counts, known, least_rows=26).collect()
    assert {(row[KEY], row["mean"], row["std"]) for row in rows} == {(1, None, None), (2, 1.5, 2.0)} and len(rows) == 51
    with pytest.raises(stats.MissingStatisticsError, match=" 2$"):
        stats.lookup_stats_strict(counts, known.limit(0), least_rows=26)


def test_whole_run_publishes_the_errors_of_its_forecast_table(spark, trips, tmp_path):
    out = str(tmp_path)
    found = {row.name: row.numberValue for row in training.end_to_end(trips, RANGE, out, TrainParams(epochs=1)).collect()}
    table = spark.read.option("header", True).option("inferSchema", True).csv(f"{out}/forecasts").collect()
    assert len(table) == 3 * 42
    assert found["mse"] == pytest.approx(np.mean([(row.target - row.prediction) ** 2 for row in table]))
    assert found["mse-norm"] == pytest.approx(np.mean([(row.target_norm - row.prediction_norm) ** 2 for row in table]))
    assert {"metadata", "prepared", "validation", "training", "forecasts", "metrics", "series"} <= set(os.listdir(out))
    eval_set = spark.read.parquet(f"{out}/prepared/eval")
    (version,) = training.trained_versions(spark, f"{out}/training/model")
    model = ForecasterModel.load(spark, version)
    rows = windows.split_inputs(eval_set).select("features.*", "label").withColumn("split", F.lit("eval"))
    errors = [(row.label - row.prediction_norm) ** 2 for row in model.predict_transformed(rows, ["label"]).collect()]
    assert found["mse-norm"] == pytest.approx(np.mean(errors), rel=1e-5)


def test_holdout_loss_is_the_mean_over_all_windows(spark, trips, model, tmp_path, monkeypatch):
    model.scaler.transform(eval_windows(trips, RANGE)).write.parquet(f"{tmp_path}/eval")
    monkeypatch.setattr(training, "trained", lambda *_: (model, None, None, {"eval": f"{tmp_path}/eval"}))
    row = training.holdout_loss(spark, "").first()
    mean = backtests.scored_errors(model, eval_windows(trips, RANGE), []).agg(F.avg(F.pow("error_norm", F.lit(2)))).first()[0]
    assert row.n_windows == 3 * 42 and row.mse_norm == pytest.approx(mean, rel=1e-5)


@pytest.fixture(scope="module")
def folders(spark, trips, tmp_path_factory):
    """The trips as they are, and with 40 more in area 1 after the split."""
    found = []
    for name, table in (("plain", trips), ("later", trips.unionByName(made_up_trips(spark, [(1, dt.datetime(2019, 4, 4, 9))] * 40)
                                                                      .where("trip_start_timestamp = '2019-04-04 09:00:00'")))):
        found.append(str(tmp_path_factory.mktemp(name)))
        table.coalesce(1).write.parquet(f"{found[-1]}/trips.parquet")
    return found


def test_backtest_rows_and_models_that_know_nothing_of_later_trips(spark, folders):
    ranges = backtests.folds(dt.date(2019, 4, 3), n_folds=3, train_days=2, test_days=1, window=6)
    assert [rng.split.day for rng in ranges] == [3, 4, 5] and ranges[1].start == dt.date(2019, 4, 2)
    rows = backtests.rolling_backtest(spark, folders[0], ranges).orderBy("split_date").collect()
    assert [(row.split_date.day, row.n_windows) for row in rows] == [(3, 54), (4, 54), (5, 54)]
    assert all(np.isfinite([row.mse_norm, row.mse]).all() for row in rows)
    last = eval_windows(read_trips(spark, folders[0]), ranges[0]).select("target", F.element_at("n_trips", -1)).collect()
    assert rows[0].last_value_mse == pytest.approx(np.mean([(a - b) ** 2 for a, b in last]))
    one, other = (backtests.train_anew(spark, folder, ranges[1])[0].params for folder in folders)
    assert all(np.array_equal(one[name], other[name]) for name in one)


def test_tuning_compares_the_same_hours_and_exports_the_better_size(spark, folders, monkeypatch):
    calls = []

    def stand_in(spark, folder, rng):
        calls.append(rng)
        scaler = fit_scaler(read_trips(spark, folder), rng)
        params = gru.init_params(5, seed=2)
        params["out_w"] *= 0 if rng.window == 4 else 100  # the longer window is useless here
        spark.range(rng.window).write.mode("overwrite").parquet(f"{folder}/windows-{rng.window}")
        return ForecasterModel(params, 5, scaler), None, None, {"train": f"{folder}/windows-{rng.window}"}

    monkeypatch.setattr(backtests, "train_anew", stand_in)
    whole = JobRange(dt.date(2019, 4, 1), dt.date(2019, 4, 5), dt.date(2019, 4, 6))
    rows = backtests.tune_window_size(spark, folders[0], (8, 4), whole).orderBy("window_size").collect()
    assert [(row.window_size, row.n_train, row.n_validation, row.chosen) for row in rows] == [(4, 4, 120, True), (8, 8, 120, False)]
    assert calls[-1] == JobRange(whole.start, whole.split, whole.end, 4)
    assert {rng.window for rng in calls[:2]} == {4, 8} and all(rng.end == whole.split for rng in calls[:2])


@pytest.mark.parametrize("options", [{}, {"drop_last": True}, {"contiguous": False, "drop_last": True}, {"contiguous": False}])
def test_blocks_of_a_series_give_the_same_windows(spark, options):
    rows = [(key, slot, slot % 7) for key in (1, 2) for slot in range(1000, 1090) if options.get("contiguous", True) or slot % (key + 2)]
    counts = spark.createDataFrame(rows + [(3, 5, 1)], f"{KEY} long, slot long, n_trips long")
    whole = sliding_windows(counts, 5, block=1 << 20, **options)
    assert whole.count() > 100
    for block in (5, 16, 1000):
        cut = sliding_windows(counts, 5, block=block, **options)
        assert sorted(map(str, cut.collect())) == sorted(map(str, whole.collect()))


TRAIN = """
import sys, numpy as np
from hourcast.session import build_session
from hourcast.config import TrainParams
from hourcast.models.forecaster import RecurrentForecaster
from hourcast.models.transform import WindowScaler
from tests.test_training import _windows
spark = build_session(f"local[{sys.argv[1]}]", conf={"spark.sql.shuffle.partitions": sys.argv[1]})
windows = _windows(spark, 400)
scaler = WindowScaler(window=6).fit(spark.createDataFrame([(0, 0, 2)], "pickup_community_area bigint, slot bigint, n_trips bigint"))
tp = TrainParams(batch_size=32, epochs=2)
model, _ = RecurrentForecaster(5, tp, n_shards=70).fit(windows.repartition(int(sys.argv[1])), None, scaler, sys.argv[2])
print("weights", hash(tuple(np.concatenate([v.ravel() for _, v in sorted(model.params.items())]).tolist())))
"""


def test_weights_do_not_depend_on_the_number_of_cores(tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    found = []
    for cores in ("2", "4"):
        run = subprocess.run([sys.executable, "-c", TRAIN, cores, str(tmp_path / cores)], cwd=root, capture_output=True, text=True, timeout=300,
                             env={**os.environ, "PYTHONPATH": root, "PYTHONHASHSEED": "0"})
        found += [line for line in run.stdout.splitlines() if line.startswith("weights")]
    assert len(found) == 2 and found[0] == found[1]


def test_windows_from_one_file_are_scored_by_many_tasks(trips, model):
    held = eval_windows(trips, RANGE).coalesce(1)
    keep = ["community_area_code", "target_date", "target_hour"]
    scored = model.score_raw(held, keep)
    assert scored.select(F.spark_partition_id()).distinct().count() > 1
    alone = model.predict_transformed(model.scaler.transform(held), keep)
    assert sorted(map(tuple, scored.collect())) == sorted(map(tuple, alone.collect()))
