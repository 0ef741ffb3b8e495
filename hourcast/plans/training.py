"""Preparation, training, forecasting and evaluation jobs over the trip feed."""

from __future__ import annotations

import hashlib
import math
import uuid

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.config import DEFAULT_RANGE, KEY, JobRange, TrainParams
from hourcast.models.forecaster import (
    ForecasterModel, RecurrentForecaster, get_estimator, save_version, trained_versions,
)
from hourcast.models.transform import WindowScalerModel
from hourcast.operators import quality, series, stats
from hourcast.operators.forecasts import mse_by, metrics_layout, series_by
from hourcast.operators.ranking import rank_within
from hourcast.plans.metadata import run_metadata
from hourcast.plans.windows import (
    RAW_COLUMNS, SCORING_WINDOWS_SQL, TRANSFORMED_COLUMNS, eval_windows, fit_scaler, manifest, nan_counts_by_split, raw_windows,
    sparse_eval_windows, target_series_of,
)
from hourcast.session import checkpoint_root, finished_folders, hadoop_path, scratch_path
from hourcast.sources import handoff
from hourcast.sources.tables import read_scoring_requests, read_trips, table_path

WINDOW_ID = ["split", "community_area_code", "target_date", "target_hour"]


# Windows in one shard of a stored set, so that shards grow in number and not in size.
WINDOWS_PER_SHARD = 4096


def shuffle_layout(windows: DataFrame, n_shards: int | None = None, seed: int = 42) -> DataFrame:
    """Shard and position of every window: those of each split in a seeded hash order.

    The k-th window in hash order goes to shard k mod n at position k div n,
    so no shard is empty once there are as many windows as shards, and the
    layout depends only on each window's identity and the seed. Only the
    windows' identifiers are sorted.
    """
    h = F.xxhash64("community_area_code", "target_date", "target_hour", F.lit(seed))
    ids = windows.select(*WINDOW_ID, "target_slot", h.alias("_h"))
    ranked = rank_within(ids, ["split"], ["_h", "community_area_code", "target_slot"], "_k")
    n_shards = n_shards or max(1, math.ceil(ranked.count() / WINDOWS_PER_SHARD))
    return ranked.select(*WINDOW_ID, "target_slot", F.pmod(F.col("_k") - 1, F.lit(n_shards)).cast("int").alias("shard"),
                         F.floor((F.col("_k") - 1) / F.lit(n_shards)).cast("long").alias("pos"))


def write_set(windows: DataFrame, path: str) -> None:
    """Write a window set, every shard by a task of its own, rows in shard order."""
    last = windows.agg(F.max("shard")).first()[0] or 0
    (windows.repartitionById(last + 1, F.col("shard")).sortWithinPartitions("pos")
     .write.mode("errorifexists").parquet(path))


def prepare(trips: DataFrame, rng: JobRange, out: str, n_shards: int | None = None, seed: int = 42,
            batch_size: int = 128) -> dict:
    """The preparation job; writes under ``out`` and returns the written paths.

    train/, eval/: transformed window sets; eval_raw/: unscaled hold-out
    windows; transform/: the fitted transform; manifest/: size figures.
    """
    spark = trips.sparkSession
    scaler = fit_scaler(trips, rng)
    scaler.save(f"{out}/transform")
    scaler = WindowScalerModel.load(spark, f"{out}/transform")
    raw = raw_windows(trips, rng)
    layout = shuffle_layout(raw, n_shards, seed).drop("target_date", "target_hour")
    laid = raw.join(layout, ["split", "community_area_code", "target_slot"])
    laid.write.mode("errorifexists").parquet(f"{out}/laid_out")
    laid = spark.read.parquet(f"{out}/laid_out")
    transformed = scaler.transform(laid)
    for split in ("train", "eval"):
        write_set(transformed.where(F.col("split") == split).select(*TRANSFORMED_COLUMNS, "target_slot", "shard", "pos"),
                  f"{out}/{split}")
    write_set(laid.where(F.col("split") == "eval").select(*RAW_COLUMNS, "target_slot", "shard", "pos"),
              f"{out}/eval_raw")
    n_keys = series.key_domain(trips).count()
    manifest(n_keys, laid, rng, batch_size).coalesce(1).write.mode("errorifexists").json(f"{out}/manifest")
    return prepared_paths(out)


def prepared_paths(out: str) -> dict:
    return {k: f"{out}/{k}" for k in ("train", "eval", "eval_raw", "transform", "manifest", "laid_out")}


def prepare_dataset(spark: SparkSession, folder: str, rng: JobRange = DEFAULT_RANGE) -> DataFrame:
    """The preparation job; returns the transformed windows of both splits as written."""
    paths = prepare(read_trips(spark, folder), rng, scratch_path(spark, "prepared"))
    return spark.read.parquet(paths["train"]).unionByName(spark.read.parquet(paths["eval"])).select(
        *TRANSFORMED_COLUMNS)


def shuffle_examples(spark: SparkSession, folder: str, rng: JobRange = DEFAULT_RANGE, n_shards: int | None = None,
                     seed: int = 42) -> DataFrame:
    """Seeded shard and position of every prepared window."""
    laid = shuffle_layout(raw_windows(read_trips(spark, folder), rng), n_shards, seed)
    return laid.select(*WINDOW_ID, "shard", "pos")


def minibatch_plan(windows: DataFrame, epochs: int = 10, batch_size: int = 128, seed: int = 42) -> DataFrame:
    """Per epoch, every window once, dealt into shuffled batches of ``batch_size``.

    Each epoch orders windows by a hash of the window, the seed and the
    epoch; the rank in that order gives the batch. Epochs are ranked in
    parallel without gathering an epoch into one task.
    """
    per_epoch = windows.select("community_area_code", "target_date", "target_hour", "target_slot",
                               F.explode(F.sequence(F.lit(1), F.lit(epochs))).alias("epoch"))
    h = F.xxhash64("community_area_code", "target_slot", F.lit(seed), "epoch")
    ranked = rank_within(per_epoch.withColumn("_h", h), ["epoch"], ["_h", "community_area_code", "target_slot"], "_r")
    return ranked.select(F.col("epoch").cast("int"), F.floor((F.col("_r") - 1) / batch_size).cast("long").alias("batch"),
                         "community_area_code", "target_date", "target_hour")


def minibatches(spark: SparkSession, folder: str, rng: JobRange = DEFAULT_RANGE, epochs: int = 10,
                batch_size: int = 128, seed: int = 42) -> DataFrame:
    """Shuffled batches of the training windows for each epoch, repeatable under a seed."""
    train = raw_windows(read_trips(spark, folder), rng).where(F.col("split") == "train")
    return minibatch_plan(train, epochs, batch_size, seed)


def fit_linear(train: DataFrame, window: int) -> DataFrame:
    """Least squares of the scaled target on the W scaled lags plus an intercept.

    MLlib's normal-equation solver sums the Gram matrix partially per task
    and solves the (W + 1)-square system on the driver; no regularisation.
    """
    lags = F.reverse(F.col("n_trips"))  # lag_1 is the newest count
    data = train.select(array_to_vector(F.transform(lags, lambda v: v.cast("double"))).alias("features"),
                        F.col("target").cast("double").alias("label"))
    lr = LinearRegression(solver="normal", regParam=0.0, elasticNetParam=0.0, standardization=False,
                          fitIntercept=True)
    model = lr.fit(data)
    rows = [("intercept", float(model.intercept))] + [
        (f"lag_{i + 1}", float(c)) for i, c in enumerate(model.coefficients.toArray())]
    return train.sparkSession.createDataFrame(rows, "term string, coefficient double")


def linear_forecaster(spark: SparkSession, folder: str, rng: JobRange = DEFAULT_RANGE) -> DataFrame:
    """Coefficients of the linear yardstick fitted on the scaled training windows."""
    trips = read_trips(spark, folder)
    train = fit_scaler(trips, rng).transform(raw_windows(trips, rng)).where(F.col("split") == "train")
    return fit_linear(train, rng.window)


# -- training -----------------------------------------------------------------

def run_folder(spark: SparkSession, folder: str, rng: JobRange, tp: TrainParams) -> str:
    """The shared folder of a training run, named for its parameters and the state of its input.

    A run that was stopped finds its stored sets and checkpoints there again;
    changed input or parameters lead to another folder.
    """
    fs, path = hadoop_path(spark, table_path(folder, "trips"))
    held = fs.getContentSummary(path)
    state = (path.toString(), held.getLength(), held.getFileCount(), fs.getFileStatus(path).getModificationTime())
    return f"{checkpoint_root(spark)}/hourcast/training-{hashlib.sha256(repr((state, rng, tp)).encode()).hexdigest()[:16]}"


def stored_sets(spark: SparkSession, folder: str, rng: JobRange = DEFAULT_RANGE, tp: TrainParams = TrainParams()) -> dict:
    """Paths of the window sets that the preparation job stored for this input; it runs if there are none."""
    out = run_folder(spark, folder, rng, tp)
    found = finished_folders(spark, out, "prepared-", "manifest")
    if found:
        return prepared_paths(found[0])
    return prepare(read_trips(spark, folder), rng, f"{out}/prepared-{uuid.uuid4().hex[:12]}", seed=tp.seed,
                   batch_size=tp.batch_size)


def train(trips: DataFrame, rng: JobRange, out: str, tp: TrainParams = TrainParams(),
          prepared: dict | None = None) -> tuple[ForecasterModel, DataFrame, str, dict]:
    """Prepare (unless given), train on the stored training set and export a version.

    Returns the model, the per-epoch history, the version folder and the
    prepared paths. A run that was stopped under ``out`` is resumed; once it is
    finished, the next call starts a new one.
    """
    spark = trips.sparkSession
    prepared = prepared or prepare(trips, rng, f"{out}/prepared", seed=tp.seed, batch_size=tp.batch_size)
    n_areas = series.key_domain(trips).count() + 2
    scaler = WindowScalerModel.load(spark, prepared["transform"])
    est = get_estimator(tp.model_name, n_areas=n_areas, params=tp)
    run = len(trained_versions(spark, f"{out}/model")) + 1
    model, history = est.fit(spark.read.parquet(prepared["train"]), spark.read.parquet(prepared["eval"]),
                             scaler, f"{out}/run-{run}")
    version = save_version(model, f"{out}/model", history)
    return model, spark.read.parquet(f"{version}/history"), version, prepared


def trained(spark: SparkSession, folder: str, rng: JobRange = DEFAULT_RANGE, tp: TrainParams = TrainParams()):
    """The version trained on this input, its history, path and window sets; trains, or resumes, if there is none."""
    out = run_folder(spark, folder, rng, tp)
    prepared = stored_sets(spark, folder, rng, tp)
    found = trained_versions(spark, f"{out}/model")
    version = found[-1] if found else train(read_trips(spark, folder), rng, out, tp, prepared)[2]
    return ForecasterModel.load(spark, version), spark.read.parquet(f"{version}/history"), version, prepared


def sanity_check_windows(spark: SparkSession, folder: str, rng: JobRange = DEFAULT_RANGE) -> DataFrame:
    """NaN scan of every column of both stored window sets; their target series are written for plotting."""
    return check_sets(spark, stored_sets(spark, folder, rng), scratch_path(spark, "sanity"))


def check_sets(spark: SparkSession, prepared: dict, out: str) -> DataFrame:
    """Scan the stored sets for NaN, and write each area's targets under ``out/<split>_targets``."""
    sets = {split: spark.read.parquet(prepared[split]) for split in ("train", "eval")}
    for split, windows in sets.items():
        target_series_of(windows).write.mode("errorifexists").parquet(f"{out}/{split}_targets")
    return nan_counts_by_split(sets["train"].unionByName(sets["eval"]))


def target_series(spark: SparkSession, folder: str, rng: JobRange = DEFAULT_RANGE) -> DataFrame:
    """Per area, the scaled targets of the stored training windows in time order."""
    return target_series_of(spark.read.parquet(stored_sets(spark, folder, rng)["train"]))


def train_anew(spark: SparkSession, folder: str, rng: JobRange = DEFAULT_RANGE, tp: TrainParams = TrainParams()):
    """Train on the stored window sets and export a new version; see ``train``.

    A run that was stopped goes on from its latest checkpoint.
    """
    trips, sets = read_trips(spark, folder), stored_sets(spark, folder, rng, tp)
    return train(trips, rng, run_folder(spark, folder, rng, tp), tp, sets)


def train_forecaster(spark: SparkSession, folder: str, rng: JobRange = DEFAULT_RANGE) -> DataFrame:
    """The training job: per-epoch steps and losses of the recurrent forecaster."""
    return train_anew(spark, folder, rng)[1].orderBy("epoch")


def holdout_loss(spark: SparkSession, folder: str, rng: JobRange = DEFAULT_RANGE) -> DataFrame:
    """Scaled MSE of the trained forecaster on the stored hold-out windows."""
    model, _, _, prepared = trained(spark, folder, rng)
    scored = model.predict_transformed(spark.read.parquet(prepared["eval"]), ["target"])
    return scored.agg(F.count(F.lit(1)).alias("n_windows"),
                      F.avg(F.pow(F.col("target") - F.col("prediction_norm"), 2)).alias("mse_norm"))


def score_windows(spark: SparkSession, folder: str, rng: JobRange = DEFAULT_RANGE,
                  batch_size: int = 512) -> DataFrame:
    """Scaled forecast of every raw hold-out window, scored in batches."""
    model = trained(spark, folder, rng)[0]
    raw = eval_windows(read_trips(spark, folder), rng)
    keep = ["community_area_code", "target_date", "target_hour"]
    return model.score_raw(raw, keep, batch_size).select(
        F.col("community_area_code").alias(KEY), "target_date", "target_hour", "prediction_norm")


def model_io(spark: SparkSession, folder: str, rng: JobRange = DEFAULT_RANGE) -> DataFrame:
    """Score the hold-out windows with a version reloaded from storage."""
    model, _, version, _ = trained(spark, folder, rng)
    again = save_version(model, version.rsplit("/versions/", 1)[0])
    reloaded = ForecasterModel.load(spark, again)
    raw = eval_windows(read_trips(spark, folder), rng)
    keep = ["community_area_code", "target_date", "target_hour"]
    return reloaded.score_raw(raw, keep).select(
        F.col("community_area_code").alias(KEY), "target_date", "target_hour", "prediction_norm")


def score_requests(spark: SparkSession, folder: str, rng: JobRange = DEFAULT_RANGE,
                   batch_size: int = 512) -> DataFrame:
    """Forecast for every accepted posted window, scaled and as a count."""
    model = trained(spark, folder, rng)[0]
    accepted = quality.accepted_only(read_scoring_requests(spark, folder), rng.window)
    keep = ["request_id", "sent_at", "model_name", "community_area_code"]
    scored = model.score_raw(accepted, keep, batch_size)
    unscaled = model.scaler.with_stats(scored)
    return unscaled.select("request_id", "sent_at", "model_name", "prediction_norm",
                           stats.inverse_zscore("prediction_norm").alias("prediction"))


FORECAST_COLUMNS = ["community_area", "target", "prediction_norm", "date", "hour", "prediction", "target_norm"]


def forecast_rows(model: ForecasterModel, raw: DataFrame, stats_df: DataFrame, strict: bool) -> DataFrame:
    """Score raw windows and lay out the forecast table; rows keep their own key."""
    if strict:  # stops before anything is scored
        stats.lookup_stats_strict(raw.select("community_area_code"), stats_df, key="community_area_code", stats_key=KEY)
    keep = ["community_area_code", "target_date", "target_hour", "_raw"]
    scored = model.score_raw(raw.withColumn("_raw", F.col("target")), keep)
    with_s = stats.lookup_stats(scored, stats_df, key="community_area_code", stats_key=KEY)
    target = F.col("_raw").cast("long")
    return with_s.select(
        F.col("community_area_code").alias("community_area"), target.alias("target"), "prediction_norm",
        F.col("target_date").alias("date"), F.col("target_hour").alias("hour"),
        stats.inverse_zscore("prediction_norm").alias("prediction"), stats.zscore(target).alias("target_norm"))


def _forecast(spark, folder, rng, compat: bool) -> DataFrame:
    model = trained(spark, folder, rng)[0]
    trips = read_trips(spark, folder)
    raw = sparse_eval_windows(trips, rng) if compat else eval_windows(trips, rng)
    stats_df = stats.scaler_stats(series.slot_counts(trips, rng.start, rng.split))
    table = forecast_rows(model, raw, stats_df, strict=compat)
    out = scratch_path(spark, "forecast_table")
    handoff.write_csv(table, out)
    schema = "community_area bigint, target bigint, prediction_norm double, date date, hour int, " \
             "prediction bigint, target_norm double"
    return spark.read.schema(schema).option("header", True).csv(out)


def forecast_table(spark: SparkSession, folder: str, rng: JobRange = DEFAULT_RANGE) -> DataFrame:
    """The forecast job: every hold-out hour of every area, raw and scaled, written as CSV."""
    return _forecast(spark, folder, rng, compat=False)


def forecast_table_compat(spark: SparkSession, folder: str, rng: JobRange = DEFAULT_RANGE) -> DataFrame:
    """The compatibility forecast job: sparse windows, strict statistics lookup."""
    return _forecast(spark, folder, rng, compat=True)


SCHEMA_COLUMNS = "feature string, type string, required boolean, min_values bigint, max_values bigint, fixed_shape boolean"


def validate(raw_eval: DataFrame, out: str) -> DataFrame:
    """Profile the raw hold-out windows and infer a schema; both are written, nothing stops the run."""
    feats = (*quality.PROFILED, "target")
    quality.profile(raw_eval, feats).write.mode("errorifexists").json(f"{out}/profile")
    schema = quality.infer_schema(raw_eval, feats)
    schema.coalesce(1).write.mode("errorifexists").json(f"{out}/schema")
    return raw_eval.sparkSession.read.schema(SCHEMA_COLUMNS).json(f"{out}/schema")


def validate_dataset(spark: SparkSession, folder: str, rng: JobRange = DEFAULT_RANGE) -> DataFrame:
    """The validation job over the raw hold-out windows; returns the inferred schema."""
    raw = eval_windows(read_trips(spark, folder), rng)
    return validate(raw, scratch_path(spark, "validation"))


VALIDATE_DATASET_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS feature, '{'FLOAT' if name in ('n_trips', 'target') else 'INT'}' AS type, "
    f"count(*) FILTER (WHERE {name} IS NULL) = 0 AS required, min({size}) AS min_values, max({size}) AS max_values, "
    f"min({size}) = max({size}) AS fixed_shape FROM ({SCORING_WINDOWS_SQL})"
    for name in (*quality.PROFILED, "target")
    for size in [f"len({name})" if name in quality.WINDOW_ARRAYS else "1"])


def end_to_end(trips: DataFrame, rng: JobRange, out: str, tp: TrainParams = TrainParams()) -> DataFrame:
    """Metadata, preparation, validation, training, forecasts and evaluation in one run."""
    spark = trips.sparkSession
    run_metadata(trips, rng, f"{out}/metadata")
    prepared = prepare(trips, rng, f"{out}/prepared", seed=tp.seed, batch_size=tp.batch_size)
    validate(spark.read.parquet(prepared["eval_raw"]), f"{out}/validation")
    model, _, _, _ = train(trips, rng, f"{out}/training", tp, prepared)
    stats_df = stats.scaler_stats(series.slot_counts(trips, rng.start, rng.split))
    raw = spark.read.parquet(prepared["eval_raw"]).select(*RAW_COLUMNS)
    handoff.write_csv(forecast_rows(model, raw, stats_df, strict=False), f"{out}/forecasts")
    table = spark.read.schema("community_area bigint, target bigint, prediction_norm double, date date, hour int, "
                              "prediction bigint, target_norm double").option("header", True).csv(f"{out}/forecasts")
    metrics = metrics_layout(mse_by(table.withColumn("_all", F.lit(1)), ["_all"]), ["_all"]).drop("_all")
    metrics.coalesce(1).write.mode("errorifexists").json(f"{out}/metrics")
    served_like = table.withColumn("model_version", F.lit(tp.model_name)).withColumn(
        "served_at", F.lit(None).cast("timestamp_ntz")).withColumn("forecast_id", F.lit(0).cast("long"))
    series_by(served_like, ["model_version", "community_area"]).write.mode("errorifexists").parquet(f"{out}/series")
    return spark.read.schema("metrics array<struct<name:string,numberValue:double,format:string>>").json(
        f"{out}/metrics").select(F.inline("metrics"))


def end_to_end_forecast(spark: SparkSession, folder: str, rng: JobRange = DEFAULT_RANGE) -> DataFrame:
    """The whole forecasting run from raw trips to the published metrics."""
    return end_to_end(read_trips(spark, folder), rng, scratch_path(spark, "end_to_end"))

