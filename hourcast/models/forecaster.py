"""Distributed training, export and scoring of the recurrent forecaster.

Training is model averaging (McMahan et al., 2017): each round the current
weights travel with the task closure to every shard, each shard is trained on
by minibatch Adam, and the weights are averaged by example count. Executors add
them up in a tree of fixed order, so the driver gets one vector of weights a
round and the result doesn't depend on the number of cores. A round is an
epoch, or the part of one between two checkpoints. Shard membership and the
order inside a shard come from hashes of each window's key and target time with
the seed and epoch, so a run does not depend on input order or partitioning.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.config import TrainParams
from hourcast.models import gru
from hourcast.models.transform import WindowScalerModel
from hourcast.plans.windows import SEQUENCE_CHANNELS
from hourcast.session import finished_folders, hadoop_path

WEIGHTS_SCHEMA = "name string, shape array<int>, values array<double>"
HISTORY_SCHEMA = "epoch int, steps bigint, train_loss double, eval_loss double"
PROGRESS_SCHEMA = "step bigint, loss_sum double, seen bigint"


def _mix(values: np.ndarray) -> np.ndarray:
    """A 64-bit mixing hash (splitmix64 finaliser) on unsigned integers."""
    z = values.astype(np.uint64)
    with np.errstate(over="ignore"):
        z = (z + np.uint64(0x9E3779B97F4A7C15))
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        z = z ^ (z >> np.uint64(31))
    return z


def _arrays(windows: pa.RecordBatch, n_areas: int):
    column = {name: windows[name].flatten().to_numpy(zero_copy_only=False).reshape(windows.num_rows, -1)
              for name in (*SEQUENCE_CHANNELS, "community_area")}
    x = np.stack([column[name].astype(np.float64) for name in SEQUENCE_CHANNELS], axis=-1)
    return x, gru.area_index(column["community_area"], n_areas)


def with_shards(windows: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Give each window a shard from a seeded hash of its key and target time."""
    h = F.xxhash64("community_area_code", "target_date", "target_hour", F.lit(seed))
    return windows.withColumn("_shard", F.pmod(h, F.lit(n_shards)).cast("long")).withColumn(
        "_order", F.xxhash64("community_area_code", "target_date", "target_hour", F.lit(seed + 1)))


PACKED_SCHEMA = "shard long, inputs binary, codes binary, target binary"


def pack_shards(windows: DataFrame, n_shards: int, seed: int, n_areas: int) -> DataFrame:
    """One row per shard with all its windows as plain arrays, in a seeded order; kept for repeated passes."""
    def pack(part: pa.Table) -> pa.Table:
        part = part.take(np.argsort(part["_order"].to_numpy().view(np.uint64), kind="stable"))
        column = {name: part[name].combine_chunks().flatten().to_numpy().reshape(part.num_rows, -1)
                  for name in (*SEQUENCE_CHANNELS, "community_area")}
        inputs = np.stack([column[name] for name in SEQUENCE_CHANNELS], axis=-1).astype(np.float32)
        codes = gru.area_index(column["community_area"], n_areas)
        return pa.table({"shard": part["_shard"].slice(0, 1), "inputs": [inputs.tobytes()], "codes": [codes.tobytes()],
                         "target": [part["target"].to_numpy().astype(np.float64).tobytes()]})

    columns = [*SEQUENCE_CHANNELS, "community_area", "target"]
    packed = with_shards(windows, n_shards, seed).select(*columns, "_shard", "_order").groupBy("_shard").applyInArrow(
        pack, PACKED_SCHEMA)
    return packed.repartitionById(n_shards, F.col("shard").cast("int")).persist()


def _unpack(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    target = np.frombuffer(row["target"])
    codes = np.frombuffer(row["codes"], np.int64).reshape(len(target), -1)
    inputs = np.frombuffer(row["inputs"], np.float32).reshape(*codes.shape, len(SEQUENCE_CHANNELS))
    return inputs.astype(np.float64), codes, target


TOTALS_SCHEMA = "shard long, n long, loss_sum double, weights array<double>"
FAN_IN = 64


def add_up(parts: DataFrame, n_shards: int) -> tuple[int, float, np.ndarray] | None:
    """Sums over shards of n, loss and weights, added on the executors in shard order; None without rows.

    No task adds more than ``FAN_IN`` vectors. A fixed order matters, as that of a
    sum changes its last digits.
    """
    def add(part: pa.Table) -> pa.Table:
        part = part.sort_by("shard")
        weights = part["weights"].combine_chunks().flatten().to_numpy().reshape(part.num_rows, -1)
        total, loss_sum = np.zeros(weights.shape[1]), 0.0
        for row, loss in zip(weights, part["loss_sum"].to_numpy()):
            total, loss_sum = total + row, loss_sum + float(loss)
        return pa.table({"shard": [part["shard"][0].as_py() // FAN_IN], "n": [int(part["n"].to_numpy().sum())],
                         "loss_sum": [loss_sum], "weights": [total]})

    while True:
        parts = parts.groupBy(F.floor(F.col("shard") / FAN_IN).alias("_group")).applyInArrow(add, TOTALS_SCHEMA)
        n_shards = math.ceil(n_shards / FAN_IN)
        if n_shards <= 1:
            break
    row = parts.first()
    return None if row is None else (row["n"], row["loss_sum"], np.array(row["weights"]))


# Scoring tasks for each core of the cluster, so that a slow one holds up little.
TASKS_PER_CORE = 2


class ForecasterModel:
    """Trained weights plus the fitted transform: scores raw windows by itself."""

    def __init__(self, params: dict, n_areas: int, scaler: WindowScalerModel, meta: dict | None = None):
        self.params = params
        self.n_areas = n_areas
        self.scaler = scaler
        self.meta = dict(meta or {})

    def predict_transformed(self, windows: DataFrame, keep: list[str], batch_size: int = 512,
                            exact: bool = True) -> DataFrame:
        """Scaled forecast per transformed window, scored in batches of ``batch_size``."""
        params, n_areas = self.params, self.n_areas
        dtypes = dict(windows.dtypes)
        schema = ", ".join([f"{c} {dtypes[c]}" for c in keep] + ["prediction_norm double"])
        cols = keep + [c for c in (*SEQUENCE_CHANNELS, "community_area") if c not in keep]

        def score(batches):
            for part in batches:
                if part.num_rows == 0:
                    continue
                found = gru.predict(params, *_arrays(part, n_areas), batch_size, exact)
                yield pa.RecordBatch.from_arrays([*(part[name] for name in keep), pa.array(found, from_pandas=True)], [*keep, "prediction_norm"])

        return windows.select(*cols).mapInArrow(score, schema)

    def score_raw(self, raw: DataFrame, keep: list[str], batch_size: int = 512) -> DataFrame:
        """Apply the transform, then the network, to raw windows.

        The windows are dealt out evenly first: they are small for the work they make, so
        a table of many may lie in one file, which a single task would score.
        """
        n_tasks = TASKS_PER_CORE * raw.sparkSession.sparkContext.defaultParallelism
        transformed = self.scaler.transform(raw.repartition(n_tasks))
        return self.predict_transformed(transformed, keep, batch_size)

    def roll_out(self, raw: DataFrame, keep: list[str], steps: int, batch_size: int = 512) -> DataFrame:
        """Scaled forecasts of the next ``steps`` hours: ``keep``, step (from 0) and prediction_norm.

        ``raw`` holds the latest counts of each series in ``n_trips``, and calendar
        arrays that go on for ``steps - 1`` more hours. Each window moves on by one
        hour and takes the forecast before it, unrounded, as its newest count.
        """
        params, n_areas = self.params, self.n_areas
        transformed = self.scaler.transform(raw)
        dtypes = dict(transformed.dtypes)
        schema = ", ".join([f"{c} {dtypes[c]}" for c in keep] + ["step int", "prediction_norm double"])

        def roll(batches):
            for pdf in batches:
                if len(pdf) == 0:
                    continue
                column = {c: np.stack(pdf[c].to_list()).astype(np.float64) for c in SEQUENCE_CHANNELS}
                codes = gru.area_index(np.stack(pdf["community_area"].to_list()), n_areas)
                calendar = np.stack([column[c] for c in SEQUENCE_CHANNELS if c != "n_trips"], axis=-1)
                counts = column["n_trips"]
                window = counts.shape[1]
                for step in range(steps):
                    x = np.concatenate([calendar[:, step:step + window], counts[:, step:, None]], axis=-1)
                    found = gru.predict(params, x, codes, batch_size)
                    out = pdf[keep].copy()
                    out["step"], out["prediction_norm"] = np.int32(step), found
                    yield out
                    # As exact as the scaled counts that the transform gives.
                    counts = np.concatenate([counts, found[:, None].astype(np.float32)], axis=1)

        return transformed.select(*dict.fromkeys([*keep, *SEQUENCE_CHANNELS, "community_area"])).mapInPandas(roll, schema)

    # -- persistence -------------------------------------------------------
    def save(self, path: str) -> None:
        spark = self.scaler.stats.sparkSession
        rows = [(name, list(v.shape), v.ravel().tolist()) for name, v in sorted(self.params.items())]
        spark.createDataFrame(rows, WEIGHTS_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(f"{path}/weights")
        meta = {**self.meta, "n_areas": self.n_areas}
        spark.createDataFrame([(json.dumps(meta, sort_keys=True),)], "value string").coalesce(1).write.mode(
            "errorifexists").text(f"{path}/params")
        self.scaler.save(f"{path}/transform")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ForecasterModel":
        meta = json.loads(spark.read.text(f"{path}/params").first()[0])
        return cls(_read_weights(spark, path), meta["n_areas"], WindowScalerModel.load(spark, f"{path}/transform"), meta)


def save_version(model: ForecasterModel, model_dir: str, history: DataFrame | None = None) -> str:
    """Save under ``model_dir/versions/<UTC timestamp>``; earlier versions stay untouched.

    The outcome of a training run also carries its history.
    """
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    path = f"{model_dir.rstrip('/')}/versions/{stamp}"
    model.save(path)
    if history is not None:
        history.coalesce(1).write.mode("errorifexists").parquet(f"{path}/history")
    return path


def trained_versions(spark: SparkSession, model_dir: str) -> list[str]:
    """Versions that finished training runs exported, oldest first."""
    return finished_folders(spark, f"{model_dir.rstrip('/')}/versions", "", "history")


def _read_weights(spark: SparkSession, path: str) -> dict:
    return {r["name"]: np.array(r["values"], dtype=np.float64).reshape(r["shape"])
            for r in spark.read.parquet(f"{path}/weights").collect()}


# Batches of windows in one shard. It bounds what a task holds, and as nothing else
# sets the number of shards, the same data gives the same weights on any cluster.
SHARD_BATCHES = 32


class RecurrentForecaster:
    """Estimator for the recurrent forecaster over transformed windows."""

    def __init__(self, n_areas: int, params: TrainParams | None = None, n_shards: int | None = None):
        self.n_areas = n_areas
        self.tp = params or TrainParams()
        self.n_shards = n_shards

    def _shards(self, n_windows: int) -> int:
        return self.n_shards or max(1, math.ceil(n_windows / (self.tp.batch_size * SHARD_BATCHES)))

    def fit(self, train: DataFrame, holdout: DataFrame | None, scaler: WindowScalerModel,
            model_dir: str) -> tuple[ForecasterModel, DataFrame]:
        """Train for ``epochs`` full passes, or up to ``max_steps``; returns the model and one history row per epoch.

        A checkpoint is written under ``model_dir/checkpoints`` every
        ``checkpoint_every`` steps and after the last one, and the one before it
        is removed. A later call resumes a stopped run from the newest it finds there.
        """
        spark = train.sparkSession
        tp = self.tp
        n_train = train.count()
        steps = math.ceil(n_train / tp.batch_size)
        n_shards = self._shards(n_train)
        sharded = pack_shards(train, n_shards, tp.seed, self.n_areas)
        n_holdout = holdout.count() if holdout is not None else 0
        checked = pack_shards(holdout, self._shards(n_holdout), tp.seed, self.n_areas) if n_holdout else None

        params = gru.init_params(self.n_areas, tp.units, tp.dense_units, tp.seed)
        history, step, loss_sum, seen = [], 0, 0.0, 0
        found = finished_folders(spark, f"{model_dir.rstrip('/')}/checkpoints", "step-", "progress")
        if found:
            params = _read_weights(spark, found[-1])
            history = [tuple(r) for r in spark.read.schema(HISTORY_SCHEMA).parquet(f"{found[-1]}/history").collect()]
            history = [row for row in history if row[1] == steps]  # an epoch that a limit cut short goes on
            step, loss_sum, seen = spark.read.schema(PROGRESS_SCHEMA).parquet(f"{found[-1]}/progress").first()
        latest = found[-1] if found else None
        last = min(tp.epochs * steps, tp.epochs * steps if tp.max_steps is None else tp.max_steps)
        while step < last:
            epoch, done = step // steps + 1, step % steps
            upto = min(steps, done + tp.checkpoint_every - step % tp.checkpoint_every, done + last - step)
            params, round_loss, round_seen = self._round(sharded, params, epoch, done, upto, steps)
            step, loss_sum, seen = step + upto - done, loss_sum + round_loss, seen + round_seen
            if upto == steps or step == last:
                eval_loss = self.loss(checked, params, self._shards(n_holdout)) if n_holdout else float("nan")
                history.append((epoch, upto, loss_sum / seen if seen else float("nan"), eval_loss))
            if upto == steps:
                loss_sum, seen = 0.0, 0
            if step % tp.checkpoint_every == 0 or step == last:
                path = f"{model_dir.rstrip('/')}/checkpoints/step-{step:012d}-{uuid.uuid4().hex[:8]}"
                self._write_checkpoint(spark, path, params, history, (step, loss_sum, seen))
                if latest:
                    fs, old = hadoop_path(spark, latest)
                    fs.delete(old, True)
                latest = path
        for packed in (sharded, checked):
            if packed is not None:
                packed.unpersist()
        meta = {"model_name": tp.model_name, "units": tp.units, "dense_units": tp.dense_units,
                "window": scaler.window, "epochs": tp.epochs, "batch_size": tp.batch_size}
        model = ForecasterModel(params, self.n_areas, scaler, meta)
        return model, spark.createDataFrame(history, HISTORY_SCHEMA)

    @staticmethod
    def _write_checkpoint(spark, path, params, history, progress):
        rows = [(name, list(v.shape), v.ravel().tolist()) for name, v in sorted(params.items())]
        for name, part, schema in (("weights", rows, WEIGHTS_SCHEMA), ("history", history, HISTORY_SCHEMA),
                                   ("progress", [progress], PROGRESS_SCHEMA)):
            spark.createDataFrame(part, schema).coalesce(1).write.mode("errorifexists").parquet(f"{path}/{name}")

    def _round(self, sharded: DataFrame, params: dict, epoch: int, done: int, upto: int,
               steps: int) -> tuple[dict, float, int]:
        """Train on the part of an epoch between two of its steps: weights, summed loss and windows seen."""
        tp = self.tp

        def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in batches for row in batch.to_pylist()):
                x, codes, y = _unpack(row)
                order = np.argsort(_mix(np.arange(len(y)).astype(np.uint64) ^ _mix(np.array([epoch]))), kind="stable")
                order = order[len(y) * done // steps: len(y) * upto // steps]
                if not len(order):
                    continue
                new, loss_sum, _ = gru.train_pass(
                    params, x[order], codes[order], y[order], tp.batch_size, tp.learning_rate, tp.dropout,
                    seed=tp.seed * 1000003 + epoch * 7919 + done * 104729 + row["shard"])
                yield pa.record_batch({"shard": pa.array([row["shard"]]), "n": pa.array([len(order)]), "loss_sum": pa.array([loss_sum]),
                                       "weights": pa.array([gru.flatten(new)[0] * len(order)], pa.list_(pa.float64()))})

        found = add_up(sharded.mapInArrow(local, TOTALS_SCHEMA), self._shards(steps * tp.batch_size))
        if found is None:
            return params, 0.0, 0
        total, loss_sum, weights = found
        return gru.unflatten(weights / total, gru.flatten(params)[1]), loss_sum, total

    def loss(self, packed: DataFrame, params: dict, n_shards: int) -> float:
        """Scaled MSE of ``params`` over packed windows."""
        def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in batches for row in batch.to_pylist()):
                x, codes, y = _unpack(row)
                off = y - gru.predict(params, x, codes, exact=False)
                yield pa.record_batch({"shard": pa.array([row["shard"]]), "n": pa.array([len(y)]), "loss_sum": pa.array([float((off * off).sum())]),
                                       "weights": pa.array([[0.0]], pa.list_(pa.float64()))})

        found = add_up(packed.mapInArrow(local, TOTALS_SCHEMA), n_shards)
        return found[1] / found[0] if found else float("nan")


MODEL_ZOO = {"rnn_v1": RecurrentForecaster}


def get_estimator(name: str, **kwargs):
    """The estimator registered under ``name``."""
    if name not in MODEL_ZOO:
        raise KeyError(f"unknown model {name!r}; known: {sorted(MODEL_ZOO)}")
    return MODEL_ZOO[name](**kwargs)
