"""Window sets: raw training and scoring windows, the fitted transform, manifests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.config import CALENDAR_FIELDS, DEFAULT_RANGE, KEY, JobRange
from hourcast.functions.calendar import slot_of_date, slot_timestamp
from hourcast.models.transform import TRANSFORMED_ARRAYS, WindowScaler, WindowScalerModel
from hourcast.operators import series
from hourcast.operators.windows import sliding_windows
from hourcast.sources.tables import read_trips

RAW_COLUMNS = [KEY, "target_date", "target_hour", *CALENDAR_FIELDS, "community_area", "n_trips",
               "community_area_code", "target"]
TRANSFORMED_COLUMNS = ["split", "community_area_code", "target_date", "target_hour", *TRANSFORMED_ARRAYS,
                       "n_trips", "community_area", "target"]


def split_series(trips: DataFrame, keys: DataFrame, rng: JobRange, compat: bool = False) -> DataFrame:
    """Dense ``(key, split, slot, n_trips)`` series of both splits.

    Default: one grid over [start, end), labelled by the split date. Compat:
    each split's grid also covers its end date (zero-filled), so the two grids
    overlap on the split date and are built separately.
    """
    if not compat:
        dense = series.dense_counts(trips, keys, rng.start, rng.end)
        return series.time_split(dense, rng.split)
    train = series.dense_counts(trips, keys, rng.start, rng.split, include_end_day=True)
    hold = series.dense_counts(trips, keys, rng.split, rng.end, include_end_day=True)
    return train.withColumn("split", F.lit("train")).unionByName(hold.withColumn("split", F.lit("eval")))


def raw_windows(trips: DataFrame, rng: JobRange, compat: bool = False) -> DataFrame:
    """Raw windows of both splits over the all-time key domain."""
    keys = series.key_domain(trips)
    return sliding_windows(split_series(trips, keys, rng, compat), rng.window, split="split", drop_last=compat)


def training_windows(spark: SparkSession, folder: str, rng: JobRange = DEFAULT_RANGE) -> DataFrame:
    """Stride-one windows of W past hours and the next hour, per area and split."""
    w = raw_windows(read_trips(spark, folder), rng)
    return w.select(KEY, "split", *RAW_COLUMNS[1:])


def training_windows_compat(spark: SparkSession, folder: str, rng: JobRange = DEFAULT_RANGE) -> DataFrame:
    """The compatibility windows: end date in each grid, last window per series dropped."""
    w = raw_windows(read_trips(spark, folder), rng, compat=True)
    return w.select(KEY, "split", *RAW_COLUMNS[1:])


def eval_windows(trips: DataFrame, rng: JobRange) -> DataFrame:
    """Raw windows of the hold-out range, gaps filled."""
    keys = series.key_domain(trips)
    dense = series.dense_counts(trips, keys, rng.split, rng.end)
    return sliding_windows(dense, rng.window)


def scoring_windows(spark: SparkSession, folder: str, rng: JobRange = DEFAULT_RANGE) -> DataFrame:
    """Hold-out windows to be scored, each with its target hour and actual count."""
    return eval_windows(read_trips(spark, folder), rng).select(*RAW_COLUMNS)


def sparse_eval_windows(trips: DataFrame, rng: JobRange) -> DataFrame:
    """Compatibility scoring windows slid over sparse hold-out counts."""
    counts = series.slot_counts(trips, rng.split, rng.end)
    return sliding_windows(counts, rng.window, contiguous=False, drop_last=True)


def scoring_windows_compat(spark: SparkSession, folder: str, rng: JobRange = DEFAULT_RANGE) -> DataFrame:
    """Windows over sparse hold-out counts (may span gaps); last window per area dropped."""
    return sparse_eval_windows(read_trips(spark, folder), rng).select(*RAW_COLUMNS)


def fit_scaler(trips: DataFrame, rng: JobRange) -> WindowScalerModel:
    """Fit the transform on the sparse hourly counts of the training range."""
    return WindowScaler(window=rng.window).fit(series.slot_counts(trips, rng.start, rng.split))


def transformed_windows(trips: DataFrame, rng: JobRange, scaler: WindowScalerModel | None = None) -> DataFrame:
    """Model inputs of both splits: cyclical calendar arrays, scaled counts and target."""
    scaler = scaler or fit_scaler(trips, rng)
    return scaler.transform(raw_windows(trips, rng))


def feature_transform(spark: SparkSession, folder: str, rng: JobRange = DEFAULT_RANGE) -> DataFrame:
    """Training-range scaling and calendar encoding applied to the windows of both splits."""
    return transformed_windows(read_trips(spark, folder), rng).select(*TRANSFORMED_COLUMNS)


SEQUENCE_CHANNELS = ("hour_sin", "day_of_week_sin", "day_of_month_sin", "week_number_sin", "month_sin",
                     "hour_cos", "day_of_week_cos", "day_of_month_cos", "week_number_cos", "month_cos",
                     "n_trips")


def assemble(df: DataFrame) -> DataFrame:
    """Stack the eleven channels of each step into a W x 11 matrix, oldest step first."""
    zipped = F.arrays_zip(*[F.col(c) for c in SEQUENCE_CHANNELS])
    seq = F.transform(zipped, lambda s: F.array(*[s[c].cast("double") for c in SEQUENCE_CHANNELS]))
    return df.select("split", "community_area_code", "target_date", "target_hour", seq.alias("sequence"),
                     "community_area", F.col("target").cast("double").alias("target"))


def assemble_sequence(spark: SparkSession, folder: str, rng: JobRange = DEFAULT_RANGE) -> DataFrame:
    """Transformed windows as step-by-channel matrices."""
    return assemble(transformed_windows(read_trips(spark, folder), rng))


def split_inputs(windows: DataFrame) -> DataFrame:
    """Each transformed window with what the model reads, in ``features``, apart from the ``label`` it learns."""
    return windows.select("split", "community_area_code", "target_date", "target_hour",
                          F.struct(*SEQUENCE_CHANNELS, "community_area").alias("features"), F.col("target").alias("label"))


def split_features_label(spark: SparkSession, folder: str, rng: JobRange = DEFAULT_RANGE) -> DataFrame:
    """Inputs and label of every transformed window, as a trainer takes them."""
    return split_inputs(transformed_windows(read_trips(spark, folder), rng))


def target_series_of(windows: DataFrame) -> DataFrame:
    """Per area: window count, first target hour and the targets ordered by time.

    One list per area holds one element per training hour of that area, which
    is bounded by the length of the range, not by the number of events.
    """
    per = windows.groupBy("community_area_code").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("target_slot").alias("_first"),
        F.sort_array(F.collect_list(F.struct("target_slot", "target"))).alias("_pts"),
    )
    return per.select("community_area_code", "n", slot_timestamp(F.col("_first")).alias("first_target_hour"),
                      F.transform("_pts", lambda p: p["target"]).alias("targets"))


SANITY_COLUMNS = (*TRANSFORMED_ARRAYS, "n_trips", "community_area", "target")


def nan_counts_by_split(windows: DataFrame) -> DataFrame:
    """Per split and column: windows, and windows whose column holds a NaN."""
    aggs = [F.count(F.lit(1)).alias("n_windows")]
    for c in SANITY_COLUMNS:
        dtype = dict(windows.dtypes)[c]
        if dtype.startswith("array<float") or dtype.startswith("array<double"):
            has_nan = F.exists(c, lambda x: F.isnan(x))
        elif dtype in ("float", "double"):
            has_nan = F.isnan(F.col(c))
        else:
            has_nan = F.lit(False)
        aggs.append(F.count_if(F.coalesce(has_nan, F.lit(False))).alias(c))
    per_split = windows.groupBy("split").agg(*aggs)
    stacked = F.stack(F.lit(len(SANITY_COLUMNS)), *[x for c in SANITY_COLUMNS for x in (F.lit(c), F.col(c))])
    return per_split.select("split", "n_windows", stacked.alias("column", "n_with_nan")).select(
        "split", "column", "n_windows", "n_with_nan")


def manifest(n_keys: int, windows: DataFrame, rng: JobRange, batch_size: int = 128) -> DataFrame:
    """Per split: area count + 2, nominal and actual windows, steps per epoch."""
    spark = windows.sparkSession
    nominal = spark.createDataFrame(
        [("train", rng.train_days * 24 - rng.window), ("eval", rng.eval_days * 24 - rng.window)],
        "split string, n_windows_nominal bigint")
    actual = windows.groupBy("split").agg(F.count(F.lit(1)).alias("n_windows"))
    return (nominal.join(actual, "split", "left")
            .select("split", F.lit(n_keys + 2).cast("long").alias("n_areas"), "n_windows_nominal",
                    F.ceil(F.col("n_windows_nominal") / F.lit(batch_size)).cast("long").alias("steps_per_epoch"),
                    F.lit(n_keys).cast("long").alias("n_keys"),
                    F.coalesce("n_windows", F.lit(0)).cast("long").alias("n_windows")))


def dataset_manifest(spark: SparkSession, folder: str, rng: JobRange = DEFAULT_RANGE, batch_size: int = 128) -> DataFrame:
    """Size figures the training job is planned by, per split."""
    trips = read_trips(spark, folder)
    n_keys = series.key_domain(trips).count()
    return manifest(n_keys, raw_windows(trips, rng), rng, batch_size)


def last_value(trips: DataFrame, rng: JobRange) -> DataFrame:
    """The last-value yardstick on every hold-out window, raw and scaled."""
    w = eval_windows(trips, rng)
    scaler = fit_scaler(trips, rng)
    joined = scaler.with_stats(w)
    target = F.col("target").cast("long")
    pred = F.element_at("n_trips", -1).cast("long")
    return joined.select(
        KEY, "target_date", "target_hour", target.alias("target"), pred.alias("prediction"),
        ((target - F.col("mean")) / F.col("std")).alias("target_norm"),
        ((pred - F.col("mean")) / F.col("std")).alias("prediction_norm"))


def last_value_forecast(spark: SparkSession, folder: str, rng: JobRange = DEFAULT_RANGE) -> DataFrame:
    """Predict each hold-out hour by the count of the hour before."""
    return last_value(read_trips(spark, folder), rng)


def last_value_mse(spark: SparkSession, folder: str, rng: JobRange = DEFAULT_RANGE) -> DataFrame:
    """Pooled raw and scaled squared error of the last-value yardstick."""
    lv = last_value(read_trips(spark, folder), rng)
    err = F.col("target") - F.col("prediction")
    return lv.agg(F.count(F.lit(1)).alias("n"),
                  F.avg(err * err).alias("mse"),
                  F.avg(F.pow(F.col("target_norm") - F.col("prediction_norm"), 2)).alias("mse_norm"))




# Equivalent SQL (DuckDB) for the window sets over the default range, W = 24.

def _series_sql(lo: str, hi: str, grid_hi: str, split: str) -> str:
    return f"""
    SELECT k.pickup_community_area, '{split}' AS split, g.ts, CAST(g.ts AS DATE) AS date,
           hour(g.ts) AS hour, coalesce(c.n, 0) AS n_trips
    FROM (SELECT DISTINCT pickup_community_area FROM trips WHERE pickup_community_area IS NOT NULL) k
    CROSS JOIN range(TIMESTAMP '{lo}', TIMESTAMP '{grid_hi}', INTERVAL 1 HOUR) g(ts)
    LEFT JOIN (SELECT pickup_community_area, date_trunc('hour', trip_start_timestamp) AS ts, count(*) AS n
               FROM trips WHERE pickup_community_area IS NOT NULL
                 AND trip_start_timestamp >= TIMESTAMP '{lo}' AND trip_start_timestamp < TIMESTAMP '{hi}'
               GROUP BY 1, 2) c
      ON c.pickup_community_area = k.pickup_community_area AND c.ts = g.ts"""


def _sparse_series_sql(lo: str, hi: str) -> str:
    return f"""
    SELECT pickup_community_area, 'eval' AS split, date_trunc('hour', trip_start_timestamp) AS ts,
           CAST(trip_start_timestamp AS DATE) AS date, hour(trip_start_timestamp) AS hour, count(*) AS n_trips
    FROM trips WHERE pickup_community_area IS NOT NULL
      AND trip_start_timestamp >= TIMESTAMP '{lo}' AND trip_start_timestamp < TIMESTAMP '{hi}'
    GROUP BY 1, 2, 3, 4, 5"""


def _windows_sql(series_sql: str, with_split: bool, drop_last: bool, w: int = 24) -> str:
    split_col = "split, " if with_split else ""
    return f"""
    SELECT pickup_community_area, {split_col}CAST(ts AS DATE) AS target_date, CAST(hour(ts) AS INTEGER) AS target_hour,
           a_hour AS hour, a_dow AS day_of_week, a_dom AS day_of_month, a_week AS week_number, a_month AS month,
           list_transform(a_hour, lambda x: pickup_community_area) AS community_area, a_n AS n_trips,
           pickup_community_area AS community_area_code, CAST(n_trips AS FLOAT) AS target
    FROM (
      SELECT *, count(*) OVER w AS cnt,
             lead(ts) OVER (PARTITION BY pickup_community_area, split ORDER BY ts) AS nxt,
             list(CAST(n_trips AS FLOAT)) OVER w AS a_n,
             list(CAST(hour AS BIGINT)) OVER w AS a_hour,
             list(CAST(isodow(date) - 1 AS BIGINT)) OVER w AS a_dow,
             list(CAST(day(date) AS BIGINT)) OVER w AS a_dom,
             list(CAST(weekofyear(date) AS BIGINT)) OVER w AS a_week,
             list(CAST(month(date) AS BIGINT)) OVER w AS a_month
      FROM ({series_sql}) s
      WINDOW w AS (PARTITION BY pickup_community_area, split ORDER BY ts
                   ROWS BETWEEN {w} PRECEDING AND 1 PRECEDING)
    ) WHERE cnt = {w}{' AND nxt IS NOT NULL' if drop_last else ''}"""


TRAINING_WINDOWS_SQL = _windows_sql(
    _series_sql("2019-04-01", "2019-04-20", "2019-04-20", "train") + " UNION ALL "
    + _series_sql("2019-04-20", "2019-04-30", "2019-04-30", "eval"), True, False)

TRAINING_WINDOWS_COMPAT_SQL = _windows_sql(
    _series_sql("2019-04-01", "2019-04-20", "2019-04-21", "train") + " UNION ALL "
    + _series_sql("2019-04-20", "2019-04-30", "2019-05-01", "eval"), True, True)

SCORING_WINDOWS_SQL = _windows_sql(_series_sql("2019-04-20", "2019-04-30", "2019-04-30", "eval"), False, False)

SCORING_WINDOWS_COMPAT_SQL = _windows_sql(_sparse_series_sql("2019-04-20", "2019-04-30"), False, True)

_STATS_SQL = """
    SELECT pickup_community_area AS k, avg(n) AS mean, coalesce(stddev_samp(n), 0) + 1 AS std
    FROM (SELECT pickup_community_area, date_trunc('hour', trip_start_timestamp) AS ts, count(*) AS n
          FROM trips WHERE pickup_community_area IS NOT NULL
            AND trip_start_timestamp >= TIMESTAMP '2019-04-01' AND trip_start_timestamp < TIMESTAMP '2019-04-20'
          GROUP BY 1, 2) GROUP BY 1"""


def _cyc(col: str, period: int) -> str:
    return (f"list_transform({col}, lambda v: CAST(sin(2 * pi() * v / {period}) AS FLOAT)) AS {col}_sin, "
            f"list_transform({col}, lambda v: CAST(cos(2 * pi() * v / {period}) AS FLOAT)) AS {col}_cos")


FEATURE_TRANSFORM_SQL = f"""
SELECT split, community_area_code, target_date, target_hour,
       {_cyc('hour', 24)}, {_cyc('day_of_week', 7)}, {_cyc('day_of_month', 31)},
       {_cyc('week_number', 55)}, {_cyc('month', 12)},
       list_transform(n_trips, lambda x: CAST((x - coalesce(s.mean, 0)) / coalesce(s.std, 1) AS FLOAT)) AS n_trips,
       community_area,
       CAST((target - coalesce(s.mean, 0)) / coalesce(s.std, 1) AS FLOAT) AS target
FROM ({TRAINING_WINDOWS_SQL}) w LEFT JOIN ({_STATS_SQL}) s ON s.k = w.community_area_code
"""

LAST_VALUE_FORECAST_SQL = f"""
SELECT pickup_community_area, target_date, target_hour, CAST(target AS BIGINT) AS target,
       CAST(n_trips[24] AS BIGINT) AS prediction,
       (target - coalesce(s.mean, 0)) / coalesce(s.std, 1) AS target_norm,
       (n_trips[24] - coalesce(s.mean, 0)) / coalesce(s.std, 1) AS prediction_norm
FROM ({SCORING_WINDOWS_SQL}) w LEFT JOIN ({_STATS_SQL}) s ON s.k = w.community_area_code
"""

LAST_VALUE_MSE_SQL = f"""
SELECT count(*) AS n, avg((target - prediction) ^ 2) AS mse, avg((target_norm - prediction_norm) ^ 2) AS mse_norm
FROM ({LAST_VALUE_FORECAST_SQL})
"""

DATASET_MANIFEST_SQL = f"""
WITH k AS (SELECT count(DISTINCT pickup_community_area) AS n FROM trips)
SELECT split, k.n + 2 AS n_areas, nominal AS n_windows_nominal, CAST(ceil(nominal / 128) AS BIGINT) AS steps_per_epoch,
       k.n AS n_keys, k.n * nominal AS n_windows
FROM (VALUES ('train', 19 * 24 - 24), ('eval', 10 * 24 - 24)) v(split, nominal), k
"""

ASSEMBLE_SEQUENCE_SQL = f"""
SELECT split, community_area_code, target_date, target_hour,
       list_transform(range(1, 25), lambda i: [{", ".join(f"CAST({c}[i] AS DOUBLE)" for c in SEQUENCE_CHANNELS)}]) AS sequence,
       community_area, CAST(target AS DOUBLE) AS target
FROM ({FEATURE_TRANSFORM_SQL})
"""
