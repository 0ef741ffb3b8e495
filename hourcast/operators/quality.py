"""Data quality of raw windows: spec conformance, NaN scan, profile, schema.

Per-row statistics of each array are computed with array functions, then
summed in one global aggregate, so the profile needs no explode and no
shuffle beyond the final partial-aggregate merge. Only quantiles explode the
values, and their sketch is merged partially as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourcast.config import WINDOW_ARRAYS

PROFILED = (*WINDOW_ARRAYS, "community_area_code")


def rejection_reason(features=WINDOW_ARRAYS, window: int = 24) -> F.Column:
    """First failure in feature order: missing, wrong length or a null element; null if none."""
    checks = []
    for f in features:
        c = F.col(f)
        checks.append(
            F.when(c.isNull(), F.lit(f"{f}: missing"))
            .when(F.size(c) != window, F.lit(f"{f}: length"))
            .when(F.exists(c, lambda x: x.isNull()), F.lit(f"{f}: null value")))
    return F.coalesce(*checks)


def conform(df: DataFrame, window: int = 24, features=WINDOW_ARRAYS) -> DataFrame:
    """Add ``accepted`` and ``reason`` to every row; nothing is filled in."""
    reason = rejection_reason(features, window)
    return df.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def accepted_only(df: DataFrame, window: int = 24) -> DataFrame:
    """Rows that pass the feature spec, unchanged."""
    return df.where(rejection_reason(WINDOW_ARRAYS, window).isNull())


def _element_type(df: DataFrame, feature: str) -> T.DataType:
    dtype = df.schema[feature].dataType
    return dtype.elementType if isinstance(dtype, T.ArrayType) else dtype


def _is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.FloatType, T.DoubleType))


def _as_array(df: DataFrame, feature: str) -> F.Column:
    if isinstance(df.schema[feature].dataType, T.ArrayType):
        return F.col(feature)
    return F.when(F.col(feature).isNotNull(), F.array(F.col(feature)))


def nan_scan(df: DataFrame, features=PROFILED, id_col: str = "request_id", time_col: str = "sent_at") -> DataFrame:
    """Per feature: rows, rows holding a NaN, and the earliest such request."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for f in features:
        if _is_floating(_element_type(df, f)):
            has = F.coalesce(F.exists(_as_array(df, f), lambda x: F.isnan(x)), F.lit(False))
            aggs += [F.count_if(has).alias(f"{f}__n"),
                     F.min(F.when(has, F.struct(F.col(time_col), F.col(id_col))))[id_col].alias(f"{f}__first")]
        else:
            aggs += [F.lit(0).cast("long").alias(f"{f}__n"), F.lit(None).cast("long").alias(f"{f}__first")]
    one = df.agg(*aggs)
    stacked = F.stack(F.lit(len(features)), *[x for f in features for x in
                                              (F.lit(f), F.col(f"{f}__n"), F.col(f"{f}__first"))])
    return one.select(stacked.alias("feature", "n_with_nan", "first_request_id"), "n_rows").select(
        "feature", "n_rows", F.col("n_with_nan").cast("long"), F.col("first_request_id").cast("long"))


def _valid(arr: F.Column, floating: bool) -> F.Column:
    if floating:
        return F.filter(arr, lambda x: x.isNotNull() & ~F.isnan(x))
    return F.filter(arr, lambda x: x.isNotNull())


def _length(arr: F.Column) -> F.Column:
    """Number of elements; null for a null array, whatever the session's settings."""
    return F.when(arr.isNotNull(), F.size(arr))


def profile(df: DataFrame, features=PROFILED) -> DataFrame:
    """One row per feature: presence, values per example and value statistics.

    Statistics are over non-null, non-NaN elements; ``std_dev`` is the
    population deviation.
    """
    per_row = []
    for f in features:
        floating = _is_floating(_element_type(df, f))
        arr = _as_array(df, f)
        valid = F.transform(_valid(arr, floating), lambda x: x.cast("double"))
        per_row += [
            _length(arr).alias(f"{f}__size"),
            arr.isNull().alias(f"{f}__missing"),
            _length(valid).alias(f"{f}__nv"),
            F.aggregate(valid, F.lit(0.0), lambda a, x: a + x).alias(f"{f}__sum"),
            _length(F.filter(valid, lambda x: x == 0)).alias(f"{f}__zeros"),
            F.array_min(valid).alias(f"{f}__min"),
            F.array_max(valid).alias(f"{f}__max"),
            (_length(F.filter(arr, lambda x: F.isnan(x))) if floating else F.lit(0)).alias(f"{f}__nan"),
        ]
    rows = df.select(*per_row)
    aggs = [F.count(F.lit(1)).alias("n_examples")]
    for f in features:
        present = ~F.col(f"{f}__missing")
        aggs += [
            F.count_if(F.col(f"{f}__missing")).alias(f"{f}__n_missing"),
            F.min(F.when(present, F.col(f"{f}__size"))).alias(f"{f}__min_values"),
            F.max(F.when(present, F.col(f"{f}__size"))).alias(f"{f}__max_values"),
            F.avg(F.when(present, F.col(f"{f}__size"))).alias(f"{f}__avg_values"),
            F.coalesce(F.sum(F.col(f"{f}__nv")), F.lit(0)).alias(f"{f}__n_values"),
            F.coalesce(F.sum(F.col(f"{f}__nan")), F.lit(0)).alias(f"{f}__n_nan"),
            F.sum(F.col(f"{f}__sum")).alias(f"{f}__s"),
            F.coalesce(F.sum(F.col(f"{f}__zeros")), F.lit(0)).alias(f"{f}__num_zeros"),
            F.min(F.col(f"{f}__min")).alias(f"{f}__min"),
            F.max(F.col(f"{f}__max")).alias(f"{f}__max"),
        ]
    one = rows.agg(*aggs)
    names = ("n_missing", "min_values", "max_values", "avg_values", "n_values", "n_nan", "s",
             "num_zeros", "min", "max")
    stacked = F.stack(F.lit(len(features)), *[x for f in features for x in
                                              [F.lit(f)] + [F.col(f"{f}__{n}").cast(
                                                  "double" if n in ("avg_values", "s", "min", "max")
                                                  else "long") for n in names]])
    out = one.select("n_examples", stacked.alias("feature", *names))
    n = F.col("n_values")
    mean = F.when(n > 0, F.col("s") / n)
    # Spark merges deviations around partial means, which stays exact for a large mean with a small spread.
    spread = feature_values(df, features).groupBy("feature").agg(F.stddev_pop("value").alias("std_dev"))
    return out.join(spread, "feature", "left").select("feature", "n_examples", "n_missing", "min_values", "max_values", "avg_values",
                      "n_values", "n_nan", mean.alias("mean"), "std_dev", "num_zeros",
                      F.when(n > 0, F.col("min")).alias("min"), F.when(n > 0, F.col("max")).alias("max"))


def feature_values(df: DataFrame, features=PROFILED) -> DataFrame:
    """``(feature, value)`` for every non-null, non-NaN element, as doubles."""
    parts = []
    for f in features:
        floating = _is_floating(_element_type(df, f))
        valid = F.transform(_valid(_as_array(df, f), floating), lambda x: x.cast("double"))
        tagged = F.transform(valid, _tagger(f))
        # flatten() is null when any part is null: an absent feature adds no values.
        parts.append(F.coalesce(tagged, F.array_compact(F.array(F.lit(None).cast(_VALUE_STRUCT)))))
    exploded = df.select(F.explode(F.flatten(F.array(*parts))).alias("v"))
    return exploded.select("v.feature", "v.value")


_VALUE_STRUCT = "struct<feature:string,value:double>"


def _tagger(name: str):
    return lambda x: F.struct(F.lit(name).alias("feature"), x.alias("value"))


def feature_list(spark, features=PROFILED) -> DataFrame:
    """The fixed list of profiled features, one row each."""
    return spark.createDataFrame([(f,) for f in features], "feature string")


DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def quantiles(df: DataFrame, features=PROFILED, accuracy: int = 10000) -> DataFrame:
    """Approximate median and deciles of each feature's values (rank error about 1/accuracy)."""
    vals = feature_values(df, features)
    q = vals.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", DECILES, accuracy).alias("deciles"))
    return (feature_list(df.sparkSession, features).join(q, "feature", "left")
            .select("feature", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                    F.element_at("deciles", 5).alias("median"), "deciles"))


def histograms(df: DataFrame, features=PROFILED, buckets: int = 10) -> DataFrame:
    """Equal-width histograms between each feature's minimum and maximum.

    Bucket b covers [lo + b w, lo + (b + 1) w) and the maximum falls in the
    last bucket; a constant feature has one bucket holding every value.
    """
    vals = feature_values(df, features)
    bounds = vals.groupBy("feature").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(buckets)
    b = F.when(F.col("hi") == F.col("lo"), F.lit(0)).otherwise(
        F.least(F.floor((F.col("value") - F.col("lo")) / width), F.lit(buckets - 1))).cast("int")
    # One row a feature. Without the hint Spark may take the values for the small side and send them all to the driver.
    counts = vals.join(F.broadcast(bounds), "feature").groupBy("feature", b.alias("bucket")).agg(
        F.count(F.lit(1)).alias("n"))
    all_buckets = bounds.select(
        "feature", "lo", "hi",
        F.explode(F.when(F.col("hi") == F.col("lo"), F.array(F.lit(0)))
                  .otherwise(F.sequence(F.lit(0), F.lit(buckets - 1)))).alias("bucket"))
    return (all_buckets.join(counts, ["feature", "bucket"], "left")
            .select("feature", "bucket",
                    F.when(F.col("hi") == F.col("lo"), F.col("lo"))
                    .otherwise(F.col("lo") + F.col("bucket") * width).alias("low"),
                    F.when(F.col("hi") == F.col("lo"), F.col("hi"))
                    .otherwise(F.col("lo") + (F.col("bucket") + 1) * width).alias("high"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def infer_schema(df: DataFrame, features=PROFILED) -> DataFrame:
    """Type, presence and value-count range of each feature."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for f in features:
        arr = _as_array(df, f)
        aggs += [F.count_if(F.col(f).isNull()).alias(f"{f}__missing"),
                 F.min(F.when(arr.isNotNull(), F.size(arr))).alias(f"{f}__min"),
                 F.max(F.when(arr.isNotNull(), F.size(arr))).alias(f"{f}__max")]
    one = df.agg(*aggs)
    types = {f: ("FLOAT" if _is_floating(_element_type(df, f)) else "INT") for f in features}
    stacked = F.stack(F.lit(len(features)), *[x for f in features for x in
                                              (F.lit(f), F.lit(types[f]), F.col(f"{f}__missing"),
                                               F.col(f"{f}__min").cast("long"), F.col(f"{f}__max").cast("long"))])
    out = one.select(stacked.alias("feature", "type", "_missing", "min_values", "max_values"))
    return out.select("feature", "type", (F.col("_missing") == 0).alias("required"), "min_values", "max_values",
                      F.coalesce(F.col("min_values") == F.col("max_values"), F.lit(False)).alias("fixed_shape"))


def value_skew(train: DataFrame, serving: DataFrame, features=PROFILED) -> DataFrame:
    """Per feature, how far its values in two data sets differ in distribution.

    A value's share is its part of all values of the feature in one set. ``distance`` is the
    greatest difference between a value's two shares, ``distance_value`` a value with it (the
    largest of them), and ``unseen_share`` the share of serving values that training lacks.
    These are null if a side has no values. Each value is counted before the sets are joined,
    so the join is as large as the number of different values.
    """
    def counted(df: DataFrame, name: str) -> DataFrame:
        return feature_values(df, features).groupBy("feature", "value").agg(F.count(F.lit(1)).alias(name))

    both = counted(train, "_train").join(counted(serving, "_serving"), ["feature", "value"], "full_outer").na.fill(0)
    totals = both.groupBy("feature").agg(F.sum("_train").alias("n_train"), F.sum("_serving").alias("n_serving"))
    distance = F.abs(F.col("_train") / F.col("n_train") - F.col("_serving") / F.col("n_serving"))
    known = (F.col("n_train") > 0) & (F.col("n_serving") > 0)
    skew = both.join(totals.where(known), "feature").groupBy("feature").agg(
        F.max(F.struct(distance.alias("distance"), F.col("value").alias("distance_value"))).alias("_most"),
        (F.sum(F.when(F.col("_train") == 0, F.col("_serving")).otherwise(0)) / F.max("n_serving")).alias("unseen_share"))
    return feature_list(train.sparkSession, features).join(totals, "feature", "left").join(skew, "feature", "left").select(
        "feature", *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("n_train", "n_serving")],
        "_most.distance", "_most.distance_value", "unseen_share")


def _value_type(dtype: T.DataType) -> str | None:
    base = dtype.elementType if isinstance(dtype, T.ArrayType) else dtype
    return "FLOAT" if _is_floating(base) else "INT" if isinstance(base, T.IntegralType) else None


def anomalies(df: DataFrame, schema: DataFrame, labels: tuple[str, ...] = ()) -> DataFrame:
    """Rows of ``df`` that deviate from a schema of ``infer_schema``: feature, anomaly and n_rows.

    "missing": a required feature is null, or the data has no such column. "length": it holds
    fewer or more values than the schema allows. "type": its values are floating where the
    schema says INT, integers where it says FLOAT, or neither. One row may show several.
    Features in ``labels`` aren't expected. Null elements and NaN count as values.
    """
    expected = [row for row in schema.collect() if row["feature"] not in labels]  # one row for each feature
    checks = {}
    for row in expected:
        name = row["feature"]
        if name not in df.columns:
            checks[name, "missing"] = F.lit(row["required"])
            continue
        present = F.col(name).isNotNull()
        dtype = df.schema[name].dataType
        size = F.size(name) if isinstance(dtype, T.ArrayType) else F.lit(1)
        checks[name, "missing"] = ~present & F.lit(row["required"])
        checks[name, "length"] = present & ~size.between(row["min_values"], row["max_values"])
        checks[name, "type"] = present & F.lit(_value_type(dtype) != row["type"])
    if not checks:
        return df.sparkSession.createDataFrame([], ANOMALIES_SCHEMA)
    one = df.agg(*[F.count_if(F.coalesce(check, F.lit(False))).alias(f"_{at}") for at, check in enumerate(checks.values())])
    stacked = F.stack(F.lit(len(checks)), *[part for at, (name, anomaly) in enumerate(checks) for part in (
        F.lit(name), F.lit(anomaly), F.col(f"_{at}"))])
    return one.select(stacked.alias("feature", "anomaly", "n_rows")).where("n_rows > 0")


ANOMALIES_SCHEMA = "feature string, anomaly string, n_rows bigint"
