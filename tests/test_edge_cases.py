"""Small hand-worked cases: ranges, grids, windows, statistics, rounding, calendar, quality."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from hourcast.config import KEY, JobRange
from hourcast.functions.calendar import calendar_of_ts, cyclical, slot_of_date
from hourcast.operators import forecasts, quality, series, stats
from hourcast.operators.windows import sliding_windows
from hourcast.plans.windows import split_series

TRIPS = "trip_key string, trip_start_timestamp timestamp_ntz, pickup_community_area bigint, loaded_at timestamp_ntz"
D = dt.datetime


def trips(spark, rows):
    return spark.createDataFrame([(f"t{i}", ts, k, ts or D(2019, 4, 1)) for i, (ts, k) in enumerate(rows)], TRIPS)


def test_range_keeps_start_drops_end_and_nulls(spark):
    df = trips(spark, [(D(2019, 4, 1), 1), (D(2019, 4, 30), 1), (D(2019, 4, 2), None), (None, 1)])
    kept = series.filter_range(df, dt.date(2019, 4, 1), dt.date(2019, 4, 30)).collect()
    assert [r.trip_start_timestamp for r in kept] == [D(2019, 4, 1)]


def test_grid_one_key_one_day(spark):
    keys = spark.createDataFrame([(5,)], "pickup_community_area bigint")
    assert series.calendar_grid(keys, dt.date(2019, 4, 1), dt.date(2019, 4, 2)).count() == 24
    assert series.calendar_grid(keys, dt.date(2019, 4, 1), dt.date(2019, 4, 2), include_end_day=True).count() == 48


def _series(spark, counts, start_slot=0):
    rows = [(1, start_slot + i, c) for i, c in enumerate(counts)]
    return spark.createDataFrame(rows, "pickup_community_area bigint, slot bigint, n_trips bigint")


def test_windows_default_and_compat(spark):
    s = _series(spark, [1, 2, 3, 4, 5])
    got = sorted((list(r.n_trips), r.target) for r in sliding_windows(s, 2).collect())
    assert got == [([1.0, 2.0], 3.0), ([2.0, 3.0], 4.0), ([3.0, 4.0], 5.0)]
    compat = sorted((list(r.n_trips), r.target) for r in sliding_windows(s, 2, drop_last=True).collect())
    assert compat == [([1.0, 2.0], 3.0), ([2.0, 3.0], 4.0)]


def test_sparse_compat_windows_span_gaps(spark):
    rows = [(1, h, 1) for h in (0, 1, 5, 6)]
    s = spark.createDataFrame(rows, "pickup_community_area bigint, slot bigint, n_trips bigint")
    got = sliding_windows(s, 2, contiguous=False, drop_last=True).collect()
    assert len(got) == 1 and list(got[0].hour) == [0, 1] and got[0].target_hour == 5
    # dense windows never span a gap
    assert sliding_windows(s, 2).count() == 0


def test_stats_and_scaling(spark):
    counts = spark.createDataFrame([(1, 0, 2), (1, 3, 4), (1, 7, 6), (2, 0, 5)],
                                   "pickup_community_area bigint, slot bigint, n_trips bigint")
    st = {r[0]: (r.mean, r.std) for r in stats.scaler_stats(counts).collect()}
    assert st[1] == (4.0, 3.0)
    assert st[2] == (5.0, 1.0)
    dense = spark.createDataFrame([(1, 0)], "pickup_community_area bigint, n_trips bigint")
    scaled = stats.lookup_stats(dense, stats.scaler_stats(counts)).select(stats.zscore("n_trips")).first()[0]
    assert scaled == pytest.approx(-4 / 3)
    unseen = spark.createDataFrame([(9, 7)], "pickup_community_area bigint, n_trips bigint")
    row = stats.lookup_stats(unseen, stats.scaler_stats(counts)).select(stats.zscore("n_trips")).first()
    assert row[0] == 7.0
    with pytest.raises(stats.MissingStatisticsError, match="9"):
        stats.lookup_stats_strict(unseen, stats.scaler_stats(counts))


def test_rounding_half_to_even(spark):
    df = spark.createDataFrame([(2.5,), (3.5,), (-1.2,), (float("nan"),), (None,)], "p double")
    got = [r[0] for r in df.select(stats.inverse_zscore("p", F.lit(0.0), F.lit(1.0))).collect()]
    assert got == [2, 4, -1, None, None]


def test_calendar_and_cycle(spark):
    df = spark.createDataFrame([(D(2024, 1, 1, 6),), (D(2021, 1, 1),), (D(2019, 4, 1),)], "ts timestamp_ntz")
    cal = calendar_of_ts(F.col("ts"))
    rows = df.select(cal["day_of_week"], cal["week_number"]).collect()
    assert [tuple(r) for r in rows] == [(0, 1), (4, 53), (0, 14)]
    s, c = cyclical(F.lit(6), 24)
    ms, mc = cyclical(F.lit(12), 12)
    r = df.limit(1).select(s, c, ms, mc).first()
    assert r[0] == pytest.approx(1.0) and abs(r[1]) < 1e-12 and abs(r[2]) < 1e-12 and r[3] == pytest.approx(1.0)


def test_split_takes_no_history_from_train(spark):
    rng = JobRange("2019-04-01", "2019-04-03", "2019-04-05", window=2)
    df = trips(spark, [(D(2019, 4, 1, h), 1) for h in range(24)])
    keys = series.key_domain(df)
    w = sliding_windows(split_series(df, keys, rng), 2, split="split").where("split = 'eval'")
    first = w.agg(F.min("target_slot")).first()[0]
    assert first == slot_of_date(dt.date(2019, 4, 3)) + 2


def test_inactive_key_has_zero_series(spark):
    df = trips(spark, [(D(2019, 3, 20), 47), (D(2019, 4, 2), 1)])
    dense = series.dense_counts(df, series.key_domain(df), dt.date(2019, 4, 1), dt.date(2019, 4, 3))
    totals = {r[0]: r[1] for r in dense.groupBy("pickup_community_area").agg(F.sum("n_trips")).collect()}
    assert totals == {47: 0, 1: 1}
    assert dense.count() == 2 * 48


REQ = ("request_id bigint, sent_at timestamp_ntz, hour array<bigint>, day_of_week array<bigint>, "
       "day_of_month array<bigint>, week_number array<bigint>, month array<bigint>, "
       "community_area array<bigint>, n_trips array<float>, community_area_code bigint")


def _req(i, n_trips, hours=24):
    ints = list(range(hours))
    return (i, D(2019, 4, 1, i), ints, [0] * 24, [1] * 24, [14] * 24, [4] * 24, [8] * 24, n_trips, 8)


def test_quality_finds_nan_and_short_array(spark):
    # Made-up posted windows: one with a NaN count, one with 23 hours, one with a null count list.
    rows = [_req(1, [1.0] * 23 + [float("nan")]), _req(2, [1.0] * 24, hours=23), _req(3, None), _req(4, [0.0] * 24)]
    df = spark.createDataFrame(rows, REQ)
    reasons = {r.request_id: r.reason for r in quality.conform(df).collect()}
    assert reasons == {1: None, 2: "hour: length", 3: "n_trips: missing", 4: None}
    scan = {r.feature: (r.n_with_nan, r.first_request_id) for r in quality.nan_scan(df).collect()}
    assert scan["n_trips"] == (1, 1) and scan["hour"] == (0, None)


def test_mse(spark):
    t = spark.createDataFrame([(1, 2, 0.0, 0.0), (3, 5, 0.0, 0.0)],
                              "target bigint, prediction bigint, target_norm double, prediction_norm double")
    assert forecasts.mse_by(t.withColumn("g", F.lit(1)), ["g"]).first().mse == 2.5


def test_results_do_not_depend_on_session_time_zone(spark):
    df = trips(spark, [(D(2019, 3, 10, 2, 30), 1), (D(2019, 3, 10, 3, 0), 1)])
    before = sorted(tuple(r) for r in series.hourly_counts(df, dt.date(2019, 3, 1), dt.date(2019, 4, 1)).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        after = sorted(tuple(r) for r in series.hourly_counts(df, dt.date(2019, 3, 1), dt.date(2019, 4, 1)).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after and [r[2] for r in before] == [2, 3]
    assert math.isclose(sum(r[3] for r in before), 2)


def test_strict_lookup_names_every_missing_area(spark):
    counts = spark.createDataFrame([(area, 1.0) for area in range(60)], f"{KEY} long, n_trips double")
    known = spark.createDataFrame([], f"{KEY} long, mean double, std double")
    with pytest.raises(stats.MissingStatisticsError) as caught:
        stats.lookup_stats_strict(counts, known)
    assert str(caught.value).endswith(", ".join(str(area) for area in range(60)))


def test_profile_does_not_depend_on_ansi_mode_and_keeps_small_deviations(spark):
    rows = spark.createDataFrame([([1e9 + at % 2, 1e9],) for at in range(100)] + [(None,), ([float("nan")],)], "n_trips array<double>")
    found = []
    before = spark.conf.get("spark.sql.ansi.enabled")
    for mode in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", mode)
        found.append(quality.profile(rows, ["n_trips"]).first())
    spark.conf.set("spark.sql.ansi.enabled", before)
    assert found[0] == found[1]
    assert (found[0]["n_values"], found[0]["n_nan"], found[0]["n_missing"]) == (200, 1, 1)
    assert found[0]["std_dev"] == pytest.approx(0.1875 ** 0.5)
