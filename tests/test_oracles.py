"""Every report with an equivalent SQL statement agrees with DuckDB on the small and the odd tables."""

import pytest

from hourcast.plans import demand, drift, forecasts, metadata, requests, scaling, training, windows
from tests.compare import assert_same_rows, data_dir, duck

CASES = [
    (demand, n) for n in ("scan_trips", "filter_range", "hourly_counts", "typed_counts", "merge_counts",
                          "key_domain", "calendar_grid", "calendar_grid_compat", "fill_gaps", "ordered_counts",
                          "inactive_keys", "time_split", "unlisted_areas", "date_hour", "calendar_features",
                          "cyclical_features")
] + [
    (scaling, n) for n in ("scaler_stats", "pack_stats", "lookup_stats", "lookup_stats_strict", "unknown_keys", "zscore", "inverse_zscore")
] + [
    (metadata, n) for n in ("prepare_metadata", "key_domain_io", "scaler_stats_io", "transform_io")
] + [
    (windows, n) for n in ("training_windows", "training_windows_compat", "scoring_windows",
                           "scoring_windows_compat", "feature_transform", "last_value_forecast", "last_value_mse",
                           "dataset_manifest")
] + [
    (requests, n) for n in ("conform_windows", "nan_scan", "profile_features", "feature_histograms",
                            "infer_schema", "request_batches")
] + [
    (forecasts, n) for n in ("served_forecast_table", "forecast_mse", "forecast_csv_io", "forecast_vs_yardstick", "evaluate_forecasts",
                             "forecast_series")
] + [
    (training, "validate_dataset")
] + [
    (drift, n) for n in ("serving_skew", "schema_anomalies", "request_drift", "late_arrival_profile")
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_matches_sql(spark, module, name, scale):
    folder = data_dir(scale)
    sql = getattr(module, name.upper() + "_SQL")
    assert_same_rows(getattr(module, name)(spark, folder), duck(folder), sql)
