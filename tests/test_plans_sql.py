"""Each job against its reference SQL in DuckDB, on the odd-rows tables; the panel and labelling jobs also at sf0.01."""

import pytest

from loadsurge.plans import panel, reports, transforms
from tests.oracle import assert_same, duck

CASES = [
    (panel.clean_meter_panel, panel.CLEAN_METER_PANEL_SQL, ["building_id", "ts"]),
    (panel.build_surge_features, panel.BUILD_SURGE_FEATURES_SQL, ["building_id", "ts"]),
    (panel.downsample_three_hours, panel.DOWNSAMPLE_THREE_HOURS_SQL, ["building_id", "ts"]),
    (panel.label_surges_three_hours, panel.LABEL_SURGES_THREE_HOURS_SQL, ["building_id", "ts"]),
    (panel.collect_series, panel.COLLECT_SERIES_SQL, ["building_id"]),
    (panel.drop_incomplete, panel.DROP_INCOMPLETE_SQL, ["building_id", "ts"]),
    (panel.filter_calendar, panel.FILTER_CALENDAR_SQL, ["building_id", "ts"]),
    (panel.filter_segment, panel.FILTER_SEGMENT_SQL, ["building_id", "ts"]),
    (panel.slice_readings, panel.SLICE_READINGS_SQL, ["position"]),
    (panel.readings_sorted_by_usage, panel.READINGS_SORTED_BY_USAGE_SQL, ["position"]),
    (panel.sequence_windows, panel.SEQUENCE_WINDOWS_SQL, ["building_id", "ts"]),
    (panel.time_extent, panel.TIME_EXTENT_SQL, ["building_id"]),
    (panel.date_spine, panel.DATE_SPINE_SQL, ["day"]),
    (panel.latest_forecasts, panel.LATEST_FORECASTS_SQL, ["building_id", "ts"]),
    (reports.surge_rate_by_equipment, reports.SURGE_RATE_BY_EQUIPMENT_SQL, ["has_nonelectric_cooling", "has_solar"]),
    (reports.surge_count_in_period, reports.SURGE_COUNT_IN_PERIOD_SQL, ["building_id"]),
    (reports.surge_counts_sliding, reports.SURGE_COUNTS_SLIDING_SQL, ["building_id", "span_start"]),
    (reports.surge_days, reports.SURGE_DAYS_SQL, ["building_id", "day"]),
    (reports.surge_runs, reports.SURGE_RUNS_SQL, ["building_id", "start_ts"]),
    (reports.flag_above_limit, reports.FLAG_ABOVE_LIMIT_SQL, ["building_id", "start_ts"]),
    (reports.monthly_mean, reports.MONTHLY_MEAN_SQL, ["month_end"]),
    (reports.weather_dispersion, reports.WEATHER_DISPERSION_SQL, ["ts"]),
    (reports.describe_columns, reports.DESCRIBE_COLUMNS_SQL, ["column"]),
    (reports.distinct_counts, reports.DISTINCT_COUNTS_SQL, ["column"]),
    (reports.distinct_values, reports.DISTINCT_VALUES_SQL, ["column", "value"]),
    (reports.count_zero_usage, reports.COUNT_ZERO_USAGE_SQL, ["building_id"]),
    (reports.timeline_by_category, reports.TIMELINE_BY_CATEGORY_SQL, ["category", "value", "ts"]),
    (reports.mean_sunshine_by_temperature, reports.MEAN_SUNSHINE_BY_TEMPERATURE_SQL, ["temp_c"]),
    (reports.baseline_audit, reports.BASELINE_AUDIT_SQL, ["building_id", "ts", "offset_hours"]),
    (transforms.zscore_usage, transforms.ZSCORE_USAGE_SQL, ["building_id", "ts"]),
    (transforms.minmax_scale, transforms.MINMAX_SCALE_SQL, ["building_id", "ts"]),
    (transforms.normalize_series, transforms.NORMALIZE_SERIES_SQL, ["building_id", "ts"]),
    (transforms.polynomial_features, transforms.POLYNOMIAL_FEATURES_SQL, ["building_id", "ts"]),
    (transforms.weather_bands, transforms.WEATHER_BANDS_SQL, ["building_id", "ts"]),
    (transforms.split_calendar, transforms.SPLIT_CALENDAR_SQL, ["building_id", "ts"]),
    (transforms.split_trailing, transforms.SPLIT_TRAILING_SQL, ["building_id", "ts"]),
    (transforms.expanding_folds, transforms.EXPANDING_FOLDS_SQL, ["building_id", "ts", "fold"]),
    (transforms.stratified_folds, transforms.STRATIFIED_FOLDS_SQL, ["building_id", "ts"]),
    (transforms.class_weights, transforms.CLASS_WEIGHTS_SQL, ["is_surge"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd, job, sql, key):
    assert_same(job(spark, odd), duck(odd, sql), key, rel=1e-7)


AT_SCALE = [c for c in CASES if c[0] in (panel.clean_meter_panel, panel.build_surge_features,
                                          panel.label_surges_three_hours, reports.surge_runs,
                                          reports.baseline_audit, transforms.stratified_folds)]


@pytest.mark.parametrize("job,sql,key", AT_SCALE, ids=[c[0].__name__ for c in AT_SCALE])
def test_job_matches_sql_at_larger_scale(spark, sf01, job, sql, key):
    assert_same(job(spark, sf01), duck(sf01, sql), key, rel=1e-7)
