"""Message, device and hourly queries against reference SQL over the same tables."""

from __future__ import annotations

import pytest

from smogflow.operators import devices as D
from smogflow.operators import hourly as H
from smogflow.operators import messages as M
from tests.conftest import assert_same_rows

CASES = [
    (D.run_device_message_decode, D.DEVICE_MESSAGE_DECODE_SQL),
    (D.run_device_averages, D.DEVICE_AVERAGES_SQL),
    (D.run_device_daily_stats, D.DEVICE_DAILY_STATS_SQL),
    (D.run_device_outlier_readings, D.DEVICE_OUTLIER_READINGS_SQL),
    (D.run_late_device_messages, D.LATE_DEVICE_MESSAGES_SQL),
    (D.run_day_partition_key, D.DAY_PARTITION_KEY_SQL),
    (M.run_station_message_decode, M.STATION_MESSAGE_DECODE_SQL),
    (M.run_message_value_decode, M.MESSAGE_VALUE_DECODE_SQL),
    (M.run_delimited_split, M.DELIMITED_SPLIT_SQL),
    (M.run_message_retry_duplicates, M.MESSAGE_RETRY_DUPLICATES_SQL),
    (M.run_station_message_encode, M.STATION_MESSAGE_ENCODE_SQL),
    (H.run_hourly_flatten, H.HOURLY_FLATTEN_SQL),
    (H.run_hourly_latest_snapshot, H.HOURLY_LATEST_SNAPSHOT_SQL),
    (H.run_hourly_daily_means, H.HOURLY_DAILY_MEANS_SQL),
    (H.run_hourly_snapshot_conflicts, H.HOURLY_SNAPSHOT_CONFLICTS_SQL),
    (H.run_epoch_utc_string, H.EPOCH_UTC_STRING_SQL),
    (H.run_fetch_outcome_summary, H.FETCH_OUTCOME_SUMMARY_SQL),
    (H.run_response_coord_mismatch, H.RESPONSE_COORD_MISMATCH_SQL),
    (H.run_component_discovery, H.COMPONENT_DISCOVERY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__[4:] for c in CASES])
def test_query_matches_sql(spark, tables_dir, duck, query, sql):
    assert_same_rows(query(spark, tables_dir), duck, sql)


def test_station_vs_model_matches_sql(spark, tables_dir, duck):
    from smogflow.operators import comparison as C
    assert_same_rows(C.run_station_vs_model_comparison(spark, tables_dir), duck, C.STATION_VS_MODEL_COMPARISON_SQL)


def test_station_versions_are_resolved_once_for_the_comparison(spark, tables_dir):
    from smogflow.operators import comparison as C
    sources = C.run_station_vs_model_comparison(spark, tables_dir).inputFiles()
    assert any("api_responses" in f for f in sources) and not any("station_readings" in f for f in sources)


def test_aqi_distribution_matches_sql(spark, tables_dir, duck):
    assert_same_rows(H.run_hourly_aqi_distribution(spark, tables_dir), duck, H.HOURLY_AQI_DISTRIBUTION_SQL)
