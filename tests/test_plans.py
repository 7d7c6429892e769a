"""Physical plans: built-in expressions only in the default transforms, bounded exchanges for dense ids."""

from __future__ import annotations

import re

import pytest

from smogflow.operators import devices, hourly, messages, stations

PYTHON_NODES = re.compile(r"ArrowEvalPython|BatchEvalPython|MapInPandas|MapInArrow|PythonUDF|FlatMapGroupsInPandas")

DEFAULT_TRANSFORMS = [
    stations.run_station_daily_means, stations.run_station_latest_revision, stations.run_pollution_episodes,
    stations.run_ozone_eight_hour_max, stations.run_station_attribute_history, stations.run_measurement_enrich,
    messages.run_station_message_decode, messages.run_station_message_encode, devices.run_device_averages,
    devices.run_device_daily_stats, hourly.run_hourly_flatten, hourly.run_hourly_latest_snapshot,
    hourly.run_hourly_daily_means,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", DEFAULT_TRANSFORMS, ids=[q.__name__[4:] for q in DEFAULT_TRANSFORMS])
def test_default_transforms_run_without_python(spark, tables_dir, query):
    assert not PYTHON_NODES.search(_plan(query(spark, tables_dir)))


def test_scans_read_only_needed_columns(spark, tables_dir):
    plan = _plan(stations.run_station_daily_means(spark, tables_dir))
    read = re.search(r"FileScan parquet [^\[]*\[([^\]]*)\]", plan).group(1)
    assert "code_station" in read and "code_zone" not in read and "nom_com" not in read


def test_dense_ids_shuffle_rows_by_range_not_into_one_partition(spark, tables_dir):
    df = stations.run_document_ordinal_id(spark, tables_dir)
    plan = _plan(df)
    # Rows are only exchanged after the checkpoint by the broadcast of one row per partition;
    # the single-partition exchange, if any, carries the per-partition counts.
    for m in re.finditer(r"Exchange SinglePartition[^\n]*\n(.*\n){0,3}", plan):
        assert "HashAggregate" in m.group(0) or "count" in m.group(0)
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
