"""Filters on decoded messages must not decode them again."""

from __future__ import annotations

import pytest

from smogflow.operators.devices import decode_device_messages
from smogflow.operators.messages import decode_station_messages


@pytest.mark.parametrize("decode, numbers", [(decode_device_messages, 3), (decode_station_messages, 7)])
def test_each_number_is_typed_once(spark, decode, numbers):
    messages = spark.createDataFrame([], "partition int, offset long, value binary")
    plan = decode(messages).where("error is null")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.upper().count("RLIKE") == numbers
