"""Regional events against joining every pair of alerts in plain Python."""

from __future__ import annotations

from math import asin, cos, radians, sin, sqrt

import pytest

from smogflow.operators.alerts import exceedance_alerts
from smogflow.operators.events import alert_places, grouped, regional_events
from smogflow.sources.tables import read_table


def distance(a, b):
    half = sin(radians(b.lat - a.lat) / 2) ** 2 + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2
    return 2 * 6371 * asin(sqrt(half))


@pytest.mark.parametrize("reach", [200.0, 20.0])
def test_events_equal_joining_all_pairs(spark, tables_dir, reach):
    hours, register = read_table(spark, tables_dir, "station_hours"), read_table(spark, tables_dir, "station_register")
    alerts = alert_places(exceedance_alerts(hours), register).collect()
    event = list(range(len(alerts)))
    for i, a in enumerate(alerts):
        for j, b in enumerate(alerts[:i]):
            if (a.nom_poll == b.nom_poll and a.alert_start < b.alert_end and b.alert_start < a.alert_end
                    and None not in (a.lat, b.lat) and distance(a, b) <= reach):
                event = [event[j] if e == event[i] else e for e in event]
    wanted = []
    for root in set(event):
        own = [a for a, e in zip(alerts, event) if e == root]
        first = min((a.alert_start, a.code_station) for a in own)
        wanted.append((own[0].nom_poll, *first, max(a.alert_end for a in own), len(own), len({a.code_station for a in own})))
    assert sorted(tuple(r) for r in regional_events(hours, register, reach).collect()) == sorted(wanted) and wanted


@pytest.mark.parametrize("step", [1, 7])
def test_long_chains_are_one_group_after_few_rounds(spark, tmp_path, monkeypatch, step):
    monkeypatch.setattr("smogflow.operators.events.new_work_dir", lambda spark, name: f"{tmp_path}/{name}")
    links = spark.range(60).selectExpr(f"id * {step} % 61 a", f"(id + 1) * {step} % 61 b")
    found = {r.id: r.root for r in grouped(spark.range(63), links).collect()}
    assert found == {i: 0 if i < 61 else i for i in range(63)}
    assert len(list((tmp_path / "groups").glob("*-steps"))) <= 8
