"""Alerts, air index and register match against plain Python over the test tables."""

from __future__ import annotations

import re
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from math import asin, cos, radians, sin, sqrt

from smogflow.operators import alerts
from smogflow.operators.stations import DEFAULT_THRESHOLDS
from smogflow.sources.tables import read_table, station_readings

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
INSTANT = re.compile(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d[+-]\d\d:\d\d")


def instant(text):
    return datetime.fromisoformat(text).astimezone(timezone.utc).replace(tzinfo=None) if text and INSTANT.fullmatch(text) else None


def number(text):
    text = (text or "").strip(" ")
    return float(text) if NUMBER.fullmatch(text) else None


def counted(rows, order):
    """The latest row of each (station, pollutant, instant) that is validated and holds a number."""
    last = {}
    for r in rows:
        if (start := instant(r.date_debut)) and r.nom_poll is not None and r.code_station is not None:
            key = (r.code_station, r.nom_poll.strip(" ").upper(), start)
            last[key] = max(last.get(key, r), r, key=order)
    return {k: r for k, r in last.items() if (r.statut_valid or "").strip(" ") == "1" and number(r.valeur) is not None}


def test_alerts(spark, tables_dir):
    hours = read_table(spark, tables_dir, "station_hours")
    above = {k for k, r in counted(hours.collect(), lambda r: r.line_id).items()
             if number(r.valeur) > DEFAULT_THRESHOLDS.get(k[1], float("inf"))}
    want, hour = set(), timedelta(hours=1)
    for code, poll, start in above:
        if (code, poll, start - hour) not in above:
            n = 1
            while (code, poll, start + n * hour) in above:
                n += 1
            if n >= 3:
                want.add((code, poll, start, start + n * hour, n))
    got = [tuple(r) for r in alerts.exceedance_alerts(hours).collect()]
    assert sorted(got) == sorted(want) and got


def test_air_index(spark, tables_dir):
    readings = station_readings(spark, tables_dir)
    values = defaultdict(list)
    for (code, poll, _), r in counted(readings.collect(), lambda r: (r.day, r.source_file, r.line_no)).items():
        if poll in alerts.CLASS_LIMITS and (r.insee_com or "").strip(" "):
            values[r.insee_com.strip(" "), r.date_debut[:10], code, poll].append(number(r.valeur))
    days = defaultdict(list)
    for (town, date, code, poll), v in values.items():
        level = round(sum(v) / len(v), 6) if poll in ("PM10", "PM2.5") else max(v)
        days[town, date].append((-1 - sum(level > x for x in alerts.CLASS_LIMITS[poll]), poll, code))
    want = {(*k, -min(v)[0], min(v)[1], len({c for *_, c in v})) for k, v in days.items()}
    assert {tuple(r) for r in alerts.municipal_air_index(readings).collect()} == want


def test_register_match(spark, tables_dir):
    readings, register = station_readings(spark, tables_dir), read_table(spark, tables_dir, "station_register")
    entries = defaultdict(list)
    for e in register.collect():
        entries[e.code_station].append((e.commissioned_at.replace(tzinfo=None), e.entry_id, e.lon, e.lat))
    got = alerts.station_register_match(readings, register).collect()
    assert len(got) == readings.count()
    want = {}
    for r in readings.collect():
        start, known = instant(r.date_debut), entries.get(r.code_station)
        valid = [e for e in known or [] if start and e[0] <= start]
        status = "unregistered" if not known else "undated" if not start else "matched" if valid else "early"
        entry, distance = max(valid, default=(None,) * 4), None
        own = [number(x) for x in (r.geo_point_2d or "").split(",")]
        if valid and len(own) == 2 and None not in own:
            a = sin(radians(own[1] - entry[3]) / 2) ** 2 + cos(radians(own[1])) * cos(radians(entry[3])) * sin(radians(own[0] - entry[2]) / 2) ** 2
            distance = 2 * 6371 * asin(sqrt(a))
        want[r.source_file, r.line_no] = (status, *entry[1:], distance)
    for r in got:
        *plain, distance = want[r.source_file, r.line_no]
        assert [r.status, r.entry_id, r.lon, r.lat] == plain
        assert (r.distance_km is None) == (distance is None) and (distance is None or abs(r.distance_km - distance) < 0.001)
    assert {r.status for r in got} >= {"unregistered", "undated", "matched"}
