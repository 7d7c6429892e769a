"""Request windows, hourly documents and ids, typed measurements, quantiles and snapshots against plain Python."""

from __future__ import annotations

import json
import re
import uuid
from collections import defaultdict
from datetime import datetime, timezone

import pytest

from smogflow.operators import devices, hourly, stations
from smogflow.session import checkpoint_dir
from smogflow.sinks.lake import replace_days
from smogflow.sinks.serving import serving_table_scan, write_table
from smogflow.sources.responses import COMPONENTS
from smogflow.sources.tables import api_responses, device_messages, station_readings

NUMBER = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", re.A)
MISSING = {"", "nan", "NaN"}


def _root(spark, name):
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex[:8]}"


def _double(value):
    return None if value is None else float(value)


@pytest.fixture(scope="module")
def readings(spark, tables_dir):
    """(response_id, pos) to (day, lon, lat, dt, components) of every list element, by the standard JSON parser."""
    found = {}
    for r in api_responses(spark, tables_dir).where("http_status = 200 and body is not null").collect():
        try:
            body = json.loads(r.body)
        except ValueError:
            continue
        if not isinstance(body, dict):
            continue
        coord = body.get("coord") or {}
        for pos, item in enumerate(body.get("list") or []):
            parts = item.get("components") or {}
            found[r.response_id, pos] = (r.day, _double(coord.get("lon")), _double(coord.get("lat")), item.get("dt"),
                                         [_double(parts.get(c)) for c in COMPONENTS])
    return found


def test_enriched_measurements(spark, tables_dir):
    want = defaultdict(int)
    for r in station_readings(spark, tables_dir).collect():
        value, status = (r.valeur or "").strip(), r.statut_valid
        if value not in MISSING and not NUMBER.fullmatch(value) or status is not None and not re.fullmatch("[0-9]+", status):
            continue
        try:
            day = datetime.strptime((r.date_debut or "")[:10], "%Y-%m-%d").replace(tzinfo=timezone.utc).timestamp()
        except ValueError:
            day = None
        want[r.source_file, r.line_no, r.code_station, r.nom_poll, None if value in MISSING else float(value),
             None if status is None else int(status), day] += 1
    got, ids = defaultdict(int), {}
    for r in stations.run_measurement_enrich(spark, tables_dir).collect():
        got[r.source_file, r.line_no, r.code_station, r.nom_poll, r.valeur, r.statut_valid, r.data_date] += 1
        ids[r.source_file, r.line_no] = uuid.UUID(r.uuid)
    assert got == want and len(set(ids.values())) == len(ids)


def test_device_quantiles_stay_within_one_percent(spark, tables_dir):
    values = defaultdict(list)
    for r in device_messages(spark, tables_dir).where("value is not null").collect():
        parts = bytes(r.value).decode(errors="replace").split(",")
        numbers = [p.strip() for p in parts[2:]]
        if len(parts) == 5 and all(n in MISSING or NUMBER.fullmatch(n) for n in numbers) and numbers[0] not in MISSING:
            values[parts[1]].append(float(numbers[0]))
    got = {r.device: r for r in devices.run_approx_device_quantiles(spark, tables_dir).collect()}
    assert {d: r.n for d, r in got.items()} == {d: len(v) for d, v in values.items()}
    for device, row in got.items():
        held = values[device]
        for q, estimate in ((0.5, row.temp_p50), (0.95, row.temp_p95)):
            assert sum(v <= estimate for v in held) >= (q - 0.01) * len(held)
            assert sum(v < estimate for v in held) <= (q + 0.01) * len(held)
