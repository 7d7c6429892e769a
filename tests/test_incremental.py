"""Jobs that store and send only what changed: index sync, gap backfill, snapshot history, lasting numbers, publishing again."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from smogflow.operators import alerts, device_states
from smogflow.operators.stations import station_latest_revision
from smogflow.plans import gap_backfill, measurement_numbers
from smogflow.sinks import numbering
from smogflow.sinks.index_sync import sync_index
from smogflow.sources.tables import api_responses, device_messages, station_readings
from tests.conftest import assert_same_rows

HOUR = 3600


def test_numbers_last(spark, tables_dir, duck):
    assert_same_rows(measurement_numbers.run_lasting_measurement_ids(spark, tables_dir), duck, measurement_numbers.LASTING_MEASUREMENT_IDS_SQL)


def test_two_runs_at_once_never_give_the_same_number(spark, tmp_path, monkeypatch):
    rows = lambda *keys: spark.createDataFrame([(k,) for k in keys], "k string")
    number, make = lambda *keys: numbering.number_new(rows(*keys), f"{tmp_path}", ["k"], ["k"]), numbering.make_version
    number("b", None)

    def overtaken(*args):  # another run finishes between this one's reading and its end
        monkeypatch.setattr(numbering, "make_version", make)
        number("c", "d")
        return make(*args)

    monkeypatch.setattr(numbering, "make_version", overtaken)
    assert {r.k: r.number for r in number("a", "b", "c").collect()} == {None: 0, "b": 1, "c": 2, "d": 3, "a": 4}


def test_period_stats_from_daily_states(spark, tables_dir, duck):
    stats = device_states.run_device_period_stats(spark, tables_dir)
    assert_same_rows(stats.drop("temp_median", "temp_p95"), duck, device_states.DEVICE_PERIOD_EXACT_SQL)
    temps = {}
    for device, temp in device_states.valid_readings(device_messages(spark, tables_dir)).where(
            device_states.event_micros(F.col("_event_text")).isNotNull() & F.col("temp").isNotNull()).select("device", "temp").collect():
        temps.setdefault(device, []).append(temp)
    for row in stats.where("period = 'all'").collect():
        own = temps.get(row.device, [])
        for q, value in ((0.5, row.temp_median), (0.95, row.temp_p95)):
            assert (value is None) == (not own)
            if own:
                slack = 0.02 * len(own) + 1
                assert sum(t < value for t in own) <= q * len(own) + slack and sum(t <= value for t in own) >= q * len(own) - slack


def test_hour_series_fills_short_gaps_only(spark):
    rows = [(i, "S", "NO2", v, f"2025-03-01T{h:02d}:{m}:00+01:00", "1") for i, (h, m, v) in enumerate(
        [(1, "00", "10"), (2, "30", "99"), (4, "00", "40"), (8, "00", "5,0"), (9, "00", "8"), (13, "00", "6")])]
    hours = spark.createDataFrame(rows, "line_id long, code_station string, nom_poll string, valeur string, date_debut string, statut_valid string")
    found = alerts.hour_series(hours).orderBy("period_start").collect()
    assert [(r.period_start.hour, r.value, r.origin) for r in found[:4]] == [(0, 10, "measured"), (1, 20, "filled"), (2, 30, "filled"), (3, 40, "measured")]
    assert [r.origin for r in found[4:]] == ["missing"] * 4 + ["measured"] + ["missing"] * 3 + ["measured"] and len(found) == 13


class Index:
    """Notes each document it is sent; refuses those of one location if told to."""

    def __init__(self, folder, refused=None):
        self.folder, self.refused = folder, refused

    def ping(self):
        return True

    def send(self, chunk):
        outcomes = []
        for d in chunk.to_pylist():
            refuse = d["location_id"] == self.refused
            outcomes.append(("rejected", "refused") if refuse else ("indexed", None))
            if not refuse:
                (self.folder / d["_id"]).write_text(json.dumps(None if d["_deleted"] else [d["location_id"], d["dt"], d["co"]]))
        return outcomes


def test_index_sync_sends_differences(spark, tmp_path):
    def response(number, location, hours, **more):
        body = json.dumps({"coord": {"lon": 1, "lat": 2}, "list": [{"dt": t, "components": {"co": c}} for t, c in hours], **more})
        return number, location, "20250301", f"2025-03-01 {number:02d}:00:00", 200, body

    def sync(rows, refused=None):
        table = spark.createDataFrame(rows, "response_id long, location_id long, day string, at string, http_status int, body string")
        changes, outcomes = sync_index(table.withColumn("fetched_at", F.to_timestamp_ntz("at")), f"{tmp_path}/ledger", lambda: Index(index, refused))
        return sorted(tuple(r) for r in changes.collect()), outcomes.count()

    index = tmp_path / "index"
    index.mkdir()
    documents = lambda: sorted(d for d in (json.loads(f.read_text()) for f in index.iterdir()) if d)
    rows = [response(1, 7, [(10, 1.0), (20, 2), (20, 3)]), response(2, 7, [(20, 3.0), (30, 1)]), response(3, 8, [(10, 5)]), response(4, 9, [])]
    assert sync(rows) == ([(1, 7, 2, 0, 0, 0), (2, 7, 1, 0, 1, 1), (3, 8, 1, 0, 0, 0), (4, 9, 0, 0, 0, 0)], 3)
    assert documents() == [[7, 20, 3], [7, 30, 1], [8, 10, 5]] and sync(rows) == ([], 0)
    rows += [response(5, 7, [(30, 1), (20, 4)], extra=1), response(6, 8, []), (7, 8, "20250301", "2025-03-01 07:00:00", 500, None)]
    assert sync(rows, refused=8) == ([(5, 7, 0, 1, 0, 1), (6, 8, 0, 0, 1, 0)], 2) and [8, 10, 5] in documents()
    assert sync(rows) == ([(6, 8, 0, 0, 1, 0)], 1) and documents() == [[7, 20, 4], [7, 30, 1]] and sync(rows) == ([], 0)


def test_gaps_cover_exactly_the_missing_hours(spark):
    points = spark.createDataFrame([(1,), (2,), (3,)], "location_id long")
    held = [(1, 2 * HOUR), (1, 2 * HOUR), (1, 3 * HOUR), (1, 6 * HOUR), (1, 5 * HOUR + 60), (3, 0), (3, 9 * HOUR), (3, 50 * HOUR), (4, HOUR), (1, None)]
    found = gap_backfill.missing_hours(spark.createDataFrame(held, "location_id long, dt long"), points, 0, 10 * HOUR)
    assert sorted((i, a // HOUR, b // HOUR) for i, a, b in found.collect()) == [(1, 0, 2), (1, 4, 6), (1, 7, 10), (2, 0, 10), (3, 1, 9)]


class History:
    """A made-up service with a reading for each even hour; busy at each first request, and gone for one place if told to."""

    def __init__(self, log, lost):
        self.log, self.lost, self.asked = log, lost, set()

    def stream(self, url, timeout):
        if url not in self.asked:
            self.asked.add(url)
            return 429, None, iter(())
        if url.endswith(f"#{self.lost}"):
            raise ConnectionError("gone")
        start, end = (int(p.split("=")[1].split("#")[0]) for p in url.split("&")[2:])
        (self.log / f"{start}-{url.split('#')[1]}-{len(list(self.log.iterdir()))}").touch()
        return 200, None, iter([json.dumps({"list": [{"dt": t} for t in range(start, end, HOUR) if t // HOUR % 2 == 0]}).encode()])


def test_gap_requests_are_answered_once(spark, tmp_path):
    log = tmp_path / "log"
    log.mkdir()
    points = spark.createDataFrame([(1, 1.5, 2.5), (2, 1.5, 2.5)], "location_id long, lat double, lon double")
    gaps = spark.createDataFrame([(1, 0, 4 * HOUR), (1, 8 * HOUR, 9 * HOUR), (2, HOUR, 2 * HOUR)], "location_id long, start_epoch long, end_epoch long")
    requests = gap_backfill.gap_requests(gaps, points)
    for lost, failed in ((1, 2), (None, 0), (None, 0)):
        report = gap_backfill.fill_gaps(requests, f"{tmp_path}/lake", lambda: History(log, lost), pauses=(0.0,))
        assert report.where("outcome = 'failed'").count() == failed
    assert len(list(log.iterdir())) == 3
    assert sorted(tuple(r) for r in gap_backfill.gap_report(requests, f"{tmp_path}/lake").collect()) == [
        (1, 0, 4 * HOUR, 2), (1, 8 * HOUR, 9 * HOUR, 1), (2, HOUR, 2 * HOUR, 0)]


def test_only_new_answers_are_read_wherever_they_lie(spark, tmp_path):
    (tmp_path / "log").mkdir()
    url = f"https://history.example/?lat=1&lon=1&start=0&end={3 * HOUR}#"
    requests = lambda *places: spark.createDataFrame([(i, 0, 3 * HOUR, f"{url}{i}", f"points/a/{i}.json") for i in places],
                                                     "location_id long, start_epoch long, end_epoch long, url string, path string")
    fill = lambda *places: gap_backfill.fill_gaps(requests(*places), f"{tmp_path}/lake", lambda: History(tmp_path / "log", None), pauses=(0.0,))
    fill(1)
    (tmp_path / "lake/raw/gaps/points/a/1.json").write_text("made up for this test: no longer an answer")
    fill(1, 2)
    assert sorted(tuple(r) for r in gap_backfill.gap_report(requests(1, 2), f"{tmp_path}/lake").collect()) == [(1, 0, 3 * HOUR, 2), (2, 0, 3 * HOUR, 2)]


def test_index_sync_over_the_tables_ends_with_the_latest_responses(spark, tables_dir, tmp_path):
    index = tmp_path / "index"
    index.mkdir()
    responses = api_responses(spark, tables_dir)
    sync_index(responses, f"{tmp_path}/ledger", lambda: Index(index))
    latest = {}
    for r in sorted(responses.where("http_status = 200").collect(), key=lambda r: (r.fetched_at, r.response_id)):
        try:
            body = json.loads(r.body or "")
        except ValueError:
            continue
        if isinstance(body, dict) and isinstance(body.get("list"), list):
            latest[r.location_id] = {e["dt"] for e in body["list"] if e.get("dt") is not None}
    held = [d for d in (json.loads(f.read_text()) for f in index.iterdir()) if d]
    assert sorted((d[0], d[1]) for d in held) == sorted((i, t) for i, hours in latest.items() for t in hours)
