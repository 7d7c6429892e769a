"""Fetching through the shipped clients, with their openers replaced, and the hourly job from request to documents."""

from __future__ import annotations

import io
import json
from email.message import Message
from urllib.error import HTTPError

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from smogflow.sources.http import BulkIndexTransport, HttpTransport


class Answer(io.BytesIO):
    status, headers = 200, {}


class Opener:
    """Answers from a function of the address and keeps what was asked."""

    def __init__(self, answer):
        self.answer, self.asked = answer, []

    def open(self, request, timeout):
        self.asked.append(request)
        result = self.answer(request.full_url)
        if isinstance(result, Exception):
            raise result
        return Answer(result)


def redirect(url, target):
    headers = Message()
    headers["Location"] = target
    return HTTPError(url, 302, "moved", headers, io.BytesIO(b""))


def test_a_streamed_body_that_is_cut_short_is_an_error():
    opener = Opener(lambda url: b"0123456789")
    status, location, blocks = HttpTransport(opener=opener).stream("https://files.example/x", 1)
    assert (status, location, b"".join(blocks)) == (200, None, b"0123456789")
    opener.open = lambda request, timeout: type("Cut", (Answer,), {"headers": {"Content-Length": "11"}})(b"0123456789")
    with pytest.raises(ConnectionError, match="10 of 11 bytes"):
        list(HttpTransport(opener=opener).stream("https://files.example/x", 1)[2])


def test_bulk_request_and_outcomes():
    items = [{"index": {"status": s, "error": e}} for s, e in ((201, None), (409, "older"), (400, "bad field"))]
    opener = Opener(lambda url: json.dumps({"items": items}).encode())
    client = BulkIndexTransport("https://search.example/", {"Authorization": "made up"}, "version", opener=opener)
    rows = pa.table({"_index": ["open"] * 3, "_id": ["a", "b", "c"], "version": [1, 2, 3], "co": [1.5, None, 2.0]})
    assert client.ping() and client.send(rows) == [("indexed", None), ("indexed", None), ("rejected", '"bad field"')]
    lines = opener.asked[-1].data.decode().splitlines()
    assert json.loads(lines[2]) == {"index": {"_index": "open", "_id": "b", "version": 2, "version_type": "external_gte"}}
    assert json.loads(lines[3]) == {"co": None} and len(lines) == 6


class Bodies:
    def get(self, url, timeout, context):
        return 200, None, url.encode() * 10


class Service:
    """Answers by latitude: two good hours, a broken body, a refusal, no connection; notes each request in a folder."""

    def __init__(self, log):
        self.log = log

    def get(self, url, timeout, context):
        (self.log / f"{context['location_id']}-{context['day']}").open("a").write("x")
        good = {"coord": {"lon": 2.0, "lat": 48.0}, "list": [{"dt": 0, "components": {"co": 1}}, {"dt": 0, "components": {"co": 2}}]}
        kind = int(context["lat"])
        if kind == 4:
            raise ConnectionError("made-up failure")
        return (500 if kind == 3 else 200), None, b"not json" if kind == 2 else json.dumps(good).encode()


class Index:
    def __init__(self, root):
        self.root = root

    def ping(self):
        return True

    def send(self, chunk):
        pq.write_table(chunk, self.root / f"{chunk['_id'][0]}.parquet")
        return [("rejected", "made-up refusal") if d == "20250302" else ("indexed", None) for d in chunk["day"].to_pylist()]
