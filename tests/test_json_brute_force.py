"""Hourly JSON handling against a plain Python parse of every body."""

from __future__ import annotations

import json

import pyarrow.parquet as pq

from smogflow.operators import hourly


def _python_long_form(path: str) -> list[tuple]:
    out = []
    for r in pq.read_table(path).to_pylist():
        if r["http_status"] != 200 or r["body"] is None:
            continue
        try:
            doc = json.loads(r["body"])
        except ValueError:
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("list"), list):
            continue
        for i, element in enumerate(doc["list"]):
            for key, value in (element.get("components") or {}).items():
                out.append((r["response_id"], i, element.get("dt"), key, None if value is None else float(value)))
    return sorted(out, key=str)


def test_long_form_equals_python_parse(spark, tables_dir):
    got = sorted(((r.response_id, r.pos, r.dt, r.component, r.value)
                  for r in hourly.run_hourly_long_form(spark, tables_dir).collect()), key=str)
    assert got == _python_long_form(f"{tables_dir}/api_responses.parquet")
