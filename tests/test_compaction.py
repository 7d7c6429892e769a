"""Merged stream days: same rows, few files, whole after interruptions, no message twice after a replay."""

from __future__ import annotations

import uuid

import pytest

from smogflow.session import checkpoint_dir
from smogflow.sinks import compaction as C

SCHEMA = "partition int, offset long, value string, day string"
# Made-up messages: null and empty values, a repeated row.
ROWS = [(0, 0, "a", "20250301"), (0, 1, None, "20250301"), (0, 2, "", "20250301"), (0, 2, "", "20250301"),
        (1, 0, "b", "20250302"), (1, 1, "c", "20250302"), (0, 3, "d", "20250303")]


def _root(spark):
    return f"{checkpoint_dir(spark)}/merged-{uuid.uuid4().hex[:8]}/messages"


@pytest.fixture
def folder(spark):
    root = _root(spark)
    for row in ROWS:
        spark.createDataFrame([row], SCHEMA).write.mode("append").partitionBy("day").parquet(root)
    return root


def _rows(df):
    return sorted(map(tuple, df.select("partition", "offset", "value", "day").collect()), key=str)


def _report(df):
    return sorted(map(tuple, df.collect()))


def test_days_keep_their_rows_in_one_file(spark, folder):
    others = C.day_files(spark, folder, ["20250302"], "day")
    assert _report(C.compact_days(spark, folder, ["20250301"])) == [("20250301", 4, 4, 1)]
    assert C.day_files(spark, folder, ["20250302"], "day") == others
    assert _report(C.compact_days(spark, folder)) == [("20250301", 4, 1, 1), ("20250302", 2, 2, 1), ("20250303", 1, 1, 1)]
    assert _rows(spark.read.parquet(folder)) == sorted(ROWS, key=str) == _rows(C.read_days(spark, folder))
    files = C.day_files(spark, folder, ["20250301", "20250302"], "day")
    C.compact_days(spark, folder)
    assert C.day_files(spark, folder, ["20250301", "20250302"], "day") == files
    assert C.compact_days(spark, _root(spark)).count() == 0


def test_large_days_are_split_over_files(spark, folder):
    size = sum(C.day_files(spark, folder, ["20250301"], "day")["20250301"].values())
    copy = f"{folder}/{C.COPIES}/large"
    C.scan(spark, folder, ["20250301"], "day").write.partitionBy("day").parquet(copy)
    C.replace_from_copy(spark, folder, copy, "day", ("offset",), size // 4)
    assert 1 <= len(C.day_files(spark, folder, ["20250301"], "day")["20250301"]) <= 4
    assert _rows(spark.read.parquet(folder)) == sorted(ROWS, key=str)


def test_interrupted_run_leaves_days_whole_and_is_finished_later(spark, folder, monkeypatch):
    def stop_after_removing_a_day(spark, root, copy, *rest):
        place, files = C.located(spark, f"{root}/day=20250301")
        files.delete(place, True)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(C, "replace_from_copy", stop_after_removing_a_day)
        with pytest.raises(RuntimeError, match="stopped"):
            C.compact_days(spark, folder)
    assert _rows(C.read_days(spark, folder)) == sorted(ROWS, key=str)
    with pytest.raises(RuntimeError, match="being merged"):
        C.append_new_messages(spark.createDataFrame(ROWS[:1], SCHEMA), folder, 0, "day")
    assert _report(C.compact_days(spark, folder)) == [("20250301", 4, 1, 1), ("20250302", 2, 1, 1), ("20250303", 1, 1, 1)]
    assert _rows(spark.read.parquet(folder)) == sorted(ROWS, key=str)


def test_nothing_is_replaced_if_a_copy_differs_or_a_day_grows(spark, folder, monkeypatch):
    with monkeypatch.context() as patched:
        results = iter([{"20250301": (3, 1)}, {"20250301": (4, 1)}])
        patched.setattr(C, "digests", lambda *_: next(results))
        with pytest.raises(RuntimeError, match="other rows"):
            C.compact_days(spark, folder)
    listed = C.day_files

    def growing(spark, root, days, day_col):
        found = listed(spark, root, days, day_col)
        spark.createDataFrame([(5, 5, "late", "20250302")], SCHEMA).write.mode("append").partitionBy("day").parquet(folder)
        return found

    with monkeypatch.context() as patched:
        patched.setattr(C, "day_files", growing)
        with pytest.raises(RuntimeError, match="new files"):
            C.compact_days(spark, folder)
    assert set(_rows(spark.read.parquet(folder))) == {*ROWS, (5, 5, "late", "20250302")}
