"""Merging the small files that a stream leaves in its day folders.

Plain folders have no step that swaps all files of a day at once. So a day is
first merged into a copy and the copy compared with it; from then on the copy
counts, until the day's folder holds the same merged files. ``read_days`` follows this rule, which
makes every day complete at any time, also after a run that was interrupted;
the next run finishes what that one began.

Merge days that the stream has left. Streams that may replay a batch into
merged days write with ``append_new_messages``.
"""

from __future__ import annotations

import uuid
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogflow.session import ensure_session_defaults
from smogflow.sinks.lake import day_path, existing_days, path_exists

FILE_BYTES = 128 << 20
# Readers of the dataset pass over names with a leading underscore.
COPIES, CHECKED, FINISHED = "_copies", "_checked", "_finished"


def located(spark: SparkSession, path: str):
    """A path and its file system."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def mark(spark: SparkSession, path: str) -> None:
    place, files = located(spark, path)
    files.create(place, True).close()


def day_files(spark: SparkSession, root: str, days: list[str], day_col: str) -> dict[str, dict[str, int]]:
    """Name and size of each data file of the days."""
    found = {}
    for day in days:
        place, files = located(spark, day_path(root, day, day_col))
        found[day] = {s.getPath().getName(): s.getLen() for s in files.listStatus(place)
                      if s.isFile() and not s.getPath().getName().startswith(("_", "."))}
    return found


def unfinished_copies(spark: SparkSession, root: str) -> list[str]:
    """Checked copies whose days were not all replaced yet."""
    copies = f"{root.rstrip('/')}/{COPIES}"
    if not path_exists(spark, copies):
        return []
    place, files = located(spark, copies)
    found = [f"{copies}/{s.getPath().getName()}" for s in files.listStatus(place)]
    return [c for c in found if path_exists(spark, f"{c}/{CHECKED}") and not path_exists(spark, f"{c}/{FINISHED}")]


def scan(spark: SparkSession, root: str, days: list[str], day_col: str) -> DataFrame:
    """Rows of the listed day folders with every column that any of their files has."""
    ensure_session_defaults(spark)
    return (spark.read.option("basePath", root).option("mergeSchema", "true")
            .parquet(*[day_path(root, d, day_col) for d in days]))


def read_days(spark: SparkSession, root: str, days: list[str] | None = None, day_col: str = "day") -> DataFrame | None:
    """The whole rows of the days (default: all), also while some are being merged; None if no day has a folder."""
    places = dict.fromkeys(existing_days(spark, root, day_col), root)
    for copy in unfinished_copies(spark, root):
        places |= dict.fromkeys(existing_days(spark, copy, day_col), copy)
    by_place: dict[str, list[str]] = {}
    for day in sorted(places if days is None else places.keys() & set(days)):
        by_place.setdefault(places[day], []).append(day)
    parts = [scan(spark, place, held, day_col) for place, held in by_place.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts) if parts else None


def digests(rows: DataFrame, day_col: str) -> dict[str, tuple]:
    """Number of rows of each day and the sum of their hashes; nulls and empty values differ."""
    names = [F.col(f"`{c}`") for c in sorted(rows.columns)]
    row_hash = F.xxhash64(*names, *[c.isNull() for c in names]).cast("decimal(38,0)")
    return {r[0]: (r["n"], r["h"]) for r in rows.groupBy(day_col).agg(F.count("*").alias("n"), F.sum(row_hash).alias("h")).collect()}


def require_equal(found: dict[str, tuple], wanted: dict[str, tuple], where: str) -> None:
    different = sorted(d for d in wanted if found.get(d) != wanted[d])
    if different:
        raise RuntimeError(f"{where} holds other rows for {len(different)} days, first {different[0]}")


def write_merged(rows: DataFrame, files: dict[str, dict[str, int]], path: str, day_col: str, order: tuple[str, ...],
                 file_bytes: int) -> None:
    """Write the days of ``rows``, which lie in ``files``, as few large files in place of what ``path`` holds of them.

    A day's rows go to one task for each ``file_bytes`` it holds, so a day of
    any size is written in parallel.
    """
    counts = {day: max(1, ceil(sum(sizes.values()) / file_bytes)) for day, sizes in files.items()}
    large = [F.lit(x) for day, n in counts.items() if n > 1 for x in (day, n)]
    count = F.coalesce(F.create_map(*large)[F.col(day_col)], F.lit(1)) if large else F.lit(1)
    file_no = F.pmod(F.xxhash64(*[c for c in rows.columns if c != day_col]), count)
    (rows.repartition(sum(counts.values()), F.col(day_col), file_no).sortWithinPartitions(day_col, *order)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(day_col).parquet(path))


def replace_from_copy(spark: SparkSession, root: str, copy: str, day_col: str, order: tuple[str, ...], file_bytes: int) -> None:
    """Replace the copied days and mark the copy as finished."""
    days = sorted(existing_days(spark, copy, day_col))
    rows = scan(spark, copy, days, day_col)
    write_merged(rows, day_files(spark, copy, days, day_col), root, day_col, order, file_bytes)
    require_equal(digests(scan(spark, root, days, day_col), day_col), digests(rows, day_col), root)
    mark(spark, f"{copy}/{FINISHED}")


def compact_days(spark: SparkSession, root: str, days: list[str] | None = None, day_col: str = "day",
                 order: tuple[str, ...] = ("partition", "offset"), file_bytes: int = FILE_BYTES) -> DataFrame:
    """Merge the small files of each day (default: all days); other days aren't touched.

    Returns day, messages (rows read back), files_before and files_after. A day
    whose files hold less than ``file_bytes`` together ends as one file; larger
    days are merged if their files are under a quarter of that on average.
    Rows stay as they are, repeated ones included, and are sorted by ``order``.
    If a day gets new files meanwhile, the run stops before it replaces any.
    """
    for copy in unfinished_copies(spark, root):
        replace_from_copy(spark, root, copy, day_col, order, file_bytes)
    days = sorted(existing_days(spark, root, day_col) & set(days) if days is not None else existing_days(spark, root, day_col))
    before = day_files(spark, root, days, day_col)
    small = [d for d, files in before.items() if len(files) > 1 and (
        sum(files.values()) < file_bytes or sum(files.values()) < len(files) * file_bytes / 4)]
    if small:
        copy = f"{root.rstrip('/')}/{COPIES}/{uuid.uuid4().hex}"
        rows = scan(spark, root, small, day_col)
        write_merged(rows, {d: before[d] for d in small}, copy, day_col, order, file_bytes)
        require_equal(digests(scan(spark, copy, small, day_col), day_col), digests(rows, day_col), copy)
        if day_files(spark, root, small, day_col) != {d: before[d] for d in small}:
            raise RuntimeError("days got new files while they were merged; none was replaced")
        mark(spark, f"{copy}/{CHECKED}")
        replace_from_copy(spark, root, copy, day_col, order, file_bytes)
        # Without its mark a copy no longer counts, so the mark goes first.
        for made in (f"{copy}/{CHECKED}", copy):
            place, files = located(spark, made)
            files.delete(place, True)
    after = day_files(spark, root, days, day_col)
    counts = {r[0]: r["count"] for r in scan(spark, root, days, day_col).groupBy(day_col).count().collect()} if days else {}
    return spark.createDataFrame([(d, counts.get(d, 0), len(before[d]), len(after[d])) for d in days],
                                 f"{day_col} string, messages long, files_before long, files_after long")


def append_new_messages(batch: DataFrame, root: str, batch_id: int | str, day_col: str = "folder_day",
                        key: tuple[str, ...] = ("partition", "offset")) -> None:
    """Append the messages of a micro-batch that their day doesn't hold yet, so a replay adds none twice.

    Merged files are sorted by ``key``, whose last column rises with time, so
    only the parts of a day that reach into the batch's range are read. A day
    that is just being merged takes no messages: the batch fails, and the
    stream can replay it later.
    """
    spark, rising = batch.sparkSession, key[-1]
    days, low, high = batch.agg(F.collect_set(day_col), F.min(rising), F.max(rising)).first()
    merging = {d for copy in unfinished_copies(spark, root) for d in existing_days(spark, copy, day_col)} & set(days)
    if merging:
        raise RuntimeError(f"day {min(merging)} is being merged")
    held = read_days(spark, root, days, day_col)
    if held is not None:
        batch = batch.join(held.where(F.col(rising).between(low, high)).select(day_col, *key), [day_col, *key], "left_anti").select(batch.columns)
    batch.write.mode("append").partitionBy(day_col).parquet(root)
