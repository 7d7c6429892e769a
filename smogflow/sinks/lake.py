"""The lake: raw, formatted and usage zones, each partitioned by run day.

Layout: ``<zone root>/<dataset>/<day column>=<yyyyMMdd>/part-*.parquet``.
Writes replace whole days: days that receive rows are replaced in one
dynamic-partition-overwrite write, and listed days that receive no rows are
overwritten with an empty result, so a smaller or empty rerun leaves no stale
rows. Days that are not listed are never touched.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

OUTSIDE = "rows for days outside the replaced set"


def day_path(root: str, day: str, day_col: str = "day") -> str:
    return f"{root.rstrip('/')}/{day_col}={day}"


def replace_days(df: DataFrame, root: str, days: list[str] | None = None, day_col: str = "day",
                 max_records_per_file: int = 5_000_000) -> list[str]:
    """Replace the listed days of a day-partitioned Parquet dataset with ``df``'s rows.

    ``days`` defaults to the days present in ``df``. Returns the days written.
    Tasks write their own files for each day they hold; rows are not shuffled
    by day, so a day holding most of the rows is still written by many tasks.
    ``df`` is computed once: the write itself notes the days it meets.
    """
    spark, found = df.sparkSession, Observation()
    rows = df if days is None else df.withColumn(day_col, F.when(F.col(day_col).isin(*days), F.col(day_col)).otherwise(
        F.raise_error(F.concat(F.lit(f"{OUTSIDE}: "), F.coalesce(day_col, F.lit("null"))))))
    try:
        (rows.observe(found, F.collect_set(day_col).alias("days")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .option("maxRecordsPerFile", max_records_per_file)
         .partitionBy(day_col).parquet(root))
    except Exception as error:
        if OUTSIDE in str(error):
            raise ValueError(f"{OUTSIDE}; nothing was replaced") from error
        raise
    present = found.get["days"]
    days = sorted(set(present if days is None else days))
    empty_schema = T.StructType([f for f in df.schema.fields if f.name != day_col])
    emptied = set(days) - set(present)
    if emptied:
        # Only days that already have a folder need clearing.
        emptied &= existing_days(spark, root, day_col)
    for d in sorted(emptied):
        spark.createDataFrame([], empty_schema).write.mode("overwrite").parquet(day_path(root, d, day_col))
    return days


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists; any other failure to reach it is raised."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def existing_days(spark: SparkSession, root: str, day_col: str = "day") -> set[str]:
    """Day values with a folder under ``root`` (one directory listing)."""
    if not path_exists(spark, root):
        return set()
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    prefix = f"{day_col}="
    return {st.getPath().getName()[len(prefix):] for st in fs.listStatus(path)
            if st.isDirectory() and st.getPath().getName().startswith(prefix)}


def write_day(df: DataFrame, root: str, day: str, day_col: str = "day") -> None:
    """Replace one day folder with ``df`` (which has no day column), even when ``df`` is empty."""
    df.write.mode("overwrite").parquet(day_path(root, day, day_col))


def read_dataset(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a day-partitioned dataset; the day column is text, never a number."""
    reader = spark.read.option("basePath", root)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(root)


def read_day(spark: SparkSession, root: str, day: str, schema: T.StructType,
             day_col: str = "day") -> DataFrame:
    """Rows of one run day; only that day's folder is listed and scanned.

    The filter on the partition column is applied at file listing (partition
    pruning), so other days' files are never opened. A missing day gives no
    rows.
    """
    return spark.read.schema(schema).parquet(root).where(F.col(day_col) == F.lit(day))


# --------------------------------------------------------------------------
# Zones


def raw_zone_write(bodies: DataFrame, root: str, days: list[str] | None = None) -> list[str]:
    """Land fetched payloads unchanged under their run day, replacing each day's earlier landing.

    Bodies stay byte-identical in a Parquet string or binary column, which
    keeps multi-line documents intact and avoids one small file per response.
    """
    return replace_days(bodies, root, days)


def formatted_zone_write(table: DataFrame, root: str, days: list[str] | None = None) -> list[str]:
    """Write run days of a table as Parquet, keeping every column, replacing only those days."""
    return replace_days(table, root, days)


def usage_snapshot_write(result: DataFrame, root: str, day: str, day_col: str = "snapshot_day") -> None:
    """Replace a run day's query result; an empty result leaves the day empty."""
    write_day(result.drop(day_col) if day_col in result.columns else result, root, day, day_col)


def usage_snapshots_write(results: DataFrame, root: str, days: list[str], day_col: str = "snapshot_day") -> list[str]:
    """Replace several days' results at once; listed days without rows end empty."""
    return replace_days(results, root, days, day_col)


def backfill_days(replacement: DataFrame, root: str, days: list[str], day_col: str = "day") -> list[str]:
    """Rewrite exactly ``days`` of a dataset with ``replacement``'s rows."""
    return replace_days(replacement.where(F.col(day_col).isin(*days)), root, days, day_col)


def lake_mirror(spark: SparkSession, source_root: str, mirror_root: str, days: list[str],
                schema: T.StructType, day_col: str = "day") -> DataFrame:
    """Copy the listed days of a dataset to a second storage root under the same layout.

    Each day is copied by itself, several at a time, so a day that fails
    doesn't stop the others. Returns one row per day with its status and the
    error of a failed copy; ``require_copied`` turns failures into an error. A
    day without a folder ends empty in the mirror.
    """
    fields = T.StructType([f for f in schema.fields if f.name != day_col])
    present = existing_days(spark, source_root, day_col)

    def copy(day: str) -> tuple[str, str, str | None]:
        try:
            rows = (spark.read.schema(fields).parquet(day_path(source_root, day, day_col)) if day in present
                    else spark.createDataFrame([], fields))
            write_day(rows, mirror_root, day, day_col)
            return day, "copied", None
        except Exception as exc:  # reported as the day's row
            return day, "failed", str(exc)

    with ThreadPoolExecutor(max_workers=8) as pool:
        return spark.createDataFrame(list(pool.map(copy, days)), "day string, status string, error string")


def require_copied(report: DataFrame) -> None:
    """Raise if a row of a mirror's report is a failure."""
    failed = report.where(F.col("status") != "copied").collect()
    if failed:
        raise RuntimeError(f"{len(failed)} days were not mirrored, first {failed[0]['day']}: {failed[0]['error']}")
