"""Numbers that keys keep for good, from a stored table.

A run gives each key without a number the next free one, in order, and adds
them to the table as its next version. Only one run can make a version: of two
at the same time, the slower one finds it made, looks at the table anew and
numbers what is left. What it had written is in no version and never read.
"""

from __future__ import annotations

import uuid
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogflow.operators.ordinal import dense_ordinals
from smogflow.sinks.lake import path_exists


def versions(spark: SparkSession, root: str) -> list[str]:
    """The folders that belong to the table, one for each version."""
    path = f"{root}/versions"
    return [f"{root}/{r.value}" for r in spark.read.text(path).collect()] if path_exists(spark, path) else []


def make_version(spark: SparkSession, root: str, number: int, folder: str) -> bool:
    """Make ``folder`` the version ``number``; False if another run was faster."""
    hadoop, conf = spark.sparkContext._jvm.org.apache.hadoop.fs, spark.sparkContext._jsc.hadoopConfiguration()
    written, place = hadoop.Path(f"{root}/{folder}.version"), hadoop.Path(f"{root}/versions/{number:08d}")
    files = place.getFileSystem(conf)
    out = files.create(written)
    out.write(bytearray(folder.encode()))
    out.close()
    files.mkdirs(place.getParent())
    try:
        # Unlike a file system's own rename, this one never replaces a file.
        hadoop.FileContext.getFileContext(files.getUri(), conf).rename(
            written, place, spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 0))
        return True
    except Py4JJavaError:
        if files.exists(place):
            return False
        raise


def read_numbers(spark: SparkSession, root: str, schema: str) -> DataFrame:
    found = versions(spark, root)
    return spark.read.schema(schema).parquet(*found) if found else spark.createDataFrame([], schema)


def number_new(rows: DataFrame, root: str, key: list[str], order: list[str], attempts: int = 10) -> DataFrame:
    """Give each row whose ``key`` has no number the next free one, by ``order``; returns the whole table.

    A key comes in one row at most. Its other columns are stored as they are
    when it gets its number. Keys may hold nulls, which are equal.
    """
    spark = rows.sparkSession
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema) + ", number long"
    for _ in range(attempts):
        count = len(versions(spark, root))
        known = read_numbers(spark, root, schema)
        same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key])
        new = rows.join(known.select(*[F.col(c).alias(f"_{c}") for c in key]), same, "left_anti")
        free = known.agg(F.coalesce(F.max("number") + 1, F.lit(0))).first()[0]
        folder = uuid.uuid4().hex
        dense_ordinals(new, order, "_place").select(*rows.columns, (F.col("_place") + free).alias("number")).write.parquet(f"{root}/{folder}")
        if make_version(spark, root, count, folder):
            return read_numbers(spark, root, schema)
    raise RuntimeError("other runs numbered keys all the while; try again")
