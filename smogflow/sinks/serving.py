"""The serving table: where decoded measurements are written and read back.

A serving table is named by a Spark data source format and its options, so
a keyed store (for example Cassandra through its Spark connector, keyed on
``uuid``) and plain files are used the same way; connection settings and
secrets come from the caller's options and never enter rows.

For file formats, each micro-batch of a stream goes to its own ``batch_id=N`` folder
written in overwrite mode, so a replayed batch replaces its earlier attempt
instead of adding copies. Keyed stores upsert on their primary key, which
gives the same effect with append mode.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FILE_FORMATS = {"parquet", "orc", "json", "csv", "avro", "text"}


@dataclass
class ServingTable:
    format: str = "parquet"
    path: str | None = None
    options: dict = field(default_factory=dict)
    # With a key, a read gives one row for each key: the greatest by ``version``, then by the other columns.
    key: tuple[str, ...] = ()
    version: tuple[str, ...] = ()

    @property
    def is_files(self) -> bool:
        return self.format in FILE_FORMATS


def batch_name(writer: str, batch_id: int) -> str:
    """Names a micro-batch among those of all streams; ``writer`` is the stream's checkpoint folder."""
    return f"w{hashlib.sha256(writer.encode()).hexdigest()[:16]}-{batch_id}"


def write_batch(table: ServingTable, batch: DataFrame, batch_id: int, writer: str = "") -> None:
    """Write one micro-batch; replaying the same batch of the same writer overwrites, never duplicates.

    ``writer`` is the stream's checkpoint folder, so that a stream with a new
    checkpoint, whose batches count from 0 again, leaves earlier rows alone.
    """
    if table.is_files:
        name = batch_name(writer, batch_id).split("-")[0]
        (batch.write.mode("overwrite").format(table.format).options(**table.options)
         .save(f"{table.path.rstrip('/')}/writer={name}/batch_id={batch_id}"))
    else:
        batch.write.mode("append").format(table.format).options(**table.options).save()


def write_table(table: ServingTable, df: DataFrame) -> None:
    """Store a whole table (for loading a serving table in one go)."""
    write_batch(table, df, 0)


def read_table(spark: SparkSession, table: ServingTable, schema=None) -> DataFrame:
    """The serving table's rows, one for each key if it has one, without the bookkeeping columns."""
    reader = spark.read.format(table.format).options(**table.options)
    if not table.is_files:
        return reader.load()
    if schema is not None:
        reader = reader.schema(schema)
    rows = reader.load(table.path).drop("batch_id", "writer")
    if not table.key:
        return rows
    rest = [c for c in rows.columns if c not in table.key]
    latest = F.max(F.struct(*table.version, *[c for c in rest if c not in table.version]))
    return rows.groupBy(*table.key).agg(latest.alias("_v")).select(
        *[F.col(c) if c in table.key else F.col(f"_v.{c}").alias(c) for c in rows.columns])


def serving_table_scan(spark: SparkSession, fmt: str, path: str | None = None, options: dict | None = None) -> DataFrame:
    """Read the whole measurement serving table through a format and options."""
    return read_table(spark, ServingTable(fmt, path, dict(options or {})))

