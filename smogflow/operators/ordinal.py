"""Dense row numbers in a total order without gathering rows in one task.

``row_number()`` over an unpartitioned window moves every row into a single
task. Instead the rows are range-partitioned on the order keys, sorted inside
each partition, and numbered by ``monotonically_increasing_id()``, whose high
bits hold the partition index and low bits the position inside it. Per
partition counts (one row per partition) give each partition's starting
offset. The numbered data is checkpointed to the shared checkpoint folder so
the partitioning used for counting is the one used for numbering.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogflow.session import checkpoint_dir

_LOCAL_BITS = 33


def dense_ordinals(df: DataFrame, order_cols: list[str], id_col: str = "_id",
                   rows_per_partition: int = 2_000_000, partitions: int | None = None) -> DataFrame:
    """Add ``id_col``: 0-based position of each row in the order of ``order_cols``.

    ``order_cols`` must form a total order for the ids to be reproducible.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    if partitions is None:
        # Size the range partitions from the row count (a cheap metadata-backed
        # count for Parquet scans) so each task numbers a bounded slice.
        total = df.count()
        partitions = max(1, math.ceil(total / rows_per_partition))
    ranged = (df.repartitionByRange(partitions, *order_cols)
              .sortWithinPartitions(*order_cols)
              .withColumn("_mono", F.monotonically_increasing_id()))
    tagged = ranged.select("*", F.shiftright("_mono", _LOCAL_BITS).alias("_part"),
                           F.col("_mono").bitwiseAND((1 << _LOCAL_BITS) - 1).alias("_local")).drop("_mono")
    tagged = tagged.checkpoint(eager=True)
    # One row per partition: a table whose size is bounded by the partition count.
    starts = (tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_start", F.coalesce(F.sum("_n").over(
                  Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .select("_part", "_start"))
    return (tagged.join(F.broadcast(starts), "_part")
            .withColumn(id_col, (F.col("_start") + F.col("_local")).cast("long"))
            .drop("_part", "_local", "_start"))
