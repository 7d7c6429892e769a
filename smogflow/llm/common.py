"""Helpers shared by the training-data operators: batches of texts, written tables, linked groups."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogflow.session import new_work_dir

WORD = r"[^\x20\x09-\x0D]+"

# Texts of one Arrow batch are held in memory together, so a batch is bounded in bytes as well as rows.
BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
              "spark.sql.execution.arrow.maxBytesPerBatch": "8m"}


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` once to the shared work folder and read them back.

    Later steps then start from files that every executor can read, also
    after the executor that computed them is lost.
    """
    path = new_work_dir(rows.sparkSession, name)
    for paths in _noted:
        paths.append(path)
    return written(rows, path)


def written(rows: DataFrame, path: str, compression: str = "snappy") -> DataFrame:
    """Write ``rows`` to the new folder ``path`` and read them back."""
    rows.write.option("compression", compression).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def discard(spark: SparkSession, path: str) -> None:
    """Delete a work folder that this run has made and no longer reads."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)


_noted: list[list[str]] = []


@contextmanager
def work_tables_discarded(spark: SparkSession) -> Iterator[None]:
    """Deletes what ``stored`` has written inside the block when the block ends; by then nothing may read it any more."""
    _noted.append(paths := [])
    try:
        yield
    finally:
        _noted.remove(paths)
        for path in paths:
            discard(spark, path)


def map_texts(docs: DataFrame, keep: list[str], text: str,
              work: Callable[[list[str]], list[tuple]], made: str) -> DataFrame:
    """Columns ``keep`` of every row beside what ``work`` makes of its text (null counts as empty).

    ``work`` takes the texts of a batch and returns one tuple for each, with
    the fields that the DDL text ``made`` names.
    """
    spark = docs.sparkSession
    for key, value in BATCH_CONF.items():
        spark.conf.set(key, value)
    new = spark.createDataFrame([], made).schema
    kept = docs.select(*keep).schema
    schema = type(new)(kept.fields + new.fields)
    names = new.names

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        types = to_arrow_schema(schema)
        for part in parts:
            texts = [x or "" for x in part.column(len(keep)).to_pylist()]
            columns = list(zip(*work(texts))) or [()] * len(names)
            made_arrays = [pa.array(c, types.field(n).type) for n, c in zip(names, columns)]
            kept_arrays = [part.column(i).cast(types.field(i).type) for i in range(len(keep))]
            yield pa.RecordBatch.from_arrays(kept_arrays + made_arrays, names=schema.names)

    return docs.select(*keep, F.col(text).cast("string").alias("_text")).mapInArrow(batches, schema)


def span_list(spans: Column) -> Column:
    """'kind:start:end' of each span, comma-joined, in the order of the array."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): root is the smallest node that links lead to.

    Each round hangs a node's larger neighbours, then its smaller ones, on the
    smallest neighbour it has, until every component is a star around its
    smallest node. The number of rounds grows with the logarithm of a
    component's size; links stay distributed throughout.
    """
    smallest = F.min("b").alias("low")
    links = stored(links.where("a != b").selectExpr("greatest(a, b) a", "least(a, b) b").distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.selectExpr("b a", "a b"))
        lows = both.groupBy("a").agg(smallest).selectExpr("a", "least(a, low) low")
        larger = both.join(lows, "a").where("b > a").selectExpr("b a", "low b").distinct()
        lows = larger.groupBy("a").agg(smallest)
        smaller = larger.join(lows, "a").where("b != low").selectExpr("b a", "low b")
        links = stored(smaller.unionByName(lows.selectExpr("a", "low b")).distinct(), "links")
        now = links.selectExpr("count(*) n", "bit_xor(xxhash64(a, b)) h").first()
        if now == before:
            return links.selectExpr("a node", "b root").unionByName(links.selectExpr("b node", "b root").distinct())
        before = now
