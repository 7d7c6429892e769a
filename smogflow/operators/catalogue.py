"""A stored catalogue of the component keys and value types in each run day's responses."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smogflow.session import new_work_dir
from smogflow.sinks.lake import path_exists, replace_days
from smogflow.sources.responses import successful_responses
from smogflow.sources.tables import api_responses

CATALOGUE_SCHEMA = "component string, type string, readings long, day string"


class Members(list):
    """The members of a JSON object as written, repeated names included."""


class Integer(str):
    """A number written without fraction and exponent."""


class Decimal(str):
    """Any other number."""


def type_of(value) -> str:
    """The type of a JSON value as its text shows it: 12 is an integer, 12.0 a decimal."""
    if value is None:
        return "null"
    kinds = {Integer: "integer", Decimal: "decimal", bool: "boolean", str: "text"}
    return kinds.get(type(value), "nested")


def member(value, name: str):
    """An object's member; the last one of that name counts, None if there is none."""
    return next((v for k, v in reversed(value) if k == name), None) if isinstance(value, Members) else None


def component_types(body: str) -> Counter:
    """In how many list elements of a response each component has each type."""
    try:
        whole = json.loads(body, object_pairs_hook=Members, parse_int=Integer, parse_float=Decimal, parse_constant=Decimal)
    except ValueError:
        return Counter()
    elements = member(whole, "list")
    if isinstance(elements, Members) or not isinstance(elements, list):
        return Counter()
    found = (member(e, "components") for e in elements)
    return Counter(pair for c in found if isinstance(c, Members) for pair in {(k, type_of(v)) for k, v in c})


def component_catalogue(responses: DataFrame) -> DataFrame:
    """(component, type, readings, day) over successful responses; each task sends on one row for each it met in a batch."""

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            total = Counter()
            for day, body in zip(frame["day"], frame["body"]):
                for (component, kind), n in component_types(body).items():
                    total[component, kind, day] += n
            yield pd.DataFrame([(c, t, n, d) for (c, t, d), n in total.items()], columns=["component", "type", "readings", "day"])

    return (successful_responses(responses).select("day", "body").mapInPandas(counted, CATALOGUE_SCHEMA)
            .groupBy("component", "type", "day").agg(F.sum("readings").alias("readings")).select("component", "type", "readings", "day"))


def store_catalogue(responses: DataFrame, root: str, days: list[str] | None = None) -> None:
    """Replace the catalogue's ``days`` (default: all that the responses have)."""
    replace_days(component_catalogue(responses if days is None else responses.where(F.col("day").isin(*days))), root, days)


def read_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """The stored rows, with ``is_new`` where no earlier run day has the same key and type."""
    rows = spark.read.schema(CATALOGUE_SCHEMA).parquet(root) if path_exists(spark, root) else spark.createDataFrame([], CATALOGUE_SCHEMA)
    first = F.min("day").over(Window.partitionBy("component", "type"))
    return rows.select("day", "component", "type", "readings", (F.col("day") == first).alias("is_new"))


def run_component_catalogue(spark: SparkSession, root: str) -> DataFrame:
    catalogue = new_work_dir(spark, "component_catalogue")
    store_catalogue(api_responses(spark, root), catalogue)
    return read_catalogue(spark, catalogue)
