"""Keeping a search index equal to each location's latest response, by sending differences only.

A ledger remembers a digest of every document in the index. New responses are
compared with it: documents that are new or changed are sent, those of
vanished hours deleted, and all others left alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smogflow.functions.ids import natural_key_id
from smogflow.functions.time import epoch_utc_string
from smogflow.operators.documents import HOURLY_INDEX
from smogflow.session import new_work_dir
from smogflow.sinks.lake import path_exists
from smogflow.sinks.search import bulk_index
from smogflow.sources.responses import COMPONENTS, readings, successful_responses

FIELDS = ["lon", "lat", *COMPONENTS]
# A row for each document that a run indexed (digest) or deleted (none), and one without dt for each location it finished.
LEDGER_SCHEMA = "location_id long, dt long, digest string, fetched_at timestamp_ntz, response_id long"
ORDER = ["fetched_at", "response_id"]


def digest_of(fields: list[str]) -> Column:
    """Equal for documents with equal fields; 0 and -0 are equal, null differs from every number."""
    return F.sha2(F.to_json(F.array(*[F.coalesce((F.col(f) + 0.0).cast("string"), F.lit("null")) for f in fields])).cast("binary"), 256)


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """The latest row of each document and location."""
    rows = spark.read.schema(LEDGER_SCHEMA).parquet(ledger) if path_exists(spark, ledger) else spark.createDataFrame([], LEDGER_SCHEMA)
    return rows.groupBy("location_id", "dt").agg(F.max(F.struct(*ORDER, "digest")).alias("v")).select("location_id", "dt", "v.*")


def stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def sync_index(responses: DataFrame, ledger: str, make_transport) -> tuple[DataFrame, DataFrame]:
    """Bring the index up to each location's latest response; returns what each response changed, and the sendings' outcomes.

    Responses count in order of their fetching, from the last one that the
    ledger knows for their location. Each is compared with the one before it
    (added, changed, deleted and unchanged hours); what is sent is only the
    difference that remains in the end. A location with a rejected document
    isn't finished: the next run compares and sends anew.
    """
    spark, work = responses.sparkSession, new_work_dir(responses.sparkSession, "index_sync")
    known = stored(read_ledger(spark, ledger), f"{work}/known")
    finished = known.where("dt is null").select("location_id", F.struct(*ORDER).alias("done"))
    listed = successful_responses(responses).where("doc.list is not null").select("location_id", *ORDER)
    fresh = listed.join(finished, "location_id", "left").where(F.col("done").isNull() | (F.struct(*ORDER) > F.col("done")))
    turn = F.row_number().over(Window.partitionBy("location_id").orderBy(*ORDER))
    turns = stored(fresh.select("location_id", *ORDER, turn.alias("turn")), f"{work}/turns")
    last = turns.groupBy("location_id").agg(F.max(F.struct("turn", *ORDER)).alias("last"))
    hours = (readings(responses, keep=("response_id", "location_id")).where("dt is not null").groupBy("response_id", "location_id", "dt")
             .agg(F.max(F.struct("pos", *FIELDS)).alias("v")).select("response_id", "location_id", "dt", *[f"v.{f}" for f in FIELDS]))
    documents = stored(hours.withColumn("digest", digest_of(FIELDS)).join(turns.drop("fetched_at"), ["location_id", "response_id"]), f"{work}/documents")

    before = (documents.selectExpr("location_id", "turn + 1 turn", "dt", "digest old")
              .unionByName(known.where("dt is not null and digest is not null").selectExpr("location_id", "1 turn", "dt", "digest old")))
    compared = documents.select("location_id", "turn", "dt", "digest").join(before, ["location_id", "turn", "dt"], "full")
    count = lambda condition, name: F.count_if(F.expr(condition)).alias(name)
    counts = compared.groupBy("location_id", "turn").agg(
        count("old is null", "added"), count("old != digest", "changed"), count("digest is null", "deleted"), count("old = digest", "unchanged"))
    changes = (turns.join(counts, ["location_id", "turn"], "left").na.fill(0, ["added", "changed", "deleted", "unchanged"])
               .select("response_id", "location_id", "added", "changed", "deleted", "unchanged"))

    wanted = documents.join(last, "location_id").where("turn = last.turn").select("location_id", "dt", *FIELDS, "digest")
    held = known.where("dt is not null and digest is not null").join(last, "location_id", "left_semi").selectExpr("location_id", "dt", "digest old")
    due = wanted.join(held, ["location_id", "dt"], "full").where("not digest <=> old").join(last, "location_id")
    sent = bulk_index(due.select(
        F.lit(HOURLY_INDEX).alias("_index"), natural_key_id("location_id", "dt").alias("_id"), F.col("digest").isNull().alias("_deleted"),
        "location_id", "dt", epoch_utc_string("dt").alias("date"), *FIELDS, "digest", *[f"last.{c}" for c in ORDER]), make_transport)
    outcomes = stored(sent, f"{work}/outcomes")
    rejected = outcomes.where("status != 'indexed'").select("location_id").distinct()
    done = last.join(rejected, "location_id", "left_anti").selectExpr("location_id", "cast(null as long) dt", "cast(null as string) digest", "last.fetched_at", "last.response_id")
    (outcomes.where("status = 'indexed'").select("location_id", "dt", "digest", *ORDER).unionByName(done)
     .write.mode("append").parquet(ledger))
    return stored(changes, f"{work}/changes"), outcomes
