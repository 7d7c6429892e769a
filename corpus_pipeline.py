"""From raw documents to a training mix, in five stages.

Each stage takes (spark, docs, tables folder) and returns a DataFrame that is
written before the next stage reads it, so a lost executor or a restart costs
one stage at most. All stages but the last return the columns of documents.

A doc_id may be null or stand for several documents, so a stage names a
document by its place: the file that holds it and its row there. Operators see
only that place and the columns they need; what they decide is joined back to
the documents in the end. Columns that documents have besides their own pass
through, whatever their names. An empty table gives empty tables, and texts are
taken whole, null ones as empty.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogflow.llm.common import discard, stored, work_tables_discarded, written
from smogflow.llm.contamination import find_contamination
from smogflow.llm.language_mix import identify, is_held_out, learn
from smogflow.llm.mixing import mixed_documents
from smogflow.llm.personal_data import redact_personal_data
from smogflow.llm.simhash import near_duplicates
from smogflow.session import new_work_dir
from smogflow.sources.tables import read_table

LEAST_LANGUAGE_SHARE = 0.5


def placed(docs: DataFrame) -> DataFrame:
    """``place`` and ``doc`` of every document: its file and row, and all its columns.

    Documents that don't come from Parquet files are written to some first.
    """
    try:
        found = docs.metadataColumn("_metadata")
        return docs.select(F.struct(F.xxhash64(found["file_path"]).alias("file"), found["row_index"].alias("row")).alias("place"),
                           F.struct(*docs.columns).alias("doc"))
    except AnalysisException:
        return placed(stored(docs, "documents"))


def without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents of ``rows`` whose place isn't among the distinct places of ``dropped``."""
    out = stored(dropped.select("place.*"), "dropped")
    return rows.join(out, (F.col("place.file") == out.file) & (F.col("place.row") == out.row), "left_anti").select("doc.*")


def keep_identified(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without letters and those of which no language makes up half."""
    model = learn(docs.where(~is_held_out(F.col("doc_id"))))
    rows = docs.select(F.struct(*docs.columns).alias("doc_id"), "text")  # the whole row stands for its id
    return identify(rows, model).where(F.col("score") >= LEAST_LANGUAGE_SHARE).select("doc_id.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each group of near copies, keep one document with the smallest doc_id; null counts as the largest."""
    rows = placed(docs)
    ordered = rows.select(F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), "doc.doc_id", "place").alias("doc_id"), "doc.text")
    return without(rows, near_duplicates(ordered).where("doc_id != component_id").select("doc_id.place"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    rows = placed(docs)
    found = find_contamination(rows.selectExpr("place doc_id", "doc.text"), read_table(spark, root, "benchmark"))
    return without(rows, found.selectExpr("doc_id place").distinct())


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by placeholders and count the characters again."""
    return redact_personal_data(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that the mix takes, with how many of their words it takes and when they first come.

    These columns replace any that the documents have under the same names.
    """
    rows = placed(docs)
    taken = (mixed_documents(rows.selectExpr("place doc_id", "doc.doc_id given_id", "doc.source", "doc.text"), shuffle_by=("given_id", "text"))
             .where("taken > 0").selectExpr("doc_id taken_place", "size n_words", "taken", "first_slot"))
    new = ["n_words", "taken", "first_slot"]
    return rows.join(taken, F.col("place") == F.col("taken_place")).select(
        *[F.col("doc")[c].alias(c) for c in docs.columns if c.lower() not in new], *new)


STAGES = [
    ("language identification", keep_identified),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("personal data masking", mask_personal_data),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply every stage to the whole documents table; only the last stage's tables stay on disk."""
    docs, last = read_table(spark, root, "documents"), None
    for name, stage in STAGES:
        path = new_work_dir(spark, name.replace(" ", "-"))
        with work_tables_discarded(spark):
            docs = written(stage(spark, docs, root), path)
        if last:
            discard(spark, last)
        last = path
    return docs
