"""Benchmark decontamination: find documents that contain benchmark items.

An item is short and may hide in a document of any length, so similarity of
the whole texts says nothing. Instead each item keeps a MinHash sketch (its
smallest shingle hashes), and a document is a candidate if enough of the
sketch is among its own shingles. Items are partitioned by size; the sketch of
a partition is long enough that a document which contains the required share
of an item can't miss it. Candidates are then checked on the shingles' text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogflow.llm.common import stored
from smogflow.llm.personal_data import let
from smogflow.sources.tables import read_table


# Scripts that put no spaces between words.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsBopomofo}\p{IsYi}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"


def words_of(text: Column) -> Column:
    """The lower-case words of a text; in scripts without spaces each character counts as one."""
    spaced = F.when(text.rlike(UNSPACED), F.regexp_replace(text, UNSPACED, " $0 ")).otherwise(text)
    return F.array_remove(F.split(F.lower(spaced), r"[^\p{L}\p{N}]+"), "")


def shingles(text: Column, words: int, join: str) -> Column:
    """``join`` (an SQL function's name) of every run of ``words`` words; none for shorter texts."""
    run = lambda ws, i: F.call_function(join, *[F.get(ws, i + k) for k in range(words)])
    return let(words_of(text), lambda ws: F.when(F.size(ws) >= words, F.transform(
        F.sequence(F.lit(0), F.size(ws) - words), lambda i: run(ws, i))))


def sketches(items: DataFrame, words: int, share: float) -> DataFrame:
    """(hash, item_id, needed): the sketch of every item and how much of it a document must hold.

    A document with ``share`` of an item's n shingles lacks at most
    (1 - share) * n of them. A sketch holds over twice as many as the largest
    item of its size partition may lack, so at least half of it must show.
    """
    hashes = F.array_sort(F.array_distinct(shingles(F.col("text"), words, "xxhash64")))
    return (items.select("item_id", hashes.alias("hashes")).where("hashes is not null")
            .selectExpr("*", "size(hashes) n", "pow(2, length(bin(size(hashes)))) - 1 largest")
            .selectExpr("item_id", f"slice(hashes, 1, int(2 * floor({1 - share:.6f} * largest) + 2)) sketch",
                        f"int(floor({1 - share:.6f} * n)) lacking")
            .selectExpr("item_id", "size(sketch) - lacking needed", "explode(sketch) hash"))


def find_contamination(docs: DataFrame, items: DataFrame, words: int = 5, share: float = 0.8) -> DataFrame:
    """(doc_id, item_id, containment) wherever a document holds at least ``share`` of an item's shingles.

    Items of fewer than ``words`` words, or characters in scripts without
    spaces (null ones included), are too short to prove a leak and match
    nothing here; ``find_phrases`` looks for them. Repeated items or documents are reported
    once under their id; documents without an id are reported under null.
    """
    sketch = stored(sketches(items, words, share), "sketches")
    hashed = docs.select("doc_id", F.explode(shingles(F.col("text"), words, "xxhash64")).alias("hash"))
    candidates = stored(hashed.join(sketch, "hash").groupBy("doc_id", "item_id", "needed")
                        .agg(F.count_distinct("hash").alias("shown")).where("shown >= needed")
                        .selectExpr("doc_id candidate", "item_id").distinct(), "candidates")
    text_of = lambda t: F.array_distinct(let(shingles(t, words, "array"), lambda runs: F.transform(runs, lambda r: F.array_join(r, " "))))
    exact = stored(items.select("item_id", text_of(F.col("text")).alias("item")).where("item is not null"), "items")
    held = F.size(F.array_intersect("item", text_of(F.col("text")))) / F.size("item")
    return (docs.select("doc_id", "text").join(candidates, F.expr("doc_id <=> candidate")).join(exact, "item_id")
            .select("doc_id", "item_id", held.alias("containment")).where(F.col("containment") >= share)
            .groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment")))


def find_phrases(docs: DataFrame, items: DataFrame, words: int = 5) -> DataFrame:
    """(doc_id, item_id) wherever a document holds the whole of an item that has fewer than ``words`` words.

    Such an item may be a common phrase, so a match is a hint and no proof of a
    leak. Items without a word match nothing. Repeated items or documents are
    reported once under their id.
    """
    phrases = stored(items.select("item_id", words_of(F.col("text")).alias("ws"))
                     .where((F.size("ws") > 0) & (F.size("ws") < words))
                     .select("item_id", F.size("ws").alias("n"), F.array_join("ws", " ").alias("phrase")).distinct(), "phrases")
    lengths = [n for (n,) in phrases.select("n").distinct().orderBy("n").collect()]
    if not lengths:
        return docs.select("doc_id").join(phrases.select("item_id"), F.lit(False))
    runs = [F.transform(F.coalesce(shingles(F.col("text"), n, "array"), F.array()), lambda r: F.array_join(r, " ")) for n in lengths]
    held = docs.select("doc_id", F.explode(F.array_distinct(F.concat(*runs))).alias("phrase"))
    return held.join(phrases, "phrase").select("doc_id", "item_id").distinct()


def run_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Find every document that holds at least 80% of a benchmark item's five-word shingles, or a shorter item as a whole.

    ``whole_phrase`` marks the latter.
    """
    docs, items = read_table(spark, root, "documents"), read_table(spark, root, "benchmark")
    return find_contamination(docs, items).withColumn("whole_phrase", F.lit(False)).unionByName(
        find_phrases(docs, items).select("*", F.lit(1.0).alias("containment"), F.lit(True).alias("whole_phrase")))
