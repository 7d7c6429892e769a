"""Mixing sources to target weights.

The words of each source are laid out in a shuffled order and cut into blocks
of equally many words. A schedule of slots says which block comes when: slot
``i`` takes the van der Corput point of ``i``, looks it up in the sources'
cumulative shares, and takes that source's next block. Every stretch of the
schedule therefore holds the sources in nearly their target proportions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smogflow.llm.common import WORD, stored
from smogflow.sources.tables import read_table

SLOTS_PER_ROW = 4096


def word_sizes(docs: DataFrame, shuffle_by: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """doc_id, source, size in words (null text: 0) and a shuffling hash of ``shuffle_by``, for every document."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select("doc_id", "source", size.alias("size"), F.xxhash64(*shuffle_by, F.lit("mix")).alias("shuffle"))


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """One row for each source with its size, target and place in the schedule.

    Sources in code point order (null last) take ``weights`` in turn and share
    ``share`` times all words. A target stops at ``most`` times its source's
    size and the excess goes to the others by weight: in order of size to
    weight, the sources fill up until the level that remains for the others is
    below their limits.
    """
    all_rows, order = Window.partitionBy(), Window.orderBy(F.col("source").asc_nulls_last())
    earlier = Window.orderBy("ratio", "source_no").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.sum(c).over(earlier), F.lit(0.0))
    level = (F.lit(share) * F.sum("source_size").over(all_rows) - before("limit")) \
        / (F.sum("weight").over(all_rows) - before("weight"))
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
            .withColumn("source_no", F.row_number().over(order))
            .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))),
                                               F.expr(f"int((source_no - 1) % {len(weights)} + 1)")))
            .withColumn("limit", F.lit(most) * F.col("source_size"))
            .withColumn("ratio", F.col("limit") / F.col("weight"))
            .withColumn("level", level)
            .withColumn("level", F.max("level").over(all_rows))
            .withColumn("target", F.least("limit", F.col("weight") * F.col("level")))
            .select("source_no", "source", "source_size", "docs", "target"))


def with_running_total(rows: DataFrame, part: str, order: list[str], value: str, name: str) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over the source's earlier rows, by ``part``, then ``order``.

    Rows are added up within each (source, part) and the parts' totals over
    the source, so that no task needs all rows of a source.
    """
    earlier = (Window.unboundedPreceding, -1)
    parts = (rows.groupBy("source_no", part).agg(F.sum(value).alias("total"))
             .select("source_no", part, F.coalesce(F.sum("total").over(
                 Window.partitionBy("source_no").orderBy(part).rowsBetween(*earlier)), F.lit(0)).alias("parts_before")))
    inside = F.coalesce(F.sum(value).over(
        Window.partitionBy("source_no", part).orderBy(*order).rowsBetween(*earlier)), F.lit(0))
    return (rows.withColumn("rows_before", inside).join(parts.hint("merge"), ["source_no", part])
            .withColumn(name, F.col("parts_before") + F.col("rows_before")).drop("rows_before", "parts_before", part))


def schedule(targets: DataFrame, block_words: int) -> DataFrame:
    """(slot, source_no, block, block_words): which block of which source comes at each slot.

    A source has as many slots as its target needs, passes over its blocks
    again when they run out, and takes a part of the last one.
    """
    places = (targets.where("source_size > 0")
              .selectExpr("source_no", "source_size", "round(target) goal",
                          f"ceil(source_size / {block_words}) blocks")
              .selectExpr("*", "floor(goal / source_size) passes")
              .selectExpr("*", "bigint(goal - passes * source_size) rest")
              .selectExpr("*", f"passes * blocks + ceil(rest / {block_words}) slots")
              .withColumn("first", F.sum("slots").over(Window.orderBy("source_no")) - F.col("slots"))
              .withColumn("digits", F.length(F.bin(F.sum("slots").over(Window.partitionBy()))))
              .where("slots > 0"))
    # The points of a source are the numbers from first to first + slots; reversing a number's
    # binary digits gives the slot at which the van der Corput sequence reaches it.
    # A stated number of partitions stays as it is, while Spark would merge the few small rows into one task.
    tasks = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = (places.selectExpr("*", f"explode(sequence(0, slots - 1, {SLOTS_PER_ROW})) piece")
              .repartition(tasks, "source_no", "piece"))
    slots = (pieces.selectExpr("*", f"explode(sequence(first + piece, first + least(piece + {SLOTS_PER_ROW}, slots) - 1)) point")
             .selectExpr("*", "cast(conv(rpad(reverse(bin(point)), digits, '0'), 2, 10) as long) slot", "1L one")
             .selectExpr("*", "shiftright(slot, digits div 2) part")
             .select("source_no", "source_size", "blocks", "passes", "rest", "slot", "part", "one"))
    words = f"""case when turn div blocks < passes then {block_words}
                     else least({block_words}, rest - (turn % blocks) * {block_words}) end"""
    return (with_running_total(slots, "part", ["slot"], "one", "turn")
            .selectExpr("slot", "source_no", "turn % blocks block", f"{words} block_words"))


def mix(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
        block_words: int = 256, shuffle_by: tuple[str, ...] = ("doc_id",)) -> tuple[DataFrame, DataFrame]:
    """The mix as pieces of documents in schedule order, and the sources' targets.

    Pieces: slot, source_no, doc_id, size, begin (the document's place in its
    source's shuffled words), from_word and to_word (of the document, end
    exclusive). Documents that the mix leaves out, or that hold no word, come
    once with a null slot. Null sources form a source of their own. Ties in
    the shuffled order fall to doc_id and size; rows equal in both are
    interchangeable. An empty table gives an empty mix.
    """
    sizes = stored(word_sizes(docs, shuffle_by), "mix-sizes")
    targets = stored(source_targets(sizes, weights, share, most), "mix-targets")
    numbered = (sizes.join(targets.selectExpr("source source_", "source_no", "docs"), F.expr("source <=> source_"))
                .withColumn("part", F.expr("shiftrightunsigned(shuffle, 64 - greatest(1, length(bin(docs)) div 2))")))
    placed = with_running_total(numbered, "part", ["shuffle", "doc_id", "size"], "size", "begin")
    blocks = placed.selectExpr(
        "source_no", "doc_id", "size", "begin",
        f"explode_outer(if(size > 0, sequence(begin div {block_words}, (begin + size - 1) div {block_words}), null)) block")
    # The schedule is made from one row for each source, so Spark would take it for small enough to broadcast.
    pieces = blocks.join(schedule(targets, block_words).hint("merge"), ["source_no", "block"], "left").selectExpr(
        "slot", "source_no", "doc_id", "size", "begin",
        f"if(slot is null, null, greatest(0, block * {block_words} - begin)) from_word",
        f"if(slot is null, null, least(size, block * {block_words} + block_words - begin)) to_word")
    return pieces, targets


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """How many words the mix takes of each document, repeats counted; one row for each document."""
    pieces, targets = mix(docs, **options)
    taken = F.coalesce(F.sum(F.greatest(F.lit(0), F.col("to_word") - F.col("from_word"))), F.lit(0)).cast("long")
    with_words = pieces.where("size > 0").groupBy("source_no", "begin", "doc_id", "size").agg(
        taken.alias("taken"), F.min("slot").alias("first_slot"))
    without = pieces.where("size = 0").selectExpr("source_no", "begin", "doc_id", "size", "0L taken", "slot first_slot")
    return (with_words.unionByName(without).join(targets, "source_no")
            .select("doc_id", "source", "size", "source_size", "target", "taken", "first_slot"))


def run_source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Mix all documents, half as many words again, with sources weighing 5, 2 and 1 in turn."""
    return mixed_documents(read_table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "first_slot")
