"""How the filters of a corpus interact: what each removes, in every order of applying them.

Five filters have 32 subsets, so a document becomes a 32-bit word whose bit
``s`` tells whether it survives the filters in subset ``s``. Counting the ones
at every position over a part of the corpus gives that part's survivors of
every subset, from which the effect of each filter in each order follows. The
counts are made by carry-save addition: three words become a sum and a carry
word at a time, so 32 counters advance with each operation on a word.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogflow.llm.common import map_texts, stored
from smogflow.sources.tables import read_table

FILTERS = "ABCDE"  # short, repetitive, in capitals, with symbols, copied
SUBSETS = 1 << len(FILTERS)
ALL = SUBSETS - 1
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
SYMBOLS = re.compile(rb"[#$%&*|]")
# The word of each set of failed filters: bit s is 1 if none of them is in subset s.
SURVIVALS = np.array([sum(1 << s for s in range(SUBSETS) if not s & failed) for failed in range(SUBSETS)], np.uint32)
LABELS = ("docs", "good", "toxic")


def failures(text: str) -> int:
    """The filters among the first four that a text fails, as bits.

    A: under 200 words; B: fewer than half of them distinct; C: over 2% capital
    letters; D: a symbol among #$%&*|.
    """
    data = text.encode()
    words = data.split()
    capitals = len(data) - len(data.translate(None, CAPITALS))
    return ((len(words) < 200) | (100 * len(set(words)) < 50 * len(words)) << 1
            | (100 * capitals > 2 * len(text)) << 2 | (SYMBOLS.search(data) is not None) << 3)


def position_counts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit ``words`` have each bit set, by carry-save addition."""
    total, level = np.zeros(32, np.int64), [words.astype(np.uint32)]
    for weight in range(64):
        if not level:
            break
        column, carries = np.concatenate(level), []
        while len(column) > 2:
            a, b, c = column[:len(column) // 3 * 3].reshape(3, -1)
            half = a ^ b
            carries.append((a & b) | (half & c))
            column = np.concatenate([half ^ c, column[len(column) // 3 * 3:]])
        for word in column:
            total += ((word >> np.arange(32, dtype=np.uint32)) & 1).astype(np.int64) << weight
        level = carries
    return total


def survivors(rows: DataFrame) -> DataFrame:
    """(part, label, subset, n): the documents of each part and label that survive each subset of the filters.

    ``rows`` hold part, failed, good and toxic. Each batch of rows gives one
    count for each part in it, and Spark adds them up, so neither a large part
    nor many small ones gather in one task.
    """

    def counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            words = SURVIVALS[frame["failed"].to_numpy()]
            found = []
            for part, at in frame.groupby("part").indices.items():
                labels = (slice(None), frame["good"].to_numpy()[at], frame["toxic"].to_numpy()[at])
                found += [(part, label, position_counts(words[at][chosen])) for label, chosen in zip(LABELS, labels)]
            yield pd.DataFrame({"part": np.repeat([f[0] for f in found], SUBSETS), "label": np.repeat([f[1] for f in found], SUBSETS),
                                "subset": np.tile(np.arange(SUBSETS), len(found)), "n": np.concatenate([f[2] for f in found])}
                               ) if found else pd.DataFrame({"part": [], "label": [], "subset": [], "n": []})

    return (rows.mapInPandas(counts, "part string, label string, subset int, n long")
            .groupBy("part", "label", "subset").agg(F.sum("n").alias("n")))


def effects(counts: dict[str, np.ndarray]) -> list[tuple]:
    """One row for each order of the filters and step in it, from a part's survivors of every subset."""
    docs, good, toxic = (counts[label] for label in LABELS)
    rows, total = [], dict.fromkeys(FILTERS, 0)
    for order in permutations(FILTERS):
        before = 0
        for step, name in enumerate(order, 1):
            bit = 1 << FILTERS.index(name)
            after = before | bit
            removed = docs[before] - docs[after]
            total[name] += removed
            rows.append(("".join(order), step, docs[after], removed, docs[0] - docs[bit] - removed, docs[ALL ^ bit] - docs[ALL],
                         good[before] - good[after], toxic[before] - toxic[after], name))
            before = after
    return [(*row[:-1], total[row[-1]]) for row in rows]


def filter_audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The effect of each filter at each step of every order, for each source.

    The fifth filter fails a document whose text some smaller doc_id has,
    removed or not; a null doc_id is neither smaller nor larger than another.
    Null texts count as empty, and null sources belong to the part ''. A
    document is good or toxic if any of its label rows says so. Repeated rows
    each count; an empty table gives no rows.
    """
    judged = stored(map_texts(docs, ["doc_id", "source"], "text",
                              lambda texts: [(failures(t), hashlib.sha256(t.encode()).digest()) for t in texts],
                              "failed int, digest binary"), "judged")
    # Copies are looked up by digest and doc_id together, so those of one text spread over all tasks.
    first = stored(judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).where("doc_id is not null")
                   .withColumn("is_first", F.lit(True)), "first-copies")
    known = stored(labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.coalesce(F.bool_or(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.bool_or(F.col("toxic") == 1), F.lit(False)).alias("toxic")), "labelled")
    rows = judged.join(first, ["digest", "doc_id"], "left").join(known, "doc_id", "left").selectExpr(
        "coalesce(source, '') part", "failed | if(is_first is null and doc_id is not null, 16, 0) failed",
        "coalesce(good, false) good", "coalesce(toxic, false) toxic")

    def audit(key: tuple, counts: pd.DataFrame) -> pd.DataFrame:
        by_label = {label: np.zeros(SUBSETS, np.int64) for label in LABELS}
        for label, subset, n in counts[["label", "subset", "n"]].itertuples(index=False):
            by_label[label][subset] = n
        found = pd.DataFrame(effects(by_label), columns=names[1:])
        found.insert(0, "part", key[0])
        return found

    schema = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
              "good_lost long, toxic_lost long, shapley long")
    names = [field.split()[0] for field in schema.split(", ")]
    return survivors(rows).groupBy("part").applyInPandas(audit, schema)  # each part has 96 rows


def run_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """Audit five filters over all documents, by source."""
    return filter_audit(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
