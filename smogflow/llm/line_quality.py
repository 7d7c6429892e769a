"""Quality rules: plain text measures, and lines that a source repeats across its documents."""

from __future__ import annotations

import re

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogflow.llm.common import map_texts, stored
from smogflow.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
DIGITS = re.compile(r"\d+")
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window which the text holds more than once, first ones included."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    pairs = np.unique(ids[:-1] * len(numbers) + ids[1:], return_inverse=True)[1]
    _, windows, times = np.unique(pairs[:-1] * len(numbers) + ids[2:], return_inverse=True, return_counts=True)
    again = times[windows] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift:len(words) - 2 + shift] |= again
    return int(covered.sum())


def measures(text: str) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and repeated words of a whole text."""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def normalised_lines(text: str) -> list[dict]:
    """Hash and number of words of each line with a word; case, spacing and the digits of numbers don't count."""
    split = (DIGITS.sub("0", line.lower()).encode().split() for line in text.split("\n"))
    return [{"line": xxhash.xxh64_intdigest(b" ".join(words)) - (1 << 63), "words": len(words)} for words in split if words]


def judge(docs: DataFrame, most_documents: int = 20, least_words: int = 50, least_left: float = 0.5) -> DataFrame:
    """The measures of every document and whether it is kept.

    A line is boilerplate if more than ``most_documents`` documents of its
    source hold it, however large the source is; exact copies of a text count
    as one document, and a null source is a source of its own. A
    document fails on its own measures (too few words, or over half of them
    repeated); else it is rejected if its other lines hold under
    ``least_words`` words or under ``least_left`` of its words. Null and empty
    texts have no words and fail. Repeated rows come back as given.
    """
    measured = stored(map_texts(
        docs, ["doc_id", "source"], "text",
        lambda texts: [(*measures(t), xxhash.xxh64_intdigest(t.encode()) - (1 << 63), normalised_lines(t)) for t in texts],
        MEASURES + ", content long, lines array<struct<line:long,words:long>>"), "measured")
    shared = stored(measured.selectExpr("source", "content", "explode(lines.line) line").distinct()
                    .groupBy("source", "line").count().where(F.col("count") > most_documents)
                    .selectExpr("source of", "line shared"), "shared-lines")
    # A document's rows are its lines; each copy of a repeated row brings one first line.
    lines = measured.selectExpr("*", "posexplode_outer(lines) as (at, one)").drop("lines")
    marked = lines.join(shared, F.expr("source <=> of and one.line = shared"), "left")
    names = [c.split()[0] for c in MEASURES.split(", ")]
    judged = marked.groupBy("doc_id", "source", "content", *names).agg(
        F.count_if(F.expr("coalesce(at, 0) = 0")).alias("copies"),
        F.coalesce(F.sum(F.when(F.col("shared").isNotNull(), F.col("one.words"))), F.lit(0)).alias("removed"))
    return (judged.withColumn("left", F.expr("n_words - removed div copies"))
            .withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words"))
            .withColumn("kept", ~F.col("base_failed") & (F.col("left") >= least_words)
                        & (F.col("left") >= least_left * F.col("n_words")))
            .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
            .select("doc_id", *names, "base_failed", "kept", "left"))


def run_line_quality(spark: SparkSession, root: str) -> DataFrame:
    """Judge every document by its own measures and by the lines it shares within its source."""
    return judge(read_table(spark, root, "documents"))
