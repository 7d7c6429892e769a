"""Token counts with a cache of digests.

A count belongs to a text and a tokenizer, so it is stored under the digests
of both. A run joins its texts to the stored counts, encodes each distinct
text that has none, and appends the new counts for the next run.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogflow.llm.common import map_texts, stored
from smogflow.session import new_work_dir
from smogflow.sources.tables import read_table

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens long"
WORDS_REMEMBERED = 1_000_000


@lru_cache(maxsize=4)
def encoder(path: str) -> Callable[[list[str]], list[int]]:
    """Counts the tokens of texts by a .json (tokenizers) or .model (sentencepiece) file; once per process."""
    if path.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_file=path)
        return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(e.ids) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


@lru_cache(maxsize=4)
def word_counts(path: str) -> dict[bytes, int]:
    return {}


def count_tokens(texts: list[str], path: str, by_word: bool) -> list[int]:
    """Tokens of each text. ``by_word`` adds up the counts of its words, each encoded once per process.

    That is exact for tokenizers that drop white space before they encode.
    """
    if not by_word:
        return encoder(path)(texts)
    known, counts = word_counts(path), []
    for text in texts:
        words = text.encode().split()
        new = list({w for w in words if w not in known})
        if len(known) + len(new) > WORDS_REMEMBERED:
            known.clear()
            new = list(set(words))
        known.update(zip(new, encoder(path)([w.decode() for w in new])))
        counts.append(sum(map(known.__getitem__, words)))
    return counts


def tokenizer_version(path: str) -> str:
    with open(path, "rb") as file:
        return hashlib.sha256(file.read()).hexdigest()


def content_digest(text: Column) -> Column:
    """SHA-256 of the text's UTF-8 bytes; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))


def with_token_counts(docs: DataFrame, tokenizer: str, cache: str, by_word: bool = False) -> DataFrame:
    """doc_id, n_bytes and n_tokens of every document; new counts are appended to the folder ``cache``.

    ``tokenizer`` is a file that every executor has under the same path. Null
    and empty texts have no tokens; repeated rows come back as given. Each run
    writes to a folder of its own in the cache, so runs may overlap.
    """
    spark, version, run = docs.sparkSession, tokenizer_version(tokenizer), f"{cache}/run={uuid.uuid4().hex}"
    spark.createDataFrame([], CACHE_SCHEMA).write.parquet(run)
    digests = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          content_digest(F.col("text")).alias("digest"))
    counts = lambda: spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
    texts = docs.select(content_digest(F.col("text")).alias("digest"), F.coalesce("text", F.lit("")).alias("text"))
    misses = texts.join(counts(), "digest", "left_anti").dropDuplicates(["digest"])
    encoded = map_texts(misses, ["digest"], "text", lambda ts: [(n,) for n in count_tokens(ts, tokenizer, by_word)], "n_tokens long")
    encoded.select(F.lit(version).alias("tokenizer"), "digest", "n_tokens").write.mode("append").parquet(run)
    # Runs that met the same new text at the same time each stored its count. The single counts are
    # written, because a join of two plain tables can split the rows of a text with very many copies.
    single = stored(counts().groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")), "single-counts")
    return digests.join(single, "digest").select(
        "doc_id", "n_bytes", "n_tokens")


def run_token_counts(spark: SparkSession, root: str, most_tokens: int = 2048, cache: str | None = None) -> DataFrame:
    """Count every document's tokens and mark those over the limit of a training sequence.

    Pass the same folder ``cache`` each time to encode only texts that no earlier run has met; without one every text is encoded.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counted = with_token_counts(read_table(spark, root, "documents"), tokenizer, cache or new_work_dir(spark, "token-counts"), by_word=True)
    return counted.withColumn("over_limit", F.col("n_tokens") > most_tokens)
