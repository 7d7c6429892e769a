"""Language identification with mixtures.

A document is taken as a mixture of languages. Its character trigrams have a
likelihood under each known language; expectation-maximisation finds the
proportions that explain them best, and a language joins the mixture only if
the likelihood grows by more than a penalty. The largest proportion names the
document's language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogflow.llm.common import map_texts
from smogflow.sources.tables import read_table

BUCKETS = 1 << 16
UNKNOWN = "und"


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def trigrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigrams of the lower-case letters and their counts; everything between words is one gap."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")
    codes = np.where(letters()[codes], codes, 0)
    codes = np.concatenate([[0], codes, [0]]).astype(np.uint64)
    codes = codes[np.append(True, (codes[1:] != 0) | (codes[:-1] != 0))]
    if len(codes) < 3:
        return np.zeros(0, np.int64), np.zeros(0)
    mixed = ((codes[:-2] << np.uint64(42)) ^ (codes[1:-1] << np.uint64(21)) ^ codes[2:]) * np.uint64(0x9E3779B97F4A7C15)
    counts = np.bincount((mixed >> np.uint64(48)).astype(np.int64), minlength=BUCKETS) if len(mixed) > BUCKETS else None
    if counts is None:
        found, counts = np.unique((mixed >> np.uint64(48)).astype(np.int64), return_counts=True)
        return found, counts.astype(float)
    found = np.flatnonzero(counts)
    return found, counts[found].astype(float)


@dataclass(frozen=True)
class LanguageModel:
    """Trigram probabilities, one row for each language."""

    names: list[str]
    chances: np.ndarray

    def mixture(self, text: str, penalty: float = 10.0) -> dict[str, float]:
        """Proportions of the languages in a text; empty if it has no letter or no language is known."""
        found, counts = trigrams(text)
        if not len(found) or not self.names:
            return {}
        chances = self.chances[:, found]
        fits = np.log(chances) @ counts
        chosen = [int(fits.argmax())]
        shares, best, mixed = np.ones(1), fits.max(), chances[chosen[0]]
        while len(chosen) < len(self.names):
            # At the best proportions no other language has a slope above 1.
            slopes = (chances / mixed) @ counts / counts.sum()
            slopes[chosen] = 0
            if slopes.max() <= 1:
                break
            wider = chosen + [int(slopes.argmax())]
            new, fit, blend = proportions(chances[wider], counts)
            if fit - best <= penalty:
                break
            chosen, shares, best, mixed = wider, new, fit, blend
        return {self.names[i]: float(s) for i, s in zip(chosen, shares)}


def proportions(chances: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, float, np.ndarray]:
    """Expectation-maximisation: proportions, their log likelihood and the mixed probabilities."""
    shares, total, fit = np.full(len(chances), 1 / len(chances)), counts.sum(), -np.inf
    for _ in range(rounds):
        mixed = shares @ chances
        before, fit = fit, np.log(mixed) @ counts
        if fit - before < 0.01:
            break
        shares = shares * (chances @ (counts / mixed)) / total
    return shares, float(fit), mixed


def learn(labelled: DataFrame, documents: int = 2000, smoothing: float = 0.1) -> LanguageModel:
    """Trigram model from a sample of about ``documents`` whole texts for each value of ``lang``.

    The sample is fixed: texts with the smallest hashes. Rows without a lang
    or a text are left out.
    """
    labelled = labelled.where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((0, BUCKETS)))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, documents / n))])
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    sample = labelled.where(place < share[F.col("lang")])

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for lang, texts in part.groupby("lang")["text"]:
                total = np.zeros(BUCKETS, np.int64)
                for found, counts in map(trigrams, texts):
                    total[found] += counts.astype(np.int64)
                yield pd.DataFrame({"lang": lang, "gram": np.flatnonzero(total), "n": total[total > 0]})

    sums = (sample.select("lang", "text").mapInPandas(count, "lang string, gram long, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    names = sorted(sizes)
    counts = np.full((len(names), BUCKETS), smoothing)
    counts[sums["lang"].map(names.index).to_numpy(int), sums["gram"].to_numpy(int)] += sums["n"].to_numpy(float)
    return LanguageModel(names, counts / counts.sum(axis=1, keepdims=True))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred, score and the whole ``mixture`` of every document.

    score is the proportion of the largest language; ties fall to the one that
    fits the whole text best. Texts that are null or have no letter are 'und'
    with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: list[str]) -> list[tuple]:
        mixtures = [shared.value.mixture(t) for t in texts]
        return [(*max(m.items(), key=lambda x: x[1], default=(UNKNOWN, 0.0)), list(m.items())) for m in mixtures]

    return map_texts(docs, ["doc_id"], "text", predict, "lang_pred string, score double, mixture map<string,double>")


def is_held_out(doc_id: Column) -> Column:
    """A fifth of the documents, never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def identify_documents(docs: DataFrame) -> DataFrame:
    """``identify`` with a model learned from the documents that aren't held out."""
    return identify(docs, learn(docs.where(~is_held_out(F.col("doc_id")))))


def run_language_mix(spark: SparkSession, root: str) -> DataFrame:
    """Predict every document's language from its text."""
    return identify_documents(read_table(spark, root, "documents")).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", F.least("score", F.lit(1.0)).alias("score"))
