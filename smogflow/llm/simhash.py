"""Near-duplicate detection by SimHash fingerprints.

Two fingerprints that differ in at most ``max_bits`` bits are linked. Pairs
are found by the general pigeonhole rule: the 64 bits are grouped into parts,
each part has its own radius, and if the radii are dealt so that (radius + 1)
adds up to ``max_bits + 1``, a pair within the distance lies within the radius
of at least one part. Correlated bits share a part, and the radii are those
with the least estimated work on the fingerprints at hand.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogflow.llm.common import map_texts, smallest_reachable, stored
from smogflow.sources.tables import read_table

SEED = 42
SHINGLES_AT_ONCE = 1 << 16
PART_COUNTS = (2, 3, 4)
# Shuffling a probe costs about as much as comparing this many candidate pairs.
PROBE_COST = 10.0


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """Signed 64-bit SimHash of a text: a bit is set if it is set in over half the shingles' hashes."""
    words = text.encode().lower().split()
    if not words:
        return 0
    last = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, last, SHINGLES_AT_ONCE):
        end = min(last, start + SHINGLES_AT_ONCE)
        shingles = map(b" ".join, zip(*(words[start + i:end + i] for i in range(shingle_words)))) \
            if len(words) >= shingle_words else [b" ".join(words)]
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), "<u8", end - start)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > last, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint) of every document; null and wordless texts have fingerprint zero."""
    return map_texts(docs, ["doc_id"], "text",
                     lambda texts: [(fingerprint(t, shingle_words),) for t in texts], "fingerprint long")


def bit_agreement(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and how many have both bit i and bit j set, over all of them."""

    def counts(parts):
        import pyarrow as pa

        both, rows = np.zeros((64, 64)), 0
        for part in parts:
            values = part.column(0).to_numpy(zero_copy_only=False).astype("<i8")
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float64)
            both, rows = both + bits.T @ bits, rows + len(values)
        cells = np.append(both.ravel(), rows)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(64 * 64 + 1)), pa.array(cells)], names=["cell", "n"])

    sums = prints.select("fingerprint").mapInArrow(counts, "cell long, n double").groupBy("cell").sum("n").collect()
    cells = np.zeros(64 * 64 + 1)
    for cell, n in sums:
        cells[cell] = n
    return int(cells[-1]), cells[:-1].reshape(64, 64)


def group_bits(rows: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the 64 bits to ``parts`` groups of nearly equal size, correlated bits together."""
    p = np.diag(both) / max(rows, 1)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-12))
    related = np.abs(both / max(rows, 1) - np.outer(p, p)) / np.outer(spread, spread)
    np.fill_diagonal(related, 0)
    free, groups = set(range(64)), []
    for k in range(parts):
        left = sorted(free)
        group = [max(left, key=lambda b: related[b, left].sum())]
        free.discard(group[0])
        while len(group) < (64 * (k + 1)) // parts - (64 * k) // parts:
            group.append(max(sorted(free), key=lambda b: related[b, group].sum()))
            free.discard(group[-1])
        groups.append(sorted(group))
    return groups


def as_mask(bits) -> int:
    mask = sum(1 << b for b in bits)
    return mask - (1 << 64) if mask >> 63 else mask


def ball(bits: list[int], radius: int) -> list[int]:
    """Every change of at most ``radius`` of the given bits, as a mask to flip."""
    return [as_mask(c) for r in range(radius + 1) for c in combinations(bits, r)]


def equal_pairs(prints: DataFrame, masks: list[int]) -> dict[int, float]:
    """For each mask, the exact number of pairs that agree in all its bits."""
    keys = F.explode(F.array(*[F.lit(m).cast("long") for m in masks])).alias("mask")
    same = prints.select("fingerprint", keys).groupBy("mask", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("value")).count()
    return {m: float(n) for m, n in same.groupBy("mask").agg(F.sum(F.expr("count * (count - 1.0) / 2"))).collect()}


def deal_radii(costs: list[list[float]]) -> tuple[float, list[int]]:
    """Radii of the least total cost whose (radius + 1) adds up to ``len(costs[0]) - 1``.

    ``costs[part][r + 1]`` is the cost of radius r; radius -1 leaves a part out.
    """
    best = {0: (0.0, [])}
    units = len(costs[0]) - 1
    for part in costs:
        best = {total: min((best[total - u][0] + part[u], best[total - u][1] + [u - 1])
                           for u in range(total + 1) if total - u in best)
                for total in range(units + 1)}
    return best[units]


def plan_parts(prints: DataFrame, max_bits: int) -> list[tuple[list[int], int]]:
    """The cheapest grouping of bits with a radius for each group.

    Candidates at radius 0 are counted over all fingerprints. Larger radii
    scale that count by the bits' odds of differing.
    """
    rows, both = bit_agreement(prints)
    groupings = [group_bits(rows, both, n) for n in PART_COUNTS]
    equal = equal_pairs(prints, sorted({as_mask(g) for groups in groupings for g in groups}))
    p = np.diag(both) / max(rows, 1)
    odds = 2 * p * (1 - p) / (1 - 2 * p * (1 - p))
    plans = []
    for groups in groupings:
        costs = []
        for g in groups:
            within = np.array([1.0] + [0.0] * max_bits)  # weight of exactly r differing bits
            for b in g:
                within[1:] += odds[b] * within[:-1]
            pairs = equal.get(as_mask(g), 0.0) * np.cumsum(within)
            probes = np.cumsum([float(comb(len(g), r)) for r in range(max_bits + 1)])
            costs.append([0.0, *(pairs + PROBE_COST * rows * probes)])
        cost, radii = deal_radii(costs)
        plans.append((cost, [(g, r) for g, r in zip(groups, radii) if r >= 0]))
    return min(plans, key=lambda x: x[0])[1]


def near_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """(a, b), a < b: every pair of the distinct ``prints`` that differs in at most ``max_bits`` bits."""
    parts = plan_parts(prints, max_bits)
    kept = F.explode(F.array(*[F.struct(F.lit(i).alias("part"), F.lit(as_mask(g)).cast("long").alias("mask"))
                               for i, (g, _) in enumerate(parts)])).alias("p")
    probed = F.explode(F.array(*[
        F.struct(F.lit(i).alias("part"), F.lit(as_mask(g)).cast("long").alias("mask"),
                 F.array(*[F.lit(f).cast("long") for f in ball(g, r)]).alias("flips"))
        for i, (g, r) in enumerate(parts)])).alias("p")
    left = prints.select(F.col("fingerprint").alias("a"), kept).select(
        "a", "p.part", F.col("a").bitwiseAND(F.col("p.mask")).alias("value"))
    right = (prints.select(F.col("fingerprint").alias("b"), probed)
             .select("b", "p.part", "p.mask", F.explode("p.flips").alias("flip"))
             .select("b", "part", F.col("b").bitwiseAND(F.col("mask")).bitwiseXOR(F.col("flip")).alias("value")))
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return (left.join(right.hint("merge"), (left.part == right.part) & (left.value == right.value) & (F.col("a") < F.col("b")) & close)
            .select("a", "b").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    component_id is the smallest doc_id that links lead to, the document's own
    included. Copies share a fingerprint and are compared once. A null doc_id
    counts as larger than any other; repeated rows come back as often as they
    are given; an empty table gives no rows.
    """
    prints = stored(fingerprints(docs, shingle_words), "simhash")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")), "simhash-distinct")
    roots = smallest_reachable(near_pairs(distinct, max_bits))
    rooted = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "smallest", F.coalesce("root", "fingerprint").alias("root"))
    components = rooted.join(rooted.groupBy("root").agg(F.min("smallest").alias("component_id")), "root")
    return prints.join(components.select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint every document and name its group of near copies."""
    found = near_duplicates(read_table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
