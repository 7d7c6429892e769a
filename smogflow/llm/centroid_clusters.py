"""Clustering of integer vectors around centroids, with exact distances.

The squared distance of a vector v and a centroid c is v*v - 2 v*c + c*c, so
all that is kept for each vector is its dot product with every centroid. When
a centroid moves, only its changed components alter those products: each round
adds the vectors' share of the change and takes the nearest centroid anew.
Everything is a whole number, so no error builds up and reruns agree.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogflow.llm.common import discard, written
from smogflow.session import new_work_dir
from smogflow.sources.tables import read_table

# Components up to this size keep a squared distance of up to 64 of them within 64 bits.
LARGEST_COMPONENT = 1 << 27
EXACT_FLOAT = 1 << 53


def whole_vectors(table: DataFrame, size: int, scale: float) -> DataFrame:
    """vec_id and the embedding as integers floor(scale * x), of all rows with ``size`` finite components.

    Rows with a null, infinite or missing component are left out, and so are
    those whose scaled components exceed LARGEST_COMPONENT, for whose squared
    distances 64 bits are too few.
    """
    bounded = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) < LARGEST_COMPONENT))
    return table.where((F.size("embedding") == size) & bounded).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("vector"))


def first_centroids(vectors: DataFrame, count: int, seed: str) -> np.ndarray:
    """The ``count`` vectors whose '<seed>:<vec_id>' has the smallest SHA-256; equal ids go by their components."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    chosen = vectors.orderBy(digest.asc_nulls_last(), "vector").limit(count).select("vector").collect()
    return np.array([r.vector for r in chosen], np.int64)


def flat(column, width: int) -> np.ndarray:
    """An Arrow column of lists, all ``width`` long, as the rows of an array."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def assign(rows: DataFrame, centroids: np.ndarray, before: np.ndarray) -> DataFrame:
    """The rows with their nearest centroid, its squared distance and the dot products with every centroid.

    ``rows`` hold the products with the centroids ``before``, or none if those
    are all zero. Equally near centroids give way to the smallest number.
    """
    change, squares = centroids - before, (centroids ** 2).sum(axis=1)
    moved = [(j, np.flatnonzero(c)) for j, c in enumerate(change) if c.any()]
    reach = int(np.abs(change).sum(axis=1).max())
    k, width = centroids.shape

    def nearest(parts):
        import pyarrow as pa

        lists = lambda values: pa.ListArray.from_arrays(np.arange(0, values.size + 1, values.shape[1], dtype=np.int32), values.ravel())
        for part in parts:
            if not part.num_rows:
                continue
            vectors = flat(part.column("vector"), width)
            dots = flat(part.column("dots"), k).copy() if "dots" in part.schema.names else np.zeros((len(vectors), k), np.int64)
            # Floating-point products are faster, and exact as long as no sum can pass 53 bits.
            exact = np.float64 if reach * int(np.abs(vectors).max()) < EXACT_FLOAT else np.int64
            columns = np.ascontiguousarray(vectors.T, exact)
            for j, places in moved:
                share = columns if len(places) == width else columns[places]
                dots[:, j] += (change[j, places].astype(exact) @ share).astype(np.int64)
            own = (vectors.astype(np.int64) ** 2).sum(axis=1)
            distances = own[:, None] - 2 * dots + squares
            cluster = distances.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [part.column("vec_id"), part.column("vector"), lists(dots), pa.array(cluster.astype(np.int32)),
                 pa.array(distances[np.arange(len(cluster)), cluster])],
                names=["vec_id", "vector", "dots", "cluster", "distance"])

    id_type = rows.schema["vec_id"].dataType.simpleString()
    return rows.mapInArrow(nearest, f"vec_id {id_type}, vector array<int>, dots array<long>, cluster int, distance long")


def moved_centroids(assigned: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the mean of its vectors, rounded down; one without vectors stays."""
    k, width = centroids.shape

    def sums(parts):
        import pyarrow as pa

        total = np.zeros((k, width + 1), np.int64)
        for part in parts:
            if part.num_rows:
                cluster = part.column("cluster").to_numpy()
                order = np.argsort(cluster, kind="stable")
                present, starts = np.unique(cluster[order], return_index=True)
                vectors = flat(part.column("vector"), width)[order].astype(np.int64)
                total[present, :width] += np.add.reduceat(vectors, starts, axis=0)
                total[present, width] += np.diff(np.append(starts, len(cluster)))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["cell", "n"])

    # One number for each centroid and component, whatever the number of vectors.
    cells = np.zeros(k * (width + 1), np.int64)
    for cell, n in assigned.select("vector", "cluster").mapInArrow(sums, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect():
        cells[cell] = n
    total = cells.reshape(k, width + 1)
    counts = total[:, width:]
    return np.where(counts > 0, total[:, :width] // np.maximum(counts, 1), centroids)


def cluster_vectors(vectors: DataFrame, centroids: np.ndarray, rounds: int) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, cluster, distance) of every vector after ``rounds`` moves of the centroids, and the centroids.

    The products are written after each round, and those of the round before
    deleted, so a lost executor costs one round's work on its share at most.
    """
    spark, rows, last = vectors.sparkSession, vectors, None
    before = np.zeros_like(centroids)
    for turn in range(rounds + 1):
        path = new_work_dir(spark, "distances")
        rows = written(assign(rows, centroids, before), path, compression="zstd")
        if last:
            discard(spark, last)
        last = path
        if turn < rounds:
            before, centroids = centroids, moved_centroids(rows, centroids)
    return rows.select("vec_id", "cluster", "distance"), centroids


def cluster_report(vectors: DataFrame, count: int = 40, rounds: int = 5, seed: str = "2") -> DataFrame:
    """Every vector's cluster and squared distance, with the sums of its cluster and of all, and its centroid's digest.

    With fewer vectors than ``count`` there are as many clusters as vectors; an
    empty table gives no rows. Repeated rows are clustered each for itself. A
    null vec_id is no start for a centroid unless too few others are there. A
    sum beyond 64 bits is null.
    """
    spark = vectors.sparkSession
    found = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    start = first_centroids(vectors, count, seed)
    if not len(start):
        return spark.createDataFrame([], found)
    assigned, centroids = cluster_vectors(vectors, start, rounds)
    sums = dict(assigned.groupBy("cluster").agg(F.try_sum("distance")).collect())
    total = sum(sums.values()) if None not in sums.values() else None
    about = spark.createDataFrame(
        [(j, sums.get(j), total if total is None or total < 1 << 63 else None,
          hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for j, c in enumerate(centroids.tolist())],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row for each centroid, so its size is known.
    return assigned.join(F.broadcast(about), "cluster").select(*[c.split()[0] for c in found.split(", ")])


def run_centroid_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster all 64-dimensional embeddings around 40 centroids in five rounds."""
    return cluster_report(whole_vectors(read_table(spark, root, "embeddings"), 64, 256.0))
