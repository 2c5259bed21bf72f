"""Clustering of embeddings around centroids, in whole numbers and with an exact search.

The nearest centroid is found by equal-average equal-variance search.  The
centroids are ordered by the mean of their components, and each vector scans
them outward from its own mean.  The distance to a centroid is at least what
the two means differ by, and at least what means and deviations differ by
together.  Centroids that these bounds rule out are never measured, and the
others are measured in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.vectors import is_finite, matrix, scaled_integers, summed
from starload.session import shared_root

LARGEST = 1 << 25    # components are held within this, so that distances fit in 64 bits


def _mean_and_deviation(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The mean of each vector's components and the length of what is left without it."""
    mean = vectors.mean(axis=1)
    return mean, np.sqrt(np.square(vectors - mean[:, None]).sum(axis=1))


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number, squared distance) of each vector's nearest centroid; of equally near ones the first."""
    dims = vectors.shape[1]
    mean, deviation = _mean_and_deviation(vectors)
    centre, spread = _mean_and_deviation(centroids)
    outward = np.argsort(np.abs(mean[:, None] - centre), axis=1)
    best = np.full(len(vectors), np.iinfo(np.int64).max)
    chosen = np.full(len(vectors), len(centroids))
    scanning = np.arange(len(vectors))
    for step in range(len(centroids)):
        candidate = outward[scanning, step]
        by_mean = dims * np.square(mean[scanning] - centre[candidate])
        # The bounds are rounded, so they must be exceeded by more than rounding can do.
        limit = best[scanning] * (1 + 1e-9) + 1e-3
        open_ = by_mean <= limit     # further out the means differ even more
        scanning, candidate, by_mean, limit = scanning[open_], candidate[open_], by_mean[open_], limit[open_]
        if not len(scanning):
            break
        measured = by_mean + np.square(deviation[scanning] - spread[candidate]) <= limit
        at, number = scanning[measured], candidate[measured]
        distance = np.square(vectors[at] - centroids[number]).sum(axis=1)
        closer = (distance < best[at]) | ((distance == best[at]) & (number < chosen[at]))
        best[at[closer]], chosen[at[closer]] = distance[closer], number[closer]
    return chosen, best


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the floored mean of its vectors; one without vectors stays."""
    count, dims = centroids.shape

    def totals(batch: np.ndarray) -> np.ndarray:
        cluster, _ = nearest(batch, centroids)
        out = np.zeros((count, dims + 1), np.int64)
        np.add.at(out[:, :dims], cluster, batch)
        out[:, dims] = np.bincount(cluster, minlength=count)
        return out

    total = summed(vectors, "x", dims, totals).reshape(count, dims + 1)
    size = total[:, dims:]
    return np.where(size > 0, total[:, :dims] // np.maximum(size, 1), centroids)


def cluster_vectors(vectors: DataFrame, dims: int = 64, clusters: int = 8, rounds: int = 10, scale: int = 1024,
                    seed: int = 3) -> DataFrame:
    """(vec_id, cluster, distance, centroid) for every usable row of ``vectors`` (vec_id, embedding).

    Usable are embeddings of ``dims`` components without nulls, NaN and
    infinities; the others are left out.  Components count as
    floor(``scale`` * component), held within 2^25 either way.  The first
    centroids are the rows with the smallest hashes of ``seed`` and vec_id;
    with fewer rows than ``clusters`` there are as many as rows.  Repeated rows
    count and are returned each.  Without a usable row the result is empty.
    """
    shared_root(vectors.sparkSession)
    kept = (vectors.filter(is_finite("embedding") & (F.size("embedding") == dims))
            .select("vec_id", scaled_integers("embedding", scale, LARGEST).alias("x")).checkpoint())
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(draw.asc_nulls_last(), "x").limit(clusters).collect()
    centroids = np.array([r["x"] for r in first], np.int64).reshape(-1, dims)
    if len(centroids):
        for _ in range(rounds):
            centroids = _moved(kept, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest(matrix(batch.column("x"), dims), centroids)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                             names=["vec_id", "cluster", "distance"])

    kind = kept.schema["vec_id"].dataType.simpleString()
    assigned = kept.mapInArrow(assign, f"vec_id {kind}, cluster int, distance long")
    places = vectors.sparkSession.createDataFrame(list(enumerate(centroids.tolist())), "cluster int, centroid array<long>")
    return assigned.join(F.broadcast(places), "cluster").select("vec_id", "cluster", "distance", "centroid")
