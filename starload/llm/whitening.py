"""Whitening of embeddings along their principal components.

The components are the eigenvectors of the covariance, found by spectral divide
and conquer.  The polar factor of the covariance less a shift has the value 1 on
the directions with more variance than the shift and -1 on the others, which
gives a projector on each of the two subspaces.  The covariance within each is
split again until single directions are left.  Polar factors come from dynamically
weighted Halley iterations (QDWH), which need only QR factorisations.

Spark adds up the covariance; only that table, whose size the number of
dimensions fixes, is split on the driver and sent back to whiten the vectors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from starload.llm.vectors import is_finite, scaled_integers, summed
from starload.session import shared_root

LARGEST = 1 << 31    # integer entries are held within this
TASK_VECTORS = 4096  # a task adds up at least so many, since each hands on a table of dims x dims
EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix; of a nearly singular one only an approximation."""
    n = len(a)
    x = a / np.linalg.norm(a)
    low = EPS     # no singular value of x is smaller, unless x is as good as singular
    while abs(1 - low) > 4 * EPS:
        d = np.cbrt(4 * (1 - low**2) / low**4)
        root = np.sqrt(1 + d)
        p = root + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * root)) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        basis, _ = np.linalg.qr(np.vstack([np.sqrt(r) * x, np.eye(n)]))
        x = q / r * x + (p - q / r) / np.sqrt(r) * basis[:n] @ basis[n:].T
        low = min(1.0, low * (p + q * low**2) / (1 + r * low**2))
    return x


def _split(a: np.ndarray, scale: float) -> tuple[np.ndarray, np.ndarray] | None:
    """Bases of two subspaces that ``a`` maps to themselves; None if its eigenvalues are as good as equal."""
    n, diagonal = len(a), np.diag(a)
    if np.linalg.norm(a - np.diag(np.full(n, diagonal.mean()))) <= 4 * n * EPS * scale:
        return None
    middle, width = diagonal.mean(), np.linalg.norm(a - diagonal.mean() * np.eye(n)) / n
    # A shift that hits an eigenvalue has no clean projector, and the next one is tried.
    for shift in (np.median(diagonal), *(middle + width * step / 16 for step in (0, 1, -1, 3, -3, 5, -5, 7, -7))):
        projector = (polar_factor(a - shift * np.eye(n)) + np.eye(n)) / 2
        rank = int(round(np.trace(projector)))
        if 0 < rank < n and np.linalg.norm(projector @ projector - projector) < 1e-10 * n:
            basis, _ = np.linalg.qr(projector @ np.random.default_rng(n).standard_normal((n, rank)))
            basis, _ = np.linalg.qr(projector @ basis, mode="complete")
            return basis[:, :rank], basis[:, rank:]
    return None


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and its unit eigenvectors as columns in that order."""
    scale = np.linalg.norm(covariance)
    values, vectors = [], []
    open_ = [np.eye(len(covariance))]
    while open_:
        basis = open_.pop()
        inner = basis.T @ covariance @ basis
        parts = _split((inner + inner.T) / 2, scale) if len(inner) > 1 else None
        if parts is None:
            values += list(np.diag(inner))
            vectors += list(basis.T)
        else:
            open_ += [basis @ part for part in parts]
    order = np.argsort(values)[::-1]
    return np.array(values)[order], np.array(vectors)[order].T


def whiten_vectors(vectors: DataFrame, components: int = 4, scale: int = 256) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) for every usable row and component.

    Usable rows of ``vectors`` (vec_id, embedding) hold no nulls, NaN or
    infinities.  Entries count as floor(``scale`` * entry), held within 2^31
    either way; vectors shorter than the longest one have zeros at their end.
    Means and covariances cover the ``n`` distinct vectors.  ``whitened`` is a
    vector's place along a component in standard deviations, ``explained`` the
    component's share of all variance, ``deviation`` the exact sum of squares of
    n * entry less the entries' total (the largest 64-bit number if beyond),
    and ``identity_error`` how far the covariance of the whitened distinct
    vectors is from the identity.  Components without variance are left out.
    Repeated rows are returned each; without a usable row the result is empty.
    """
    shared_root(vectors.sparkSession)
    usable = vectors.filter(is_finite("embedding"))
    dims = usable.agg(F.max(F.size("embedding"))).first()[0] or 1
    x = F.concat(scaled_integers("embedding", scale, LARGEST), F.array_repeat(F.lit(0).cast("long"), dims - F.size("embedding")))
    rows = usable.select("vec_id", x.alias("x"))
    fit = rows.select("x").distinct().checkpoint()
    n = fit.count()
    fit = fit.coalesce(max(1, n // TASK_VECTORS))
    total = summed(fit, "x", dims, lambda x: x.sum(axis=0)) if n else np.zeros(dims, np.int64)
    mean = total / max(n, 1)

    def covariance(project: np.ndarray) -> np.ndarray:
        def products(x: np.ndarray) -> np.ndarray:
            centred = (x - mean) @ project
            return centred.T @ centred
        return summed(fit, "x", dims, products, "double").reshape(project.shape[1], -1) / n

    values, directions = principal_components(covariance(np.eye(dims)) if n else np.zeros((dims, dims)))
    varied = values[:components] > dims * EPS * max(values[0], 0)
    kept = np.flatnonzero(varied)
    project = directions[:, kept] / np.sqrt(values[kept])
    error = float(np.abs(covariance(project) - np.eye(len(kept))).max()) if len(kept) else 0.0
    shares = [float(v) for v in values[kept] / values.sum()] if len(kept) else []

    @pandas_udf("deviation long, whitened array<double>")
    def whiten(x: pd.Series) -> pd.DataFrame:
        entries = np.stack(x.to_numpy()) if len(x) else np.empty((0, dims), np.int64)
        apart = np.square((n * entries - total).astype(float)).sum(axis=1)
        exact = np.square(n * entries - total).sum(axis=1)
        exact[apart > 9.2e18] = np.iinfo(np.int64).max
        return pd.DataFrame({"deviation": exact, "whitened": list((entries - mean) @ project)})

    return (rows.withColumn("found", whiten("x"))
            .select("vec_id", "found.deviation", F.posexplode("found.whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).cast("int").alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
                    "whitened", F.element_at(F.array(*map(F.lit, shares or [0.0])), F.col("at") + 1).alias("explained"),
                    F.lit(error).alias("identity_error")))
