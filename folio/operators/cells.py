"""An index that divides unit vectors into cells around centroids.

Centroids are fitted on a bounded sample, and every vector is placed in the cells nearest to it.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_CELLS = 4096
SAMPLE_PER_CELL = 32
SLICE = 1024
HASHES = 2**31


def _slices(vectors: np.ndarray):
    """Few vectors at a time, so that their products with all centroids stay small."""
    return (vectors[start:start + SLICE] for start in range(0, len(vectors), SLICE))


def fit_centroids(vectors: DataFrame, cells: int, passes: int = 10) -> np.ndarray:
    """Centroids of ``cells`` groups of the unit vectors ``u``, from about ``SAMPLE_PER_CELL`` vectors for each."""
    place = F.xxhash64("u")
    count = vectors.select(F.approx_count_distinct(place)).first()[0]
    # Hashes are spread evenly, so those below a limit are a sample of about the wanted size.
    limit = math.ceil(HASHES * SAMPLE_PER_CELL * cells / max(count, 1))
    rows = (vectors.select("u", place.alias("place")).where(F.pmod("place", F.lit(HASHES)) < limit)
            .distinct().toArrow())
    sample = np.stack(rows["u"].to_numpy())[np.argsort(rows["place"].to_numpy(), kind="stable")]
    centroids = sample[:cells]
    for _ in range(passes):
        nearest = np.concatenate([(part @ centroids.T).argmax(axis=1) for part in _slices(sample)])
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(norms > 0, sums / np.where(norms > 0, norms, 1), centroids)
    return centroids


def cells_for(count: int, size: int) -> int:
    """How many cells ``count`` vectors get, if one is to hold about ``size``."""
    return min(MAX_CELLS, math.ceil(count / size))


def with_cells(rows: DataFrame, id_col: str, centroids: np.ndarray, n: int) -> DataFrame:
    """``rows`` (``id_col, u``) with ``cells``, the ``n`` nearest ones, nearest first."""
    n = min(n, len(centroids))

    def nearest(part: np.ndarray) -> np.ndarray:
        far = -(part @ centroids.T)
        found = np.argpartition(far, n - 1, axis=1)[:, :n]
        return np.take_along_axis(found, np.take_along_axis(far, found, axis=1).argsort(axis=1), axis=1)

    def place(batches):
        for pdf in batches:
            if len(pdf):
                cells = np.concatenate([nearest(part) for part in _slices(np.stack(pdf["u"].to_numpy()))])
                yield pdf.assign(cells=list(cells.astype(np.int64)))

    return rows.select(id_col, "u").mapInPandas(place, f"{id_col} string, u array<double>, cells array<bigint>")
