"""The index over vectors stays small beside its input, on vectors made up for the tests."""

from __future__ import annotations

import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from folio.operators import cells, similarity


def _vectors(spark, n: int):
    values = np.random.default_rng(3).standard_normal((n, 4))
    return spark.createDataFrame([(str(i), v.tolist()) for i, v in enumerate(values)], "book_id string, embedding array<double>")


def test_fitting_never_holds_all_products(spark):
    units = similarity.unit_vectors(_vectors(spark, 12_800), "book_id").cache()
    units.count()
    tracemalloc.start()
    centroids = cells.fit_centroids(units, 400)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert centroids.shape == (400, 4) and np.allclose(np.linalg.norm(centroids, axis=1), 1)
    # The products of all sampled vectors with all centroids would take 41 MB.
    assert most < 20e6


def test_neighbours_shuffle_no_more_for_each_of_many_books(spark, monkeypatch):
    placed, score = [], similarity._scored_in_cells

    def spy(rows, k):
        placed.append(rows.agg(F.sum(F.size("cells")) / F.count("*")).first()[0])
        return score(rows, k)

    monkeypatch.setattr(similarity, "_scored_in_cells", spy)
    for n in (300, 3000):
        assert similarity.book_neighbours(_vectors(spark, n), k=2, bucket_target=30).count() == 2 * n
    assert placed == [similarity.PLACES] * 2
