"""Vector search against brute force, and the approximate aggregates against exact counts."""

from __future__ import annotations

import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from folio.plans import catalog, search


def _unit(rows):
    ids, vecs = [], []
    for i, v in rows:
        v = np.asarray(v, dtype=np.float64)
        n = np.linalg.norm(v)
        if n > 0:
            ids.append(i)
            vecs.append(v / n)
    return ids, np.array(vecs)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_similar_books_is_exact(spark, data_dir, which):
    root = f"{data_dir}/{which}"
    books = pq.read_table(os.path.join(root, "book_vectors.parquet")).to_pylist()
    probes = pq.read_table(os.path.join(root, "search_probes.parquet")).to_pylist()
    ids, u = _unit([(b["book_id"], b["embedding"]) for b in books])
    got = search.similar_books(spark, root).collect()
    for p in probes:
        q = np.asarray(p["embedding"], dtype=np.float64)
        if np.linalg.norm(q) == 0:
            assert not [r for r in got if r.probe_id == p["probe_id"]]
            continue
        sims = u @ (q / np.linalg.norm(q))
        order = sorted(range(len(ids)), key=lambda i: (-sims[i], ids[i]))[:10]
        mine = sorted((r for r in got if r.probe_id == p["probe_id"]), key=lambda r: r.rank)
        assert [r.rank for r in mine] == list(range(1, len(order) + 1))
        for r, i in zip(mine, order):
            assert abs(r.similarity - sims[i]) <= 1e-6 * max(1.0, abs(sims[i]))
            if r.book_id != ids[i]:
                kth = sims[order[-1]]
                assert abs(sims[ids.index(r.book_id)] - kth) <= 1e-6 * max(1.0, abs(kth))


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_book_neighbours_recall_and_exact_scores(spark, data_dir, which):
    root = f"{data_dir}/{which}"
    books = pq.read_table(os.path.join(root, "book_vectors.parquet")).to_pylist()
    ids, u = _unit([(b["book_id"], b["embedding"]) for b in books])
    pos = {b: i for i, b in enumerate(ids)}
    sims = u @ u.T
    np.fill_diagonal(sims, -np.inf)
    got = search.book_neighbours(spark, root).collect()
    found = {}
    for r in got:
        assert r.book_id != r.neighbour_id
        true = sims[pos[r.book_id], pos[r.neighbour_id]]
        assert abs(r.similarity - true) <= 1e-6 * max(1.0, abs(true))
        found.setdefault(r.book_id, []).append(r)
    recalls = []
    for b, i in pos.items():
        exact = set(ids[j] for j in np.argsort(-sims[i], kind="stable")[:5])
        mine = found.get(b, [])
        assert [r.rank for r in sorted(mine, key=lambda r: r.rank)] == list(range(1, len(mine) + 1))
        assert len({r.neighbour_id for r in mine}) == len(mine) <= 5
        recalls.append(len(exact & {r.neighbour_id for r in mine}) / 5)
    assert np.mean(recalls) >= 0.9


def test_approx_distinct_readers_within_bounds(spark, sf001):
    reviews = catalog.current_reviews(spark, sf001)
    exact = {}
    for r in reviews.select("book_id", "user_id").collect():
        if r.book_id is None:
            continue
        exact.setdefault(r.book_id, [0, set()])
        exact[r.book_id][0] += 1
        if r.user_id is not None:
            exact[r.book_id][1].add(r.user_id)
    got = search.approx_distinct_readers(spark, sf001).collect()
    assert {r.book_id for r in got} == set(exact)
    for r in got:
        n, users = exact[r.book_id]
        assert r.reviews == n
        true = len(users)
        assert abs(r.readers_estimate - true) <= (2 if true < 40 else 0.05 * true)


def test_approx_quantiles_within_rank_error(spark, sf001):
    reviews = catalog.current_reviews(spark, sf001).select("review_category", "review_length").collect()
    by_cat = {}
    for r in reviews:
        if r.review_length is not None:
            by_cat.setdefault(r.review_category, []).append(r.review_length)
    got = search.approx_review_length_quantiles(spark, sf001).collect()
    assert {r.review_category for r in got} == set(by_cat)
    for r in got:
        values = np.array(by_cat[r.review_category])
        assert r.reviews == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in set(values.tolist())
            assert (values < v).sum() <= (q + 0.01) * len(values)
            assert (values <= v).sum() >= (q - 0.01) * len(values)


def test_neighbours_of_many_identical_vectors(spark):
    from folio.operators.similarity import book_neighbours

    # Made-up vectors: 300 identical ones, which no hyperplane can separate,
    # plus scattered others.
    rng = np.random.default_rng(5)
    same = [(f"s{i:03d}", [1.0, 2.0, 3.0, 4.0]) for i in range(300)]
    other = [(f"o{i:03d}", rng.standard_normal(4).tolist()) for i in range(200)]
    df = spark.createDataFrame(same + other, "book_id string, embedding array<float>")
    got = book_neighbours(df, k=3, bucket_target=4).collect()
    by_book = {}
    for r in got:
        by_book.setdefault(r.book_id, []).append(r)
    for i in (0, 7, 150, 299):
        b = f"s{i:03d}"
        ranked = sorted(by_book[b], key=lambda r: r.rank)
        expected = [x for x in ("s000", "s001", "s002", "s003") if x != b][:3]
        assert [r.neighbour_id for r in ranked] == expected
        assert all(abs(r.similarity - 1.0) < 1e-9 for r in ranked)


def test_searches_in_many_blocks_lose_no_neighbour(spark, monkeypatch):
    from folio.operators import similarity

    # Made-up vectors: clusters so tight that splitting leaves their buckets large.
    monkeypatch.setattr(similarity, "SPLITS", ((16, 1), (32, 2), (32, 3)))
    monkeypatch.setattr(similarity, "BOOK_BLOCK", 32)
    monkeypatch.setattr(similarity, "PROBE_BLOCK", 7)
    rng = np.random.default_rng(11)
    centres = rng.standard_normal((4, 8))
    vectors = np.repeat(centres, 150, axis=0) + 0.02 * rng.standard_normal((600, 8))
    books = [(f"b{i:03d}", v.tolist()) for i, v in enumerate(vectors)]
    df = spark.createDataFrame(books, "book_id string, embedding array<double>")
    u = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    sims = u @ u.T

    probes = spark.createDataFrame(books[::30], "probe_id string, embedding array<double>")
    # Few probes go to the books, more than that meet them in blocks.
    for sent in (20, 19):
        found = similarity.similar_books(probes, df, k=4, sent_probes=sent).collect()
        ranked = {(r.probe_id, r.rank): r.book_id for r in found}
        assert ranked == {(f"b{i:03d}", rank): f"b{j:03d}" for i in range(0, 600, 30)
                          for rank, j in enumerate(np.argsort(-sims[i], kind="stable")[:4], 1)}

    np.fill_diagonal(sims, -np.inf)
    true = {(f"b{i:03d}", f"b{j:03d}") for i in range(600) for j in np.argsort(-sims[i])[:5]}
    got = {(r.book_id, r.neighbour_id) for r in similarity.book_neighbours(df, k=5).collect()}
    assert len(true & got) >= 0.9 * len(true)
