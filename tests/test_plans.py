"""Plan shapes that matter at scale: pushdown, pruning, map-side combining, no Python rows."""

from __future__ import annotations

from folio.plans import catalog, dashboard, gold


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, sf001):
    p = plan(catalog.lookup_books_by_id(spark, sf001))
    assert "PushedFilters: [In(id," in p or "PushedFilters: [IsNotNull(id), In(id" in p
    p = plan(dashboard.books_per_year(spark, sf001))
    assert "description" not in p.split("ReadSchema")[1].split("\n")[0]


def test_versions_are_combined_before_the_shuffle(spark, sf001):
    p = plan(catalog.current_reviews(spark, sf001))
    assert "partial_max_by" in p


def test_per_genre_top_k_is_limited_before_the_shuffle(spark, sf001):
    p = plan(gold.top_books_by_genre(spark, sf001))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_dashboard_plans_have_no_python_evaluation(spark, sf001):
    for job in (dashboard.overview_kpis, dashboard.review_trends, dashboard.reviews_by_language,
                dashboard.explore_books):
        p = plan(job(spark, sf001))
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_reviews_meet_books_only_after_reduction_to_one_row_per_book(spark, sf001):
    from folio.plans import dashboard as d

    p = plan(d.reviews_by_language(spark, sf001))
    join_at = p.find("Join")
    assert join_at >= 0
    # The per-book review counts are aggregated below the join.
    assert "partial_count" in p[join_at:]


def test_orphan_check_reads_reviews_once_in_one_anti_join(spark, sf001):
    from folio.plans import quality

    p = plan(quality.orphan_reviews(spark, sf001))
    assert p.count("LeftAnti") == 1 and "LeftSemi" not in p and p.count("ReadSchema") == 2


def test_probe_search_limits_each_probe_before_the_shuffle(spark, sf001):
    from folio.plans import search

    p = plan(search.similar_books(spark, sf001))
    assert "WindowGroupLimit" in p and "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p
