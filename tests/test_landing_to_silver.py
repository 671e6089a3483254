"""From saved responses to silver and charts, against a plain-Python statement and on made-up rows."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from folio.plans import analytics, dashboard, silver
from folio.sources import bronze
from folio.sources.tables import RESPONSE_SCHEMA, read_records
from tests import response_model as model
from tests.conftest import normalise


def text_of(value):
    """A JSON string's text, or any other value's JSON text."""
    return value if value is None or isinstance(value, str) else json.dumps(value)


def number(value, kind):
    text = text_of(value)
    if text is None or not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text):
        return None
    return float(text) if kind is float else int(text.split(".")[0])


def clipped(value, low, high):
    return value if value is not None and low <= value <= high else None


def listed(entity, rec, fetched):
    """Label, author names, rating, amount and stamp of a record as silver shows them."""
    if entity == "books":
        names = rec.get("authors") and [a.get("name") if isinstance(a, dict) else a for a in rec["authors"]]
        ratings = number(rec.get("ratings_count"), int)
        return (text_of(rec["title"]).strip(" "), rec.get("authors") if not names else names, clipped(number(rec.get("average_rating"), float), 1, 5),
                None if ratings is None else max(ratings, 0), fetched)
    if entity == "authors":
        return text_of(rec["name"]).strip(" "), None, number(rec.get("average_rating"), float), number(rec.get("ratings_count"), int), fetched
    stars, body = clipped(number(rec.get("rating"), float), 1, 5), rec.get("body")
    return (None if body is None else re.sub("[\r\n\t]+", " ", body), None, None if stars is None else int(stars),
            number(rec.get("likes_count"), int), fetched)


def landed_records(responses):
    """Records of each day's last accepted attempt."""
    attempts = defaultdict(list)
    for r in responses:
        attempts[model.batch_day(r["fetched_at"]), r["attempt"]].append(r)
    last = {}
    for (day, attempt), batch in sorted(attempts.items()):
        if all(v[3] for v in model.gate(batch).values()):
            last[day] = batch
    return [record for batch in last.values() for record in model.records(batch)]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_responses_to_silver_matches_the_plain_statement(spark, data_dir, which, tmp_path):
    responses = pq.read_table(os.path.join(data_dir, which, "batch_responses.parquet")).to_pylist()
    newest, names = {}, defaultdict(list)
    for response_id, at, entity, pos, rec in landed_records(responses):
        at = at.replace(tzinfo=None)
        key, order = (entity, at.date(), text_of(rec["id"])), (at, response_id, pos)
        if entity == "genres":
            names[key].append(rec["name"].strip(" "))
        elif key not in newest or order > newest[key][0]:
            newest[key] = order, listed(entity, rec, at)
    want = [(*key, *row) for key, (_, row) in newest.items()] + [(*key, min(n), None, None, None, None) for key, n in names.items()]
    roots = str(tmp_path / "bronze"), str(tmp_path / "silver")
    assert want and normalise(silver.responses_to_silver(spark, f"{data_dir}/{which}", *roots).collect()) == normalise(want)
    assert normalise(silver.responses_to_silver(spark, f"{data_dir}/{which}", *roots).collect()) == normalise(want)


def made_up_batches(spark, path, attempts):
    """Saved responses of made-up fetches: ``(day, attempt, hour, title, rating)``, each valid but for its rating."""
    rows = []
    for day, attempt, hour, title, rating in attempts:
        bodies = {"books": {"id": 1, "title": title, "isbn": "", "authors": ["Bare Name", {"id": 7, "name": "N"}, None], "average_rating": rating},
                  "authors": {"id": 7, "name": "N"}, "reviews": {"id": attempt, "book_id": 1, "rating": 3}, "genres": {"id": 1, "name": "x"}}
        at = dt.datetime(2024, 1, day, hour, tzinfo=dt.timezone.utc)
        rows += [(len(rows) + i, e, None, 1, 200, at, json.dumps({e: [rec]}, indent=1), attempt) for i, (e, rec) in enumerate(bodies.items())]
        rows.append((len(rows), "search", "q", 1, 200, at, '{"search": {"results": [{"id": 1, "best_book": {"id": 1, "title": null}}]}}', attempt))
    spark.createDataFrame(rows, RESPONSE_SCHEMA + ", attempt int").write.mode("overwrite").parquet(f"{path}/batch_responses.parquet")


def test_the_last_accepted_attempt_replaces_the_day(spark, tmp_path):
    def titles(attempts):
        made_up_batches(spark, tmp_path, attempts)
        rows = silver.responses_to_silver(spark, str(tmp_path), f"{tmp_path}/bronze", f"{tmp_path}/silver").collect()
        assert all(r.author_names == ["Bare Name", "N", None] for r in rows if r.entity == "books")
        return {r.ingestion_date.day: r.label for r in rows if r.entity == "books"}, {r.record_id for r in rows if r.entity == "reviews"}

    assert titles([(1, 1, 2, "first", 9)]) == ({}, set())
    assert titles([(1, 1, 2, "first", 4), (1, 2, 9, "second", 9), (2, 1, 3, "other", "abc")]) == ({1: "first"}, {"1"})
    # A later attempt runs at another hour; nothing of the earlier one stays.
    assert titles([(1, 3, 12, "third", 4.5)]) == ({1: "third"}, {"3"})
    assert {r.record_count for r in bronze.read_envelopes(spark, f"{tmp_path}/bronze").collect()} == {0, 1}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_evolving_books_read_as_one_table(spark, data_dir, which, tmp_path):
    newest = {}
    for r in pq.read_table(os.path.join(data_dir, which, "batch_responses.parquet")).to_pylist():
        for response_id, at, entity, pos, rec in model.records([r]):
            key, order = (model.batch_day(at), text_of(rec.get("id"))), (at, response_id, pos)
            if entity == "books" and key[1] is not None and (key not in newest or order > newest[key][0]):
                newest[key] = order, rec
    def trimmed(value):
        return None if value is None else text_of(value).strip(" ")
    want = [(*key, trimmed(rec.get("title")), number(rec.get("num_pages"), int), trimmed(rec.get("series_name")), rec.get("image_url"))
            for key, (_, rec) in newest.items()]
    got = silver.evolved_silver_books(spark, f"{data_dir}/{which}", str(tmp_path))
    assert normalise(got.collect()) == normalise(want)
    files = {(d, f): os.stat(f"{tmp_path}/{d}/{f}").st_mtime_ns for d in os.listdir(tmp_path) if "=" in d for f in os.listdir(f"{tmp_path}/{d}")}
    columns = {tuple(sorted(pq.read_schema(f"{tmp_path}/{d}/{f}").names)) for d, f in files if f.endswith(".parquet")}
    assert len(columns) > 1
    # Writing one date again leaves all other files as they are.
    day = max(key[0] for key in newest)
    again = silver.evolved_silver_books(spark, f"{data_dir}/{which}", str(tmp_path), [day])
    assert normalise(again.collect()) == normalise(want)
    assert all(os.stat(f"{tmp_path}/{d}/{f}").st_mtime_ns == t for (d, f), t in files.items() if not d.endswith(day.isoformat()))


def test_charts_from_silver_equal_those_from_records(spark, sf001, tmp_path):
    places = str(tmp_path / "silver"), str(tmp_path / "charts")
    got = defaultdict(dict)
    for _ in range(2):
        rows = analytics.refresh_analytics(spark, sf001, *places).collect()
        assert len(rows) == len({(r.chart, r.bucket) for r in rows})
    for r in rows:
        got[r.chart][r.bucket] = r.value
    kpis = dashboard.overview_kpis(spark, sf001).first().asDict()
    assert got.pop("overview_kpis") == pytest.approx(kpis)
    for chart, buckets in got.items():
        names = {"rating_histogram": ("bin", "books"), "top_languages": ("language_code", "books"), "books_per_year": ("publication_year", "books"),
                 "star_distribution": ("rating", "reviews"), "review_category_counts": ("review_category", "reviews"),
                 "daily_reviews": ("review_date", "reviews")}[chart]
        assert buckets == {str(a): n for a, n in getattr(dashboard, chart)(spark, sf001).select(*names).collect()}
    assert len(got) == 6 and sum(got["review_category_counts"].values()) == kpis["total_reviews"]
    # One more landing changes the charts of the next refresh.
    changed = tmp_path / "tables"
    for entity in ("books", "reviews"):
        read_records(spark, sf001, entity).where(F.col("ingestion_date") < "2024-02-01").write.parquet(f"{changed}/{entity[:-1]}_records.parquet")
    fewer = analytics.refresh_analytics(spark, str(changed), str(tmp_path / "silver2"), places[1]).where("bucket = 'total_reviews'").first().value
    assert 0 < fewer < kpis["total_reviews"]
