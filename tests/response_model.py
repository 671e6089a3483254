"""A plain-Python statement of the API-response rules, for checking the Spark jobs.

It walks every response with the standard ``json`` module, which keeps the
API's own typing (``1`` is int, ``1.0`` float, ``true`` bool), so it states
the rules independently of how the Spark jobs read JSON.
"""

from __future__ import annotations

import datetime as dt
import json
import re

LISTS = ("books", "authors", "reviews", "genres")

REQUIRED = {"books": "id title isbn authors".split(), "authors": ["id", "name"], "reviews": ["id", "book_id", "rating"], "genres": ["id", "name"]}

# Fields that need a certain JSON type wherever they stand.
KINDS = {
    "id": "integer string", "book_id": "integer string", "title": "string", "name": "string", "isbn": "string",
    "average_rating": "integer float", "rating": "integer float", "ratings_count": "integer", "works_count": "integer",
    "likes_count": "integer", "publication_year": "integer string",
}
TYPED = {"books": "id title isbn average_rating ratings_count publication_year", "authors": "id name works_count",
         "reviews": "id book_id rating likes_count", "genres": "id name"}
RANGED = {"books": ["average_rating", "ratings_count", "isbn"], "authors": ["works_count"], "reviews": ["rating", "likes_count"], "genres": []}

COMMON = ["ingestion_timestamp", "source"]
EXPECTED_FIELDS = {
    "books": ("id title isbn isbn13 authors average_rating ratings_count text_reviews_count publication_year publication_month "
              "publication_day publisher description image_url num_pages language_code").split() + COMMON,
    "authors": "id name about born_at hometown image_url works_count average_rating ratings_count".split() + COMMON,
    "reviews": "id book_id user_id rating body review_text created_at updated_at likes_count".split() + COMMON,
    "genres": ["id", "name", "description"],
}


def _load(body):
    try:
        return json.loads(body)
    except ValueError:
        return None


def records(responses):
    """[(response_id, fetched_at, entity, record_pos, element)] of list and book responses."""
    out = []
    for r in responses:
        if r["status"] != 200 or r["endpoint"] not in LISTS + ("book",):
            continue
        doc = _load(r["body"])
        if not isinstance(doc, dict):
            continue
        if r["endpoint"] == "book":
            book = doc.get("book")
            out.append((r["response_id"], r["fetched_at"], "books", 0, {} if book is None else book))
            continue
        items = doc.get(r["endpoint"])
        if isinstance(items, list):
            for i, e in enumerate(items):
                out.append((r["response_id"], r["fetched_at"], r["endpoint"], i, e))
    return out


def id_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float, str)):
        return str(v)
    return json.dumps(v)


def _is(v, kind):
    if kind == "integer":
        return isinstance(v, int)
    if kind == "float":
        return isinstance(v, float)
    return isinstance(v, str)


def _rule(field, v):
    """Whether a value keeps its field's rule; None if it can't be read as a number."""
    try:
        if field.endswith("rating"):
            return 1 <= float(v) <= 5
        if field.endswith("_count"):
            if isinstance(v, str) and not re.fullmatch("[+-]?[0-9]+", v):
                return None
            return int(v) >= 0
        return len(str(v)) in (10, 13) or v == ""
    except (TypeError, ValueError, OverflowError):
        return None


def violations(responses):
    """{(response_id, record_pos, field, kind)} of every violation."""
    out = set()
    for rid, _, entity, pos, rec in records(responses):
        if not isinstance(rec, dict):
            rec = {}
        for f in REQUIRED[entity]:
            if rec.get(f) is None:
                out.add((rid, pos, f, "missing"))
        for f in TYPED[entity].split():
            v = rec.get(f)
            if v is not None and not any(_is(v, k) for k in KINDS[f].split()):
                out.add((rid, pos, f, "wrong_type"))
        for f in RANGED[entity]:
            v = rec.get(f)
            if v is None:
                continue
            ok = _rule(f, v)
            if ok is None:
                out.add((rid, pos, f, "rule_error"))
            elif not ok:
                out.add((rid, pos, f, "failed_rule"))
    return out


def batch_day(ts):
    if ts.tzinfo is not None:
        ts = ts.astimezone(dt.timezone.utc)
    return ts.date()


def gate(responses):
    """{(batch_date, entity): (record_count, errors, valid, accepted)}."""
    recs = records(responses)
    errs = violations(responses)
    key_of = {(rid, pos): (batch_day(at), ent) for rid, at, ent, pos, _ in recs}
    days = {batch_day(r["fetched_at"]) for r in responses}
    counts, errors = {}, {}
    for (rid, pos), k in key_of.items():
        counts[k] = counts.get(k, 0) + 1
    for rid, pos, _, _ in errs:
        k = key_of[(rid, pos)]
        errors[k] = errors.get(k, 0) + 1
    out = {}
    for d in days:
        rows = {}
        for e in LISTS:
            n, x = counts.get((d, e), 0), errors.get((d, e), 0)
            rows[e] = (n, x, n > 0 and x == 0)
        accepted = all(v[2] for v in rows.values())
        for e, (n, x, ok) in rows.items():
            out[(d, e)] = (n, x, ok, accepted)
    return out


def duplicates(responses):
    """{(response_id, record_pos, id_type)} of every repeated id after its first occurrence."""
    recs = sorted(records(responses), key=lambda r: (r[1], r[0], r[3]))
    seen, out = set(), set()
    for rid, at, ent, pos, rec in recs:
        if not isinstance(rec, dict) or "id" not in rec:
            continue
        v = rec["id"]
        if v is None:
            ident, t = ("null",), "null"
        elif isinstance(v, str):
            ident, t = ("string", v), "string"
        else:
            ident, t = ("number", float(v)), "number"
        key = (batch_day(at), ent, ident)
        if key in seen:
            out.add((rid, pos, t))
        seen.add(key)
    return out


def drift(responses):
    """{(entity, field, status, records)}."""
    seen = {}
    for _, _, ent, _, rec in records(responses):
        if isinstance(rec, dict):
            for f in set(rec):
                seen[(ent, f)] = seen.get((ent, f), 0) + 1
    out = set()
    for (ent, f), n in seen.items():
        if f not in EXPECTED_FIELDS[ent]:
            out.add((ent, f, "new", n))
    for ent, fields in EXPECTED_FIELDS.items():
        for f in fields:
            if (ent, f) not in seen:
                out.add((ent, f, "missing", 0))
    return out


def search_hits(responses):
    """{(response_id, hit_pos): (search_query, book_id, title)}."""
    out = {}
    for r in responses:
        if r["status"] != 200 or r["endpoint"] != "search":
            continue
        doc = _load(r["body"])
        if not isinstance(doc, dict):
            continue
        search = doc.get("search")
        results = search.get("results") if isinstance(search, dict) else None
        if not isinstance(results, list):
            continue
        for i, hit in enumerate(results):
            best = hit.get("best_book") if isinstance(hit, dict) else None
            if not isinstance(best, dict):
                best = None
            title = best.get("title") if best else None
            out[(r["response_id"], i)] = (
                r["query"], id_text(best.get("id")) if best else None,
                title if isinstance(title, str) else None)
    return out
