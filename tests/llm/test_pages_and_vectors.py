"""Archives, token files, URL rules and vector search on small rows made up for the tests."""

import hashlib
import os
import random
import zlib

import numpy as np
from pyspark.sql import functions as F

from folio.llm import token_files, top_products, urls, warc


def test_archives_give_back_every_page(spark):
    shared = "<p>same page</p>" * 20
    pages = [(3, "http://a.org/%41 b\r\nX: y", shared), (1, None, shared), (2, "http://é.org", None), (4, "u", "tiny"), (5, "u", "tiny"), (None, "u", shared), (6, "u", "")]
    read = warc.read_archives(warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"))).collect()
    got = {r["page_id"]: r for r in read}
    assert len(read) == len(pages) and got[3]["record_type"] == "revisit" and got[3]["refers_to"] == 1
    assert all(got[i]["record_type"] == "response" and got[i]["refers_to"] is None for i in (None, 1, 2, 4, 5, 6))
    for id_, url, html in pages:
        payload = (html or "").encode()
        assert (got[id_]["url"], got[id_]["payload_bytes"], got[id_]["payload_digest"]) == (url, len(payload), hashlib.sha256(payload).hexdigest())
    assert warc.read_archives(warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"))).count() == 0


def test_token_files_match_the_tokenizer(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, start = Tokenizer.from_file(path), 0
    docs = [(5, "Ünï  cödé\t\n it's 42!"), (-3, None), (9, ""), (7, "x" * 9000 + " end"), (8, "a\u00a0b e\u0301 \u0301"),
            (10, "DİYARBAKIR'DA İ; İ% Aİ. \u00c9! ok, A.")]
    read = {r["doc_id"]: r for r in token_files.read_token_files(token_files.write_token_files(spark.createDataFrame(docs, "doc_id long, text string"), path)).collect()}
    for id_, text in sorted(docs):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert (read[id_]["start"], read[id_]["n_tokens"], read[id_]["ids_crc32"]) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_longest_listed_url_decides(spark):
    listed = spark.createDataFrame([("org", "/", "allow"), ("b.org", "/es/", "block"), ("com", "/de/", "block")], "host string, path string, verdict string")
    cases = {"http://A.b.ORG/es/1?x": ("b.org/es/", "block"), "https://b.org/e": ("org/", "allow"), "http://xcom/de/1": (None, "allow"), "b.org/es/": (None, "allow"),
             "x://com/de/#y": ("com/de/", "block"), "http://org": (None, "allow"), None: (None, "allow"), "": (None, "allow")}
    # The input has columns under the names of the result.
    pages = spark.createDataFrame([(u, "x", "y", "z") for u in cases] * 2, "url string, rule string, host string, note string")
    judged = urls.judge_urls(pages, listed)
    assert judged.columns == ["url", "note", "host", "path", "rule", "verdict"] and judged.limit(0).count() == 0
    got = judged.collect()
    assert len(got) == 2 * len(cases) and all((r["rule"], r["verdict"]) == cases[r["url"]] for r in got)
    assert {r["verdict"] for r in urls.judge_urls(pages, listed.limit(0)).collect()} == {"allow"}


def test_verdicts_match_a_search_through_the_whole_list(spark):
    r = random.Random(9)
    names, paths = ["a.org", "b.a.org", "org", "c.com", "x.b.a.org", "com"], ["/", "/a", "/a/b", "/a/b/c", "/é/", ""]
    listed = list({(r.choice(names), r.choice(paths)): r.choice(["allow", "block"]) for _ in range(20)}.items())
    cases = {f"http{r.choice(['', 's'])}://{r.choice(['', 'w.', 'W.'])}{r.choice(names)}{r.choice(paths)}{r.choice(['', '/a/b/q', '?x', '#/a'])}" for _ in range(300)}
    table = spark.createDataFrame([(h, p, v) for (h, p), v in listed], "host string, path string, verdict string")
    for row in urls.judge_urls(spark.createDataFrame([(u,) for u in cases], "url string"), table).collect():
        fits = [(len(h + p), h + p, v) for (h, p), v in listed if ("." + row["host"]).endswith("." + h) and row["path"].startswith(p)]
        assert (row["rule"], row["verdict"]) == (max(fits)[1:] if fits else (None, "allow")), row


def test_top_products_are_exact(spark):
    r = np.random.default_rng(3)
    vectors = [(i, [float(x) for x in r.normal(size=8) * r.choice([0.1, 1, 5])]) for i in range(700)]
    vectors += [(i, vectors[100][1]) for i in range(700, 760)] + [(800, None), (900, [float("nan")] * 8), (901, [None] + [1.0] * 7), (902, []), (903, [0.0] * 8)]
    table = spark.createDataFrame(vectors, "id long, v array<double>").select("id", top_products.integer_vector(F.col("v")).alias("vector"))
    found = {}
    for row in top_products.top_products(table.where("id % 100 = 0"), table).orderBy("query_id", "rank").collect():
        found.setdefault(row["query_id"], []).append((row["vec_id"], row["score"]))
    whole = {i: np.floor(1024 * np.array(v)).astype(np.int64) for i, v in vectors if v and None not in v and np.isfinite(v).all()}
    for q in (i for i in whole if i % 100 == 0):
        assert found.pop(q) == sorted(((i, int(v @ whole[q])) for i, v in whole.items() if i != q), key=lambda x: (-x[1], x[0]))[:10]
    assert not found


def test_repeated_rows_of_the_query_take_no_places():
    vectors = np.array([[100 - i, 1] for i in range(30)])
    ids = np.array([7, 7, 7, *range(10, 37)])
    best = top_products._Best(1, 10)
    top_products.search_bucket(best, vectors[:1], np.array([7]), vectors, ids)
    assert best.id.tolist() == list(range(10, 20))
