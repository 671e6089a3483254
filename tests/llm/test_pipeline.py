"""The corpus pipeline and each of its stages on a small corpus made up for the tests."""

import os
import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, rank string"
WORDS = "the of and to in that is with water house river morning letter garden stone bright slowly under every between".split()


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    r = random.Random(6)

    def prose(n):
        text = " ".join(r.choice(WORDS) + r.choice(["", "", "s", "ed", str(r.randrange(9))]) for _ in range(n))
        return ". ".join(text[i:i + 70].strip().capitalize() for i in range(0, len(text), 70)) + "."

    texts = [f"{prose(r.randint(60, 150))}\nShared by reader {i} of the evening letter and all its friends" for i in range(120)]
    long = prose(400)
    texts += [texts[3]] * 4 + [long, long.replace("water", "milk", 1), "#### $$$ ||| " * 40, "buy now " * 60, "too short", "", None, prose(30_000)]
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, len(t or ""), i, "x") for i, t in enumerate(texts)]
    rows += [(None, prose(80), None, None, 1, None, None), rows[8]]
    root = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{root}/documents.parquet")
    return str(root), rows


def test_every_stage_takes_effect_and_keeps_the_columns(spark, corpus):
    root, rows = corpus
    docs, seen = spark.read.parquet(f"{root}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, root)
        assert sorted(out.columns) == sorted(docs.columns)
        path = f"{root}/{name.replace(' ', '-')}"
        out.write.parquet(path)
        docs = spark.read.parquet(path)
        seen[name] = {}
        for row in docs.collect():
            seen[name].setdefault(row["doc_id"], []).append(row["text"])
    good, lines, unique, mixed = (seen[name] for name, _ in corpus_pipeline.STAGES[:-1])
    junk = {i for i, t, *_ in rows if t is None or len(t.split()) < 50 or t.startswith(("####", "buy"))}
    assert not junk & set(good) and set(good) == {row[0] for row in rows} - junk
    assert set(lines) == set(good) and all(good[i][0].startswith(lines[i][0]) for i in good)
    assert [i for i, ts in lines.items() if "Shared by reader" in (ts[0] or "")] == [0]
    # Line dedup empties the copies of a text, of which near-duplicates keep one; of the two long texts one stays.
    assert all(lines[i] == [""] for i in range(120, 124)) and len(unique.keys() & set(range(120, 124))) == 1
    assert len(unique.keys() & {124, 125}) == 1 and len(unique) == len(lines) - 4 and 3 in unique
    assert set(mixed) <= set(unique) and max(map(len, mixed.values())) == 2
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert encoded.count() == docs.count() and encoded.where("size(ids) = 0").count() == 0


def test_stages_accept_an_empty_table(spark, corpus):
    none = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, corpus[0]).count() == 0


def test_the_whole_run_ends_in_token_ids(spark, corpus):
    encoded = corpus_pipeline.run(spark, corpus[0])
    assert "text" not in encoded.columns and encoded.where("ids is null").count() == 0 and encoded.count() > 50
    assert os.path.isdir(f"{corpus[0]}/documents.parquet")
