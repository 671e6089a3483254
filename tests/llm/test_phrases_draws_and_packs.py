"""Phrases, draws by importance and packed sequences against brute force, on small rows made up for the tests."""

import hashlib
import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from folio.llm import collocations, importance, packing

# The last columns have names that the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, n long, rank string, key string"


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    r = random.Random(4)
    words = "the of a Ünï new york city river bank 42  x".split(" ")
    texts = ["".join(r.choice(words) + r.choice([" ", " ", "  ", "\t", ". ", ",", "\n"]) for _ in range(r.randint(1, 90))) for _ in range(300)]
    texts += [None, "", " .\n", "New York City " * 3000, "w" * 100_000 + " new york", *["new york city bank"] * 40]
    langs = ["en", "de", None, "und", ""]
    return [(i if i % 50 else None, t, langs[i % 5], 1, "x", None) for i, t in enumerate(texts)] + [(7, texts[7], "en", 1, "x", None)] * 3


def phrases(rows, min_count, top):
    totals, found = Counter(), defaultdict(Counter)
    for _, text, lang, *_ in rows:
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lowered(text)):
            ws = re.findall("[^ \t]+", piece)
            totals[lang if lang is not None else "und"] += len(ws)
            found[lang if lang is not None else "und"].update(tuple(ws[i:i + n]) for n in range(1, 6) for i in range(len(ws) - n + 1))
    for lang, f in found.items():
        kept = []
        for p, a in f.items():
            inside = any(len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q))) and b >= a for q, b in f.items())
            if len(p) > 1 and a >= min_count and not inside:
                score, _, l, r = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                kept.append((" ".join(p), a, l, r, totals[lang], score))
        kept.sort(key=lambda x: (-x[5], -x[1], x[0].encode()))
        yield from ((lang, i, *x) for i, x in enumerate(kept[:top], 1))


def test_phrases_match_brute_force(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = collocations.mine_phrases(docs, min_count=20, top=30)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == sorted(phrases(rows, 20, 30))
    assert collocations.mine_phrases(docs.limit(0)).count() == 0


def test_counting_takes_little_memory_at_a_time():
    r = random.Random(5)
    texts = [" ".join(f"w{r.randrange(5000)}" for _ in range(500)) for _ in range(1500)]
    batch = pa.RecordBatch.from_arrays([pa.array(["en"] * len(texts)), pa.array(texts)], ["lang", "text"])
    marks = np.full((1 << collocations.MARK_BITS) // 8, 255, np.uint8)
    tracemalloc.start()
    try:
        n = sum(pc.sum(collocations._windows(words, langs, marks).column("n")).as_py() for words, langs in collocations._sliced([batch]))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert n == 1500 * 500
    assert peak < 60e6


def features(text):
    ws = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered(text))
    return len(ws), [zlib.crc32(" ".join(ws[i:i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(ws) - n + 1)]


def test_draw_matches_brute_force(spark, rows):
    target = ["the new york river", "New york, new york", None]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = importance.draw_documents(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=20)
    corpus, wanted = Counter(), Counter()
    for _, text, *_ in rows:
        corpus.update(features(text)[1])
    for text in target:
        wanted.update(features(text)[1])
    S, T = sum(corpus.values()) + 10_000, sum(wanted.values()) + 10_000
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * S / ((corpus[b] + 1) * T))) for b in corpus}
    expected = []
    for doc_id, text, *_ in rows:
        n, found = features(text)
        weight = sum(gain[b] for b in found)
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        expected.append((doc_id, n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((x for x in expected if x[1] >= 20), key=lambda x: (-x[4], x[0] is None, x[0]))
    drawn = [(*x, i) for i, x in enumerate(able[:len(able) * 20 // 100], 1)]
    found = list(map(tuple, got.collect()))
    assert Counter(x[:5] for x in found) == Counter(expected)
    assert sorted((x for x in found if x[5]), key=lambda x: x[5]) == drawn
    nothing = importance.draw_documents(docs.limit(0), docs)
    assert nothing.count() == 0 and nothing.columns == got.columns
    assert importance.draw_documents(docs, docs.limit(0), min_words=10**6).where("rank is not null").count() == 0


def test_smallest_key_is_exact_at_every_rank(spark):
    r = random.Random(8)
    values = [(r.randrange(40), i) for i in range(500)]
    keys = spark.createDataFrame(values, "a long, b long").select(F.struct("a", "b").alias("key"))
    for k in (1, 2, 250, 499, 500):
        found = keys.where(F.col("key") <= importance.smallest_key(keys, k)).count()
        assert found == k


def test_packs_hold_every_token_once_and_without_padding(spark, rows):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    path, library = os.path.join(folder, "byte_bpe_50k.tiktoken"), Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    library.encode_special_tokens = True
    rows = [*rows, (900, "it's <|endoftext|> é漢字😀\u00a0 \x85x", "en", 1, "x", None), (901, "a" + "\n" * 1_000_000 + " b  ", "en", 1, "x", None)]
    packed = packing.pack_documents(spark.createDataFrame(rows, SCHEMA).repartition(3), path)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for p in packed.collect():
        ids = np.frombuffer(p["ids"], "<u4").tolist()
        pieces[p["doc_id"]].append((p["start"], ids, p["doc_tokens"]))
        sequences[p["sequence_id"]].append((p["offset"], len(ids)))
    wanted = defaultdict(list)
    for doc_id, text, *_ in rows:
        wanted[doc_id].append(library.encode(text or "", add_special_tokens=False).ids + [1])
    assert pieces.keys() == wanted.keys()
    for doc_id, texts in wanted.items():
        if len(texts) == 1:
            assert sum((ids for _, ids, _ in sorted(pieces[doc_id])), []) == texts[0]
            assert {n for *_, n in pieces[doc_id]} == {len(texts[0])}
        assert sum(len(ids) for _, ids, _ in pieces[doc_id]) == sum(map(len, texts))
    for spans in sequences.values():
        ends = 0
        for offset, n in sorted(spans):
            assert offset == ends
            ends += n
        assert ends <= 2048 and ends & (ends - 1) == 0
    digests = packing.piece_digests(packed).collect()
    assert len(digests) == sum(map(len, pieces.values())) and all(d["length"] > 0 for d in digests)
    assert packing.pack_documents(spark.createDataFrame([], SCHEMA), path).count() == 0


def test_pieces_go_whole_to_the_cheapest_sequence_with_room():
    pieces = [packing.Piece(i, 0, n) for i, n in enumerate([5, 4, 3, 3, 3, 2])]
    sequences, left = packing.assign(pieces, [10, 10])
    assert [[p.length for p in s] for s in sequences] == [[5, 3, 2], [4, 3, 3]] and not left
    sequences, left = packing.assign([packing.Piece(0, 0, 6), packing.Piece(1, 0, 6), packing.Piece(2, 0, 6)], [8, 8])
    assert [[(p.doc, p.start, p.length) for p in s] for s in sequences] == [[(0, 0, 6), (2, 0, 2)], [(1, 0, 6), (2, 2, 2)]]
    assert left == [packing.Piece(2, 4, 2)]
    r = random.Random(2)
    pieces = [packing.Piece(i, 0, r.randint(1, 1500)) for i in range(2000)]
    sequences, left = packing.assign(pieces, [2048] * (sum(p.length for p in pieces) // 2048))
    costs = [sum(packing.cost(p.length) for p in s) for s in sequences]
    assert all(sum(p.length for p in s) == 2048 for s in sequences) and max(costs) < 1.12 * sum(costs) / len(costs)
