"""Document operators against brute force, on small rows made up for the tests."""

import hashlib
import os
import random
import re

import pytest

from folio.llm import byte_bpe, mixing, near_duplicates, quality, templates, toxicity

SCHEMA = "doc_id long, text string, source string, n_lines string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed, n):
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefghij") for _ in range(r.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    base = prose(1, 120).split()
    near = [" ".join(base[:k] + ["changed"] + base[k + 1:]) for k in (10, 60, 110)]
    return [(1, " ".join(base), "a", "x"), *[(i + 2, t, "a", None) for i, t in enumerate(near)], (5, near[0], None, "x"),
            (6, None, "b", "x"), (7, "", "b", "x"), (8, " \n\t", None, "x"), (9, "one two", "c", "x"), (9, "one two", "c", "x"),
            (None, prose(2, 80), "c", "x"), (11, "w" * 50_000 + " end", "a", "x"), (12, "a b c a b c a b\nsame\nsame #$", "b", "x")]


def repeated_words(ws):
    windows = [tuple(ws[i:i + 3]) for i in range(len(ws) - 2)]
    return len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)})


def test_statistics_match_brute_force(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    stats = quality.text_statistics(docs)
    for r in stats.collect():
        text = r["text"] or ""
        ws, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        assert (r["n_words"], r["word_chars"], r["n_symbols"]) == (len(ws), sum(map(len, ws)), sum(c in "#*$%&|<>" for c in text))
        assert (r["n_dup_lines"], r["n_repeat_words"]) == (len(lines) - len(set(lines)), repeated_words(ws))
    assert quality.judge(stats, quality.fit_quality_model(stats)).count() == len(rows)
    empty = quality.text_statistics(docs.limit(0))
    assert quality.judge(empty, quality.fit_quality_model(empty)).count() == 0


def test_lines_of_a_recurring_template_stay_in_the_first_document_only(spark):
    line = "Page {} of the yearly report on open water quality"
    rows = [(i, f"{prose(i, 9)}\n{line.format(i)}", "s", "x") for i in range(12)] + [(20, None, "s", "x"), (21, "", "s", "x")]
    got = {r["doc_id"]: r for r in templates.drop_recurring_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[0]["text"] == rows[0][1] and got[20]["text"] is None and got[21]["text"] == ""
    assert all(got[i]["text"] == prose(i, 9) and got[i]["n_dropped"] == 1 for i in range(1, 12))


def test_long_lines_recur_from_two_documents_on(spark):
    long, short = prose(50, 12), "see you next week"
    rows = [(1, f"{prose(1, 20)}\n{long}", "s", "x"), (2, f"{short}\n{long}\n{prose(2, 20)}", "s", "x"), (3, f"{short}\n{long}", "s", "x"),
            (4, f"{short}\n{prose(4, 20)}", "s", "x")]
    got = {r["doc_id"]: r["text"] for r in templates.drop_recurring_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: rows[0][1], 2: f"{short}\n{prose(2, 20)}", 3: "", 4: rows[3][1]}


def test_different_words_never_count_as_repeated(spark):
    words = "array_join(transform(sequence(1, 6000000), i -> hex(i)), ' ')"
    docs = spark.sql(f"select {words} as text union all select concat({words}, ' 1 2 3') from range(1)")
    assert sorted(r[0] for r in quality.text_statistics(docs).select("n_repeat_words").collect()) == [0, 6]


def test_near_copies_share_a_class(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    got = near_duplicates.near_duplicate_classes(docs).collect()
    classes = {r["doc_id"]: r["class_id"] for r in got}
    assert len(got) == len(rows) and {classes[i] for i in range(1, 6)} == {1}
    assert [classes[i] for i in (6, 9, 11, 12, None)] == [6, 9, 11, 12, None]
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert ids.count(1) == 1 and ids.count(9) == 1 and not {2, 3, 4, 5} & set(ids) and {6, 11, 12, None} <= set(ids)


def test_a_text_joins_through_a_member_that_is_no_hub(spark):
    rows = []
    for family in range(12):
        base, other = ([f"{kind}{family}x{i}" for i in range(400)] for kind in "ab")
        far = base[:354] + other[354:]
        near = base[:392] + far[392:]
        copies = [[f"c{family}x{k}"] * 3 + base[3:] for k in range(4)]
        rows += [(10 * family + i, " ".join(ws), "s", "x") for i, ws in enumerate([base, near, far, *copies])]
    got = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["doc_id"]: r["class_id"] for r in got} == {r[0]: r[0] // 10 * 10 for r in rows}


def test_classes_match_a_comparison_of_all_pairs(spark):
    r, rows = random.Random(21), []
    for family in range(25):
        base = prose(1000 + family, r.randint(30, 200)).split()
        for _ in range(8):
            ws = list(base)
            for _ in range(r.randint(0, max(1, len(ws) // 25))):
                at = r.randrange(len(ws))
                ws[at:at + r.randint(0, 2)] = [r.choice("xyz") * r.randint(1, 9)]
            rows.append((len(rows), " ".join(ws), "s", "x"))
    sets = [{tuple(ws[i:i + 5]) for i in range(len(ws) - 4)} for ws in (row[1].split() for row in rows)]
    class_of = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]) and class_of[i] != class_of[j]:
                old, new = max(class_of[i], class_of[j]), min(class_of[i], class_of[j])
                class_of = [new if c == old else c for c in class_of]
    got = {x["doc_id"]: x["class_id"] for x in near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(set(class_of)) < 150 and sum(got[i] == class_of[i] for i in got) >= 0.98 * len(rows)


def test_mix_meets_its_targets(spark):
    docs = spark.createDataFrame([(i, prose(i, 40 + i % 50), f"s{i % 4}" if i % 5 else None, "x") for i in range(400)] + [(900, None, "s1", "x")], SCHEMA)
    weights = mixing.cycled_weights(docs)
    mixed = mixing.mix(docs, weights).toPandas()
    assert len(mixed) == 401 and (mixed.taken <= 2 * mixed["size"]).all()
    by_source = mixed.groupby("source", dropna=False).agg(target=("target", "first"), taken=("taken", "sum"), size=("size", "sum"))
    assert abs(by_source.target.sum() - 1.5 * by_source["size"].sum()) < 1
    assert (abs(by_source.taken / by_source.target - 1) < 0.05).all()
    again = mixing.mix(docs.repartition(7), weights).toPandas()
    assert dict(zip(mixed.doc_id, mixed.taken)) == dict(zip(again.doc_id, again.taken))


def test_a_very_large_source_gets_no_extra_slot(spark):
    sizes = [1_924_353_637, 10**12 + 7, 3 * 10**13 + 11, 1, 0]
    slots = mixing.with_slots(spark.createDataFrame([(n, 2.0 * n) for n in sizes], "source_size long, target double")).collect()
    assert all(r["n_slots"] == (2 * r["n_blocks"] if r["source_size"] else 0) for r in slots)


def test_byte_tokens_equal_tiktoken_and_decode(spark, rows):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = byte_bpe.ByteBpe(path).ranks
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    odd = [(30, "aaaa" * 300, "s", "x"), (31, "é漢字😀 <|endoftext|>\x1c\x85  x", "s", "x")]
    encoded = byte_bpe.encode_texts(spark.createDataFrame(rows + odd, SCHEMA), path)
    for r in byte_bpe.decode_ids(encoded, path).collect():
        assert r["ids"] == library.encode_ordinary(r["text"] or "")
        assert hashlib.sha256(r["decoded"]).digest() == hashlib.sha256((r["text"] or "").encode()).digest()


def test_automaton_finds_misspelled_terms_and_stems():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row = next_row(row, i, x, b)
        return row[-1]

    def next_row(row, i, x, b):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        return new

    terms, r = ["rascal", "knave", "oaf"], random.Random(5)
    automaton = toxicity.TermAutomaton({t: False for t in terms})
    for _ in range(3000):
        word = list(r.choice(terms))
        for _ in range(r.randint(0, 2)):
            at = r.randrange(len(word) + 1)
            word[at:at + r.randint(0, 1)] = r.choice(["", "a", "k", "z"])
        word = "".join(word)
        near = [d for t in terms if (d := distance(word, t)) <= (1 if len(t) >= 5 else 0)]
        assert automaton.edits(word) == min(near, default=None), word
    assert toxicity.TermAutomaton({"rasc": True}).edits("rascality") == 0


def test_toxicity_learns_from_labels_and_scores_every_row(spark):
    # Made-up documents: the insults are mild and stand for any listed term.
    texts = [(i, prose(i, 60) + (" you rascal and knave " if i % 4 == 0 else " ") + prose(i + 999, 9)) for i in range(400)]
    docs = spark.createDataFrame(texts + [(1000, None), (1001, ""), (None, "rascal rascal knave")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, label int")
    model = toxicity.fit_toxicity_model(docs, labels)
    scored = toxicity.score_toxicity(docs, model).collect()
    assert len(scored) == 403 and all(0 <= r["score"] <= 1 for r in scored)
    got = {r["doc_id"]: r["predicted"] for r in scored}
    assert all(got[i] == int(i % 4 == 0) for i in range(300, 400)) and got[1000] == got[1001] == 0
    assert toxicity.fit_toxicity_model(docs, labels.where("label = 0")).terms == {}
