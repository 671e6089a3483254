"""Line dedup against a plain-Python statement of it, on small rows made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pytest

from folio.llm import templates

SCHEMA = "doc_id long, text string, n_lines string, _drop string"
NAMES = [a + b for a in ("Ann", "Bo", "Cleo", "Dag", "Eve") for b in ("", "a", "ette", "son", "ine")]
SECTIONS = ["News", "Sports", "Travel", "Food", "Letters", "Money", "Garden"]


def masked(line):
    return tuple("<*>" if re.search("[0-9]", w) else w for w in re.findall(r"[^ \t-\r]+", line))


def without_recurring(rows, least=10):
    """The texts that are left, by the same rules without hashes, joins or aggregates."""
    split = [[] if text is None else text.split("\n") for _, text, *_ in rows]
    places, keys = defaultdict(set), {}
    leaves = defaultdict(list)
    for d, lines in enumerate(split):
        tokens, bare = [masked(x) for x in lines], [x.strip(" \t\n\x0b\f\r") for x in lines]
        for i, t in enumerate(tokens):
            if len(t) < 3:
                continue
            found = [("template", t)]
            if len(t) >= 10:
                found.append(("passage", bare[i]))
            else:
                if i and len(t) + len(tokens[i - 1]) >= 10:
                    found.append(("after", bare[i - 1], bare[i]))
                if i + 1 < len(lines) and len(t) + len(tokens[i + 1]) >= 10:
                    found.append(("before", bare[i], bare[i + 1]))
            keys[d, i] = found
            for key in found:
                places[key].add(d)
            if len(t) > 3:
                leaves[len(t), t[:2]].append((d, i, t))
    for leaf, lines in leaves.items():
        if len({d for d, _, _ in lines}) < least:
            continue
        fixed = []
        for column in zip(*(t for _, _, t in lines)):
            token, n = Counter(column).most_common(1)[0]
            fixed.append(token if 4 * n >= 3 * len(lines) and token != "<*>" else None)
        n_fixed = len(fixed) - fixed.count(None)
        if n_fixed >= 3 and 2 * n_fixed >= len(fixed):
            for d, i, t in lines:
                if 5 * sum(a == b for a, b in zip(fixed, t)) >= 4 * n_fixed:
                    keys[d, i].append(("leaf", leaf))
                    places["leaf", leaf].add(d)
    recurring = {key: min(rows[d][0] for d in ds) for key, ds in places.items() if len(ds) >= (least if key[0] in ("template", "leaf") else 2)}
    for d, (doc_id, text, *_) in enumerate(rows):
        kept = [x for i, x in enumerate(split[d]) if not any(recurring.get(k, doc_id) != doc_id for k in keys.get((d, i), ()))]
        yield doc_id, None if text is None else "\n".join(kept)


@pytest.fixture(scope="module")
def rows():
    r = random.Random(11)

    def prose(n):
        return " ".join("".join(r.choice("abcdefghij") for _ in range(r.randint(2, 6))) for _ in range(n))

    made = []
    for i in range(200):
        name, other, section = r.choice(NAMES), r.choice(NAMES), r.choice(SECTIONS)
        made.append([f"Posted by {name} in {section}", f"Report by {name} of the town desk and edited by {other} for the evening paper",
                     f"Written by {name} in the news section", f"Sent by {name} in News", f"It was a {prose(2)}" if i % 3 else f"It was {prose(3)}",
                     f"{i} {i + 1} {i} x{i}", "so long", prose(r.randint(1, 20)), f"Page {i} of {i + 9}"])
        r.shuffle(made[-1])
    rows = [(i, "\n".join(lines), "x", None) for i, lines in enumerate(made)]
    return rows + [(300, None, "x", None), (301, "", "x", None), (302, "\n \n\t", "x", None), (303, prose(60_000) + "\n" + made[0][0], "x", None)]


def test_lines_left_match_the_plain_statement(spark, rows):
    got = templates.drop_recurring_lines(spark.createDataFrame(rows, SCHEMA).repartition(5))
    left = {r["doc_id"]: r["text"] for r in got.collect()}
    assert left == dict(without_recurring(rows)) and len(left) == len(rows)
    # By-lines stay in the first document only; prose that merely starts alike stays everywhere.
    for start in ("Posted by", "Report by", "Written by", "Sent by", "Page"):
        assert [i for i, text in left.items() if start in (text or "")] == [0]
    assert sum("It was" in (text or "") for text in left.values()) == 200


def test_repeated_rows_and_empty_tables(spark, rows):
    twice = templates.drop_recurring_lines(spark.createDataFrame([rows[0]] * 30 + [(None, rows[0][1], "x", None)], SCHEMA)).collect()
    assert [r["text"] for r in twice if r["doc_id"] == 0] == [rows[0][1]] * 30
    none = templates.drop_recurring_lines(spark.createDataFrame([], SCHEMA))
    assert none.count() == 0 and none.columns == ["doc_id", "text", "_drop", "n_lines", "n_dropped"]
