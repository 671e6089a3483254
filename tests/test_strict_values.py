"""Strict parsing and connected components, on small made-up rows."""


from folio.functions.parsing import plain_integer, strict_date, utc_timestamp
from folio.operators.components import connected_components


def test_a_trailing_line_break_is_not_parsed(spark):
    row = spark.createDataFrame([("12\n", "1911-02-03\n", "2024-01-01T00:00:00\n")], "n string, d string, t string")
    assert tuple(row.select(plain_integer("n"), strict_date("d"), utc_timestamp("t")).first()) == (None, None, None)


def test_components_join_chains_and_stars(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(7, 7), (50, None)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(21)}, **{i: 100 for i in range(100, 140)}}
