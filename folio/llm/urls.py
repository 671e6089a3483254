"""URL filtering against a list of hosts and path prefixes.

A list entry is a canonical URL without scheme, such as ``example.org/news/``.  It
fits its host and all subdomains where the path starts with the entry's path, and
the longest fitting entry decides.

The hosts that a URL's host ends in are looked up first.  For each that is listed, the
URL has one candidate key for every length of the paths listed there.  A blocked Bloom
filter over the list passes possible hits: a key's four
bits lie in one block of four 64-bit words, so one probe reads one block.  The filter
has a fixed number of blocks and is broadcast; it never grows with the list.  An
exact hash join on the key then removes its false positives.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 65,536 blocks of 32 bytes: 2 MB, under 1% false positives up to about a million entries.
BLOOM_BLOCKS = 1 << 16
_WORDS = range(4)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _with_bits(keys: DataFrame) -> DataFrame:
    """``keys`` with the block of ``key`` and its bit in each word of that block."""
    h = F.xxhash64("key")
    bit = [F.expr(f"shiftleft(1L, cast(shiftright(xxhash64(key, 1), {6 * i}) & 63 as int))") for i in _WORDS]
    return keys.withColumns({"_block": F.pmod(h, F.lit(BLOOM_BLOCKS)), **{f"_bit{i}": bit[i] for i in _WORDS}})


def bloom_filter(listed: DataFrame) -> DataFrame:
    """The filter as a table of at most ``BLOOM_BLOCKS`` rows: ``block`` and its words."""
    return (_with_bits(listed).groupBy(F.col("_block").alias("block"))
            .agg(*[F.bit_or(f"_bit{i}").alias(f"word{i}") for i in _WORDS]))


def possible_hits(keys: DataFrame, listed: DataFrame) -> DataFrame:
    """Rows of ``keys`` whose ``key`` the filter over the ``key`` of ``listed`` lets through."""
    held = F.col("_block") == F.col("block")
    for i in _WORDS:
        held = held & (F.col(f"word{i}").bitwiseAND(F.col(f"_bit{i}")) != 0)
    return _with_bits(keys).join(F.broadcast(bloom_filter(listed)), held, "left_semi").select(*keys.columns)


def judge_urls(pages: DataFrame, listed: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (the deciding entry or null) and ``verdict``.

    These replace columns of the same names.  ``listed`` has ``host``, ``path`` and
    ``verdict``.  URLs that no entry fits get
    ``default``.  Null URLs and those without ``://`` have an empty host and path.
    Of entries equally long, the one later in code point order decides; an entry
    listed with both verdicts blocks.
    """
    entries = listed.select(F.concat("host", "path").alias("key"), "host", "path", "verdict")
    # Paths are URL-sized, so a host has few lengths however many of its paths are listed.
    hosts = entries.groupBy(F.col("host").alias("key")).agg(F.collect_set(F.length("path")).alias("lengths"))
    judged = ("host", "path", "rule", "verdict")
    parts = pages.select(*[F.col(c) for c in pages.columns if c not in judged or c == url], url_host(F.col(url)).alias("_host"), url_path(F.col(url)).alias("_path"))
    # Every host that the URL's host equals or is a subdomain of.
    ends = parts.select("_host", "_path", F.explode(F.expr(
        "transform(sequence(1, size(split(_host, '[.]'))), n -> substring_index(_host, '.', -n))")).alias("key"))
    at_host = possible_hits(ends, hosts).join(hosts.hint("shuffle_hash"), "key")
    keys = at_host.select("_host", "_path", "key", F.explode("lengths").alias("n")).where(F.length("_path") >= F.col("n")).select(
        "_host", "_path", F.expr("concat(key, substr(_path, 1, n))").alias("key"))
    exact = possible_hits(keys, entries).join(entries.select("key", "verdict").hint("shuffle_hash"), "key")
    best = (exact.groupBy("_host", "_path")
            .agg(F.max(F.struct(F.length("key").alias("n"), F.col("key"), F.col("verdict"))).alias("_best")))
    return parts.join(best, ["_host", "_path"], "left").select(
        *[parts[c] for c in parts.columns if c not in ("_host", "_path")], F.col("_host").alias("host"), F.col("_path").alias("path"),
        F.col("_best.key").alias("rule"), F.coalesce("_best.verdict", F.lit(default)).alias("verdict"))
