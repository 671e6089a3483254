"""Line dedup: drop lines whose template recurs across documents.

Each line goes down a tree of fixed depth: its number of tokens, then its leading
tokens, with tokens that hold a digit taken for a variable field.  At a leaf that many
documents reach, a position that has the same token in three of four lines or more
is fixed, and every other one is a variable field.  The fixed tokens are the leaf's
template, if they make up half of the line and at least three tokens.  Lines that have
nearly all of them share it, whatever their fields hold.

A template, or a line as it stands, recurs when at least ``min_documents`` documents hold
it.  Ten words or more
don't repeat by chance, so a line of that length recurs from two documents on if they
hold it word for word, and so does a shorter one together with the line before or after
it.  Recurring lines go from every document but the first (smallest id), so that no
content, copied articles included, leaves the corpus altogether.  Lines of fewer than three tokens
stay.  Only hashes are shuffled until the documents themselves are rebuilt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.llm.words import SPACE_CHARS
from folio.sources.scratch import written

LEADING_TOKENS = 2
MIN_TOKENS = 3
MIN_FIXED = 3
BITMAP_WORDS = 1 << 16
MIN_DOCUMENTS = 10
LONG_TOKENS = 10

MASK = "<*>"
DIGIT_TOKEN = r"(?<!\S)[^\s0-9]*+[0-9]\S*"

# Hash of each line with its digits masked.
_TEMPLATES = f"transform(_tokens, t -> if(size(t) < {MIN_TOKENS}, cast(array() as array<bigint>), array(xxhash64(size(t), t))))"

# The leaf of a line's tokens ``t``; lines too short for fixed tokens and a field have none.
_LEAF = f"if(size(t) > {MIN_FIXED}, xxhash64(size(t), slice(t, 1, {LEADING_TOKENS})), null)"

# Hashes of each line as written, from LONG_TOKENS tokens on, or else of it with a neighbour if both have as many.
_PASSAGES = f"""
transform(_tokens, (t, i) -> case
  when size(t) < {MIN_TOKENS} then cast(array() as array<bigint>)
  when size(t) >= {LONG_TOKENS} then array(_written[i])
  else concat(
    if(i > 0 and size(t) + size(get(_tokens, i - 1)) >= {LONG_TOKENS}, array(xxhash64('after', get(_written, i - 1), _written[i])), array()),
    if(size(t) + size(get(_tokens, i + 1)) >= {LONG_TOKENS}, array(xxhash64('before', _written[i], get(_written, i + 1))), array()))
end)"""

# The lowest bit tells passages, which recur from two documents on, from templates.
_MARKED = f"""
zip_with({_TEMPLATES}, {_PASSAGES}, (t, p) -> concat(transform(t, h -> h & ~1L), transform(p, h -> h | 1L)))"""


def _lines(text: str) -> Column:
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n")


def _tokens(line: Column) -> Column:
    masked = F.when(line.rlike("[0-9]"), F.regexp_replace(line, DIGIT_TOKEN, MASK)).otherwise(line)
    # Cutting at single spaces is much faster than cutting at a pattern.
    spaced = F.when(masked.rlike(r"[\t\x0B\f\r]"), F.regexp_replace(masked, r"[\t\x0B\f\r]", " ")).otherwise(masked)
    return F.array_remove(F.split(spaced, " "), "")


def _leaf_templates(lines: DataFrame) -> DataFrame:
    """``_leaf, _fixed``: for every leaf the hash of the fixed token at each position, or null for a field.

    ``lines`` has ``_leaf`` and ``_hashes`` of the lines' tokens.
    """
    tokens = lines.select("_leaf", F.posexplode("_hashes").alias("_at", "_hash")).groupBy("_leaf", "_at", "_hash").agg(F.count("*").alias("_n"))
    top = tokens.groupBy("_leaf", "_at").agg(F.max_by("_hash", F.struct("_n", "_hash")).alias("_hash"), F.max("_n").alias("_top"), F.sum("_n").alias("_n"))
    fixed = F.when(4 * F.col("_top") >= 3 * F.col("_n"), F.col("_hash"))
    return (top.groupBy("_leaf").agg(F.sort_array(F.collect_list(F.struct("_at", fixed.alias("_hash"))))["_hash"].alias("_fixed"))
            .withColumn("_n_fixed", F.size(F.array_compact("_fixed")))
            .where((F.col("_n_fixed") >= MIN_FIXED) & (2 * F.col("_n_fixed") >= F.size("_fixed"))))


def _in_bitmap(lines: DataFrame, leaves: DataFrame) -> DataFrame:
    """``lines`` whose ``_leaf`` may be one of ``leaves``, by a bitmap of at most ``BITMAP_WORDS`` words."""
    def placed(leaf: str) -> tuple[Column, Column]:
        return F.pmod(leaf, F.lit(BITMAP_WORDS)), F.expr(f"shiftleft(1L, cast(shiftrightunsigned({leaf}, 58) as int))")

    word, bit = placed("_leaf")
    bitmap = leaves.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    return lines.join(F.broadcast(bitmap), (word == F.col("_word")) & (bit.bitwiseAND(F.col("_bits")) != 0), "left_semi")


def _with_fields(documents: DataFrame, leaves: DataFrame, min_documents: int) -> DataFrame:
    """``_id, _digest, _line`` of lines whose leaf has a recurring template, but for the first document of each.

    ``documents`` has ``_id, _digest, _tokens``; ``leaves`` has ``_id`` and every ``_leaf`` of a document once.
    """
    reached = leaves.groupBy("_leaf").agg(F.count("*").alias("_n")).where(F.col("_n") >= min_documents).select("_leaf")
    reached = written(reached, "reached-leaves")
    lines = documents.select("_id", "_digest", F.posexplode("_tokens").alias("_line", "t")).withColumn("_leaf", F.expr(_LEAF))
    # Most lines lie at rare leaves and stay out of the shuffle.
    lines = (_in_bitmap(lines, reached).join(reached, "_leaf").select("_id", "_digest", "_line", "_leaf", F.transform("t", lambda token: F.when(token != MASK, F.xxhash64(token))).alias("_hashes")))
    lines = written(lines, "lines-of-leaves")
    kept = F.size(F.filter(F.zip_with("_fixed", "_hashes", lambda a, b: a == b), lambda same: same))
    fitting = lines.join(_leaf_templates(lines), "_leaf").where(5 * kept >= 4 * F.col("_n_fixed")).select("_id", "_digest", "_line", "_leaf")
    per_document = fitting.groupBy("_leaf", "_id", "_digest").agg(F.lit(1).alias("_one"))
    recurring = (per_document.groupBy("_leaf").agg(F.count("*").alias("_n"), F.min("_id").alias("_first"))
                 .where(F.col("_n") >= min_documents).drop("_n"))
    return fitting.join(recurring, "_leaf").where(~F.col("_id").eqNullSafe(F.col("_first"))).select("_id", "_digest", "_line")


def drop_recurring_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS,
                         doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with recurring lines taken out of ``text``, plus ``n_lines`` and ``n_dropped``.

    Every row and every other column stays; a text may become empty, and a null text
    stays null.  A row without an id counts as a document but never as the first.
    Repeated rows are treated alike and count as documents of their own, but as one for
    templates with fields.  An empty table gives an empty one.  ``n_lines`` and
    ``n_dropped`` replace columns of those names.
    """
    digest = F.xxhash64(F.col(text))
    documents = docs.select(F.col(doc_id).alias("_id"), digest.alias("_digest"), F.transform(_lines(text), _tokens).alias("_tokens"),
                            F.transform(_lines(text), lambda line: F.xxhash64(F.btrim(line, F.lit(SPACE_CHARS)))).alias("_written"))
    templates = written(documents.select("_id", "_digest", F.expr(_MARKED).alias("_templates"), F.expr(
        f"array_distinct(array_compact(transform(_tokens, t -> {_LEAF})))").alias("_leaves")), "line-templates")
    held = templates.select("_id", F.explode(F.array_distinct(F.flatten("_templates"))).alias("_template"))
    recurring = (held.groupBy("_template").agg(F.count("*").alias("_n"), F.min("_id").alias("_first"))
                 .where(F.col("_n") >= F.when(F.col("_template") % 2 == 0, min_documents).otherwise(2)).drop("_n"))
    by_line = (templates.select("_id", "_digest", F.posexplode("_templates").alias("_line", "_of_line"))
               .select("_id", "_digest", "_line", F.explode("_of_line").alias("_template")))
    as_written = by_line.join(recurring, "_template").where(~F.col("_id").eqNullSafe(F.col("_first"))).select("_id", "_digest", "_line")
    with_fields = _with_fields(documents, templates.select("_id", F.explode("_leaves").alias("_leaf")), min_documents)
    dropped = (as_written.union(with_fields).groupBy("_id", "_digest").agg(F.collect_set("_line").alias("_drop"))
               .select(F.col("_id").alias("_drop_id"), F.col("_digest").alias("_drop_digest"), "_drop"))
    # Within a struct, columns of the documents can't clash with those used here.
    rows = docs.select(F.struct("*").alias("_doc"), F.col(doc_id).alias("_id"), digest.alias("_digest"), F.col(text).alias("_text"))
    joined = rows.join(dropped, rows["_digest"].eqNullSafe(F.col("_drop_digest")) & rows["_id"].eqNullSafe(F.col("_drop_id")), "left")
    split = joined.withColumn("_split", F.when(F.col("_drop").isNotNull(), F.split("_text", "\n")))
    left = F.when(F.col("_drop").isNull(), F.col("_text")).otherwise(F.expr(
        "array_join(transform(array_except(sequence(0, size(_split) - 1), _drop), i -> _split[i]), '\n')"))
    n_lines = F.when(F.col("_text").isNull(), 0).otherwise(F.size(_lines("_text"))).cast("long")
    return split.select(
        *[(left if name == text else F.col("_doc")[name]).alias(name) for name in docs.columns if name not in ("n_lines", "n_dropped")],
        n_lines.alias("n_lines"), F.coalesce(F.size("_drop"), F.lit(0)).cast("long").alias("n_dropped"))
