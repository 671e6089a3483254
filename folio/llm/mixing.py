"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a sequence of slots.  Slot ``i`` maps the fractional part of
``i / golden ratio`` through the cumulative weights of the sources, so any stretch
of the mix holds every source in close to its share.  Each source's documents are
shuffled by a hash and laid end to end, and the run of words is cut into equal
blocks.  A source's slots are ranked, and the slot of rank ``r`` takes block ``r``,
starting again at the first block when all are taken.

Ranks and running totals are computed in about sqrt(n) chunks: one small table of
chunk totals, then windows within a chunk.  So no window holds a whole source, even
if one source has most of the rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.llm.words import word_count
from folio.sources.scratch import written

INVERSE_GOLDEN = 0.6180339887498949
BLOCK_WORDS = 256
MIN_BLOCKS = 64
MAX_PASSES = 2
_STEP = 1 << 20


def golden_point(i: Column) -> Column:
    """Fractional part of ``i / golden ratio``, accurate for any slot number."""
    high = F.floor(i / _STEP) * F.lit((_STEP * INVERSE_GOLDEN) % 1.0)
    return F.pmod(F.pmod(high, F.lit(1.0)) + (i % _STEP) * F.lit(INVERSE_GOLDEN), F.lit(1.0))


def _before(value: str, within: list[str], *order: str) -> Column:
    """Sum of ``value`` over the rows before this one."""
    window = Window.partitionBy(*within).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(window), F.lit(0))


def source_targets(sizes: DataFrame, weights: DataFrame, share: float = 1.5) -> DataFrame:
    """One row per source: ``source, source_no, weight, source_size, target``.

    ``share`` times all words are dealt out by weight.  A target stops at
    ``MAX_PASSES`` times its source's size, and the excess is dealt out again by
    weight until no target is above.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    per_source = totals.join(weights.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    # One row for each source: a window over them all stays small.
    numbered = written(per_source.select(
        "source", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())).alias("source_no"),
        F.col("weight").cast("double").alias("weight"), "source_size"), "source-weights")
    limit = MAX_PASSES * F.col("source_size")
    whole = numbered.agg(F.sum("source_size").alias("n"), F.sum("weight").alias("w")).first()
    wanted = share * (whole["n"] or 0)
    level, stopped = wanted / (whole["w"] or 1.0), -1
    while True:
        above = F.col("weight") * level >= limit
        now = numbered.agg(F.count_if(above).alias("n"), F.sum(F.when(above, limit)).alias("full"),
                           F.sum(F.when(~above, F.col("weight"))).alias("w")).first()
        if now["n"] == stopped or not now["w"]:
            break
        level, stopped = (wanted - (now["full"] or 0)) / now["w"], now["n"]
    return numbered.withColumn("target", F.least(F.col("weight") * level, limit).cast("double"))


def with_slots(targets: DataFrame) -> DataFrame:
    """``targets`` with ``n_blocks``, the blocks of each source, and ``n_slots``, how many of them the mix takes."""
    blocks = F.least(F.greatest(F.ceil(F.col("source_size") / BLOCK_WORDS), F.lit(MIN_BLOCKS)), F.greatest("source_size", F.lit(1)))
    slots = F.col("target") * F.col("n_blocks") / F.col("source_size")
    # The quotient may be rounded up, which must not open one more slot.
    most = (MAX_PASSES * F.col("n_blocks")).cast("double")
    return targets.withColumn("n_blocks", blocks.cast("long")).withColumn(
        "n_slots", F.when(F.col("source_size") == 0, 0.0).otherwise(F.least(slots, most)))


def mix_schedule(targets: DataFrame) -> DataFrame:
    """The slots of the mix: ``slot, source_no, block``; ``targets`` has ``n_blocks`` and ``n_slots``."""
    total = targets.agg(F.sum("n_slots").alias("n"), F.count("*").alias("sources")).first()
    # Spare slots at the end let every source reach its number; the rest of them fall away.
    n = math.ceil((total["n"] or 0) * 1.02) + 16
    cells, chunk = max(1024, total["sources"]), math.ceil(math.sqrt(n))
    share = F.col("n_slots") / F.lit(float(total["n"] or 1))
    upto = F.sum(share).over(Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, 0))
    ranges = targets.withColumn("_to", upto).withColumn("_from", F.col("_to") - share)
    ranges = ranges.select("source_no", "n_blocks", "n_slots", "_from", "_to", F.explode(F.sequence(
        F.floor(F.col("_from") * cells), F.floor(F.col("_to") * cells))).alias("_cell"))
    slots = targets.sparkSession.range(n).select(F.col("id").alias("slot"), golden_point(F.col("id")).alias("_point"))
    dealt = slots.withColumn("_cell", F.floor(F.col("_point") * cells)).join(ranges, "_cell").where(
        (F.col("_point") >= F.col("_from")) & (F.col("_point") < F.col("_to"))
    ).select("slot", "source_no", "n_blocks", "n_slots", F.floor(F.col("slot") / chunk).alias("_chunk"))
    earlier = (dealt.groupBy("source_no", "_chunk").agg(F.count("*").alias("_n"))
               .select("source_no", "_chunk", _before("_n", ["source_no"], "_chunk").alias("_earlier")))
    within = F.row_number().over(Window.partitionBy("source_no", "_chunk").orderBy("slot")) - 1
    ranked = dealt.withColumn("_within", within).join(earlier, ["source_no", "_chunk"])
    rank = F.col("_within") + F.col("_earlier")
    return (ranked.withColumn("_rank", rank).where(F.col("_rank") < F.ceil("n_slots"))
            .select("slot", "source_no", F.pmod("_rank", F.col("n_blocks")).alias("block")))


def mix(docs: DataFrame, weights: DataFrame, share: float = 1.5, seed: int = 0,
        doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """How much of every document the mix takes.

    Returns ``doc_id, source, size, source_size, target, taken``, one row for each
    row of ``docs``: sizes are in words, ``taken`` counts repeats and is at most
    ``MAX_PASSES`` times ``size``.  ``weights`` has one row for each source, null
    included.  Null and blank texts have size 0 and nothing is taken of them.  The
    same rows and seed always give the same mix.
    """
    sizes = written(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
                                word_count(F.col(text)).alias("size"), F.xxhash64(text).alias("_digest")), "document-sizes")
    chunks = math.ceil(math.sqrt(sizes.count() + 1))
    targets = with_slots(source_targets(sizes, weights, share))
    targets = written(targets, "source-targets")
    order = F.xxhash64("doc_id", "_digest", F.lit(seed))
    known = targets.select(F.col("source").alias("_source"), "source_no", "source_size", "target", "n_blocks")
    shuffled = (sizes.join(known, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
                .withColumn("_order", order).withColumn("_chunk", F.pmod("_order", F.lit(chunks))))
    earlier = (shuffled.groupBy("source_no", "_chunk").agg(F.sum("size").alias("_n"))
               .select("source_no", "_chunk", _before("_n", ["source_no"], "_chunk").alias("_earlier")))
    key = ["source_no", "_chunk"]
    placed = (shuffled.withColumn("_place", F.row_number().over(Window.partitionBy(*key).orderBy("_order", "doc_id", "size")))
              .withColumn("_within", _before("size", key, "_place"))
              .join(earlier, key).withColumn("_start", F.col("_within") + F.col("_earlier")))
    placed = written(placed.drop("_within", "_earlier", "_order"), "placed-documents")
    # Block b of a source spans the words from floor(b * size / blocks) to the next block's start.
    span = F.col("source_size") / F.col("n_blocks")
    pieces = (placed.where("size > 0").withColumn("block", F.explode(F.sequence(
        F.greatest(F.floor(F.col("_start") / span) - 1, F.lit(0)),
        F.least(F.floor((F.col("_start") + F.col("size")) / span) + 1, F.col("n_blocks") - 1))))
        .withColumn("_words", F.least(F.col("_start") + F.col("size"), F.floor((F.col("block") + 1) * span))
                    - F.greatest(F.col("_start"), F.floor(F.col("block") * span)))
        .where("_words > 0").select("source_no", "_chunk", "_place", "block", "_words"))
    taken = (mix_schedule(targets).join(pieces, ["source_no", "block"])
             .groupBy("source_no", "_chunk", "_place").agg(F.sum("_words").alias("taken")))
    return placed.join(taken, ["source_no", "_chunk", "_place"], "left").select(
        "doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def cycled_weights(docs: DataFrame, cycle: tuple[float, ...] = (5, 2, 1), source: str = "source") -> DataFrame:
    """A weight for every source of ``docs``, in code point order with null last, repeating ``cycle``."""
    sources = docs.select(F.col(source).alias("source")).distinct()
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    at = F.element_at(F.array(*[F.lit(float(w)) for w in cycle]), (number % len(cycle) + 1).cast("int"))
    return sources.select("source", at.alias("weight"))


def mixed_documents(docs: DataFrame, weights: DataFrame, share: float = 1.5, seed: int = 0) -> DataFrame:
    """``docs`` as the mix takes them: each whole document once for every pass, rounded.

    Documents of which the mix takes less than half are left out.
    """
    size = word_count(F.col("text"))
    passes = (mix(docs, weights, share, seed).groupBy("doc_id", "source", "size")
              .agg(F.round(F.sum("taken") / F.greatest(F.sum("size"), F.lit(1))).cast("int").alias("_passes"))
              .where("_passes > 0").select(F.col("doc_id").alias("_id"), F.col("source").alias("_source"),
                                           F.col("size").alias("_size"), "_passes"))
    same = (F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_source")) & (size == F.col("_size")))
    return (docs.join(passes, same).withColumn("_pass", F.explode(F.sequence(F.lit(1), F.col("_passes"))))
            .select(*[docs[c] for c in docs.columns]))
