"""Quality filtering by weak supervision.

Rules look at simple statistics of a text and vote "good", "bad" or abstain.
Expectation-maximisation over the vote patterns of the whole corpus estimates how
each rule votes on good and on bad texts, and the posterior probability that a
text is good decides, instead of every rule having to pass.

The corpus enters the fit as counts of vote patterns: at most 3 ** (number of
rules) rows, whatever the number of documents.  Each iteration is one aggregate
over them that returns a single row of sums.

Null and empty texts have no words; they fail the base rule and are not kept.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.llm.words import words
from folio.sources.scratch import written

GOOD, BAD, ABSTAIN = 1, -1, 0

# Frequent function words of English, German, French and Spanish.
FUNCTION_WORDS = (
    "the", "of", "and", "to", "in", "that", "is", "with",
    "der", "die", "und", "das", "ist", "nicht", "mit", "von",
    "le", "la", "les", "de", "et", "est", "que", "pour",
    "el", "los", "en", "y", "es", "por", "una", "con",
)

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the measurements that the rules read.

    ``n_words``; ``word_chars``: code points in words; ``n_symbols``: characters of
    ``#*$%&|<>``; ``n_dup_lines``: lines with a word that equal an earlier line;
    ``n_repeat_words``: words covered by three-word windows that the text holds at
    least twice; ``n_capitals``; ``n_stops``: words ending a sentence;
    ``n_bangs``: words ending in repeated exclamation or question marks;
    ``n_function_words``: distinct function words.  Columns of ``docs`` under these
    names are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    # Each window's hash shares a long with its position, so one sort of plain longs
    # brings equal windows together.  Of the few found, those that only agree in the bits
    # left to the hash are sorted out by whole hashes.
    windows = F.expr(
        "case when n_words < 3 then cast(array() as array<bigint>) else sort_array(transform("
        "sequence(0, cast(n_words as int) - 3), i -> "
        "shiftleft(xxhash64(_words[i], _words[i + 1], _words[i + 2]), _bits) | cast(i as bigint))) end")
    alike = F.expr(
        "transform(filter(_windows, (x, i) -> "
        "(i > 0 and shiftright(_windows[i - 1], _bits) = shiftright(x, _bits)) or "
        "(i < size(_windows) - 1 and shiftright(_windows[i + 1], _bits) = shiftright(x, _bits))), "
        "x -> x & (shiftleft(1L, _bits) - 1))")
    hashed = F.expr(
        "sort_array(transform(_alike, x -> named_struct('hash', xxhash64(_words[cast(x as int)], _words[cast(x as int) + 1], "
        "_words[cast(x as int) + 2]), 'at', x)))")
    repeated = F.expr(
        "sort_array(transform(filter(_hashed, (x, i) -> (i > 0 and _hashed[i - 1].hash = x.hash) or "
        "(i < size(_hashed) - 1 and _hashed[i + 1].hash = x.hash)), x -> x.at))")
    covered = F.expr(
        "aggregate(_repeated, named_struct('n', 0L, 'end', 0L), (a, x) -> "
        "named_struct('n', a.n + 3 - greatest(0L, a.end - x), 'end', x + 3)).n")
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return (
        docs.withColumn("_words", words(F.col(text)))
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("_bits", F.ceil(F.log2(F.col("n_words") + 2)).cast("int"))
        .withColumn("_windows", windows)
        .withColumn("_alike", alike)
        .withColumn("_hashed", hashed)
        .withColumn("_repeated", repeated)
        .withColumn("n_repeat_words", covered)
        .withColumn("word_chars", F.length(F.concat_ws("", "_words")).cast("long"))
        .withColumn("n_symbols", (F.length(body) - F.length(F.regexp_replace(body, r"[#*$%&|<>]+", ""))).cast("long"))
        .withColumn("n_capitals", (F.length(body) - F.length(F.regexp_replace(body, r"\p{Lu}+", ""))).cast("long"))
        .withColumn("_lines", lines)
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
        .withColumn("n_stops", F.size(F.filter("_words", lambda w: F.substring(w, -1, 1).isin(".", "!", "?"))).cast("long"))
        .withColumn("n_bangs", F.size(F.filter("_words", lambda w: F.substring(w, -2, 2).isin("!!", "??", "!?", "?!"))).cast("long"))
        .withColumn("n_function_words", F.size(F.array_intersect(
            "_words", F.array(*[F.lit(w) for w in FUNCTION_WORDS]))).cast("long"))
        .drop("_words", "_bits", "_windows", "_alike", "_hashed", "_repeated", "_lines")
    )


def base_failed() -> Column:
    """Whether a text is too short or repeats itself too much to be judged at all."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def votes() -> dict[str, Column]:
    """The rules: each looks at one kind of damage and votes only where it is clear."""
    n = F.greatest(F.col("n_words"), F.lit(1))
    chars = F.greatest(F.col("word_chars"), F.lit(1))

    def vote(good: Column, bad: Column) -> Column:
        return F.when(bad, BAD).when(good, GOOD).otherwise(ABSTAIN).cast("tinyint")

    symbols, length = F.col("n_symbols") / n, F.col("word_chars") / n
    capitals, repeats = F.col("n_capitals") / chars, F.col("n_repeat_words") / n
    lines, stops, bangs = F.col("n_dup_lines"), F.col("n_stops") / n, F.col("n_bangs") / n
    return {
        "_v_symbols": vote(symbols < 0.02, symbols > 0.1),
        "_v_length": vote((length >= 3) & (length <= 10), (length < 2.5) | (length > 15)),
        "_v_capitals": vote(capitals < 0.1, capitals > 0.4),
        "_v_repeats": vote(repeats < 0.1, repeats > 0.3),
        "_v_lines": vote(lines == 0, lines * 20 > n),
        "_v_sentences": vote((stops > 0.005) & (stops < 0.4), (stops == 0) | (stops > 0.6)),
        "_v_bangs": vote(bangs == 0, bangs > 0.05),
        "_v_language": vote(F.col("n_function_words") >= 2, F.col("n_function_words") == 0),
    }


@dataclass(frozen=True)
class QualityModel:
    """Log-odds of "good": a prior and, for every rule, one weight for each vote."""

    prior: float
    weights: dict[str, dict[int, float]]

    def log_odds(self, ballots: dict[str, Column]) -> Column:
        """The log-odds given each rule's vote."""
        total = F.lit(self.prior)
        for rule, column in ballots.items():
            w = self.weights[rule]
            total = total + F.when(column == GOOD, w[GOOD]).when(column == BAD, w[BAD]).otherwise(w[ABSTAIN])
        return total


def fit_quality_model(stats: DataFrame, iterations: int = 25, tolerance: float = 0.001) -> QualityModel:
    """Estimate from the votes alone how rules behave on good and on bad texts.

    ``stats`` is a written table from :func:`text_statistics` (planning filters over the
    unwritten expressions can take very long); texts that fail the base rule are left out.  The first guess weighs a vote "bad" three times as much as one "good",
    because each rule sees only its own kind of damage.  An empty table gives a
    model that follows that first guess.  Iterations end early once the share of good
    texts settles to within ``tolerance`` in log-odds.
    """
    rules = votes()
    weights = {rule: {GOOD: 1.0, BAD: -3.0, ABSTAIN: 0.0} for rule in rules}
    model = QualityModel(-float(len(rules)) / 3, weights)
    ballots = stats.where(~base_failed()).select(*[v.alias(rule) for rule, v in rules.items()])
    patterns = written(ballots.groupBy(*rules).agg(F.count("*").alias("_n")).coalesce(1), "vote-patterns")
    columns = {rule: F.col(rule) for rule in rules}
    for _ in range(iterations):
        good = F.col("_n") / (1 + F.exp(-model.log_odds(columns)))
        sums = patterns.select(*rules, "_n", good.alias("_g")).agg(
            F.sum("_n").alias("n"), F.sum("_g").alias("g"),
            *[F.sum(F.when(F.col(rule) == v, F.col(part))).alias(f"{rule}{part}{v}")
              for rule in rules for v in (GOOD, BAD, ABSTAIN) for part in ("_n", "_g")],
        ).first()
        if not sums["n"]:
            break
        n, g = float(sums["n"]), sums["g"]
        fitted = {}
        for rule in rules:
            fitted[rule] = {}
            for v in (GOOD, BAD, ABSTAIN):
                held, held_good = float(sums[f"{rule}_n{v}"] or 0), sums[f"{rule}_g{v}"] or 0.0
                on_good = (held_good + 1) / (g + 3)
                on_bad = (max(held - held_good, 0.0) + 1) / (n - g + 3)
                fitted[rule][v] = math.log(on_good / on_bad)
            # A rule never argues against its own vote.
            fitted[rule][GOOD] = max(fitted[rule][GOOD], 0.0)
            fitted[rule][BAD] = min(fitted[rule][BAD], 0.0)
        previous, model = model, QualityModel(math.log((g + 1) / (n - g + 1)), fitted)
        if abs(model.prior - previous.prior) < tolerance:
            break
    return model


def judge(stats: DataFrame, model: QualityModel) -> DataFrame:
    """``stats`` with ``base_failed``, ``quality`` (posterior, 0 to 1) and ``kept``."""
    quality = 1 / (1 + F.exp(-model.log_odds(votes())))
    return (stats.withColumn("base_failed", base_failed())
            .withColumn("quality", quality)
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5)))
