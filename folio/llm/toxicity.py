"""Toxicity scores from a lexicon that also catches misspelled terms.

The lexicon is learned from labelled documents: words and word stems that toxic
documents hold far more often than others.  It becomes a trie, intersected with a
Levenshtein automaton: a state is the set of trie nodes that the letters read so far
can reach, each with the number of edits spent.  States are worked out when first met,
so reading a word costs one table lookup for each letter.

Every hit is weighed by the window of words around it.  Hits in quotation marks or next
to a reporting word count apart from others, since a text that quotes an insult differs
from one that hurls it.  A logistic model over these counts gives the score.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.words import words

TRAINING_DOCUMENTS = 20_000
MAX_TERMS = 5_000
STEM_LENGTHS = range(4, 9)
EDITS, EDIT_FROM_LENGTH = 1, 5
WINDOW = 4
KEPT_WORDS = 500_000

PUNCTUATION = ".,;:!?()[]{}<>*_~-\"'“”„«»‘’‚‹›…"
OPENING, CLOSING = "\"'“„«‘‚‹»", "\"'”“»’‘›«"
REPORTING = frozenset((
    "said", "says", "called", "calls", "word", "term", "wrote", "quote", "quoted",
    "sagte", "nannte", "wort", "begriff", "schrieb", "zitat",
    "dit", "appelé", "mot", "terme", "écrit", "citation",
    "dijo", "llamó", "palabra", "término", "escribió", "cita",
))


def plain(word: str) -> str:
    """A word as the lexicon spells it: lower case, without punctuation around it."""
    return word.strip(PUNCTUATION).lower()


class TermAutomaton:
    """Finds words within ``EDITS`` letters of a term, or that begin so with a stem.

    ``terms`` maps each term to whether it is a stem.  Terms shorter than
    ``EDIT_FROM_LENGTH`` letters must match exactly.
    """

    def __init__(self, terms: dict[str, bool]):
        self._next: list[dict[str, int]] = [{}]
        self._ends: list[tuple[int, bool] | None] = [None]
        for term, stem in terms.items():
            node = 0
            for letter in term:
                if letter not in self._next[node]:
                    self._next[node][letter] = len(self._next)
                    self._next.append({})
                    self._ends.append(None)
                node = self._next[node][letter]
            self._ends[node] = (EDITS if len(term) >= EDIT_FROM_LENGTH else 0, stem)
        self._states: dict[frozenset, int] = {}
        self._sets: list[frozenset] = []
        self._moves: list[dict[str, int]] = []
        self._word_cost: list[int | None] = []
        self._stem_cost: list[int | None] = []
        self._start = self._state({(0, 0)})

    def _state(self, reached: set[tuple[int, int]]) -> int:
        # A letter of the term may be missing from the word.
        waiting = list(reached)
        while waiting:
            node, edits = waiting.pop()
            if edits < EDITS:
                more = {(child, edits + 1) for child in self._next[node].values()} - reached
                reached |= more
                waiting += more
        key = frozenset(reached)
        if key not in self._states:
            self._states[key] = len(self._sets)
            self._sets.append(key)
            self._moves.append({})
            for costs, stems in ((self._word_cost, False), (self._stem_cost, True)):
                fits = [e for node, e in key if (end := self._ends[node]) and e <= end[0] and (end[1] or not stems)]
                costs.append(min(fits, default=None))
        return self._states[key]

    def _move(self, state: int, letter: str) -> int:
        reached = set()
        for node, edits in self._sets[state]:
            if letter in self._next[node]:
                reached.add((self._next[node][letter], edits))
            if edits < EDITS:
                reached.add((node, edits + 1))
                reached |= {(child, edits + 1) for child in self._next[node].values()}
        self._moves[state][letter] = self._state(reached)
        return self._moves[state][letter]

    def edits(self, word: str) -> int | None:
        """Edits between ``word`` and its nearest term or stem; None if none is near."""
        state, best = self._start, None
        for letter in word:
            following = self._moves[state].get(letter)
            state = self._move(state, letter) if following is None else following
            if not self._sets[state]:
                return best
            stem = self._stem_cost[state]
            if stem is not None and (best is None or stem < best):
                best = stem
        whole = self._word_cost[state]
        return whole if best is None or (whole is not None and whole < best) else best


def quoted(tokens: list[str], at: int) -> bool:
    """Whether the words around ``at`` put it in quotation marks or report it."""
    before, after = tokens[max(0, at - WINDOW):at + 1], tokens[at:at + WINDOW + 1]
    marked = any(w[0] in OPENING for w in before) and any(w.rstrip(".,;:!?")[-1:] in CLOSING for w in after if w.rstrip(".,;:!?"))
    return marked or any(plain(w) in REPORTING for w in before[:-1] + after[1:])


class HitCounter:
    """Counts of a text's hits: exact, misspelled and quoted ones, and its length."""

    def __init__(self, terms: dict[str, bool]):
        self._automaton = TermAutomaton(terms)
        self._clean: set[str] = set()

    def __call__(self, text: str | None) -> list[float]:
        tokens = (text or "").split()
        found = {}
        for token in set(tokens) - self._clean:
            edits = self._automaton.edits(plain(token))
            if edits is None:
                self._clean.add(token)
            else:
                found[token] = edits
        if len(self._clean) > KEPT_WORDS:
            self._clean.clear()
        exact = near = told = 0
        for at, token in enumerate(tokens) if found else ():
            if token in found:
                if quoted(tokens, at):
                    told += 1
                elif found[token]:
                    near += 1
                else:
                    exact += 1
        return [math.log1p(exact), math.log1p(near), math.log1p(told), math.log1p(exact * 100 / max(1, len(tokens)))]


@dataclass(frozen=True)
class ToxicityModel:
    """The lexicon (each term, and whether it is a stem) and the weights of the counts."""

    terms: dict[str, bool]
    weights: tuple[float, ...]
    bias: float


def _entries(texts: DataFrame) -> DataFrame:
    """``entry, whole, toxic, clean``: labelled documents that hold each word and each stem."""
    def count(batches):
        for batch in batches:
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = {plain(t) for t in set((text or "").split())}
                found = [(w, True) for w in own if len(w) > 2] + [(s, False) for s in {w[:n] for w in own for n in STEM_LENGTHS if len(w) >= n}]
                if found:
                    entry, whole = zip(*found)
                    yield pa.RecordBatch.from_arrays([pa.array(entry), pa.array(whole), pa.array([int(label)] * len(found), pa.int64())],
                                                     ["entry", "whole", "toxic"])
    counted = texts.select("text", "label").mapInArrow(count, "entry string, whole boolean, toxic bigint")
    return counted.groupBy("entry", "whole").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))


def choose_terms(words_seen: dict[str, int], stems_seen: dict[str, int]) -> dict[str, bool]:
    """The lexicon among telling words and stems, given the toxic documents that hold each.

    A stem is taken if it is in clearly more documents than any word it begins, is as
    long as it can be without losing documents, and no shorter stem is taken.
    """
    terms: dict[str, bool] = {}
    longest_word: dict[str, int] = {}
    for word, n in words_seen.items():
        for length in STEM_LENGTHS:
            longest_word[word[:length]] = max(longest_word.get(word[:length], 0), n)
    longer: dict[str, int] = {}
    for stem, n in stems_seen.items():
        longer[stem[:-1]] = max(longer.get(stem[:-1], 0), n)
    for stem in sorted(stems_seen, key=len):
        n = stems_seen[stem]
        if n > 1.5 * longest_word.get(stem, 0) and longer.get(stem, 0) < 0.95 * n and not any(stem[:k] in terms for k in range(1, len(stem))):
            terms[stem] = True
    for word in words_seen:
        if not any(terms.get(word[:k]) for k in range(1, len(word) + 1)):
            terms[word] = False
    return terms


def _fit_weights(counts: np.ndarray, labels: np.ndarray, penalty: float = 1.0) -> tuple[tuple[float, ...], float]:
    """Logistic regression by Newton's method; weights are never negative."""
    x = np.hstack([counts, np.ones((len(counts), 1))])
    ridge = np.diag([penalty] * counts.shape[1] + [1e-3])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (labels - p) - ridge @ w)
        w = w + step
        w[:-1] = np.maximum(w[:-1], 0)
        if np.abs(step).max() < 1e-6:
            break
    return tuple(float(v) for v in w[:-1]), float(w[-1])


def _counted(docs: DataFrame, terms: dict[str, bool], column: str) -> DataFrame:
    """``docs`` with their hit counts, read from ``text``, as an array in ``column``."""
    def count(batches):
        counter = HitCounter(terms)
        for batch in batches:
            counts = [counter(t) for t in batch.column("text").to_pylist()]
            kept = [batch.column(n) for n in batch.schema.names if n != "text"]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(counts, pa.list_(pa.float64()))], [*(n for n in batch.schema.names if n != "text"), column])
    fields = ", ".join(f"`{n}` {t}" for n, t in docs.dtypes if n != "text")
    return docs.mapInArrow(count, f"{fields}, `{column}` array<double>")


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Learn lexicon and weights from at most ``most`` labelled documents.

    ``docs`` has ``doc_id, text``; ``labels`` has ``doc_id, label`` (1 toxic, 0 not).
    The sample is taken by a hash of the id.  Near copies in it count once: of documents
    with the same smallest word hash one stays.  Without toxic examples every score is
    below one half.
    """
    chosen = labels.where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "label")), "doc_id")
    sample = (sample.withColumn("_copy", F.array_min(F.transform(words(F.col("text")), lambda w: F.xxhash64(w))))
              .dropDuplicates(["label", "_copy"]).select("text", "label").persist())
    try:
        n = {r["label"]: r["n"] for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
        toxic, clean = n.get(1, 0), n.get(0, 0)
        if not toxic or not clean:
            return ToxicityModel({}, (0.0,) * 4, 5.0 if toxic else -5.0)
        odds = ((F.col("toxic") + 0.5) / toxic) / ((F.col("clean") + 0.5) / clean)
        telling = (_entries(sample).where((F.col("toxic") >= max(5, toxic * 0.02)) & (odds >= 20))
                   .orderBy(F.col("toxic").desc(), "entry", "whole").limit(MAX_TERMS).collect())
        terms = choose_terms({r["entry"]: r["toxic"] for r in telling if r["whole"]}, {r["entry"]: r["toxic"] for r in telling if not r["whole"]})
        rows = _counted(sample, terms, "counts").collect()
    finally:
        sample.unpersist()
    weights, bias = _fit_weights(np.array([r["counts"] for r in rows]), np.array([float(r["label"]) for r in rows]))
    return ToxicityModel(terms, weights, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, score, predicted`` for every row; null and empty texts score as texts without hits."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    score = F.lit(model.bias)
    for i, w in enumerate(model.weights):
        score = score + F.lit(w) * F.col("counts")[i]
    return (_counted(rows, model.terms, "counts").select("doc_id", (1 / (1 + F.exp(-score))).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
