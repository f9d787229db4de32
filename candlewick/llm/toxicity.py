"""Scoring texts for toxicity by a learned lexicon that also matches misspelled terms.

The lexicon holds words, and stems that many rare words begin with, which stand in toxic documents far
more often than in others.  It is kept as a trie.  Levenshtein automata for its terms are run over the
trie at once, as one automaton whose states are built when a word first needs them, so a word one typing
error away from a term is found without comparing it with every term.  Hits inside quotation marks count
less, since a text may report abuse without being abusive.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import islice, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import arrow_udf

from candlewick.llm.texts import whole

STEM_LETTERS = range(4, 8)
#: Words in the longest quotation that counts as one, and what a quoted hit counts.  Apostrophes don't quote.
QUOTE_WORDS, QUOTED = 17, 0.3
OPENING, CLOSING = tuple("\"“„«"), tuple("\"”“»")
_EDGES = "\"'“”„«»‘’.,;:!?()[]{}<>*_-#%&$|+=~`/\\"


def plain(word: str) -> str:
    """A word in lower case without punctuation at its ends."""
    return word.lower().strip(_EDGES)


@dataclass
class FuzzyLexicon:
    """Words matched with up to one typing error, and stems matched exactly at the start of a word."""

    words: list[str]
    stems: list[str]
    fuzzy_letters: int = 5
    _next: list[dict[str, int]] = field(default_factory=lambda: [{}], repr=False)
    _ends: dict[int, str] = field(default_factory=dict, repr=False)
    _steps: dict = field(default_factory=dict, repr=False)

    def __post_init__(self):
        for kind, terms in (("stem", self.stems), ("word", [w for w in self.words if len(w) < self.fuzzy_letters]), ("fuzzy", [w for w in self.words if len(w) >= self.fuzzy_letters])):
            for term in terms:
                node = 0
                for letter in kind[0] + term:  # each kind has its own branch below the root
                    if letter not in self._next[node]:
                        self._next[node][letter] = len(self._next)
                        self._next.append({})
                    node = self._next[node][letter]
                self._ends[node] = kind
        # State: trie nodes with the errors made on the way; one more error is allowed below "fuzzy".
        self._start = self._close({(node, 0 if kind == "f" else 1) for kind, node in self._next[0].items()})

    def _close(self, state: set[tuple[int, int]]) -> frozenset:
        """The state with letters skipped that the word lacks."""
        return frozenset(state | {(child, 1) for node, errors in state if not errors for child in self._next[node].values()})

    def _step(self, state: frozenset, letter: str) -> frozenset | str:
        after = set()
        for node, errors in state:
            for expected, child in self._next[node].items():
                if expected == letter:
                    if self._ends.get(child) == "stem":
                        return "stem"
                    after.add((child, errors))
                elif not errors:
                    after.add((child, 1))
            if not errors:
                after.add((node, 1))
        return self._close(after)

    def match(self, word: str) -> str | None:
        """``exact`` or ``fuzzy`` if the word is in the lexicon, else None."""
        state = self._start
        for letter in word:
            known = self._steps.get((state, letter))
            if known is None:
                if len(self._steps) > 200_000:
                    self._steps.clear()
                known = self._steps[state, letter] = self._step(state, letter)
            state = known
            if state == "stem":
                return "exact"
            if not state:
                return None
        ends = [(self._ends[node], errors) for node, errors in state if node in self._ends]
        return ("exact" if ("fuzzy", 0) in ends or ("word", 1) in ends else "fuzzy") if ends else None


@dataclass
class ToxicityModel:
    """A lexicon and the weights of a logistic score: constant, exact hits, fuzzy hits."""

    words: list[str]
    stems: list[str]
    weights: tuple[float, float, float]

    def __post_init__(self):
        self._lexicon = FuzzyLexicon(self.words, self.stems)
        self._known: dict[str, str | None] = {}

    def __reduce__(self):
        return ToxicityModel, (self.words, self.stems, self.weights)

    def hits(self, text: str | None) -> tuple[float, float]:
        """Exact and fuzzy hits in a text, quoted ones counted less."""
        words, known = (text or "").split(), self._known
        known.update((word, self._lexicon.match(plain(word))) for word in set(words) if word not in known)
        counts = {"exact": 0.0, "fuzzy": 0.0}
        found = [(i, match) for i, match in enumerate(map(known.__getitem__, words)) if match]
        quoted = self._quoted(words) if found else set()
        for i, match in found:
            counts[match] += QUOTED if i in quoted else 1
        if len(known) > 200_000:
            known.clear()
        return counts["exact"], counts["fuzzy"]

    @staticmethod
    def _quoted(words: list[str]) -> set[int]:
        """The words inside quotations: from a mark before a word to the next one after a word."""
        inside, start = set(), None
        for i, word in enumerate(words):
            if word.startswith(OPENING):
                start = i
            if start is not None and word.rstrip(".,;:!?").endswith(CLOSING) and len(word) > 1:
                inside.update(range(start, i + 1) if i - start < QUOTE_WORDS else ())
                start = None
        return inside

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.dot(self.weights, features(*self.hits(text))))))


def features(exact: float, fuzzy: float) -> tuple[float, float, float]:
    return 1.0, float(np.log1p(exact)), float(np.log1p(fuzzy))


def learn(docs: DataFrame, labels: DataFrame, sample: int = 10_000, text: str = "text") -> ToxicityModel:
    """Fit a model on ``docs`` (doc_id and a text column) whose ``labels`` row (doc_id, toxic 0 or 1) says so.

    At most ``sample`` labelled documents are used, chosen by a hash of doc_id, which also bounds the terms
    that are looked at: those in at least 5 toxic ones and far more of them than of the others.  Rows without an id or a label are left out, and of several labels for one
    document the highest counts.  Without labelled documents every text scores 0.
    """
    chosen = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    # Checked size: at most ``sample`` rows of two numbers.
    texts = docs.select("doc_id", whole(text).alias("text")).join(F.broadcast(chosen), "doc_id").select("text", "toxic").persist()
    try:
        n = {row["toxic"]: row["count"] for row in texts.groupBy("toxic").count().collect()}
        if len(n) < 2:
            return ToxicityModel([], [], (-10.0 if not n.get(1) else 10.0, 0.0, 0.0))
        counts = texts.mapInArrow(_count_terms, "term string, toxic long, clean long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        odds = (F.col("toxic") / n[1]) / ((F.col("clean") + 0.5) / n[0])
        found = counts.where((F.col("toxic") >= 5) & (odds >= 15)).collect()
        words, stems = choose_terms({row["term"]: row["toxic"] for row in found})
        model = ToxicityModel(words, stems, (0.0, 0.0, 0.0))
        rows = texts.select(_hits(model, "text").alias("hits"), "toxic").select("hits.*", "toxic").collect()  # at most ``sample``
        x = np.array([features(row["exact"], row["fuzzy"]) for row in rows])
        return ToxicityModel(words, stems, tuple(map(float, fit_logistic(x, np.array([row["toxic"] for row in rows])))))
    finally:
        texts.unpersist()


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and clean documents have each word and each stem (marked by a star)."""
    for batch in batches:
        counts = {0: Counter(), 1: Counter()}
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
            words = {plain(word) for word in set(text.split())}
            counts[int(toxic > 0)].update(words | {word[:n] + "*" for word in words for n in STEM_LETTERS if len(word) > n})
        terms = list(counts[1])  # a term that no toxic document has can't be chosen, but may come in another batch
        terms += counts[0].keys() - counts[1].keys()
        yield pa.RecordBatch.from_arrays(
            [pa.array(terms, pa.string()), pa.array([counts[1][t] for t in terms], pa.int64()), pa.array([counts[0][t] for t in terms], pa.int64())],
            ["term", "toxic", "clean"],
        )


def choose_terms(toxic: dict[str, int]) -> tuple[list[str], list[str]]:
    """Words and stems for the lexicon, from terms and the toxic documents that have them.

    A stem is chosen if it stands in far more documents than any one word or longer stem below it.
    """
    stems: list[str] = []
    whole_words = sorted(term for term in toxic if not term.endswith("*"))
    for term in sorted((t for t in toxic if t.endswith("*")), key=lambda t: (len(t), t)):
        stem = term[:-1]
        longer = takewhile(lambda word: word.startswith(stem), islice(whole_words, bisect_left(whole_words, stem), None))
        if toxic[term] >= 2 * max(map(toxic.__getitem__, longer), default=0) and not stem.startswith(tuple(stems)):
            stems.append(stem)
    words = [t for t in toxic if t and not t.endswith("*") and not t.startswith(tuple(stems))]
    return sorted(words), stems


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2, steps: int = 25) -> np.ndarray:
    """Weights of a logistic regression by Newton steps, with a small ridge so they stay finite."""
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(weights))
        weights = weights + np.linalg.solve(hessian, x.T @ (y - p) - ridge * weights)
    return weights


def _hits(model: ToxicityModel, text: str | Column) -> Column:
    @arrow_udf("struct<exact:double,fuzzy:double>")
    def hits(texts: pa.Array) -> pa.Array:
        found = np.array([model.hits(text) for text in texts.to_pylist()], float).reshape(-1, 2)
        return pa.StructArray.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["exact", "fuzzy"])

    return hits(text)


def score(model: ToxicityModel, text: str | Column) -> Column:
    """The score of a text column from 0 to 1; null and empty texts get the score of a text without hits."""

    @arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(text) for text in texts.to_pylist()], pa.float64())

    return scores(text)
