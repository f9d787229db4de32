"""Quality filter: robust multivariate outliers among documents of the same language and source.

Each document becomes a vector of text statistics.  For every group of documents the minimum covariance
determinant (MCD) estimate finds the centre and spread of the three quarters that lie closest together, so
junk can't widen the limits it is judged by.  A document too far from its group's centre, by Mahalanobis
distance, is rejected.  All groups are estimated at once by grouped aggregates, whatever their sizes.
"""

from __future__ import annotations

import string
from collections import Counter
from functools import reduce
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import arrow_udf

from candlewick.llm.texts import ascii_words
from candlewick.session import cut_lineage

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")
#: Entries of the vector, each with the least spread taken as real: below it a group is too uniform to judge by.
VECTOR = {"word_length": 0.25, "symbols": 0.1, "repeated_lines": 0.15, "capitals": 0.05}
SYMBOLS, SPACES, WINDOW = b"#*$%&|<>", b" \t\n\v\f\r", 5
#: Share of a group that the estimate rests on, and the share of well-behaved documents that are kept.
CORE, KEEP = 0.75, 0.99


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that stand in a run of ``window`` words found more than once."""
    runs = list(zip(*(words[i:] for i in range(window))))
    if len(set(runs)) == len(runs):
        return 0
    counts, covered, total = Counter(runs), 0, 0
    for start, run in enumerate(runs):
        if counts[run] > 1:
            total += start + window - max(covered, start)
            covered = start + window
    return total


def measure(text: str | None) -> tuple[int, ...]:
    """The STATISTICS of a text; all are 0 for null and empty texts."""
    words, data = ascii_words(text), (text or "").encode("utf-8", "surrogatepass")
    having = lambda letters: len(data) - len(data.translate(None, letters))
    lines = [line for line in data.split(b"\n") if line.strip(SPACES)]
    return (
        len(words), len(text or "") - having(SPACES), having(SYMBOLS), len(lines) - len(set(lines)),
        repeated_words(words), len(lines), having(string.ascii_uppercase.encode()),
    )


def statistics(text: str | Column) -> Column:
    """The STATISTICS of a text column, as a struct of longs."""

    @arrow_udf(f"struct<{','.join(f'{name}:long' for name in STATISTICS)}>")
    def measured(texts: pa.Array) -> pa.Array:
        rows = np.array([measure(text) for text in texts.to_pylist()], np.int64).reshape(-1, len(STATISTICS))
        return pa.StructArray.from_arrays([pa.array(column) for column in rows.T], list(STATISTICS))

    return measured(text)


def vector() -> list[Column]:
    """The entries of VECTOR from a frame's STATISTICS, drawn to common values for texts of few words."""
    words = F.col("n_words") + 20
    return [
        ((F.col("word_chars") + 100) / words).alias("word_length"),
        F.log1p(F.col("n_symbols") / words).alias("symbols"),
        (F.col("n_dup_lines") / (F.col("n_lines") + 5)).alias("repeated_lines"),
        F.sqrt(F.col("n_capitals") / (F.col("word_chars") + 100)).alias("capitals"),
    ]


def chi_square(share: float, n: int) -> float:
    """A quantile of the chi-square distribution with ``n`` degrees of freedom (Wilson and Hilferty)."""
    return n * (1 - 2 / (9 * n) + NormalDist().inv_cdf(share) * (2 / (9 * n)) ** 0.5) ** 3


def _whitening(covariances: pa.Array) -> pa.Array:
    """From each covariance matrix, the rows of a matrix that turns it into the unit matrix."""
    size, least = len(VECTOR), np.diag(np.square(list(VECTOR.values())))
    found = [np.linalg.inv(np.linalg.cholesky(np.array(x, float).reshape(size, size) + least)) for x in covariances.to_pylist()]
    return pa.array([matrix.ravel() for matrix in found], pa.list_(pa.float64()))


def _distance(size: int) -> Column:
    """Squared Mahalanobis distance from the group's ``centre`` by its ``whitening`` matrix."""
    off = [F.col(name) - F.get("centre", F.lit(i)) for i, name in enumerate(VECTOR)]
    rows = [reduce(Column.__add__, [F.get("whitening", F.lit(size * i + j)) * off[j] for j in range(i + 1)]) for i in range(size)]
    return reduce(Column.__add__, [row * row for row in rows])


def estimate(rows: DataFrame, steps: int = 4) -> DataFrame:
    """The MCD centre and whitening matrix of each ``peers`` group in ``rows`` (peers and VECTOR).

    It starts from medians and the least spread.  Each step keeps the CORE of every group that is nearest
    by the last estimate and takes mean and covariance there, which never makes the determinant larger.
    """
    size, names, whitening = len(VECTOR), list(VECTOR), arrow_udf(_whitening, "array<double>")
    start = F.array(*(F.lit(1 / VECTOR[a] if a == b else 0.0) for a in names for b in names))
    model = rows.groupBy("peers").agg(F.array(*(F.percentile_approx(name, 0.5, 1000) for name in names)).alias("centre")).withColumn("whitening", start)
    for _ in range(steps):
        placed = rows.join(cut_lineage(model), "peers").select("peers", *names, _distance(size).alias("distance"))
        limits = placed.groupBy("peers").agg(F.percentile_approx("distance", CORE, 1000).alias("limit"))
        core = placed.join(limits, "peers").where(F.col("distance") <= F.col("limit"))
        moments = core.groupBy("peers").agg(
            F.array(*(F.avg(name) for name in names)).alias("centre"),
            F.array(*(F.covar_pop(a, b) for a in names for b in names)).alias("covariance"),
        )
        model = moments.select("peers", "centre", whitening("covariance").alias("whitening"))
    return cut_lineage(model)


def judge(docs: DataFrame, text: str = "text", least: int = 100) -> DataFrame:
    """doc_id, the STATISTICS, ``base_failed``, ``distance`` and ``kept`` for each row of ``docs``.

    ``docs`` has doc_id, lang, source and a text column.  Texts of under 10 words, or with over a fifth of
    their words in repeated runs, fail the base rules and take no part in the estimates.  A source with
    fewer than ``least`` documents is judged by an estimate over its whole language, and if that has fewer,
    too, by one over all documents, so every document that passes the base rules is judged.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    measured = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"), statistics(text).alias("s"))
    measured = cut_lineage(measured.select("doc_id", "lang", "source", "s.*").select("*", failed.alias("base_failed"), *vector()))

    sizes = measured.where(~F.col("base_failed")).groupBy("lang", "source").agg(F.count("*").alias("n"))
    langs = sizes.groupBy("lang").agg(F.sum("n").alias("n_lang"), F.min("n").alias("n_least"))
    alone, enough, group = F.col("n") >= least, F.col("n_lang") >= least, lambda *names: F.to_json(F.struct(*names))
    source, lang, everything = group("lang", "source"), group("lang"), F.lit("all")
    # A document takes part in each estimate that it or another document is judged by.
    parts = F.array(F.when(alone, source), F.when(enough & (F.col("n_least") < least), lang), F.when(F.col("n_lang_least") < least, everything))
    known = sizes.join(langs, "lang").crossJoin(F.broadcast(langs.agg(F.min("n_lang").alias("n_lang_least"))))
    named = known.select("lang", "source", F.when(alone, source).when(enough, lang).otherwise(everything).alias("peers"), F.array_compact(parts).alias("parts"))
    rows = measured.join(named, ["lang", "source"], "left")

    good = rows.where(~F.col("base_failed")).select(F.explode("parts").alias("peers"), *VECTOR)
    model = estimate(good)
    size = len(VECTOR)
    scaled = good.join(model, "peers").select("peers", _distance(size).alias("distance")).groupBy("peers")
    scale = scaled.agg(F.greatest(F.percentile_approx("distance", 0.5, 1000) / chi_square(0.5, size), F.lit(1.0)).alias("scale"))
    judged = rows.join(model.join(scale, "peers"), "peers", "left").withColumn("distance", _distance(size) / F.col("scale"))
    kept = ~F.col("base_failed") & (F.col("distance") <= chi_square(KEEP, size))
    return judged.select("doc_id", *STATISTICS, "base_failed", "distance", kept.alias("kept"))
