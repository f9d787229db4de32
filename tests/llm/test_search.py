import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from candlewick.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def counted(text):
    return Counter(TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")))


def ranked_by_all_scores(texts, query, k):
    """The best documents, by scoring every one."""
    docs = [(i, found) for i, text in texts if (found := counted(text))]
    n, total = len(docs), sum(sum(found.values()) for _, found in docs)
    df = Counter(term for _, found in docs for term in found)
    scores = []
    for i, found in docs:
        norm = 25 + 75 * sum(found.values()) * n // total
        parts = ((times * math.floor(1000 * math.log((2 * n + 2) / (2 * df[term] + 1))), found[term]) for term, times in counted(query).items() if term in found)
        if (score := sum(weight * (10**9 * tf // (1000 * tf + 8 * norm)) for weight, tf in parts)) and i is not None:
            scores.append((-score, i))
    return [(rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]


@pytest.fixture(scope="module")
def texts():
    """Made-up documents of common and rare words, some repeated, with one very long and some empty ones."""
    rng = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    common = [1 / (i + 1) for i in range(300)]
    texts = [" ".join(rng.choices(words, common, k=rng.choice([3, 30, 200]))) for _ in range(400)]
    texts += texts[:20] + [None, "", "?!", "W1 w1-W2_w3 été日本", " ".join(rng.choices(words, common, k=30000))]
    return [*((3 * i % len(texts) if len(texts) % 3 else i, text) for i, text in enumerate(texts)), (None, "w299 w298")]


def test_ranks_and_scores_equal_those_of_scoring_every_document(spark, texts):
    docs = spark.createDataFrame([(i, text, "x") for i, text in texts], "doc_id long, text string, terms string").repartition(3)
    asked = {"a": "w1 w2 w2 w250", "b": "W299, w298; été日本", "c": "unknown", "d": None, "e": " ".join(f"w{i}" for i in range(0, 300, 7))}
    queries = spark.createDataFrame([*asked.items(), ("a", asked["a"])], "name string, text string")
    for at_once in (200, 2):
        found = search.search(search.index(docs), queries, "name", k=7, at_once=at_once).collect()
        assert sorted(tuple(row) for row in found) == sorted((name, *row) for name, text in asked.items() for row in ranked_by_all_scores(texts, text, 7))


def test_documents_that_cannot_be_among_the_best_are_not_scored(spark, texts):
    blocks = search.index(spark.createDataFrame(texts, "doc_id long, text string").coalesce(1))
    queries = search.Queries([("q", {"w290": 1, "w1": 1})], {"w290": 4000, "w1": 300}, 423, 60000, k=3)
    for batch in blocks.toArrow().to_batches():
        for i in range(len(batch)):
            queries.search({name: batch[name][i] for name in batch.schema.names})
    assert len(queries.best[0]) == 3 and queries.scored < 60


def test_empty_tables(spark, texts):
    docs, queries = spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame([(1, "w1")], "q long, text string")
    assert search.search(search.index(docs.limit(0)), queries, "q").count() == 0
    assert search.search(search.index(docs), queries.limit(0), "q").count() == 0


def test_terms_are_runs_of_letters_and_digits():
    texts = pa.array(["skipped", "Aé-b2\x7fC", None, "", "  x "])
    assert search.terms(texts.slice(1)).to_pylist() == [["aé", "b2", "c"], [], [], ["x"]]
