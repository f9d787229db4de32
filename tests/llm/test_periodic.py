import random

import numpy as np

from candlewick.llm import jobs, periodic


def runs_by_comparison(words):
    """Every run, found by comparing the words with those one period later, for each period in turn."""
    smallest = {}
    for q in range(1, len(words) // 3 + 1):
        same = [a == b for a, b in zip(words, words[q:])] + [False]
        start = None
        for i, equal in enumerate(same):
            if equal and start is None:
                start = i
            elif not equal and start is not None:
                if i - start + q >= max(24, 3 * q):
                    smallest.setdefault((start, i - start + q), q)
                start = None
    return sorted(((a, n, q) for (a, n), q in smallest.items()), key=lambda run: (run[0], run[2]))


def repeating_words(rng):
    """Made-up word ids with phrases that repeat, also within each other."""
    letters, words = rng.choice([1, 2, 3, 50]), []
    for _ in range(rng.randrange(1, 8)):
        phrase = [rng.randrange(letters) for _ in range(rng.randrange(1, 14))]
        words += (phrase * 9)[: rng.randrange(1, 100)]
    return words


def test_runs_equal_those_found_by_comparison():
    rng = random.Random(1)
    for _ in range(500):
        words = repeating_words(rng)
        assert periodic.runs(words) == runs_by_comparison(words)


def test_no_run_lies_outside_the_stretches_searched():
    rng = random.Random(2)
    for _ in range(300):
        texts = [repeating_words(rng) for _ in range(3)]
        ends = np.cumsum([len(words) for words in texts])
        found = [[], [], []]
        ids = np.array(sum(texts, []))
        for start, end in periodic.repeating_stretches(ids, ends):
            text = int(np.searchsorted(ends, start, "right"))
            at = start - int(ends[text]) + len(texts[text])
            found[text] += [(at + a, n, q) for a, n, q in periodic.runs(ids[start:end].tolist())]
        assert [sorted(runs, key=lambda run: (run[0], run[2])) for runs in found] == [runs_by_comparison(words) for words in texts]


def test_texts_are_cut_to_one_period(spark):
    """Made-up texts: a repeated phrase, one word, a long text, odd white space, other scripts and nothing."""
    texts = {1: "start " + "a b c d " * 10 + "end", 2: "x\t" * 30, 3: None, 4: "", 5: " \n", 6: "one two", 7: "é 日\x0b" * 20000, 8: "a" * 100000}
    docs = spark.createDataFrame([(i, text, "n") for i, text in [*texts.items(), (1, texts[1])]], "doc_id long, text string, runs string").repartition(2)
    rows = docs.select("doc_id", periodic.periodic_runs("text").alias("r")).select("doc_id", "r.*").collect()
    found = {row["doc_id"]: (row["n_words"], [tuple(run) for run in row["runs"]], row["collapsed"]) for row in rows}
    assert len(rows) == 9
    assert found == {
        1: (42, [(1, 40, 4)], "start a b c d end"), 2: (30, [(0, 30, 1)], "x"), 3: (0, [], ""), 4: (0, [], ""), 5: (0, [], ""),
        6: (2, [], "one two"), 7: (40000, [(0, 40000, 2)], "é 日"), 8: (1, [], "a" * 100000),
    }


def test_digests_name_the_run_with_most_periods(spark):
    """A made-up text with two runs, one text without any, and an empty table."""
    docs = spark.createDataFrame([(1, "a b " * 15 + "c " + "d " * 30), (2, None)], "doc_id long, text string")
    rows = {row["doc_id"]: row for row in jobs.periodic_digests(docs).collect()}
    assert tuple(rows[1])[1:6] == (2, 31, 30, 1, 30000)
    assert tuple(rows[2])[1:6] == (0, None, None, None, None)
    assert jobs.periodic_digests(docs.limit(0)).count() == 0
