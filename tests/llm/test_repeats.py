from collections import Counter, defaultdict

import pytest

from candlewick.llm import passages, suffixes


def covered(n, starts, window):
    return {i for start in starts for i in range(start, min(start + window, n))}


def test_bytes_found_elsewhere_go(docs, texts):
    data = {i: text.encode() for i, text in texts.items()}
    strings = Counter(x[k : k + 400] for x in data.values() for k in range(len(x) - 399))
    for row in suffixes.without_repeats(docs).collect():
        own = data[row["doc_id"]]
        gone = covered(len(own), [k for k in range(len(own) - 399) if strings[own[k : k + 400]] > 1], 400)
        assert row["kept"] == bytes(b for i, b in enumerate(own) if i not in gone)
        assert (row["n_bytes"], row["n_removed"]) == (len(own), len(gone))
        assert row["n_spans"] == sum(i - 1 not in gone for i in gone)


def test_passages_of_smaller_ids_go(docs, texts):
    words, lowest = {i: text.encode().split() for i, text in texts.items()}, defaultdict(lambda: 10**9)
    for i, own in words.items():
        for k in range(len(own) - 12):
            lowest[tuple(own[k : k + 13])] = min(i, lowest[tuple(own[k : k + 13])])
    for row in passages.without_repeats(docs).collect():
        own = words[row["doc_id"]]
        gone = covered(len(own), [k for k in range(len(own) - 12) if lowest[tuple(own[k : k + 13])] < row["doc_id"]], 13)
        assert row["kept"].encode() == b" ".join(w for i, w in enumerate(own) if i not in gone)


@pytest.mark.parametrize("n", [1, 2, 3, 7])
def test_merged_runs_are_sorted_and_counted(n):
    seeds = [bytes([97 + i * k % 3 for k in range(1 + i % 6)]) for i in range(200)]
    runs = [suffixes.front_code(Counter(seeds[i::n])) for i in range(n)]
    want = Counter(seeds)
    assert list(suffixes.merge_runs(runs)) == [(seed, min(want[seed], 2)) for seed in sorted(want)]


def test_empty_tables_give_no_rows(docs):
    assert suffixes.without_repeats(docs.limit(0)).count() == passages.without_repeats(docs.limit(0)).count() == 0
