import os
from itertools import combinations_with_replacement

import numpy as np
import pytest
from tokenizers import Tokenizer

from candlewick.llm import packing


def fewest(lengths, size):
    """The smallest number of sequences, by trying every way to place each piece."""
    best = [len(lengths)]

    def place(i, rooms):
        if len(rooms) >= best[0]:
            return
        if i == len(lengths):
            best[0] = len(rooms)
            return
        for k in {room: k for k, room in enumerate(rooms) if room >= lengths[i]}.values():
            place(i + 1, [*rooms[:k], rooms[k] - lengths[i], *rooms[k + 1 :]])
        place(i + 1, [*rooms, size - lengths[i]])

    place(0, [])
    return best[0]


@pytest.mark.parametrize("lengths", [*combinations_with_replacement([1, 2, 3, 5, 7, 10], 5)][::9], ids=str)
def test_few_pieces_need_at_most_one_sequence_more_than_the_best_plan(lengths):
    patterns = packing.plan(np.bincount(lengths, minlength=11), 10)
    assert sorted(x for times, found in patterns for x in found * times) == sorted(lengths)
    assert all(sum(found) <= 10 for _, found in patterns)
    assert sum(times for times, _ in patterns) <= fewest(sorted(lengths, reverse=True), 10) + 1


def test_many_pieces_leave_almost_no_padding():
    lengths = np.random.default_rng(3).integers(1, 91, 100_000)
    patterns = packing.plan(np.bincount(lengths, minlength=101), 100)
    assert len(patterns) < 1000
    assert sum(times for times, _ in patterns) <= lengths.sum() / 100 + 5


def test_gaps_are_filled_by_two_and_three_pieces():
    for lengths in ([60, 25, 15], [49, 30, 12, 9]):
        left = np.bincount(lengths * 7, minlength=101)
        assert [(times, sorted(found)) for times, found in packing.exact_fills(left, 100, 3)] == [(7, sorted(lengths))]
        assert not left.any()


def test_packed_sequences_hold_every_document(spark, docs, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    packed = packing.pack(docs, size=64).cache()
    found = {}
    for row in packed.collect():
        found.setdefault(row["doc_id"], []).append(row)
    assert found.keys() == texts.keys()
    for doc_id, rows in found.items():
        want = [*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, 2]
        rows.sort(key=lambda row: row["piece"])
        assert [row["piece"] for row in rows] == list(range(len(rows)))
        assert [row["start"] for row in rows] == np.cumsum([0, *(row["length"] for row in rows)])[:-1].tolist()
        assert all(row["length"] == 64 for row in rows[1:])
        assert np.frombuffer(b"".join(row["ids"] for row in rows), "<u4").tolist() == want
    whole = packing.sequences(packed).collect()
    assert sum(len(row["ids"]) for row in whole) == sum(4 * row["length"] for rows in found.values() for row in rows)
    for row in whole:
        parts = sorted((x for rows in found.values() for x in rows if x["sequence_id"] == row["sequence_id"]), key=lambda x: x["offset"])
        assert [x["offset"] for x in parts] == np.cumsum([0, *row["length"]])[:-1].tolist() and sum(row["length"]) <= 64
        assert row["ids"] == b"".join(x["ids"] for x in parts)


def test_repeated_rows_and_empty_tables_are_packed(spark):
    rows = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None), (2, "word " * 20000)], "doc_id long, text string")
    packed = packing.pack(rows).collect()
    assert sorted((row["doc_id"] or 0, row["piece"]) for row in packed if row["doc_id"] != 2) == [(0, 0), (1, 0), (1, 0)]
    assert sum(row["length"] for row in packed if row["doc_id"] == 2) == sum(len(row["ids"]) // 4 for row in packed if row["doc_id"] == 2) > 20000
    assert packing.pack(rows.limit(0)).count() == 0
