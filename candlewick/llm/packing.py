"""Packing documents into training sequences of one length, with as little padding as can be.

Documents are cut into pieces that fit a sequence.  What goes together depends only on how many pieces of
each length there are, so the plan is made from these counts, at most one for each length, whatever the size
of the corpus.  Exact complements come first: for each length, longest first, one, two or three other lengths
that fill the gap to the last token, as often as their counts allow.  The rest is packed best-fit.  Then every
piece finds its place by its rank among the pieces of its length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.functions import arrow_udf

from candlewick.llm.texts import stored, tokenizer_path, whole
from candlewick.llm.token_files import encoder, with_end

#: A sequence that is used several times: how often, and the lengths of its pieces.
Pattern = tuple[int, list[int]]


def complement(left: np.ndarray, gap: int, most: int) -> list[int] | None:
    """Up to ``most`` (three at most) available lengths that add up to ``gap``, few and plentiful ones first."""
    if left[gap]:
        return [gap]
    there = left[: gap + 1] > 0
    pairs = np.flatnonzero(there & there[::-1])  # b, where gap - b is there too
    if most > 1 and len(pairs):
        b = int(pairs[np.argmax(np.minimum(left[pairs], left[gap - pairs]))])
        return [b, gap - b]
    if most > 2:
        lengths = np.flatnonzero(there)
        lengths = lengths[np.argsort(left[lengths], kind="stable")]
        sums = np.zeros(gap + 1, np.int64)  # at s: the most plentiful b of a pair that adds up to s
        for b in lengths:
            sums[b + lengths[lengths <= gap - b]] = b
        if len(found := lengths[sums[gap - lengths] > 0]):
            third, b = int(found[-1]), int(sums[gap - int(found[-1])])
            return [third, b, gap - third - b]
    return None


def exact_fills(left: np.ndarray, size: int, most: int) -> Iterator[Pattern]:
    """Patterns without padding; ``left``, the pieces of each length, loses those used."""
    for length in range(size, 0, -1):
        while left[length]:
            left[length] -= 1  # not available to its own complement
            others = complement(left, size - length, most) if length < size else []
            left[length] += 1
            if others is None:
                break
            uses = Counter([length, *others])
            if (times := int(min(left[x] // n for x, n in uses.items()))) < 1:
                break
            for x, n in uses.items():
                left[x] -= times * n
            yield times, [length, *others]


def best_fits(left: np.ndarray, size: int) -> Iterator[Pattern]:
    """Patterns for all pieces in ``left``: each piece, longest first, goes where least room is left over."""
    open_bins: dict[int, list[Pattern]] = defaultdict(list)
    gaps: list[int] = []

    def put(times: int, lengths: list[int]) -> None:
        gap = size - sum(lengths)
        if gap not in gaps:
            insort(gaps, gap)
        open_bins[gap].append((times, lengths))

    for length in range(size, 0, -1):
        n = int(left[length])
        while n:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                each = min(size // length, n)
                put(n // each, [length] * each)
                n %= each
                continue
            times, lengths = open_bins[gaps[at]].pop()
            if not open_bins[gaps[at]]:
                del gaps[at]
            used = min(times, n)
            if used < times:
                put(times - used, lengths)
            put(used, [*lengths, length])
            n -= used
    for gap in gaps:
        yield from open_bins[gap]


def plan(counts: np.ndarray, size: int) -> list[Pattern]:
    """Sequences for ``counts[n]`` pieces of each length n up to ``size``.

    Filling gaps with two or three pieces pays where there are many pieces, but can use up the short ones
    that best-fit packing needs where there are few.  So it is planned with and without, and the plan with
    the fewest sequences is taken.
    """
    plans = []
    for most in (3, 2, 1):
        left = np.array(counts, np.int64)
        plans.append([*exact_fills(left, size, 1), *exact_fills(left, size, most), *best_fits(left, size)])
    return min(plans, key=lambda patterns: sum(times for times, _ in patterns))


class Places:
    """Where the pieces of a plan go: the sequence and offset of the n-th piece of each length."""

    def __init__(self, patterns: list[Pattern]):
        slots, taken, sequence = defaultdict(list), Counter(), 0
        for times, lengths in patterns:
            offset = 0
            for length in lengths:
                slots[length].append((taken[length], sequence, offset))
                taken[length] += times
                offset += length
            sequence += times
        self._slots = {length: np.array(found).T for length, found in slots.items()}

    def of(self, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
        for length in np.unique(lengths):
            here = lengths == length
            first, begins, offsets = self._slots[int(length)]
            slot = np.searchsorted(first, ranks[here], "right") - 1
            sequence[here], offset[here] = begins[slot] + ranks[here] - first[slot], offsets[slot]
        return sequence, offset


def pieces(docs: DataFrame, size: int = 1024, end_id: int = 2, tokenizer_file: str | None = None, text: str = "text") -> DataFrame:
    """Token ids of all documents, each followed by ``end_id``, in pieces of at most ``size``; stored.

    Only longer documents are cut, into pieces of ``size`` ids after a first one that may be shorter.
    ``nth`` numbers the pieces of one length within their ``part`` of the corpus.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, part, seen = encoder(tokenizer_path(tokenizer_file)), TaskContext.get().partitionId(), np.zeros(size + 1, np.int64)
        for batch in batches:
            ids, sizes = with_end(ids_of.encode(batch["text"]), end_id)
            sizes = sizes.astype(np.int64)
            several = -(-sizes // size)
            doc = np.repeat(np.arange(len(sizes)), several)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(several) - several, several)
            first = (sizes - (several - 1) * size)[doc]
            length, start = np.where(piece, size, first), np.where(piece, first + (piece - 1) * size, 0)
            order = np.argsort(length, kind="stable")
            nth = np.empty(len(doc), np.int64)
            nth[order] = np.arange(len(doc)) - np.searchsorted(length[order], length[order]) + seen[length[order]]
            seen += np.bincount(length, minlength=size + 1)
            ends = pa.py_buffer(np.r_[0, 4 * np.cumsum(length)].astype(np.int32))
            data = pa.Array.from_buffers(pa.binary(), len(doc), [None, ends, pa.py_buffer(ids.astype("<u4"))])
            sums = pa.array([crc32(x) for x in data.to_pylist()], pa.int64())
            columns = [pa.array(np.full(len(doc), part, np.int32)), pa.array(nth), batch["doc_id"].take(pa.array(doc)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), data, sums]
            yield pa.RecordBatch.from_arrays(columns, ["part", "nth", "doc_id", "piece", "start", "length", "ids", "ids_crc32"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", whole(text).alias("text"))
    return stored(rows.mapInArrow(cut, f"part int, nth long, doc_id {doc_id}, piece int, start long, length long, ids binary, ids_crc32 long"), "pieces")


def pack(docs: DataFrame, size: int = 1024, end_id: int = 2, tokenizer_file: str | None = None, text: str = "text") -> DataFrame:
    """All ``docs`` (doc_id and a text column) as token ids in sequences of at most ``size``.

    Returns doc_id, piece, start (ids of the document before the piece), length, ids (little-endian unsigned
    32-bit integers) and their checksum ids_crc32, sequence_id and offset.  The pieces of a sequence follow each other from offset 0 on
    without gaps.  Null and empty texts have the end id alone; rows that share a doc_id are packed each for
    itself; long texts are packed whole; an empty table gives no rows.
    """
    cut = pieces(docs, size, end_id, tokenizer_file, text)
    counts = cut.groupBy("part", "length").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    ranks = counts.select("part", "length", F.coalesce(before, F.lit(0)).alias("before"))
    by_length = np.zeros(size + 1, np.int64)
    for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect():  # one row for each length
        by_length[row["length"]] = row["n"]
    places = Places(plan(by_length, size))

    @arrow_udf("struct<sequence_id:long,offset:long>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([pa.array(x) for x in places.of(length.to_numpy(), rank.to_numpy())], ["sequence_id", "offset"])

    ranked = cut.join(ranks, ["part", "length"]).withColumn("place", place("length", F.col("before") + F.col("nth")))
    return ranked.select("doc_id", "piece", "start", "length", "ids", "ids_crc32", "place.*")


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences: sequence_id, the doc_ids in order, their lengths, and all ids as bytes."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", F.hex("ids").alias("ids"))))
    grouped = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    return grouped.select("sequence_id", "parts.doc_id", "parts.length", F.unhex(F.array_join("parts.ids", "")).alias("ids"))
