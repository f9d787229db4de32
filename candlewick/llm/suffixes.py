"""Removing byte strings that stand in a corpus more than once, by a distributed suffix sort.

Sorting every suffix would move each text hundreds of times.  It is enough to sort the suffixes at anchors,
one of which every long string has at the same place in all its copies, and only as far as a seed reaches.
Tasks sort the suffixes of their documents into runs, cut the runs at common borders, and front-code them:
each suffix is sent as the length of the prefix it shares with the one before, and the rest.  Each range is
then merged by a loser tree that keeps these lengths, so that it never compares a known prefix again.
Suffixes found more than once lead to the repeated strings, which are then checked in full length.
"""

from __future__ import annotations

import struct
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.functions import arrow_udf

from candlewick.llm import repeats
from candlewick.llm.texts import stored

SEED_BYTES = 48
#: Windows compared together before single ones are
PIECE = 16
_ENTRY = struct.Struct("<HHB")
_HASHES = np.random.Generator(np.random.PCG64(400)).integers(0, 2**64, 256, np.uint64)


def byte_hashes(text: str) -> np.ndarray:
    return _HASHES[np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)]


def shared_prefix(a: bytes, b: bytes, start: int = 0) -> int:
    """How many first bytes are equal, if ``start`` of them are known to be."""
    end = min(len(a), len(b))
    while start < end and a[start] == b[start]:
        start += 1
    return start


def front_code(suffixes: dict[bytes, int]) -> bytes:
    """A sorted run of suffixes with how often each was found (1, or 2 for more)."""
    parts, before = [], b""
    for suffix in sorted(suffixes):
        same = shared_prefix(before, suffix)
        parts += [_ENTRY.pack(same, len(suffix) - same, min(suffixes[suffix], 2)), suffix[same:]]
        before = suffix
    return b"".join(parts)


def read_run(run: bytes) -> Iterator[tuple[int, bytes, int]]:
    """The prefix length shared with the suffix before, the suffix, and how often it was found."""
    at, suffix = 0, b""
    while at < len(run):
        same, rest, times = _ENTRY.unpack_from(run, at)
        at += _ENTRY.size
        suffix = suffix[:same] + run[at : at + rest]
        at += rest
        yield same, suffix, times


def merge_runs(runs: list[bytes]) -> Iterator[tuple[bytes, int]]:
    """All different suffixes of sorted runs in order, with how often each was found (2 for more).

    The inner nodes of a loser tree hold the heads that lost there, each with the length of the prefix it
    shares with the head that beat it.  Of two heads measured against the same suffix, the one that
    shares more comes first; only if both share the same length are bytes compared, from there on.
    """
    size = 1 << max(0, len(runs) - 1).bit_length()
    sources = [read_run(run) for run in runs]
    done = (0, None, 0)

    def play(a, b):
        """Winner and loser of two heads (source, shared length, suffix, times)."""
        if a[2] is None or b[2] is None:
            return (b, a) if a[2] is None else (a, b)
        if a[1] != b[1]:
            return (a, b) if a[1] > b[1] else (b, a)
        same = shared_prefix(a[2], b[2], a[1])
        first, second = (a, b) if a[2][same:] <= b[2][same:] else (b, a)
        return first, (second[0], same, second[2], second[3])

    losers: list = [None] * size
    level = [(i, *(next(sources[i], done) if i < len(runs) else done)) for i in range(size)]
    level = [(i, 0, suffix, times) for i, _, suffix, times in level]
    while len(level) > 1:
        node = len(level) // 2
        played = [play(level[2 * i], level[2 * i + 1]) for i in range(node)]
        losers[node : 2 * node] = [loser for _, loser in played]
        level = [winner for winner, _ in played]
    winner, last, count = level[0], None, 0
    while winner[2] is not None:
        source, same, suffix, times = winner
        if last is not None and same == len(suffix) == len(last):
            count = 2
        else:
            if last is not None:
                yield last, count
            last, count = suffix, times
        winner = (source, *next(sources[source], done))
        node = (source + size) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2
    if last is not None:
        yield last, count


def repeated_suffixes(seeds: DataFrame, ranges: int) -> DataFrame:
    """The values of the binary column ``seed`` that ``seeds`` has more than once."""
    # Borders of the ranges, by the first seven bytes; a task sends each suffix once, so none is too full.
    head = F.conv(F.hex(F.substring("seed", 1, 7)), 16, 10).cast("long")
    shares = [i / ranges for i in range(1, ranges)]
    borders = sorted(set(seeds.agg(F.percentile_approx(head, shares, 10 * ranges)).first()[0] or [])) if shares else []

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in gathered(batches):
            cut: dict[int, dict[bytes, int]] = {}
            for seed in table:
                run = cut.setdefault(bisect_left(borders, int.from_bytes(seed[:7])), {})
                run[seed] = run.get(seed, 0) + 1
            yield pa.RecordBatch.from_arrays([pa.array(list(cut), pa.int32()), pa.array(map(front_code, cut.values()), pa.binary())], ["range", "run"])

    def gathered(batches: Iterator[pa.RecordBatch], most: int = 200_000) -> Iterator[list[bytes]]:
        """Seeds of several batches together, so that runs are long."""
        seeds: list[bytes] = []
        for batch in batches:
            seeds += batch["seed"].to_pylist()
            if len(seeds) >= most:
                yield seeds
                seeds = []
        if seeds:
            yield seeds

    def merged(table: pa.Table) -> pa.Table:
        return pa.table({"seed": pa.array([seed for seed, times in merge_runs(table["run"].to_pylist()) if times > 1], pa.binary())})

    return seeds.select("seed").mapInArrow(runs, "range int, run binary").groupBy("range").applyInArrow(merged, "seed binary")


def without_repeats(docs: DataFrame, length: int = 400, text: str = "text") -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and the ``kept`` bytes for each row of ``docs``.

    A byte of the UTF-8 text goes if it lies in a string of ``length`` bytes that also starts anywhere
    else, in the same text or another; strings don't reach across texts.  ``n_spans`` counts the removed
    runs.  Repeated rows are copies like any others, and null and empty texts have no bytes.
    """
    seed = min(SEED_BYTES, length)
    rows = repeats.keyed(docs, text)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, seeds = [], []
            for row, text in zip(batch["row"].to_pylist(), batch["text"].to_pylist()):
                hashes, data = byte_hashes(text), text.encode("utf-8", "surrogatepass")
                digests = repeats.Digests(hashes)
                at, first, n = repeats.blocks(digests, len(hashes), length, seed)
                found.append((np.full(len(at), row), at - first, first, n, digests.of(first, n + length - 1).view(np.int64)))
                seeds += [data[i : i + seed] for i in at.tolist()]
            columns = [pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*found)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(seeds, pa.binary())], ["row", "lead", "first", "n", "digest", "seed"])

    found = stored(rows.select("row", "text").mapInArrow(anchors, "row long, lead long, first long, n long, digest long, seed binary"), "suffixes")
    again = repeated_suffixes(found, ranges=int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    shared = found.join(again, "seed").select("row", F.lit(0).cast("long").alias("doc_id"), "lead", "first", "n", "digest")
    spans = repeats.repeated_spans(rows, shared, length, byte_hashes, earlier=False, piece=PIECE)

    @arrow_udf("struct<n_bytes:long,n_removed:long,n_spans:long,kept:binary>")
    def keep(texts: pa.Array, spans: pa.Array) -> pa.Array:
        kept = []
        for text, found in zip(texts.to_pylist(), spans.to_pylist()):
            data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
            gone = repeats.mask(len(data), found, length)
            kept.append({"n_bytes": len(data), "n_removed": int(gone.sum()), "n_spans": int((gone & ~np.r_[False, gone[:-1]]).sum()) if len(gone) else 0, "kept": data[~gone].tobytes()})
        return pa.array(kept, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))

    return repeats.with_spans(rows, spans).select("doc_id", keep("text", "spans").alias("r")).select("doc_id", "r.*")
