"""Finding repeated windows of a sequence (words or bytes) without comparing all pairs.

Each window of a fixed length has one anchor: its part with the lowest hash.  Equal windows have the same
anchor, so only documents that share anchors need a closer look.  Neighbouring windows with one anchor
form a block.  Blocks are compared whole first, which settles the inside of copied passages; pieces of a
block, and then single windows, are compared only in one copy of each block, which settles where passages
begin and end.
Contents are compared by 64-bit digests, so about one window in 2^64 / (number of windows) may be taken
for a repeat by mistake.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from candlewick.llm.texts import stored, whole

#: A task passes on pieces of several texts together, about this many at once.
MOST_PIECES = 100_000

_BASE = 0x9E3779B97F4A7C15
_powers = {base: np.ones(1, np.uint64) for base in (_BASE, pow(_BASE, -1, 2**64))}


def powers(base: int, n: int) -> np.ndarray:
    """At least ``n`` powers of ``base`` modulo 2^64."""
    if len(_powers[base]) < n:
        steps = np.full(2 * n, base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base]


class Digests:
    """Digests of any parts of a sequence of 64-bit unit hashes."""

    def __init__(self, units: np.ndarray):
        self._sums = np.zeros(len(units) + 1, np.uint64)
        np.cumsum(units * powers(_BASE, len(units))[: len(units)], dtype=np.uint64, out=self._sums[1:])
        self._back = powers(pow(_BASE, -1, 2**64), len(units) + 1)

    def of(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        mixed = (self._sums[start + length] - self._sums[start]) * self._back[start] + np.asarray(length).astype(np.uint64)
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return mixed ^ (mixed >> np.uint64(32))


def blocks(digests: Digests, n: int, window: int, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, first window and number of windows of each block in a sequence of ``n`` units."""
    if n < window:
        return (np.empty(0, np.int64),) * 3
    at = np.arange(n - seed + 1)
    keys = digests.of(at, seed) >> np.uint64(32) << np.uint64(32) | at.astype(np.uint64)
    width = window - seed + 1
    padded = np.full(-(-len(keys) // width) * width + width, 2**64 - 1, np.uint64)
    padded[: len(keys)] = keys
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(rows, axis=1).ravel()
    anchor = (np.minimum(ahead[: n - window + 1], behind[width - 1 : n - seed + 1]) & np.uint64(2**32 - 1)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
    return anchor[first], first, np.diff(np.r_[first, len(anchor)])


def covered(n: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``n`` units lie in one of the spans."""
    change = np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1)
    return np.cumsum(change)[:n] > 0


def keyed(docs: DataFrame, text: str) -> DataFrame:
    """doc_id, the whole text, and a key that rows share only if both are equal."""
    rows = docs.select("doc_id", whole(text).alias("text"))
    return rows.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), "text")


def repeated_spans(rows: DataFrame, shared: DataFrame, window: int, unit_hashes: Callable[[str], np.ndarray], earlier: bool, piece: int = 1) -> DataFrame:
    """Spans of the repeated windows of each row, as ``row``, ``starts`` and ``sizes`` (windows in a span).

    ``shared`` has the blocks whose anchors are found more than once: row, doc_id, lead (units from the
    first window to the anchor), first, n and digest.  A window counts as repeated if it is found anywhere else or, with ``earlier``, in a smaller
    doc_id.  With ``piece``, blocks that aren't settled whole are compared in pieces of that many windows
    before single windows are, which pays for long windows.
    """
    place = F.struct("doc_id", "row", "first", "n", "lead")  # every column, so that both uses read one shuffle
    same = shared.groupBy("digest").agg(F.count("*").alias("copies"), F.min(place).alias("lowest"))
    placed = shared.join(same, "digest")
    settled = (F.col("lowest.doc_id") < F.col("doc_id")) if earlier else (F.col("copies") > 1)
    looked_at = ~settled if earlier else (F.col("copies") == 1) | (F.col("lowest") == place)
    span = F.struct("lead", "first", "n", F.least("copies", F.lit(2)).alias("copies"))
    spans = stored(placed.groupBy("row").agg(F.collect_list(F.when(settled, span)).alias("settled"), F.collect_list(F.when(looked_at, span)).alias("open")), "spans")

    def pieces(opened: DataFrame, size: int) -> DataFrame:
        """The open spans of each row in pieces of ``size`` windows, counted from the anchor.

        ``core`` is the digest of what all windows of a piece have in common, ``digest`` that of the whole.
        """

        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                bounds = np.r_[0, np.cumsum(pc.list_value_length(batch["open"]).to_numpy(zero_copy_only=False))].astype(np.int64)
                lead, first, n, copies = (pc.struct_field(batch["open"].flatten(), name).to_numpy() for name in ("lead", "first", "n", "copies"))
                found, held = [], 0
                for i, text in enumerate(batch["text"]):
                    part = slice(bounds[i], bounds[i + 1])
                    sizes = n[part]
                    starts = np.repeat(first[part] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                    at = np.repeat(first[part] + lead[part], sizes)
                    end = at - (at - starts) // size * size  # the last window that the piece can have
                    new = np.flatnonzero(np.r_[True, (end[1:] != end[:-1]) | (at[1:] != at[:-1])])
                    begin, windows, digests = starts[new], np.diff(np.r_[new, len(starts)]), Digests(unit_hashes(text.as_py()))
                    core, digest = digests.of(end[new], window - size + 1), digests.of(begin, windows + window - 1)
                    found.append((np.full(len(new), i), at[new] - begin, begin, windows, np.repeat(copies[part], sizes)[new], core.view(np.int64), digest.view(np.int64)))
                    held += len(new)
                    if held >= MOST_PIECES or i == len(bounds) - 2:
                        place, *columns = (np.concatenate(x) for x in zip(*found))
                        keys = [batch[name].take(pa.array(place)).cast(pa.int64()) for name in ("row", "doc_id")]
                        yield pa.RecordBatch.from_arrays([*keys, *(pa.array(x, pa.int64()) for x in columns)], ["row", "doc_id", "lead", "first", "n", "copies", "core", "digest"])
                        found, held = [], 0

        # Not stored: the texts are then shuffled once, for these joins and for the one in with_spans.
        opened = rows.join(opened.where(F.size("open") > 0).select("row", "open"), "row")
        return opened.select("row", "doc_id", "text", "open").mapInArrow(cut, "row long, doc_id long, lead long, first long, n long, copies long, core long, digest long")

    opened, found = spans, spans.select("row", "settled")
    if piece > 1:
        parts = pieces(spans, piece)
        same = parts.groupBy("core").agg(F.count("*").alias("found"), (F.min("digest") == F.max("digest")).alias("alike"), F.min("doc_id").alias("lowest")).where("found > 1")
        part = F.struct("alike", "lowest", "doc_id", "lead", "first", "n", "copies")
        judged = parts.join(same, "core").groupBy("row").agg(F.collect_list(part).alias("parts"))
        opened = judged.select("row", F.filter("parts", lambda x: ~x["alike"]).alias("open"))
        alike = F.filter("parts", lambda x: x["alike"] & (x["lowest"] < x["doc_id"]) if earlier else x["alike"])
        more = F.transform(alike, lambda x: F.struct(x["lead"].alias("lead"), x["first"].alias("first"), x["n"].alias("n"), x["copies"].alias("copies")))
        found = found.join(judged, "row", "left").select("row", F.when(F.col("parts").isNull(), F.col("settled")).otherwise(F.concat("settled", more)).alias("settled"))
    single = pieces(opened, 1).select("row", "doc_id", "first", "copies", "core")
    same = single.groupBy("core").agg(F.sum("copies").alias("all"), F.min("doc_id").alias("lowest"))
    again = single.join(same, "core").where("lowest < doc_id" if earlier else "all > 1")
    late = again.groupBy("row").agg(F.collect_set("first").alias("late"))
    both = found.join(late, "row", "left").withColumn("late", F.coalesce("late", F.array().cast("array<long>")))
    return both.select(
        "row",
        F.concat("settled.first", "late").alias("starts"),
        F.concat("settled.n", F.transform("late", lambda _: F.lit(1).cast("long"))).alias("sizes"),
    )


def with_spans(rows: DataFrame, spans: DataFrame) -> DataFrame:
    none = F.array().cast("array<long>")
    return rows.join(spans, "row", "left").select("doc_id", "text", F.struct(F.coalesce("starts", none).alias("starts"), F.coalesce("sizes", none).alias("sizes")).alias("spans"))


def mask(n: int, spans: dict, window: int) -> np.ndarray:
    """Which of ``n`` units lie in a repeated window."""
    starts, sizes = np.array(spans["starts"], np.int64), np.array(spans["sizes"], np.int64)
    return covered(n, starts, starts + sizes + window - 1)
