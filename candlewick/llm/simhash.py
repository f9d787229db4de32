"""Near-duplicate groups by SimHash fingerprints, compared in bit-sliced form.

Fingerprints of 64 bits are cut into 8 parts.  Two that differ in at most ``radius`` bits agree in all
but ``radius`` parts, so they meet in a bucket of fingerprints that are equal in the other parts.  With
radius 2 a bucket holds at most 2^16 different fingerprints, however many documents there are.

Inside buckets, fingerprints are stored as bit planes: one word holds the same bit of 64 fingerprints.
A fingerprint is compared with 64 others at once: differing bits are added up in carry-save counters,
and a comparison ends early when all 64 distances are over the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import arrow_udf

from candlewick.llm.components import connected
from candlewick.llm.texts import ascii_words
from candlewick.session import cut_lineage

PARTS = 8
SEED = 42


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of a text's shingles of lower-case words; 0 for texts without words."""
    words = [word.lower() for word in ascii_words(text)]
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(text: str | Column, shingle: int = 3) -> Column:
    """The fingerprints of a text column as ``long`` (the 64 bits, signed)."""

    @arrow_udf("long")
    def found(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t, shingle) for t in texts.to_pylist()], np.uint64).view(np.int64))

    return found(text)


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """Plane by word: bit ``i`` of ``planes[p, w]`` is bit ``p`` of fingerprint ``64 * w + i``."""
    words = -(-len(prints) // 64)
    bits = np.zeros((words * 64, 64), np.uint8)
    bits[: len(prints)] = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    packed = np.packbits(bits.reshape(words, 64, 64), axis=1, bitorder="little")  # word, byte, plane
    return np.ascontiguousarray(packed.transpose(2, 0, 1)).view(np.uint64)[..., 0]


def near(prints: np.ndarray, ends: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs ``i < j < ends[i]`` of fingerprints that differ in at most ``radius`` (0 to 3) bits."""
    planes, everything = bit_planes(prints), np.uint64(2**64 - 1)
    left, right = [], []
    index = np.arange(len(prints))
    step = 0
    while len(index := index[index // 64 + step <= (ends[index] - 1) // 64]):
        for at in np.array_split(index, -(-len(index) // 100_000)):
            word = at // 64 + step
            first = np.clip(at + 1 - word * 64, 0, 64).astype(np.uint64)  # lanes of this word that come after i
            last = np.clip(ends[at] - word * 64, 0, 64).astype(np.uint64)  # and that are in its bucket
            open_ = np.where(first < 64, everything << (first % 64), 0) & np.where(last < 64, ~(everything << (last % 64)), everything)
            ones, twos, more = (np.zeros(len(at), np.uint64) for _ in range(3))
            for plane in range(64):
                own = np.uint64(0) - (prints[at] >> np.uint64(plane) & np.uint64(1))  # all ones if the bit is set
                differ = planes[plane, word] ^ own
                carry = ones & differ
                ones ^= differ
                more |= twos & carry
                twos ^= carry
                if plane % 8 == 7:
                    over = more | (twos & ones if radius == 2 else 0 if radius == 3 else twos | (ones if radius == 0 else 0))
                    open_ &= ~over
                    if not (live := open_ != 0).all():
                        at, word, open_, ones, twos, more = (x[live] for x in (at, word, open_, ones, twos, more))
            row, lane = np.nonzero(np.unpackbits(open_.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            left.append(at[row])
            right.append(word[row] * 64 + lane)
        step += 1
    return (np.concatenate(left), np.concatenate(right)) if left else (index, index)


def lowest_reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` indexes the smallest one that the links ``a[k]`` - ``b[k]`` lead to."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        after = label.copy()
        np.minimum.at(after, a, low)
        np.minimum.at(after, b, low)
        after = after[after]
        if (after == label).all():
            return label
        label = after


def links(prints: DataFrame, radius: int = 2) -> DataFrame:
    """Links that connect all fingerprints (one column of different longs) within ``radius`` bits.

    Every bucket gives a spanning forest of its near pairs, not all pairs.
    """
    size = 64 // PARTS
    masks = [sum(((1 << size) - 1) << (size * part) for part in kept) for kept in combinations(range(PARTS), PARTS - radius)]
    value = F.col(prints.columns[0])
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    keys = F.posexplode(F.array(*(value.bitwiseAND(F.lit(mask).cast("long")) for mask in signed))).alias("kept", "key")
    buckets = prints.select(value.alias("print"), keys).groupBy("kept", "key").agg(F.collect_list("print").alias("prints"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["prints"]
            bounds = lists.offsets.to_numpy() - lists.offsets[0].as_py()
            found = lists.flatten().to_numpy().view(np.uint64)
            ends = np.repeat(bounds[1:], np.diff(bounds)).astype(np.int64)
            root = lowest_reachable(len(found), *near(found, ends, radius))
            linked = np.flatnonzero(root != np.arange(len(found)))
            yield pa.RecordBatch.from_arrays([pa.array(found[linked].view(np.int64)), pa.array(found[root[linked]].view(np.int64))], ["a", "b"])

    return buckets.where(F.size("prints") > 1).select("prints").mapInArrow(compare, "a long, b long")


def groups(docs: DataFrame, shingle: int = 3, radius: int = 2, text: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` for each row of ``docs``.

    ``component_id`` is the smallest doc_id in the group of documents that links of at most ``radius``
    bits connect, the document itself included; null ids have it null unless their group has others.
    Texts without words have fingerprint 0 and link like any other.  An empty table gives no rows.
    """
    prints = cut_lineage(docs.select("doc_id", fingerprints(text, shingle).alias("fingerprint")))
    lowest = cut_lineage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("low")))
    roots = connected(links(lowest.select("fingerprint"), radius)).withColumnRenamed("node", "fingerprint")
    placed = lowest.join(roots, "fingerprint")  # only fingerprints that have a near one
    several = placed.join(lowest.select(F.col("fingerprint").alias("root"), F.col("low").alias("root_low")), "root")
    best = several.groupBy("root").agg(F.least(F.min("low"), F.min("root_low")).alias("best"))
    near_ones = roots.join(best, "root").select("fingerprint", "best").union(best.select("root", "best"))
    named = lowest.join(near_ones, "fingerprint", "left").select("fingerprint", F.coalesce("best", "low").alias("component_id"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
