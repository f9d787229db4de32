"""Periodic runs of words, such as a phrase repeated over and over, found on a grammar of the text.

Re-Pair turns the word ids into a grammar: the most frequent pair of neighbours becomes a new symbol, until
no pair is left twice.  A run lies across the boundary between the two halves of some symbol, so each symbol
is searched for runs once, at that boundary, however often it occurs.  What is found is moved to all places
where the symbol stands, and overlapping parts of one run are merged.

Every word of a run stands in ``SEED`` words that come again within the run.  Only stretches of such words
are made into a grammar, which spares ordinary text the work and can't lose a run.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

#: A run has at least this many words and periods.
LEAST, TIMES = 24, 3
#: Words that a run surely repeats one period later: two thirds of LEAST.
SEED = 16
#: Words beside any boundary in a run that its longer side surely repeats one period away.
NEAR = 4


def window_keys(ids: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` ids (a power of two) from each position on; those past the end count as zero."""
    keys = (ids.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    keys ^= keys >> np.uint64(29)
    step = 1
    while step < size:
        keys = keys * np.uint64(0xD6E8FEB86659FD93)
        keys[:-step] += keys[step:] >> np.uint64(7) ^ keys[step:]
        step *= 2
    return keys


def repeating_stretches(ids: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and end of all stretches that can hold a run.  Texts end at ``ends`` and don't share stretches."""
    keys, size = window_keys(ids, SEED), np.diff(ends, prepend=0)
    starts = ends - size
    while True:
        long = size >= LEAST
        starts, size, before = starts[long], size[long], len(size)
        if not len(size):
            return
        at = np.repeat(starts - np.cumsum(size) + size, size) + np.arange(size.sum())
        stretch = np.repeat(np.arange(len(size)), size)
        inside = at <= (starts + size - SEED)[stretch]
        here = keys[at[inside]] + stretch[inside].astype(np.uint64) * np.uint64(0xA0761D6478BD642F)
        ordered = np.sort(here)
        again = np.isin(here, ordered[1:][ordered[1:] == ordered[:-1]])
        first, owner = at[inside][again], stretch[inside][again]
        if not len(first):
            return
        new = np.flatnonzero(np.r_[True, (np.diff(first) > SEED) | (np.diff(owner) > 0)])
        found, last = first[new], first[np.r_[new[1:], len(first)] - 1]
        found_size = last + SEED - found
        if len(found) == before and found_size.sum() == size.sum():
            yield from zip(found.tolist(), (found + found_size).tolist())
            return
        starts, size = found, found_size


def re_pair(ids: list[int]) -> tuple[list[tuple[int, int]], dict[int, tuple[int, int]], list[int]]:
    """The grammar of ``ids``: its start sequence as (position, symbol), rules, and a place of each rule.

    Rules have the numbers -1, -2 and so on.  Of equally frequent pairs the one seen first is replaced
    first, which keeps the grammar flat.
    """
    symbols: list[int | None] = list(ids)
    after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
    places: dict[tuple[int, int], list[int]] = defaultdict(list)
    for i, pair in enumerate(zip(ids, ids[1:])):
        places[pair].append(i)
    order = [(-len(found), number, pair) for number, (pair, found) in enumerate(places.items()) if len(found) > 1]
    heapify(order)
    rules, first, number = {}, [], len(places)
    while order:
        count, turn, pair = heappop(order)
        left, right = pair
        live = [i for i in places.pop(pair, ()) if symbols[i] == left and after[i] < len(ids) and symbols[after[i]] == right]
        if len(live) < 2:
            continue
        if len(live) < -count:
            places[pair] = live
            heappush(order, (-len(live), turn, pair))
            continue
        new, changed = -len(rules) - 1, {}
        for i in live:
            j = after[i]
            if symbols[i] != left or j >= len(ids) or symbols[j] != right:
                continue  # overlaps the place before
            symbols[i], symbols[j] = new, None
            after[i] = k = after[j]
            if k < len(ids):
                before[k] = i
                places[new, symbols[k]].append(i)
                changed[new, symbols[k]] = True
            if (k := before[i]) >= 0:
                places[symbols[k], new].append(k)
                changed[symbols[k], new] = True
        rules[new] = pair
        first.append(live[0])
        for pair in changed:
            if len(places[pair]) > 1:
                number += 1
                heappush(order, (-len(places[pair]), number, pair))
    return [(i, symbol) for i, symbol in enumerate(symbols) if symbol is not None], rules, first


def common_beginnings(ids: list[int]) -> np.ndarray:
    """For each position, how many ids from there on equal those at the start (the Z function)."""
    n, found, start, end = len(ids), [0] * len(ids), 0, 0
    for i in range(1, n):
        k = min(found[i - start], end - i) if i < end else 0
        if i + k >= end:
            while i + k < n and ids[k] == ids[i + k]:
                k += 1
            start, end = i, i + k
        found[i] = k
    return np.array(found)


def runs_across(ids: list[int], start: int, middle: int, end: int) -> list[tuple[int, int, int]]:
    """Start, length and period of all runs of ``ids[start:end]`` that hold the words beside ``middle``."""
    left, right = ids[start:middle], ids[middle:end]
    ahead = common_beginnings([*right, -1, *left, *right])
    behind = common_beginnings([*left[::-1], -1, *right[::-1], *left[::-1]])
    periods = np.arange(1, (end - start) // TIMES + 1)
    found = []
    q = periods[: len(right)]  # words from the middle on against those a period later
    back = behind[len(left) + 1 + len(right) - q]
    found.append((middle - back, back + q + np.r_[ahead[: len(right)], 0][q], q))
    q = periods[: len(left)]  # the same against those a period earlier
    back = np.r_[behind[: len(left)], 0][q]
    found.append((middle - q - back, back + q + ahead[len(right) + 1 + len(left) - q], q))
    at, size, q = map(np.concatenate, zip(*found))
    long = size >= np.maximum(LEAST, TIMES * q)
    smallest: dict[tuple[int, int], int] = {}
    for place, period in sorted(zip(zip(at[long].tolist(), size[long].tolist()), q[long].tolist()), key=lambda run: run[1]):
        smallest.setdefault(place, period)
    return [(*place, period) for place, period in smallest.items()]


def runs(ids: list[int]) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run in ``ids``, by start and then period."""
    top, rules, first = re_pair(ids)
    size = defaultdict(lambda: 1)
    for symbol, (a, b) in rules.items():
        size[symbol] = size[a] + size[b]
    near = window_keys(np.array(ids), NEAR)

    def search(start: int, middle: int, end: int) -> list[tuple[int, int, int]]:
        reach = (end - start) // TIMES
        again = near[middle + 1 : middle + reach + 1] == near[middle]
        if not again.any():
            at = middle - NEAR
            if at <= start or not (near[max(start, at - reach) : at] == near[at]).any():
                return []
        return [(at - start, n, q) for at, n, q in runs_across(ids, start, middle, end)]

    held = {}
    for symbol, (a, _) in rules.items():
        if size[symbol] >= LEAST:
            at = first[-symbol - 1]
            held[symbol] = search(at, at + size[a], at + size[symbol])

    parts = defaultdict(list)
    # The start sequence is halved again and again, so that each of its boundaries is searched once, too.
    halves, bounds = [(0, len(top))], [at for at, _ in top] + [len(ids)]
    while halves:
        low, high = halves.pop()
        if high - low > 1 and bounds[high] - bounds[low] >= LEAST:
            middle = (low + high) // 2
            for at, n, q in search(bounds[low], bounds[middle], bounds[high]):
                parts[q].append((bounds[low] + at, bounds[low] + at + n))
            halves += [(low, middle), (middle, high)]
    derived = list(top)
    while derived:
        at, symbol = derived.pop()
        if size[symbol] >= LEAST:
            for start, n, q in held[symbol]:
                parts[q].append((at + start, at + start + n))
            a, b = rules[symbol]
            derived += [(at, a), (at + size[a], b)]

    found = []
    for q, spans in parts.items():
        spans.sort()
        start, end = spans[0]
        for a, b in spans[1:]:
            if a > end - q:
                found.append((start, end - start, q))
                start, end = a, b
            end = max(end, b)
        found.append((start, end - start, q))
    return sorted(found, key=lambda run: (run[0], run[2]))


def periodic_runs(text: str | Column) -> Column:
    """The periodic runs of a text's words, and the text with each run cut to its first period.

    Words stand between ASCII white space.  A run is a stretch of at least ``LEAST`` words and ``TIMES``
    periods that no neighbouring word extends.  The struct has ``n_words``, ``runs`` (start, length and
    smallest period, in words, by start and then period) and ``collapsed``: the words, joined by one space,
    without those that some run holds after its first period.  Null and empty texts have no words.  Long
    texts are searched whole; a text's repeating stretches are held in memory as lists of word ids.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    @arrow_udf("struct<n_words:long,runs:array<struct<start:long,length:long,period:long>>,collapsed:string>")
    def search(texts: pa.Array) -> pa.Array:
        texts = pc.ascii_trim_whitespace(pc.fill_null(texts, ""))
        cut = pc.ascii_split_whitespace(texts)
        sizes = np.where(pc.equal(texts, "").to_numpy(zero_copy_only=False), 0, np.diff(cut.offsets.to_numpy()))
        words = cut.flatten()
        words = words.filter(pc.not_equal(words, ""))
        ends = np.cumsum(sizes)
        ids = words.dictionary_encode().indices.to_numpy()
        found: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
        for start, end in repeating_stretches(ids, ends):
            if here := runs(ids[start:end].tolist()):
                text = int(np.searchsorted(ends, start, "right"))
                start -= int(ends[text] - sizes[text])
                found[text] += [(start + at, n, q) for at, n, q in here]
        kept = np.ones(len(words), bool)
        for text, here in found.items():
            for at, n, q in here:
                at += int(ends[text] - sizes[text])
                kept[at + q : at + n] = False
        left = np.r_[0, np.cumsum(kept)][np.r_[0, ends]]
        collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(left, pa.int32()), words.filter(pa.array(kept))), " ")
        lists = pa.array([[dict(zip(("start", "length", "period"), x)) for x in found.get(i, ())] for i in range(len(texts))], pa.list_(run))
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), lists, collapsed], ["n_words", "runs", "collapsed"])

    return search(text)
