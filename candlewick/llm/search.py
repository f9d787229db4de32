"""Ranked search by words on bit-sliced Bloom signatures.

The index keeps documents in blocks.  A block has a bitmap over its documents for each of a number of rows;
a term belongs to a few rows, and a document sets its bit in the rows of its terms.  The documents that have
all rows of a term set are those that hold it, and a few more.  Adding up the terms' weights over these
bitmaps gives each document an upper bound of its score.  Only documents whose bound reaches the best ones
found so far are scored exactly, from the terms that the block keeps.

How often a document has a term matters as well, so a term that occurs several times is also entered as
"at least twice" and so on (``LEVELS``), which keeps the bounds close.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.pandas.types import to_arrow_type

from candlewick.llm.texts import stored, whole

#: Each occurrence count from which on a term has rows of its own.
LEVELS = np.array([1, 2, 3, 4, 6, 8, 16, 64])
#: Rows of one term at one level.
ROWS = 3
#: Rows of a block for each entry of its longest document, which then sets about a third of its bits.
ROOM = 8

BLOCK = "doc_ids array<long>, n_terms array<long>, rows int, slices binary, vocabulary array<string>, holders array<long>, ends array<int>, terms array<int>, times array<int>"

#: ASCII letters in lower case and digits stay; other ASCII characters part terms.
_LETTERS = np.array([ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(128)] + [*range(128, 256)], np.uint8)


def terms(texts: pa.Array) -> pa.ListArray:
    """The terms of each text: runs of letters and digits, with A-Z in lower case; all other scripts count as letters."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, ends, data = texts.buffers()
    if data is None or not len(texts):
        return pa.array([[]] * len(texts), pa.list_(pa.string()))
    cleaned = _LETTERS[np.frombuffer(data, np.uint8)]
    texts = pa.Array.from_buffers(pa.large_string(), len(texts), [None, ends, pa.py_buffer(cleaned)], offset=texts.offset)
    cut = pc.split_pattern(texts, " ")
    there = pc.not_equal(cut.flatten(), "")
    bounds = np.r_[0, np.cumsum(there.to_numpy(zero_copy_only=False))][cut.offsets.to_numpy() - cut.offsets[0].as_py()]
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), cut.flatten().filter(there).cast(pa.string()))


def places(vocabulary: list[str], rows: int) -> np.ndarray:
    """The rows of each term, one line for each level.  ``rows`` is a power of two."""
    hashes = np.fromiter((xxhash.xxh64_intdigest(term) for term in vocabulary), np.uint64, len(vocabulary))
    levels = np.arange(len(LEVELS) * ROWS, dtype=np.uint64).reshape(len(LEVELS), 1, ROWS)
    mixed = (hashes[:, None] ^ levels * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xD6E8FEB86659FD93)
    return ((mixed >> np.uint64(32)) & np.uint64(rows - 1)).astype(np.int64)


def block(doc_ids: pa.Array, n_terms: np.ndarray, doc: np.ndarray, term: np.ndarray, times: np.ndarray, words: pa.Array) -> list:
    """One row of the index, for entries (document, term, times) sorted by document."""
    held, term = np.unique(term, return_inverse=True)
    vocabulary = words.take(pa.array(held)).to_pylist()
    entries = np.searchsorted(LEVELS, times, "right")
    most = int(np.bincount(doc, entries, len(doc_ids)).max(initial=1))
    rows = 1 << (ROOM * most - 1).bit_length()
    bits, where = np.zeros((rows, len(doc_ids)), bool), places(vocabulary, rows)
    for level in range(len(LEVELS)):
        has = entries > level
        bits[where[level][term[has]], doc[has][:, None]] = True
    ends = np.searchsorted(doc, np.arange(len(doc_ids)), "right")
    return [doc_ids, n_terms, rows, np.packbits(bits, axis=1, bitorder="little").tobytes(), vocabulary, np.bincount(term, minlength=len(held)), ends, term, times]


def index(docs: DataFrame, text: str = "text") -> DataFrame:
    """The stored index of all ``docs`` (doc_id and a text column) that have a term.

    Documents of similar size share a block, so that long ones don't fill the rows of short ones.  Null
    texts have no terms.  Rows that share a doc_id, or have none, are indexed each for itself.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut = terms(batch["text"])
            n = np.diff(cut.offsets.to_numpy())
            words = cut.flatten().dictionary_encode()
            if not len(words):
                continue
            pairs, times = np.unique(np.repeat(np.arange(len(n)), n) * len(words.dictionary) + words.indices.to_numpy(), return_counts=True)
            doc, term = np.divmod(pairs, len(words.dictionary))
            doc_ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            size = np.ceil(np.log2(np.maximum(np.bincount(doc, minlength=len(n)), 1)) / 2)
            for similar in np.unique(size[n > 0]):
                members = np.flatnonzero((size == similar) & (n > 0))
                here = np.isin(doc, members)
                row = block(pa.array(doc_ids[members], pa.int64(), from_pandas=True), n[members], np.searchsorted(members, doc[here]), term[here], times[here], words.dictionary)
                yield pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip(row, _ARROW.types)], schema=_ARROW)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole(text).alias("text"))
    return stored(rows.mapInArrow(blocks, BLOCK), "search_index", **{"parquet.block.size": 16 << 20})


_ARROW = pa.schema([
    ("doc_ids", pa.list_(pa.int64())), ("n_terms", pa.list_(pa.int64())), ("rows", pa.int32()), ("slices", pa.binary()),
    ("vocabulary", pa.list_(pa.string())), ("holders", pa.list_(pa.int64())), ("ends", pa.list_(pa.int32())), ("terms", pa.list_(pa.int32())), ("times", pa.list_(pa.int32())),
])


def score(times: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """What a term adds for each unit of its weight, in whole billionths that never exceed a thousandth."""
    return (1_000_000_000 * times) // (1000 * times + 8 * norm)


class Queries:
    """A bounded number of queries with the weights of their terms."""

    def __init__(self, queries: list[tuple[object, dict[str, int]]], weights: dict[str, int], n_docs: int, n_terms: int, k: int):
        self.names = [name for name, _ in queries]
        self.vocabulary = sorted({term for _, found in queries for term in found if term in weights})
        number = {term: i for i, term in enumerate(self.vocabulary)}
        self.terms = [np.array([number[term] for term in found if term in number], np.int64) for _, found in queries]
        self.weights = [np.array([n * weights[term] for term, n in found.items() if term in number], np.int64) for _, found in queries]
        self.n_docs, self.n_terms, self.k = n_docs, n_terms, k
        self._terms, self._places = pa.array(self.vocabulary, pa.string()), {}
        #: The best (score, -doc_id) of each query among the blocks of this task so far, ascending.
        self.best: list[list[tuple[int, int]]] = [[] for _ in queries]
        self.scored = 0

    def places(self, rows: int) -> np.ndarray:
        if rows not in self._places:
            self._places[rows] = places(self.vocabulary, rows)
        return self._places[rows]

    def bounds(self, slices: np.ndarray, norm: np.ndarray) -> np.ndarray:
        """The most that each term can add in each document, from the levels whose rows are all set."""
        bound, holds = np.zeros((len(self.vocabulary), len(norm))), np.ones((len(self.vocabulary), len(norm)), bool)
        for where, most in zip(self.places(len(slices)), [*(LEVELS[1:] - 1), 2**31]):
            maps = np.bitwise_and.reduce(slices[where], axis=1)
            holds &= np.unpackbits(maps, axis=1, count=len(norm), bitorder="little").view(bool)
            if not holds.any():
                break
            np.copyto(bound, score(np.int64(most), norm), where=holds)
        return bound

    def search(self, block: dict) -> None:
        """Take the documents of one block into account."""
        doc_ids = block["doc_ids"].values
        norm = 25 + 75 * block["n_terms"].values.to_numpy() * self.n_docs // self.n_terms
        bound = self.bounds(np.frombuffer(block["slices"].as_py(), np.uint8).reshape(block["rows"].as_py(), -1), norm)
        known = pc.fill_null(pc.index_in(self._terms, block["vocabulary"].values), -1).to_numpy()
        ends, terms, times = (block[name].values.to_numpy().astype(np.int64) for name in ("ends", "terms", "times"))
        for chosen, weights, best in zip(self.terms, self.weights, self.best):
            most, chosen = weights @ bound[chosen], known[chosen]
            possible = np.flatnonzero(most >= (best[0][0] if len(best) == self.k else 1))
            for doc in possible[np.argsort(-most[possible], kind="stable")].tolist():
                if len(best) == self.k and most[doc] < best[0][0]:
                    break  # neither this document nor any after it can be among the best
                start, end = int(ends[doc - 1]) if doc else 0, int(ends[doc])
                at = np.searchsorted(terms[start:end], chosen)
                at[at == end - start] = 0
                there = terms[start:end][at] == chosen
                exact = int(weights[there] @ score(times[start:end][at[there]], norm[doc]))
                self.scored += 1
                if exact and doc_ids[doc].is_valid:
                    best.append((exact, -doc_ids[doc].as_py()))
                    best.sort()
                    del best[: -self.k]


def weights(blocks: DataFrame, queries: DataFrame) -> tuple[DataFrame, int, int]:
    """The weight of each term that occurs in a query, the number of documents, and that of all their terms."""
    n_docs, n_terms = blocks.select(F.sum(F.size("doc_ids")), F.sum(F.aggregate("n_terms", F.lit(0).cast("long"), lambda a, b: a + b))).first()
    held = blocks.select(F.inline(F.arrays_zip(F.col("vocabulary").alias("term"), F.col("holders").alias("holders"))))
    asked = queries.select(F.explode(F.map_keys("terms")).alias("term")).distinct()
    found = held.join(asked, "term", "left_semi").groupBy("term").agg(F.sum("holders").alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(n_docs or 0) + 2) / (2 * F.col("df") + 1)))
    return found.select("term", weight.alias("weight")), n_docs or 0, n_terms or 0


def search(blocks: DataFrame, queries: DataFrame, query_id: str, k: int = 10, text: str = "text", at_once: int = 200) -> DataFrame:
    """The ``k`` best documents of an index for the text of each row of ``queries``, by ``rank`` from 1.

    A term weighs more the fewer documents hold it; terms repeated in a query count again, and repeated in
    a document they count less and less, the more so in long documents.  Scores are whole numbers; equal
    scores are ranked by doc_id, and documents with score 0 or a null id aren't found.  Queries without a
    known term find nothing; what different texts with one id find is ranked together.  Queries are read in
    groups of about ``at_once``, and the index once for each group.
    """
    kind = queries.schema[query_id].dataType
    result = pa.schema([("query", to_arrow_type(kind)), ("doc_id", pa.int64()), ("score", pa.int64())])
    kind = kind.simpleString()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [list(Counter(words).items()) for words in terms(batch["text"]).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["query"], pa.array(found, pa.map_(pa.string(), pa.int64()))], ["query", "terms"])

    asked = stored(queries.select(F.col(query_id).alias("query"), whole(text).alias("text")).distinct().mapInArrow(counted, f"query {kind}, terms map<string,long>"), "queries")
    term_weights, n_docs, n_terms = weights(blocks, asked)
    term_weights = stored(term_weights, "term_weights")
    groups = max(-(-asked.count() // at_once), 1)
    found = None
    for group in range(groups):
        here = asked.where(F.pmod(F.xxhash64("query"), F.lit(groups)) == group)
        used = here.select(F.explode(F.map_keys("terms")).alias("term")).distinct()
        known = {row["term"]: row["weight"] for row in term_weights.join(used, "term", "left_semi").collect()}
        texts = [(row["query"], row["terms"]) for row in here.collect()]

        def best(batches: Iterator[pa.RecordBatch], texts=texts, known=known) -> Iterator[pa.RecordBatch]:
            asked = Queries(texts, known, n_docs, n_terms, k)
            for batch in batches:
                for i in range(len(batch)):
                    asked.search({name: batch[name][i] for name in batch.schema.names})
            rows = [{"query": name, "doc_id": -doc_id, "score": value} for name, found in zip(asked.names, asked.best) for value, doc_id in found]
            yield pa.RecordBatch.from_pylist(rows, result)

        part = blocks.drop("holders").mapInArrow(best, f"query {kind}, doc_id long, score long")
        found = part if found is None else found.union(part)
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    ranked = found.select(F.col("query").alias(query_id), rank.alias("rank"), "doc_id", "score")
    return ranked.where(F.col("rank") <= k)
