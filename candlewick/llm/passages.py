"""Removing passages that an earlier document already has.

Documents are matched on winnowed anchors: in every window of words the run of a few words with the lowest
hash.  Matches aren't extended from the anchors word by word.  Digests of the windows around shared anchors,
first of whole blocks and then of single windows, show which ones an earlier document has.  They are found
by grouping, so a passage with many copies never needs its documents compared in pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.functions import arrow_udf

from candlewick.llm import repeats
from candlewick.llm.texts import ascii_words, stored

SEED_WORDS = 4


def word_hashes(text: str) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, ascii_words(text)), np.uint64)


def without_repeats(docs: DataFrame, window: int = 13, text: str = "text") -> DataFrame:
    """doc_id, n_words, n_removed and the ``kept`` words, joined by spaces, for each row of ``docs``.

    A word goes if it lies in ``window`` consecutive words that also stand in a document with a smaller
    doc_id.  Rows with one doc_id don't count as earlier than each other, nor do rows with a null id,
    which stay whole.  Null and empty texts have no words.
    """
    seed = min(SEED_WORDS, window)
    rows = repeats.keyed(docs, text)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row, doc_id, text in zip(*(batch[name].to_pylist() for name in ("row", "doc_id", "text"))):
                hashes = word_hashes(text)
                digests = repeats.Digests(hashes)
                at, first, n = repeats.blocks(digests, len(hashes), window, seed)
                found.append((np.full(len(at), row), np.full(len(at), doc_id), first, n, digests.of(at, seed).view(np.int64), digests.of(first, n + window - 1).view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*found)], ["row", "doc_id", "first", "n", "seed", "digest"])

    known = rows.where("doc_id is not null")
    # Computed twice rather than stored, since it is about as large as the texts.
    seeds = known.mapInArrow(anchors, "row long, doc_id long, first long, n long, seed long, digest long")
    shared = seeds.groupBy("seed").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("seed")
    several = stored(shared, "shared_anchors")  # a join with a stored table can be split where one anchor is very common
    spans = repeats.repeated_spans(rows, seeds.join(several, "seed").drop("seed").withColumn("lead", F.lit(0).cast("long")), window, word_hashes, earlier=True)

    @arrow_udf("struct<n_words:long,n_removed:long,kept:string>")
    def keep(texts: pa.Array, spans: pa.Array) -> pa.Array:
        kept = []
        for text, found in zip(texts.to_pylist(), spans.to_pylist()):
            words = ascii_words(text)
            gone = repeats.mask(len(words), found, window)
            kept.append((len(words), int(gone.sum()), b" ".join(word for word, x in zip(words, gone.tolist()) if not x).decode()))
        n_words, n_removed, left = zip(*kept) if kept else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(left, pa.string())], ["n_words", "n_removed", "kept"])

    return repeats.with_spans(rows, spans).select("doc_id", keep("text", "spans").alias("r")).select("doc_id", "r.*")
