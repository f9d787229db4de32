"""Token-id files in patched frame-of-reference blocks.

Ids are cut into blocks of ``BLOCK`` ids.  A block stores its minimum, then every id minus that minimum
in as many bits as a chosen share of the ids needs.  The few larger ones are patched: their positions
and values follow in an exception list.  Files are Parquet tables, so they can lie in any store Spark
writes to; each row is a segment: some documents' ids in order, the byte at which each block starts, and
where the segment stands in its shard.  A reader finds the block that holds any token position from these.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from tokenizers import Tokenizer

from candlewick.llm.texts import SPACED_WORD, ChunkCache, id_lists, tokenizer_path, whole

BLOCK = 1024
#: minimum, number of ids, number of exceptions, bits for each packed id
HEADER = struct.Struct("<IHHB")

SEGMENTS = "shard int, segment int, shard_start long, n_tokens long, doc_ids array<long>, doc_tokens array<int>, block_starts array<int>, payload binary"


def pack_block(ids: np.ndarray, share: float = 0.9) -> bytes:
    """One block of up to 65,535 unsigned 32-bit ids; ``share`` of them fit the packed width."""
    low = int(ids.min())
    rest = (ids - low).astype("<u4")
    width = int(np.partition(rest, k := int(share * (len(rest) - 1)))[k]).bit_length()
    late = np.flatnonzero(rest >> width) if width < 32 else np.empty(0, int)
    bits = np.unpackbits(rest.view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :width]
    return b"".join((
        HEADER.pack(low, len(rest), len(late), width),
        np.packbits(bits, bitorder="little").tobytes(),
        late.astype("<u2").tobytes(),
        rest[late].tobytes(),
    ))


def unpack_block(payload: bytes, start: int = 0) -> np.ndarray:
    """The ids of the block that starts at byte ``start``."""
    low, n, n_late, width = HEADER.unpack_from(payload, start)
    start += HEADER.size
    size = (n * width + 7) // 8
    packed = np.frombuffer(payload, np.uint8, size, start)
    bits = np.zeros((n, 32), np.uint8)
    bits[:, :width] = np.unpackbits(packed, count=n * width, bitorder="little").reshape(n, width)
    ids = np.packbits(bits, axis=1, bitorder="little").reshape(-1).view("<u4")
    late = np.frombuffer(payload, "<u2", n_late, start + size)
    ids[late] = np.frombuffer(payload, "<u4", n_late, start + size + 2 * n_late)
    return ids + np.uint32(low)


def _joined(chunks: list[str], letters: int = 100_000) -> Iterator[list[str]]:
    """``chunks`` in groups of about ``letters`` letters."""
    group, size = [], 0
    for chunk in chunks:
        group.append(chunk)
        size += len(chunk)
        if size >= letters:
            yield group
            group, size = [], 0
    if group:
        yield group


@cache
def encoder(path: str) -> ChunkCache:
    """The tokenizers library behind a cache, one for each worker process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on each core already
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    vocabulary = tokenizer.get_vocab(with_added_tokens=True)
    begins = np.zeros(max(vocabulary.values()) + 1, bool)  # byte-level tokens write a space as \u0120
    begins[[number for token, number in vocabulary.items() if token.startswith("\u0120")]] = True

    def encode(texts: list[str]) -> pa.ListArray:
        return id_lists(
            np.array(found.ids, "<u4").tobytes() for group in _joined(texts) for found in tokenizer.encode_batch_fast(group, add_special_tokens=False)
        )

    def encode_many(chunks: pa.StringArray) -> pa.ListArray:
        """Chunks of a space and a word are encoded fifty at once; a token with a space begins each of them."""
        together = pc.match_substring_regex(chunks, SPACED_WORD)
        words, others = chunks.filter(together), chunks.filter(pc.invert(together))
        fifties = pa.ListArray.from_arrays(pa.array([*range(0, len(words), 50), len(words)], pa.int32()), words)
        ids = encode(pc.binary_join(fifties, "").to_pylist()).flatten()
        starts = np.flatnonzero(begins[ids.to_numpy()])
        if len(starts) != len(words):
            raise ValueError("the tokenizer does not begin a token at each space")
        found = pa.ListArray.from_arrays(pa.array(np.r_[starts, len(ids)], pa.int32()), ids)
        if not len(others):
            return found
        back = np.argsort(np.argsort(~together.to_numpy(zero_copy_only=False), kind="stable"))
        return pa.concat_arrays([found, encode(others.to_pylist())]).take(pa.array(back))

    return ChunkCache(encode_many, [token.content for token in tokenizer.get_added_tokens_decoder().values()])


def with_end(lists: pa.ListArray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """All ids with ``end_id`` after each list, and how many each list then has."""
    ends = lists.offsets.to_numpy()
    return np.insert(lists.values.to_numpy().view("<u4"), ends[1:], end_id), np.diff(ends) + 1


def write(docs: DataFrame, folder: str, shards: int, tokenizer_file: str | None = None, end_id: int = 0, text: str = "text") -> None:
    """Tokenize ``docs`` (doc_id and a text column) and write their ids in ascending doc_id order.

    Each document's ids are followed by ``end_id``; null and empty texts have that id alone.  Null ids
    come first, and rows with the same doc_id stand together, ordered by a hash of their text.  Shards
    hold about equally many documents.  Other columns are not written, and an empty table gives an
    empty file set.  ``folder`` must not exist and must be one that all executors share.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, shard, start = encoder(tokenizer_path(tokenizer_file)), TaskContext.get().partitionId(), 0
        for number, batch in enumerate(batches):
            ids, sizes = with_end(ids_of.encode(batch["text"]), end_id)
            blocks = [pack_block(ids[i : i + BLOCK]) for i in range(0, len(ids), BLOCK)]
            starts = np.cumsum([0, *map(len, blocks)])[:-1]
            row = [shard, number, start, len(ids), batch["doc_id"].to_pylist(), sizes, starts, b"".join(blocks)]
            yield pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip(row, _ARROW.types)], schema=_ARROW)
            start += len(ids)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole(text).alias("text"))
    order = [F.col("doc_id"), F.xxhash64("text")]
    rows.repartitionByRange(shards, *order).sortWithinPartitions(*order).mapInArrow(segments, SEGMENTS).write.parquet(folder)


_ARROW = pa.schema([
    ("shard", pa.int32()), ("segment", pa.int32()), ("shard_start", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("doc_tokens", pa.list_(pa.int32())), ("block_starts", pa.list_(pa.int32())), ("payload", pa.binary()),
])


def read(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a file set: doc_id, start (ids of all documents before it) and their token ids."""
    files = spark.read.schema(SEGMENTS).parquet(folder)
    shards = files.groupBy("shard").agg(F.sum("n_tokens").alias("n"))  # one row for each shard
    before = F.coalesce(F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = files.join(F.broadcast(shards.select("shard", before.alias("before"))), "shard")  # the ids stay where they are read

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.concatenate([unpack_block(row["payload"], i) for i in row["block_starts"]])
                ends = np.cumsum([0, *row["doc_tokens"]])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.view("<i4")))
                starts = pa.array(ends[:-1] + row["before"] + row["shard_start"], pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), starts, lists], ["doc_id", "start", "ids"])

    return placed.select("before", "shard_start", "doc_ids", "doc_tokens", "block_starts", "payload").mapInArrow(documents, "doc_id long, start long, ids array<int>")


def little_endian(ids: str | Column) -> Column:
    """A column of id lists as bytes: each id as a little-endian unsigned 32-bit integer."""
    from pyspark.sql.functions import arrow_udf

    @arrow_udf("binary")
    def as_bytes(lists: pa.Array) -> pa.Array:
        ends = lists.offsets.to_numpy()
        data = lists.values.to_numpy().astype("<i4").tobytes()
        return pa.array([data[4 * a : 4 * b] for a, b in zip(ends[:-1], ends[1:])], pa.binary())

    return as_bytes(ids)
