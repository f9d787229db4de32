"""Reading text tables and cutting texts into words, shared by the operators here."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from candlewick.session import output_folder, ship_package

#: Rows in one Arrow batch.  Texts can be long, and a worker holds a whole batch.
BATCH_ROWS = 1000

#: Letters in the longest chunk whose token ids are remembered.
SHORT_CHUNK = 64

#: A space inside a longer run of white space; cutting there would change how the run is tokenized.
_SPACE = r"[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_INNER_SPACE = f"{_SPACE} {_SPACE}|  "

#: A space and then letters, signs or digits up to the end.
SPACED_WORD = rf"\A [^{_SPACE[1:]}+\z"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of ``tables_dir``; later Python stages then get batches of bounded size."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str, **options) -> DataFrame:
    """Write ``df`` as compressed Parquet to the shared checkpoint folder and return what was written.

    This cuts lineage like ``checkpoint`` and takes a fraction of its space for tables that grow with
    the corpus.
    """
    folder = output_folder(df.sparkSession, name)
    df.write.options(compression="zstd", **options).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def whole(column: str | Column = "text") -> Column:
    """A text column with null read as the empty text."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def ascii_words(text: str | None) -> list[bytes]:
    """The words between ASCII white space (space, tab to carriage return), as UTF-8 bytes."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def tokenizer_path(path: str | None, file: str = "byte_bpe_50k.json") -> str:
    """``path``, or ``file`` in the folder that TOKENIZER_DIR names on the machine that asks."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], file)


def id_lists(encoded: Iterable[bytes]) -> pa.ListArray:
    """An Arrow array of id lists from the ids' bytes."""
    encoded = list(encoded)
    ends = np.cumsum([0, *map(len, encoded)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), "<i4")))


class ChunkCache:
    """Encodes texts to token ids chunk by chunk, each distinct chunk of a batch once.

    A byte-level tokenizer never joins letters across a single space, so a text is cut before each
    space and the encodings of its chunks, one after another, are the encoding of the text.  Texts
    where that cut isn't safe (runs of white space, special tokens) are encoded whole.  ``encode_many``
    gets an array of distinct chunks and returns the list of ids of each.  Up to ``limit`` short chunks
    seen lately are remembered as Arrow arrays, which bounds memory and changes no result.
    """

    def __init__(self, encode_many: Callable[[pa.StringArray], pa.ListArray], special: list[str], limit: int = 200_000):
        self._encode_many, self._limit = encode_many, limit
        self._inseparable = "|".join([_INNER_SPACE, *map(re.escape, special)])
        self._known, self._ids = pa.array([], pa.string()), id_lists([])

    def _ids_of(self, chunks: pa.StringArray) -> pa.ListArray:
        at = pc.index_in(chunks, value_set=self._known)
        missing = chunks.filter(at.is_null())
        at = pc.fill_null(at, -1).to_numpy().copy()
        at[at < 0] = len(self._known) + np.arange(len(missing))
        ids = pa.concat_arrays([self._ids, self._encode_many(missing)])
        found = ids.take(pa.array(at))
        known = pa.concat_arrays([self._known, missing])
        if len(known) > self._limit:
            known, ids = chunks[: self._limit], found[: self._limit]
        short = pc.less_equal(pc.utf8_length(known), SHORT_CHUNK)
        self._known, self._ids = known.filter(short), ids.filter(short)
        return found

    def _encode_cut(self, texts: pa.Array) -> pa.ListArray:
        cut = pc.split_pattern(texts, " ")
        ends = cut.offsets.to_numpy()
        begins = np.zeros(len(cut.values), bool)  # the first chunk of a text has no space before it
        begins[ends[:-1]] = True
        first, rest = (cut.values.filter(pa.array(part)).dictionary_encode() for part in (begins, ~begins))
        ids = self._ids_of(pa.concat_arrays([pc.binary_join_element_wise(" ", rest.dictionary, ""), first.dictionary]))
        at = np.empty(len(begins), np.int64)
        at[~begins] = rest.indices.to_numpy()
        at[begins] = first.indices.to_numpy() + len(rest.dictionary)
        bounds = np.r_[0, np.cumsum(np.diff(ids.offsets.to_numpy())[at])][ends]
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), ids.take(pa.array(at)).flatten())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text; null and empty texts have none."""
        texts = pc.fill_null(texts, "")
        inseparable = pc.match_substring_regex(texts, self._inseparable)
        found = [self._encode_cut(texts.filter(pc.invert(inseparable)))]
        apart = texts.filter(inseparable)
        found += [self._encode_many(apart[i : i + 1]) for i in range(len(apart))]
        if len(found) == 1:
            return found[0]
        back = np.argsort(np.argsort(inseparable.to_numpy(zero_copy_only=False), kind="stable"))
        return pa.concat_arrays(found).take(pa.array(back))
