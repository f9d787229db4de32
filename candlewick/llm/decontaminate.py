"""Finding benchmark passages in documents, by a prefix-filtered join of word shingles.

Benchmark items are cut into windows of consecutive words.  A window that occurs in a document has all
its shingles there, so it is enough to join documents on one of them: the one that documents have least
often.  Position and length then say where the window would have to stand, and it counts only if all its
shingles stand there, one after another.  Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from candlewick.llm.texts import whole
from candlewick.session import cut_lineage

#: Characters between words: ASCII other than letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Benchmark shingles are broadcast up to this number (about 100 MB) and shuffled beyond it.
BROADCAST_SHINGLES = 1_000_000


def words(text: str | Column) -> Column:
    """The words of a text column, with A to Z in lower case."""
    return F.filter(F.split(F.translate(whole(text), _UPPER, _UPPER.lower()), SEPARATORS), lambda word: word != "")


def shingles(words: Column, size: Column | int) -> Column:
    """All runs of ``size`` consecutive words, each joined by spaces."""
    size = F.lit(size)
    starts = F.when(F.size(words) >= size, F.sequence(F.lit(1), F.size(words) - size + 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.array_join(F.slice(words, i, size), " "))


def benchmark_windows(items: DataFrame, window: int, shingle: int, text: str = "text") -> DataFrame:
    """item_id, length in words, shingle size and shingles of each different window of each item."""
    cut = items.select("item_id", words(text).alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(window))
    starts = F.explode(F.sequence(F.lit(1), F.size("words") - length + 1))
    size = F.least("length", F.lit(shingle))
    spans = cut.select("item_id", "words", length.alias("length"), starts.alias("start")).select("item_id", "length", F.slice("words", F.col("start"), F.col("length")).alias("window"))
    return spans.select("item_id", "length", size.alias("size"), shingles(F.col("window"), size).alias("shingles")).distinct()


def contamination(docs: DataFrame, items: DataFrame, window: int = 13, shingle: int = 3, text: str = "text") -> DataFrame:
    """For each row of ``docs``: doc_id, n_words, n_hit (words inside an occurring window) and item_ids.

    An item with fewer than ``window`` words, but not none, is one window.  Null and empty texts have no
    words.  Items that occur are listed once each, as sorted strings.  Rows that repeat an id keep results
    of their own, and extra columns of either table are ignored.
    """
    text_hash = F.xxhash64(whole(text)).alias("text_hash")
    windows = cut_lineage(benchmark_windows(items, window, shingle))
    sizes = [row["size"] for row in windows.select("size").distinct().orderBy("size").collect()]  # at most ``shingle``
    counted = docs.select("doc_id", text_hash, F.size(words(text)).cast("long").alias("n_words"))
    if not sizes:
        return counted.select("doc_id", "n_words", F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("item_ids"))

    sought = windows.select(F.explode("shingles").alias("shingle")).distinct()
    if sought.count() <= BROADCAST_SHINGLES:
        sought = F.broadcast(sought)
    cut = docs.select("doc_id", text_hash, words(text).alias("words"))
    runs = [cut.select("doc_id", "text_hash", F.size("words").alias("n"), F.lit(size).alias("size"), F.posexplode(shingles(F.col("words"), size)).alias("at", "shingle")) for size in sizes]
    found = runs[0]
    for more in runs[1:]:
        found = found.union(more)
    found = cut_lineage(found.join(sought, "shingle").distinct())

    # The rarest shingle of each window; a window with a shingle that no document has can't occur.
    rarity = found.groupBy("shingle").agg(F.count("*").alias("count"))
    keyed = windows.select("*", F.posexplode("shingles").alias("offset", "shingle")).join(rarity, "shingle", "left").na.fill(0, ["count"])
    rarest = keyed.groupBy("item_id", "length", "size", "shingles").agg(F.min(F.struct("count", "shingle", "offset")).alias("least")).where("least.count > 0")
    prefix = rarest.groupBy("length", "size", "shingles", F.col("least.shingle").alias("shingle"), F.col("least.offset").alias("offset")).agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))

    reach = Window.partitionBy("doc_id", "text_hash", "size").orderBy("at").rangeBetween(-window, window)
    around = found.withColumn("around", F.collect_list(F.struct("at", "shingle")).over(reach))
    start = F.col("at") - F.col("offset")
    candidates = around.join(prefix, ["shingle", "size"]).where((start >= 0) & (start + F.col("length") <= F.col("n")))
    there = F.filter("around", lambda x: (x["at"] >= start) & (x["at"] < start + F.size("shingles")))
    hits = candidates.where(F.transform(there, lambda x: x["shingle"]) == F.col("shingles"))
    spans = hits.groupBy("doc_id", "text_hash").agg(
        F.sort_array(F.collect_set(F.struct(start.alias("start"), (start + F.col("length")).alias("end")))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("item_ids"),
    )
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda done, span: F.struct(
            (done["n"] + F.greatest(span["end"] - F.greatest(span["start"], done["end"]), F.lit(0))).alias("n"),
            F.greatest(done["end"], span["end"]).alias("end"),
        ),
        lambda done: done["n"],
    )
    found_in = spans.select(F.col("doc_id").alias("hit_id"), F.col("text_hash").alias("hit_hash"), covered.cast("long").alias("n_hit"), "item_ids")
    joined = counted.join(found_in, F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_hash") == F.col("hit_hash")), "left")
    return joined.select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))


def contaminated() -> Column:
    """Whether a document has benchmark windows that cover at least a twentieth of its words."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
