"""Jobs over the tables documents, benchmark, labels and conversations.

Each takes ``(spark, tables_dir)``, runs one operator of this package over a whole table with the
parameters used in production, and returns digests of its output with one row for each document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from candlewick.llm import bpe, chat, decontaminate, outliers, packing, passages, periodic, search, secrets, simhash, suffixes, token_files, toxicity
from candlewick.llm.texts import read, whole
from candlewick.session import output_folder


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token-id files and report what the files hold for each document."""
    docs = read(spark, tables_dir, "documents")
    folder = output_folder(spark, "token_ids")
    token_files.write(docs, folder, shards=max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1))
    found = token_files.read(spark, folder)
    return found.select("doc_id", "start", F.size("ids").cast("long").alias("n_tokens"), F.crc32(token_files.little_endian("ids")).alias("ids_crc32"))


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document, with digests of the token ids and of the decoded text."""
    return encoded_digests(read(spark, tables_dir, "documents"))


def encoded_digests(docs: DataFrame) -> DataFrame:
    encoded = docs.select("doc_id", bpe.encode("text").alias("ids"))
    decoded = encoded.select("doc_id", "ids", bpe.decode("ids").alias("decoded"))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's secrets: how many of each kind, and where they stand."""
    found = read(spark, tables_dir, "documents").select("doc_id", secrets.spans("text").alias("found"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(kind):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", of("assign"), of("access"), of("hex"), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def held_out(doc_id="doc_id"):
    """Whether a document is kept from learning: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def toxicity_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> toxicity.ToxicityModel:
    return toxicity.learn(docs, read(spark, tables_dir, "labels").where(~held_out()))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score by a model learned from the labels that are not held out."""
    docs = read(spark, tables_dir, "documents")
    model = toxicity_model(spark, docs, tables_dir)
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity.score(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest doc_id of its near-duplicate group."""
    found = simhash.groups(read(spark, tables_dir, "documents"), shingle=3, radius=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items."""
    found = decontaminate.contamination(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), decontaminate.contaminated().alias("contaminated"),
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations as training examples and report, for each, what the examples hold."""
    read_back = chat.examples(turns).select(
        "conv_id", "last_turn", chat.trainable().alias("reply"), F.length("text").cast("long").alias("chars"), F.when(F.col("complete"), F.col("text")).alias("whole"),
    )
    talks = read_back.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("last_turn", "reply"))).alias("replies"), F.sum("chars").alias("formatted_chars"), F.get(F.collect_list("whole"), F.lit(0)).alias("whole"),
    ).select("conv_id", "formatted_chars", chat.turns_of(F.col("whole")).alias("turns"), F.array_join("replies.reply", "").alias("trained"))
    return talks.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text statistics and whether it is kept by the quality rules."""
    judged = outliers.judge(read(spark, tables_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that stand anywhere else too."""
    found = suffixes.without_repeats(read(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without runs of 13 words that an earlier document has."""
    found = passages.without_repeats(read(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def periodic_digests(docs: DataFrame) -> DataFrame:
    """Every document's periodic runs: how many, the one with most periods, and digests of all and of the rest."""
    found = docs.select("doc_id", periodic.periodic_runs("text").alias("found")).select("doc_id", "found.*")
    periods = F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("periods"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"), r["length"].alias("length")))
    best = found.withColumn("best", F.array_max(periods))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return best.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.before")).alias("start"),
        F.col("best.length").alias("length"),
        (-F.col("best.shorter")).alias("period"),
        F.floor(F.col("best.length") * 1000 / -F.col("best.shorter")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document stands in the packed training sequences, with a checksum of its ids."""
    packed = packing.pack(read(spark, tables_dir, "documents"))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their words."""
    index = search.index(read(spark, tables_dir, "documents"))
    return search.search(index, read(spark, tables_dir, "benchmark"), "item_id")
