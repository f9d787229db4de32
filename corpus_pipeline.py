"""From landed documents to token ids: toxic, repeated and contaminated documents go, secrets are masked.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents it lets through with all their columns;
the last one returns their token ids.  ``run`` writes what each stage returns and reads it again for the
next, so a stage works on all its predecessor kept and a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from candlewick.llm import bpe, decontaminate, jobs, secrets, simhash, toxicity
from candlewick.llm.texts import read, whole
from candlewick.session import output_folder


def text_hash() -> Column:
    """With the doc_id, this identifies a document, also where others with another text share its id."""
    return F.xxhash64(whole("text"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score under one half, by a model learned from the labels."""
    model = jobs.toxicity_model(spark, docs, sf_dir)
    return docs.where(toxicity.score(model, "text") < 0.5)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group, once if its row is repeated.

    Where several texts of a group share that id, one of them is kept.  Documents without an id stay,
    unless their group has one with an id.
    """
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), F.coalesce("doc_id", F.lit(0)).alias("doc_id"), text_hash().alias("text_hash"))
    groups = simhash.groups(docs.select(place.alias("doc_id"), "text"), shingle=3, radius=2)
    first = groups.where((F.col("doc_id") == F.col("component_id")) | F.col("component_id.no_id"))
    kept = first.groupBy("doc_id").agg(F.count("*").alias("rows"))
    # The documents' own columns stay in a struct, so that none can clash with those used here.
    rows = docs.select(F.struct("*").alias("doc"), place.alias("place"))
    repeated = kept.where("rows > 1 and not doc_id.no_id")
    once = rows.join(repeated.withColumnRenamed("doc_id", "place"), "place", "left_semi").dropDuplicates(["place"])
    others = rows.join(kept.where("rows = 1 or doc_id.no_id").withColumnRenamed("doc_id", "place"), "place", "left_semi")
    return (others if repeated.isEmpty() else others.union(once)).select("doc.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth stands in the benchmark."""
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), F.coalesce("doc_id", F.lit(0)).alias("doc_id"), text_hash().alias("text_hash"))
    found = decontaminate.contamination(docs.select(place.alias("doc_id"), "text"), read(spark, sf_dir, "benchmark"))
    bad = found.where(decontaminate.contaminated()).select(F.col("doc_id").alias("place")).distinct()
    return docs.select(F.struct("*").alias("doc"), place.alias("place")).join(bad, "place", "left_anti").select("doc.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with ``[SECRET]`` where a secret stood and ``n_chars``, if there, counted anew."""
    masked = docs.withColumn("text", secrets.masked("text"))
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), F.col("n_chars")))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, and whether they decode to its text."""
    encoded = docs.select("doc_id", "text", bpe.encode("text").alias("ids"))
    return encoded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), (bpe.decode("ids") == whole("text")).alias("decodes"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    folder = output_folder(spark, "corpus_pipeline")
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
