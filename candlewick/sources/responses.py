"""Landed market-chart responses: JSON texts with lists of ``[epoch_ms, value]`` pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions.json import one_object
from candlewick.schemas import CHART_BODY


def read_response_files(spark: SparkSession, folder: str) -> DataFrame:
    """Successful responses from files named ``symbol=<symbol>/fetched_ms=<epoch ms>/<response_id>.json``.

    Each file is read whole, truncated ones included.
    """
    files = (spark.read.option("wholetext", True).option("basePath", folder).option("recursiveFileLookup", False)
             .schema("value string, symbol string, fetched_ms long").text(folder))
    number = F.regexp_extract("_metadata.file_name", r"^(\d+)\.json$", 1).try_cast("long")
    return files.select(number.alias("response_id"), "symbol", F.timestamp_millis("fetched_ms").alias("fetched_at"),
                        F.lit(200).alias("http_status"), F.col("value").alias("body"))


def parse_responses(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(readable, unreadable)`` among the status-200 responses, each ``response_id`` once.

    Readable ones have ``prices`` and ``total_volumes`` in place of ``body``; unreadable ones stay as they
    landed.  A body must be one complete JSON object.
    """
    once = responses.where(F.col("http_status") == 200).dropDuplicates(["response_id"])
    valid, record = one_object(F.col("body"), CHART_BODY)
    parsed = once.withColumn("_valid", valid)
    readable = parsed.where("_valid").withColumn("_record", record).select("*", "_record.*").drop("_record", "_valid", "body")
    return readable, parsed.where("not _valid").drop("_valid")
