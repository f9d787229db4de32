"""Latest price and 24-hour change per symbol, kept current as price points stream in.

The stream keeps the ticks of each symbol's last day and the last priced one before it, which is all that a
quote needs.  A micro-batch adds its ticks to those of the symbols it may touch, the first delivery of a
millisecond winning, and drops what has become too old.  So late and corrected points count, batches can be
replayed, and neither the work of a batch nor the stored state grows with the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlewick.operators.ticks import DAY_MS, clean_points, first_delivery
from candlewick.session import cut_lineage
from candlewick.sources.versioned import latest_version, read_latest, replace_parts, rows_of

#: Parts of the stored state; a batch rewrites those that hold one of its symbols.
PARTS = 64


def with_last_times(ticks: DataFrame) -> DataFrame:
    """Ticks with the times of their symbol's latest priced tick and of the last one at least a day older."""
    priced = ticks.where(F.col("price").isNotNull())
    latest = priced.groupBy("symbol").agg(F.max("point_ms").alias("_latest"))
    older = (priced.join(latest, "symbol").where(F.col("point_ms") <= F.col("_latest") - DAY_MS)
             .groupBy("symbol").agg(F.max("point_ms").alias("_older")))
    return ticks.join(latest.join(older, "symbol", "left"), "symbol", "left")


def needed_ticks(ticks: DataFrame) -> DataFrame:
    """The ticks that a quote, also after later or corrected points, is made of."""
    recent = F.col("_latest").isNull() | (F.col("point_ms") > F.col("_latest") - DAY_MS) | (F.col("point_ms") == F.col("_older"))
    return with_last_times(ticks).where(recent).select(*ticks.columns)


def quotes_from_ticks(ticks: DataFrame) -> DataFrame:
    """Latest price and the change against the last price at least 24 hours older, per symbol."""
    def price_at(time: str):
        return F.max(F.when(F.col("point_ms") == F.col(time), F.col("price")))

    quoted = with_last_times(ticks).groupBy("symbol").agg(
        F.timestamp_millis(F.max("_latest")).alias("as_of"), price_at("_latest").alias("price"), price_at("_older").alias("price_then"))
    return quoted.where(F.col("as_of").isNotNull()).withColumn("change_24h_pct", 100 * (F.try_divide("price", "price_then") - 1))


def quote_batch(spark: SparkSession, ticks_path: str):
    part = F.pmod(F.xxhash64("symbol"), F.lit(PARTS)).cast("string")

    def run(batch: DataFrame, batch_id: int) -> None:
        ticks = cut_lineage(first_delivery(clean_points(batch), ["symbol"]))
        touched = [row["_part"] for row in ticks.select(part.alias("_part")).distinct().collect()]
        if not touched:
            return
        if before := latest_version(spark, ticks_path):
            held = rows_of(spark, ticks_path, before, touched)
            ticks = cut_lineage(first_delivery(held.unionByName(ticks), ["symbol"]))
        replace_parts(spark, ticks_path, needed_ticks(ticks).withColumn("_part", part))
    return run


def start_quote_stream(spark: SparkSession, points: DataFrame, ticks_path: str, checkpoint_path: str,
                       available_now: bool = True) -> StreamingQuery:
    writer = (points.writeStream.foreachBatch(quote_batch(spark, ticks_path))
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_quotes(spark: SparkSession, ticks_path: str) -> DataFrame | None:
    """The quotes as of the last micro-batch; None before the first."""
    ticks = read_latest(spark, ticks_path)
    return None if ticks is None else quotes_from_ticks(ticks)
