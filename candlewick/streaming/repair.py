"""Candles that stay right when price points arrive too late for the stream.

An hour's candle is made once the hour is over and the allowance for late points has passed.  Points that come
later still are kept in a side output, and the candles of their hours, and only those, are made again from all
landed points.  The table's version also holds how far the stream has come, so both change together: a batch
that is replayed after a stop finds its work either undone or done.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlewick.operators.candles import MINUTE_MS, bucket_start_ms, candles_from_points
from candlewick.operators.ticks import DAY_MS
from candlewick.session import cut_lineage
from candlewick.sources.versioned import latest_version, replace_parts, rows_of, upsert

#: Late points that lie in one part of the side output, by their ids.
POINTS_A_PART = 10_000_000


def in_days(ms: Column, days: list[int]) -> Column:
    """Whether ``ms`` lies in one of the ``days`` since the epoch, as time ranges that reach the scan."""
    ranges: list[list[int]] = []
    for day in sorted(days):
        if ranges and ranges[-1][1] == day:
            ranges[-1][1] = day + 1
        else:
            ranges.append([day, day + 1])
    found = F.lit(False)
    for first, end in ranges:
        found = found | ((ms >= first * DAY_MS) & (ms < end * DAY_MS))
    return found


def repair_batch(spark: SparkSession, landed: Callable[[], DataFrame], candles_path: str, late_path: str,
                 width_minutes: int = 60, lateness_minutes: int = 10):
    """What to do with each micro-batch of points; ``landed`` gives all points landed so far."""
    width, lateness = width_minutes * MINUTE_MS, lateness_minutes * MINUTE_MS
    day = F.date_format("open_time", "yyyy-MM-dd")

    def same_bucket(frame: DataFrame, start: Column, buckets: DataFrame, how: str) -> DataFrame:
        return frame.join(buckets, frame["symbol"].eqNullSafe(buckets["_symbol"]) & (start == buckets["_late_start"]), how)

    def run(batch: DataFrame, batch_id: int) -> None:
        before = latest_version(spark, candles_path)
        if before and int(before.notes["batch"]) >= batch_id:
            return
        newest = batch.agg(F.max("point_ms")).first()[0]
        if newest is None:
            return
        seen = int(before.notes["seen_ms"]) if before else None
        newest = newest if seen is None else max(seen, newest)
        closed = (newest - lateness) // width * width  # buckets that start before this are over
        points = landed()
        if before is None:
            made = candles_from_points(points.where(F.col("point_ms") < closed), width_minutes)
            replace_parts(spark, candles_path, made.withColumn("_part", day), {"batch": str(batch_id), "seen_ms": str(newest)})
            return
        closed_before = (seen - lateness) // width * width
        late = cut_lineage(batch.where(F.col("point_ms") < seen - lateness))
        upsert(spark, late_path, late, ["point_id"], [], F.coalesce(F.floor(F.col("point_id") / POINTS_A_PART).cast("string"), F.lit("none")))
        buckets = cut_lineage(late.where(F.col("point_ms") < closed_before).select(
            F.col("symbol").alias("_symbol"), bucket_start_ms(F.col("point_ms"), width_minutes).alias("_late_start")).distinct())
        days = [row[0] for row in buckets.select(F.floor(F.col("_late_start") / DAY_MS)).distinct().collect()]
        touched = same_bucket(points.where(in_days(F.col("point_ms"), days) & (F.col("point_ms") < closed_before)),
                              bucket_start_ms(F.col("point_ms"), width_minutes), buckets, "left_semi")
        over = points.where((F.col("point_ms") >= closed_before) & (F.col("point_ms") < closed))
        made = cut_lineage(candles_from_points(over.unionByName(touched), width_minutes))
        columns = made.columns
        stored = rows_of(spark, candles_path, before, [str(row[0]) for row in buckets.select(F.to_date(F.timestamp_millis("_late_start"))).distinct().collect()])
        outdated = same_bucket(stored.select(*columns), F.unix_millis("open_time"), buckets, "left_semi")
        changed = made.exceptAll(outdated).union(outdated.exceptAll(made))
        parts = [row[0] for row in changed.select(day).distinct().collect()]
        kept = same_bucket(rows_of(spark, candles_path, before, parts).select(*columns), F.unix_millis("open_time"), buckets, "left_anti")
        rows = kept.unionByName(made).withColumn("_part", day).where(F.col("_part").isin(parts))
        replace_parts(spark, candles_path, rows, {"batch": str(batch_id), "seen_ms": str(newest)}, emptied=parts)

    return run


def start_repaired_candles(spark: SparkSession, points: DataFrame, landed: Callable[[], DataFrame], candles_path: str,
                           late_path: str, checkpoint_path: str, width_minutes: int = 60, lateness_minutes: int = 10) -> StreamingQuery:
    """Bring the candle table up to date with all points of the stream, late ones included, and stop."""
    run = repair_batch(spark, landed, candles_path, late_path, width_minutes, lateness_minutes)
    return points.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start()
