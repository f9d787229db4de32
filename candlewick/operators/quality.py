"""Data-quality counts and quarantine lists for landed inputs.

Copies of a landed row (same id) count once.  De-duplication is a grouped
aggregate on the id, with a map-side partial phase, and per-series counts are
a second grouped aggregate; array checks on payloads run row by row with
higher-order functions and need no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.values import nan_to_null
from candlewick.schemas import PAIRS

HOUR_MS = 3_600_000


def distinct_points(points: DataFrame) -> DataFrame:
    """One row per ``point_id`` with the number of copies that landed."""
    return points.groupBy("point_id").agg(
        F.first("symbol").alias("symbol"), F.first("point_ms").alias("point_ms"),
        F.first("price").alias("price"), F.first("volume").alias("volume"),
        F.first("received_at").alias("received_at"), F.count("*").alias("copies"))


def is_late(point_ms: Column, received_at: Column) -> Column:
    """Received more than one hour after the observation time."""
    return F.unix_micros(received_at) > (point_ms + HOUR_MS) * 1000


def tick_quality(points: DataFrame) -> DataFrame:
    """Per-symbol counts of redeliveries, corrections, missing and bad values and late arrivals."""
    p = distinct_points(points)
    timed = F.col("point_ms").isNotNull()
    price_missing = F.col("price").isNull() | F.isnan("price")
    volume_missing = F.col("volume").isNull() | F.isnan("volume")

    def count_if(cond: Column) -> Column:
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    agg = p.groupBy("symbol").agg(
        F.sum("copies").cast("long").alias("rows"),
        F.count("*").alias("points"),
        count_if(timed).alias("_timed"),
        F.count_distinct("point_ms").alias("_times"),
        count_if(~timed).alias("no_time"),
        count_if(price_missing).alias("no_price"),
        count_if(~price_missing & (F.col("price") <= 0)).alias("bad_price"),
        count_if(volume_missing).alias("no_volume"),
        count_if(~volume_missing & (F.col("volume") == 0)).alias("zero_volume"),
        count_if(timed & is_late(F.col("point_ms"), F.col("received_at"))).alias("late"),
        F.min("point_ms").alias("_first"), F.max("point_ms").alias("_last"))
    return agg.select(
        "symbol", "rows", "points", (F.col("rows") - F.col("points")).alias("redeliveries"),
        (F.col("_timed") - F.col("_times")).alias("corrections"),
        "no_time", "no_price", "bad_price", "no_volume", "zero_volume", "late",
        F.timestamp_millis("_first").alias("first_time"), F.timestamp_millis("_last").alias("last_time"))


def point_quarantine(points: DataFrame) -> DataFrame:
    """Every landed point that cannot serve as a valid tick, with its first failing reason.

    Reasons in order: ``no_time``, ``superseded`` (an earlier delivery of the
    same symbol and millisecond exists), ``no_price``, ``bad_price``.  The
    earliest delivery per (symbol, millisecond) comes from a grouped aggregate
    joined back on its fine-grained key, so no series is sorted as a whole.
    """
    p = distinct_points(points).drop("copies")
    firsts = (p.where(F.col("point_ms").isNotNull()).groupBy("symbol", "point_ms")
              .agg(F.min("point_id").alias("_first_id")))
    staged = p.join(firsts, ["symbol", "point_ms"], "left")
    reason = (F.when(F.col("point_ms").isNull(), "no_time")
              .when(F.col("point_id") > F.col("_first_id"), "superseded")
              .when(F.col("price").isNull() | F.isnan("price"), "no_price")
              .when(F.col("price") <= 0, "bad_price"))
    return (staged.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("point_id", "symbol", "point_ms", "reason"))


def feed_freshness(points: DataFrame, now_ms=None) -> DataFrame:
    """Per-symbol last point, last arrival, minutes behind ``now`` and share of late points.

    ``now_ms`` defaults to the largest point time in the input: a global
    aggregate of one row, joined back as a broadcast.
    """
    p = distinct_points(points.where(F.col("point_ms").isNotNull()))
    per = p.groupBy("symbol").agg(
        F.max("point_ms").alias("_last"), F.max("received_at").alias("last_received"),
        F.avg(is_late(F.col("point_ms"), F.col("received_at")).cast("double")).alias("late_share"))
    if now_ms is None:
        now = F.broadcast(p.agg(F.max("point_ms").alias("_now")))
        per = per.crossJoin(now)
    else:
        per = per.withColumn("_now", F.lit(int(now_ms)).cast("long"))
    return per.select("symbol", F.timestamp_millis("_last").alias("last_point"), "last_received",
                      F.floor((F.col("_now") - F.col("_last")) / F.lit(60_000)).cast("long").alias("staleness_minutes"),
                      "late_share")


def _times(pairs: Column) -> Column:
    return F.transform(F.coalesce(pairs, F.array().cast(PAIRS)), lambda p: F.get(p, 0).try_cast("long"))


def payload_quality(payloads: DataFrame) -> DataFrame:
    """Per-payload validation counts of the two pair arrays, computed within each row."""
    p = payloads.dropDuplicates(["payload_id"])
    staged = p.withColumns({"_pt": _times(F.col("prices")), "_vt": _times(F.col("total_volumes"))})
    pt = F.col("_pt")
    prev = F.concat(F.array(F.lit(None).cast("bigint")), F.slice(pt, 1, F.greatest(F.size(pt) - 1, F.lit(0))))
    disorder = F.zip_with(pt, prev, lambda t, q: F.coalesce(t < q, F.lit(False)))
    present_times = F.filter(pt, lambda t: t.isNotNull())
    null_values = F.transform(F.coalesce(F.col("prices"), F.array().cast(PAIRS)),
                              lambda pr: nan_to_null(F.get(pr, 1)).isNull())
    vt_present = F.array_distinct(F.filter(F.col("_vt"), lambda t: t.isNotNull()))

    def count_true(arr: Column) -> Column:
        return F.size(F.filter(arr, lambda b: b)).cast("long")

    return staged.select(
        "payload_id", "symbol", "requested_days", "http_status",
        F.coalesce(F.size("prices"), F.lit(0)).cast("long").alias("price_pairs"),
        F.coalesce(F.size("total_volumes"), F.lit(0)).cast("long").alias("volume_pairs"),
        F.col("prices").isNotNull().alias("has_prices"),
        F.col("total_volumes").isNotNull().alias("has_volumes"),
        F.when(F.size(pt) > 1, count_true(F.slice(disorder, 2, F.size(pt)))).otherwise(F.lit(0)).cast("long")
        .alias("out_of_order"),
        (F.size(present_times) - F.size(F.array_distinct(present_times))).cast("long").alias("repeated_times"),
        count_true(null_values).alias("null_prices"),
        F.size(F.array_except(vt_present, present_times)).cast("long").alias("orphan_volumes"),
        F.timestamp_millis(F.array_min(present_times)).alias("first_time"),
        F.timestamp_millis(F.array_max(present_times)).alias("last_time"))
