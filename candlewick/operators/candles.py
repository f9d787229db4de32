"""Candles: OHLCV buckets of ticks and the per-series views over them.

A bucket ``[start, start + width)`` is labelled by its start.  Widths are
whole minutes; buckets count from an origin that is the epoch by default or,
given as a column of epoch milliseconds, each series' own origin.  Buckets
without a non-null price produce no candle and gaps are never filled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators.ticks import DAY_MS, clean_points
from candlewick.schemas import CANDLE_COLUMNS

MINUTE_MS = 60_000


def _as_col(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.col(value)
    return F.lit(value)


def bucket_start_ms(ms: Column, width_minutes, origin_ms=None) -> Column:
    """Start, in epoch ms, of the bucket of ``width_minutes`` that holds ``ms``."""
    width = _as_col(width_minutes).cast("long") * MINUTE_MS
    origin = F.lit(0).cast("long") if origin_ms is None else _as_col(origin_ms).cast("long")
    return ms - F.pmod(ms - origin, width)


def ohlcv_aggregates(ms: str = "_ms") -> list[Column]:
    """Open, high, low, close and volume of a group of ticks with unique times.

    Open and close skip NULL prices: ``min_by``/``max_by`` ignore a NULL
    ordering, so ordering by the time only where the price is present picks
    the earliest and latest priced ticks.
    """
    priced_ms = F.when(F.col("price").isNotNull(), F.col(ms))
    return [
        F.min_by("price", priced_ms).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", priced_ms).alias("close"),
        F.coalesce(F.sum("volume"), F.lit(0.0)).alias("volume"),
    ]


def complete_candles(buckets: DataFrame, keys, width_minutes, start_col: str = "_start") -> DataFrame:
    """Derive close time, trade count and taker columns, and fix the column order."""
    width_ms = _as_col(width_minutes).cast("long") * MINUTE_MS
    return (buckets
            .where(F.col("open").isNotNull())
            .select(*keys,
                    F.timestamp_millis(F.col(start_col)).alias("open_time"),
                    "open", "high", "low", "close", "volume",
                    F.timestamp_millis(F.col(start_col) + width_ms - 1).alias("close_time"),
                    F.lit(0).cast("long").alias("num_trades"),
                    (F.col("volume") * 0.5).alias("taker_buy_base"),
                    (F.col("volume") * 0.5 * F.col("close")).alias("taker_buy_quote")))


def resample(ticks: DataFrame, width_minutes=60, keys=("symbol",), origin_ms=None,
             extra=()) -> DataFrame:
    """OHLCV candles of ticks (``timestamp, price, volume``) per series and bucket.

    ``width_minutes`` and ``origin_ms`` may be literals or column names, so each
    series can have its own width and origin; a width column must be listed in
    ``extra``, the columns that are constant per series and carried through.
    """
    carried = list(keys) + list(extra)
    width = _as_col(width_minutes)
    staged = (ticks.withColumn("_ms", F.unix_millis("timestamp"))
              .withColumn("_start", bucket_start_ms(F.col("_ms"), width, origin_ms)))
    buckets = staged.groupBy(*carried, "_start").agg(*ohlcv_aggregates())
    return complete_candles(buckets, carried, width)


def point_buckets(points: DataFrame, width_minutes: int) -> DataFrame:
    """OHLCV buckets straight from landed price points, with one shuffle.

    Points are hash-partitioned on (symbol, bucket).  Every copy and
    correction of a (symbol, millisecond) falls in the same bucket, so the
    first-delivery de-duplication and the bucket aggregate both run inside
    that partitioning: a busy symbol spreads over many buckets and tasks, and
    no second exchange is planned.
    """
    width_ms = int(width_minutes) * MINUTE_MS
    staged = (clean_points(points)
              .withColumn("_start", F.col("point_ms") - F.pmod(F.col("point_ms"), F.lit(width_ms)))
              .repartition("symbol", "_start"))
    ticks = (staged.groupBy("symbol", "_start", "point_ms")
             .agg(F.min_by("price", "point_id").alias("price"),
                  F.min_by("volume", "point_id").alias("volume")))
    return ticks.groupBy("symbol", "_start").agg(*ohlcv_aggregates("point_ms"))


def candles_from_points(points: DataFrame, width_minutes: int = 60) -> DataFrame:
    """Candles of one width from landed price points."""
    return complete_candles(point_buckets(points, width_minutes), ["symbol"], width_minutes)


def candles_of_widths(points: DataFrame, widths) -> DataFrame:
    """Candles of several widths, told apart by ``candle_minutes``, from one pass over landed price points.

    Points are de-duplicated and bucketed once, by the greatest width that divides all others; the
    candles are made from these buckets.
    """
    buckets = point_buckets(points, math.gcd(*widths)).withColumn("candle_minutes", F.explode(F.array(*map(F.lit, widths))))
    wide = buckets.withColumns({"_at": F.col("_start"), "_start": bucket_start_ms(F.col("_start"), "candle_minutes")})
    priced = F.when(F.col("open").isNotNull(), F.col("_at"))
    merged = wide.groupBy("symbol", "candle_minutes", "_start").agg(
        F.min_by("open", priced).alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", priced).alias("close"), F.sum("volume").alias("volume"))
    return complete_candles(merged, ["symbol", "candle_minutes"], "candle_minutes")


def series_window(keys=("symbol",), order: str = "open_time") -> Window:
    return Window.partitionBy(*keys).orderBy(order)


def with_position(candles: DataFrame, keys=("symbol",), name: str = "position") -> DataFrame:
    """0-based position of each candle in its series' time order."""
    return candles.withColumn(name, (F.row_number().over(series_window(keys)) - 1).cast("long"))


def coverage(candles: DataFrame, keys=("symbol",)) -> DataFrame:
    """Candle count and first and last open time per series."""
    return candles.groupBy(*keys).agg(F.count("*").alias("candles"),
                                      F.min("open_time").alias("first_open_time"),
                                      F.max("open_time").alias("last_open_time"))


def gaps(candles: DataFrame, width_minutes: int = 60, keys=("symbol",)) -> DataFrame:
    """Missing buckets between consecutive candles of a series."""
    w = series_window(keys)
    width_ms = int(width_minutes) * MINUTE_MS
    nxt = candles.select(*keys, F.col("open_time").alias("gap_after"),
                         F.lead("open_time").over(w).alias("gap_before"))
    diff = F.unix_millis("gap_before") - F.unix_millis("gap_after")
    return (nxt.where(diff > width_ms)
            .select(*keys, "gap_after", "gap_before",
                    (F.floor(diff / F.lit(width_ms)) - 1).cast("long").alias("missing_buckets")))


def rollup(candles: DataFrame, width_minutes: int = 1440, keys=("symbol",)) -> DataFrame:
    """Roll candles up into wider buckets (by default UTC days).

    Open and close come from the earliest and latest candle of the bucket;
    high and low are extremes; volume, trades and taker columns are sums.
    """
    width_ms = int(width_minutes) * MINUTE_MS
    ms = F.unix_millis("open_time")
    staged = candles.withColumn("_ot", ms).withColumn("_start", F.col("_ot") - F.pmod(F.col("_ot"), F.lit(width_ms)))
    agg = staged.groupBy(*keys, "_start").agg(
        F.min_by("open", "_ot").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "_ot").alias("close"),
        F.sum("volume").alias("volume"),
        F.sum("num_trades").alias("num_trades"),
        F.sum("taker_buy_base").alias("taker_buy_base"),
        F.sum("taker_buy_quote").alias("taker_buy_quote"))
    return agg.select(*keys,
                      F.timestamp_millis("_start").alias("open_time"),
                      "open", "high", "low", "close", "volume",
                      F.timestamp_millis(F.col("_start") + width_ms - 1).alias("close_time"),
                      F.col("num_trades").cast("long").alias("num_trades"),
                      "taker_buy_base", "taker_buy_quote")


def latest_n(candles: DataFrame, n: int = 6000, keys=("symbol",)) -> DataFrame:
    """Keep each series' ``n`` latest candles (all of them if it has fewer)."""
    w = Window.partitionBy(*keys).orderBy(F.col("open_time").desc())
    return (candles.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") <= n).drop("_rn"))


def detected_interval(candles: DataFrame, default_minutes=15, keys=("symbol",), extra=()) -> DataFrame:
    """Candle count and whole minutes between the two earliest candles per series.

    With one candle the interval is ``default_minutes`` (a literal, or a column
    listed in ``extra``).  A gap between the first two candles inflates the
    interval, as intended.
    """
    w = series_window(keys)
    staged = candles.select(
        *keys, *extra, "open_time",
        F.row_number().over(w).alias("_rn"),
        F.lead("open_time").over(w).alias("_next"),
        F.count("*").over(Window.partitionBy(*keys)).alias("candles"))
    gap = F.floor((F.unix_millis("_next") - F.unix_millis("open_time")) / F.lit(MINUTE_MS))
    return (staged.where(F.col("_rn") == 1)
            .select(*keys, *extra, F.col("candles").cast("long").alias("candles"),
                    F.coalesce(gap, _as_col(default_minutes)).cast("int").alias("interval_minutes")))


def candle_columns(keys=("symbol",)) -> list[str]:
    return list(keys) + list(CANDLE_COLUMNS)
