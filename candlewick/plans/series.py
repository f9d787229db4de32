"""Ticks, candles and per-series candle views from landed price points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.functions.values import requested_minutes
from candlewick.operators import candles as C
from candlewick.operators import ticks as T
from candlewick.sources import tables


def price_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One tick per (symbol, millisecond) of landed price points; the first delivery wins."""
    return T.price_ticks(tables.price_points(spark, tables_dir))


def ohlcv_candles(spark: SparkSession, tables_dir: str, width_minutes: int = 60) -> DataFrame:
    """OHLCV candles of de-duplicated price points, ``width_minutes`` dividing a day."""
    if 1440 % int(width_minutes):
        raise ValueError("width_minutes must divide 1440")
    return C.candles_from_points(tables.price_points(spark, tables_dir), width_minutes)


def hourly_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ohlcv_candles(spark, tables_dir, 60)


def history_cap(spark: SparkSession, tables_dir: str, n: int = 6000, width_minutes: int = 15) -> DataFrame:
    """Each symbol's latest ``n`` candles of ``width_minutes``."""
    return C.latest_n(ohlcv_candles(spark, tables_dir, width_minutes), n)


def detected_interval(spark: SparkSession, tables_dir: str, n: int = 6000, width_minutes: int = 15) -> DataFrame:
    """Minutes between each symbol's two earliest kept candles after the history cap."""
    capped = history_cap(spark, tables_dir, n, width_minutes)
    out = C.detected_interval(capped, width_minutes)
    return out.select("symbol", "candles", F.lit(int(width_minutes)).alias("candle_minutes"), "interval_minutes")


def coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly candle count and first and last open time per symbol."""
    return C.coverage(hourly_candles(spark, tables_dir))


def candle_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing hourly buckets between consecutive candles of each symbol."""
    return C.gaps(hourly_candles(spark, tables_dir), 60)


def daily_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly candles rolled up into UTC-day candles."""
    return C.rollup(hourly_candles(spark, tables_dir), 1440)


def candle_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """0-based time-order position of each hourly candle in its symbol."""
    return C.with_position(hourly_candles(spark, tables_dir)).select("symbol", "open_time", "position")


def lookback_window(spark: SparkSession, tables_dir: str, days: int = 2, as_of=None) -> DataFrame:
    """Each symbol's ticks in the last ``days`` days up to ``as_of`` (default: its latest tick)."""
    points = tables.price_points(spark, tables_dir)
    if as_of is None:
        return T.lookback(T.price_ticks(points), days)
    return T.price_ticks(T.points_until(points, days, as_of))


def requested_width(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candle width in minutes from each instrument's requested interval text."""
    inst = tables.instruments(spark, tables_dir)
    return inst.select("symbol", "requested_interval",
                       requested_minutes("requested_interval").alias("candle_minutes"))


def quote_24h(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest price per symbol and its percent change against the last price at least 24 hours older.

    Two grouped aggregates with map-side partial phases replace a time-range
    window, so a busy symbol never has to be sorted in one task.  Both need the
    same columns of the same ticks, so Spark scans and shuffles the points once.
    """
    ticks = price_ticks(spark, tables_dir).where(F.col("price").isNotNull()).select("symbol", "timestamp", "price")
    latest = ticks.groupBy(F.col("symbol").alias("quoted")).agg(F.max(F.struct("timestamp", "price")).alias("last"))
    day_old = F.col("timestamp") <= F.col("last.timestamp") - F.expr("INTERVAL 24 HOURS")
    # Null-safe, since a plain join would filter one side by symbol and scan the points again for it.
    quote = (ticks.join(latest, F.col("symbol").eqNullSafe(F.col("quoted")))
             .groupBy("symbol", F.col("last.timestamp").alias("as_of"), F.col("last.price").alias("_price"))
             .agg(F.max_by("price", F.when(day_old, F.col("timestamp"))).alias("price_then"))
             .withColumnRenamed("_price", "price"))
    return quote.select("symbol", "as_of", "price", "price_then",
                        (100 * (F.try_divide(F.col("price"), F.col("price_then")) - 1)).alias("change_24h_pct"))


def top_movers(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` symbols with the largest 24-hour gain, ranked from 1."""
    q = quote_24h(spark, tables_dir).where(F.col("change_24h_pct").isNotNull())
    w = Window.orderBy(F.col("change_24h_pct").desc(), F.col("symbol").asc())
    top = q.orderBy(F.col("change_24h_pct").desc(), F.col("symbol").asc()).limit(int(k))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "symbol", "price", "change_24h_pct")
