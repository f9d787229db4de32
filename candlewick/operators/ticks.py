"""Ticks: one price and volume per series and millisecond.

Two inputs give ticks.  Landed price points are de-duplicated by a grouped
aggregate (the first delivery, i.e. the smallest ``point_id``, wins).  Landed
market-chart payloads hold whole arrays in one row, so their ticks are built
row by row with higher-order array functions: no shuffle is needed to order,
de-duplicate or align the price and volume arrays of one payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions.values import nan_to_null
from candlewick.schemas import PAIRS

DAY_MS = 86_400_000
TICK_COLUMNS = ("symbol", "timestamp", "price", "volume", "point_id")


def clean_points(points: DataFrame) -> DataFrame:
    """Price points with a time, NaN turned into NULL and the epoch time as a timestamp."""
    return (points
            .where(F.col("point_ms").isNotNull())
            .select("point_id", "symbol", "point_ms",
                    nan_to_null("price").alias("price"),
                    nan_to_null("volume").alias("volume"),
                    "received_at"))


def first_delivery(points: DataFrame, keys: list[str]) -> DataFrame:
    """One row per ``keys`` + ``point_ms``: the values of the smallest ``point_id``.

    ``min_by`` keeps fixed-width buffers, so the aggregate stays a hash
    aggregate with a map-side partial phase.
    """
    return (points
            .groupBy(*keys, "point_ms")
            .agg(F.min_by("price", "point_id").alias("price"),
                 F.min_by("volume", "point_id").alias("volume"),
                 F.min("point_id").alias("point_id")))


def price_ticks(points: DataFrame) -> DataFrame:
    """De-duplicated ticks of landed price points, one per (symbol, millisecond)."""
    ticks = first_delivery(clean_points(points), ["symbol"])
    return ticks.select("symbol", F.timestamp_millis("point_ms").alias("timestamp"),
                        "price", "volume", "point_id")


def latest_tick_time(ticks: DataFrame, keys=("symbol",)) -> DataFrame:
    """Each series' latest tick time, as ``as_of``."""
    return ticks.groupBy(*keys).agg(F.max("timestamp").alias("as_of"))


def lookback(ticks: DataFrame, days: int = 2, keys=("symbol",)) -> DataFrame:
    """Ticks of the last ``days`` days before each series' own latest tick."""
    joined = ticks.join(latest_tick_time(ticks, keys), list(keys))
    return joined.where(F.col("timestamp") > F.col("as_of") - F.expr(f"INTERVAL {int(days)} DAYS")).select(*ticks.columns)


def points_until(points: DataFrame, days: int, as_of) -> DataFrame:
    """Price points with ``as_of - days < time <= as_of``, by a filter that reaches the scan."""
    limit = F.unix_millis(F.lit(as_of).cast("timestamp"))
    return points.where((F.col("point_ms") > limit - int(days) * DAY_MS) & (F.col("point_ms") <= limit))


def _pair_entries(pairs: Column) -> Column:
    """Array of ``struct(ms, pos, value)`` for the well-formed pairs of an array, sorted by time then position.

    A pair is well formed when it has exactly two elements and a readable time.
    """
    entries = F.transform(
        F.coalesce(pairs, F.array().cast(PAIRS)),
        lambda p, i: F.struct(
            F.get(p, 0).try_cast("long").alias("ms"),
            i.alias("pos"),
            nan_to_null(F.get(p, 1)).alias("value"),
            (F.size(p) == 2).alias("ok")))
    kept = F.filter(entries, lambda e: F.coalesce(e["ok"], F.lit(False)) & e["ms"].isNotNull())
    return F.array_sort(F.transform(kept, lambda e: F.struct(e["ms"].alias("ms"), e["pos"].alias("pos"),
                                                               e["value"].alias("value"))))


def _first_per_time(sorted_col: str) -> Column:
    """Keep the first entry of each time in an array already sorted by (time, position).

    Each entry is compared with its predecessor through ``zip_with`` against a
    copy shifted by one, so the work per row is linear after the sort.
    """
    arr = F.col(sorted_col)
    shifted = F.concat(F.array(F.lit(None).cast("struct<ms:bigint,pos:int,value:double>")),
                       F.slice(arr, 1, F.greatest(F.size(arr) - 1, F.lit(0))))
    marked = F.zip_with(arr, shifted, lambda x, p: F.struct(
        x["ms"].alias("ms"), x["pos"].alias("pos"), x["value"].alias("value"),
        (p.isNull() | (p["ms"] != x["ms"])).alias("keep")))
    kept = F.filter(marked, lambda e: e["keep"] & e["ms"].isNotNull())
    return F.transform(kept, lambda e: F.struct(e["ms"].alias("ms"), e["pos"].alias("pos"), e["value"].alias("value")))


def payload_tick_arrays(payloads: DataFrame) -> DataFrame:
    """Per payload row: ``_prices`` (first pair per time, sorted) and ``_volume_map`` (time to volume)."""
    staged = (payloads
              .withColumn("_p_sorted", _pair_entries(F.col("prices")))
              .withColumn("_v_sorted", _pair_entries(F.col("total_volumes"))))
    firsts = (staged
              .withColumn("_prices", _first_per_time("_p_sorted"))
              .withColumn("_volumes", _first_per_time("_v_sorted")))
    return (firsts
            .withColumn("_volume_map", F.map_from_entries(
                F.transform("_volumes", lambda e: F.struct(e["ms"], e["value"]))))
            .drop("_p_sorted", "_v_sorted", "_volumes"))


def successful_payloads(payloads: DataFrame) -> DataFrame:
    """Status-200 payloads, each ``payload_id`` once."""
    return payloads.where(F.col("http_status") == 200).dropDuplicates(["payload_id"])


def payload_ticks(payloads: DataFrame, extra=()) -> DataFrame:
    """Ticks of each successful payload: prices matched to volumes on the exact millisecond.

    The first pair in array order wins for each time; a price without a volume
    keeps a NULL volume and a volume without a price is lost.
    """
    return ticks_of(successful_payloads(payloads), ["payload_id", "symbol", "requested_days", *extra])


def ticks_of(payloads: DataFrame, columns) -> DataFrame:
    """The ticks of each row's pairs, with some of its ``columns``."""
    exploded = payload_tick_arrays(payloads).select(*columns, "_volume_map", F.explode("_prices").alias("_t"))
    return exploded.select(
        *columns,
        F.timestamp_millis(F.col("_t")["ms"]).alias("timestamp"),
        F.col("_t")["value"].alias("price"),
        F.try_element_at("_volume_map", F.col("_t")["ms"]).alias("volume"))


def response_ticks(responses: DataFrame) -> DataFrame:
    """One priced tick per (symbol, time) of parsed responses, from the one fetched last that has it."""
    ticks = ticks_of(responses, ["symbol", "fetched_at", "response_id"]).where(F.col("price").isNotNull())
    last = F.max(F.struct("fetched_at", "response_id", "price", "volume")).alias("_last")
    return (ticks.groupBy("symbol", "timestamp").agg(last)
            .select("symbol", "timestamp", "_last.price", "_last.volume", "_last.fetched_at", "_last.response_id"))
