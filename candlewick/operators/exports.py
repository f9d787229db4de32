"""Checks and merges of supplied candle exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.formatting import interval_minutes_text
from candlewick.sources.versioned import latest_per_key

EXPORT_KEY = ("symbol", "interval", "open_time")


def latest_exports(candles: DataFrame) -> DataFrame:
    """One row per (symbol, interval, open time): the latest export."""
    return latest_per_key(candles, EXPORT_KEY, ["exported_at"])


def priced(candles: DataFrame) -> DataFrame:
    """Candles with all four prices."""
    return candles.where("open is not null and high is not null and low is not null and close is not null")


def validation_reasons(candles: DataFrame) -> DataFrame:
    """Candles failing internal-consistency checks, with the sorted list of failed check names."""
    o, h, l, c = (F.col(x) for x in ("open", "high", "low", "close"))
    width_ms = interval_minutes_text(F.col("interval")).cast("long") * 60_000
    expected_close = F.timestamp_millis(F.unix_millis("open_time") + width_ms - 1)

    def fails(cond):
        return F.coalesce(cond, F.lit(False))

    checks = {
        "null_price": o.isNull() | h.isNull() | l.isNull() | c.isNull(),
        "high_low": fails(h < l),
        "high_body": fails(h < o) | fails(h < c),
        "low_body": fails(l > o) | fails(l > c),
        "close_time": F.col("close_time").isNull() | fails(F.col("close_time") != expected_close),
        "negative": F.lit(False),
    }
    for name in ("open", "high", "low", "close", "volume", "taker_buy_base", "taker_buy_quote"):
        checks["negative"] = checks["negative"] | fails(F.col(name) < 0)
    reasons = F.array_sort(F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()])))
    staged = candles.select(*EXPORT_KEY, reasons.alias("reasons"))
    return staged.where(F.size("reasons") > 0)


def compared(exchange: DataFrame, built: DataFrame) -> DataFrame:
    """Mean relative differences of built from exchange candles, and the share of equal next-candle labels.

    Candles are matched by symbol, width and open time if the exchange's has a close other than 0.
    """
    key = ["symbol", "candle_minutes", "open_time"]
    ours = built.select(*key, *[F.col(name).alias(f"built_{name}") for name in ("close", "high", "low")])
    joined = exchange.join(ours, key, "left")
    matched = F.col("built_close").isNotNull() & F.coalesce(F.col("close") != 0, F.lit(False))
    series = Window.partitionBy("symbol", "interval", "_matched").orderBy("open_time")
    following = F.unix_millis(F.lead("open_time").over(series)) == F.unix_millis("open_time") + F.col("candle_minutes").cast("long") * 60_000
    same = (F.lead("close").over(series) > F.col("close")) == (F.lead("built_close").over(series) > F.col("built_close"))
    rows = joined.withColumn("_matched", matched).withColumn("_same", F.when(F.col("_matched") & following, same))

    def difference(name: str) -> F.Column:
        return F.avg(F.when(F.col("_matched"), F.abs(F.try_divide(f"built_{name}", name) - 1))).alias(f"{name}_diff")

    return rows.groupBy("symbol", "interval").agg(
        F.count("*").alias("exchange_candles"), F.count_if("_matched").alias("matched"), difference("close"), difference("high"),
        difference("low"), F.count("_same").alias("labelled"), F.avg(F.col("_same").cast("int")).alias("same_label"))
