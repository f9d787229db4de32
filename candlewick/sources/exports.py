"""Supplied candle exports: headed CSV files or tables with text times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions.values import parse_candle_time
from candlewick.schemas import CANDLE_COLUMNS, EXCHANGE_CANDLES

EXPORT_COLUMNS = ("symbol", *CANDLE_COLUMNS, "interval", "exported_at")


def read_candle_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headed candle CSV exports with declared column types (times stay text until parsed)."""
    return spark.read.schema(EXCHANGE_CANDLES).option("header", True).csv(path)


def parse_candle_export(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse text open and close times into UTC timestamps at millisecond precision.

    Returns ``(candles, unreadable)``: rows whose open time cannot be read go
    to ``unreadable`` unchanged; an unreadable close time becomes NULL.
    """
    staged = raw.withColumn("_open", parse_candle_time("open_time"))
    good = staged.where(F.col("_open").isNotNull())
    bad = staged.where(F.col("_open").isNull()).drop("_open")
    candles = good.select("symbol", F.col("_open").alias("open_time"), "open", "high", "low", "close", "volume",
                          parse_candle_time("close_time").alias("close_time"), "num_trades",
                          "taker_buy_base", "taker_buy_quote", "interval", "exported_at")
    return candles, bad


def write_candle_csv(df: DataFrame, path: str, keys=("symbol",)) -> None:
    """Headed candle CSV, rows ordered by time within each output file."""
    (df.sortWithinPartitions(*keys, "open_time").write.mode("overwrite")
     .option("header", True).option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSXXX").csv(path))
