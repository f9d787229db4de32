"""Whether trading on the validated predictions would have paid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import features as FT
from candlewick.operators import validation as V
from candlewick.operators.candles import series_window
from candlewick.plans.series import hourly_candles
from candlewick.session import cut_lineage


def next_returns(candles: DataFrame) -> DataFrame:
    """``r``, the next candle's close over the own one minus 1, where both are above 0."""
    following = F.lead("close").over(series_window())
    returns = candles.select("symbol", "open_time", F.when((F.col("close") > 0) & (following > 0), following / F.col("close") - 1).alias("r"))
    return returns.where(F.col("r").isNotNull())


def traded(positions: DataFrame, fee: float) -> DataFrame:
    """Trades and compounded returns of ``positions`` (symbol, open_time, position 0 or 1, r) per symbol.

    Nothing is held before a symbol's first row and after its last.  Each trade costs ``fee`` of the value.
    """
    changed = F.abs(F.col("position") - F.lag("position", 1, 0).over(series_window()))
    steps = positions.withColumn("_changed", changed)
    found = steps.groupBy("symbol").agg(
        F.count("*").alias("test_rows"),
        (F.sum("_changed") + F.max_by("position", "open_time")).cast("long").alias("trades"),
        (F.product(1 + F.col("position") * F.col("r")) - 1).alias("gross_return"),
        (F.product(1 + F.col("r")) - 1).alias("hold_return"))
    net = (1 + F.col("gross_return")) * F.pow(F.lit(1.0 - fee), F.col("trades")) - 1
    return found.select("symbol", "test_rows", "trades", "gross_return", net.alias("net_return"), "hold_return")


def fee_backtest_job(spark: SparkSession, tables_dir: str, fee: float = 0.001) -> DataFrame:
    """Holding each symbol whenever its walk-forward model predicts a rise, after fees and against holding it throughout."""
    candles = cut_lineage(hourly_candles(spark, tables_dir))
    scored = V.walk_forward(FT.feature_table(candles))["scored"].select("symbol", "open_time", F.col("predicted").alias("position"))
    return traded(scored.join(next_returns(candles), ["symbol", "open_time"]), fee)
