"""The feature table: 28 features and the next-candle label per candle.

Every feature uses only the current and earlier candles of its series, so
appending candles never changes an earlier row, and series never affect each
other.  All windows share one partitioning (the series key), so the whole
table plans as a single exchange followed by sorts.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions import indicators as ind
from candlewick.schemas import CANDLE_COLUMNS, FEATURES


def add_indicators(candles: DataFrame, keys=("symbol",), order: str = "open_time") -> DataFrame:
    """Candles plus every feature and the label, before incomplete rows are dropped.

    Intermediate columns kept for the named queries: ``_pos``, ``ema_12``,
    ``ema_26``, ``macd_line``, ``macd_signal``.  If ``candles`` have columns
    ``was_ema_12``, ``was_ema_26`` and ``was_macd_signal``, the averages continue
    from these values of each series' first row, as if all earlier candles were there.
    """
    keys = list(keys)
    df = candles.withColumn("_pos", F.row_number().over(Window.partitionBy(*keys).orderBy(order)) - 1)
    block = max(ind.ema_block_size(s) for s in (12, 26, 9))

    def averages(df: DataFrame, source: str, spans: dict[str, int]) -> DataFrame:
        if "was_ema_12" not in candles.columns:
            return ind.with_ema(df, {name: (source, span) for name, span in spans.items()}, keys, order, block=block)
        first = {f"_{name}": F.when(F.col("_pos") == 0, F.coalesce(f"was_{name}", source)).otherwise(F.col(source)) for name in spans}
        return ind.with_ema(df.withColumns(first), {name: (f"_{name}", span) for name, span in spans.items()}, keys, order, block=block)

    df = averages(df, "close", {"ema_12": 12, "ema_26": 26})
    df = df.withColumn("macd_line", F.col("ema_12") - F.col("ema_26"))
    df = averages(df, "macd_line", {"macd_signal": 9})
    # Series order expressed through the EMA block number, so that every
    # window below reuses the block windows' sort.
    blk = f"_pos_blk{block}"
    w = Window.partitionBy(*keys).orderBy(blk, order)
    close, high, low, opn, vol = (F.col(c) for c in ("close", "high", "low", "open", "volume"))
    df = df.withColumn("ret_1", ind.pct_change(close, 1, w))
    pct_b, bb_width = ind.bollinger(close, w)
    hour = F.hour(order) + F.minute(order) / 60.0
    nxt = F.lead(close, 1).over(w)
    cols = {
        "ret_3": ind.pct_change(close, 3, w),
        "ret_6": ind.pct_change(close, 6, w),
        "ret_12": ind.pct_change(close, 12, w),
        **{f"dist_sma_{n}": ind.relative_distance(close, ind.rolling(F.avg, close, n, w)) for n in (5, 10, 20, 50)},
        "dist_ema_12": ind.relative_distance(close, "ema_12"),
        "dist_ema_26": ind.relative_distance(close, "ema_26"),
        "rsi_14": ind.rsi(close, w, 14),
        "macd_hist": F.col("macd_line") - F.col("macd_signal"),
        "macd_norm": F.try_divide(F.col("macd_line"), close),
        "bb_pct_b": pct_b,
        "bb_width": bb_width,
        "volatility_10": ind.rolling(F.stddev_samp, "ret_1", 10, w),
        "volatility_30": ind.rolling(F.stddev_samp, "ret_1", 30, w),
        "atr_14": F.try_divide(ind.rolling(F.avg, ind.true_range(high, low, close, w), 14, w), close),
        "volume_chg": ind.pct_change(vol, 1, w),
        "volume_z_20": ind.zscore(vol, 20, w),
        "taker_buy_ratio": F.try_divide(F.col("taker_buy_base"), vol),
        "body_pct": F.try_divide(close - opn, opn),
        "upper_wick": F.try_divide(high - F.greatest(opn, close), close),
        "lower_wick": F.try_divide(F.least(opn, close) - low, close),
        "high_low_range": F.try_divide(high - low, close),
        "hour_sin": F.sin(F.lit(2 * math.pi) * hour / 24),
        "hour_cos": F.cos(F.lit(2 * math.pi) * hour / 24),
        "day_of_week": F.weekday(order).cast("int"),
        "target_up": F.when(nxt > close, 1).otherwise(0).cast("int"),
        "label_known": F.lead(order, 1).over(w).isNotNull(),
    }
    return df.withColumns(cols).drop(blk, f"_pos_j{block}")


def feature_columns(keys=("symbol",), extra=()) -> list[str]:
    return list(keys) + list(CANDLE_COLUMNS) + list(FEATURES) + ["target_up", "label_known"] + list(extra)


def complete_rows(df: DataFrame) -> DataFrame:
    """Drop rows with any missing feature."""
    cond = F.lit(True)
    for f in FEATURES:
        cond = cond & F.col(f).isNotNull()
    return df.where(cond)


def feature_table(candles: DataFrame, keys=("symbol",), extra=()) -> DataFrame:
    """Candles, the 28 features and the label, incomplete rows dropped.

    Windows and labels are computed over all of a series' candles first; the
    drop always removes the first 49 rows and rows near zero or constant
    volumes.
    """
    return complete_rows(add_indicators(candles, keys)).select(*feature_columns(keys, extra))


def with_feature_position(features: DataFrame, keys=("symbol",), name: str = "position") -> DataFrame:
    """0-based rank by open time among the kept feature rows of a series."""
    w = Window.partitionBy(*keys).orderBy("open_time")
    return features.withColumn(name, (F.row_number().over(w) - 1).cast("long"))


def feature_vector(prefix: str = "") -> F.Column:
    """The 28 features as one array of doubles, in the fixed order."""
    return F.array(*[F.col(prefix + f).cast("double") for f in FEATURES])


def design_matrix(features: DataFrame, keys=("symbol",)) -> DataFrame:
    """One fixed-order feature vector per row with label and position."""
    pos = with_feature_position(features, keys)
    return pos.select(*keys, "open_time", "position", feature_vector().alias("features"),
                      F.col("target_up").alias("label"), "label_known")


def latest_rows(features: DataFrame, keys=("symbol",)) -> DataFrame:
    """Each series' feature row with the greatest open time.

    A rank filter of 1 lets Spark keep only the top row per partition before
    any exchange.
    """
    w = Window.partitionBy(*keys).orderBy(F.col("open_time").desc())
    return features.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def label_balance(features: DataFrame, keys=("symbol",)) -> DataFrame:
    """Usable rows, share labelled up and rows with a known label."""
    return features.groupBy(*keys).agg(
        F.count("*").alias("rows"),
        F.avg("target_up").alias("up_share"),
        F.sum(F.col("label_known").cast("long")).alias("known_rows"))
