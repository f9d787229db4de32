"""Indicator and feature queries over the hourly candles of landed price points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.operators import features as FT
from candlewick.operators.candles import candles_from_points, latest_n
from candlewick.plans.series import hourly_candles
from candlewick.schemas import CANDLE_COLUMNS, FEATURES
from candlewick.session import cut_lineage, materialize
from candlewick.sources import tables
from candlewick.sources.versioned import latest_version, replace_parts, rows_of

KEY = ["symbol", "open_time"]


def indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly candles with every indicator column, before incomplete rows are dropped."""
    return FT.add_indicators(hourly_candles(spark, tables_dir))


def returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Simple returns of close over 1, 3, 6 and 12 candles."""
    return indicators(spark, tables_dir).select(*KEY, "ret_1", "ret_3", "ret_6", "ret_12")


def sma_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relative distance of close from its 5-, 10-, 20- and 50-candle simple averages."""
    return indicators(spark, tables_dir).select(*KEY, *[f"dist_sma_{n}" for n in (5, 10, 20, 50)])


def ema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recursive exponential averages of close, spans 12 and 26, seeded at the first close."""
    return indicators(spark, tables_dir).select(*KEY, "ema_12", "ema_26")


def ema_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relative distance of close from its 12- and 26-span exponential averages."""
    return indicators(spark, tables_dir).select(*KEY, "dist_ema_12", "dist_ema_26")


def rsi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """14-candle relative strength index with simple means, 50 by default."""
    return indicators(spark, tables_dir).select(*KEY, "rsi_14")


def macd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MACD line, 9-span signal, histogram and the line relative to close."""
    return indicators(spark, tables_dir).select(*KEY, "macd_line", "macd_signal", "macd_hist", "macd_norm")


def bollinger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bollinger %B and band width over 20 candles and two sample deviations."""
    return indicators(spark, tables_dir).select(*KEY, "bb_pct_b", "bb_width")


def volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rolling sample deviation of one-candle returns over 10 and 30 candles."""
    return indicators(spark, tables_dir).select(*KEY, "volatility_10", "volatility_30")


def atr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """14-candle simple average true range divided by close."""
    return indicators(spark, tables_dir).select(*KEY, "atr_14")


def volume_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume change, 20-candle volume z-score and taker buy ratio."""
    return indicators(spark, tables_dir).select(*KEY, "volume_chg", "volume_z_20", "taker_buy_ratio")


def candle_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candle body, wicks and range relative to price."""
    return indicators(spark, tables_dir).select(*KEY, "body_pct", "upper_wick", "lower_wick", "high_low_range")


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC time of day on the unit circle and weekday (Monday 0)."""
    return indicators(spark, tables_dir).select(*KEY, "hour_sin", "hour_cos", "day_of_week")


def next_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1 when the next close is strictly higher; the last candle gets 0 and ``label_known`` false."""
    return indicators(spark, tables_dir).select(*KEY, "target_up", "label_known")


def feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly candles with the 28 features and the label, incomplete rows dropped; persisted for reuse."""
    return materialize(FT.feature_table(hourly_candles(spark, tables_dir)))


def label_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable feature rows, share labelled up and rows with a known label per symbol."""
    return FT.label_balance(FT.feature_table(hourly_candles(spark, tables_dir)))


def latest_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's latest complete feature row: the row a forecast scores."""
    latest = FT.latest_rows(FT.feature_table(hourly_candles(spark, tables_dir)))
    return latest.select("symbol", "open_time", "close", *FEATURES)


def design_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixed-order feature vectors with label, known flag and position after the drop."""
    return FT.design_matrix(FT.feature_table(hourly_candles(spark, tables_dir)))


RETURN_QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def return_quantiles(spark: SparkSession, tables_dir: str, quantiles=RETURN_QUANTILES,
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of each symbol's hourly one-candle returns.

    ``percentile_approx`` merges mergeable sketches across partitions, so the
    aggregate is partial and never gathers a symbol's values in one place;
    rank error is at most ``1 / accuracy``.
    """
    rets = returns(spark, tables_dir).where(F.col("ret_1").isNotNull())
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    agg = rets.groupBy("symbol").agg(F.count("*").alias("n"),
                                     F.percentile_approx("ret_1", qs, accuracy).alias("_v"))
    zipped = agg.select("symbol", "n", F.explode(F.arrays_zip(qs.alias("q"), F.col("_v").alias("value"))).alias("_z"))
    return zipped.select("symbol", F.col("_z")["q"].alias("q"), "n", F.col("_z")["value"].alias("value"))


#: Candles of each series that an extension starts from; no window looks back further.
CARRIED_CANDLES = 50
AVERAGES = ("ema_12", "ema_26", "macd_signal")


def stored_features(spark: SparkSession, root: str, keys=("symbol",)) -> DataFrame:
    """The feature table kept at ``root`` by ``extend_feature_table``."""
    version = latest_version(spark, root)
    return rows_of(spark, root, version, [part for part in version.parts if part != "state"]).select(*FT.feature_columns(keys))


def extend_feature_table(spark: SparkSession, candles: DataFrame, root: str, keys=("symbol",), until=None) -> DataFrame:
    """Extend the feature table at ``root`` with the candles that came since; returns the new and changed rows.

    Beside the features the table keeps each series' last candles with their exponential averages.  An
    extension starts from these and reads no older candle or row.  It adds the new rows and replaces, per
    series, the row of the candle that was the latest, whose label becomes known.  Values equal those
    computed over all candles, up to rounding.  ``until`` says up to when ``candles`` are complete (by
    default, their latest time); the next extension takes later ones only, so a repeated one changes nothing.
    """
    keys, columns = list(keys), FT.feature_columns(keys)
    before = latest_version(spark, root)
    if before:
        candles = candles.where(F.col("open_time") > F.timestamp_micros(F.lit(int(before.notes["until"]))))
    candles = cut_lineage(candles.select(*keys, *CANDLE_COLUMNS))
    latest = candles.agg(F.unix_micros(F.max("open_time")).alias("latest")).first()["latest"]
    if latest is None:
        return spark.createDataFrame([], before.schema if before else FT.feature_table(candles, keys).schema).select(*columns)
    if until is not None:
        latest = spark.range(1).select(F.unix_micros(F.lit(until).cast("timestamp"))).first()[0]
    known = rows_of(spark, root, before, ["state"]) if before else None
    if known is None:
        joined = candles.withColumn("_new", F.lit(True))
    else:
        # The latest known candle counts as new: its row changes with its label.
        newest = F.col("open_time") == F.max("open_time").over(Window.partitionBy(*keys))
        carried = known.select(*keys, *CANDLE_COLUMNS, *[F.col(name).alias(f"was_{name}") for name in AVERAGES], newest.alias("_new"))
        joined = carried.unionByName(candles.withColumn("_new", F.lit(True)), allowMissingColumns=True)
    rows = cut_lineage(FT.add_indicators(joined, keys).select(*columns, *AVERAGES, "_new"))
    new = FT.complete_rows(rows.where("_new")).drop("_new")
    state = latest_n(rows, CARRIED_CANDLES, keys).drop("_new")
    part = F.when(F.col("label_known"), f"until-{latest}").otherwise("latest")
    replace_parts(spark, root, new.withColumn("_part", part).unionByName(state.withColumn("_part", F.lit("state"))),
                  {"until": str(latest)}, emptied=["latest"])
    return new.select(*columns)


def feature_history_job(spark: SparkSession, tables_dir: str, output_dir: str, until=None) -> DataFrame:
    """Extend the hourly feature table under ``output_dir`` by the price points landed for later hours."""
    points, root = tables.price_points(spark, tables_dir), f"{output_dir.rstrip('/')}/features"
    if before := latest_version(spark, root):
        points = points.where(F.col("point_ms") > int(before.notes["until"]) // 1000)
    candles = candles_from_points(points)
    if until is not None:
        candles = candles.where(F.col("open_time") <= F.lit(until).cast("timestamp"))
    return extend_feature_table(spark, candles, root, until=until)
