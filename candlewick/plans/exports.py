"""Jobs over supplied candle exports: scan, merge, validation and the feature job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import candles as C
from candlewick.operators import exports as E
from candlewick.operators import features as FT
from candlewick.session import materialize, output_folder
from candlewick.sources import tables
from candlewick.sources.exports import EXPORT_COLUMNS, parse_candle_export, write_candle_csv
from candlewick.sources.versioned import upsert


def _scan(spark, tables_dir, out):
    candles, bad = parse_candle_export(tables.exchange_candles(spark, tables_dir))
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    return candles


def candle_csv_scan(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every supplied candle row with parsed open and close times; unreadable open times are quarantined."""
    out = output_folder(spark, "candle_csv_scan", output_dir)
    return _scan(spark, tables_dir, out).select(*EXPORT_COLUMNS)


def exchange_candle_merge(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Upsert the exports into the stored candle table, kept by month; the latest export wins per key."""
    out = output_folder(spark, "exchange_candle_merge", output_dir)
    candles = _scan(spark, tables_dir, out).select(*EXPORT_COLUMNS)
    merged = upsert(spark, f"{out}/candles", candles, E.EXPORT_KEY, ["exported_at"], F.date_format("open_time", "yyyy-MM"))
    return merged.select(*EXPORT_COLUMNS)


def exchange_candle_features(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The 28 features and label of each series in the stored, merged candle table, written out.

    The exports are merged into the table under ``output_dir`` first, and the features are computed from
    what it then holds, earlier merges included.
    """
    out = output_folder(spark, "exchange_candle_features", output_dir)
    stored = exchange_candle_merge(spark, tables_dir, out)
    keys = ["symbol", "interval"]
    features = FT.feature_table(E.priced(stored), keys).select(*FT.feature_columns(keys))
    features.write.mode("overwrite").partitionBy("interval").parquet(f"{out}/features")
    return spark.read.schema(features.schema).parquet(f"{out}/features").select(*features.columns)


def candle_validation(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Merged supplied candles failing a consistency check, with reasons; written to a quarantine table."""
    out = output_folder(spark, "candle_validation", output_dir)
    merged = E.latest_exports(_scan(spark, tables_dir, out))
    failing = E.validation_reasons(merged)
    failing.write.mode("overwrite").parquet(f"{out}/failing")
    return spark.read.parquet(f"{out}/failing")


COMPARED_WIDTHS = {"15m": 15, "1h": 60, "1d": 1440}


def candle_source_comparison(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """How far candles built from price points stray from the exchange's own, per symbol and interval.

    Also tells how often both agree on whether the next candle closes higher, which is the label that
    forecasts are trained on.
    """
    out = output_folder(spark, "candle_source_comparison", output_dir)
    exchange = E.latest_exports(_scan(spark, tables_dir, out)).where(F.col("interval").isin(*COMPARED_WIDTHS))
    widths = F.create_map(*[F.lit(x) for pair in COMPARED_WIDTHS.items() for x in pair])
    exchange = exchange.select("symbol", "interval", widths[F.col("interval")].alias("candle_minutes"), "open_time", "close", "high", "low")
    built = C.candles_of_widths(tables.price_points(spark, tables_dir), COMPARED_WIDTHS.values())
    return E.compared(exchange, built)


def feature_build_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Merged supplied candles to the 28 features and label per (symbol, interval) series, written out.

    Writes ``quarantine`` (unreadable times), ``features`` (Parquet),
    ``features_csv`` (headed CSV) and ``balance`` (rows and share up per
    series), and returns the stored feature table.
    """
    out = output_folder(spark, "feature_build", output_dir)
    merged = E.latest_exports(_scan(spark, tables_dir, out))
    keys = ["symbol", "interval"]
    feats = materialize(FT.feature_table(E.priced(merged), keys=keys))
    cols = FT.feature_columns(["symbol"]) + ["interval"]
    feats.select(*cols).write.mode("overwrite").partitionBy("interval").parquet(f"{out}/features")
    stored = spark.read.schema(feats.select(*cols).schema).parquet(f"{out}/features").select(*cols)
    write_candle_csv(stored, f"{out}/features_csv", keys)
    FT.label_balance(stored, keys).write.mode("overwrite").parquet(f"{out}/balance")
    feats.unpersist()
    return stored
