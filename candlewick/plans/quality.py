"""Data-quality reports and quarantine tables for landed price points and payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.operators import quality as Q
from candlewick.session import output_folder
from candlewick.sources import tables


def tick_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-symbol data-quality counts for landed price points."""
    return Q.tick_quality(tables.price_points(spark, tables_dir))


def point_quarantine(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Landed points that cannot serve as ticks, one reason each, written to a quarantine table."""
    out = output_folder(spark, "point_quarantine", output_dir)
    Q.point_quarantine(tables.price_points(spark, tables_dir)).write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def feed_freshness(spark: SparkSession, tables_dir: str, now_ms: int | None = None) -> DataFrame:
    """Per-symbol freshness of the price feed."""
    return Q.feed_freshness(tables.price_points(spark, tables_dir), now_ms)


def payload_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-payload validation counts for landed market-chart responses."""
    return Q.payload_quality(tables.chart_payloads(spark, tables_dir))
