"""Queries and jobs over landed market-chart payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import candles as C
from candlewick.operators import ladder as L
from candlewick.operators import ticks as T
from candlewick.schemas import CANDLE_COLUMNS
from candlewick.session import cut_lineage, output_folder
from candlewick.sources import tables
from candlewick.sources.responses import parse_responses, read_response_files
from candlewick.sources.versioned import upsert

LADDER_COLUMNS = ["symbol", *CANDLE_COLUMNS, "rung", "candle_minutes"]
MIN_CANDLES = 50
HISTORY_CAP = 6000


def payload_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticks of each successful payload, prices aligned to volumes on the exact millisecond."""
    return T.payload_ticks(tables.chart_payloads(spark, tables_dir))


def _ladder(spark, tables_dir, min_required=L.MIN_REQUIRED):
    return L.adaptive_payload_candles(tables.chart_payloads(spark, tables_dir),
                                      tables.instruments(spark, tables_dir), min_required)


def adaptive_candles(spark: SparkSession, tables_dir: str, min_required: int = L.MIN_REQUIRED) -> DataFrame:
    """Candles of the winning ladder rung of each symbol's latest fetch run."""
    return _ladder(spark, tables_dir, min_required)["candles"].select(*LADDER_COLUMNS)


def ladder_counts(spark: SparkSession, tables_dir: str, min_required: int = L.MIN_REQUIRED) -> DataFrame:
    """Per symbol's latest run: each rung's candle count and which rung wins."""
    parts = _ladder(spark, tables_dir, min_required)
    return L.ladder_view(spark, parts["runs"], parts["counts"], parts["winners"],
                         tables.instruments(spark, tables_dir))


def _history(parts: dict, minimum: int) -> DataFrame:
    counts = parts["candles"].groupBy("symbol").agg(F.count("*").alias("_n"))
    out = parts["runs"].select("symbol").join(counts, "symbol", "left")
    candles = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    return out.select("symbol", candles.alias("candles"), (candles >= minimum).alias("passed"))


def history_check(spark: SparkSession, tables_dir: str, minimum: int = MIN_CANDLES,
                  output_dir: str | None = None) -> DataFrame:
    """Chosen candle count per symbol with a run and whether it reaches ``minimum``.

    Failing symbols are written to ``<output>/rejects``.
    """
    checked = _history(_ladder(spark, tables_dir), minimum)
    out = output_folder(spark, "history_check", output_dir)
    checked.where(~F.col("passed")).write.mode("overwrite").parquet(f"{out}/rejects")
    return checked


def candle_history(parts: dict, minimum: int = MIN_CANDLES, cap: int = HISTORY_CAP) -> tuple[DataFrame, DataFrame]:
    """Kept candles (latest ``cap`` of symbols with at least ``minimum``) and the rejected symbols."""
    checked = _history(parts, minimum)
    passed = checked.where(F.col("passed")).select("symbol")
    kept = C.latest_n(parts["candles"].join(passed, "symbol", "left_semi"), cap)
    interval = C.detected_interval(kept, "candle_minutes", extra=["candle_minutes"]).select("symbol", "interval_minutes")
    out = kept.join(interval, "symbol").select("symbol", *CANDLE_COLUMNS, "candle_minutes", "interval_minutes")
    rejects = checked.where(~F.col("passed")).select("symbol", "candles")
    return out, rejects


def candle_history_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                       minimum: int = MIN_CANDLES, cap: int = HISTORY_CAP) -> DataFrame:
    """Payloads to adaptive-width candles, history check, cap and detected interval, written out.

    Writes ``rejects`` (symbol, candle count), overwrites the ``candles``
    table and writes a headed ``candles_csv`` with the ten candle columns.
    Returns the stored candle table read back, so later stages start from the
    written data instead of the lineage.
    """
    out = output_folder(spark, "candle_history", output_dir)
    parts = _ladder(spark, tables_dir)
    # Both the rejects and the kept candles read the chosen candles: compute them once.
    parts = {**parts, "candles": cut_lineage(parts["candles"])}
    kept, rejects = candle_history(parts, minimum, cap)
    rejects.write.mode("overwrite").parquet(f"{out}/rejects")
    kept.write.mode("overwrite").partitionBy("candle_minutes").parquet(f"{out}/candles")
    stored = spark.read.parquet(f"{out}/candles")
    (stored.select("symbol", *CANDLE_COLUMNS).sortWithinPartitions("symbol", "open_time")
     .write.mode("overwrite").option("header", True).csv(f"{out}/candles_csv"))
    return stored.select("symbol", *CANDLE_COLUMNS, F.col("candle_minutes").cast("int"), "interval_minutes")


def adaptive_candles_ticks(spark: SparkSession, tables_dir: str, min_required: int = L.MIN_REQUIRED) -> DataFrame:
    """The ladder over stored tick history, looking back from each symbol's latest tick."""
    chosen = L.adaptive_tick_candles(tables.price_points(spark, tables_dir), tables.instruments(spark, tables_dir), min_required)
    return chosen.select(*LADDER_COLUMNS)


def chart_history_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                      responses_dir: str | None = None) -> DataFrame:
    """Merge landed chart responses into one lasting tick history per symbol, and return that history.

    Responses come from the landed table and, if ``responses_dir`` is given, from a folder of JSON files.
    Where they overlap, the price fetched last stands.  The history is stored by month under
    ``<output>/ticks``; months in which nothing changes aren't written again.  Successful responses whose
    body can't be read go to ``<output>/quarantine``.
    """
    out = output_folder(spark, "chart_history", output_dir)
    columns = ["response_id", "symbol", "fetched_at", "http_status", "body"]
    landed = tables.chart_responses(spark, tables_dir).select(*columns)
    if responses_dir:
        landed = landed.unionByName(read_response_files(spark, responses_dir))
    readable, unreadable = parse_responses(landed)
    upsert(spark, f"{out}/quarantine", unreadable, ["response_id"], ["fetched_at"])
    return upsert(spark, f"{out}/ticks", T.response_ticks(readable), ["symbol", "timestamp"],
                  ["fetched_at", "response_id"], F.date_format("timestamp", "yyyy-MM"))
