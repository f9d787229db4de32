"""Forecasts for every past fetch run, each made only from what that run had fetched."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions.formatting import direction
from candlewick.operators import candles as C
from candlewick.operators import features as FT
from candlewick.operators import ladder as L
from candlewick.operators import models as M
from candlewick.operators import validation as V
from candlewick.plans.payloads import HISTORY_CAP, MIN_CANDLES
from candlewick.session import cut_lineage, output_folder
from candlewick.sources import tables
from candlewick.sources.responses import parse_responses
from candlewick.sources.versioned import upsert

RUN = ["run_id"]
FORECAST_COLUMNS = ["run_id", "symbol", "fetched_at", "status", "candles", "candle_minutes", "rows_used", "latest_candle_time",
                    "latest_close_price", "walk_forward_accuracy", "probability_up", "prediction"]


def run_candles(responses: DataFrame, instruments: DataFrame, min_required: int = L.MIN_REQUIRED) -> DataFrame:
    """The latest candles of each run, of the width that its own readable responses allow."""
    readable, _ = parse_responses(responses)
    chosen = L.rung_payloads(readable.withColumnRenamed("response_id", "payload_id"), instruments, RUN)
    return C.latest_n(L.winning_candles(L.payload_candles(chosen), min_required, RUN), HISTORY_CAP, RUN)


def run_forecasts(runs: DataFrame, candles: DataFrame, fit_open_label: bool = True, minimum: int = MIN_CANDLES,
                  preset: M.TreePreset = M.BALANCED, seed: int = 42) -> DataFrame:
    """One row for each of ``runs`` (run_id, symbol, fetched_at): its status and, if it has one, its forecast.

    The latest candle's label isn't known yet.  With ``fit_open_label`` it counts as 0 in the fit; without,
    that row is left out.
    """
    candles = cut_lineage(candles)
    features = cut_lineage(FT.feature_table(candles, RUN))
    if fit_open_label:
        features = features.withColumn("label_known", F.lit(True))
    counted = candles.groupBy(*RUN).agg(F.count("*").alias("candles"), F.first("candle_minutes").alias("candle_minutes"))
    used = features.groupBy(*RUN).agg(
        F.count("*").alias("rows_used"), F.max("open_time").alias("latest_candle_time"),
        F.max_by("close", "open_time").alias("latest_close_price"),
        F.count_distinct(F.when(F.col("label_known"), F.col("target_up"))).alias("_labels"))
    status = (F.when(F.coalesce("candles", F.lit(0)) < minimum, "short_history")
              .when(F.coalesce("_labels", F.lit(0)) < 2, "one_class").otherwise("forecast"))
    judged = cut_lineage(runs.join(counted, RUN, "left").join(used, RUN, "left").withColumn("status", status))
    features = features.join(judged.where("status = 'forecast'").select(*RUN), RUN, "left_semi")
    accuracy = V.walk_forward(features, RUN)["summary"].select(*RUN, "walk_forward_accuracy")
    scores = M.series_boosted_forecast(features, preset, RUN, seed).select(*RUN, "probability_up")
    out = judged.join(accuracy, RUN, "left").join(scores, RUN, "left")
    none = F.lit(0).cast("long")
    return (out.withColumns({"candles": F.coalesce("candles", none), "rows_used": F.coalesce("rows_used", none),
                             "prediction": direction(F.col("probability_up"))})
            .select(*FORECAST_COLUMNS))


def forecast_backfill_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None, strict: bool = False,
                          fit_open_label: bool = True, minimum: int = MIN_CANDLES) -> DataFrame:
    """A history of forecasts: what each past fetch run would have forecast from its own responses.

    Forecasts are stored by run under ``<output>/forecasts``, and a repeated job replaces them.  With
    ``strict``, runs with fewer than ``minimum`` candles fail the job before anything is fitted.
    """
    out = output_folder(spark, "forecast_backfill", output_dir)
    responses = tables.chart_responses(spark, tables_dir)
    runs = responses.groupBy(*RUN).agg(F.min("symbol").alias("symbol"), F.min("fetched_at").alias("fetched_at"))
    candles = cut_lineage(run_candles(responses, tables.instruments(spark, tables_dir)))
    if strict:
        enough = candles.groupBy(*RUN).count().where(F.col("count") >= minimum)
        short = runs.join(enough, RUN, "left_anti").select(*RUN)
        short.write.mode("overwrite").parquet(f"{out}/short_runs")
        if named := [str(row["run_id"]) for row in short.orderBy("run_id").take(100)]:
            raise ValueError(f"fewer than {minimum} candles in runs {', '.join(named)}; all of them are in {out}/short_runs")
    found = run_forecasts(runs, candles, fit_open_label, minimum).withColumn("saved_at", F.current_timestamp())
    return upsert(spark, f"{out}/forecasts", found, RUN, ["saved_at"]).select(*FORECAST_COLUMNS)
