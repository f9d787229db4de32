"""The granularity ladder: pick each series' candle width by look-back rungs.

Rungs, in order, are (look-back days, candle minutes): (2, requested),
(7, 60), (30, 60), (90, 60), (180, 1440).  The first rung giving at least
``min_required`` candles wins; otherwise the rung with most candles, the
earliest on a tie.  All rungs of all series are evaluated in one plan: the
five-row ladder is a broadcast literal, candles are aggregated per
(series, rung, bucket), and the winner is one grouped ``max`` over a ranking
struct, so no rung is tried one after another on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.functions.values import requested_minutes
from candlewick.operators import ticks as T
from candlewick.operators.candles import DAY_MS, resample

# The look-back ladder: rung, days, candle minutes (NULL means the requested width).
LADDER = ((1, 2, None), (2, 7, 60), (3, 30, 60), (4, 90, 60), (5, 180, 1440))
DEFAULT_MINUTES = 15
MIN_REQUIRED = 400


def ladder_table(spark: SparkSession) -> DataFrame:
    return F.broadcast(spark.createDataFrame(list(LADDER), "rung int, days int, rung_minutes int"))


def symbol_widths(instruments: DataFrame) -> DataFrame:
    """Requested candle width per symbol (may be NULL when unreadable)."""
    return instruments.select("symbol", requested_minutes("requested_interval").alias("requested_minutes"))


def rung_minutes() -> F.Column:
    return F.coalesce(F.col("rung_minutes"), F.col("requested_minutes"), F.lit(DEFAULT_MINUTES)).cast("int")


def with_symbol_width(df: DataFrame, instruments: DataFrame) -> DataFrame:
    return df.join(symbol_widths(instruments), "symbol", "left")


def _rung_rank(n: F.Column, min_required: int) -> F.Column:
    """Orders rungs so that the greatest is the winner."""
    passes = n >= min_required
    return F.struct(passes.alias("p"), F.when(passes, -F.col("rung")).otherwise(n).alias("s"),
                    (-F.col("rung")).alias("r"), F.col("rung").alias("rung"))


def choose_rung(counts: DataFrame, min_required: int = MIN_REQUIRED, keys=("symbol",)) -> DataFrame:
    """The winning rung per series from ``(keys, rung, candles)`` counts."""
    return counts.groupBy(*keys).agg(F.max(_rung_rank(F.col("candles"), min_required))["rung"].alias("rung"))


def winning_candles(candles: DataFrame, min_required: int = MIN_REQUIRED, keys=("symbol",)) -> DataFrame:
    """Keep the candles of each series' winning rung.

    Candidates are partitioned once by the series key; the rung counts and the
    winner are two windows over that partitioning, so the candidates are
    computed once and never joined back.
    """
    keys = list(keys)
    staged = candles.repartition(*keys)
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys, "rung"))
    staged = staged.withColumn("_n", n)
    best = F.max(_rung_rank(F.col("_n"), min_required)).over(Window.partitionBy(*keys))["rung"]
    staged = staged.withColumn("_best", best)
    return staged.where(F.col("rung") == F.col("_best")).drop("_n", "_best")


def latest_runs(payloads: DataFrame) -> DataFrame:
    """Per symbol, the fetch run whose earliest request is latest; ties go to the larger run id."""
    runs = payloads.groupBy("symbol", "run_id").agg(F.min("fetched_at").alias("started"))
    return runs.groupBy("symbol").agg(F.max(F.struct("started", "run_id"))["run_id"].alias("run_id"))


def rung_payloads(payloads: DataFrame, instruments: DataFrame, keys=("symbol",)) -> DataFrame:
    """The first payload of each series for each rung, with the rung and its candle width."""
    tagged = payloads.join(ladder_table(payloads.sparkSession), payloads["requested_days"] == F.col("days"))
    tagged = with_symbol_width(tagged, instruments).withColumn("candle_minutes", rung_minutes())
    first = tagged.groupBy(*keys, "rung").agg(F.min("payload_id").alias("payload_id"))
    return tagged.join(first, [*keys, "rung", "payload_id"], "left_semi")


def run_rung_payloads(payloads: DataFrame, instruments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Latest runs, and their successful payloads tagged with rung and candle width."""
    runs = latest_runs(payloads)
    return runs, rung_payloads(T.successful_payloads(payloads).join(runs, ["symbol", "run_id"]), instruments)


def payload_candles(rung_payloads: DataFrame) -> DataFrame:
    """Candles of each rung payload, buckets counted from UTC midnight of its first tick's day."""
    arrays = T.payload_tick_arrays(rung_payloads)
    first_ms = F.get(F.col("_prices"), 0)["ms"]
    arrays = arrays.withColumn("_origin", first_ms - F.pmod(first_ms, F.lit(DAY_MS)))
    ticks = arrays.select("symbol", "run_id", "payload_id", "rung", "candle_minutes", "_origin", "_volume_map",
                          F.explode("_prices").alias("_t"))
    ticks = ticks.select("symbol", "run_id", "payload_id", "rung", "candle_minutes", "_origin",
                         F.timestamp_millis(F.col("_t")["ms"]).alias("timestamp"),
                         F.col("_t")["value"].alias("price"),
                         F.try_element_at("_volume_map", F.col("_t")["ms"]).alias("volume"))
    return resample(ticks, "candle_minutes", ["symbol"], origin_ms="_origin",
                    extra=["run_id", "payload_id", "rung", "candle_minutes", "_origin"]).drop("_origin")


def rung_counts(rung_payloads: DataFrame, candles: DataFrame) -> DataFrame:
    """Candles per rung payload, 0 for a payload that gives none."""
    counts = candles.groupBy("symbol", "rung").agg(F.count("*").alias("candles"))
    base = rung_payloads.select("symbol", "rung", "candle_minutes")
    return base.join(counts, ["symbol", "rung"], "left").withColumn("candles", F.coalesce("candles", F.lit(0)).cast("long"))


def adaptive_payload_candles(payloads: DataFrame, instruments: DataFrame,
                             min_required: int = MIN_REQUIRED) -> dict[str, DataFrame]:
    """The ladder over each symbol's latest fetch run of landed payloads.

    Returns ``runs``, ``counts`` (per symbol and rung with a payload),
    ``winners`` and ``candles`` (the winning rung's candles with ``rung`` and
    ``candle_minutes``).
    """
    runs, rung_payloads = run_rung_payloads(payloads, instruments)
    candles = payload_candles(rung_payloads)
    counts = rung_counts(rung_payloads, candles)
    winners = choose_rung(counts, min_required)
    return {"runs": runs, "counts": counts, "winners": winners,
            "candles": winning_candles(candles, min_required)}


def ladder_view(spark: SparkSession, runs: DataFrame, counts: DataFrame, winners: DataFrame,
                instruments: DataFrame) -> DataFrame:
    """Five rows per symbol with a run: the rung's look-back, width, candle count and whether it won."""
    grid = runs.crossJoin(ladder_table(spark))
    grid = with_symbol_width(grid, instruments).withColumn("candle_minutes", rung_minutes())
    out = (grid.join(counts.select("symbol", "rung", "candles"), ["symbol", "rung"], "left")
           .join(winners.withColumn("chosen", F.lit(True)), ["symbol", "rung"], "left"))
    return out.select("symbol", "rung", "run_id", F.col("days").alias("requested_days"), "candle_minutes",
                      "candles", F.coalesce("chosen", F.lit(False)).alias("chosen"))


def adaptive_tick_candles(points: DataFrame, instruments: DataFrame,
                          min_required: int = MIN_REQUIRED) -> DataFrame:
    """The ladder over landed price points: each rung looks back from the series' latest tick.

    Points older than the longest look-back go before ticks are de-duplicated,
    and each tick is then copied only to the rungs that reach back to it.
    """
    points = T.clean_points(points)
    latest = points.groupBy("symbol").agg(F.max("point_ms").alias("_latest"))
    age = F.col("_latest") - F.col("point_ms")
    recent = points.join(latest, "symbol").where(age < max(days for _, days, _ in LADDER) * DAY_MS)
    ticks = with_symbol_width(T.first_delivery(recent, ["symbol", "_latest"]), instruments)
    rungs = F.array(*(F.struct(F.lit(rung).alias("rung"), F.lit(days).alias("days"), F.lit(minutes).cast("int").alias("rung_minutes"))
                      for rung, days, minutes in LADDER))
    reached = F.filter(rungs, lambda r: age < r["days"].cast("long") * DAY_MS)
    kept = (ticks.select("symbol", "requested_minutes", "price", "volume", F.timestamp_millis("point_ms").alias("timestamp"),
                         F.inline(reached))
            .withColumn("candle_minutes", rung_minutes()))
    candles = resample(kept, "candle_minutes", ["symbol"], extra=["rung", "candle_minutes"])
    return winning_candles(candles, min_required)
