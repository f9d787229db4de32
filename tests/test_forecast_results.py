"""What came of forecasts: the ledger, the backtest, the comparison of sources and the backfill, on made-up rows."""

import datetime as dt
import json
import math
import random

import pytest
from pyspark.sql import functions as F

from candlewick.operators.candles import candles_from_points, candles_of_widths
from candlewick.operators.exports import compared
from candlewick.plans.backfill import forecast_backfill_job
from candlewick.plans.backtest import next_returns, traded
from candlewick.sources.tables import price_points

START = dt.datetime(2026, 1, 1)
HOUR = 3_600_000


def hour(n):
    return START + dt.timedelta(hours=n)


def land_points(spark, folder, *prices):
    rows = [(i, "S", 1_767_225_600_000 + int(at * HOUR), price, 1.0, None) for i, (at, price) in enumerate(prices)]
    schema = "point_id long, symbol string, point_ms long, price double, volume double, received_at timestamp"
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/price_points.parquet")


def test_trades_are_counted_and_returns_compound(spark):
    closes = {"first": [1.0, 2.0, 1.0, 1.0], "last": [4.0, 2.0, 3.0], "none": [1.0, 3.0], "gone": [0.0, 1.0]}
    held = {"first": [1, 0, 1], "last": [0, 1], "none": [0], "gone": [1]}
    candles = spark.createDataFrame([(name, hour(i), close) for name, found in closes.items() for i, close in enumerate(found)], "symbol string, open_time timestamp, close double")
    positions = spark.createDataFrame([(name, hour(i), x) for name, found in held.items() for i, x in enumerate(found)], "symbol string, open_time timestamp, position int")
    rows = {row["symbol"]: tuple(row)[1:] for row in traded(positions.join(next_returns(candles), ["symbol", "open_time"]), 0.1).collect()}
    assert rows == {"first": (3, 4, 1.0, pytest.approx(2 * 0.9**4 - 1), 0.0), "last": (2, 2, 0.5, pytest.approx(1.5 * 0.81 - 1), -0.25), "none": (1, 0, 0.0, 0.0, 2.0)}


def test_candles_of_several_widths_come_from_one_scan(spark, tmp_path):
    rng = random.Random(3)
    land_points(spark, tmp_path, *((rng.uniform(0, 60), rng.choice([None, rng.uniform(1, 9)])) for _ in range(400)))
    points = price_points(spark, str(tmp_path))
    several = candles_of_widths(points, [15, 60, 1440])
    for width in (15, 60, 1440):
        want = {tuple(row) for row in candles_from_points(points, width).collect()}
        assert {tuple(row) for row in several.where(F.col("candle_minutes") == width).drop("candle_minutes").collect()} == want
    assert several._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].count("FileScan") == 1


def test_sources_are_compared_where_both_have_a_candle(spark):
    names = "symbol string, interval string, candle_minutes int, open_time timestamp, close double, high double, low double"
    exchange = [("S", "1h", 60, hour(0), 10.0, 20.0, 0.0), ("S", "1h", 60, hour(1), 11.0, 10.0, 5.0), ("S", "1h", 60, hour(2), 0.0, 1.0, 1.0),
                ("S", "1h", 60, hour(3), 10.0, 10.0, 5.0), ("S", "1h", 60, hour(4), 20.0, 10.0, 5.0), ("T", "1d", 1440, hour(0), None, 1.0, 1.0)]
    built = [("S", 60, hour(i), close, 10.0, 5.0) for i, close in ((0, 11.0), (1, 11.0), (2, 9.0), (3, 10.0), (4, 15.0))]
    rows = compared(spark.createDataFrame(exchange, names), spark.createDataFrame(built, "symbol string, candle_minutes int, open_time timestamp, close double, high double, low double"))
    found = {row["symbol"]: tuple(row)[1:] for row in rows.collect()}
    assert found["S"] == ("1h", 5, 4, pytest.approx(0.35 / 4), pytest.approx(0.125), pytest.approx(0.0), 2, 0.5)
    assert found["T"] == ("1d", 1, 0, None, None, None, 0, None)


def test_short_runs_are_named_in_strict_mode(spark, tmp_path):
    body = '{"prices": [[1767225600000, 1.0]]}'
    schema = "response_id long, run_id long, symbol string, requested_days int, vs_currency string, fetched_at timestamp, http_status int, body string"
    spark.createDataFrame([(1, 17, "S", 2, "usd", START, 200, body), (2, 18, "S", 2, "usd", START, 500, None)], schema).write.parquet(f"{tmp_path}/chart_responses.parquet")
    spark.createDataFrame([("S", "1h")], "symbol string, requested_interval string").write.parquet(f"{tmp_path}/instruments.parquet")
    with pytest.raises(ValueError, match="runs 17, 18;"):
        forecast_backfill_job(spark, str(tmp_path), str(tmp_path / "out"), strict=True)
