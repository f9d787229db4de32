"""Look-backs, quotes and the ladder over a few made-up price points, and the plans they run by."""

from datetime import datetime, timedelta

import pytest

from candlewick.operators.ladder import adaptive_tick_candles
from candlewick.plans import series

HOUR = 3_600_000
START = 1_767_225_600_000  # 2026-01-01 00:00 UTC


@pytest.fixture
def landed(spark, tmp_path):
    """Writes (symbol, hours after START, price) as landed points, numbered in order."""

    def write(*points):
        rows = [(i, symbol, int(START + hours * HOUR), price, 1.0, None) for i, (symbol, hours, price) in enumerate(points)]
        schema = "point_id long, symbol string, point_ms long, price double, volume double, received_at timestamp"
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/price_points.parquet")
        return str(tmp_path)

    return write


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]


def test_quotes_compare_with_the_last_price_a_day_old_in_one_scan(spark, landed):
    quotes = series.quote_24h(spark, landed(
        ("A", 0, 50.0), ("A", 6, 100.0), ("A", 6, 999.0), ("A", 6.1, 70.0), ("A", 30, 150.0), ("A", 31, None), ("B", 3, 8.0)))
    found = {row["symbol"]: (row["price"], row["price_then"], row["change_24h_pct"]) for row in quotes.collect()}
    assert found == {"A": (150.0, 100.0, pytest.approx(50.0)), "B": (8.0, None, None)}
    assert plan(quotes).count("FileScan") == 1


def test_a_fixed_look_back_reaches_the_scan(spark, landed):
    kept = series.lookback_window(spark, landed(("A", 0, 1.0), ("A", 1, 2.0), ("A", 24, 3.0), ("A", 25, 4.0)), 1, "2026-01-02 00:00:00")
    assert sorted(row["price"] for row in kept.collect()) == [2.0, 3.0]
    assert f"GreaterThan(point_ms,{START})" in plan(kept)


def test_the_ladder_uses_each_tick_in_the_rungs_that_reach_it(spark, landed):
    points = spark.read.parquet(landed(*(("A", 24 * day, float(day)) for day in range(201))) + "/price_points.parquet")
    instruments = spark.createDataFrame([("A", "1h")], "symbol string, requested_interval string")
    candles = adaptive_tick_candles(points, instruments).collect()
    assert {(row["rung"], row["candle_minutes"]) for row in candles} == {(5, 1440)}
    first = datetime(2026, 1, 1) + timedelta(days=21)
    assert len(candles) == 180 and min(row["open_time"] for row in candles).replace(tzinfo=None) == first
