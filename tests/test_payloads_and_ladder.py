import datetime as dt

import pytest
from pyspark.sql import functions as F

from candlewick.operators import ladder as L
from candlewick.operators import ticks as T
from candlewick.operators.features import add_indicators
from candlewick.schemas import CHART_PAYLOADS

MONDAY_MS = 1704067200000  # 2024-01-01 00:00 UTC


def _payload(spark, prices, volumes, payload_id=1, run_id=1, days=2, status=200, symbol="S"):
    fetched = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(payload_id, run_id, symbol, days, "usd", fetched, status, prices, volumes)],
                                 CHART_PAYLOADS)


def test_payload_to_quarter_hour_candles_worked_case(spark):
    m = MONDAY_MS
    prices = [[m + 300000.0, 12.0], [m + 0.0, 10.0], [m + 300000.0, 99.0], [m + 600000.0, 9.0],
              [m + 900000.0, 11.0], [m + 2700000.0, 13.0]]
    volumes = [[m + 0.0, 1.0], [m + 300000.0, 2.0], [m + 900000.0, 4.0], [m + 1800000.0, 8.0]]
    ticks = T.payload_ticks(_payload(spark, prices, volumes))
    got = {r["timestamp"]: (r["price"], r["volume"]) for r in ticks.collect()}
    assert len(got) == 5
    assert got[dt.datetime(2024, 1, 1, 0, 5)] == (12.0, 2.0)
    assert got[dt.datetime(2024, 1, 1, 0, 10)] == (9.0, None)
    from candlewick.operators.candles import resample
    candles = resample(ticks, 15).orderBy("open_time").collect()
    assert [(c.open, c.high, c.low, c.close, c.volume) for c in candles] == [
        (10, 12, 9, 9, 3), (11, 11, 11, 11, 4), (13, 13, 13, 13, 0)]
    assert candles[0].close_time == dt.datetime(2024, 1, 1, 0, 14, 59, 999000)
    assert [c.taker_buy_base for c in candles] == [1.5, 2, 0]
    assert [c.taker_buy_quote for c in candles] == [13.5, 22, 0]
    feats = add_indicators(resample(ticks, 15)).orderBy("open_time").collect()
    assert [f.target_up for f in feats] == [1, 1, 0]
    assert feats[1].volume_chg == pytest.approx(1 / 3) and feats[2].volume_chg == -1
    assert [f.taker_buy_ratio for f in feats][:2] == [0.5, 0.5] and feats[2].taker_buy_ratio is None
    f0 = feats[0]
    assert (f0.body_pct, f0.upper_wick, f0.lower_wick) == (pytest.approx(-0.1), pytest.approx(2 / 9), 0)
    assert f0.high_low_range == pytest.approx(1 / 3) and f0.hour_sin == 0 and f0.hour_cos == 1 and f0.day_of_week == 0


def test_malformed_pairs_and_missing_arrays(spark):
    # Made-up payload with a short pair, a NaN price, a NULL time and no volume array.
    m = MONDAY_MS
    prices = [[m + 0.0], [m + 60000.0, float("nan")], [None, 3.0], [m + 120000.0, 4.0]]
    ticks = T.payload_ticks(_payload(spark, prices, None)).orderBy("timestamp").collect()
    assert [(t.price, t.volume) for t in ticks] == [(None, None), (4.0, None)]
    failed = T.payload_ticks(_payload(spark, prices, None, status=429)).count()
    assert failed == 0


def _counts(spark, rows):
    return spark.createDataFrame(rows, "symbol string, rung int, candles long")


def test_ladder_winner_rules(spark):
    first_enough = _counts(spark, [("A", i + 1, n) for i, n in enumerate([192, 168, 720, 2160, 180])])
    assert L.choose_rung(first_enough).collect()[0].rung == 3
    largest = _counts(spark, [("B", i + 1, n) for i, n in enumerate([60, 90, 90, 90, 4])])
    assert L.choose_rung(largest).collect()[0].rung == 2


def test_interval_text_rule(spark):
    from candlewick.functions.values import requested_minutes
    texts = ["5m", "4h", "1d", "1w", "15", "2H", " 15m", None, "60m", "xm"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(requested_minutes("s")).collect()]
    assert got == [5, 240, 15, 15, 15, 15, 15, 15, 60, None]


def test_adaptive_candles_pick_one_rung_per_symbol(spark, sf01):
    from candlewick.plans import payloads
    chosen = payloads.adaptive_candles(spark, sf01)
    per = chosen.groupBy("symbol").agg(F.countDistinct("rung").alias("r")).collect()
    assert per and all(r.r == 1 for r in per)
    counts = payloads.ladder_counts(spark, sf01)
    assert counts.groupBy("symbol").count().where("count != 5").count() == 0
    wins = counts.where("chosen").select("symbol", "rung", "candles").collect()
    sizes = {r.symbol: r.candles for r in chosen.groupBy("symbol").count().withColumnRenamed("count", "candles").collect()}
    assert all(sizes.get(w.symbol, 0) == w.candles for w in wins)


def test_interval_detection_uses_first_two_candles(spark):
    from candlewick.operators.candles import detected_interval
    rows = [("S", dt.datetime(2024, 1, 1, h)) for h in (0, 2, 3)] + [("T", dt.datetime(2024, 1, 1, 5))]
    df = spark.createDataFrame(rows, "symbol string, open_time timestamp")
    got = {r.symbol: (r.candles, r.interval_minutes) for r in detected_interval(df, 15).collect()}
    assert got == {"S": (3, 120), "T": (1, 15)}
