import datetime as dt
import json
import tempfile

import pytest
from candlewick.functions.values import parse_candle_time
from candlewick.operators import exports as E
from candlewick.operators.candles import candles_from_points
from candlewick.sources import tables
from candlewick.sources.versioned import upsert


def test_candle_time_texts(spark):
    texts = ["2026-01-05 13:00:00+00:00", "2026-01-05T13:00:00Z", "2026-01-05 13:59:59.999000+00:00",
             "2026-01-05T13:59:59.9Z", "n/a", "", "2026-13-05 13:00:00+00:00", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_candle_time("s")).collect()]
    assert got[:4] == [dt.datetime(2026, 1, 5, 13), dt.datetime(2026, 1, 5, 13),
                       dt.datetime(2026, 1, 5, 13, 59, 59, 999000), dt.datetime(2026, 1, 5, 13, 59, 59, 900000)]
    assert got[4:] == [None, None, None, None]


def test_latest_export_wins_in_any_batch_order(spark, odd):
    from candlewick.sources.exports import parse_candle_export
    candles, bad = parse_candle_export(tables.exchange_candles(spark, odd))
    assert bad.count() > 0
    a, b = candles.randomSplit([0.5, 0.5], seed=7)
    root1, root2 = tempfile.mkdtemp(prefix="merge-"), tempfile.mkdtemp(prefix="merge-")
    upsert(spark, root1, a, E.EXPORT_KEY, ["exported_at"])
    one = upsert(spark, root1, b, E.EXPORT_KEY, ["exported_at"])
    upsert(spark, root2, b, E.EXPORT_KEY, ["exported_at"])
    two = upsert(spark, root2, a, E.EXPORT_KEY, ["exported_at"])
    key = list(E.EXPORT_KEY)
    assert one.count() == candles.select(*key).distinct().count()
    left = one.select(*key, "exported_at").exceptAll(two.select(*key, "exported_at")).count()
    assert left == 0


def test_validation_reasons(spark):
    rows = [("S", "1h", dt.datetime(2024, 1, 1, 0), 10.0, 9.0, 11.0, 10.0, 1.0, dt.datetime(2024, 1, 1, 0, 59, 59, 999000), 0.5, 5.0),
            ("S", "1h", dt.datetime(2024, 1, 1, 1), 10.0, 12.0, 9.0, None, -1.0, None, 0.5, 5.0),
            ("S", "1h", dt.datetime(2024, 1, 1, 2), 10.0, 12.0, 9.0, 11.0, 1.0, dt.datetime(2024, 1, 1, 2, 59, 59, 999000), 0.5, 5.0)]
    df = spark.createDataFrame(rows, "symbol string, interval string, open_time timestamp, open double, high double, "
                                     "low double, close double, volume double, close_time timestamp, "
                                     "taker_buy_base double, taker_buy_quote double")
    got = {r.open_time.hour: r.reasons for r in E.validation_reasons(df).collect()}
    assert got == {0: ["high_body", "high_low", "low_body"], 1: ["close_time", "negative", "null_price"]}
