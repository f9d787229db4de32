import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from candlewick.operators import features as FT
from candlewick.operators.candles import candles_from_points
from candlewick.sources import tables
from candlewick.schemas import FEATURES
from tests.expected_features import expected, weighted_close


def _candles(spark, d):
    return candles_from_points(tables.price_points(spark, d), 60)


def test_every_feature_of_single_candles(spark):
    """A made-up series with real bodies, wicks and volumes; candles early, late and past an EMA block."""
    rows = []
    for i in range(80):
        close, opened = float(100 + 9 * np.sin(i / 3) + i % 4), float(100 + 9 * np.sin((i - 1) / 3) + i % 3)
        rows.append(("S", i, opened, max(opened, close) + i % 5, min(opened, close) - i % 2, close, 5.0 + i * 7 % 11, 1.0 + i % 4))
    df = spark.createDataFrame(rows, "symbol string, i long, open double, high double, low double, close double, volume double, taker_buy_base double")
    df = df.withColumn("open_time", F.timestamp_seconds(1704067200 + F.col("i") * 2700)).drop("i")
    got = FT.add_indicators(df).orderBy("open_time").toPandas()
    candles = got[["open_time", "open", "high", "low", "close", "volume", "taker_buy_base"]].to_dict("records")
    for at in (49, 50, 63, 79):
        want = expected(candles[: at + 1])
        assert set(want) == set(FEATURES)
        for name, value in want.items():
            assert got[name][at] == pytest.approx(value, rel=1e-8, abs=1e-9), (at, name)
    assert got["target_up"][:-1].tolist() == [int(b["close"] > a["close"]) for a, b in zip(candles, candles[1:])]
    assert not got["label_known"].iloc[-1]


def _one_series(spark, closes, volumes=None, start="2024-01-01 00:00:00"):
    n = len(closes)
    volumes = volumes if volumes is not None else [1.0 + (i % 7) for i in range(n)]
    rows = [("S", i, float(c), float(c), float(c), float(c), float(v)) for i, (c, v) in enumerate(zip(closes, volumes))]
    df = spark.createDataFrame(rows, "symbol string, i int, open double, high double, low double, close double, volume double")
    return (df.withColumn("open_time", F.timestamp_seconds(F.unix_timestamp(F.lit(start)) + F.col("i") * 3600))
            .withColumn("close_time", F.col("open_time"))
            .withColumn("num_trades", F.lit(0).cast("long"))
            .withColumn("taker_buy_base", F.col("volume") * 0.5)
            .withColumn("taker_buy_quote", F.col("volume") * 0.5 * F.col("close"))
            .drop("i"))


def _ind(spark, closes, volumes=None):
    return FT.add_indicators(_one_series(spark, closes, volumes)).orderBy("open_time").toPandas()


def test_ema_span_3_worked_case(spark):
    from candlewick.functions.indicators import with_ema
    df = _one_series(spark, [10, 12, 11, 15])
    out = with_ema(df, {"e": ("close", 3)}).orderBy("open_time").toPandas()
    np.testing.assert_allclose(out["e"], [10, 11, 11, 13])


def test_long_series_ema_crosses_blocks(spark):
    closes = [100 + 10 * np.sin(i / 17.0) + (i % 5) for i in range(1300)]
    got = _ind(spark, closes)
    for span in (12, 26):
        for at in (0, 511, 512, 1299):
            assert got[f"ema_{span}"][at] == pytest.approx(weighted_close(closes[: at + 1], span), rel=1e-11)


def test_rsi_cases(spark):
    up = _ind(spark, list(range(1, 21)))
    assert (up["rsi_14"] == 50).all()
    down = _ind(spark, list(range(20, 0, -1)))
    assert (down["rsi_14"][:14] == 50).all() and (down["rsi_14"][14:] == 0).all()
    closes = [10.0]
    for i in range(30):
        closes.append(closes[-1] + (2 if i % 2 == 0 else -1))
    alt = _ind(spark, closes)
    np.testing.assert_allclose(alt["rsi_14"][14:], 200 / 3)


def test_constant_close_and_bollinger_case(spark):
    const = _ind(spark, [8.0] * 30)
    assert (const["macd_hist"] == 0).all() and (const["bb_pct_b"] == 0.5).all() and (const["bb_width"] == 0).all()
    rising = _ind(spark, list(range(1, 21)))
    assert round(rising["bb_pct_b"][19], 6) == 0.901448
    assert round(rising["bb_width"][19], 6) == 2.253745


def test_volume_change_after_zero(spark):
    out = _ind(spark, [1.0, 2.0, 3.0], volumes=[4.0, 0.0, 5.0])
    assert pd.isna(out["volume_chg"][0]) and out["volume_chg"][1] == -1 and pd.isna(out["volume_chg"][2])


def test_feature_table_drops_first_49_rows_and_is_prefix_stable(spark):
    closes = [100 + np.sin(i / 3.0) * 5 + i * 0.1 for i in range(120)]
    vols = [10 + (i * 7) % 13 for i in range(120)]
    full = FT.feature_table(_one_series(spark, closes, vols)).orderBy("open_time").toPandas()
    assert len(full) == 120 - 49
    part = FT.feature_table(_one_series(spark, closes[:90], vols[:90])).orderBy("open_time").toPandas()
    merged = full.iloc[: len(part)]
    for c in FEATURES:
        np.testing.assert_allclose(part[c].astype(float), merged[c].astype(float), rtol=1e-12, err_msg=c)


def test_feature_table_single_exchange_per_key(spark, sf001):
    plan = FT.feature_table(_candles(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
