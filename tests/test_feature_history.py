"""A feature table extended step by step equals the one computed over all candles at once."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from candlewick.operators import features as FT
from candlewick.operators.candles import complete_candles
from candlewick.plans.features import extend_feature_table, stored_features
from candlewick.sources.versioned import latest_version


def by_key(df):
    return {(row["symbol"], row["open_time"]): row.asDict() for row in df.select(*FT.feature_columns()).collect()}


def assert_close(got, want):
    assert got.keys() == want.keys()
    for key, row in want.items():
        for name, value in row.items():
            found = got[key][name]
            assert math.isclose(found, value, rel_tol=1e-7, abs_tol=1e-9) if isinstance(value, float) else found == value, (key, name)


@pytest.fixture(scope="module")
def candles(spark):
    """Made-up hourly candles of a long series with a gap, and of one that begins late."""
    rng, rows, start = random.Random(7), [], dt.datetime(2026, 1, 1)
    for symbol, first, last in (("A", 0, 260), ("B", 150, 250)):
        price = 100.0
        for hour in range(first, last):
            close = price * rng.uniform(0.98, 1.02)
            if not 100 <= hour < 110:
                rows.append((symbol, start + dt.timedelta(hours=hour), price, close * 1.01 + 1, close * 0.97 - 1, close, rng.uniform(1, 9)))
            price = close
    ticks = spark.createDataFrame(rows, "symbol string, open_time timestamp, open double, high double, low double, close double, volume double")
    return complete_candles(ticks.withColumn("_start", F.unix_millis("open_time")).drop("open_time"), ["symbol"], 60).cache()


def test_steps_equal_one_computation_and_read_no_older_candles(spark, candles, tmp_path):
    root = str(tmp_path / "features")
    cuts = [dt.datetime(2026, 1, 1) + dt.timedelta(hours=hours) for hours in (40, 170, 252)]
    for cut in cuts:
        extend_feature_table(spark, candles.where(F.col("open_time") <= F.lit(cut)), root, until=cut)
    # Candles up to the last cut are wrong now; none of them may be read again.
    later = candles.withColumn("close", F.when(F.col("open_time") > F.lit(cuts[-1]), F.col("close")).otherwise(-1.0))
    increment = by_key(extend_feature_table(spark, later, root))
    want = by_key(FT.feature_table(candles))
    assert_close(by_key(stored_features(spark, root)), want)
    latest = {("A", cuts[-1]), ("B", dt.datetime(2026, 1, 1) + dt.timedelta(hours=249))}
    assert_close(increment, {key: row for key, row in want.items() if key[1] > cuts[-1] or key in latest})
    version = latest_version(spark, root)
    assert extend_feature_table(spark, candles, root).count() == 0  # again: nothing changes
    assert latest_version(spark, root) == version
