"""Made-up forecast bodies and price points for cases that landed data rarely holds."""

from datetime import datetime

import pytest
from candlewick.sources.versioned import read_latest
from candlewick.streaming.quotes import current_quotes, quote_batch


HOUR = 3_600_000


def quotes_after(spark, folder, *batches):
    """The quote of a made-up symbol after batches of (point_id, hour, price)."""
    schema = "point_id long, symbol string, point_ms long, price double, volume double, received_at timestamp"
    run = quote_batch(spark, folder)
    for number, points in enumerate(batches):
        run(spark.createDataFrame([(i, "S", hour * HOUR, price, 1.0, datetime(2026, 1, 2)) for i, hour, price in points], schema), number)
    row = current_quotes(spark, folder).first()
    return row["price"], row["price_then"]


def test_late_point_changes_the_older_price(spark, tmp_path):
    first = [(1, 0, 100.0), (2, 30, 200.0)]
    assert quotes_after(spark, f"{tmp_path}/a", first) == (200, 100)
    assert quotes_after(spark, f"{tmp_path}/b", first, [(3, 5, 160.0)]) == (200, 160)


def test_an_earlier_delivery_that_arrives_later_corrects_the_price(spark, tmp_path):
    assert quotes_after(spark, f"{tmp_path}/a", [(5, 0, 50.0), (6, 30, 100.0)], [(3, 30, 160.0)], [(9, 30, 1.0)]) == (160, 50)


def test_only_the_last_day_and_one_older_tick_are_kept(spark, tmp_path):
    batches = [[(i, i, float(i))] for i in range(0, 60, 6)]
    assert quotes_after(spark, f"{tmp_path}/a", *batches, batches[-1]) == (54, 30)
    assert sorted(row["point_ms"] // HOUR for row in read_latest(spark, f"{tmp_path}/a").collect()) == [30, 36, 42, 48, 54]
