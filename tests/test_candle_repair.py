"""Made-up price points, many of them late, against candles made from all points at once."""

import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from candlewick.operators.candles import MINUTE_MS, candles_from_points
from candlewick.sources.versioned import latest_version, read_latest
from candlewick.streaming.repair import repair_batch

SCHEMA = "point_id long, symbol string, point_ms long, price double, volume double, received_at timestamp"
HOUR = 60 * MINUTE_MS


def points(spark, rows):
    return spark.createDataFrame([(i, symbol, ms, price, 1.0, datetime(2026, 1, 2)) for i, symbol, ms, price in rows], SCHEMA)


def repaired(spark, folder, batches):
    """The candle table after each batch, delivered twice."""
    for number, batch in enumerate(batches):
        landed = points(spark, [row for earlier in batches[: number + 1] for row in earlier])
        run = repair_batch(spark, lambda landed=landed: landed, f"{folder}/candles", f"{folder}/late")
        for _ in range(2):
            run(points(spark, batch), number)
    return sorted(map(tuple, read_latest(spark, f"{folder}/candles").collect()), key=str)


@pytest.mark.parametrize("size", [15, 40])
def test_late_points_leave_the_candles_of_all_points(spark, tmp_path, size):
    draw = random.Random(size)
    rows = [(i, draw.choice(["A", "B", None]), i * 20 * MINUTE_MS - draw.choice([0, 0, 5, 90, 2000]) * MINUTE_MS, draw.choice([None, 1.0, 2.0, 5.0])) for i in range(120)]
    rows.append((120, "A", None, 3.0))
    got = repaired(spark, str(tmp_path), [rows[i : i + size] for i in range(0, len(rows), size)])
    newest = max(row[2] for row in rows if row[2] is not None)
    whole = candles_from_points(points(spark, rows)).where(F.unix_millis("open_time") + HOUR <= newest - 10 * MINUTE_MS)
    assert got == sorted(map(tuple, whole.collect()), key=str)
    assert read_latest(spark, f"{tmp_path}/late").count() > 0


def test_only_days_with_a_changed_candle_are_written_again(spark, tmp_path):
    first = [(i, "A", i * 12 * HOUR, 1.0) for i in range(8)]
    repaired(spark, str(tmp_path), [first])
    before = latest_version(spark, f"{tmp_path}/candles").parts
    # A late price that changes its candle, and one whose time already has a price.
    run = repair_batch(spark, lambda: points(spark, first + late), f"{tmp_path}/candles", f"{tmp_path}/late")
    late = [(8, "A", 1, 9.0), (9, "A", 24 * HOUR, 9.0)]
    run(points(spark, late), 1)
    after = latest_version(spark, f"{tmp_path}/candles").parts
    assert [part for part in before if before[part] != after[part]] == ["1970-01-01"]
    assert {row["point_id"] for row in read_latest(spark, f"{tmp_path}/late").collect()} == {8, 9}
