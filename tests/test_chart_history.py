"""Chart responses merged into one tick history: made-up bodies, landed in several ways."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from candlewick.plans.payloads import chart_history_job
from candlewick.sources.versioned import latest_version, read_latest, superseded, upsert

JAN, FEB = 1_767_225_600_000, 1_769_904_000_000  # the first of each month in 2026
SCHEMA = "response_id long, run_id long, symbol string, requested_days int, vs_currency string, fetched_at timestamp, http_status int, body string"
BODIES = {
    1: (0, 200, f'{{"prices": [[{JAN}, 1.0], [{JAN}, 9.0], [{FEB}, 2.0]], "total_volumes": [[{JAN}, 5.0]], "more": 1}}'),
    2: (1, 200, f' {{"prices": [[{JAN}, 1.5], [{FEB}, null]]}}\n'),
    3: (1, 200, f'{{"prices": [[{FEB}, 2.5]], "total_volumes": null}}'),
    4: (2, 200, f'{{"prices": [[{JAN}, 7.0]]}} end'),
    5: (2, 200, None),
    6: (3, 500, f'{{"prices": [[{JAN}, 8.0]]}}'),
    7: (3, 200, "{}"),
}
HISTORY = {(JAN, 1.5, None, 2), (FEB, 2.5, None, 3)}


def land(spark, folder, ids):
    rows = [(i, 1, "S", 2, "usd", dt.datetime(2026, 3, 1, BODIES[i][0]), *BODIES[i][1:]) for i in ids]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/chart_responses.parquet")
    return str(folder)


def ticks(df):
    return {tuple(row) for row in df.select(F.unix_millis("timestamp"), "price", "volume", "response_id").collect()}


@pytest.mark.parametrize("batches", [[[1, 2, 3, 4, 5, 6, 7]], [[3, 7], [2, 4, 5], [1, 6], [3, 1]]], ids=["at once", "in batches"])
def test_the_price_fetched_last_stands_however_responses_land(spark, tmp_path, batches):
    out = str(tmp_path / "out")
    for number, ids in enumerate(batches):
        found = chart_history_job(spark, land(spark, tmp_path / str(number), ids), out)
    assert ticks(found) == HISTORY
    assert {row["response_id"] for row in read_latest(spark, f"{out}/quarantine").collect()} == {4, 5}


def test_responses_are_read_from_files_too(spark, tmp_path):
    for i in (2, 3, 4):
        folder = tmp_path / "files" / "symbol=S" / f"fetched_ms={1_772_323_200_000 + 3_600_000 * BODIES[i][0]}"
        folder.mkdir(parents=True, exist_ok=True)
        (folder / f"{i}.json").write_text(BODIES[i][2])
    out = str(tmp_path / "out")
    assert ticks(chart_history_job(spark, land(spark, tmp_path / "table", [1]), out, str(tmp_path / "files"))) == HISTORY
    assert [row["response_id"] for row in read_latest(spark, f"{out}/quarantine").collect()] == [4]


def test_a_merge_writes_only_the_parts_that_change(spark, tmp_path):
    root, month = str(tmp_path / "t"), F.col("month")

    def merge(*rows):
        return upsert(spark, root, spark.createDataFrame(rows, "month string, id int, at int, value string"), ["month", "id"], ["at"], month)

    merge(("a", 1, 1, "x"), ("b", 1, 5, "y"))
    first = latest_version(spark, root)
    merge(("a", 1, 1, "x"), ("b", 1, 4, "old"))
    assert latest_version(spark, root) == first
    found = merge(("a", 1, 2, "new"), ("a", 2, 1, "more"), ("b", 1, 4, "old"))
    second = latest_version(spark, root)
    assert second.parts["b"] == first.parts["b"] and second.parts["a"] != first.parts["a"]
    assert {tuple(row) for row in found.collect()} == {("a", 1, 2, "new"), ("a", 2, 1, "more"), ("b", 1, 5, "y")}
    for value in range(3, 6):
        merge(("a", 1, value, "v"), ("b", 1, value + 5, "w"))
    assert superseded(spark, root) == [] and len([name for name in os.listdir(root) if name.startswith("rows-")]) == 2
