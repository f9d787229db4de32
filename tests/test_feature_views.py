"""Views of the feature table, on a few made-up rows."""

import datetime as dt

import pytest

from candlewick.operators import features as FT
from candlewick.schemas import FEATURES


@pytest.fixture
def rows(spark):
    """Symbol, hour, label and whether it is known; the n-th feature of a row is its hour plus n."""
    found = [("A", 2, 1, True), ("A", 0, 1, True), ("A", 5, 0, False), ("B", 1, 0, False)]
    names = ", ".join(f"{name} double" for name in FEATURES)
    return spark.createDataFrame(
        [(symbol, dt.datetime(2026, 1, 1, hour), label, known, *(float(hour + n) for n in range(len(FEATURES)))) for symbol, hour, label, known in found],
        f"symbol string, open_time timestamp, target_up int, label_known boolean, {names}")


def test_label_balance_counts_rows_and_known_labels(rows):
    found = {row["symbol"]: tuple(row)[1:] for row in FT.label_balance(rows).collect()}
    assert found == {"A": (3, pytest.approx(2 / 3), 2), "B": (1, 0.0, 0)}


def test_the_latest_row_of_each_series_is_kept(rows):
    assert {(row["symbol"], row["open_time"].hour) for row in FT.latest_rows(rows).collect()} == {("A", 5), ("B", 1)}


def test_the_design_matrix_holds_the_features_in_order(rows):
    found = {(row["symbol"], row["position"]): row for row in FT.design_matrix(rows).collect()}
    assert found.keys() == {("A", 0), ("A", 1), ("A", 2), ("B", 0)}
    assert found["A", 1]["features"] == [2.0 + n for n in range(28)]
    assert (found["A", 1]["label"], found["A", 2]["label_known"]) == (1, False)
