import time

import numpy as np
import pandas as pd
import pytest

from candlewick.operators import validation as V
from candlewick.schemas import FEATURES


@pytest.mark.parametrize("n,blocks", [
    (49, []), (50, [(30, 50)]), (60, [(36, 56)]), (75, [(45, 65), (65, 75)]), (100, [(60, 80), (80, 100)]),
    (671, [(402, 455), (455, 508), (508, 561), (561, 614), (614, 667)]),
])
def test_fold_bounds(spark, n, blocks):
    counts = spark.createDataFrame([("S", n)], "symbol string, n long")
    got = [(r.test_start, r.test_end) for r in V.fold_bounds(counts).orderBy("fold").collect()]
    assert got == blocks


def test_accuracy_mean_of_saved_run(spark):
    acc = spark.createDataFrame([("S", f, c / 53.0) for f, c in enumerate([27, 23, 26, 25, 25])],
                                "symbol string, fold int, accuracy double")
    s = V.summary(acc, acc.select("symbol")).collect()[0]
    assert round(s.walk_forward_accuracy, 4) == 0.4755 and s.fold_count == 5
    empty = V.summary(acc.where("false"), acc.select("symbol")).collect()[0]
    assert empty.walk_forward_accuracy == 0.5 and empty.walk_forward_folds == []


def _planted(spark, n=400, symbols=("A", "B"), seed=3):
    """Made-up feature rows whose label follows the first two features."""
    rng = np.random.default_rng(seed)
    rows = []
    for s in symbols:
        for i in range(n):
            x = rng.normal(size=len(FEATURES))
            label = int(x[0] + 0.5 * x[1] + 0.3 * rng.normal() > 0)
            rows.append((s, pd.Timestamp("2025-01-01") + pd.Timedelta(hours=i), float(100 + i), *x.tolist(),
                         label, i < n - 1))
    cols = ["symbol", "open_time", "close", *FEATURES, "target_up", "label_known"]
    pdf = pd.DataFrame(rows, columns=cols)
    pdf["day_of_week"] = (pdf["day_of_week"] > 0).astype("int32")
    return spark.createDataFrame(pdf)


def test_scaling_and_weights_worked_cases(spark):
    train = spark.createDataFrame([("S", 0, [1.0] + [0.5] * 27, 1, 4), ("S", 0, [3.0] + [0.5] * 27, 0, 4),
                                   ("S", 0, [2.0] + [0.5] * 27, 0, 4), ("S", 0, [2.0] + [0.5] * 27, 0, 4)],
                                  "symbol string, fold int, x array<double>, label int, train_rows long")
    sc = V.scaling(train).collect()[0]
    assert sc.mean[0] == 2.0 and sc.scale[0] == pytest.approx(np.std([1, 3, 2, 2])) and sc.scale[1] == 1.0
    w = {r.label: r.weight for r in V.class_weights(train).collect()}
    assert w == {1: 2.0, 0: pytest.approx(2 / 3)}
