"""Expanding walk-forward validation of the logistic model, per series.

Rows are numbered per series after incomplete rows are dropped.  With ``n``
rows, ``m = max(30, floor(0.6 n))`` and ``z = max(20, floor(0.08 n))``; fold
``f`` (0 to 4) trains on rows ``[0, m + f z)`` and tests ``[m + f z,
min(m + (f+1) z, n))``, stopping at the first block with under 10 rows.

Spark does all the data work: fold bounds are a small table, training and
test rows are tagged by a join on the series key, standardisation and class
weights are grouped aggregates, and scores are array expressions.  Only the
Newton solve of each (series, fold) runs in Python, on a group of bounded size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.operators.features import feature_vector, with_feature_position
from candlewick.operators.solvers import fit_weighted_logistic
from candlewick.schemas import FEATURES
from candlewick.session import cut_lineage

N_SPLITS = 5
MIN_TRAIN_FRAC = 0.6
TEST_FRAC = 0.08
MIN_TRAIN = 30
MIN_TEST = 20
C = 0.5


def fold_bounds(counts: DataFrame, keys=("symbol",), n_col: str = "n") -> DataFrame:
    """Fold table from per-series row counts: ``fold, train_rows, test_start, test_end, test_rows``."""
    n = F.col(n_col)
    m = F.greatest(F.lit(MIN_TRAIN), F.floor(n * F.lit(MIN_TRAIN_FRAC))).cast("long")
    z = F.greatest(F.lit(MIN_TEST), F.floor(n * F.lit(TEST_FRAC))).cast("long")
    staged = counts.select(*keys, n.alias("_n"), m.alias("_m"), z.alias("_z"),
                           F.explode(F.sequence(F.lit(0), F.lit(N_SPLITS - 1))).alias("fold"))
    start = F.col("_m") + F.col("fold") * F.col("_z")
    end = F.least(start + F.col("_z"), F.col("_n"))
    staged = staged.select(*keys, F.col("fold").cast("int").alias("fold"), "_n", "_m",
                           start.alias("test_start"), end.alias("test_end"))
    ok = (F.col("_n") >= F.col("_m") + MIN_TEST) & (F.col("test_end") - F.col("test_start") >= MIN_TEST // 2)
    return staged.where(ok).select(*keys, "fold", F.col("test_start").alias("train_rows"), "test_start",
                                   "test_end", (F.col("test_end") - F.col("test_start")).alias("test_rows"))


def numbered_rows(features: DataFrame, keys=("symbol",)) -> DataFrame:
    """Feature rows with ``position`` (after the drop), ``x`` (the feature vector) and ``label``."""
    pos = with_feature_position(features, keys)
    return pos.select(*keys, "open_time", "position", "close", feature_vector().alias("x"),
                      F.col("target_up").alias("label"), "label_known")


def series_folds(rows: DataFrame, keys=("symbol",)) -> DataFrame:
    counts = rows.groupBy(*keys).agg(F.count("*").alias("n"))
    return fold_bounds(counts, keys)


def tag_rows(rows: DataFrame, folds: DataFrame, keys=("symbol",), pos: str = "position") -> tuple[DataFrame, DataFrame]:
    """(training rows, test rows), each tagged with ``fold``; a row trains every fold it precedes."""
    joined = rows.join(folds, list(keys))
    train = joined.where(F.col(pos) < F.col("train_rows"))
    test = joined.where((F.col(pos) >= F.col("test_start")) & (F.col(pos) < F.col("test_end")))
    return train, test


def scaling(train: DataFrame, keys=("symbol",)) -> DataFrame:
    """Per (series, fold): arrays ``mean`` and ``scale`` (population deviation, 1 where it is 0)."""
    aggs = []
    for i, _ in enumerate(FEATURES):
        aggs += [F.avg(F.col("x")[i]).alias(f"_m{i}"), F.stddev_pop(F.col("x")[i]).alias(f"_s{i}")]
    agg = train.groupBy(*keys, "fold").agg(*aggs)
    scale = [F.when(F.col(f"_s{i}") == 0, F.lit(1.0)).otherwise(F.col(f"_s{i}")) for i in range(len(FEATURES))]
    return agg.select(*keys, "fold", F.array(*[F.col(f"_m{i}") for i in range(len(FEATURES))]).alias("mean"),
                      F.array(*scale).alias("scale"))


def scaling_long(scaled: DataFrame, keys=("symbol",)) -> DataFrame:
    """One row per (series, fold, feature) with mean and scale."""
    names = F.array(*[F.lit(f) for f in FEATURES])
    z = F.arrays_zip(names.alias("feature"), F.col("mean").alias("mean"), F.col("scale").alias("scale"))
    ex = scaled.select(*keys, "fold", F.explode(z).alias("_z"))
    return ex.select(*keys, "fold", F.col("_z")["feature"].alias("feature"),
                     F.col("_z")["mean"].alias("mean"), F.col("_z")["scale"].alias("scale"))


def class_weights(train: DataFrame, keys=("symbol",)) -> DataFrame:
    """Per (series, fold, label): row count and balanced weight ``train_rows / (2 * rows)``."""
    agg = train.groupBy(*keys, "fold", "label").agg(F.count("*").alias("rows"), F.first("train_rows").alias("_t"))
    return agg.select(*keys, "fold", F.col("label").cast("int").alias("label"), "rows",
                      (F.col("_t") / (2.0 * F.col("rows"))).alias("weight"))


def standardized(rows: DataFrame, scaled: DataFrame, keys=("symbol",)) -> DataFrame:
    """Rows with ``z = (x - mean) / scale`` of their fold."""
    joined = rows.join(scaled, list(keys) + ["fold"])
    z = F.zip_with(F.zip_with("x", "mean", lambda a, b: a - b), "scale", lambda a, b: a / b)
    return joined.withColumn("z", z).drop("mean", "scale")


COEF_SCHEMA = T.StructType([
    T.StructField("fold", T.IntegerType()),
    T.StructField("coefficients", T.ArrayType(T.DoubleType())),
    T.StructField("intercept", T.DoubleType()),
])


def _fit_group(keys):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        X = np.stack(pdf["z"].to_numpy())
        y = pdf["label"].to_numpy(dtype=float)
        w = pdf["weight"].to_numpy(dtype=float)
        coef, b = fit_weighted_logistic(X, y, w, C)
        out = {k: [pdf[k].iloc[0]] for k in keys}
        out.update({"fold": [int(pdf["fold"].iloc[0])], "coefficients": [coef.tolist()], "intercept": [b]})
        return pd.DataFrame(out)
    return fit


def fit_folds(train_z: DataFrame, weights: DataFrame, keys=("symbol",)) -> DataFrame:
    """Weighted L2 logistic fit per (series, fold) whose training rows hold both labels.

    Returns ``coefficients`` (array, feature order) and ``intercept``.
    """
    keys = list(keys)
    both = weights.groupBy(*keys, "fold").agg(F.count("*").alias("_labels")).where(F.col("_labels") == 2)
    rows = (train_z.join(weights.select(*keys, "fold", "label", "weight"), keys + ["fold", "label"])
            .join(both.select(*keys, "fold"), keys + ["fold"], "left_semi")
            .select(*keys, "fold", "label", "weight", "z"))
    key_fields = [f for f in train_z.schema.fields if f.name in keys]
    schema = T.StructType(key_fields + COEF_SCHEMA.fields)
    return rows.groupBy(*keys, "fold").applyInPandas(_fit_group(keys), schema)


def coefficients_long(fits: DataFrame, keys=("symbol",)) -> DataFrame:
    names = F.array(*[F.lit(f) for f in FEATURES], F.lit("intercept"))
    values = F.concat(F.col("coefficients"), F.array(F.col("intercept")))
    ex = fits.select(*keys, "fold", F.explode(F.arrays_zip(names.alias("term"), values.alias("coefficient"))).alias("_z"))
    return ex.select(*keys, "fold", F.col("_z")["term"].alias("term"), F.col("_z")["coefficient"].alias("coefficient"))


def score_rows(test_z: DataFrame, fits: DataFrame, keys=("symbol",)) -> DataFrame:
    """Test rows with ``score = w . z + b``, ``probability`` and ``predicted``."""
    joined = test_z.join(fits, list(keys) + ["fold"])
    dot = F.aggregate(F.zip_with("z", "coefficients", lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)
    score = dot + F.col("intercept")
    return (joined.withColumn("score", score)
            .withColumn("probability", 1.0 / (1.0 + F.exp(-F.col("score"))))
            .withColumn("predicted", (F.col("score") > 0).cast("int")))


def fold_accuracy(scored: DataFrame, keys=("symbol",)) -> DataFrame:
    agg = scored.groupBy(*keys, "fold").agg(
        F.count("*").alias("test_rows"),
        F.sum((F.col("predicted") == F.col("label")).cast("long")).alias("correct"))
    return agg.withColumn("accuracy", F.col("correct") / F.col("test_rows"))


def summary(accuracy: DataFrame, series: DataFrame, keys=("symbol",)) -> DataFrame:
    """Per series: fitted fold count, mean accuracy (0.5 without folds) and accuracies in fold order."""
    per = accuracy.groupBy(*keys).agg(
        F.count("*").alias("_k"), F.avg("accuracy").alias("_mean"),
        F.sort_array(F.collect_list(F.struct("fold", "accuracy"))).alias("_folds"))
    out = series.select(*keys).distinct().join(per, list(keys), "left")
    return out.select(*keys, F.coalesce("_k", F.lit(0)).cast("int").alias("fold_count"),
                      F.coalesce("_mean", F.lit(0.5)).alias("walk_forward_accuracy"),
                      F.coalesce(F.transform("_folds", lambda s: s["accuracy"]),
                                 F.array().cast("array<double>")).alias("walk_forward_folds"))


def walk_forward(features: DataFrame, keys=("symbol",)) -> dict[str, DataFrame]:
    """The whole per-series walk-forward: folds, scaling, weights, fits, scored test rows, accuracy.

    The numbered rows feed every branch (fold bounds, scaling, weights, fits,
    scores), so they are checkpointed once rather than recomputed per branch.
    """
    rows = cut_lineage(numbered_rows(features, keys))
    folds = series_folds(rows, keys)
    train, test = tag_rows(rows, folds, keys)
    scaled = scaling(train, keys)
    weights = class_weights(train, keys)
    fits = fit_folds(standardized(train, scaled, keys), weights, keys)
    scored = score_rows(standardized(test, scaled, keys), fits, keys)
    acc = fold_accuracy(scored, keys)
    return {"rows": rows, "folds": folds, "scaling": scaled, "weights": weights, "fits": fits,
            "scored": scored, "accuracy": acc, "summary": summary(acc, rows, keys)}
