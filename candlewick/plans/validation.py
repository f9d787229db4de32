"""Walk-forward validation queries over the hourly feature rows of landed price points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import features as FT
from candlewick.operators import validation as V
from candlewick.plans.series import hourly_candles


def _features(spark, tables_dir):
    return FT.feature_table(hourly_candles(spark, tables_dir))


def walk_forward_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expanding fold bounds per symbol."""
    return V.series_folds(V.numbered_rows(_features(spark, tables_dir)))


def fold_scaling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and population deviation of each feature over each fold's training rows."""
    rows = V.numbered_rows(_features(spark, tables_dir))
    train, _ = V.tag_rows(rows, V.series_folds(rows))
    return V.scaling_long(V.scaling(train))


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balanced class weights per fold and label."""
    rows = V.numbered_rows(_features(spark, tables_dir))
    train, _ = V.tag_rows(rows, V.series_folds(rows))
    return V.class_weights(train)


def fold_logistic_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted L2 logistic coefficients per symbol, fold and term."""
    return V.coefficients_long(V.walk_forward(_features(spark, tables_dir))["fits"])


def fold_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score, probability and predicted label of every test row beside its true label."""
    scored = V.walk_forward(_features(spark, tables_dir))["scored"]
    return scored.select("symbol", "fold", "open_time", "score", "probability", "predicted",
                         F.col("label").cast("int").alias("label"))


def fold_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-of-sample accuracy of each fitted fold."""
    return V.walk_forward(_features(spark, tables_dir))["accuracy"]


def validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean fold accuracy (0.5 without folds) and the accuracies in order, per symbol."""
    return V.walk_forward(_features(spark, tables_dir))["summary"]
