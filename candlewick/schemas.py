"""Declared schemas and the fixed feature list."""

from pyspark.sql import types as T

# The 28 model features, in the fixed order of the design matrix.
FEATURES = (
    "ret_1", "ret_3", "ret_6", "ret_12",
    "dist_sma_5", "dist_sma_10", "dist_sma_20", "dist_sma_50",
    "dist_ema_12", "dist_ema_26",
    "rsi_14", "macd_hist", "macd_norm",
    "bb_pct_b", "bb_width",
    "volatility_10", "volatility_30", "atr_14",
    "volume_chg", "volume_z_20", "taker_buy_ratio",
    "body_pct", "upper_wick", "lower_wick", "high_low_range",
    "hour_sin", "hour_cos", "day_of_week",
)

CANDLE_COLUMNS = (
    "open_time", "open", "high", "low", "close", "volume",
    "close_time", "num_trades", "taker_buy_base", "taker_buy_quote",
)

PAIRS = T.ArrayType(T.ArrayType(T.DoubleType()))

INSTRUMENTS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("asset_name", T.StringType()),
    T.StructField("requested_interval", T.StringType()),
    T.StructField("vs_currency", T.StringType()),
    T.StructField("listed_at", T.TimestampType()),
    T.StructField("active", T.BooleanType()),
])

PRICE_POINTS = T.StructType([
    T.StructField("point_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("point_ms", T.LongType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("received_at", T.TimestampType()),
])

CHART_PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("requested_days", T.IntegerType()),
    T.StructField("vs_currency", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("prices", PAIRS),
    T.StructField("total_volumes", PAIRS),
])

CHART_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("requested_days", T.IntegerType()),
    T.StructField("vs_currency", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# What a readable response body holds.
CHART_BODY = T.StructType([T.StructField("prices", PAIRS), T.StructField("total_volumes", PAIRS)])

EXCHANGE_CANDLES = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("interval", T.StringType()),
    T.StructField("open_time", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("close_time", T.StringType()),
    T.StructField("num_trades", T.LongType()),
    T.StructField("taker_buy_base", T.DoubleType()),
    T.StructField("taker_buy_quote", T.DoubleType()),
    T.StructField("exported_at", T.TimestampType()),
])

PREDICTION_RECORDS = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("path", T.StringType()),
    T.StructField("body", T.StringType()),
])

# The published forecast record: 14 fields.
PREDICTION = T.StructType([
    T.StructField("generated_at", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("interval", T.StringType()),
    T.StructField("data_source", T.StringType()),
    T.StructField("latest_candle_time", T.StringType()),
    T.StructField("latest_close_price", T.DoubleType()),
    T.StructField("prediction", T.StringType()),
    T.StructField("probability_up", T.DoubleType()),
    T.StructField("confidence_pct", T.DoubleType()),
    T.StructField("model_type", T.StringType()),
    T.StructField("walk_forward_accuracy", T.DoubleType()),
    T.StructField("walk_forward_folds", T.ArrayType(T.DoubleType())),
    T.StructField("rows_used", T.LongType()),
    T.StructField("disclaimer", T.StringType()),
])

PREDICTION_FIELDS = tuple(f.name for f in PREDICTION.fields)

TABLES = {
    "instruments": INSTRUMENTS,
    "price_points": PRICE_POINTS,
    "chart_payloads": CHART_PAYLOADS,
    "chart_responses": CHART_RESPONSES,
    "exchange_candles": EXCHANGE_CANDLES,
    "prediction_records": PREDICTION_RECORDS,
}
