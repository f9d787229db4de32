"""DuckDB SQL stating what several queries return, over views named after the landed tables.

Used by the test suite as an independent check of the Spark plans.  Doubles
are compared with a tolerance by the tests, so the SQL leaves them unrounded.
"""

# Ticks: one row per (symbol, millisecond), the smallest point_id wins; NaN counts as NULL.
PRICE_TICKS_SQL = """
SELECT symbol, epoch_ms(point_ms) AS timestamp,
       arg_min_null(CASE WHEN isnan(price) THEN NULL ELSE price END, point_id) AS price,
       arg_min_null(CASE WHEN isnan(volume) THEN NULL ELSE volume END, point_id) AS volume,
       min(point_id) AS point_id
FROM price_points WHERE point_ms IS NOT NULL
GROUP BY symbol, point_ms
"""


def candles_sql(width_minutes: int) -> str:
    """OHLCV candles of the ticks above, epoch-aligned buckets of ``width_minutes``."""
    w = int(width_minutes) * 60000
    return f"""
WITH t AS ({PRICE_TICKS_SQL}),
b AS (SELECT symbol, epoch_ms(timestamp) AS ms, epoch_ms(timestamp) - (epoch_ms(timestamp) % {w}) AS start,
             price, volume FROM t)
SELECT symbol, epoch_ms(start) AS open_time,
       arg_min(price, ms) FILTER (WHERE price IS NOT NULL) AS open,
       max(price) AS high, min(price) AS low,
       arg_max(price, ms) FILTER (WHERE price IS NOT NULL) AS close,
       coalesce(sum(volume), 0.0) AS volume,
       epoch_ms(start + {w} - 1) AS close_time,
       0::BIGINT AS num_trades,
       coalesce(sum(volume), 0.0) * 0.5 AS taker_buy_base,
       coalesce(sum(volume), 0.0) * 0.5 * arg_max(price, ms) FILTER (WHERE price IS NOT NULL) AS taker_buy_quote
FROM b GROUP BY symbol, start HAVING count(price) > 0
"""


HOURLY_CANDLES_SQL = candles_sql(60)
QUARTER_HOUR_CANDLES_SQL = candles_sql(15)

COVERAGE_SQL = f"""
SELECT symbol, count(*) AS candles, min(open_time) AS first_open_time, max(open_time) AS last_open_time
FROM ({HOURLY_CANDLES_SQL}) GROUP BY symbol
"""

CANDLE_GAPS_SQL = f"""
WITH c AS (SELECT symbol, open_time, lead(open_time) OVER (PARTITION BY symbol ORDER BY open_time) AS nxt
           FROM ({HOURLY_CANDLES_SQL}))
SELECT symbol, open_time AS gap_after, nxt AS gap_before,
       ((epoch_ms(nxt) - epoch_ms(open_time)) // 3600000 - 1)::BIGINT AS missing_buckets
FROM c WHERE nxt IS NOT NULL AND epoch_ms(nxt) - epoch_ms(open_time) > 3600000
"""

DAILY_ROLLUP_SQL = f"""
WITH c AS (SELECT *, epoch_ms(open_time) - (epoch_ms(open_time) % 86400000) AS day FROM ({HOURLY_CANDLES_SQL}))
SELECT symbol, epoch_ms(day) AS open_time, arg_min(open, open_time) AS open, max(high) AS high,
       min(low) AS low, arg_max(close, open_time) AS close, sum(volume) AS volume,
       epoch_ms(day + 86400000 - 1) AS close_time, sum(num_trades)::BIGINT AS num_trades,
       sum(taker_buy_base) AS taker_buy_base, sum(taker_buy_quote) AS taker_buy_quote
FROM c GROUP BY symbol, day
"""

CANDLE_POSITION_SQL = f"""
SELECT symbol, open_time, (row_number() OVER (PARTITION BY symbol ORDER BY open_time) - 1)::BIGINT AS position
FROM ({HOURLY_CANDLES_SQL})
"""

HISTORY_CAP_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY open_time DESC) AS rn FROM ({QUARTER_HOUR_CANDLES_SQL}))
WHERE rn <= 6000
"""

DETECTED_INTERVAL_SQL = f"""
WITH c AS (SELECT symbol, open_time, row_number() OVER (PARTITION BY symbol ORDER BY open_time) AS rn,
                  lead(open_time) OVER (PARTITION BY symbol ORDER BY open_time) AS nxt,
                  count(*) OVER (PARTITION BY symbol) AS n
           FROM ({HISTORY_CAP_SQL}))
SELECT symbol, n::BIGINT AS candles, 15 AS candle_minutes,
       coalesce(((epoch_ms(nxt) - epoch_ms(open_time)) // 60000)::INT, 15) AS interval_minutes
FROM c WHERE rn = 1
"""

REQUESTED_WIDTH_SQL = """
SELECT symbol, requested_interval,
       CASE WHEN requested_interval LIKE '%m' THEN try_cast(trim(regexp_extract(requested_interval, '^(.*).$', 1)) AS INT)
            WHEN requested_interval LIKE '%h' THEN try_cast(trim(regexp_extract(requested_interval, '^(.*).$', 1)) AS INT) * 60
            ELSE 15 END AS candle_minutes
FROM instruments
"""

QUOTE_24H_SQL = f"""
WITH t AS (SELECT * FROM ({PRICE_TICKS_SQL}) WHERE price IS NOT NULL),
l AS (SELECT symbol, max(timestamp) AS as_of, arg_max(price, timestamp) AS price FROM t GROUP BY symbol),
o AS (SELECT t.symbol, arg_max(t.price, t.timestamp) AS price_then FROM t JOIN l USING (symbol)
      WHERE t.timestamp <= l.as_of - INTERVAL 24 HOURS GROUP BY t.symbol)
SELECT l.symbol, l.as_of, l.price, o.price_then,
       100 * (l.price / nullif(o.price_then, 0) - 1) AS change_24h_pct
FROM l LEFT JOIN o USING (symbol)
"""

TOP_MOVERS_SQL = f"""
SELECT (row_number() OVER (ORDER BY change_24h_pct DESC, symbol))::INT AS rank, symbol, price, change_24h_pct
FROM ({QUOTE_24H_SQL}) WHERE change_24h_pct IS NOT NULL
ORDER BY change_24h_pct DESC, symbol LIMIT 10
"""

LOOKBACK_WINDOW_SQL = f"""
WITH t AS ({PRICE_TICKS_SQL}), l AS (SELECT symbol, max(timestamp) AS as_of FROM t GROUP BY symbol)
SELECT t.* FROM t JOIN l USING (symbol)
WHERE t.timestamp > l.as_of - INTERVAL 2 DAYS AND t.timestamp <= l.as_of
"""

TICK_QUALITY_SQL = """
WITH p AS (SELECT point_id, any_value(symbol) AS symbol, any_value(point_ms) AS point_ms, any_value(price) AS price,
                  any_value(volume) AS volume, any_value(received_at) AS received_at, count(*) AS copies
           FROM price_points GROUP BY point_id)
SELECT symbol, sum(copies)::BIGINT AS rows, count(*)::BIGINT AS points, (sum(copies) - count(*))::BIGINT AS redeliveries,
       (count(point_ms) - count(DISTINCT point_ms))::BIGINT AS corrections,
       count(*) FILTER (WHERE point_ms IS NULL) AS no_time,
       count(*) FILTER (WHERE price IS NULL OR isnan(price)) AS no_price,
       count(*) FILTER (WHERE price <= 0 AND NOT isnan(price)) AS bad_price,
       count(*) FILTER (WHERE volume IS NULL OR isnan(volume)) AS no_volume,
       count(*) FILTER (WHERE volume = 0) AS zero_volume,
       count(*) FILTER (WHERE point_ms IS NOT NULL AND epoch_us(received_at) > (point_ms + 3600000) * 1000) AS late,
       epoch_ms(min(point_ms)) AS first_time, epoch_ms(max(point_ms)) AS last_time
FROM p GROUP BY symbol
"""

POINT_QUARANTINE_SQL = """
WITH p AS (SELECT point_id, any_value(symbol) AS symbol, any_value(point_ms) AS point_ms, any_value(price) AS price
           FROM price_points GROUP BY point_id),
f AS (SELECT symbol, point_ms, min(point_id) AS first_id FROM p WHERE point_ms IS NOT NULL GROUP BY symbol, point_ms),
r AS (SELECT p.point_id, p.symbol, p.point_ms,
             CASE WHEN p.point_ms IS NULL THEN 'no_time'
                  WHEN p.point_id > f.first_id THEN 'superseded'
                  WHEN p.price IS NULL OR isnan(p.price) THEN 'no_price'
                  WHEN p.price <= 0 THEN 'bad_price' END AS reason
      FROM p LEFT JOIN f ON p.symbol = f.symbol AND p.point_ms = f.point_ms)
SELECT * FROM r WHERE reason IS NOT NULL
"""

FEED_FRESHNESS_SQL = """
WITH p AS (SELECT point_id, any_value(symbol) AS symbol, any_value(point_ms) AS point_ms,
                  any_value(received_at) AS received_at
           FROM price_points WHERE point_ms IS NOT NULL GROUP BY point_id),
n AS (SELECT max(point_ms) AS now FROM p)
SELECT symbol, epoch_ms(max(point_ms)) AS last_point, max(received_at) AS last_received,
       ((any_value(n.now) - max(point_ms)) // 60000)::BIGINT AS staleness_minutes,
       avg(CASE WHEN epoch_us(received_at) > (point_ms + 3600000) * 1000 THEN 1.0 ELSE 0.0 END) AS late_share
FROM p, n GROUP BY symbol
"""

# Per-candle indicators over hourly candles, row-based frames guarded by full counts.
_W = "OVER (PARTITION BY symbol ORDER BY open_time ROWS BETWEEN {n} PRECEDING AND CURRENT ROW)"


def _full(agg: str, x: str, n: int) -> str:
    frame = _W.format(n=n - 1)
    return f"CASE WHEN count({x}) {frame} = {n} THEN {agg}({x}) {frame} END"


INDICATORS_SQL = f"""
WITH c AS ({HOURLY_CANDLES_SQL}),
d AS (SELECT *, close - lag(close) OVER (PARTITION BY symbol ORDER BY open_time) AS delta,
             lag(close) OVER (PARTITION BY symbol ORDER BY open_time) AS prev_close,
             list(close) OVER (PARTITION BY symbol ORDER BY open_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hist
      FROM c),
e AS (SELECT *, CASE WHEN delta IS NOT NULL THEN greatest(delta, 0) END AS gain,
             CASE WHEN delta IS NOT NULL THEN greatest(-delta, 0) END AS loss,
             greatest(high - low, abs(high - prev_close), abs(low - prev_close)) AS tr,
             close / nullif(prev_close, 0) - 1 AS ret_1,
             list_reduce(hist, lambda y, x: y * (1 - 2.0 / 13) + x * (2.0 / 13)) AS ema_12,
             list_reduce(hist, lambda y, x: y * (1 - 2.0 / 27) + x * (2.0 / 27)) AS ema_26
      FROM d),
m AS (SELECT *, ema_12 - ema_26 AS macd_line,
             list(ema_12 - ema_26) OVER (PARTITION BY symbol ORDER BY open_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mhist
      FROM e)
SELECT symbol, open_time,
  ret_1,
  close / nullif(lag(close, 3) OVER (PARTITION BY symbol ORDER BY open_time), 0) - 1 AS ret_3,
  close / nullif(lag(close, 6) OVER (PARTITION BY symbol ORDER BY open_time), 0) - 1 AS ret_6,
  close / nullif(lag(close, 12) OVER (PARTITION BY symbol ORDER BY open_time), 0) - 1 AS ret_12,
  (close - {_full('avg', 'close', 5)}) / nullif({_full('avg', 'close', 5)}, 0) AS dist_sma_5,
  (close - {_full('avg', 'close', 10)}) / nullif({_full('avg', 'close', 10)}, 0) AS dist_sma_10,
  (close - {_full('avg', 'close', 20)}) / nullif({_full('avg', 'close', 20)}, 0) AS dist_sma_20,
  (close - {_full('avg', 'close', 50)}) / nullif({_full('avg', 'close', 50)}, 0) AS dist_sma_50,
  ema_12, ema_26,
  (close - ema_12) / nullif(ema_12, 0) AS dist_ema_12,
  (close - ema_26) / nullif(ema_26, 0) AS dist_ema_26,
  coalesce(100 - 100 / (1 + {_full('avg', 'gain', 14)} / nullif({_full('avg', 'loss', 14)}, 0)), 50) AS rsi_14,
  macd_line,
  list_reduce(mhist, lambda y, x: y * (1 - 2.0 / 10) + x * (2.0 / 10)) AS macd_signal,
  macd_line - list_reduce(mhist, lambda y, x: y * (1 - 2.0 / 10) + x * (2.0 / 10)) AS macd_hist,
  macd_line / nullif(close, 0) AS macd_norm,
  coalesce((close - ({_full('avg', 'close', 20)} - 2 * {_full('stddev_samp', 'close', 20)}))
           / nullif(4 * {_full('stddev_samp', 'close', 20)}, 0), 0.5) AS bb_pct_b,
  coalesce(4 * {_full('stddev_samp', 'close', 20)} / nullif({_full('avg', 'close', 20)}, 0), 0) AS bb_width,
  {_full('stddev_samp', 'ret_1', 10)} AS volatility_10,
  {_full('stddev_samp', 'ret_1', 30)} AS volatility_30,
  {_full('avg', 'tr', 14)} / nullif(close, 0) AS atr_14,
  volume / nullif(lag(volume) OVER (PARTITION BY symbol ORDER BY open_time), 0) - 1 AS volume_chg,
  (volume - {_full('avg', 'volume', 20)}) / nullif({_full('stddev_samp', 'volume', 20)}, 0) AS volume_z_20,
  taker_buy_base / nullif(volume, 0) AS taker_buy_ratio,
  (close - open) / nullif(open, 0) AS body_pct,
  (high - greatest(open, close)) / nullif(close, 0) AS upper_wick,
  (least(open, close) - low) / nullif(close, 0) AS lower_wick,
  (high - low) / nullif(close, 0) AS high_low_range,
  sin(2 * pi() * (hour(open_time) + minute(open_time) / 60.0) / 24) AS hour_sin,
  cos(2 * pi() * (hour(open_time) + minute(open_time) / 60.0) / 24) AS hour_cos,
  (isodow(open_time) - 1)::INT AS day_of_week,
  CASE WHEN lead(close) OVER (PARTITION BY symbol ORDER BY open_time) > close THEN 1 ELSE 0 END AS target_up,
  lead(close) OVER (PARTITION BY symbol ORDER BY open_time) IS NOT NULL AS label_known
FROM m
"""


def _select(cols: str) -> str:
    return f"SELECT symbol, open_time, {cols} FROM ({INDICATORS_SQL})"


RETURNS_SQL = _select("ret_1, ret_3, ret_6, ret_12")
SMA_DISTANCE_SQL = _select("dist_sma_5, dist_sma_10, dist_sma_20, dist_sma_50")
EMA_SQL = _select("ema_12, ema_26")
EMA_DISTANCE_SQL = _select("dist_ema_12, dist_ema_26")
RSI_SQL = _select("rsi_14")
MACD_SQL = _select("macd_line, macd_signal, macd_hist, macd_norm")
BOLLINGER_SQL = _select("bb_pct_b, bb_width")
VOLATILITY_SQL = _select("volatility_10, volatility_30")
ATR_SQL = _select("atr_14")
VOLUME_FEATURES_SQL = _select("volume_chg, volume_z_20, taker_buy_ratio")
CANDLE_SHAPE_SQL = _select("body_pct, upper_wick, lower_wick, high_low_range")
CALENDAR_FEATURES_SQL = _select("hour_sin, hour_cos, day_of_week")
NEXT_LABEL_SQL = _select("target_up, label_known")


def all_sql() -> dict[str, str]:
    """Reference SQL per query name."""
    return {
        "price_ticks": PRICE_TICKS_SQL,
        "ohlcv_candles": HOURLY_CANDLES_SQL,
        "coverage": COVERAGE_SQL,
        "candle_gaps": CANDLE_GAPS_SQL,
        "daily_rollup": DAILY_ROLLUP_SQL,
        "candle_position": CANDLE_POSITION_SQL,
        "history_cap": HISTORY_CAP_SQL,
        "detected_interval": DETECTED_INTERVAL_SQL,
        "requested_width": REQUESTED_WIDTH_SQL,
        "quote_24h": QUOTE_24H_SQL,
        "top_movers": TOP_MOVERS_SQL,
        "lookback_window": LOOKBACK_WINDOW_SQL,
        "tick_quality_report": TICK_QUALITY_SQL,
        "point_quarantine": POINT_QUARANTINE_SQL,
        "feed_freshness": FEED_FRESHNESS_SQL,
        "returns": RETURNS_SQL,
        "sma_distance": SMA_DISTANCE_SQL,
        "ema": EMA_SQL,
        "ema_distance": EMA_DISTANCE_SQL,
        "rsi": RSI_SQL,
        "macd": MACD_SQL,
        "bollinger": BOLLINGER_SQL,
        "volatility": VOLATILITY_SQL,
        "atr": ATR_SQL,
        "volume_features": VOLUME_FEATURES_SQL,
        "candle_shape": CANDLE_SHAPE_SQL,
        "calendar_features": CALENDAR_FEATURES_SQL,
        "next_label": NEXT_LABEL_SQL,
    }
