"""Expected values of the features of one candle, each worked out on its own from the candles up to it."""

import math
from statistics import mean, stdev

from candlewick.schemas import FEATURES

NONE = math.nan


def ratio(a, b):
    return a / b if b else NONE


def weighted_close(values, span):
    """The exponential average written out as a weighted sum: the first value keeps what is left."""
    keep, last = 1 - 2 / (span + 1), len(values) - 1
    return keep**last * values[0] + (1 - keep) * sum(keep ** (last - i) * values[i] for i in range(1, last + 1))


def expected(candles, names=FEATURES):
    """Features of the last of ``candles`` (dicts in time order); NaN where history is too short."""
    now, close, volume = candles[-1], [c["close"] for c in candles], [c["volume"] for c in candles]
    n, price = len(candles), candles[-1]["close"]

    def change(values, back):
        return ratio(values[-1], values[-1 - back]) - 1 if len(values) > back else NONE

    def from_mean(size):
        return ratio(price, mean(close[-size:])) - 1 if n >= size else NONE

    def spread_of_returns(size):
        return stdev(change(close[: i + 1], 1) for i in range(n - size, n)) if n > size else NONE

    def rsi():
        moves = [b - a for a, b in zip(close[-15:], close[-14:])] if n > 14 else []
        up, down = sum(m for m in moves if m > 0), -sum(m for m in moves if m < 0)
        return 100 * up / (up + down) if down else 50.0

    def macd(upto):
        return weighted_close(close[:upto], 12) - weighted_close(close[:upto], 26)

    def true_range(i):
        around = [close[i - 1]] if i else []
        return max([candles[i]["high"], *around]) - min([candles[i]["low"], *around])

    band = 4 * stdev(close[-20:]) if n >= 20 else 0
    hour = 2 * math.pi * (now["open_time"].hour + now["open_time"].minute / 60) / 24
    rules = {
        **{f"ret_{k}": lambda k=k: change(close, k) for k in (1, 3, 6, 12)},
        **{f"dist_sma_{k}": lambda k=k: from_mean(k) for k in (5, 10, 20, 50)},
        **{f"dist_ema_{k}": lambda k=k: ratio(price, weighted_close(close, k)) - 1 for k in (12, 26)},
        "rsi_14": rsi,
        "macd_hist": lambda: macd(n) - weighted_close([macd(i) for i in range(1, n + 1)], 9),
        "macd_norm": lambda: ratio(macd(n), price),
        "bb_pct_b": lambda: 0.5 + (price - mean(close[-20:])) / band if band else 0.5,
        "bb_width": lambda: band / mean(close[-20:]),
        "volatility_10": lambda: spread_of_returns(10),
        "volatility_30": lambda: spread_of_returns(30),
        "atr_14": lambda: mean(true_range(i) for i in range(n - 14, n)) / price if n >= 14 else NONE,
        "volume_chg": lambda: change(volume, 1),
        "volume_z_20": lambda: ratio(volume[-1] - mean(volume[-20:]), stdev(volume[-20:])) if n >= 20 else NONE,
        "taker_buy_ratio": lambda: ratio(now["taker_buy_base"], now["volume"]),
        "body_pct": lambda: now["close"] / now["open"] - 1,
        "upper_wick": lambda: (now["high"] - max(now["open"], price)) / price,
        "lower_wick": lambda: (min(now["open"], price) - now["low"]) / price,
        "high_low_range": lambda: (now["high"] - now["low"]) / price,
        "hour_sin": lambda: math.sin(hour),
        "hour_cos": lambda: math.cos(hour),
        "day_of_week": lambda: now["open_time"].weekday(),
    }
    return {name: rules[name]() for name in names}
