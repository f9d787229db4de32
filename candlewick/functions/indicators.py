"""Technical indicators as window expressions over one series' candles.

All frames count rows, not time, so they reach across gaps.  A rolling value
is NULL until its frame holds ``n`` non-null inputs, and every division by
zero gives NULL.  Periods default to the classic ones (RSI 14, MACD 12/26/9,
Bollinger 20 x 2, ATR 14).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rolling(agg, c, n: int, w: Window) -> Column:
    """``agg`` over the last ``n`` rows, NULL until the frame holds ``n`` non-null values."""
    frame = w.rowsBetween(-(n - 1), 0)
    c = col(c)
    return F.when(F.count(c).over(frame) == n, agg(c).over(frame))


def pct_change(c, k: int, w: Window) -> Column:
    """``x_t / x_(t-k) - 1``; NULL on the first k rows and after a zero."""
    c = col(c)
    return F.try_divide(c, F.lag(c, k).over(w)) - 1


def relative_distance(c, ref) -> Column:
    """``(x - ref) / ref``."""
    c, ref = col(c), col(ref)
    return F.try_divide(c - ref, ref)


def rsi(close, w: Window, period: int = 14) -> Column:
    """Relative strength index with simple means of gains and losses.

    It is 50 while fewer than ``period`` deltas exist and whenever the mean
    loss is 0, so a series that only rises stays at 50.
    """
    close = col(close)
    delta = close - F.lag(close, 1).over(w)
    gain = F.when(delta.isNotNull(), F.greatest(delta, F.lit(0.0)))
    loss = F.when(delta.isNotNull(), F.greatest(-delta, F.lit(0.0)))
    rs = F.try_divide(rolling(F.avg, gain, period, w), rolling(F.avg, loss, period, w))
    return F.coalesce(100 - 100 / (1 + rs), F.lit(50.0))


def bollinger(close, w: Window, period: int = 20, num_std: float = 2.0) -> tuple[Column, Column]:
    """%B (0.5 when undefined) and band width (0 when undefined), unclamped."""
    close = col(close)
    sma = rolling(F.avg, close, period, w)
    sd = rolling(F.stddev_samp, close, period, w)
    lower = sma - num_std * sd
    band = 2 * num_std * sd
    pct_b = F.coalesce(F.try_divide(close - lower, band), F.lit(0.5))
    width = F.coalesce(F.try_divide(band, sma), F.lit(0.0))
    return pct_b, width


def true_range(high, low, close, w: Window) -> Column:
    """``max(high - low, |high - prev close|, |low - prev close|)``; ``high - low`` on the first row."""
    high, low, close = col(high), col(low), col(close)
    prev = F.lag(close, 1).over(w)
    return F.greatest(high - low, F.abs(high - prev), F.abs(low - prev))


def zscore(c, n: int, w: Window) -> Column:
    """``(x - mean) / sample std`` over the last ``n`` rows."""
    c = col(c)
    return F.try_divide(c - rolling(F.avg, c, n, w), rolling(F.stddev_samp, c, n, w))


# Older blocks of an exponential average must weigh less than this relative
# amount, which is below double precision.
EMA_NEGLIGIBLE = 1e-17


def ema_block_size(span: float) -> int:
    d = 1.0 - 2.0 / (span + 1.0)
    if d <= 0.0:
        return 1
    return int(math.ceil(math.log(EMA_NEGLIGIBLE) / math.log(d)))


def with_ema(df: DataFrame, outputs: dict[str, tuple[str, float]], keys=("symbol",),
             order: str = "open_time", pos: str = "_pos", block: int | None = None) -> DataFrame:
    """Add recursive exponential averages ``y_0 = x_0; y_t = (1-a) y_(t-1) + a x_t``, ``a = 2/(span+1)``.

    Spark has no recursive window function, so the recursion is unrolled:
    each series is cut into blocks of ``B`` rows, with ``B`` chosen so that
    ``(1-a)^B`` is below double precision.  Inside a block the average is a
    running sum of ``a x_i d^-j`` scaled by ``d^j`` (``d = 1-a``, ``j`` the
    position in the block), and the previous block's last value is carried in
    with weight ``d^(j+1)``; anything older weighs under 1e-17.  All steps are
    built-in window aggregates, so the work stays in the JVM and is linear in
    the series length.  ``pos`` holds the 0-based row position (added if
    missing), and the inputs must be non-null.  Passing the same ``block`` to
    several calls lets them share one block partitioning.
    """
    keys = list(keys)
    if pos not in df.columns:
        df = df.withColumn(pos, F.row_number().over(Window.partitionBy(*keys).orderBy(order)) - 1)
    spans = {name: float(span) for name, (_, span) in outputs.items()}
    block = block or max(ema_block_size(s) for s in spans.values())
    blk, j = f"{pos}_blk{block}", f"{pos}_j{block}"
    if blk not in df.columns:
        df = df.withColumn(blk, F.floor(F.col(pos) / F.lit(block))).withColumn(j, F.col(pos) - F.col(blk) * block)
    # The block number rises with the position, so ordering by (block, time)
    # is the series order, and it shares one sort with the block windows.
    w = Window.partitionBy(*keys).orderBy(blk, order)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    wb = Window.partitionBy(*keys, blk).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    # The recursion runs on deviations from the series' first value, which
    # keeps a constant series exactly constant and the sums well conditioned.
    staged = df.withColumns({f"_base_{name}": F.first(F.col(source)).over(upto)
                             for name, (source, _) in outputs.items()})
    local = {}
    for name, (source, span) in outputs.items():
        a = 2.0 / (float(span) + 1.0)
        d = 1.0 - a
        if d <= 0.0:
            continue
        if (block - 1) * -math.log(d) > 600:
            raise ValueError(f"span {span} is too short to share a block of {block} rows")
        dev = F.col(source) - F.col(f"_base_{name}")
        term = F.lit(a) * dev * F.pow(F.lit(d), -F.col(j))
        local[name] = F.pow(F.lit(d), F.col(j)) * F.sum(term).over(wb)
    staged = staged.withColumns({f"_local_{name}": e for name, e in local.items()})
    results = {}
    for name, (source, span) in outputs.items():
        if name not in local:
            results[name] = F.col(source)
            continue
        d = 1.0 - 2.0 / (float(span) + 1.0)
        lv = F.col(f"_local_{name}")
        carry = F.coalesce(F.last(F.when(F.col(j) == block - 1, lv), ignorenulls=True).over(before), F.lit(0.0))
        results[name] = F.col(f"_base_{name}") + lv + F.pow(F.lit(d), F.col(j) + 1) * carry
    staged = staged.withColumns(results)
    return staged.drop(*[f"_local_{n}" for n in local], *[f"_base_{n}" for n in outputs])
