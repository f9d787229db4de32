"""Each query with reference SQL returns the same rows as DuckDB over the same tables."""

import duckdb
import numpy as np
import pandas as pd
import pytest

from candlewick.plans import features, quality, reference_sql, series

PLANS = {
    "price_ticks": series.price_ticks, "ohlcv_candles": series.ohlcv_candles, "coverage": series.coverage,
    "candle_gaps": series.candle_gaps, "daily_rollup": series.daily_rollup,
    "candle_position": series.candle_position, "history_cap": series.history_cap,
    "detected_interval": series.detected_interval, "requested_width": series.requested_width,
    "quote_24h": series.quote_24h, "top_movers": series.top_movers, "lookback_window": series.lookback_window,
    "tick_quality_report": quality.tick_quality_report, "point_quarantine": quality.point_quarantine,
    "feed_freshness": quality.feed_freshness, "returns": features.returns, "sma_distance": features.sma_distance,
    "ema": features.ema, "ema_distance": features.ema_distance, "rsi": features.rsi, "macd": features.macd,
    "bollinger": features.bollinger, "volatility": features.volatility, "atr": features.atr,
    "volume_features": features.volume_features, "candle_shape": features.candle_shape,
    "calendar_features": features.calendar_features, "next_label": features.next_label,
}
TABLES = ("price_points", "instruments")


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def normalize(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = pd.to_datetime(out[c], utc=True).dt.tz_localize(None).astype("datetime64[us]")
    return out.sort_values(list(out.columns[:2])).reset_index(drop=True)


def assert_same(got: pd.DataFrame, want: pd.DataFrame):
    assert list(got.columns) == list(want.columns)
    got, want = normalize(got), normalize(want)
    assert len(got) == len(want)
    for c in got.columns:
        g, w = got[c], want[c]
        if pd.api.types.is_float_dtype(w) or pd.api.types.is_float_dtype(g):
            g, w = g.astype(float).to_numpy(), w.astype(float).to_numpy()
            assert np.array_equal(np.isnan(g), np.isnan(w)), c
            ok = ~np.isnan(w)
            np.testing.assert_allclose(g[ok], w[ok], rtol=1e-7, atol=1e-9, err_msg=c)
        else:
            assert (g.astype(object).where(g.notna(), None).tolist()
                    == w.astype(object).where(w.notna(), None).tolist()), c


@pytest.mark.parametrize("name", sorted(PLANS))
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, folder, name):
    d = request.getfixturevalue(folder)
    got = PLANS[name](spark, d).toPandas()
    want = duck(d, reference_sql.all_sql()[name])
    assert_same(got, want)
