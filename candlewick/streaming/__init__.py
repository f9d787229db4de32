"""Structured Streaming versions of the candle and forecast refresh jobs."""
