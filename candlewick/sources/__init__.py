"""Readers and writers for landed tables, candle exports and forecast files."""
