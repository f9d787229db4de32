"""Small value-cleaning and parsing expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL, so that missing values have one representation."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def epoch_ms_to_timestamp(c: Column | str) -> Column:
    """Epoch milliseconds to a UTC timestamp."""
    c = F.col(c) if isinstance(c, str) else c
    return F.timestamp_millis(c)


def requested_minutes(text: Column | str) -> Column:
    """Candle width in minutes from an interval text such as ``15m`` or ``4h``.

    ``Nm`` is N minutes and ``Nh`` is 60 N; any other suffix, and NULL, mean
    15.  The number is read after trimming spaces; an unreadable number gives
    NULL.
    """
    s = F.col(text) if isinstance(text, str) else text
    lead = F.trim(F.regexp_extract(s, r"^(.*).$", 1))
    as_int = lead.try_cast("int")
    return (F.when(s.endswith("m"), as_int)
            .when(s.endswith("h"), as_int * 60)
            .otherwise(F.lit(15))
            .cast("int"))


# Text forms of candle times in supplied exports: date and time separated by a
# space or 'T', an optional fraction of up to six digits, then +00:00 or Z.
CANDLE_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss[.SSSSSS]XXX"
CANDLE_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(\+00:00|Z)$"


def parse_candle_time(text: Column | str) -> Column:
    """Text candle time to a UTC timestamp at millisecond precision, NULL if unreadable."""
    s = F.col(text) if isinstance(text, str) else text
    normal = F.regexp_replace(F.regexp_replace(s, "T", " "), "Z$", "+00:00")
    ts = F.try_to_timestamp(normal, F.lit(CANDLE_TIME_PATTERN))
    return F.when(s.rlike(CANDLE_TIME_SHAPE), F.timestamp_millis(F.unix_millis(ts)))
