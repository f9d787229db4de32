"""candlewick: price and volume time-series analytics on Apache Spark.

Raw price points and landed market-chart payloads become de-duplicated ticks,
OHLCV candles of an adaptively chosen width, 28 technical features with a
next-candle label, walk-forward validated classifiers and a published
up/down forecast per instrument.  Every operator is a ``DataFrame -> DataFrame``
function over many series keyed by ``symbol``; the modules are

* ``sources``    - declared-schema readers and writers for the landed tables,
* ``functions``  - column expressions (indicators, parsing, formatting),
* ``operators``  - reusable DataFrame operators (ticks, candles, ladder, merges),
* ``plans``      - named jobs that read a folder of tables and return a result,
* ``streaming``  - Structured Streaming versions of the refresh jobs.
"""

from candlewick.schemas import FEATURES

__all__ = ["FEATURES"]

