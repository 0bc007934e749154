"""feedlake: a Spark-native market-data pipeline.

Stock quotes, news articles and FX rates are landed as raw messages
(bronze), refined into typed, deduplicated event-time tables (silver), and
aggregated into 5-minute price windows joined with market-wide news
sentiment (gold), with staging views, catalog registration and
data-quality checks on top.  Every stage runs as a batch job and, where it
makes sense, as a Structured Streaming query over the same operators.
"""

__version__ = "0.1.0"
