"""docweave: keyed, typed, analyzed and versioned document tables on Spark.

Declare each field of a record once (type, text analysis, copy targets, default
sort) and docweave turns source tables and change feeds into document tables:
it conforms records, sets bad rows aside with their reasons, derives token,
lower-case and pinyin variants of text, deduplicates by key and version,
applies upserts and deletes, publishes full rebuilds under a stable name and
reads search hits back as typed, highlighted records. Every step is a Spark
DataFrame or Structured Streaming plan; no search server is involved.
"""

__version__ = "0.1.0"
