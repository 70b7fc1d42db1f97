"""Document keys.

A document key is the declared key field as text. Keys longer than
`MAX_KEY_BYTES` UTF-8 bytes are replaced by the lower-case hex SHA-256 of
their bytes, so that source rows, change rows and delete requests that name
the same long key always land on the same document.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Longest key, in UTF-8 bytes, that is kept as it is.
MAX_KEY_BYTES = 512


def doc_key(key: Column) -> Column:
    """The document key of a key value; null when the value is null."""
    text = key.cast("string")
    return F.when(text.isNull(), F.lit(None).cast("string")).when(
        F.octet_length(text) <= MAX_KEY_BYTES, text
    ).otherwise(F.sha2(text, 256))
