"""Column-level building blocks: keys, scalar coercion, text analysis, JSON.

Everything here returns a `pyspark.sql.Column` made of built-in Spark
expressions, so it stays inside whole-stage code generation.
"""

from docweave.functions.keys import MAX_KEY_BYTES, doc_key
from docweave.functions.scalars import (
    boolean_or_null,
    date_or_null,
    double_or_null,
    float_or_null,
    integer_or_null,
    trim_blanks,
)
from docweave.functions.analysis import (
    HAN_CHAR,
    TOKEN_PATTERN,
    lower_text,
    tokens,
)

__all__ = [
    "MAX_KEY_BYTES",
    "doc_key",
    "boolean_or_null",
    "date_or_null",
    "double_or_null",
    "float_or_null",
    "integer_or_null",
    "trim_blanks",
    "HAN_CHAR",
    "TOKEN_PATTERN",
    "lower_text",
    "tokens",
]
