"""Text analysis as column expressions.

Tokens of a text are, after Unicode lower-casing and in text order, every
maximal run of letters and digits that are not Han, and every Han character
on its own. Everything else (blanks including U+3000, punctuation, symbols,
combining marks) separates tokens. Repeats are kept and nothing is
normalized, so a decomposed accent splits a word.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One Han character (Unicode script Han).
HAN_CHAR = r"\p{IsHan}"
# A token: one Han character, or a run of non-Han letters and digits.
TOKEN_PATTERN = r"\p{IsHan}|[\p{L}\p{N}&&[^\p{IsHan}]]+"
# Zero-width tags that wrap a highlighted term: U+200B before, U+200C after.
HIGHLIGHT_PRE_TAG = "\u200b"
HIGHLIGHT_POST_TAG = "\u200c"


def lower_text(text: Column) -> Column:
    """The whole value lower-cased, blanks kept and nothing split."""
    return F.lower(text)


def tokens(text: Column) -> Column:
    """Standard analysis: lower-cased tokens in order; null for a null text."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def is_han_token(token: Column) -> Column:
    return token.rlike("^" + HAN_CHAR + "$")


def concat_tokens(*token_arrays: Column) -> Column:
    """Token arrays joined in order; a null array adds nothing."""
    return F.concat(*[F.coalesce(a, F.array().cast("array<string>")) for a in token_arrays])


def highlight_pattern(term_tokens: Column) -> Column:
    """Regex matching every occurrence of the given tokens in a raw text.

    A Han token matches its character anywhere; any other token matches
    case-insensitively when not preceded or followed by a letter or digit.
    """
    alternatives = F.transform(
        term_tokens,
        lambda t: F.when(is_han_token(t), F.concat(F.lit(r"\Q"), t, F.lit(r"\E"))).otherwise(
            F.concat(F.lit(r"(?<![\p{L}\p{N}])\Q"), t, F.lit(r"\E(?![\p{L}\p{N}])"))
        ),
    )
    return F.concat(F.lit("(?iu)"), F.array_join(alternatives, "|"))


def highlight(raw: Column, term_tokens: Column) -> Column:
    """The raw text with every occurrence of a term token wrapped in the tags."""
    pattern = highlight_pattern(term_tokens)
    tagged = F.regexp_replace(raw, pattern, F.lit(HIGHLIGHT_PRE_TAG + "$0" + HIGHLIGHT_POST_TAG))
    return F.when(F.coalesce(F.size(term_tokens), F.lit(0)) > 0, tagged).otherwise(raw)


def shares_token(doc_tokens: Column, term_tokens: Column) -> Column:
    """True when the two token arrays have an element in common."""
    return F.coalesce(F.arrays_overlap(doc_tokens, term_tokens), F.lit(False))
