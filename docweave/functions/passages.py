"""The passage of a text that holds most of the searched words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from docweave.functions.analysis import HIGHLIGHT_POST_TAG, HIGHLIGHT_PRE_TAG, TOKEN_PATTERN
from docweave.functions.nested import evaluated_once


def _fullest(places: Column, n: int) -> Column:
    """The most of the ascending `places` within `n` consecutive ones, and the last of the earliest such stretch.

    One more place than before fits only if the one that many back is near enough, so each place is looked at once.
    """

    def step(seen: Column, place: Column) -> Column:
        more = F.get(places, seen.n - seen.most) > place - n
        return F.struct(
            (seen.n + 1).alias("n"), F.when(more, seen.most + 1).otherwise(seen.most).alias("most"),
            F.when(more, place).otherwise(seen.end).alias("end"),
        )

    return F.aggregate(places, F.struct(F.lit(0).alias("n"), F.lit(0).alias("most"), F.lit(-1).alias("end")), step)


def best_passage(raw: Column, term_tokens: Column, n: int) -> Column:
    """fragment and n_matches of the first `n` consecutive tokens with most matches.

    The fragment is the text from the first to the last of these tokens, with the searched ones in highlight
    tags; null, with 0 matches, where the text has none of them.
    """

    def found(tokens: Column) -> Column:
        wanted = lambda t: F.array_contains(term_tokens, F.lower(t))
        places = F.array_compact(F.transform(tokens, lambda t, i: F.when(wanted(t), i)))
        tagged = lambda t: F.when(wanted(t), F.concat(F.lit(HIGHLIGHT_PRE_TAG), t, F.lit(HIGHLIGHT_POST_TAG))).otherwise(t)

        def cut(best: Column) -> Column:
            first = F.greatest(best.end - (n - 1), F.lit(0))
            # The text before each token.
            between = F.slice(F.split(raw, TOKEN_PATTERN, -1), first + 1, F.lit(n))
            parts = F.zip_with(
                F.slice(tokens, first + 1, F.lit(n)), F.transform(between, lambda b, i: F.when(i > 0, b).otherwise("")),
                lambda t, b: F.concat(b, tagged(t)),
            )
            text = F.array_join(parts, "")
            return F.struct(F.when(best.most > 0, text).alias("fragment"), best.most.alias("n_matches"))

        return evaluated_once(evaluated_once(places, lambda p: _fullest(p, n)), cut)

    raw = F.coalesce(raw, F.lit(""))
    return evaluated_once(F.regexp_extract_all(raw, F.lit(TOKEN_PATTERN), 0), found)
