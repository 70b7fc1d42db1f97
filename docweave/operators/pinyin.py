"""Romanization of Han tokens through a reading dictionary.

The dictionary has one row per (character, syllable) with a frequency. Each
Han token becomes the syllable with the highest frequency (ties go to the
smaller syllable); Han characters missing from the dictionary and all other
tokens pass through unchanged.

The readings are a constant of the plan, an array by code point. It holds one
syllable per character, so it cannot outgrow the Han script, and rows are
romanized where they lie, without a join.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def best_readings(dictionary: DataFrame) -> DataFrame:
    """One row per character: (ch, syllable) with the preferred reading."""
    return dictionary.groupBy("ch").agg(
        F.min_by("syllable", F.struct(F.negative(F.col("freq")), F.col("syllable"))).alias("syllable")
    )


@dataclass(frozen=True)
class Readings:
    """The preferred syllables of the characters from code point `first` on, as a JSON array."""

    first: int
    syllables: str

    @classmethod
    def of(cls, dictionary: DataFrame) -> Readings:
        # At most one row per character of the script.
        single = dictionary.filter(F.char_length("ch") == 1)
        rows = {ord(r["ch"]): r["syllable"] for r in best_readings(single).collect()}
        first = min(rows, default=0)
        return cls(first, json.dumps([rows.get(c) for c in range(first, max(rows, default=-1) + 1)]))

    def romanized(self, tokens: Column) -> Column:
        """The tokens with Han characters replaced by their readings; null stays null."""
        table = F.from_json(F.lit(self.syllables), "array<string>")
        return F.transform(tokens, lambda t: F.coalesce(F.get(table, F.ascii(t) - self.first), t))
