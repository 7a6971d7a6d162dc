"""Column helpers for work on words and lines, all built from Spark functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, vertical tab, form feed, return.
BLANKS = " \t\n\x0b\f\r"
_GAPS = r"[ \t-\r]+"
# Everything in ASCII that is neither letter nor digit.
_NON_WORD = r"[\x00-/:-@\[-`{-\x7f]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once per row.

    A lambda inside a higher-order function would otherwise compute an outer
    expression again for every element.
    """
    return F.transform(F.array(value), body)[0]


def blank_words(text: Column) -> Column:
    """The words of a text between white space; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _GAPS), "")


def plain_words(text: Column) -> Column:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters.

    The Kelvin sign is masked first: ``lower`` would turn it into an ASCII k.
    """
    folded = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("°")))
    return F.array_remove(F.split(folded, _NON_WORD), "")


def shingle_hashes(words: Column, size: int) -> Column:
    """64-bit hash of every run of ``size`` words, in order; empty for fewer words."""
    def rolled(w: Column) -> Column:
        starts = F.slice(w, 1, F.greatest(F.size(w) - (size - 1), F.lit(0)))
        return F.transform(starts, lambda x, i: F.xxhash64(
            x, *[F.get(w, i + k) for k in range(1, size)]))
    return let(F.transform(words, lambda w: F.xxhash64(w)), rolled)
