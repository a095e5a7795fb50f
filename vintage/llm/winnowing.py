"""Document fingerprints by winnowing, as Spark expressions.

Every run of ``gram`` words is hashed, and of every window of ``window``
successive hashes the smallest is kept, the rightmost of equals, with its
position (Schleimer, Wilkerson and Aiken, 2003). Any passage of
``gram + window - 1`` words that two texts share therefore leaves a common hash.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAM = 4
WINDOW = 12
_PLACES = 24    # low bits of a fingerprint entry: the position, counted down from the largest


def fingerprint(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """The fingerprint of a text, an array of longs in the order of the text.

    Each entry holds a 40-bit hash above a 24-bit position (see :func:`hashes`
    and :func:`positions`). Words are runs of characters other than white
    space in lower case, cut after 12 characters, so that text without spaces
    has words too. Windows at the start of a text are as short as what precedes
    their end, so that short texts leave several hashes. A text of fewer words
    than a gram is one gram; null and blank texts have no entries. Positions are
    counted modulo 2**24, so only in texts of over 16 million words do they repeat.
    """
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\S{1,12}"), F.lit(0))
    last = (1 << _PLACES) - 1

    def grams_of(ws: Column) -> Column:
        # One number per gram: the smaller hash is smaller, and of equal hashes the later one.
        return F.transform(F.sequence(F.lit(1), F.greatest(F.size(ws) - gram + 1, F.lit(1))),
                           lambda i: F.shiftleft(F.shiftright(F.xxhash64(F.slice(ws, i, gram)), _PLACES), _PLACES)
                           + (last - i % (last + 1)))

    def least(grams: Column) -> Column:
        ends = F.sequence(F.lit(1), F.size(grams))
        return F.array_distinct(F.transform(ends, lambda i: F.array_min(
            F.slice(grams, F.greatest(i - window + 1, F.lit(1)), F.least(i, F.lit(window))))))

    # A one-element array binds each intermediate result to a name, so it is worked out once.
    kept = F.transform(F.transform(F.array(words), grams_of), least)[0]
    return F.when(F.coalesce(text, F.lit("")).rlike(r"\S"), kept).otherwise(F.array().cast("array<bigint>"))


def hashes(entries: Column) -> Column:
    """The distinct hashes of a fingerprint."""
    return F.array_distinct(F.transform(entries, lambda e: F.shiftright(e, _PLACES)))


def positions(entries: Column) -> Column:
    """The word, counted from 0, at which each entry's gram starts."""
    last = (1 << _PLACES) - 1
    return F.transform(entries, lambda e: last - e.bitwiseAND(F.lit(last)) - 1)


def likeness(one: Column, other: Column) -> Column:
    """Share of common hashes in all hashes of two fingerprints; 1 when both are empty."""
    common = F.size(F.array_intersect(hashes(one), hashes(other)))
    both = F.size(F.array_union(hashes(one), hashes(other)))
    return F.when(both == 0, 1.0).otherwise(common / both)


def written(entries: Column) -> Column:
    """A fingerprint as text: each entry in hexadecimal digits."""
    return F.array_join(F.transform(entries, lambda e: F.hex(e)), " ")
