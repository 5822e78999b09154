"""Formatting rules of the flat profile record."""

from pyspark.sql import Column, functions as F

# The producer's f-strings continue over a line break, so the indentation of
# the next source line ends up inside the value: 27 spaces between first and
# last name, 26 spaces after the comma of the street address.
NAME_GAP = " " * 27
STREET_GAP = " " * 26

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction) and an optional exponent.  Used to accept coordinate texts the way
# a plain float parser does, without Spark's extra forms such as "1.5d".
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# Surrounding white space in any script (Java regex, Unicode classes on).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_space(col: Column) -> Column:
    """Remove leading and trailing white space (Unicode aware)."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def full_name(title: Column, first: Column, last: Column, gap: str = NAME_GAP) -> Column:
    """``title + '. ' + first + gap + last``; NULL when any part is NULL."""
    return F.concat(title, F.lit(". "), first, F.lit(gap), last)


def street_address(number: Column, name: Column, gap: str = STREET_GAP) -> Column:
    """``number + ',' + gap + name``; NULL when either part is NULL."""
    return F.concat(number.cast("string"), F.lit(","), F.lit(gap), name)


def parse_decimal(text: Column) -> Column:
    """Parse a coordinate text to DOUBLE after trimming white space.

    Accepts a sign, decimals and an exponent; anything else (including empty
    text, ``abc`` and Spark-only suffix forms) gives NULL instead of failing,
    independent of the session's ANSI setting."""
    t = strip_space(text)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))
