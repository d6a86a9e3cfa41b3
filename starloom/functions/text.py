"""Whitespace trimming, blank checks and natural key construction."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    lower,
    sha2,
    substring,
    to_json,
    unhex,
    when,
)

# Unicode whitespace and the four information separators. Spark's trim only removes spaces.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Regex matching zero or more of the same characters.
PADDING_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]*+"

KEY_SEPARATOR = "|"


def strip_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing whitespace, preserving nulls."""
    text = col(text) if isinstance(text, str) else text
    # Fast path: most values start and end with visible ASCII, and checking is cheaper than a trim.
    last_byte = substring(text.cast("binary"), -1, 1).cast("string")
    is_trimmed = text.between("!", "~") & last_byte.between("!", "~")
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITE_SPACE)))


def or_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or only whitespace."""
    return or_empty(strip_whitespace(text)) == ""


@cache
def normalized(column: str) -> Column:
    """Normalize a column for use in a key: strip, lowercase and treat null as empty."""
    return or_empty(lower(strip_whitespace(column)))


@cache
def natural_key(*columns: str) -> Column:
    """Build a natural key by concatenating the normalized columns with ``|``.

    The separator is not escaped, so ``(a|b, c)`` and ``(a, b|c)`` collide. Stored registries
    depend on this; ``audits.identity.find_separator_collisions`` finds the affected members.
    """
    return concat_ws(KEY_SEPARATOR, *map(normalized, columns))


def is_blank_key(key: Column, num_fields: Column) -> Column:
    """Check whether all fields of a natural key were blank, leaving only the separators."""
    return length(key) == num_fields - 1


def fingerprint(*columns: str) -> Column:
    """Return a 32-byte SHA-256 hash of the columns. Nulls and empty strings hash differently."""
    return unhex(sha2(to_json(array(*columns)), 256))
