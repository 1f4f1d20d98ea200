"""Tokenisers and token filters as JVM-side Column expressions.

All of them work on ``array<string>`` columns with Spark's higher-order
functions, so they stay inside whole-stage code generation and never call
Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII white-space characters that separate words in a text file:
# space, tab, line feed, vertical tab, form feed and carriage return.
ASCII_WHITESPACE = "[ \\t\\n\\x0B\\f\\r]+"

# Characters outside ASCII letters, digits and underscore: the sentence
# tokeniser's separators (the meaning of \W without Unicode classes).
NON_WORD = "[^a-z0-9_]+"

# A token whose every UTF-16 code unit is a letter: letters of the Basic
# Multilingual Plane only, anchored at the very end (\z, not $).
BMP_LETTERS_ONLY = "^[\\p{L}&&[\\x{0}-\\x{FFFF}]]+\\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _drop_empty(tokens: Column) -> Column:
    return F.filter(tokens, lambda t: t != F.lit(""))


def whitespace_tokens(text: Column | str) -> Column:
    """Lower-case, split at ASCII white space, drop empty tokens; null gives []."""
    lowered = F.lower(F.coalesce(_col(text), F.lit("")))
    return _drop_empty(F.split(lowered, ASCII_WHITESPACE))


def regex_tokens(text: Column | str, separators: str = NON_WORD) -> Column:
    """Lower-case, split at every separator match, drop empty tokens; null gives []."""
    lowered = F.lower(F.coalesce(_col(text), F.lit("")))
    return _drop_empty(F.split(lowered, separators))


def utf16_length(token: Column) -> Column:
    """Length in UTF-16 code units: characters above U+FFFF count twice."""
    return F.octet_length(F.encode(token, "UTF-16LE")) / 2


def longer_than(token: Column, min_exclusive: int) -> Column:
    # A code-point length above the bound settles it without encoding the token.
    return (F.length(token) > min_exclusive) | (utf16_length(token) > min_exclusive)


def keep_longer_than(tokens: Column | str, min_exclusive: int = 3) -> Column:
    """Keep tokens longer than ``min_exclusive`` UTF-16 code units."""
    return F.filter(_col(tokens), lambda t: longer_than(t, min_exclusive))


def is_letters_only(token: Column) -> Column:
    return token.rlike(BMP_LETTERS_ONLY)


def keep_letters_only(tokens: Column | str) -> Column:
    """Keep tokens made only of (Basic Multilingual Plane) letters."""
    return F.filter(_col(tokens), is_letters_only)


def kept_file_tokens(text: Column | str, min_exclusive: int = 3) -> Column:
    """The tokens the file topic job counts: white-space split, long, letters only."""
    return F.filter(
        whitespace_tokens(text),
        lambda t: longer_than(t, min_exclusive) & is_letters_only(t),
    )
