"""Whitespace, tokenization and letter case helpers for headlines."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    ltrim,
    octet_length,
    regexp_extract_all,
    replace,
    translate,
    upper,
    when,
)

# Unicode White_Space plus the separators U+001C to U+001F. U+3000 is the highest of them.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Java matches a regex class of single ASCII characters with one lookup; a union of ranges or
# Unicode properties is about ten times slower. So whitespace is first normalized to plain spaces.
_WORD_EDGE = "[^ " + "".join("\\" + char for char in string.punctuation) + "]"
_WORD = f"{_WORD_EDGE}[^ ]*{_WORD_EDGE}"
_PRINTABLE_ASCII = r"\A[ -~]*+\z"


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or only whitespace; null for null input."""
    return ltrim(text, lit(WHITE_SPACE)) == ""


def has_text(text: Column) -> Column:
    """Check whether the text contains a non-whitespace character; false for null input."""
    return text.isNotNull() & ~is_blank(text)


def words(text: Column) -> Column:
    """Split on whitespace, strip surrounding ASCII punctuation and drop single-character tokens."""
    normalized = when(text.rlike(_PRINTABLE_ASCII), text).otherwise(
        translate(text, WHITE_SPACE, " " * len(WHITE_SPACE))
    )
    return regexp_extract_all(normalized, lit(_WORD), 0)


def is_upper_case(word: Column) -> Column:
    """Check whether a word has cased characters and all of them are uppercase."""
    return (word == upper(word)) & (word != lower(word))


def count_char(text: Column, char: str) -> Column:
    """Count the occurrences of an ASCII character in the text."""
    return octet_length(text) - octet_length(replace(text, lit(char), lit("")))
