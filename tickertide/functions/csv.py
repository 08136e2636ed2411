"""Parse records and fields from CSV text stored in a column.

Spark's CSV reader requires one schema for all files and cannot detect truncated files, so
exports stored as column values are parsed with regexes instead. All quantifiers are possessive:
matching takes linear time and constant stack space, regardless of text length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    when,
)

# Null markers written by spreadsheets and DataFrame libraries.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_TEXT_START = r"\A\x{FEFF}?+"
_LINE_END = r"\r?\n"
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_UNQUOTED_TEXT = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = rf'(?>"{_INSIDE_QUOTES}"|(?!")){_UNQUOTED_TEXT}'
_NEXT_RECORD = rf"(?:{_LINE_END})*+(?!\z)({_FIELD}(?:,{_FIELD})*+)"


def is_empty(text: Column) -> Column:
    """Check whether the text is empty, ignoring a byte-order mark and line endings."""
    return text.rlike(rf"{_TEXT_START}(?:{_LINE_END})*+\z")


def has_closed_quotes(text: Column) -> Column:
    """Check whether every quoted field is closed; false for a file truncated inside one."""
    return text.rlike(rf"{_TEXT_START}{_FIELD}(?:(?:,|{_LINE_END}){_FIELD})*+\z")


def extract_header(text: Column) -> Column:
    """Return the header, which is the first record of the text."""
    return regexp_extract(text, _TEXT_START + _NEXT_RECORD, 1)


def split_records(text: Column) -> Column:
    """Split the text into records, including the header and skipping empty lines."""
    return regexp_extract_all(text, lit(rf"\G(?:{_TEXT_START})?+{_NEXT_RECORD}"), 1)


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    matches = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)
    return when(record.contains('"'), matches).otherwise(split(record, ","))


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled ones, keeping text after the closing quote."""
    pattern = rf'(?s)\A"({_INSIDE_QUOTES})"(.*)'
    unescaped = replace(regexp_extract(field, pattern, 1), lit('""'), lit('"'))
    text = concat(unescaped, regexp_extract(field, pattern, 2))
    return when(field.startswith('"'), text).otherwise(field)


def null_if_missing(value: Column) -> Column:
    """Replace empty strings and missing-value markers such as ``NA`` with null."""
    return when(~value.isin(*MISSING_MARKERS), value)
