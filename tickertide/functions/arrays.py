"""Helpers for array columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    concat,
    explode,
    flatten,
    get,
    lit,
    transform,
    try_element_at,
)


def evaluate_once(value: Column) -> Column:
    """Wrap an expression in a single-row generator to prevent repeated evaluation.

    Catalyst inlines a column's expression into every filter on that column. It does not inline
    through a generator, so an expensive expression selected this way runs once per row.
    """
    return explode(array(value))


def one_hot(index: Column, size: Column) -> Column:
    """Return an array of ``size`` doubles with 1 at the zero-based ``index`` and 0 elsewhere."""
    zero = lit(0.0)
    return concat(
        array_repeat(zero, index), array(lit(1.0)), array_repeat(zero, size - index - 1)
    )


def scatter(entries: Column, size: Column) -> Column:
    """Build a dense array of ``size`` values from ``(index, value)`` structs sorted by index.

    Positions without an entry are null. Runs in time linear in the size of the result.
    """

    def pad_entry(entry: Column, position: Column) -> Column:
        prev_index = coalesce(get(entries, position - 1)["index"], lit(-1))
        padding = array_repeat(lit(None), entry["index"] - prev_index - 1)
        return concat(padding, array(entry["value"]))

    last_index = coalesce(try_element_at(entries, lit(-1))["index"], lit(-1))
    trailing_nulls = array_repeat(lit(None), size - last_index - 1)
    return concat(flatten(transform(entries, pad_entry)), trailing_nulls)
