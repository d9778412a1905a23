"""Totals and rates that behave the same with ANSI mode on or off."""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    greatest,
    least,
    lit,
    try_element_at,
    when,
)


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column. Columns are returned unchanged."""
    return col(value) if isinstance(value, str) else value


def total(value: Column | str) -> Column:
    """Return a sum aggregate that yields 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def sum_columns(*names: str) -> list[Column]:
    """Return a `total` aggregate for each column, aliased to the original column name."""
    return [total(name).alias(name) for name in names]


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator`, or null if `denominator` is not positive."""
    return when(
        as_column(denominator) > 0, as_column(numerator) / as_column(denominator)
    )


def rate(numerator: Column | str, denominator: Column | str, per: int) -> Column:
    """Return the unrounded rate `numerator * per / denominator`, or null if `denominator` is not positive."""
    return ratio(as_column(numerator).cast("double") * per, denominator)


def rounded_percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return a percentage rounded half up to two decimal places, as used in the refined reports."""
    return F.round(ratio(numerator, denominator) * 100, 2)


def clamp(value: Column, lower_bound: float, upper_bound: float) -> Column:
    """Clamp `value` to the range [`lower_bound`, `upper_bound`]."""
    return least(greatest(value, lit(lower_bound)), lit(upper_bound))


def constant_map(mapping: Mapping[str, float]) -> Column:
    """Build a map column from a small mapping, sent to the JVM as one JSON string instead of two literals per entry."""
    value_type = (
        "int" if all(isinstance(value, int) for value in mapping.values()) else "double"
    )
    return from_json(lit(json.dumps(dict(mapping))), f"map<string, {value_type}>")


def lookup(key: Column, mapping: Mapping[str, float], default: float) -> Column:
    """Look up `key` in a small constant mapping, falling back to `default`."""
    return coalesce(try_element_at(constant_map(mapping), key), lit(default))
