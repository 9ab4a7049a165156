"""Small helpers for building column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted_col(name: str) -> Column:
    """Reference a top-level column by name, even if the name contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def map_lookup(mapping: dict, key: Column) -> Column:
    """Look up ``key`` in a small literal map, returning null if it is missing."""
    map_col = F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))
    return F.try_element_at(map_col, key)


def coalesce_array(array: Column) -> Column:
    """Replace a null array with an empty one."""
    return F.coalesce(array, F.array())


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator so that downstream filters don't recompute it."""
    return F.explode(F.array(value))
