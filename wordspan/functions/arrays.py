"""Generator expression helpers for array columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, size


def evaluate_once(expression: Column) -> Column:
    """Wrap an expensive expression in a generator so that it is evaluated once per row.

    Catalyst inlines a plain alias into every filter that references it, but does not inline the output
    of a generator.
    """
    return explode(array(expression))


def select_non_empty(values: Column) -> Column:
    """Evaluate an array expression once per row and drop rows where it is null or empty."""
    return explode(F.filter(array(values), lambda arr: size(arr) > 0))
