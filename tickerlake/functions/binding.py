"""Helpers that evaluate an expensive expression once, however often its result is referenced."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once. Also works inside array lambdas."""
    return transform(array(value), lambda x: body(x))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` as a top-level column that downstream filters cannot inline.

    Predicate pushdown copies a projected expression into the filter, which would parse a document
    again for each condition. Spark does not push these filters below a generator.
    """
    return explode(array(value))
