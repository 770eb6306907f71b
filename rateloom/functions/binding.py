"""Let bindings for reusing a computed value within a column expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Otherwise Spark re-evaluates it at each reference and, inside a lambda, for every array element.
    """
    return transform(array(value), lambda bound: body(bound))[0]
