"""Let-bindings for intermediate values in Column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, call_function, element_at, expr, transform


def bind(expression: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate an expression once and pass the result to ``body``, which may reference it any number of times."""
    # Unlike indexing, element_at does not recompute its data type for every row.
    return element_at(transform(array(expression), body), 1)


def apply_sql_lambdas(value: Column, *sql_lambdas: str) -> Column:
    """Apply SQL lambdas to a value in order. Each takes one JVM call to build, regardless of its length."""
    wrapped = array(value)
    for sql_lambda in sql_lambdas:
        wrapped = call_function("transform", wrapped, expr(sql_lambda))
    return element_at(wrapped, 1)
