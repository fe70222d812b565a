"""Python functions as converters and rules, with exceptions caught per record so they do not fail the job.

Only the values a function reads are sent to Python, in Arrow batches. Exceptions are reported by type only, because
their messages often include the input value, which may contain PII.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array, arrow_udf, transform, when
from pyspark.sql.pandas.types import from_arrow_type

from feedmill.functions.json_scan import integers_of_any_length
from feedmill.functions.json_values import for_python, member, to_python
from feedmill.operators.rules import RULE_RAISED, Rule

_OUTCOME_TYPE = pa.struct(
    [
        ("cells", pa.list_(pa.string())),
        ("failed_index", pa.int32()),
        ("error", pa.string()),
    ]
)


@dataclass(frozen=True)
class PythonConverter:
    """Wraps a function that converts a decoded JSON value (None if missing or null) to cell text. It may raise."""

    function: Callable[[Any], str]

    def convert_each(
        self, elements: Column, get_value: Callable[[Column], Column]
    ) -> Column:
        """Convert the value that ``get_value`` extracts from each non-null item in ``elements``.

        Returns a struct with ``cells``, aligned with ``elements``, and the ``failed_index`` and exception type
        (``error``) of the first failure.
        """

        def convert_batch(batch: pa.Array) -> pa.Array:
            with integers_of_any_length():
                return pa.array(
                    [self._convert_record(values) for values in batch.to_pylist()],
                    _OUTCOME_TYPE,
                )

        def encode(element: Column) -> Column:
            return when(element.isNotNull(), for_python(get_value(element)))

        return arrow_udf(convert_batch, from_arrow_type(_OUTCOME_TYPE))(
            transform(elements, encode)
        )

    def _convert_record(self, values: list[str | None]) -> dict:
        cells = []
        for index, value in enumerate(values):
            try:
                cell = None if value is None else self.function(to_python(value))
                cells.append(b"" if cell is None else str(cell).encode())
            except Exception as error:
                return {"failed_index": index, "error": type(error).__name__}
        return {"cells": cells}


@dataclass(frozen=True)
class PythonRule(Rule):
    """A rule whose predicate takes a dict of decoded values for ``keys`` (None if missing or null). It may raise."""

    passes: Callable[[dict[str, Any]], bool]

    def fails(self, record: Column) -> Column:
        return self.verdict(record).isNotNull()

    def verdict(self, record: Column) -> Column:
        def validate_batch(batch: pa.Array) -> pa.Array:
            with integers_of_any_length():
                reasons = [
                    None if values is None else self._judge(values)
                    for values in batch.to_pylist()
                ]
            return pa.array(reasons, pa.string())

        values = transform(
            array(*(member(record, key) for key in self.keys)).cast("array<string>"),
            for_python,
        )
        return arrow_udf(validate_batch, "string")(when(record.isNotNull(), values))

    def _judge(self, values: list[str]) -> str | None:
        try:
            return (
                None
                if self.passes(dict(zip(self.keys, map(to_python, values))))
                else self.reason
            )
        except Exception as error:
            return f"{RULE_RAISED}{self.reason}:{type(error).__name__}"
