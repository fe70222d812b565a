"""Declarative mappings that flatten a nested record into parent and child rows of text cells."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    coalesce,
    col,
    concat,
    get,
    inline,
    lit,
    size,
    struct,
    transform,
    when,
)

from feedmill.functions.binding import bind
from feedmill.functions.cells import text_cell
from feedmill.functions.csv_text import csv_record
from feedmill.functions.json_values import (
    as_plain_value,
    coalesce_keys,
    from_plain_value,
    plain_csv_record,
)
from feedmill.operators.python_code import PythonConverter

Converter = Callable[[Column], Column]

_RECORD = "_record"
_CHILDREN = "_children"
_OUTCOME = "_outcome_{}"


@dataclass(frozen=True)
class Field:
    """An output column definition: its name, CSV header, source keys in priority order, and value converter.

    A Column converter must not fail on bad values, so it should use the ``try_`` functions. Wrap code that may raise
    in :class:`PythonConverter`. On typed records the keys are the lower-case names of struct fields.
    """

    name: str
    header: str
    keys: tuple[str, ...]
    convert: Converter | PythonConverter = text_cell
    from_child: bool = False

    def read(self, record: Column) -> Column:
        """Extract the field's raw value from a parent or child record."""
        return coalesce_keys(record, self.keys)


@dataclass(frozen=True)
class Output:
    """An output table definition: one row per child if any field reads the child, otherwise one row per record."""

    name: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def header(self) -> list[str]:
        return [field.header for field in self.fields]

    @property
    def per_child(self) -> bool:
        return any(field.from_child for field in self.fields)

    def keys(self, *, from_child: bool) -> list[str]:
        """Return the source keys that the fields read from either the child or the parent record."""
        return [
            key
            for field in self.fields
            if field.from_child == from_child
            for key in field.keys
        ]

    def with_converter(
        self, column: str, convert: Converter | PythonConverter
    ) -> "Output":
        """Return a copy of this output with one column's converter replaced."""
        if column not in self.columns:
            raise KeyError(f"{self.name} has no column {column}")
        return Output(
            self.name,
            tuple(
                replace(f, convert=convert) if f.name == column else f
                for f in self.fields
            ),
        )

    def row_count(self) -> Column:
        """Return the number of rows a record produced for this output in :func:`with_outputs`."""
        return size(self.name).cast("bigint")

    def csv_record(self) -> Column:
        """Encode this output's columns as a CSV record."""
        return csv_record(array(*self.columns))

    def named_cells(self, cells: Column) -> list[Column]:
        """Unpack an array of cells into this output's named columns."""
        return [cells[index].alias(name) for index, name in enumerate(self.columns)]


def with_outputs(
    df: DataFrame,
    outputs: Sequence[Output],
    record: Column,
    children: Column,
    *,
    as_csv: bool = False,
) -> DataFrame:
    """Add a column named after each output, containing the record's rows as ``(child_index, cells)`` structs.

    Null records and null children produce no rows. If a Python converter raises, the record produces no rows in any
    output, and ``error`` and ``failed_index`` identify the failure and the child. Keeping a record's rows in arrays
    until they are written allows this without a shuffle. With ``as_csv``, each row is an encoded CSV record instead.
    """
    fields = dict.fromkeys(field for output in outputs for field in output.fields)
    fallible = tuple(
        field for field in fields if isinstance(field.convert, PythonConverter)
    )
    converted = df.withColumns(
        {_RECORD: record, _CHILDREN: coalesce(children, array())}
    )
    for field_idx, field in enumerate(fallible):
        records = col(_CHILDREN) if field.from_child else array(_RECORD)
        converted = converted.withColumn(
            _OUTCOME.format(field_idx), field.convert.convert_each(records, field.read)
        )

    failure = _first_failure(fallible)
    succeeded = col(_RECORD).isNotNull() & failure.isNull()
    arrays = [
        when(succeeded, _rows(out, fallible, as_csv)).otherwise(array()).alias(out.name)
        for out in outputs
    ]
    return converted.select(
        *df.columns,
        *arrays,
        *(failure[name].alias(name) for name in ("error", "failed_index")),
    )


def explode_output(
    converted: DataFrame, output: Output, *keep_cols: str | Column
) -> DataFrame:
    """Explode one output of :func:`with_outputs` into rows of ``keep_cols``, ``child_index`` and the output columns."""
    exploded = converted.select(*keep_cols, inline(output.name))
    return exploded.select("*", *output.named_cells(col("cells"))).drop("cells")


@lru_cache
def _rows(output: Output, fallible: tuple[Field, ...], as_csv: bool) -> Column:
    """Build the array expression for an output's rows. Cached because building it takes about a thousand JVM calls."""
    indexed = list(enumerate(output.fields))
    # Text fields are converted last, by one shared expression, to keep the query plan small for wide mappings.
    text_indices = [i for i, field in indexed if field.convert is text_cell]

    def to_cells(values: Column) -> Column:
        def to_text(value: Column, i: Column) -> Column:
            return when(i.isin(text_indices), text_cell(value)).otherwise(
                from_plain_value(value)
            )

        return transform(values, to_text)

    def to_csv_record(values: Column) -> Column:
        return coalesce(
            plain_csv_record(values, len(indexed)), bind(to_cells(values), csv_record)
        )

    def to_row(child: Column | None, index: Column) -> Column:
        def read(field: Field) -> Column:
            return field.read(child if field.from_child else col(_RECORD))

        def convert(field: Field) -> Column:
            if field in fallible:
                return get(
                    col(_OUTCOME.format(fallible.index(field)))["cells"],
                    index if field.from_child else 0,
                )
            return field.convert(read(field))

        values = array(
            *(
                (
                    read(f)
                    if i in text_indices
                    else as_plain_value(convert(f).cast("string"))
                )
                for i, f in indexed
            )
        )
        if as_csv:
            return bind(values, to_csv_record)
        return struct(index.alias("child_index"), to_cells(values).alias("cells"))

    if not output.per_child:
        return array(to_row(None, lit(None).cast("int")))
    return array_compact(
        transform(
            _CHILDREN,
            lambda child, index: when(child.isNotNull(), to_row(child, index)),
        )
    )


def _first_failure(fallible: Sequence[Field]) -> Column:
    """Return the parent record's conversion failure, else that of the first failing child; null if nothing raised."""
    failures = [lit(None).cast("struct<failed_index:int,error:string>")]
    for field_idx, field in enumerate(fallible):
        outcome = col(_OUTCOME.format(field_idx))
        index = outcome["failed_index"] if field.from_child else lit(None).cast("int")
        error = concat(lit(f"{field.name}:"), outcome["error"])
        failures.append(
            when(
                error.isNotNull(),
                struct(index.alias("failed_index"), error.alias("error")),
            )
        )
    return array_min(array(*failures))
