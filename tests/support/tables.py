"""Helpers for accessing input tables from Python and DuckDB and for comparing results."""

import json
from collections import Counter
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedmill.clubs.tables import SCHEMAS


class Tables:
    def __init__(self, folder):
        self.folder = str(folder)

    @classmethod
    def write(cls, folder, **rows):
        """Write all tables from lists of dicts. Missing fields are null and missing tables are empty."""
        for name, ddl in SCHEMAS.items():
            schema = to_arrow_schema(StructType.fromDDL(ddl))
            pq.write_table(
                pa.Table.from_pylist(rows.get(name, []), schema),
                f"{folder}/{name}.parquet",
            )
        return cls(folder)

    @cache
    def __getitem__(self, name):
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    def sql(self, query):
        with duckdb.connect() as connection:
            for name in SCHEMAS:
                connection.read_parquet(f"{self.folder}/{name}.parquet").create_view(
                    name
                )
            result = connection.sql(query)
            return result.columns, result.fetchall()


def collect_rows(df):
    table = df.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, rounding floats to nine decimal places."""

    def to_multiset(rows):
        return Counter(
            tuple(round(cell, 9) if isinstance(cell, float) else cell for cell in row)
            for row in rows
        )

    actual, expected = to_multiset(actual), to_multiset(expected)
    unexpected, missing = (
        sorted(ascii(row)[:300] for row in rows)
        for rows in (actual - expected, expected - actual)
    )
    assert not (unexpected or missing), json.dumps(
        {"unexpected": unexpected[:4], "missing": missing[:4]}, indent=1
    )


def read_part_files(folder):
    """Return the bytes of each part file in an output directory, sorted by file name."""
    return [
        part.read_bytes()
        for part in sorted(Path(str(folder).removeprefix("file:")).glob("part-*"))
    ]
