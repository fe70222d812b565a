"""Publish multiple outputs atomically.

Spark commits each write independently. Here, each run writes all outputs to its own folder and then creates an empty
commit marker, and readers use the latest run that has one. No renames are needed, so this is also atomic on object
stores. Superseded runs are retained for readers that are still using them.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from feedmill.sources.filesystem import (
    create_marker,
    find,
    escape_glob,
    tentative_folder,
)
from feedmill.sources.parquet import store

# Spark's file listing skips this name and an inventory skips the runs in it, so outputs can live next to the input.
_RUNS_DIR = "_runs"
_RUN_NAME_PATTERN = "[0-9]" * 10 + "-" + "[0-9a-f]" * 32
_PUBLISHED_MARKER = "_PUBLISHED"
_SINGLE_TABLE_NAME = "table"
_RUN_PATH_REGEX = re.compile(f"(?:^|/){_RUNS_DIR}/{_RUN_NAME_PATTERN}(?:/|$)")


def is_run_folder(path: str) -> bool:
    """Return whether a path is, or is inside, the folder of a published or unfinished run."""
    return bool(_RUN_PATH_REGEX.search(path))


@dataclass(frozen=True)
class Publication:
    """A versioned output folder that exposes one complete run at a time. Assumes no concurrent writers."""

    spark: SparkSession
    folder: str

    def published(self) -> list[str]:
        """Return the folders of all published runs, oldest first."""
        return [
            marker.removesuffix(f"/{_PUBLISHED_MARKER}")
            for marker in find(
                self.spark, self.folder, f"{_RUNS_DIR}/*/{_PUBLISHED_MARKER}"
            )
        ]

    def current(self) -> str | None:
        """Return the folder of the latest published run, or None if there is none."""
        runs = self.published()
        return runs[-1] if runs else None

    def current_number(self) -> int:
        """Return the sequence number of the latest published run, or 0 if there is none."""
        return self.number_of(self.current())

    @staticmethod
    def number_of(run: str | None) -> int:
        """Parse the 1-based sequence number from a run folder path. Return 0 if ``run`` is None."""
        return int(run.rpartition("/")[2].partition("-")[0]) if run else 0

    def unfinished(self) -> list[str]:
        """Return the folders of killed or in-progress runs, which are never visible to readers.

        A failed run cleans up only its own folder, because a killed run cannot be distinguished from a slow one.
        """
        runs, markers = (
            find(self.spark, self.folder, f"{_RUNS_DIR}/{_RUN_NAME_PATTERN}{suffix}")
            for suffix in ("", f"/{_PUBLISHED_MARKER}")
        )
        return sorted(
            {*runs}
            - {marker.removesuffix(f"/{_PUBLISHED_MARKER}") for marker in markers}
        )

    @contextmanager
    def new_run(self) -> Iterator[str]:
        """Yield an empty run folder that is published on success and deleted on failure."""
        with tentative_folder(
            self.spark,
            f"{self.folder}/{_RUNS_DIR}",
            f"{self.current_number() + 1:010d}",
        ) as run:
            yield run
            create_marker(self.spark, f"{run}/{_PUBLISHED_MARKER}")

    def replace_table(self, rows: DataFrame) -> DataFrame:
        """Publish a run with a single Parquet table and read it back. ``rows`` may depend on the current table."""
        with self.new_run() as run:
            return store(rows, f"{run}/{_SINGLE_TABLE_NAME}")

    def table(
        self, name: str = _SINGLE_TABLE_NAME, run: str | None = None
    ) -> DataFrame:
        """Read a Parquet table from a run. Defaults to the table last published by :meth:`replace_table`."""
        run = run or self.current()
        if run is None:
            raise FileNotFoundError(f"nothing is published in {self.folder}")
        return self.spark.read.parquet(escape_glob(f"{run}/{name}"))
