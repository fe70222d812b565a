"""Amendments to an ingest table: rows from reprocessed files that supersede the streamed rows for those files.

The stream's own output files and checkpoint are never modified. Each amendment publishes only the rows it read, plus
a manifest that maps every amended file to the amendment containing its rows.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from feedmill.sources.filesystem import escape_glob
from feedmill.sources.inventory import relative_path_from_uri
from feedmill.sources.publication import Publication

# Key columns that identify a file version.
FILE_VERSION = ["relative_path", "listed_bytes", "modified"]

_ROWS = "rows"
_FILES = "files"
_NUMBER = "amendment"


@dataclass(frozen=True)
class Amendments:
    """Amendments for the files under ``input_dir``. Each is atomic: a failed or killed amendment has no effect."""

    publication: Publication
    input_dir: str

    def applied_to(self, streamed: DataFrame) -> DataFrame:
        """Return the streamed rows, replacing each amended file's rows with those from its latest amendment."""
        if not (runs := self.publication.published()):
            return streamed
        manifest = self.publication.table(_FILES, runs[-1])
        path = relative_path_from_uri(self.input_dir, col("source_file"))
        reader = streamed.sparkSession.read.schema(
            streamed.withColumn(_NUMBER, lit(0)).schema
        )
        amended_rows = reader.parquet(*(escape_glob(f"{run}/{_ROWS}") for run in runs))
        version_cols = {
            "file_size": col("listed_bytes"),
            "file_modified": col("modified"),
        }
        latest = (
            amended_rows.select("*", path)
            .join(manifest, ["relative_path", _NUMBER])
            .withColumns(version_cols)
        )
        unamended = streamed.select("*", path).join(
            manifest, "relative_path", "left_anti"
        )
        return unamended.select(streamed.columns).union(latest.select(streamed.columns))

    def not_yet_read(self, files: DataFrame) -> DataFrame:
        """Return the files whose current version has not been amended yet."""
        run = self.publication.current()
        return (
            files.join(self.publication.table(_FILES, run), FILE_VERSION, "left_anti")
            if run
            else files
        )

    def add(self, files: DataFrame, rows: DataFrame) -> None:
        """Publish an amendment with all ``rows`` read from the file versions in ``files``. A file may have no rows."""
        previous_run = self.publication.current()
        with self.publication.new_run() as run:
            amendment_number = lit(Publication.number_of(run)).alias(_NUMBER)
            rows.select("*", amendment_number).write.parquet(f"{run}/{_ROWS}")
            manifest = files.select(*FILE_VERSION, amendment_number)
            if previous_run:
                retained_files = self.publication.table(_FILES, previous_run).join(
                    files, "relative_path", "left_anti"
                )
                manifest = manifest.unionByName(retained_files)
            manifest.write.parquet(f"{run}/{_FILES}")
