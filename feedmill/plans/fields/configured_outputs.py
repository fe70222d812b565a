"""CSV outputs defined by a table of field mappings, so that a new column or output needs no new code."""

from collections import defaultdict
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, flatten, inline, lit, struct, transform

from feedmill.clubs.feed import CLUB_FEED
from feedmill.clubs.tables import collect_config_rows, read_messages, read_table
from feedmill.functions.cells import date_cell, list_cell, text_cell
from feedmill.functions.csv_text import csv_record
from feedmill.operators.feed import process_lines
from feedmill.operators.mapping import Field, Output
from feedmill.sources.csv_files import write_csv
from feedmill.sources.parquet import store
from feedmill.sources.publication import Publication
from feedmill.sources.workspace import work_folder

CONVERTERS = {"text": text_cell, "date": date_cell, "list": list_cell}

_RECORDS_TYPE = "array<struct<output_name:string,player_index:int,csv_row:string>>"


def outputs_from_table(mappings: DataFrame) -> dict[str, Output]:
    """Build the outputs defined in a mappings table, keyed by name. Unknown converters default to text.

    Configured names and headers can be arbitrary text, so outputs and cells use numbered column names in Spark.
    """
    fields = defaultdict(list)
    for index, row in enumerate(collect_config_rows(mappings, "mapping_id")):
        keys = tuple(key for key in row.json_keys if key is not None)
        converter = CONVERTERS.get(row.converter, text_cell)
        field = Field(
            f"cell_{index}",
            row.header_text,
            keys,
            converter,
            from_child=row.key_level == "player",
        )
        fields[row.output_name].append(field)
    return {
        name: Output(f"output_{index}", tuple(fields[name]))
        for index, name in enumerate(fields)
    }


def write_outputs(
    messages: DataFrame, outputs: dict[str, Output], output_dir: str
) -> DataFrame:
    """Publish one CSV per output, parsing the lines only once, and return every record with its message id."""
    processed_df = process_lines(messages, CLUB_FEED, list(outputs.values()))
    record_arrays = array(
        array().cast(_RECORDS_TYPE),
        *(_encode_csv_records(name, output) for name, output in outputs.items()),
    )
    records = processed_df.select("message_id", inline(flatten(record_arrays)))
    with Publication(messages.sparkSession, output_dir).new_run() as run_dir:
        stored_df = store(
            records.sortWithinPartitions("output_name"), f"{run_dir}/records"
        )
        for name, output in outputs.items():
            path = f"{run_dir}/{quote(name, safe='')}.csv"
            write_csv(
                stored_df.filter(col("output_name") == name),
                col("csv_row"),
                output.header,
                path,
            )
    return stored_df


def project_by_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every output defined in the ``field_mappings`` table from the accepted lines."""
    outputs = outputs_from_table(read_table(spark, data_dir, "field_mappings"))
    return write_outputs(
        read_messages(spark, data_dir), outputs, work_folder(spark, "mapped")
    )


def _encode_csv_records(name: str, output: Output) -> Column:
    def encode_row(row: Column) -> Column:
        return struct(lit(name), row["child_index"], csv_record(row["cells"]))

    return transform(output.name, encode_row).cast(_RECORDS_TYPE)
