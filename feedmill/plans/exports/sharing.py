"""Export stored tables as CSV, either byte-exact and ordered or with PII masked."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, size, transform

from feedmill.clubs.feed import CLUBS, PLAYERS
from feedmill.clubs.records import fill_null_cells
from feedmill.clubs.tables import read_table
from feedmill.functions.csv_text import csv_record
from feedmill.functions.masking import mask_text
from feedmill.operators.evaluate import evaluate_once
from feedmill.sources.csv_files import read_csv_in_order, write_csv, write_csv_in_order
from feedmill.sources.workspace import work_folder


def write_masked_clubs(clubs: DataFrame, path: str) -> DataFrame:
    """Write stored clubs as CSV, masking each cell independently; return the rows with their masked cell counts."""
    cells_df = clubs.select(
        "row_id", array(*fill_null_cells(CLUBS.columns)).alias("cells")
    )
    masked_df = evaluate_once(cells_df, "masked", transform("cells", mask_text))
    write_csv(masked_df, csv_record(col("masked")), CLUBS.header, path)
    changed_cells = F.filter("masked", lambda cell, index: cell != get("cells", index))
    return masked_df.select(
        "row_id",
        *CLUBS.named_cells(col("masked")),
        size(changed_cells).alias("masked_cells"),
    )


def export_masked_clubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a clubs CSV for sharing, masking emails and taxpayer numbers in every cell. People's names are not masked."""
    return write_masked_clubs(
        read_table(spark, data_dir, "legacy_clubs"),
        f"{work_folder(spark, 'masked')}/clubs.csv",
    )


def write_ordered_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all stored players in load order as one multi-part CSV, and return its records as read back."""
    path = f"{work_folder(spark, 'ordered')}/players.csv"
    players = read_table(spark, data_dir, "legacy_players")
    write_csv_in_order(players, PLAYERS.csv_record(), PLAYERS.header, path, ["row_id"])
    records = read_csv_in_order(spark, path, PLAYERS.columns)
    return records.select("record_number", PLAYERS.csv_record().alias("csv_row"))
