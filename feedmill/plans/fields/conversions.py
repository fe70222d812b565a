"""Apply each standard conversion to a whole table, to inspect how it handles real input values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_prepend,
    coalesce,
    col,
    inline,
    lit,
    struct,
    transform,
    when,
)

from feedmill.clubs.feed import get_club_value
from feedmill.clubs.tables import read_parsed_messages, read_messages, read_table
from feedmill.functions.cells import date_display, list_cell, list_display, text_cell
from feedmill.functions.dates import iso_date
from feedmill.functions.masking import cpf_count, email_count, mask_text


def field_value_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cell text of five club fields that providers send with inconsistent JSON types."""
    json_keys = {
        "club_id": "club_id",
        "club_name": "name",
        "stadium": "stadium",
        "nickname": "nickname",
        "titles": "titles",
    }
    cells = [
        text_cell(get_club_value(key)).alias(name) for name, key in json_keys.items()
    ]
    return read_parsed_messages(spark, data_dir, json_keys.values()).select(
        "message_id", *cells
    )


def join_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each club's colors into one pipe-separated cell."""
    colors = list_cell(get_club_value("colors"))
    return read_parsed_messages(spark, data_dir, ["colors"]).select(
        "message_id", colors.alias("colors")
    )


def display_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each club's colors as a comma-separated list for display."""
    colors = list_display(get_club_value("colors"))
    return read_parsed_messages(spark, data_dir, ["colors"]).select(
        "message_id", colors.alias("colors_display")
    )


def display_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each club's founding date for display, without validation. Hyphenated dates are shown day first."""
    founding_date = date_display(get_club_value("founding_date"))
    return read_parsed_messages(spark, data_dir, ["founding_date"]).select(
        "message_id", founding_date.alias("date_display")
    )


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every founding date (null ``player_index``) and debut date in the typed records, as raw and ISO text."""

    def build_entry(index: Column, raw_date: Column) -> Column:
        return struct(index.alias("player_index"), raw_date.alias("raw_date"))

    debut_entries = transform(
        "players",
        lambda player, i: when(
            player.isNotNull(), build_entry(i, player["debut_date"])
        ),
    )
    founding_entry = build_entry(lit(None).cast("int"), col("founding_date"))
    dates = array_prepend(
        coalesce(array_compact(debut_entries), array()), founding_entry
    )
    dates_df = read_table(spark, data_dir, "club_records").select(
        "record_id", inline(dates)
    )
    return dates_df.withColumn("iso_date", iso_date(col("raw_date")))


def mask_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask and count the emails and taxpayer numbers in every received line, including invalid lines."""
    line = col("line_text")
    return read_messages(spark, data_dir).select(
        "message_id",
        mask_text(line).alias("masked_line"),
        email_count(line).alias("email_count"),
        cpf_count(line).alias("cpf_count"),
    )
