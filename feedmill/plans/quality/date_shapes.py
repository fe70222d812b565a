"""Profile the unparseable dates that the job writes as empty values, to identify formats worth supporting."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_prepend,
    coalesce,
    col,
    count,
    count_if,
    posexplode,
    regexp_replace,
    when,
)

from feedmill.clubs.tables import read_records
from feedmill.functions.dates import iso_date
from feedmill.functions.text import trim_white_space


def date_pattern(text: Column) -> Column:
    """Trim the text and replace each digit with ``9`` and each run of letters with ``a``: ``5 jan 2024`` gives ``9 a 9999``."""
    return regexp_replace(
        regexp_replace(trim_white_space(text), r"\p{L}++", "a"), "[0-9]", "9"
    )


def count_unparsed_date_patterns(records: DataFrame) -> DataFrame:
    """Count total (``dates``) and unparsed (``lost``) dates for each provider, field and pattern with parse failures.

    A pattern that always fails indicates an unsupported format; one that rarely fails indicates invalid calendar dates.
    Blank dates are excluded, and records are not deduplicated.
    """
    dates = array_prepend(coalesce("players.debut_date", array()), col("founding_date"))
    raw_dates = records.select("provider", posexplode(dates).alias("at", "text"))
    field = when(col("at") == 0, "founding_date").otherwise("debut_date").alias("field")
    by_pattern = raw_dates.groupBy(
        "provider", field, date_pattern(col("text")).alias("shape")
    )
    counts = by_pattern.agg(
        count("*").alias("dates"), count_if(iso_date(col("text")) == "").alias("lost")
    )
    return counts.filter((col("shape") != "") & (col("lost") > 0))


def profile_lost_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the unparseable dates in the typed records by pattern, such as ``99.99.9999``."""
    return count_unparsed_date_patterns(
        read_records(spark, data_dir, player_fields=["debut_date"])
    )
