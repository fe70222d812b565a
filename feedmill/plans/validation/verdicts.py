"""Results of the standard validation rules for each line and each distinct championship label."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct

from feedmill.clubs.records import TYPED_RULES
from feedmill.clubs.tables import read_classified_messages, read_table
from feedmill.functions.text import normalize_label
from feedmill.operators.rules import first_failure_reason


def classify_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each received line's status (oversize, blank, malformed, non_object, filtered or accepted) and reason."""
    return read_classified_messages(spark, data_dir).select(
        "message_id", "status", "reason"
    )


def championship_label_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw championship label in the typed records with its normalized form, verdict and record count."""
    label_counts = (
        read_table(spark, data_dir, "club_records").groupBy("championship").count()
    )
    return label_counts.select(
        "championship",
        normalize_label(col("championship")).alias("normalized"),
        coalesce(
            first_failure_reason(struct("championship"), TYPED_RULES), lit("ACCEPTED")
        ).alias("verdict"),
        col("count").alias("record_count"),
    )
