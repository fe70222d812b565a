"""Audit stored outputs for PII. Only dead letters are masked, so PII that a provider sends in a cell is stored as is."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from feedmill.clubs.feed import CLUB_FEED
from feedmill.clubs.tables import read_table
from feedmill.functions.masking import cpf_count, email_count


def find_pii_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count emails, taxpayer numbers (CPFs) and affected cells for each run and column that contains PII.

    Also reports the first affected row id. Cell values are never returned or shuffled.
    """
    cell = col("cell")
    cells = df.unpivot(
        ["run_id", "row_id"], list(columns), "column_name", "cell"
    ).filter(cell.contains("."))
    pii_counts = cells.withColumns(
        {"emails": email_count(cell), "cpfs": cpf_count(cell)}
    )
    pii_cells = pii_counts.filter(col("emails") + col("cpfs") > 0)
    return pii_cells.groupBy("run_id", "column_name").agg(
        count("*").alias("exposed_cells"),
        F.sum("emails").alias("emails"),
        F.sum("cpfs").alias("cpfs"),
        F.min("row_id").alias("first_row_id"),
    )


def audit_stored_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns of past runs that contain emails or taxpayer numbers, before their CSVs are shared."""

    def audit_output(name: str, columns: Sequence[str]) -> DataFrame:
        pii_columns = find_pii_columns(
            read_table(spark, data_dir, f"legacy_{name}"), columns
        )
        return pii_columns.select(lit(name).alias("output_name"), "*")

    clubs, players = (
        audit_output(output.name, output.columns) for output in CLUB_FEED.outputs
    )
    return clubs.union(players)
