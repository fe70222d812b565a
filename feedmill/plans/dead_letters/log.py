"""Parse, triage and mask the dead letters that previous runs logged as text."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, struct, when

from feedmill.clubs.tables import read_table
from feedmill.functions.dead_letters import parse_dead_letter
from feedmill.functions.masking import cpf_count, email_count, mask_text
from feedmill.functions.text import BYTE_ORDER_MARK
from feedmill.operators.classify import WRONG_TYPE_REASON
from feedmill.sources.publication import Publication
from feedmill.sources.workspace import work_folder


def parse_entries(log_df: DataFrame) -> DataFrame:
    """Parse ``entry_text`` into ``well_formed``, ``line_number``, ``reason`` and ``payload`` columns."""
    return log_df.withColumns(parse_dead_letter(col("entry_text")))


def summarize_likely_causes(log_df: DataFrame) -> DataFrame:
    """Break down each provider's entries by likely cause, with the count, share and first and last log times."""
    payload = col("payload")
    cause = (
        when(~col("well_formed"), "torn")
        .when(col("reason").startswith(WRONG_TYPE_REASON), "wrong_type")
        .when(payload.startswith(BYTE_ORDER_MARK), "stray_bom")
        .when(payload.startswith("{") & payload.endswith("}"), "bad_syntax")
        .when(payload.startswith("{"), "bad_ending")
        .when(payload.contains("{"), "bad_start")
        .otherwise("not_json")
    )
    causes = (
        parse_entries(log_df)
        .groupBy("provider", cause.alias("cause"))
        .agg(
            count("*").alias("entries"),
            F.min("logged_at").alias("first_logged"),
            F.max("logged_at").alias("last_logged"),
        )
    )
    share = col("entries") / F.sum("entries").over(Window.partitionBy("provider"))
    return causes.select(
        "provider",
        "cause",
        "entries",
        share.alias("share"),
        "first_logged",
        "last_logged",
    )


def publish_masked_copy(log_df: DataFrame, output_dir: str) -> DataFrame:
    """Publish and return a copy of the log with PII masked in every entry, including malformed ones."""
    masked = log_df.withColumn("entry_text", mask_text(col("entry_text")))
    return Publication(log_df.sparkSession, output_dir).replace_table(masked)


def report_pii_leaks(log_df: DataFrame) -> DataFrame:
    """Count unmasked emails, CPFs (taxpayer IDs) and affected entries per provider, with the latest leak time."""
    text = col("entry_text")
    pii_counts = array(
        struct(email_count(text).alias("emails"), cpf_count(text).alias("cpfs"))
    )
    has_pii = col("emails") + col("cpfs") > 0
    return (
        log_df.select("provider", "logged_at", inline(pii_counts))
        .groupBy("provider")
        .agg(
            count("*").alias("entries"),
            count_if(has_pii).alias("leaking_entries"),
            F.sum("emails").alias("email_count"),
            F.sum("cpfs").alias("cpf_count"),
            F.max(when(has_pii, col("logged_at"))).alias("last_leak_at"),
        )
    )


def parse_dead_letter_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each dead-letter log entry into its line number, reason and payload."""
    entries = parse_entries(read_table(spark, data_dir, "dead_letter_log"))
    return entries.select("entry_id", "well_formed", "line_number", "reason", "payload")


def triage_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify dead letters by likely cause to show what each provider needs to fix."""
    return summarize_likely_causes(read_table(spark, data_dir, "dead_letter_log"))


def remask_dead_letter_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a masked copy of the log and report the PII that older runs left unmasked."""
    log_df = read_table(spark, data_dir, "dead_letter_log")
    publish_masked_copy(log_df, work_folder(spark, "masked-log"))
    return report_pii_leaks(log_df)
