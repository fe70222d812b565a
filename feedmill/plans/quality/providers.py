"""Data quality reports per provider: rejected lines, silent data loss and samples for manual review."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    count_if,
    explode,
    grouping,
    lit,
    map_from_arrays,
    row_number,
    sha2,
    when,
)

from feedmill.clubs.feed import (
    CLUB_FEED,
    FOUNDING_DATE_KEYS,
    PLAYERS_KEY,
    get_club_value,
)
from feedmill.clubs.tables import (
    read_classified_messages,
    to_message_lines,
    read_messages,
    read_table,
)
from feedmill.functions.cells import date_cell
from feedmill.functions.json_values import (
    coalesce_keys,
    json_type,
    object_elements,
    string_value,
)
from feedmill.functions.masking import mask_text
from feedmill.operators.classify import (
    ACCEPTED,
    BLANK,
    FILTERED,
    INVALID_STATUSES,
    OVERSIZE,
    classify_lines,
    has_status,
)
from feedmill.operators.evaluate import evaluate_once
from feedmill.sources.parquet import spread
from feedmill.sources.workspace import materialize

SAMPLE_SIZE = 5


def build_quality_rollup(classified: DataFrame) -> DataFrame:
    """Count lines by status category per provider and received day, per provider, and overall."""
    status_groups = {
        "blank_lines": (BLANK,),
        "invalid_lines": INVALID_STATUSES,
        "filtered_lines": (FILTERED,),
        "accepted_lines": (ACCEPTED,),
    }
    grain = when(grouping("provider") == 1, "total").when(
        grouping("received_day") == 1, "provider"
    )
    counts = (
        classified.withColumn("received_day", col("received_at").cast("date"))
        .rollup("provider", "received_day")
        .agg(
            grain.otherwise("day").alias("grain"),
            count("*").alias("line_count"),
            *(
                count_if(has_status(*statuses)).alias(name)
                for name, statuses in status_groups.items()
            ),
        )
    )
    invalid_share = (col("invalid_lines") / col("line_count")).alias("invalid_share")
    return counts.select(
        "grain", "provider", "received_day", "line_count", *status_groups, invalid_share
    )


def count_value_losses(lines: DataFrame) -> DataFrame:
    """Count the values blanked or skipped during conversion, and the affected lines, per provider and loss kind."""

    def is_invalid_date(value: Column) -> Column:
        return (
            (date_cell(value) == "")
            & value.isNotNull()
            & ~string_value(value).eqNullSafe("")
        )

    def is_invalid_array(value: Column) -> Column:
        return ~json_type(value).isin("null", "array")

    losses = {
        "founding_date": is_invalid_date(
            coalesce_keys(col("record"), FOUNDING_DATE_KEYS)
        ),
        "debut_date": array_size(
            F.filter("squad", lambda player: is_invalid_date(player["debut_date"]))
        ),
        "colors": is_invalid_array(get_club_value("colors")),
        "players": is_invalid_array(get_club_value(PLAYERS_KEY)),
        "player_element": array_size(F.filter("squad", lambda player: player.isNull())),
    }
    keys = [*FOUNDING_DATE_KEYS, "colors", PLAYERS_KEY]
    accepted = classify_lines(lines, CLUB_FEED.rules, keys).filter(has_status(ACCEPTED))
    squads = evaluate_once(
        accepted, "squad", object_elements(get_club_value(PLAYERS_KEY), ["debut_date"])
    )
    losses_by_kind = map_from_arrays(
        lit(list(losses)), array(*(loss.cast("int") for loss in losses.values()))
    )
    return (
        squads.select("provider", explode(losses_by_kind).alias("loss_kind", "lost"))
        .filter(col("lost") > 0)
        .groupBy("provider", "loss_kind")
        .agg(F.sum("lost").alias("lost_values"), count("*").alias("affected_lines"))
    )


def draw_review_sample(
    messages: DataFrame, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Return a deterministic, masked sample of distinct messages, stratified by provider and status.

    Messages are ranked by a hash of their id. Spark applies the rank limit per task before the shuffle, so a
    high-volume provider does not cause skew. Text is fetched and masked only for the sampled lines.
    """
    group_cols = ["provider", "status"]
    classified = classify_lines(spread(messages), CLUB_FEED.rules)
    statuses = materialize(
        classified.select("message_id", *group_cols).distinct(), "statuses"
    )
    sample_window = Window.partitionBy(*group_cols).orderBy(
        sha2(col("message_id").cast("string"), 256), "message_id"
    )
    sampled_ids = statuses.withColumn(
        "draw_rank", row_number().over(sample_window)
    ).filter(col("draw_rank") <= sample_size)
    group_sizes = statuses.groupBy(*group_cols).agg(count("*").alias("group_size"))
    sample = materialize(sampled_ids.join(group_sizes, group_cols), "sample")
    sampled_lines = (
        messages.select("message_id", "line_text")
        .join(sample, "message_id")
        .dropDuplicates(["message_id"])
    )
    masked_line = when(~has_status(OVERSIZE), mask_text(col("line_text"))).alias(
        "masked_line"
    )
    return sampled_lines.select(
        "message_id", *group_cols, "draw_rank", "group_size", masked_line
    )


def provider_quality_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the quality of the received lines per provider and day, with subtotals and a grand total."""
    return build_quality_rollup(read_classified_messages(spark, data_dir))


def silent_value_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values dropped from accepted lines without being recorded in a dead letter or counter."""
    return count_value_losses(read_messages(spark, data_dir))


def sample_lines_for_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to five masked lines per provider and status for manual review."""
    return draw_review_sample(
        to_message_lines(read_table(spark, data_dir, "feed_lines"))
    )
