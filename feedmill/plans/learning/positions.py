"""Predict players' positions from shirt number, goals and age, using naive Bayes on frequency tables.

Positions are free text, so label cardinality is unbounded. A player is joined only to labels that co-occur with one of
their feature values in training; every other label keeps a base score that is the same for all players.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    floor,
    greatest,
    lit,
    log2,
    posexplode,
    product,
    struct,
    trim,
    upper,
    when,
    zeroifnull,
)

from feedmill.clubs.tables import read_table
from feedmill.functions.text import empty_to_null, is_non_empty, parse_small_integer
from feedmill.operators.cross_fit import cross_fit, publish_predictions
from feedmill.operators.lookup import salted_lookup_join
from feedmill.operators.newest import get_latest_per_key
from feedmill.sources.workspace import materialize, work_folder

_FEATURES = ["shirt", "goal_band", "age_band"]
# Sentinel for a missing or non-numeric value.
_UNKNOWN = -1
_SMOOTHING = 0.05


def predict_positions(players: DataFrame, output_dir: str) -> DataFrame:
    """Publish each player's known and predicted position with a confidence score, and the held-out accuracy."""
    examples = players.filter(is_non_empty(col("player_id"))).select(
        "player_id",
        "row_id",
        empty_to_null(upper(trim("player_position"))).alias("known_position"),
        parse_small_integer(col("shirt_number")).alias("shirt"),
        floor(log2(parse_small_integer(col("goals")) + 1) * 2).alias("goal_band"),
        floor(parse_small_integer(col("age")) / 5).alias("age_band"),
    )
    latest = get_latest_per_key(examples, ["player_id"], ["row_id"]).fillna(
        _UNKNOWN, _FEATURES
    )
    scored = cross_fit(latest, col("player_id"), "known_position", _fit_and_predict)
    is_correct = (col("predicted_position") == col("known_position")).cast("int")
    return publish_predictions(
        scored, {"players": count(is_correct), "accuracy": avg(is_correct)}, output_dir
    )


def learn_player_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the position of every stored player, to impute missing values and flag suspect ones."""
    return predict_positions(
        read_table(spark, data_dir, "legacy_players"), work_folder(spark, "positions")
    )


def _fit_and_predict(training: DataFrame, held_out: DataFrame) -> DataFrame:
    exploded_features = posexplode(array(*_FEATURES)).alias("feature", "value")
    observations = training.select(
        col("known_position").alias("label"), exploded_features
    )
    counts = materialize(
        observations.groupBy("label", "feature", "value").count(), "position-counts"
    )

    # A label's base score is its prior times the smoothed likelihood of an unseen value for each feature.
    player_count = F.sum("count") / len(_FEATURES)
    base_score = player_count
    for _, cardinality in (
        counts.groupBy("feature").agg(count_distinct("value")).collect()
    ):
        base_score = (
            base_score * _SMOOTHING / (player_count + _SMOOTHING * (cardinality + 1))
        )
    labels = counts.groupBy("label").agg(base_score.alias("base"))
    base_stats = labels.agg(
        F.sum("base"), F.max("base"), F.max(struct("base", "label"))["label"]
    ).first()
    total_base_score, max_base_score = (
        lit(value).cast("double") for value in base_stats[:2]
    )
    fallback_label = lit(base_stats[2]).cast("string")

    profiles = (
        held_out.select(*_FEATURES)
        .distinct()
        .select("*", F.hash(*_FEATURES).alias("profile"), exploded_features)
    )
    # Salt the join to handle skew: a few age bands cover nearly all profiles.
    joined = salted_lookup_join(
        profiles,
        counts.join(labels, "label"),
        ["feature", "value"],
        spread_by="profile",
        how="inner",
    )
    grouped = joined.groupBy(*_FEATURES, "label", "base")
    scores = grouped.agg(
        (col("base") * product(1 + col("count") / _SMOOTHING)).alias("score")
    )
    predictions = scores.groupBy(*_FEATURES).agg(
        F.max(struct("score", "label")).alias("best"),
        F.sum(col("score") - col("base")).alias("gain"),
    )
    best = greatest(
        "best", struct(max_base_score.alias("score"), fallback_label.alias("label"))
    )
    posterior = best["score"] / (total_base_score + zeroifnull("gain"))
    return salted_lookup_join(
        held_out, predictions, _FEATURES, spread_by="player_id"
    ).select(
        "player_id",
        "known_position",
        best["label"].alias("predicted_position"),
        when(posterior > 1, 1.0).otherwise(posterior).alias("confidence"),
    )
