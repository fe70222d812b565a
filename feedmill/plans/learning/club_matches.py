"""Predict whether two ids refer to the same club, using logistic regression on similarity features of labelled pairs."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_size,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    exp,
    explode,
    flatten,
    least,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    trim,
    try_divide,
    upper,
    when,
    year,
)

from feedmill.clubs.records import RECORD_ORDER, with_record_time
from feedmill.clubs.tables import read_table
from feedmill.functions.dates import parse_date
from feedmill.functions.search_keys import search_key
from feedmill.functions.text import empty_to_null
from feedmill.operators.cross_fit import cross_fit, publish_predictions
from feedmill.operators.lookup import salted_lookup_join
from feedmill.operators.newest import newest_value, oldest_value
from feedmill.sources.workspace import materialize, work_folder

MATCH_THRESHOLD = 0.5

_TEXT_FIELDS = (
    "club_name",
    "city",
    "state_code",
    "stadium",
    "president",
    "nickname",
    "founded",
    "founding_year",
)
_ARRAY_FIELDS = ("colors", "squad")
_MATCH_FIELDS = (*_TEXT_FIELDS, *_ARRAY_FIELDS, "name_trigrams")
_L2_REG_PARAM = 0.01
_MAX_ITERATIONS = 15


def build_club_profiles(records: DataFrame) -> DataFrame:
    """Build a profile per club id, holding a set of values for each match field.

    The sets use only the id's oldest and newest non-empty values. These are where a re-registered club's old and new
    ids overlap, and they keep the profile small however many records the club has.
    """
    founded = parse_date(col("founding_date"))
    derived = {
        "founded": founded,
        "founding_year": year(founded),
        "squad": col("players.player_name"),
    }
    cleaned = {
        name: empty_to_null(upper(trim(col(name).cast("string"))))
        for name in _TEXT_FIELDS
    }
    cleaned |= {name: when(size(name) > 0, col(name)) for name in _ARRAY_FIELDS}

    def collect_values(name: str) -> Column:
        values = array_compact(
            array(
                *(
                    agg_fn(col(name), RECORD_ORDER)
                    for agg_fn in (oldest_value, newest_value)
                )
            )
        )
        return array_distinct(
            array_compact(flatten(values)) if name in _ARRAY_FIELDS else values
        ).alias(name)

    profiles = (
        with_record_time(records)
        .withColumns(derived)
        .withColumns(cleaned)
        .groupBy("club_id")
        .agg(*map(collect_values, cleaned))
    )
    trigrams = regexp_extract_all(
        search_key(concat_ws(" ", "club_name")), lit("(?=(...))"), 1
    )
    profiles_with_trigrams = profiles.withColumn(
        "name_trigrams", array_distinct(trigrams)
    )
    return profiles_with_trigrams.select(
        "club_id", struct(*_MATCH_FIELDS).alias("profile")
    )


def score_pairs(pairs: DataFrame, records: DataFrame, output_dir: str) -> DataFrame:
    """Publish a match score for every pair, and the held-out precision and recall.

    A pair and its reverse are assigned to the same fold. An id without records yields all-zero features.
    """
    candidate_ids = pairs.select(
        explode(array("club_id_a", "club_id_b")).alias("club_id")
    ).distinct()
    candidate_records = salted_lookup_join(
        records, candidate_ids, ["club_id"], spread_by="record_id", how="left_semi"
    )
    profiles = materialize(build_club_profiles(candidate_records), "profiles")
    for side in "ab":
        pairs = salted_lookup_join(
            pairs,
            profiles.toDF(f"club_id_{side}", side),
            [f"club_id_{side}"],
            spread_by="pair_id",
        )
    features = array(
        *(
            term
            for name in _MATCH_FIELDS
            for term in _similarity_features(col("a")[name], col("b")[name])
        )
    )
    sorted_ids = sort_array(array("club_id_a", "club_id_b"))
    examples = pairs.select(
        "pair_id", "same_club", sorted_ids.alias("ids"), features.alias("agreement")
    )

    scored = cross_fit(examples, col("ids"), "same_club", _fit_and_score)
    predicted = col("predicted_same")
    actual = col("same_club")
    metrics = {
        "pairs": count(actual),
        "precision": avg(when(predicted, actual.cast("int"))),
        "recall": avg(when(actual, predicted.cast("int"))),
    }
    predictions = scored.withColumn(
        "predicted_same", col("match_score") >= MATCH_THRESHOLD
    )
    return publish_predictions(predictions, metrics, output_dir)


def learn_club_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every id pair submitted for review, including pairs that are not labelled yet."""
    pairs, records = (
        read_table(spark, data_dir, name)
        for name in ("club_pair_labels", "club_records")
    )
    return score_pairs(pairs, records, work_folder(spark, "matches"))


def _similarity_features(values_a: Column, values_b: Column) -> list[Column]:
    """Return the overlap coefficient and a flag for disjoint sets. Both are 0 if either set is null or empty."""
    min_size = least(array_size(values_a), array_size(values_b))
    overlap = try_divide(array_size(array_intersect(values_a, values_b)), min_size)
    return [coalesce(overlap, lit(0.0)), overlap.eqNullSafe(0).cast("double")]


def _fit_and_score(training: DataFrame, held_out: DataFrame) -> DataFrame:
    match_count, labelled_count = training.agg(
        count_if("same_club"), count("*")
    ).first()
    # Fall back to the base rate unless both classes are present, smoothed so that an empty training set predicts no match.
    score = lit((match_count + 1) / (labelled_count + 3))
    if 0 < match_count < labelled_count:
        features = array_to_vector(col("agreement")).alias("features")
        regression = LogisticRegression(regParam=_L2_REG_PARAM, maxIter=_MAX_ITERATIONS)
        model = regression.fit(
            training.select(features, col("same_club").cast("double").alias("label"))
        )
        # Score from the coefficients: the model references the session, which is not serializable once any job has used an Observation.
        terms = (
            col("agreement")[i] * weight
            for i, weight in enumerate(model.coefficients.toArray().tolist())
        )
        score = 1 / (1 + exp(-sum(terms, lit(model.intercept))))
    return held_out.select("pair_id", "same_club", score.alias("match_score"))
