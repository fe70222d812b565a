"""Estimate players' market values with ridge regression on the log-transformed value, solved in a single pass."""

import math

from pyspark.ml import PipelineModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    when,
)

from feedmill.clubs.records import get_latest_player_entries
from feedmill.clubs.tables import read_records
from feedmill.functions.text import normalize_label
from feedmill.operators.cross_fit import cross_fit, publish_predictions
from feedmill.sources.workspace import work_folder

# Values outside these inclusive ranges are treated as missing, so that a single outlier cannot skew the fit.
PLAUSIBLE_RANGES = {"age": (14, 50), "goals": (0, 500), "titles": (0, 200)}

_PLAYER_FIELDS = ["age", "goals", "player_position", "market_value"]
_CATEGORICAL_FEATURES = ["championship", "player_position"]
_NUMERIC_FEATURES = [
    f"{name}_{term}"
    for name in PLAUSIBLE_RANGES
    for term in ("missing", "log", "log_squared")
]
_NUM_HASHED_FEATURES = 256
_L2_REG_PARAM = 1e-6
_MAX_LOG_VALUE = math.log(2**63)


def predict_market_values(records: DataFrame, output_dir: str) -> DataFrame:
    """Publish each player's known and predicted value, and the held-out mean absolute error on the log scale."""
    players = get_latest_player_entries(
        records, ["championship", "titles"], _PLAYER_FIELDS
    )
    numeric_features = [
        feature
        for name in PLAUSIBLE_RANGES
        for feature in _log_polynomial_features(name)
    ]
    examples = players.select(
        "player_id",
        when(col("market_value") > 0, col("market_value")).alias("known_value"),
        *(normalize_label(col(name)).alias(name) for name in _CATEGORICAL_FEATURES),
        *(
            feature.alias(name)
            for name, feature in zip(_NUMERIC_FEATURES, numeric_features)
        ),
    )
    scored = cross_fit(examples, col("player_id"), "known_value", _fit_and_predict)
    error = F.abs(log("predicted_value") - log("known_value"))
    return publish_predictions(
        scored, {"players": count(error), "mean_log_error": avg(error)}, output_dir
    )


def learn_market_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the value of every player in the typed records, to impute missing values and detect unit errors."""
    records = read_records(
        spark, data_dir, player_fields=["player_id", *_PLAYER_FIELDS]
    )
    return predict_market_values(records, work_folder(spark, "market-values"))


def _log_polynomial_features(name: str) -> list[Column]:
    """Return a missing-value indicator plus log and squared-log terms, which fit non-monotonic effects such as age."""
    log_value = when(col(name).between(*PLAUSIBLE_RANGES[name]), log1p(name))
    imputed = coalesce(log_value, lit(0.0))
    return [log_value.isNull().cast("double"), imputed, imputed * imputed]


def _fit_and_predict(training: DataFrame, held_out: DataFrame) -> DataFrame:
    predicted = lit(None).cast("double")
    if not training.isEmpty():
        hasher = FeatureHasher(
            inputCols=_CATEGORICAL_FEATURES,
            numFeatures=_NUM_HASHED_FEATURES,
            outputCol="categories",
        )
        encoder = PipelineModel(
            [
                hasher,
                VectorAssembler(
                    inputCols=["categories", *_NUMERIC_FEATURES], outputCol="features"
                ),
            ]
        )
        labelled = encoder.transform(training).withColumn("label", log("known_value"))
        model = LinearRegression(solver="normal", regParam=_L2_REG_PARAM).fit(labelled)
        held_out = model.transform(encoder.transform(held_out))
        predicted = exp(least(greatest("prediction", lit(0.0)), lit(_MAX_LOG_VALUE)))
    return held_out.select(
        "player_id", "known_value", predicted.alias("predicted_value")
    )
