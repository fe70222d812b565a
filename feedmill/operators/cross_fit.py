"""Out-of-fold prediction: every row is scored by a model that was trained without it."""

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from feedmill.sources.parquet import store
from feedmill.sources.publication import Publication
from feedmill.sources.workspace import materialize

FOLDS = 3

# Takes the labelled training rows (possibly empty) and the rows to score; returns the scored rows.
Learner = Callable[[DataFrame, DataFrame], DataFrame]

logger = logging.getLogger(__name__)


def cross_fit(
    examples: DataFrame,
    group_key: Column,
    label: str,
    learner: Learner,
    folds: int = FOLDS,
) -> DataFrame:
    """Score every example, labelled or not, with a model trained without any labels from the same ``group_key``.

    Folds are assigned by hashing the group key, so they are stable across retries and reruns. The per-fold models are
    trained concurrently.
    """
    with_folds = materialize(
        examples.withColumn("_fold", pmod(xxhash64(group_key), lit(folds))), "examples"
    )

    @inheritable_thread_target(examples.sparkSession)
    def score_fold(fold: int) -> DataFrame:
        is_held_out = col("_fold") == fold
        return learner(
            with_folds.filter(~is_held_out & col(label).isNotNull()),
            with_folds.filter(is_held_out),
        )

    with ThreadPoolExecutor(folds) as pool:
        futures = [
            pool.submit(copy_context().run, score_fold, fold) for fold in range(folds)
        ]
        return reduce(DataFrame.unionByName, (future.result() for future in futures))


def publish_predictions(
    scored: DataFrame, metrics: dict[str, Column], output_dir: str
) -> DataFrame:
    """Publish out-of-fold ``predictions`` with a one-row ``report`` of aggregate metrics, and log the report."""
    with Publication(scored.sparkSession, output_dir).new_run() as run_dir:
        predictions = store(scored, f"{run_dir}/predictions")
        report = store(
            predictions.agg(*(metric.alias(name) for name, metric in metrics.items())),
            f"{run_dir}/report",
        )
    logger.info("held-out quality of %s: %s", run_dir, report.first().asDict())
    return predictions
