"""Learn a baseline for each provider's files and flag anomalous files.

A baseline is the median and its distance to the nearer quartile, so outliers do not inflate the deviation estimate.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    octet_length,
    percentile_approx,
    sqrt,
    try_divide,
    when,
)

from feedmill.clubs.feed import CLUBS
from feedmill.clubs.tables import split_delivery_lines, read_table
from feedmill.operators.classify import (
    BLANK,
    INVALID_STATUSES,
    classify_lines,
    has_status,
)
from feedmill.operators.lookup import salted_lookup_join
from feedmill.sources.workspace import materialize

# Robust z-score at or above which a file is flagged as abnormal.
ALERT_SCORE = 3.5
# Weight of the global baseline, expressed as an equivalent number of the provider's own files.
PRIOR_FILES = 3

_NORMAL_QUARTILE_Z_SCORE = 0.6745


@dataclass(frozen=True)
class FileMetric:
    """A per-file metric and the findings to report for abnormally low or high values; None ignores that direction."""

    name: str
    too_low: str | None
    too_high: str | None
    # Lower bound on the deviation, so that a low-variance provider is not flagged for minor changes.
    least_deviation: float
    # For a ratio, the denominator column. Ratios with small denominators have more sampling noise.
    out_of: str | None = None


FILE_METRICS = (
    FileMetric("log_bytes", "small_file", "large_file", least_deviation=0.6),
    FileMetric(
        "reject_rate",
        None,
        "many_rejects",
        least_deviation=0.02,
        out_of="content_lines",
    ),
    FileMetric(
        "completeness",
        "missing_fields",
        None,
        least_deviation=0.01,
        out_of="expected_fields",
    ),
)


def file_measures(files: DataFrame) -> DataFrame:
    """Compute each file's size, reject rate and completeness (the fraction of mapped club fields that are non-null)."""
    record = col("record")
    filled_fields = sum(
        field.read(record).isNotNull().cast("int") for field in CLUBS.fields
    )
    counts = (
        classify_lines(split_delivery_lines(files), keys=CLUBS.keys(from_child=False))
        .groupBy("file_id")
        .agg(
            count_if(~has_status(BLANK)).alias("content_lines"),
            count_if(has_status(*INVALID_STATUSES)).alias("invalid_lines"),
            (count(record) * len(CLUBS.fields)).alias("expected_fields"),
            F.sum(filled_fields).alias("filled_fields"),
        )
    )
    sizes = files.select(
        "file_id",
        "provider",
        octet_length("file_bytes").cast("bigint").alias("byte_count"),
    )
    metrics = {
        "log_bytes": log1p("byte_count"),
        "reject_rate": try_divide("invalid_lines", "content_lines"),
        "completeness": try_divide("filled_fields", "expected_fields"),
    }
    return sizes.join(counts, "file_id", "left").fillna(0).withColumns(metrics)


def compute_provider_baselines(file_metrics: DataFrame) -> DataFrame:
    """Compute each provider's median and deviation per metric, shrunk toward the global values for small samples."""
    aggregates = {}
    for metric in FILE_METRICS:
        quartiles = percentile_approx(metric.name, [0.25, 0.5, 0.75])
        aggregates[f"usual_{metric.name}"] = quartiles[1]
        min_quartile_distance = least(
            quartiles[1] - quartiles[0], quartiles[2] - quartiles[1]
        )
        aggregates[f"{metric.name}_deviation"] = (
            min_quartile_distance / _NORMAL_QUARTILE_Z_SCORE
        )
    global_stats = file_metrics.agg(*aggregates.values()).first()
    weight = count("*") / (count("*") + PRIOR_FILES)

    def shrink(stat: Column, global_stat: float | None) -> Column:
        prior = lit(global_stat).cast("double")
        return coalesce(weight * stat + (1 - weight) * prior, prior)

    return file_metrics.groupBy("provider").agg(
        *(
            shrink(stat, global_stat).alias(name)
            for (name, stat), global_stat in zip(aggregates.items(), global_stats)
        )
    )


def score_files(file_metrics: DataFrame, baselines: DataFrame) -> DataFrame:
    """Return each file with its provider's baseline, its largest z-score in a monitored direction, and its findings."""
    scores = {}
    for metric in FILE_METRICS:
        z_score = _z_score(metric)
        scores |= {
            name: score
            for name, score in ((metric.too_low, -z_score), (metric.too_high, z_score))
            if name
        }
    anomaly_score = greatest(lit(0.0), *scores.values())
    return salted_lookup_join(
        file_metrics, baselines, ["provider"], spread_by="file_id"
    ).select(
        "file_id",
        "provider",
        "byte_count",
        expm1("usual_log_bytes").alias("usual_byte_count"),
        "reject_rate",
        "usual_reject_rate",
        "completeness",
        "usual_completeness",
        anomaly_score.alias("anomaly_score"),
        (anomaly_score >= ALERT_SCORE).alias("is_abnormal"),
        concat_ws(
            ",", *(when(score >= ALERT_SCORE, name) for name, score in scores.items())
        ).alias("findings"),
    )


def learn_abnormal_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every archived delivery against the baseline learned from its provider's files."""
    file_metrics = materialize(
        file_measures(read_table(spark, data_dir, "feed_files")), "file-measures"
    )
    return score_files(file_metrics, compute_provider_baselines(file_metrics))


def _z_score(metric: FileMetric) -> Column:
    value = col(metric.name)
    baseline = col(f"usual_{metric.name}")
    deviation = greatest(col(f"{metric.name}_deviation"), lit(metric.least_deviation))
    if metric.out_of:
        pooled = (value + baseline) / 2
        deviation = greatest(
            deviation,
            sqrt(try_divide(F.abs(pooled * (1 - pooled)), col(metric.out_of))),
        )
    return (value - baseline) / deviation
