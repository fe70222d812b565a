"""Save and load a whitening model, so later queries and new rows are projected into the same space as existing rows.

The model directory is a Parquet table with one row per dimension. The summary file is written last as a commit marker,
so a partially written model cannot be loaded.
"""

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from feedmill.llm.support.arrays import flatten_values, list_array
from feedmill.llm.whitening.moments import Moments
from feedmill.llm.whitening.transform import Whitening
from feedmill.sources.filesystem import find, escape_glob, read_text, write_text

SUMMARY_FILE = "_whitening.json"

_VECTOR_FIELDS = ("sums", "origin", "remainder")


def save_whitening(spark: SparkSession, whitening: Whitening, path: str) -> None:
    """Save a fitted model at full precision. Fails if the path already exists."""
    moments = whitening.moments
    columns = {
        "dimension": np.arange(len(whitening.axes)),
        **{name: getattr(moments, name) for name in _VECTOR_FIELDS},
        "covariance": _matrix_to_list_array(moments.covariance),
        "axes": _matrix_to_list_array(whitening.axes),
    }
    spark.createDataFrame(pa.table(columns)).write.parquet(path)
    summary = {
        "count": moments.count,
        "variances": whitening.variances.tolist(),
        "error": whitening.identity_error,
    }
    write_text(spark, f"{path}/{SUMMARY_FILE}", json.dumps(summary) + "\n")


def load_whitening(spark: SparkSession, path: str) -> Whitening:
    """Load a model saved by :func:`save_whitening`. Raises FileNotFoundError if it is missing or incomplete."""
    if not find(spark, path, SUMMARY_FILE):
        raise FileNotFoundError(f"there is no complete whitening at {path}")
    summary = json.loads(read_text(spark, f"{path}/{SUMMARY_FILE}"))
    table = spark.read.parquet(escape_glob(path)).toArrow().sort_by("dimension")
    variances = np.array(summary["variances"])

    def read_matrix(name: str, width: int) -> np.ndarray:
        return flatten_values(table[name].combine_chunks())[0].reshape(
            len(table), width
        )

    vectors = {name: table[name].to_numpy() for name in _VECTOR_FIELDS}
    moments = Moments(
        summary["count"], **vectors, covariance=read_matrix("covariance", len(table))
    )
    return Whitening(
        moments, read_matrix("axes", len(variances)), variances, summary["error"]
    )


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
