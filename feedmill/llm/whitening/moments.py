"""Compute the mean and covariance of a vector column in two full passes, without shuffling the input rows."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import posexplode

from feedmill.llm.support.arrays import flatten_values, list_array
from feedmill.llm.support.frames import limit_arrow_batch_size

# Transforms a matrix with one vector per row, preserving the row count.
VectorMap = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Moments:
    """Vector statistics. The mean is split into ``origin + remainder`` to centre large vectors at full precision."""

    count: int
    sums: np.ndarray
    origin: np.ndarray
    remainder: np.ndarray
    covariance: np.ndarray

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Subtract the mean from each row vector."""
        return vectors - self.origin - self.remainder


def measure(vectors: DataFrame, dimensions: int) -> Moments:
    """Compute the population moments (divisor n) of a single column of finite, equal-length vectors.

    The first pass computes the mean, and the second centres the vectors before multiplying them. Each task emits one
    matrix of partial sums, regardless of its row count. All moments are zero for empty input.
    """
    count, *sums = _sum_outer_products(vectors, lambda rows: rows, (1, dimensions + 1))[
        0
    ]
    origin = np.array(sums) / max(count, 1)
    remainder, covariance = compute_centred_moments(
        vectors, lambda rows: rows - origin, dimensions
    )
    return Moments(int(count), np.array(sums), origin, remainder, covariance)


def compute_centred_moments(
    vectors: DataFrame, centre_fn: VectorMap, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the mean and covariance in one pass after applying ``centre_fn``, which must bring the mean near zero."""
    sums = _sum_outer_products(vectors, centre_fn, (dimensions + 1, dimensions + 1))
    means = sums / max(sums[0, 0], 1)
    if not np.isfinite(means).all():
        raise OverflowError(
            "the vectors are too large for their covariance to fit double precision"
        )
    second_moments = (means[1:, 1:] + means[1:, 1:].T) / 2
    remainder = means[0, 1:]
    return remainder, second_moments - np.outer(remainder, remainder)


def _sum_outer_products(
    vectors: DataFrame, map_fn: VectorMap, shape: tuple[int, int]
) -> np.ndarray:
    """Return the leading rows of the sum of ``outer(v, v)``, where ``v`` is a transformed vector with a 1 prepended."""
    limit_arrow_batch_size(vectors.sparkSession)
    num_rows, num_cols = shape

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in filter(len, batches):
            matrix = (
                flatten_values(batch[0])[0]
                .astype(np.float64, copy=False)
                .reshape(len(batch), -1)
            )
            augmented = np.insert(map_fn(matrix), 0, 1, axis=1)
            sums += augmented[:, :num_rows].T @ augmented
        if sums[0, 0]:
            cells = list_array(sums.ravel(), np.arange(num_rows + 1) * num_cols)
            yield pa.record_batch(
                {"row": np.arange(num_rows, dtype=np.int32), "cells": cells}
            )

    sums_df = vectors.mapInArrow(sum_partition, "row int, cells array<double>").select(
        "row", posexplode("cells")
    )
    cells = sums_df.groupBy("row", "pos").agg(F.sum("col").alias("sum")).toArrow()
    total = np.zeros(shape)
    total[cells["row"].to_numpy(), cells["pos"].to_numpy()] = cells["sum"].to_numpy()
    return total
