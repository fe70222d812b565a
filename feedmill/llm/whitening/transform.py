"""Fit a PCA whitening model on all embeddings in a table, and apply it to any table.

::

    whitening = Whitening.fit(embeddings, components=128)
    whitening.apply(embeddings)

Input tables need a numeric array column ``embedding``. A vector is valid unless it is null, is empty, or contains a
null or non-finite element. No other column is read, so ids may be null or duplicated.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    col,
    lit,
    size,
    struct,
    when,
)

from feedmill.llm.support.arrays import flatten_values, lengths_to_offsets
from feedmill.llm.support.frames import limit_arrow_batch_size
from feedmill.llm.whitening.eigen import eigenpairs
from feedmill.llm.whitening.moments import (
    Moments,
    VectorMap,
    measure,
    compute_centred_moments,
)
from feedmill.sources.workspace import materialize, working_data

# Caps the covariance matrix collected to the driver and the projection matrix sent to tasks at 128 MB each.
MAX_DIMENSIONS = 4096

# A variance below this fraction of the total is indistinguishable from rounding error.
_MIN_VARIANCE_RATIO = 1e-11


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening model: principal ``axes`` as unit column vectors, and their ``variances`` in descending order.

    ``identity_error`` is the maximum absolute element-wise difference between the covariance of the whitened training
    vectors and the identity matrix.
    """

    moments: Moments
    axes: np.ndarray
    variances: np.ndarray
    identity_error: float = 0.0

    @classmethod
    def fit(
        cls,
        embeddings: DataFrame,
        components: int | None = None,
        *,
        distinct: bool = True,
    ) -> "Whitening":
        """Fit up to ``components`` axes on all valid vectors of the most common length; ties go to the longer length.

        With ``distinct``, vectors are deduplicated so that repeated texts do not bias the axes. Zero-variance
        directions cannot be whitened and are dropped, so fewer than two distinct vectors produce no axes. Axes with
        equal variances form an arbitrary orthonormal basis of their eigenspace.
        """
        with working_data(embeddings.sparkSession):
            vectors = embeddings.select("embedding").filter(
                is_valid_vector(col("embedding"))
            )
            vectors = (
                materialize(vectors.distinct(), "fit-list") if distinct else vectors
            )
            if not (dimensions := _most_common_dimension(vectors)):
                return cls(measure(vectors, 0), np.zeros((0, 0)), np.zeros(0))
            vectors = vectors.filter(size("embedding") == dimensions)
            model = cls.from_moments(measure(vectors, dimensions), components)

            _, covariance = compute_centred_moments(
                vectors, model._whitener(), len(model.variances)
            )
            return replace(
                model,
                identity_error=float(
                    np.abs(covariance - np.eye(len(covariance))).max(initial=0)
                ),
            )

    @classmethod
    def from_moments(
        cls, moments: Moments, components: int | None = None
    ) -> "Whitening":
        """Build a model from the top ``components`` axes with non-zero variance. ``identity_error`` is not computed."""
        variances, axes = eigenpairs(moments.covariance)
        top_indices = np.flatnonzero(
            variances > _MIN_VARIANCE_RATIO * np.trace(moments.covariance)
        )[:components]
        return cls(moments, axes[:, top_indices], variances[top_indices])

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each axis."""
        return self.variances / np.trace(self.moments.covariance)

    def apply(self, embeddings: DataFrame) -> DataFrame:
        """Add ``whitened``, the centred vector projected onto the axes and scaled to unit variance, without a shuffle.

        The result is null for invalid vectors and vectors of the wrong length. An existing ``whitened`` column is
        replaced, and other columns pass through.
        """
        return _with_transformed_vectors(
            embeddings, "embedding", len(self.axes), self._whitener(), "whitened"
        )

    def restore(self, df: DataFrame) -> DataFrame:
        """Add ``restored``, the inverse transform of ``whitened``. Components along dropped axes are not recovered.

        The result is null if ``whitened`` is invalid or the wrong length. Other columns are handled as in ``apply``.
        """
        origin = self.moments.origin
        remainder = self.moments.remainder
        loadings = self.axes * np.sqrt(self.variances)

        def unwhiten(whitened: np.ndarray) -> np.ndarray:
            return whitened @ loadings.T + remainder + origin

        return _with_transformed_vectors(
            df, "whitened", len(self.variances), unwhiten, "restored"
        )

    def _whitener(self) -> VectorMap:
        """Build the whitening function sent to tasks, keeping the covariance matrix out of its closure."""
        moments = replace(self.moments, covariance=None)
        projection = self.axes / np.sqrt(self.variances)
        return lambda vectors: moments.centred(vectors) @ projection


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is non-empty and all its elements are finite. Never returns null."""
    is_finite = (array_min(vector) > float("-inf")) & (array_max(vector) < float("inf"))
    # For an absent value, array_contains returns null if and only if the array contains a null.
    has_no_nulls = array_contains(
        vector.cast("array<double>"), float("inf")
    ).isNotNull()
    return coalesce(is_finite & has_no_nulls, lit(False))


def _with_transformed_vectors(
    df: DataFrame, source: str, length: int, map_fn: VectorMap, target: str
) -> DataFrame:
    """Add ``target`` by applying ``map_fn`` to each valid ``source`` vector of the given length; null otherwise."""

    @arrow_udf("array<double>")
    def map_vectors(vectors: pa.Array) -> pa.Array:
        values, offsets = flatten_values(vectors)
        valid_mask = np.diff(offsets) > 0
        transformed = map_fn(values.reshape(valid_mask.sum(), length))
        output_offsets = pa.array(
            lengths_to_offsets(valid_mask * transformed.shape[1]), pa.int32()
        )
        return pa.ListArray.from_arrays(
            output_offsets, transformed.ravel(), mask=pa.array(~valid_mask)
        )

    limit_arrow_batch_size(df.sparkSession)
    is_valid = is_valid_vector(col(source)) & (size(source) == length)
    return df.withColumn(
        target, map_vectors.asNondeterministic()(when(is_valid, col(source)))
    )


def _most_common_dimension(vectors: DataFrame) -> int:
    length_counts = vectors.groupBy(size("embedding").alias("length")).count()
    dimensions = (
        length_counts.agg(F.max(struct("count", "length"))["length"]).first()[0] or 0
    )
    if dimensions > MAX_DIMENSIONS:
        raise ValueError(f"vectors may have at most {MAX_DIMENSIONS} dimensions")
    return dimensions
