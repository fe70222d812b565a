"""Incrementally update a whitening model as a table grows, reading only the new rows.

::

    new_moments = compute_moments(new_embeddings, whitening)
    if drift(whitening, new_moments).covariance > 0.1:
        whitening = update_whitening(whitening, new_moments)
"""

from dataclasses import replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size

from feedmill.llm.whitening.moments import Moments, measure
from feedmill.llm.whitening.transform import Whitening, is_valid_vector
from feedmill.sources.workspace import materialize, working_data


class Drift(NamedTuple):
    """Maximum absolute deviation of the whitened ``mean`` from zero, and of the ``covariance`` from the identity."""

    mean: float
    covariance: float


def compute_moments(
    embeddings: DataFrame, whitening: Whitening, *, distinct: bool = True
) -> Moments:
    """Compute the moments of all valid vectors matching the model's input length, ignoring other rows and columns.

    With ``distinct``, vectors are deduplicated within this table, but not against previously fitted data.
    """
    vector = col("embedding")
    dimensions = len(whitening.axes)
    with working_data(embeddings.sparkSession):
        vectors = embeddings.select(vector).filter(
            is_valid_vector(vector) & (size(vector) == dimensions)
        )
        return measure(
            materialize(vectors.distinct(), "fit-list") if distinct else vectors,
            dimensions,
        )


def drift(whitening: Whitening, moments: Moments) -> Drift:
    """Measure how far vectors with these moments have drifted from the model. Both metrics are 0 for empty input."""
    if not moments.count:
        return Drift(0.0, 0.0)
    projection = whitening.axes / np.sqrt(whitening.variances)
    mean_error = _mean_shift(whitening.moments, moments) @ projection
    covariance_error = projection.T @ moments.covariance @ projection - np.eye(
        len(whitening.variances)
    )
    return Drift(
        *(
            float(np.abs(error).max(initial=0))
            for error in (mean_error, covariance_error)
        )
    )


def update_whitening(
    whitening: Whitening, new: Moments, components: int | None = None
) -> Whitening:
    """Refit on the merged old and new moments. ``components`` defaults to the previous number of axes, if non-zero.

    The axes change, so previously whitened rows must be whitened again. ``identity_error`` is derived from the pooled
    covariance, since the old vectors are not reread.
    """
    if not new.count:
        return whitening
    model = Whitening.from_moments(
        _merge_moments(whitening.moments, new),
        components or len(whitening.variances) or None,
    )
    return replace(model, identity_error=drift(model, model.moments).covariance)


def _merge_moments(old: Moments, new: Moments) -> Moments:
    """Merge moments with the pairwise update of Chan, Golub and LeVeque (1979), multiplying only centred values."""
    count = old.count + new.count
    shift = _mean_shift(old, new)
    old_frac = old.count / count
    new_frac = new.count / count
    covariance = (
        old_frac * old.covariance
        + new_frac * new.covariance
        + old_frac * new_frac * np.outer(shift, shift)
    )
    return Moments(
        count,
        old.sums + new.sums,
        old.origin,
        old.remainder + new_frac * shift,
        covariance,
    )


def _mean_shift(old: Moments, new: Moments) -> np.ndarray:
    return old.centred(new.origin) + new.remainder
