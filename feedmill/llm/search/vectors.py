"""Convert equal-length Arrow lists to the rows of a double-precision matrix."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def scale_vectors(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Scale each vector by a power of two to avoid overflow or underflow in its norm. Preserves cosine similarity."""
    matrix = pc.list_flatten(embeddings).to_numpy().reshape(len(embeddings), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def l2_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row."""
    return np.sqrt((vectors * vectors).sum(axis=1))


def normalize_vectors(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Normalize vectors to unit length. Double precision is needed to rank near-duplicates correctly."""
    vectors = scale_vectors(embeddings)
    return vectors / l2_norms(vectors)[:, None]
