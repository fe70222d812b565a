"""Train a language identifier on labelled texts, and predict the language of whole documents."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    floor,
    greatest,
    inline,
    least,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    struct,
    substring,
    transform,
    xxhash64,
)

from feedmill.llm.language import network
from feedmill.llm.language.foreign import generate_negative_windows
from feedmill.llm.language.network import (
    PADDING,
    WINDOW_BYTES,
    WINDOW_STRIDE,
    WindowClassifier,
)
from feedmill.llm.support.adam import Weights
from feedmill.llm.support.arrays import (
    flatten_bytes,
    positions_in_runs,
    run_indices,
    slice_texts,
)
from feedmill.llm.support.frames import (
    limit_arrow_batch_size,
    unique_column_name,
    text_or_empty,
)

UNDETERMINED = "und"
MAX_TRAINING_WINDOWS = 40_000
MIN_SCORE = 0.5

_WINDOW_BATCH_SIZE = 4096
# Labelled windows per synthetic negative, and the count below which the labelled windows are oversampled.
_LABELLED_PER_FOREIGN, _LEAST_LABELLED = 4, 4_000


@dataclass(frozen=True)
class LanguageIdentifier:
    """Network weights (about 300 KB) and the language of each output class except the last, which means unknown."""

    languages: tuple[str, ...]
    weights: Weights


def train_identifier(
    docs: DataFrame, max_windows: int = MAX_TRAINING_WINDOWS, seed: int = 0
) -> LanguageIdentifier:
    """Train on a seeded sample of at most ``max_windows`` windows from the ``text`` of rows that have a ``lang``.

    The sample is balanced across languages, and across the documents of each language. Windows are sampled at random
    offsets. Synthetic negatives make up 20% of the sample and train the unknown class. Rows with no label or no
    letters are ignored; if no rows remain, the returned identifier has no languages.
    """
    max_labelled = max_windows * _LABELLED_PER_FOREIGN // (_LABELLED_PER_FOREIGN + 1)
    doc_hash = xxhash64(lit(seed), "doc_id", "text")
    valid = docs.filter(col("lang").isNotNull() & text_or_empty().rlike(r"\p{L}"))
    texts = valid.select(
        col("lang").cast("string"),
        text_or_empty().cast("binary").alias("bytes"),
        doc_hash.alias("draw"),
    )
    doc_counts = dict(texts.groupBy("lang").count().take(max_labelled + 1))
    if len(doc_counts) > max_labelled:
        raise ValueError(
            f"{max_windows} windows cannot cover all the languages that occur"
        )
    if not doc_counts:
        return LanguageIdentifier((), {})

    languages = tuple(sorted(doc_counts))
    doc_count_map = map_from_arrays(
        lit(list(doc_counts)), lit(list(doc_counts.values()))
    )
    quota = max_labelled / len(languages) / doc_count_map[col("lang")]
    sample = (
        _sample_windows(texts, quota)
        .orderBy("draw", "lang", "window")
        .take(max_labelled)
    )
    sample *= max(min(_LEAST_LABELLED, max_labelled) // len(sample), 1)
    windows = [row.window for row in sample]
    negatives = generate_negative_windows(
        windows, len(windows) // _LABELLED_PER_FOREIGN, seed
    )
    labels = np.append(
        np.searchsorted(languages, [row.lang for row in sample]),
        np.full(len(negatives), len(languages)),
    )
    weights = network.train(
        network.pad_windows(windows + negatives), labels, len(languages) + 1, seed
    )
    return LanguageIdentifier(languages, weights)


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its ``score`` from 0 to 1, based only on the text.

    Texts of any length are split into overlapping windows, whose log-probabilities are averaged. The score is the top
    language's probability among the known languages, multiplied by the fraction of the text that matches any of them,
    so it is near 0 for gibberish and unknown scripts. Ties go to the first language in code point order. Texts that
    are null or have no letters get ``und`` with score 0, as do all texts if the identifier has no languages. Rows,
    including duplicates, are scored independently, without a shuffle. Existing ``lang_pred`` and ``score`` columns are
    overwritten, and all other columns are preserved.
    """
    pred_col = unique_column_name(docs, "_verdict")
    scored = _with_prediction(docs, identifier, pred_col)
    return scored.withColumns(
        {name: col(pred_col)[name] for name in ("lang_pred", "score")}
    ).drop(pred_col)


def filter_by_language_score(
    docs: DataFrame, identifier: LanguageIdentifier, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the unmodified rows that :func:`identify_languages` assigns a known language with at least ``min_score``.

    Raises ValueError if the identifier has no languages and any text has a letter, to avoid dropping the whole corpus.
    """
    if not (
        identifier.languages or docs.filter(text_or_empty().rlike(r"\p{L}")).isEmpty()
    ):
        raise ValueError(
            "no language was learned; label some of the documents in the column lang"
        )
    pred_col = unique_column_name(docs, "_verdict")
    is_accepted = (col(pred_col)["lang_pred"] != UNDETERMINED) & (
        col(pred_col)["score"] >= min_score
    )
    return (
        _with_prediction(docs, identifier, pred_col).filter(is_accepted).drop(pred_col)
    )


def _sample_windows(texts: DataFrame, quota: Column) -> DataFrame:
    """Sample ``quota`` windows per text with stochastic rounding, capped at the number needed to cover the text."""
    length = F.length("bytes")
    count = least(
        floor(quota + pmod("draw", lit(1 << 30)) / (1 << 30)),
        ceil(length / WINDOW_STRIDE),
    )
    window_hashes = transform(sequence(lit(1), count), lambda i: xxhash64("draw", i))

    def extract_window(window_hash: Column) -> Column:
        start = (
            pmod(window_hash, greatest(length - WINDOW_BYTES // 2, lit(1))).cast("int")
            + 1
        )
        return struct(
            substring("bytes", start, WINDOW_BYTES).alias("window"),
            window_hash.alias("draw"),
        )

    return texts.filter(count > 0).select(
        "lang", inline(transform(window_hashes, extract_window))
    )


def _with_prediction(
    docs: DataFrame, identifier: LanguageIdentifier, output_col: str
) -> DataFrame:
    @arrow_udf("lang_pred string, score double")
    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        labels = pa.array([*identifier.languages, UNDETERMINED])
        classifier = (
            WindowClassifier(identifier.weights) if identifier.languages else None
        )
        for texts in (
            batch[chunk] for batch in batches for chunk in slice_texts(batch)
        ):
            label_ids = np.full(len(texts), len(labels) - 1)
            scores = np.zeros(len(texts))
            valid_rows = np.flatnonzero(pc.match_substring_regex(texts, r"\p{L}"))
            if classifier and len(valid_rows):
                probabilities = _predict_probabilities(
                    classifier, texts.take(valid_rows), len(identifier.languages)
                )
                label_ids[valid_rows], scores[valid_rows] = probabilities.argmax(
                    axis=1
                ), probabilities.max(axis=1)
            yield pa.StructArray.from_arrays(
                [labels.take(label_ids), pa.array(scores)], ["lang_pred", "score"]
            )

    limit_arrow_batch_size(docs.sparkSession)
    # Mark the UDF as nondeterministic so that Spark never inlines it into each expression that uses the prediction.
    return docs.withColumn(
        output_col, predict_language.asNondeterministic()(text_or_empty())
    )


def _predict_probabilities(
    classifier: WindowClassifier, texts: pa.Array, num_languages: int
) -> np.ndarray:
    """Return the score of each non-empty text for each language. Windows are weighted by their length."""
    data, offsets = flatten_bytes(texts)
    window_view = sliding_window_view(
        np.pad(network.fold(data), (0, WINDOW_BYTES)), WINDOW_BYTES
    )
    lengths = np.diff(offsets)
    window_counts = -(-lengths // WINDOW_STRIDE)
    text_indices = run_indices(window_counts)
    starts = offsets[text_indices] + positions_in_runs(window_counts) * WINDOW_STRIDE
    bytes_left = offsets[text_indices + 1] - starts

    totals = np.zeros((len(texts), num_languages))
    known_mass = np.zeros(len(texts))
    for batch_start in range(0, len(starts), _WINDOW_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
        windows = np.where(
            np.arange(WINDOW_BYTES) < bytes_left[batch, None],
            window_view[starts[batch]],
            PADDING,
        )
        log_probs = classifier.log_probabilities(windows)[:, :num_languages].astype(
            np.float64
        )
        weights = np.minimum(bytes_left[batch], WINDOW_STRIDE)
        np.add.at(totals, text_indices[batch], log_probs * weights[:, None])
        known_mass += np.bincount(
            text_indices[batch], np.exp(log_probs).sum(axis=1) * weights, len(texts)
        )
    return (
        np.exp(network.log_softmax(totals / lengths[:, None]))
        * np.minimum(known_mass / lengths, 1)[:, None]
    )
