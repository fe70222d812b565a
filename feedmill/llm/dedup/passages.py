"""Find and remove passages that repeat across documents, using sparse suffix arrays.

Only suffixes at minimiser positions whose leading n-gram occurs in at least two documents are kept. They are shuffled
with their surrounding words, sorted, compared with their neighbours, and extended to the left and right. This finds
exactly the words covered by a window of ``min_words`` words that also occurs in another document.

Words are compared exactly, ignoring the whitespace between them. Documents are ordered by id, nulls last, then by text
hash; the first to contain a window holds the original. Rows with the same id and text count as one document. A text
that is null, empty or shorter than a window has no passages, and repeats within a single text are ignored.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    flatten,
    isnotnull,
    isnull,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from feedmill.llm.dedup.sparse_suffixes import group_equal_windows, find_minimisers
from feedmill.llm.support.arrays import flatten_bytes, run_offsets, slice_texts
from feedmill.llm.support.bloom import BloomFilter, bloom_prefilter
from feedmill.llm.support.frames import (
    limit_arrow_batch_size,
    document_id,
    unpack_row,
    text_or_empty,
)
from feedmill.llm.support.words import (
    ngram_hashes,
    split_words,
    word_bounds,
    word_hashes,
)
from feedmill.operators.lookup import salted_lookup_join
from feedmill.sources.workspace import materialize, result_only

MIN_WORDS = 50
# An anchor with more suffixes than this is salted into pieces of about this size, whose matches are then merged.
SUFFIXES_PER_PIECE = 1024

_SUFFIX_BATCH_SIZE = 8192
_DOCUMENT_KEY = ["unnamed", "id", "text_hash"]
_DOCUMENT_KEY_SCHEMA = "unnamed boolean, id bigint, text_hash bigint"
_MATCH_SCHEMA = f"{_DOCUMENT_KEY_SCHEMA}, start_word int, end_word int, is_copy boolean, repeated boolean, window bigint"


def find_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    suffixes_per_piece: int = SUFFIXES_PER_PIECE,
) -> DataFrame:
    """Return ``doc_id``, ``start_word``, ``end_word`` and ``is_copy`` for each maximal repeated passage.

    Word positions are zero-based and ``end_word`` is exclusive. A copy is covered by windows that occur in an earlier
    document, and an original by windows shared only with later ones. Documents without repeated passages produce no
    rows. Other columns are ignored, and empty input gives an empty result.
    """
    passages = _find_passages(docs, min_words, suffixes_per_piece)
    return passages.select(
        when(~col("unnamed"), col("id")).alias("doc_id"),
        "start_word",
        "end_word",
        "is_copy",
    )


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    suffixes_per_piece: int = SUFFIXES_PER_PIECE,
) -> DataFrame:
    """Remove copied passages and their trailing whitespace from ``text``, preserving all rows and other columns."""

    @arrow_udf("string")
    def remove_spans(texts: pa.Array, copy_spans: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(texts)
        starts, _, word_offsets = word_bounds(data, offsets)
        cleaned_texts = []
        for row, spans in enumerate(copy_spans.to_pylist()):
            byte_offsets = np.append(
                starts[word_offsets[row] : word_offsets[row + 1]], offsets[row + 1]
            )
            bounds = [offsets[row], *byte_offsets[spans or []], offsets[row + 1]]
            cleaned_texts.append(
                b"".join(
                    data[start:end] for start, end in zip(bounds[::2], bounds[1::2])
                )
            )
        return pc.if_else(
            texts.is_null(),
            None,
            pa.array(cleaned_texts, pa.binary()).view(pa.string()),
        )

    copies = _find_passages(docs, min_words, suffixes_per_piece).filter("is_copy")
    spans = flatten(sort_array(collect_list(array("start_word", "end_word")))).alias(
        "spans"
    )
    copy_filter = BloomFilter.of_keys(copies, col("text_hash"))
    candidates = copy_filter.perhaps(docs, xxhash64(text_or_empty())).select(
        *_document_key_columns(), struct("*").alias("row")
    )
    with_spans = candidates.join(
        copies.groupBy(*_DOCUMENT_KEY).agg(spans), _DOCUMENT_KEY, "left"
    )
    cleaned = unpack_row(with_spans, "row", {"text": remove_spans("row.text", "spans")})
    return copy_filter.surely_not(docs, xxhash64(text_or_empty())).union(cleaned)


def _document_key_columns() -> list[Column]:
    """Return the three non-null key columns that identify a document and define its sort order."""
    columns = [
        isnull("doc_id"),
        coalesce(document_id(), lit(0)),
        xxhash64(text_or_empty()),
    ]
    return [column.alias(name) for column, name in zip(columns, _DOCUMENT_KEY)]


def _find_passages(
    docs: DataFrame, min_words: int, suffixes_per_piece: int
) -> DataFrame:
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(*_document_key_columns(), text_or_empty().alias("text"))
    with result_only(docs.sparkSession, "passages") as persist_result:
        anchors = _find_shared_anchors(
            materialize(_select_anchors(texts, min_words), "anchors"),
            suffixes_per_piece,
        )
        matches = materialize(
            _match_windows(_extract_suffixes(texts, anchors, min_words), min_words),
            "findings",
        )
        return persist_result(_merged(_merge_piece_matches(matches)))


def _select_anchors(texts: DataFrame, min_words: int) -> DataFrame:
    # Trade-off: longer anchors give fewer chance matches, while shorter ones are sparser.
    anchor_words = max(min_words // 4, 1)

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk] for batch in batches for chunk in slice_texts(batch["text"])
        ):
            anchors = find_minimisers(
                *word_hashes(rows["text"]), min_words, anchor_words
            )
            doc_keys = rows.select(_DOCUMENT_KEY).take(anchors.pop("text"))
            yield pa.record_batch(
                [*doc_keys.columns, *anchors.values()], [*_DOCUMENT_KEY, *anchors]
            )

    return texts.mapInArrow(
        extract_anchors,
        f"{_DOCUMENT_KEY_SCHEMA}, gram bigint, word int, first int, last int",
    )


def _find_shared_anchors(anchors: DataFrame, suffixes_per_piece: int) -> DataFrame:
    """Collect each document's ``anchors`` whose n-gram also occurs in another, omitting documents with none."""
    doc_hash = xxhash64(*_DOCUMENT_KEY)
    ngrams = anchors.groupBy("gram").agg(
        ceil(count("*") / suffixes_per_piece).alias("pieces"),
        (F.min(doc_hash) < F.max(doc_hash)).alias("shared"),
    )
    ngrams = materialize(ngrams.filter("shared").drop("shared"), "grams")
    candidates = bloom_prefilter(anchors, ngrams, "gram")
    shared_anchors = salted_lookup_join(
        candidates.withColumn("draw", xxhash64(doc_hash, "word")),
        ngrams,
        ["gram"],
        "draw",
        how="inner",
    )
    piece_key = xxhash64("gram", pmod("draw", "pieces")).alias("piece")
    anchor = struct(
        piece_key, (col("pieces") > 1).alias("divided"), "word", "first", "last"
    )
    # The size of each collected array is bounded by the length of its document.
    return materialize(
        shared_anchors.groupBy(*_DOCUMENT_KEY).agg(
            collect_set(anchor).alias("anchors")
        ),
        "repeated",
    )


def _extract_suffixes(
    texts: DataFrame, anchors: DataFrame, min_words: int
) -> DataFrame:
    """Return one row per anchor, with the ``context`` text that its windows cover, starting at word ``first``."""

    def extract_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk] for batch in batches for chunk in slice_texts(batch["text"])
        ):
            data, offsets = flatten_bytes(rows["text"])
            starts, ends, word_offsets = word_bounds(data, offsets)
            doc_indices = pc.list_parent_indices(rows["anchors"]).to_numpy()
            anchors = rows["anchors"].flatten()
            for start in range(0, len(doc_indices), _SUFFIX_BATCH_SIZE):
                chunk = slice(start, start + _SUFFIX_BATCH_SIZE)
                piece_key, is_split, word, first, last = anchors[chunk].flatten()
                base = word_offsets[doc_indices[chunk]]
                bounds = zip(
                    starts[base + first].tolist(),
                    ends[base + last + min_words - 1].tolist(),
                )
                contexts = pa.array(
                    [data[begin:end].tobytes() for begin, end in bounds], pa.binary()
                )
                columns = [
                    *rows.select(_DOCUMENT_KEY).take(doc_indices[chunk]).columns,
                    piece_key,
                    is_split,
                    word,
                    first,
                    contexts,
                ]
                yield pa.record_batch(
                    columns,
                    [*_DOCUMENT_KEY, "piece", "divided", "word", "first", "context"],
                )

    with_anchors = (
        bloom_prefilter(texts, anchors, "text_hash")
        .dropDuplicates(_DOCUMENT_KEY)
        .join(anchors, _DOCUMENT_KEY)
    )
    schema = f"{_DOCUMENT_KEY_SCHEMA}, piece bigint, divided boolean, word int, first int, context binary"
    return with_anchors.mapInArrow(extract_contexts, schema)


def _match_windows(suffixes: DataFrame, min_words: int) -> DataFrame:
    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = None
        for batch in batches:
            buffer = pa.concat_batches([buffer, batch]) if buffer else batch
            if len(buffer) >= _SUFFIX_BATCH_SIZE and (
                last_piece_start := run_offsets(buffer["piece"].to_numpy())[-2]
            ):
                yield from _match(buffer[:last_piece_start], min_words)
                buffer = buffer[last_piece_start:]
        if buffer:
            yield from _match(buffer, min_words)

    return (
        suffixes.repartition("piece")
        .sortWithinPartitions("piece")
        .mapInArrow(match_batches, _MATCH_SCHEMA)
    )


def _match(suffixes: pa.RecordBatch, min_words: int) -> Iterator[pa.RecordBatch]:
    """Yield the copy and original spans in a batch of suffixes, which must contain only complete pieces.

    When an anchor is split across pieces, a window's first occurrence in one piece may not be its first overall. It is
    emitted with a ``window`` hash and a flag for whether it was ``repeated`` within the piece.
    """
    doc_keys = suffixes.select(_DOCUMENT_KEY)
    contexts = suffixes["context"].cast(pa.binary()).view(pa.string())
    doc_ranks = _rank_documents(doc_keys)
    context_starts = suffixes["first"].to_numpy()
    is_split = suffixes["divided"].to_numpy(zero_copy_only=False)
    anchor_offsets = suffixes["word"].to_numpy() - context_starts
    words, offsets = split_words(contexts)
    word_ids = words.dictionary_encode().indices.to_numpy()

    def build_match_batch(
        rows, starts, last_starts, is_copy, is_repeated, window_hashes=None
    ) -> pa.RecordBatch:
        bounds = [
            (context_starts[rows] + positions).astype(np.int32)
            for positions in (starts, last_starts + min_words)
        ]
        flags = [
            np.broadcast_to(flag, len(rows)).copy() for flag in (is_copy, is_repeated)
        ]
        hashes = (
            pa.nulls(len(rows), pa.int64())
            if window_hashes is None
            else window_hashes.view(np.int64)
        )
        names = [
            *_DOCUMENT_KEY,
            "start_word",
            "end_word",
            "is_copy",
            "repeated",
            "window",
        ]
        return pa.record_batch(
            [*doc_keys.take(rows).columns, *bounds, *flags, hashes], names
        )

    # Masks indexed by [context, window start]: the window is a copy, is a first occurrence, is in multiple documents.
    copy_mask, first_mask, repeated_mask = np.zeros((3, len(suffixes), min_words), bool)
    for left_length, rows, group_offsets in group_equal_windows(
        word_ids, offsets, anchor_offsets, min_words
    ):
        ranks, sizes, index = (
            doc_ranks[rows],
            np.diff(group_offsets),
            (rows, anchor_offsets[rows] - left_length),
        )
        min_rank, max_rank = (
            np.repeat(ufunc.reduceat(ranks, group_offsets[:-1]), sizes)
            for ufunc in (np.minimum, np.maximum)
        )
        copy_mask[index], first_mask[index], repeated_mask[index] = (
            ranks > min_rank,
            ranks == min_rank,
            min_rank < max_rank,
        )

    # All windows in a context overlap at its anchor, so those with the same is_copy value form a single span.
    for is_copy, mask in (
        (True, copy_mask),
        (False, first_mask & repeated_mask & ~is_split[:, None]),
    ):
        rows = np.flatnonzero(mask.any(axis=1))
        last_starts = min_words - 1 - mask[rows, ::-1].argmax(axis=1)
        yield build_match_batch(
            rows, mask[rows].argmax(axis=1), last_starts, is_copy, True
        )
    unresolved = np.flatnonzero(is_split & first_mask.any(axis=1))
    hashes, hash_offsets = word_hashes(contexts.take(unresolved))
    rows, starts = np.nonzero(first_mask[unresolved])
    window_hashes = ngram_hashes(hashes, hash_offsets, min_words)[
        hash_offsets[rows] + starts
    ]
    yield build_match_batch(
        unresolved[rows],
        starts,
        starts,
        False,
        repeated_mask[unresolved[rows], starts],
        window_hashes,
    )


def _rank_documents(doc_keys: pa.RecordBatch) -> np.ndarray:
    """Return the zero-based dense rank of each row, ordered by document key."""
    keys = np.stack([column.cast(pa.int64()).to_numpy() for column in doc_keys.columns])
    order = np.lexsort(keys[::-1])
    ranks = np.zeros(len(order), np.int64)
    ranks[order[1:]] = np.cumsum(
        (keys[:, order[1:]] != keys[:, order[:-1]]).any(axis=0)
    )
    return ranks


def _merge_piece_matches(matches: DataFrame) -> DataFrame:
    """Resolve each window's first occurrences across pieces and union them with the already resolved spans."""
    doc_key = struct(*_DOCUMENT_KEY)
    unresolved = matches.filter(isnotnull("window"))
    windows = unresolved.groupBy("window").agg(
        F.min(doc_key).alias("original"),
        (F.max("repeated") | (F.min(doc_key) < F.max(doc_key))).alias("shared"),
    )
    with_originals = salted_lookup_join(
        unresolved, windows.filter("shared"), ["window"], spread_by="id", how="inner"
    )
    resolved = with_originals.withColumn("is_copy", doc_key > col("original")).select(
        *matches.columns
    )
    return matches.filter(isnull("window")).union(resolved).drop("window", "repeated")


def _merged(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans that have the same ``is_copy`` value."""
    partition_keys = [*_DOCUMENT_KEY, "is_copy"]
    window_spec = Window.partitionBy(*partition_keys).orderBy("start_word", "end_word")
    max_previous_end = F.max("end_word").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_start_flags = spans.withColumn(
        "opens", coalesce(col("start_word") > max_previous_end, lit(True))
    )
    passages = with_start_flags.withColumn(
        "passage", count_if("opens").over(window_spec)
    ).groupBy(*partition_keys, "passage")
    return passages.agg(
        F.min("start_word").alias("start_word"), F.max("end_word").alias("end_word")
    ).drop("passage")
