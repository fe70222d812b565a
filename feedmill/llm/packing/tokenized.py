"""Split pre-tokenized documents, such as a final data mix or stored token files, into pieces for packing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_repeat,
    ceil,
    coalesce,
    col,
    greatest,
    inline,
    lit,
    size,
    struct,
    transform,
)

from feedmill.functions.binding import bind
from feedmill.llm.packing.sequences import SEQUENCE_TOKENS
from feedmill.llm.support.frames import document_id


def split_token_ids(
    docs: DataFrame, end_id: int | None, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Split token arrays into pieces with ``doc_id``, zero-based ``piece``, ``start``, ``length`` and ``token_ids``.

    ``end_id`` is appended before splitting; pass None if the documents already have an end token. Null ``token_ids``
    arrays are treated as empty, null elements are dropped, and a document left with no tokens yields no pieces. Only
    documents longer than ``capacity`` are split, and only the first piece may be shorter than ``capacity``. Rows with
    null or duplicate document IDs are processed independently, other columns are ignored, and empty input yields no
    pieces. No shuffle or Python UDF is required.
    """

    def build_pieces(ids: Column) -> Column:
        num_pieces = ceil(size(ids) / capacity).cast("int")

        def build_piece(_: Column, index: Column) -> Column:
            end = size(ids) - (num_pieces - 1 - index) * capacity
            start = greatest(end - capacity, lit(0))
            length = end - start
            return struct(
                index,
                start.cast("bigint"),
                length.cast("bigint"),
                F.slice(ids, start + 1, length),
            )

        return transform(array_repeat(lit(0), num_pieces), build_piece)

    token_ids = array_compact(coalesce(col("token_ids").cast("array<int>"), array()))
    terminated_ids = token_ids if end_id is None else array_append(token_ids, end_id)
    pieces_df = docs.select(document_id(), inline(bind(terminated_ids, build_pieces)))
    return pieces_df.toDF("doc_id", "piece", "start", "length", "token_ids")
